"""Jobs over a warehouse root: each returns the DataFrame of one report or table."""

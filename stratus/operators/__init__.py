"""DataFrame -> DataFrame operators: weather, places, cities, joins, profiles, audits."""

"""stratus: a city, weather and points-of-interest warehouse on Spark.

Raw landed documents (bronze) become clean daily and per-place tables (silver) and a
star schema of one city dimension and five facts (gold). Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so Catalyst
plans the whole job and no data passes through the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

"""Reference SQL (DuckDB dialect) for the jobs, used by the tests as an independent check.

Each constant states in plain SQL what one job returns, over views named after the
warehouse tables. The SQL favours clarity over speed: radius and nearest-neighbour
queries are brute force, which is what they are checked against.
"""

# Slug: spaces to '_', then lower case. DuckDB lower-cases the dotted capital I to a
# plain 'i', while Spark and Python keep the combining dot, so it is mapped first.
_SLUG = "lower(replace(replace({c}, ' ', '_'), 'İ', 'i̇'))"


def slug(c: str) -> str:
    return _SLUG.format(c=c)


_TOP_LEVEL = (
    "['tourist_facilities', 'sport', 'religion', 'other', 'natural', 'industrial_facilities', "
    "'historic', 'cultural', 'architecture', 'amusements', 'adult', 'accomodations']"
)

WEATHER_FILES_CHECKED = r"""
WITH files AS (
  SELECT DISTINCT file_key, load_id, landed_at, CASE WHEN json_valid(body) THEN body END AS body
  FROM weather_files
), typed AS (
  SELECT *,
    suffix(file_key, '.json') AS key_ok,
    coalesce(json_type(body) = 'OBJECT', false) AS is_object
  FROM files
), arrays AS (
  SELECT *,
    CASE WHEN key_ok AND is_object THEN
      json_type(body, '$.hourly') = 'OBJECT'
      AND coalesce(json_type(body, '$.hourly.time') = 'ARRAY', false)
      AND coalesce(json_type(body, '$.hourly.temperature_2m') = 'ARRAY', false)
      AND coalesce(json_type(body, '$.hourly.rain') = 'ARRAY', false)
      AND coalesce(json_type(body, '$.hourly.uv_index') = 'ARRAY', false)
      AND coalesce(json_type(body, '$.hourly.sunshine_duration') = 'ARRAY', false)
    END AS has_arrays
  FROM typed
), lists AS (
  SELECT *,
    CASE WHEN has_arrays THEN CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) END AS t_list,
    CASE WHEN has_arrays THEN CAST(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]) END AS temp_list,
    CASE WHEN has_arrays THEN CAST(json_extract(body, '$.hourly.rain') AS DOUBLE[]) END AS rain_list,
    CASE WHEN has_arrays THEN CAST(json_extract(body, '$.hourly.uv_index') AS DOUBLE[]) END AS uv_list,
    CASE WHEN has_arrays THEN CAST(json_extract(body, '$.hourly.sunshine_duration') AS DOUBLE[]) END AS sun_list
  FROM arrays
)
SELECT file_key, load_id, landed_at,
  split_part(file_key, '/', 3) AS city,
  CASE WHEN suffix(file_key, '.json')
        AND starts_with(regexp_extract(file_key, '[^/]*$'), split_part(file_key, '/', 3) || '_')
       THEN substr(regexp_extract(file_key, '[^/]*$'), length(split_part(file_key, '/', 3)) + 2,
                   length(regexp_extract(file_key, '[^/]*$')) - length(split_part(file_key, '/', 3)) - 6)
  END AS batch,
  t_list, temp_list, rain_list, uv_list, sun_list,
  CASE
    WHEN NOT key_ok THEN 'not_json_key'
    WHEN NOT is_object THEN 'unparsable'
    WHEN NOT has_arrays THEN 'missing_hourly'
    WHEN len(temp_list) <> len(t_list) OR len(rain_list) <> len(t_list)
      OR len(uv_list) <> len(t_list) OR len(sun_list) <> len(t_list) THEN 'unequal_lengths'
    WHEN NOT coalesce(list_bool_and(list_transform(t_list, lambda x:
          coalesce(regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
                   AND try_strptime(x, '%Y-%m-%dT%H:%M') IS NOT NULL, false))), true) THEN 'bad_time'
  END AS reason
FROM lists
"""

WEATHER_QUARANTINE = f"""
SELECT file_key, load_id, reason FROM ({WEATHER_FILES_CHECKED}) WHERE reason IS NOT NULL
"""

WEATHER_HOURLY_SILVER = f"""
WITH v AS (SELECT * FROM ({WEATHER_FILES_CHECKED}) WHERE reason IS NULL)
SELECT file_key, load_id, CAST(i - 1 AS INTEGER) AS position, city, batch,
  CAST(strptime(t_list[i], '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS time,
  temp_list[i] AS temperature_2m, rain_list[i] AS rain, uv_list[i] AS uv_index, sun_list[i] AS sunshine_duration
FROM v, range(1, len(t_list) + 1) AS r(i)
"""

_PER_FILE_DAILY = f"""
SELECT file_key, load_id, city, batch, CAST(time AS DATE) AS date,
  coalesce(sum(sunshine_duration), 0.0) AS daily_sunshine_seconds,
  avg(temperature_2m) AS daily_avg_temperature,
  max(temperature_2m) AS daily_max_temperature,
  min(temperature_2m) AS daily_min_temperature,
  coalesce(sum(rain), 0.0) AS daily_rain,
  max(uv_index) AS daily_max_uv
FROM ({WEATHER_HOURLY_SILVER})
GROUP BY file_key, load_id, city, batch, CAST(time AS DATE)
"""

WEATHER_SILVER_DAILY = f"""
SELECT city, date, CAST(month(date) AS INTEGER) AS month, strftime(date, '%m_%Y') AS month_year,
  daily_sunshine_seconds, daily_avg_temperature, daily_max_temperature, daily_min_temperature,
  daily_rain, daily_max_uv, daily_sunshine_seconds / 3600.0 AS daily_sunshine_hours
FROM ({_PER_FILE_DAILY})
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY batch DESC, load_id DESC) = 1
"""

_WINDOW = f"SELECT * FROM ({WEATHER_SILVER_DAILY}) WHERE date >= DATE '2024-01-05'"

_FACT_MEASURES = """
  avg(daily_sunshine_hours) AS avg_daily_sunshine_hours,
  avg(daily_avg_temperature) AS avg_temperature_celsius,
  max(daily_max_temperature) AS max_temperature_celsius,
  min(daily_min_temperature) AS min_temperature_celsius,
  avg(daily_rain) AS avg_daily_rainfall_mm,
  avg(daily_max_uv) AS avg_peak_uv_index
"""

FACT_WEATHER_MONTHLY_BY_YEAR = f"SELECT city, month_year, {_FACT_MEASURES} FROM ({_WINDOW}) GROUP BY city, month_year"

FACT_WEATHER_L3Y_AVG = f"SELECT city, month, {_FACT_MEASURES} FROM ({_WINDOW}) GROUP BY city, month"

HEAT_DAYS_MONTHLY = f"""
SELECT city, month_year, count(*) AS days, count(*) FILTER (WHERE daily_max_temperature >= 30.0) AS hot_days
FROM ({WEATHER_SILVER_DAILY}) GROUP BY city, month_year
"""

WEATHER_DATA_COMPLETENESS = f"""
SELECT city, month_year, count(*) AS days_present,
  CAST(day(last_day(min(date))) AS INTEGER) AS days_in_month,
  day(last_day(min(date))) - count(*) AS missing_days,
  count(*) FILTER (WHERE daily_avg_temperature IS NULL) AS days_without_temperature
FROM ({WEATHER_SILVER_DAILY}) GROUP BY city, month_year
"""

HOTTEST_DAY_PER_CITY = f"""
SELECT city, date, daily_max_temperature AS max_temperature FROM ({WEATHER_SILVER_DAILY})
WHERE daily_max_temperature IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city ORDER BY daily_max_temperature DESC, date) = 1
"""

LONGEST_DRY_SPELL = f"""
WITH dry AS (
  SELECT city, date, date - CAST(row_number() OVER (PARTITION BY city ORDER BY date) AS INTEGER) AS grp
  FROM ({WEATHER_SILVER_DAILY}) WHERE daily_rain = 0
), spans AS (
  SELECT city, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days
  FROM dry GROUP BY city, grp
)
SELECT city, start_date, end_date, days FROM spans
QUALIFY row_number() OVER (PARTITION BY city ORDER BY days DESC, start_date) = 1
"""

ROLLING_7DAY_TEMPERATURE = f"""
SELECT city, date,
  avg(daily_avg_temperature) OVER w AS rolling_mean,
  CAST(count(daily_avg_temperature) OVER w AS INTEGER) AS values_used
FROM ({WEATHER_SILVER_DAILY})
WINDOW w AS (PARTITION BY city ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

_POI_FILES_CHECKED = """
SELECT file_key, load_id, landed_at, body, split_part(file_key, '/', 3) AS city,
  CASE
    WHEN NOT suffix(file_key, '.json') THEN 'not_json_key'
    WHEN NOT coalesce(json_type(body) = 'OBJECT', false) THEN 'unparsable'
    WHEN coalesce(json_type(body, '$.features') <> 'ARRAY', true) THEN 'no_features'
  END AS reason
FROM (SELECT DISTINCT file_key, load_id, landed_at, CASE WHEN json_valid(body) THEN body END AS body FROM poi_files)
"""

POI_QUARANTINE = f"SELECT file_key, load_id, city, reason FROM ({_POI_FILES_CHECKED}) WHERE reason IS NOT NULL"

ACTIVITIES_SILVER = f"""
WITH chosen AS (
  SELECT * FROM ({_POI_FILES_CHECKED}) WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY landed_at DESC, load_id DESC) = 1
), feats AS (
  SELECT city, unnest(CAST(json_extract(body, '$.features') AS JSON[])) AS f FROM chosen
)
SELECT
  json_extract_string(f, '$.properties.xid') AS id,
  city,
  nullif(json_extract_string(f, '$.properties.name'), '') AS name,
  json_extract_string(f, '$.type') AS feature,
  CAST(json_extract(f, '$.properties.dist') AS DOUBLE) AS dist,
  TRY_CAST(json_extract_string(f, '$.properties.rate') AS INTEGER) AS rate,
  json_extract_string(f, '$.properties.kinds') AS kinds,
  CAST(json_extract(f, '$.geometry.coordinates[1]') AS DOUBLE) AS lat,
  CAST(json_extract(f, '$.geometry.coordinates[0]') AS DOUBLE) AS lon
FROM feats
"""

_RANK_ORDER = "rate DESC NULLS LAST, dist ASC NULLS LAST, id ASC NULLS LAST"

FACT_CITY_ATTRACTIONS = f"""
WITH cell AS (
  SELECT * FROM ({ACTIVITIES_SILVER})
  QUALIFY row_number() OVER (PARTITION BY city, round(CAST(lat AS DECIMAL(18, 9)), 3),
                                           round(CAST(lon AS DECIMAL(18, 9)), 3)
                             ORDER BY {_RANK_ORDER}) = 1
)
SELECT id, city, name, feature, dist, rate, kinds, lat, lon FROM cell
QUALIFY row_number() OVER (PARTITION BY city, name ORDER BY {_RANK_ORDER}) = 1
"""

_TAGS = f"""
SELECT a.*, trim(t.tag) AS kind
FROM ({FACT_CITY_ATTRACTIONS}) a, unnest(string_split(a.kinds, ',')) AS t(tag)
"""

FACT_CITY_ACTIVITIES_BY_CATEGORY = f"""
SELECT city, name, kind, rate, dist, lat, lon FROM ({_TAGS}) WHERE list_contains({_TOP_LEVEL}, kind)
"""

FACT_ACTIVITY_COUNTS = f"""
SELECT city, kind, count(DISTINCT id) AS attraction_count FROM ({_TAGS})
WHERE list_contains({_TOP_LEVEL}, kind) GROUP BY city, kind
"""

UNCATEGORIZED_KINDS = f"""
SELECT kind, count(DISTINCT (city, id)) AS attraction_count FROM ({_TAGS})
WHERE NOT list_contains({_TOP_LEVEL}, kind) GROUP BY kind
"""

ATTRACTIONS_WITHOUT_CATEGORY = f"""
SELECT id, city, name, kinds FROM ({FACT_CITY_ATTRACTIONS}) a
WHERE NOT EXISTS (SELECT 1 FROM unnest(string_split(a.kinds, ',')) AS t(tag)
                  WHERE list_contains({_TOP_LEVEL}, trim(t.tag)))
"""

_TOP50 = """
SELECT * FROM world_cities
ORDER BY population DESC NULLS LAST, city, country, lat, lng LIMIT 50
"""

BUILD_DIM_CITY = f"""
SELECT city, lat, lng AS lon, country, iso2 AS country_code, CAST(population AS BIGINT) AS population
FROM ({_TOP50})
"""

GEOCODE_LOOKUP = f"""
WITH s AS (SELECT DISTINCT {slug('city')} AS slug FROM world_cities),
g AS (
  SELECT {slug('name')} AS slug, * FROM gazetteer
  QUALIFY row_number() OVER (PARTITION BY {slug('name')} ORDER BY population DESC NULLS LAST, place_id) = 1
)
SELECT s.slug, g.place_id, g.latitude, g.longitude, g.country, g.country_code FROM s JOIN g USING (slug)
"""

GEOCODE_MISSES = f"""
SELECT {slug('city')} AS slug, count(*) AS cities FROM world_cities
WHERE {slug('city')} NOT IN (SELECT {slug('name')} FROM gazetteer)
GROUP BY 1
"""

_HAVERSINE = """
(2 * 6371008.8 * asin(least(1.0, sqrt(
   pow(sin(radians({lat2} - {lat1}) / 2), 2)
   + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))
"""


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return _HAVERSINE.format(lat1=lat1, lon1=lon1, lat2=lat2, lon2=lon2)


POIS_WITHIN_RADIUS = f"""
WITH c AS (SELECT city_id, lat AS clat, lng AS clng FROM ({_TOP50})),
pairs AS (
  SELECT c.city_id, p.xid, p.name, p.rate, p.kinds, p.lat, p.lon, {haversine('c.clat', 'c.clng', 'p.lat', 'p.lon')} AS dist
  FROM c, poi_catalog p WHERE p.rate >= 2
)
SELECT * EXCLUDE (rn), CAST(rn AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY dist, xid) AS rn FROM pairs WHERE dist <= 10000
) WHERE rn <= 50
"""

CATALOG_CATEGORY_COUNTS_WITHIN_RADIUS = f"""
WITH c AS (SELECT city_id, lat AS clat, lng AS clng FROM ({_TOP50})),
near AS (
  SELECT c.city_id, p.xid, p.kinds FROM c, poi_catalog p
  WHERE {haversine('c.clat', 'c.clng', 'p.lat', 'p.lon')} <= 10000
)
SELECT city_id, trim(t.tag) AS kind, count(DISTINCT xid) AS places
FROM near, unnest(string_split(near.kinds, ',')) AS t(tag)
WHERE list_contains({_TOP_LEVEL}, trim(t.tag))
GROUP BY 1, 2
"""

NEAREST_TOP_CITY = f"""
WITH c AS (SELECT city_id, lat, lng FROM ({_TOP50}))
SELECT a.city_id, b.city_id AS neighbour_id, {haversine('a.lat', 'a.lng', 'b.lat', 'b.lng')} AS distance_m
FROM c a, c b WHERE a.city_id <> b.city_id
QUALIFY row_number() OVER (PARTITION BY a.city_id ORDER BY distance_m, b.city_id) = 1
"""

DUPLICATE_CITY_NAMES = """
SELECT count(*) AS rows, count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END) AS distinct_names,
  count(*) - (count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END)) AS duplicate_count
FROM world_cities
"""

DISTINCT_COUNTRY_COUNT = "SELECT count(DISTINCT country) AS countries, count(DISTINCT iso2) AS country_codes FROM world_cities"

COUNTRY_VALUES = "SELECT country, count(*) AS cities FROM world_cities GROUP BY country"

TOP_CITIES_PER_COUNTRY = """
SELECT country, CAST(rn AS INTEGER) AS rank, city_id, city, population FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY population DESC NULLS LAST, city_id) AS rn
  FROM world_cities
) WHERE rn <= 3
"""

GAZETTEER_AMBIGUITY = f"""
SELECT {slug('name')} AS slug, count(*) AS entries, count(DISTINCT country) AS countries, max(population) AS max_population
FROM gazetteer GROUP BY 1 HAVING count(*) >= 2
"""

DIM_CITY_SLUG_COLLISIONS = f"""
WITH top AS (SELECT city_id FROM ({_TOP50}))
SELECT {slug('city')} AS slug, count(*) AS cities, count(DISTINCT country) AS countries,
  count(*) FILTER (WHERE city_id IN (SELECT city_id FROM top)) AS in_top50
FROM world_cities GROUP BY 1 HAVING count(*) >= 2
"""

WEATHER_DAILY_ALL_LOADS = f"""
SELECT file_key, load_id, batch, city, date, CAST(month(date) AS INTEGER) AS month, strftime(date, '%m_%Y') AS month_year,
  daily_sunshine_seconds, daily_avg_temperature, daily_max_temperature, daily_min_temperature,
  daily_rain, daily_max_uv, daily_sunshine_seconds / 3600.0 AS daily_sunshine_hours
FROM ({_PER_FILE_DAILY})
"""

BY_QUERY = {
    "weather_daily_all_loads": WEATHER_DAILY_ALL_LOADS,
    "weather_quarantine": WEATHER_QUARANTINE,
    "weather_hourly_silver": WEATHER_HOURLY_SILVER,
    "weather_silver_daily": WEATHER_SILVER_DAILY,
    "fact_weather_monthly_by_year": FACT_WEATHER_MONTHLY_BY_YEAR,
    "fact_weather_l3y_avg": FACT_WEATHER_L3Y_AVG,
    "heat_days_monthly": HEAT_DAYS_MONTHLY,
    "weather_data_completeness": WEATHER_DATA_COMPLETENESS,
    "hottest_day_per_city": HOTTEST_DAY_PER_CITY,
    "longest_dry_spell": LONGEST_DRY_SPELL,
    "rolling_7day_temperature": ROLLING_7DAY_TEMPERATURE,
    "poi_quarantine": POI_QUARANTINE,
    "activities_silver": ACTIVITIES_SILVER,
    "fact_city_attractions": FACT_CITY_ATTRACTIONS,
    "fact_city_activities_by_category": FACT_CITY_ACTIVITIES_BY_CATEGORY,
    "fact_activity_counts": FACT_ACTIVITY_COUNTS,
    "uncategorized_kinds": UNCATEGORIZED_KINDS,
    "attractions_without_category": ATTRACTIONS_WITHOUT_CATEGORY,
    "build_dim_city": BUILD_DIM_CITY,
    "geocode_lookup": GEOCODE_LOOKUP,
    "geocode_misses": GEOCODE_MISSES,
    "pois_within_radius": POIS_WITHIN_RADIUS,
    "catalog_category_counts_within_radius": CATALOG_CATEGORY_COUNTS_WITHIN_RADIUS,
    "nearest_top_city": NEAREST_TOP_CITY,
    "duplicate_city_names": DUPLICATE_CITY_NAMES,
    "distinct_country_count": DISTINCT_COUNTRY_COUNT,
    "country_values": COUNTRY_VALUES,
    "top_cities_per_country": TOP_CITIES_PER_COUNTRY,
    "gazetteer_ambiguity": GAZETTEER_AMBIGUITY,
    "dim_city_slug_collisions": DIM_CITY_SLUG_COLLISIONS,
}

_MONTHLY = FACT_WEATHER_MONTHLY_BY_YEAR
_SEASONAL = FACT_WEATHER_L3Y_AVG

_DIM_BY_SLUG = f"""
SELECT {slug('city')} AS slug, city, lat, lng AS lon, country, iso2 AS country_code,
  CAST(population AS BIGINT) AS population
FROM ({_TOP50})
QUALIFY row_number() OVER (PARTITION BY {slug('city')} ORDER BY population DESC NULLS LAST, city, country, lat, lng) = 1
"""

UV_RISK_DAYS_MONTHLY = f"""
SELECT city, month_year, count(*) AS days, count(*) FILTER (WHERE daily_max_uv >= 8.0) AS high_uv_days,
  max(daily_max_uv) AS max_uv
FROM ({_WINDOW}) GROUP BY city, month_year
"""

DIURNAL_RANGE_MONTHLY = f"""
SELECT city, month_year, avg(daily_max_temperature - daily_min_temperature) AS mean_range,
  count(daily_max_temperature - daily_min_temperature) AS days_used
FROM ({_WINDOW}) GROUP BY city, month_year
"""

CITY_MONTH_TEMPERATURE_ANOMALY = f"""
SELECT m.city, m.month_year, CAST(substr(m.month_year, 1, 2) AS INTEGER) AS month, m.avg_temperature_celsius,
  s.avg_temperature_celsius AS normal, m.avg_temperature_celsius - s.avg_temperature_celsius AS anomaly
FROM ({_MONTHLY}) m LEFT JOIN ({_SEASONAL}) s
  ON m.city = s.city AND CAST(substr(m.month_year, 1, 2) AS INTEGER) = s.month
"""

WETTEST_MONTHS_TOP3 = f"""
SELECT city, CAST(rn AS INTEGER) AS rank, month_year, avg_daily_rainfall_mm FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY avg_daily_rainfall_mm DESC,
    substr(month_year, 4, 4), substr(month_year, 1, 2)) AS rn
  FROM ({_MONTHLY}) WHERE avg_daily_rainfall_mm IS NOT NULL
) WHERE rn <= 3
"""

SUNNIEST_CITIES_BY_MONTH = f"""
SELECT month, CAST(rn AS INTEGER) AS rank, city, avg_daily_sunshine_hours FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY avg_daily_sunshine_hours DESC, city) AS rn
  FROM ({_SEASONAL}) WHERE avg_daily_sunshine_hours IS NOT NULL
) WHERE rn <= 10
"""

YEAR_OVER_YEAR_TEMPERATURE = f"""
WITH per AS (
  SELECT city, CAST(year(date) AS INTEGER) AS year, month, avg(daily_avg_temperature) AS mean_temperature
  FROM ({WEATHER_SILVER_DAILY}) GROUP BY 1, 2, 3
)
SELECT a.city, a.year, a.month, a.mean_temperature, b.mean_temperature AS previous_mean,
  a.mean_temperature - b.mean_temperature AS change
FROM per a JOIN per b ON a.city = b.city AND a.month = b.month AND a.year = b.year + 1
"""

MONTHLY_TEMPERATURE_PIVOT = f"""
SELECT city, CAST(year(date) AS INTEGER) AS year,
  {", ".join(f"avg(daily_avg_temperature) FILTER (WHERE month = {m}) AS m{m:02d}" for m in range(1, 13))}
FROM ({WEATHER_SILVER_DAILY}) GROUP BY 1, 2
"""

SUNSHINE_RAIN_CORRELATION = f"""
SELECT city, count(*) AS days,
  CASE WHEN count(*) >= 2 AND var_pop(daily_sunshine_hours) > 0 AND var_pop(daily_rain) > 0
       THEN corr(daily_sunshine_hours, daily_rain) END AS correlation
FROM ({_WINDOW}) WHERE daily_sunshine_hours IS NOT NULL AND daily_rain IS NOT NULL GROUP BY city
"""

WEATHER_FACTS_WITH_CITY = f"""
SELECT m.*, d.country, d.country_code, d.lat, d.lon, d.population
FROM ({_MONTHLY}) m LEFT JOIN ({_DIM_BY_SLUG}) d ON m.city = d.slug
"""

COUNTRY_WEATHER_MONTHLY = f"""
SELECT d.country, m.month_year, count(*) AS cities, avg(m.avg_temperature_celsius) AS mean_temperature,
  max(m.max_temperature_celsius) AS max_temperature, min(m.min_temperature_celsius) AS min_temperature,
  avg(m.avg_daily_rainfall_mm) AS mean_rainfall
FROM ({_MONTHLY}) m JOIN ({_DIM_BY_SLUG}) d ON m.city = d.slug GROUP BY 1, 2
"""

WEATHER_MONTHLY_MEAN_EXTREMES = f"""
SELECT s.city, d.country, d.country_code, s.month_year, s.month,
  avg(s.daily_sunshine_seconds / 3600.0) AS avg_daily_sunshine_hours,
  avg(s.daily_avg_temperature) AS avg_temperature, avg(s.daily_max_temperature) AS avg_max_temperature,
  avg(s.daily_min_temperature) AS avg_min_temperature, avg(s.daily_rain) AS avg_daily_rain,
  avg(s.daily_max_uv) AS avg_uv_index
FROM ({WEATHER_SILVER_DAILY}) s LEFT JOIN ({_DIM_BY_SLUG}) d ON s.city = d.slug
GROUP BY s.city, d.country, d.country_code, s.month_year, s.month
"""

_VALID_FILES = f"SELECT * FROM ({WEATHER_FILES_CHECKED}) WHERE reason IS NULL"

WEATHER_TIME_COVERAGE = f"""
SELECT city, min(time) AS first_time, max(time) AS last_time, count(*) AS hours,
  count(DISTINCT (file_key, load_id)) AS files
FROM ({WEATHER_HOURLY_SILVER}) GROUP BY city
"""

HOURLY_MISSING_VALUES = f"""
SELECT city, count(*) AS hours, count(*) FILTER (WHERE temperature_2m IS NULL) AS null_temperature,
  count(*) FILTER (WHERE rain IS NULL) AS null_rain, count(*) FILTER (WHERE uv_index IS NULL) AS null_uv,
  count(*) FILTER (WHERE sunshine_duration IS NULL) AS null_sunshine
FROM ({WEATHER_HOURLY_SILVER}) GROUP BY city
"""

REPEATED_HOURS_PER_FILE = f"""
SELECT file_key, load_id, city, batch, CAST(count(*) - count(DISTINCT time) AS BIGINT) AS repeated_hours
FROM ({WEATHER_HOURLY_SILVER}) GROUP BY file_key, load_id, city, batch
HAVING count(*) > count(DISTINCT time)
"""

OVERLAPPING_DAY_AUDIT = f"""
SELECT city, date, count(*) AS files,
  arg_max(batch, (batch, load_id)) AS winning_batch, arg_max(load_id, (batch, load_id)) AS winning_load_id,
  max(daily_avg_temperature) - min(daily_avg_temperature) AS temperature_spread
FROM ({_PER_FILE_DAILY}) GROUP BY city, date HAVING count(*) >= 2
"""

WEATHER_LOAD_AUDIT = f"""
SELECT load_id, count(DISTINCT file_key) AS files, count(*) FILTER (WHERE reason IS NULL) AS valid_files,
  count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined_files, count(DISTINCT city) AS cities,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM ({WEATHER_FILES_CHECKED}) GROUP BY load_id
"""

WEATHER_UNITS = """
SELECT DISTINCT e.key AS field, e.value AS unit FROM (
  SELECT CAST(json_extract(b, '$.hourly_units') AS MAP(VARCHAR, VARCHAR)) AS u
  FROM (SELECT CASE WHEN json_valid(body) THEN body END AS b, file_key FROM weather_files)
  WHERE suffix(file_key, '.json') AND json_type(b, '$.hourly_units') = 'OBJECT'
), unnest(map_entries(u)) AS t(e)
"""

KIND_VALUE_COUNTS = f"""
SELECT kind, count(*) AS rows, CAST(row_number() OVER (ORDER BY count(*) DESC, kind) AS INTEGER) AS rank
FROM ({FACT_CITY_ACTIVITIES_BY_CATEGORY}) GROUP BY kind
"""

CATEGORY_SHARE_BY_CITY = f"""
SELECT city, kind, attraction_count, attraction_count / sum(attraction_count) OVER (PARTITION BY city) AS share
FROM ({FACT_ACTIVITY_COUNTS})
"""

TOP_RATED_ATTRACTION_PER_CITY = f"""
SELECT city, id, name, rate, dist, kinds FROM ({FACT_CITY_ATTRACTIONS})
QUALIFY row_number() OVER (PARTITION BY city ORDER BY {_RANK_ORDER}) = 1
"""

PREVIEW_TOP_ATTRACTIONS = f"""
SELECT CAST(row_number() OVER (ORDER BY city DESC, {_RANK_ORDER}) AS INTEGER) AS rank,
  id, city, name, feature, dist, rate, kinds, lat, lon
FROM ({FACT_CITY_ATTRACTIONS})
ORDER BY rank LIMIT 30
"""

ATTRACTIONS_KEY_UNIQUENESS = f"""
SELECT count(*) AS row_count, count(DISTINCT (city, coalesce(name, chr(0)) || CASE WHEN name IS NULL THEN 'n' ELSE 'v' END)) AS distinct_keys,
  count(*) = count(DISTINCT (city, coalesce(name, chr(0)) || CASE WHEN name IS NULL THEN 'n' ELSE 'v' END)) AS is_unique
FROM ({FACT_CITY_ATTRACTIONS})
"""

ATTRACTIONS_PER_COUNTRY = f"""
SELECT d.country, count(*) AS attractions, count(DISTINCT a.city) AS cities, avg(a.rate) AS mean_rate
FROM ({FACT_CITY_ATTRACTIONS}) a LEFT JOIN ({_DIM_BY_SLUG}) d ON a.city = d.slug GROUP BY d.country
"""

KIND_COOCCURRENCE = f"""
WITH k AS (SELECT DISTINCT city, id, kind FROM ({_TAGS}) WHERE list_contains({_TOP_LEVEL}, kind))
SELECT a.kind AS kind_a, b.kind AS kind_b, count(*) AS attractions
FROM k a JOIN k b ON a.city = b.city AND a.id = b.id AND a.kind < b.kind GROUP BY 1, 2
"""

POI_LOAD_HISTORY = f"""
SELECT city, count(*) AS loads, count(*) FILTER (WHERE reason IS NULL) AS valid_loads,
  arg_max(load_id, (landed_at, load_id)) FILTER (WHERE reason IS NULL) AS chosen_load_id,
  CAST(arg_max(json_array_length(body, '$.features'), (landed_at, load_id)) FILTER (WHERE reason IS NULL) AS INTEGER)
    AS chosen_features
FROM ({_POI_FILES_CHECKED}) GROUP BY city
"""

GEOCODE_FIRST_RESULT = """
WITH r AS (
  SELECT request_id, load_id, name, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
  FROM geocode_responses
), s AS (
  SELECT *, CASE
      WHEN b IS NULL THEN 'error'
      WHEN coalesce(json_type(b, '$.results') = 'ARRAY' AND json_array_length(b, '$.results') > 0, false) THEN 'found'
      WHEN json_exists(b, '$.error') THEN 'error'
      ELSE 'not_found' END AS status
  FROM r
)
SELECT request_id, load_id, name, status,
  CASE WHEN status = 'found' THEN CAST(json_extract(b, '$.results[0].id') AS BIGINT) END AS place_id,
  CASE WHEN status = 'found' THEN json_extract_string(b, '$.results[0].name') END AS result_name,
  CASE WHEN status = 'found' THEN CAST(json_extract(b, '$.results[0].latitude') AS DOUBLE) END AS latitude,
  CASE WHEN status = 'found' THEN CAST(json_extract(b, '$.results[0].longitude') AS DOUBLE) END AS longitude,
  CASE WHEN status = 'found' THEN json_extract_string(b, '$.results[0].country') END AS country,
  CASE WHEN status = 'found' THEN json_extract_string(b, '$.results[0].country_code') END AS country_code
FROM s
"""

CITIES_NULL_COUNTS = """
SELECT * FROM (
  SELECT 'city_id' AS column_name, count(*) FILTER (WHERE city_id IS NULL) AS null_count FROM world_cities
  UNION ALL SELECT 'city', count(*) FILTER (WHERE city IS NULL) FROM world_cities
  UNION ALL SELECT 'city_ascii', count(*) FILTER (WHERE city_ascii IS NULL) FROM world_cities
  UNION ALL SELECT 'lat', count(*) FILTER (WHERE lat IS NULL OR isnan(lat)) FROM world_cities
  UNION ALL SELECT 'lng', count(*) FILTER (WHERE lng IS NULL OR isnan(lng)) FROM world_cities
  UNION ALL SELECT 'country', count(*) FILTER (WHERE country IS NULL) FROM world_cities
  UNION ALL SELECT 'iso2', count(*) FILTER (WHERE iso2 IS NULL) FROM world_cities
  UNION ALL SELECT 'iso3', count(*) FILTER (WHERE iso3 IS NULL) FROM world_cities
  UNION ALL SELECT 'admin_name', count(*) FILTER (WHERE admin_name IS NULL) FROM world_cities
  UNION ALL SELECT 'capital', count(*) FILTER (WHERE capital IS NULL) FROM world_cities
  UNION ALL SELECT 'population', count(*) FILTER (WHERE population IS NULL OR isnan(population)) FROM world_cities
)
"""

CITIES_IN_COUNTRY = """
SELECT * FROM world_cities WHERE country = (
  SELECT country FROM world_cities ORDER BY population DESC NULLS LAST, city_id LIMIT 1)
"""

WEATHER_MONTHLY_LOAD_REQUESTS = f"""
SELECT city_id, city, {slug('city')} AS slug, DATE '2026-12-01' AS start_date, DATE '2026-12-31' AS end_date,
  '2026-12' AS batch, ['temperature_2m', 'rain', 'uv_index', 'sunshine_duration'] AS variables,
  'bronze/weather/' || {slug('city')} || '/' || {slug('city')} || '_2026-12.json' AS file_key
FROM ({_TOP50})
"""

POI_SEARCH_REQUESTS = f"""
SELECT city_id, {slug('city')} AS slug, lat, lng AS lon, 10000 AS radius_m, 50 AS max_results, 2 AS min_rate,
  'en' AS lang, 'bronze/activities/' || {slug('city')} || '/' || {slug('city')} || '_activities.json' AS file_key
FROM ({_TOP50})
"""

GEOCODE_DRIFT = f"""
WITH f AS (SELECT * FROM ({GEOCODE_FIRST_RESULT}) WHERE status = 'found')
SELECT f.request_id, f.name, f.place_id,
  min({haversine('f.latitude', 'f.longitude', 'c.lat', 'c.lng')}) AS distance_m,
  min({haversine('f.latitude', 'f.longitude', 'c.lat', 'c.lng')}) > 50000 AS far
FROM f JOIN world_cities c ON c.city = f.name GROUP BY 1, 2, 3
"""

BY_QUERY.update(
    {
        "uv_risk_days_monthly": UV_RISK_DAYS_MONTHLY,
        "diurnal_range_monthly": DIURNAL_RANGE_MONTHLY,
        "city_month_temperature_anomaly": CITY_MONTH_TEMPERATURE_ANOMALY,
        "wettest_months_top3": WETTEST_MONTHS_TOP3,
        "sunniest_cities_by_month": SUNNIEST_CITIES_BY_MONTH,
        "year_over_year_temperature": YEAR_OVER_YEAR_TEMPERATURE,
        "monthly_temperature_pivot": MONTHLY_TEMPERATURE_PIVOT,
        "sunshine_rain_correlation": SUNSHINE_RAIN_CORRELATION,
        "weather_facts_with_city": WEATHER_FACTS_WITH_CITY,
        "country_weather_monthly": COUNTRY_WEATHER_MONTHLY,
        "weather_monthly_mean_extremes": WEATHER_MONTHLY_MEAN_EXTREMES,
        "weather_time_coverage": WEATHER_TIME_COVERAGE,
        "hourly_missing_values": HOURLY_MISSING_VALUES,
        "repeated_hours_per_file": REPEATED_HOURS_PER_FILE,
        "overlapping_day_audit": OVERLAPPING_DAY_AUDIT,
        "weather_load_audit": WEATHER_LOAD_AUDIT,
        "weather_units": WEATHER_UNITS,
        "kind_value_counts": KIND_VALUE_COUNTS,
        "category_share_by_city": CATEGORY_SHARE_BY_CITY,
        "top_rated_attraction_per_city": TOP_RATED_ATTRACTION_PER_CITY,
        "preview_top_attractions": PREVIEW_TOP_ATTRACTIONS,
        "attractions_key_uniqueness": ATTRACTIONS_KEY_UNIQUENESS,
        "attractions_per_country": ATTRACTIONS_PER_COUNTRY,
        "kind_cooccurrence": KIND_COOCCURRENCE,
        "poi_load_history": POI_LOAD_HISTORY,
        "geocode_first_result": GEOCODE_FIRST_RESULT,
        "cities_null_counts": CITIES_NULL_COUNTS,
        "cities_in_country": CITIES_IN_COUNTRY,
        "weather_monthly_load_requests": WEATHER_MONTHLY_LOAD_REQUESTS,
        "poi_search_requests": POI_SEARCH_REQUESTS,
        "geocode_drift": GEOCODE_DRIFT,
    }
)


def _describe(source: str, columns: list[str]) -> str:
    parts = [
        f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
  CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev, min({c}) AS min,
  quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75,
  max({c}) AS max FROM ({source})"""
        for c in columns
    ]
    return "\nUNION ALL\n".join(f"SELECT * FROM ({p})" for p in parts)


_SILVER_NUMERIC = [
    "CAST(month AS DOUBLE)", "daily_sunshine_seconds", "daily_avg_temperature", "daily_max_temperature",
    "daily_min_temperature", "daily_rain", "daily_max_uv", "daily_sunshine_hours",
]

SILVER_WEATHER_DESCRIBE = _describe(
    f"SELECT CAST(month AS DOUBLE) AS month, * EXCLUDE (month) FROM ({WEATHER_SILVER_DAILY})",
    ["month", *_SILVER_NUMERIC[1:]],
)

GOLD_WEATHER_DESCRIBE = _describe(
    _MONTHLY,
    ["avg_daily_sunshine_hours", "avg_temperature_celsius", "max_temperature_celsius",
     "min_temperature_celsius", "avg_daily_rainfall_mm", "avg_peak_uv_index"],
)

_BATCH = """CASE WHEN starts_with(regexp_extract(file_key, '[^/]*$'), split_part(file_key, '/', 3) || '_')
       THEN substr(regexp_extract(file_key, '[^/]*$'), length(split_part(file_key, '/', 3)) + 2,
                   length(regexp_extract(file_key, '[^/]*$')) - length(split_part(file_key, '/', 3)) - 6) END"""

WEATHER_BATCH_CATALOG = f"""
WITH f AS (
  SELECT DISTINCT file_key, load_id, landed_at, split_part(file_key, '/', 3) AS city, {_BATCH} AS batch
  FROM weather_files WHERE suffix(file_key, '.json')
), k AS (
  SELECT *, CASE WHEN regexp_full_match(batch, '[0-9]{{4}}-[0-9]{{2}}') THEN 'monthly'
                 WHEN regexp_full_match(batch, 'backfill_[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}_to_[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'backfill'
                 ELSE 'other' END AS batch_type
  FROM f
)
SELECT file_key, load_id, city, batch, batch_type,
  CASE batch_type WHEN 'monthly' THEN TRY_CAST(batch || '-01' AS DATE)
                  WHEN 'backfill' THEN TRY_CAST(substr(batch, 10, 10) AS DATE) END AS start_date,
  CASE batch_type WHEN 'monthly' THEN last_day(TRY_CAST(batch || '-01' AS DATE))
                  WHEN 'backfill' THEN TRY_CAST(substr(batch, 24, 10) AS DATE) END AS end_date,
  landed_at
FROM k
"""

LAND_WEATHER_PAYLOADS = f"""
SELECT DISTINCT file_key, load_id, split_part(file_key, '/', 3) AS city, {_BATCH} AS batch,
  CAST(length(body) AS BIGINT) AS body_chars
FROM weather_files WHERE suffix(file_key, '.json')
"""

LAND_CITIES_BRONZE = "SELECT * FROM world_cities"

WEATHER_BACKFILL_REQUESTS = f"""
SELECT city_id, city, {slug('city')} AS slug, DATE '2023-06-01' AS start_date, DATE '2026-06-30' AS end_date,
  'backfill_2023-06-01_to_2026-06-30' AS batch, ['temperature_2m', 'rain', 'uv_index', 'sunshine_duration'] AS variables,
  'bronze/weather/' || {slug('city')} || '/' || {slug('city')} || '_backfill_2023-06-01_to_2026-06-30.json' AS file_key
FROM ({_TOP50})
"""

POI_DOCUMENT_SUMMARY = """
SELECT DISTINCT file_key, load_id, split_part(file_key, '/', 3) AS city, list_sort(json_keys(b)) AS top_keys,
  CAST(CASE WHEN json_type(b, '$.features') = 'ARRAY' THEN json_array_length(b, '$.features') END AS INTEGER) AS feature_count
FROM (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b FROM poi_files)
WHERE b IS NOT NULL
"""

WEATHER_DOCUMENT_SUMMARY = """
SELECT DISTINCT file_key, load_id, list_sort(json_keys(b)) AS top_keys,
  TRY_CAST(json_extract(b, '$.latitude') AS DOUBLE) AS latitude, TRY_CAST(json_extract(b, '$.longitude') AS DOUBLE) AS longitude,
  CAST(CASE WHEN json_type(b, '$.hourly.time') = 'ARRAY' THEN json_array_length(b, '$.hourly.time') END AS INTEGER) AS hours
FROM (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b FROM weather_files)
WHERE b IS NOT NULL
"""

POI_DEDUP_REMOVED = f"""
WITH s AS (
  SELECT *, round(CAST(lat AS DECIMAL(18, 9)), 3) AS clat, round(CAST(lon AS DECIMAL(18, 9)), 3) AS clon
  FROM ({ACTIVITIES_SILVER})
), c AS (
  SELECT *, row_number() OVER w AS rn, first(id) OVER w AS win
  FROM s WINDOW w AS (PARTITION BY city, clat, clon ORDER BY {_RANK_ORDER})
), n AS (
  SELECT *, row_number() OVER w AS rn2, first(id) OVER w AS win2
  FROM c WHERE rn = 1 WINDOW w AS (PARTITION BY city, name ORDER BY {_RANK_ORDER})
)
SELECT id, city, name, rate, 'cell' AS pass, win AS kept_id FROM c WHERE rn > 1
UNION ALL
SELECT id, city, name, rate, 'name' AS pass, win2 AS kept_id FROM n WHERE rn2 > 1
"""

WEATHER_SILVER_UPSERT = f"""
SELECT city, date, CAST(month(date) AS INTEGER) AS month, strftime(date, '%m_%Y') AS month_year,
  daily_sunshine_seconds, daily_avg_temperature, daily_max_temperature, daily_min_temperature,
  daily_rain, daily_max_uv, daily_sunshine_seconds / 3600.0 AS daily_sunshine_hours, batch, load_id
FROM ({_PER_FILE_DAILY})
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY batch DESC, load_id DESC) = 1
"""

INCREMENTAL_WEATHER_REFRESH = WEATHER_SILVER_DAILY

INCREMENTAL_POI_REFRESH = ACTIVITIES_SILVER

BY_QUERY.update(
    {
        "silver_weather_describe": SILVER_WEATHER_DESCRIBE,
        "gold_weather_describe": GOLD_WEATHER_DESCRIBE,
        "weather_batch_catalog": WEATHER_BATCH_CATALOG,
        "land_weather_payloads": LAND_WEATHER_PAYLOADS,
        "land_cities_bronze": LAND_CITIES_BRONZE,
        "weather_backfill_requests": WEATHER_BACKFILL_REQUESTS,
        "poi_document_summary": POI_DOCUMENT_SUMMARY,
        "weather_document_summary": WEATHER_DOCUMENT_SUMMARY,
        "poi_dedup_removed": POI_DEDUP_REMOVED,
        "weather_silver_upsert": WEATHER_SILVER_UPSERT,
        "incremental_weather_refresh": INCREMENTAL_WEATHER_REFRESH,
        "incremental_poi_refresh": INCREMENTAL_POI_REFRESH,
    }
)

CITY_TRAVEL_PROFILE = f"""
WITH a AS (SELECT city, count(*) AS n FROM ({FACT_CITY_ATTRACTIONS}) GROUP BY city),
c AS (SELECT city, count(*) AS n FROM ({FACT_ACTIVITY_COUNTS}) GROUP BY city)
SELECT s.city, s.month, d.country, s.avg_temperature_celsius, s.avg_daily_sunshine_hours, s.avg_daily_rainfall_mm,
  coalesce(a.n, 0) AS attractions, coalesce(c.n, 0) AS categories
FROM ({_SEASONAL}) s LEFT JOIN ({_DIM_BY_SLUG}) d ON s.city = d.slug
LEFT JOIN a ON a.city = s.city LEFT JOIN c ON c.city = s.city
"""

_CITY_COLUMNS = [
    ("city_id", "bigint"), ("city", "string"), ("city_ascii", "string"), ("lat", "double"), ("lng", "double"),
    ("country", "string"), ("iso2", "string"), ("iso3", "string"), ("admin_name", "string"), ("capital", "string"),
    ("population", "double"),
]

CITIES_PROFILE_SHAPE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, count({c}) AS non_null_count, "
    f"count(*) AS row_count, {len(_CITY_COLUMNS)} AS column_count FROM world_cities"
    for i, (c, t) in enumerate(_CITY_COLUMNS)
)

PUBLISH_GOLD_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_written FROM ({sql})"
    for name, sql in (
        ("dim_city", BUILD_DIM_CITY),
        ("fact_weather_monthly_by_year", FACT_WEATHER_MONTHLY_BY_YEAR),
        ("fact_weather_l3y_avg", FACT_WEATHER_L3Y_AVG),
        ("fact_city_attractions", FACT_CITY_ATTRACTIONS),
        ("fact_city_activities_by_category", FACT_CITY_ACTIVITIES_BY_CATEGORY),
        ("fact_activity_counts", FACT_ACTIVITY_COUNTS),
    )
)

BY_QUERY.update(
    {
        "city_travel_profile": CITY_TRAVEL_PROFILE,
        "cities_profile_shape": CITIES_PROFILE_SHAPE,
        "publish_gold_tables": PUBLISH_GOLD_TABLES,
    }
)

SILVER_CITIES_DESCRIBE = _describe(
    f"SELECT CAST(city_id AS DOUBLE) AS city_id, lat, lng, population FROM ({_TOP50})",
    ["city_id", "lat", "lng", "population"],
)

SILVER_ACTIVITIES_DESCRIBE = _describe(
    f"SELECT dist, CAST(rate AS DOUBLE) AS rate, lat, lon FROM ({ACTIVITIES_SILVER})", ["dist", "rate", "lat", "lon"]
)

SILVER_ACTIVITIES_DUPLICATE_NAMES = f"""
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_names,
  CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_count
FROM (SELECT city, name, count(*) AS n FROM ({ACTIVITIES_SILVER}) GROUP BY city, name)
"""

BY_QUERY.update(
    {
        "silver_cities_describe": SILVER_CITIES_DESCRIBE,
        "silver_activities_describe": SILVER_ACTIVITIES_DESCRIBE,
        "silver_activities_duplicate_names": SILVER_ACTIVITIES_DUPLICATE_NAMES,
    }
)

POI_SEARCH_CATALOG_AGREEMENT = f"""
WITH c AS (SELECT city_id, {slug('city')} AS slug FROM ({_TOP50})),
near AS (SELECT city_id, xid AS id FROM ({POIS_WITHIN_RADIUS})),
s AS (SELECT DISTINCT city AS slug, id FROM ({ACTIVITIES_SILVER})),
cat AS (SELECT c.city_id, c.slug, count(near.id) AS catalog_places FROM c LEFT JOIN near USING (city_id) GROUP BY 1, 2),
srch AS (SELECT c.city_id, count(s.id) AS search_places FROM c LEFT JOIN s USING (slug) GROUP BY 1),
both_ AS (SELECT c.city_id, count(*) AS shared FROM c JOIN near USING (city_id) JOIN s ON s.slug = c.slug AND s.id = near.id GROUP BY 1)
SELECT cat.city_id, cat.slug, cat.catalog_places, srch.search_places, coalesce(both_.shared, 0) AS shared,
  CASE WHEN cat.catalog_places + srch.search_places - coalesce(both_.shared, 0) > 0
       THEN coalesce(both_.shared, 0) / (cat.catalog_places + srch.search_places - coalesce(both_.shared, 0)) END AS jaccard
FROM cat JOIN srch USING (city_id) LEFT JOIN both_ USING (city_id)
"""

ATTRACTION_RATING_DISTRIBUTION = f"SELECT city, rate, count(*) AS attractions FROM ({FACT_CITY_ATTRACTIONS}) GROUP BY city, rate"

BY_QUERY.update(
    {
        "poi_search_catalog_agreement": POI_SEARCH_CATALOG_AGREEMENT,
        "attraction_rating_distribution": ATTRACTION_RATING_DISTRIBUTION,
    }
)

WEATHER_REQUEST_LOCATIONS = f"""
SELECT city_id, batch, city, r.slug, start_date, end_date, variables, file_key, place_id, latitude, longitude,
  place_id IS NOT NULL AS located
FROM (({WEATHER_MONTHLY_LOAD_REQUESTS}) UNION ALL ({WEATHER_BACKFILL_REQUESTS})) r
LEFT JOIN ({GEOCODE_LOOKUP}) g ON r.slug = g.slug
"""

WEATHER_REPAIR_REQUESTS = f"""
WITH lacking AS (
  SELECT city_id, slug, d::DATE AS date
  FROM (SELECT city_id, {slug('city')} AS slug FROM ({_TOP50})), generate_series(DATE '2023-06-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d)
  WHERE (slug, d::DATE) NOT IN (SELECT (city, date) FROM ({WEATHER_SILVER_DAILY}))
), runs AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY city_id ORDER BY date) AS INTEGER) AS run FROM lacking
), gaps AS (
  SELECT city_id, slug, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days
  FROM runs GROUP BY city_id, slug, run
)
SELECT *, 'backfill_' || start_date || '_to_' || end_date AS batch,
  'bronze/weather/' || slug || '/' || slug || '_backfill_' || start_date || '_to_' || end_date || '.json' AS file_key
FROM gaps
"""

POI_LOAD_CHANGES = f"""
WITH loads AS (
  SELECT file_key, load_id, city, body, lag(load_id) OVER w AS previous_load_id
  FROM ({_POI_FILES_CHECKED}) WHERE reason IS NULL WINDOW w AS (PARTITION BY file_key ORDER BY landed_at, load_id)
), feats AS (
  SELECT file_key, load_id, unnest(CAST(json_extract(body, '$.features') AS JSON[])) AS f,
    generate_subscripts(CAST(json_extract(body, '$.features') AS JSON[]), 1) AS k
  FROM loads
), places AS (
  SELECT file_key, load_id, json_extract_string(f, '$.properties.xid') AS id,
    TRY_CAST(json_extract_string(f, '$.properties.rate') AS INTEGER) AS rate,
    [nullif(json_extract_string(f, '$.properties.name'), ''), json_extract_string(f, '$.properties.rate'),
     json_extract_string(f, '$.properties.kinds'), json_extract_string(f, '$.geometry.coordinates')] AS v
  FROM feats WHERE json_extract_string(f, '$.properties.xid') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_key, load_id, json_extract_string(f, '$.properties.xid') ORDER BY k) = 1
), pairs AS (
  SELECT file_key, load_id, previous_load_id, city FROM loads WHERE previous_load_id IS NOT NULL
), later AS (SELECT p.*, id, rate, v FROM pairs p JOIN places USING (file_key, load_id)
), earlier AS (SELECT p.*, id, rate, v FROM pairs p JOIN places o ON o.file_key = p.file_key AND o.load_id = p.previous_load_id)
SELECT file_key, load_id, id, previous_load_id, coalesce(n.city, o.city) AS city,
  CASE WHEN o.v IS NULL THEN 'added' WHEN n.v IS NULL THEN 'removed' ELSE 'changed' END AS change, o.rate AS old_rate, n.rate AS new_rate
FROM later n FULL JOIN earlier o USING (file_key, load_id, id, previous_load_id)
WHERE n.v IS DISTINCT FROM o.v
"""


def _gold_check(name: str, table: str, key: str) -> str:
    return f"""
SELECT '{name}' AS table_name, count(*) AS row_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM ({table}))) AS duplicate_rows,
  count(*) FILTER (WHERE city IS NULL OR city NOT IN (SELECT {slug('city')} FROM ({_TOP50}))) AS orphan_rows,
  (SELECT count(DISTINCT {slug('city')}) FROM ({_TOP50})) - count(DISTINCT city)
    FILTER (WHERE city IN (SELECT {slug('city')} FROM ({_TOP50}))) AS missing_cities
FROM ({table})
"""


GOLD_STAR_SCHEMA_CHECK = " UNION ALL ".join(
    _gold_check(name, table, key)
    for name, table, key in (
        ("dim_city", f"SELECT {slug('city')} AS city FROM ({_TOP50})", "city"),
        ("fact_weather_monthly_by_year", FACT_WEATHER_MONTHLY_BY_YEAR, "city, month_year"),
        ("fact_weather_l3y_avg", FACT_WEATHER_L3Y_AVG, "city, month"),
        ("fact_city_attractions", FACT_CITY_ATTRACTIONS, "city, name"),
        ("fact_city_activities_by_category", FACT_CITY_ACTIVITIES_BY_CATEGORY, "city, name, kind"),
        ("fact_activity_counts", FACT_ACTIVITY_COUNTS, "city, kind"),
    )
)

BY_QUERY |= {
    "poi_load_changes": POI_LOAD_CHANGES,
    "gold_star_schema_check": GOLD_STAR_SCHEMA_CHECK,
    "weather_request_locations": WEATHER_REQUEST_LOCATIONS,
    "weather_repair_requests": WEATHER_REPAIR_REQUESTS,
}

_CLIMATE_MEASURES = ("avg_temperature_celsius", "avg_daily_sunshine_hours", "avg_daily_rainfall_mm", "avg_peak_uv_index")


def similar_cities_sql(seasonal: str, n: int = 5) -> str:
    """Every city against every other, from the SQL of the seasonal weather fact."""
    known = " AND ".join(f"{m} IS NOT NULL" for m in _CLIMATE_MEASURES)
    squares = " + ".join(f"CASE WHEN s.{m} < 1e-9 THEN 0 ELSE pow((a.{m} - b.{m}) / s.{m}, 2) END" for m in _CLIMATE_MEASURES)
    return f"""
WITH complete AS MATERIALIZED (
  SELECT * FROM ({seasonal}) QUALIFY count(*) FILTER (WHERE {known}) OVER (PARTITION BY city) = 12
), s AS (SELECT {", ".join(f"stddev_pop({m}) AS {m}" for m in _CLIMATE_MEASURES)} FROM complete),
pairs AS (
  SELECT a.city, b.city AS similar_city, sqrt(sum({squares})) AS distance
  FROM complete a JOIN complete b ON a.month = b.month AND a.city <> b.city CROSS JOIN s
  GROUP BY a.city, b.city
)
SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY round(distance, 9), similar_city) AS INTEGER) AS rank, similar_city, distance
FROM pairs QUALIFY rank <= {n}"""


BY_QUERY["similar_climate_cities"] = similar_cities_sql(FACT_WEATHER_L3Y_AVG)

"""Scalar column expressions: slugs, object keys, calendar parts and tag lists.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve top-level place categories of the POI service's kind hierarchy.
# "accomodations" is spelt with one "m", exactly as the service and the facts spell it.
TOP_LEVEL_KINDS = (
    "tourist_facilities",
    "sport",
    "religion",
    "other",
    "natural",
    "industrial_facilities",
    "historic",
    "cultural",
    "architecture",
    "amusements",
    "adult",
    "accomodations",
)

# Hourly variables requested from the weather service, in request order.
HOURLY_VARIABLES = ("temperature_2m", "rain", "uv_index", "sunshine_duration")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def city_slug(c: Column | str) -> Column:
    """Display name to slug: each space becomes '_', then lower case.

    No trimming; accents and punctuation stay, so 'São Paulo' -> 'são_paulo'.
    """
    return F.lower(F.replace(_col(c), F.lit(" "), F.lit("_")))


def is_json_key(key: Column | str) -> Column:
    """True when an object key ends in '.json' (case-sensitive)."""
    return _col(key).endswith(".json")


def city_from_key(key: Column | str) -> Column:
    """The city slug: third '/'-separated segment of a bronze object key."""
    return F.get(F.split(_col(key), "/", -1), 2)


def batch_from_key(key: Column | str) -> Column:
    """The batch label: file name after '<city>_' and without '.json'.

    'bronze/weather/rome/rome_2024-01.json' -> '2024-01'. NULL when the key does not
    have that shape.
    """
    k = _col(key)
    name = F.substring_index(k, "/", -1)
    prefix = F.concat(city_from_key(k), F.lit("_"))
    stem = F.when(name.endswith(".json"), F.substring(name, F.lit(1), F.length(name) - F.lit(5)))
    return F.when(stem.startswith(prefix), F.substring(stem, F.length(prefix) + F.lit(1), F.lit(1 << 30)))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Date, month (1-12) and 'MM_yyyy' label of a timestamp, with no zone shift."""
    t = _col(ts)
    d = F.to_date(t)
    return {"date": d, "month": F.month(d), "month_year": F.date_format(d, "MM_yyyy")}


def seconds_to_hours(c: Column | str) -> Column:
    """Seconds to hours, unrounded."""
    return _col(c) / F.lit(3600.0)


def previous_month_bounds(d: Column | str) -> tuple[Column, Column]:
    """First and last day of the calendar month before a date."""
    first = F.trunc(F.add_months(_col(d), -1), "MM")
    return first, F.last_day(first)


def years_before(d: Column | str, years: int = 3) -> Column:
    """Subtract calendar years; 29 February becomes 28 February."""
    return F.add_months(_col(d), -12 * years)


def geo_cell(lat: Column | str, lon: Column | str, decimals: int = 3) -> tuple[Column, Column]:
    """Coordinates rounded half away from zero on their decimal value.

    Going through DECIMAL keeps 2.0035 -> 2.004, which rounding the binary double
    would not guarantee.
    """
    def r(c: Column) -> Column:
        # Wide enough for every digit of a coordinate, so it is rounded only once.
        return F.round(c.cast("decimal(38,30)"), decimals)

    return r(_col(lat)), r(_col(lon))


def split_tags(c: Column | str) -> Column:
    """Comma-separated tag list to an array of trimmed tags; empty tokens stay ''."""
    return F.transform(F.split(_col(c), ",", -1), lambda x: F.trim(x))


def top_level_tags(c: Column | str, kinds=TOP_LEVEL_KINDS) -> Column:
    """The tags of a list that are top-level categories, repeats kept, in order."""
    allowed = F.array(*[F.lit(k) for k in kinds])
    return F.filter(split_tags(c), lambda x: F.array_contains(allowed, x))


def bronze_key(dataset: str, slug: Column | str, batch: Column | str) -> Column:
    """Object key 'bronze/<dataset>/<slug>/<slug>_<batch>.json'."""
    s = _col(slug)
    return F.format_string(f"bronze/{dataset}/%s/%s_%s.json", s, s, _col(batch))


def one_json_value(body: Column | str) -> Column:
    """True when the text is one whole JSON value: not cut, and nothing follows it."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), _col(body), F.lit("]"))) == 1, F.lit(False))


def json_object_fields(body: Column | str) -> Column:
    """The keys of a text that is one JSON object and nothing else; otherwise NULL."""
    return F.when(one_json_value(body), F.json_object_keys(_col(body)))


def json_payload(c: Column | str, schema) -> Column:
    """Parse a JSON payload column into a struct of `schema`; malformed text gives NULL fields."""
    return F.from_json(_col(c), schema, {"mode": "PERMISSIVE"})


def to_payload(c: Column | str) -> Column:
    """Serialise a struct or map column back to JSON text."""
    return F.to_json(_col(c))

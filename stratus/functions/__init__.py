"""Column expressions shared by the operators."""

from stratus.functions.columns import (
    TOP_LEVEL_KINDS,
    batch_from_key,
    bronze_key,
    calendar_parts,
    city_from_key,
    city_slug,
    geo_cell,
    is_json_key,
    json_payload,
    previous_month_bounds,
    seconds_to_hours,
    split_tags,
    to_payload,
    top_level_tags,
    years_before,
)

__all__ = [
    "TOP_LEVEL_KINDS",
    "batch_from_key",
    "bronze_key",
    "calendar_parts",
    "city_from_key",
    "city_slug",
    "geo_cell",
    "is_json_key",
    "json_payload",
    "previous_month_bounds",
    "seconds_to_hours",
    "split_tags",
    "to_payload",
    "top_level_tags",
    "years_before",
]

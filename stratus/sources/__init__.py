"""Readers and writers: warehouse tables, landed documents, CSV and snapshots."""

from stratus.sources.documents import (
    parse_poi_documents,
    parse_weather_documents,
    poi_quarantine,
    weather_quarantine,
)
from stratus.sources.releases import Release, land_reference_table, publish, read_release, replace_table
from stratus.sources.tables import drop_copies, read_table, scratch_dir, spread_rows

__all__ = [
    "Release",
    "drop_copies",
    "land_reference_table",
    "parse_poi_documents",
    "parse_weather_documents",
    "poi_quarantine",
    "publish",
    "read_release",
    "read_table",
    "replace_table",
    "scratch_dir",
    "spread_rows",
    "weather_quarantine",
]

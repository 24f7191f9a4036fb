"""Incremental refresh of the silver tables with Structured Streaming."""

from stratus.streaming.refresh import refresh_pois, refresh_weather, upsert_daily

__all__ = ["refresh_pois", "refresh_weather", "upsert_daily"]

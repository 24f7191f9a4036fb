"""Each job against its reference SQL, on the small scale and on the odd-row tables."""

import pytest

from stratus.plans import city_jobs, ingest_jobs, place_jobs, runs, weather_jobs
from stratus.plans.reference_sql import BY_QUERY
from tests.compare import assert_same_rows, assert_same_types
from tests.conftest import data_dir

JOBS = {
    "weather_quarantine": weather_jobs.weather_quarantine,
    "weather_hourly_silver": weather_jobs.weather_hourly_silver,
    "weather_silver_daily": weather_jobs.weather_silver_daily,
    "fact_weather_monthly_by_year": weather_jobs.fact_weather_monthly_by_year,
    "fact_weather_l3y_avg": weather_jobs.fact_weather_l3y_avg,
    "heat_days_monthly": weather_jobs.heat_days_monthly,
    "weather_data_completeness": weather_jobs.weather_data_completeness,
    "hottest_day_per_city": weather_jobs.hottest_day_per_city,
    "longest_dry_spell": weather_jobs.longest_dry_spell,
    "rolling_7day_temperature": weather_jobs.rolling_7day_temperature,
    "poi_quarantine": place_jobs.poi_quarantine,
    "activities_silver": place_jobs.activities_silver,
    "fact_city_attractions": place_jobs.fact_city_attractions,
    "fact_city_activities_by_category": place_jobs.fact_city_activities_by_category,
    "fact_activity_counts": place_jobs.fact_activity_counts,
    "uncategorized_kinds": place_jobs.uncategorized_kinds,
    "attractions_without_category": place_jobs.attractions_without_category,
    "build_dim_city": city_jobs.build_dim_city,
    "geocode_lookup": city_jobs.geocode_lookup,
    "geocode_misses": city_jobs.geocode_misses,
    "pois_within_radius": place_jobs.pois_within_radius,
    "catalog_category_counts_within_radius": place_jobs.catalog_category_counts_within_radius,
    "nearest_top_city": city_jobs.nearest_top_city,
    "duplicate_city_names": city_jobs.duplicate_city_names,
    "distinct_country_count": city_jobs.distinct_country_count,
    "country_values": city_jobs.country_values,
    "top_cities_per_country": city_jobs.top_cities_per_country,
    "gazetteer_ambiguity": city_jobs.gazetteer_ambiguity,
    "dim_city_slug_collisions": city_jobs.dim_city_slug_collisions,
    "uv_risk_days_monthly": weather_jobs.uv_risk_days_monthly,
    "diurnal_range_monthly": weather_jobs.diurnal_range_monthly,
    "city_month_temperature_anomaly": weather_jobs.city_month_temperature_anomaly,
    "wettest_months_top3": weather_jobs.wettest_months_top3,
    "sunniest_cities_by_month": weather_jobs.sunniest_cities_by_month,
    "similar_climate_cities": weather_jobs.similar_climate_cities,
    "year_over_year_temperature": weather_jobs.year_over_year_temperature,
    "monthly_temperature_pivot": weather_jobs.monthly_temperature_pivot,
    "sunshine_rain_correlation": weather_jobs.sunshine_rain_correlation,
    "weather_facts_with_city": weather_jobs.weather_facts_with_city,
    "country_weather_monthly": weather_jobs.country_weather_monthly,
    "weather_monthly_mean_extremes": weather_jobs.weather_monthly_mean_extremes,
    "weather_time_coverage": weather_jobs.weather_time_coverage,
    "hourly_missing_values": weather_jobs.hourly_missing_values,
    "repeated_hours_per_file": weather_jobs.repeated_hours_per_file,
    "overlapping_day_audit": weather_jobs.overlapping_day_audit,
    "weather_load_audit": weather_jobs.weather_load_audit,
    "weather_units": weather_jobs.weather_units,
    "kind_value_counts": place_jobs.kind_value_counts,
    "category_share_by_city": place_jobs.category_share_by_city,
    "top_rated_attraction_per_city": place_jobs.top_rated_attraction_per_city,
    "preview_top_attractions": place_jobs.preview_top_attractions,
    "attractions_key_uniqueness": place_jobs.attractions_key_uniqueness,
    "attractions_per_country": place_jobs.attractions_per_country,
    "kind_cooccurrence": place_jobs.kind_cooccurrence,
    "poi_load_history": place_jobs.poi_load_history,
    "geocode_first_result": city_jobs.geocode_first_result,
    "cities_null_counts": city_jobs.cities_null_counts,
    "cities_in_country": city_jobs.cities_in_country,
    "weather_monthly_load_requests": ingest_jobs.weather_monthly_load_requests,
    "poi_search_requests": ingest_jobs.poi_search_requests,
    "geocode_drift": city_jobs.geocode_drift,
    "silver_weather_describe": weather_jobs.silver_weather_describe,
    "gold_weather_describe": weather_jobs.gold_weather_describe,
    "weather_batch_catalog": weather_jobs.weather_batch_catalog,
    "land_weather_payloads": ingest_jobs.land_weather_payloads,
    "land_cities_bronze": city_jobs.land_cities_bronze,
    "weather_backfill_requests": ingest_jobs.weather_backfill_requests,
    "poi_document_summary": place_jobs.poi_document_summary,
    "weather_document_summary": weather_jobs.weather_document_summary,
    "poi_dedup_removed": place_jobs.poi_dedup_removed,
    "weather_silver_upsert": weather_jobs.weather_silver_upsert,
    "incremental_weather_refresh": runs.incremental_weather_refresh,
    "incremental_poi_refresh": runs.incremental_poi_refresh,
    "city_travel_profile": place_jobs.city_travel_profile,
    "cities_profile_shape": city_jobs.cities_profile_shape,
    "publish_gold_tables": runs.publish_gold_tables,
    "silver_cities_describe": city_jobs.silver_cities_describe,
    "silver_activities_describe": place_jobs.silver_activities_describe,
    "silver_activities_duplicate_names": place_jobs.silver_activities_duplicate_names,
    "poi_search_catalog_agreement": place_jobs.poi_search_catalog_agreement,
    "weather_daily_all_loads": weather_jobs.weather_daily_all_loads,
    "weather_request_locations": ingest_jobs.weather_request_locations,
    "weather_repair_requests": ingest_jobs.weather_repair_requests,
    "poi_load_changes": place_jobs.poi_load_changes,
    "gold_star_schema_check": runs.gold_star_schema_check,
    "attraction_rating_distribution": place_jobs.attraction_rating_distribution,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, scale):
    root = data_dir() / scale
    assert_same_rows(JOBS[name](spark, str(root)), root, BY_QUERY[name])


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_types_match_reference_sql(spark, name):
    root = data_dir() / "sf0.01"
    assert_same_types(JOBS[name](spark, str(root)), root, BY_QUERY[name])

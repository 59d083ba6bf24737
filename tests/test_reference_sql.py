"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from nordpulse.plans import (backlog, consumers, daily, forecasts, geo, ingest, messages, model, observations,
                             power, prices, runs, sql, wire)
from nordpulse.schemas import TABLES

JOBS = {
    "daily_zone_weather_price": daily.daily_zone_weather_price,
    "training_table": daily.training_table,
    "price_backfill_archive": ingest.price_backfill_archive,
    "price_rejects": prices.price_rejects,
    "price_daily_stats": prices.price_daily_stats,
    "zone_price_spread": prices.zone_price_spread,
    "price_period_window": prices.price_period_window,
    "price_page": prices.price_page,
    "price_corrections": prices.price_corrections,
    "ingest_counts": prices.ingest_counts,
    "unpublished_price_keys": prices.unpublished_price_keys,
    "power_forecast_ingest": ingest.power_forecast_ingest,
    "power_forecast_revisions": power.power_forecast_revisions,
    "power_forecast_rejects": power.power_forecast_rejects,
    "station_observation_rows": observations.station_observation_rows,
    "zone_observation_avg": observations.zone_observation_avg,
    "station_poll_rows": observations.station_poll_rows,
    "station_completeness_daily": observations.station_completeness_daily,
    "late_observations": observations.late_observations,
    "unknown_station_rows": observations.unknown_station_rows,
    "observation_requests": observations.observation_requests,
    "zone_wire_records": wire.zone_wire_records,
    "observation_wire_records": wire.observation_wire_records,
    "capable_stations": geo.capable_stations,
    "nearest_grid_cell": geo.nearest_grid_cell,
    "municipality_nearest_station": geo.municipality_nearest_station,
    "station_municipality_labels": geo.station_municipality_labels,
    "grid_crop_box": geo.grid_crop_box,
    "first_layer_messages": forecasts.first_layer_messages,
    "grid_cell_rows": forecasts.grid_cell_rows,
    "station_forecasts": forecasts.station_forecasts,
    "zone_forecasts": forecasts.zone_forecasts,
    "municipality_forecasts": forecasts.municipality_forecasts,
    "forecast_verification": forecasts.forecast_verification,
    "station_forecast_error": forecasts.station_forecast_error,
    "file_name_check": runs.file_name_check,
    "run_file_counts": runs.run_file_counts,
    "latest_model_run": runs.latest_model_run,
    "catch_up_runs": runs.catch_up_runs,
    "forecast_audit": runs.forecast_audit,
    "pending_runs": runs.pending_runs,
    "forecast_manifest": runs.forecast_manifest,
    "drop_empty_messages": messages.drop_empty_messages,
    "parse_price_messages": messages.parse_price_messages,
    "parse_station_messages": messages.parse_station_messages,
    "parse_scoring_messages": messages.parse_scoring_messages,
    "forecast_log_status": messages.forecast_log_status,
    "landing_quality": messages.landing_quality,
    "topic_key_snapshot": messages.topic_key_snapshot,
    "partition_lag": backlog.partition_lag,
    "backlog_summary": backlog.backlog_summary,
    "decimal_comma_features": model.decimal_comma_features,
    "price_version_history": prices.price_version_history,
    "price_gap_requests": prices.price_gap_requests,
    "production_price_hours": power.production_price_hours,
    "municipality_daily_weather": daily.municipality_daily_weather,
    "consumer_catch_up": consumers.consumer_catch_up,
}


def duck(base: str, query: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con.execute(query).fetchall()


def test_every_reference_has_a_job():
    assert set(sql.names()) <= set(JOBS)

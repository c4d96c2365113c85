"""Registry of the library's jobs and queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripclock.models import store
from tripclock.plans import (
    accuracy,
    analytics,
    exploration,
    full_run,
    incremental,
    ingest,
    linear_models,
    model_studies,
    monitoring,
    quality,
    scoring,
    silver,
    stored_reports,
    training,
    training_data,
)
from tripclock.sources import jdbc, tables
from tripclock.streaming import drift_watch, live, reports, service, trips

Query = Callable[[SparkSession, str], DataFrame]

JOBS = (
    full_run.ingest_and_train,
    live.run_service,
    ingest.ingest_trips,
    ingest.ingest_layouts,
    quality.profile_table,
    silver.build_silver,
    silver.build_imputed_silver,
    silver.quarantine_trips,
    silver.publish_stratified_copy,
    jdbc.export_to_database,
    incremental.start_monthly_silver,
    incremental.load_deliveries,
    incremental.merge_deliveries,
    analytics.publish_reports,
    stored_reports.start_reports,
    stored_reports.update_reports,
    exploration.explore_silver,
    training_data.build_training_table,
    training_data.split_trips,
    training.train_served_model,
    training.train_scaled_model,
    linear_models.train_linear_model,
    training.retrain_model,
    model_studies.tune_trees,
    store.import_model,
    store.export_model,
    store.describe_models,
    store.serve_version,
    scoring.estimate_trip,
    scoring.score_request_table,
    scoring.score_trip_table,
    scoring.score_in_shadow,
    scoring.sort_request_bodies,
    scoring.import_prediction_log,
    accuracy.measure_predictions,
    tables.show_table,
    tables.compact_table,
    trips.start_silver_stream,
    trips.start_dedupe_stream,
    reports.start_hourly_report,
    reports.start_payment_report,
    reports.start_delivery_report,
    reports.start_prediction_monitor,
    live.start_service_report,
    service.start_scoring,
    service.start_service,
    drift_watch.start_drift_watch,
)

_QUERY_MODULES = (
    ingest,
    quality,
    silver,
    incremental,
    stored_reports,
    analytics,
    exploration,
    training_data,
    linear_models,
    training,
    model_studies,
    full_run,
    scoring,
    monitoring,
    accuracy,
    trips,
    reports,
    service,
    drift_watch,
    live,
)


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_parameters = list(signature.parameters) == ["spark", "data_dir"]
    return has_query_parameters and signature.return_annotation is DataFrame


# Every function defined in those modules that takes (spark, data_dir) and returns a DataFrame.
QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if inspect.getmodule(function) is module and _is_query(function)
}


def get_equivalent_sql(name: str) -> str | None:
    """Return the DuckDB SQL equivalent of a query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)

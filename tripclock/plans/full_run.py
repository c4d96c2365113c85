"""Resumable end-to-end pipeline: ingestion, silver build and model training."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tripclock.errors import TripclockError
from tripclock.plans.ingest import ingest_trips
from tripclock.plans.silver import build_silver
from tripclock.plans.training import train_served_model
from tripclock.session import new_workspace_path, create_small_df
from tripclock.sources.files import StoredState
from tripclock.sources.inputs import RawTablePaths

log = logging.getLogger(__name__)

_FACTS = {
    "bronze_rows": "long",
    "silver_rows": "long",
    "serving_rows": "long",
    "train_rows": "long",
    "test_rows": "long",
    "rmse": "double",
    "r2": "double",
}


def ingest_and_train(
    spark: SparkSession, source_path: str, root: str, run_name: str
) -> dict:
    """Ingest raw trips, build the silver and serving tables, and train the served model.

    Outputs are written under ``root``, and each completed stage is checkpointed by ``run_name``.
    A failure aborts the run; rerunning with the same name resumes at the first incomplete stage.
    A new name runs all stages.
    """
    bronze_path = f"{root}/bronze"
    silver_path = f"{root}/silver"
    stages = {
        "ingest": lambda: ingest_trips(spark, source_path, bronze_path),
        "silver": lambda: build_silver(
            spark, bronze_path, silver_path, f"{root}/serving"
        ),
        "training": lambda: train_served_model(spark, silver_path, f"{root}/models"),
    }
    checkpoint = StoredState(spark, f"{root}/runs/{run_name}")
    if checkpoint.state.get("source", source_path) != source_path:
        raise TripclockError(
            f"Run {run_name} was started on {checkpoint.state['source']}"
        )
    completed = checkpoint.state.get("finished", {})
    for stage_name, run_stage in stages.items():
        if stage_name not in completed:
            completed = completed | {stage_name: run_stage()}
            checkpoint.commit({"source": source_path, "finished": completed})
        log.info("Run %s, stage %s: %s", run_name, stage_name, completed[stage_name])
    return {
        metric: value
        for metrics in completed.values()
        for metric, value in metrics.items()
    }


def etl_train_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline and return one row with per-stage row counts and model test metrics."""
    metrics = ingest_and_train(
        spark, RawTablePaths(data_dir).trips, new_workspace_path(spark), "first"
    )
    ddl = ", ".join(f"{name} {data_type}" for name, data_type in _FACTS.items())
    return create_small_df(spark, [[metrics[name] for name in _FACTS]], ddl)

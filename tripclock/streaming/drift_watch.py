"""Monitor incoming trips and requests for drift, and retrain when it is detected."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    greatest,
    lit,
    rint,
    sqrt,
    substring_index,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from tripclock.models.features import held_out_rows
from tripclock.models.model import DurationModel
from tripclock.models.promotion import promote_if_better, refit
from tripclock.models.store import ModelStore, ServedModel
from tripclock.operators.drift import compare_distributions
from tripclock.operators.quantiles import count_column_values
from tripclock.operators.requests import prepare_scorable_rows
from tripclock.operators.sampling import split_at_time_midpoint
from tripclock.plans.scoring import bootstrap_model_store
from tripclock.plans.training import retraining_examples
from tripclock.schemas import DELIVERIES, DURATION, REQUESTS
from tripclock.session import reliable_checkpoint, new_workspace_path
from tripclock.sources.inputs import (
    RawTablePaths,
    read_raw_deliveries,
    read_raw_requests,
    read_parquet_stream,
    read_trips,
)
from tripclock.sources.tables import BatchId, Table, read_table
from tripclock.streaming.service import start_scoring
from tripclock.streaming.sinks import start_foreach_batch

# Calendar features are not monitored: a single batch is not representative of a full year.
WATCHED = ("trip_distance", "passenger_count", "payment_type")
# Actual / predicted duration. Detects traffic changes even when feature distributions are stable.
RATIO = "duration_ratio"
# Drift requires a Kolmogorov-Smirnov distance above this minimum and significant at this level.
MIN_DISTANCE = 0.05
FALSE_ALARM_RATE = 0.001


class DriftMonitor:
    """Compares each micro-batch with the served model's baseline and retrains on drift.

    Its directory holds ``trips``, the ingested examples; ``baseline``, the served model's reference
    distributions; and ``findings``, one row per micro-batch, feed and signal. Requests are compared
    with the baseline until request drift leads to a promotion. That batch's distributions, stored
    in ``usual_requests``, then become the request baseline, so each shift raises only one alert.

    A candidate is saved with the ID of the batch that triggered it. If that batch is replayed after
    a restart, it is checked against the same model as before and the saved evaluation is reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        history_path: str,
        model_path: str,
        watch_path: str,
        min_new_trips: int,
    ):
        self._spark = spark
        self._model_path = model_path
        self._path = watch_path
        self._min_new_trips = min_new_trips
        self._served = ServedModel(spark, model_path)
        self._history = retraining_examples(read_trips(spark, history_path))

    def check(self, batch_df: DataFrame, batch: BatchId) -> None:
        """Store the batch's trips, measure drift, retrain if needed and record the findings."""
        findings = self._table("findings")
        if findings.has(batch):
            return
        notes = {
            "retraining_due": False,
            "retrained_at": -1,
            "usual_since": None,
        } | findings.notes
        store = ModelStore(self._spark, self._model_path)
        candidate_metrics = _find_candidate_metrics(store, batch)
        self._served.refresh()
        current = (
            store.load(candidate_metrics["challenged"])
            if candidate_metrics
            else self._served.model
        )

        batch_number = lit(batch.number).cast("long")
        trips, requests = (
            batch_df.filter(col("feed") == feed) for feed in ("trips", "requests")
        )
        examples = trips.drop("feed").withColumn("batch", batch_number)
        stored_trips = self._table("trips").append(examples, batch=batch).read()
        baseline = request_baseline = self._baseline(
            store, current, stored_trips.filter(col("batch") < batch_number)
        )
        if notes["usual_since"] is not None:
            request_baseline = self._table("usual_requests").read()
            request_baseline = request_baseline.filter(
                col("batch") == notes["usual_since"]
            ).drop("batch")
        request_counts = count_column_values(requests, WATCHED)
        signals = reliable_checkpoint(
            self._measure(
                baseline,
                request_baseline,
                _count_monitored_values(current, trips),
                request_counts,
            )
        )
        drifted_feeds = {row.feed for row in signals.filter("drifted").collect()}

        notes["retraining_due"] |= bool(drifted_feeds)
        new_trips = stored_trips.filter(col("batch") > notes["retrained_at"])
        if (
            not candidate_metrics
            and notes["retraining_due"]
            and new_trips.count() >= self._min_new_trips
        ):
            candidate = refit(current, self._with_history(stored_trips))
            candidate = replace(
                candidate, metrics=candidate.metrics | {"drift_batch": list(batch)}
            )
            candidate_metrics = promote_if_better(store, current, candidate, new_trips)[
                1
            ].metrics
        action = "waiting for trips" if notes["retraining_due"] else "none"
        rmse_values = (None, None)
        if candidate_metrics:
            rmse_values = (
                store.entry(current.version)["metrics"]["new_rmse"],
                candidate_metrics["new_rmse"],
            )
            action = "kept current" if store.served == current.version else "promoted"
            notes |= {"retraining_due": False, "retrained_at": batch.number}
        if action == "promoted" and "requests" in drifted_feeds:
            self._table("usual_requests").append(
                request_counts.withColumn("batch", batch_number), batch=batch
            )
            notes["usual_since"] = batch.number
        batch_findings = signals.select(
            batch_number.alias("batch"),
            "*",
            lit(current.version).alias("checked_version"),
            lit(action).alias("action"),
            lit(rmse_values[0]).cast("double").alias("current_rmse"),
            lit(rmse_values[1]).cast("double").alias("candidate_rmse"),
            lit(store.served).alias("served_version"),
        )
        findings.append(batch_findings, batch=batch, notes=notes)

    @staticmethod
    def _measure(
        trip_baseline: DataFrame,
        request_baseline: DataFrame,
        trip_counts: DataFrame,
        request_counts: DataFrame,
    ) -> DataFrame:
        """Compute drift metrics from value counts, with one row per feed and non-empty signal."""

        def add_feed_prefix(feed: str, counts: DataFrame) -> DataFrame:
            return counts.withColumn(
                "column_name", concat(lit(f"{feed}."), "column_name")
            )

        comparison_df = compare_distributions(
            add_feed_prefix("trips", trip_baseline).union(
                add_feed_prefix("requests", request_baseline)
            ),
            add_feed_prefix("trips", trip_counts).union(
                add_feed_prefix("requests", request_counts)
            ),
        )
        inverse_size_sum = sum(
            try_divide(lit(1), size_col)
            for size_col in ("expected_values", "observed_values")
        )
        critical_value = sqrt(inverse_size_sum * -math.log(FALSE_ALARM_RATE / 2) / 2)
        threshold = greatest(critical_value, lit(MIN_DISTANCE))
        return comparison_df.filter(col("ks_distance").isNotNull()).select(
            substring_index("column_name", ".", 1).alias("feed"),
            substring_index("column_name", ".", -1).alias("signal"),
            "observed_values",
            "ks_distance",
            threshold.alias("threshold"),
            (col("ks_distance") > threshold).alias("drifted"),
        )

    def _baseline(
        self, store: ModelStore, model: DurationModel, prior_trips: DataFrame
    ) -> DataFrame:
        """Return the signals' value counts over held-out trips, computed once per served model."""
        baseline = self._table("baseline")
        model_id = store.entry(model.version)["folder"]
        if baseline.notes.get("model") != model_id:
            counts = _count_monitored_values(
                model, held_out_rows(self._with_history(prior_trips))
            )
            baseline.replace(counts, notes={"model": model_id})
        return baseline.read()

    def _with_history(self, stored_trips: DataFrame) -> DataFrame:
        return self._history.unionByName(stored_trips.drop("batch"))

    def _table(self, name: str) -> Table:
        return Table(self._spark, f"{self._path}/{name}")


def _count_monitored_values(model: DurationModel, trips: DataFrame) -> DataFrame:
    ratio = rint(try_divide(DURATION, "prediction") * 100) / 100
    return count_column_values(
        model.predict(trips).withColumn(RATIO, ratio), (*WATCHED, RATIO)
    )


def _find_candidate_metrics(store: ModelStore, batch: BatchId) -> dict | None:
    """Return the metrics of the candidate already trained for this batch, if any."""
    saved_metrics = (entry["metrics"] for entry in store.versions.values())
    return next(
        (
            metrics
            for metrics in saved_metrics
            if metrics.get("drift_batch") == list(batch)
        ),
        None,
    )


def start_drift_watch(
    spark: SparkSession,
    deliveries_path: str,
    requests_path: str,
    history_path: str,
    model_path: str,
    watch_path: str,
    *,
    every: str | None = None,
    min_new_trips: int = 1,
) -> StreamingQuery:
    """Retrain when incoming trips or requests drift, and promote the candidate if it is better.

    ``history_path`` holds the trips used to train the initial model. Both feeds share one stream
    so the model store has a single writer. By default, drift triggers retraining as soon as one
    new trip is available; increase ``min_new_trips`` to retrain less often.
    """
    monitor = DriftMonitor(spark, history_path, model_path, watch_path, min_new_trips)
    checkpoint_path = f"{watch_path}/checkpoint"
    trips = retraining_examples(
        read_parquet_stream(spark, deliveries_path, DELIVERIES, checkpoint_path)
    )
    requests = prepare_scorable_rows(
        read_parquet_stream(spark, requests_path, REQUESTS, checkpoint_path)
    ).select(*WATCHED)
    combined_stream = trips.withColumn("feed", lit("trips")).unionByName(
        requests.withColumn("feed", lit("requests")), allowMissingColumns=True
    )
    return start_foreach_batch(combined_stream, monitor.check, checkpoint_path, every)


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded deliveries and requests in two halves and return the drift findings.

    One scoring stream runs throughout. ``served_predictions`` counts the requests it scored
    with each finding's ``served_version``.
    """
    model_path = bootstrap_model_store(spark, data_dir)
    workspace = new_workspace_path(spark)
    deliveries_path = f"{workspace}/deliveries"
    requests_path = f"{workspace}/requests"
    log_path = f"{workspace}/log"
    watch_path = f"{workspace}/watch"
    history_path = RawTablePaths(data_dir).trips
    replay_batches = zip(
        split_at_time_midpoint(read_raw_deliveries(spark, data_dir), "delivered_at"),
        split_at_time_midpoint(read_raw_requests(spark, data_dir), "requested_at"),
    )
    scoring_query = None
    try:
        for deliveries, requests in replay_batches:
            deliveries.write.parquet(deliveries_path, mode="append")
            requests.write.parquet(requests_path, mode="append")
            scoring_query = scoring_query or start_scoring(
                spark,
                requests_path,
                model_path,
                log_path,
                f"{workspace}/scoring",
                every="250 milliseconds",
                follow_promotions=True,
            )
            scoring_query.processAllAvailable()
            start_drift_watch(
                spark,
                deliveries_path,
                requests_path,
                history_path,
                model_path,
                watch_path,
            ).awaitTermination()
    finally:
        if scoring_query:
            scoring_query.stop()
    prediction_counts = (
        read_table(spark, log_path)
        .groupBy(col("model_version").alias("served_version"))
        .agg(count("*").alias("served_predictions"))
    )
    findings = read_table(spark, f"{watch_path}/findings")
    return (
        findings.join(prediction_counts, "served_version", "left")
        .select(*findings.columns, "served_predictions")
        .fillna(0, ["served_predictions"])
    )

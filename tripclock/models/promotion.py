"""Champion/challenger promotion: replace the served model only if a candidate outperforms it."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, sqrt

from tripclock.models.boosted import Boosting, fit_boosted
from tripclock.models.evaluation import squared_error
from tripclock.models.features import held_out_rows, training_rows
from tripclock.models.model import DurationModel
from tripclock.models.store import ModelStore

log = logging.getLogger(__name__)


def refit(model: DurationModel, trips: DataFrame) -> DurationModel:
    """Fit boosted trees on the training set of ``trips`` with the hyperparameters of ``model``."""
    return fit_boosted(training_rows(trips), Boosting.of(model))


def promote_if_better(
    store: ModelStore,
    current: DurationModel,
    candidate: DurationModel,
    new_trips: DataFrame,
) -> tuple[DurationModel, DurationModel]:
    """Save the candidate as the next version, and serve it if it outperforms the current model.

    Models are compared by RMSE on the test set of ``new_trips``. Both are returned, with that RMSE
    stored in their metrics as ``new_rmse``. The candidate's metrics also record the version it was
    compared against as ``challenged``.
    """
    scored = candidate.predict(
        current.predict(held_out_rows(new_trips), "current"), "candidate"
    )
    rmse_exprs = (sqrt(avg(squared_error(name))) for name in ("current", "candidate"))
    row_count, current_rmse, candidate_rmse = scored.agg(
        count("*"), *rmse_exprs
    ).first()

    def with_metrics(
        model: DurationModel, rmse: float | None, **metadata: str
    ) -> DurationModel:
        test_metrics = {"new_test_rows": row_count, "new_rmse": rmse}
        return replace(model, metrics=model.metrics | test_metrics | metadata)

    current = with_metrics(current, current_rmse)
    candidate = with_metrics(candidate, candidate_rmse, challenged=current.version)
    candidate = replace(candidate, version=store.next_version())
    store.add_metrics(current.version, current.metrics)
    store.save(candidate, serve=row_count > 0 and candidate_rmse < current_rmse)
    rmse_by_version = {current.version: current_rmse, candidate.version: candidate_rmse}
    log.info(
        "RMSE on %d new trips: %s; serving %s", row_count, rmse_by_version, store.served
    )
    return current, candidate

"""Brute-force, non-Spark reference implementations for queries with no SQL equivalent."""

import json
import math
import re
from decimal import Decimal

import numpy as np
import pandas as pd

from tests.support import rmse, run_duckdb_sql
from tripclock.models.features import BASIC_FEATURES
from tripclock.plans.shared_sql import MODEL_READY_TRIPS_SQL
from tripclock.plans.training_data import TRAIN_ROWS_ALL_SQL
from tripclock.schemas import REQUEST_FIELDS

USABLE_REQUESTS_SQL = """
SELECT * REPLACE (coalesce(payment_type, 1) AS payment_type) FROM eta_requests
WHERE isfinite(trip_distance) AND passenger_count IS NOT NULL AND pickuphour IS NOT NULL
    AND dayof_week IS NOT NULL AND month IS NOT NULL
"""


def table(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a SQL query, optionally parenthesised, and return the result as a pandas DataFrame."""
    return run_duckdb_sql(data_dir, sql).to_pandas()


def split_train_test(trips: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split trips into train and test sets by the ``side`` column."""
    return trips[trips.side == "train"], trips[trips.side == "test"]


def linear_model_train_test(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the train and test sets for the linear model."""
    return split_train_test(table(data_dir, MODEL_READY_TRIPS_SQL))


def serving_model_train_test(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the train and test sets for the serving model."""
    return split_train_test(table(data_dir, TRAIN_ROWS_ALL_SQL))


class LeastSquares:
    """Ordinary least squares fitted directly on the rows. Constant features get weight 0."""

    def __init__(self, training: pd.DataFrame):
        features = _features(training)
        labels = training.duration_minutes.to_numpy()
        centred = np.where(
            np.ptp(features, axis=0) > 0, features - features.mean(axis=0), 0
        )
        self.weights = np.linalg.lstsq(centred, labels - labels.mean())[0]
        self.intercept = labels.mean() - features.mean(axis=0) @ self.weights

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        """Predict the trip duration in minutes for each row."""
        return _features(df) @ self.weights + self.intercept

    def score(self, df: pd.DataFrame) -> dict:
        """Return the row count, RMSE and R2 for ``df``."""
        labels = df.duration_minutes
        test_rmse = rmse(labels, self.predict(df))
        r2 = (
            float(1 - test_rmse**2 / labels.var(ddof=0))
            if labels.nunique() > 1
            else None
        )
        return {"test_rows": len(df), "rmse": test_rmse, "r2": r2}


def _features(df: pd.DataFrame) -> np.ndarray:
    return df[list(BASIC_FEATURES)].to_numpy(float)


def validate_request_body(body: str | None) -> dict:
    """Validate a request body using Python's JSON parser and return its six fields and error."""
    null_fields = dict.fromkeys(REQUEST_FIELDS)
    try:
        parsed = json.loads(
            body,
            parse_int=Decimal,
            parse_float=Decimal,
            parse_constant=_reject_json_constant,
        )
    except (TypeError, ValueError):
        parsed = None
    if not isinstance(parsed, dict):
        return null_fields | {"error": "malformed"}
    if parsed.get("payment_type") is None:
        parsed["payment_type"] = Decimal(1)
    fields = {}
    for name in REQUEST_FIELDS:
        value = parsed.get(name)
        if isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
            value = Decimal(value)
        if not isinstance(value, Decimal) or not math.isfinite(value):
            return null_fields | {"error": name}
        if name != "trip_distance" and not (
            value == int(value) and -(2**31) <= value < 2**31
        ):
            return null_fields | {"error": name}
        fields[name] = float(value) if name == "trip_distance" else int(value)
    return fields | {"error": None}


def _reject_json_constant(token: str) -> None:
    raise ValueError(f"{token} is not JSON")


def is_within_rank_tolerance(
    values: pd.Series, estimate: float, quantile: float, relative_error: float
) -> bool:
    """Check that ``estimate`` occurs within ``relative_error * n + 1`` ranks of ``quantile``."""
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    target_rank = quantile * len(values)
    tolerance = relative_error * len(values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )

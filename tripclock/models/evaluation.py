"""Regression metrics for trip duration predictions."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, var_pop, when

from tripclock.schemas import DURATION


class Score(NamedTuple):
    """Row count and regression metrics.

    ``rmse`` requires at least one row. ``r2`` uses the mean of the evaluated rows as its baseline
    and requires at least two distinct durations. Undefined metrics are None.
    """

    rows: int = 0
    rmse: float | None = None
    r2: float | None = None

    @classmethod
    def of(
        cls, num_rows: int, mean_squared_error: float, variance: float | None
    ) -> "Score":
        """Build a score from the row count, MSE and population variance of the durations."""
        if not num_rows:
            return cls()
        r2 = 1 - mean_squared_error / variance if variance else None
        return cls(num_rows, math.sqrt(mean_squared_error), r2)


def squared_error(prediction_col: str = "prediction") -> Column:
    """Return the squared difference between the actual and predicted duration."""
    error = col(DURATION) - col(prediction_col)
    return error * error


def evaluate(predictions: DataFrame, prediction_col: str = "prediction") -> Score:
    """Compute the row count, RMSE and R2 in a single pass."""
    variance = when(F.min(DURATION) < F.max(DURATION), var_pop(DURATION))
    stats_df = predictions.agg(count("*"), avg(squared_error(prediction_col)), variance)
    return Score.of(*stats_df.first())

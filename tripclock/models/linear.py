"""Ordinary least squares with intercept, solved from moments with duration as the last column.

Spark aggregates the trips in one pass, leaving one normal equation per feature. Unlike
``LinearRegression``, this stays exact when a feature is constant (such as the month in a monthly
file), and any number of fits can share the same pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame

from tripclock.errors import TrainingError
from tripclock.functions.numbers import quoted
from tripclock.models.evaluation import Score
from tripclock.models.features import BASIC_FEATURES, TEST, TRAIN, side
from tripclock.models.model import PREDICTION_COL, DurationModel
from tripclock.operators.moments import Moments, moments_by
from tripclock.schemas import DURATION

# Relative singular value cutoff below which the standardised features are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Line:
    """A linear model of trip minutes: ``intercept`` plus a weighted sum of unscaled features."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, moments: Moments) -> "Line":
        """Fit a least-squares model from ``moments``. Constant features get weight 0."""
        weights = np.zeros(len(moments.mean) - 1)
        active = np.flatnonzero(moments.deviation[:-1] > 0)
        if active.size and moments.varies[-1]:
            scale = np.sqrt(np.diag(moments.scatter)[active])
            gram = (
                moments.scatter[np.ix_(active, active)] / np.outer(scale, scale)
            ).astype(float)
            rhs = (moments.scatter[active, -1] / scale).astype(float)
            weights[active] = (
                np.linalg.lstsq(gram, rhs, rcond=_COLLINEARITY_TOLERANCE)[0] / scale
            )
        return cls(weights, float(moments.mean[-1] - weights @ moments.mean[:-1]))

    @classmethod
    def flat(cls, moments: Moments) -> "Line":
        """Return an intercept-only baseline that predicts the mean duration."""
        return cls(np.zeros(len(moments.mean) - 1), float(moments.mean[-1]))

    def squared_error(self, moments: Moments) -> float:
        """Compute the sum of squared errors from ``moments`` as variance and bias terms."""
        coeffs = np.append(-self.weights, 1.0)
        bias = coeffs @ moments.mean - self.intercept
        return float(
            max(coeffs @ moments.scatter @ coeffs, 0.0) + moments.count * bias**2
        )

    def score(self, moments: Moments | None) -> Score:
        """Evaluate the model on ``moments``, or return an empty score if it is None."""
        return (
            score_from_sse(self.squared_error(moments), moments) if moments else Score()
        )

    def as_model(self, features: Sequence[str], metrics: dict) -> DurationModel:
        """Convert to a persistable pipeline that scores using Spark SQL code generation."""
        terms = [
            f"{weight!r}D * {quoted(f)}"
            for weight, f in zip(self.weights.tolist(), features)
        ]
        formula = " + ".join([f"{self.intercept!r}D", *terms])
        stage = SQLTransformer(
            statement=f"SELECT *, {formula} AS {PREDICTION_COL} FROM __THIS__"
        )
        return DurationModel(
            PipelineModel([stage]), tuple(features), {"kind": "linear"}, metrics=metrics
        )


def score_from_sse(sse: float, moments: Moments) -> Score:
    """Build a score from the sum of squared errors over the rows summarised by ``moments``."""
    variance = (
        float(moments.scatter[-1, -1]) / moments.count if moments.varies[-1] else None
    )
    return Score.of(moments.count, sse / moments.count, variance)


def regression_moments(
    trips: DataFrame, key: Column, features: Sequence[str] = BASIC_FEATURES
) -> dict[object, Moments]:
    """Compute moments of the features and duration, grouped by a low-cardinality key."""
    return moments_by(trips, key, (*features, DURATION))


def fit_linear(
    trips: DataFrame, features: Sequence[str] = BASIC_FEATURES
) -> DurationModel:
    """Fit on the training set of model-ready trips and evaluate on the test set, in one pass."""
    split_moments = regression_moments(trips, side(), features)
    if TRAIN not in split_moments:
        raise TrainingError("There are no training rows")
    line = Line.fit(split_moments[TRAIN])
    train_score = line.score(split_moments[TRAIN])
    test_score = line.score(split_moments.get(TEST))
    metrics = {
        "train_rows": train_score.rows,
        "train_r2": train_score.r2,
        "test_rows": test_score.rows,
        "rmse": test_score.rmse,
        "r2": test_score.r2,
    }
    return line.as_model(features, metrics)

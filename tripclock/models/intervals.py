"""Prediction intervals based on actual-to-predicted duration ratios per distance band."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, explode, get, greatest, lit, rint

from tripclock.models.model import DurationModel
from tripclock.operators.cleaning import MIN_MINUTES
from tripclock.operators.quantiles import count_values, quantile, rank_values
from tripclock.schemas import DURATION

# Short trips have larger relative errors, so each distance band (in miles) has its own interval.
BAND_LIMITS = (1, 2, 5, 10)
_ALL_BANDS = -1


def _distance_band() -> Column:
    return sum((col("trip_distance") >= limit).cast("int") for limit in BAND_LIMITS)


def _predict_clipped(model: DurationModel, trips: DataFrame) -> DataFrame:
    clipped_prediction = greatest("prediction", lit(float(MIN_MINUTES)))
    return model.predict(trips).withColumn("prediction", clipped_prediction)


@dataclass(frozen=True)
class RangeModel:
    """A model with per-distance-band multipliers for its lower and upper prediction bounds."""

    model: DurationModel
    factors: list[tuple[float, float]]

    @classmethod
    def fit(
        cls, model: DurationModel, trips: DataFrame, coverage: float = 0.9
    ) -> "RangeModel":
        """Compute exact quantiles of the actual-to-predicted ratio, to three decimals, in one scan.

        Empty bands fall back to the factors computed over all trips.
        """
        ratios = _predict_clipped(model, trips).select(
            explode(array(_distance_band(), lit(_ALL_BANDS))).alias("band"),
            (rint(1000 * col(DURATION) / col("prediction")) / 1000).alias("ratio"),
        )
        ranked = rank_values(count_values(ratios, ["band"], "ratio"), ["band"])
        tail_prob = (1 - coverage) / 2
        bounds = ranked.groupBy("band").agg(
            quantile(tail_prob), quantile(1 - tail_prob)
        )
        factors = {
            band: (min(low, 1.0), max(high, 1.0))
            for band, low, high in bounds.collect()
        }
        overall = factors.get(_ALL_BANDS, (1.0, 1.0))
        return cls(
            model, [factors.get(band, overall) for band in range(len(BAND_LIMITS) + 1)]
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add positive columns satisfying ``duration_low <= prediction <= duration_high``."""
        low, high = (
            get(lit(list(bound)), _distance_band()) for bound in zip(*self.factors)
        )
        return _predict_clipped(self.model, trips).withColumns(
            {
                "duration_low": low * col("prediction"),
                "duration_high": high * col("prediction"),
            }
        )


def evaluate_intervals(predictions: DataFrame) -> dict:
    """Return the empirical coverage and mean width of the prediction intervals."""
    low = col("duration_low")
    high = col("duration_high")
    covered = col(DURATION).between(low, high).cast("int")
    stats = predictions.agg(
        avg(covered).alias("coverage"), avg(high - low).alias("mean_width")
    )
    return stats.first().asDict()

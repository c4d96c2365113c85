"""Train Spark ML gradient-boosted trees on pre-aggregated trips.

Boosting caches its entire input and scans it once per level of every tree, or 500 times for 100
trees. Under squared error, however, trips with identical features are equivalent to a single row
labelled with their mean duration and weighted by their count. One scan therefore aggregates such
trips into *cells*, and training runs on the cells without changing any feature values. All trips in
a cell get the same prediction, so the model's exact error can also be computed from the cells.

The cell count still grows with the trip count, limited only by the precision of the distances. Long
training runs therefore aggregate again, by the bins that Spark ML would assign. This produces the
same trees and the same per-iteration error, with a row count bounded by the bin combinations.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    greatest,
    lit,
    signum,
    sqrt,
    var_pop,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tripclock.errors import TrainingError
from tripclock.functions.numbers import quoted, overflow_safe_agg
from tripclock.models.bins import (
    build_binning_stages,
    count_feature_values,
    infer_thresholds_from_counts,
    extract_tree_thresholds,
    with_ranks,
)
from tripclock.models.evaluation import Score, squared_error
from tripclock.models.features import BASIC_FEATURES, SERVED_FEATURES, TRAIN
from tripclock.models.model import PREDICTION_COL, DurationModel
from tripclock.operators.reports import average_duration
from tripclock.schemas import DURATION
from tripclock.session import cached, reliable_checkpoint

# Number of quantile bins per feature. Spark ML's default of 32 is too coarse for long trips.
MAX_BINS = 128
# Use one task per core once there are enough cells to outweigh the task overhead of each pass.
MIN_TASK_CELLS = 25_000
MAX_TASK_CELLS = 2_000_000
# Computing the bins takes extra passes and jobs, which do not pay off for shorter or smaller fits.
MIN_BINNED_PASSES = 200
MIN_BINNED_CELLS = 500_000
_FEATURES_COL = "_features"


@dataclass(frozen=True)
class Boosting:
    """Features and hyperparameters of a gradient-boosted model."""

    features: tuple[str, ...]
    trees: int = 10
    max_depth: int = 5
    step: float = 0.1
    seed: int = 42
    standardise: bool = False

    @classmethod
    def of(cls, model: DurationModel) -> "Boosting":
        """Return the settings that a boosted model was trained with."""
        settings = dict(model.settings)
        if settings.pop("kind") != "boosted":
            raise TrainingError(f"Model {model.version} is not made of boosted trees")
        return cls(model.features, **settings)


SERVED_TREES = Boosting(SERVED_FEATURES)
SCALED_TREES = Boosting(BASIC_FEATURES, trees=100, standardise=True)


@dataclass(frozen=True)
class Cells:
    """One dataset split of ``size`` trips, aggregated into ``count`` cells in ``pooled``.

    ``variance`` is the variance of the trip durations, or None if they are all equal. ``noise`` is
    the within-cell variance, which is irreducible error. Cells store all features as doubles;
    ``integers`` lists those that have an integer type in the source data.
    """

    pooled: DataFrame
    count: int = 0
    size: int = 0
    variance: float | None = None
    noise: float = 0.0
    integers: tuple[str, ...] = ()
    # The training data of each binned fit, keyed by the uid of its GBT model.
    _binned: dict[str, "Cells"] = field(default_factory=dict, init=False, compare=False)

    def fit(self, settings: Boosting) -> DurationModel:
        """Train boosted trees on the cells. Raise ``TrainingError`` if there are no rows."""
        if not self.size:
            raise TrainingError("There are no training rows")
        stages, input_cols = self._scaling(settings)
        regressor = GBTRegressor(
            featuresCol=_FEATURES_COL,
            labelCol=DURATION,
            weightCol="trips",
            predictionCol=PREDICTION_COL,
            lossType="squared",
            maxIter=settings.trees,
            maxDepth=settings.max_depth,
            stepSize=settings.step,
            seed=settings.seed,
            maxBins=MAX_BINS,
        )
        binned = None
        num_passes = settings.trees * settings.max_depth
        if num_passes < MIN_BINNED_PASSES or self.count < MIN_BINNED_CELLS:
            cells = _repartition_for_fit(
                self.pooled, self.count, _partition_key(settings.features)
            )
            train_df = PipelineModel(stages).transform(cells)
        else:
            bin_cols = [f"_bin_{name}" for name in settings.features]
            binning, binned = self._fit_bins(
                regressor, settings.features, stages, input_cols, bin_cols
            )
            train_df = _repartition_for_fit(binned.pooled, binned.count, *bin_cols)
            stages, input_cols = [*stages, *binning], bin_cols
            # A larger-than-expected sample can give a feature one or two more bins than requested.
            max_bin_count = max(map(len, binning[0].getSplitsArray())) - 1
            # Spark ML samples maxBins^2 rows to find thresholds; cover all rows to keep rare bins.
            regressor.setMaxBins(
                max(MAX_BINS, max_bin_count, math.isqrt(binned.count) + 1)
            )
        assembler = VectorAssembler(inputCols=input_cols, outputCol=_FEATURES_COL)
        gbt = regressor.fit(
            assembler.transform(train_df).select(_FEATURES_COL, DURATION, "trips")
        )
        if binned:
            self._binned[gbt.uid] = binned
        return DurationModel(
            PipelineModel([*stages, assembler, gbt]),
            settings.features,
            {"kind": "boosted"}
            | {k: v for k, v in asdict(settings).items() if k != "features"},
            metrics={"train_rows": self.size},
        )

    def score(self, model: DurationModel) -> Score:
        """Evaluate a boosted model on these trips."""
        if not self.size:
            return Score()
        sse = (
            model.predict(self.pooled)
            .agg(F.sum(squared_error() * F.col("trips")))
            .first()[0]
        )
        return Score.of(self.size, sse / self.size + self.noise, self.variance)

    def rmse_by_tree(self, model: DurationModel) -> list[float | None]:
        """Return the RMSE on these trips after each boosting iteration."""
        if not self.size:
            return [None] * model.settings["trees"]
        *preprocessing, assembler, gbt = model.pipeline.stages
        df, noise = PipelineModel(preprocessing).transform(self.pooled), self.noise
        if any(isinstance(stage, Bucketizer) for stage in preprocessing):
            bin_cols = assembler.getInputCols()
            binned = self._binned.get(gbt.uid) or self._pool_bins(df, bin_cols)
            df, noise = binned.pooled, binned.noise
        mse_by_iteration = gbt.evaluateEachIteration(assembler.transform(df), "squared")
        return [math.sqrt(mse + noise) for mse in mse_by_iteration]

    def importances(self, model: DurationModel) -> dict[str, float]:
        """Return each feature's share of the reduction in squared error on these trips.

        Spark's ensemble importances ignore the step size, overweighting every tree but the first.
        This method instead weights each tree's importances by its actual error reduction.
        """
        errors = np.array([self.variance or 0.0, *np.square(self.rmse_by_tree(model))])
        per_tree = [
            tree.featureImportances.toArray()
            for tree in model.pipeline.stages[-1].trees
        ]
        gains = np.maximum(-np.diff(errors), 0) @ np.array(per_tree)
        return dict(zip(model.features, (gains / (gains.sum() or 1)).tolist()))

    def scales(self, features: Sequence[str]) -> list[list[float | None]]:
        """Return each feature's weighted mean and sample standard deviation (None if constant).

        ``StandardScaler`` does not support weights, so it would need another scan of the trips.
        """
        fraction = F.col("trips") / self.size
        means = self.pooled.agg(
            *(F.sum(F.col(name) * fraction) for name in features)
        ).first()

        def compute_stats(name: str, mean: float) -> Column:
            value = F.col(name)
            weight = F.col("trips") / max(self.size - 1, 1)

            def stddev(scale: float) -> Column:
                return sqrt(F.sum(weight * (value / scale - mean / scale) ** 2))

            has_variance = F.min(value) < F.max(value)
            return array(
                lit(mean), when(has_variance, overflow_safe_agg(value, stddev))
            )

        return list(self.pooled.agg(*map(compute_stats, features, means)).first())

    def _scaling(self, settings: Boosting) -> tuple[list[Transformer], list[str]]:
        """Return the fitted scaling stages, if any, and the trees' input column names."""
        if not settings.standardise:
            return [], list(settings.features)
        exprs = [
            f"({col} - {mean!r}D) / {stddev!r}D" if stddev else f"{col} * 0D"
            for col, (mean, stddev) in zip(
                map(quoted, settings.features), self.scales(settings.features)
            )
        ]
        inputs = {
            f"_input_{name}": expr for name, expr in zip(settings.features, exprs)
        }
        projection = ", ".join(
            f"{expr} AS {quoted(name)}" for name, expr in inputs.items()
        )
        return [
            SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__")
        ], list(inputs)

    def _fit_bins(
        self,
        regressor: GBTRegressor,
        features: Sequence[str],
        scaling_stages: list[Transformer],
        input_cols: list[str],
        bin_cols: list[str],
    ) -> tuple[list[Transformer], "Cells"]:
        """Return stages that reproduce ``regressor``'s binning, and the cells aggregated by bin."""
        scale = PipelineModel(scaling_stages).transform
        counts = reliable_checkpoint(
            count_feature_values(scale(self.pooled), features, input_cols)
        )
        thresholds = infer_thresholds_from_counts(
            counts, self.count, regressor.getMaxBins(), self.integers
        )
        rank_cols = {
            name: f"_rank_{name}" for name in features if name not in thresholds
        }
        ranked_df = _repartition_for_fit(
            with_ranks(self.pooled, counts, rank_cols),
            self.count,
            _partition_key(features),
        )
        with cached(
            scale(ranked_df).select(*input_cols, *rank_cols.values(), DURATION, "trips")
        ) as cells:
            for name, input_col in zip(features, input_cols):
                if name in rank_cols:
                    thresholds[name] = extract_tree_thresholds(
                        regressor, cells, input_col, rank_cols[name]
                    )
            binning = build_binning_stages(
                input_cols, [thresholds[name] for name in features], bin_cols
            )
            return binning, self._pool_bins(
                PipelineModel(binning).transform(cells), bin_cols
            )

    def _pool_bins(self, cells: DataFrame, bin_cols: Sequence[str]) -> "Cells":
        """Aggregate ``cells`` to one row per combination of ``bin_cols``."""
        binned_df = reliable_checkpoint(
            cells.groupBy(*bin_cols).agg(
                _weighted_mean(F.col(DURATION)).alias(DURATION),
                F.sum("trips").alias("trips"),
                _weighted_variance(DURATION).alias("spread"),
            )
        )
        count, within_var = binned_df.agg(
            F.count("*"), _weighted_mean(F.col("spread"))
        ).first()
        return Cells(
            binned_df.drop("spread"),
            count,
            self.size,
            self.variance,
            self.noise + within_var,
        )


def choose_fit_partitions(num_cells: int, num_cores: int) -> int:
    """Return the number of partitions to use for training."""
    return max(
        min(num_cores, math.ceil(num_cells / MIN_TASK_CELLS)),
        math.ceil(num_cells / MAX_TASK_CELLS),
    )


def _repartition_for_fit(
    df: DataFrame, num_rows: int, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys`` for training on ``num_rows`` rows, and sort within partitions."""
    num_partitions = choose_fit_partitions(
        num_rows, df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def _partition_key(features: Sequence[str]) -> Column:
    """Hash the features so the fitted trees do not depend on how the input was partitioned."""
    return xxhash64(*features)


def _clip_infinity(name: str) -> Column:
    """Clip infinities, which Spark ML rejects, to the finite range; splits are unaffected."""
    value = F.col(name).cast("double")
    clipped = signum(value) * sys.float_info.max
    return when(F.abs(value) == math.inf, clipped).otherwise(value).alias(name)


def aggregate_trip_cells(
    trips: DataFrame, features: Sequence[str], split_col: Column, splits: Sequence[str]
) -> list[Cells]:
    """Aggregate trips into cells for each split in one scan. Features must not be null or NaN."""
    examples = trips.select(split_col.alias("side"), DURATION, *features)
    cells = reliable_checkpoint(
        examples.groupBy("side", *map(_clip_infinity, features)).agg(
            F.count("*").alias("trips"),
            average_duration().alias(DURATION),
            var_pop(DURATION).alias("noise"),
        )
    )
    stats_df = cells.groupBy("side").agg(
        F.count("*"),
        F.sum("trips"),
        _weighted_variance(DURATION),
        _weighted_mean(F.col("noise")),
    )
    stats = {
        name: (num_cells, num_trips, (between_var + within_var) or None, within_var)
        for name, num_cells, num_trips, between_var, within_var in stats_df.collect()
    }
    integer_cols = tuple(
        f.name for f in examples.schema if isinstance(f.dataType, IntegralType)
    )
    return [
        Cells(
            cells.filter(F.col("side") == name),
            *stats.get(name, ()),
            integers=integer_cols,
        )
        for name in splits
    ]


def _weighted_mean(value: Column) -> Column:
    """Return the mean of ``value`` across cells, weighted by trip count."""
    return F.sum(value * F.col("trips")) / F.sum("trips")


def _weighted_variance(name: str) -> Column:
    """Return the trip-weighted population variance across cells, exactly 0 if all are equal."""
    value = F.col(name)
    variance = greatest(
        _weighted_mean(value * value) - _weighted_mean(value) ** 2, lit(0.0)
    )
    return when(F.min(value) < F.max(value), variance).otherwise(0.0)


def fit_boosted(train_df: DataFrame, settings: Boosting) -> DurationModel:
    """Train a boosted model on all rows of ``train_df``. Features must not be null or NaN."""
    [cells] = aggregate_trip_cells(train_df, settings.features, lit(TRAIN), [TRAIN])
    return cells.fit(settings)

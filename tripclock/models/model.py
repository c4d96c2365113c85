"""Common wrapper for fitted trip duration models."""

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripclock.functions.numbers import column
from tripclock.schemas import require_columns

FIRST_VERSION = "v1.0"
# Prediction output column shared by all pipelines.
PREDICTION_COL = "_prediction"


@dataclass(frozen=True)
class DurationModel:
    """A standard Spark ML pipeline that predicts duration in minutes from unscaled ``features``."""

    pipeline: PipelineModel
    features: tuple[str, ...]
    settings: dict
    version: str = FIRST_VERSION
    metrics: dict = field(default_factory=dict)

    def require_features(self, df: DataFrame) -> None:
        """Raise a ``SchemaError`` listing any feature columns missing from ``df``."""
        require_columns(df, f"Input of model {self.version}", numbers=self.features)

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add predictions as ``output_col``. Feature values must not be null or NaN."""
        self.require_features(df)
        input_cols = [column(name) for name in df.columns if name != output_col]
        return self.pipeline.transform(df).select(
            *input_cols, col(PREDICTION_COL).alias(output_col)
        )

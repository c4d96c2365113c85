"""Model registry that persists versions and tracks which one is served."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripclock.errors import ModelNotLoadedError, SchemaError, TrainingError
from tripclock.models.model import PREDICTION_COL, DurationModel
from tripclock.sources.files import HadoopPath, StoredState, replace_folder


class ModelStore:
    """A registry of versions, features and metrics, with pipelines under ``path/pipelines``.

    Each pipeline is written to a new directory before it is registered, so a crash at any point
    leaves the served model intact. An instance sees a snapshot of the store taken when it was
    opened, plus its own writes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._stored = StoredState(spark, f"{path}/_state")

    @property
    def served(self) -> str | None:
        """The version used for scoring."""
        return self._stored.state.get("served")

    @property
    def versions(self) -> dict[str, dict]:
        """The folder, features, settings and metrics of every saved version."""
        return self._stored.state.get("versions", {})

    def next_version(self) -> str:
        """Return an unused version name in the sequence v1.0, v2.0, ..."""
        major = len(self.versions) + 1
        while f"v{major}.0" in self.versions:
            major += 1
        return f"v{major}.0"

    def save(
        self,
        model: DurationModel,
        *,
        serve: bool = True,
        check_on: DataFrame | None = None,
    ) -> DurationModel:
        """Save the model, overwriting any with the same version, and serve it if ``serve`` is set.

        With ``check_on``, the model is reloaded and registered only if its predictions on those
        rows match the original's. In that case the reloaded model is returned.
        """
        entry = {
            "folder": f"pipelines/{uuid.uuid4().hex}",
            "features": list(model.features),
            "settings": model.settings,
            "metrics": model.metrics,
        }
        model.pipeline.save(f"{self._path}/{entry['folder']}")
        if check_on is not None:
            predictions = model.predict(check_on)
            model = self._open(model.version, entry)
            comparison = model.predict(predictions, "reloaded")
            if comparison.filter(col("reloaded") != col("prediction")).count():
                raise TrainingError(
                    f"Model {model.version} predicts differently once reloaded"
                )
        self._commit(model.version if serve else self.served, {model.version: entry})
        return model

    def serve(self, version: str) -> None:
        """Switch scoring to a saved version, for example to roll back a promotion."""
        self._commit(version, {version: self.entry(version)})

    def add_metrics(self, version: str, metrics: dict) -> None:
        """Merge ``metrics`` into a saved version's existing metrics."""
        entry = self.entry(version)
        self._commit(
            self.served, {version: entry | {"metrics": entry["metrics"] | metrics}}
        )

    def load(self, version: str | None = None) -> DurationModel:
        """Load the given version, or the served one; raise ``ModelNotLoadedError`` if missing."""
        version = version or self.served
        return self._open(version, self.entry(version))

    def entry(self, version: str | None) -> dict:
        """Return a version's registry entry; raise ``ModelNotLoadedError`` if missing."""
        if version not in self.versions:
            requested = f"version {version}" if version else "served model"
            raise ModelNotLoadedError(
                f"Model not loaded: {self._path} has no {requested}"
            )
        return self.versions[version]

    def _open(self, version: str, entry: dict) -> DurationModel:
        pipeline = PipelineModel.load(f"{self._path}/{entry['folder']}")
        features = tuple(entry["features"])
        return DurationModel(
            pipeline, features, entry["settings"], version, entry["metrics"]
        )

    def _commit(self, served_version: str | None, entries: dict[str, dict]) -> None:
        self._stored.commit(
            {"served": served_version, "versions": self.versions | entries}
        )


class ServedModel:
    """Caches a store's served ``model`` for long-running jobs. ``identity`` is unique per save."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self.identity = None
        self.refresh()

    def refresh(self) -> None:
        """Re-read the store and reload the served model if it has changed."""
        store = ModelStore(self._spark, self._path)
        identity = store.entry(store.served)["folder"]
        if identity != self.identity:
            self.model, self.identity = store.load(), identity


def describe_models(spark: SparkSession, model_path: str) -> dict:
    """List the served version and all saved models with their features, settings and metrics."""
    store = ModelStore(spark, model_path)
    return {"served": store.served, "versions": store.versions}


def import_model(
    spark: SparkSession,
    pipeline_path: str,
    model_path: str,
    *,
    version: str = "imported",
    serve: bool = True,
) -> dict:
    """Import an externally trained Spark ML pipeline, using its assembler's inputs as features."""
    if not HadoopPath(spark, f"{pipeline_path}/metadata").exists():
        raise ModelNotLoadedError(
            f"Model not loaded: there is no pipeline at {pipeline_path}"
        )
    pipeline = PipelineModel.load(pipeline_path)
    assembler = pipeline.stages[0]
    regressor = pipeline.stages[-1]
    if not (
        isinstance(assembler, VectorAssembler)
        and isinstance(regressor, RegressionModel)
    ):
        raise SchemaError(
            f"{pipeline_path} must lead from a VectorAssembler to a regression model"
        )
    regressor.setPredictionCol(PREDICTION_COL)
    features = tuple(assembler.getInputCols())
    model = DurationModel(pipeline, features, {"kind": "imported"}, version)
    ModelStore(spark, model_path).save(model, serve=serve)
    return {"version": version, "features": list(features)}


def export_model(spark: SparkSession, model_path: str, published_path: str) -> dict:
    """Export the served model to a fixed path for applications that depend only on Spark.

    ``PipelineModel.load`` on that path returns a model that reads feature columns by name and adds
    ``prediction``. The previous export stays in place until the new one is fully written.
    """
    model = ModelStore(spark, model_path).load()
    alias = SQLTransformer(
        statement=f"SELECT *, {PREDICTION_COL} AS prediction FROM __THIS__"
    )
    replace_folder(
        spark, published_path, PipelineModel([*model.pipeline.stages, alias]).save
    )
    return {"version": model.version, "features": list(model.features)}


def serve_version(spark: SparkSession, model_path: str, version: str) -> None:
    """Set a saved version as the served model."""
    ModelStore(spark, model_path).serve(version)

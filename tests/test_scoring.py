"""Tests for the model store, the prediction log and the scoring service."""

from dataclasses import replace

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor

from tests.made_up import (
    NAN,
    to_request_body,
    make_raw_request,
    to_dataframe,
    write_parquet_file,
    make_prediction_log_row,
    make_constant_pace_model,
    make_request,
    make_valid_trips,
)
from tests.support import index_rows_by, stopped_before_commit, sorted_column_values
from tripclock.errors import (
    InvalidRequestError,
    ModelNotLoadedError,
    SchemaError,
    TripclockError,
)
from tripclock.models.store import (
    ModelStore,
    describe_models,
    export_model,
    import_model,
    serve_version,
)
from tripclock.operators.cleaning import clean_trips
from tripclock.plans import scoring
from tripclock.plans.linear_models import train_linear_model
from tripclock.schemas import PREDICTIONS, REQUEST_BODIES, REQUESTS
from tripclock.sources.tables import Table, read_table
from tripclock.streaming.service import start_scoring, start_service


@pytest.fixture
def models(spark, tmp_path) -> str:
    ModelStore(spark, f"{tmp_path}/models").save(make_constant_pace_model(3))
    return f"{tmp_path}/models"


@pytest.fixture
def log(tmp_path) -> str:
    return f"{tmp_path}/log"


def entries(spark, log_path: str, *columns: str) -> list[tuple]:
    return sorted(read_table(spark, log_path).select("id", *columns).collect())


@pytest.mark.parametrize(
    ("job", "further_arguments"),
    [
        (scoring.score_request_table, 2),
        (scoring.score_trip_table, 1),
        (start_scoring, 2),
        (start_service, 3),
    ],
)
def test_scoring_without_model_raises(spark, tmp_path, job, further_arguments):
    with pytest.raises(ModelNotLoadedError, match="Model not loaded"):
        job(spark, *(f"{tmp_path}/{index}" for index in range(2 + further_arguments)))


def test_single_trip_estimate_is_rounded_to_two_decimals(spark, models):
    response = scoring.estimate_trip(spark, models, 2.375, 1, 14, 3, 5)
    assert response == {"estimated_duration": 7.12, "model_version": "v1.0"}
    with pytest.raises(InvalidRequestError):
        scoring.estimate_trip(spark, models, NAN, 1, 14, 3, 5)


def test_single_request_logs_one_row_with_unrounded_prediction(spark, models, log):
    write_parquet_file(log, [make_prediction_log_row(40)], PREDICTIONS)
    estimator = scoring.Estimator(spark, models, log)
    fields = {"passenger_count": 1, "pickuphour": 14, "dayof_week": 3, "month": 5}
    response = estimator.answer(fields | {"trip_distance": 2.375})
    assert response == {"estimated_duration": 7.12, "model_version": "v1.0", "id": 41}
    with pytest.raises(InvalidRequestError, match="trip_distance"):
        estimator.answer(fields)
    expected = [(40, 11.0, None), (41, 7.125, 1)]
    assert entries(spark, log, "predicted_duration", "payment_type") == expected


def test_exported_model_loads_in_plain_spark_and_updates_on_reexport(
    spark, tmp_path, models
):
    export_path = f"{tmp_path}/published"
    requests_df = to_dataframe(spark, [make_request()], REQUESTS)

    def load_and_predict() -> list[float]:
        return sorted_column_values(
            "prediction", PipelineModel.load(export_path).transform(requests_df)
        )

    with pytest.raises(ModelNotLoadedError, match="Model not loaded"):
        export_model(spark, f"{tmp_path}/nowhere", export_path)
    export_model(spark, models, export_path)
    ModelStore(spark, models).save(make_constant_pace_model(4, "v2.0"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PipelineModel, "save", lambda *_: 1 / 0)
        export_model(spark, models, export_path)
    assert load_and_predict() == [7.5]
    assert export_model(spark, models, export_path)["version"] == "v2.0"
    assert load_and_predict() == [10.0]


def test_scoring_assigns_sequential_ids_across_files_without_shuffle(
    spark, tmp_path, monkeypatch, capsys, models, log
):
    original_write = Table._write
    monkeypatch.setattr(
        Table, "_write", lambda *args: (args[1].explain(), original_write(*args))
    )
    requests_path = f"{tmp_path}/requests"
    bodies_path = f"{tmp_path}/calls"
    for first_id in (0, 10, 20):
        write_parquet_file(
            requests_path,
            [
                make_request(first_id, month=None),
                make_request(first_id + 1),
                make_request(first_id + 2),
            ],
            REQUESTS,
        )
        write_parquet_file(
            bodies_path,
            [
                make_raw_request(first_id, "{"),
                make_raw_request(first_id + 1, to_request_body(make_request())),
            ],
            REQUEST_BODIES,
        )
    report = scoring.score_request_table(spark, requests_path, models, log, "table")
    assert report == {"logged": 6, "unusable": 3}
    start_scoring(
        spark, requests_path, models, log, f"{tmp_path}/one"
    ).awaitTermination()
    service = start_service(
        spark, bodies_path, models, f"{tmp_path}/replies", log, f"{tmp_path}/two"
    )
    service.awaitTermination()
    assert sorted_column_values("id", spark.read.parquet(log)) == list(range(1, 16))
    plans = capsys.readouterr().out
    assert plans.count("== Physical Plan ==") == 4 and "partitioning(" not in plans


def test_old_model_is_served_until_new_model_is_committed(spark, models):
    with stopped_before_commit(models):
        ModelStore(spark, models).save(make_constant_pace_model(9))
    assert (
        scoring.estimate_trip(spark, models, 1, 1, 14, 3, 5)["estimated_duration"] == 3
    )


def test_version_can_be_shadow_scored_then_promoted(spark, tmp_path, models):
    train_linear_model(
        spark,
        write_parquet_file(tmp_path / "trips", make_valid_trips(200, pace=5)),
        models,
    )
    assert describe_models(spark, models)["served"] == "v1.0"
    requests_path = write_parquet_file(
        tmp_path / "requests", [make_request(trip_distance=10.0)] * 2, REQUESTS
    )
    scoring.score_in_shadow(
        spark, requests_path, models, f"{tmp_path}/scored", ["v1.0", "linear"]
    )
    [scored] = read_table(spark, f"{tmp_path}/scored").collect()
    assert scored["v1.0_prediction"] == 30
    assert scored["linear_prediction"] == pytest.approx(52, abs=3)

    serve_version(spark, models, "linear")
    assert describe_models(spark, models)["served"] == "linear"
    with pytest.raises(ModelNotLoadedError):
        serve_version(spark, models, "v9.0")


def test_imported_pipeline_is_served_unchanged(spark, tmp_path):
    pipeline_path = f"{tmp_path}/saved"
    models_path = f"{tmp_path}/models"
    features = ["month", "trip_distance"]
    with pytest.raises(ModelNotLoadedError):
        import_model(spark, pipeline_path, models_path)
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    stages = [
        assembler,
        GBTRegressor(labelCol="duration_minutes", maxIter=1, maxDepth=2),
    ]
    pipeline = Pipeline(stages=stages).fit(
        clean_trips(to_dataframe(spark, make_valid_trips(50)))
    )
    pipeline.save(pipeline_path)
    assert import_model(spark, pipeline_path, models_path)["features"] == features
    expected = round(pipeline.stages[-1].predict(Vectors.dense(5, 2.5)), 2)
    response = scoring.estimate_trip(spark, models_path, 2.5, 1, 14, 3, 5)
    assert response == {"estimated_duration": expected, "model_version": "imported"}


def test_predict_reports_missing_feature_columns(spark):
    model = replace(
        make_constant_pace_model(3), features=("trip_distance", "rain", "id")
    )
    with pytest.raises(
        SchemaError, match="trip_distance is missing; column rain is missing$"
    ):
        model.predict(spark.range(1))


def test_batch_logging_is_idempotent_and_continues_id_sequence(
    spark, tmp_path, models, log
):
    history_path = write_parquet_file(
        tmp_path / "history",
        [make_prediction_log_row(3), make_prediction_log_row(40)],
        PREDICTIONS,
    )
    rows = [
        make_request(9),
        make_request(7, payment_type=None),
        make_request(9),
        make_request(8, month=None),
    ]
    args = (
        spark,
        write_parquet_file(tmp_path / "requests", rows, REQUESTS),
        models,
        log,
        "april",
    )
    scoring.import_prediction_log(spark, history_path, log)
    with stopped_before_commit(log):
        scoring.score_request_table(*args, in_order=True)
    assert scoring.score_request_table(*args, in_order=True) == {
        "logged": 3,
        "unusable": 1,
    }
    assert scoring.score_request_table(*args)["logged"] == 0
    scoring.import_prediction_log(spark, history_path, log)
    assert entries(spark, log, "request_id", "payment_type") == [
        (3, None, None),
        (40, None, None),
        (41, 7, 1),
        (42, 9, 1),
        (43, 9, 1),
    ]


def test_importing_history_into_existing_log_raises(spark, tmp_path, models, log):
    requests_path = write_parquet_file(
        tmp_path / "requests", [make_request()], REQUESTS[:-1]
    )
    scoring.score_request_table(
        spark, requests_path, models, log, "without payment types"
    )
    assert entries(spark, log, "payment_type") == [(1, 1)]
    with pytest.raises(TripclockError, match="can only start a log"):
        scoring.import_prediction_log(
            spark,
            write_parquet_file(
                tmp_path / "old", [make_prediction_log_row()], PREDICTIONS
            ),
            log,
        )


def test_service_recovers_from_crash_between_log_and_response_commits(
    spark, tmp_path, models, log
):
    input_dir = tmp_path / "calls"
    responses_path = f"{tmp_path}/replies"

    def run_service() -> None:
        start_service(
            spark, str(input_dir), models, responses_path, log, f"{tmp_path}/at"
        ).awaitTermination()

    write_parquet_file(
        input_dir,
        [
            make_raw_request(1, to_request_body(make_request())),
            make_raw_request(2, "{"),
        ],
        REQUEST_BODIES,
    )
    with stopped_before_commit(responses_path):
        run_service()
    run_service()
    write_parquet_file(
        input_dir,
        [make_raw_request(3, to_request_body(make_request(trip_distance=1.0)))],
        REQUEST_BODIES,
    )
    run_service()
    responses = index_rows_by("request_id", read_table(spark, responses_path))
    outcomes = {
        n: (row["status"], row["estimated_duration"]) for n, row in responses.items()
    }
    assert outcomes == {1: (200, 7.5), 2: (422, None), 3: (200, 3.0)}
    assert entries(spark, log, "request_id") == [(1, 1), (2, 3)]


def test_running_stream_switches_to_promoted_model(spark, tmp_path, models, log):
    input_dir = write_parquet_file(tmp_path / "requests", [make_request(1)], REQUESTS)
    options = {"every": "100 milliseconds", "follow_promotions": True}
    stream = start_scoring(
        spark, input_dir, models, log, f"{tmp_path}/checkpoint", **options
    )
    try:
        stream.processAllAvailable()
        ModelStore(spark, models).save(make_constant_pace_model(4, "v2.0"))
        write_parquet_file(input_dir, [make_request(2)], REQUESTS)
        stream.processAllAvailable()
    finally:
        stream.stop()
    scored = entries(spark, log, "model_version", "predicted_duration")
    assert scored == [(1, "v1.0", 7.5), (2, "v2.0", 10.0)]

    other_input_dir = write_parquet_file(
        tmp_path / "other requests", [make_request(3)], REQUESTS
    )
    start_scoring(
        spark, other_input_dir, models, log, f"{tmp_path}/other"
    ).awaitTermination()
    assert sorted_column_values("request_id", read_table(spark, log)) == [1, 2, 3]

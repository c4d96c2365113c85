"""Tests that statistics stay finite for finite values whose squares overflow."""

import pytest
from pyspark.sql.functions import lit

from tests import made_up
from tests.support import index_rows_by, collect_rows, submit_queries
from tripclock.models.boosted import Boosting, aggregate_trip_cells
from tripclock.session import create_small_df

QUERY_NAMES = (
    "summary_stats",
    "correlation_matrix",
    "scaled_features",
    "linear_fit",
    "summary_approx",
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Query three training trips of 10, 20 and 30 minutes with 1e200, 2e200 and 3e200 passengers."""
    trips = [
        made_up.make_trip(seconds=600 * n, passenger_count=n * 1e200) for n in (1, 2, 3)
    ]
    data_dir = made_up.write_tables(tmp_path_factory.mktemp("huge"), bronze_trips=trips)
    return {
        name: future.result()
        for name, future in submit_queries(spark, data_dir, QUERY_NAMES).items()
    }


def test_stddev_and_scaled_features_do_not_overflow(results):
    passenger_stats = index_rows_by("column_name", results["summary_stats"])[
        "passenger_count"
    ]
    assert (passenger_stats["mean"], passenger_stats["stddev"]) == pytest.approx(
        (2e200, 1e200)
    )
    z_scores = sorted(results["scaled_features"]["z_passenger_count"].to_pylist())
    assert z_scores == pytest.approx([-1, 0, 1])


def test_correlation_and_linear_fit_do_not_overflow(results):
    correlations = {
        (row["column_a"], row["column_b"]): row
        for row in collect_rows(results[QUERY_NAMES[1]])
    }
    assert correlations["passenger_count", "duration_minutes"][
        "correlation"
    ] == pytest.approx(1)
    passenger_term = index_rows_by("term", results["linear_fit"])["passenger_count"]
    actual = (
        passenger_term["raw_weight"] * 1e200,
        passenger_term["scaled_weight"],
        passenger_term["train_r2"],
    )
    assert actual == pytest.approx((10, 10, 1))


def test_approx_summary_does_not_overflow(results):
    passenger_stats = index_rows_by("column_name", results["summary_approx"])[
        "passenger_count"
    ]
    assert (passenger_stats["mean"], passenger_stats["stddev"]) == pytest.approx(
        (2e200, 1e200)
    )


@pytest.mark.parametrize(("middle", "gap"), [(2e200, 1e200), (1e12, 1.0)])
def test_boosting_standardisation_is_numerically_stable(spark, middle, gap):
    rows = [(middle + n * gap, 20.0 + 10 * n) for n in (-1, 0, 1)]
    trips = create_small_df(spark, rows, "riders double, duration_minutes double")
    [cells] = aggregate_trip_cells(trips, ["riders"], lit("all"), ["all"])
    assert cells.scales(["riders"]) == [pytest.approx([middle, gap])]
    model = cells.fit(Boosting(("riders",), trees=1, standardise=True))
    assert cells.score(model).rmse == pytest.approx(0)

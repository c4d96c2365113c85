"""Tests for the command-line interface."""

import json

import pytest

from tests.made_up import write_parquet_file, make_constant_pace_model, make_valid_trips
from tripclock import cli
from tripclock.catalog import JOBS, QUERIES
from tripclock.models.store import ModelStore


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args) -> tuple[int, str]:
        exit_code = cli.main(list(map(str, args)))
        captured = capsys.readouterr()
        return exit_code, captured.err if exit_code else captured.out

    return run_cli


def test_help_lists_all_jobs_and_queries(capsys):
    parser = cli.build_parser()
    assert all(job.__name__.replace("_", "-") in parser.format_help() for job in JOBS)
    with pytest.raises(SystemExit):
        parser.parse_args(["query", "--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_job_prints_json_report(run, tmp_path):
    exit_code, output = run(
        "profile-table", write_parquet_file(tmp_path, make_valid_trips(8))
    )
    report = json.loads(output)
    assert (exit_code, len(report["preview"]), report["columns"][0]["row_count"]) == (
        0,
        5,
        8,
    )


def test_arguments_and_options_are_parsed_as_job_parameter_types(spark, run, tmp_path):
    ModelStore(spark, str(tmp_path)).save(make_constant_pace_model(3))
    _, output = run("estimate-trip", tmp_path, 2.5, 1, 14, 3, 5, "--payment-type", 2)
    assert json.loads(output)["estimated_duration"] == 7.5


def test_query_output_can_be_saved_and_shown(run, small_dir, tmp_path):
    assert run("query", "payment_analysis", small_dir, "--output", tmp_path) == (0, "")
    assert "|payment_type|total_trips|avg_duration|" in run("show-table", tmp_path)[1]
    sql = "SELECT 'code ' || payment_type AS paid FROM {table} WHERE payment_type = 2"
    assert "|code 2|" in run("show-table", tmp_path, "--sql", sql)[1]


def test_failure_prints_one_line_error_and_exits_nonzero(run, tmp_path):
    result = run("ingest-trips", tmp_path / "nowhere", tmp_path / "bronze")
    assert result == (1, f"tripclock: No table at {tmp_path}/nowhere\n")

"""Tests that request body validation matches Python's JSON parser. All bodies are synthetic."""

import random

import pytest

from tests.brute_force import validate_request_body
from tests.made_up import make_raw_request, to_dataframe, write_parquet_file
from tests.support import assert_same_rows, index_rows_by, collect_rows, run_duckdb_sql
from tripclock.operators.requests import validate_bodies
from tripclock.plans.scoring import sort_request_bodies, validate_request_bodies
from tripclock.schemas import REQUEST_BODIES, REQUEST_FIELDS, REQUESTS
from tripclock.sources.tables import read_table

DEFAULT_FIELDS = dict(zip(REQUEST_FIELDS, ("2.5", "1", "14", "3", "5", "2")))
EDGE_CASE_VALUES = (
    *(
        "0",
        "-0",
        "-0.0",
        "2.0",
        "2.5",
        "1e2",
        "1E+2",
        "25e-1",
        "1e400",
        "1e-400",
        "9" * 30,
    ),
    *("2147483647", "2147483648", "-2147483648", "-2147483649", "2147483647.5"),
    *(
        "2.00000000000000001",
        '"2.00000000000000001"',
        "1.99999999999999999",
        "0e-400",
        "0.0",
    ),
    *("20e-1", "0.2E1", "1.25e1", "1.25e2", "100e-3", "2147483648.0", "2." + "0" * 60),
    *(
        "01.0",
        "1.0.0",
        "1e",
        "1.e2",
        "1.0 2",
        "1.0}",
        '"a: 1.5, b"',
        '{"a": 1.5}',
        "[1.5, 2]",
    ),
    *(
        "01",
        "+1",
        ".5",
        "5.",
        "0x1",
        "1d",
        "1_0",
        "- 1",
        "NaN",
        "Infinity",
        "-Infinity",
    ),
    *(
        '"3"',
        '"-3.0"',
        '"007"',
        '"2.5"',
        '"\\u0033"',
        '"1e2"',
        '"+3"',
        '"3."',
        '".3"',
        '""',
    ),
    *('" 3"', '"3 "', '"3\\n"', '"\u0663"', '"NaN"', '"3d"', '"~3"', '"null"', "'3'"),
    *("null", "true", "false", "None", "[3]", "[]", "{}", '{"month": 3}'),
)


def make_body(**overrides: str | None) -> str:
    fields = (
        f'"{name}": {text}'
        for name, text in (DEFAULT_FIELDS | overrides).items()
        if text is not None
    )
    return "{" + ", ".join(fields) + "}"


def make_edge_case_bodies() -> list[str | None]:
    valid = make_body()
    extra_fields = (
        *(
            '"month": 7',
            '"month": null',
            '"month": "x"',
            '"MONTH": 7',
            '"\\u006donth": 7',
        ),
        *(
            '"~month": 7',
            '"seal": true',
            '"corrupt": "x"',
            '"items": []',
            '"": 1',
            "month: 7",
        ),
        *(
            '"a": {"month": 7}',
            '"a": "\\""',
            '"a": "\\\\"',
            '"a": "\\x"',
            '"a": "two\nlines"',
        ),
        *(
            '"a": NaN',
            '"a": [1,]',
            '"a": 01',
            '"a": "\\ud800"',
            '"a": "\\u12"',
            "/* no */",
            "",
        ),
        '"a": "' + "long \\t " * 5000 + '"',
    )
    return [
        *(
            None,
            "",
            " ",
            "null",
            "3",
            '"text"',
            "{}",
            "[]",
            f"[{valid}]",
            f'{{"trip": {valid}}}',
        ),
        *(
            valid + suffix
            for suffix in (
                " \r\n\t",
                "x",
                ",",
                "}",
                valid,
                f",{valid}",
                "]}",
                "\0",
                '"',
            )
        ),
        *(
            valid + suffix
            for suffix in (',{"seal":true}]}', '],"items":[' + valid, "// no")
        ),
        *(prefix + valid for prefix in (" \n", "\ufeff", "\u00a0", ",", "null,")),
        valid.replace('"', "'"),
        valid.upper(),
        *(f"{valid[:-1]}, {extra}}}" for extra in extra_fields),
        *(make_body(**{name: None}) for name in REQUEST_FIELDS),
        *(
            make_body(**{n: v})
            for n in ("trip_distance", "month", "payment_type")
            for v in EDGE_CASE_VALUES
        ),
        make_body(passenger_count="1.5", month=None),
    ]


def make_corrupted_bodies(count: int) -> list[str]:
    rng = random.Random(7)

    def make_corrupted_body() -> str:
        chars = list(
            make_body(
                note=rng.choice(EDGE_CASE_VALUES),
                pickuphour=rng.choice(EDGE_CASE_VALUES[:8]),
            )
        )
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                ('"', *"{}[],:\\ e.-0~", "")
            )
        return "".join(chars)

    return [make_corrupted_body() for _ in range(count)]


@pytest.mark.parametrize(
    "bodies",
    [make_edge_case_bodies(), make_corrupted_bodies(4000)],
    ids=["odd", "damaged"],
)
def test_body_validation_matches_strict_json_parser(spark, bodies):
    raw_df = to_dataframe(
        spark,
        [make_raw_request(n, body) for n, body in enumerate(bodies)],
        REQUEST_BODIES,
    )
    validated = index_rows_by("request_id", validate_bodies(raw_df))
    actual = [
        {k: validated[n][k] for k in (*REQUEST_FIELDS, "error")}
        for n in range(len(bodies))
    ]
    assert [
        (body, row)
        for body, row in zip(bodies, actual)
        if row != validate_request_body(body)
    ] == []


@pytest.mark.parametrize("folder", ["medium_dir", "empty_dir"])
def test_every_recorded_request_is_validated(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw_requests = collect_rows(run_duckdb_sql(data_dir, "FROM eta_request_bodies"))
    expected = [
        {"request_id": row["request_id"]} | validate_request_body(row["body"])
        for row in raw_requests
    ]
    assert_same_rows(validate_request_bodies(spark, data_dir), expected)


def test_valid_bodies_are_parsed_and_invalid_bodies_are_quarantined(spark, tmp_path):
    raw_requests = [
        make_raw_request(1, make_body(payment_type=None)),
        make_raw_request(2, "{"),
        make_raw_request(3, make_body(month="1.5")),
    ]
    bodies_path = write_parquet_file(tmp_path / "bodies", raw_requests, REQUEST_BODIES)
    sort_request_bodies(
        spark, bodies_path, f"{tmp_path}/requests", f"{tmp_path}/quarantine"
    )
    requests_df = read_table(spark, f"{tmp_path}/requests")
    assert requests_df.schema == REQUESTS
    assert [
        (row["request_id"], row["payment_type"]) for row in collect_rows(requests_df)
    ] == [(1, 1)]
    assert_same_rows(
        read_table(spark, f"{tmp_path}/quarantine"),
        [
            raw_requests[1] | {"error": "malformed"},
            raw_requests[2] | {"error": "month"},
        ],
    )

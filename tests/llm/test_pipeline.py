"""Tests for each pipeline stage in isolation, on edge-case and empty inputs."""

from collections import Counter
from itertools import product

import pytest

from corpus_pipeline import STAGES
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_prose
from tests.support import run_concurrently

VALID_ROWS = [(n, generate_prose(n), "aa") for n in (20, *range(20, 30))] + [
    (30, generate_prose(30), None)
]
VALID_IDS = [doc_id for doc_id, *_ in VALID_ROWS]
TABLES = {"odd": make_edge_case_rows() + VALID_ROWS, "empty": []}
EXPECTED_IDS_BY_STAGE = {
    "language_id": [3, 3, 4, 4, 5, 6, 7, 8, 9, None, *VALID_IDS],
    "quality_rules": VALID_IDS,
    "simhash_near_dedup": [0, 3, 4, 4, 5, 6, 7, 8, 9, None, *set(VALID_IDS)],
}


@pytest.fixture(scope="module")
def results(spark):
    def run_stage(case: tuple[str, str]):
        stage_name, table_name = case
        return dict(STAGES)[stage_name](
            spark, make_documents_df(spark, TABLES[table_name]), "not read"
        ).toArrow()

    return run_concurrently(spark, run_stage, product(dict(STAGES), TABLES))


@pytest.mark.parametrize("name", EXPECTED_IDS_BY_STAGE)
def test_filter_stage_keeps_expected_rows_and_all_columns(spark, results, name):
    filtered = results[name, "odd"].result()
    assert filtered.column_names == make_documents_df(spark, []).columns
    assert Counter(filtered["doc_id"].to_pylist()) == Counter(
        EXPECTED_IDS_BY_STAGE[name]
    )


def test_packing_emits_first_piece_for_every_input_row(results):
    pieces = results["best_fit_packing", "odd"].result().to_pylist()
    first_piece_counts = Counter(
        piece["doc_id"] for piece in pieces if piece["piece"] == 0
    )
    assert first_piece_counts == Counter(doc_id for doc_id, *_ in TABLES["odd"])


@pytest.mark.parametrize("name", dict(STAGES))
def test_empty_input_produces_empty_output_with_same_columns(results, name):
    empty_output = results[name, "empty"].result()
    edge_case_output = results[name, "odd"].result()
    assert (len(empty_output), empty_output.column_names) == (
        0,
        edge_case_output.column_names,
    )


def test_language_filter_without_labels_drops_only_texts_with_no_letters(spark):
    filtered_df = dict(STAGES)["language_id"](
        spark, make_documents_df(spark, [(1, "a"), (2, "1"), (3, None)]), ""
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]

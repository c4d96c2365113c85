"""Tests that the automaton's token counts match greedy longest-match tokenization."""

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import make_documents_df, many_examples, make_edge_case_rows
from tests.support import assert_same_rows
from tripclock.llm.queries import WORD_PIECES
from tripclock.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_wordpiece_vocab,
)
from tripclock.llm.vocabularies import vocabulary_file

short_words = st.text("abc", min_size=1, max_size=4)
long_words = st.text("abc", min_size=1, max_size=12)


def greedy_token_count(word: str, pieces: set[str], prefix: str = "") -> int | None:
    if not word:
        return 0
    end = next(
        (n for n in range(len(word), 0, -1) if prefix + word[:n] in pieces), None
    )
    remaining_count = end and greedy_token_count(word[end:], pieces, "##")
    return None if remaining_count is None else 1 + remaining_count


def make_wordpiece_tokenizer(pieces: list[str]) -> Tokenizer:
    vocabulary = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, max_input_chars_per_word=1000))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


@many_examples
@given(st.sets(short_words), st.sets(short_words), st.lists(long_words))
def test_failure_links_agree_with_backtracking(
    initial_pieces, continuation_pieces, words
):
    for extra_pieces in (set(), {"a", "b", "##a", "##b", "##c"}):
        pieces = (
            initial_pieces
            | {f"##{piece}" for piece in continuation_pieces}
            | extra_pieces
        )
        automaton = LongestMatchAutomaton(pieces)
        assert list(map(automaton.count, words)) == [
            greedy_token_count(word, pieces) for word in words
        ]


def test_handles_very_long_words():
    assert (
        LongestMatchAutomaton(["x", "##xxx", "##xxxxy"]).count("x" * 300_001) == 100_001
    )


def test_counts_match_tokenizers_library(spark):
    pieces = read_wordpiece_vocab(vocabulary_file(WORD_PIECES))
    tokenizer = make_wordpiece_tokenizer(pieces)
    expected = []
    # Shorten the very long word because the library's runtime is cubic in word length.
    rows = [
        (doc_id, text and text.replace("x" * 30_000, "x" * 300))
        for doc_id, text in make_edge_case_rows()
    ]
    for doc_id, text in rows:
        encoding = tokenizer.encode(text or "")
        values = (
            doc_id,
            len(set(encoding.word_ids)),
            len(encoding.ids),
            encoding.ids.count(0),
        )
        expected.append(
            dict(zip(["doc_id", "n_words", "n_tokens", "n_unknown"], values))
        )
    assert_same_rows(count_tokens(make_documents_df(spark, rows), pieces), expected)
    assert any(row["n_unknown"] for row in expected)


def test_reads_vocabulary_from_text_and_json_files(tmp_path):
    (tmp_path / "pieces.txt").write_text("un\n##able\n")
    make_wordpiece_tokenizer(["un", "##able"]).save(f"{tmp_path}/pieces.json")
    assert read_wordpiece_vocab(f"{tmp_path}/pieces.txt") == ["un", "##able"]
    assert read_wordpiece_vocab(f"{tmp_path}/pieces.json") == ["[UNK]", "un", "##able"]


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(make_documents_df(spark, []), ["a"]).collect() == []

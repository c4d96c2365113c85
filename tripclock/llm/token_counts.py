"""Linear-time greedy WordPiece token counting, without materializing the tokens.

Uses the automaton from "Fast WordPiece Tokenization" (Song et al., 2021), storing only the length
of each node's list of failure pops.
"""

import json
import struct
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from pathlib import Path

import regex
import sentencepiece
from pyspark.sql import DataFrame

from tripclock.llm.ragged import Ragged, row_sums, split_words, iter_chunks
from tripclock.llm.tasks import Columns, map_text_column, sanitize_text
from tripclock.llm.vocabularies import FragmentCache

CONTINUATION_PREFIX = "##"

_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD = regex.compile(rf"[{_PUNCTUATION}]|[^\p{{White_Space}}{_PUNCTUATION}]+")
_WORD_START, _PIECE_START = 0, 1


def read_wordpiece_vocab(path: str) -> list[str]:
    """Load a vocabulary in which continuation pieces are prefixed with ``##``.

    Accepts a text file with one piece per line, a WordPiece ``.json`` or a SentencePiece
    ``.model``. For SentencePiece, any piece may start a word, and pieces without the word boundary
    marker may also continue one.
    """
    if path.endswith(".json"):
        model = json.loads(Path(path).read_bytes())["model"]
        if model.get("continuing_subword_prefix") != CONTINUATION_PREFIX:
            raise ValueError(
                f"{path} does not mark continuing pieces with {CONTINUATION_PREFIX}"
            )
        return list(model["vocab"])
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(model.vocab_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    word_starts = (piece.removeprefix("▁") for piece in pieces)
    continuations = (CONTINUATION_PREFIX + piece for piece in pieces)
    return sorted(
        {
            piece
            for piece in (*word_starts, *continuations)
            if piece and "▁" not in piece
        }
    )


class LongestMatchAutomaton:
    """A vocabulary trie with failure links, which are followed when no edge matches.

    Following ``_fallback[n]`` from node ``n`` counts ``_popped[n]`` longest-match tokens and moves
    to the node for the remaining suffix. No character is read twice.
    """

    def __init__(self, vocab: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocab}
        self._fallback: list[int | None] = [None] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_WORD_START, _PIECE_START])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._fallback[node], self._popped[node] = _PIECE_START, 1
                else:
                    self._inherit(node, parent, character)

    def count(self, word: str) -> int | None:
        """Return the token count of a non-empty word, or None if it cannot be tokenized."""
        edges = self._edges
        failure_links = self._fallback
        pop_counts = self._popped
        node, n_tokens = _WORD_START, 0
        for character in word:
            while character not in edges[node]:
                node, n_tokens = failure_links[node], n_tokens + pop_counts[node]
                if node is None:
                    return None
            node = edges[node][character]
        while node != _PIECE_START:
            node, n_tokens = failure_links[node], n_tokens + pop_counts[node]
            if node is None:
                return None
        return n_tokens

    def _insert(self, piece: str) -> int:
        node = _PIECE_START if piece.startswith(CONTINUATION_PREFIX) else _WORD_START
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _inherit(self, node: int, parent: int, character: str) -> None:
        target = self._fallback[parent]
        pop_count = self._popped[parent]
        while target is not None and character not in self._edges[target]:
            target, pop_count = self._fallback[target], pop_count + self._popped[target]
        if target is not None:
            self._fallback[node], self._popped[node] = (
                self._edges[target][character],
                pop_count,
            )


class _TokenCounter:
    """Token counter that is broadcast without its automaton, which each worker builds lazily."""

    def __init__(self, vocab: Sequence[str]):
        self._pieces = vocab
        self._cache = FragmentCache(self._tally)

    def __call__(self, texts: Ragged) -> Columns:
        return [
            sum(chunk_counts)
            for chunk_counts in zip(*map(self._count, iter_chunks(texts)))
        ]

    def _count(self, texts: Ragged) -> Columns:
        fragments, offsets = split_words(texts)
        return [
            row_sums(counts, offsets)
            for counts in self._cache(fragments).items.reshape(-1, 3).T
        ]

    @cached_property
    def _automaton(self) -> LongestMatchAutomaton:
        return LongestMatchAutomaton(self._pieces)

    def _tally(self, fragments: list[bytes]) -> Iterator[bytes]:
        count = self._automaton.count
        for fragment in fragments:
            text = fragment[:-1].decode()
            counts = (
                [count(text)]
                if text.isalpha()
                else list(map(count, _WORD.findall(text)))
            )
            n_unknown = counts.count(None)
            yield struct.pack(
                "<3I", len(counts), sum(filter(None, counts)) + n_unknown, n_unknown
            )


def count_tokens(
    documents: DataFrame,
    vocab: Sequence[str],
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns with ``n_words``, ``n_tokens`` and ``n_unknown`` per full text.

    Words are split on whitespace, and each punctuation mark counts as a word. A word that cannot be
    tokenized counts as one unknown token; there is no word length limit. Null or empty texts have
    zero counts. Each input row, including duplicates, yields one row. Other columns are ignored.
    """
    counter = documents.sparkSession.sparkContext.broadcast(_TokenCounter(list(vocab)))
    schema = "n_words long, n_tokens long, n_unknown long"
    return map_text_column(
        documents, sanitize_text(text), lambda texts: counter.value(texts), schema, keep
    )

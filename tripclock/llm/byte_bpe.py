"""Byte-level BPE from a merge ranks file: encoding with byte offsets, and decoding."""

import base64
import heapq
import struct
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    least,
    length,
    lit,
    substring,
    when,
)

from tripclock.functions.numbers import column
from tripclock.llm.pretokenizer import split_matches
from tripclock.llm.ragged import TOKEN_ID, Ragged, encode_in_chunks
from tripclock.llm.tasks import Columns, map_text_column, sanitize_text
from tripclock.llm.vocabularies import FragmentCache

Ranks = Mapping[bytes, int]

_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ranks file. Each line holds a base64 token and its rank, which is also its id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def merge_pairs(piece: bytes, ranks: Ranks) -> list[int]:
    """Encode one pre-tokenized piece by repeatedly merging the lowest-ranked adjacent pair.

    Ties go to the leftmost pair. A heap over a linked list keeps this ``O(n log n)``, even for
    multi-megabyte pieces.
    """
    get_rank, size = ranks.get, len(piece)
    if (token_id := get_rank(piece)) is not None:
        return [token_id]
    # Parts are indexed by start offset. ``next_pos`` holds a part's end, or -1 once merged away.
    next_pos = [*range(1, size + 1), -1]
    prev_pos = [*range(-1, size)]
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if next_pos[start] != middle or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, -1, start
        if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_pos[start], start, end))
        if end < size and (rank := get_rank(piece[start : next_pos[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, next_pos[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(next_pos) if end > 0]


class BytePairCodec:
    """BPE encoder and decoder for batches of rows. Each worker caches its own merge results."""

    def __init__(self, ranks: Ranks):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._cache = FragmentCache(self._merge)

    def encode(self, texts: Ragged) -> tuple[Ragged, Ragged]:
        """Return each text's token ids and the end byte offset of each token within that text."""
        ids = encode_in_chunks(self._encode_matches, texts)
        end_offsets = np.cumsum(self._sizes.take(ids.items), dtype=TOKEN_ID)
        end_offsets -= np.repeat(texts.offsets[:-1].astype(TOKEN_ID), ids.lengths)
        return ids, Ragged(end_offsets, ids.offsets)

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token ids to bytes."""
        tokens = Ragged.from_binary(
            self._tokens.take(np.minimum(ids.items, len(self._tokens) - 1))
        )
        return Ragged(tokens.items, tokens.offsets[ids.offsets])

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, with one extra entry for out-of-vocabulary ids."""
        by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [by_id.get(i, _REPLACEMENT_BYTES) for i in range(max(by_id) + 2)],
            pa.large_binary(),
        )

    @cached_property
    def _sizes(self) -> np.ndarray:
        return pc.binary_length(self._tokens).to_numpy().astype(TOKEN_ID)

    def _encode_matches(self, texts: Ragged) -> Ragged:
        pieces, offsets = split_matches(texts)
        piece_ids = self._cache(pieces)
        return Ragged(piece_ids.items, piece_ids.offsets[offsets])

    def _merge(self, pieces: list[bytes]) -> Iterator[bytes]:
        for piece in pieces:
            ids = merge_pairs(piece, self._ranks)
            yield struct.pack(f"<{len(ids)}I", *ids)


def encode_texts(
    documents: DataFrame,
    ranks: Ranks,
    *,
    round_trip: bool = False,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each full text, returning the ``keep`` columns, ``n_tokens``, ``ids`` and ``ends``.

    ``ids`` and ``ends`` are binary, one little-endian uint32 per token; ``ends`` holds each token's
    end byte offset in the text. With ``round_trip``, the same pass decodes the ids into the binary
    column ``decoded``. There are no special tokens. A null or empty text has no ids. There is one
    output row per input row, including duplicates, so empty input gives empty output. Other columns
    are ignored.
    """
    codec = documents.sparkSession.sparkContext.broadcast(BytePairCodec(ranks))

    def encode_batch(texts: Ragged) -> Columns:
        ids, end_offsets = codec.value.encode(texts)
        decoded = [codec.value.decode(ids).to_binary()] if round_trip else []
        return [ids.lengths, ids.to_binary(), end_offsets.to_binary(), *decoded]

    schema = "n_tokens long, ids binary, ends binary" + (
        ", decoded binary" if round_trip else ""
    )
    return map_text_column(documents, sanitize_text(text), encode_batch, schema, keep)


def decode_ids(
    encoded: DataFrame,
    ranks: Ranks,
    *,
    ids: str = "ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode token ids to bytes, returning the ``keep`` columns and ``decoded``.

    Null ids decode to empty bytes and out-of-vocabulary ids to U+FFFD. Trailing bytes that do not
    form a complete id are ignored. The result is binary because the tokens may end mid-character.
    """
    codec = encoded.sparkSession.sparkContext.broadcast(BytePairCodec(ranks))
    packed = coalesce(column(ids), lit(b""))
    aligned = substring(packed, 1, length(packed) - length(packed) % TOKEN_ID.itemsize)

    def decode_batch(rows: Ragged) -> Columns:
        unpacked = Ragged(rows.items.view(TOKEN_ID), rows.offsets // TOKEN_ID.itemsize)
        return [codec.value.decode(unpacked).to_binary()]

    return map_text_column(encoded, aligned, decode_batch, "decoded binary", keep)


def token_span(decoded: Column, ends: Column, start: Column, stop: Column) -> Column:
    """Slice the bytes of tokens in ``[start, stop)`` by offset, without needing a vocabulary.

    ``decoded`` is a text or its decoded bytes. Out-of-range token indices are clipped.
    """

    def byte_offset(token_index: Column) -> Column:
        size = TOKEN_ID.itemsize
        pos = least(token_index * size, length(ends)) - size
        hex_digits = concat(
            *(F.hex(substring(ends, pos + i, 1)) for i in range(size, 0, -1))
        )
        return when(pos >= 0, conv(hex_digits, 16, 10).cast("int")).otherwise(0)

    start_offset = byte_offset(start)
    return substring(
        decoded.cast("binary"), start_offset + 1, byte_offset(stop) - start_offset
    )

"""Ragged arrays: variable-length rows (texts, words, token ids) backed by one flat NumPy array."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

SPACE = 0x20
# In Spark, each row's token ids are packed into one binary value using this dtype.
TOKEN_ID = np.dtype("<u4")
# Approximate bytes of text a task processes at a time, from several rows or part of a long one.
STRETCH_BYTES = 2 * 2**20
# UTF-8 lead bytes of all non-ASCII whitespace characters.
WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_WORD_BOUNDARY_RE = re.compile(
    rb"\S\s*?(?=[ \n][^\x00-\x20%b])" % WHITESPACE_LEAD_BYTES
)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``items[offsets[i]:offsets[i + 1]]``."""

    items: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, values: pa.Array, dtype: np.dtype = np.uint8) -> "Ragged":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        values = values.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        items = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(items, (offsets - offsets[0]) // items.itemsize)

    @classmethod
    def from_lists(cls, values: pa.Array) -> "Ragged":
        """Create a view of an Arrow list array, which must not contain nulls."""
        return cls(
            values.flatten().to_numpy(),
            lengths_to_offsets(values.value_lengths().to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.items[start:end] for start, end in pairwise(self.offsets.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        """The number of items in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each item."""
        return offsets_to_row_ids(self.offsets)

    def to_binary(self) -> pa.Array:
        """Return the rows as an Arrow binary array without copying the data."""
        offsets = self.offsets.astype(np.int64) * self.items.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.items)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Return the rows as an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.items)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each row to the items for which ``mask`` is true."""
        dropped = np.flatnonzero(~mask)
        return Ragged(
            self.items[mask], self.offsets - np.searchsorted(dropped, self.offsets)
        )

    def padded(self, before: Sequence[int] = (), after: Sequence[int] = ()) -> "Ragged":
        """Return a copy with ``before`` prepended and ``after`` appended to each row."""
        row_bounds = np.stack([self.offsets[:-1], self.offsets[1:]], axis=1)
        insert_indices = np.repeat(
            row_bounds, [len(before), len(after)], axis=1
        ).ravel()
        padding = np.array([*before, *after], self.items.dtype)
        items = np.insert(self.items, insert_indices, np.tile(padding, len(self)))
        return Ragged(items, self.offsets + len(padding) * np.arange(len(self.offsets)))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Expand row offsets into the row index of each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row with a 64-bit accumulator. Empty rows sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], dtype=dtype)
    return sums


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices of total size at most ``max_size``. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_chunks(texts: Ragged, overlap: int = 0) -> Iterator[Ragged]:
    """Split a single text into chunks of about ``STRETCH_BYTES`` to bound memory use.

    Each chunk contains a word, ends before the whitespace preceding the next word, and is then
    extended by ``overlap`` words. Multi-row inputs and texts with no split point are yielded whole.
    """
    if len(texts) != 1:
        yield texts
        return
    text, start = texts.items, 0
    overlap_re = re.compile(rb"(?:\s++\S++){0,%d}" % overlap)
    while boundary := _WORD_BOUNDARY_RE.search(text.data, start + STRETCH_BYTES):
        yield _single_row(
            text[start : overlap_re.match(text.data, boundary.end()).end()]
        )
        start = boundary.end()
    yield _single_row(text[start:])


def encode_in_chunks(encode: Callable[[Ragged], Ragged], texts: Ragged) -> Ragged:
    """Compute ``encode(texts)`` using ``iter_chunks``. Tokens must not span chunk boundaries."""
    first, *rest = map(encode, iter_chunks(texts))
    return (
        _single_row(np.concatenate([chunk.items for chunk in (first, *rest)]))
        if rest
        else first
    )


def _single_row(items: np.ndarray) -> Ragged:
    return Ragged(items, np.array([0, len(items)]))


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values`` without sorting. Return the codes and the distinct values."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.intp), encoded.dictionary


def is_char_start(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a code point."""
    return (utf8 & 0xC0) != 0x80


def to_code_points(texts: Ragged) -> Ragged:
    """Decode UTF-8 texts into code points."""
    code_points = np.frombuffer(
        texts.items.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    continuation_indices = np.flatnonzero(~is_char_start(texts.items))
    return Ragged(
        code_points,
        texts.offsets - np.searchsorted(continuation_indices, texts.offsets),
    )


def is_whitespace(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (utf8 == SPACE) | ((utf8 >= 0x09) & (utf8 <= 0x0D))


def split_words(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Split texts on ASCII whitespace. Return all words and each text's offsets into them.

    Each word has one trailing space, so consecutive words form a space-separated phrase.
    """
    padded = texts.padded(after=[SPACE])
    is_space = is_whitespace(padded.items)
    collapsed = padded.where(~(is_space & np.roll(is_space, 1)))
    word_ends = np.flatnonzero(is_whitespace(collapsed.items))
    collapsed.items[word_ends] = SPACE
    words = Ragged(collapsed.items, np.concatenate([[0], word_ends + 1]))
    return words, np.searchsorted(word_ends, collapsed.offsets)


def sliding_ngrams(rows: Ragged, width: int) -> Ragged:
    """Pack each window of ``width`` items in a row into an integer, first item in the highest bits.

    Each n-gram must fit in 8 bytes, and every row must have at least ``width - 1`` items.
    """
    item_size = rows.items.itemsize
    buffer = rows.items.astype(f">u{item_size}").tobytes() + bytes(8)
    ngrams = np.ndarray(len(rows.items), ">u8", buffer, strides=item_size) >> (
        64 - 8 * item_size * width
    )
    is_complete = np.ones(len(ngrams), bool)
    is_complete[(rows.offsets[1:, None] - np.arange(1, width)).ravel()] = False
    return Ragged(ngrams, rows.offsets).where(is_complete)

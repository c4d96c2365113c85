"""Encode text to token ids with a ``tokenizers`` file, tokenizing each distinct word only once."""

import os
import re
import string
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tripclock.llm.ragged import (
    WHITESPACE_LEAD_BYTES,
    SPACE,
    TOKEN_ID,
    Ragged,
    slice_by_size,
    encode_in_chunks,
    lengths_to_offsets,
)
from tripclock.llm.tasks import map_text_column, sanitize_text
from tripclock.llm.vocabularies import FragmentCache

# The tokenizers library uses a few hundred bytes of memory per input byte in each call.
_ENCODE_BATCH_BYTES = 4096

_GAP, _VISIBLE, _LETTER, _MARK = 1, 2, 4, 8
_BYTE_CLASSES = bytes(
    _GAP * (byte in b" \n")
    + _VISIBLE * (byte > SPACE and byte not in WHITESPACE_LEAD_BYTES)
    + _LETTER * (chr(byte) in string.ascii_letters)
    + _MARK * (chr(byte) in string.punctuation)
    for byte in range(256)
)
# A space or newline, then Latin-1 letters, which keep their byte length under NFC or lowercasing.
_PLAIN_WORD = re.compile(rb"[ \n](?:[A-Za-z]++|\xc3.)++")
# The end-of-word, space and newline markers used by byte-level vocabularies.
_WHITESPACE_MARKERS = re.compile("</w>|Ġ|Ċ")
# Covers every type of split boundary with every type of adjacent character.
_PROBE_TEXT = "".join(
    f"{left}{separator}{right} "
    for left in ("it", "The", "12", ".", "é", "中")
    for separator in (
        " ",
        "  ",
        "\n",
        "\n\n",
        " \n",
        "\n ",
        "\r\n",
        *string.punctuation,
    )
    for right in ("s", "the", "34", ".", "é")
)


def _split_at_word_boundaries(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Split before the space or newline preceding a word, and between a letter and punctuation."""
    classes = np.frombuffer(texts.items.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(classes) + 1, bool)
    is_boundary[:-2] = ((classes[:-1] & _GAP) > 0) & ((classes[1:] & _VISIBLE) > 0)
    is_boundary[1:-1] |= ((classes[:-1] & _LETTER) > 0) & ((classes[1:] & _MARK) > 0)
    is_boundary[texts.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return Ragged(texts.items, offsets), np.searchsorted(offsets, texts.offsets)


class TextEncoder:
    """Caching batch encoder that works word by word if ``by_words``, otherwise on whole texts."""

    def __init__(self, tokenizer_json: str, by_words: bool):
        self._definition = tokenizer_json
        self.by_words = by_words
        self._cache = FragmentCache(self._encode)

    def __call__(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        return (
            encode_in_chunks(self._encode_words, texts)
            if self.by_words
            else self._cache(texts)
        )

    def _encode_words(self, texts: Ragged) -> Ragged:
        fragments, offsets = _split_at_word_boundaries(texts)
        ids = self._cache(fragments)
        return Ragged(ids.items, ids.offsets[offsets])

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, with truncation, padding and special-token matching off."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _letter_bytes(self) -> np.ndarray:
        """The byte length of each token, excluding whitespace markers, indexed by token id."""
        vocab = self.tokenizer.get_vocab()
        lengths = np.zeros(max(vocab.values()) + 1, np.int64)
        lengths[list(vocab.values())] = [
            len(_WHITESPACE_MARKERS.sub("", token)) for token in vocab
        ]
        return lengths

    def _encode(self, fragments: list[bytes]) -> Iterator[bytes]:
        encoded = {}
        for words in _batch_fragments(
            filter(_PLAIN_WORD.fullmatch, fragments if self.by_words else [])
        ):
            encoded.update(zip(words, self._encode_joined(words)))
        for batch in _batch_fragments(
            fragment for fragment in fragments if fragment not in encoded
        ):
            encoded.update(zip(batch, self._encode_apart(batch)))
        return map(encoded.get, fragments)

    def _encode_joined(self, words: list[bytes]) -> list[bytes]:
        """Encode plain words as one string, which halves the cost, then split ids by byte length.

        Return an empty list if the token boundaries do not align with the word boundaries.
        """
        text = b"".join(words).decode()
        [encoding] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, TOKEN_ID)
        token_offsets = lengths_to_offsets(self._letter_bytes[ids])
        word_offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64) - 1)
        offsets = np.searchsorted(token_offsets, word_offsets)
        aligned = offsets[-1] == len(ids) and np.array_equal(
            token_offsets[offsets], word_offsets
        )
        return _pack_token_ids(ids, offsets) if aligned else []

    def _encode_apart(self, fragments: list[bytes]) -> list[bytes]:
        texts = [fragment.decode() for fragment in fragments]
        encoding = self.tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1))
        return _pack_token_ids(np.array(encoding.ids, TOKEN_ID), offsets)


def _batch_fragments(fragments: Iterator[bytes]) -> list[list[bytes]]:
    items = list(fragments)
    return [
        items[span]
        for span in slice_by_size(
            np.fromiter(map(len, items), int), _ENCODE_BATCH_BYTES
        )
    ]


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    buffer = ids.tobytes()
    return [
        buffer[start:end] for start, end in pairwise((ids.itemsize * offsets).tolist())
    ]


def broadcast_encoder(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    """Broadcast a ``TextEncoder``, so executors do not need access to the tokenizer file.

    Word-by-word encoding is enabled only if it matches whole-text encoding on a probe text.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json, by_words=True)
    expected_ids = encoder.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    ids_match = (
        encoder(Ragged.from_binary(pa.array([_PROBE_TEXT]))).items.tolist()
        == expected_ids
    )
    return spark.sparkContext.broadcast(TextEncoder(tokenizer_json, by_words=ids_match))


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each document and return the ``keep`` columns plus ``ids``.

    ``ids`` holds the untruncated token ids followed by ``eos_id``, as little-endian uint32. Null
    text is treated as empty. No other special tokens are added, and special-token strings in the
    input are encoded as ordinary text.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def encode(texts: Ragged) -> list[pa.Array]:
        return [encoder.value(texts).padded(after=[eos_id]).to_binary()]

    return map_text_column(documents, sanitize_text(text), encode, "ids binary", keep)

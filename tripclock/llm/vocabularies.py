"""Locate tokenizer files and cache the token ids of repeated text fragments."""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow as pa

from tripclock.errors import MissingInputError
from tripclock.llm.ragged import TOKEN_ID, Ragged, factorize

# A full cache uses about 130 MB per Python worker.
CACHED_FRAGMENTS = 1_000_000
LONGEST_CACHED_BYTES = 48


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder or not Path(folder, name).is_file():
        raise MissingInputError(
            f"No tokenizer file {name}: set TOKENIZER_DIR to its folder"
        )
    return str(Path(folder, name))


class FragmentCache:
    """Per-worker cache that encodes each distinct fragment once and reuses the result.

    When full, it evicts the newest half, because frequent fragments tend to be seen early.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]]):
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def __call__(self, fragments: Ragged) -> Ragged:
        """Return the 32-bit integers for each fragment, calling ``encode`` on cache misses."""
        codes, uniques = factorize(fragments.to_binary())
        keys = uniques.to_numpy(zero_copy_only=False).tolist()
        values = list(map(self._known.get, keys))
        misses = [idx for idx, value in enumerate(values) if value is None]
        for idx, value in zip(
            misses, self._encode([keys[i] for i in misses]), strict=True
        ):
            values[idx] = value
            if len(keys[idx]) <= LONGEST_CACHED_BYTES:
                self._known[keys[idx]] = value
        if len(self._known) > CACHED_FRAGMENTS:
            for _ in range(len(self._known) - CACHED_FRAGMENTS // 2):
                self._known.popitem()
        return Ragged.from_binary(
            pa.array(values, pa.large_binary()).take(codes), TOKEN_ID
        )

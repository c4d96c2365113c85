"""Distinguish prose punctuation from separators and decorative symbols in any script.

Here, a mark is any character other than a letter, digit or whitespace.
"""

import sys
from functools import cache

import numpy as np
import regex

from tripclock.llm.ragged import (
    SPACE,
    Ragged,
    to_code_points,
    concat_ranges,
    is_char_start,
)

# Prose rarely has more consecutive marks than a closing quote, bracket and full stop.
MAX_RUN_LENGTH = 3
# Marks in at least this many consecutive word gaps are treated as list separators.
MIN_LIST_GAPS = 5

_BLANK, _WORD, _PUNCTUATION, _SYMBOL = range(4)
_CHAR_CLASS_PATTERNS = {
    _BLANK: r"\s+",
    _WORD: r"[\p{L}\p{M}\p{N}\p{Join_Control}]+",
    _PUNCTUATION: r"[\p{Terminal_Punctuation}\p{Quotation_Mark}\p{Pd}\p{Ps}\p{Pe}¡¿…]+",
}


@cache
def _char_class_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    char_classes = np.full(len(code_points), _SYMBOL, np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


def _find_consecutive_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive integers."""
    run_starts = np.flatnonzero(np.diff(sorted_values, prepend=-2) != 1)
    return run_starts, np.diff(run_starts, append=len(sorted_values))


def _is_in_list(gap_ids: np.ndarray) -> np.ndarray:
    unique_gaps, inverse = np.unique(gap_ids, return_inverse=True)
    _, lengths = _find_consecutive_runs(unique_gaps)
    return np.repeat(lengths >= MIN_LIST_GAPS, lengths)[inverse]


def blank_ornaments(texts: Ragged) -> Ragged:
    """Replace runs of marks with spaces unless they are prose punctuation.

    A run is kept if it is adjacent to a word, is short, contains only terminal punctuation, quotes,
    dashes and brackets, has no consecutive repeated characters, and is not a list separator.
    """
    padded = texts.padded(after=[SPACE])
    code_points = to_code_points(padded)
    char_classes = _char_class_table()[code_points.items]
    marks = np.flatnonzero(char_classes >= _PUNCTUATION)
    is_word = char_classes == _WORD
    run_offsets, lengths = _find_consecutive_runs(marks)
    starts = marks[run_offsets]
    is_symbol_or_repeat = (char_classes[marks] == _SYMBOL) | (
        code_points.items[marks] == code_points.items[marks - 1]
    )
    is_isolated = ~(is_word[starts - 1] | is_word[starts + lengths])
    # Number gaps by the count of preceding words, skipping IDs so a list cannot span two texts.
    gap_ids = np.searchsorted(np.flatnonzero(is_word & ~np.roll(is_word, 1)), starts)
    gap_ids += 2 * np.searchsorted(code_points.offsets, starts, "right")
    should_blank = (
        np.logical_or.reduceat(is_symbol_or_repeat, run_offsets)
        | (lengths > MAX_RUN_LENGTH)
        | is_isolated
    )
    # Infix marks such as hyphens and decimal points are part of a word, so check them separately.
    is_infix = is_word[starts - 1] & is_word[starts + lengths]
    should_blank[is_infix] |= _is_in_list(gap_ids[is_infix])
    should_blank[~is_infix] |= _is_in_list((gap_ids - np.cumsum(is_infix))[~is_infix])
    blank_mask = np.zeros(len(char_classes), bool)
    blank_mask[concat_ranges(starts[should_blank], lengths[should_blank])] = True
    byte_to_char = np.cumsum(is_char_start(padded.items), dtype=np.int32) - 1
    blanked = np.where(blank_mask[byte_to_char], SPACE, padded.items)
    return Ragged(np.delete(blanked, padded.offsets[1:] - 1), texts.offsets)

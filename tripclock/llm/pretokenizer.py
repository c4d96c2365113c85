r"""Match the byte-level BPE split pattern with a vectorised scan instead of a regex engine.

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is mapped to a symbol that resolves the pattern's lookahead, leaving an eight-state
finite-state machine. Each symbol defines a state transition function. Function composition is
associative, so a prefix scan computes the state at every position in O(log n) array operations.
"""

import sys
import unicodedata
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np

from tripclock.llm.ragged import SPACE, Ragged, to_code_points, is_char_start

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Letters and numbers added in Unicode 16.0, which are missing from Python 3.13's unicodedata.
_RECENT_LETTERS = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389
    1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C
    18CFF 1E5D0-1E5ED 1E5F0
"""
_RECENT_NUMBERS = """
    10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA
"""

# LAST_SPACE and LAST_BLANK end a whitespace run followed by non-whitespace. SHORT_QUOTE and
# LONG_QUOTE are apostrophes that start one- and two-letter contractions, respectively.
Symbol = IntEnum(
    "Symbol",
    "LETTER NUMBER OTHER BLANK LAST_SPACE LAST_BLANK SHORT_QUOTE LONG_QUOTE",
    start=0,
)
State = IntEnum(
    "State",
    "LETTERS NUMBERS OTHERS BLANKS AFTER_SPACE BETWEEN ONE_TO_GO TWO_TO_GO",
    start=0,
)


def _transition(state: State, symbol: Symbol) -> tuple[State, bool]:
    """Return the next state and whether the symbol starts a new match.

    Relies on states being declared in the same order as the symbols that lead to them.
    """
    if symbol == Symbol.LETTER and state == State.TWO_TO_GO:
        return State.ONE_TO_GO, False
    if symbol == Symbol.LETTER and state == State.ONE_TO_GO:
        return State.BETWEEN, False
    if symbol >= Symbol.SHORT_QUOTE and state in (State.OTHERS, State.AFTER_SPACE):
        return State.OTHERS, False
    next_state = State(symbol)
    extends_match = symbol <= Symbol.BLANK and state in (next_state, State.AFTER_SPACE)
    return next_state, not extends_match


class _StateMachine(NamedTuple):
    """Lookup tables indexed by move and by the ID of a composed transition function.

    A move is an input symbol. At the start of a text it is offset by ``len(Symbol)``, which selects
    a transition that ignores the previous state.
    """

    function_of_move: np.ndarray
    composed: np.ndarray
    begins_match: np.ndarray


@cache
def _build_state_machine() -> _StateMachine:
    moves = [[_transition(state, symbol) for state in State] for symbol in Symbol]
    moves += [[_transition(State.BETWEEN, symbol)] * len(State) for symbol in Symbol]
    base_functions = [tuple(state for state, _ in move) for move in moves]
    functions = list(dict.fromkeys(base_functions))
    for first in functions:
        compositions = (
            tuple(second[state] for state in first) for second in base_functions
        )
        functions.extend(set(compositions).difference(functions))
    function_ids = {function: index for index, function in enumerate(functions)}
    composed = np.zeros((256, 256), np.uint8)
    begins_match = np.zeros((256, 256), bool)
    for first, row in function_ids.items():
        for second, col in function_ids.items():
            composed[row, col] = function_ids[tuple(second[state] for state in first)]
        begins_match[row, : len(moves)] = [
            move[first[State.BETWEEN]][1] for move in moves
        ]
    return _StateMachine(
        np.array([function_ids[function] for function in base_functions], np.uint8),
        composed,
        begins_match,
    )


@cache
def _char_class_table() -> np.ndarray:
    """Build a lookup table mapping each code point to LETTER, NUMBER, BLANK or OTHER."""
    categories = "".join(
        unicodedata.category(chr(code_point))[0]
        for code_point in range(sys.maxunicode + 1)
    )
    major_categories = np.frombuffer(categories.encode(), "S1")
    char_classes = np.full(len(major_categories), Symbol.OTHER, np.uint8)
    for category, symbol, extra_ranges in (
        (b"L", Symbol.LETTER, _RECENT_LETTERS),
        (b"N", Symbol.NUMBER, _RECENT_NUMBERS),
        (b"Z", Symbol.BLANK, "09-0D 85"),
    ):
        char_classes[major_categories == category] = symbol
        for bounds in (hex_range.split("-") for hex_range in extra_ranges.split()):
            char_classes[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = symbol
    return char_classes


def _table_lookup(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return table.take((rows.astype(np.uint16) << 8) | columns)


def _prefix_scan(functions: np.ndarray, composed: np.ndarray) -> np.ndarray:
    """Compose every prefix of ``functions`` using a recursive pairwise scan with O(n) work."""
    if len(functions) < 2:
        return functions
    pairs = _prefix_scan(
        _table_lookup(composed, functions[:-1:2], functions[1::2]), composed
    )
    prefixes = functions.copy()
    prefixes[1::2] = pairs
    prefixes[2::2] = _table_lookup(
        composed, pairs[: (len(functions) - 1) // 2], functions[2::2]
    )
    return prefixes


def _classify_symbols(code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Map code points to symbols using their character class and lookahead within each text."""
    symbols = _char_class_table().take(code_points)
    is_blank = symbols == np.uint8(Symbol.BLANK)
    run_ends = np.flatnonzero(is_blank[:-1] & ~is_blank[1:] & ~text_starts[1:-1])
    symbols[run_ends] = np.where(
        code_points[run_ends] == SPACE, Symbol.LAST_SPACE, Symbol.LAST_BLANK
    )
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~text_starts[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        symbols[matches] = Symbol.SHORT_QUOTE if len(suffix) == 1 else Symbol.LONG_QUOTE
    return symbols


def split_matches(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the bytes of every pattern match, and the offsets that group the matches by text."""
    machine = _build_state_machine()
    code_points = to_code_points(texts)
    text_starts = np.zeros(len(code_points.items) + 1, bool)
    text_starts[code_points.offsets] = True
    moves = _classify_symbols(code_points.items, text_starts)
    moves[text_starts[:-1]] += len(Symbol)
    prefixes = _prefix_scan(machine.function_of_move.take(moves), machine.composed)
    match_starts = np.ones(len(texts.items) + 1, bool)
    match_starts[:-1] = char_starts = is_char_start(texts.items)
    match_starts[:-1][char_starts] = _table_lookup(
        machine.begins_match, np.roll(prefixes, 1), moves
    )
    offsets = np.flatnonzero(match_starts)
    return Ragged(texts.items, offsets), np.searchsorted(offsets, texts.offsets)

"""Tests for distinguishing punctuation from decorative symbols, on synthetic texts."""

from tests.llm.corpus import ragged
from tripclock.llm.marks import blank_ornaments


def mask_texts(texts: list[str]) -> list[str]:
    return [row.tobytes().decode() for row in blank_ornaments(ragged(texts))]


def test_preserves_prose_punctuation_across_scripts():
    texts = [
        "",
        'It\'s 12.50 (a "well-known").',
        "¿Qué? «Да».",
        "中文，没有。",
        "हिन्दी।",
    ]
    texts += ["a, b."] * 5
    assert mask_texts(texts) == texts
    assert mask_texts([""]) == [""]


def test_masks_separators_and_decorative_symbols():
    separators = [" | ", " - ", "!! ", "?!?! ", "# ", "★", " 🙂"]
    texts = [
        *(f"é{sep}b c d e f" for sep in separators),
        "é; b; c; d; e; f",
        "é-b-c-d-e-f",
    ]
    assert [text.split() for text in mask_texts(texts)] == [list("ébcdef")] * len(texts)

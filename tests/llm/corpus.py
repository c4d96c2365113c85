"""Test data for the corpus tests. All texts are synthetic, in artificial languages or none."""

import random
import re

import pyarrow as pa
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tripclock.llm.ragged import Ragged
from tripclock.session import create_small_df

SYLLABLES = {
    "aa": "ka lo mi tu ren sha vo".split(),
    "bb": "ber öst ung zwi dra pfe ich".split(),
    "cc": "да не жи ру ло вет щи".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "  it's THE  end,\n\nisn't it?  'll 12.50 € \x1c\x85\x00",
    "中文没有空格 🙂🙂 é İß \U00013460",
    "<|endoftext|> a | b # c\na | b # c\n \n \na | b # c",
    "x" * 30_000,
    "so very long " * 20_000,
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "salt",
        "score",
        "ids",
        "kept",
        "language",
        "perplexity",
        "fingerprint",
        "id",
    ),
    *(
        "piece",
        "start",
        "length",
        "offset",
        "shard",
        "part",
        "n_tokens",
        "document",
        "_0",
        "a.b`c",
    ),
)

many_examples = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
_TRICKY_FRAGMENTS = [
    *"  \n\t\r'''strevmldAZ19.,!é中  \x85\x1ć🙂",
    "'re",
    "'ll",
    " the",
    "ab ",
]
tricky_texts = st.lists(
    st.lists(st.sampled_from(_TRICKY_FRAGMENTS), max_size=25).map("".join), min_size=1
)


def generate_prose(seed: int, num_words: int = 120, language: str = "aa") -> str:
    """Generate random text in the given language, with one to three syllables per word."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ragged(texts: list[str]) -> Ragged:
    """Convert texts to the ragged array representation used inside Spark tasks."""
    return Ragged.from_binary(pa.array(texts, pa.string()))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for every name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, create_map(lit("not"), lit("used")))
    )


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of (doc_id, text) or (doc_id, text, lang) rows plus conflicting columns."""
    rows = [(*row, None)[:3] for row in rows]
    df = create_small_df(spark, rows, "doc_id long, text string, lang string")
    return with_conflicting_columns(df).coalesce(2)


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case rows plus a duplicate row, a reused ID with new text, and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (4, "another text"),
        (None, "without an id"),
    ]

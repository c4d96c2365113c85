"""Corpus preprocessing pipeline: language ID, quality filtering, near-deduplication and packing.

Each stage consumes the output of the previous one. All but the last only filter rows and pass
through any extra columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tripclock.llm.frames import ensure_min_partitions, stored
from tripclock.llm.language_id import fit_language_model, filter_identified_documents
from tripclock.llm.packing import pack_documents
from tripclock.llm.quality import filter_quality_documents
from tripclock.llm.queries import PACKING_END_ID, PACKING_TOKENIZER
from tripclock.llm.simhash import drop_near_duplicates
from tripclock.llm.vocabularies import vocabulary_file
from tripclock.sources.tables import read_table


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or in which no known language reaches a 50% share.

    The model is trained on the documents with a non-null ``lang``. Null text counts as having no
    letters, and duplicate rows are kept or dropped together.
    """
    docs = ensure_min_partitions(docs)
    return filter_identified_documents(docs, fit_language_model(docs))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or perplexity outliers for their language.

    Null text counts as too short, a null ``lang`` is treated as a separate language, and duplicate
    rows are kept or dropped together.
    """
    return filter_quality_documents(ensure_min_partitions(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates.

    Documents are linked when their SimHashes over 3-word shingles are within Hamming distance 3.
    Duplicate rows collapse to one. Null texts and texts with no words form a single cluster, and
    null IDs sort last.
    """
    return drop_near_duplicates(
        ensure_min_partitions(docs), shingle_words=3, max_distance=3
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token IDs, their checksum and its packed position.

    Null text encodes to just the EOS token, and duplicate rows are each packed.
    """
    packed_df = pack_documents(
        ensure_min_partitions(docs), vocabulary_file(PACKING_TOKENIZER), PACKING_END_ID
    )
    return packed_df.select(
        *("doc_id", "piece", "start", "length"),
        crc32("ids").alias("ids_crc32"),
        *("sequence_id", "offset", "ids"),
    )


STAGES = [
    ("language_id", filter_by_language),
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage."""
    docs = read_table(spark, f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

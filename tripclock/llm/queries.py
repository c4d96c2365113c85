"""Queries that run each corpus operator with production settings on a data directory's full tables.

Large outputs, such as token ids, are returned as digests.
"""

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, length, lower, lpad, sha2

from tripclock.llm.byte_bpe import encode_texts, read_ranks
from tripclock.llm.frames import ensure_min_partitions
from tripclock.llm.html.extraction import extract_main_text
from tripclock.llm.language_id import fit_language_model, identify_languages
from tripclock.llm.packing import split_into_pieces, assign_to_sequences
from tripclock.llm.quality import assess_quality
from tripclock.llm.ragged import TOKEN_ID, Ragged
from tripclock.llm.simhash import near_duplicate_groups
from tripclock.llm.tasks import Batches, Columns, map_batches
from tripclock.llm.token_counts import count_tokens, read_wordpiece_vocab
from tripclock.llm.token_ids import encode_documents
from tripclock.llm.token_store import read_token_store, write_token_store
from tripclock.llm.vector_search import build_index, quantize, search_top_k
from tripclock.llm.vocabularies import vocabulary_file
from tripclock.session import new_workspace_path
from tripclock.sources.tables import read_table

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 1
WORD_PIECES = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
# Hold out 20% of the documents from training to evaluate the language ID model.
HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 <=> 0"

NEAREST_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
)
SELECT query.vec_id AS query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, other.vec_id)::INT AS rank,
       other.vec_id,
       score
FROM vectors query
JOIN vectors other ON other.vec_id <> query.vec_id,
     LATERAL (SELECT list_dot_product(query.vector, other.vector)::BIGINT AS score)
WHERE query.vec_id % 100 = 0
QUALIFY rank <= 10
"""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, f"{data_dir}/{name}.parquet"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedy WordPiece tokens in each document."""
    vocab = read_wordpiece_vocab(vocabulary_file(WORD_PIECES))
    return count_tokens(_table(spark, data_dir, "documents"), vocab)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model fitted on the training split."""
    documents = _table(spark, data_dir, "documents").withColumn(
        "held_out", expr(HELD_OUT)
    )
    model = fit_language_model(documents.filter(~col("held_out")))
    return identify_languages(documents, model, keep=["doc_id", "held_out"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, perplexity under a corpus-fitted model, and ``kept`` flag."""
    return assess_quality(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and compute its length."""
    texts = extract_main_text(_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    documents = _table(spark, data_dir, "documents")
    encoded = encode_documents(
        documents, vocabulary_file(PACKING_TOKENIZER), PACKING_END_ID
    )
    return assign_to_sequences(
        split_into_pieces(encoded).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def _with_checksums(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        *passthrough, token_ids = batch.columns
        checksums = (
            zlib.crc32(row.astype(TOKEN_ID)) for row in Ragged.from_lists(token_ids)
        )
        yield [*passthrough, np.fromiter(checksums, np.int64)]


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back their offsets, lengths and checksums."""
    documents = read_table(spark, f"{data_dir}/documents.parquet")
    path = new_workspace_path(spark)
    write_token_store(documents, path, vocabulary_file(STORE_TOKENIZER), STORE_END_ID)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(read_token_store(spark, path), _with_checksums, schema)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    ranks = read_ranks(vocabulary_file(BYTE_RANKS))
    return encode_texts(
        _table(spark, data_dir, "documents"), ranks, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for each ``vec_id`` divisible by 100."""
    vectors = quantize(read_table(spark, f"{data_dir}/embeddings.parquet"), scale=1024)
    return search_top_k(
        build_index(vectors), vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))

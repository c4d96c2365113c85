"""Read and write a tokenized corpus as ORC files sorted by ``doc_id``.

Token ids are stored in an integer array column, which ORC run-length encodes and bit-packs. Small
stripes let many tasks read one file in parallel. Row indexes and Bloom filters on ``doc_id``
support point lookups. Each row stores its token offset within its shard, and a manifest stores the
global offset of each shard.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64

from tripclock.errors import MissingInputError
from tripclock.functions.numbers import column
from tripclock.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    sanitize_text,
    iter_text_slices,
)
from tripclock.llm.token_ids import broadcast_encoder
from tripclock.session import create_small_df
from tripclock.sources.files import HadoopPath

STRIPE_BYTES = 8 * 2**20
# The smallest row index stride that ORC allows.
ROW_INDEX_STRIDE = 1000
BLOOM_FILTER_FPP = 0.01
# Caps the broadcast manifest, which has one row per shard. Past this limit, shards get larger.
MAX_SHARDS = 100_000

_STORE_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"
)
_MANIFEST_SCHEMA = (
    "shard int, first_doc_id long, last_doc_id long, n_tokens long, start long"
)


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    text: str = "text",
    shards: int | None = None,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each full document, append ``eos_id``, and write to ``path``, which must not exist.

    A single shuffle range-partitions the documents by ``doc_id`` into ``shards`` partitions. The
    default is one shard per input partition and at least one per core, so shard count rather than
    shard size scales with the corpus. The manifest is written last, so a partially written store
    cannot be read.

    Null or empty text encodes to just ``eos_id``. Null ids sort first. Rows with duplicate ids are
    all written, ordered by a hash of their text. Empty input produces an empty store. Other columns
    are ignored.
    """
    spark = documents.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path)

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        token_offset = 0
        for keys, texts in iter_text_slices(batches):
            ids = encoder.value(texts).padded(after=[eos_id])
            yield [*keys, token_offset + ids.offsets[:-1], ids.lengths, ids.to_lists()]
            token_offset += len(ids.items)

    df = documents.select(col("doc_id").cast("long"), column(text).alias("text"))
    sort_keys = ["doc_id", xxhash64("text")]
    shards = shards or max(
        df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    sorted_df = df.repartitionByRange(
        min(shards, MAX_SHARDS), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    shard = spark_partition_id().alias("shard")
    input_df = sorted_df.select("doc_id", shard, sanitize_text("text").alias("text"))
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROW_INDEX_STRIDE,
        "orc.row.index.stride": ROW_INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": BLOOM_FILTER_FPP,
    }
    map_batches(input_df, encode_partition, _STORE_SCHEMA).write.options(**options).orc(
        path
    )
    _write_manifest(spark, path)


def _write_manifest(spark: SparkSession, path: str) -> None:
    """Write one row per shard, aggregated from the metadata columns without reading token ids."""
    by_shard = spark.read.schema(_STORE_SCHEMA).orc(path).groupBy("shard")
    entries, offset = [], 0
    for row in sorted(
        by_shard.agg(F.min("doc_id"), F.max("doc_id"), F.sum("n_tokens")).collect()
    ):
        entries.append((*row, offset))
        offset += row[-1]
    create_small_df(spark, entries, _MANIFEST_SCHEMA).coalesce(1).write.orc(
        f"{path}/_index/shards"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read each shard's ``doc_id`` range, token count and global token offset."""
    if not HadoopPath(spark, f"{path}/_index/shards/*.orc").exists():
        raise MissingInputError(f"No complete token store at {path}")
    return spark.read.schema(_MANIFEST_SCHEMA).orc(f"{path}/_index/shards")


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids``, optionally filtered to ``doc_ids``.

    ``start`` is the document's global token offset. Filters on ``doc_id`` are pushed down to ORC.
    """
    manifest_df = read_manifest(spark, path).select("shard", "start")
    df = spark.read.schema(_STORE_SCHEMA).orc(path)
    if doc_ids is not None:
        df = df.filter(col("doc_id").isin(*doc_ids))
    global_offset = col("start") + col("start_in_shard")
    joined_df = df.join(broadcast(manifest_df), "shard")
    return joined_df.select("doc_id", global_offset.alias("start"), "n_tokens", "ids")

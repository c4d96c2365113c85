"""Pack tokenised documents into fixed-length training sequences with little padding.

Only the length histogram is collected to the driver. The resulting packing plan has one slot per
piece. Pieces and slots are both ranked by length and then matched by row number.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    when,
)

from tripclock.llm.frames import stored, unique_column_name
from tripclock.llm.packing_plan import PackingPlan, plan_packing
from tripclock.llm.ragged import TOKEN_ID, lengths_to_offsets, offsets_to_row_ids
from tripclock.llm.tasks import Columns, map_batches
from tripclock.llm.token_ids import encode_documents
from tripclock.operators.ranking import add_row_numbers

SEQUENCE_TOKENS = 2048


def split_into_pieces(
    encoded_df: DataFrame, max_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split the binary ``ids`` of each ``doc_id`` into (``piece``, ``start``, ``length``, ``ids``).

    Only documents longer than ``max_tokens`` are split. The first piece holds the remainder, so
    each later piece fills a whole sequence. Null or empty ``ids`` produce no rows.
    """
    token_bytes = TOKEN_ID.itemsize
    num_tokens = floor(F.length("ids") / token_bytes)
    last_piece = floor((num_tokens - 1) / max_tokens).cast("int")
    end = num_tokens - (last_piece - col("piece")) * max_tokens
    start = greatest(end - max_tokens, lit(0))
    pieces = encoded_df.filter(num_tokens > 0).withColumn(
        "piece", explode(sequence(lit(0), last_piece))
    )
    return pieces.select(
        "doc_id",
        "piece",
        start.alias("start"),
        (end - start).alias("length"),
        substring("ids", token_bytes * start + 1, token_bytes * (end - start)).alias(
            "ids"
        ),
    )


class _SlotIndex:
    """Index of a packing plan's slots, sorted by length, with one run per pattern position."""

    def __init__(self, plan: PackingPlan):
        pattern_offsets = lengths_to_offsets(np.fromiter(map(len, plan), np.int64))
        pattern_ids = offsets_to_row_ids(pattern_offsets)
        repeats = np.fromiter(plan.values(), np.int64)
        lengths = np.fromiter(
            (length for pattern in plan for length in pattern), np.int64
        )
        token_offsets = lengths_to_offsets(lengths)
        order = np.argsort(lengths, kind="stable")
        self._first_slot = lengths_to_offsets(repeats[pattern_ids][order])
        self._first_sequence = lengths_to_offsets(repeats)[pattern_ids][order]
        self._offset = (
            token_offsets[:-1] - token_offsets[pattern_offsets[pattern_ids]]
        )[order]

    def place(self, batch: pa.RecordBatch) -> Columns:
        """Return the row ID, sequence ID and token offset for each 1-based row number."""
        slot = batch["number"].to_numpy() - 1
        run = np.searchsorted(self._first_slot, slot, "right") - 1
        sequence_id = self._first_sequence[run] + slot - self._first_slot[run]
        return [batch["row"], sequence_id, self._offset[run]]


def assign_to_sequences(
    pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and the ``offset`` within it to the output of ``split_into_pieces``.

    Pieces are contiguous from offset 0. Equal-length pieces are assigned in (``doc_id``, ``piece``)
    order, and range partitioning prevents skew from common lengths. Existing ``sequence_id`` and
    ``offset`` columns are replaced; all other columns are preserved.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id_col = unique_column_name(pieces, "row")
    indexed_df = stored(pieces.withColumn(row_id_col, monotonically_increasing_id()))
    length_bin = when(col("length").between(1, max_tokens), col("length")).otherwise(0)
    histogram = np.zeros(max_tokens + 1, np.int64)
    for length, count in indexed_df.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"Every piece must have from 1 to {max_tokens} tokens")
    broadcast_slots = pieces.sparkSession.sparkContext.broadcast(
        _SlotIndex(plan_packing(histogram))
    )
    sort_keys = indexed_df.select(
        "length", "doc_id", "piece", col(row_id_col).alias("row")
    )
    ranked_df, _ = add_row_numbers(sort_keys, sort_keys.columns, "number")
    assignments = map_batches(
        ranked_df.select("row", "number"),
        lambda batches: map(broadcast_slots.value.place, batches),
        f"{row_id_col} long, sequence_id long, offset long",
    )
    return indexed_df.join(assignments.hint("merge"), row_id_col).drop(row_id_col)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int = SEQUENCE_TOKENS,
    *,
    text: str = "text",
) -> DataFrame:
    """Tokenise, split and pack documents into one row per piece with its ``ids`` and assignment.

    A null or empty text produces one piece containing only ``end_id``. Duplicate rows are packed
    separately, and null ``doc_id`` values are preserved. Empty input produces empty output. Other
    columns are ignored.
    """
    encoded_df = encode_documents(documents, tokenizer_path, end_id, text=text)
    return assign_to_sequences(split_into_pieces(encoded_df, max_tokens), max_tokens)


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids``, piece offsets and document IDs."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = assigned_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concatenated_ids.alias("ids"),
        col("parts.offset").alias("offsets"),
        col("parts.doc_id").alias("doc_ids"),
    )

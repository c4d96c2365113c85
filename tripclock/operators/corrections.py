"""Select the delivered rows to upsert for each trip."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripclock.operators.lookups import Lookup


def get_latest_deliveries(
    deliveries: DataFrame, history: DataFrame | None
) -> DataFrame:
    """Return the latest ``delivered_at`` per ``trip_id``, if strictly newer than its history.

    Only history rows at or after the earliest incoming delivery can conflict. There are none
    unless deliveries are replayed, so filtering on that cutoff keeps history out of the shuffle.
    """
    delivered_at = col("delivered_at")
    known_at = col("known_at")
    latest = F.max(delivered_at).alias("delivered_at")
    if history is None:
        return deliveries.groupBy("trip_id").agg(latest)
    earliest = deliveries.agg(F.min(delivered_at).cast("string")).first()[0]
    cutoff = lit(earliest).cast(history.schema["delivered_at"].dataType)
    recent = history.filter(delivered_at >= cutoff).select(
        "trip_id", delivered_at.alias("known_at")
    )
    return (
        deliveries.select("trip_id", "delivered_at")
        .unionByName(recent, allowMissingColumns=True)
        .groupBy("trip_id")
        .agg(latest, F.max(known_at).alias("known_at"))
        .filter(known_at.isNull() | (delivered_at > known_at))
        .drop("known_at")
    )


def select_delivery_rows(deliveries: DataFrame, latest_deliveries: Lookup) -> DataFrame:
    """Return all rows from each trip's superseding delivery, including duplicates."""
    return latest_deliveries.join(deliveries, "left_semi", also_on=["delivered_at"])

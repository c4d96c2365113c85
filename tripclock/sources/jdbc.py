"""Export a published table to a SQL database over JDBC."""

from pyspark.sql import SparkSession

from tripclock.sources.tables import read_table


def export_to_database(
    spark: SparkSession,
    table_path: str,
    jdbc_url: str,
    *,
    database_table: str = "serving_trips",
    connections: int = 4,
) -> None:
    """Overwrite a database table with the rows of a Parquet table, such as the serving table.

    Executors write using at most ``connections`` connections. The target is truncated rather than
    dropped to preserve its indexes and grants. The JDBC driver JAR must be on the classpath.
    """
    writer = read_table(spark, table_path).write.options(
        truncate=True, numPartitions=connections
    )
    writer.jdbc(jdbc_url, database_table, mode="overwrite")

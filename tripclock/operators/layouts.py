"""Merge the schemas of different trip files and conform the data to a common schema."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StructField,
    StructType,
)

from tripclock.errors import SchemaError
from tripclock.functions.numbers import column

# New names for raw columns that would collide with derived columns.
COLUMN_RENAMES = {"month": "billing_month"}


def merge_schemas(*schemas: StructType) -> StructType:
    """Merge raw schemas by column name, widening types where they differ."""
    types: dict[str, DataType] = {}
    for schema in schemas:
        for field in schema:
            name = COLUMN_RENAMES.get(field.name, field.name)
            types[name] = _wider_type(
                name, types.get(name, field.dataType), field.dataType
            )
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def conform_to_schema(trips: DataFrame, schema: StructType) -> DataFrame:
    """Cast raw trips to ``schema``; raise ``SchemaError`` if that would drop or narrow a column."""
    mismatches = [
        field.name
        for field in merge_schemas(schema, trips.schema)
        if field not in schema
    ]
    if mismatches:
        raise SchemaError(
            f"The table's schema has no room for column {', '.join(mismatches)}"
        )
    return cast_to_schema(trips.withColumnsRenamed(COLUMN_RENAMES), schema)


def conform_to_table(df: DataFrame, schema: StructType) -> DataFrame:
    """Project to a table's schema; raise ``SchemaError`` if a column is missing or too wide."""
    dtypes = {field.name: field.dataType for field in df.schema}
    mismatches = [
        f.name
        for f in schema
        if f.name not in dtypes
        or _wider_type(f.name, f.dataType, dtypes[f.name]) != f.dataType
    ]
    if mismatches:
        raise SchemaError(
            f"The rows do not fit the table's column {', '.join(mismatches)}"
        )
    return cast_to_schema(df, schema)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns in order, filling missing columns with null."""
    source_cols = {name: column(name) for name in df.columns}
    return df.select(
        *(
            source_cols.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in schema
        )
    )


def union_sources(sources: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Union sources under their merged schema, adding each source's name as ``source_table``."""
    schema = merge_schemas(*(trips.schema for _, trips in sources))
    conformed_dfs = (
        conform_to_schema(trips, schema).withColumn("source_table", lit(name))
        for name, trips in sources
    )
    return reduce(DataFrame.unionByName, conformed_dfs)


def _wider_type(name: str, left: DataType, right: DataType) -> DataType:
    if left == right:
        return left
    if isinstance(left, IntegralType) and isinstance(right, IntegralType):
        return LongType()
    if isinstance(left, NumericType) and isinstance(right, NumericType):
        return DoubleType()
    raise SchemaError(
        f"Column {name} is {left.simpleString()} in one layout and {right.simpleString()} in another"
    )

"""Read the landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closeline import schema

_DECLARED = {
    "daily_quotes": schema.QUOTES,
    "instruments": schema.INSTRUMENTS,
    "exchanges": schema.EXCHANGES,
    "watchlists": schema.WATCHLISTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; known tables are read with their declared schema."""
    reader = spark.read
    if name in _DECLARED:
        reader = reader.schema(_DECLARED[name])
    return reader.parquet(table_path(tables_dir, name))


def read_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_quotes")

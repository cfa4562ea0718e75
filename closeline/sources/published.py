"""Tables published by year in complete versions, each replacing the one before.

A place holds two slots. A new version is written to the slot that is not in
use, and its list of contents last: only then do readers see it. A stop at any
moment leaves the earlier version readable, and the next run starts over in the
same slot. After the switch the old slot is emptied, so nothing piles up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.functions.lineage import materialize
from closeline.sources.price_table import is_missing

SLOTS = ("slot_a", "slot_b")

YEAR = "yr"

CONTENTS = "version long, table_name string, yr string, location string, row_count long, fingerprint string, changed boolean"


class NothingPublishedError(LookupError):
    """There is no complete version at the place."""


def _replace(df: DataFrame, path: str, *partitions: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partitions).parquet(path)


def _slot_contents(spark: SparkSession, place: str, slot: str) -> DataFrame:
    try:
        return spark.read.schema(CONTENTS).parquet(f"{place}/{slot}/contents")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], CONTENTS)


def _versions(spark: SparkSession, place: str) -> dict[str, int]:
    """Version number in each slot; 0 if the slot has no complete one."""
    found = {slot: _slot_contents(spark, place, slot).agg(F.max("version")).first()[0] for slot in SLOTS}
    return {slot: version or 0 for slot, version in found.items()}


def _fingerprint(columns: list[str]) -> Column:
    """Digest of a set of rows that ignores their order but not how often each occurs."""
    row = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    halves = [F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return F.concat_ws(" ", *halves)


def contents(spark: SparkSession, place: str) -> DataFrame:
    """One row per table and year of the version at ``place``: where it is, its rows, and whether it changed."""
    place = place.rstrip("/")
    versions = _versions(spark, place)
    slot = max(versions, key=versions.get)
    if not versions[slot]:
        raise NothingPublishedError(place)
    return _slot_contents(spark, place, slot)


def read_published(spark: SparkSession, place: str, name: str) -> DataFrame:
    """The rows of one published table, with their year as ``yr``."""
    place = place.rstrip("/")
    versions = _versions(spark, place)
    slot = max(versions, key=versions.get)
    if not versions[slot]:
        raise NothingPublishedError(place)
    return spark.read.option("basePath", f"{place}/{slot}/{name}").parquet(f"{place}/{slot}/{name}")


def publish(spark: SparkSession, tables: dict[str, DataFrame], place: str, date_col: str = "trade_date") -> DataFrame:
    """Replaces what is published at ``place`` by ``tables``, and returns the new contents.

    ``changed`` tells whether a year's rows differ from those of the version that
    was replaced, in any row or value; at an empty place all are changed. Each
    year is one folder, sorted by ticker, so that a reader of some years or
    tickers skips the rest. ``tables`` must not read from ``place``.
    """
    place = place.rstrip("/")
    versions = _versions(spark, place)
    slot, other = sorted(SLOTS, key=versions.get)
    nothing = spark.createDataFrame([], CONTENTS)
    _replace(nothing, f"{place}/{slot}/contents")
    found = []
    for name, df in tables.items():
        path = f"{place}/{slot}/{name}"
        dated = df.withColumn(YEAR, F.date_format(date_col, "yyyy"))
        by = [c for c in (YEAR, "ticker", date_col) if c in dated.columns]
        _replace(dated.repartitionByRange(*by).sortWithinPartitions(*by), path, YEAR)
        back = spark.read.schema(dated.schema).parquet(path)
        years = back.groupBy(YEAR).agg(F.count(F.lit(1)).alias("row_count"), _fingerprint(df.columns).alias("fingerprint"))
        place_of = F.concat(F.lit(f"{path}/{YEAR}="), YEAR)
        found.append(years.select(F.lit(name).alias("table_name"), YEAR, place_of.alias("location"), "row_count", "fingerprint"))
    before = _slot_contents(spark, place, other).select("table_name", YEAR, F.col("fingerprint").alias("before"))
    rows = reduce(DataFrame.unionByName, found).join(before, ["table_name", YEAR], "left")
    rows = rows.withColumn("changed", ~F.col("before").eqNullSafe(F.col("fingerprint"))).drop("before")
    rows = materialize(rows.withColumn("version", F.lit(versions[other] + 1).cast("long")).select(*nothing.columns))
    _replace(rows.coalesce(1), f"{place}/{slot}/contents")
    _replace(nothing, f"{place}/{other}/contents")
    for name, df in tables.items():
        _replace(df.limit(0).withColumn(YEAR, F.lit("")), f"{place}/{other}/{name}", YEAR)
    return rows

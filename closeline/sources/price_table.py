"""A price-like table partitioned by period (month or day), updated in place by key.

Updates rewrite only the period partitions they touch
(``partitionOverwriteMode=dynamic``): unchanged periods are never read or
written, which is what makes late-quote merges and streaming upserts cost
in proportion to the change, not to the table. Month partitions suit tables
rebuilt or merged in bulk; day partitions suit tables updated every day by
a stream, where a month partition would be rewritten every day.

An update is first written whole beside the periods and marked as open until
they are replaced. If a job stops in between, reads take those periods from the
update, and the next update completes it, so no row is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from closeline.functions.numeric import utc_date

PARTITION = "period"
KEY = ["trade_date", "ticker"]
# Text of the period partition; both sort as dates, and a month sorts before its days.
GRAINS = {"month": "yyyy-MM", "day": "yyyy-MM-dd"}


def with_partition(df: DataFrame, date_col: str = "trade_date", grain: str = "month") -> DataFrame:
    """Add the period partition column of ``date_col`` (a date, or an instant taken in UTC)."""
    c = F.col(date_col)
    if isinstance(df.schema[date_col].dataType, T.TimestampType):
        c = utc_date(c)
    return df.withColumn(PARTITION, F.date_format(c, GRAINS[grain]))


def _clustered(df: DataFrame, by: list[str]) -> DataFrame:
    """Range-partition by period, then ``by``, so each task writes a contiguous run of periods
    (a few files per period) instead of one file in every period it happens to hold."""
    return df.repartitionByRange(PARTITION, *by)


def write_table(df: DataFrame, path: str, date_col: str = "trade_date", grain: str = "month") -> None:
    """Replace the whole table at ``path`` with ``df``."""
    _clustered(with_partition(df, date_col, grain), ["ticker"]).write.mode("overwrite").partitionBy(PARTITION).parquet(path)


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because there is nothing at the path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _declared(columns: T.StructType) -> T.StructType:
    return T.StructType([*columns.fields, T.StructField(PARTITION, T.StringType())])


def _open_update(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame | None:
    """The periods of an update that was written, but may not have replaced those of the table."""
    try:
        if spark.read.schema("id long").parquet(f"{path}/_update/open").isEmpty():
            return None
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
    return spark.read.schema(_declared(columns)).parquet(f"{path}/_update/periods")


def _replace_periods(spark: SparkSession, path: str, periods: DataFrame) -> None:
    """Puts the periods of the open update in place of the table's and closes it."""
    (
        periods.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(path)
    )
    spark.range(0).write.mode("overwrite").parquet(f"{path}/_update/open")


def read_partitioned(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """The table's rows with the period partition column; empty if the table does not exist yet.

    A join on the partition column lets dynamic partition pruning skip the
    periods the other side does not hold.
    """
    try:
        stored = spark.read.schema(_declared(columns)).parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        stored = spark.createDataFrame([], _declared(columns))
    update = _open_update(spark, path, columns)
    if update is not None:
        stored = stored.join(update.select(PARTITION).distinct(), PARTITION, "left_anti").unionByName(update)
    # a period whose rows were all deleted holds one row without values
    return stored.where(F.coalesce(*[F.col(f.name).cast("string") for f in columns.fields]).isNotNull())


def read_table(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """The table's rows (without the partition column); an empty frame if it does not exist yet."""
    return read_partitioned(spark, path, columns).select([f.name for f in columns.fields])


def upsert(spark: SparkSession, path: str, rows: DataFrame, columns: T.StructType,
           deleted: DataFrame | None = None, key: list[str] = KEY,
           date_col: str = "trade_date", grain: str = "month") -> None:
    """Replace rows by ``key`` with ``rows`` and drop the ``deleted`` keys.

    Only the period partitions holding a changed key are rewritten; replaying
    the same update gives the same table.
    A period whose every row is deleted gets one row without values, which
    reads leave out (a dynamic overwrite cannot write an empty partition).
    ``grain`` must be the one the table was written with.
    """
    if rows.isEmpty() and (deleted is None or deleted.isEmpty()):
        return
    interrupted = _open_update(spark, path, columns)
    if interrupted is not None:
        _replace_periods(spark, path, interrupted)
    rows = rows.select([f.name for f in columns.fields])
    changed_keys = rows.select(*key)
    if deleted is not None:
        changed_keys = changed_keys.unionByName(deleted.select(*key))
    touched = with_partition(changed_keys, date_col, grain).select(PARTITION).distinct()
    current = read_partitioned(spark, path, columns)
    kept = current.join(touched, PARTITION, "left_semi").join(changed_keys, key, "left_anti")
    by = [k for k in key if k != date_col]
    left = kept.unionByName(with_partition(rows, date_col, grain))
    emptied = touched.join(left.select(PARTITION).distinct(), PARTITION, "left_anti")
    merged = _clustered(left.unionByName(emptied, allowMissingColumns=True), by)
    merged.write.mode("overwrite").parquet(f"{path}/_update/periods")
    spark.range(1).write.mode("overwrite").parquet(f"{path}/_update/open")
    _replace_periods(spark, path, _open_update(spark, path, columns))

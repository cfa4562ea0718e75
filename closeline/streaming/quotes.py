"""Structured Streaming over landed quote files.

Quote files are read as a stream with the declared schema. Each micro-batch
is applied to month-partitioned Parquet tables in ``foreachBatch``:

* prices -- a delivery replaces the stored close of its (date, symbol) only
  if it ranks higher by the selection rule (later arrival, then a non-null,
  larger close). The rule is a maximum, so re-applying a batch after a
  failure leaves the table as it was, and the query's checkpoint makes the
  stream resume after its last committed batch.
* returns -- only the return rows a changed close affects are recomputed:
  its own date and the ticker's next priced date.
* drawdowns -- a changed close can move the running peak of every later date
  of its ticker, so those rows are recomputed and the ones that differ are
  written back.

Only the day partitions holding changed keys are rewritten.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from closeline import schema
from closeline.functions.lineage import materialize
from closeline.functions.numeric import round_half_up, safe_divide, utc_date
from closeline.operators import returns as returns_ops
from closeline.operators.prices import select_closes_with_arrival
from closeline.sources import price_table

STORED_PRICES = schema.STORED_PRICES
DRAWDOWNS = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("peak_price", T.DoubleType()),
        T.StructField("drawdown", T.DoubleType()),
    ]
)
# Tables kept by a live stream change every day, so by default they are
# partitioned by day; a backfill of a long history in one go may use "month".
DEFAULT_GRAIN = "day"

ARRIVALS = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("feed", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("late_rows", T.LongType()),
    ]
)


def quote_stream(spark: SparkSession, source_dir: str, file_pattern: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """Quote files at ``source_dir``, a folder or a single file, as a stream with the declared schema."""
    reader = spark.readStream.schema(schema.QUOTES)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _rank(close: str = "close_price", received_at: str = "received_at") -> F.Column:
    c = F.col(close)
    return F.struct(F.col(received_at), c.isNotNull(), F.coalesce(c, F.lit(0.0)))


def pending_changes(spark: SparkSession, batch: DataFrame, prices_path: str,
                    grain: str = DEFAULT_GRAIN) -> DataFrame:
    """The batch's winning deliveries that rank above the stored close of their key.

    Columns: trade_date, ticker, close_price, received_at (the new delivery)
    and old_close, old_received_at, had_row (the stored one, NULL if new).
    The stored table is read only in the days the batch touches.
    """
    incoming = select_closes_with_arrival(batch)
    stored = price_table.read_partitioned(spark, prices_path, STORED_PRICES)
    keys = price_table.with_partition(incoming.select("trade_date", "ticker"), grain=grain)
    old = stored.join(keys, [price_table.PARTITION, "trade_date", "ticker"], "left_semi").select(
        "trade_date",
        "ticker",
        F.col("close_price").alias("old_close"),
        F.col("received_at").alias("old_received_at"),
        F.lit(True).alias("had_row"),
    )
    j = incoming.join(old, ["trade_date", "ticker"], "left")
    return j.where(F.col("had_row").isNull() | (_rank() > _rank("old_close", "old_received_at")))


def _logged_changes(spark: SparkSession, batch: DataFrame, prices_path: str, log_dir: str,
                    batch_id: int, grain: str) -> DataFrame:
    """The batch's pending changes, written once to ``log_dir`` before anything is applied.

    A replay of the same batch (after a failure part-way through the handler)
    reads the logged changes back instead of recomputing them against a price
    table that may already hold them, so tables derived from the changed keys
    are still brought up to date. A marker written after the log marks it complete.
    """
    path = f"{log_dir.rstrip('/')}/batch={batch_id}"
    try:
        if spark.read.parquet(f"{path}_complete").count() == 1:
            return spark.read.parquet(path)
    except AnalysisException as error:
        if not price_table.is_missing(error):
            raise
    pending_changes(spark, batch, prices_path, grain).write.mode("overwrite").parquet(path)
    spark.range(1).write.mode("overwrite").parquet(f"{path}_complete")
    return spark.read.parquet(path)


def apply_deliveries(spark: SparkSession, batch: DataFrame, prices_path: str,
                     log_dir: str | None = None, batch_id: int | None = None,
                     grain: str = DEFAULT_GRAIN) -> DataFrame:
    """Upsert a batch of deliveries into the stored price table.

    Returns the keys whose close changed (or that are new), with
    ``close_price`` (new) and ``old_close``/``had_row`` (before). With
    ``log_dir`` the changes are logged per batch first (see ``_logged_changes``).
    """
    if log_dir is not None:
        wins = _logged_changes(spark, batch, prices_path, log_dir, batch_id, grain)
    else:
        wins = materialize(pending_changes(spark, batch, prices_path, grain))
    price_table.upsert(spark, prices_path, wins, STORED_PRICES, grain=grain)
    changed = wins.where(F.col("had_row").isNull() | ~F.col("close_price").eqNullSafe(F.col("old_close")))
    return changed.select("trade_date", "ticker", "close_price", "old_close", "had_row")


def stored_price_rows(spark: SparkSession, prices_path: str) -> DataFrame:
    return price_table.read_table(spark, prices_path, STORED_PRICES).select("trade_date", "ticker", "close_price")


def _window_start(changed: DataFrame) -> str | None:
    """First day of the month before the batch's earliest changed date, as partition text."""
    first = changed.agg(F.min("trade_date")).first()[0]
    if first is None:
        return None
    before = first.replace(day=1) - dt.timedelta(days=1)
    return before.replace(day=1).strftime("%Y-%m-%d")


def recent_series(spark: SparkSession, prices_path: str, changed: DataFrame) -> DataFrame:
    """Price rows of the changed tickers from the month before the earliest change on.

    Only those day partitions are read. A ticker with no priced row before
    its earliest change inside that window (a new ticker, or one back from a
    long suspension) gets its whole history instead, so every changed date
    still sees its previous priced close.
    """
    tickers = changed.select("ticker").distinct()
    start = _window_start(changed)
    stored = price_table.read_partitioned(spark, prices_path, STORED_PRICES)
    window = stored.where(F.col(price_table.PARTITION) >= F.lit(start)).join(tickers, "ticker", "left_semi")
    window = window.select("trade_date", "ticker", "close_price")
    since = changed.groupBy("ticker").agg(F.min("trade_date").alias("since"))
    covered = (
        window.where(F.col("close_price").isNotNull())
        .join(since, "ticker")
        .where(F.col("trade_date") < F.col("since"))
        .select("ticker")
        .distinct()
    )
    short = since.select("ticker").join(covered, "ticker", "left_anti")
    full = stored_price_rows(spark, prices_path).join(short, "ticker", "left_semi")
    return materialize(window.join(short, "ticker", "left_anti").unionByName(full))


def refresh_returns(spark: SparkSession, changed: DataFrame, prices_path: str, returns_path: str,
                    grain: str = DEFAULT_GRAIN) -> None:
    """Recompute the return rows that changed closes affect and upsert them.

    A return row is affected if a close changed on its date or since the
    previous priced date. The latest change up to each row is carried forward
    in one pass per ticker.
    """
    series = recent_series(spark, prices_path, changed)
    rets = returns_ops.daily_returns(series)
    priced = series.where(F.col("close_price").isNotNull()).select(
        "ticker", "trade_date", F.lag("trade_date").over(returns_ops.by_ticker()).alias("prev_date"),
        F.lit(None).cast("date").alias("changed_date"), F.lit(True).alias("priced"))
    marks = changed.select(
        "ticker", "trade_date", F.lit(None).cast("date").alias("prev_date"),
        F.col("trade_date").alias("changed_date"), F.lit(False).alias("priced"))
    so_far = Window.partitionBy("ticker").orderBy("trade_date").rangeBetween(Window.unboundedPreceding, 0)
    latest = priced.unionByName(marks).withColumn("latest_change", F.max("changed_date").over(so_far))
    hit = latest.where("priced and latest_change >= coalesce(prev_date, latest_change)").select("ticker", "trade_date")
    affected = rets.join(hit, ["ticker", "trade_date"]).select("trade_date", "ticker", "daily_return")
    gone = changed.where(F.col("close_price").isNull()).select("trade_date", "ticker")
    price_table.upsert(spark, returns_path, materialize(affected), schema.RETURNS, deleted=gone, grain=grain)


def refresh_drawdowns(spark: SparkSession, changed: DataFrame, prices_path: str, drawdown_path: str,
                      grain: str = DEFAULT_GRAIN) -> None:
    """Recompute drawdowns of changed tickers from their earliest changed date; write the rows that differ.

    The running peak before the earliest change comes from the stored
    drawdown row of the last priced date before it, so only the recent
    window of prices is read (whole history only for tickers without such a row).
    """
    since = changed.groupBy("ticker").agg(F.min("trade_date").alias("since"))
    series = recent_series(spark, prices_path, changed).where(F.col("close_price").isNotNull())
    start = _window_start(changed)
    stored = price_table.read_partitioned(spark, drawdown_path, DRAWDOWNS).where(
        F.col(price_table.PARTITION) >= F.lit(start)
    ).join(since, "ticker")
    peak_before = stored.where(F.col("trade_date") < F.col("since")).groupBy("ticker").agg(
        F.max_by("peak_price", "trade_date").alias("peak_before")
    )
    run_max = F.max("close_price").over(returns_ops.running())
    fresh = (
        series.select("*", run_max.alias("run_max"))
        .join(since, "ticker")
        .where(F.col("trade_date") >= F.col("since"))
        .join(peak_before, "ticker", "left")
        .select("trade_date", "ticker", "close_price",
                F.greatest("peak_before", "run_max").alias("peak_price"))
    )
    dd = safe_divide(F.col("close_price") - F.col("peak_price"), F.col("peak_price"))
    fresh = fresh.select("*", round_half_up(dd, 6).alias("drawdown"))
    cols = [f.name for f in DRAWDOWNS.fields]
    old = stored.where(F.col("trade_date") >= F.col("since")).select(
        "trade_date", "ticker", *[F.col(c).alias(f"old_{c}") for c in cols[2:]]
    )
    cmp = fresh.join(old, ["trade_date", "ticker"], "left")
    same = F.lit(True)
    for c in cols[2:]:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    differing = cmp.where(~same).select(*cols)
    gone = changed.where(F.col("close_price").isNull()).select("trade_date", "ticker")
    price_table.upsert(spark, drawdown_path, materialize(differing), DRAWDOWNS, deleted=gone, grain=grain)


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               once: bool = True, name: str | None = None):
    """Apply ``handle`` to each batch; with ``once``, to what has landed so far, and wait for the end."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def incremental_quote_load(spark: SparkSession, stream: DataFrame, state_root: str, once: bool = True,
                           grain: str = DEFAULT_GRAIN):
    """Keep ``<state_root>/stock_prices`` current with every delivery; returns the streaming query."""
    prices_path = f"{state_root.rstrip('/')}/stock_prices"

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_deliveries(spark, batch, prices_path, grain=grain)

    return run_stream(stream, handle, f"{state_root.rstrip('/')}/_checkpoints/prices", once)


def streaming_daily_returns(spark: SparkSession, stream: DataFrame, state_root: str, once: bool = True,
                            grain: str = DEFAULT_GRAIN):
    """Keep ``<state_root>/stock_returns`` current (and the price table beneath it)."""
    root = state_root.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = apply_deliveries(spark, batch, f"{root}/stock_prices", f"{root}/_changes/returns", batch_id, grain)
        if not changed.isEmpty():
            refresh_returns(spark, changed, f"{root}/stock_prices", f"{root}/stock_returns", grain)

    return run_stream(stream, handle, f"{root}/_checkpoints/returns", once)


def streaming_drawdown(spark: SparkSession, stream: DataFrame, state_root: str, once: bool = True,
                       grain: str = DEFAULT_GRAIN):
    """Keep ``<state_root>/drawdown`` current (and the price table beneath it)."""
    root = state_root.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = apply_deliveries(spark, batch, f"{root}/stock_prices", f"{root}/_changes/drawdown", batch_id, grain)
        if not changed.isEmpty():
            refresh_drawdowns(spark, changed, f"{root}/stock_prices", f"{root}/drawdown", grain)

    return run_stream(stream, handle, f"{root}/_checkpoints/drawdown", once)


def quote_arrivals_by_hour(spark: SparkSession, stream: DataFrame, state_root: str, once: bool = True):
    """Count quote rows per UTC hour of arrival, feed and symbol as they stream in.

    Each batch writes the counts of its own rows to a folder of its own under
    ``<state_root>/arrivals``, which a replay replaces; ``hourly_arrivals`` sums
    them by hour and feed. Rows count in their own hour however late they land,
    and no state is kept between batches.
    """
    root = state_root.rstrip("/")
    late = (F.col("quote_date") < utc_date("received_at")).cast("long")
    hour = F.window("received_at", "1 hour").getField("start")

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(hour.alias("hour_start"), "feed", "symbol").agg(
            F.count(F.lit(1)).alias("rows"), F.sum(late).alias("late_rows")
        )
        counts.write.mode("overwrite").parquet(f"{root}/arrivals/batch={batch_id}")

    return run_stream(stream, handle, f"{root}/_checkpoints/arrivals", once)


def hourly_arrivals(spark: SparkSession, state_root: str) -> DataFrame:
    """Rows, late rows and distinct symbols per (hour_start, feed) from the arrivals table."""
    counts = price_table.read_table(spark, f"{state_root.rstrip('/')}/arrivals", ARRIVALS)
    detail = counts.groupBy("hour_start", "feed", "symbol").agg(
        F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows")
    )
    return detail.groupBy("hour_start", "feed").agg(
        F.sum("rows").alias("rows"),
        F.sum("late_rows").alias("late_rows"),
        F.count(F.lit(1)).alias("distinct_symbols"),
    )


def final_arrivals(spark: SparkSession, state_root: str, disorder_hours: int = 0) -> DataFrame:
    """The ``hourly_arrivals`` that no further row can change.

    Deliveries land in order of arrival, so an hour is final once a row of a
    later hour has been counted. If files can land out of order, by up to
    ``disorder_hours``, an hour waits that much longer. Rows that come later all
    the same are not lost: they count in their hour from then on.
    """
    counts = price_table.read_table(spark, f"{state_root.rstrip('/')}/arrivals", ARRIVALS)
    latest = counts.agg(F.max(F.unix_micros("hour_start"))).first()[0] or 0
    before = latest - disorder_hours * 3_600_000_000
    return hourly_arrivals(spark, state_root).where(F.unix_micros("hour_start") < before)

"""Multi-step jobs: base files, table loads, analytics exports and dashboard datasets.

Every job computes the price and return tables once, materialises them, and
reuses the written copies for all later steps. Every write replaces earlier
output of the same name, so a rerun after a stop gives the same files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.functions.lineage import materialize
from closeline.operators import correlation, quality, reports, reshape, returns, risk
from closeline.operators.prices import select_closes, select_closes_with_arrival
from closeline.sources import base_tables, csv_files, price_table
from closeline import schema


class DuplicateKeyError(ValueError):
    """A (trade_date, ticker) key repeats in a price table."""


def check_unique_prices(prices: DataFrame) -> None:
    """Fail if any (trade_date, ticker) key repeats."""
    dup = (
        prices.groupBy("trade_date", "ticker")
        .agg(F.count(F.lit(1)).alias("c"))
        .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)))
        .first()[0]
    )
    if dup:
        raise DuplicateKeyError(f"{dup} repeated (trade_date, ticker) rows; nothing was written")


def _counts(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


def base_tables_from_quotes(quotes: DataFrame, tickers: Iterable[str] | None = None,
                            start: dt.date | str | None = None,
                            end: dt.date | str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(prices, returns, summary) for a selection, prices and returns materialised once.

    Stops with ``DuplicateKeyError`` before anything is written if a price key repeats.
    """
    prices = materialize(select_closes(quotes, tickers, start, end))
    check_unique_prices(prices)
    rets = materialize(returns.daily_returns(prices))
    summary = risk.summary_stats(prices)
    return prices, rets, summary


def base_files_build(spark: SparkSession, quotes: DataFrame, out_dir: str,
                     tickers: Iterable[str] | None = None, start=None, end=None) -> DataFrame:
    """Landed quotes to the three base CSV files; one row per output with its row_count."""
    prices, rets, summary = base_tables_from_quotes(quotes, tickers, start, end)
    files = csv_files.write_base_csv(spark, prices, rets, summary, out_dir)
    return files.select(
        F.regexp_replace("file_name", r"\.csv$", "").alias("output_name"), "row_count"
    )


# The seven exported analytics, with the columns and sort keys of each file.
EXPORTS = {
    "cumulative_returns": (["trade_date", "ticker", "cumulative_return"], ["ticker", "trade_date"]),
    "rolling_volatility_30d": (["trade_date", "ticker", "rolling_vol_30d"], ["ticker", "trade_date"]),
    "drawdown": (["trade_date", "ticker", "close_price", "peak_price", "drawdown"], ["ticker", "trade_date"]),
    "monthly_returns": (
        ["year_month", "ticker", "trading_days", "avg_daily_return", "compound_monthly_return"],
        ["ticker", "year_month"],
    ),
    "correlation_matrix": (["ticker_a", "ticker_b", "correlation"], ["ticker_a", "ticker_b"]),
    "annual_returns": (["yr", "ticker", "annual_return"], ["ticker", "yr"]),
    "best_worst_days": (["ticker", "type", "trade_date", "daily_return"], ["ticker", "type", "trade_date"]),
}


def analytics(prices: DataFrame, rets: DataFrame) -> dict[str, DataFrame]:
    """The seven exported analytics over the base price and return tables."""
    return {
        "cumulative_returns": returns.cumulative_returns(rets),
        "rolling_volatility_30d": risk.rolling_volatility(rets, window=30),
        "drawdown": risk.drawdown(prices),
        "monthly_returns": returns.monthly_returns(rets),
        # a sorted write reads its input more than once; the exchange keeps it from multiplying all pairs each time
        "correlation_matrix": correlation.correlation_matrix(rets, moments="own").repartition("ticker_a"),
        "annual_returns": returns.annual_returns(prices),
        "best_worst_days": returns.best_worst_days(rets),
    }


def export_analytics(spark: SparkSession, prices: DataFrame, rets: DataFrame, out_dir: str) -> DataFrame:
    """Write each analytics query as ``<name>.csv`` under ``out_dir``; one row per query."""
    rows = []
    for name, df in analytics(prices, rets).items():
        cols, order = EXPORTS[name]
        n = csv_files.write_csv(df.select(*cols), f"{out_dir.rstrip('/')}/{name}.csv", sort_by=order)
        rows.append((name, n))
    return _counts(spark, rows, "query_name string, row_count bigint")


def read_base_files(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three base CSV files as typed tables; fails if any line does not parse."""
    d = base_dir.rstrip("/")
    out = []
    for reader, name in (
        (csv_files.read_prices_csv, "stock_prices.csv"),
        (csv_files.read_returns_csv, "stock_returns.csv"),
        (csv_files.read_summary_csv, "stock_summary.csv"),
    ):
        good, bad = reader(spark, f"{d}/{name}")
        broken = csv_files.count_unparsed(bad)
        if broken:
            raise ValueError(f"{broken} lines of {name} do not parse")
        out.append(good)
    return out[0], out[1], out[2]


def analytics_load_export(spark: SparkSession, base_dir: str, table_root: str, export_dir: str) -> DataFrame:
    """Read the base files, replace the three tables, export the seven analytics."""
    prices, rets, summary = read_base_files(spark, base_dir)
    tables = base_tables.replace_tables(spark, prices, rets, summary, table_root)
    p = base_tables.read_base_table(spark, table_root, "stock_prices")
    r = base_tables.read_base_table(spark, table_root, "stock_returns")
    exports = export_analytics(spark, p, r, export_dir)
    return tables.select(F.lit("table").alias("kind"), F.col("table_name").alias("output_name"), "row_count").unionByName(
        exports.select(F.lit("export").alias("kind"), F.col("query_name").alias("output_name"), "row_count")
    )


def daily_refresh(spark: SparkSession, quotes: DataFrame, out_root: str,
                  tickers: Iterable[str] | None = None, start=None, end=None) -> DataFrame:
    """Both phases in one job: base files, tables and the seven exports from landed quotes."""
    root = out_root.rstrip("/")
    prices, rets, summary = base_tables_from_quotes(quotes, tickers, start, end)
    files = csv_files.write_base_csv(spark, prices, rets, summary, f"{root}/base_files")
    tables = base_tables.replace_tables(spark, prices, rets, summary, f"{root}/tables")
    exports = export_analytics(spark, prices, rets, f"{root}/exports")
    return (
        files.select(F.lit("file").alias("kind"), F.regexp_replace("file_name", r"\.csv$", "").alias("output_name"), "row_count")
        .unionByName(tables.select(F.lit("table").alias("kind"), F.col("table_name").alias("output_name"), "row_count"))
        .unionByName(exports.select(F.lit("export").alias("kind"), F.col("query_name").alias("output_name"), "row_count"))
    )


def dashboard_datasets(prices: DataFrame, rets: DataFrame) -> dict[str, DataFrame]:
    """The datasets the three dashboard pages read."""
    cum = returns.cumulative_returns(rets)
    return {
        "vw_cumulative_returns": reports.cumulative_view(cum),
        "latest_returns": returns.latest_returns(cum),
        "rolling_volatility_30d": risk.rolling_volatility(rets, window=30),
        "vw_drawdown": reports.drawdown_view(risk.drawdown(prices)),
        "vw_monthly_performance": reports.monthly_view(returns.monthly_returns(rets)),
        "annual_matrix": reports.annual_matrix(returns.annual_returns(prices)),
    }


def _write_dataset(df: DataFrame, path: str) -> int:
    from pyspark.sql import Observation

    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(seen.get["rows"])


def dashboard_refresh(spark: SparkSession, quotes: DataFrame, out_root: str) -> DataFrame:
    """Write every dashboard dataset as a Parquet table under ``out_root``; one row per dataset."""
    prices = materialize(select_closes(quotes))
    rets = materialize(returns.daily_returns(prices))
    rows = [
        (name, _write_dataset(df, f"{out_root.rstrip('/')}/{name}"))
        for name, df in dashboard_datasets(prices, rets).items()
    ]
    return _counts(spark, rows, "dataset string, row_count bigint")


def busiest_tickers(prices: DataFrame, n: int = 5) -> list[str]:
    """The ``n`` tickers with the most priced days (ties by ticker), a default sheet selection."""
    top = (
        prices.where(F.col("close_price").isNotNull())
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("days"))
        .orderBy(F.col("days").desc(), F.col("ticker"))
        .limit(n)
        .collect()
    )
    return [r["ticker"] for r in top]


def workbook_datasets(spark: SparkSession, quotes: DataFrame, tickers: Iterable[str],
                      out_root: str) -> DataFrame:
    """Summary, daily price sheet and daily return sheet (with gain/loss flags) for ``tickers``.

    Sheet columns are the tickers themselves (``KLV.B`` stays ``KLV.B``).
    """
    tickers = list(tickers)
    root = out_root.rstrip("/")
    prices = materialize(select_closes(quotes, tickers))
    summary = risk.summary_stats(prices)
    price_sheet = reshape.to_wide(prices, tickers, "close_price", names="ticker")
    padded = returns.daily_returns(prices, gaps="pad")
    return_sheet = materialize(reshape.complete_dates(reshape.to_wide(padded, tickers, "daily_return", names="ticker")))
    directions = reshape.return_direction(return_sheet, tickers, names="ticker")
    rows = [
        ("summary", _write_dataset(summary, f"{root}/summary")),
        ("daily_prices", _write_dataset(price_sheet, f"{root}/daily_prices")),
        ("daily_returns", _write_dataset(return_sheet, f"{root}/daily_returns")),
    ]
    _write_dataset(directions, f"{root}/daily_return_directions")
    return _counts(spark, rows, "sheet string, row_count bigint")


def quarantine_bad_quotes(quotes: DataFrame, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Write usable rows as the clean quote table and unusable ones, with a reason, as the quarantine.

    Returns (clean, quarantined) read back from the written tables.
    """
    spark = quotes.sparkSession
    root = out_root.rstrip("/")
    clean, bad = quality.split_quotes(quotes)
    bad.write.mode("overwrite").parquet(f"{root}/quarantined_quotes")
    clean.write.mode("overwrite").parquet(f"{root}/clean_quotes")
    return spark.read.parquet(f"{root}/clean_quotes"), spark.read.parquet(f"{root}/quarantined_quotes")


def utc_instant(at: dt.datetime | str) -> F.Column:
    """A timestamp literal that does not depend on the session's time zone; UTC where ``at`` names none."""
    at = dt.datetime.fromisoformat(at) if isinstance(at, str) else at
    return F.lit((at if at.tzinfo else at.replace(tzinfo=dt.UTC)).isoformat()).cast("timestamp")


def merge_late_quotes(spark: SparkSession, quotes: DataFrame, table_path: str,
                      cutoff: dt.datetime | str) -> DataFrame:
    """Merge deliveries received at or after ``cutoff`` into the price table at ``table_path``.

    Only keys with a late delivery are re-selected (over all their
    deliveries), compared with the stored rows, and written back by
    rewriting just the month partitions that change. Returns one row per
    inserted or updated key with the old and new close. A cutoff without a
    time zone is in UTC.
    """
    cut = utc_instant(cutoff)
    late_keys = quotes.where(F.col("received_at") >= cut).select("quote_date", "symbol").distinct()
    candidates = select_closes_with_arrival(quotes.join(late_keys, ["quote_date", "symbol"], "left_semi"))
    current = price_table.read_table(spark, table_path, schema.STORED_PRICES)
    old = current.join(
        candidates.select("trade_date", "ticker"), ["trade_date", "ticker"], "left_semi"
    ).select("trade_date", "ticker", F.col("close_price").alias("old_close"), F.lit(True).alias("existed"))
    diff = candidates.join(old, ["trade_date", "ticker"], "left")
    changed = materialize(
        diff.where(F.col("existed").isNull() | ~F.col("old_close").eqNullSafe(F.col("close_price")))
    )
    price_table.upsert(spark, table_path, changed, schema.STORED_PRICES)
    return changed.select(
        "trade_date",
        "ticker",
        F.when(F.col("existed").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("action"),
        "old_close",
        F.col("close_price").alias("new_close"),
    )


def build_price_table(quotes: DataFrame, table_path: str) -> None:
    """Build the stored price table (with arrival times) from ``quotes``, replacing any earlier one."""
    price_table.write_table(select_closes_with_arrival(quotes), table_path)

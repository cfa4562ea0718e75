"""Base CSV files, table replacement, exports and the refresh jobs."""

import datetime as dt
import glob
import os

import pytest

from closeline.operators import prices as price_ops, returns
from closeline.plans import refresh
from tests.oracle import data_dir
from tests.panel import QUOTES_DDL, prices_df, quote

D = dt.date


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_stops_before_writing_on_repeated_key(spark, scratch):
    p = prices_df(spark)
    dup = p.unionByName(p.limit(1))
    with pytest.raises(refresh.DuplicateKeyError):
        refresh.check_unique_prices(dup)
    refresh.check_unique_prices(p)


def test_exports_are_sorted_and_counted(spark, scratch):
    p = prices_df(spark)
    r = returns.daily_returns(p)
    counts = {x.query_name: x.row_count for x in refresh.export_analytics(spark, p, r, scratch).collect()}
    assert counts["cumulative_returns"] == 11 and counts["correlation_matrix"] == 3
    back = spark.read.option("header", True).csv(f"{scratch}/drawdown.csv").collect()
    keys = [(x.ticker, x.trade_date) for x in back]
    assert keys == sorted(keys)


def test_daily_refresh_rerun_gives_same_outputs(spark, scratch):
    quotes = spark.read.parquet(os.path.join(data_dir("sf0.001"), "daily_quotes.parquet"))
    a = _sorted(refresh.daily_refresh(spark, quotes, scratch))
    b = _sorted(refresh.daily_refresh(spark, quotes, scratch))
    assert a == b and len(a) == 13


def test_workbook_sheets(spark, scratch):
    quotes = spark.read.parquet(os.path.join(data_dir("sf0.001"), "daily_quotes.parquet"))
    tickers = refresh.busiest_tickers(price_ops.select_closes(quotes), 3)
    out = {x.sheet: x.row_count for x in refresh.workbook_datasets(spark, quotes, tickers, scratch).collect()}
    assert set(out) == {"summary", "daily_prices", "daily_returns"}
    assert out["summary"] == 3
    sheet = spark.read.parquet(f"{scratch}/daily_returns")
    assert sheet.columns == ["trade_date", *tickers]
    assert sheet.dropna().count() == out["daily_returns"]
    flags = spark.read.parquet(f"{scratch}/daily_return_directions")
    assert flags.count() == 3 * out["daily_returns"]
    assert {r.direction for r in flags.collect()} <= {"gain", "loss"}


def test_merge_late_quotes_touches_only_changed_keys(spark, scratch):
    t1 = dt.datetime(2024, 1, 2, 22)
    t2 = dt.datetime(2024, 2, 1, 9)
    q = spark.createDataFrame(
        [
            quote(D(2024, 1, 2), "A", 10.0, t1),
            quote(D(2024, 1, 3), "A", 11.0, t1),
            quote(D(2024, 1, 3), "A", 11.5, t2, feed="manual_fix"),  # correction after the cutoff
            quote(D(2024, 1, 4), "A", 12.0, t2),  # new key after the cutoff
            quote(D(2024, 1, 2), "A", 10.0, t2),  # repeat that changes nothing
        ],
        QUOTES_DDL,
    )
    table = os.path.join(scratch, "prices")
    cutoff = "2024-01-15 00:00:00"
    from pyspark.sql import functions as F

    refresh.build_price_table(q.where(F.col("received_at") < F.lit(cutoff).cast("timestamp")), table)
    changes = {(r.trade_date, r.action, r.old_close, r.new_close) for r in refresh.merge_late_quotes(spark, q, table, cutoff).collect()}
    assert changes == {(D(2024, 1, 3), "update", 11.0, 11.5), (D(2024, 1, 4), "insert", None, 12.0)}
    stored = {(r.trade_date, r.close_price) for r in spark.read.parquet(table).collect()}
    assert stored == {(D(2024, 1, 2), 10.0), (D(2024, 1, 3), 11.5), (D(2024, 1, 4), 12.0)}


def test_merge_leaves_untouched_months_alone(spark, scratch):
    from pyspark.sql import functions as F

    t1 = dt.datetime(2024, 1, 2, 22)
    t2 = dt.datetime(2024, 3, 1, 9)
    q = spark.createDataFrame(
        [
            quote(D(2024, 1, 2), "A", 10.0, t1),
            quote(D(2024, 2, 2), "A", 11.0, t1),
            quote(D(2024, 2, 2), "A", 12.0, t2, feed="manual_fix"),  # correction in February only
        ],
        QUOTES_DDL,
    )
    table = os.path.join(scratch, "prices")
    cutoff = "2024-02-15 00:00:00"
    refresh.build_price_table(q.where(F.col("received_at") < F.lit(cutoff).cast("timestamp")), table)
    january = os.path.join(table, "period=2024-01")
    before = {f: os.path.getmtime(os.path.join(january, f)) for f in os.listdir(january)}
    refresh.merge_late_quotes(spark, q, table, cutoff).collect()
    after = {f: os.path.getmtime(os.path.join(january, f)) for f in os.listdir(january)}
    assert before == after
    assert {(r.trade_date, r.close_price) for r in spark.read.parquet(table).collect()} == {
        (D(2024, 1, 2), 10.0), (D(2024, 2, 2), 12.0)}


def test_workbook_takes_tickers_with_dots_and_tables_without_rows(spark, scratch):
    # made-up closes
    days = [dt.date(2024, 1, d) for d in (2, 3, 4)]
    rows = [(d, t, c, dt.datetime(2024, 1, 5)) for t in ("KLV.B", "A`B") for d, c in zip(days, (10.0, 11.0, 9.9), strict=True)]
    quotes = spark.createDataFrame(rows, "quote_date date, symbol string, close double, received_at timestamp")
    tickers = refresh.busiest_tickers(price_ops.select_closes(quotes))
    assert tickers == ["A`B", "KLV.B"]
    counts = refresh.workbook_datasets(spark, quotes, tickers, f"{scratch}/dots").collect()
    assert {r.sheet: r.row_count for r in counts} == {"summary": 2, "daily_prices": 3, "daily_returns": 2}
    sheet = spark.read.parquet(f"{scratch}/dots/daily_returns")
    assert sheet.columns == ["trade_date", "A`B", "KLV.B"]
    assert sorted(map(tuple, sheet.collect())) == [(days[1], 0.1, 0.1), (days[2], -0.1, -0.1)]
    none = refresh.workbook_datasets(spark, quotes.where("false"), [], f"{scratch}/none").collect()
    assert {r.row_count for r in none} == {0}

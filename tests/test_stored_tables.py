"""Streams over folder tables, emptied periods, time zones and lines that do not parse."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from closeline import schema
from closeline.plans import jobs, refresh
from closeline.sources import price_table

DAY = dt.date(2024, 3, 4)


def quote(day, symbol, close, received):
    return (day, symbol, "XAAA", None, None, None, close, 1, "eod_primary", received)


@pytest.fixture()
def folder_table(spark, scratch):
    """daily_quotes.parquet as a folder of three part files; the oldest arrivals land last."""
    rows = [
        [quote(DAY + dt.timedelta(days=i), "AAA", 10.0 + i, dt.datetime(2024, 3, 4 + i, 18))]
        for i in (2, 1, 0)
    ]
    for part in rows:
        spark.createDataFrame(part, schema.QUOTES).coalesce(1).write.mode("append").parquet(f"{scratch}/daily_quotes.parquet")
    return scratch


def test_streams_read_every_file_of_a_folder_table(spark, folder_table):
    closes = {r.trade_date: r.close_price for r in jobs.incremental_quote_load(spark, folder_table).collect()}
    assert closes == {DAY: 10.0, DAY + dt.timedelta(days=1): 11.0, DAY + dt.timedelta(days=2): 12.0}
    returns = {r.trade_date: r.daily_return for r in jobs.streaming_daily_returns(spark, folder_table).collect()}
    assert returns == {DAY: None, DAY + dt.timedelta(days=1): 0.1, DAY + dt.timedelta(days=2): 0.090909}
    hours = jobs.quote_arrivals_by_hour(spark, folder_table).collect()
    assert sorted(r.hour_start.day for r in hours) == [4, 5, 6] and {r.rows for r in hours} == {1}


def test_a_period_can_lose_all_its_rows(spark, scratch):
    path = os.path.join(scratch, "returns")
    rows = spark.createDataFrame([(DAY, "AAA", 0.1), (dt.date(2024, 4, 1), "AAA", 0.2)], schema.RETURNS)
    price_table.upsert(spark, path, rows, schema.RETURNS)
    gone = rows.where(F.month("trade_date") == 3).select("trade_date", "ticker")
    price_table.upsert(spark, path, rows.limit(0), schema.RETURNS, deleted=gone)
    assert [r.trade_date for r in price_table.read_table(spark, path, schema.RETURNS).collect()] == [dt.date(2024, 4, 1)]


def test_a_cutoff_is_in_utc_whatever_the_session_says(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        seconds = spark.range(1).select(refresh.utc_instant("2026-07-01 00:00:00").cast("long")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seconds == dt.datetime(2026, 7, 1, tzinfo=dt.UTC).timestamp()


def test_update_survives_a_stop_between_removing_and_adding_files(spark, scratch, monkeypatch):
    columns, table = schema.RETURNS, f"{scratch}/table"
    days = [dt.date(2024, month, 1) for month in (1, 2, 3)]
    frame = lambda rows: spark.createDataFrame(rows, columns)
    stored = lambda: {(r.trade_date, r.ticker): r.daily_return for r in price_table.read_table(spark, table, columns).collect()}
    price_table.upsert(spark, table, frame([(d, t, 0.1) for d in days for t in "AB"]), columns)

    def stopped(spark, path, periods):
        os.rename(f"{path}/{price_table.PARTITION}=2024-02", f"{scratch}/removed")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(price_table, "_replace_periods", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            price_table.upsert(spark, table, frame([(days[1], "A", 0.2)]), columns)
    expected = {(d, t): 0.1 for d in days for t in "AB"} | {(days[1], "A"): 0.2}
    assert stored() == expected
    price_table.upsert(spark, table, frame([(days[2], "B", 0.3)]), columns)
    assert stored() == expected | {(days[2], "B"): 0.3}
    assert os.path.exists(f"{table}/{price_table.PARTITION}=2024-02")

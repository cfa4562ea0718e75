"""Streaming jobs: resume after a stop, replayed batches, and equality with the batch jobs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from closeline.operators import prices as price_ops, returns, risk
from closeline.sources import price_table
from closeline.streaming import quotes as qs
from tests.oracle import data_dir
from tests.panel import QUOTES_DDL, quote


def _split_source(spark, scratch):
    """Two landed files split at an arrival instant, the second holding late rows and corrections."""
    quotes = spark.read.parquet(os.path.join(data_dir("sf0.001"), "daily_quotes.parquet"))
    cut = quotes.select(F.percentile_approx(F.unix_micros("received_at"), 0.6)).first()[0]
    early = quotes.where(F.unix_micros("received_at") < cut)
    late = quotes.where(F.unix_micros("received_at") >= cut)
    src = os.path.join(scratch, "landing")
    early.coalesce(1).write.parquet(os.path.join(src, "part1"))
    return quotes, late, src


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_prices_returns_drawdown_resume_after_stop(spark, scratch):
    quotes, late, src = _split_source(spark, scratch)
    state = os.path.join(scratch, "state")
    for run in (1, 2):
        if run == 2:
            late.coalesce(1).write.parquet(os.path.join(src, "part2"))
        stream = qs.quote_stream(spark, src + "/*")
        qs.streaming_daily_returns(spark, stream, state, grain="month")
        qs.streaming_drawdown(spark, qs.quote_stream(spark, src + "/*"), state + "_dd", grain="month")
    want_p = price_ops.select_closes(quotes)
    got_p = qs.stored_price_rows(spark, state + "/stock_prices")
    assert _rows(got_p, ["trade_date", "ticker", "close_price"]) == _rows(want_p, ["trade_date", "ticker", "close_price"])
    got_r = price_table.read_table(spark, state + "/stock_returns", returns.daily_returns(want_p).schema)
    assert _rows(got_r, ["trade_date", "ticker", "daily_return"]) == _rows(returns.daily_returns(want_p), ["trade_date", "ticker", "daily_return"])
    got_d = price_table.read_table(spark, state + "_dd/drawdown", qs.DRAWDOWNS)
    assert _rows(got_d, [f.name for f in qs.DRAWDOWNS.fields]) == _rows(risk.drawdown(want_p), [f.name for f in qs.DRAWDOWNS.fields])


def test_replayed_batch_changes_nothing(spark, scratch):
    quotes = spark.read.parquet(os.path.join(data_dir("sf0.001"), "daily_quotes.parquet"))
    path = os.path.join(scratch, "prices")
    qs.apply_deliveries(spark, quotes, path, grain="month")
    before = _rows(qs.stored_price_rows(spark, path), ["trade_date", "ticker", "close_price"])
    changed = qs.apply_deliveries(spark, quotes, path, grain="month")
    assert changed.count() == 0
    assert _rows(qs.stored_price_rows(spark, path), ["trade_date", "ticker", "close_price"]) == before


def test_hourly_arrivals_resume(spark, scratch):
    quotes, late, src = _split_source(spark, scratch)
    state = os.path.join(scratch, "arrivals")
    qs.quote_arrivals_by_hour(spark, qs.quote_stream(spark, src + "/*"), state)
    late.coalesce(1).write.parquet(os.path.join(src, "part2"))
    qs.quote_arrivals_by_hour(spark, qs.quote_stream(spark, src + "/*"), state)
    got = qs.hourly_arrivals(spark, state)
    hour = F.timestamp_micros(F.floor(F.unix_micros("received_at") / 3_600_000_000) * 3_600_000_000)
    late_flag = (F.col("quote_date") < F.to_date(F.col("received_at"))).cast("long")
    want = quotes.groupBy(hour.alias("hour_start"), "feed").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(late_flag).alias("late_rows"),
        F.count_distinct("symbol").alias("distinct_symbols"))
    cols = ["hour_start", "feed", "rows", "late_rows", "distinct_symbols"]
    assert _rows(got, cols) == _rows(want, cols)


def test_hours_are_final_once_a_later_one_begins(spark, scratch):
    made_up = [quote(dt.date(2024, 1, 2), "A", 1.0, dt.datetime(2024, 1, 2, hour, 30)) for hour in (8, 8, 9, 11)]
    finals = []
    for run, rows in enumerate((made_up[:2], made_up[2:3], made_up[3:])):
        spark.createDataFrame(rows, QUOTES_DDL).write.parquet(f"{scratch}/landing/{run}")
        qs.quote_arrivals_by_hour(spark, qs.quote_stream(spark, f"{scratch}/landing/*"), f"{scratch}/state")
        finals.append([(r.hour_start.hour, r.rows) for r in qs.final_arrivals(spark, f"{scratch}/state").orderBy("hour_start").collect()])
    assert finals == [[], [(8, 2)], [(8, 2), (9, 1)]]
    waiting = qs.final_arrivals(spark, f"{scratch}/state", disorder_hours=2).collect()
    assert [(r.hour_start.hour, r.rows) for r in waiting] == [(8, 2)]


def test_replay_after_failure_between_price_and_return_upserts(spark, scratch):
    quotes = spark.read.parquet(os.path.join(data_dir("sf0.001"), "daily_quotes.parquet"))
    prices_path = os.path.join(scratch, "stock_prices")
    returns_path = os.path.join(scratch, "stock_returns")
    log = os.path.join(scratch, "_changes")
    # First attempt: prices are updated, then the handler stops before the returns.
    qs.apply_deliveries(spark, quotes, prices_path, log, batch_id=0, grain="month")
    # Replay of the same batch: the logged changes drive the return refresh.
    changed = qs.apply_deliveries(spark, quotes, prices_path, log, batch_id=0, grain="month")
    assert changed.count() > 0
    qs.refresh_returns(spark, changed, prices_path, returns_path, grain="month")
    want = returns.daily_returns(price_ops.select_closes(quotes))
    got = price_table.read_table(spark, returns_path, want.schema)
    assert _rows(got, ["trade_date", "ticker", "daily_return"]) == _rows(want, ["trade_date", "ticker", "daily_return"])


def test_day_partitions_over_two_months(spark, scratch):
    """The default day partitions, on a short window of quotes delivered in three files."""
    quotes = spark.read.parquet(os.path.join(data_dir("sf0.01"), "daily_quotes.parquet")).where(
        "quote_date >= date'2020-02-01' AND quote_date < date'2020-04-01'"
    )
    src = os.path.join(scratch, "landing")
    cuts = quotes.select(F.percentile_approx(F.unix_micros("received_at"), [0.4, 0.8])).first()[0]
    state = os.path.join(scratch, "state")
    parts = [
        quotes.where(F.unix_micros("received_at") < cuts[0]),
        quotes.where((F.unix_micros("received_at") >= cuts[0]) & (F.unix_micros("received_at") < cuts[1])),
        quotes.where(F.unix_micros("received_at") >= cuts[1]),
    ]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
        qs.streaming_daily_returns(spark, qs.quote_stream(spark, src + "/*"), state)
        qs.streaming_drawdown(spark, qs.quote_stream(spark, src + "/*"), state + "_dd")
    want_p = price_ops.select_closes(quotes)
    got_r = price_table.read_table(spark, state + "/stock_returns", returns.daily_returns(want_p).schema)
    cols = ["trade_date", "ticker", "daily_return"]
    assert _rows(got_r, cols) == _rows(returns.daily_returns(want_p), cols)
    dd_cols = [f.name for f in qs.DRAWDOWNS.fields]
    got_d = price_table.read_table(spark, state + "_dd/drawdown", qs.DRAWDOWNS)
    assert _rows(got_d, dd_cols) == _rows(risk.drawdown(want_p), dd_cols)
    assert any(p.startswith("period=2020-02-") for p in os.listdir(state + "/stock_prices"))


def test_drawdown_replay_after_failure(spark, scratch):
    quotes = spark.read.parquet(os.path.join(data_dir("sf0.001"), "daily_quotes.parquet"))
    prices_path = os.path.join(scratch, "stock_prices")
    dd_path = os.path.join(scratch, "drawdown")
    log = os.path.join(scratch, "_changes")
    qs.apply_deliveries(spark, quotes, prices_path, log, batch_id=3, grain="month")
    changed = qs.apply_deliveries(spark, quotes, prices_path, log, batch_id=3, grain="month")
    qs.refresh_drawdowns(spark, changed, prices_path, dd_path, grain="month")
    cols = [f.name for f in qs.DRAWDOWNS.fields]
    want = risk.drawdown(price_ops.select_closes(quotes))
    assert _rows(price_table.read_table(spark, dd_path, qs.DRAWDOWNS), cols) == _rows(want, cols)

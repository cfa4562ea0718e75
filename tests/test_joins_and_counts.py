"""Popular tickers, repeated deliveries, ranks and correlation cells, with results worked out by hand."""

from datetime import date, datetime
from closeline.operators import quality, watchlists

DAY, NEXT = date(2024, 1, 2), date(2024, 1, 3)


def test_a_ticker_on_most_watchlists_is_joined_in_parts(spark):
    history = spark.createDataFrame([("AAA", DAY, 1.0), ("AAA", NEXT, 2.0), ("BBB", DAY, 3.0), ("CCC", DAY, 4.0)],
                                    "ticker string, trade_date date, value double")
    members = [(i, "AAA") for i in range(2500)] + [(7, "BBB"), (7, "BBB"), (8, "ZZZ")]
    out = watchlists.watchlist_slice(history, spark.createDataFrame(members, "watchlist_id long, symbol string"))
    rows = sorted((r.watchlist_id, r.ticker, r.trade_date, r.value) for r in out.collect())
    assert rows == sorted([(i, "AAA", d, v) for i in range(2500) for d, v in ((DAY, 1.0), (NEXT, 2.0))] + [(7, "BBB", DAY, 3.0)])
    assert "copy" in out._jdf.queryExecution().optimizedPlan().toString()


def test_watchlist_prices_keep_the_range_of_each_list(spark):
    prices = spark.createDataFrame([(DAY, "AAA", 1.0), (NEXT, "AAA", 2.0)], "trade_date date, ticker string, close_price double")
    lists = [(1, "AAA", DAY, NEXT), (2, "AAA", DAY, None), (3, "AAA", NEXT, DAY)]
    out = watchlists.watchlist_prices(
        prices, spark.createDataFrame(lists, "watchlist_id long, symbol string, start_date date, end_date date")
    )
    assert sorted(map(tuple, out.collect())) == [(1, DAY, "AAA", 1.0), (2, DAY, "AAA", 1.0), (2, NEXT, "AAA", 2.0)]


def test_repeated_deliveries_are_counted_after_one_exchange(spark):
    early, late = datetime(2024, 1, 2, 18), datetime(2024, 1, 4, 9)
    rows = [(DAY, "AAA", 1.0, early), (DAY, "AAA", 1.0, early), (DAY, "AAA", 2.0, late), (DAY, "BBB", 5.0, early)]
    quotes = spark.createDataFrame(rows, "quote_date date, symbol string, close double, received_at timestamp")
    out = quality.delivery_duplicates(quotes)
    assert [tuple(r) for r in out.collect()] == [(DAY, "AAA", 3, 1, 2, early, late)]
    final = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning") == 1


def test_more_deliveries_are_grouped_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 10)
    at = datetime(2024, 1, 2, 18)
    rows = [(DAY, f"T{i % 150}", 1.0, at) for i in range(300)]
    quotes = spark.createDataFrame(rows, "quote_date date, symbol string, close double, received_at timestamp")
    out = quality.delivery_duplicates(quotes)
    assert out.rdd.getNumPartitions() == 31
    assert {tuple(r)[2:4] for r in out.collect()} == {(2, 1)} and out.count() == 150

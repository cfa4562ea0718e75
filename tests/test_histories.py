"""Restated months, histories per instrument, and watchlists since they were set up, by hand-worked values."""

import datetime as dt

from closeline import schema
from closeline.operators import histories, prices, reports, returns, watchlists
from tests.panel import PRICES_DDL, QUOTES_DDL, quote

D = dt.date


def at(month, day):
    return dt.datetime(2024, month, day, 12)


def restated(spark, rows):
    found = histories.performance_restatement(spark.createDataFrame(rows, QUOTES_DDL)).collect()
    return sorted(tuple(r) for r in found)


def test_months_restated_by_late_closes(spark):
    rows = [
        quote(D(2024, 1, 30), "A", 100.0, at(1, 30)),
        quote(D(2024, 1, 31), "A", 110.0, at(1, 31)),
        quote(D(2024, 1, 31), "A", 100.0, at(2, 10)),  # known when February ended
        quote(D(2024, 1, 31), "A", 50.0, at(3, 5)),  # changes both months
        quote(D(2024, 2, 1), "A", 121.0, at(2, 1)),
        quote(D(2024, 3, 1), "A", 121.0, at(3, 1)),
    ]
    assert restated(spark, rows * 2) == [("2024-01", "A", 0.1, -0.5, -0.6), ("2024-02", "A", 0.21, 1.42, 1.21)]


def test_first_return_starts_from_the_close_known_then(spark):
    rows = [
        quote(D(2024, 1, 31), "G", 100.0, at(1, 31)),
        quote(D(2024, 2, 28), "G", 200.0, at(4, 2)),  # a whole month that arrives late
        quote(D(2024, 3, 4), "G", 150.0, at(3, 4)),
        quote(D(2024, 3, 4), "N", 10.0, at(3, 4)),
        quote(D(2024, 4, 1), "N", 11.0, at(4, 1)),
        quote(D(2024, 4, 1), "N", None, at(5, 1)),  # withdrawn
    ]
    assert restated(spark, rows) == [
        ("2024-02", "G", None, 1.0, None),
        ("2024-03", "G", 0.5, -0.25, -0.75),
        ("2024-04", "N", 0.1, None, None),
    ]


def test_withdrawn_close_uncovers_the_one_before(spark):
    rows = [
        quote(D(2024, 1, 30), "W", 100.0, at(1, 30)),
        quote(D(2024, 1, 31), "W", 50.0, at(1, 31)),
        quote(D(2024, 1, 31), "W", None, at(2, 20)),
        quote(D(2024, 1, 31), "W", 80.0, at(4, 20)),
        quote(D(2024, 2, 1), "W", 110.0, at(2, 1)),
    ]
    assert restated(spark, rows) == [("2024-01", "W", -0.5, -0.2, 0.3), ("2024-02", "W", 0.1, 0.375, 0.275)]


def test_quotes_in_time_restate_nothing(spark):
    days = [D(2023, 12, 1) + dt.timedelta(days=9 * i) for i in range(30)]
    rows = [quote(d, "T", 10.0 + i % 7, dt.datetime(d.year, d.month, d.day, 20)) for i, d in enumerate(days)]
    assert restated(spark, rows) == []


def test_histories_join_spellings_by_instrument(spark):
    instruments = spark.createDataFrame(
        [(i, s, v) + (None,) * 6 for i, s, v in [(1, "AB", "XAAA"), (2, "Two", "XAAA"), (3, "TWO", "XBBB"), (4, "two ", "XBBB")]],
        schema.INSTRUMENTS,
    )
    rows = [
        quote(D(2024, 1, 1), "ab ", 10.0, at(1, 1), exchange=None),
        quote(D(2024, 1, 1), "AB", 20.0, at(1, 2), exchange="XCCC"),  # a later delivery under another spelling
        quote(D(2024, 1, 2), "Ab", 30.0, at(1, 2)),
        quote(D(2024, 1, 2), "two", 5.0, at(1, 2), exchange="XAAA"),
        quote(D(2024, 1, 2), "two", 6.0, at(1, 2), exchange="XBBB"),  # two instruments there
        quote(D(2024, 1, 2), "two", 7.0, at(1, 2), exchange=None),
        quote(D(2024, 1, 2), "none", 8.0, at(1, 2)),
    ]
    matched, apart = histories.match_instruments(spark.createDataFrame(rows, QUOTES_DDL), instruments)
    found = sorted(tuple(r) for r in histories.instrument_history(matched).collect())
    assert found == [
        (1, D(2024, 1, 1), "AB", 20.0, None),
        (1, D(2024, 1, 2), "AB", 30.0, 0.5),
        (2, D(2024, 1, 2), "Two", 5.0, None),
    ]
    assert apart.columns == [f.name for f in schema.QUOTES]
    assert sorted(r.close for r in apart.collect()) == [6.0, 7.0, 8.0]


CLOSES = [(D(2024, 1, d), t, c) for t, cs in {"A": [10.0, 11.0, 22.0, None], "B": [10.0, 9.0, 9.0, 0.0]}.items() for d, c in enumerate(cs, 1)]


def entry(watchlist, symbol, start, end=None, added=at(1, 3)):
    return (watchlist, "made up", symbol, start, end, added)


def test_gains_since_an_entry_was_added(spark, monkeypatch):
    monkeypatch.setattr(watchlists, "WATCHLISTS_PER_COPY", 1)
    rows = [entry(1, "A", D(2024, 1, 1)), entry(1, "A", D(2024, 2, 1)), entry(2, "A", D(2024, 1, 1), added=at(1, 1)),
            entry(3, "B", D(2024, 1, 1), added=dt.datetime(2024, 1, 5)), entry(3, "?", D(2024, 1, 1))]
    found = watchlists.watchlist_gains(spark.createDataFrame(CLOSES, PRICES_DDL), spark.createDataFrame(rows, schema.WATCHLISTS))
    found = {(r.watchlist_id, r.symbol): (r.entry_date, r.entry_close, r.latest_date, r.latest_close, r.gain) for r in found.collect()}
    assert found == {
        (1, "A"): (D(2024, 1, 2), 11.0, D(2024, 1, 3), 22.0, 1.0),
        (2, "A"): (None, None, D(2024, 1, 3), 22.0, None),
        (3, "B"): (D(2024, 1, 4), 0.0, D(2024, 1, 4), 0.0, None),
        (3, "?"): (None, None, None, None, None),
    }


def test_ranges_that_overlap_become_one(spark):
    rows = [entry(1, "A", D(2024, 1, a), b and D(2024, 1, b)) for a, b in [(1, 9), (2, 3), (4, 11), (11, 12), (14, 15), (20, 19), (16, None), (18, 20)]]
    found = watchlists.covered_ranges(spark.createDataFrame(rows, schema.WATCHLISTS)).orderBy("start_date").collect()
    assert [(r.start_date.day, r.end_date and r.end_date.day) for r in found] == [(1, 12), (14, 15), (16, None)]


def test_portfolio_of_equal_weights(spark):
    rows = [entry(1, "A", D(2024, 1, 1)), entry(1, "A", D(2024, 1, 2), D(2024, 1, 4)), entry(1, "B", D(2024, 1, 1)), entry(2, "B", D(2024, 1, 3))]
    found = watchlists.watchlist_portfolio(spark.createDataFrame(CLOSES, PRICES_DDL), spark.createDataFrame(rows, schema.WATCHLISTS))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, D(2024, 1, 2), 2, 0.0, 0.0, 0.0),
        (1, D(2024, 1, 3), 2, 0.5, 0.5, 0.0),
        (1, D(2024, 1, 4), 1, -1.0, 0.5, 0.0),
        (2, D(2024, 1, 4), 1, -1.0, None, None),
    ]


def test_other_closes_fill_what_is_missing(spark):
    own = spark.createDataFrame([(D(2024, 1, 1), "A", None)], PRICES_DDL)
    found = prices.with_other_closes(own, spark.createDataFrame(CLOSES[:2], PRICES_DDL)).collect()
    assert sorted((r.trade_date.day, r.close_price) for r in found) == [(1, None), (2, 11.0)]


def test_sectors_share_a_rank(spark):
    listed = [("A", "one"), ("B", "one"), ("C", "two"), ("D", "six"), ("D", "six"), ("E", None), ("F", "low")]
    instruments = [(i, s, "X", None, sector) + (None,) * 4 for i, (s, sector) in enumerate(listed)]
    monthly = [("2024-01", t, r) for t, r in [("A", 0.1), ("B", 0.3), ("C", 0.2), ("D", 9.0), ("E", 9.0), ("F", -0.1), ("a", 9.0)]]
    monthly = spark.createDataFrame(monthly, "year_month string, ticker string, compound_monthly_return double")
    found = reports.sector_rotation(monthly, spark.createDataFrame(instruments, schema.INSTRUMENTS)).collect()
    assert sorted(tuple(r) for r in found) == [("2024-01", "low", 3, -0.1, 1), ("2024-01", "one", 1, 0.2, 2), ("2024-01", "two", 1, 0.2, 1)]


def test_gaps_are_expanded_between_priced_dates(spark):
    closes = {"A": {2: 10.0, 3: 20.0, 6: 5.0}, "Z": {1: 4.0, 3: 0.0, 4: None, 5: 2.0}, "E": {3: None}, "O": {0: 1.0}}
    rows = [(D(1, 1, 1) if d == 0 else D(2024, 1, d), t, c) for t, cs in closes.items() for d, c in cs.items()]
    panel = spark.createDataFrame(rows, PRICES_DDL)
    found = {g: {} for g in ("pad", "null")}
    for gaps, series in found.items():
        for r in returns.daily_returns(panel, gaps=gaps).orderBy("trade_date").collect():
            series.setdefault(r.ticker, []).append(r.daily_return)
    # calendar: year 1, then 1 to 6 January
    assert found["pad"] == {
        "A": [None, None, None, 1.0, 0.0, 0.0, -0.75],
        "Z": [None, None, 0.0, -1.0, None, None, 0.0],
        "E": [None] * 7,
        "O": [None] + [0.0] * 6,
    }
    assert found["null"] == {"A": [None, None, None, 1.0, None, None, None], "Z": [None] * 7, "E": [None] * 7, "O": [None] * 7}

"""Watchlist alerts from streamed quotes, by hand-worked values and over a stop between deliveries."""

import datetime as dt
import time
from types import SimpleNamespace

import numpy as np
import pandas as pd

from closeline import schema
from closeline.streaming import alerts
from closeline.streaming.quotes import quote_stream
from tests.panel import QUOTES_DDL, quote

D = dt.date


def at(day, hour=20):
    return dt.datetime(2024, 1, day, hour)


# Made-up deliveries: A falls by 25% on the 3rd, recovers, and falls again.
# B falls only until its peak, a faulty close, is corrected. N is never priced.
FIRST = [
    quote(D(2024, 1, 1), "A", 100.0, at(1)), quote(D(2024, 1, 2), "A", 90.0, at(2)), quote(D(2024, 1, 3), "A", 75.0, at(3)),
    quote(D(2024, 1, 1), "B", 900.0, at(1)), quote(D(2024, 1, 2), "B", 90.0, at(2)), quote(D(2024, 1, 1), "B", 95.0, at(2, 22)),
    quote(D(2024, 1, 1), "N", None, at(1)),
]
SECOND = [
    quote(D(2024, 1, 4), "A", 110.0, at(4)), quote(D(2024, 1, 2), "A", 1.0, at(4, 21)), quote(D(2024, 1, 5), "A", 80.0, at(5)),
    quote(D(2024, 1, 5), "A", 88.0, at(5)),  # arrives together, the larger counts: exactly 20% below
    quote(D(2024, 1, 3), "B", 96.0, at(3)), quote(D(2024, 1, 3), "B", None, at(4)), quote(D(2024, 1, 2), "B", 76.0, at(6)),
]
ENTRIES = [(1, "A", at(1)), (1, "A", at(4)), (2, "A", at(3)), (3, "A", at(3, 21)), (4, "A", at(6)), (1, "B", at(2, 21)), (2, "B", at(1)), (5, "N", at(1)), (5, "?", at(1))]
EXPECTED = {
    (1, "A"): (at(3), D(2024, 1, 3), 75.0, 100.0, -0.25),
    (2, "A"): (at(3), D(2024, 1, 3), 75.0, 100.0, -0.25),
    (3, "A"): (at(5), D(2024, 1, 5), 88.0, 110.0, -0.2),
    (2, "B"): (at(2), D(2024, 1, 2), 90.0, 900.0, -0.9),
    (1, "B"): (at(6), D(2024, 1, 2), 76.0, 95.0, -0.2),
}


def found(spark, landing, state, watchlists):
    alerts.watchlist_alerts(spark, quote_stream(spark, f"{landing}/*"), watchlists, state)
    rows = alerts.alerts(spark, state).collect()
    assert len({(r.watchlist_id, r.symbol) for r in rows}) == len(rows)
    return {(r.watchlist_id, r.symbol): tuple(r)[2:] for r in rows}


def test_alerts_go_on_after_a_stop(spark, scratch):
    watchlists = spark.createDataFrame([(w, "made up", s, D(2024, 1, 1), None, added) for w, s, added in ENTRIES], schema.WATCHLISTS)
    early = {entry: alert for entry, alert in EXPECTED.items() if alert[0] <= at(3)}
    for run, (rows, expected) in enumerate([(FIRST * 2, early), (SECOND, EXPECTED)]):
        spark.createDataFrame(rows, QUOTES_DDL).repartition(1).write.parquet(f"{scratch}/landing/{run}")
        for _ in range(2):  # the second time, nothing has landed since
            assert found(spark, f"{scratch}/landing", f"{scratch}/state", watchlists) == expected


def test_many_arrivals_of_one_ticker_take_little_time():
    # made-up closes that rise by the day and are corrected once, each delivery at a time of its own
    days = np.arange(60_000)
    first = pd.DataFrame({"ticker": "A", "arrived": 2 * days, "day": days, "close": 1.0 + days})
    later = first.assign(arrived=first["arrived"] + 1, close=first["close"] + 0.5)
    state = SimpleNamespace(exists=False, update=lambda kept: None)
    began = time.process_time()
    (found,) = alerts._follow(("A",), [first, later], state)
    assert time.process_time() - began < 4
    assert len(found) == 120_000
    assert tuple(found.iloc[-1]) == ("A", 119_999, 59_999, 60_000.5, 60_000.5)

"""Alerts on watchlist entries whose ticker has fallen far below its peak, as quotes stream in.

Spark's state store keeps the closes of each ticker between batches, one per
date. Every arrival of quotes yields the ticker's latest close and its peak as
they were known at that moment; each batch then looks up the first deep fall
after each entry that has no alert yet. State and alerts belong to the stream's
checkpoint and batch number, so a stop neither loses nor repeats an alert.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from closeline.functions.numeric import nan_to_null, round_half_even, round_half_up, safe_divide
from closeline.operators.watchlists import first_falls
from closeline.sources import price_table
from closeline.streaming.quotes import run_stream

_KNOWN = "days array<int>, arrived array<bigint>, closes array<double>"
_STATES = "ticker string, arrived bigint, day int, close_price double, peak_price double"
ALERTS = T.StructType(
    [
        T.StructField("watchlist_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("alerted_at", T.TimestampType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("peak_price", T.DoubleType()),
        T.StructField("drawdown", T.DoubleType()),
    ]
)


def _follow(key: tuple, chunks: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Latest close and peak of one ticker at each arrival of quotes, from what was known by then."""
    best = ["arrived", "day"]
    # repeats collapse chunk by chunk; of closes that arrive together for a day, the largest counts
    rows = pd.concat([c.groupby(best, as_index=False)["close"].max() for c in chunks])
    rows = rows.groupby(best, as_index=False)["close"].max()
    known: dict[int, tuple[int, float | None]] = {}
    if state.exists:
        days, arrived, closes = state.get
        known = {d: (a, None if c is None or pd.isna(c) else c) for d, a, c in zip(days, arrived, closes, strict=True)}
    priced = {d: c for d, (_, c) in known.items() if c is not None}
    latest, peak = max(priced, default=None), max(priced.values(), default=None)
    found = []
    in_order = zip(*(rows[c].tolist() for c in (*best, "close")), strict=True)
    for arrived, together in groupby(in_order, key=itemgetter(0)):
        for _, day, close in together:
            close = None if close != close else close  # NaN
            before, old = known.get(day, (None, None))
            if before is not None and (before, old is not None, old or 0.0) >= (arrived, close is not None, close or 0.0):
                continue
            known[day] = (arrived, close)
            if close is not None:
                priced[day] = close
                latest = day if latest is None else max(latest, day)
                peak = close if peak is None else max(peak, close)
            else:
                priced.pop(day, None)
                latest = max(priced, default=None) if day == latest else latest
            if old is not None and old == peak and close != old:
                peak = max(priced.values(), default=None)
        if latest is not None:
            found.append((key[0], arrived, latest, priced[latest], peak))
    state.update((list(known), [a for a, _ in known.values()], [c for _, c in known.values()]))
    if found:
        yield pd.DataFrame(found, columns=["ticker", "arrived", "day", "close_price", "peak_price"])


def known_drawdowns(quotes: DataFrame) -> DataFrame:
    """Per ticker and arrival of quotes, the latest drawdown as known at that moment.

    ``quotes`` is a stream whose batches follow each other in order of arrival;
    inside a batch, rows may come in any order. Rows without a date, symbol or
    time of arrival are left out.
    """
    rows = quotes.where("quote_date is not null and symbol is not null and received_at is not null").select(
        F.col("symbol").alias("ticker"),
        F.unix_micros("received_at").alias("arrived"),
        F.unix_date("quote_date").alias("day"),
        round_half_even(nan_to_null("close"), 4).alias("close"),
    )
    states = rows.groupBy("ticker").applyInPandasWithState(_follow, _STATES, _KNOWN, "append", GroupStateTimeout.NoTimeout)
    change = safe_divide(F.col("close_price") - F.col("peak_price"), F.col("peak_price"))
    return states.select(
        "ticker",
        F.timestamp_micros("arrived").alias("alerted_at"),
        F.date_from_unix_date("day").alias("trade_date"),
        "close_price",
        "peak_price",
        round_half_up(change, 6).alias("drawdown"),
    )


def watchlist_alerts(spark: SparkSession, quotes: DataFrame, watchlists: DataFrame, state_root: str,
                     threshold: float = 0.2, once: bool = True):
    """Write one alert per watchlist entry to ``<state_root>/alerts``; returns the streaming query.

    The alert is the first arrival of quotes, at or after the entry was first
    added, that leaves the ticker ``threshold`` or more below its peak. Each
    batch writes its alerts to a folder of its own, which a replay replaces.
    """
    root = state_root.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = _stored(spark, root).where(F.col("batch") < batch_id)
        waiting = watchlists.join(earlier, ["watchlist_id", "symbol"], "left_anti")
        first_falls(batch, waiting).write.mode("overwrite").parquet(f"{root}/alerts/batch={batch_id}")

    falls = known_drawdowns(quotes).where(F.col("drawdown") <= -threshold)
    return run_stream(falls, handle, f"{root}/_checkpoints/alerts", once)


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return price_table.read_table(spark, f"{root}/alerts", T.StructType([*ALERTS.fields, T.StructField("batch", T.LongType())]))


def alerts(spark: SparkSession, state_root: str) -> DataFrame:
    """All alerts so far."""
    return _stored(spark, state_root.rstrip("/")).drop("batch")

"""From landed quote deliveries to the canonical long price table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.functions.numeric import nan_to_null, round_half_even

# Delivered rows that one task sorts.
ROWS_PER_TASK = 500_000


def delivery_rank(received_at: str = "received_at", close: str = "close") -> F.Column:
    """Sort key of deliveries of one (date, symbol): later arrival wins, then a non-null, larger close."""
    c = nan_to_null(close)
    return F.struct(F.col(received_at), c.isNotNull(), c)


def deal_deliveries(quotes: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``quotes`` with all deliveries of a (date, symbol) in one task, and more tasks for more rows."""
    tasks = max(quotes.sparkSession.sparkContext.defaultParallelism, 1 + quotes.count() // rows_per_task)
    return quotes.repartition(tasks, "quote_date", "symbol")


def select_closes(
    quotes: DataFrame,
    tickers: Iterable[str] | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """One adjusted close per (trade_date, ticker) from raw deliveries.

    The close of the delivery with the latest ``received_at`` wins; among
    deliveries received at the same instant the largest non-null close wins.
    NaN counts as NULL, and a key whose chosen close is NULL keeps its row.
    ``tickers`` are matched exactly; the date range is ``[start, end)``.

    The selection is a ``max_by`` aggregate, so exact repeats and older
    corrections collapse in the map-side partial aggregation before the
    shuffle; a symbol that dominates the feed costs no more than any other.
    ``keys`` names outer columns (such as an instrument id) that are selected
    for separately and kept in front.
    """
    q = quotes
    if tickers is not None:
        q = q.where(F.col("symbol").isin(list(tickers)))
    if start is not None:
        q = q.where(F.col("quote_date") >= F.lit(start).cast("date"))
    if end is not None:
        q = q.where(F.col("quote_date") < F.lit(end).cast("date"))
    chosen = q.groupBy(
        *keys, F.col("quote_date").alias("trade_date"), F.col("symbol").alias("ticker")
    ).agg(F.max_by(nan_to_null("close"), delivery_rank()).alias("close"))
    return chosen.select(
        *keys, "trade_date", "ticker", round_half_even("close", 4).alias("close_price")
    )


def select_closes_with_arrival(quotes: DataFrame) -> DataFrame:
    """``select_closes`` plus ``received_at`` of each kept delivery (for incremental loads)."""
    kept = quotes.groupBy(F.col("quote_date").alias("trade_date"), F.col("symbol").alias("ticker")).agg(
        F.max_by(F.struct(nan_to_null("close").alias("close"), F.col("received_at")), delivery_rank()).alias("k")
    )
    return kept.select(
        "trade_date",
        "ticker",
        round_half_even("k.close", 4).alias("close_price"),
        F.col("k.received_at").alias("received_at"),
    )


def with_other_closes(prices: DataFrame, others: DataFrame) -> DataFrame:
    """``prices`` plus those rows of ``others`` whose (trade_date, ticker) they lack."""
    return prices.unionByName(others.join(prices, ["trade_date", "ticker"], "left_anti"))


def priced(prices: DataFrame) -> DataFrame:
    """Rows with a usable close."""
    return prices.where(F.col("close_price").isNotNull())

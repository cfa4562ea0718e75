"""Risk analytics: drawdowns, rolling volatility and the per-ticker summary."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closeline.functions.numeric import round_half_even, round_half_up, safe_divide
from closeline.operators.prices import priced
from closeline.operators.returns import by_ticker, running

SUMMARY_COLUMNS = [
    "ticker",
    "start_date",
    "end_date",
    "start_price",
    "end_price",
    "total_return",
    "annual_vol",
    "max_drawdown",
    "trading_days",
]


def drawdown(prices: DataFrame) -> DataFrame:
    """Daily drawdown from the running peak close (6 places, half up); NULL while the peak is 0."""
    p = priced(prices)
    peak = F.max("close_price").over(running())
    g = p.select("trade_date", "ticker", "close_price", peak.alias("peak_price"))
    dd = safe_divide(F.col("close_price") - F.col("peak_price"), F.col("peak_price"))
    return g.select("*", round_half_up(dd, 6).alias("drawdown"))


def worst_drawdown(drawdowns: DataFrame) -> DataFrame:
    """Each ticker's lowest 6-place drawdown and the latest date it was reached."""
    d = drawdowns.where(F.col("drawdown").isNotNull())
    deepest_latest = F.struct(-F.col("drawdown"), F.col("trade_date"))
    return d.groupBy("ticker").agg(
        F.min("drawdown").alias("max_drawdown"),
        F.max_by("trade_date", deepest_latest).alias("trough_date"),
    )


def rolling_volatility(returns: DataFrame, window: int = 30, periods: int = 252) -> DataFrame:
    """Population deviation of the last ``window`` returns times sqrt(``periods``).

    The frame counts rows, not days, and has no minimum length: the first row
    is 0.0 and the first ``window - 1`` rows use a partial window.
    """
    r = returns.where(F.col("daily_return").isNotNull())
    frame = by_ticker().rowsBetween(-(window - 1), Window.currentRow)
    vol = F.stddev_pop("daily_return").over(frame) * F.lit(math.sqrt(periods))
    return r.select(
        "trade_date", "ticker", round_half_up(vol, 6).alias(f"rolling_vol_{window}d")
    )


def summary_stats(prices: DataFrame, periods: int = 252, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per ticker with at least one non-NULL close.

    start/end date and price (2 places), total return from the 4-place closes
    (4 places), annualised sample volatility of the unrounded returns, the
    lowest unrounded drawdown and the number of priced days; all half to even.

    The window and the aggregate share the ticker partitioning, so the plan
    has one exchange for both. ``keys`` adds outer grouping columns (such as a
    watchlist id), kept in front of the output columns.
    """
    p = priced(prices)
    prev = F.lag("close_price").over(by_ticker(*keys))
    peak = F.max("close_price").over(running(*keys))
    steps = p.select(
        *keys,
        "ticker",
        "trade_date",
        "close_price",
        (safe_divide(F.col("close_price"), prev) - F.lit(1.0)).alias("ret"),
        safe_divide(F.col("close_price") - peak, peak).alias("dd"),
    )
    agg = steps.groupBy(*keys, "ticker").agg(
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        F.min_by("close_price", "trade_date").alias("first_close"),
        F.max_by("close_price", "trade_date").alias("last_close"),
        F.stddev_samp("ret").alias("sd"),
        F.min("dd").alias("worst"),
        F.count(F.lit(1)).alias("trading_days"),
    )
    total = safe_divide(F.col("last_close") - F.col("first_close"), F.col("first_close"))
    return agg.select(
        *keys,
        "ticker",
        "start_date",
        "end_date",
        round_half_even("first_close", 2).alias("start_price"),
        round_half_even("last_close", 2).alias("end_price"),
        round_half_even(total, 4).alias("total_return"),
        round_half_even(F.col("sd") * F.lit(math.sqrt(periods)), 4).alias("annual_vol"),
        round_half_even(F.coalesce("worst", F.lit(0.0)), 4).alias("max_drawdown"),
        "trading_days",
    )


def drawdown_episodes(drawdowns: DataFrame) -> DataFrame:
    """Each fall below a running peak, from the peak to the next new high.

    Rows of ``drawdown`` are grouped by a running count of new highs (a close
    equal to its running peak), so an episode is the peak row and the rows
    below it that follow. One row per episode with at least one close below
    the peak: peak_date, peak_price, trough_date (latest date of the lowest
    6-place drawdown), max_drawdown, recovery_date (the next new high, NULL
    while still below) and days_below (priced days under the peak).
    """
    d = drawdowns.where(F.col("drawdown").isNotNull())
    high = (F.col("close_price") >= F.col("peak_price")).cast("int")
    numbered = d.select("*", F.sum(high).over(running()).alias("episode"))
    per_episode = numbered.groupBy("ticker", "episode").agg(
        F.min("trade_date").alias("peak_date"),
        F.min_by("peak_price", "trade_date").alias("peak_price"),
        F.min("drawdown").alias("max_drawdown"),
        F.max_by("trade_date", F.struct(-F.col("drawdown"), F.col("trade_date"))).alias("trough_date"),
        F.count_if(F.col("close_price") < F.col("peak_price")).alias("days_below"),
    )
    nxt = F.lead("peak_date").over(Window.partitionBy("ticker").orderBy("episode"))
    out = per_episode.select("*", nxt.alias("recovery_date")).where(F.col("days_below") > 0)
    return out.select(
        "ticker", "peak_date", "peak_price", "trough_date", "max_drawdown", "recovery_date",
        F.col("days_below").cast("long").alias("days_below"),
    )


def market_beta(returns: DataFrame) -> DataFrame:
    """Each ticker's beta and correlation against the equal-weight market return.

    The market return of a day is the mean of every ticker's non-NULL return
    that day, from an exact integer sum of millionths (so it does not depend
    on summation order). Per ticker over its return days: shared_days, beta =
    cov(r, m) / var(m) and the Pearson correlation, both population moments,
    half up to 4 places; NULL where a deviation is 0. The per-day market
    table has one row per trading day, so joining it back is a broadcast at
    any market size.
    """
    r = returns.where(F.col("daily_return").isNotNull())
    micros = F.rint(F.col("daily_return") * F.lit(1e6)).cast("long")
    market = r.groupBy("trade_date").agg(
        (F.sum(micros) / F.count(F.lit(1)) / F.lit(1e6)).alias("market_return")
    )
    # One row per trading day: bounded by the days in the span, never by the number of tickers.
    j = r.join(F.broadcast(market), "trade_date")
    g = j.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("shared_days"),
        F.covar_pop("daily_return", "market_return").alias("cov"),
        F.var_pop("market_return").alias("var_m"),
        F.stddev_pop("daily_return").alias("sd_r"),
        F.stddev_pop("market_return").alias("sd_m"),
    )
    nonzero = (F.col("sd_r") > 0) & (F.col("sd_m") > 0)
    beta = F.when(F.col("var_m") > 0, F.col("cov") / F.col("var_m"))
    corr = F.when(nonzero, F.col("cov") / (F.col("sd_r") * F.col("sd_m")))
    return g.select(
        "ticker",
        "shared_days",
        round_half_up(beta, 4).alias("beta"),
        round_half_up(corr, 4).alias("correlation"),
    )

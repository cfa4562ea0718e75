"""Return analytics on the long price and return tables.

All windows are partitioned by ticker: a ticker's daily series is bounded by
the number of trading days in the span, so each window task stays small no
matter how many tickers the market has.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closeline.functions.lineage import materialize
from closeline.functions.numeric import mean_half_up_6, round_half_even, round_half_up, safe_divide
from closeline.operators.prices import priced


def by_ticker(*extra: str) -> Window:
    """Each ticker's series in date order (``extra`` adds outer keys, e.g. a watchlist)."""
    return Window.partitionBy(*extra, "ticker").orderBy("trade_date")


def running(*extra: str) -> Window:
    """From the ticker's first row up to the current one."""
    return by_ticker(*extra).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _simple_return(p: F.Column, prev: F.Column) -> F.Column:
    return round_half_even(safe_divide(p, prev) - F.lit(1.0), 6)


def trading_calendar(prices: DataFrame) -> DataFrame:
    """Every trade_date present for any ticker (bounded by the days in the span)."""
    return prices.select("trade_date").distinct()


def _on_calendar(prices: DataFrame, pad: bool) -> DataFrame:
    """Returns on every calendar date of every ticker, expanded between its priced dates.

    Dates are numbered along the calendar, so the distance to a ticker's next
    priced date says how many rows the gap takes. The series is put in order
    before it is expanded, and only the calendar, a row per day of the span, is
    joined.
    """
    prices = materialize(prices)  # read for the calendar and for the series
    days = Window.orderBy("trade_date")
    calendar = materialize(trading_calendar(prices).select("trade_date", (F.row_number().over(days) - 1).alias("n")))
    total = calendar.count()
    series = Window.partitionBy("ticker").orderBy("n")
    close, given = F.col("close_price"), F.col("close_price").isNotNull()
    # a ticker without any price keeps one row
    rows = prices.join(calendar, "trade_date").withColumn("first", F.row_number().over(series) == 1)
    rows = rows.where(given | F.col("first")).select(
        "ticker",
        "n",
        "close_price",
        F.lag("close_price").over(series).alias("before"),
        F.lag("n").over(series).alias("at"),
        F.coalesce(F.lead("n").over(series), F.lit(total)).alias("end"),
    )
    change = _simple_return(close, F.col("before"))
    change = change if pad else F.when(F.col("at") == F.col("n") - 1, change)
    start = F.when(F.col("at").isNull(), 0).otherwise(F.col("n"))
    rows = rows.select("*", change.alias("change"), F.explode(F.sequence(start, F.col("end") - 1)).alias("day"))
    value = F.when(F.col("day") == F.col("n"), F.col("change"))
    if pad:
        value = value.when((F.col("day") > F.col("n")) & (close != 0), 0.0)
    dates = calendar.withColumnRenamed("n", "day")
    return rows.select("ticker", "day", value.alias("daily_return")).join(dates, "day").select("trade_date", "ticker", "daily_return")


def daily_returns(prices: DataFrame, gaps: str = "skip", keys: tuple[str, ...] = ()) -> DataFrame:
    """Simple daily return per ticker, rounded half to even to 6 places.

    ``gaps`` chooses how missing closes are treated:

    * ``skip`` -- one row per priced date; a return is measured against the
      last priced close; the first priced date is NULL.
    * ``pad`` -- one row per calendar date and ticker; closes are carried
      forward, so a gap day is 0.0; dates up to the first priced date are NULL.
    * ``null`` -- one row per calendar date and ticker; a gap and the day
      after it are NULL.

    A previous close of 0 gives NULL instead of an error. ``keys`` names
    outer columns (such as a watchlist id) that make separate series of the
    same ticker; they are kept in front of the output columns.
    """
    if gaps == "skip":
        p = priced(prices)
        ret = _simple_return(F.col("close_price"), F.lag("close_price").over(by_ticker(*keys)))
        return p.select(*keys, "trade_date", "ticker", ret.alias("daily_return"))
    if keys:
        raise ValueError("calendar gap modes take a single panel without outer keys")
    if gaps in ("pad", "null"):
        return _on_calendar(prices, pad=gaps == "pad")
    raise ValueError(f"unknown gap mode {gaps!r}; use 'skip', 'pad' or 'null'")


def kept_factor(r: F.Column) -> F.Column:
    """1 + r, or NULL for a total loss (r <= -1), which compounding leaves out."""
    return F.when(r > F.lit(-1.0), F.lit(1.0) + r)


def cumulative_returns(returns: DataFrame) -> DataFrame:
    """Running compound return per ticker over its non-NULL returns (6 places, half up)."""
    r = returns.where(F.col("daily_return").isNotNull())
    growth = F.product(kept_factor(F.col("daily_return"))).over(running())
    return r.select(
        "trade_date",
        "ticker",
        "daily_return",
        round_half_up(growth - F.lit(1.0), 6).alias("cumulative_return"),
    )


def monthly_returns(returns: DataFrame, periods: int = 252) -> DataFrame:
    """Per ticker and calendar month over non-NULL returns.

    trading_days, the mean daily return, the compound return (total losses
    left out; NULL if every return is left out) and the population standard
    deviation annualised by ``sqrt(periods)``; all half up to 6 places.
    """
    r = returns.where(F.col("daily_return").isNotNull())
    dr = F.col("daily_return")
    return r.groupBy(
        F.date_format("trade_date", "yyyy-MM").alias("year_month"), "ticker"
    ).agg(
        F.count(F.lit(1)).alias("trading_days"),
        mean_half_up_6(dr).alias("avg_daily_return"),
        round_half_up(F.product(kept_factor(dr)) - F.lit(1.0), 6).alias(
            "compound_monthly_return"
        ),
        round_half_up(F.stddev_pop(dr) * F.lit(math.sqrt(periods)), 6).alias(
            "monthly_vol_annualised"
        ),
    )


def annual_returns(prices: DataFrame) -> DataFrame:
    """Per ticker and calendar year: first to last close inside the year (4 places, half up).

    NULL closes are kept: a NULL on the year's first or last date makes the
    year NULL, as does a first close of 0.
    """
    g = prices.groupBy(F.date_format("trade_date", "yyyy").alias("yr"), "ticker").agg(
        F.min_by("close_price", "trade_date").alias("first_close"),
        F.max_by("close_price", "trade_date").alias("last_close"),
    )
    ret = safe_divide(F.col("last_close") - F.col("first_close"), F.col("first_close"))
    return g.select("yr", "ticker", round_half_up(ret, 4).alias("annual_return"))


def best_worst_days(returns: DataFrame) -> DataFrame:
    """Rows equal to the ticker's highest (Best) or lowest (Worst) return; ties are all kept."""
    r = returns.where(F.col("daily_return").isNotNull())
    whole = Window.partitionBy("ticker")
    dr = F.col("daily_return")
    labels = F.array(
        F.when(dr == F.max(dr).over(whole), F.lit("Best")),
        F.when(dr == F.min(dr).over(whole), F.lit("Worst")),
    )
    tagged = r.select("ticker", "trade_date", "daily_return", labels.alias("labels"))
    return tagged.select(
        "ticker",
        F.explode(F.filter("labels", lambda x: x.isNotNull())).alias("type"),
        "trade_date",
        "daily_return",
    )


def latest_returns(cumulative: DataFrame) -> DataFrame:
    """Each ticker's latest cumulative return and its date (KPI cards)."""
    return cumulative.groupBy("ticker").agg(
        F.max("trade_date").alias("trade_date"),
        F.max_by("cumulative_return", "trade_date").alias("cumulative_return"),
    )

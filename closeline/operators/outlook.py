"""What past months say about coming ones: groups by momentum and volatility forecasts.

Both work on rows per ticker and month. Months are numbered, so that a window
over the numbers sees which of them lack a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeline.functions.lineage import materialize
from closeline.functions.numeric import mean_half_up_6, round_half_up
from closeline.operators.returns import kept_factor


def month_number(year_month: str = "year_month") -> Column:
    """Months since year 0 from text such as '2024-03'."""
    return F.substring(year_month, 1, 4).cast("int") * 12 + F.substring(year_month, 6, 2).cast("int") - 1


def month_text(number: str = "month") -> Column:
    """The text that ``month_number`` takes."""
    return F.format_string("%04d-%02d", F.floor(F.col(number) / 12), F.col(number) % 12 + 1)


def momentum_backtest(monthly: DataFrame, months: int = 12, groups: int = 5) -> DataFrame:
    """Returns of groups of tickers formed each month by their return over the ``months`` before.

    A ticker takes part in a month if it has a compound return in each of the
    months before, whether or not it still has one in the month itself. Group 1
    holds the past losers, the last one the winners.
    """
    monthly = materialize(monthly.select("ticker", month_number().alias("month"), "compound_monthly_return"))
    held = monthly.where(F.col("compound_monthly_return").isNotNull())
    series = Window.partitionBy("ticker").orderBy("month")
    before = series.rangeBetween(-(months - 1), 0)
    follows = F.lead("month").over(series) == F.col("month") + 1
    past = held.select(
        "ticker",
        (F.col("month") + 1).alias("month"),
        F.count(F.lit(1)).over(before).alias("n"),
        round_half_up(F.product(1 + F.col("compound_monthly_return")).over(before) - 1, 6).alias("past_return"),
        F.when(follows, F.lead("compound_monthly_return").over(series)).alias("next_return"),
    ).where(F.col("n") == months)
    # one row per month of the span
    past = past.join(F.broadcast(monthly.select("month").distinct()), "month")
    market = Window.partitionBy("month")
    place = F.row_number().over(market.orderBy("past_return", "ticker")) - 1
    quintile = 1 + F.floor(groups * place / F.count(F.lit(1)).over(market))
    grouped = past.select("month", quintile.cast("long").alias("quintile"), "next_return").groupBy("month", "quintile").agg(
        F.count(F.lit(1)).alias("tickers"), mean_half_up_6("next_return").alias("quintile_return")
    )
    so_far = Window.partitionBy("quintile").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = F.product(kept_factor(F.col("quintile_return"))).over(so_far)
    return grouped.select(
        month_text().alias("year_month"), "quintile", "tickers", "quintile_return",
        round_half_up(growth - 1, 6).alias("cumulative_return"),
    )


def volatility_forecast(monthly: DataFrame, months: int = 24, min_days: int = 15) -> DataFrame:
    """Expected annualised volatility per ticker and month, with the actual one where it is known.

    The forecast is the median of the ticker's months with at least ``min_days``
    returns among the ``months`` before. Single months swing widely and faulty
    closes blow some up, which a median ignores. There is one for every month
    after such a month, the one after the last included.
    """
    numbered = monthly.select("ticker", month_number().alias("month"), "trading_days", F.col("monthly_vol_annualised").alias("vol"))
    series = Window.partitionBy("ticker").orderBy("month")
    full = F.col("trading_days") >= min_days
    expected = F.percentile(F.when(full, F.col("vol")), F.lit(0.5)).over(series.rangeBetween(-(months - 1), 0))
    follows = F.lead("month").over(series) == F.col("month") + 1
    rows = numbered.select(
        "ticker",
        (F.col("month") + 1).alias("month"),
        full.alias("full"),
        round_half_up(expected, 6).alias("forecast_vol"),
        F.when(follows, F.lead("vol").over(series)).alias("actual_vol"),
    )
    return rows.where("full").select(month_text().alias("year_month"), "ticker", "forecast_vol", "actual_vol")

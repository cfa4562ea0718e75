"""Report datasets for the dashboard pages: rankings, heatmap, views, venue breadth."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closeline.functions.numeric import mean_half_up_6, round_half_up, safe_divide
from closeline.functions.ranking import competition_rank

DEFAULT_YEARS = list(range(2016, 2027))


def total_return_ranking(summary: DataFrame) -> DataFrame:
    """Tickers ranked by 4-place total return (ties share a rank)."""
    s = summary.where(F.col("total_return").isNotNull()).select("ticker", "total_return", "trading_days")
    ranked = competition_rank(s, "total_return")
    return ranked.select("ticker", "rank", "total_return", "trading_days")


def volatility_ranking(summary: DataFrame) -> DataFrame:
    """Tickers ranked by annualised volatility, with return per unit of volatility (4 places)."""
    s = summary.where(F.col("annual_vol").isNotNull()).select("ticker", "annual_vol", "total_return")
    ranked = competition_rank(s, "annual_vol")
    per_vol = round_half_up(safe_divide(F.col("total_return"), F.col("annual_vol")), 4)
    return ranked.select("ticker", "rank", "annual_vol", "total_return", per_vol.alias("return_per_vol"))


def annual_matrix(annual: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Annual returns as one row per ticker and one ``y<year>`` column per listed year."""
    years = [str(y) for y in years]
    wide = annual.groupBy("ticker").pivot("yr", years).agg(F.first("annual_return"))
    return wide.select("ticker", *[F.col(f"`{y}`").alias(f"y{y}") for y in years])


def register_view(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view and return the view as a DataFrame."""
    df.createOrReplaceTempView(name)
    return spark.table(name)


def register_views(spark: SparkSession, prices: DataFrame, rets: DataFrame) -> dict[str, DataFrame]:
    """Register the three unordered reporting views and return them by name.

    vw_cumulative_returns (trade_date, ticker, cumulative_return),
    vw_monthly_performance (year_month, ticker, compound_monthly_return) and
    vw_drawdown (trade_date, ticker, drawdown). Views are plans, not copies:
    each read recomputes from the tables they were built on.
    """
    from closeline.operators import returns, risk

    views = {
        "vw_cumulative_returns": cumulative_view(returns.cumulative_returns(rets)),
        "vw_monthly_performance": monthly_view(returns.monthly_returns(rets)),
        "vw_drawdown": drawdown_view(risk.drawdown(prices)),
    }
    return {name: register_view(spark, df, name) for name, df in views.items()}


def slice_tickers(df: DataFrame, tickers: Iterable[str]) -> DataFrame:
    """Restrict any per-ticker result to ``tickers`` (exact match); the filter reaches the scan."""
    return df.where(F.col("ticker").isin(list(tickers)))


def cumulative_view(cumulative: DataFrame) -> DataFrame:
    return cumulative.select("trade_date", "ticker", "cumulative_return")


def monthly_view(monthly: DataFrame) -> DataFrame:
    return monthly.select("year_month", "ticker", "compound_monthly_return")


def drawdown_view(drawdowns: DataFrame) -> DataFrame:
    return drawdowns.select("trade_date", "ticker", "drawdown")


def unique_listing(instruments: DataFrame) -> DataFrame:
    """Symbols listed exactly once, with their venue."""
    g = instruments.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("listings"), F.first("exchange_code").alias("exchange_code")
    )
    return g.where(F.col("listings") == 1).select(F.col("symbol").alias("ticker"), "exchange_code")


def exchange_daily_breadth(returns: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per venue and day: gainers (return >= 0), losers and the mean return (6 places).

    Tickers matching no instrument or several are left out. The aggregate is
    partial per task before the shuffle, so a dominant venue costs one row
    per task and day, not one per quote.
    """
    r = returns.where(F.col("daily_return").isNotNull())
    j = r.join(unique_listing(instruments), "ticker")
    dr = F.col("daily_return")
    return j.groupBy("exchange_code", "trade_date").agg(
        F.count_if(dr >= 0).alias("gainers"),
        F.count_if(dr < 0).alias("losers"),
        mean_half_up_6(dr).alias("avg_return"),
    )


def _sectors(instruments: DataFrame) -> DataFrame:
    """Sector of each ticker that exactly one instrument is listed under."""
    listing = instruments.groupBy(F.col("symbol").alias("ticker")).agg(
        F.count(F.lit(1)).alias("listings"), F.first("sector").alias("sector")
    )
    return listing.where((F.col("listings") == 1) & F.col("sector").isNotNull()).select("ticker", "sector")


def sector_daily_returns(returns: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per sector and day: tickers with a return, gainers (>= 0), losers and the mean return (6 places).

    A ticker takes the sector of the instrument listed under exactly its
    symbol; tickers matching no instrument or several, and instruments
    without a sector, are left out.
    """
    r = returns.where(F.col("daily_return").isNotNull()).join(_sectors(instruments), "ticker")
    dr = F.col("daily_return")
    return r.groupBy("sector", "trade_date").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count_if(dr >= 0).alias("gainers"),
        F.count_if(dr < 0).alias("losers"),
        mean_half_up_6(dr).alias("avg_return"),
    )


def sector_rotation(monthly: DataFrame, instruments: DataFrame) -> DataFrame:
    """Sectors ranked by their mean monthly return within each month, every ticker weighing the same.

    ``monthly`` comes from ``monthly_returns``; a ticker's sector is found as in
    ``sector_daily_returns``. Equal returns share a rank.
    """
    value = F.col("compound_monthly_return")
    r = monthly.where(value.isNotNull()).join(_sectors(instruments), "ticker")
    sectors = r.groupBy("year_month", "sector").agg(
        mean_half_up_6(value).alias("sector_return"), F.count(F.lit(1)).alias("tickers")
    )
    best_first = Window.partitionBy("year_month").orderBy(F.desc("sector_return"))
    return sectors.select("year_month", "sector", F.rank().over(best_first).cast("long").alias("rank"), "sector_return", "tickers")


def exchange_coverage(prices: DataFrame, instruments: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Per venue: instruments listed, instruments quoted, price rows and date range of its tickers."""
    per_ticker = (
        prices.where(F.col("close_price").isNotNull())
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("trade_date").alias("lo"),
            F.max("trade_date").alias("hi"),
        )
    )
    inst = instruments.select("exchange_code", F.col("symbol").alias("ticker"))
    listed = inst.groupBy("exchange_code").agg(F.count(F.lit(1)).alias("listed"))
    quoted = (
        inst.join(per_ticker.select("ticker"), "ticker", "left_semi")
        .groupBy("exchange_code")
        .agg(F.count(F.lit(1)).alias("quoted"))
    )
    spans = (
        inst.distinct()
        .join(per_ticker, "ticker")
        .groupBy("exchange_code")
        .agg(
            F.sum("rows").alias("price_rows"),
            F.min("lo").alias("first_date"),
            F.max("hi").alias("last_date"),
        )
    )
    out = (
        exchanges.select("exchange_code")
        .join(listed, "exchange_code", "left")
        .join(quoted, "exchange_code", "left")
        .join(spans, "exchange_code", "left")
    )
    return out.select(
        "exchange_code",
        F.coalesce("listed", F.lit(0)).cast("long").alias("listed"),
        F.coalesce("quoted", F.lit(0)).cast("long").alias("quoted"),
        F.coalesce("price_rows", F.lit(0)).cast("long").alias("price_rows"),
        "first_date",
        "last_date",
    )


def instrument_summary(summary: DataFrame, instruments: DataFrame) -> DataFrame:
    """Summary rows with the listing (smallest instrument_id per symbol) for sector and venue reports."""
    listing = instruments.groupBy(F.col("symbol").alias("ticker")).agg(
        F.min_by(
            F.struct("instrument_id", "exchange_code", "sector", "currency"), "instrument_id"
        ).alias("inst")
    )
    j = summary.join(listing, "ticker", "left")
    return j.select(
        "ticker",
        F.col("inst.instrument_id").alias("instrument_id"),
        F.col("inst.exchange_code").alias("exchange_code"),
        F.col("inst.sector").alias("sector"),
        F.col("inst.currency").alias("currency"),
        "total_return",
        "annual_vol",
        "max_drawdown",
        "trading_days",
    )

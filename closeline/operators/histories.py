"""Price histories as they stood at an earlier time, and as one per listed instrument."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeline.functions.numeric import nan_to_null, round_half_even, round_half_up, safe_divide, utc_date
from closeline.operators.prices import priced, select_closes
from closeline.operators.quality import normal_symbol
from closeline.operators.returns import kept_factor


def match_instruments(quotes: DataFrame, instruments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(matched, set aside): quote rows with their instrument's id and symbol, and those without one.

    Symbols match by their normal form. If several instruments share it, the one
    listed on the row's own exchange is taken; rows that match none, or still
    several, are set aside unchanged.
    """
    listed = instruments.select(
        normal_symbol().alias("form"), F.col("exchange_code").alias("venue"), F.struct("instrument_id", "symbol").alias("found")
    )
    by_form = listed.groupBy("form").agg(F.count(F.lit(1)).alias("listings"), F.first("found").alias("only"))
    by_venue = listed.groupBy("form", "venue").agg(F.count(F.lit(1)).alias("there"), F.first("found").alias("local"))
    by_venue = by_venue.join(by_form.where("listings > 1").select("form"), "form", "left_semi").where("there = 1")
    q = quotes.withColumn("form", normal_symbol()).join(by_form, "form", "left")
    q = q.join(by_venue.withColumnRenamed("venue", "exchange_code"), ["form", "exchange_code"], "left")
    q = q.withColumn("instrument", F.when(F.col("listings") == 1, F.col("only")).otherwise(F.col("local")))
    rest = [c for c in quotes.columns if c != "symbol"]
    matched = q.where("instrument is not null").select("instrument.instrument_id", "instrument.symbol", *rest)
    return matched, q.where("instrument is null").select(*quotes.columns)


def instrument_history(matched: DataFrame) -> DataFrame:
    """One history of closes and returns per instrument, from the ``matched`` rows of all its spellings."""
    closes = priced(select_closes(matched, keys=("instrument_id",)))
    series = Window.partitionBy("instrument_id").orderBy("trade_date")
    change = safe_divide(F.col("close_price"), F.lag("close_price").over(series)) - 1
    return closes.select(
        "instrument_id", "trade_date", F.col("ticker").alias("symbol"), "close_price", round_half_even(change, 6).alias("daily_return")
    )


def month_number(date: Column | str) -> Column:
    """Months since year 0, so that neighbouring months differ by 1."""
    return F.year(date) * 12 + F.month(date) - 1


def known_closes(quotes: DataFrame) -> DataFrame:
    """The close of each (ticker, trade_date) as it was known at the end of each month that changed it.

    ``month`` is the trading day's own month. A row holds from the end of month
    ``since`` until the end of month ``until``, exclusive (NULL: for good).
    What arrived before its trading day's month counts from that month on.
    """
    close, month = nan_to_null("close"), month_number("quote_date")
    arrived = F.greatest(month, month_number(utc_date("received_at")))
    keys = [F.col("symbol").alias("ticker"), F.col("quote_date").alias("trade_date"), month.alias("month")]
    latest = F.max(F.struct("received_at", close.isNotNull().alias("given"), close.alias("close")))
    rows = quotes.groupBy(*keys, arrived.alias("since")).agg(latest.alias("latest"))
    # all windows from here on are by ticker, so this is the last exchange
    versions = Window.partitionBy("ticker", "trade_date").orderBy("since")
    return rows.repartition("ticker").select(
        "ticker",
        "trade_date",
        "month",
        "since",
        F.lead("since").over(versions).alias("until"),
        round_half_even(F.max("latest").over(versions)["close"], 4).alias("close_price"),
    )


def _opening_closes(known: DataFrame) -> DataFrame:
    """The close that each month's first return starts from, as known at that month's end.

    That is the latest non-NULL one dated before the month. A close serves until
    a later date has one for good, so nearly every close serves no month or one.
    """
    versions = Window.partitionBy("ticker", "trade_date").orderBy("since")
    given = F.col("close_price").isNotNull()
    # from when on this date has a close for good: after its last version without one
    later = versions.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    settled = F.when(F.min(given).over(later), F.greatest("since", F.col("month") + 1))
    rows = known.withColumn("settled", settled).withColumn("day", F.unix_date("trade_date"))
    after = Window.partitionBy("ticker").orderBy("day").rangeBetween(1, Window.unboundedFollowing)
    end = F.least("until", F.min("settled").over(after), F.max("month").over(Window.partitionBy("ticker")) + 1) - 1
    rows = rows.select("*", F.greatest("since", F.col("month") + 1).alias("first"), end.alias("last"))
    serving = rows.where(given & (F.col("first") <= F.col("last")))
    serving = serving.select("ticker", F.explode(F.sequence("first", "last")).alias("month"), "trade_date", "close_price")
    latest = F.max(F.struct("trade_date", "close_price")).alias("latest")
    return serving.groupBy("ticker", "month").agg(latest).select("ticker", "month", "latest.*")


def _compound(closes: DataFrame, series: list[str]) -> DataFrame:
    """Compound return per ticker and month; each series' returns follow one another, and openers give none."""
    before = F.lag("close_price").over(Window.partitionBy(*series).orderBy("trade_date"))
    change = round_half_even(safe_divide(F.col("close_price"), before) - 1, 6)
    rows = closes.withColumn("change", change).where((month_number("trade_date") == F.col("month")) & F.col("change").isNotNull())
    return rows.groupBy("ticker", "month").agg(round_half_up(F.product(kept_factor(F.col("change"))) - 1, 6).alias("value"))


def performance_restatement(quotes: DataFrame) -> DataFrame:
    """Months whose compound return changed through quotes received after the month ended (UTC).

    ``published_return`` takes every close, older ones too, as it was known when
    the month ended; ``final_return`` as it is known now. Deliveries are ranked
    once, per month of arrival; no month recomputes the history before it.
    """
    known = known_closes(quotes)
    own = priced(known.where("since = month")).select("ticker", "month", "trade_date", "close_price")
    published = _compound(own.unionByName(_opening_closes(known)), ["ticker", "month"])
    final = _compound(priced(known.where("until is null")), ["ticker"])
    both = published.withColumnRenamed("value", "published_return").join(
        final.withColumnRenamed("value", "final_return"), ["ticker", "month"], "full"
    )
    year, month = F.floor(F.col("month") / 12), F.col("month") % 12 + 1
    return both.where(~F.col("published_return").eqNullSafe(F.col("final_return"))).select(
        F.format_string("%04d-%02d", year, month).alias("year_month"),
        "ticker",
        "published_return",
        "final_return",
        round_half_up(F.col("final_return") - F.col("published_return"), 6).alias("difference"),
    )

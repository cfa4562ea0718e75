"""Per-watchlist analytics: each watchlist is a ticker list with a date range [start, end).

A watchlist's prices are the canonical prices of its tickers inside its
range: selection is per (date, ticker), so restricting deliveries by range
first or restricting the selected prices afterwards gives the same rows, and
the expensive selection runs once for all watchlists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closeline.functions.numeric import mean_half_up_6, round_half_even, round_half_up, safe_divide, utc_date
from closeline.operators import correlation
from closeline.operators.prices import priced
from closeline.operators.returns import daily_returns, kept_factor
from closeline.operators.risk import summary_stats


#: Watchlists of one ticker that are joined to one copy of its rows; a ticker on more of them gets more copies.
WATCHLISTS_PER_COPY = 1000


def _dealt(per_ticker: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both frames with a column ``copy``: a popular ticker's rows are copied and its members dealt to the copies.

    ``members`` has watchlist_id and ticker. Work by (ticker, copy) then never
    puts all watchlists of one ticker in one task.
    """
    copies = members.groupBy("ticker").agg(F.ceil(F.count(F.lit(1)) / WATCHLISTS_PER_COPY).cast("int").alias("copies"))
    dealt = members.join(copies, "ticker").withColumn("copy", F.pmod(F.xxhash64("watchlist_id"), "copies").cast("int"))
    copied = per_ticker.join(copies, "ticker").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    return copied.drop("copies"), dealt.drop("copies")


def _join_members(per_ticker: DataFrame, members: DataFrame) -> DataFrame:
    """Joins rows per ticker to watchlist members, a popular ticker in several parts."""
    copied, dealt = _dealt(per_ticker, members)
    return copied.join(dealt, ["ticker", "copy"]).drop("copy")


def entries(watchlists: DataFrame) -> DataFrame:
    """Distinct (watchlist_id, ticker, start_date, end_date); a repeated entry counts once."""
    return watchlists.select(
        "watchlist_id", F.col("symbol").alias("ticker"), "start_date", "end_date"
    ).distinct()


def watchlist_prices(prices: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Prices of each watchlist's tickers inside its range, keyed by watchlist_id."""
    e = entries(watchlists)
    in_range = (F.col("trade_date") >= F.col("start_date")) & (
        F.col("end_date").isNull() | (F.col("trade_date") < F.col("end_date"))
    )
    return _join_members(prices, e).where(in_range).select(
        "watchlist_id", "trade_date", "ticker", "close_price"
    )


def watchlist_slice(per_ticker: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Rows of a per-ticker result for the tickers of each watchlist (dates not restricted)."""
    members = watchlists.select("watchlist_id", F.col("symbol").alias("ticker")).distinct()
    return _join_members(per_ticker, members)


def watchlist_refresh(prices: DataFrame, watchlists: DataFrame) -> DataFrame:
    """The per-ticker summary of every watchlist, over its own tickers and range."""
    return summary_stats(watchlist_prices(prices, watchlists), keys=("watchlist_id",))


def watchlist_correlation(prices: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Pairwise correlation within each watchlist, over its tickers and range."""
    wp = watchlist_prices(prices, watchlists)
    rets = daily_returns(wp, keys=("watchlist_id",))
    prepared = correlation.prepare_returns(rets, group_cols=["watchlist_id"])
    sums = correlation.pair_sums(prepared, group_cols=["watchlist_id"])
    out = correlation.pairwise_correlation(sums, group_cols=["watchlist_id"])
    return out.select("watchlist_id", "ticker_a", "ticker_b", "correlation")


def watchlist_gains(closes: DataFrame, watchlists: DataFrame) -> DataFrame:
    """What each entry (watchlist_id, symbol, added_at) has gained since it was added.

    Measured from the latest close dated before the UTC date of ``added_at`` to
    the latest of all. Entries and closes of a ticker stand in one row of dates,
    and each entry looks back from its own: an as-of join by a window, which
    pairs no date with an entry. What is missing is NULL, as is a gain from 0.
    """
    entries = watchlists.select("watchlist_id", F.col("symbol").alias("ticker"), "added_at").distinct()
    copied, dealt = _dealt(priced(closes), entries)
    priced_on = F.struct("trade_date", "close_price").alias("priced_on")
    rows = copied.select("ticker", "copy", F.col("trade_date").alias("day"), priced_on).unionByName(
        dealt.withColumn("day", utc_date("added_at")), allowMissingColumns=True
    )
    whole = Window.partitionBy("ticker", "copy")
    # on the day itself, the entry stands before the close
    so_far = whole.orderBy("day", F.col("watchlist_id").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(
        "*", F.last("priced_on", ignorenulls=True).over(so_far).alias("entry"), F.max("priced_on").over(whole).alias("latest")
    )
    entry, latest = F.col("entry.close_price"), F.col("latest.close_price")
    return rows.where("watchlist_id is not null").select(
        "watchlist_id",
        F.col("ticker").alias("symbol"),
        "added_at",
        F.col("entry.trade_date").alias("entry_date"),
        entry.alias("entry_close"),
        F.col("latest.trade_date").alias("latest_date"),
        latest.alias("latest_close"),
        round_half_even(safe_divide(latest - entry, entry), 4).alias("gain"),
    )


def first_falls(falls: DataFrame, watchlists: DataFrame) -> DataFrame:
    """The first of a ticker's ``falls`` at or after the time that each entry was first added.

    ``falls`` has ticker, alerted_at and further columns; entries without one are
    left out. Like ``watchlist_gains`` an as-of join by a window, here looking ahead.
    """
    entries = watchlists.groupBy("watchlist_id", F.col("symbol").alias("ticker")).agg(F.min("added_at").alias("at"))
    details = [c for c in falls.columns if c != "ticker"]
    copied, dealt = _dealt(falls.select("ticker", F.col("alerted_at").alias("at"), F.struct(*details).alias("fall")), entries)
    # backwards in time; at the same instant, the fall stands before the entry
    ahead = Window.partitionBy("ticker", "copy").orderBy(F.desc("at"), F.col("watchlist_id").isNotNull())
    ahead = ahead.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = copied.unionByName(dealt, allowMissingColumns=True)
    rows = rows.select("watchlist_id", F.col("ticker").alias("symbol"), F.last("fall", ignorenulls=True).over(ahead).alias("fall"))
    return rows.where("watchlist_id is not null and fall is not null").select("watchlist_id", "symbol", "fall.*")


def covered_ranges(watchlists: DataFrame) -> DataFrame:
    """Each watchlist's ranges per ticker without overlaps, so that a date lies in one at most.

    Ranges that overlap or touch become one; empty ones are left out. An open
    end stays NULL.
    """
    never = F.lit("9999-12-31").cast("date")
    e = entries(watchlists).withColumn("end_date", F.coalesce("end_date", never)).where("start_date < end_date")
    series = Window.partitionBy("watchlist_id", "ticker").orderBy("start_date", "end_date")
    reached = F.max("end_date").over(series.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("start_date") > reached).cast("int"), F.lit(1))
    e = e.withColumn("begins", begins).withColumn("range", F.sum("begins").over(series))
    merged = e.groupBy("watchlist_id", "ticker", "range").agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))
    return merged.select("watchlist_id", "ticker", "start_date", F.nullif("end_date", never).alias("end_date"))


def member_returns(closes: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Non-NULL returns per watchlist, ticker and date.

    A ticker's returns are taken from its covered closes only, and a close that
    several entries cover counts once.
    """
    covered = watchlist_prices(closes, covered_ranges(watchlists).withColumnRenamed("ticker", "symbol"))
    return daily_returns(covered, keys=("watchlist_id",)).where(F.col("daily_return").isNotNull())


def portfolio_returns(closes: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Mean of the members' returns per watchlist and date, and how many they are."""
    days = member_returns(closes, watchlists).groupBy("watchlist_id", "trade_date")
    return days.agg(F.count(F.lit(1)).alias("tickers"), mean_half_up_6("daily_return").alias("portfolio_return"))


def watchlist_portfolio(closes: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Each watchlist as one equal-weight portfolio: return, growth and drawdown per date.

    It compounds without returns of -1 or below. Each value is rounded to 6
    places and computed from the rounded values before it.
    """
    days = portfolio_returns(closes, watchlists)
    so_far = Window.partitionBy("watchlist_id").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = F.product(kept_factor(F.col("portfolio_return"))).over(so_far)
    days = days.withColumn("cumulative_return", round_half_up(growth - 1, 6))
    value = F.col("cumulative_return") + 1
    peak = F.greatest(F.max(value).over(so_far), F.lit(1.0))
    return days.withColumn("drawdown", round_half_up((value - peak) / peak, 6))

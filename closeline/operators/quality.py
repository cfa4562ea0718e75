"""Data-quality checks and audits of the landed quotes and the base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closeline import schema
from closeline.functions.numeric import nan_to_null, round_half_even, utc_date
from closeline.operators.prices import ROWS_PER_TASK, deal_deliveries, delivery_rank
from closeline.operators.returns import trading_calendar


def row_counts(prices: DataFrame) -> DataFrame:
    """Price rows per ticker, NULL prices included."""
    return prices.groupBy("ticker").agg(F.count(F.lit(1)).alias("trading_days"))


def date_ranges(prices: DataFrame) -> DataFrame:
    """First and last price date per ticker."""
    return prices.groupBy("ticker").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date")
    )


def missing_returns(prices: DataFrame, returns: DataFrame) -> DataFrame:
    """Distinct price dates, those with a return row, and ``price_rows - 1 - return_rows``.

    On a return table that keeps the first-day NULL row a healthy ticker
    reads -1; pass NULL-filtered returns to read 0.
    """
    # Distinct dates on each side first; the join then reuses their partitioning.
    p = prices.select("ticker", "trade_date").distinct()
    r = returns.select("ticker", "trade_date").distinct().withColumn("has_return", F.lit(1))
    j = p.join(r, ["ticker", "trade_date"], "left")
    g = j.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.count("has_return").alias("return_rows"),
    )
    return g.select(
        "*", (F.col("price_rows") - F.lit(1) - F.col("return_rows")).alias("missing")
    )


def _duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows beyond the first per key, as one count."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
    return per_key.agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("v"))


def constraint_violations(quotes: DataFrame, returns: DataFrame, summary: DataFrame) -> DataFrame:
    """Count rows breaking the declared rules of stock_prices, stock_returns and portfolio_summary.

    Always eleven rows. stock_prices is the raw delivery table read as prices
    (symbol as ticker, quote_date as trade_date, close as close_price, NaN as
    NULL), so repeated deliveries show up as duplicate keys.
    """
    limit = F.lit(schema.MAX_ABS_VALUE)
    too_long = F.lit(schema.MAX_TICKER_LENGTH)
    p = quotes.select(
        F.col("quote_date").alias("trade_date"),
        F.col("symbol").alias("ticker"),
        nan_to_null("close").alias("close_price"),
    )
    p_counts = p.agg(
        F.count_if(F.col("trade_date").isNull() | F.col("ticker").isNull()).alias("null_key"),
        F.count_if(F.col("close_price").isNull()).alias("null_price"),
        F.count_if(F.length("ticker") > too_long).alias("ticker_too_long"),
        F.count_if(F.abs("close_price") >= limit).alias("price_too_large"),
    )
    r_counts = returns.agg(
        F.count_if(F.col("trade_date").isNull() | F.col("ticker").isNull()).alias("null_key"),
        F.count_if(F.length("ticker") > too_long).alias("ticker_too_long"),
        F.count_if(F.abs("daily_return") >= limit).alias("return_too_large"),
    )
    s_counts = summary.agg(F.count_if(F.length("ticker") > too_long).alias("ticker_too_long"))

    def rows(table: str, counts: DataFrame) -> DataFrame:
        cols = counts.columns
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("rule"), F.col(c).alias("violations")) for c in cols])
            ).alias("s")
        )
        return stacked.select(F.lit(table).alias("table_name"), "s.rule", "s.violations")

    def one(table: str, rule: str, count: DataFrame) -> DataFrame:
        return count.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("v").alias("violations"))

    parts = [
        rows("stock_prices", p_counts),
        one("stock_prices", "duplicate_key", _duplicates(p, ["trade_date", "ticker"])),
        rows("stock_returns", r_counts),
        one("stock_returns", "duplicate_key", _duplicates(returns, ["trade_date", "ticker"])),
        rows("portfolio_summary", s_counts),
        one("portfolio_summary", "duplicate_ticker", _duplicates(summary, ["ticker"])),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", "rule", F.col("violations").cast("long"))


def load_counts(prices: DataFrame, returns: DataFrame, summary: DataFrame) -> DataFrame:
    """Row counts of the three base tables."""

    def count(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )

    return (
        count("stock_prices", prices)
        .unionByName(count("stock_returns", returns))
        .unionByName(count("portfolio_summary", summary))
    )


def delivery_duplicates(quotes: DataFrame) -> DataFrame:
    """Keys delivered more than once: deliveries, exact repeats, distinct closes, arrival span.

    Exact repeats are counted by first collapsing identical rows (NULL equals
    NULL, NaN equals NaN in grouping). All groupings contain the key, so one
    exchange by the key serves them all; a task groups about ``ROWS_PER_TASK``
    rows, however many were delivered.
    """
    cols = quotes.columns
    distinct_rows = deal_deliveries(quotes, ROWS_PER_TASK).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct_rows.groupBy("quote_date", "symbol").agg(
        F.sum("copies").alias("deliveries"),
        (F.sum("copies") - F.count(F.lit(1))).alias("exact_repeats"),
        F.count_distinct(nan_to_null("close")).alias("distinct_closes"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per_key.where(F.col("deliveries") > 1)


def price_corrections(quotes: DataFrame) -> DataFrame:
    """Keys whose kept close differs from the first one delivered (NULL counts as a value).

    The kept delivery is the one ``select_closes`` keeps; the first is the
    earliest arrival, a larger close first among simultaneous ones.
    """
    c = nan_to_null("close")
    first_rank = F.struct(
        F.col("received_at"), c.isNull(), -F.coalesce(c, F.lit(0.0))
    )
    g = quotes.groupBy("quote_date", "symbol").agg(
        F.min_by(c, first_rank).alias("first_raw"),
        # The feed breaks ties between deliveries equal in arrival and close, so the result is deterministic.
        F.max_by(
            F.struct(c.alias("close"), F.col("received_at"), F.col("feed")),
            F.struct(delivery_rank(), F.col("feed")),
        ).alias("kept"),
    )
    first_close = round_half_even("first_raw", 4)
    kept_close = round_half_even("kept.close", 4)
    out = g.select(
        "quote_date",
        "symbol",
        first_close.alias("first_close"),
        kept_close.alias("kept_close"),
        F.col("kept.received_at").alias("corrected_at"),
        F.col("kept.feed").alias("feed"),
    )
    return out.where(~F.col("first_close").eqNullSafe(F.col("kept_close")))


def late_arrivals(quotes: DataFrame) -> DataFrame:
    """Per trading day and lateness in days: rows and distinct symbols that arrived late."""
    days_late = F.datediff(utc_date("received_at"), F.col("quote_date"))
    late = quotes.select("quote_date", "symbol", days_late.alias("days_late")).where(
        F.col("days_late") >= 1
    )
    return late.groupBy("quote_date", "days_late").agg(
        F.count(F.lit(1)).alias("late_rows"), F.count_distinct("symbol").alias("late_symbols")
    )


def quote_gaps(prices: DataFrame) -> DataFrame:
    """Maximal runs of calendar dates without a usable close inside each ticker's priced history.

    Calendar dates are numbered once (the calendar is bounded by the days in
    the span); a gap is then a jump between consecutive priced dates'
    numbers, found with one ``lag`` per ticker and no date-by-ticker grid.
    """
    calendar = trading_calendar(prices)
    numbered = calendar.select(
        "trade_date", F.row_number().over(Window.orderBy("trade_date")).alias("day_no")
    )
    p = prices.where(F.col("close_price").isNotNull()).join(numbered, "trade_date")
    w = Window.partitionBy("ticker").orderBy("day_no")
    steps = p.select(
        "ticker",
        "trade_date",
        "day_no",
        F.lag("day_no").over(w).alias("prev_no"),
        F.lag("trade_date").over(w).alias("prev_date"),
    ).where(F.col("day_no") - F.col("prev_no") > 1)
    starts = numbered.select(F.col("day_no").alias("start_no"), F.col("trade_date").alias("gap_start"))
    ends = numbered.select(F.col("day_no").alias("end_no"), F.col("trade_date").alias("gap_end"))
    gaps = steps.select(
        "ticker",
        "prev_date",
        (F.col("prev_no") + 1).alias("start_no"),
        (F.col("day_no") - 1).alias("end_no"),
    )
    out = gaps.join(starts, "start_no").join(ends, "end_no")
    return out.select(
        "ticker",
        "gap_start",
        "gap_end",
        (F.col("end_no") - F.col("start_no") + 1).cast("long").alias("gap_days"),
        "prev_date",
    )


def quarantine_reason(close: str = "close") -> F.Column:
    """Why a close is unusable, first matching check wins; NULL for a usable close."""
    c = F.col(close)
    return (
        F.when(c.isNull(), F.lit("null_close"))
        .when(F.isnan(c), F.lit("nan_close"))
        .when(c <= F.lit(0.0), F.lit("nonpositive_close"))
    )


def split_quotes(quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``); every row lands in exactly one."""
    tagged = quotes.withColumn("reason", quarantine_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return clean, bad


def normal_symbol(symbol: str = "symbol") -> F.Column:
    """Symbol without surrounding white space, upper-cased."""
    return F.upper(F.regexp_replace(F.col(symbol), r"^\s+|\s+$", ""))


def symbol_variants(quotes: DataFrame) -> DataFrame:
    """Symbol spellings that differ from another only by case or surrounding blanks."""
    texts = quotes.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
    texts = texts.withColumn("canonical", normal_symbol())
    variants = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    out = texts.select("symbol", "canonical", "rows", variants.alias("variants"))
    return out.where(F.col("variants") > 1)

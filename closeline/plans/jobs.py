"""One job per query: read the landed tables under ``tables_dir`` and return the result.

Each function takes ``(spark, tables_dir)``. The analytics jobs all start
from ``select_closes`` over the whole ``daily_quotes`` table; Spark plans the
shared prefix once per job and Catalyst prunes the quote columns each one
reads down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline import schema
from closeline.functions.lineage import default_output_dir, materialize
from closeline.operators import (
    correlation,
    histories,
    outlook,
    portfolio_risk,
    prices,
    quality,
    reports,
    reshape,
    returns,
    risk,
    watchlists,
)
from closeline.plans import refresh
from closeline.sources import base_tables, csv_files, price_table, published
from closeline.sources.tables import read_quotes, read_table
from closeline.streaming import alerts
from closeline.streaming import quotes as quotes_stream


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.select_closes(read_quotes(spark, tables_dir))


def _returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.daily_returns(_prices(spark, tables_dir))


def select_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical long price table from all landed deliveries."""
    return _prices(spark, tables_dir)


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily returns, gaps skipped."""
    return _returns(spark, tables_dir)


def daily_returns_pad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily returns on the date-by-ticker grid with closes carried over gaps."""
    return returns.daily_returns(_prices(spark, tables_dir), gaps="pad")


def daily_returns_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily returns on the date-by-ticker grid, NULL around gaps."""
    return returns.daily_returns(_prices(spark, tables_dir), gaps="null")


def cumulative_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running compound return per ticker."""
    return returns.cumulative_returns(_returns(spark, tables_dir))


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-ticker summary of the priced history."""
    return risk.summary_stats(_prices(spark, tables_dir))


def rolling_volatility_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-return rolling annualised volatility."""
    return risk.rolling_volatility(_returns(spark, tables_dir), window=30)


def drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily drawdown from the running peak."""
    return risk.drawdown(_prices(spark, tables_dir))


def worst_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deepest drawdown per ticker and its latest date."""
    return risk.worst_drawdown(risk.drawdown(_prices(spark, tables_dir)))


def monthly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and month: days, mean, compound return, annualised volatility."""
    return returns.monthly_returns(_returns(spark, tables_dir))


def annual_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and year: first to last close of the year."""
    return returns.annual_returns(_prices(spark, tables_dir))


def best_worst_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best and worst single-day returns per ticker, ties kept."""
    return returns.best_worst_days(_returns(spark, tables_dir))


def latest_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest cumulative return per ticker."""
    return returns.latest_returns(returns.cumulative_returns(_returns(spark, tables_dir)))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair correlation with own-history moments."""
    return correlation.correlation_matrix(_returns(spark, tables_dir), moments="own")


def correlation_matrix_pairwise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Textbook pair correlation over shared dates."""
    return correlation.correlation_matrix(_returns(spark, tables_dir), moments="pairwise")


def top_correlated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most correlated pairs with at least 60 shared return dates."""
    prepared = correlation.prepare_returns(_returns(spark, tables_dir))
    sums = correlation.pair_sums(prepared, keep=correlation.best_pairs(k=20, min_shared=60))
    pairs = correlation.pairwise_correlation(sums)
    return correlation.top_correlated_pairs(pairs, k=20, min_shared=60)


def rolling_pair_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """60-return rolling correlation of the 20 most correlated pairs, on every shared date."""
    rets = materialize(_returns(spark, tables_dir))
    prepared = correlation.prepare_returns(rets)
    sums = correlation.pair_sums(prepared, keep=correlation.best_pairs(k=20, min_shared=60))
    pairs = correlation.pairwise_correlation(sums)
    top = correlation.top_correlated_pairs(pairs, k=20, min_shared=60)
    return correlation.rolling_pair_correlation(rets, top, window=60)


def high_correlation_pairs_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screen for pairs correlated at 0.8 or more over at least 60 shared dates."""
    return correlation.high_correlation_screen(_returns(spark, tables_dir), threshold=0.8, min_shared=60)


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.summary_stats(_prices(spark, tables_dir))


def total_return_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers ranked by total return."""
    return reports.total_return_ranking(_summary(spark, tables_dir))


def volatility_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers ranked by annualised volatility, with return per unit of risk."""
    return reports.volatility_ranking(_summary(spark, tables_dir))


def annual_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual returns as a ticker-by-year heatmap (2016 to 2026)."""
    return reports.annual_matrix(returns.annual_returns(_prices(spark, tables_dir)))


def vw_cumulative_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting view of running compound returns, registered as vw_cumulative_returns."""
    view = reports.cumulative_view(returns.cumulative_returns(_returns(spark, tables_dir)))
    return reports.register_view(spark, view, "vw_cumulative_returns")


def vw_monthly_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting view of compound monthly returns, registered as vw_monthly_performance."""
    view = reports.monthly_view(returns.monthly_returns(_returns(spark, tables_dir)))
    return reports.register_view(spark, view, "vw_monthly_performance")


def vw_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting view of daily drawdowns, registered as vw_drawdown."""
    view = reports.drawdown_view(risk.drawdown(_prices(spark, tables_dir)))
    return reports.register_view(spark, view, "vw_drawdown")


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price rows per ticker, NULL prices included."""
    return quality.row_counts(_prices(spark, tables_dir))


def date_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last price date per ticker."""
    return quality.date_ranges(_prices(spark, tables_dir))


def missing_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price dates against return dates per ticker."""
    p = materialize(_prices(spark, tables_dir))
    return quality.missing_returns(p, returns.daily_returns(p))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared-rule violations of the three base tables."""
    quotes = read_quotes(spark, tables_dir)
    p = materialize(prices.select_closes(quotes))
    return quality.constraint_violations(quotes, returns.daily_returns(p), risk.summary_stats(p))


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the three base tables."""
    p = materialize(_prices(spark, tables_dir))
    return quality.load_counts(p, returns.daily_returns(p), risk.summary_stats(p))


def delivery_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered more than once."""
    return quality.delivery_duplicates(read_quotes(spark, tables_dir))


def price_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closes that a later delivery changed."""
    return quality.price_corrections(read_quotes(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late quote rows per trading day and lateness."""
    return quality.late_arrivals(read_quotes(spark, tables_dir))


def quote_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of trading days without a usable price inside each ticker's history."""
    return quality.quote_gaps(_prices(spark, tables_dir))


def symbol_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol spellings differing only by case or surrounding blanks."""
    return quality.symbol_variants(read_quotes(spark, tables_dir))


def exchange_daily_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gainers and losers per venue and day."""
    return reports.exchange_daily_breadth(_returns(spark, tables_dir), read_table(spark, tables_dir, "instruments"))


def sector_daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector breadth per day: tickers, gainers, losers and mean return."""
    return reports.sector_daily_returns(_returns(spark, tables_dir), read_table(spark, tables_dir, "instruments"))


def sector_rotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sector returns, ranked within each month."""
    monthly = returns.monthly_returns(_returns(spark, tables_dir))
    return reports.sector_rotation(monthly, read_table(spark, tables_dir, "instruments"))


def market_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beta and correlation of each ticker against the equal-weight market return."""
    return risk.market_beta(materialize(_returns(spark, tables_dir)))


def drawdown_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every peak-to-recovery drawdown episode per ticker."""
    return risk.drawdown_episodes(risk.drawdown(_prices(spark, tables_dir)))


def exchange_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing and quote coverage per venue."""
    return reports.exchange_coverage(
        _prices(spark, tables_dir),
        read_table(spark, tables_dir, "instruments"),
        read_table(spark, tables_dir, "exchanges"),
    )


def instrument_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-ticker summary with sector and venue from the securities master."""
    return reports.instrument_summary(_summary(spark, tables_dir), read_table(spark, tables_dir, "instruments"))


# The basket tickers whose returns make up the daily return sheet.
BASKET_SHEET_TICKERS = ["QVX", "MRB", "KLV.B", "PXA", "NEF", "ULM", "GRD", "HIK"]


def _basket_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "basket_closes")


def _basket_tickers(wide: DataFrame) -> list[str]:
    return [reshape.ticker_for(c) for c in wide.columns if c != "quote_date"]


def basket_to_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide basket download as long price rows, empty cells kept."""
    return reshape.to_long(_basket_wide(spark, tables_dir))


def basket_price_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily price sheet of the basket, one column per ticker."""
    wide = _basket_wide(spark, tables_dir)
    return reshape.to_wide(reshape.to_long(wide), _basket_tickers(wide), "close_price")


def _basket_return_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    long = reshape.to_long(_basket_wide(spark, tables_dir))
    padded = returns.daily_returns(long, gaps="pad")
    wide = reshape.to_wide(padded, BASKET_SHEET_TICKERS, "daily_return")
    return reshape.complete_dates(wide)


def basket_return_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily return sheet of the chosen basket tickers, complete dates only."""
    return _basket_return_sheet(spark, tables_dir)


def basket_return_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gain or loss flags on the dates of the basket return sheet."""
    return reshape.return_direction(_basket_return_sheet(spark, tables_dir), BASKET_SHEET_TICKERS)


def basket_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-ticker summary of the basket download."""
    return risk.summary_stats(reshape.to_long(_basket_wide(spark, tables_dir)))


def basket_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Own-history correlation matrix of the basket tickers."""
    rets = returns.daily_returns(reshape.to_long(_basket_wide(spark, tables_dir)))
    return correlation.correlation_matrix(rets, moments="own")


def watchlist_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative returns of each watchlist's tickers."""
    cum = reports.cumulative_view(returns.cumulative_returns(_returns(spark, tables_dir)))
    out = watchlists.watchlist_slice(cum, read_table(spark, tables_dir, "watchlists"))
    return out.select("watchlist_id", "trade_date", "ticker", "cumulative_return")


def watchlist_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-ticker summary of every watchlist over its own tickers and range."""
    return watchlists.watchlist_refresh(_prices(spark, tables_dir), read_table(spark, tables_dir, "watchlists"))


def watchlist_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise correlation within each watchlist over its tickers and range."""
    return watchlists.watchlist_correlation(_prices(spark, tables_dir), read_table(spark, tables_dir, "watchlists"))


def _all_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    # the closes are sorted for their selection and again for the join with the others
    closes = prices.select_closes(prices.deal_deliveries(read_quotes(spark, tables_dir)))
    return prices.with_other_closes(closes, basket_to_long(spark, tables_dir))


def watchlist_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each watchlist entry has gained since it was added."""
    return watchlists.watchlist_gains(_all_closes(spark, tables_dir), read_table(spark, tables_dir, "watchlists"))


def watchlist_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily return, growth and drawdown of each watchlist as an equal-weight portfolio."""
    return watchlists.watchlist_portfolio(_all_closes(spark, tables_dir), read_table(spark, tables_dir, "watchlists"))


def watchlist_value_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-day loss each watchlist should exceed on one day in twenty, and how often it did."""
    days = watchlists.portfolio_returns(_all_closes(spark, tables_dir), read_table(spark, tables_dir, "watchlists"))
    return portfolio_risk.value_at_risk(days, window=250, level=0.05)


def lowest_risk_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights that had the lowest volatility over the twelve months before, per watchlist and month."""
    members = watchlists.member_returns(_all_closes(spark, tables_dir), read_table(spark, tables_dir, "watchlists"))
    return portfolio_risk.lowest_risk_weights(members)


def momentum_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly returns of five groups of tickers formed by their previous year's return."""
    return outlook.momentum_backtest(returns.monthly_returns(_returns(spark, tables_dir)))


def volatility_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticker's expected volatility per month, the coming one included, beside the actual one."""
    return outlook.volatility_forecast(returns.monthly_returns(_returns(spark, tables_dir)))


# Jobs that write files. Each returns what it wrote. The output goes to ``place``
# or, by default, to the job's own folder for these tables, which is the same on
# every run (``default_output_dir``): a rerun replaces it, a stream goes on in it.


def _base(spark: SparkSession, tables_dir: str):
    return refresh.base_tables_from_quotes(read_quotes(spark, tables_dir))


def write_base_csv(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Write the three base CSV files with display headers."""
    prices_, rets, summary = _base(spark, tables_dir)
    return csv_files.write_base_csv(spark, prices_, rets, summary, place or default_output_dir(spark, "write_base_csv", tables_dir))


def _written_base_files(spark: SparkSession, tables_dir: str, job: str) -> str:
    out = default_output_dir(spark, job, tables_dir)
    prices_, rets, summary = _base(spark, tables_dir)
    csv_files.write_base_csv(spark, prices_, rets, summary, out)
    return out


def read_prices_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price rows read back from the written stock_prices.csv with the declared schema."""
    out = _written_base_files(spark, tables_dir, "read_prices_csv")
    return csv_files.all_parsed(*csv_files.read_prices_csv(spark, f"{out}/stock_prices.csv"))


def read_returns_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rows read back from the written stock_returns.csv with the declared schema."""
    out = _written_base_files(spark, tables_dir, "read_returns_csv")
    return csv_files.all_parsed(*csv_files.read_returns_csv(spark, f"{out}/stock_returns.csv"))


def read_summary_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows read back from the written stock_summary.csv, headers mapped to columns."""
    out = _written_base_files(spark, tables_dir, "read_summary_csv")
    return csv_files.all_parsed(*csv_files.read_summary_csv(spark, f"{out}/stock_summary.csv"))


def replace_tables(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Replace the three base tables; row counts read back."""
    prices_, rets, summary = _base(spark, tables_dir)
    return base_tables.replace_tables(spark, prices_, rets, summary, place or default_output_dir(spark, "replace_tables", tables_dir))


def export_analytics(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Export the seven analytics queries as sorted CSV files."""
    prices_, rets, _ = _base(spark, tables_dir)
    return refresh.export_analytics(spark, prices_, rets, place or default_output_dir(spark, "export_analytics", tables_dir))


def base_files_build(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Phase one: landed quotes to the three base files (all tickers, whole span)."""
    return refresh.base_files_build(spark, read_quotes(spark, tables_dir), place or default_output_dir(spark, "base_files_build", tables_dir))


def analytics_load_export(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Phase two: base files to tables and the seven exports."""
    out = place or default_output_dir(spark, "analytics_load_export", tables_dir)
    refresh.base_files_build(spark, read_quotes(spark, tables_dir), f"{out}/base_files")
    return refresh.analytics_load_export(spark, f"{out}/base_files", f"{out}/tables", f"{out}/exports")


def daily_refresh(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Both phases as one job."""
    return refresh.daily_refresh(spark, read_quotes(spark, tables_dir), place or default_output_dir(spark, "daily_refresh", tables_dir))


def dashboard_refresh(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Write the six dashboard datasets as tables."""
    return refresh.dashboard_refresh(spark, read_quotes(spark, tables_dir), place or default_output_dir(spark, "dashboard_refresh", tables_dir))


def workbook_datasets(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """The three workbook sheets for the five tickers with the longest priced history."""
    quotes = read_quotes(spark, tables_dir)
    tickers = refresh.busiest_tickers(prices.select_closes(quotes))
    return refresh.workbook_datasets(spark, quotes, tickers, place or default_output_dir(spark, "workbook_datasets", tables_dir))


def quarantine_bad_quotes(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Quote rows with an unusable close, with the reason (clean rows are written beside them)."""
    _, bad = refresh.quarantine_bad_quotes(read_quotes(spark, tables_dir), place or default_output_dir(spark, "quarantine_bad_quotes", tables_dir))
    return bad


# Deliveries received from this instant on are merged into a table built before it.
DEFAULT_CUTOFF = "2026-07-01 00:00:00"


def merge_late_quotes(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Build the price table from deliveries before the cutoff, then merge the later ones into it."""
    quotes = read_quotes(spark, tables_dir)
    place = place or default_output_dir(spark, "merge_late_quotes", tables_dir)
    table = f"{place}/stock_prices"
    cut = refresh.utc_instant(DEFAULT_CUTOFF)
    refresh.build_price_table(quotes.where(F.col("received_at") < cut), table)
    return refresh.merge_late_quotes(spark, quotes, table, DEFAULT_CUTOFF)


def published_history(spark: SparkSession, tables_dir: str, place: str | None = None,
                      cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Publish prices and returns by year as of the cutoff, then from all deliveries at the same place."""
    place = place or default_output_dir(spark, "published_history", tables_dir)
    quotes = read_quotes(spark, tables_dir)
    for known in (quotes.where(F.col("received_at") < refresh.utc_instant(cutoff)), quotes):
        closes = materialize(prices.select_closes(known))
        tables = {"stock_prices": closes, "stock_returns": returns.daily_returns(closes)}
        contents = published.publish(spark, tables, place)
    return contents.select("table_name", "yr", "location", "row_count", "changed")


def instrument_history(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """One history of closes and returns per instrument; quote rows without one are written apart."""
    place = place or default_output_dir(spark, "instrument_history", tables_dir)
    matched, unmatched = histories.match_instruments(
        read_quotes(spark, tables_dir), read_table(spark, tables_dir, "instruments")
    )
    unmatched.write.mode("overwrite").parquet(f"{place}/unmatched_quotes")
    return histories.instrument_history(matched)


def performance_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly returns that changed through quotes received after the month ended."""
    return histories.performance_restatement(read_quotes(spark, tables_dir))


# Streaming jobs: the quote file is read as a stream and processed to the end
# (an available-now trigger); the returned DataFrame is the maintained table.
# The whole history arrives as one backfill, so the tables are kept by month.
BACKFILL_GRAIN = "month"

# A batch takes at most so many files, so a long history is worked off in steps.
FILES_PER_BATCH = 200


def _stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    # written as a pattern: a stream takes the path of a single file only so, and a folder's as well
    return quotes_stream.quote_stream(spark, f"{tables_dir}/daily_quotes.parque[t]", files_per_batch=files_per_batch)


def incremental_quote_load(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Price table maintained by upserting deliveries as they stream in."""
    root = place or default_output_dir(spark, "incremental_quote_load", tables_dir)
    quotes_stream.incremental_quote_load(spark, _stream(spark, tables_dir), root, grain=BACKFILL_GRAIN)
    return quotes_stream.stored_price_rows(spark, f"{root}/stock_prices")


def streaming_daily_returns(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Return table maintained as quotes stream in."""
    root = place or default_output_dir(spark, "streaming_daily_returns", tables_dir)
    quotes_stream.streaming_daily_returns(spark, _stream(spark, tables_dir), root, grain=BACKFILL_GRAIN)
    return price_table.read_table(spark, f"{root}/stock_returns", schema.RETURNS)


def streaming_drawdown(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Drawdown table maintained as quotes stream in."""
    root = place or default_output_dir(spark, "streaming_drawdown", tables_dir)
    quotes_stream.streaming_drawdown(spark, _stream(spark, tables_dir), root, grain=BACKFILL_GRAIN)
    return price_table.read_table(spark, f"{root}/drawdown", quotes_stream.DRAWDOWNS)


def quote_arrivals_by_hour(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Quote rows per arrival hour and feed, counted from the stream."""
    root = place or default_output_dir(spark, "quote_arrivals_by_hour", tables_dir)
    quotes_stream.quote_arrivals_by_hour(spark, _stream(spark, tables_dir), root)
    return quotes_stream.hourly_arrivals(spark, root)


def watchlist_alerts(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """One alert per watchlist entry when its ticker has fallen 20% from its peak."""
    root = place or default_output_dir(spark, "watchlist_alerts", tables_dir)
    # all landed files in one batch, as they may not lie in order of arrival
    stream = _stream(spark, tables_dir, files_per_batch=None)
    alerts.watchlist_alerts(spark, stream, read_table(spark, tables_dir, "watchlists"), root, threshold=0.2)
    return alerts.alerts(spark, root)

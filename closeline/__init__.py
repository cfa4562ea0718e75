"""closeline: daily price-series analytics on Spark DataFrames.

From landed end-of-day quote deliveries the library builds a canonical long
price table (one adjusted close per ticker and trading day) and derives daily,
cumulative, monthly and annual returns, rolling and annualised volatility,
drawdowns, best and worst days, ticker correlations and per-ticker summaries,
plus data-quality audits, wide/long reshaping, reporting views, CSV/Parquet
exports and streaming maintenance of prices, returns and drawdowns.

Every operator is a plain ``DataFrame -> DataFrame`` transformation built from
Spark SQL expressions, so the same code serves five tickers on a laptop or a
whole market on a cluster.
"""

__version__ = "0.1.0"

"""Declared schemas of the landed and derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

QUOTES = T.StructType(
    [
        T.StructField("quote_date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("exchange_code", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

INSTRUMENTS = T.StructType(
    [
        T.StructField("instrument_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("exchange_code", T.StringType()),
        T.StructField("issuer_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
        T.StructField("description", T.StringType()),
    ]
)

EXCHANGES = T.StructType(
    [
        T.StructField("exchange_code", T.StringType()),
        T.StructField("exchange_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("opened_on", T.DateType()),
    ]
)

WATCHLISTS = T.StructType(
    [
        T.StructField("watchlist_id", T.LongType()),
        T.StructField("watchlist_name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

# Canonical long tables (stock_prices, stock_returns, portfolio_summary).
PRICES = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("close_price", T.DoubleType()),
    ]
)

RETURNS = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("daily_return", T.DoubleType()),
    ]
)

# Prices as stored by incremental loads: each close with the arrival time of
# the delivery it came from, so a later delivery can be ranked against it.
STORED_PRICES = T.StructType(PRICES.fields + [T.StructField("received_at", T.TimestampType())])

SUMMARY = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("start_price", T.DoubleType()),
        T.StructField("end_price", T.DoubleType()),
        T.StructField("total_return", T.DoubleType()),
        T.StructField("annual_vol", T.DoubleType()),
        T.StructField("max_drawdown", T.DoubleType()),
        T.StructField("trading_days", T.LongType()),
    ]
)

# Display headers of the base CSV files, in column order.
PRICES_HEADERS = ["Date", "Ticker", "Close_Price"]
RETURNS_HEADERS = ["Date", "Ticker", "Daily_Return"]
SUMMARY_HEADERS = [
    "Ticker",
    "Start Date",
    "End Date",
    "Start Price ($)",
    "End Price ($)",
    "Total Return",
    "Annual Volatility",
    "Max Drawdown",
    "Trading Days",
]

# Declared limits of the table definitions: VARCHAR(10) tickers and
# DECIMAL(10,4) / DECIMAL(12,6) values, i.e. magnitudes below one million.
MAX_TICKER_LENGTH = 10
MAX_ABS_VALUE = 1_000_000.0

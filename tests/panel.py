"""Small hand-built price panels shared by the unit tests."""

import datetime as dt

D = dt.date

# Made-up prices for the tests: A moves, B has a gap on 2024-01-02, C is flat, D has one quote.
PANEL = [
    (D(2023, 12, 28), "A", 100.0), (D(2023, 12, 29), "A", 110.0), (D(2024, 1, 2), "A", 99.0),
    (D(2024, 1, 3), "A", 99.0), (D(2024, 1, 4), "A", 118.8),
    (D(2023, 12, 28), "B", 50.0), (D(2023, 12, 29), "B", 55.0), (D(2024, 1, 3), "B", 44.0),
    (D(2024, 1, 4), "B", 48.4),
    (D(2023, 12, 28), "C", 10.0), (D(2023, 12, 29), "C", 10.0), (D(2024, 1, 2), "C", 10.0),
    (D(2024, 1, 3), "C", 10.0), (D(2024, 1, 4), "C", 10.0),
    (D(2024, 1, 4), "D", 20.0),
]

PRICES_DDL = "trade_date date, ticker string, close_price double"
QUOTES_DDL = (
    "quote_date date, symbol string, exchange_code string, open double, high double, low double, "
    "close double, volume bigint, feed string, received_at timestamp"
)


def prices_df(spark, rows=PANEL):
    return spark.createDataFrame(rows, PRICES_DDL)


def series(df, ticker, col, order="trade_date"):
    return [r[col] for r in df.where(df.ticker == ticker).orderBy(order).collect()]


def quote(day, symbol, close, received, feed="eod_primary", exchange="XNMK"):
    """A made-up delivery row for tests."""
    return (day, symbol, exchange, None, None, None, close, 100, feed, received)

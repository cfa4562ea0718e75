"""Wide and long reshaping of price and return panels.

A wide panel has one row per date and one column per ticker. Column names
are derived from tickers by lower-casing and writing '.' as '_' (``KLV.B`` is
``klv_b``), and back again. Pivots are always given their ticker list, so
Spark does not scan the data to discover columns; keep wide output to short
ticker lists (a sheet or a basket), never a whole market.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.functions.numeric import nan_to_null, round_half_even


def column_for(ticker: str) -> str:
    """Wide-panel column name of a ticker."""
    return ticker.lower().replace(".", "_")


def ticker_for(column: str) -> str:
    """Ticker of a wide-panel column name."""
    return column.upper().replace("_", ".")


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def to_long(wide: DataFrame, date_col: str = "quote_date", value_name: str = "close_price",
            places: int = 4) -> DataFrame:
    """Melt a wide panel to (trade_date, ticker, value), keeping NULL cells.

    NaN cells become NULL; values are rounded half to even to ``places``.
    """
    value_cols = [c for c in wide.columns if c != date_col]
    long = wide.unpivot(
        [date_col], [_quoted(c) for c in value_cols], "column", "value"
    )
    ticker = F.upper(F.translate(F.col("column"), "_", "."))
    return long.select(
        F.col(date_col).alias("trade_date"),
        ticker.alias("ticker"),
        round_half_even(nan_to_null("value"), places).alias(value_name),
    )


def to_wide(long: DataFrame, tickers: Iterable[str], value: str, names: str = "column") -> DataFrame:
    """One row per date, one column per listed ticker holding ``value`` (NULL where none).

    ``names="column"`` names columns as in the wide download (``klv_b``);
    ``names="ticker"`` uses the ticker itself (``KLV.B``).
    """
    tickers = list(tickers)
    wide = long.groupBy("trade_date").pivot("ticker", tickers).agg(F.first(value))
    label = column_for if names == "column" else (lambda t: t)
    return wide.select("trade_date", *[F.col(_quoted(t)).alias(label(t)) for t in tickers])


def complete_dates(wide: DataFrame) -> DataFrame:
    """Rows of a wide panel with no NULL cell."""
    # by quoted names, as dropna takes a ticker like KLV.B for a field of a column KLV
    usable = (nan_to_null(F.col(_quoted(c))) if kind in ("double", "float") else F.col(_quoted(c)) for c, kind in wide.dtypes)
    return wide.where(reduce(and_, (c.isNotNull() for c in usable), F.lit(True)))


def return_direction(wide_returns: DataFrame, tickers: Iterable[str], names: str = "column") -> DataFrame:
    """Long (trade_date, ticker, daily_return, direction) of a wide return sheet; zero is a gain."""
    tickers = list(tickers)
    label = column_for if names == "column" else (lambda t: t)
    pairs = [F.struct(F.lit(t).alias("ticker"), F.col(_quoted(label(t))).alias("daily_return")) for t in tickers]
    cells = F.array(*pairs).cast("array<struct<ticker:string,daily_return:double>>")  # typed without tickers, too
    long = wide_returns.select("trade_date", F.explode(cells).alias("cell"))
    r = F.col("cell.daily_return")
    return long.select(
        "trade_date",
        F.col("cell.ticker").alias("ticker"),
        r.alias("daily_return"),
        F.when(r >= 0, F.lit("gain")).otherwise(F.lit("loss")).alias("direction"),
    )

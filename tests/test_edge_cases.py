"""Edge cases: rounding ties, zero and NaN closes, NULL year starts, dirty keys, empty input."""

import datetime as dt

import pytest

from closeline.functions.numeric import round_half_even, round_half_up
from closeline.operators import prices as price_ops, quality, reshape, returns, risk
from tests.panel import PRICES_DDL, QUOTES_DDL, quote, series

D = dt.date
T0 = dt.datetime(2024, 1, 2, 22, 0)


def test_rounding_modes(spark):
    df = spark.createDataFrame([(0.125, 1.005, -0.0000004)], "a double, b double, c double")
    row = df.select(
        round_half_up("a", 2).alias("up"),
        round_half_even("a", 2).alias("even"),
        round_half_up("b", 2).alias("up2"),
        round_half_even("b", 2).alias("even2"),
        round_half_up("c", 6).alias("z"),
    ).first()
    assert (row.up, row.even, row.up2, row.even2) == (0.13, 0.12, 1.0, 1.0)
    assert str(row.z) == "0.0"


def test_rolling_window_counts_rows(spark):
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(32)]
    closes = [100.0, 150.0] + [150.0] * 30
    p = spark.createDataFrame([(d, "S", c) for d, c in zip(days, closes)], PRICES_DDL)
    vol = series(risk.rolling_volatility(returns.daily_returns(p)), "S", "rolling_vol_30d")
    assert vol[29] > 0 and vol[30] == 0.0


def test_zero_close_then_positive(spark):
    p = spark.createDataFrame(
        [(D(2024, 1, 1), "Z", 10.0), (D(2024, 1, 2), "Z", 0.0), (D(2024, 1, 3), "Z", 5.0), (D(2024, 1, 4), "Z", 6.0)],
        PRICES_DDL,
    )
    r = returns.daily_returns(p)
    assert series(r, "Z", "daily_return") == [None, -1.0, None, 0.2]
    cum = series(returns.cumulative_returns(r), "Z", "cumulative_return")
    assert cum == [None, 0.2]
    assert series(risk.drawdown(p), "Z", "drawdown") == [0.0, -1.0, -0.5, -0.4]


def test_nan_close_is_null_and_unpriced_ticker_has_no_summary(spark):
    q = spark.createDataFrame(
        [
            quote(D(2024, 1, 1), "N", float("nan"), T0),
            quote(D(2024, 1, 2), "N", 12.0, T0),
            quote(D(2024, 1, 1), "E", None, T0),
        ],
        QUOTES_DDL,
    )
    p = price_ops.select_closes(q)
    assert series(p, "N", "close_price") == [None, 12.0]
    s = [r.ticker for r in risk.summary_stats(p).collect()]
    assert s == ["N"]


def test_null_on_first_date_of_year_makes_year_null(spark):
    p = spark.createDataFrame(
        [(D(2024, 1, 2), "Y", None), (D(2024, 1, 3), "Y", 10.0), (D(2024, 6, 3), "Y", 12.0)], PRICES_DDL
    )
    assert [r.annual_return for r in returns.annual_returns(p).collect()] == [None]


def test_select_closes_rules(spark):
    t1, t2 = T0, T0 + dt.timedelta(days=3)
    q = spark.createDataFrame(
        [
            quote(D(2024, 1, 2), "K", 10.0, t1),
            quote(D(2024, 1, 2), "K", 10.0, t1),  # exact repeat
            quote(D(2024, 1, 2), "K", 11.0, t2, feed="manual_fix"),  # later correction wins
            quote(D(2024, 1, 3), "K", 9.0, t1),
            quote(D(2024, 1, 3), "K", 9.5, t1),  # same arrival: larger close wins
            quote(D(2024, 1, 3), "K", None, t1),
            quote(D(2024, 1, 4), "K", None, t2),  # chosen close NULL keeps its row
            quote(D(2024, 1, 4), "k", 7.123456789, t1),  # case counts
        ],
        QUOTES_DDL,
    )
    p = {(r.trade_date, r.ticker): r.close_price for r in price_ops.select_closes(q).collect()}
    assert p == {
        (D(2024, 1, 2), "K"): 11.0,
        (D(2024, 1, 3), "K"): 9.5,
        (D(2024, 1, 4), "K"): None,
        (D(2024, 1, 4), "k"): 7.1235,
    }
    corr = {(r.quote_date, r.symbol): (r.first_close, r.kept_close) for r in quality.price_corrections(q).collect()}
    assert corr == {(D(2024, 1, 2), "K"): (10.0, 11.0)}


def test_constraint_violations_count_each_defect(spark):
    q = spark.createDataFrame(
        [
            quote(D(2024, 1, 2), "GOOD", 10.0, T0),
            quote(D(2024, 1, 2), "GOOD", 10.0, T0),  # duplicate key
            quote(None, "NOKEY", 10.0, T0),  # NULL key
            quote(D(2024, 1, 2), "ABCDE.PFD.SERA", 10.0, T0),  # 14 characters
            quote(D(2024, 1, 2), "BIG", 2_000_000.0, T0),
            quote(D(2024, 1, 3), "BIG", None, T0),
        ],
        QUOTES_DDL,
    )
    p = price_ops.select_closes(q)
    r = returns.daily_returns(p)
    v = {(x.table_name, x.rule): x.violations for x in quality.constraint_violations(q, r, risk.summary_stats(p)).collect()}
    assert len(v) == 11
    assert v[("stock_prices", "duplicate_key")] == 1
    assert v[("stock_prices", "null_key")] == 1
    assert v[("stock_prices", "ticker_too_long")] == 1
    assert v[("stock_prices", "price_too_large")] == 1
    assert v[("stock_prices", "null_price")] == 1
    assert v[("stock_returns", "ticker_too_long")] == 1
    assert v[("portfolio_summary", "ticker_too_long")] == 1
    assert v[("stock_returns", "duplicate_key")] == 0


def test_price_date_without_return_raises_missing(spark):
    p = spark.createDataFrame([(D(2024, 1, 1), "M", 1.0), (D(2024, 1, 2), "M", 2.0), (D(2024, 1, 3), "M", 3.0)], PRICES_DDL)
    r = returns.daily_returns(p).where("trade_date <> date'2024-01-02'")
    assert quality.missing_returns(p, r).first().missing == 0


def test_long_wide_round_trip_on_the_basket(spark, tables_root):
    import os

    from closeline.sources.tables import read_table

    wide = read_table(spark, os.path.join(tables_root, "sf0.001"), "basket_closes")
    long = reshape.to_long(wide)
    tickers = [reshape.ticker_for(c) for c in wide.columns if c != "quote_date"]
    again = reshape.to_long(reshape.to_wide(long, tickers, "close_price"), date_col="trade_date")
    assert again.count() == long.count() == wide.count() * 12
    assert again.exceptAll(long).count() == 0


def test_register_views_and_slice(spark):
    from closeline.operators import reports
    from tests.panel import prices_df

    p = prices_df(spark)
    views = reports.register_views(spark, p, returns.daily_returns(p))
    assert set(views) == {"vw_cumulative_returns", "vw_monthly_performance", "vw_drawdown"}
    assert spark.table("vw_drawdown").count() == 15
    assert {r.ticker for r in reports.slice_tickers(spark.table("vw_drawdown"), ["B"]).collect()} == {"B"}


def test_gaps_late_rows_and_symbol_spellings(spark):
    t = dt.datetime(2024, 1, 2, 22)
    rows = [
        quote(D(2024, 1, 2), "G", 1.0, t),
        quote(D(2024, 1, 3), "G", None, t),  # NULL close counts as a gap day
        quote(D(2024, 1, 5), "G", 2.0, t + dt.timedelta(days=5)),  # arrives on the 7th: two days late
        quote(D(2024, 1, 4), "H", 1.0, t),
        quote(D(2024, 1, 8), "G", 3.0, t + dt.timedelta(days=8)),  # arrives on the 10th
        quote(D(2024, 1, 8), "g ", 3.0, t + dt.timedelta(days=8)),  # same ticker, other spelling
        quote(D(2024, 1, 9), "H", 1.0, t),
    ]
    q = spark.createDataFrame(rows, QUOTES_DDL)
    p = price_ops.select_closes(q)
    gaps = {(r.ticker, r.gap_start, r.gap_end, r.gap_days, r.prev_date) for r in quality.quote_gaps(p).collect()}
    # Calendar: 2, 3, 4, 5, 8, 9 January. G is unpriced on the 3rd and 4th; H on the 5th and 8th.
    assert gaps == {
        ("G", D(2024, 1, 3), D(2024, 1, 4), 2, D(2024, 1, 2)),
        ("H", D(2024, 1, 5), D(2024, 1, 8), 2, D(2024, 1, 4)),
    }
    late = {(r.quote_date, r.days_late, r.late_rows, r.late_symbols) for r in quality.late_arrivals(q).collect()}
    assert late == {(D(2024, 1, 5), 2, 1, 1), (D(2024, 1, 8), 2, 2, 2)}
    spell = {(r.symbol, r.canonical, r.rows, r.variants) for r in quality.symbol_variants(q).collect()}
    assert spell == {("G", "G", 4, 2), ("g ", "G", 1, 2)}

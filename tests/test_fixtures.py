"""Hand-computed expectations on a four-ticker panel (gap, flat series, single quote)."""

import datetime as dt

import pytest

from closeline.operators import quality, returns, risk
from tests.panel import prices_df, series

D = dt.date


@pytest.fixture(scope="module")
def prices(spark):
    return prices_df(spark)


def test_daily_returns_skip(prices):
    r = returns.daily_returns(prices)
    assert series(r, "A", "daily_return") == [None, 0.1, -0.1, 0.0, 0.2]
    assert series(r, "B", "daily_return") == [None, 0.1, -0.2, 0.1]
    assert series(r, "D", "daily_return") == [None]


def test_daily_returns_pad_and_null(prices):
    pad = returns.daily_returns(prices, gaps="pad")
    assert series(pad, "B", "daily_return") == [None, 0.1, 0.0, -0.2, 0.1]
    assert series(pad, "D", "daily_return") == [None] * 5
    null = returns.daily_returns(prices, gaps="null")
    assert series(null, "B", "daily_return") == [None, 0.1, None, None, 0.1]


def test_summary(prices):
    s = {r["ticker"]: r for r in risk.summary_stats(prices).collect()}
    a, d = s["A"], s["D"]
    assert (a.total_return, a.annual_vol, a.max_drawdown, a.trading_days) == (0.188, 2.0494, -0.1, 5)
    assert (d.total_return, d.annual_vol, d.max_drawdown, d.trading_days) == (0.0, None, 0.0, 1)
    assert (a.start_date, a.end_date, a.start_price, a.end_price) == (D(2023, 12, 28), D(2024, 1, 4), 100.0, 118.8)


def test_cumulative_rolling_drawdown(prices):
    r = returns.daily_returns(prices)
    assert series(returns.cumulative_returns(r), "A", "cumulative_return") == [0.1, -0.01, -0.01, 0.188]
    assert series(risk.rolling_volatility(r), "A", "rolling_vol_30d") == [0.0, 1.587451, 1.296148, 1.774824]
    assert series(risk.drawdown(prices), "A", "drawdown") == [0.0, 0.0, -0.1, -0.1, 0.0]


def test_worst_drawdown_takes_latest_tie(prices):
    w = {r["ticker"]: r for r in risk.worst_drawdown(risk.drawdown(prices)).collect()}
    assert (w["A"].max_drawdown, w["A"].trough_date) == (-0.1, D(2024, 1, 3))
    assert (w["C"].max_drawdown, w["C"].trough_date) == (0.0, D(2024, 1, 4))


def test_monthly(prices):
    m = returns.monthly_returns(returns.daily_returns(prices))
    rows = {(x.year_month): x for x in m.where(m.ticker == "A").collect()}
    dec, jan = rows["2023-12"], rows["2024-01"]
    assert (dec.trading_days, dec.avg_daily_return, dec.compound_monthly_return, dec.monthly_vol_annualised) == (
        1, 0.1, 0.1, 0.0)
    assert (jan.trading_days, jan.avg_daily_return, jan.compound_monthly_return, jan.monthly_vol_annualised) == (
        3, 0.033333, 0.08, 1.979899)


def test_best_worst_keeps_ties(prices):
    bw = returns.best_worst_days(returns.daily_returns(prices)).collect()
    b = sorted((x.type, x.daily_return) for x in bw if x.ticker == "B")
    assert b == [("Best", 0.1), ("Best", 0.1), ("Worst", -0.2)]
    c = [x.type for x in bw if x.ticker == "C"]
    assert c.count("Best") == 4 and c.count("Worst") == 4


def test_annual_base_is_first_close_of_year(prices):
    a = {(x.yr, x.ticker): x.annual_return for x in returns.annual_returns(prices).collect()}
    assert a[("2023", "A")] == 0.1 and a[("2024", "A")] == 0.2


def test_missing_returns_reads_minus_one(prices):
    m = quality.missing_returns(prices, returns.daily_returns(prices)).collect()
    assert {x.missing for x in m} == {-1}


def test_market_beta_on_a_scaled_pair(spark):
    # Made-up returns: B is exactly twice A, so the equal-weight market is 1.5 A.
    a = [0.01, -0.02, 0.015, 0.0, 0.03]
    rows = [(D(2024, 1, 2 + i), "A", x) for i, x in enumerate(a)] + [
        (D(2024, 1, 2 + i), "B", 2 * x) for i, x in enumerate(a)
    ]
    r = spark.createDataFrame(rows, "trade_date date, ticker string, daily_return double")
    got = {x.ticker: (x.shared_days, x.beta, x.correlation) for x in risk.market_beta(r).collect()}
    assert got == {"A": (5, 0.6667, 1.0), "B": (5, 1.3333, 1.0)}

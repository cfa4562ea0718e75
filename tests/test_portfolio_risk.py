"""Losses and weights of watchlists, momentum groups and volatility forecasts, by hand-worked or brute-force values."""

import datetime as dt

import numpy as np
import pytest

from closeline.operators import outlook, portfolio_risk
from closeline.plans import jobs
from tests.oracle import data_dir

D = dt.date


def test_value_at_risk_looks_back_only(spark):
    returns = [0.01, -0.02, -0.02, 0.03, -0.03, -0.02, -0.5, 0.1]
    rows = [(w, D(2024, 1, i), r) for w in (1, 2) for i, r in enumerate(returns[: 8 if w == 1 else 4], 1)]
    days = spark.createDataFrame(rows, "watchlist_id long, trade_date date, portfolio_return double")
    found = portfolio_risk.value_at_risk(days, window=4, level=0.3).orderBy("trade_date").collect()
    assert [tuple(r)[1:] for r in found] == [
        (D(2024, 1, 5), -0.03, -0.02, -0.02, True, 1.0),
        (D(2024, 1, 6), -0.02, -0.02, -0.025, False, 0.5),
        (D(2024, 1, 7), -0.5, -0.02, -0.025, True, 0.6667),
        (D(2024, 1, 8), 0.1, -0.03, -0.265, False, 0.5),
    ]


@pytest.mark.parametrize(("dates", "members"), [(60, 2), (252, 12), (20, 50)])
def test_no_shift_between_members_lowers_the_risk(dates, members):
    random = np.random.default_rng(members)
    x = random.normal(size=(dates, 1)) + random.normal(size=(dates, members)) * random.uniform(0.2, 3, members)
    weights = portfolio_risk.steadiest_weights(x / 100)
    assert weights.min() >= 0 and abs(weights.sum() - 1) < 1e-9
    # the variance is convex: moving weight to any one member must not lower it
    covariance = np.cov(x.T)
    variance = weights @ covariance @ weights
    assert variance - (covariance @ weights).min() <= 1e-6 * np.diag(covariance).mean()


def test_weights_of_flat_and_equal_members():
    moving = np.sin(np.arange(80.0))[:, None] * [[1, 1, 0]]
    np.testing.assert_allclose(portfolio_risk.steadiest_weights(moving), [0, 0, 1], atol=1e-9)
    for same in (moving[:, :2], np.zeros((80, 2))):
        weights = portfolio_risk.steadiest_weights(same)
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)


def test_weights_per_month(spark):
    # made-up returns on every day from November to January: A and B move apart, C lacks many days
    days = [D(2023, 11, 1) + dt.timedelta(days=i) for i in range(85)]
    rows = [(1, "A", d, 0.01 * (-1) ** i) for i, d in enumerate(days)]
    rows += [(1, "B", d, 0.03 * (-1) ** (i + 1)) for i, d in enumerate(days)]
    rows += [(1, "C", d, 0.0) for d in days[::2]] + [(2, "A", d, 0.01) for d in days]
    members = spark.createDataFrame(rows, "watchlist_id long, ticker string, trade_date date, daily_return double")
    found = portfolio_risk.lowest_risk_weights(members).orderBy("year_month", "ticker").collect()
    # December has 30 dates before it, too few; February follows the last month
    assert [(r.watchlist_id, r.year_month, r.ticker, round(r.weight, 6)) for r in found] == [
        (1, m, t, w) for m in ("2024-01", "2024-02") for t, w in (("A", 0.75), ("B", 0.25))
    ]
    assert all(r.lowest_vol < 1e-6 < r.equal_vol for r in found)


def test_groups_by_past_return(spark):
    held = {"A": [0.1, 0.1, 0.5, 0.1], "B": [0.2, 0.2, None, 0.3], "C": [0.0, 0.0, -1.0], "D": [0.1, 0.1], "E": [9.0]}
    rows = [(f"2023-{11 + i}" if i < 2 else f"2024-0{i - 1}", t, r) for t, rs in held.items() for i, r in enumerate(rs)]
    monthly = spark.createDataFrame(rows, "year_month string, ticker string, compound_monthly_return double")
    found = outlook.momentum_backtest(monthly, months=2, groups=2).orderBy("year_month", "quintile").collect()
    assert [tuple(r) for r in found] == [
        # in order: C, A, D (as much as A) and B; the last two have no return in the month
        ("2024-01", 1, 2, -0.25, -0.25),
        ("2024-01", 2, 2, None, None),
        # only C and A have both months before
        ("2024-02", 1, 1, None, -0.25),
        ("2024-02", 2, 1, 0.1, 0.1),
    ]


def test_forecast_is_the_median_of_full_months(spark):
    rows = [("2023-11", 20, 0.2), ("2023-12", 3, 9.0), ("2024-01", 15, 0.4), ("2024-02", 20, 5.0), ("2024-04", 20, 0.3)]
    monthly = spark.createDataFrame([(m, "A", n, v) for m, n, v in rows], "year_month string, ticker string, trading_days long, monthly_vol_annualised double")
    found = outlook.volatility_forecast(monthly, months=4).orderBy("year_month").collect()
    assert [tuple(r) for r in found] == [
        ("2023-12", "A", 0.2, 9.0), ("2024-02", "A", 0.3, 5.0), ("2024-03", "A", 0.4, None), ("2024-05", "A", 0.4, None),
    ]


def test_forecasts_beat_repeating_the_last_month(spark):
    tables = data_dir("sf0.01")
    monthly = jobs.monthly_returns(spark, tables).toPandas()
    months = {(r.ticker, r.year_month): r for r in monthly[monthly.trading_days >= 15].itertuples()}
    own = naive = 0.0
    for r in jobs.volatility_forecast(spark, tables).collect():
        year, month = map(int, r.year_month.split("-"))
        before = months.get((r.ticker, f"{year - (month == 1)}-{(month - 2) % 12 + 1:02d}"))
        if (r.ticker, r.year_month) in months:
            own += abs(r.forecast_vol - r.actual_vol)
            naive += abs(before.monthly_vol_annualised - r.actual_vol)
    assert own < 0.75 * naive

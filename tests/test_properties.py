"""Properties checked against brute-force computations on generated inputs."""

import datetime as dt
import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from closeline.operators import prices as price_ops, returns, risk
from tests.panel import PRICES_DDL, QUOTES_DDL, quote

D0 = dt.date(2024, 1, 1)


def ragged_panel(seed, tickers=12, days=60, hole=0.25):
    """Made-up random-walk prices with random holes, for brute-force comparison."""
    rng = random.Random(seed)
    rows = []
    for t in range(tickers):
        p = 50.0 + t
        for d in range(days):
            p = max(0.5, p * (1 + rng.gauss(0, 0.02)))
            if rng.random() > hole:
                rows.append((D0 + dt.timedelta(days=d), f"T{t:02d}", round(p, 4)))
    return rows


def brute_pairwise(rets: pd.DataFrame) -> dict:
    """Pearson correlation on shared dates, pair by pair, in pandas."""
    wide = rets.pivot(index="trade_date", columns="ticker", values="daily_return")
    out = {}
    cols = sorted(wide.columns)
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            both = wide[[a, b]].dropna()
            if len(both) == 0:
                continue
            x, y = both[a].to_numpy(), both[b].to_numpy()
            sx, sy = x.std(), y.std()
            c = None if sx == 0 or sy == 0 else float(((x - x.mean()) * (y - y.mean())).mean() / (sx * sy))
            out[(a, b)] = (c, len(both))
    return out


@settings(max_examples=10, deadline=None)
@given(st.randoms(use_true_random=False))
def test_select_closes_ignores_row_order_and_partitioning(spark, rnd):
    t = dt.datetime(2024, 1, 2, 22)
    rows = []
    for d in range(4):
        for s in ("AA", "BB"):
            for k in range(rnd.randint(1, 4)):
                close = rnd.choice([None, float("nan"), 10.0, 11.0, 12.5])
                rows.append(quote(D0 + dt.timedelta(days=d), s, close, t + dt.timedelta(hours=rnd.randint(0, 2))))
    base = sorted(tuple(r) for r in price_ops.select_closes(spark.createDataFrame(rows, QUOTES_DDL)).collect())
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    other = spark.createDataFrame(shuffled, QUOTES_DDL).repartition(rnd.randint(1, 5))
    assert sorted(tuple(r) for r in price_ops.select_closes(other).collect()) == base


def test_drawdown_bounds_and_last_cumulative_matches_total(spark):
    p = spark.createDataFrame(ragged_panel(5, tickers=6, days=80), PRICES_DDL)
    dd = [r.drawdown for r in risk.drawdown(p).collect()]
    assert all(-1 <= x <= 0 for x in dd)
    cum = returns.cumulative_returns(returns.daily_returns(p))
    last = {r.ticker: r.cumulative_return for r in returns.latest_returns(cum).collect()}
    total = {r.ticker: r.total_return for r in risk.summary_stats(p).collect()}
    for t, c in last.items():
        assert abs(c - total[t]) < 1e-3


def test_monthly_counts_sum_to_prices_minus_one(spark):
    p = spark.createDataFrame(ragged_panel(9, tickers=4, days=90), PRICES_DDL)
    m = returns.monthly_returns(returns.daily_returns(p)).groupBy("ticker").sum("trading_days").collect()
    n = {r.ticker: r["count"] for r in p.groupBy("ticker").count().collect()}
    for r in m:
        assert r["sum(trading_days)"] == n[r.ticker] - 1

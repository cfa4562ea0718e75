"""Risk of watchlists held as portfolios: expected losses and the weights that swing least."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closeline.functions.numeric import round_half_up


def value_at_risk(days: DataFrame, window: int = 250, level: float = 0.05) -> DataFrame:
    """The return that each watchlist should undercut on a share ``level`` of days, from its ``window`` rows before.

    ``days`` has watchlist_id, trade_date and portfolio_return (6 places). With
    k rows in the worst share, rounded up, the value at risk is the k-th lowest
    return and the expected shortfall the mean of the k lowest. breach tells
    whether the day fell below its own value, breach_rate how often that was so
    up to then. Dates with fewer rows before them are left out.
    """
    k = math.ceil(round(level * window, 9))
    series = Window.partitionBy("watchlist_id").orderBy("trade_date")
    before = F.collect_list("portfolio_return").over(series.rowsBetween(-window, -1))
    rows = days.select("watchlist_id", "trade_date", "portfolio_return", before.alias("before")).where(F.size("before") == window)
    rows = rows.withColumn("worst", F.slice(F.sort_array("before"), 1, k))
    # whole millionths, so that the mean does not depend on the order of adding
    total = F.aggregate("worst", F.lit(0).cast("long"), lambda s, x: s + F.rint(x * 1e6).cast("long"))
    rows = rows.select(
        "watchlist_id",
        "trade_date",
        "portfolio_return",
        F.element_at("worst", k).alias("value_at_risk"),
        (F.round(total / k, 0) / 1e6 + 0.0).alias("expected_shortfall"),
        (F.col("portfolio_return") < F.element_at("worst", k)).alias("breach"),
    )
    so_far = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    breaches = F.sum(F.col("breach").cast("long")).over(so_far)
    rate = F.round(breaches * 10_000 / F.count(F.lit(1)).over(so_far), 0) / 10_000
    return rows.withColumn("breach_rate", rate)


def steadiest_weights(returns: np.ndarray) -> np.ndarray:
    """Weights of 0 or more, adding up to 1, for which ``returns @ weights`` varies least.

    ``returns`` has a row per date and a column per member, x after centring. The
    weights that minimise |x w|^2 + (1 - sum(w))^2 over w >= 0 are those sought
    but for their scale, so this is least squares without negative coefficients.
    Members join one by one while that lowers the sum, and leave where they
    would turn negative. Never more of them than dates are solved for at once.
    """
    centred = returns - returns.mean(axis=0)
    size = np.sqrt((centred**2).sum(axis=0).mean())
    x = np.vstack([centred / size if size > 0 else centred, np.ones(returns.shape[1])])
    target = np.append(np.zeros(len(returns)), 1.0)
    weights, active = np.zeros(x.shape[1]), np.zeros(x.shape[1], dtype=bool)
    for _ in range(10 * len(weights)):
        slope = np.where(active, -np.inf, x.T @ (target - x @ weights))
        joins = int(slope.argmax())
        if slope[joins] <= 1e-9:
            break
        active[joins] = True
        while True:
            wanted = np.zeros(len(weights))
            wanted[active] = np.linalg.lstsq(x[:, active], target, rcond=None)[0]
            negative = active & (wanted <= 0)
            if not negative.any():
                break
            step = (weights[negative] / np.maximum(weights[negative] - wanted[negative], 1e-300)).min()
            weights = weights + step * (wanted - weights)
            active &= weights > 1e-12
            weights[~active] = 0.0
        weights = wanted
    return weights / weights.sum()


def _weights_of_year(months: int, min_share: float, min_dates: int, periods: int):
    """Function of one watchlist's returns that bear on one year: weights for each of its months."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot(index="trade_date", columns="ticker", values="daily_return").sort_index()
        of_date = rows.groupby("trade_date")["month"].first().sort_index().to_numpy()
        first, found = int(rows["yr"].iat[0]) * 12, []
        for month in range(first, first + 12):
            # a month counts if it has returns or follows the watchlist's last one
            if month != rows["last_month"].iat[0] + 1 and not (of_date == month).any():
                continue
            past = table[(of_date >= month - months) & (of_date < month)]
            # whole numbers, so that a share of exactly min_share is enough
            past = past.loc[:, past.notna().sum() >= round(min_share * len(past), 9)].fillna(0.0)
            if len(past) < min_dates or past.shape[1] < 2:
                continue
            x, equal = past.to_numpy(), np.full(past.shape[1], 1 / past.shape[1])
            weights = steadiest_weights(x)
            lowest, even = (float(np.std(x @ w, ddof=1) * math.sqrt(periods)) for w in (weights, equal))
            found.append(pd.DataFrame({"watchlist_id": rows["watchlist_id"].iat[0], "year_month": f"{month // 12:04d}-{month % 12 + 1:02d}",
                                       "ticker": past.columns, "weight": weights, "lowest_vol": lowest, "equal_vol": even}))
        return pd.concat(found) if found else pd.DataFrame(columns=_WEIGHTS)

    return run


_WEIGHTS = {"watchlist_id": "long", "year_month": "string", "ticker": "string", "weight": "double", "lowest_vol": "double", "equal_vol": "double"}


def lowest_risk_weights(member_returns: DataFrame, months: int = 12, min_share: float = 0.9, min_dates: int = 60,
                        periods: int = 252) -> DataFrame:
    """How to weight each watchlist in each month: as would have swung least over the ``months`` before.

    ``member_returns`` has watchlist_id, ticker, trade_date and daily_return, one
    row per key. Members are the tickers with a return on at least ``min_share``
    of the watchlist's dates; a missing one counts as 0. Months with fewer than
    ``min_dates`` dates or two members have no rows. ``months`` is at most 12.

    A return bears on its own year and the next, so a task gets two years of one
    watchlist at a time, and each return is sent twice rather than once a month.
    """
    number = F.year("trade_date") * 12 + F.month("trade_date") - 1
    rows = member_returns.select("watchlist_id", "ticker", "trade_date", "daily_return", number.alias("month"))
    last = rows.groupBy("watchlist_id").agg(F.max("month").alias("last_month"))
    years = F.explode(F.array(F.year("trade_date"), F.year("trade_date") + 1)).alias("yr")
    placed = rows.join(last, "watchlist_id").select("*", years).where("yr * 12 <= last_month + 1")
    schema = ", ".join(f"{name} {kind}" for name, kind in _WEIGHTS.items())
    return placed.groupBy("watchlist_id", "yr").applyInPandas(_weights_of_year(months, min_share, min_dates, periods), schema)

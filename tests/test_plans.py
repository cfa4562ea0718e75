"""Physical plan checks: pushdown, pruning, no Python row UDFs, no cartesian products."""


import pytest

from closeline.plans import jobs
from closeline.operators import prices as price_ops
from closeline.sources.tables import read_quotes
from tests.oracle import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ticker_and_date_filters_reach_the_scan(spark):
    q = read_quotes(spark, data_dir("sf0.001"))
    p = price_ops.select_closes(q, tickers=["AAA"], start="2020-01-01", end="2021-01-01")
    text = plan(p)
    assert "PushedFilters" in text and "symbol" in text.split("PushedFilters")[1].split("]")[0]
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("open", "high", "low", "volume", "feed", "exchange_code"):
        assert f"{unused}:" not in read_schema


@pytest.mark.parametrize(
    "name",
    [
        "daily_returns", "cumulative_returns", "summary_stats", "rolling_volatility_30d", "drawdown",
        "monthly_returns", "annual_returns", "best_worst_days", "correlation_matrix", "exchange_daily_breadth",
        "delivery_duplicates", "price_corrections", "watchlist_refresh", "quote_gaps",
    ],
)
def test_no_row_udf_or_cartesian_product(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_summary_shares_one_exchange_between_window_and_aggregate(spark):
    df = jobs.summary_stats(spark, data_dir("sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    final = text.split("== Initial Plan ==")[0]
    # One exchange for the price selection and one by ticker shared by the window and the aggregate.
    assert final.count("Exchange hashpartitioning(ticker") == 1


def test_correlation_never_joins_returns_on_date(spark):
    df = jobs.correlation_matrix_pairwise(spark, data_dir("sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "FlatMapGroupsInPandas" in text
    joins = [line for line in text.splitlines() if "Join" in line]
    assert not any("trade_date" in line or "day#" in line for line in joins)


def test_more_deliveries_are_sorted_by_more_tasks(spark):
    quotes = read_quotes(spark, data_dir("sf0.001"))
    closes = price_ops.select_closes(price_ops.deal_deliveries(quotes, rows_per_task=100))
    assert closes.rdd.getNumPartitions() == 1 + quotes.count() // 100 > 20
    assert set(closes.collect()) == set(price_ops.select_closes(quotes).collect())
    assert "REPARTITION_BY_NUM" in plan(jobs.watchlist_gains(spark, data_dir("sf0.001")))

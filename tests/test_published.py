"""Publishing by year: replacement, comparison with the version before, and stops on the way."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from closeline.functions.lineage import default_output_dir
from closeline.plans import jobs
from closeline.sources.published import NothingPublishedError, contents, publish, read_published
from tests.panel import PRICES_DDL, QUOTES_DDL, quote

D = dt.date
FIRST = [(D(2022, 1, 3), "A", 1.0), (D(2023, 1, 3), "A", 2.0), (D(2023, 1, 3), "B", None), (D(2024, 1, 3), "A", 4.0)]
SECOND = [(D(2023, 1, 3), "B", None), (D(2023, 1, 3), "A", 2.0), (D(2024, 1, 3), "A", None), (D(2025, 1, 3), "A", 5.0)]


def published(spark, place, rows):
    found = publish(spark, {"stock_prices": spark.createDataFrame(rows, PRICES_DDL)}, place).collect()
    return {r.yr: (r.row_count, r.changed) for r in found}


def rows_at(spark, place):
    rows = read_published(spark, place, "stock_prices").select("trade_date", "ticker", "close_price").collect()
    return sorted(map(repr, map(tuple, rows)))


def test_each_version_replaces_the_one_before(spark, scratch):
    with pytest.raises(NothingPublishedError):
        contents(spark, scratch)
    assert published(spark, scratch, FIRST) == {"2022": (1, True), "2023": (2, True), "2024": (1, True)}
    assert published(spark, scratch, SECOND) == {"2023": (2, False), "2024": (1, True), "2025": (1, True)}
    assert rows_at(spark, scratch) == sorted(map(repr, SECOND))
    for row in contents(spark, scratch).collect():
        assert spark.read.parquet(row.location).count() == row.row_count
    # nothing of earlier versions stays, however often the job runs
    data = lambda: sorted(p.parent.name for p in Path(scratch).rglob("part-*") if "yr=" in str(p))
    before = data()
    published(spark, scratch, FIRST)
    published(spark, scratch, SECOND)
    assert data() == before


def test_a_repeated_row_is_a_change(spark, scratch):
    published(spark, scratch, FIRST)
    assert published(spark, scratch, [*FIRST, FIRST[0]]) == {"2022": (2, True), "2023": (2, False), "2024": (1, False)}


def test_a_stop_leaves_the_earlier_version(spark, scratch):
    published(spark, scratch, FIRST)
    good = spark.createDataFrame(SECOND, PRICES_DDL)
    broken = good.withColumn("close_price", F.when(F.col("ticker") == "A", F.raise_error(F.lit("stopped"))).cast("double"))
    with pytest.raises(PySparkException):
        publish(spark, {"stock_prices": good, "stock_returns": broken}, scratch)
    assert rows_at(spark, scratch) == sorted(map(repr, FIRST))
    assert published(spark, scratch, SECOND) == {"2023": (2, False), "2024": (1, True), "2025": (1, True)}


def test_job_compares_both_runs_and_repeats_itself(spark, scratch):
    late = dt.datetime(2026, 7, 2)
    rows = [quote(D(2025, 1, 2), "A", 1.0, dt.datetime(2025, 1, 2)), quote(D(2026, 1, 2), "A", 2.0, dt.datetime(2026, 1, 2)), quote(D(2026, 1, 2), "A", 3.0, late)]
    spark.createDataFrame(rows, QUOTES_DDL).write.parquet(f"{scratch}/daily_quotes.parquet")
    place = default_output_dir(spark, "published_history", scratch)
    wanted = {(t, y, 1, y == "2026") for t in ("stock_prices", "stock_returns") for y in ("2025", "2026")}
    for where in (None, None, f"{scratch}/named"):
        found = jobs.published_history(spark, scratch, where).collect()
        assert {(r.table_name, r.yr, r.row_count, r.changed) for r in found} == wanted
        assert all(r.location.startswith(where or place) for r in found)


def test_writers_and_streams_keep_their_place(spark, scratch):
    day = dt.datetime(2025, 1, 2)
    write = lambda rows: spark.createDataFrame(rows, QUOTES_DDL).write.mode("append").parquet(f"{scratch}/daily_quotes.parquet")
    write([quote(D(2025, 1, 2), "A", 1.0, day)])
    assert [r.row_count for r in jobs.replace_tables(spark, scratch).collect()] == [1, 1, 1]
    assert jobs.incremental_quote_load(spark, scratch).count() == 1
    write([quote(D(2025, 1, 3), "A", 2.0, day)])
    assert [r.row_count for r in jobs.replace_tables(spark, scratch).collect()] == [2, 2, 1]
    assert jobs.incremental_quote_load(spark, scratch).count() == 2
    root = Path(default_output_dir(spark, "incremental_quote_load", scratch).removeprefix("file:"))
    # the second run took only the new file
    assert len([p for p in (root / "_checkpoints/prices/commits").iterdir() if p.name.isdigit()]) == 2

"""Bars found for chart requests are used where they are found; only sums of them are moved or sorted."""

import re

import pytest

from barhouse.operators.history import span_runs
from barhouse.plans import charts


def _plan(spark, folder, query) -> str:
    """The plan for tables too large to be copied to every task."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return query(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize(
    ("query", "step"),
    [
        (charts.date_range_volume, "SortAggregate"),
        (charts.anchored_vwap, r"Window .*import_id"),
    ],
)
def test_found_bars_are_not_sorted_per_request(spark, sf001, query, step):
    assert not re.search(step, _plan(spark, sf001, query))


@pytest.mark.parametrize(("query", "total"), [(charts.regression_trend, "partial_stddev_pop"), (charts.volume_profile, "partial_sum")])
def test_second_pass_looks_bars_up_again(spark, sf001, query, total):
    below = _plan(spark, sf001, query).split(total)[-1]
    assert "blk#" in re.search("Join.*", below)[0]


@pytest.mark.parametrize("query", [charts.regression_trend, charts.volume_profile])
def test_bars_are_not_repeated_for_every_range_that_holds_them(spark, sf001, query):
    assert not re.search(r"idx#\d+L >= first#", _plan(spark, sf001, query))


@pytest.mark.parametrize(("first", "last"), [(0, 0), (5, 4), (15, 16), (16, 31), (7, 300), (255, 70_000), (3, 200_001)])
def test_runs_cover_a_span_once(spark, first, last):
    spans = spark.createDataFrame([("EURUSD", "1m", first, last)], "symbol string, tf string, first long, last long")
    runs = sorted((row.run * row.blk, row.run) for row in span_runs(spans).collect())
    assert len(runs) < 150
    assert [number for start, run in runs for number in range(start, start + run)] == list(range(first, last + 1))

"""Physical plans keep the properties the jobs rely on at scale."""

import re

from pyspark.sql import functions as F

from tickframe.operators.analytics import newest_bars
from tickframe.operators.indicators import indicator_table
from tickframe.plans import analytics
from tickframe.plans.common import bars
from tickframe.plans.serving import read_segments, write_segments
from tickframe.operators.indicators import indicator_segments
from tickframe.session import work_location


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_timeframe_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(analytics.rsi_screen(spark, sf0001))
    assert "EqualTo(timeframe,D1)" in plan


def test_dedup_combines_before_the_shuffle(spark, sf0001):
    plan = _plan(bars(spark, sf0001))
    assert "partial_max(struct(" in plan
    assert plan.index("Exchange") < plan.index("partial_max")


def test_indicator_plan_stays_in_the_jvm(spark, sf0001):
    plan = _plan(indicator_table(bars(spark, sf0001)))
    for python_node in ["ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]:
        assert python_node not in plan
    assert "Window" in plan


def test_indicator_plan_is_the_same_for_every_size(spark, data_dir):
    def steps(df):
        return [re.sub(r"#\d+L?|\d+", "", line.split("[")[0]) for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines()]

    for job in (indicator_table, indicator_segments):
        small, large = (steps(job(bars(spark, f"{data_dir}/{size}"))) for size in ("sf0.001", "sf0.1"))
        assert small == large
        assert any("Window" in step for step in small)


def test_newest_bars_limit_before_the_shuffle(spark, sf0001):
    plan = _plan(newest_bars(bars(spark, sf0001), 8))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_published_dataset_prunes_partitions(spark, sf0001):
    location = work_location(spark, "t-prune")
    write_segments(indicator_segments(bars(spark, sf0001)), location)
    one = read_segments(spark, location).where((F.col("symbol") == "XQQAV") & (F.col("segment") == "realtime"))
    plan = _plan(one)
    assert "PartitionFilters: [isnotnull(symbol" in plan or "PartitionFilters: [isnotnull(segment" in plan
    assert "ReadSchema" in plan

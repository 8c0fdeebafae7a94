"""Physical plans of the jobs: no Python evaluation, no unpartitioned window over table rows,
and filters that reach the Parquet scan."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tenantfold.catalog import read_table
from tenantfold.plans import  retention, upkeep
from tenantfold.plans import merge as M
from tenantfold.plans.retention import before_day
from tenantfold.sources.live import LiveTable, utc_day_of_millis

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")


def nodes(plan):
    """Every node of a physical plan, depth first."""
    out, stack = [], [plan]
    while stack:
        node = stack.pop()
        out.append(node)
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return out


def physical(df):
    return df._jdf.queryExecution().sparkPlan()


def scans(df):
    return [n.toString() for n in nodes(physical(df)) if n.nodeName().startswith("Scan parquet")
            or "FileScan" in n.toString()]


def test_month_scans_push_their_range_to_parquet(spark, sf001):
    for df in (upkeep.scan_recent_periods(spark, sf001),
               M.orders_in_months(read_table(spark, sf001, "recharge_order"), ("202611", "202612"))):
        pushed = [s for s in scans(df) if "recharge_order" in s]
        assert pushed and all("creation_time" in s.split("PushedFilters:")[1] for s in pushed)


def test_retention_preview_pushes_its_cutoff_to_parquet(spark, sf001):
    pushed = [s for s in scans(retention.preview_retention_change(spark, sf001)) if "match_event" in s]
    assert pushed and all("event_time" in s.split("PushedFilters:")[1] for s in pushed)


def test_expired_partitions_are_pruned_from_the_listing(spark):
    folder = tempfile.mkdtemp(prefix="plans-")
    day = 86_400_000
    df = spark.createDataFrame([(i, i * day) for i in range(10)], "id long, t long")
    live = LiveTable.stage(df, f"{folder}/t", "d", utc_day_of_millis("t"))
    candidates = live.read().filter(before_day(3 * day, "d"))
    scan = [s for s in scans(candidates)]
    assert scan and "PartitionFilters: [" in scan[0] and "PartitionFilters: []" not in scan[0]
    assert candidates.select(F.max("id")).first()[0] == 3

"""Reports and level jobs on one small dataset whose results are worked out by hand."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tenantfold.plans import consolidation, upkeep

DAY1, DAY2 = datetime(2026, 12, 1, 23, 59, 59), datetime(2026, 12, 2)

MEMBERS = [  # tenant, user_id, parent_id, account, path, level
    ("target", 10, 0, "Ann", "_10_", 1), ("target", 11, 10, "ANN", "_10_11_", 2), ("target", 12, 10, "cat", "_9_12_", None),
    ("source", 10, 0, "ann", None, 101), ("source", 20, 10, "dee", "", 102), ("source", 21, None, "eve", "21", 103), ("source", 22, 0, "fay", "_22_23_", None),
]
LEVELS = [("target", 1, "Gold"), ("target", 2, "newcomer"), ("source", 101, "NEWCOMER"), ("source", 102, "gold"), ("source", 103, "Iron")]
ORDERS = [  # tenant, id, user_id, amount, channel, status, creation_time
    ("target", 1, 10, "5.00", "card", 1, DAY1), ("target", 1, 10, "5.00", "card", 1, DAY1), ("target", 2, 11, None, "card", 1, DAY1),
    ("target", 3, 10, "7.00", "card", 0, DAY2), ("target", 4, 99, "1.50", "cash", 1, DAY2), ("source", 1, 20, "2.25", "card", 1, DAY1),
    ("source", 2, 11, "9.00", "card", 2, DAY1),
]


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="reports-by-hand-")

    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    put("member_user", [(t, u, p, a, f"x-{a}", path, level, "web", None) for t, u, p, a, path, level in MEMBERS],
        "tenant string, user_id long, parent_id long, user_account string, user_system_id string, proxy_link_code string, user_level_id int, "
        "datasource_key string, last_updated_time timestamp_ntz")
    put("member_level", LEVELS, "tenant string, member_level_id int, member_level_name string")
    put("recharge_order", [(t, i, f"R4-{u}", u, None, a and D(a), c, s, when) for t, i, u, a, c, s, when in ORDERS],
        "tenant string, id long, order_code string, user_id long, user_account string, amount decimal(18,2), pay_channel string, status tinyint, "
        "creation_time timestamp_ntz")
    put("commission_settlement", [("target", 7, 12), ("source", 8, 12)], "tenant string, id long, member_id long")
    put("rename_override", [], "old_user_account string, new_user_account string")
    put("download_report", [("target", 1, "a", DAY1.date()), ("target", 2, "a", DAY1.date()), ("target", 3, None, DAY1.date()), ("target", 4, None, DAY1.date()),
                            ("source", 1, "a", DAY1.date())], "tenant string, id long, bundle_version_id string, report_date date")
    put("match_event", [(1,)] * 3, "event_id long")
    put("match_event_archive", [], "event_id long")
    return folder


def found(df):
    return {tuple(r) for r in df.collect()}


def test_levels(spark, root):
    assert found(consolidation.assign_level(spark, root)) == {(10, 2), (20, 2), (21, 2), (22, 2)}
    assert found(consolidation.remap_levels(spark, root)) == {(10, 2), (20, 1), (21, 103), (22, None)}
    assert found(consolidation.missing_level_names(spark, root)) == {(103, "Iron")}
    assert found(consolidation.stamp_origin(spark, root)) == {(t, u, "merged" if t == "source" else "web") for t, u, *_ in MEMBERS}


def test_storage_report(spark, root):
    got = {r.table_name: (r.rows, r.files, r.size_bytes, r.waste_bytes) for r in upkeep.storage_report(spark, root).collect()}
    for name, rows in (("member_user", 7), ("recharge_order", 7), ("match_event", 3), ("match_event_archive", 0)):
        folder = f"{root}/{name}.parquet"
        sizes = [os.path.getsize(f"{folder}/{f}") for f in os.listdir(folder) if f.endswith(".parquet")]
        assert got[name] == (rows, len(sizes), sum(sizes), sum(sizes))

"""Jobs against results worked out by hand on small tables."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tenantfold.functions.lists import list_contains
from tenantfold.operators import changes
from tenantfold.operators.schema import unfit_values
from tenantfold.plans import consolidation, upkeep
from tenantfold.streaming import jobs


@pytest.fixture
def dataset(spark):
    root = tempfile.mkdtemp(prefix="by-hand-")

    def make(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
        return root

    return make


MEMBER = (
    "tenant string, user_id long, parent_id long, user_account string, user_system_id string, proxy_link_code string, "
    "user_level_id int, last_updated_time timestamp_ntz"
)


def member(tenant, user_id, account, parent=0):
    return (tenant, user_id, parent, account, f"x-{account}", f"_{user_id}_", 1, None)


def test_withdrawals_with_different_columns(spark, dataset):
    when = datetime(2026, 12, 1)
    root = dataset(
        member_user=([member("target", 41, "ann"), member("source", 7, "ANN"), member("source", 8, "bob")], MEMBER),
        rename_override=([], "old_user_account string, new_user_account string"),
        withdraw_order_target=([(5, "W-41", 41, "ann", D("1.25"), 1, when)], "id long, order_code string, user_id long, user_account string, amount decimal(18,2), status tinyint, creation_time timestamp_ntz"),
        withdraw_order_source=(
            [(9, "W-8-1", 8, "bob", D("2.3450"), 300, "é", when), (3, "W-7-1", 7, "ann", None, 1, None, when)],
            "id long, order_code string, user_id long, user_account string, amount decimal(20,4), status int, bank_branch string, creation_time timestamp_ntz",
        ),
    )
    got = consolidation.merge_withdraw_orders(spark, root).orderBy("id").collect()
    # offset: (41 + 15000) div 10000 * 10000
    assert [(r.id, r.order_code, r.user_id, r.user_account, r.amount, r.status, r.bank_branch, r.creation_by) for r in got] == [
        (5, "W-41", 41, "ann", D("1.2500"), 1, None, None),
        (6, "W-10007-1", 10007, "ANNa1", None, 1, None, None),
        (7, "W-10008-1", 10008, "bob", D("2.3450"), 300, "é", None),
    ]


def test_values_that_do_not_fit(spark):
    rows = [(D("12.3400"), 127, "a" * 3), (D("12.3450"), -129, "éé "), (D("-99999999999.9900"), 128, "abcd"), (None, None, ""), (D("0.0001"), 0, None)]
    df = spark.createDataFrame(rows, "amount decimal(20,4), status int, name string")
    got = unfit_values(df, {"amount": "decimal(12,2)", "status": "tinyint", "name": "varchar(3)"})
    assert [tuple(r) for r in got.collect()] == [("amount", "decimal(12,2)", 4, 3), ("status", "tinyint", 4, 2), ("name", "varchar(3)", 4, 1)]


def test_copy_mode_keeps_every_row(spark, dataset):
    columns = "tenant string, id long, bundle_version_id string, report_date date, ios_download_count long"
    day = date(2026, 12, 1)
    rows = [("target", 4, "a", day, 1), ("target", 2, "a", day, 1), ("source", 9, "a", day, 5), ("source", 1, None, day, None)]
    got = consolidation.merge_copy_table(spark, dataset(download_report=(rows, columns))).orderBy("id").collect()
    assert [(r.id, r.bundle_version_id, r.ios_download_count) for r in got] == [(2, "a", 1), (4, "a", 1), (5, None, None), (6, "a", 5)]


def test_owners_after_the_key_shift(spark, dataset):
    # the offset is 10000: source key 3 becomes 10003; target orders of 10003 had no owner and now get a stranger
    root = dataset(
        member_user=([member("target", 1, "a"), member("target", 41, "c"), member("source", 3, "b")], MEMBER),
        recharge_order=([("target", k) for k in (1, 1, 10003, 5)] + [("source", 3), ("source", 1)], "tenant string, user_id long"),
        commission_settlement=([("source", 3)], "tenant string, member_id long"),
    )
    got = sorted(map(tuple, consolidation.merged_fact_owners(spark, root).collect()))
    assert got == [
        ("commission_settlement", "source", 1, 1, 0, 0), ("recharge_order", "source", 2, 1, 1, 0), ("recharge_order", "target", 4, 3, 1, 1)
    ]


def links_of(spark, pairs):
    rows = [("t", node, parent, f"_{node}_") for node, parent in pairs]
    return spark.createDataFrame(rows, "tenant string, user_id long, parent_id long, proxy_link_code string")


def test_not_in_follows_sql(spark):
    rows, key = spark.createDataFrame([(1,), (2,), (None,)], "k int"), "k int"
    left = lambda keys: sorted((r.k or 0) for r in changes.filter_by_subquery(rows, "k", spark.createDataFrame(keys, key), negate=True).collect())
    assert left([]) == [0, 1, 2] and left([(1,), (1,)]) == [2] and left([(1,), (None,)]) == []


def test_delimiter_that_is_a_letter(spark):
    df = spark.createDataFrame([("axb", "A , b", "x"), ("axc", "a,b", "x"), (None, None, "x"), ("a", "a", " ")], "l string, r string, d string")
    assert [r.m for r in df.select(list_contains("l", "r", df.d).alias("m")).collect()] == [True, False, True, False]


def test_streams_read_files_and_folders_alike(spark, dataset):
    rows = [("t", i % 40, datetime(2026, 1 + i % 3, 1)) for i in range(60)]
    root = dataset(recharge_order=(rows, "tenant string, id long, creation_time timestamp_ntz"))
    folder = f"{root}/recharge_order.parquet"
    spark.read.parquet(folder).coalesce(1).write.parquet(f"{root}/one")
    single = next(name for name in os.listdir(f"{root}/one") if name.startswith("part-"))
    found = []
    for i, path in enumerate((folder, f"{root}/one/{single}")):
        jobs.ingest_orders_to_periods(spark, path, f"{root}/sink{i}", f"{root}/state{i}")
        found.append(sorted(r.id for r in jobs.read_period_sink(spark, f"{root}/sink{i}").collect()))
    assert found[0] == found[1] == list(range(40))


def test_days_are_loaded_once(spark, dataset):
    day = 86_400_000
    early, late = datetime(2026, 11, 1), datetime(2026, 12, 1)
    rows = [(1, 0, early), (2, day - 1, early), (3, 5, late), (4, day, late), (4, day, late), (5, None, early), (6, None, late)]
    root = dataset(match_event=(rows, "event_id long, event_time long, creation_time timestamp_ntz"))
    got = {r.day: (r.month, r.stored_rows, r.refused_rows) for r in upkeep.load_event_days(spark, root).collect()}
    assert got == {date(1970, 1, 1): ("197001", 2, 1), date(1970, 1, 2): ("197001", 2, 0), None: (None, 1, 1)}

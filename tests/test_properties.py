"""Laws the merge and retention jobs keep, checked on the sample tables.

Merged member keys and accounts stay unique, every order still reaches the member it
reached before, additive merges conserve their measures, archiving loses no row, and
results do not depend on the number of shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tenantfold.catalog import read_table
from tenantfold.plans import consolidation, retention
from tenantfold.plans import merge as M
from tenantfold.plans.specs import SPECS
from tenantfold.runtime import run_folder


def test_merged_members_keep_keys_and_accounts_unique(spark, sf001, data_dir):
    assert consolidation.merged_member_conflicts(spark, sf001).count() == 0
    assert consolidation.merged_member_conflicts(spark, f"{data_dir}/odd").count() == 0


def test_every_order_keeps_its_member(spark, sf001):
    members = read_table(spark, sf001, "member_user")
    orders = read_table(spark, sf001, "recharge_order")
    state = M.MergeState(spark, run_folder(spark, "law-orders"))
    offset = state.offset(members)
    rename_map = state.rename_map(members, read_table(spark, sf001, "rename_override"))

    def links(o, m, on):
        joined = o.alias("o").join(m.alias("m"), on)
        same = joined.filter(F.lower(F.col("o.user_account")) == F.lower(F.col("m.user_account")))
        return joined.count(), same.count()

    before = links(orders, members, ["tenant", "user_id"])
    merged_members = M.fold_members(members, read_table(spark, sf001, "member_level"), rename_map, offset)
    merged_orders = M.fold_orders(orders, rename_map, offset, months=None, renumber=False)
    after = links(merged_orders, merged_members, ["user_id"])
    assert before[0] > 0 and after == before


def test_additive_merge_conserves_measures(spark, sf001):
    spec = SPECS["download_report"]
    measures = list(spec.sum_cols)
    # NULL plus a number stays NULL in the upsert, so conservation holds for measures without NULLs
    report = read_table(spark, sf001, "download_report").fillna(0, subset=measures)
    merged = M.fold_report(report).result
    want = report.agg(*[F.sum(m).alias(m) for m in measures]).first().asDict()
    got = merged.agg(*[F.sum(m).alias(m) for m in measures]).first().asDict()
    assert got == want
    keys = list(spec.sum_keys)
    repeated = merged.filter(F.greatest(*[F.col(k).isNull() for k in keys]) == F.lit(False)).groupBy(*keys).count()
    assert repeated.filter(F.col("count") > 1).count() == 0


def test_archiving_keeps_every_row_live_or_archived(spark, sf001):
    events = read_table(spark, sf001, "match_event")
    after = retention.archive_expired_events(spark, sf001, retention.AS_OF)
    columns = events.columns
    live = after.filter(F.col("place") == "live").select(*columns)
    archived = after.filter(F.col("place") == "archive").select(*columns)
    assert live.exceptAll(events).count() == 0  # nothing invented
    removed = events.exceptAll(live)
    assert removed.count() > 0
    # every removed row has an identical archived copy; repeated live rows share the one copy of their event
    assert removed.subtract(archived).count() == 0


def test_merge_does_not_depend_on_partitioning(spark, sf001):
    default = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = consolidation.merge_commission_settlement(spark, sf001).collect()
            results.append(sorted(tuple(r) for r in rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", default)
    assert results[0] == results[1]

"""Jobs of the tenant consolidation, one per question a data team asks before, during and after a merge.

Every job takes ``(spark, root)`` where ``root`` is the dataset folder holding one
Parquet table per name, and returns a DataFrame. Jobs that write (the merges)
do so below a fresh run folder in the session's checkpoint directory and return
what they read back.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantfold.catalog import SOURCE, TARGET, read_table, tenant_rows
from tenantfold.functions.keys import shift_embedded_id
from tenantfold.functions.lists import shift_path_ids
from tenantfold.operators import dimensions as dims
from tenantfold.operators import keys as keyops
from tenantfold.operators import names as nameops
from tenantfold.operators import schema as schemaops
from tenantfold.plans import merge as M
from tenantfold.plans.specs import SPECS, logical_name
from tenantfold.runtime import run_folder
from tenantfold.sources.periods import recent_periods

NEW_LEVEL = "Newcomer"  # level every incoming member is put in by ``assign_level``


def _members(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "member_user")


def _offset(spark: SparkSession, root: str) -> int:
    return keyops.offset_value(tenant_rows(_members(spark, root), TARGET))


def _rename_map(spark: SparkSession, root: str) -> DataFrame:
    """The rename map, persisted in a run folder and read back (so it is computed once per job)."""
    state = M.MergeState(spark, run_folder(spark, "rename-map"))
    return state.rename_map(_members(spark, root), read_table(spark, root, "rename_override"))


# ----------------------------------------------------------------- keys


def key_offset(spark: SparkSession, root: str) -> DataFrame:
    """The target's largest member key and the offset that moves source keys above it."""
    return keyops.key_offset(tenant_rows(_members(spark, root), TARGET))


def next_key_floor(spark: SparkSession, root: str) -> DataFrame:
    """The next member key safe to issue after the merge.

    The merged side's counter follows the largest member key or foreign key after
    shifting; the source side's follows its largest key or foreign key. Keys of
    deleted source members (still referenced by orders or settlements) stay unused.
    """
    members = _members(spark, root)
    orders = read_table(spark, root, "recharge_order")
    settlements = read_table(spark, root, "commission_settlement")
    offset = _offset(spark, root)

    def keys_of(tenant: str, shift: int) -> list[DataFrame]:
        return [
            tenant_rows(members, tenant).select((F.col("user_id") + shift).alias("k")),
            tenant_rows(orders, tenant).select((F.col("user_id") + shift).alias("k")),
            tenant_rows(settlements, tenant).select((F.col("member_id") + shift).alias("k")),
        ]

    merged = keys_of(TARGET, 0) + keys_of(SOURCE, offset)
    return keyops.next_key_floor(merged, keys_of(SOURCE, 0))


def shift_member_keys(spark: SparkSession, root: str) -> DataFrame:
    """Source members' keys and parent keys moved by the offset (NULL stays NULL, 0 becomes the offset)."""
    offset = _offset(spark, root)
    src = tenant_rows(_members(spark, root), SOURCE)
    return src.select(
        F.col("user_id").alias("old_user_id"),
        (F.col("user_id") + F.lit(offset)).alias("user_id"),
        (F.col("parent_id") + F.lit(offset)).alias("parent_id"),
    )


def shift_id_paths(spark: SparkSession, root: str) -> DataFrame:
    """Source members' agent paths with the offset added to every ID."""
    offset = _offset(spark, root)
    src = tenant_rows(_members(spark, root), SOURCE)
    return src.select("user_id", shift_path_ids("proxy_link_code", offset).alias("proxy_link_code"))


def shift_order_codes(spark: SparkSession, root: str) -> DataFrame:
    """Source order codes carrying the shifted member key wherever ``-<key>`` occurs."""
    offset = _offset(spark, root)
    src = tenant_rows(read_table(spark, root, "recharge_order"), SOURCE)
    return src.select("id", "user_id", shift_embedded_id("order_code", "user_id", offset).alias("order_code"))


def stamp_origin(spark: SparkSession, root: str, value: str = M.ORIGIN) -> DataFrame:
    """Every member's registration source: the constant for source members, unchanged for the target's."""
    members = _members(spark, root).select("tenant", "user_id", "datasource_key")
    return keyops.stamp_origin(members, "datasource_key", value, where=F.col("tenant") == SOURCE)


# ----------------------------------------------------------------- names


def find_account_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of source and target members whose accounts are equal ignoring case."""
    return nameops.find_collisions(_members(spark, root))


def override_renames(spark: SparkSession, root: str) -> DataFrame:
    """Which manual rename overrides apply (old name clashes, new name free)."""
    members = _members(spark, root)
    return nameops.override_renames(
        read_table(spark, root, "rename_override"), nameops.clashing_accounts(members), nameops.taken_names(members)
    )


def _ladder_inputs(spark: SparkSession, root: str):
    members = _members(spark, root)
    return nameops.clashing_accounts(members), read_table(spark, root, "rename_override"), nameops.taken_names(members)


def resolve_long_names(spark: SparkSession, root: str, suffix: str = M.SUFFIX) -> DataFrame:
    """New names for clashing accounts over 12 bytes by the fourteen-rule ladder."""
    return nameops.resolve_long_names(*_ladder_inputs(spark, root), suffix)


def resolve_short_names(spark: SparkSession, root: str, suffix: str = M.SUFFIX) -> DataFrame:
    """New names for clashing accounts up to 12 bytes: name plus suffix if free."""
    return nameops.resolve_short_names(*_ladder_inputs(spark, root), suffix)


def build_rename_map(spark: SparkSession, root: str) -> DataFrame:
    """The persisted rename map for every clashing source account."""
    return _rename_map(spark, root)


def audit_renames(spark: SparkSession, root: str) -> DataFrame:
    """Collisions, unresolved names and twice-given new names of the rename map."""
    return nameops.audit_renames(_rename_map(spark, root))


def rename_members(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Source members after renaming: account, system ID and update time (``as_of``, by default now)."""
    src = tenant_rows(_members(spark, root), SOURCE)
    renamed = nameops.rename_members(src, _rename_map(spark, root), as_of or datetime.now())
    return renamed.select("user_id", "user_account", "user_system_id", "last_updated_time")


def propagate_renames(spark: SparkSession, root: str) -> DataFrame:
    """Account columns of the source's orders and settlements after applying the rename map."""
    rename_map = _rename_map(spark, root)
    orders = tenant_rows(read_table(spark, root, "recharge_order"), SOURCE)
    settlements = tenant_rows(read_table(spark, root, "commission_settlement"), SOURCE)
    o = nameops.propagate_renames(orders.select("id", "user_account"), "user_account", rename_map)
    s = nameops.propagate_renames(settlements.select("id", "member_account"), "member_account", rename_map)
    return o.select(F.lit("recharge_order").alias("table_name"), "id", F.col("user_account").alias("account")).unionByName(
        s.select(F.lit("commission_settlement").alias("table_name"), "id", F.col("member_account").alias("account"))
    )


# ----------------------------------------------------------------- levels


def assign_level(spark: SparkSession, root: str, level_name: str = NEW_LEVEL) -> DataFrame:
    """Every source member put in the one target level with the given name."""
    levels = read_table(spark, root, "member_level")
    src = tenant_rows(_members(spark, root), SOURCE).select("user_id", "user_level_id")
    return dims.assign_dimension(src, "user_level_id", tenant_rows(levels, TARGET), "member_level_id",
                                 "member_level_name", level_name)


def missing_level_names(spark: SparkSession, root: str) -> DataFrame:
    """Source levels whose name matches no target level (blocks the level remap)."""
    levels = read_table(spark, root, "member_level")
    return dims.missing_dimension_values(tenant_rows(levels, SOURCE), tenant_rows(levels, TARGET),
                                         "member_level_id", "member_level_name")


def remap_levels(spark: SparkSession, root: str) -> DataFrame:
    """Source members' level IDs translated to the target's through level names."""
    levels = read_table(spark, root, "member_level")
    src = tenant_rows(_members(spark, root), SOURCE).select("user_id", "user_level_id")
    return dims.remap_dimension(src, "user_level_id", tenant_rows(levels, SOURCE), tenant_rows(levels, TARGET),
                                "member_level_id", "member_level_name")


# ----------------------------------------------------------------- merges


def _state(spark: SparkSession, label: str) -> M.MergeState:
    return M.MergeState(spark, run_folder(spark, label))


def merge_members(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Merged member table: target members plus remapped, renamed and shifted source members.

    Writes the offset, rename map and missing-level report to the run folder first;
    refuses (writing nothing) when the rename map has unresolved or twice-given names.
    """
    state = _state(spark, "merge-members")
    members, levels = _members(spark, root), read_table(spark, root, "member_level")
    offset = state.offset(members)
    rename_map = state.rename_map(members, read_table(spark, root, "rename_override"))
    audit = state.rename_audit()
    if audit["blocked"]:
        raise M.MergeBlocked(f"rename map blocked: {audit}")
    missing = dims.missing_dimension_values(tenant_rows(levels, SOURCE), tenant_rows(levels, TARGET),
                                            "member_level_id", "member_level_name")
    missing.write.mode("overwrite").parquet(f"{state.folder}/reports/missing_level_names")
    added = M.incoming_members(members, levels, rename_map, offset, as_of=as_of)
    state.write_table("member_user", added, members.count(), {"table": "member_user", "kept": M.Inputs(spark, root).kept_side("member_user")})
    return state.read("member_user")


def merge_recharge_orders(spark: SparkSession, root: str, months: tuple[str, ...] | None = None) -> DataFrame:
    """Merged recharge orders of some yyyyMM months, written as one table per month and read back.

    By default these are the months up to the present one that a merge carries over.
    """
    months = months or tuple(recent_periods(date.today(), M.CARRIED_MONTHS))
    state = _state(spark, "merge-orders")
    inputs = M.Inputs(spark, root)
    members, orders = inputs.table("member_user"), inputs.table("recharge_order")
    offset = state.offset(members)
    rename_map = state.rename_map(members, read_table(spark, root, "rename_override"))
    if not M.columns_fit(tenant_rows(orders, SOURCE).schema, tenant_rows(orders, TARGET).schema, strict=True):
        raise RuntimeError("recharge_order: source columns do not fit the target")
    # numbered once for all months and written partitioned by month; each month's table is its partition folder
    added = lambda: M.incoming_rows(orders, SPECS["recharge_order"], M.MODE_REKEY, offset, rename_map, months)
    family = state.family("recharge_order", added)
    for month in months:
        expected = sum(inputs.rows("recharge_order", t, month) for t in (TARGET, SOURCE))
        state.seal_family_month(f"recharge_order_{month}", family.drop(M.FAMILY_PERIOD), expected,
                                {"table": f"recharge_order_{month}", "kept": inputs.kept_side("recharge_order", (month,))})
    out = None
    for month in months:
        t = state.read(f"recharge_order_{month}")
        out = t if out is None else out.unionByName(t)
    return out


def merge_download_report(spark: SparkSession, root: str) -> DataFrame:
    """Merged additive download report (collapse target repeats, add source measures, insert new keys)."""
    state = _state(spark, "merge-report")
    report = read_table(spark, root, "download_report")
    rm = M.fold_report(report)
    rm.duplicate_groups.write.mode("overwrite").parquet(f"{state.folder}/reports/duplicate_key_groups")
    state.write_table("download_report", rm.result, M.expected_additive_rows(rm, report), {"table": "download_report"})
    return state.read("download_report")


def merge_commission_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Merged settlements: source rows re-keyed and renamed, IDs counting down below the target's."""
    state = _state(spark, "merge-settlements")
    members = _members(spark, root)
    settlements = read_table(spark, root, "commission_settlement")
    offset = state.offset(members)
    rename_map = state.rename_map(members, read_table(spark, root, "rename_override"))
    added = M.incoming_rows(settlements, SPECS["commission_settlement"], M.MODE_REKEY, offset, rename_map)
    kept = M.Inputs(spark, root).kept_side("commission_settlement")
    state.write_table("commission_settlement", added, settlements.count(), {"table": "commission_settlement", "kept": kept})
    return state.read("commission_settlement")


def merge_tenant_dataset(spark: SparkSession, root: str, state_folder: str | None = None) -> DataFrame:
    """Run the whole consolidation from the manifest and report one outcome per pending table."""
    folder = state_folder or run_folder(spark, "merge-dataset")
    return M.outcomes_frame(spark, M.merge_dataset(spark, root, folder))


def reconcile_merge_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per merged table: source, prior, expected and actual rows, and whether they match."""
    outcomes = M.merge_dataset(spark, root, run_folder(spark, "merge-dataset"))
    rows = [
        (o["table"], o.get("source_rows"), o.get("target_rows_before"), o.get("expected_rows"),
         o.get("target_rows_after"), o.get("expected_rows") == o.get("target_rows_after"))
        for o in outcomes if o["status"] == "done"
    ]
    return spark.createDataFrame(
        rows, "table_name string, source_rows bigint, prior_rows bigint, expected_rows bigint, actual_rows bigint, matched boolean"
    )


def check_staged_tables(spark: SparkSession, root: str) -> DataFrame:
    """Per manifest row: staged for both tenants, row counts, and whether the source fits the target."""
    manifest = M.manifest_rows(read_table(spark, root, "merge_manifest"))
    rows = M.check_staged(M.Inputs(spark, root), manifest)
    return spark.createDataFrame(
        [(r["fid"], r["source_table"], r["target_table"], r["staged"], r["source_rows"], r["target_rows"], r["ok"]) for r in rows],
        "fid int, source_table string, target_table string, staged boolean, source_rows bigint, target_rows bigint, ok boolean",
    )


def preflight_merge(spark: SparkSession, root: str) -> DataFrame:
    """Per pending manifest table and column: present on each side and, if on both, of the same type."""
    inputs = M.Inputs(spark, root)
    manifest = M.manifest_rows(read_table(spark, root, "merge_manifest"))
    out = None
    for m in manifest:
        if m["merge_status"] == 1:
            continue
        src_name, _ = logical_name(m["source_table"])
        tgt_name, _ = logical_name(m["target_table"])
        src = tenant_rows(inputs.table(src_name), SOURCE).schema if inputs.has(src_name) else None
        tgt = tenant_rows(inputs.table(tgt_name), TARGET).schema if inputs.has(tgt_name) else None
        part = schemaops.compare_columns(spark, src, tgt).select(F.lit(m["fid"]).cast("int").alias("fid"), "*")
        out = part if out is None else out.unionByName(part)
    return out if out is not None else spark.createDataFrame(
        [], "fid int, column_name string, in_source boolean, in_target boolean, same_type boolean")


# Column rules applied to both sides of each pending table before merging (audit columns every table carries).
ALIGN_RULES = (
    {"name": "creation_by", "dtype": "string", "default": None, "comment": "who created the row"},
    {"name": "last_updated_by", "dtype": "string", "default": None, "comment": "who last changed the row"},
)


def align_columns(spark: SparkSession, root: str, rules: tuple[dict, ...] = ALIGN_RULES) -> DataFrame:
    """Add or retype columns on both sides of every pending table pair, and write the aligned tables.

    One row per (fid, side, column) with the column's type and the folder of the
    aligned table. A merge applies the same rules when it is given them.
    """
    inputs, folder = M.Inputs(spark, root), run_folder(spark, "aligned")
    manifest = M.manifest_rows(read_table(spark, root, "merge_manifest"))
    rows, written = [], {}
    for m in manifest:
        if m["merge_status"] == 1:
            continue
        for side, tenant, table in (("source", SOURCE, m["source_table"]), ("target", TARGET, m["target_table"])):
            name, _ = logical_name(table)
            if not inputs.has(name):
                continue
            path = f"{folder}/{side}/{name}"
            if path not in written:  # the months of a table are aligned together
                schemaops.align_columns(tenant_rows(inputs.table(name), tenant), list(rules)).write.parquet(path)
                written[path] = spark.read.parquet(path).schema.fields
            rows += [(m["fid"], side, table, i, f.name, f.dataType.simpleString(), path) for i, f in enumerate(written[path])]
    return spark.createDataFrame(
        rows, "fid int, side string, table_name string, position int, column_name string, data_type string, path string")


# The withdrawal orders of the two tenants grew apart; these rules give both sides the same columns.
WITHDRAW_RULES = (
    {"name": "id", "dtype": "bigint"},
    {"name": "order_code", "dtype": "string"},
    {"name": "user_id", "dtype": "bigint"},
    {"name": "user_account", "dtype": "string"},
    {"name": "amount", "dtype": "decimal(20,4)"},
    {"name": "status", "dtype": "int"},
    {"name": "bank_branch", "dtype": "string"},
    {"name": "creation_by", "dtype": "string"},
    {"name": "last_updated_by", "dtype": "string"},
    {"name": "creation_time", "dtype": "timestamp_ntz"},
    {"name": "last_updated_time", "dtype": "timestamp_ntz"},
)


def merge_withdraw_orders(spark: SparkSession, root: str, rules: tuple[dict, ...] = WITHDRAW_RULES) -> DataFrame:
    """Merged withdrawal orders of two tables with different columns: aligned and written first, then re-keyed."""
    state, columns = _state(spark, "merge-withdrawals"), [rule["name"] for rule in rules]
    sides = {}
    for side in (TARGET, SOURCE):
        aligned = schemaops.align_columns(read_table(spark, root, f"withdraw_order_{side}"), list(rules))
        aligned.select(columns).write.parquet(f"{state.folder}/aligned/{side}")
        sides[side] = spark.read.parquet(f"{state.folder}/aligned/{side}")
    members = _members(spark, root)
    rename_map = state.rename_map(members, read_table(spark, root, "rename_override"))
    both = M.combined(sides[TARGET], sides[SOURCE])
    merged = M.fold_table(both, SPECS["withdraw_order"], M.MODE_REKEY, state.offset(members), rename_map)
    state.write_table("withdraw_order", merged, both.count(), {"table": "withdraw_order"})
    return state.read("withdraw_order")


def merge_copy_table(spark: SparkSession, root: str, table: str = "download_report") -> DataFrame:
    """A table merged in copy mode: incoming rows appended with new IDs and otherwise untouched."""
    state, rows = _state(spark, "merge-copy"), read_table(spark, root, table)
    if not M.columns_fit(tenant_rows(rows, SOURCE).schema, tenant_rows(rows, TARGET).schema, strict=True):
        raise RuntimeError(f"{table}: source columns do not fit the target")
    added, kept = M.incoming_rows(rows, M.described(table, rows.columns), M.MODE_COPY), M.Inputs(spark, root).kept_side(table)
    state.write_table(table, added, rows.count(), {"table": table, "kept": kept})
    return state.read(table)


# Types of the surviving tenant's withdrawal orders that incoming values must fit.
WITHDRAW_TYPES = {
    "amount": "decimal(18,2)", "status": "tinyint", "user_account": "varchar(30)", "last_updated_by": "varchar(30)",
    "bank_branch": "varchar(200)",
}


def count_unfit_values(spark: SparkSession, root: str, types: dict[str, str] = WITHDRAW_TYPES) -> DataFrame:
    """Per column of the incoming withdrawal orders: how many values the target's type could not hold unchanged."""
    return schemaops.unfit_values(read_table(spark, root, "withdraw_order_source"), types)


def merged_fact_owners(spark: SparkSession, root: str) -> DataFrame:
    """Control check after the key shift: orders and settlements with a member, without one, or with a stranger's."""
    members, offset = _members(spark, root), _offset(spark, root)
    shift = F.when(F.col("tenant") == SOURCE, F.lit(offset)).otherwise(F.lit(0))
    own = members.select("tenant", F.col("user_id").alias("key")).where("key is not null").distinct().withColumn("own", F.lit(True))
    merged = members.select((F.col("user_id") + shift).alias("merged")).where("merged is not null").distinct().withColumn("owned", F.lit(True))
    facts = (("recharge_order", "user_id"), ("commission_settlement", "member_id"))
    keys = [
        # counted per key first, so that a member with a large share of the rows is one row in the joins
        read_table(spark, root, table).groupBy(F.lit(table).alias("table_name"), "tenant", F.col(key).alias("key")).count()
        for table, key in facts
    ]
    joined = (
        keys[0].unionByName(keys[1]).withColumn("merged", F.col("key") + shift).join(own, ["tenant", "key"], "left").join(merged, "merged", "left")
    )
    total = lambda where: F.coalesce(F.sum(F.when(where, F.col("count"))), F.lit(0)).cast("long")
    return joined.groupBy("table_name", F.col("tenant").alias("origin")).agg(
        F.sum("count").cast("long").alias("rows"), total(F.col("owned")).alias("owned"), total(F.col("owned").isNull()).alias("orphans"),
        total(F.col("owned") & F.col("own").isNull()).alias("adopted"),
    )


def merged_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Control report after merging members and all orders: per level name and origin."""
    members = _members(spark, root)
    levels = read_table(spark, root, "member_level")
    state = _state(spark, "segment-summary")
    offset = state.offset(members)
    rename_map = state.rename_map(members, read_table(spark, root, "rename_override"))
    merged_members = M.fold_members(members, levels, rename_map, offset, with_flags=True)
    # only keys, states and amounts are reported, so accounts need no renaming and rows no new IDs
    merged_orders = M.fold_orders(read_table(spark, root, "recharge_order"), None, offset, None, renumber=False)
    per_member = merged_orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(F.col("status") == 1, F.col("amount"))).alias("revenue"),
    )
    level_names = tenant_rows(levels, TARGET).select(
        F.col("member_level_id").alias("user_level_id"), F.col("member_level_name").alias("level_name")
    )
    return (
        merged_members.select("user_id", "user_level_id", "origin", "renamed")
        .join(level_names, "user_level_id", "left")
        .join(per_member, "user_id", "left")
        .groupBy("level_name", "origin")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count_if("renamed").alias("renamed"),
            F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        )
    )


def merged_member_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Control check after a member merge: keys or accounts (ignoring case) held by more than one merged member.

    An empty result means the merged member table keeps both laws of the merge:
    member keys are unique and accounts are unique ignoring case.
    """
    members = _members(spark, root)
    state = _state(spark, "member-conflicts")
    offset = state.offset(members)
    rename_map = state.rename_map(members, read_table(spark, root, "rename_override"))
    merged = M.fold_members(members, read_table(spark, root, "member_level"), rename_map, offset)
    keys = merged.select(F.lit("user_id").alias("conflict"), F.col("user_id").cast("string").alias("conflict_key"))
    accounts = merged.select(F.lit("account").alias("conflict"), F.lower("user_account").alias("conflict_key"))
    return (keys.unionByName(accounts).groupBy("conflict", "conflict_key")
            .agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") > 1))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; the test suite compares the jobs with these.

_OFFSET_CTE = "k AS (SELECT coalesce(((max(user_id) + 15000) // 10000) * 10000, 10000) AS k FROM member_user WHERE tenant = 'target')"

# The rename map: overrides (rule 0), the truncation ladder (rules 1-14) and the suffix (rule 99).
_RENAME_MAP_CTES = """
src AS (SELECT user_account FROM member_user WHERE tenant = 'source'),
tgt AS (SELECT lower(user_account) AS lk FROM member_user WHERE tenant = 'target'),
taken AS (SELECT DISTINCT lower(user_account) AS lk FROM member_user),
clash AS (SELECT user_account AS old, lower(user_account) AS lk, strlen(user_account) AS nb
          FROM src WHERE lower(user_account) IN (SELECT lk FROM tgt)),
ov AS (SELECT c.old, o.new_user_account AS new FROM clash c
       JOIN rename_override o ON lower(o.old_user_account) = c.lk
       WHERE lower(o.new_user_account) NOT IN (SELECT lk FROM taken)),
rules AS (SELECT CAST(range AS INTEGER) AS rule FROM range(1, 15)),
cand AS (SELECT c.old, r.rule,
                CASE WHEN r.rule <= 7 THEN left(c.old, 8 - r.rule) || right(c.old, r.rule)
                     ELSE left(c.old, 15 - r.rule) || right(c.old, r.rule - 7) || 'a1' END AS cand
         FROM clash c CROSS JOIN rules r WHERE c.nb > 12),
uniq AS (SELECT rule, lower(cand) AS lc FROM cand GROUP BY 1, 2 HAVING count(*) = 1),
usable AS (SELECT c.* FROM cand c JOIN uniq u ON u.rule = c.rule AND u.lc = lower(c.cand)
           WHERE lower(c.cand) NOT IN (SELECT lk FROM taken)),
best AS (SELECT old, arg_min(cand, rule) AS new, min(rule) AS rule FROM usable GROUP BY old),
longr AS (SELECT c.old, b.new, b.rule FROM clash c LEFT JOIN best b ON b.old = c.old
          WHERE c.nb > 12 AND c.old NOT IN (SELECT old FROM ov)),
shortr AS (SELECT c.old, CASE WHEN lower(c.old || 'a1') IN (SELECT lk FROM taken) THEN NULL ELSE c.old || 'a1' END AS new
           FROM clash c WHERE c.nb <= 12 AND c.old NOT IN (SELECT old FROM ov)),
map AS (SELECT old AS old_user_account, new AS new_user_account, 0 AS rule FROM ov
        UNION ALL SELECT old, new, rule FROM longr
        UNION ALL SELECT old, new, CASE WHEN new IS NULL THEN NULL ELSE 99 END FROM shortr)
"""

_LEVEL_MAP_CTE = """
lv AS (SELECT s.member_level_id AS src, min(t.member_level_id) AS tgt
       FROM member_level s JOIN member_level t ON lower(s.member_level_name) = lower(t.member_level_name)
       WHERE s.tenant = 'source' AND t.tenant = 'target' GROUP BY 1)
"""


def _shift_path_sql(col: str) -> str:
    return (f"CASE WHEN strpos({col}, '_') > 0 THEN array_to_string(list_transform(string_split({col}, '_'), "
            f"lambda x: CASE WHEN x = '' THEN '' ELSE CAST(CAST(x AS BIGINT) + k.k AS VARCHAR) END), '_') ELSE {col} END")


KEY_OFFSET_SQL = """
SELECT max(user_id) AS max_user_id, coalesce(((max(user_id) + 15000) // 10000) * 10000, 10000) AS key_offset
FROM member_user WHERE tenant = 'target'
"""

SHIFT_MEMBER_KEYS_SQL = f"""
WITH {_OFFSET_CTE}
SELECT user_id AS old_user_id, user_id + k.k AS user_id, parent_id + k.k AS parent_id
FROM member_user CROSS JOIN k WHERE tenant = 'source'
"""

SHIFT_ID_PATHS_SQL = f"""
WITH {_OFFSET_CTE}
SELECT user_id, {_shift_path_sql("proxy_link_code")} AS proxy_link_code
FROM member_user CROSS JOIN k WHERE tenant = 'source'
"""

SHIFT_ORDER_CODES_SQL = f"""
WITH {_OFFSET_CTE}
SELECT id, user_id, replace(order_code, '-' || CAST(user_id AS VARCHAR), '-' || CAST(user_id + k.k AS VARCHAR)) AS order_code
FROM recharge_order CROSS JOIN k WHERE tenant = 'source'
"""

STAMP_ORIGIN_SQL = """
SELECT tenant, user_id, CASE WHEN tenant = 'source' THEN 'merged' ELSE datasource_key END AS datasource_key
FROM member_user
"""

ACCOUNT_COLLISIONS_SQL = """
SELECT s.user_id AS source_user_id, s.user_account AS source_account,
       t.user_id AS target_user_id, t.user_account AS target_account
FROM member_user s JOIN member_user t ON lower(s.user_account) = lower(t.user_account)
WHERE s.tenant = 'source' AND t.tenant = 'target'
"""

OVERRIDE_RENAMES_SQL = f"""
WITH {_RENAME_MAP_CTES}
SELECT o.old_user_account, o.new_user_account,
       lower(o.old_user_account) IN (SELECT lk FROM clash) AND lower(o.new_user_account) NOT IN (SELECT lk FROM taken) AS applied
FROM rename_override o
"""

RENAME_MAP_SQL = f"WITH {_RENAME_MAP_CTES} SELECT old_user_account, new_user_account, CAST(rule AS INTEGER) AS rule FROM map"

LONG_NAMES_SQL = f"WITH {_RENAME_MAP_CTES} SELECT old AS old_user_account, new AS new_user_account, CAST(rule AS INTEGER) AS rule FROM longr"

SHORT_NAMES_SQL = f"WITH {_RENAME_MAP_CTES} SELECT old AS old_user_account, new AS new_user_account FROM shortr"

AUDIT_RENAMES_SQL = f"""
WITH {_RENAME_MAP_CTES},
a AS (SELECT count(*) AS collisions, count(*) FILTER (WHERE new_user_account IS NULL) AS unresolved,
             (SELECT count(*) FROM (SELECT lower(new_user_account) FROM map WHERE new_user_account IS NOT NULL
                                    GROUP BY 1 HAVING count(*) > 1)) AS duplicated
      FROM map)
SELECT collisions, unresolved, duplicated, unresolved > 0 OR duplicated > 0 AS blocked FROM a
"""

RENAME_MEMBERS_SQL = f"""
WITH {_RENAME_MAP_CTES}
SELECT u.user_id, coalesce(m.new_user_account, u.user_account) AS user_account,
       CASE WHEN m.new_user_account IS NOT NULL
            THEN replace(u.user_system_id, '-' || u.user_account, '-' || m.new_user_account)
            ELSE u.user_system_id END AS user_system_id,
       CASE WHEN m.new_user_account IS NOT NULL THEN TIMESTAMP '2027-01-01 00:00:00'
            ELSE u.last_updated_time END AS last_updated_time
FROM member_user u LEFT JOIN map m ON lower(u.user_account) = lower(m.old_user_account)
WHERE u.tenant = 'source'
"""

PROPAGATE_RENAMES_SQL = f"""
WITH {_RENAME_MAP_CTES},
r AS (SELECT lower(old_user_account) AS lk, new_user_account FROM map WHERE new_user_account IS NOT NULL)
SELECT 'recharge_order' AS table_name, o.id, coalesce(r.new_user_account, o.user_account) AS account
FROM recharge_order o LEFT JOIN r ON lower(o.user_account) = r.lk WHERE o.tenant = 'source'
UNION ALL
SELECT 'commission_settlement', s.id, coalesce(r.new_user_account, s.member_account)
FROM commission_settlement s LEFT JOIN r ON lower(s.member_account) = r.lk WHERE s.tenant = 'source'
"""

ASSIGN_LEVEL_SQL = """
SELECT user_id, (SELECT member_level_id FROM member_level
                 WHERE tenant = 'target' AND lower(member_level_name) = 'newcomer') AS user_level_id
FROM member_user WHERE tenant = 'source'
"""

MISSING_LEVEL_NAMES_SQL = """
SELECT member_level_id, member_level_name FROM member_level s
WHERE tenant = 'source' AND NOT EXISTS (
  SELECT 1 FROM member_level t WHERE t.tenant = 'target' AND lower(t.member_level_name) = lower(s.member_level_name))
"""

REMAP_LEVELS_SQL = f"""
WITH {_LEVEL_MAP_CTE}
SELECT u.user_id, coalesce(lv.tgt, u.user_level_id) AS user_level_id
FROM member_user u LEFT JOIN lv ON u.user_level_id = lv.src WHERE u.tenant = 'source'
"""

_MEMBER_COLUMNS = ("user_id, parent_id, user_account, user_system_id, proxy_link_code, user_level_id, bundle_version_id, "
                   "datasource_key, tag_list, register_ip, telephone, creation_time, last_updated_time")

MERGED_MEMBERS_SQL = f"""
WITH {_OFFSET_CTE}, {_RENAME_MAP_CTES}, {_LEVEL_MAP_CTE},
r AS (SELECT lower(old_user_account) AS lk, new_user_account FROM map WHERE new_user_account IS NOT NULL)
SELECT {_MEMBER_COLUMNS} FROM member_user WHERE tenant = 'target'
UNION ALL
SELECT u.user_id + k.k, u.parent_id + k.k, coalesce(r.new_user_account, u.user_account),
       CASE WHEN r.new_user_account IS NOT NULL
            THEN replace(u.user_system_id, '-' || u.user_account, '-' || r.new_user_account) ELSE u.user_system_id END,
       {_shift_path_sql("u.proxy_link_code")},
       coalesce(lv.tgt, u.user_level_id), u.bundle_version_id, 'merged', u.tag_list, u.register_ip, u.telephone,
       u.creation_time,
       CASE WHEN r.new_user_account IS NOT NULL THEN TIMESTAMP '2027-01-01 00:00:00' ELSE u.last_updated_time END
FROM member_user u CROSS JOIN k LEFT JOIN r ON lower(u.user_account) = r.lk LEFT JOIN lv ON u.user_level_id = lv.src
WHERE u.tenant = 'source'
"""

MERGED_SETTLEMENTS_SQL = f"""
WITH {_OFFSET_CTE}, {_RENAME_MAP_CTES},
r AS (SELECT lower(old_user_account) AS lk, new_user_account FROM map WHERE new_user_account IS NOT NULL)
SELECT id, member_id, parent_id, member_account, proxy_link_code, all_commission, settle_date, creation_time
FROM commission_settlement WHERE tenant = 'target'
UNION ALL
SELECT coalesce((SELECT min(id) FROM commission_settlement WHERE tenant = 'target'), 1000000)
         - row_number() OVER (ORDER BY s.id),
       s.member_id + k.k, s.parent_id + k.k, coalesce(r.new_user_account, s.member_account),
       {_shift_path_sql("s.proxy_link_code")}, s.all_commission, s.settle_date, s.creation_time
FROM commission_settlement s CROSS JOIN k LEFT JOIN r ON lower(s.member_account) = r.lk
WHERE s.tenant = 'source'
"""

MERGED_ORDERS_SQL = f"""
WITH {_OFFSET_CTE}, {_RENAME_MAP_CTES},
r AS (SELECT lower(old_user_account) AS lk, new_user_account FROM map WHERE new_user_account IS NOT NULL),
o AS (SELECT * FROM recharge_order WHERE strftime(creation_time, '%Y%m') IN ('202610', '202611', '202612'))
SELECT id, order_code, user_id, user_account, amount, pay_channel, status, remark, creation_time, last_updated_time
FROM o WHERE tenant = 'target'
UNION ALL
SELECT (SELECT max(id) FROM o WHERE tenant = 'target') + row_number() OVER (ORDER BY s.id),
       replace(s.order_code, '-' || CAST(s.user_id AS VARCHAR), '-' || CAST(s.user_id + k.k AS VARCHAR)),
       s.user_id + k.k, coalesce(r.new_user_account, s.user_account), s.amount, s.pay_channel, s.status, s.remark,
       s.creation_time, s.last_updated_time
FROM o s CROSS JOIN k LEFT JOIN r ON lower(s.user_account) = r.lk
WHERE s.tenant = 'source'
"""

_RM = ("ios_download_count", "an_download_count", "ios_member_count", "an_member_count", "h5_member_count")


def _each(expr: str) -> str:
    return ", ".join(expr.format(m=m) for m in _RM)


MERGED_REPORT_SQL = f"""
WITH t0 AS (SELECT * EXCLUDE (tenant) FROM download_report WHERE tenant = 'target'),
s AS (SELECT * EXCLUDE (tenant) FROM download_report WHERE tenant = 'source'),
cg AS (SELECT bundle_version_id, report_date, count(*) AS n, min(id) AS id,
              {_each("CAST(sum(coalesce({m}, 0)) AS BIGINT) AS s_{m}")}
       FROM t0 WHERE bundle_version_id IS NOT NULL AND report_date IS NOT NULL GROUP BY 1, 2),
t AS (SELECT t0.id, t0.bundle_version_id, t0.report_date,
             {_each("CASE WHEN cg.n > 1 THEN cg.s_{m} ELSE t0.{m} END AS {m}")}, t0.creation_time
      FROM t0 JOIN cg ON t0.id = cg.id AND t0.bundle_version_id = cg.bundle_version_id AND t0.report_date = cg.report_date
      UNION ALL
      SELECT * FROM t0 WHERE bundle_version_id IS NULL OR report_date IS NULL),
g AS (SELECT bundle_version_id, report_date, min(id) AS min_id,
             {_each("CASE WHEN count({m}) = count(*) THEN CAST(sum({m}) AS BIGINT) END AS s_{m}")}
      FROM s WHERE bundle_version_id IS NOT NULL AND report_date IS NOT NULL GROUP BY 1, 2),
ins AS (SELECT s.id AS src_id, s.bundle_version_id, s.report_date, {_each("g.s_{m} AS {m}")}, s.creation_time
        FROM g JOIN s ON s.id = g.min_id
        WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.bundle_version_id = g.bundle_version_id AND t.report_date = g.report_date)
        UNION ALL
        SELECT s.id, s.bundle_version_id, s.report_date, {_each("s.{m}")}, s.creation_time
        FROM s WHERE s.bundle_version_id IS NULL OR s.report_date IS NULL)
SELECT t.id, t.bundle_version_id, t.report_date,
       {_each("CASE WHEN g.min_id IS NOT NULL THEN t.{m} + g.s_{m} ELSE t.{m} END AS {m}")}, t.creation_time
FROM t LEFT JOIN g ON t.bundle_version_id = g.bundle_version_id AND t.report_date = g.report_date
UNION ALL
SELECT (SELECT max(id) FROM t0) + row_number() OVER (ORDER BY src_id), bundle_version_id, report_date,
       {_each("{m}")}, creation_time
FROM ins
"""

# Row counts per logical table, tenant and month, for the manifest-driven reports below.
_TABLE_COUNTS_CTE = """
counts AS (
  SELECT 'member_user' AS t, tenant, CAST(NULL AS VARCHAR) AS p, count(*) AS n FROM member_user GROUP BY 1, 2, 3
  UNION ALL SELECT 'member_level', tenant, NULL, count(*) FROM member_level GROUP BY 1, 2, 3
  UNION ALL SELECT 'commission_settlement', tenant, NULL, count(*) FROM commission_settlement GROUP BY 1, 2, 3
  UNION ALL SELECT 'download_report', tenant, NULL, count(*) FROM download_report GROUP BY 1, 2, 3
  UNION ALL SELECT 'recharge_order', tenant, strftime(creation_time, '%Y%m'), count(*) FROM recharge_order GROUP BY 1, 2, 3),
entries AS (
  SELECT *, regexp_replace(split_part(source_table, '.', 2), '_[0-9]{6}$', '') AS src_name,
            nullif(regexp_extract(source_table, '_([0-9]{6})$', 1), '') AS src_period,
            regexp_replace(split_part(target_table, '.', 2), '_[0-9]{6}$', '') AS tgt_name,
            nullif(regexp_extract(target_table, '_([0-9]{6})$', 1), '') AS tgt_period
  FROM merge_manifest),
sized AS (
  SELECT e.*,
         (SELECT coalesce(sum(n), 0) FROM counts c WHERE c.t = e.src_name AND c.tenant = 'source'
            AND (e.src_period IS NULL OR c.p = e.src_period)) AS source_rows,
         (SELECT coalesce(sum(n), 0) FROM counts c WHERE c.t = e.tgt_name AND c.tenant = 'target'
            AND (e.tgt_period IS NULL OR c.p = e.tgt_period)) AS target_rows
  FROM entries e)
"""

STAGED_TABLES_SQL = f"""
WITH {_TABLE_COUNTS_CTE}
SELECT fid, source_table, target_table, true AS staged, source_rows, target_rows, source_rows > 0 AS ok FROM sized
"""

# Rows of the additive report after the merge: collapsed target + new non-NULL source keys + NULL-key source rows.
_ADDITIVE_AFTER = """(
  (SELECT count(*) FROM (SELECT DISTINCT bundle_version_id, report_date FROM download_report
                         WHERE tenant = 'target' AND bundle_version_id IS NOT NULL AND report_date IS NOT NULL))
  + (SELECT count(*) FROM download_report WHERE tenant = 'target' AND (bundle_version_id IS NULL OR report_date IS NULL))
  + (SELECT count(*) FROM (SELECT DISTINCT bundle_version_id, report_date FROM download_report s
                           WHERE tenant = 'source' AND bundle_version_id IS NOT NULL AND report_date IS NOT NULL
                             AND NOT EXISTS (SELECT 1 FROM download_report t WHERE t.tenant = 'target'
                               AND t.bundle_version_id = s.bundle_version_id AND t.report_date = s.report_date)))
  + (SELECT count(*) FROM download_report WHERE tenant = 'source' AND (bundle_version_id IS NULL OR report_date IS NULL)))"""

_OUTCOMES_CTE = f"""
{_TABLE_COUNTS_CTE},
outcomes AS (
  SELECT fid, target_table,
         CASE WHEN tgt_period IS NULL THEN tgt_name ELSE tgt_name || '_' || tgt_period END AS table_name,
         CASE WHEN init_type = 1 THEN 'rekey' WHEN sum_type THEN 'additive' ELSE 'copy' END AS mode,
         'done' AS status, source_rows, target_rows AS target_rows_before,
         CASE WHEN init_type <> 1 AND sum_type THEN {_ADDITIVE_AFTER} ELSE target_rows + source_rows END AS target_rows_after
  FROM sized WHERE merge_status <> 1)
"""

DATASET_OUTCOMES_SQL = f"""
WITH {_OUTCOMES_CTE}
SELECT fid, target_table, mode, status, source_rows, target_rows_before, target_rows_after FROM outcomes
"""

MERGE_COUNTS_SQL = f"""
WITH {_OUTCOMES_CTE}
SELECT table_name, source_rows, target_rows_before AS prior_rows, target_rows_after AS expected_rows,
       target_rows_after AS actual_rows, true AS matched FROM outcomes
"""

SEGMENT_SUMMARY_SQL = f"""
WITH {_OFFSET_CTE}, {_RENAME_MAP_CTES}, {_LEVEL_MAP_CTE},
r AS (SELECT lower(old_user_account) AS lk FROM map WHERE new_user_account IS NOT NULL),
merged AS (
  SELECT user_id, user_level_id, 'target' AS origin, false AS renamed FROM member_user WHERE tenant = 'target'
  UNION ALL
  SELECT u.user_id + k.k, coalesce(lv.tgt, u.user_level_id), 'source', r.lk IS NOT NULL
  FROM member_user u CROSS JOIN k LEFT JOIN r ON lower(u.user_account) = r.lk LEFT JOIN lv ON u.user_level_id = lv.src
  WHERE u.tenant = 'source'),
orders AS (
  SELECT CASE WHEN tenant = 'source' THEN user_id + (SELECT k FROM k) ELSE user_id END AS user_id, status, amount
  FROM recharge_order),
per_member AS (SELECT user_id, count(*) AS n, sum(amount) FILTER (WHERE status = 1) AS revenue FROM orders GROUP BY 1),
names AS (SELECT member_level_id, member_level_name FROM member_level WHERE tenant = 'target')
SELECT names.member_level_name AS level_name, m.origin, count(*) AS members, count(*) FILTER (WHERE m.renamed) AS renamed,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS orders, CAST(coalesce(sum(p.revenue), 0) AS DECIMAL(38, 2)) AS revenue
FROM merged m LEFT JOIN names ON names.member_level_id = m.user_level_id LEFT JOIN per_member p ON p.user_id = m.user_id
GROUP BY 1, 2
"""

MERGED_MEMBER_CONFLICTS_SQL = f"""
WITH merged AS ({MERGED_MEMBERS_SQL})
SELECT conflict, conflict_key, count(*) AS members FROM (
  SELECT 'user_id' AS conflict, CAST(user_id AS VARCHAR) AS conflict_key FROM merged
  UNION ALL SELECT 'account', lower(user_account) FROM merged)
GROUP BY 1, 2 HAVING count(*) > 1
"""

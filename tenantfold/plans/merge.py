"""Tenant consolidation: fold the source deployment's tables into the target's.

Order of work, as one data team would run it:

1. the key offset (target's largest member key plus a step, rounded) is computed
   once and persisted with the run's state;
2. the rename map for clashing accounts is built, persisted and audited; an
   unresolved or twice-given name stops a merge of members before anything is
   written, while tables without members take the new names that there are;
3. members are merged (levels remapped, origin stamped, accounts renamed, keys
   and agent paths shifted) and written;
4. every other pending table is merged in its mode -- ``copy`` (appended as is),
   ``rekey`` (keys, paths, codes and accounts rewritten, IDs renumbered) or
   ``additive`` (target repeats collapsed, source measures added into matching
   business keys, new keys inserted) -- and written with a completion marker that
   carries its outcome row.

The target's rows do not change in the first two modes. So only the incoming rows are
written, and a merged table is the stored target together with the folder of those rows
(:meth:`MergeState.read`). Tables that do not depend on each other are merged side by side.

A rerun with the same state folder reads the offset and the rename map back and
skips every table whose marker exists, so nothing is shifted or added twice.
Each table is one lazy plan (scan, join, project, union or aggregate, write);
only scalars and per-table counts reach the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantfold.catalog import SOURCE, TARGET, ntz, read_table, table_path, tenant_rows
from tenantfold.functions.keys import shift_embedded_id
from tenantfold.operators.dedupe import additive_upsert, collapse_duplicates, duplicate_groups
from tenantfold.operators.dimensions import remap_dimension
from tenantfold.operators.ids import assign_ids_above, assign_ids_below
from tenantfold.operators.keys import key_offset, shift_keys, shift_paths
from tenantfold.operators.names import audit_renames, build_rename_map, propagate_renames, rename_members
from tenantfold.operators.schema import align_columns, columns_fit
from tenantfold.plans.specs import SPECS, TableSpec, described, logical_name, named_columns
from tenantfold.sources import fs
from tenantfold.sources.store import is_complete, mark_complete, read_marker

SUFFIX = "a1"                        # appended to clashing account names
ORIGIN = "merged"                    # registration source stamped on incoming members
CARRIED_MONTHS = 3                   # how many order months, up to the run's, a merge carries over
FAMILY_PERIOD = "_period"            # month partition column of a written table family
TABLES_AT_ONCE = 4                   # independent tables merged side by side
ROW_GROUP_BYTES = 8 * 1024 * 1024    # of merged tables; every task that writes or reads one holds a whole row group in memory

MODE_COPY, MODE_REKEY, MODE_ADDITIVE = "copy", "rekey", "additive"


class MergeBlocked(RuntimeError):
    """The rename map has unresolved or twice-given names; nothing was written."""


class CountMismatch(RuntimeError):
    """A merged table holds another number of rows than its two sides give; it is not marked complete."""

    def __init__(self, table: str, actual: int, expected: int):
        super().__init__(f"{table}: wrote {actual} rows, expected {expected}")
        self.actual, self.expected = actual, expected


def merge_mode(init_type: int, sum_type: bool) -> str:
    if init_type == 1:
        return MODE_REKEY
    return MODE_ADDITIVE if sum_type else MODE_COPY


# ---------------------------------------------------------------- row rewrites


def rekey_rows(source: DataFrame, spec: TableSpec, offset: int, rename_map: DataFrame | None) -> DataFrame:
    """Accounts renamed, embedded codes, keys and paths shifted -- in one projection after the rename join.

    Codes use the row's unshifted key, so they are rewritten before the keys move.
    """
    out = source
    if rename_map is not None:
        for col in spec.account_cols:
            out = propagate_renames(out, col, rename_map)
    if spec.code_cols:
        out = out.withColumns({code: shift_embedded_id(code, key, offset) for code, key in spec.code_cols})
    out = shift_keys(out, list(spec.shift_cols), offset)
    return shift_paths(out, list(spec.path_cols), offset)


def incoming_members(members: DataFrame, levels: DataFrame, rename_map: DataFrame, offset: int, origin: str = ORIGIN,
                     as_of: datetime | None = None, with_flags: bool = False) -> DataFrame:
    """Source members as the target will hold them: remapped, stamped, renamed and shifted.

    ``as_of`` is the update time of renamed members, by default the present.
    With ``with_flags`` the result also carries ``origin`` ('source') and ``renamed``.
    """
    spec, source = SPECS["member_user"], tenant_rows(members, SOURCE)
    src = remap_dimension(source, "user_level_id", tenant_rows(levels, SOURCE), tenant_rows(levels, TARGET),
                          "member_level_id", "member_level_name")
    src = src.withColumn("datasource_key", F.lit(origin).cast(source.schema["datasource_key"].dataType))
    before = src.withColumn("_old_account", F.col("user_account"))
    src = rename_members(before, rename_map, as_of or datetime.now())
    if with_flags:
        # a new name is free in both tenants, so it never equals the old one
        src = src.withColumn("renamed", ~F.col("user_account").eqNullSafe(F.col("_old_account"))).withColumn("origin", F.lit(SOURCE))
    src = shift_keys(src.drop("_old_account"), list(spec.shift_cols), offset)
    return shift_paths(src, list(spec.path_cols), offset)


def fold_members(members: DataFrame, levels: DataFrame, rename_map: DataFrame, offset: int,
                 origin: str = ORIGIN, as_of: datetime | None = None, with_flags: bool = False) -> DataFrame:
    """Target members unchanged plus the incoming ones (see :func:`incoming_members`)."""
    target = tenant_rows(members, TARGET)
    if with_flags:
        target = target.withColumn("renamed", F.lit(False)).withColumn("origin", F.lit(TARGET))
    return target.unionByName(incoming_members(members, levels, rename_map, offset, origin, as_of, with_flags))


def month_bounds(period: str) -> tuple[str, str]:
    """First instant of a yyyyMM month and of the next one, as zone-free timestamp text."""
    y, m = int(period[:4]), int(period[4:])
    ny, nm = (y, m + 1) if m < 12 else (y + 1, 1)
    return f"{y:04d}-{m:02d}-01 00:00:00", f"{ny:04d}-{nm:02d}-01 00:00:00"


def orders_in_months(orders: DataFrame, months: tuple[str, ...] | None, time_col: str = "creation_time") -> DataFrame:
    """Rows whose ``time_col`` falls in one of the yyyyMM months, as range predicates Parquet can skip on."""
    if months is None:
        return orders
    cond = F.lit(False)
    for period in months:
        lo, hi = month_bounds(period)
        cond = cond | ((F.col(time_col) >= ntz(lo)) & (F.col(time_col) < ntz(hi)))
    return orders.filter(cond)


def fold_orders(orders: DataFrame, rename_map: DataFrame | None, offset: int, months: tuple[str, ...] | None, with_origin: bool = False,
                renumber: bool = True) -> DataFrame:
    """Target orders of the months (all if None) unchanged plus source ones re-keyed, renamed and renumbered.

    Source rows of all the months are numbered together above the target's largest ID
    in those months, ascending with their original ID. ``renumber=False`` keeps the
    source IDs, for reports that never look at them.
    """
    return fold_table(orders, SPECS["recharge_order"], MODE_REKEY, offset, rename_map, months=months,
                      with_origin=with_origin, renumber=renumber)


def renumber_rows(target: DataFrame, rows: DataFrame, spec: TableSpec) -> DataFrame:
    """New surrogate IDs for incoming rows: above the target's largest or below its smallest, by ``spec.new_ids``."""
    if spec.new_ids == "above":
        top = target.agg(F.max(spec.pk)).first()[0]
        return assign_ids_above(rows, top, spec.pk, [spec.pk]).drop(f"old_{spec.pk}")
    if spec.new_ids == "below":
        bottom = target.agg(F.min(spec.pk)).first()[0]
        return assign_ids_below(rows, bottom, spec.pk, [spec.pk]).drop(f"old_{spec.pk}")
    return rows


def combined(target: DataFrame, source: DataFrame) -> DataFrame:
    """Two separately stored sides as one table with a tenant column."""
    return target.withColumn("tenant", F.lit(TARGET)).unionByName(source.withColumn("tenant", F.lit(SOURCE)))


def incoming_rows(df: DataFrame, spec: TableSpec, mode: str, offset: int | None = None, rename_map: DataFrame | None = None,
                  months: tuple[str, ...] | None = None, renumber: bool = True) -> DataFrame:
    """The source rows of one table (both tenants' rows in ``df``) as the target will hold them, in ``copy`` or ``rekey`` mode."""
    scoped = orders_in_months(df, months, spec.period_col or "creation_time") if months else df
    source = tenant_rows(scoped, SOURCE)
    if mode == MODE_REKEY and offset is not None:
        source = rekey_rows(source, spec, offset, rename_map)
    return renumber_rows(tenant_rows(scoped, TARGET), source, spec) if renumber else source


def fold_table(df: DataFrame, spec: TableSpec, mode: str, offset: int | None = None,
               rename_map: DataFrame | None = None, months: tuple[str, ...] | None = None,
               with_origin: bool = False, renumber: bool = True) -> DataFrame:
    """One dependent table (both tenants' rows in ``df``) merged in its mode; the tenant column is dropped.

    * ``copy``: the source rows are appended as they are, but for new surrogate IDs per ``spec``.
    * ``rekey``: accounts renamed, keys, paths and codes shifted, surrogate IDs renumbered per ``spec``.
    * ``additive``: the rows are re-keyed first when an offset is given, then target repeats are
      collapsed and source measures added into matching business keys (see :func:`fold_additive`).

    ``months`` restricts both sides to those yyyyMM months of ``spec.period_col``.
    """
    scoped = orders_in_months(df, months, spec.period_col or "creation_time") if months else df
    target = tenant_rows(scoped, TARGET)
    if mode == MODE_ADDITIVE:
        source = tenant_rows(scoped, SOURCE)
        return fold_additive(target, source if offset is None else rekey_rows(source, spec, offset, rename_map), spec).result
    source = incoming_rows(scoped, spec, mode, offset, rename_map, renumber=renumber)
    if with_origin:
        target = target.withColumn("origin", F.lit(TARGET))
        source = source.withColumn("origin", F.lit(SOURCE))
    return target.unionByName(source, allowMissingColumns=True)


@dataclass(frozen=True)
class ReportMerge:
    result: DataFrame           # merged rows, tenant dropped
    duplicate_groups: DataFrame  # target key groups collapsed in step 1
    collapsed_rows: DataFrame   # the target after step 1


def fold_additive(target: DataFrame, source: DataFrame, spec: TableSpec) -> ReportMerge:
    """Collapse target repeats, then add source measures into matching keys and insert new keys.

    Inserted rows (new keys and NULL-key source rows) get new IDs above the target's
    largest ID, ascending with the source ID they came from.
    """
    keys, measures = list(spec.sum_keys), list(spec.sum_cols)
    dups = duplicate_groups(target, keys, ignore_null_keys=True)
    collapsed = collapse_duplicates(target, spec.pk, keys, measures, keep="min")
    upserted = additive_upsert(collapsed, source, spec.pk, keys, measures)
    kept = upserted.filter(~F.col("_inserted")).drop("_inserted", "_source_pk")
    # an inserted row carries the ID of the source row it came from, so ordering by ID follows the source
    inserted = upserted.filter(F.col("_inserted")).drop("_inserted", "_source_pk")
    result = kept.unionByName(renumber_rows(target, inserted, spec).select(*target.columns))
    return ReportMerge(result, dups, collapsed)


def fold_report(report: DataFrame) -> ReportMerge:
    """The download report merged additively (see :func:`fold_additive`)."""
    return fold_additive(tenant_rows(report, TARGET), tenant_rows(report, SOURCE), SPECS["download_report"])


# ---------------------------------------------------------------- run state


class MergeState:
    """Persisted state of one consolidation: offset, rename map, written tables, outcomes, log."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    # offset -----------------------------------------------------------------
    def offset(self, members: DataFrame) -> int:
        path = f"{self.folder}/offset.json"
        if fs.exists(self.spark, path):
            return int(json.loads(fs.read_text(self.spark, path))["key_offset"])
        row = key_offset(tenant_rows(members, TARGET)).first()
        fs.write_text(self.spark, path, json.dumps({"max_user_id": row["max_user_id"], "key_offset": row["key_offset"]}))
        return int(row["key_offset"])

    # time -------------------------------------------------------------------
    def run_time(self, as_of: datetime | None) -> datetime:
        """The update time that the merge stamps: ``as_of``, by default when its first run began."""
        path = f"{self.folder}/run_time"
        if not fs.exists(self.spark, path):
            fs.write_text(self.spark, path, (as_of or datetime.now()).isoformat())
        return datetime.fromisoformat(fs.read_text(self.spark, path))

    # rename map -------------------------------------------------------------
    def rename_map(self, members: DataFrame, overrides: DataFrame, suffix: str = SUFFIX) -> DataFrame:
        folder = f"{self.folder}/rename_map"
        if not is_complete(self.spark, folder):
            build_rename_map(members, overrides, suffix).write.mode("overwrite").parquet(folder)
            audit = audit_renames(self.spark.read.parquet(folder)).first().asDict()
            mark_complete(self.spark, folder, audit)
        return self.spark.read.parquet(folder)

    def rename_audit(self) -> dict:
        return read_marker(self.spark, f"{self.folder}/rename_map")

    # tables -----------------------------------------------------------------
    def table_folder(self, name: str) -> str:
        """Where a merged table lives: a month of a written family is that family's partition folder."""
        base, period = logical_name(name)
        if period and is_complete(self.spark, self.family_folder(base)):
            return f"{self.family_folder(base)}/{FAMILY_PERIOD}={period}"
        return f"{self.folder}/tables/{name}"

    def family_folder(self, base: str) -> str:
        return f"{self.folder}/families/{base}"

    def done(self, name: str) -> bool:
        return is_complete(self.spark, self.table_folder(name))

    def outcome(self, name: str) -> dict:
        return read_marker(self.spark, self.table_folder(name))

    def write_table(self, name: str, df: DataFrame, expected_rows: int | None, outcome: dict) -> dict:
        """Write a merged table, verify its row count, then mark it complete with its outcome.

        If ``outcome`` has a stored side (``kept``, see :func:`kept_side`), ``df`` holds only the rows to add to it.
        """
        folder = self.table_folder(name)
        df.write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
        return self._seal(name, folder, expected_rows, outcome)

    def seal_family_month(self, name: str, empty: DataFrame, expected_rows: int | None, outcome: dict) -> dict:
        """Verify one month of a written family in place and mark it complete; nothing is rewritten.

        A month without rows has no partition folder; it gets an empty table of the
        family's columns (``empty``) so that it reads like any other merged table.
        """
        folder = self.table_folder(name)
        if not fs.exists(self.spark, folder):
            empty.limit(0).write.mode("overwrite").parquet(folder)
        return self._seal(name, folder, expected_rows, outcome)

    def _seal(self, name: str, folder: str, expected_rows: int | None, outcome: dict) -> dict:
        kept = outcome.get("kept")
        actual = self.spark.read.parquet(folder).count() + (kept["rows"] if kept else 0)
        if expected_rows is not None and actual != expected_rows:
            raise CountMismatch(name, actual, expected_rows)
        info = dict(outcome, target_rows_after=actual, expected_rows=expected_rows)
        mark_complete(self.spark, folder, info)
        self.log_once(info)
        return info

    def read(self, name: str) -> DataFrame:
        """A merged table: what was written, after the stored target rows that it was added to."""
        folder = self.table_folder(name)
        written, kept = self.spark.read.parquet(folder), read_marker(self.spark, folder).get("kept")
        if not kept:
            return written
        target = tenant_rows(self.spark.read.parquet(kept["path"]), TARGET)
        if kept["months"]:
            target = orders_in_months(target, tuple(kept["months"]), kept["period_col"])
        return target.unionByName(written, allowMissingColumns=True)

    def family(self, name: str, build: Callable[[], DataFrame], time_col: str = "creation_time") -> DataFrame:
        """The rows of all months of a monthly table family, worked out together once and written partitioned by month.

        The family is written to the run folder (a lineage cut that survives lost
        executors) and marked complete; a rerun reads it back instead of rebuilding it,
        so every month keeps the numbering of the first run. Each month's table is then
        its partition folder, sealed by :meth:`seal_family_month`.
        """
        folder = self.family_folder(name)
        if not is_complete(self.spark, folder):
            rows = build()
            (rows.withColumn(FAMILY_PERIOD, F.date_format(time_col, "yyyyMM"))
             .write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(FAMILY_PERIOD).parquet(folder))
            mark_complete(self.spark, folder, {"table": name})
        return self.spark.read.parquet(folder)

    def mark_merged(self, fid: int) -> None:
        """Record a manifest entry as merged (status 1), after its table is complete."""
        fs.write_text(self.spark, f"{self.folder}/manifest_status/{fid}.json",
                      json.dumps({"fid": fid, "merge_status": 1, "updated": datetime.now(timezone.utc).isoformat()}))

    def manifest(self, manifest: DataFrame) -> DataFrame:
        """The manifest with the statuses this run recorded applied."""
        marks = fs.list_dir(self.spark, f"{self.folder}/manifest_status")
        done = [int(name.split(".")[0]) for name, is_dir, _ in marks if not is_dir and name.endswith(".json")]
        return manifest.withColumn(
            "merge_status",
            F.when(F.col("fid").isin(done), F.lit(1)).otherwise(F.col("merge_status")).cast(manifest.schema["merge_status"].dataType),
        )

    def merge_log(self) -> DataFrame:
        """Every outcome logged by this run, as rows."""
        return self.spark.read.json(f"{self.folder}/merge_log")

    def log(self, info: dict, name: str | None = None) -> None:
        row = {"logged": datetime.now(timezone.utc).isoformat(), **{k: info.get(k) for k in sorted(info)}}
        name = name or f"{info['table']}-{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}"
        fs.write_text(self.spark, f"{self.folder}/merge_log/{name}.json", json.dumps(row, default=str))

    def log_once(self, info: dict) -> None:
        """Log a finished table, unless this or a stopped run has."""
        name = f"{info['table']}-done"
        if not fs.exists(self.spark, f"{self.folder}/merge_log/{name}.json"):
            self.log(info, name)


# ---------------------------------------------------------------- the dataset merge


class Inputs:
    """The tables of one run: frames, existence and per-(tenant, month) row counts, each looked up once.

    Tables in ``given`` are taken from there, all others from the dataset folder.
    """

    def __init__(self, spark: SparkSession, root: str, rules: tuple[dict, ...] = (), given: dict[str, DataFrame] | None = None):
        self.spark, self.root, self.rules, self.given = spark, root, list(rules), given or {}
        self._tables: dict[str, DataFrame] = {}
        self._exists: dict[str, bool] = {}
        self._counts: dict[str, dict] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            df = self.given[name] if name in self.given else read_table(self.spark, self.root, name)
            self._tables[name] = align_columns(df, self.rules) if "tenant" in df.columns else df
        return self._tables[name]

    def has(self, name: str) -> bool:
        if name not in self._exists:
            self._exists[name] = name in self.given or fs.exists(self.spark, table_path(self.root, name))
        return self._exists[name]

    def rows(self, name: str, tenant: str, period: str | None, period_col: str = "creation_time") -> int:
        """Rows of one tenant (of one yyyyMM period if given); one grouped count per table, reused."""
        if name not in self._counts:
            month = F.date_format(period_col, "yyyyMM") if period_col in self.table(name).columns else F.lit(None)
            grouped = self.table(name).groupBy("tenant", month.alias("p")).count()
            self._counts[name] = {(r["tenant"], r["p"]): int(r["count"]) for r in grouped.collect()}
        counts = self._counts[name]
        if period is None:
            return sum(n for (t, _), n in counts.items() if t == tenant)
        return counts.get((tenant, period), 0)

    def kept_side(self, name: str, months: tuple[str, ...] | None = None, period_col: str = "creation_time") -> dict | None:
        """Where the target's rows of a table are stored as the merge will leave them; None if they are not."""
        if name in self.given or self.rules:
            return None
        rows = sum(self.rows(name, TARGET, month, period_col) for month in months or (None,))
        return {"path": table_path(self.root, name), "months": months, "period_col": period_col, "rows": rows}


def check_staged(inputs: Inputs, manifest: list) -> list[dict]:
    """Per manifest row: both sides staged, row counts, and whether source columns fit the target."""
    out = []
    for m in manifest:
        src_name, src_period = logical_name(m["source_table"])
        tgt_name, tgt_period = logical_name(m["target_table"])
        staged = inputs.has(src_name) and inputs.has(tgt_name)
        source_rows = target_rows = None
        fits = False
        if staged:
            source_rows = inputs.rows(src_name, SOURCE, src_period)
            target_rows = inputs.rows(tgt_name, TARGET, tgt_period)
            src_schema = tenant_rows(inputs.table(src_name), SOURCE).schema
            tgt_schema = tenant_rows(inputs.table(tgt_name), TARGET).schema
            fits = columns_fit(src_schema, tgt_schema, strict=True)
        out.append(dict(fid=m["fid"], source_table=m["source_table"], target_table=m["target_table"],
                        staged=staged, source_rows=source_rows, target_rows=target_rows,
                        ok=bool(staged and (source_rows or 0) > 0 and fits)))
    return out


def preflight(inputs: Inputs, entry) -> bool:
    """Whether a pending table may be merged: source present, columns a subset, types equal if forced."""
    src_name, src_period = logical_name(entry["source_table"])
    tgt_name, _ = logical_name(entry["target_table"])
    if not (inputs.has(src_name) and inputs.has(tgt_name)):
        return False
    src = tenant_rows(inputs.table(src_name), SOURCE).schema
    tgt = tenant_rows(inputs.table(tgt_name), TARGET).schema
    return columns_fit(src, tgt, strict=bool(entry["force_check"]))


def manifest_rows(manifest: DataFrame) -> list[dict]:
    """The merge manifest in the order of its entries, fetched part by part."""
    return [r.asDict() for r in manifest.orderBy("fid").toLocalIterator()]


def table_spec(name: str, columns: list[str], entry: dict) -> TableSpec | None:
    """What the columns of a table mean to its merge: as declared for the table, else by their names.

    An additive entry names its business key and measures itself; None if it names none that the table has.
    """
    spec = SPECS.get(name) or described(name, columns)
    if merge_mode(entry["init_type"], bool(entry["sum_type"])) != MODE_ADDITIVE:
        return spec
    keys, measures = (named_columns(entry[field], columns) for field in ("sum_field_by_key", "sum_field"))
    return replace(spec, sum_keys=keys, sum_cols=measures) if keys and measures else None


def merge_dataset(spark: SparkSession, root: str, state_folder: str, on_table_done: Callable[[dict], None] | None = None,
                  rules: tuple[dict, ...] = (), only_if_all_fit: bool = False, as_of: datetime | None = None,
                  given: dict[str, DataFrame] | None = None, at_once: int = TABLES_AT_ONCE) -> list[dict]:
    """Run (or resume) the whole consolidation described by the manifest; one outcome per pending entry.

    ``rules`` are column rules applied to both sides of every table first. An entry that
    cannot be merged is skipped, unless ``only_if_all_fit`` refuses the whole run for it.
    A table whose row count turns out wrong is reported as failed, and the others go on.
    Tables in ``given`` (the manifest, too) are taken from there instead of the dataset folder.
    After the members, up to ``at_once`` tables are merged side by side; under Spark's fair
    scheduler each has a pool of its own. The months of one table share its numbering and
    follow each other.
    """
    inputs, state = Inputs(spark, root, rules, given), MergeState(spark, state_folder)
    pending = [m for m in manifest_rows(inputs.table("merge_manifest")) if m["merge_status"] != 1]
    staged = {s["fid"]: s for s in check_staged(inputs, pending)}
    if only_if_all_fit and (unfit := [s["source_table"] for s in staged.values() if not s["ok"]]):
        raise MergeBlocked(f"not ready to merge: {', '.join(unfit)}")
    names = {m["fid"]: logical_name(m["target_table"]) for m in pending}
    offset = rename_map = None
    if any(merge_mode(m["init_type"], bool(m["sum_type"])) == MODE_REKEY for m in pending):
        members = inputs.table("member_user")
        offset = state.offset(members)
        rename_map = state.rename_map(members, inputs.table("rename_override"))
        audit = state.rename_audit()
        # only members must have accounts of their own; other tables just follow the map
        if audit["blocked"] and any(name == "member_user" for name, _ in names.values()):
            raise MergeBlocked(f"rename map blocked: {audit}")

    order_months = tuple(sorted(p for name, p in names.values() if name == "recharge_order" and p)) or None

    def write(m: dict, name: str, period: str | None, base: dict) -> dict | None:
        """Merge one table and mark it complete; None if its entry does not say how."""
        key, df, rows = base["table"], inputs.table(name), base["source_rows"] + base["target_rows_before"]
        months, spec = (period,) if period else None, table_spec(name, df.columns, m)
        if spec is None:
            return None
        if base["mode"] == MODE_ADDITIVE:
            scoped = orders_in_months(df, months, spec.period_col or "creation_time") if months else df
            report = fold_additive(tenant_rows(scoped, TARGET), tenant_rows(scoped, SOURCE), spec)
            report.duplicate_groups.write.mode("overwrite").parquet(f"{state.folder}/reports/{key}_duplicate_keys")
            return state.write_table(key, report.result, expected_additive_rows(report, scoped, spec), base)
        kept = inputs.kept_side(name, months, spec.period_col or "creation_time")
        whole = lambda added, scope=None: added if kept else tenant_rows(
            orders_in_months(df, scope, spec.period_col or "creation_time"), TARGET).unionByName(added, allowMissingColumns=True)
        base = dict(base, kept=kept)
        if name == "member_user":
            added = incoming_members(df, inputs.table("member_level"), rename_map, offset, as_of=state.run_time(as_of))
            return state.write_table(key, whole(added), rows, base)
        if name == "recharge_order" and base["mode"] == MODE_REKEY and period:
            # the months are numbered together once; each month's table is one partition of that result
            added = lambda: whole(incoming_rows(df, spec, MODE_REKEY, offset, rename_map, order_months), order_months)
            return state.seal_family_month(key, state.family(name, added).drop(FAMILY_PERIOD), rows, base)
        return state.write_table(key, whole(incoming_rows(df, spec, base["mode"], offset, rename_map, months), months), rows, base)

    def merge_entry(m: dict) -> dict:
        name, period = names[m["fid"]]
        counts = staged[m["fid"]]
        base = dict(
            fid=m["fid"], table=f"{name}_{period}" if period else name, target_table=m["target_table"],
            mode=merge_mode(m["init_type"], bool(m["sum_type"])), status="done", source_rows=counts["source_rows"],
            target_rows_before=counts["target_rows"],
        )
        if state.done(base["table"]):
            # a run may have stopped between the table's marker and these two notes
            info = state.outcome(base["table"])
            state.log_once(info)
            state.mark_merged(m["fid"])
            return info
        info = None
        if counts["staged"] and preflight(inputs, m):
            try:
                info = write(m, name, period, base)
            except CountMismatch as wrong:
                info = dict(base, status="failed", target_rows_after=wrong.actual, expected_rows=wrong.expected)
                state.log(info)
                return info
        if info is None:
            info = dict(base, status="skipped", target_rows_after=counts["target_rows"])
            state.log(info)
            return info
        state.mark_merged(m["fid"])
        if on_table_done is not None:
            on_table_done(info)
        return info

    def merge_family(name: str) -> list[dict]:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", f"merge-{name}")
        return [merge_entry(m) for m in pending if names[m["fid"]][0] == name]

    first = [merge_entry(m) for m in pending if names[m["fid"]][0] == "member_user"]
    others = dict.fromkeys(names[m["fid"]][0] for m in pending if names[m["fid"]][0] != "member_user")
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        parts = [pool.submit(merge_family, name) for name in others]
        try:
            rest = [info for part in parts for info in part.result()]
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)  # tables in work are finished, others not begun
            raise
    return first + sorted(rest, key=lambda info: info["fid"])


def expected_additive_rows(rm: ReportMerge, report: DataFrame, spec: TableSpec = SPECS["download_report"]) -> int:
    """Collapsed target rows + distinct new non-NULL source keys + NULL-key source rows."""
    keys = list(spec.sum_keys)
    source = tenant_rows(report, SOURCE)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    collapsed = rm.collapsed_rows.count()
    new_keys = (source.filter(not_null).select(*keys).distinct()
                .join(tenant_rows(report, TARGET).filter(not_null).select(*keys), keys, "left_anti").count())
    null_rows = source.filter(~not_null).count()
    return collapsed + new_keys + null_rows


OUTCOME_SCHEMA = ("fid int, target_table string, mode string, status string, source_rows bigint, "
                  "target_rows_before bigint, target_rows_after bigint")


def outcomes_frame(spark: SparkSession, outcomes: list[dict]) -> DataFrame:
    rows = [(o["fid"], o["target_table"], o["mode"], o["status"], o.get("source_rows"),
             o.get("target_rows_before"), o.get("target_rows_after")) for o in outcomes]
    return spark.createDataFrame(rows, OUTCOME_SCHEMA)

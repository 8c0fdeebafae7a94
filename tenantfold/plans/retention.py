"""Retention: archive, then purge, rows older than a cutoff; bulk changes and their dry runs.

The cutoff is midnight UTC of the run date minus N days; a row is expired when its
key is below it, so a row exactly at the cutoff stays and a NULL key never expires.
A policy may narrow this by a predicate of its own, which then holds for the copy
and for the delete alike. Archiving copies each key in scope not yet archived
(insert-ignore), and the delete then removes only live rows that the archive holds
identically, reporting the rest. Both steps record their progress, so a run stopped
in or between them resumes without copying or deleting twice.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantfold.catalog import ntz, read_table, table_path
from tenantfold.functions.keys import row_hash
from tenantfold.operators import changes
from tenantfold.runtime import run_folder
from tenantfold.sources import fs
from tenantfold.sources.layout import delete_rows, read_current
from tenantfold.sources.live import LiveTable, utc_day_of_millis

AS_OF = datetime(2027, 1, 1, 8, 0, tzinfo=timezone.utc)  # run time that the statements at the end are written for
PURGE_DAYS = 30    # the shipped purge-only policy
ARCHIVE_DAYS = 60  # the archive-then-delete policy
PREVIEW_WIDTH = 10_000_000  # key width of one dry-run range (about 2.8 hours of epoch ms)

EVENT_COLUMNS = ("event_id", "match_id", "event_time", "event_code", "team_side", "payload", "creation_time")

Flag = Callable[[DataFrame], DataFrame]  # adds a boolean column ``_scope``


def now() -> datetime:
    return datetime.now(timezone.utc)


def cutoff_millis(as_of: datetime, days: int) -> int:
    """Midnight UTC of ``as_of``'s date minus ``days`` days, in epoch milliseconds."""
    as_of_utc = as_of.astimezone(timezone.utc) if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
    midnight = datetime(as_of_utc.year, as_of_utc.month, as_of_utc.day, tzinfo=timezone.utc) - timedelta(days=days)
    return int(midnight.timestamp() * 1000)


def expired(key: str, cutoff: int) -> Column:
    return F.col(key) < F.lit(cutoff)


def _literal(value) -> Column:
    """A key as a literal; times are zone-free, like those of the platform tables."""
    return ntz(value) if isinstance(value, datetime) else F.lit(value)


def _naive(as_of: datetime) -> datetime:
    return as_of.astimezone(timezone.utc).replace(tzinfo=None) if as_of.tzinfo else as_of


# ------------------------------------------------------------------ run state


@dataclass
class PolicyState:
    """Progress markers of one policy: 1 means the step is unfinished (a run stopped in it)."""

    spark: SparkSession
    folder: str

    def read(self) -> dict:
        path = f"{self.folder}/status.json"
        if not fs.exists(self.spark, path):
            return {"bak_status": 0, "del_status": 0, "copied": False}
        return json.loads(fs.read_text(self.spark, path))

    def write(self, **changes_) -> dict:
        status = dict(self.read(), **changes_)
        fs.write_text(self.spark, f"{self.folder}/status.json", json.dumps(status, default=str))
        return status

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` as it was when the policy first asked for ``name``, also after a stop."""
        path = self.read().get(name)
        if path is None:
            path = f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"
            df.write.parquet(path)
            self.write(**{name: path})
        return self.spark.read.parquet(path)


# ------------------------------------------------------------------ working tables


@dataclass(frozen=True)
class Layout:
    """How a working table is partitioned: by the day or month of a time column, so that old rows lie together."""

    partition: str
    field: str | None                 # the time column
    value: Callable[[Column], Column]  # its partition

    def of(self, df: DataFrame) -> Column:
        return self.value(F.col(self.field)) if self.field else F.pmod(row_hash(df), F.lit(64)).cast("int")

    def between(self, field: str, low, high) -> Column | None:
        """The partitions that can hold rows with ``field`` from ``low`` to ``high``; None if the layout cannot tell."""
        if field != self.field or low is None:
            return None
        text = F.col(self.partition).cast("string")
        return text.between(*(self.value(_literal(bound)).cast("string") for bound in (low, high)))


BY_DAY = Layout("event_day", "event_time", utc_day_of_millis)
BY_MONTH = Layout("period", "creation_time", lambda time: F.date_format(time, "yyyyMM"))
SPREAD = Layout("bucket", None, None)


def layout_of(columns: list[str]) -> Layout:
    return next((layout for layout in (BY_DAY, BY_MONTH) if layout.field in columns), SPREAD)


def row_key(columns: list[str]) -> list[str]:
    """The columns that identify a row of a platform table: its event id, else its id within the tenant."""
    return ["event_id"] if "event_id" in columns else [c for c in ("tenant", "id") if c in columns] or columns[:1]


class WorkingTables:
    """The tables a run changes, each copied once from the dataset folder or from ``given`` frames, also if the run is repeated."""

    def __init__(self, spark: SparkSession, root: str | None, work: str, given: dict[str, DataFrame] | None = None):
        self.spark, self.root, self.work, self.given = spark, root, work, given or {}

    def exists(self, name: str | None) -> bool:
        return name in self.given or bool(self.root and name) and fs.exists(self.spark, table_path(self.root, name))

    def source(self, name: str) -> DataFrame:
        return self.given[name] if name in self.given else read_table(self.spark, self.root, name)

    def open(self, name: str) -> LiveTable:
        note = f"{self.work}/{name}.json"
        if not fs.exists(self.spark, note):  # written last, so a half-made copy is never taken for a table
            source = self.source(name)
            layout = layout_of(source.columns)
            table = LiveTable.stage(source, f"{self.work}/{name}-{uuid.uuid4().hex[:8]}", layout.partition, layout.of(source))
            fs.write_text(self.spark, note, json.dumps({"path": table.path, "partition": layout.partition}))
            return table
        known = json.loads(fs.read_text(self.spark, note))
        return LiveTable(self.spark, known["path"], known["partition"])


# ------------------------------------------------------------------ steps


def archive_mismatches(live: DataFrame, archive: DataFrame, cutoff: int, key: str = "event_id",
                       time_col: str = "event_time") -> DataFrame:
    """Distinct keys of expired live rows whose archived copy exists but differs in some column."""
    columns = [c for c in live.columns if c in archive.columns]
    stored = archive.select(*(F.col(c).alias(f"_held_{c}") for c in columns))
    differs = ~reduce(and_, (F.col(c).eqNullSafe(F.col(f"_held_{c}")) for c in columns))
    expired_rows = live.filter(expired(time_col, cutoff))
    return expired_rows.join(stored, (F.col(key) == F.col(f"_held_{key}")) & differs, "left_semi").select(key).distinct()


def copy_missing(rows: DataFrame, dest: LiveTable, as_of: datetime, key: list[str]) -> int:
    """Append the rows whose key ``dest`` lacks (one per key); returns rows added.

    The files of ``dest`` are listed when the plan is made, so the new files are never
    read back by this job. A stop during the append leaves some rows copied; the
    rerun skips their keys and adds the rest.
    """
    stored = dest.rows()
    new_rows = changes.insert_ignore(stored, rows, key)
    if "archived_time" in stored.columns and "archived_time" not in rows.columns:
        new_rows = new_rows.withColumn("archived_time", ntz(_naive(as_of)))
    missing = [F.lit(None).cast(t).alias(c) for c, t in stored.dtypes if c not in new_rows.columns]
    new_rows = new_rows.select("*", *missing).select(*stored.columns)
    return dest.append(new_rows, layout_of(stored.columns).of(new_rows))


def before_day(cutoff: int, partition_col: str = "event_day") -> Column:
    """Partition predicate: days that can hold event times below the cutoff."""
    return F.col(partition_col) <= utc_day_of_millis(F.lit(cutoff))


def move_rows(source: LiveTable, dest: LiveTable, state: PolicyState, in_scope: Flag, prune: Column | None,
              as_of: datetime, after_copy: Callable[[], None] | None = None) -> dict:
    """Copy the rows in scope that ``dest`` lacks, then delete from ``source`` those that ``dest`` holds identically.

    Archiving moves live rows to the archive; a restore moves archived ones back. ``prune`` bounds the partitions
    of ``source`` with rows in scope. Where both tables have the same layout it bounds the comparison as well,
    because equal rows lie in equal partitions. Resumable through ``state``; keys of rows in scope that had to stay
    are written to its folder ``not_deleted``.
    """
    pruned = lambda table: table.read() if prune is None or table.partition_col != source.partition_col else table.read().filter(prune)
    key = row_key(source.rows().columns)
    status = state.read()
    if not status.get("copied"):
        stopped = status["bak_status"]
        if not stopped:
            status = state.write(bak_status=1, archive_before=dest.rows().count())
        rows = in_scope(pruned(source).drop(source.partition_col)).filter("_scope").drop("_scope")
        archived = copy_missing(rows, dest, as_of, key)
        if stopped:  # counted from the table, so that rows which the stopped copy had added count as well
            archived = dest.rows().count() - status["archive_before"]
        status = state.write(bak_status=0, copied=True, archived_rows=archived)
    resumed = source.finish_change()
    state.write(del_status=1)
    if after_copy is not None:
        after_copy()
    staging = f"{state.folder}/delete-staging-{uuid.uuid4().hex[:8]}"
    deleted = resumed + source.remove_held(in_scope, pruned(dest), prune, staging)
    LiveTable.not_removed(source.spark, staging).select(*key).distinct().write.mode("overwrite").parquet(f"{state.folder}/not_deleted")
    state.write(del_status=0, copied=False, deleted_rows=status.get("deleted_rows", 0) + deleted, finished=now().isoformat())
    return {"archived_rows": status["archived_rows"], "deleted_rows": deleted}


# ------------------------------------------------------------------ jobs over a dataset folder


def _expired_events(cutoff: int) -> Flag:
    return lambda df: df.withColumn("_scope", F.coalesce(expired("event_time", cutoff), F.lit(False)))


def live_and_archive(live: LiveTable, archive: LiveTable) -> DataFrame:
    """The rows of both tables, with the ``place`` they are in."""
    live_rows, archived = live.rows(), archive.rows()
    columns = [c for c in live_rows.columns if c in archived.columns]
    live_rows = live_rows.select(F.lit("live").alias("place"), *columns, F.lit(None).cast("timestamp_ntz").alias("archived_time"))
    return live_rows.unionByName(archived.select(F.lit("archive").alias("place"), *columns, "archived_time"))


def purge_expired_events(spark: SparkSession, root: str, as_of: datetime | None = None, days: int = PURGE_DAYS) -> DataFrame:
    """Live match events after the purge-only policy: expired rows deleted partition by partition."""
    work = run_folder(spark, "purge")
    live = WorkingTables(spark, root, work).open("match_event")
    cutoff = cutoff_millis(as_of or now(), days)
    deleted = live.remove(lambda df: df.withColumn("_doomed", expired("event_time", cutoff)), before_day(cutoff), f"{work}/staging")
    PolicyState(spark, f"{work}/policy").write(deleted_rows=deleted, cutoff_ms=cutoff)
    return live.rows()


def archive_expired_events(spark: SparkSession, root: str, as_of: datetime | None = None, days: int = ARCHIVE_DAYS,
                           work: str | None = None, after_copy: Callable[[], None] | None = None) -> DataFrame:
    """Live rows and archive rows after archiving events older than the cutoff and deleting the copies.

    With the ``work`` folder of a stopped run, that run is completed.
    """
    as_of = as_of or now()
    work = work or run_folder(spark, "archive")
    working, cutoff = WorkingTables(spark, root, work), cutoff_millis(as_of, days)
    live, archive = working.open("match_event"), working.open("match_event_archive")
    move_rows(live, archive, PolicyState(spark, f"{work}/policy"), _expired_events(cutoff), before_day(cutoff), as_of, after_copy)
    return live_and_archive(live, archive)


def archive_mismatch_report(spark: SparkSession, root: str, as_of: datetime | None = None, days: int = ARCHIVE_DAYS) -> DataFrame:
    """Expired live events whose archived copy differs (a purge must keep them)."""
    cutoff = cutoff_millis(as_of or now(), days)
    return archive_mismatches(read_table(spark, root, "match_event"), read_table(spark, root, "match_event_archive"), cutoff)


def insert_ignore_archive(spark: SparkSession, root: str, as_of: datetime | None = None, days: int = ARCHIVE_DAYS) -> DataFrame:
    """The archive plus one row per expired event ID not yet archived."""
    as_of = as_of or now()
    cutoff = cutoff_millis(as_of, days)
    live = read_table(spark, root, "match_event")
    archive = read_table(spark, root, "match_event_archive")
    scope = live.filter(expired("event_time", cutoff)).select(*EVENT_COLUMNS)
    new_rows = changes.insert_ignore(archive, scope, "event_id").withColumn("archived_time", ntz(_naive(as_of)))
    return archive.unionByName(new_rows.select(*archive.columns))


def preview_retention_change(spark: SparkSession, root: str, as_of: datetime | None = None, days: int = PURGE_DAYS,
                             width: int = PREVIEW_WIDTH) -> DataFrame:
    """Dry run of the purge: key bounds and rows per fixed-width event-time range; nothing is changed."""
    live = read_table(spark, root, "match_event")
    scope = changes.resolve_scope(live, "event_time", expired("event_time", cutoff_millis(as_of or now(), days)))
    return changes.preview_change(live, scope, width)


def select_change_scope(spark: SparkSession, root: str) -> DataFrame:
    """Rows a bulk change would touch without the recheck: every event between the matching rows' key bounds."""
    live = read_table(spark, root, "match_event")
    where = (F.col("match_id") == 7) & (F.col("event_code") == "suspend")
    scope = changes.resolve_scope(live, "event_id", where, recheck=False)
    return changes.select_scope(live, scope)


def filter_by_key_subquery(spark: SparkSession, root: str) -> DataFrame:
    """Events of matches that were ever suspended (``match_id IN (subquery)``)."""
    live = read_table(spark, root, "match_event")
    suspended = live.filter(F.col("event_code") == "suspend").select("match_id")
    return changes.filter_by_subquery(live, "match_id", suspended)


def bulk_update_orders(spark: SparkSession, root: str) -> DataFrame:
    """Old pending recharge orders marked failed with a remark; every other row unchanged."""
    orders = read_table(spark, root, "recharge_order")
    where = (F.col("status") == 0) & (F.col("creation_time") < ntz("2026-12-01 00:00:00"))
    scope = changes.matching_scope("id", where)
    return changes.update_where(
        orders,
        [("status", F.lit(2)), ("remark", F.lit("expired unpaid")), ("last_updated_time", ntz("2027-01-01 00:00:00"))],
        scope,
    )


def bulk_delete_orders(spark: SparkSession, root: str) -> DataFrame:
    """Recharge orders left after deleting failed orders created before 2026; the table's marker has the count."""
    where = (F.col("status") == 2) & (F.col("creation_time") < ntz("2026-01-01 00:00:00"))
    table = f"{run_folder(spark, 'bulk-delete')}/recharge_order"
    delete_rows(spark, table_path(root, "recharge_order"), table, changes.matching_scope("id", where).flag)
    return read_current(spark, table)


# ------------------------------------------------------------------ policy runner

RESULT_SCHEMA = "id int, status string, cutoff_ms bigint, archived_rows bigint, deleted_rows bigint"

_COMPARED = re.compile(r"(?:(\w+)\s*(?:<=|>=|<>|!=|=|<|>)\s*)?\{\}(?:\s*(?:<=|>=|<>|!=|=|<|>)\s*(\w+))?")
_IN_SET = re.compile(r"(\w+)\s+(not\s+)?in\s*\[\]", re.IGNORECASE)


def bind_cutoff(text: str, schema: dict[str, str], field: str, cutoff: int) -> str:
    """Put the cutoff for each ``{}``, as a time if the column it is compared with holds times, else as epoch ms."""

    def bound(match: re.Match) -> str:
        kind = schema.get(match[1] or match[2] or field, "bigint")
        moment = datetime.fromtimestamp(cutoff / 1000, timezone.utc)
        value = f"TIMESTAMP_NTZ '{moment:%Y-%m-%d %H:%M:%S}'" if kind.startswith(("timestamp", "date")) else str(cutoff)
        return match[0].replace("{}", value)

    return _COMPARED.sub(bound, text)


class PolicyScope:
    """Which rows of a table a policy concerns.

    Bounds are the least and greatest value of ``field_name`` among rows that match
    ``qry_where``. Rows between them are in scope if they match ``qry_where`` too, or
    ``batch_where`` where the policy says so. ``[]`` in a predicate is the set that
    ``qry_sub`` returns; it and the bounds are fixed before the policy changes anything.
    """

    def __init__(self, table: LiveTable, policy: dict, cutoff: int, working: WorkingTables, state: PolicyState, by_flags: bool):
        rows = table.rows()
        bind = lambda text: bind_cutoff(text, dict(rows.dtypes), policy["field_name"], cutoff)
        self.field, self.keys = policy["field_name"], None
        self.where = self.checked = bind(policy["qry_where"])
        if by_flags and not policy["add_batch_where"]:
            self.checked = "true"
        elif by_flags and not policy["batch_like"] and policy["batch_where"]:
            self.checked = bind(policy["batch_where"])
        if policy["qry_sub"]:
            self.keys = state.keep("subquery", _subquery(working, bind(policy["qry_sub"])))
        matching, where = self._applied(rows, self.where)
        bounds = matching.filter(where).agg(F.min(self.field).alias("low"), F.max(self.field).alias("high"))
        self.low, self.high = state.keep("bounds", bounds).first()

    def _applied(self, df: DataFrame, text: str) -> tuple[DataFrame, Column]:
        """``df`` with a column for each ``column in []`` of a predicate, and the predicate over them."""
        tests = list(_IN_SET.finditer(text)) if self.keys is not None else []
        for i, test in enumerate(tests):
            df = changes.in_subquery(df, test[1], self.keys, f"_set{i}")
            text = text.replace(test[0], f"({test[2] or ''} _set{i})", 1)
        return df, F.expr(text)

    def __call__(self, df: DataFrame) -> DataFrame:
        if self.low is None:
            return df.withColumn("_scope", F.lit(False))
        marked, checked = self._applied(df, self.checked)
        scope = F.col(self.field).between(_literal(self.low), _literal(self.high)) & checked
        return marked.select(*df.columns, F.coalesce(scope, F.lit(False)).alias("_scope"))

    def prune(self, table: LiveTable) -> Column | None:
        """The partitions that can hold rows in scope, if the partition value grows with the field."""
        return layout_of(table.rows().columns).between(self.field, self.low, self.high)


def _subquery(working: WorkingTables, text: str) -> DataFrame:
    """The rows of a policy's subquery, over the working tables that it names."""
    names = [name for name in dict.fromkeys(re.findall(r"(?i)\b(?:from|join)\s+(?:\w+\.)?(\w+)", text)) if working.exists(name)]
    text = re.sub(r"(?i)\b(from|join)\s+\w+\.(\w+)", r"\1 \2", text)
    tables = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in names)
    escaped = text.replace("{", "{{").replace("}", "}}")
    return working.spark.sql(f"WITH {tables} {escaped}", **{name: working.open(name).rows() for name in names})


def run_policies(spark: SparkSession, root: str | None, as_of: datetime, work: str | None = None, policies: str = "move_policy",
                 by_flags: bool = False, only: str = "true", given: dict[str, DataFrame] | None = None) -> list[tuple]:
    """Run the retention policies of a table in id order; later policies see earlier results.

    ``by_flags`` follows each policy's own rule for rows between its bounds; else only rows that match its
    predicate are touched. ``only`` selects policies. With the ``work`` folder of a stopped run, finished
    policies keep their outcome and the others go on from where they stopped. Tables in ``given`` are taken
    from there instead of the dataset folder.
    """
    work = work or run_folder(spark, "policies")
    working, results = WorkingTables(spark, root, work, given), []
    for row in working.source(policies).filter(only).orderBy("id").toLocalIterator():
        policy = row.asDict()
        state = PolicyState(spark, f"{work}/policy-{policy['id']}")
        outcome = state.read().get("outcome")
        if outcome is None:
            outcome = _run_policy(working, policy, state, as_of, by_flags)
            state.write(outcome=outcome)
        results.append(tuple(outcome))
    return results


def _run_policy(working: WorkingTables, policy: dict, state: PolicyState, as_of: datetime, by_flags: bool) -> list:
    if not policy["is_enable"]:
        return [policy["id"], "disabled", None, 0, 0]
    if policy["bak_status"] == 1 or policy["del_status"] == 1:
        return [policy["id"], "unfinished", None, 0, 0]
    if not working.exists(policy["source_table"]) or policy["is_bak"] and not working.exists(policy["target_table"]):
        return [policy["id"], "missing", None, 0, 0]
    table, cutoff = working.open(policy["source_table"]), cutoff_millis(as_of, int(policy["where_days"]))
    state.write(cutoff_ms=cutoff, start_time=now().isoformat())
    resumed = 0 if policy["is_bak"] else table.finish_change()
    scope = PolicyScope(table, policy, cutoff, working, state, by_flags)
    if policy["is_bak"]:
        out = move_rows(table, working.open(policy["target_table"]), state, scope, scope.prune(table), as_of)
        archived, deleted = out["archived_rows"], out["deleted_rows"]
    else:
        doomed = lambda df: scope(df).withColumnRenamed("_scope", "_doomed")
        staging = f"{state.folder}/staging-{uuid.uuid4().hex[:8]}"
        archived, deleted = 0, resumed + (0 if scope.low is None else table.remove(doomed, scope.prune(table), staging))
    state.write(archived_rows=archived, deleted_rows=deleted, end_time=now().isoformat())
    return [policy["id"], "done", cutoff, archived, deleted]


def run_retention_policies(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """One outcome per retention policy: disabled, unfinished, missing or done with its counts."""
    return spark.createDataFrame(run_policies(spark, root, as_of or now()), RESULT_SCHEMA)


def run_scoped_policies(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Live and archived events after the policies on the event feed, each with its own predicates and subquery."""
    work = run_folder(spark, "scoped-policies")
    run_policies(spark, root, as_of or now(), work, "retention_policy", True, "is_enable and source_table = 'match_event'")
    working = WorkingTables(spark, root, work)
    return live_and_archive(working.open("match_event"), working.open("match_event_archive"))


def retention_policy_on_orders(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Recharge orders left after the enabled purge policies on them, whose age is a timestamp."""
    work = run_folder(spark, "order-policies")
    only = "is_enable and not is_bak and source_table = 'recharge_order'"
    run_policies(spark, root, as_of or now(), work, "retention_policy", only=only)
    return WorkingTables(spark, root, work).open("recharge_order").rows()


def run_archive_policies(policies: DataFrame, tables: dict[str, DataFrame], as_of: datetime | None = None, work: str | None = None) -> DataFrame:
    """Live and archived rows of one table after its archive policies, which all name the same pair of ``tables``.

    The folder ``work`` (a fresh one by default) holds the outcome of each policy and the keys that it had to leave.
    """
    spark = policies.sparkSession
    work = work or run_folder(spark, "archive-policies")
    given = dict(tables, policies=policies)
    run_policies(spark, None, as_of or now(), work, "policies", given=given)
    working = WorkingTables(spark, None, work, given)
    live, archive = policies.select("source_table", "target_table").distinct().first()
    return live_and_archive(working.open(live), working.open(archive))


def restore_from_archive(live: DataFrame, archive: DataFrame, since: datetime, until: datetime, time_col: str = "creation_time",
                         work: str | None = None) -> DataFrame:
    """Live and archived rows after bringing archived rows of a span of time back into the live table.

    Rows from ``since`` up to, but not including, ``until`` are added to the live table where it lacks them.
    Live rows never change. An archived row is dropped only if a live row equals it; keys of the others are in the
    folder ``work``, below ``restore/not_deleted``, and the counts are in ``restore/status.json``.
    """
    spark = live.sparkSession
    work = work or run_folder(spark, "restore")
    working = WorkingTables(spark, None, work, {"live": live, "archive": archive})
    live_table, archive_table = working.open("live"), working.open("archive")
    wanted = (F.col(time_col) >= ntz(since)) & (F.col(time_col) < ntz(until))
    in_scope = lambda df: df.withColumn("_scope", F.coalesce(wanted, F.lit(False)))
    prune = layout_of(archive.columns).between(time_col, since, until - timedelta(microseconds=1))
    move_rows(archive_table, live_table, PolicyState(spark, f"{work}/restore"), in_scope, prune, until)
    return live_and_archive(live_table, archive_table)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

_EVENT_COLS = "event_id, match_id, event_time, event_code, team_side, payload, creation_time"
_PURGE_CUTOFF = cutoff_millis(AS_OF, PURGE_DAYS)      # 2026-12-02 00:00 UTC
_ARCHIVE_CUTOFF = cutoff_millis(AS_OF, ARCHIVE_DAYS)  # 2026-11-02 00:00 UTC

PURGED_EVENTS_SQL = f"SELECT * FROM match_event WHERE event_time IS NULL OR event_time >= {_PURGE_CUTOFF}"

ARCHIVE_MISMATCH_SQL = f"""
SELECT DISTINCT l.event_id FROM match_event l JOIN match_event_archive a ON a.event_id = l.event_id
WHERE l.event_time < {_ARCHIVE_CUTOFF}
  AND NOT (l.match_id IS NOT DISTINCT FROM a.match_id AND l.event_time IS NOT DISTINCT FROM a.event_time
           AND l.event_code IS NOT DISTINCT FROM a.event_code AND l.team_side IS NOT DISTINCT FROM a.team_side
           AND l.payload IS NOT DISTINCT FROM a.payload AND l.creation_time IS NOT DISTINCT FROM a.creation_time)
"""

_NEW_ARCHIVE_ROWS = f"""
SELECT DISTINCT ON (event_id) {_EVENT_COLS}, TIMESTAMP '2027-01-01 08:00:00' AS archived_time
FROM match_event WHERE event_time < {_ARCHIVE_CUTOFF}
  AND event_id NOT IN (SELECT event_id FROM match_event_archive)
"""

INSERT_IGNORE_ARCHIVE_SQL = f"SELECT * FROM match_event_archive UNION ALL {_NEW_ARCHIVE_ROWS}"

ARCHIVED_EVENTS_SQL = f"""
WITH arch AS (SELECT * FROM match_event_archive UNION ALL {_NEW_ARCHIVE_ROWS}),
live AS (SELECT l.* FROM match_event l
         WHERE NOT (coalesce(l.event_time < {_ARCHIVE_CUTOFF}, false) AND EXISTS (
           SELECT 1 FROM arch a WHERE a.event_id = l.event_id
             AND l.match_id IS NOT DISTINCT FROM a.match_id AND l.event_time IS NOT DISTINCT FROM a.event_time
             AND l.event_code IS NOT DISTINCT FROM a.event_code AND l.team_side IS NOT DISTINCT FROM a.team_side
             AND l.payload IS NOT DISTINCT FROM a.payload AND l.creation_time IS NOT DISTINCT FROM a.creation_time)))
SELECT 'live' AS place, {_EVENT_COLS}, CAST(NULL AS TIMESTAMP) AS archived_time FROM live
UNION ALL
SELECT 'archive', {_EVENT_COLS}, archived_time FROM arch
"""

PREVIEW_PURGE_SQL = f"""
WITH s AS (SELECT event_time FROM match_event WHERE event_time < {_PURGE_CUTOFF}),
b AS (SELECT min(event_time) AS lo, max(event_time) AS hi FROM s),
r AS (SELECT b.lo + t.i * {PREVIEW_WIDTH} AS range_start FROM b, range(0, (b.hi - b.lo) // {PREVIEW_WIDTH} + 1) t(i)
      WHERE b.lo IS NOT NULL),
c AS (SELECT (event_time - (SELECT lo FROM b)) // {PREVIEW_WIDTH} AS i, count(*) AS n FROM s GROUP BY 1)
SELECT r.range_start, r.range_start + {PREVIEW_WIDTH - 1} AS range_end, coalesce(c.n, 0) AS rows
FROM r LEFT JOIN c ON c.i = (r.range_start - (SELECT lo FROM b)) // {PREVIEW_WIDTH}
"""

CHANGE_SCOPE_SQL = """
WITH b AS (SELECT min(event_id) AS lo, max(event_id) AS hi FROM match_event WHERE match_id = 7 AND event_code = 'suspend')
SELECT e.* FROM match_event e, b WHERE e.event_id BETWEEN b.lo AND b.hi
"""

SUSPENDED_MATCH_EVENTS_SQL = """
SELECT * FROM match_event WHERE match_id IN (SELECT match_id FROM match_event WHERE event_code = 'suspend')
"""

_STALE_PENDING = "status = 0 AND creation_time < TIMESTAMP '2026-12-01 00:00:00'"

UPDATED_ORDERS_SQL = f"""
SELECT tenant, id, order_code, user_id, user_account, amount, pay_channel,
       CASE WHEN {_STALE_PENDING} THEN CAST(2 AS TINYINT) ELSE status END AS status,
       CASE WHEN {_STALE_PENDING} THEN 'expired unpaid' ELSE remark END AS remark,
       creation_time,
       CASE WHEN {_STALE_PENDING} THEN TIMESTAMP '2027-01-01 00:00:00' ELSE last_updated_time END AS last_updated_time
FROM recharge_order
"""

KEPT_ORDERS_SQL = """
SELECT * FROM recharge_order WHERE NOT coalesce(status = 2 AND creation_time < TIMESTAMP '2026-01-01 00:00:00', false)
"""

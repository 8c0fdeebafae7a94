"""Table upkeep jobs over a dataset folder: periods, column changes, compaction, layout, export, relocation.

Jobs that change a table work on a managed copy in a fresh run folder (the input
folder is never written) and return the rows read back after the change.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantfold.catalog import ntz, read_table, table_path
from tenantfold.operators import schema as schemaops
from tenantfold.runtime import run_folder
from tenantfold.sources import layout, periods, store
from tenantfold.sources.live import utc_day_of_millis

EXPORT_ROWS_PER_FILE = 200_000
COMPACT_MIN_WASTE_MB = 10.0
CLUSTER_COLUMNS = ("match_id", "event_time")

EXPORTED_TABLES = ("member_user", "member_level", "recharge_order", "download_report", "commission_settlement",
                   "match_event", "match_event_archive", "ticket_raw")
RELOCATED_TABLES = ("member_user", "recharge_order", "download_report", "commission_settlement", "match_event")
REPORTED_TABLES = ("member_user", "recharge_order", "match_event", "match_event_archive")


def scan_recent_periods(spark: SparkSession, root: str, as_of: date | None = None, months: int = 3) -> DataFrame:
    """Recharge orders of the last three calendar months (current one included), with their period."""
    return periods.scan_periods(read_table(spark, root, "recharge_order"), "creation_time",
                                periods.recent_periods(as_of or date.today(), months))


def write_period_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Write recharge orders into monthly partitions, then report rows and amount per period read back."""
    out = f"{run_folder(spark, 'periods')}/recharge_order"
    periods.write_period_partitions(read_table(spark, root, "recharge_order"), out, "creation_time")
    written = spark.read.parquet(out)
    return written.groupBy(F.col(periods.PERIOD_COL).cast("string").alias("period")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").cast("decimal(38,2)").alias("amount_sum"))


def load_event_days(spark: SparkSession, root: str, until: str = "2026-12-01 00:00:00") -> DataFrame:
    """Load the event feed into day partitions in two runs, rows created before ``until`` first.

    Reports, per day, the rows stored and those refused because their day was already loaded.
    """
    folder = run_folder(spark, "event-days")
    events, day = read_table(spark, root, "match_event"), utc_day_of_millis("event_time")
    early = F.coalesce(F.col("creation_time") < ntz(until), F.lit(False))
    for number, part in enumerate((events.filter(early), events.filter(~early))):
        periods.load_new_days(part, f"{folder}/match_event", day, f"{folder}/refused/{number}")
    stored = periods.read_days(spark, f"{folder}/match_event").select("month", "day", F.lit(1).alias("stored"))
    refused = spark.read.parquet(f"{folder}/refused/*").select("month", "day", F.lit(0).alias("stored"))
    return stored.unionByName(refused).groupBy("month", "day").agg(
        F.sum("stored").cast("long").alias("stored_rows"), F.count_if(F.col("stored") == 0).alias("refused_rows")
    )


def append_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Live events appended to (a copy of) the archive by column name; archived_time stays NULL."""
    target = f"{run_folder(spark, 'append')}/match_event_archive"
    read_table(spark, root, "match_event_archive").write.mode("errorifexists").parquet(target)
    store.append_by_name(spark, target, read_table(spark, root, "match_event"))
    return spark.read.parquet(target)


def add_or_modify_column(spark: SparkSession, root: str) -> DataFrame:
    """Recharge orders with ``risk_flag tinyint default 0`` added right after ``status``."""
    return schemaops.add_or_modify_column(read_table(spark, root, "recharge_order"), "risk_flag", "tinyint",
                                          default=0, comment="risk review flag", after="status")


def drop_column(spark: SparkSession, root: str) -> DataFrame:
    """Recharge orders without the ``remark`` column."""
    return schemaops.drop_column(read_table(spark, root, "recharge_order"), "remark")


def _managed_copy(spark: SparkSession, root: str, name: str, label: str) -> str:
    table_root = f"{run_folder(spark, label)}/{name}"
    layout.create_managed(read_table(spark, root, name), table_root)
    return table_root


def compact_table(spark: SparkSession, root: str, min_waste_mb: float = COMPACT_MIN_WASTE_MB) -> DataFrame:
    """Match events after compaction (rewritten only when waste exceeds the threshold)."""
    table_root = _managed_copy(spark, root, "match_event", "compact")
    layout.compact_table(spark, table_root, min_waste_mb)
    return layout.read_current(spark, table_root)


def cluster_table(spark: SparkSession, root: str, cols: tuple[str, ...] = CLUSTER_COLUMNS) -> DataFrame:
    """Match events laid out by (match_id, event_time); a second run finds the layout in place."""
    table_root = _managed_copy(spark, root, "match_event", "cluster")
    layout.cluster_table(spark, table_root, list(cols))
    layout.cluster_table(spark, table_root, list(cols))
    return layout.read_current(spark, table_root)


def export_snapshot(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Every table exported to one snapshot folder in bounded files, with rows written and read back."""
    tables = {name: read_table(spark, root, name) for name in EXPORTED_TABLES}
    return layout.export_snapshot(spark, tables, run_folder(spark, "export"), as_of or datetime.now(), EXPORT_ROWS_PER_FILE)


def relocate_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every table copied to a new namespace and verified; verified old tables are recorded as retired."""
    tables = {name: table_path(root, name) for name in RELOCATED_TABLES}
    return layout.relocate_tables(spark, tables, f"{run_folder(spark, 'relocate')}/namespace")


def storage_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, files, size and waste per table, worst first."""
    return layout.storage_report(spark, {name: table_path(root, name) for name in REPORTED_TABLES})


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

RECENT_PERIODS_SQL = """
SELECT *, strftime(creation_time, '%Y%m') AS period FROM recharge_order
WHERE creation_time >= TIMESTAMP '2026-10-01 00:00:00' AND creation_time < TIMESTAMP '2027-01-01 00:00:00'
"""

PERIOD_TOTALS_SQL = """
SELECT strftime(creation_time, '%Y%m') AS period, count(*) AS rows, CAST(sum(amount) AS DECIMAL(38, 2)) AS amount_sum
FROM recharge_order GROUP BY 1
"""

APPENDED_ARCHIVE_SQL = """
SELECT * FROM match_event_archive
UNION ALL
SELECT *, CAST(NULL AS TIMESTAMP) AS archived_time FROM match_event
"""

ORDERS_WITH_RISK_FLAG_SQL = """
SELECT tenant, id, order_code, user_id, user_account, amount, pay_channel, status, CAST(0 AS TINYINT) AS risk_flag,
       remark, creation_time, last_updated_time FROM recharge_order
"""

ORDERS_WITHOUT_REMARK_SQL = "SELECT * EXCLUDE (remark) FROM recharge_order"

EVENT_ROWS_SQL = "SELECT * FROM match_event"

EXPORT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(*) AS rows_read_back FROM {t}" for t in EXPORTED_TABLES
)

RELOCATION_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, true AS verified FROM {t}" for t in RELOCATED_TABLES
)

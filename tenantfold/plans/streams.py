"""Streaming jobs over a dataset folder: the table is read as a file stream and the sink read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantfold.catalog import table_path
from tenantfold.runtime import run_folder
from tenantfold.streaming import jobs


def stream_recharge_orders_to_periods(spark: SparkSession, root: str) -> DataFrame:
    """Recharge orders ingested as a stream into monthly partitions, each (tenant, id) once."""
    work = run_folder(spark, "stream-orders")
    jobs.ingest_orders_to_periods(spark, table_path(root, "recharge_order"), f"{work}/sink", f"{work}/checkpoint")
    return jobs.read_period_sink(spark, f"{work}/sink")


def stream_match_event_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """The live event feed deduplicated by event_id as a stream."""
    work = run_folder(spark, "stream-events")
    jobs.dedupe_events(spark, table_path(root, "match_event"), f"{work}/sink", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/sink")


def stream_ticket_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Ticket resolution minutes computed continuously over the ticket export."""
    work = run_folder(spark, "stream-tickets")
    jobs.ticket_minutes(spark, table_path(root, "ticket_raw"), f"{work}/sink", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/sink")


# Reference SQL (DuckDB, tables as views under their names): what each stream leaves in its sink.

STREAMED_ORDERS_SQL = "SELECT DISTINCT ON (tenant, id) *, strftime(creation_time, '%Y%m') AS period FROM recharge_order"

STREAMED_EVENTS_SQL = "SELECT DISTINCT ON (event_id) * FROM match_event"

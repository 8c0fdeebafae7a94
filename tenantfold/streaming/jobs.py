"""Streaming jobs: orders into monthly partitions, event-feed dedupe, ticket minutes.

* Orders: each micro-batch is deduplicated on (tenant, id) and anti-joined with
  the rows already written to the months it touches (the sink itself is the
  state, so it never grows in memory and a replayed batch finds its rows already
  there); new rows are appended into ``period=yyyyMM`` partitions. Late rows land
  in their own month.
* Events: ``dropDuplicatesWithinWatermark`` on ``event_id`` with a watermark on
  the arrival time, so repeats are dropped while state older than the allowed
  lateness is evicted; events that arrive days after they happened are kept.
* Tickets: the batch cleansing and parsing expressions applied to a stream
  (stateless), appended to a Parquet sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantfold.plans.cleansing import clean_blanks, resolution_minutes
from tenantfold.runtime import cut_lineage
from tenantfold.sources import fs
from tenantfold.sources.periods import PERIOD_COL

EVENT_LATENESS = "7 days"  # how late (by arrival) a repeated event may still be recognised


def _source(spark: SparkSession, path: str, max_files_per_trigger: int | None) -> DataFrame:
    """A file stream over a folder of Parquet files, or over one file (watched in its folder)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_orders_to_periods(spark: SparkSession, source_path: str, sink: str, checkpoint: str,
                             key: tuple[str, ...] = ("tenant", "id"), time_col: str = "creation_time",
                             max_files_per_trigger: int | None = None) -> None:
    """Stream orders into monthly partitions of ``sink``, each (tenant, id) once; resumable."""
    stream = _source(spark, source_path, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # stored for the two passes below: the months it touches, then the write
        rows = cut_lineage(batch.dropDuplicates(list(key)).withColumn(PERIOD_COL, F.date_format(time_col, "yyyyMM")))
        months = [r[0] for r in rows.select(PERIOD_COL).distinct().collect()]
        if not months:
            return
        new = rows
        if fs.exists(spark, sink):
            written = spark.read.schema(rows.schema).parquet(sink).filter(F.col(PERIOD_COL).isin(months))
            new = rows.join(written.select(*key), list(key), "left_anti")
        new.sortWithinPartitions(PERIOD_COL).write.mode("append").partitionBy(PERIOD_COL).parquet(sink)

    _run(stream.writeStream.foreachBatch(write_batch), checkpoint)


def read_period_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Rows of a period-partitioned sink with ``period`` kept as text (yyyyMM), not inferred as a number."""
    return spark.read.option("recursiveFileLookup", "false").parquet(sink).withColumn(
        PERIOD_COL, F.col(PERIOD_COL).cast("string"))


def dedupe_events(spark: SparkSession, source_path: str, sink: str, checkpoint: str,
                  lateness: str = EVENT_LATENESS, max_files_per_trigger: int | None = None) -> None:
    """Stream the event feed into ``sink`` with each event_id once."""
    stream = _source(spark, source_path, max_files_per_trigger)
    # watermarks need a zoned timestamp; arrival time only serves to age out dedupe state
    arrivals = stream.withColumn("_arrival", F.col("creation_time").cast("timestamp"))
    deduped = arrivals.withWatermark("_arrival", lateness).dropDuplicatesWithinWatermark(["event_id"])
    deduped = deduped.select(*stream.columns)
    _run(deduped.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def ticket_minutes(spark: SparkSession, source_path: str, sink: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Stream the ticket export through cleansing and minute computation into ``sink``."""
    stream = _source(spark, source_path, max_files_per_trigger)
    out = resolution_minutes(clean_blanks(stream, ["code", "t1"], ["t2"]))
    _run(out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)

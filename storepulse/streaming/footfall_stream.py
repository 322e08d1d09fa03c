"""Streaming footfall totals with event-time windows and watermarks.

Readings arrive as files in a landing folder, in arrival order.  Event time is
the reading time; the watermark trails the greatest reading time seen, and a
window is emitted once the watermark passes its end (append mode), so every
emitted total is final.  Readings that arrive after the watermark passed
their window are dropped and counted in the query progress.  Exact repeats are
removed within their window, so a late reading still counts while its window is
open, and the state of a window goes when the watermark passes its end.

The sink is a Parquet folder with a checkpoint in the shared folder; a
restarted query resumes from the checkpoint and the file sink's commit log
makes each micro-batch land exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from storepulse.functions.clean import first_token, no_spaces
from storepulse.operators.dedupe import drop_repeats
from storepulse.plans.footfall import dashboard_from_sums, drop_excluded, hourly_sums, opening_hours
from storepulse.plans.incremental import SUMS_SCHEMA
from storepulse.sources.sinks import replace_partitions, replace_table
from storepulse.sources.tables import SCHEMAS

BOARD_SCHEMA = "shop_code string, type_request string, time_period string, label string, people_in long"
FEED_COLUMNS = ["camera_name", "store_name", "store_tags", "counter_type", "reading_ts", "people_in",
                "received_ts"]
EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def read_feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream, oldest file first.

    ``files_per_batch`` caps the files of one micro-batch (all new files when
    None).  The watermark advances between micro-batches, so a small cap makes
    lateness be judged per landed file; a large one trades that for throughput.
    """
    reader = spark.readStream.schema(SCHEMAS["footfall"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _prepared(stream: DataFrame, watermark: str, size: str) -> DataFrame:
    """Readings with their window, without those that arrived once the window was closed.

    Spark moves the watermark between micro-batches only, so a batch may bring a reading
    together with much later ones.  Its time of arrival tells whether it came too late.
    """
    s = (stream.withColumn("camera_name", no_spaces("camera_name"))
         .withColumn("event_ts", F.col("reading_ts").cast("timestamp"))
         .withWatermark("event_ts", watermark)
         .select(*FEED_COLUMNS, F.window("event_ts", size).alias("w")))
    late = F.col("received_ts").cast("timestamp") >= F.col("w.end") + F.expr(f"INTERVAL {watermark}")
    s = s.observe("late", F.count_if(late).alias("rows")).filter(~F.coalesce(late, F.lit(False)))
    return (s.dropDuplicates([*FEED_COLUMNS, "w"])
            .withColumn("shop_code", first_token("camera_name")))


def _windowed(df: DataFrame, keys: list[str]) -> DataFrame:
    agg = df.groupBy("w", *keys).agg(
        F.coalesce(F.sum("people_in"), F.lit(0)).cast("long").alias("people_in"))
    return agg.select(*keys, F.col("w.start").cast(TimestampNTZType()).alias("window_start"),
                      F.col("w.end").cast(TimestampNTZType()).alias("window_end"), "people_in")


def daily_counter_totals(stream: DataFrame, watermark: str = "1 day") -> DataFrame:
    """Closed daily windows per shop and counter."""
    return _windowed(_prepared(stream, watermark, "1 day"), ["shop_code", "camera_name"])


def hourly_shop_totals(stream: DataFrame, watermark: str = "2 hours") -> DataFrame:
    """Closed hourly windows per shop."""
    return _windowed(_prepared(stream, watermark, "1 hour"), ["shop_code"])


@dataclass
class StreamRun:
    """Outcome of draining a stream once: rows dropped as late, micro-batches run."""

    dropped_late: int
    batches: int


def drain(totals: DataFrame, sink_dir: str, checkpoint_dir: str, name: str | None = None,
          more_to_come: bool = False) -> StreamRun:
    """Process everything available now into the Parquet sink, then stop.

    Spark ends with a micro-batch without rows, which emits the windows that the last rows
    closed.  With ``more_to_come`` these are left to the next run, whose first micro-batch
    emits them as well: a backlog then takes half the micro-batches.

    Each micro-batch opens and commits the state of every partition, whether or not it has
    rows, so a new stream gets no more partitions than the cluster has cores.  The
    checkpoint keeps that number for later runs.
    """
    spark = totals.sparkSession
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    empty_batches = spark.conf.get(EMPTY_BATCHES)
    writer = (totals.writeStream.outputMode("append").format("parquet")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), spark.sparkContext.defaultParallelism))
    spark.conf.set(EMPTY_BATCHES, not more_to_come)
    try:
        query = writer.start()
    finally:
        spark.conf.set(EMPTY_BATCHES, empty_batches)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    query.awaitTermination()
    dropped = 0
    progress = query.recentProgress
    for p in progress:
        late = p.observedMetrics.get("late")
        dropped += late.rows if late else 0
        for op in p.get("stateOperators", []) if isinstance(p, dict) else p.stateOperators:
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else \
                op.numRowsDroppedByWatermark
            dropped += int(value or 0)
    return StreamRun(dropped_late=dropped, batches=len(progress))


def refresh_dashboard(spark: SparkSession, landing_dir: str, counters: DataFrame, folder: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Bring the mall dashboard up to date with all readings that have landed, however late they are.

    ``folder`` keeps the stream's checkpoint and its tables.  A micro-batch writes its
    readings, copies included, to a partition of its own, so running it again replaces what it wrote.  The
    hourly sums of the days it touches are then built anew from all batches' distinct
    readings, which makes copies harmless too, and the dashboard from the sums, as of the
    latest day with readings.
    """
    readings, sums, board = (f"{folder}/{name}" for name in ("readings", "hourly_sums", "dashboard"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        named = drop_excluded(batch.withColumn("camera_name", no_spaces("camera_name")), counters)
        clean = opening_hours(named).filter("people_in is not null").withColumns({
            "shop_code": first_token("camera_name"), "reading_date": F.to_date("reading_ts"), "batch": F.lit(batch_id).cast("long")})
        replace_partitions(clean, readings, ["reading_date", "batch"])
        landed = session.read.schema(clean.schema).parquet(readings)
        days = [r[0] for r in landed.filter(F.col("batch") == batch_id).select("reading_date").distinct().collect()]  # at most the calendar's days
        if not days:
            return
        touched = landed.filter(F.col("reading_date").isin(days))
        replace_partitions(hourly_sums(drop_repeats(touched.drop("batch"), by=["camera_name", "reading_date"])), sums, ["date"])
        kept = session.read.schema(SUMS_SCHEMA).parquet(sums)
        replace_table(dashboard_from_sums(kept, kept.agg(F.max("date")).first()[0]), board)

    reader = read_feed_stream(spark, landing_dir, files_per_batch)
    reader.writeStream.foreachBatch(merge).option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(BOARD_SCHEMA).parquet(board)


def read_sink(spark: SparkSession, sink_dir: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(sink_dir)

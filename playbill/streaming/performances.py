"""Structured Streaming loads driven by arriving performance ranges.

Performance ranges are read as an append-only file stream; shows, societies,
venues and credits are static. Two jobs:

* :func:`start_fact_stream` keeps the performance fact up to date. Exact
  repeated ranges are removed by a stateful ``dropDuplicates`` with no
  watermark, so a range is never dropped for arriving late, however old its
  performance days. The per-show keys and measures are written once per run
  as a static snapshot and joined to each micro-batch. A batch that lacks a
  required key or repeats a fact key is rejected, as a full load would be, and
  stores nothing. Each batch has a folder of its own, which a replay replaces.
* :func:`start_daily_count_stream` keeps per-day performance and show counts
  in a stored table. Each micro-batch stores its (day, show) counts and then
  the new totals of the days it touched, each in a folder of the batch; readers
  take a day's newest total. A replayed batch replaces exactly its own folders,
  so a restart never double-counts.

State grows with the number of distinct ranges (the de-duplication keys);
on a cluster, a RocksDB state store keeps it off the JVM heap.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from playbill.functions import dates as D
from playbill.plans import extract as E
from playbill.plans import fact as P
from playbill.plans import quality as Q
from playbill.plans.warehouse import Warehouse
from playbill.sources.schemas import PERFORMANCE_RANGES


def range_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Performance ranges arriving as Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(PERFORMANCE_RANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def distinct_clean_ranges(stream: DataFrame) -> DataFrame:
    """Cleaned ranges with exact repeats removed across the whole stream (stateful)."""
    return E.clean_range_columns(stream).dropDuplicates(E.RANGE_CORE_COLUMNS)


def _snapshot(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def start_fact_stream(
    static: Warehouse,
    ranges: DataFrame,
    output_path: str,
    checkpoint_path: str,
    snapshot_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the fact stream; rows land in ``output_path`` with the batch fact's columns."""
    attrs = _snapshot(static.show_attributes, f"{snapshot_path}/show_attributes")
    venues = _snapshot(P.venue_keys(static.dim_venue), f"{snapshot_path}/venue_keys")
    core = distinct_clean_ranges(ranges)
    start = F.col("PerformanceRangeStartDateTime")
    seconds = D.seconds_of_day(start)
    keyed = (
        core.join(attrs, "ShowId")
        .join(venues, "VenueId", "left")
        .select(
            "*",
            seconds.alias("PerformanceTime"),
            D.slot_key(seconds).alias("PerformanceTimeKey"),
            start.cast("date").alias("_start_date"),
            F.coalesce("VenueKey", F.lit(1)).cast("long").alias("_venue_key"),
        )
        .drop("VenueKey")
        .withColumnRenamed("_venue_key", "VenueKey")
    )
    fact = P.fact_performances(P.expand_to_days(keyed, spread=False))

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            check_batch(batch, _earlier(batch, output_path, batch_id))
            batch.sortWithinPartitions("PerformanceDateKey").write.mode("overwrite").parquet(
                f"{output_path}/batch_id={batch_id}"
            )
        finally:
            batch.unpersist()

    writer = (
        fact.writeStream.foreachBatch(store_batch)
        .option("checkpointLocation", checkpoint_path)
        .queryName("fact_performances_stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _earlier(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Rows like those of ``batch`` that batches before it stored under ``path``."""
    schema = T.StructType([*batch.schema.fields, T.StructField("batch_id", T.LongType())])
    try:
        stored = batch.sparkSession.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return batch.limit(0)
    return stored.where(F.col("batch_id") < batch_id).drop("batch_id")


def _on_days_of(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """``stored`` rows on the days of ``batch``.

    Files are sorted by day, so the range filter skips row groups; the days
    themselves number at most those of the calendar.
    """
    day = F.col("PerformanceDateKey")
    span = batch.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    days = batch.select(day).distinct()
    return stored.where(day.between(span["first"], span["last"])).join(F.broadcast(days), "PerformanceDateKey", "left_semi")


def check_batch(batch: DataFrame, stored: DataFrame) -> None:
    """Raises LoadRejected if fact rows of ``batch`` lack a key or repeat one of theirs or of ``stored``."""
    if not Q.fact_constraint_violations(batch).isEmpty():
        raise Q.LoadRejected("batch rejected: fact rows lack a key")
    keys = batch.select(*P.FACT_KEY, F.lit(1).alias("new"))
    known = _on_days_of(stored, batch).select(*P.FACT_KEY, F.lit(0).alias("new"))
    repeats = keys.unionByName(known).groupBy(*P.FACT_KEY).agg(F.count(F.lit(1)).alias("n"), F.max("new").alias("new"))
    found = repeats.where("n > 1 and new = 1").limit(20).collect()
    if found:
        raise Q.LoadRejected("batch rejected; repeated fact keys: " + "; ".join(str(tuple(r)[:-2]) for r in found))


def fact_rows(spark: SparkSession, output_path: str) -> DataFrame:
    """The fact rows that the stream has stored."""
    return spark.read.parquet(output_path).select(*P.FACT_COLUMNS)


def start_daily_count_stream(
    static: Warehouse,
    ranges: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the per-day count stream; counts are kept in ``table_path/daily_counts``."""
    published = static.authorised_shows.select(F.col("id").alias("ShowId"))
    published = _snapshot(published, f"{table_path}/published_shows")
    core = distinct_clean_ranges(ranges).join(published, "ShowId")
    start = F.col("PerformanceRangeStartDateTime")
    days = P.expand_to_days(
        core.select("*", D.seconds_of_day(start).alias("PerformanceTime"), start.cast("date").alias("_start_date")),
        spread=False,
    ).select("ShowId", "PerformanceDateKey")
    day_show_path = f"{table_path}/day_show"

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        per_day_show = batch.groupBy("PerformanceDateKey", "ShowId").agg(F.count(F.lit(1)).alias("n"))
        stored_path = f"{day_show_path}/batch_id={batch_id}"
        per_day_show.sortWithinPartitions("PerformanceDateKey").write.mode("overwrite").parquet(stored_path)
        new = batch.sparkSession.read.parquet(stored_path)
        # Only the days of this batch are counted again.
        earlier = _on_days_of(_earlier(new, day_show_path, batch_id), new)
        counts = new.unionByName(earlier).groupBy("PerformanceDateKey").agg(
            F.sum("n").cast("long").alias("Performances"), F.count_distinct("ShowId").alias("Shows")
        )
        counts.write.mode("overwrite").parquet(f"{table_path}/daily_counts/batch_id={batch_id}")

    writer = (
        days.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_path)
        .queryName("daily_performance_counts_stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored per-day counts: each day's total from the last batch that touched it."""
    totals = spark.read.parquet(f"{table_path}/daily_counts").groupBy("PerformanceDateKey").agg(
        F.max_by(F.struct("Performances", "Shows"), "batch_id").alias("newest")
    )
    return totals.select("PerformanceDateKey", "newest.*")

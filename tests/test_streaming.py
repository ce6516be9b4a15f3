"""Streaming loads: late and repeated ranges, stops and restarts, against the batch load."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playbill import Warehouse
from playbill.plans.quality import LoadRejected
from playbill.plans import reports as A
from playbill.streaming import performances as SP
from playbill.sources import schemas

from tests import golden


def _landing_files(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.PERFORMANCE_RANGES).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part{i}"
        )


def _split(rows):
    # Out of order: the oldest ranges arrive last, with repeats of earlier rows.
    return [rows[4:7], rows[:2] + rows[7:], rows[2:4] + rows[:1] + rows[5:6]]


def test_fact_stream_matches_batch_across_restarts(spark, scratch_dir):
    static = golden.warehouse(spark)
    batches = _split(golden.RANGES)
    landing = f"{scratch_dir}/landing"
    out, ck, snap = f"{scratch_dir}/fact", f"{scratch_dir}/ck", f"{scratch_dir}/static"
    # First run sees only the first file; the second run resumes from the checkpoint.
    _landing_files(spark, landing, batches[:1])
    SP.start_fact_stream(static, SP.range_stream(spark, f"{landing}/*"), out, ck, snap).awaitTermination()
    _landing_files(spark, landing, batches)
    SP.start_fact_stream(static, SP.range_stream(spark, f"{landing}/*", 1), out, ck, snap).awaitTermination()
    # A third run with nothing new adds nothing.
    SP.start_fact_stream(static, SP.range_stream(spark, f"{landing}/*"), out, ck, snap).awaitTermination()
    got = sorted(tuple(r) for r in SP.fact_rows(spark, out).collect())
    want = sorted(tuple(r) for r in static.fact.collect())
    assert got == want
    assert len(got) == 11


def test_daily_counts_stream_matches_batch(spark, scratch_dir):
    static = golden.warehouse(spark)
    batches = _split(golden.RANGES)
    landing = f"{scratch_dir}/landing"
    table, ck = f"{scratch_dir}/daily", f"{scratch_dir}/ck"
    _landing_files(spark, landing, batches[:2])
    SP.start_daily_count_stream(static, SP.range_stream(spark, f"{landing}/*", 1), table, ck).awaitTermination()
    _landing_files(spark, landing, batches)
    SP.start_daily_count_stream(static, SP.range_stream(spark, f"{landing}/*", 1), table, ck).awaitTermination()
    SP.start_daily_count_stream(static, SP.range_stream(spark, f"{landing}/*"), table, ck).awaitTermination()
    got = sorted(tuple(r) for r in SP.read_daily_counts(spark, table).collect())
    want = sorted(
        tuple(r)
        for r in static.performance_days.groupBy("PerformanceDateKey")
        .agg(F.count(F.lit(1)).alias("Performances"), F.count_distinct("ShowId").alias("Shows"))
        .collect()
    )
    assert got == want


def test_fact_stream_rejects_what_a_load_rejects(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/fact"

    def run(static):
        stream = SP.range_stream(spark, f"{landing}/*", 1)
        SP.start_fact_stream(static, stream, out, f"{scratch_dir}/ck", f"{scratch_dir}/static").awaitTermination()

    _landing_files(spark, landing, [golden.RANGES])
    run(golden.warehouse(spark))
    before = sorted(SP.fact_rows(spark, out).collect())
    # Starts in the same five minutes at the same place as a range stored by an earlier batch.
    _landing_files(spark, landing, [golden.RANGES, [(1, "2019-10-25 18:45:00", "2019-10-25", 1, None)]])
    with pytest.raises(StreamingQueryException, match="repeated fact keys"):
        run(golden.warehouse(spark))
    assert sorted(SP.fact_rows(spark, out).collect()) == before


def test_batch_without_a_key_is_rejected(spark):
    fact = golden.warehouse(spark).fact
    with pytest.raises(LoadRejected, match="lack a key"):
        SP.check_batch(fact.withColumn("StoryKey", F.lit(None).cast("long")), fact.limit(0))


def test_replayed_batch_changes_no_count(spark, scratch_dir):
    """A batch that was stored but not committed runs again after a restart."""
    static, landing, table, ck = golden.warehouse(spark), f"{scratch_dir}/landing", f"{scratch_dir}/daily", f"{scratch_dir}/ck"
    _landing_files(spark, landing, [golden.RANGES])
    SP.start_daily_count_stream(static, SP.range_stream(spark, f"{landing}/*"), table, ck).awaitTermination()
    want = sorted(SP.read_daily_counts(spark, table).collect())
    for commit in ("0", ".0.crc"):
        os.remove(f"{ck}/commits/{commit}")
    SP.start_daily_count_stream(static, SP.range_stream(spark, f"{landing}/*"), table, ck).awaitTermination()
    assert sorted(SP.read_daily_counts(spark, table).collect()) == want

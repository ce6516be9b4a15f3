"""Which rows are sent between tasks, and over how many tasks grouped rows are dealt."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from playbill.operators.keys import ROWS_PER_TASK
from playbill.plans import reports as A
from playbill.plans.extract import extract_credits, range_core
from playbill.plans.people import society_flow
from playbill.plans.warehouse import ReportRanges

from tests import golden


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _exchanges(df) -> str:
    return "\n".join(re.findall(r"Exchange hashpartitioning\(.*", _plan(df)))


@pytest.fixture()
def ranges(spark):
    return ReportRanges(spark, "<frames>", True, golden.frames(spark))


def test_credits_stay_dealt_out(spark, ranges):
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # As with more shows than a broadcast takes.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert ranges.participant_counts.rdd.getNumPartitions() == partitions
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_people_and_shows_are_counted_without_repeating_credits(ranges):
    assert "gid" not in _exchanges(A.participants_by_year(ranges))


@pytest.mark.parametrize("report", [A.term_week_profile, A.measure_summary])
def test_single_performances_are_not_sent(ranges, report):
    sent = _exchanges(report(ranges))
    assert "ShowId" in sent
    assert "PerformanceDate" not in sent


def test_texts_of_dates_are_read_once(ranges):
    # Conditions on the dates come after the step that reads their texts.
    assert _plan(ranges.runs).count("convert_timezone(") == 1


def test_ranges_are_dealt_out_before_repeats_are_removed(spark, ranges):
    assert range_core(ranges.ranges).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_large_tables_are_dealt_out_over_more_tasks(spark, ranges):
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    many = spark.range(partitions * ROWS_PER_TASK + 1).select(F.col("id").alias("sid"))

    def as_large(table):
        return many.select("sid", *[F.lit(None).cast(kind).alias(c) for c, kind in table.dtypes if c != "sid"])

    for plan in (range_core(as_large(ranges.ranges)), extract_credits(as_large(ranges.credits), ranges.shows)):
        assert f", {partitions + 1}), REPARTITION_BY_NUM" in _exchanges(plan)


def test_people_stay_dealt_out_while_their_shows_are_put_in_order(ranges):
    sent = [line for line in _exchanges(society_flow(ranges)).splitlines() if "ParticipantId" in line]
    assert len(sent) > 2
    assert all("REPARTITION_BY_NUM" in line for line in sent)

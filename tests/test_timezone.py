"""Results do not depend on the session time zone."""

import pytest

from playbill.plans import star as S

from tests import golden


def _snapshot(spark):
    w = golden.warehouse(spark)
    flat = S.flatten_star_from_ranges(
        w.keyed_ranges, w.dim_date, w.dim_time, w.society_bridge, w.dim_society, w.dim_venue, w.dim_story
    )
    dates = w.dim_date.where("DateKey % 997 = 1 OR DateValue BETWEEN '2019-03-30' AND '2019-04-01'")
    return (
        sorted(map(tuple, w.fact.collect())),
        sorted(map(tuple, flat.collect()), key=repr),
        sorted(map(tuple, dates.collect())),
        sorted(map(tuple, w.dim_time.collect())),
    )


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata", "Europe/London"])
def test_same_results_in_any_session_zone(spark, zone):
    original = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        baseline = _snapshot(spark)
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert _snapshot(spark) == baseline
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)

"""Hot keys: one show with a third of all ranges, most shows on the empty society list."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from playbill.operators import keys as K
from playbill.plans import star as S

from tests import golden


def _hot_sources():
    # Made-up listings: show 1 gets a third of the ranges; shows 100.. all use the empty list.
    shows = list(golden.SHOWS) + [(100 + i, f"Play {i}", "A", "drama", "[]", "£3", 1) for i in range(60)]
    ranges = list(golden.RANGES)
    for i in range(60):
        day = dt.date(2010, 1, 1) + dt.timedelta(days=i * 3)
        ranges.append((100 + i, f"{day} 18:00:00", str(day + dt.timedelta(days=1)), 1, None))
    for i in range(70):
        day = dt.date(2011, 1, 1) + dt.timedelta(days=i * 2)
        ranges.append((1, f"{day} 19:00:00", str(day), 2, None))
    return shows, ranges


def test_hot_show_and_hot_list(spark):
    shows, ranges = _hot_sources()
    w = golden.warehouse(spark, show_listings=shows, performance_ranges=ranges)
    fact = w.fact.collect()
    # Golden part: 11 rows; 60 two-day runs; 70 one-day performances of show 1 (UTC 19:00 is 19:00 in winter).
    assert len(fact) == 11 + 60 * 2 + 70
    keys = [(r.PerformanceDateKey, r.PerformanceTimeKey, r.VenueKey, r.ShowId) for r in fact]
    assert len(keys) == len(set(keys))
    assert sum(1 for r in fact if r.SocietyComboKey == 1) == 1 + 60 * 2
    flat = S.flatten_star_from_ranges(
        w.keyed_ranges, w.dim_date, w.dim_time, w.society_bridge, w.dim_society, w.dim_venue, w.dim_story
    )
    assert flat.count() == 15 + 60 * 2 + 70 * 2


def test_hot_list_is_broadcast(spark):
    shows, ranges = _hot_sources()
    w = golden.warehouse(spark, show_listings=shows, performance_ranges=ranges)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        w.show_attributes.explain()
    plan = out.getvalue()
    assert "BroadcastHashJoin" in plan
    assert "Union" in plan


def test_heavy_keys_are_found_and_spread(spark):
    # Key 1 has a third of the rows, key 2 a few too many for one task; NULL keys match nothing.
    many = spark.range(9000).select(
        F.when(F.col("id") % 3 == 0, 1).when(F.col("id") < 900, 2).when(F.col("id") == 901, None)
        .otherwise(F.col("id")).cast("long").alias("k"), "id",
    )
    one = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (1000, "d"), (-5, "e"), (None, "f")], "k long, name string")
    found = {r["k"]: r["_pieces"] for r in K.heavy_keys(many, "k", 500).collect()}
    assert found == {1: 6, 2: 2}
    for how in ("inner", "left"):
        spread = K.join_spreading_heavy_keys(many, one, "k", how, most_rows=500)
        plain = many.join(one, "k", how)
        assert spread.columns == plain.columns
        assert sorted(map(tuple, spread.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_hot_show_is_split_without_adaptive_execution(spark):
    many = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id")).alias("k"), "id")
    one = spark.range(30_000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("twice"))
    before = {c: spark.conf.get(c) for c in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spread = K.join_spreading_heavy_keys(many, one, "k", most_rows=200)
        tasks = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
        alone = [r["count"] for r in many.join(one, "k").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)
    assert sum(tasks) == sum(alone) == 30_000
    assert max(alone) > 10_000 and max(tasks) < 6_000

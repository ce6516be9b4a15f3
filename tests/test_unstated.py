"""Jobs without an SQL statement: checked against brute force, exact counts or a round trip."""


import pytest
from pyspark.sql import functions as F

from playbill import Warehouse, jobs
from playbill.plans import reload as R
from playbill.plans import reports as A
from playbill.plans import star as S
from playbill.sources.io import read_csv

from tests import golden


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_sketches_within_bounds(spark, small):
    w = Warehouse(spark, small)
    approx = A.approx_distinct_shows_by_venue_year(w)
    exact = w.expanded.groupBy(F.col("ResolvedVenueId").alias("VenueId"), A._ay()).agg(
        F.count_distinct("ShowId").alias("xs"), F.count_distinct("PerformanceDateKey").alias("xd"),
        F.count(F.lit(1)).alias("xp"))
    rows = approx.join(exact, ["VenueId", "AcademicYearNum"], "full_outer").collect()
    assert rows and all(r.Shows is not None and r.xs is not None for r in rows)
    assert all(r.Performances == r.xp for r in rows)
    for est, true in (("Shows", "xs"), ("Days", "xd")):
        errors = [abs(r[est] - r[true]) / r[true] for r in rows]
        assert max(errors) <= 0.15
        assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantile_sketch_rank_error(spark, small):
    w = Warehouse(spark, small)
    got = {r.AcademicYearNum: r for r in A.approx_price_quantiles_by_year(w).collect()}
    values = {}
    for r in w.fact_by_show_year.where("MaxTicketPrice_GBP IS NOT NULL").collect():
        values.setdefault(r.AcademicYearNum, []).append(r.MaxTicketPrice_GBP)
    assert set(got) == set(values)
    for year, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[year].PricedShows == n
        for name, q in A.REPORTED_QUANTILES:
            v = got[year][name]
            # Some rank of the returned value lies within 1% of n of q*n.
            lo = sum(x < v for x in vals) + 1
            hi = sum(x <= v for x in vals)
            target = q * n
            assert v in vals
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (year, name)


def test_coproduction_groups_match_union_find(spark, small):
    w = Warehouse(spark, small)
    got = {r.SocietyId: (r.GroupId, r.GroupSize) for r in A.society_coproduction_groups(w).collect()}
    members = {}
    for r in w.resolved_society_keys.where("ResolvedSocietyId > 0").collect():
        members.setdefault(r.SocietyComboKey, set()).add(r.ResolvedSocietyId)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for group in members.values():
        first = min(group)
        for s in group:
            a, b = find(first), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = set().union(*members.values())
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), set()).add(n)
    want = {n: (min(c), len(c)) for c in comps.values() for n in c}
    assert got == want


def test_star_csv_round_trip(spark, scratch_dir):
    w = golden.warehouse(spark)
    tables = {name: getattr(w, attr) for name, attr in R.STORED_TABLES.items()}
    written = dict(S.export_tables(tables, f"{scratch_dir}/csv"))
    for name, df in tables.items():
        back = read_csv(spark, f"{scratch_dir}/csv/{name}", df.schema)
        assert written[name] == df.count()
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr), name


def test_flat_csv_round_trip_keeps_text(spark, scratch_dir):
    # Made-up titles with the characters a CSV dialect can damage.
    shows = [s if s[0] != 1 else (1, 'He said "Hi", then\nleft ', "  Spaced  ", "drama", "[1,2]", "£5/£7", 1)
             for s in golden.SHOWS]
    w = golden.warehouse(spark, show_listings=shows)
    flat = S.flatten_star_from_ranges(
        w.keyed_ranges, w.dim_date, w.dim_time, w.society_bridge, w.dim_society, w.dim_venue, w.dim_story
    )
    S.export_tables({"performances": flat}, f"{scratch_dir}/flat")
    back = read_csv(spark, f"{scratch_dir}/flat/performances", flat.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, flat.collect()), key=repr)


def test_stream_jobs_equal_batch(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    w = Warehouse(spark, src)
    fact = jobs.stream_fact_performances(spark, src)
    assert sorted(map(tuple, fact.collect())) == sorted(map(tuple, w.fact.collect()))
    daily = jobs.stream_daily_performance_counts(spark, src)
    want = w.performance_days.groupBy("PerformanceDateKey").agg(
        F.count(F.lit(1)).alias("Performances"), F.count_distinct("ShowId").alias("Shows"))
    assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, want.collect()))

"""Stored loads: publish on success, rejection leaves the current load, incremental merges."""

import pytest
from pyspark.sql import functions as F

from playbill import Warehouse
from playbill.plans import reload as R
from playbill.plans.incremental import incremental_reload
from playbill.plans.quality import LoadRejected

from tests import golden


def _natural_fact(spark, root, load_id):
    """Fact rows with every key replaced by the natural values it stands for."""
    t = {n: R.read_table(spark, root, n, load_id) for n in ("fct_performances", "dim_story", "dim_venue")}
    combos = R.read_table(spark, root, R.COMBO_KEYS, load_id)
    rows = (
        t["fct_performances"]
        .join(t["dim_story"], "StoryKey")
        .join(t["dim_venue"].select("VenueKey", "VenueId"), "VenueKey")
        .join(combos, "SocietyComboKey")
        .drop("StoryKey", "VenueKey", "SocietyComboKey")
    )
    return sorted((tuple(r) for r in rows.select(sorted(rows.columns)).collect()), key=repr)


def _tables(spark, root, load_id):
    return {n: sorted((tuple(r) for r in R.read_table(spark, root, n, load_id).collect()), key=repr)
            for n in R.STORED_TABLES}


def test_reload_is_repeatable_and_rejection_keeps_current(spark, scratch_dir):
    root = f"{scratch_dir}/wh"
    first = R.reload_warehouse(golden.warehouse(spark), root)
    second = R.reload_warehouse(golden.warehouse(spark), root)
    assert R.current_load(spark, root) == second
    assert _tables(spark, root, first) == _tables(spark, root, second)
    assert len(_tables(spark, root, second)["fct_performances"]) == 11

    bad_ranges = golden.RANGES + [(1, "2019-10-25 18:45:00", "2019-10-25", 1, None)]
    with pytest.raises(LoadRejected):
        R.reload_warehouse(golden.warehouse(spark, performance_ranges=bad_ranges), root)
    bad_shows = golden.SHOWS + [(7, None, "A", "drama", "[]", None, 1)]
    with pytest.raises(LoadRejected):
        R.reload_warehouse(golden.warehouse(spark, show_listings=bad_shows), root)
    assert R.current_load(spark, root) == second


def test_no_person_or_user_column_is_stored(spark, scratch_dir):
    root = f"{scratch_dir}/wh"
    load = R.reload_warehouse(golden.warehouse(spark), root)
    for name in R.STORED_TABLES:
        cols = {c.lower() for c in R.read_table(spark, root, name, load).columns}
        assert not cols & {"pid", "participantid", "userid", "email", "role"}, name


def test_incremental_matches_full_reload(spark, scratch_dir):
    inc_root, full_root = f"{scratch_dir}/inc", f"{scratch_dir}/full"
    incremental_reload(golden.warehouse(spark), inc_root)  # nothing stored yet: a full load
    shows = [s for s in golden.SHOWS if s[0] != 6] + [
        (6, "revue", None, "comedy", '["1"]', "£4", 1),  # price changed
        (10, "Medea", "Euripides", "drama", "[2,1]", "£2", 1),  # new show, story and combination
    ]
    ranges = golden.RANGES + [
        (10, "2021-01-05 19:00:00", "2021-01-06", 77, None),
        (3, "2004-11-01 19:00:00", "2004-11-01", 2, None),  # new range of an existing show
    ]
    venues = golden.VENUES + [(77, "New Hall", "NH", None, None, None, None)]  # venue 77 becomes curated
    credits = golden.CREDITS + [(10, 20, "cast", "Medea", 1)]
    changed = dict(show_listings=shows, performance_ranges=ranges, venues=venues, show_credits=credits)
    inc_load = incremental_reload(golden.warehouse(spark, **changed), inc_root)
    full_load = R.reload_warehouse(golden.warehouse(spark, **changed), full_root)
    assert _natural_fact(spark, inc_root, inc_load) == _natural_fact(spark, full_root, full_load)
    # Unchanged members keep their keys.
    old = {r.StoryName + r.StoryAuthor: r.StoryKey for r in R.read_table(spark, inc_root, "dim_story").collect()}
    assert old["HamletShakespeare"] == 1
    medea = R.read_table(spark, inc_root, "fct_performances").where(F.col("ShowId") == 10).collect()
    assert len(medea) == 2 and {r.VenueKey for r in medea} == {4}


def test_reports_over_published_load_match_rebuilt(spark, scratch_dir):
    from playbill.plans import reports as A
    from playbill.plans.reload import PublishedWarehouse

    root = f"{scratch_dir}/wh"
    sources = golden.write_sources(spark, f"{scratch_dir}/src")
    rebuilt = Warehouse(spark, sources)
    R.reload_warehouse(rebuilt, root)
    published = PublishedWarehouse(spark, root, sources)
    for report in (A.measure_summary, A.venue_activity_by_term, A.society_activity_by_year, A.weekday_timeslot_profile,
                   A.price_summary_by_category, A.top_venues_by_year, A.story_revivals, A.participants_by_year,
                   A.society_combo_usage, A.show_run_summary):
        got = sorted(map(tuple, report(published).collect()), key=repr)
        want = sorted(map(tuple, report(rebuilt).collect()), key=repr)
        assert got == want, report.__name__


def _reloaded_both_ways(spark, scratch_dir, before, after):
    """The stored fact after an incremental load, and after a full one, with dimension ids for keys."""
    from playbill.plans.incremental import incremental_reload
    from playbill.plans.reload import read_table, reload_warehouse

    def told(root, load):
        t = {n: read_table(spark, root, n, load) for n in ("fct_performances", "dim_venue", "dim_society", "dim_society_combo", "dim_story")}
        societies = t["dim_society_combo"].join(t["dim_society"], "SocietyKey").select("SocietyComboKey", "SocietyId")
        rows = t["fct_performances"].join(t["dim_venue"], "VenueKey").join(societies, "SocietyComboKey").join(t["dim_story"], "StoryKey")
        return sorted(rows.select("ShowId", "PerformanceDateKey", "VenueId", "SocietyId", "StoryName", "CountOfCast").collect())

    merged = f"{scratch_dir}/merged"
    reload_warehouse(Warehouse.from_frames(spark, **before), merged)
    first = told(merged, incremental_reload(Warehouse.from_frames(spark, **after), merged))
    whole = f"{scratch_dir}/whole"
    return first, told(whole, reload_warehouse(Warehouse.from_frames(spark, **after), whole))


def _tiny_sources(spark, lists, credit, societies=(), venues=()):
    from playbill.sources.schemas import SOURCES

    rows = {
        "show_listings": [(i + 1, f"Play {i}", None, "drama", text, None, 1) for i, text in enumerate(lists)],
        "performance_ranges": [(i + 1, "2020-01-10 19:00:00", "2020-01-11", 5, None) for i in range(len(lists))],
        "show_credits": [(1, 9, *credit, 1)],
        "societies": [(i, f"Society {i}", f"S{i}", None) for i in societies],
        "venues": [(i, f"Hall {i}", None, None, None, None, None) for i in venues],
        "site_users": [],
        "term_periods": [],
    }
    return {name: spark.createDataFrame(rows[name], schema) for name, schema in SOURCES.items()}


def test_credit_moved_between_null_columns_is_a_change(spark, scratch_dir):
    before = _tiny_sources(spark, ["[]"], (None, "cast"))
    after = _tiny_sources(spark, ["[]"], ("cast", None))
    merged, whole = _reloaded_both_ways(spark, scratch_dir, before, after)
    assert merged == whole and merged[0]["CountOfCast"] == 1


def test_first_members_never_take_reserved_keys(spark, scratch_dir):
    before = _tiny_sources(spark, ["[]", "[]"], ("cast", "x"))
    after = _tiny_sources(spark, ["[]", "[1]"], ("cast", "x"), societies=[1], venues=[5])
    merged, whole = _reloaded_both_ways(spark, scratch_dir, before, after)
    assert merged == whole
    assert {(r["ShowId"], r["SocietyId"], r["VenueId"]) for r in merged} == {(1, -3, 5), (2, 1, 5)}


def test_term_without_a_name_stays_without_one(spark):
    import datetime as dt

    from playbill.plans.dimensions import dim_date
    from playbill.sources.schemas import TERM_PERIODS

    terms = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 3), None, None, None),
         (dt.datetime(2021, 1, 1), dt.datetime(9999, 1, 1), "Aut", "Autumn", "Autumn 2021")],
        TERM_PERIODS,
    )
    names = {str(r["DateValue"]): r["AcademicTermName"] for r in dim_date(spark, terms).collect()}
    assert names["2020-01-02"] is None
    assert names["2020-01-03"] == "Undefined"
    assert names["2049-12-31"] == "Autumn"


def test_reports_plan_no_surrogate_keys(spark, data_dir):
    from playbill import jobs

    for job in (jobs.venue_activity_by_term, jobs.price_tokens, jobs.cast_size_distribution):
        plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
        # Stored surrogate keys show as scans of checkpointed rows.
        assert "LogicalRDD" not in plan, job.__name__


def test_stopped_table_store_leaves_the_tables_before_it(spark, scratch_dir):
    from playbill.plans.reload import current_load, read_table, store_tables

    def reject(folder):
        raise RuntimeError("stopped")

    first = {"members": spark.range(3), "bridge": spark.range(4)}
    load = store_tables(spark, scratch_dir, first)
    with pytest.raises(RuntimeError, match="stopped"):
        store_tables(spark, scratch_dir, {"members": spark.range(30), "bridge": spark.range(40)}, reject)
    assert current_load(spark, scratch_dir) == load
    assert [read_table(spark, scratch_dir, name).count() for name in first] == [3, 4]


def test_audit_and_export_show_what_the_load_stored(spark, scratch_dir):
    from playbill import jobs
    from playbill.plans import reload

    source = f"{scratch_dir}/sources"
    for name, df in _tiny_sources(spark, ["[]", "[1]"], ("cast", "x"), societies=[1], venues=[5]).items():
        df.write.parquet(f"{source}/{name}.parquet")
    built = {r["TableName"]: r["RowCount"] for r in jobs.rowcount_audit(spark, source).collect()}
    jobs.warehouse_reload(spark, source)
    assert {r["TableName"]: r["RowCount"] for r in jobs.rowcount_audit(spark, source).collect()} == built
    assert built["fct_performances"] == 4

    # A load that lost a row of its fact.
    root = jobs.store_root(spark, source)
    tables = {t: reload.read_table(spark, root, t) for t in (*reload.STORED_TABLES, reload.COMBO_KEYS)}
    reload.store_tables(spark, root, tables | {"fct_performances": tables["fct_performances"].limit(3)})
    assert {r["TableName"]: r["RowCount"] for r in jobs.rowcount_audit(spark, source).collect()}["fct_performances"] == 3
    assert {r["TableName"]: r["RowCount"] for r in jobs.export_star_tables_csv(spark, source).collect()}["fct_performances"] == 3

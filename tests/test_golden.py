"""The hand-worked warehouse end to end: dimensions, bridge, fact and flat table."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from playbill.plans import extract as E
from playbill.plans import quality as Q
from playbill.plans import star as S

from tests import golden


@pytest.fixture(scope="module")
def w(spark):
    return golden.warehouse(spark)


def test_dim_society(w):
    rows = sorted((r.SocietyKey, r.SocietyId, r.SocietyAffiliatedCollege) for r in w.dim_society.collect())
    assert rows == [(1, -1, "N/A"), (2, -2, "N/A"), (3, -3, "N/A"), (4, 1, "N/A"), (5, 2, "North")]


def test_dim_venue(w):
    rows = {r.VenueKey: r for r in w.dim_venue.collect()}
    assert rows[1].VenueId == -1 and rows[1].VenueLatitude == Decimal("52.21273")
    assert rows[2].VenueName == "Main Theatre" and rows[2].VenueAffiliatedCollege == "None"
    assert (rows[2].VenueLatitude, rows[2].VenueLongitude) == (Decimal("52.20845"), Decimal("0.11988"))
    assert rows[3].VenueNameShort == "Studio" and rows[3].VenueLatitude is None


def test_dim_story(w):
    rows = sorted((r.StoryKey, r.StoryName, r.StoryAuthor, r.StoryType) for r in w.dim_story.collect())
    assert rows == [
        (1, "Hamlet", "Shakespeare", "drama"),
        (2, "Revue", "Unknown Author", "comedy"),
        (3, "revue", "Unknown Author", "comedy"),
    ]
    assert w.distinct_stories.count() == 5


def test_combos_and_bridge(w):
    keys = {r.SocietyComboValueRaw: r.SocietyComboKey for r in w.combo_keys.collect()}
    assert keys == {"[]": 1, '["1"]': 2, '["X",99,"Y"]': 3, "[1,2]": 4, "[2]": 5}
    assert w.society_combos.count() == 8
    bridge = sorted(tuple(r) for r in w.society_bridge.select(
        "SocietyComboKey", "SocietyKey", "SocietyDisplaySortOrder").collect())
    assert bridge == [(1, 3, 1), (2, 1, 1), (3, 1, 1), (3, 2, 2), (4, 4, 1), (4, 5, 2), (5, 5, 1)]


def test_free_text_and_users(w):
    assert {r.SocietyNameRaw for r in E.freetext_societies(w.shows).collect()} == {"1", "X", "Y"}
    assert [r.VenueNameRaw for r in E.freetext_venues(w.ranges).collect()] == ["Hall", "Lawn", "Cellar"]
    users = {r.UserId: r.UserEmailDomain for r in E.anonymise_users(w.users).collect()}
    assert users == {1: "cam.ac.uk", 2: "cantab.net", 3: "other"}
    assert w.extract_ranges.count() == 7
    assert w.extract_credits.count() == 6


EXPECTED_SHOWS = {
    # show: (fact rows, time key, venue key, combo key, story key, min, max, cast, crew, band)
    1: (4, 238, 2, 4, 1, Decimal("5.00"), Decimal("7.00"), 2, 1, 0),
    2: (3, 235, 1, 5, 1, Decimal("0.00"), Decimal("0.00"), 0, 0, 1),
    3: (2, 169, 3, 3, 2, None, None, 0, 0, 0),
    4: (1, 85, 1, 1, 2, None, None, 0, 0, 0),
    6: (1, 253, 1, 2, 3, Decimal("0.00"), Decimal("3.00"), 0, 0, 0),
}


def test_fact(w):
    fact = w.fact.collect()
    assert len(fact) == 11
    by_show = {}
    for r in fact:
        by_show.setdefault(r.ShowId, []).append(r)
    assert set(by_show) == set(EXPECTED_SHOWS)
    for show, (n, tk, vk, ck, sk, lo, hi, cast, crew, band) in EXPECTED_SHOWS.items():
        rows = by_show[show]
        assert len(rows) == n, show
        for r in rows:
            assert (r.PerformanceTimeKey, r.VenueKey, r.SocietyComboKey, r.StoryKey) == (tk, vk, ck, sk), show
            assert (r.MinTicketPrice_GBP, r.MaxTicketPrice_GBP) == (lo, hi), show
            assert (r.CountOfCast, r.CountOfCrew, r.CountOfBand) == (cast, crew, band), show
    stamps = sorted(r.PerformanceDateTimeStamp for r in by_show[1])
    # The first start is converted once and its wall time reused across the clock change.
    assert stamps == [dt.datetime(2019, 10, d, 19, 47) for d in (25, 26, 27, 28)]
    assert sorted(r.PerformanceDateTimeStamp.date() for r in by_show[2]) == [
        dt.date(2020, 2, 27), dt.date(2020, 2, 28), dt.date(2020, 2, 29)]


def test_flat(w):
    flat = S.flatten_star_from_ranges(
        w.keyed_ranges, w.dim_date, w.dim_time, w.society_bridge, w.dim_society, w.dim_venue, w.dim_story
    )
    assert len(flat.columns) == 64
    rows = flat.collect()
    assert len(rows) == 15
    show3 = [r for r in rows if r.ShowId == 3]
    assert [r.DateValue for r in show3] == [dt.date(2004, 10, 1)] * 2
    terms = {(r.DateValue, r.AcademicTermNameShort) for r in rows if r.ShowId == 1}
    assert terms == {(dt.date(2019, 10, 25), "A"), (dt.date(2019, 10, 26), "A"),
                     (dt.date(2019, 10, 27), "B"), (dt.date(2019, 10, 28), "B")}
    assert {r.AcademicTermName for r in rows if r.ShowId != 1} == {"Undefined"}
    # The same rows come from the stored-fact form of the join.
    stored_form = S.flatten_star(w.fact, w.dim_date, w.dim_time, w.society_bridge, w.dim_society,
                                 w.dim_venue, w.dim_story)
    assert sorted(map(tuple, stored_form.collect())) == sorted(map(tuple, rows))


def test_quality_clean(w):
    assert Q.load_violations(w).count() == 0
    assert Q.grain_collisions(w.expanded).count() == 0
    audit = {r.TableName: r.RowCount for r in Q.rowcount_audit(w).collect()}
    assert len(audit) == 21
    assert audit["fct_performances"] == 11 and audit["extract_fct_performances"] == 7
    assert audit["dim_date"] == 49674 and audit["dim_time"] == 288


def test_violations_found(spark):
    shows = golden.SHOWS + [
        (7, None, "A", "", "[2.5]", None, 1),
        (8, "T", "A", "drama", "not json", None, 1),
        (9, "T", "A", "drama", None, None, 1),
    ]
    ranges = golden.RANGES + [(9, "2019-10-25 18:00:00", "2019-10-25", 1, None)]
    societies = golden.SOCIETIES + [(3, None, None, None)]
    w = golden.warehouse(spark, show_listings=shows, performance_ranges=ranges, societies=societies)
    found = {(r.ViolationType, r.EntityId) for r in Q.load_violations(w).collect()}
    assert found == {
        ("null_title", 7), ("null_category", 7), ("unkeyed_element", 7), ("malformed_list", 8),
        ("no_combo", 9), ("null_society_name", 3), ("null_society_shortname", 3),
    }


def test_grain_collisions(spark):
    ranges = golden.RANGES + [
        (1, "2019-10-25 18:45:00", "2019-10-25", 1, None),  # 19:45 local: the slot of the 19:47 start
        (2, "2020-02-27 19:30:00", "2020-02-27", None, "Yard"),
    ]
    w = golden.warehouse(spark, performance_ranges=ranges)
    rows = {(r.ShowId, r.PerformanceDate, r.PerformanceTimeKey, r.VenueId, r.RowCount)
            for r in Q.grain_collisions(w.expanded).collect()}
    assert (2, dt.date(2020, 2, 27), 235, -1, 2) in rows
    assert (1, dt.date(2019, 10, 25), 238, 1, 2) in rows

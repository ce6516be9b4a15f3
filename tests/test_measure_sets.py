"""Grouping sets of the measure summary, against sums over the rows of the flat table."""

from collections import defaultdict

import pytest

from playbill.plans import reports as A
from playbill.plans.warehouse import ReportRanges, Warehouse

PRICES, COUNTS = ["MinTicketPrice_GBP", "MaxTicketPrice_GBP"], ["CountOfCast", "CountOfCrew", "CountOfBand"]


def test_sets_equal_separate_sums(spark, data_dir):
    source = f"{data_dir}/odd"
    sets = [["AcademicYear"], ["VenueName", "AcademicYear"], ["StoryType"], []]
    got = A.summarise_measures(ReportRanges(spark, source, measures=True), [*sets, ["AcademicYear", "VenueName"]])
    got = {tuple(r[:4]): tuple(r[4:]) for r in got.collect()}
    chosen = ["AcademicYear", "VenueName", "StoryType"]
    flat = Warehouse(spark, source).flat_performances.select(
        *chosen, "ShowId", "PerformanceDateTimeStamp", "VenueId", "SocietyId", *PRICES, *COUNTS).collect()
    want = {}
    for by in sets:
        groups = defaultdict(list)
        for r in flat:
            groups[tuple(r[c] if c in by else None for c in chosen)].append(r)
        for key, rows in groups.items():
            shows = defaultdict(list)
            for r in rows:
                shows[r.ShowId].append(r)
            most = {c: [max(v) for s in shows.values() if (v := [r[c] for r in s if r[c] is not None])] for c in PRICES + COUNTS}
            low, high = (most[c] for c in PRICES)
            want[(",".join(c for c in chosen if c in by), *key)] = (
                len({(r.ShowId, r.PerformanceDateTimeStamp, r.VenueId) for r in rows}), len(shows),
                len({r.VenueId for r in rows}), len({r.SocietyId for r in rows}),
                pytest.approx(float(sum(low)) / len(low)) if low else None,
                pytest.approx(float(sum(high)) / len(high)) if high else None,
                min(low, default=None), max(high, default=None), *[sum(most[c]) for c in COUNTS])
    assert len(got) > 20 and got == want


def test_unknown_grouping_is_refused(spark, data_dir):
    with pytest.raises(ValueError):
        A.summarise_measures(ReportRanges(spark, f"{data_dir}/odd", measures=True), [["Nobody"]])


def test_reports_store_no_keys(spark, data_dir, monkeypatch):
    from playbill import jobs
    from playbill.plans import dimensions

    def refuse(*args, **kwargs):
        raise AssertionError("a report sorts surrogate keys")

    monkeypatch.setattr(dimensions, "dense_keys", refuse)
    for job in (jobs.measure_summary, jobs.society_activity_by_year, jobs.shows_by_category_and_year, jobs.story_revivals,
                jobs.price_summary_by_category, jobs.society_combo_usage, jobs.invalid_society_references):
        job(spark, f"{data_dir}/odd").schema

"""Runnable jobs: each takes a SparkSession and the folder holding the source tables.

Every function here reads the sources from ``source_dir`` (one Parquet file
or folder per table, named as in :mod:`playbill.sources.schemas`) and returns
a DataFrame. Jobs that store tables write them under
:func:`playbill.session.warehouse_root`, in a folder of their own per source
folder, and return what they stored, read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playbill.functions import dates as D
from playbill.plans import curation as V
from playbill.plans import exports as X
from playbill.plans import extract as E
from playbill.plans import fact as P
from playbill.plans import people as H
from playbill.plans import quality as Q
from playbill.plans import release as L
from playbill.plans import reload as R
from playbill.plans import reports as A
from playbill.plans import typed_societies as N
from playbill.plans.warehouse import ReportRanges, Warehouse
from playbill.session import warehouse_root


def store_root(spark: SparkSession, source_dir: str) -> str:
    """Folder where jobs over ``source_dir`` keep their stored tables."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/store-{tag}"


def _w(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(spark, source_dir)


def _ranges(spark: SparkSession, source_dir: str, measures: bool = False) -> ReportRanges:
    """For reports that need no story, combination or stored venue key."""
    return ReportRanges(spark, source_dir, measures)


def _store(spark: SparkSession, source_dir: str, tables: dict[str, DataFrame], check=None) -> DataFrame:
    """Stores ``tables`` as one load of their own and returns the first, read back."""
    name = next(iter(tables))
    root = f"{store_root(spark, source_dir)}/tables/{name}"
    return R.read_table(spark, root, name, R.store_tables(spark, root, tables, check))


def _latest(spark: SparkSession, source_dir: str) -> Warehouse | None:
    """The published load of the warehouse, if there is one."""
    root = store_root(spark, source_dir)
    load_id = R.current_load(spark, root)
    return R.PublishedWarehouse(spark, root, source_dir, load_id) if load_id else None


# ------------------------------------------------------------------- extracts


def authorised_shows(spark, source_dir):
    """Published show listings."""
    return _w(spark, source_dir).authorised_shows


def extract_terms(spark, source_dir):
    """Academic periods with date bounds."""
    return E.extract_terms(_w(spark, source_dir).terms)


def extract_societies(spark, source_dir):
    """Curated societies under warehouse names."""
    return E.extract_societies(_w(spark, source_dir).societies)


def extract_venues(spark, source_dir):
    """Curated venues with rounded coordinates."""
    return E.extract_venues(_w(spark, source_dir).venues)


def anonymise_users(spark, source_dir):
    """Website accounts reduced to dates and an email class."""
    return E.anonymise_users(_w(spark, source_dir).users)


def extract_ranges(spark, source_dir):
    """Clean, de-duplicated performance ranges of published shows."""
    return _w(spark, source_dir).extract_ranges


def extract_credits(spark, source_dir):
    """Credits of published shows without names."""
    return _w(spark, source_dir).extract_credits


def distinct_stories(spark, source_dir):
    """Distinct raw story triples of published shows."""
    return _w(spark, source_dir).distinct_stories


def freetext_societies(spark, source_dir):
    """Typed-in society names of published shows."""
    return E.freetext_societies(_w(spark, source_dir).shows)


def freetext_venues(spark, source_dir):
    """Typed-in venue texts, shortest first."""
    return E.freetext_venues(_w(spark, source_dir).ranges)


def clean_society_lists(spark, source_dir):
    """Stored society lists with their cleaned text."""
    return E.clean_society_lists(_w(spark, source_dir).shows)


def repair_range_dates(spark, source_dir):
    """Parsed local starts and repaired end dates of every range."""
    return E.repair_range_dates(_w(spark, source_dir).ranges)


def clean_stories(spark, source_dir):
    """Raw story triples with their cleaned form."""
    return E.clean_stories(_w(spark, source_dir).distinct_stories)


# ------------------------------------------------------------ dimensions, keys


def society_combos(spark, source_dir):
    """Keyed society combinations unpacked into positioned elements."""
    return _w(spark, source_dir).society_combos


def resolve_society_keys(spark, source_dir):
    """Each list element's society member."""
    return _w(spark, source_dir).resolved_society_keys


def society_bridge(spark, source_dir):
    """Combination-to-member bridge; stored as dim_society_combo."""
    w = _w(spark, source_dir)
    return _store(spark, source_dir, {"dim_society_combo": w.society_bridge})


def story_key_map(spark, source_dir):
    """Raw story triples with the key of their cleaned story."""
    return _w(spark, source_dir).story_key_map


def install_date_dimension(spark, source_dir):
    """The date dimension with academic terms; stored as dim_date."""
    w = _w(spark, source_dir)
    return _store(spark, source_dir, {"dim_date": w.dim_date})


def load_dim_society(spark, source_dir):
    """Society dimension with sentinels; stores it and the bridge. NULL names fail the load."""
    w = _w(spark, source_dir)
    bad = (
        Q.load_violations(w)
        .where(F.col("ViolationType").isin("null_society_name", "null_society_shortname"))
        .limit(5)
        .collect()
    )
    if bad:
        raise Q.LoadRejected("society dimension rejected: " + "; ".join(f"{r.ViolationType} {r.EntityId}" for r in bad))
    return _store(spark, source_dir, {"dim_society": w.dim_society, "dim_society_combo": w.society_bridge})


def load_typed_societies(spark, source_dir):
    """Society dimension and bridge in which every typed-in name is a member; stores both, returns the members."""
    w = _w(spark, source_dir)
    members = N.typed_society_members(w)
    bridge = N.typed_society_bridge(w, members)
    return _store(
        spark, source_dir,
        {"dim_society_typed": N.with_combo_counts(members, bridge), "dim_society_combo_typed": bridge},
        lambda base: N.check_typed_societies(w, spark.read.parquet(f"{base}/dim_society_combo_typed")),
    )


def load_dim_venue(spark, source_dir):
    """Venue dimension with the typed-in sentinel; NULL names fail the load."""
    w = _w(spark, source_dir)
    if w.venues.where(F.col("name").isNull()).limit(1).count():
        raise Q.LoadRejected("venue dimension rejected: a curated venue has no name")
    return _store(spark, source_dir, {"dim_venue": w.dim_venue})


def _check_stories(w: Warehouse) -> None:
    if not w.dim_story.where(F.col("StoryName").isNull() | F.col("StoryType").isNull()).isEmpty():
        raise Q.LoadRejected("story dimension rejected: a published show has no title or category")


def load_dim_story(spark, source_dir):
    """Story dimension keyed in (author, title) order; NULL title or category fails the load."""
    w = _w(spark, source_dir)
    _check_stories(w)
    return _store(spark, source_dir, {"dim_story": w.dim_story})


def load_fact_performances(spark, source_dir):
    """The performance fact, stored after its grain and key constraints pass."""
    root = f"{store_root(spark, source_dir)}/tables/fct_performances"
    return R.read_table(spark, root, "fct_performances", R.store_fact(_w(spark, source_dir), root))


def load_fact_participations(spark, source_dir):
    """Who took part in which show, by keys that identify nobody; fails where the story dimension does."""
    w = _w(spark, source_dir)
    _check_stories(w)
    return _store(spark, source_dir, {"fact_participations": H.fact_participations(w)})


# ------------------------------------------------------------------- lookups


def _ranges_with(w: Warehouse, per_show: DataFrame) -> DataFrame:
    """Clean ranges of published shows joined to one per-show lookup."""
    return w.clean_ranges.join(per_show, "ShowId")


def lookup_story_key(spark, source_dir):
    """Story key of each clean range; only the story lookup is planned."""
    w = _w(spark, source_dir)
    return _ranges_with(w, P.story_keys_by_show(w.shows, w.dim_story)).select(
        "ShowId", "PerformanceRangeStartDateTime", "PerformanceRangeEndDate", "VenueId", "StoryKey"
    )


def lookup_time_key(spark, source_dir):
    """Five-minute slot key of each clean range's local start; needs no lookup at all."""
    return _w(spark, source_dir).clean_ranges.select(
        "ShowId",
        "PerformanceRangeStartDateTime",
        "PerformanceTime",
        D.slot_key("PerformanceTime").alias("PerformanceTimeKey"),
    )


def lookup_venue_key(spark, source_dir):
    """Venue member of each clean range."""
    w = _w(spark, source_dir)
    keyed = w.clean_ranges.join(P.venue_keys(w.dim_venue), "VenueId", "left")
    return keyed.select(
        "ShowId",
        "PerformanceRangeStartDateTime",
        "VenueId",
        F.when(F.col("VenueKey").isNotNull(), F.col("VenueId")).otherwise(F.lit(-1)).cast("long").alias(
            "ResolvedVenueId"
        ),
        F.coalesce("VenueKey", F.lit(1)).cast("long").alias("VenueKey"),
    )


def lookup_combo_key(spark, source_dir):
    """Society combination key of each clean range."""
    w = _w(spark, source_dir)
    return _ranges_with(w, P.combo_keys_by_show(w.shows, w.combo_keys)).select(
        "ShowId", "PerformanceRangeStartDateTime", "SocietyComboValueRaw", "SocietyComboKey"
    )


def attach_measures(spark, source_dir):
    """Price bounds and head counts of each clean range; needs no surrogate key."""
    w = _w(spark, source_dir)
    return _ranges_with(w, P.measures_by_show(w.shows, w.participant_counts)).select(
        "ShowId",
        "PerformanceRangeStartDateTime",
        "PriceRaw",
        "MinTicketPrice_GBP",
        "MaxTicketPrice_GBP",
        "CountOfCast",
        "CountOfCrew",
        "CountOfBand",
    )


def expand_date_ranges(spark, source_dir):
    """One row per performance day of each clean range."""
    return _w(spark, source_dir).performance_days.drop("PerformanceDate")


# -------------------------------------------------------------------- prices


def normalise_prices(spark, source_dir):
    """Price texts with 'free' and 'donation' rewritten as zero amounts."""
    return P.normalise_prices(_ranges(spark, source_dir).price_texts)


def price_tokens(spark, source_dir):
    """Money amounts found in each normalised price text."""
    return P.price_tokens(P.normalise_prices(_ranges(spark, source_dir).price_texts))


def calc_price(spark, source_dir):
    """Lowest and highest amount of each price text."""
    return P.calc_price(_ranges(spark, source_dir).price_texts)


def participant_counts(spark, source_dir):
    """Distinct cast, production team and band members per show."""
    return _w(spark, source_dir).participant_counts


# ---------------------------------------------------------------- quality


def load_violations(spark, source_dir):
    """Input rows that would make the reload fail."""
    return Q.load_violations(_w(spark, source_dir))


def grain_collisions(spark, source_dir):
    """Performances that would share a fact key."""
    w = _w(spark, source_dir)
    return Q.grain_collisions(P.venue_resolved_days(w.clean_ranges, w.venues))


def rowcount_audit(spark, source_dir):
    """Labelled row counts of source, staging and final tables.

    Final tables are counted as stored by the current load, so that rows lost on
    the way show up; before the first load, as a load would build them.
    """
    return Q.rowcount_audit(_latest(spark, source_dir) or _w(spark, source_dir))


def source_row_ledger(spark, source_dir):
    """What became of every listing, range and credit."""
    return Q.source_row_ledger(_w(spark, source_dir))


# ------------------------------------------------------------------ star


def flatten_star(spark, source_dir):
    """The published flat table: one row per performance and society from 2004/05."""
    return _w(spark, source_dir).flat_performances


def _exportable(spark, source_dir) -> Warehouse:
    """The current load or, before the first one, tables built from sources that a load would accept."""
    w = _latest(spark, source_dir)
    if w is None:
        w = _w(spark, source_dir)
        R.check_inputs(w)
        if not Q.grain_collisions(P.venue_resolved_days(w.clean_ranges, w.venues)).isEmpty():
            raise Q.LoadRejected("export rejected: performances share a fact key")
    return w


def export_flat_csv(spark, source_dir):
    """Writes the flat table as a folder of CSV parts; returns rows written."""
    tables = {"performances": _exportable(spark, source_dir).flat_performances}
    return X.publish_export(spark, store_root(spark, source_dir), tables, one_file=False)


def export_star_tables_csv(spark, source_dir):
    """Writes every final table as its own CSV file; returns rows written per table."""
    return export_chosen_tables(spark, source_dir, R.STORED_TABLES)


def export_chosen_tables(spark, source_dir, names=tuple(X.EXPORTABLE)):
    """Writes each named table as its own CSV file with a header; returns rows written per table.

    Exports the current load, keys as stored. The files become current together, and
    those of tables not named stay as they are.
    """
    tables = X.chosen_tables(_exportable(spark, source_dir), names)
    return X.publish_export(spark, store_root(spark, source_dir), tables)


def warehouse_reload(spark, source_dir):
    """Full reload of the stored warehouse; returns the stored fact."""
    root = store_root(spark, source_dir)
    load_id = R.reload_warehouse(_w(spark, source_dir), root)
    return R.read_table(spark, root, "fct_performances", load_id)


def incremental_reload(spark, source_dir):
    """Merges changed shows and members into the stored warehouse; returns the stored fact."""
    from playbill.plans.incremental import incremental_reload as merge

    root = store_root(spark, source_dir)
    load_id = merge(_w(spark, source_dir), root)
    return R.read_table(spark, root, "fct_performances", load_id)


def publish_release(spark, source_dir):
    """Reload, audit and CSV export that become current together; returns the audited row counts."""
    return L.publish_release(_w(spark, source_dir), store_root(spark, source_dir))


# -------------------------------------------------------------- streaming


def stream_fact_performances(spark, source_dir):
    """Runs the fact stream over the ranges that have arrived; returns the stored fact."""
    from playbill.streaming import performances as SP

    root = f"{store_root(spark, source_dir)}/streams/fact"
    ranges = SP.range_stream(spark, f"{source_dir.rstrip('/')}/performance_ranges.parquet*")
    query = SP.start_fact_stream(
        _w(spark, source_dir), ranges, f"{root}/fct_performances", f"{root}/_checkpoint", f"{root}/_static"
    )
    query.awaitTermination()
    return SP.fact_rows(spark, f"{root}/fct_performances")


def stream_daily_performance_counts(spark, source_dir):
    """Runs the per-day count stream over the ranges that have arrived; returns the stored counts."""
    from playbill.streaming import performances as SP

    root = f"{store_root(spark, source_dir)}/streams/daily"
    ranges = SP.range_stream(spark, f"{source_dir.rstrip('/')}/performance_ranges.parquet*")
    query = SP.start_daily_count_stream(_w(spark, source_dir), ranges, root, f"{root}/_checkpoint")
    query.awaitTermination()
    return SP.read_daily_counts(spark, root)


# ---------------------------------------------------------------- reports


def performances_by_academic_year(spark, source_dir):
    """Performances and shows per academic year."""
    return A.performances_by_academic_year(_w(spark, source_dir).performance_days)


def shows_by_category_and_year(spark, source_dir):
    return A.shows_by_category_and_year(_ranges(spark, source_dir))


def venue_activity_by_term(spark, source_dir):
    return A.venue_activity_by_term(_ranges(spark, source_dir))


def society_activity_by_year(spark, source_dir):
    return A.society_activity_by_year(_ranges(spark, source_dir))


def price_summary_by_category(spark, source_dir):
    return A.price_summary_by_category(_ranges(spark, source_dir, measures=True))


def cast_size_distribution(spark, source_dir):
    return A.cast_size_distribution(_ranges(spark, source_dir, measures=True))


def weekday_timeslot_profile(spark, source_dir):
    return A.weekday_timeslot_profile(_ranges(spark, source_dir))


def story_revivals(spark, source_dir):
    return A.story_revivals(_ranges(spark, source_dir))


def freetext_venue_share_by_year(spark, source_dir):
    return A.freetext_venue_share_by_year(_ranges(spark, source_dir))


def show_run_summary(spark, source_dir):
    return A.show_run_summary(_ranges(spark, source_dir))


def price_coverage_by_year(spark, source_dir):
    return A.price_coverage_by_year(_ranges(spark, source_dir, measures=True))


def shows_without_performances(spark, source_dir):
    return A.shows_without_performances(_ranges(spark, source_dir))


def measure_summary(spark, source_dir):
    return A.measure_summary(_ranges(spark, source_dir, measures=True))


def participants_by_year(spark, source_dir):
    return A.participants_by_year(_ranges(spark, source_dir))


def participation_retention_by_cohort(spark, source_dir):
    """How many of those first active in an academic year are active again in each later one."""
    return H.retention_by_cohort(_w(spark, source_dir))


def term_week_profile(spark, source_dir):
    """Performances and shows week by week in each named term."""
    return A.term_week_profile(_w(spark, source_dir))


def participation_disclosure_risk(spark, source_dir):
    """How many people share their record of shows with how many others."""
    return H.disclosure_risk(_w(spark, source_dir))


def society_participant_flow(spark, source_dir):
    """How many people move from one society's show to another's, and how many stay."""
    return H.society_flow(_ranges(spark, source_dir))


def venue_curation_candidates(spark, source_dir):
    """Typed-in venues by use, each with the nearest curated venue."""
    return V.venue_candidates(_w(spark, source_dir))


def invalid_society_references(spark, source_dir):
    return A.invalid_society_references(_ranges(spark, source_dir))


def user_registrations_by_year(spark, source_dir):
    return A.user_registrations_by_year(_w(spark, source_dir).users)


def top_venues_by_year(spark, source_dir):
    return A.top_venues_by_year(_ranges(spark, source_dir))


def approx_distinct_shows_by_venue_year(spark, source_dir):
    return A.approx_distinct_shows_by_venue_year(_ranges(spark, source_dir))


def approx_price_quantiles_by_year(spark, source_dir):
    return A.approx_price_quantiles_by_year(_ranges(spark, source_dir, measures=True))


def society_coproduction_groups(spark, source_dir):
    return A.society_coproduction_groups(_ranges(spark, source_dir))


def society_combo_usage(spark, source_dir):
    return A.society_combo_usage(_ranges(spark, source_dir))


def venue_weekday_utilisation(spark, source_dir):
    """Performances and shows per curated venue, academic year and weekday."""
    return A.venue_weekday_utilisation(_ranges(spark, source_dir))

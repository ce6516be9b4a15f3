"""Analytical reports over the performance fact and its dimensions.

Shared plan rules:

* Show-level measures (prices, head counts) repeat on every performance of a
  show, so reports reduce them to one value per show (or per show and year)
  before aggregating, and prices are averaged or bounded, never summed.
* Reports start from the smallest grain that answers them: per (show, year)
  summaries, or the fact pre-aggregated on the grouping columns plus the
  show, so the partial aggregation shrinks the data before each shuffle.
* Dimension attributes are joined after aggregation, when the aggregate is
  dimension-sized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playbill.functions import calendar as C
from playbill.functions import dates as D
from playbill.operators.graph import connected_components
from playbill.operators.keys import join_splitting_hot_key
from playbill.operators.ranges import interval_days
from playbill.plans import dimensions as M
from playbill.plans import extract as E
from playbill.plans.fact import COUNTED_CREDIT_TYPES, MEASURES, expand_in_place
from playbill.plans.star import VENUE_COLUMNS, first_published_day, members_of_combos

# English weekday names, Sunday first (DayNumInWeek_SunSat order).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Size (log2 of buckets) of the distinct-count sketches (DataSketches HLL):
# about 0.8% relative standard error, and exact while a group holds few values.
DISTINCT_SKETCH_LG_K = 14
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
REPORTED_QUANTILES = [("P25", 0.25), ("P50", 0.5), ("P75", 0.75), ("P90", 0.9)]
TOP_VENUES = 5


def _ay(date_col: str = "PerformanceDate"):
    return D.academic_year_num(date_col).alias("AcademicYearNum")


def _ay_label(num_col: str = "AcademicYearNum"):
    return D.academic_year_label(num_col).alias("AcademicYear")


# ------------------------------------------------------------ yearly activity


def performances_by_academic_year(days: DataFrame) -> DataFrame:
    """Performances and distinct shows per academic year, over every performance day."""
    per_show = days.groupBy(_ay(), "ShowId").agg(F.count(F.lit(1)).alias("n"))
    return per_show.groupBy("AcademicYearNum").agg(
        F.sum("n").cast("long").alias("Performances"), F.count(F.lit(1)).alias("Shows")
    ).select("AcademicYearNum", _ay_label(), "Performances", "Shows")


def shows_by_category_and_year(w) -> DataFrame:
    """Shows and performances per cleaned story category and academic year."""
    sy = w.fact_by_show_year.join(w.show_stories.select("ShowId", "StoryType"), "ShowId")
    return sy.groupBy(_ay_label(), "StoryType").agg(
        F.count(F.lit(1)).alias("Shows"), F.sum("Performances").cast("long").alias("Performances")
    )


def term_days(terms: DataFrame) -> DataFrame:
    """(PerformanceDate, AcademicTermNameAndYear) for every day of every distinct period row.

    Identical period rows count once; distinct rows that overlap (even under
    the same name) each claim their days.
    """
    t = E.extract_terms(terms.distinct())
    return interval_days(
        t, "TermStartDate", "TermEndDate", D.CALENDAR_FIRST, D.CALENDAR_LAST, "PerformanceDate"
    ).select("PerformanceDate", F.col("TermNameAndYear").alias("AcademicTermNameAndYear"), F.lit(True).alias("_in_term"))


def venue_activity_by_term(w) -> DataFrame:
    """Performances and shows per venue member in each named term (overlaps count in each)."""
    per_day = w.expanded.groupBy("PerformanceDate", "VenueKey", "ShowId").agg(F.count(F.lit(1)).alias("n"))
    named = per_day.join(term_days(w.terms), "PerformanceDate", "left").select(
        F.when(F.col("_in_term"), F.col("AcademicTermNameAndYear"))
        .otherwise(F.lit(C.UNDEFINED_TERM))
        .alias("AcademicTermNameAndYear"),
        "VenueKey",
        "ShowId",
        "PerformanceDate",
        "n",
    )
    agg = named.groupBy("AcademicTermNameAndYear", "VenueKey").agg(
        F.sum("n").cast("long").alias("Performances"),
        F.count_distinct("ShowId").alias("Shows"),
        F.min("PerformanceDate").alias("FirstDate"),
        F.max("PerformanceDate").alias("LastDate"),
    )
    return agg.join(w.dim_venue.select("VenueKey", "VenueId", "VenueName"), "VenueKey").select(
        "AcademicTermNameAndYear", "VenueId", "VenueName", "Performances", "Shows", "FirstDate", "LastDate"
    )


def _weekdays_since(start: str, day: str, first_such_day: int) -> Column:
    """How often one weekday occurs from ``start`` to ``day``, both included.

    ``first_such_day`` is the weekday's first date after 1970-01-01, in days.
    """

    def until(n: Column) -> Column:
        return F.floor((n - first_such_day) / 7)

    return (until(F.unix_date(day)) - until(F.unix_date(start) - 1)).cast("int")


def term_week_profile(w) -> DataFrame:
    """Performances and shows in each week of each named term, weeks starting on Sunday and on Tuesday.

    Days before a term's first Sunday (or Tuesday) are its week 0. Weeks without
    performances are listed with 0.
    """
    term = ["AcademicTermNameAndYear", "TermStartDate", "TermEndDate"]
    terms = E.extract_terms(w.terms).select(F.col("TermNameAndYear").alias(term[0]), *term[1:]).dropna().distinct()
    numbered = interval_days(
        terms, "TermStartDate", "TermEndDate", D.CALENDAR_FIRST, D.CALENDAR_LAST, "PerformanceDate"
    ).select(
        *term,
        "PerformanceDate",
        F.explode(
            F.create_map(
                F.lit("WeekNumInTerm_SunStart"), _weekdays_since("TermStartDate", "PerformanceDate", 3),
                F.lit("WeekNumInTerm_TueStart"), _weekdays_since("TermStartDate", "PerformanceDate", 5),
            )
        ).alias("Numbering", "WeekNumInTerm"),
    )
    week = [*term, "Numbering", "WeekNumInTerm"]
    # Terms are a curated list: their weeks fit one task, and the days of these weeks a broadcast.
    weeks = numbered.groupBy(*week).agg(F.min("PerformanceDate").alias("FirstDate")).withColumn(
        "_week", F.row_number().over(Window.orderBy(*week))
    )
    days = numbered.join(weeks, week).select("PerformanceDate", "_week")
    # Days become weeks before anything is shuffled, so a run of a week is one row and not seven.
    per_show = w.performance_days.select("PerformanceDate", "ShowId").join(F.broadcast(days), "PerformanceDate").groupBy(
        "_week", "ShowId"
    ).agg(F.count(F.lit(1)).alias("n"))
    held = per_show.groupBy("_week").agg(F.sum("n").alias("Performances"), F.count(F.lit(1)).alias("Shows"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("Performances", "Shows")]
    return weeks.join(held, "_week", "left").select(*week, "FirstDate", *counts)


def _published_shows(w) -> DataFrame:
    """Shows that the flat table keeps, by ShowId: those with a whole story and at least one society member."""
    with_members = w.society_bridge.select("SocietyComboKey").distinct()
    combos = join_splitting_hot_key(w.show_combos, with_members, "SocietyComboKey", w.empty_combo_key, "left_semi")
    return w.show_stories.join(combos, "ShowId")


def _published_days(w) -> DataFrame:
    return w.expanded.where(F.col("PerformanceDateKey") >= D.date_key(F.lit(first_published_day())))


def society_activity_by_year(w) -> DataFrame:
    """Shows and performances per society member and academic year of the flat table."""
    per_show = _published_days(w).groupBy(_ay(), "ShowId").agg(
        F.count_distinct("PerformanceDateTimeStamp", "VenueKey").alias("n")
    )
    members = members_of_combos(w.society_bridge, w.dim_society).select("SocietyComboKey", "SocietyId", "SocietyName")
    shows = per_show.join(_published_shows(w).select("ShowId", "SocietyComboKey"), "ShowId")
    joined = join_splitting_hot_key(shows, members, "SocietyComboKey", w.empty_combo_key)
    return joined.groupBy(_ay_label(), "SocietyId", "SocietyName").agg(
        F.count_distinct("ShowId").alias("Shows"), F.sum("n").cast("long").alias("Performances")
    )


#: Columns that :func:`summarise_measures` can group by: of the day, the venue and the story.
DAY_GROUPINGS = {
    "AcademicYear": lambda: D.academic_year_label(D.academic_year_num("PerformanceDate")),
    "CalendarYear": lambda: F.date_format("PerformanceDate", "yyyy"),
    "MonthNumInCY": lambda: F.month("PerformanceDate"),
}
VENUE_GROUPINGS = [c for c in VENUE_COLUMNS if c != "VenueKey"]
STORY_GROUPINGS = ["StoryName", "StoryAuthor", "StoryType"]


def summarise_measures(w, grouping_sets) -> DataFrame:
    """Performances, shows, venues, societies, prices and head counts of the flat table, for each grouping set.

    A set is a list of column names; the empty set gives the grand total. The fact is
    read and reduced once for all sets. ``GroupedBy`` names the columns of a row's set,
    since a column is NULL both where it is not grouped by and where its value is.

    Measures repeat on every performance and society of a show, so they are first reduced
    to one value per show and group: prices are averaged or bounded, head counts summed.
    """
    columns = list(dict.fromkeys(c for chosen in grouping_sets for c in chosen))
    unknown = set(columns) - {*DAY_GROUPINGS, *VENUE_GROUPINGS, *STORY_GROUPINGS}
    if unknown:
        raise ValueError(f"cannot group by {sorted(unknown)}")
    sets = list(dict.fromkeys(tuple(c for c in columns if c in chosen) for chosen in grouping_sets))
    days = [DAY_GROUPINGS[c]().alias(c) for c in columns if c in DAY_GROUPINGS]
    first_day = F.lit(first_published_day())
    kept = w.runs.where(F.col("PerformanceRangeEndDate") >= first_day).select(
        "ShowId", "VenueKey", "PerformanceTime", "_start_date", "PerformanceRangeEndDate", *MEASURES
    )
    performances = expand_in_place(kept, "VenueKey").where(F.col("PerformanceDate") >= first_day)
    base = performances.groupBy(*days, "ShowId", "VenueKey", "PerformanceTime", *MEASURES).agg(
        F.count_distinct("PerformanceDate").alias("n")
    ).join(_published_shows(w), "ShowId")
    if set(columns) & set(VENUE_GROUPINGS):
        base = base.join(w.dim_venue, "VenueKey")
    by = F.concat_ws(",", F.array(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in columns]).cast("array<string>"))
    group = ["GroupedBy", *columns]

    def reduced(*per: str):
        """Rows of every grouping set, one per group and value of ``per``."""
        return base.groupingSets([[*chosen, *per] for chosen in sets], *columns, *per)

    shows = reduced("ShowId").agg(by.alias("GroupedBy"), F.sum("n").alias("n"), *[F.max(c).alias(c) for c in MEASURES])
    low, high = "MinTicketPrice_GBP", "MaxTicketPrice_GBP"
    measures = shows.groupBy(*group).agg(
        F.sum("n").cast("long").alias("Performances"),
        F.count(F.lit(1)).alias("Shows"),
        F.avg(F.col(low).cast("double")).alias("AvgMinPrice"),
        F.avg(F.col(high).cast("double")).alias("AvgMaxPrice"),
        F.min(low).alias("LowestPrice"),
        F.max(high).alias("HighestPrice"),
        F.sum("CountOfCast").cast("long").alias("TotalCast"),
        F.sum("CountOfCrew").cast("long").alias("TotalCrew"),
        F.sum("CountOfBand").cast("long").alias("TotalBand"),
    )
    venues = reduced("VenueKey").agg(by.alias("GroupedBy")).groupBy(*group).agg(F.count(F.lit(1)).alias("Venues"))
    members = members_of_combos(w.society_bridge, w.dim_society).select("SocietyComboKey", "SocietyId")
    lists = reduced("SocietyComboKey").agg(by.alias("GroupedBy")).join(members, "SocietyComboKey")
    societies = lists.groupBy(*group).agg(F.count_distinct("SocietyId").alias("Societies"))
    # Grouping, unlike a join, also brings together groups whose columns are NULL.
    parts = measures.unionByName(venues, allowMissingColumns=True).unionByName(societies, allowMissingColumns=True)
    found = [
        "Performances", "Shows", "Venues", "Societies", "AvgMinPrice", "AvgMaxPrice",
        "LowestPrice", "HighestPrice", "TotalCast", "TotalCrew", "TotalBand",
    ]
    return parts.groupBy(*group).agg(*[F.max(c).alias(c) for c in found])


def measure_summary(w) -> DataFrame:
    """The measures of the flat table per academic year."""
    return summarise_measures(w, [["AcademicYear"]]).drop("GroupedBy")


# ----------------------------------------------------------------------- prices


def _per_show(w) -> DataFrame:
    """One row per show with at least one performance, with its constant measures."""
    return w.fact_by_show_year.groupBy("ShowId", *MEASURES).agg(F.sum("Performances").alias("Performances"))


def lower_median(values: DataFrame, group_col: str, value_col: str, out_col: str) -> DataFrame:
    """Per group, the smallest value with at least half of the group's values at or below it.

    Exact and distributed: values are first counted per (group, value), so the
    window that accumulates the counts runs over distinct values only.
    """
    counts = values.where(F.col(value_col).isNotNull()).groupBy(group_col, value_col).agg(
        F.count(F.lit(1)).alias("_c")
    )
    w_cum = Window.partitionBy(group_col).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(group_col)
    ranked = counts.select(
        group_col,
        value_col,
        F.sum("_c").over(w_cum).alias("_cum"),
        F.sum("_c").over(w_all).alias("_n"),
    )
    return ranked.where(F.col("_cum") * 2 >= F.col("_n")).groupBy(group_col).agg(F.min(value_col).alias(out_col))


def price_summary_by_category(w) -> DataFrame:
    """Per story category: shows, priced and free shows, average prices and the median highest price."""
    shows = _per_show(w).join(w.show_stories.select("ShowId", "StoryType"), "ShowId")
    summary = shows.groupBy("StoryType").agg(
        F.count(F.lit(1)).alias("Shows"),
        F.count("MinTicketPrice_GBP").alias("PricedShows"),
        F.count_if(F.col("MinTicketPrice_GBP") == 0).alias("FreeShows"),
        F.avg(F.col("MinTicketPrice_GBP").cast("double")).alias("AvgMinPrice"),
        F.avg(F.col("MaxTicketPrice_GBP").cast("double")).alias("AvgMaxPrice"),
    )
    median = lower_median(shows, "StoryType", "MaxTicketPrice_GBP", "MedianMaxPrice")
    return summary.join(median, "StoryType", "left").select(
        "StoryType", "Shows", "PricedShows", "FreeShows", "AvgMinPrice", "AvgMaxPrice", "MedianMaxPrice"
    )


def price_coverage_by_year(w) -> DataFrame:
    """Per academic year: performed shows with a usable price, a free price, or none."""
    return w.fact_by_show_year.groupBy("AcademicYearNum").agg(
        F.count(F.lit(1)).alias("Shows"),
        F.count("MinTicketPrice_GBP").alias("PricedShows"),
        F.count_if(F.col("MinTicketPrice_GBP") == 0).alias("FreeShows"),
    ).select(
        "AcademicYearNum",
        "Shows",
        "PricedShows",
        "FreeShows",
        (F.col("Shows") - F.col("PricedShows")).alias("UnpricedShows"),
    )


def approx_price_quantiles_by_year(w) -> DataFrame:
    """Quartiles and 90th percentile of per-show highest price per academic year (sketch-based)."""
    priced = w.fact_by_show_year.where(F.col("MaxTicketPrice_GBP").isNotNull())
    qs = F.percentile_approx("MaxTicketPrice_GBP", [q for _, q in REPORTED_QUANTILES], QUANTILE_ACCURACY)
    agg = priced.groupBy("AcademicYearNum").agg(F.count(F.lit(1)).alias("PricedShows"), qs.alias("_q"))
    return agg.select(
        "AcademicYearNum",
        "PricedShows",
        *[F.col("_q")[i].cast("decimal(9,2)").alias(name) for i, (name, _) in enumerate(REPORTED_QUANTILES)],
    )


# ---------------------------------------------------------------- head counts


def cast_size_distribution(w) -> DataFrame:
    """Shows per cast size, with their average crew and band sizes."""
    return _per_show(w).groupBy("CountOfCast").agg(
        F.count(F.lit(1)).alias("Shows"),
        F.avg("CountOfCrew").cast("double").alias("AvgCrew"),
        F.avg("CountOfBand").cast("double").alias("AvgBand"),
    )


def participants_by_year(w) -> DataFrame:
    """Distinct people and shows per academic year and credit type, plus 'all' types.

    The types of a person or show in a year are flags of one row, so each credit meets
    the years once, and people and shows are counted without a distinct of their own.
    """
    types = [t for t, _ in COUNTED_CREDIT_TYPES]
    credits = w.extract_credits.where(F.col("ParticipantType").isin(types) & F.col("ParticipantId").isNotNull())
    held = [F.bool_or(F.col("ParticipantType") == t).alias(t) for t in types]
    years = w.fact_by_show_year.select("ShowId", "AcademicYearNum")

    def counted(flagged: DataFrame, name: str) -> DataFrame:
        counts = flagged.groupBy("AcademicYearNum").agg(
            *[F.count_if(t).alias(t) for t in types], F.count(F.lit(1)).alias("all")
        )
        return counts.unpivot("AcademicYearNum", [*types, "all"], "ParticipantType", name).where(F.col(name) > 0)

    people = credits.groupBy("ShowId", "ParticipantId").agg(*held).join(years, "ShowId").groupBy(
        "ParticipantId", "AcademicYearNum"
    ).agg(*[F.bool_or(t).alias(t) for t in types])
    shows = credits.groupBy("ShowId").agg(*held).join(years, "ShowId")
    return counted(people, "People").join(counted(shows, "Shows"), ["AcademicYearNum", "ParticipantType"])


# ----------------------------------------------------------------- calendar


def weekday_timeslot_profile(w) -> DataFrame:
    """Performances and shows by weekday and part of the day."""
    hour = F.floor((F.col("PerformanceTimeKey") - 1) * D.SLOT_SECONDS / 3600)
    per_show = w.expanded.groupBy(
        F.dayofweek("PerformanceDate").alias("DayNumInWeek_SunSat"),
        C.time_of_day_fuzzy(hour).alias("TimeOfDayFuzzy"),
        "ShowId",
    ).agg(F.count(F.lit(1)).alias("n"))
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return per_show.groupBy("DayNumInWeek_SunSat", "TimeOfDayFuzzy").agg(
        F.sum("n").cast("long").alias("Performances"), F.count(F.lit(1)).alias("Shows")
    ).select(
        "DayNumInWeek_SunSat",
        F.element_at(names, F.col("DayNumInWeek_SunSat")).alias("DayOfWeekName"),
        "TimeOfDayFuzzy",
        "Performances",
        "Shows",
    )


# ------------------------------------------------------------------- stories


def story_revivals(w) -> DataFrame:
    """Stories staged by more than one show, with shows, performances and year span."""
    return w.fact_by_show_year.join(w.show_stories, "ShowId").groupBy("StoryName", "StoryAuthor", "StoryType").agg(
        F.count_distinct("ShowId").alias("Shows"),
        F.sum("Performances").cast("long").alias("Performances"),
        F.min("AcademicYearNum").alias("FirstYear"),
        F.max("AcademicYearNum").alias("LastYear"),
    ).where(F.col("Shows") >= 2)


# --------------------------------------------------------------------- venues


def freetext_venue_share_by_year(w) -> DataFrame:
    """Share of performances per academic year at a typed-in or unknown venue."""
    return w.expanded.groupBy(_ay()).agg(
        F.count(F.lit(1)).alias("Performances"),
        F.count_if(F.col("VenueKey") == M.FREETEXT_VENUE_KEY).alias("SentinelPerformances"),
    ).select(
        "AcademicYearNum",
        "Performances",
        "SentinelPerformances",
        (F.col("SentinelPerformances") / F.col("Performances")).cast("double").alias("SentinelShare"),
    )


def top_venues_by_year(w, top: int = TOP_VENUES) -> DataFrame:
    """The busiest curated venues of each academic year, ranked by performances."""
    per_venue = (
        w.expanded.where(F.col("VenueKey") != M.FREETEXT_VENUE_KEY)
        .groupBy(_ay(), "VenueKey")
        .agg(F.count(F.lit(1)).alias("Performances"))
        .join(w.dim_venue.select("VenueKey", "VenueId", "VenueName"), "VenueKey")
    )
    order = Window.partitionBy("AcademicYearNum").orderBy(F.col("Performances").desc(), F.col("VenueId").asc())
    return (
        per_venue.withColumn("Rank", F.row_number().over(order))
        .where(F.col("Rank") <= top)
        .select("AcademicYearNum", F.col("Rank").cast("int"), "VenueId", "VenueName", "Performances")
    )


def approx_distinct_shows_by_venue_year(w) -> DataFrame:
    """Distinct shows and performance days per venue and year, estimated with HLL sketches.

    DataSketches HLL keeps exact lists while a group holds few values and
    switches to a fixed-size sketch beyond that, so small groups are exact and
    large ones carry the sketch's bounded error. (HyperLogLog++ as in
    ``approx_count_distinct`` loses whole values to register collisions on
    tiny groups, where one lost value is a large relative error.) Sketches
    merge, so partial aggregation happens before the shuffle.
    """

    def estimate(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, DISTINCT_SKETCH_LG_K))

    return w.expanded.groupBy(F.col("ResolvedVenueId").alias("VenueId"), _ay()).agg(
        estimate("ShowId").alias("Shows"),
        estimate("PerformanceDateKey").alias("Days"),
        F.count(F.lit(1)).alias("Performances"),
    )


# ----------------------------------------------------------------------- shows


def show_run_summary(w) -> DataFrame:
    """Per performed show: first and last performance, performances, ranges and venues."""
    runs = w.expanded.groupBy("ShowId").agg(
        F.min("PerformanceDateTimeStamp").alias("FirstPerformance"),
        F.max("PerformanceDateTimeStamp").alias("LastPerformance"),
        F.count(F.lit(1)).alias("Performances"),
        F.count_distinct("VenueKey").alias("Venues"),
    )
    ranges = w.keyed_ranges.groupBy("ShowId").agg(F.count(F.lit(1)).alias("Ranges"))
    return runs.join(ranges, "ShowId").select(
        "ShowId", "FirstPerformance", "LastPerformance", "Performances", "Ranges", "Venues"
    )


def shows_without_performances(w) -> DataFrame:
    """Published shows with no performance in the fact, with their (all unusable) ranges."""
    from playbill.plans.fact import range_day_counts

    per_show = range_day_counts(w.keyed_ranges).groupBy("ShowId").agg(
        F.count(F.lit(1)).alias("Ranges"),
        F.count_if(F.col("_days") == 0).alias("UnusableRanges"),
        F.sum("_days").alias("_total_days"),
    )
    published = w.authorised_shows.select(F.col("id").alias("ShowId"))
    joined = published.join(per_show, "ShowId", "left")
    return joined.where(F.coalesce("_total_days", F.lit(0)) == 0).select(
        "ShowId",
        F.coalesce("Ranges", F.lit(0)).cast("long").alias("Ranges"),
        F.coalesce("UnusableRanges", F.lit(0)).cast("long").alias("UnusableRanges"),
    )


# ------------------------------------------------------------------ societies


def _show_lists(w) -> DataFrame:
    """(ShowId, SocietyComboValueRaw) of published shows with a list."""
    from playbill.functions.text import clean_json_list

    return w.authorised_shows.select(
        F.col("id").alias("ShowId"), clean_json_list("socs_list").alias("SocietyComboValueRaw")
    ).where(F.col("SocietyComboValueRaw").isNotNull())


def invalid_society_references(w) -> DataFrame:
    """Society ids cited in published lists that match no curated society."""
    curated = E.extract_societies(w.societies).select("SocietyId")
    invalid = (
        w.society_combos.where(F.col("SocietyId").isNotNull())
        .join(curated, "SocietyId", "left_anti")
        .select("SocietyComboValueRaw", "SocietyId")
        .distinct()
    )
    # The empty list holds no element; dropping it removes the hottest list from the join.
    shows = _show_lists(w).where(F.col("SocietyComboValueRaw") != M.EMPTY_LIST)
    cited = shows.join(invalid, "SocietyComboValueRaw")
    return cited.groupBy("SocietyId").agg(
        F.count_distinct("ShowId").alias("Shows"), F.min("ShowId").alias("FirstShowId")
    )


def society_combo_usage(w) -> DataFrame:
    """Per society combination: members, published shows using it and performances."""
    members = w.society_bridge.groupBy("SocietyComboKey").agg(F.count(F.lit(1)).alias("Members"))
    performed = w.expanded.groupBy("ShowId").agg(F.count(F.lit(1)).alias("Performances"))
    shows = _show_lists(w).join(performed, "ShowId", "left").groupBy("SocietyComboValueRaw").agg(
        F.count_distinct("ShowId").alias("Shows"), F.sum("Performances").alias("Performances")
    )
    return (
        w.combo_keys.join(members, "SocietyComboKey", "left")
        .join(shows, "SocietyComboValueRaw", "left")
        .select(
            "SocietyComboValueRaw",
            F.coalesce("Members", F.lit(0)).cast("long").alias("Members"),
            F.coalesce("Shows", F.lit(0)).cast("long").alias("Shows"),
            F.coalesce("Performances", F.lit(0)).cast("long").alias("Performances"),
        )
    )


def society_coproduction_groups(w) -> DataFrame:
    """Curated societies grouped into clusters linked by co-producing a published show.

    Each list links its members to the list's least member, which connects
    the same societies as linking every pair without emitting all pairs.
    """
    curated = w.resolved_society_keys.where(F.col("ResolvedSocietyId") > 0).select(
        "SocietyComboKey", F.col("ResolvedSocietyId").alias("SocietyId")
    ).distinct()
    least = curated.groupBy("SocietyComboKey").agg(F.min("SocietyId").alias("_least"))
    edges = curated.join(least, "SocietyComboKey").select(
        F.col("SocietyId").alias("src"), F.col("_least").alias("dst")
    ).distinct()
    labels = connected_components(edges, "src", "dst")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("GroupSize"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("SocietyId"), F.col("component").alias("GroupId"), "GroupSize"
    )


# ---------------------------------------------------------------------- users


def user_registrations_by_year(users: DataFrame) -> DataFrame:
    """Accounts by registration year and anonymised email class."""
    anon = E.anonymise_users(users)
    return anon.groupBy(
        F.year("UserRegisteredDateValue").alias("RegistrationYear"), "UserEmailDomain"
    ).agg(
        F.count(F.lit(1)).alias("Users"),
        F.count_if(F.col("UserLatestLoginDateValue").isNull()).alias("NeverLoggedIn"),
    )


def venue_weekday_utilisation(w) -> DataFrame:
    """Performances and shows per curated venue, academic year and weekday.

    Pre-aggregated per (venue, year, weekday, show) on the fact, so the shuffle
    carries at most one row per show and weekday; the venue names are joined to
    the dimension-sized result.
    """
    per_show = (
        w.expanded.where(F.col("VenueKey") != M.FREETEXT_VENUE_KEY)
        .groupBy("VenueKey", _ay(), F.dayofweek("PerformanceDate").alias("DayNumInWeek_SunSat"), "ShowId")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    agg = per_show.groupBy("VenueKey", "AcademicYearNum", "DayNumInWeek_SunSat").agg(
        F.sum("n").cast("long").alias("Performances"), F.count(F.lit(1)).alias("Shows")
    )
    return agg.join(w.dim_venue.select("VenueKey", "VenueId", "VenueName"), "VenueKey").select(
        "AcademicYearNum",
        "VenueId",
        "VenueName",
        "DayNumInWeek_SunSat",
        F.element_at(names, F.col("DayNumInWeek_SunSat")).alias("DayOfWeekName"),
        "Performances",
        "Shows",
    )

"""The warehouse: sources bound to the extract, dimension and fact plans.

:class:`Warehouse` reads the seven sources from one location and exposes every
intermediate table as a lazily built DataFrame. Properties are cached on the
object, so a plan that is used by several outputs is built once; the only
eager steps are the reliable checkpoints behind the dense surrogate keys.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playbill.functions import dates as D
from playbill.functions import text as X
from playbill.operators.keys import task_count
from playbill.sources.io import read_source
from playbill.sources.tracking import source_files
from playbill.plans import dimensions as M
from playbill.plans import extract as E
from playbill.plans import fact as P
from playbill.plans import star as S


class Warehouse:
    """Lazy star-schema plans over the sources found at ``location``."""

    #: Key of the empty society list, the commonest list by far.
    empty_combo_key = M.EMPTY_LIST_COMBO_KEY
    #: Sources that stored tables depend on.
    STAR_SOURCES = ["show_listings", "performance_ranges", "show_credits", "societies", "venues", "term_periods"]

    def __init__(self, spark: SparkSession, location: str, sources: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self._given = sources or {}

    @classmethod
    def from_frames(cls, spark: SparkSession, **sources: DataFrame) -> "Warehouse":
        """A warehouse over DataFrames already in hand (tests, streams, incremental loads)."""
        return cls(spark, "<frames>", sources)

    def source(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        return read_source(self.spark, self.location, name)

    def source_files(self) -> DataFrame | None:
        """Files of the tables that the star is made of, as they are now; None if some were given as DataFrames."""
        return None if self._given else source_files(self.spark, self.location, self.STAR_SOURCES)

    # ------------------------------------------------------------------ sources
    @property
    def shows(self) -> DataFrame:
        return self.source("show_listings")

    @property
    def ranges(self) -> DataFrame:
        return self.source("performance_ranges")

    @property
    def credits(self) -> DataFrame:
        return self.source("show_credits")

    @property
    def societies(self) -> DataFrame:
        return self.source("societies")

    @property
    def venues(self) -> DataFrame:
        return self.source("venues")

    @property
    def users(self) -> DataFrame:
        return self.source("site_users")

    @property
    def terms(self) -> DataFrame:
        return self.source("term_periods")

    # ----------------------------------------------------------------- extracts
    @property
    def authorised_shows(self) -> DataFrame:
        return E.authorised_shows(self.shows)

    @property
    def extract_ranges(self) -> DataFrame:
        return E.extract_ranges(self.ranges, self.shows)

    @property
    def extract_credits(self) -> DataFrame:
        return E.extract_credits(self.credits, self.shows)

    @property
    def distinct_stories(self) -> DataFrame:
        return E.distinct_stories(self.shows)

    # --------------------------------------------------------------- dimensions
    @cached_property
    def dim_date(self) -> DataFrame:
        return M.dim_date(self.spark, self.terms)

    @cached_property
    def dim_time(self) -> DataFrame:
        return M.dim_time(self.spark)

    @cached_property
    def dim_society(self) -> DataFrame:
        return M.dim_society(self.spark, self.societies)

    @cached_property
    def combo_keys(self) -> DataFrame:
        return M.combo_keys(self.shows)

    @cached_property
    def society_combos(self) -> DataFrame:
        return M.society_combos(self.combo_keys)

    @cached_property
    def resolved_society_keys(self) -> DataFrame:
        return M.resolve_society_keys(self.society_combos, self.dim_society)

    @cached_property
    def society_bridge(self) -> DataFrame:
        return M.society_bridge(self.resolved_society_keys)

    @cached_property
    def dim_venue(self) -> DataFrame:
        return M.dim_venue(self.spark, self.venues)

    @cached_property
    def dim_story(self) -> DataFrame:
        return M.dim_story(self.shows)

    @cached_property
    def story_key_map(self) -> DataFrame:
        return M.story_key_map(self.shows, self.dim_story)

    # --------------------------------------------------------------------- fact
    @cached_property
    def participant_counts(self) -> DataFrame:
        return P.participant_counts(self.extract_credits)

    @cached_property
    def show_attributes(self) -> DataFrame:
        return P.show_attributes(self.shows, self.dim_story, self.combo_keys, self.participant_counts)

    @cached_property
    def clean_ranges(self) -> DataFrame:
        """Clean ranges of published shows without any dimension lookup."""
        return P.clean_ranges(E.range_core(self.ranges), self.shows, task_count(self.ranges))

    @cached_property
    def performance_days(self) -> DataFrame:
        """One row per performance day; needs no surrogate key."""
        return P.expand_date_ranges(self.clean_ranges)

    @cached_property
    def keyed_ranges(self) -> DataFrame:
        """Clean ranges (the extract) with all keys and measures, one row per range."""
        return P.keyed_ranges(E.range_core(self.ranges), self.show_attributes, self.dim_venue)

    @property
    def runs(self) -> DataFrame:
        """Keyed ranges that have a performance, for reports that compare or group them before they are expanded."""
        return P.range_day_counts(self.keyed_ranges).where(F.col("_days") > 0).drop("_days")

    @cached_property
    def expanded(self) -> DataFrame:
        """Fact rows with the helper columns reports need (date, resolved venue id)."""
        return P.expand_to_days(self.keyed_ranges)

    @cached_property
    def fact(self) -> DataFrame:
        return P.fact_performances(self.expanded)

    @cached_property
    def price_texts(self) -> DataFrame:
        return P.price_texts(self.keyed_ranges)

    @cached_property
    def flat_performances(self) -> DataFrame:
        """The published flat table: one row per performance and society."""
        return S.flatten_star_from_ranges(
            self.keyed_ranges, self.dim_date, self.dim_time, self.society_bridge,
            self.dim_society, self.dim_venue, self.dim_story,
        )

    # ---------------------------------------------------------------- derived
    @cached_property
    def show_stories(self) -> DataFrame:
        """(ShowId, StoryName, StoryAuthor, StoryType) of published shows with a whole story."""
        return M.clean_story_triple(self.shows).where(F.col("StoryName").isNotNull() & F.col("StoryType").isNotNull())

    @cached_property
    def show_combos(self) -> DataFrame:
        """(ShowId, SocietyComboKey) of published shows with a society list."""
        return P.combo_keys_by_show(self.shows, self.combo_keys).select("ShowId", "SocietyComboKey").dropna()

    @cached_property
    def fact_by_show_year(self) -> DataFrame:
        """Fact rows reduced to one row per (show, academic year) with its performance count.

        The show-level measures are constant per show and travel as grouping
        columns. Most reports start here: the partial aggregation shrinks the
        fact before any shuffle.
        """
        return self.expanded.groupBy(
            "ShowId",
            D.academic_year_num("PerformanceDate").alias("AcademicYearNum"),
            "StoryKey",
            "SocietyComboKey",
            "MinTicketPrice_GBP",
            "MaxTicketPrice_GBP",
            "CountOfCast",
            "CountOfCrew",
            "CountOfBand",
        ).agg(F.count(F.lit(1)).alias("Performances"))


class ReportRanges(Warehouse):
    """A warehouse for reports that count performances and never show a surrogate key.

    Ranges carry no story or combination key, a society list is its own key, and
    those of venues and societies are made from their ids, so no dimension is
    sorted or stored before the report starts. With ``measures`` each range also
    carries its show's prices and head counts.
    """

    empty_combo_key = M.EMPTY_LIST

    def __init__(self, spark: SparkSession, location: str, measures: bool = False, sources=None):
        super().__init__(spark, location, sources)
        self.measures = measures

    @cached_property
    def dim_venue(self) -> DataFrame:
        # Even numbers, so that none meets the key of the typed-in member.
        members = M.venue_members(self.venues).select(F.shiftleft("VenueId", 1).alias("VenueKey"), "*")
        return M.venue_sentinel(self.spark).unionByName(members)

    @cached_property
    def dim_society(self) -> DataFrame:
        # Above the sentinels' keys for every id, also for a negative one.
        first, n = len(M.SOCIETY_SENTINELS) + 1, F.col("SocietyId")
        key = F.when(n >= 0, n * 2 + first).otherwise(-n * 2 + first - 1)
        members = M.society_members(self.societies).select(key.alias("SocietyKey"), "*")
        return M.society_sentinels(self.spark).unionByName(members)

    @cached_property
    def combo_keys(self) -> DataFrame:
        text = "SocietyComboValueRaw"
        lists = M.empty_combo(self.spark).select(text).unionByName(M.combo_lists(self.shows))
        return lists.select(text, F.col(text).alias("SocietyComboKey"))

    @cached_property
    def show_combos(self) -> DataFrame:
        lists = X.clean_json_list("socs_list").alias("SocietyComboKey")
        return self.authorised_shows.select(F.col("id").alias("ShowId"), lists).dropna()

    @cached_property
    def keyed_ranges(self) -> DataFrame:
        ranges = self.clean_ranges
        if self.measures:
            ranges = ranges.join(P.measures_by_show(self.shows, self.participant_counts), "ShowId")
        return P.with_venue_keys(ranges, self.dim_venue)

    @cached_property
    def price_texts(self) -> DataFrame:
        """Distinct price texts of published shows that have a clean range."""
        priced = self.authorised_shows.select(F.col("id").alias("ShowId"), X.empty_as_null("prices").alias("PriceRaw"))
        return P.price_texts(priced.join(self.clean_ranges, "ShowId", "left_semi"))

    @cached_property
    def fact_by_show_year(self) -> DataFrame:
        keys = [c for c in P.MEASURES if self.measures]
        years = D.academic_year_num("PerformanceDate").alias("AcademicYearNum")
        return self.expanded.groupBy("ShowId", years, *keys).agg(F.count(F.lit(1)).alias("Performances"))

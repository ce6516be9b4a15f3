"""The performance fact: key lookups, measures and expansion of ranges into days.

Plan shape. Everything that depends only on the show (story key, society
combination key, price bounds, head counts) is resolved once per show, so the
string-keyed lookups run over shows rather than over ranges or days. The clean
ranges then meet that per-show table in one equi-join on the show id, take
their venue key, and only at the very end are expanded into days with
``sequence``/``explode``; no join runs at day grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playbill.functions import dates as D
from playbill.functions import text as X
from playbill.operators.keys import deal_out, join_splitting_hot_key, join_spreading_heavy_keys
from playbill.operators.ranges import expand_days, usable_day_count
from playbill.plans import dimensions as M
from playbill.plans import extract as E

# Credit types that are counted, and the measure each one feeds.
COUNTED_CREDIT_TYPES = [("cast", "CountOfCast"), ("prod", "CountOfCrew"), ("band", "CountOfBand")]

FACT_COLUMNS = [
    "PerformanceDateKey",
    "PerformanceTimeKey",
    "VenueKey",
    "SocietyComboKey",
    "StoryKey",
    "ShowId",
    "PerformanceDateTimeStamp",
    "MinTicketPrice_GBP",
    "MaxTicketPrice_GBP",
    "CountOfCast",
    "CountOfCrew",
    "CountOfBand",
]
FACT_KEY = ["PerformanceDateKey", "PerformanceTimeKey", "VenueKey", "ShowId"]


# ---------------------------------------------------------------------- prices


def normalise_prices(price_texts: DataFrame) -> DataFrame:
    """(PriceRaw, CleanText) for each price text."""
    return price_texts.select("PriceRaw", X.normalise_price_text("PriceRaw").alias("CleanText"))


def price_tokens(normalised: DataFrame) -> DataFrame:
    """(PriceRaw, Amounts) for each normalised price text."""
    return normalised.select("PriceRaw", X.price_amounts("CleanText").alias("Amounts"))


def calc_price(price_texts: DataFrame) -> DataFrame:
    """(PriceRaw, MinPrice, MaxPrice) for each price text."""
    lo, hi = X.price_bounds("PriceRaw")
    return price_texts.select("PriceRaw", lo.alias("MinPrice"), hi.alias("MaxPrice"))


def price_texts(ranges_extract: DataFrame) -> DataFrame:
    """Distinct non-NULL price texts of clean ranges."""
    return ranges_extract.where(F.col("PriceRaw").isNotNull()).select("PriceRaw").distinct()


# ------------------------------------------------------------------ head counts


def participant_counts(credits_extract: DataFrame) -> DataFrame:
    """Distinct people per show in cast, production team and band, independently.

    The distinct runs on (show, type, person) with uncounted types folded to
    one NULL row per show, then plain conditional counts follow. This avoids
    the row-multiplying expansion Spark plans for several COUNT(DISTINCT) in
    one aggregate, and its shuffle is keyed on the person too, so a show with
    a huge credit list is spread over many tasks.
    """
    types = [t for t, _ in COUNTED_CREDIT_TYPES]
    counted = F.col("ParticipantType").isin(types) & F.col("ParticipantId").isNotNull()
    triples = credits_extract.select(
        "ShowId",
        F.when(counted, F.col("ParticipantType")).alias("t"),
        F.when(counted, F.col("ParticipantId")).alias("p"),
    ).distinct()
    return triples.groupBy("ShowId").agg(
        *[F.count_if(F.col("t") == t).cast("long").alias(name) for t, name in COUNTED_CREDIT_TYPES]
    )


# ------------------------------------------------------------- per-show lookups


def story_keys_by_show(shows: DataFrame, story_dim: DataFrame) -> DataFrame:
    """(ShowId, StoryKey) of every published show.

    The key matches the cleaned triple, which is what the raw-triple lookup
    amounts to: a NULL and an empty author clean to the same story, and an
    empty or NULL category matches no story (the key stays NULL).
    """
    triples = M.clean_story_triple(shows)
    return triples.join(story_dim, ["StoryName", "StoryAuthor", "StoryType"], "left").select("ShowId", "StoryKey")


def combo_keys_by_show(shows: DataFrame, combos: DataFrame) -> DataFrame:
    """(ShowId, SocietyComboValueRaw, SocietyComboKey) of every published show."""
    lists = E.authorised_shows(shows).select(
        F.col("id").alias("ShowId"), X.clean_json_list("socs_list").alias("SocietyComboValueRaw")
    )
    # The empty list is the commonest list by far; it skips the shuffle.
    return join_splitting_hot_key(lists, combos, "SocietyComboValueRaw", M.EMPTY_LIST, "left")


def measures_by_show(shows: DataFrame, counts: DataFrame) -> DataFrame:
    """Price bounds and head counts of every published show.

    Prices are parsed inline from the show's own text, which saves a join on
    the price text; shows without credits count 0.
    """
    priced = E.authorised_shows(shows).select(F.col("id").alias("ShowId"), X.empty_as_null("prices").alias("PriceRaw"))
    lo, hi = X.price_bounds("PriceRaw")
    return priced.join(counts, "ShowId", "left").select(
        "ShowId",
        "PriceRaw",
        lo.alias("MinTicketPrice_GBP"),
        hi.alias("MaxTicketPrice_GBP"),
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for _, n in COUNTED_CREDIT_TYPES],
    )


def show_attributes(
    shows: DataFrame,
    story_dim: DataFrame,
    combos: DataFrame,
    counts: DataFrame,
) -> DataFrame:
    """Everything the fact needs that depends on the show alone, one row per published show."""
    raw = E.show_range_columns(shows).drop("SocietyComboValueRaw", "PriceRaw")
    return (
        raw.join(story_keys_by_show(shows, story_dim), "ShowId", "left")
        .join(combo_keys_by_show(shows, combos), "ShowId", "left")
        .join(measures_by_show(shows, counts), "ShowId", "left")
        .select(
            "ShowId",
            "StoryKey",
            "SocietyComboKey",
            "MinTicketPrice_GBP",
            "MaxTicketPrice_GBP",
            *[n for _, n in COUNTED_CREDIT_TYPES],
            "SocietyComboValueRaw",
            "StoryNameRaw",
            "StoryAuthorRaw",
            "StoryType",
            "PriceRaw",
        )
    )


# Columns that measures_by_show() adds and facts carry.
MEASURES = ["MinTicketPrice_GBP", "MaxTicketPrice_GBP", *[n for _, n in COUNTED_CREDIT_TYPES]]


def venue_keys(venue_dim: DataFrame) -> DataFrame:
    """(VenueId, VenueKey) of curated venues."""
    return venue_dim.where(F.col("VenueKey") != M.FREETEXT_VENUE_KEY).select("VenueId", "VenueKey")


def keyed_ranges(core: DataFrame, attrs: DataFrame, venue_dim: DataFrame) -> DataFrame:
    """Clean ranges of published shows with every key and measure, before expansion.

    A show with very many ranges is spread over several tasks. The venue
    dimension is a curated list; Catalyst broadcasts it when its size is under
    the broadcast threshold and shuffles it otherwise.
    """
    start = F.col("PerformanceRangeStartDateTime")
    timed = join_spreading_heavy_keys(core, attrs, "ShowId").select(
        "*", D.seconds_of_day(start).alias("PerformanceTime"), start.cast("date").alias("_start_date")
    )
    return with_venue_keys(timed, venue_dim)


def with_venue_keys(timed: DataFrame, venue_dim: DataFrame) -> DataFrame:
    """Ranges with their venue member and time slot; an unknown venue is the typed-in member."""
    return timed.join(venue_keys(venue_dim), "VenueId", "left").select(
        "*",
        F.coalesce(F.col("VenueKey"), F.lit(M.FREETEXT_VENUE_KEY)).cast("long").alias("_venue_key"),
        F.when(F.col("VenueKey").isNotNull(), F.col("VenueId"))
        .otherwise(F.lit(M.FREETEXT_VENUE_ID))
        .cast("long")
        .alias("ResolvedVenueId"),
        D.slot_key("PerformanceTime").alias("PerformanceTimeKey"),
    ).drop("VenueKey").withColumnRenamed("_venue_key", "VenueKey")


def spread_before_expansion(ranges: DataFrame) -> DataFrame:
    """Hash-repartitions ranges into the session's shuffle partition count before they are expanded.

    Adaptive execution coalesces shuffle partitions by their size before the
    expansion multiplies every range into its days, which would leave the
    whole fact in a handful of tasks. An explicit partition count is not
    coalesced. Hashing on the whole range identity, not just the show,
    spreads a show with very many ranges over all partitions. The shuffle
    moves ranges, several times fewer rows than the fact.
    """
    return deal_out(ranges, *[c for c in _RANGE_IDENTITY if c in ranges.columns])


# Columns that together tell ranges apart, as far as a frame carries them.
_RANGE_IDENTITY = ["ShowId", "_start_date", "PerformanceTime", "PerformanceRangeEndDate", "VenueId", "VenueKey"]


def expand_to_days(keyed: DataFrame, spread: bool = True) -> DataFrame:
    """One row per performance day of each keyed range, with its date key and timestamp."""
    if spread:
        keyed = spread_before_expansion(keyed)
    days = expand_days(
        keyed, "_start_date", "PerformanceRangeEndDate", D.CALENDAR_FIRST, D.CALENDAR_LAST, "PerformanceDate"
    )
    return days.select(
        "*",
        D.date_key("PerformanceDate").alias("PerformanceDateKey"),
        D.at_time_of_day("PerformanceDate", "PerformanceTime").alias("PerformanceDateTimeStamp"),
    )


def expand_in_place(runs: DataFrame, venue_col: str) -> DataFrame:
    """Expands runs so that all performances of a show at one venue and time of day come from one task.

    Runs repeat or overlap only among those, so grouping by show, ``venue_col``,
    ``PerformanceTime`` and ``PerformanceDate`` finds such performances without moving any.
    """
    return expand_to_days(deal_out(runs, "ShowId", venue_col, "PerformanceTime"), spread=False)


def clean_ranges(core: DataFrame, shows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Clean ranges of published shows with the start's local date and time of day.

    The shows are dealt out over ``tasks``, and the ranges follow them where they are joined by a shuffle.
    """
    published = deal_out(E.authorised_shows(shows).select(F.col("id").alias("ShowId")), "ShowId", tasks=tasks)
    start = F.col("PerformanceRangeStartDateTime")
    return core.join(published, "ShowId", "left_semi").select(
        "*",
        D.seconds_of_day(start).alias("PerformanceTime"),
        start.cast("date").alias("_start_date"),
    )


def venue_resolved_days(clean: DataFrame, venues: DataFrame) -> DataFrame:
    """Performance days with their slot and venue member, without any surrogate key.

    Enough to check the fact's grain: the day, the five-minute slot, the show
    and the curated venue id (or -1 for the typed-in sentinel).
    """
    curated = venues.select(F.col("id").alias("VenueId"), F.lit(True).alias("_curated"))
    resolved = clean.join(curated, "VenueId", "left").select(
        "*",
        F.when(F.col("_curated"), F.col("VenueId")).otherwise(F.lit(M.FREETEXT_VENUE_ID)).cast("long").alias(
            "ResolvedVenueId"
        ),
        D.slot_key("PerformanceTime").alias("PerformanceTimeKey"),
    )
    return expand_to_days(resolved)


def expand_date_ranges(ranges: DataFrame) -> DataFrame:
    """One row per performance day of each clean range: (show, start, date key, timestamp, date)."""
    return expand_to_days(ranges).select(
        "ShowId", "PerformanceRangeStartDateTime", "PerformanceDateKey", "PerformanceDateTimeStamp", "PerformanceDate"
    )


def fact_performances(expanded: DataFrame) -> DataFrame:
    """The twelve fact columns."""
    return expanded.select(*FACT_COLUMNS)


def range_day_counts(keyed: DataFrame) -> DataFrame:
    """Number of performance days each clean range yields (0 for unusable ranges)."""
    return keyed.select(
        "*",
        usable_day_count("_start_date", "PerformanceRangeEndDate", D.CALENDAR_FIRST, D.CALENDAR_LAST).alias(
            "_days"
        ),
    )

"""Dimensions of the star schema and the society bridge."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playbill.functions import calendar as C
from playbill.functions import dates as D
from playbill.functions import text as X
from playbill.operators.keys import dense_keys
from playbill.operators.lists import explode_json_list
from playbill.operators.ranges import interval_days
from playbill.plans import extract as E

# ----------------------------------------------------------------- date & time


def date_spine(spark: SparkSession, first: _dt.date = D.CALENDAR_FIRST, last: _dt.date = D.CALENDAR_LAST) -> DataFrame:
    """(DateKey, DateValue) for every day from ``first`` to ``last``; keys from 1."""
    n = (last - first).days + 1
    return spark.range(0, n).select(
        (F.col("id") + 1).alias("DateKey"),
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("DateValue"),
    )


def term_of_day(terms: DataFrame) -> DataFrame:
    """One term per day: the period with start <= day < end.

    Where periods overlap, the latest start wins, then the earliest end, then
    the names; every day of a period is generated, so the match is an
    equi-join rather than a range join.
    """
    t = E.extract_terms(terms)
    days = interval_days(t, "TermStartDate", "TermEndDate", D.CALENDAR_FIRST, D.CALENDAR_LAST, "DateValue")
    pick = F.max(
        F.struct(
            F.col("TermStartDate"),
            (-F.datediff("TermEndDate", F.lit(_dt.date(1970, 1, 1)))).alias("neg_end"),
            F.col("TermNameShort"),
            F.col("TermName"),
            F.col("TermNameAndYear"),
        )
    ).alias("t")
    return days.groupBy("DateValue").agg(pick).select(
        "DateValue",
        F.col("t.TermNameShort").alias("AcademicTermNameShort"),
        F.col("t.TermName").alias("AcademicTermName"),
        F.col("t.TermNameAndYear").alias("AcademicTermNameAndYear"),
    )


def dim_date(
    spark: SparkSession,
    terms: DataFrame,
    first: _dt.date = D.CALENDAR_FIRST,
    last: _dt.date = D.CALENDAR_LAST,
    start_month: int = D.ACADEMIC_YEAR_START_MONTH,
) -> DataFrame:
    """The date dimension: 31 columns per day, with the academic term of each day."""
    head, tail = C.date_attributes("DateValue", start_month)
    spine = date_spine(spark, first, last)
    # Both sides are bounded by the calendar, so the term lookup is broadcast.
    terms_by_day = term_of_day(terms).withColumn("_in_term", F.lit(True))
    named = spine.join(F.broadcast(terms_by_day), "DateValue", "left")

    def as_stored(name: str) -> Column:
        # Only a day outside every term is undefined; a term may itself lack a name.
        return F.when(F.col("_in_term"), F.col(name)).otherwise(F.lit(C.UNDEFINED_TERM)).alias(name)

    return named.select(
        F.col("DateKey").cast("long").alias("DateKey"),
        "DateValue",
        *head,
        as_stored("AcademicTermNameShort"),
        as_stored("AcademicTermName"),
        as_stored("AcademicTermNameAndYear"),
        *tail,
    )


def dim_time(spark: SparkSession, slot_seconds: int = D.SLOT_SECONDS) -> DataFrame:
    """The time dimension: one row per slot of the day (288 five-minute slots)."""
    return spark.range(0, 86400, slot_seconds).select(F.col("id").alias("_s")).select(
        *C.time_attributes("_s", slot_seconds)
    )


# -------------------------------------------------------------------- society

# Sentinel members of the society dimension: (key, id, name, short name).
SOCIETY_SENTINELS = [
    (1, -1, "Freetext Society", "Freetext"),
    (2, -2, "Invalid Society Id", "Invalid"),
    (3, -3, "No Society Specified", "None"),
]
SOCIETY_NO_COLLEGE = "N/A"
FREETEXT_SOCIETY_ID = -1
INVALID_SOCIETY_ID = -2
NO_SOCIETY_ID = -3
EMPTY_LIST = "[]"
EMPTY_LIST_COMBO_KEY = 1

DIM_SOCIETY_SCHEMA = T.StructType([
    T.StructField("SocietyKey", T.LongType()),
    T.StructField("SocietyId", T.LongType()),
    T.StructField("SocietyName", T.StringType()),
    T.StructField("SocietyNameShort", T.StringType()),
    T.StructField("SocietyAffiliatedCollege", T.StringType()),
])


def dim_society(spark: SparkSession, societies: DataFrame) -> DataFrame:
    """Three sentinel members, then every curated society keyed in id order."""
    keyed = dense_keys(society_members(societies), ["SocietyId"], "SocietyKey", first_key=len(SOCIETY_SENTINELS) + 1)
    return society_sentinels(spark).unionByName(keyed)


def society_sentinels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(k, i, n, s, SOCIETY_NO_COLLEGE) for k, i, n, s in SOCIETY_SENTINELS], DIM_SOCIETY_SCHEMA
    )


def society_members(societies: DataFrame) -> DataFrame:
    """Curated societies as dimension members, without keys."""
    return E.extract_societies(societies).select(
        "SocietyId",
        "SocietyName",
        "SocietyNameShort",
        F.coalesce("SocietyAffiliatedCollege", F.lit(SOCIETY_NO_COLLEGE)).alias("SocietyAffiliatedCollege"),
    )


def combo_keys(shows: DataFrame) -> DataFrame:
    """(SocietyComboValueRaw, SocietyComboKey) for every cleaned list of published shows.

    ``[]`` always has key 1, whether or not a show uses it; the other lists are
    keyed densely from 2 in text order. Identity is textual.
    """
    keyed = dense_keys(combo_lists(shows), ["SocietyComboValueRaw"], "SocietyComboKey",
                       first_key=EMPTY_LIST_COMBO_KEY + 1)
    return empty_combo(shows.sparkSession).unionByName(keyed).select("SocietyComboValueRaw", "SocietyComboKey")


def empty_combo(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(EMPTY_LIST_COMBO_KEY, EMPTY_LIST)], "SocietyComboKey long, SocietyComboValueRaw string"
    )


def combo_lists(shows: DataFrame) -> DataFrame:
    """Distinct non-empty cleaned lists of published shows, without keys."""
    return (
        E.authorised_shows(shows)
        .select(X.clean_json_list("socs_list").alias("SocietyComboValueRaw"))
        .where(F.col("SocietyComboValueRaw").isNotNull() & (F.col("SocietyComboValueRaw") != EMPTY_LIST))
        .distinct()
    )


def society_combos(keys: DataFrame) -> DataFrame:
    """Positioned elements of every keyed list, plus the single row of the empty list."""
    elements = explode_json_list(
        keys.where(F.col("SocietyComboValueRaw") != EMPTY_LIST),
        "SocietyComboValueRaw",
        pos_col="SocietyDisplaySortOrder",
        id_col="SocietyId",
        name_col="SocietyNameRaw",
    )
    empty = keys.where(F.col("SocietyComboValueRaw") == EMPTY_LIST).select(
        "SocietyComboValueRaw",
        "SocietyComboKey",
        F.lit(1).alias("SocietyDisplaySortOrder"),
        F.lit(None).cast("long").alias("SocietyId"),
        F.lit(None).cast("string").alias("SocietyNameRaw"),
    )
    return empty.unionByName(
        elements.select(
            "SocietyComboValueRaw", "SocietyComboKey", "SocietyDisplaySortOrder", "SocietyId", "SocietyNameRaw"
        )
    )


def resolve_society_keys(combos: DataFrame, dim_soc: DataFrame) -> DataFrame:
    """Each list element's member: empty list, curated society, invalid id or typed-in name."""
    curated = dim_soc.where(F.col("SocietyKey") > len(SOCIETY_SENTINELS)).select(
        F.col("SocietyId"), F.col("SocietyKey").alias("_curated_key")
    )
    sentinel_keys = {sid: key for key, sid, _, _ in SOCIETY_SENTINELS}
    joined = combos.join(curated, "SocietyId", "left")
    resolved_id = (
        F.when(F.col("SocietyComboValueRaw") == EMPTY_LIST, F.lit(NO_SOCIETY_ID))
        .when(F.col("_curated_key").isNotNull(), F.col("SocietyId"))
        .when(F.col("SocietyId").isNotNull(), F.lit(INVALID_SOCIETY_ID))
        .when(F.col("SocietyNameRaw").isNotNull(), F.lit(FREETEXT_SOCIETY_ID))
    )
    key = (
        F.when(F.col("SocietyComboValueRaw") == EMPTY_LIST, F.lit(sentinel_keys[NO_SOCIETY_ID]))
        .when(F.col("_curated_key").isNotNull(), F.col("_curated_key"))
        .when(F.col("SocietyId").isNotNull(), F.lit(sentinel_keys[INVALID_SOCIETY_ID]))
        .when(F.col("SocietyNameRaw").isNotNull(), F.lit(sentinel_keys[FREETEXT_SOCIETY_ID]))
    )
    return joined.select(
        "SocietyComboValueRaw",
        "SocietyComboKey",
        "SocietyDisplaySortOrder",
        resolved_id.cast("long").alias("ResolvedSocietyId"),
        key.cast("long").alias("SocietyKey"),
    )


def society_bridge(resolved: DataFrame) -> DataFrame:
    """One row per (combination, member) with the member's earliest position."""
    return (
        resolved.where(F.col("SocietyKey").isNotNull())
        .groupBy("SocietyComboKey", "SocietyKey")
        .agg(F.min("SocietyDisplaySortOrder").cast("int").alias("SocietyDisplaySortOrder"))
    )


# ---------------------------------------------------------------------- venue

# The sentinel member for typed-in venues: (key, id, name, short name, college, latitude, longitude).
VENUE_SENTINEL = (1, -1, "Freetext Venue", "Freetext", "None", "52.21273", "0.12038")
VENUE_NO_COLLEGE = "None"
VENUE_SHORT_NAME_LENGTH = 50
FREETEXT_VENUE_ID = -1
FREETEXT_VENUE_KEY = 1


def dim_venue(spark: SparkSession, venues: DataFrame) -> DataFrame:
    """One sentinel for typed-in venues, then every curated venue keyed in id order."""
    keyed = dense_keys(venue_members(venues), ["VenueId"], "VenueKey", first_key=FREETEXT_VENUE_KEY + 1)
    return venue_sentinel(spark).unionByName(keyed)


def venue_sentinel(spark: SparkSession) -> DataFrame:
    k, i, name, short, college, lat, lon = VENUE_SENTINEL
    return spark.range(1).select(
        F.lit(k).cast("long").alias("VenueKey"),
        F.lit(i).cast("long").alias("VenueId"),
        F.lit(name).alias("VenueName"),
        F.lit(short).alias("VenueNameShort"),
        F.lit(college).alias("VenueAffiliatedCollege"),
        F.lit(lat).cast(E.LATITUDE_TYPE).alias("VenueLatitude"),
        F.lit(lon).cast(E.LONGITUDE_TYPE).alias("VenueLongitude"),
    )


def venue_members(venues: DataFrame) -> DataFrame:
    """Curated venues as dimension members, without keys."""
    return E.extract_venues(venues).select(
        "VenueId",
        "VenueName",
        F.coalesce("VenueNameShort", F.substring("VenueName", 1, VENUE_SHORT_NAME_LENGTH)).alias("VenueNameShort"),
        F.coalesce("VenueAffiliatedCollege", F.lit(VENUE_NO_COLLEGE)).alias("VenueAffiliatedCollege"),
        "VenueLatitude",
        "VenueLongitude",
    )


# ---------------------------------------------------------------------- story


def clean_story_triple(shows: DataFrame) -> DataFrame:
    """Published shows with their cleaned (StoryName, StoryAuthor, StoryType)."""
    return E.authorised_shows(shows).select(
        F.col("id").alias("ShowId"),
        F.col("title").alias("StoryName"),
        X.clean_author("author").alias("StoryAuthor"),
        X.clean_category(X.empty_as_null("category")).alias("StoryType"),
    )


def dim_story(shows: DataFrame) -> DataFrame:
    """Distinct cleaned stories of published shows, keyed in (author, title) order."""
    keyed = dense_keys(story_members(shows), ["StoryAuthor", "StoryName", "StoryType"], "StoryKey")
    return keyed.select("StoryKey", "StoryName", "StoryAuthor", "StoryType")


def story_members(shows: DataFrame) -> DataFrame:
    """Distinct cleaned stories of published shows, without keys."""
    return clean_story_triple(shows).select("StoryName", "StoryAuthor", "StoryType").distinct()


def story_key_map(shows: DataFrame, dim_st: DataFrame) -> DataFrame:
    """Every distinct raw triple of published shows with the key of its cleaned story."""
    cleaned = E.clean_stories(E.distinct_stories(shows)).alias("c")
    d = dim_st.alias("d")
    # Null-safe on every part, so that a story with a missing part still finds its own row.
    cond = [F.col(f"c.{c}").eqNullSafe(F.col(f"d.{c}")) for c in ("StoryName", "StoryAuthor", "StoryType")]
    return cleaned.join(d, cond, "left").select(
        "c.StoryNameRaw", "c.StoryAuthorRaw", F.col("c.StoryTypeRaw").alias("StoryType"), "d.StoryKey"
    )

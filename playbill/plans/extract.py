"""Extracts: the cleansing views between the operational sources and the warehouse.

Every function maps source DataFrames to a cleaned DataFrame. Nothing is
materialised here; Catalyst pushes the filters and column selections of the
callers down to the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playbill.functions import dates as D
from playbill.functions import text as X
from playbill.operators.keys import deal_out, join_spreading_heavy_keys, task_count
from playbill.operators.lists import explode_json_list

# Coordinates of the warehouse: 5 decimal places.
LATITUDE_TYPE = "decimal(7,5)"
LONGITUDE_TYPE = "decimal(8,5)"


def authorised_shows(shows: DataFrame) -> DataFrame:
    """Published show listings: the flag equals 1 (0 and NULL are unpublished)."""
    return shows.where(F.col("authorised") == 1)


def extract_terms(terms: DataFrame) -> DataFrame:
    """Named academic periods with their bounds reduced to dates; repeats kept."""
    return terms.select(
        F.col("start_at").cast("date").alias("TermStartDate"),
        F.col("end_at").cast("date").alias("TermEndDate"),
        F.col("short_name").alias("TermNameShort"),
        F.col("name").alias("TermName"),
        F.col("full_name").alias("TermNameAndYear"),
    )


def extract_societies(societies: DataFrame) -> DataFrame:
    """Curated societies under warehouse column names."""
    return societies.select(
        F.col("id").alias("SocietyId"),
        F.col("name").alias("SocietyName"),
        F.col("shortname").alias("SocietyNameShort"),
        F.col("college").alias("SocietyAffiliatedCollege"),
    )


def round_coordinate(c, target_type: str, limit: str):
    """Half-up rounding to 5 places; a value the target type cannot hold fails the job."""
    rounded = F.round(F.col(c), 5)
    return F.when(
        F.abs(rounded) > F.lit(float(limit)),
        F.raise_error(F.concat(F.lit(f"{c} out of range for {target_type}: "), F.col(c).cast("string"))),
    ).otherwise(rounded.cast(target_type))


def extract_venues(venues: DataFrame) -> DataFrame:
    """Curated venues with coordinates rounded to five decimal places."""
    return venues.select(
        F.col("id").alias("VenueId"),
        F.col("name").alias("VenueName"),
        F.col("shortname").alias("VenueNameShort"),
        F.col("college").alias("VenueAffiliatedCollege"),
        F.col("address").alias("VenueAddressRaw"),
        round_coordinate("latitude", LATITUDE_TYPE, "99.99999").alias("VenueLatitude"),
        round_coordinate("longitude", LONGITUDE_TYPE, "999.99999").alias("VenueLongitude"),
    )


def anonymise_users(users: DataFrame) -> DataFrame:
    """Website accounts reduced to dates and an email class; no email text leaves."""
    return users.select(
        F.col("id").alias("UserId"),
        F.col("registered_at").cast("date").alias("UserRegisteredDateValue"),
        F.col("last_login_at").cast("date").alias("UserLatestLoginDateValue"),
        X.email_domain_class("email").alias("UserEmailDomain"),
    )


def repair_range_dates(ranges: DataFrame) -> DataFrame:
    """Each distinct (start text, end text) pair with its parsed local start and repaired end."""
    pairs = ranges.select(F.col("start_at").alias("StartRaw"), F.col("repeat_until").alias("EndRaw")).distinct()
    local = D.convert_zone(D.parse_datetime_text("StartRaw"))
    return pairs.select(
        "StartRaw",
        "EndRaw",
        local.alias("StartLocal"),
        local.cast("date").alias("StartLocalDate"),
        D.seconds_of_day(local).alias("StartLocalSeconds"),
        D.repair_date_text("EndRaw").alias("EndDate"),
    )


def range_core(ranges: DataFrame) -> DataFrame:
    """Performance ranges with repaired dates, de-duplicated, before the join to shows.

    The de-duplication of the extract runs here, on the range columns only:
    the show columns it also covers depend on the show id alone. Running the
    distinct before the join spreads a show with very many ranges over all
    partitions. Ranges are dealt out first, as few of them repeat: a task that
    looked for repeats while reading would keep nearly all that it reads.
    """
    return deal_out(clean_range_columns(ranges), *RANGE_CORE_COLUMNS, tasks=task_count(ranges)).distinct()


RANGE_CORE_COLUMNS = [
    "PerformanceRangeStartDateTime",
    "PerformanceRangeEndDate",
    "VenueId",
    "VenueNameRaw",
    "ShowId",
]


def clean_range_columns(ranges: DataFrame) -> DataFrame:
    """Range columns after date repair and zone conversion, repeats not yet removed.

    The dates are unpacked from a list of one, so that each text is read once. Spark would
    otherwise put the reading itself into every later condition on a date, several times over.
    """
    dates = F.struct(
        D.convert_zone(D.parse_datetime_text("start_at")).alias("PerformanceRangeStartDateTime"),
        D.repair_date_text("repeat_until").alias("PerformanceRangeEndDate"),
    )
    return ranges.where(F.col("sid").isNotNull()).select(
        F.inline(F.array(dates)),
        F.col("venue_id").alias("VenueId"),
        F.when(F.col("venue_id").isNull(), F.col("venue")).alias("VenueNameRaw"),
        F.col("sid").alias("ShowId"),
    )


def show_range_columns(shows: DataFrame) -> DataFrame:
    """The show columns a clean range carries, keyed by show id (published shows only)."""
    return authorised_shows(shows).select(
        F.col("id").alias("ShowId"),
        X.clean_json_list("socs_list").alias("SocietyComboValueRaw"),
        F.col("title").alias("StoryNameRaw"),
        F.col("author").alias("StoryAuthorRaw"),
        F.col("category").alias("StoryType"),
        X.empty_as_null("prices").alias("PriceRaw"),
    )


EXTRACT_RANGE_COLUMNS = [
    "PerformanceRangeStartDateTime",
    "PerformanceRangeEndDate",
    "VenueId",
    "VenueNameRaw",
    "SocietyComboValueRaw",
    "StoryNameRaw",
    "StoryAuthorRaw",
    "StoryType",
    "ShowId",
    "PriceRaw",
]


def extract_ranges(ranges: DataFrame, shows: DataFrame) -> DataFrame:
    """Distinct clean ranges of published shows, with their show's raw columns."""
    joined = join_spreading_heavy_keys(range_core(ranges), show_range_columns(shows), "ShowId")
    return joined.select(*EXTRACT_RANGE_COLUMNS)


def extract_credits(credits: DataFrame, shows: DataFrame) -> DataFrame:
    """Credits of published shows, repeats kept, with person ids but no names.

    They are short rows that callers go on to group by show and person, so they are
    dealt out evenly. Both sides are, since Spark drops the credits' own exchange
    where the join needs one anyway.
    """
    tasks = task_count(credits)
    published = deal_out(authorised_shows(shows).select(F.col("id").alias("sid")), "sid", tasks=tasks)
    return deal_out(credits, "sid", tasks=tasks).join(published, "sid", "left_semi").select(
        F.col("sid").alias("ShowId"),
        F.col("pid").alias("ParticipantId"),
        F.col("type").alias("ParticipantType"),
        F.col("role").alias("ParticipantRoleRaw"),
        F.col("order").alias("RoleDisplayOrder"),
    )


def distinct_stories(shows: DataFrame) -> DataFrame:
    """Distinct raw (title, author, category) of published shows; empty category as NULL."""
    return (
        authorised_shows(shows)
        .select(
            F.col("title").alias("StoryNameRaw"),
            F.col("author").alias("StoryAuthorRaw"),
            X.empty_as_null("category").alias("StoryType"),
        )
        .distinct()
    )


def clean_stories(stories: DataFrame) -> DataFrame:
    """Raw story triples paired with their cleaned form."""
    return stories.select(
        "StoryNameRaw",
        "StoryAuthorRaw",
        F.col("StoryType").alias("StoryTypeRaw"),
        F.col("StoryNameRaw").alias("StoryName"),
        X.clean_author("StoryAuthorRaw").alias("StoryAuthor"),
        X.clean_category("StoryType").alias("StoryType"),
    )


def freetext_societies(shows: DataFrame) -> DataFrame:
    """Distinct typed-in society names in the stored (uncleaned) lists of published shows."""
    lists = authorised_shows(shows).select(F.col("socs_list")).distinct()
    elements = explode_json_list(lists, "socs_list")
    return elements.where(F.col("element_name").isNotNull()).select(
        F.col("element_name").alias("SocietyNameRaw")
    ).distinct()


def freetext_venues(ranges: DataFrame) -> DataFrame:
    """Distinct venue texts typed where no curated venue was chosen, shortest (in bytes) first."""
    typed = ranges.where(F.col("venue_id").isNull() | (F.col("venue_id") == 0))
    return (
        typed.select(F.col("venue").alias("VenueNameRaw"))
        .distinct()
        .orderBy(F.octet_length("VenueNameRaw").asc_nulls_first(), "VenueNameRaw")
    )


def clean_society_lists(shows: DataFrame) -> DataFrame:
    """Each distinct stored society list with its cleaned text."""
    return (
        shows.where(F.col("socs_list").isNotNull())
        .select(F.col("socs_list").alias("SocsListRaw"))
        .distinct()
        .select("SocsListRaw", X.clean_json_list("SocsListRaw").alias("SocietyComboValueRaw"))
    )

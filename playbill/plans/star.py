"""The flat star (fact joined to every dimension) and the CSV exports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from playbill.functions import dates as D
from playbill.operators.keys import join_splitting_hot_key
from playbill.plans import fact as P
from playbill.plans.dimensions import EMPTY_LIST_COMBO_KEY
from playbill.sources.io import write_csv, write_csv_file

# First academic year that the published flat table covers.
FIRST_PUBLISHED_ACADEMIC_YEAR = 2004

_FACT_HEAD = [
    "PerformanceDateTimeStamp",
    "ShowId",
    "MinTicketPrice_GBP",
    "MaxTicketPrice_GBP",
    "CountOfCast",
    "CountOfCrew",
    "CountOfBand",
]
STORY_COLUMNS = ["StoryKey", "StoryName", "StoryAuthor", "StoryType"]
SOCIETY_COLUMNS = ["SocietyKey", "SocietyId", "SocietyName", "SocietyNameShort", "SocietyAffiliatedCollege"]
VENUE_COLUMNS = [
    "VenueKey",
    "VenueId",
    "VenueName",
    "VenueNameShort",
    "VenueAffiliatedCollege",
    "VenueLatitude",
    "VenueLongitude",
]


def first_published_day(first_year: int = FIRST_PUBLISHED_ACADEMIC_YEAR) -> _dt.date:
    return _dt.date(first_year, D.ACADEMIC_YEAR_START_MONTH, 1)


def flat_columns(date_dim: DataFrame, time_dim: DataFrame) -> list[str]:
    """The 64 columns of the flat table, in published order."""
    return (
        _FACT_HEAD
        + STORY_COLUMNS
        + ["SocietyDisplaySortOrder"]
        + SOCIETY_COLUMNS
        + VENUE_COLUMNS
        + date_dim.columns
        + time_dim.columns
    )


def members_of_combos(bridge: DataFrame, society_dim: DataFrame) -> DataFrame:
    """Bridge rows with their society's columns: dimension-sized, joined to the fact last."""
    return bridge.join(society_dim, "SocietyKey")


def _join_members(rows: DataFrame, bridge: DataFrame, society_dim: DataFrame) -> DataFrame:
    """Joins each row to the members of its society combination, the row-multiplying join.

    The empty-list combination (one member) is the commonest; its rows meet a
    broadcast of that single bridge row instead of being shuffled together.
    """
    return join_splitting_hot_key(
        rows, members_of_combos(bridge, society_dim), "SocietyComboKey", EMPTY_LIST_COMBO_KEY
    )


def flatten_star(
    fact: DataFrame,
    date_dim: DataFrame,
    time_dim: DataFrame,
    bridge: DataFrame,
    society_dim: DataFrame,
    venue_dim: DataFrame,
    story_dim: DataFrame,
    first_year: int = FIRST_PUBLISHED_ACADEMIC_YEAR,
) -> DataFrame:
    """One row per performance and society of the stored fact, from ``first_year`` on.

    The year cut-off is applied to the fact's date key before any join (the
    academic year starts on a fixed day, so it is a key range). The date and
    time dimensions are bounded by the calendar and broadcast; the bridge,
    which multiplies rows, is joined last.
    """
    cutoff = D.date_key(F.lit(first_published_day(first_year)))
    kept = fact.where(F.col("PerformanceDateKey") >= cutoff)
    joined = (
        kept.join(F.broadcast(date_dim), kept.PerformanceDateKey == date_dim.DateKey)
        .join(F.broadcast(time_dim), kept.PerformanceTimeKey == time_dim.TimeKey)
        .join(venue_dim, "VenueKey")
        .join(story_dim, "StoryKey")
    )
    return _join_members(joined, bridge, society_dim).select(*flat_columns(date_dim, time_dim))


def flatten_star_from_ranges(
    keyed_ranges: DataFrame,
    date_dim: DataFrame,
    time_dim: DataFrame,
    bridge: DataFrame,
    society_dim: DataFrame,
    venue_dim: DataFrame,
    story_dim: DataFrame,
    first_year: int = FIRST_PUBLISHED_ACADEMIC_YEAR,
) -> DataFrame:
    """The flat table built from keyed ranges rather than a stored fact.

    Venue, story and society columns are constant within a range, so they are
    joined before the ranges are expanded into days: those shuffles move
    ranges, not performances. Ranges that end before the cut-off are dropped
    first.
    """
    first_day = first_published_day(first_year)
    ranges = keyed_ranges.where(F.col("PerformanceRangeEndDate") >= F.lit(first_day)).select(
        "ShowId",
        "VenueKey",
        "StoryKey",
        "SocietyComboKey",
        "MinTicketPrice_GBP",
        "MaxTicketPrice_GBP",
        "CountOfCast",
        "CountOfCrew",
        "CountOfBand",
        "PerformanceTime",
        "PerformanceTimeKey",
        "PerformanceRangeEndDate",
        # greatest() skips NULLs, so a missing start must stay missing explicitly.
        F.when(F.col("_start_date").isNotNull(), F.greatest("_start_date", F.lit(first_day))).alias("_start_date"),
    )
    with_dims = _join_members(ranges.join(venue_dim, "VenueKey").join(story_dim, "StoryKey"), bridge, society_dim)
    days = P.expand_to_days(with_dims)
    joined = days.join(F.broadcast(date_dim), days.PerformanceDateKey == date_dim.DateKey).join(
        F.broadcast(time_dim), days.PerformanceTimeKey == time_dim.TimeKey
    )
    return joined.select(*flat_columns(date_dim, time_dim))


def export_path(directory: str, name: str, one_file: bool) -> str:
    """Where :func:`export_tables` puts a table."""
    return f"{directory.rstrip('/')}/{name}" + (".csv" if one_file else "")


def export_tables(tables: dict[str, DataFrame], directory: str, one_file: bool = False) -> list[tuple[str, int]]:
    """Writes each table as CSV into the new folder ``directory``; returns rows written per table.

    A table becomes the folder ``<name>`` of parts, or with ``one_file`` the file
    ``<name>.csv``. The counts are taken with an observation during the write itself,
    so no table is read twice.
    """
    written = []
    for name, df in tables.items():
        obs = Observation(f"export_{name}")
        write = write_csv_file if one_file else write_csv
        write(df.observe(obs, F.count(F.lit(1)).alias("rows")), export_path(directory, name, one_file))
        written.append((name, int(obs.get["rows"])))
    return written

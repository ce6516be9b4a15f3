"""Suggestions for the curators of the venue list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playbill.plans import fact as P

#: Curated names that are compared with a typed name in one go.
NAMES_PER_BLOCK = 2000


def normal_form(text: str) -> Column:
    """Lower case, with single spaces between words and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(F.col(text)), r"[ \t\r\n]+", " "))


def _name_blocks(venues: DataFrame) -> DataFrame:
    """Curated names in normal form, as arrays of (id, name) in id order."""
    names = (
        venues.select("id", F.explode(F.array("name", "shortname")).alias("name"))
        .select("id", normal_form("name").alias("name"))
        .where("name != ''")
        .groupBy("name")
        .agg(F.min("id").alias("id"))
    )
    blocks = names.count() // NAMES_PER_BLOCK + 1
    return names.groupBy(F.pmod(F.xxhash64("name"), F.lit(blocks))).agg(
        F.array_sort(F.collect_list(F.struct("id", "name"))).alias("names")
    )


def _nearest(typed: str, names: str) -> Column:
    """(distance, id) of the name with the least edit distance; the first one wins a tie.

    Each comparison stops as soon as it cannot beat the best so far.
    """

    def closer(best: Column, name: Column) -> Column:
        d = F.call_function("levenshtein", F.col(typed), name["name"], best["distance"] - 1)
        found = F.struct(d.alias("distance"), name["id"].alias("id"))
        return F.when((best["distance"] > 0) & (d >= 0), found).otherwise(best)

    # No distance exceeds the longer text's length.
    longest = F.greatest(F.length(typed), F.array_max(F.transform(names, lambda n: F.length(n["name"]))))
    start = F.struct((longest + 1).alias("distance"), F.lit(None).cast("long").alias("id"))
    return F.aggregate(names, start, closer)


def venue_candidates(w) -> DataFrame:
    """Typed-in venues by normal form: spellings, shows, performances and the nearest curated venue.

    Every typed name meets every curated one, since any of them may be the
    nearest; the curated names travel as a few arrays, not as rows.
    """
    used = (
        P.range_day_counts(w.clean_ranges.where(F.col("VenueNameRaw").isNotNull()))
        .groupBy(normal_form("VenueNameRaw").alias("TypedName"), "VenueNameRaw", "ShowId")
        .agg(F.sum("_days").alias("n"))
        .where("TypedName != ''")
    )
    typed = used.groupBy("TypedName").agg(
        F.count_distinct("VenueNameRaw").alias("Spellings"),
        F.count_distinct("ShowId").alias("Shows"),
        F.sum("n").cast("long").alias("Performances"),
    )
    nearest = (
        typed.select("TypedName")
        .join(_name_blocks(w.venues))
        .select("TypedName", _nearest("TypedName", "names").alias("near"))
        .groupBy("TypedName")
        .agg(F.min("near").alias("near"))
    )
    return typed.join(nearest, "TypedName", "left").select(
        "TypedName",
        "Spellings",
        "Shows",
        "Performances",
        F.col("near.id").alias("NearestVenueId"),
        F.col("near.distance").alias("EditDistance"),
    )

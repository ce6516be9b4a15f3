"""Load constraints and the row-count audit.

Parquet enforces no constraints, so the reload checks them itself before it
replaces anything: :func:`load_violations` lists rows that would leave a
required value or key missing, :func:`grain_collisions` lists performances
that would share the fact's unique key. Both return DataFrames; an empty
result means the load may proceed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playbill.functions import dates as D
from playbill.functions import text as X
from playbill.operators.lists import is_json_array
from playbill.plans import extract as E
from playbill.plans.fact import COUNTED_CREDIT_TYPES


def _violations(df: DataFrame, kind: str, entity, detail) -> DataFrame:
    return df.select(
        F.lit(kind).alias("ViolationType"),
        F.col(entity).cast("long").alias("EntityId") if isinstance(entity, str) else entity.alias("EntityId"),
        detail.cast("string").alias("Detail"),
    )


def load_violations(w) -> DataFrame:
    """Every input row that would leave a required warehouse value or key missing."""
    shows = E.authorised_shows(w.shows)
    clean = X.clean_json_list("socs_list")
    parts = [
        _violations(shows.where(F.col("title").isNull()), "null_title", "id", F.lit("title is NULL")),
        _violations(
            shows.where(F.col("category").isNull() | (F.col("category") == "")),
            "null_category",
            "id",
            F.concat(F.lit("category is "), F.coalesce(F.concat(F.lit("'"), "category", F.lit("'")), F.lit("NULL"))),
        ),
        _violations(
            shows.where(F.col("socs_list").isNotNull() & ~(is_json_array("socs_list") & is_json_array(clean))),
            "malformed_list",
            "id",
            F.concat(F.lit("not a JSON array: "), F.col("socs_list")),
        ),
    ]
    # Lists with an element that resolves to no member, then the shows that use them.
    unkeyed_lists = (
        w.resolved_society_keys.where(F.col("SocietyKey").isNull())
        .groupBy("SocietyComboValueRaw")
        .agg(F.min("SocietyDisplaySortOrder").alias("_pos"))
    )
    unkeyed = shows.select("id", clean.alias("SocietyComboValueRaw")).join(unkeyed_lists, "SocietyComboValueRaw")
    parts.append(
        _violations(
            unkeyed,
            "unkeyed_element",
            "id",
            F.concat(F.lit("element "), F.col("_pos").cast("string"), F.lit(" of "), F.col("SocietyComboValueRaw")),
        )
    )
    ranged_null_list = (
        shows.where(F.col("socs_list").isNull())
        .select(F.col("id"))
        .join(E.range_core(w.ranges).select(F.col("ShowId").alias("id")), "id", "left_semi")
    )
    parts.append(_violations(ranged_null_list, "no_combo", "id", F.lit("show with performances has a NULL list")))
    parts.append(
        _violations(w.societies.where(F.col("name").isNull()), "null_society_name", "id", F.lit("name is NULL"))
    )
    parts.append(
        _violations(
            w.societies.where(F.col("shortname").isNull()), "null_society_shortname", "id", F.lit("shortname is NULL")
        )
    )
    parts.append(_violations(w.venues.where(F.col("name").isNull()), "null_venue_name", "id", F.lit("name is NULL")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["ViolationType", "EntityId"])


def grain_collisions(expanded: DataFrame) -> DataFrame:
    """Fact keys (day, slot, venue member, show) that more than one performance would use.

    A plain hash aggregation over the fact: partial counts are combined on
    each executor before the shuffle, and a key can only be hot if it is a
    collision, so skew cannot build up.
    """
    return (
        expanded.groupBy("PerformanceDate", "PerformanceTimeKey", F.col("ResolvedVenueId").alias("VenueId"), "ShowId")
        .agg(F.count(F.lit(1)).alias("RowCount"))
        .where(F.col("RowCount") > 1)
    )


def fact_constraint_violations(fact: DataFrame) -> DataFrame:
    """Fact rows with a missing required key."""
    required = ["PerformanceDateKey", "PerformanceTimeKey", "VenueKey", "SocietyComboKey", "StoryKey", "ShowId"]
    missing = None
    for c in required:
        cond = F.col(c).isNull()
        missing = cond if missing is None else missing | cond
    return fact.where(missing)


class LoadRejected(RuntimeError):
    """The reload found violations and replaced nothing."""


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """(TableName, RowCount) for each labelled table, as one union of single-row aggregates."""
    out = None
    for label, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("RowCount")).select(F.lit(label).alias("TableName"), "RowCount")
        out = row if out is None else out.unionByName(row)
    return out


def rowcount_audit(w) -> DataFrame:
    """Labelled row counts of the source, staging and final tables."""
    return count_rows({
        "dim_date": w.dim_date,
        "dim_time": w.dim_time,
        "dim_society": w.dim_society,
        "dim_society_combo": w.society_bridge,
        "dim_venue": w.dim_venue,
        "fct_performances": w.fact,
        "extract_dim_society_combo": w.society_combos,
        "extract_dim_society_free": E.freetext_societies(w.shows),
        "extract_dim_society_official": E.extract_societies(w.societies),
        "extract_dim_venue_free": E.freetext_venues(w.ranges),
        "extract_dim_venue_official": E.extract_venues(w.venues),
        "extract_dim_story": w.distinct_stories,
        "extract_dim_user": E.anonymise_users(w.users),
        "extract_fct_performances": w.extract_ranges,
        "extract_fct_roles": w.extract_credits,
        "acts_societies": w.societies,
        "acts_venues": w.venues,
        "acts_users": w.users,
        "acts_shows": w.shows,
        "acts_performances": w.ranges,
        "acts_shows_people_link": w.credits,
    })


#: What can become of a source row, in the order in which it is decided.
OUTCOMES = {
    "show_listings": ["unpublished", "no_performance", "loaded"],
    "performance_ranges": [
        "no_show", "unpublished", "repeat", "no_start", "no_end", "reversed", "outside_calendar", "loaded",
    ],
    "show_credits": ["no_show", "unpublished", "other_type", "no_person", "no_performance", "repeat", "loaded"],
}


def source_row_ledger(w) -> DataFrame:
    """Rows of each source table by what became of them, with the least show id among them.

    Ranges and credits are counted per show before they meet the shows, as all rows and
    as rows without repeats, so one show with very many of them takes no more room than
    any other.
    """
    start, end = F.col("_start"), F.col("PerformanceRangeEndDate")
    fate = (
        F.when(start.isNull(), "no_start")
        .when(end.isNull(), "no_end")
        .when(start > end, "reversed")
        .when((end < F.lit(D.CALENDAR_FIRST)) | (start > F.lit(D.CALENDAR_LAST)), "outside_calendar")
        .otherwise("loaded")
    )
    ranges = (
        E.clean_range_columns(w.ranges).groupBy(*E.RANGE_CORE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_start", F.col("PerformanceRangeStartDateTime").cast("date"))
        .groupBy("ShowId", fate.alias("Fate")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kept"))
    )
    types = [t for t, _ in COUNTED_CREDIT_TYPES]
    kind = (
        F.when(F.col("type").isNull() | ~F.col("type").isin(types), "other_type")
        .when(F.col("pid").isNull(), "no_person")
        .otherwise("loaded")
    )
    credits = (
        w.credits.groupBy("sid", "pid", "type").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.col("sid").alias("ShowId"), kind.alias("Fate")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kept"))
    )
    performed = ranges.where(F.col("Fate") == "loaded").select("ShowId", F.lit(True).alias("performed"))
    shows = w.shows.select(
        F.col("id").alias("ShowId"), F.coalesce(F.col("authorised") == 1, F.lit(False)).alias("published")
    ).join(performed, "ShowId", "left")

    def ledger(rows: DataFrame, table: str, *entries) -> DataFrame:
        """Counts the (outcome, rows) ``entries`` of each row of ``rows``."""
        pairs = F.array(*[F.struct(outcome.alias("Outcome"), n.cast("long").alias("n")) for outcome, n in entries])
        return rows.select("ShowId", F.inline(pairs)).where(F.col("n") > 0).groupBy(
            F.lit(table).alias("SourceTable"), "Outcome"
        ).agg(F.sum("n").alias("Rows"), F.min("ShowId").alias("FirstShowId"))

    lost = F.when(F.col("published").isNull(), "no_show").when(~F.col("published"), "unpublished")
    repeats = (F.lit("repeat"), F.when(lost.isNull(), F.col("n") - F.col("kept")))
    once = F.when(lost.isNull(), F.col("kept")).otherwise(F.col("n"))
    # A credit without a counted person, or of a show that was never on, is never called a repeat.
    uncounted = F.when(F.col("Fate") != "loaded", F.col("Fate")).when(F.col("performed").isNull(), "no_performance")
    of_credit = F.coalesce(lost, uncounted)
    orphans = w.ranges.where(F.col("sid").isNull()).select(F.col("sid").alias("ShowId"))
    parts = [
        ledger(shows, "show_listings", (
            F.when(~F.col("published"), "unpublished").when(F.col("performed").isNull(), "no_performance").otherwise("loaded"),
            F.lit(1),
        )),
        ledger(ranges.join(shows, "ShowId", "left"), "performance_ranges", (F.coalesce(lost, F.col("Fate")), once), repeats),
        ledger(orphans, "performance_ranges", (F.lit("no_show"), F.lit(1))),
        ledger(
            credits.join(shows, "ShowId", "left"), "show_credits",
            (F.coalesce(of_credit, F.lit("loaded")), F.when(of_credit.isNull(), F.col("kept")).otherwise(F.col("n"))),
            (F.lit("repeat"), F.when(of_credit.isNull(), F.col("n") - F.col("kept"))),
        ),
        w.spark.createDataFrame(
            [(table, outcome, 0, None) for table, outcomes in OUTCOMES.items() for outcome in outcomes],
            "SourceTable string, Outcome string, Rows long, FirstShowId long",
        ),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("SourceTable", "Outcome").agg(
        F.sum("Rows").alias("Rows"), F.min("FirstShowId").alias("FirstShowId")
    )

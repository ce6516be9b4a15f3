"""Who takes part, and for how long, without naming anyone.

Person ids never leave these plans: the participation fact carries keys dealt in
an order that no id can be read from, and the retention report only counts.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playbill.functions import dates as D
from playbill.operators.keys import deal_out, dense_keys, join_splitting_hot_key, task_count
from playbill.operators.ranges import usable_day_count
from playbill.plans import fact as P


def counted_credits(w) -> DataFrame:
    """Credits of published shows that name a person in cast, production team or band."""
    types = [t for t, _ in P.COUNTED_CREDIT_TYPES]
    return w.extract_credits.where(F.col("ParticipantType").isin(types) & F.col("ParticipantId").isNotNull())


def fact_participations(w) -> DataFrame:
    """One row per show, person and credit type, with the show's keys and performance days.

    Persons are keyed in the order of a digest with a secret that is new for each
    load and not stored with it, so neither a key nor the keys' order tells an id. The
    digest replaces the id before anything is stored, checkpoints included.
    """
    person = F.sha2(F.concat(F.lit(secrets.token_hex(32)), F.col("ParticipantId").cast("string")), 256)
    credits = counted_credits(w).select("ShowId", "ParticipantType", "ParticipantRoleRaw", person.alias("_person"))
    people = dense_keys(credits.select("_person").distinct(), ["_person"], "ParticipantKey")
    parts = credits.groupBy("ShowId", "_person", "ParticipantType").agg(
        F.count_distinct("ParticipantRoleRaw").alias("Roles")
    )
    runs = w.performance_days.groupBy("ShowId").agg(
        F.min("PerformanceDateKey").alias("FirstDateKey"),
        F.max("PerformanceDateKey").alias("LastDateKey"),
        F.count(F.lit(1)).alias("Performances"),
    )
    shows = (
        P.story_keys_by_show(w.shows, w.dim_story)
        .join(P.combo_keys_by_show(w.shows, w.combo_keys), "ShowId")
        .join(runs, "ShowId", "left")
    )
    return parts.join(people, "_person").join(shows, "ShowId").select(
        "ShowId",
        "ParticipantKey",
        "ParticipantType",
        "StoryKey",
        "SocietyComboKey",
        "FirstDateKey",
        "LastDateKey",
        F.coalesce("Performances", F.lit(0)).cast("long").alias("Performances"),
        "Roles",
    )


def retention_by_cohort(w) -> DataFrame:
    """People active again 0, 1, 2, ... years after the academic year they were first active in.

    A person's years are few, so everything after the first distinct is small
    per person, and the cohort sizes are taken from the finished counts.
    """
    credits = counted_credits(w).select("ShowId", "ParticipantId").distinct()
    years = w.performance_days.select("ShowId", D.academic_year_num("PerformanceDate").alias("Year")).distinct()
    active = credits.join(years, "ShowId").select("ParticipantId", "Year").distinct()
    first = F.min("Year").over(Window.partitionBy("ParticipantId"))
    people = (
        active.select(first.alias("FirstYear"), "Year")
        .groupBy("FirstYear", (F.col("Year") - F.col("FirstYear")).alias("YearsSince"))
        .agg(F.count(F.lit(1)).alias("People"))
    )
    # The whole cohort is active in its first year.
    size = F.max("People").over(Window.partitionBy("FirstYear"))
    return people.withColumn("CohortSize", size).withColumn("Share", F.col("People") / F.col("CohortSize"))


def disclosure_risk(w) -> DataFrame:
    """People by how many others have the same record of shows: (Entries, GroupSize, People).

    A record is a person's shows and credit types, each with its number of roles: what
    both the participation fact and a public cast list tell. Records are compared by
    their length and two sums of 64-bit hashes, which partial aggregation adds up, so
    someone with very many credits never fills one task.
    """
    entry = ["ShowId", "ParticipantType", "Roles"]
    entries = counted_credits(w).groupBy("ParticipantId", "ShowId", "ParticipantType").agg(
        F.count_distinct("ParticipantRoleRaw").alias("Roles")
    )
    hashes = [F.sum(F.xxhash64(F.lit(seed), *entry).cast("decimal(38,0)")).alias(f"_h{seed}") for seed in (1, 2)]
    records = entries.groupBy("ParticipantId").agg(F.count(F.lit(1)).alias("Entries"), *hashes)
    groups = records.groupBy("Entries", "_h1", "_h2").agg(F.count(F.lit(1)).alias("GroupSize"))
    return groups.groupBy("Entries", "GroupSize").agg(F.sum("GroupSize").cast("long").alias("People"))


def first_performances(w) -> DataFrame:
    """(ShowId, First): when each performed show was first on. No range is expanded for it."""
    day = F.greatest("_start_date", F.lit(D.CALENDAR_FIRST))
    usable = usable_day_count("_start_date", "PerformanceRangeEndDate", D.CALENDAR_FIRST, D.CALENDAR_LAST) > 0
    return w.clean_ranges.where(usable).groupBy("ShowId").agg(
        F.min(D.at_time_of_day(day, "PerformanceTime")).alias("First")
    )


def society_flow(w) -> DataFrame:
    """Moves of people from a society's show to one of the next show's societies, and how many people made them.

    A person's shows are put in order month by month, and the months are then linked, so
    that no task sorts all shows of someone who took part in very many. Each step deals
    its rows out over as many tasks as the credits need.
    """
    tasks = task_count(w.credits)
    shows = counted_credits(w).select("ParticipantId", "ShowId").distinct().join(first_performances(w), "ShowId")
    placed = shows.select("ParticipantId", "ShowId", "First", F.trunc("First", "month").alias("Month"))
    placed = deal_out(placed, "ParticipantId", "Month", tasks=tasks)
    month = Window.partitionBy("ParticipantId", "Month").orderBy("First", "ShowId")
    within = placed.select("ParticipantId", F.col("ShowId").alias("FromShow"), F.lead("ShowId").over(month).alias("ToShow"))
    place = F.struct("First", "ShowId")
    months = placed.groupBy("ParticipantId", "Month").agg(F.min(place).alias("head"), F.max(place).alias("tail"))
    months = deal_out(months, "ParticipantId", tasks=tasks)
    after = F.lead("head.ShowId").over(Window.partitionBy("ParticipantId").orderBy("Month"))
    between = months.select("ParticipantId", F.col("tail.ShowId").alias("FromShow"), after.alias("ToShow"))
    moves = within.unionByName(between).where(F.col("ToShow").isNotNull())

    combos = w.resolved_society_keys.where(F.col("ResolvedSocietyId").isNotNull())
    members = combos.select("SocietyComboKey", "ResolvedSocietyId").distinct()
    societies = join_splitting_hot_key(w.show_combos, members, "SocietyComboKey", w.empty_combo_key)

    def of(side: str) -> DataFrame:
        return societies.select(F.col("ShowId").alias(f"{side}Show"), F.col("ResolvedSocietyId").alias(f"{side}SocietyId"))

    left = deal_out(moves, "FromShow", tasks=tasks).join(of("From"), "FromShow")
    pairs = deal_out(left, "ToShow", tasks=tasks).join(of("To"), "ToShow")
    pairs = deal_out(pairs, "FromSocietyId", "ToSocietyId", "ParticipantId", tasks=tasks)
    # First per person, so that a pair of societies that most people pass through is summed up early.
    per_person = pairs.groupBy("FromSocietyId", "ToSocietyId", "ParticipantId").agg(F.count(F.lit(1)).alias("n"))
    return per_person.groupBy("FromSocietyId", "ToSocietyId").agg(
        F.sum("n").cast("long").alias("Moves"), F.count(F.lit(1)).alias("People")
    )

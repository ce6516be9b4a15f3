"""A society dimension in which every typed-in name is a member of its own.

Combination keys stay those of the warehouse, so a stored fact also fits this
dimension and its bridge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playbill.operators.keys import dense_keys
from playbill.plans import dimensions as M
from playbill.plans.quality import LoadRejected

SHORT_NAME = "Freetext"


def typed_society_members(w) -> DataFrame:
    """The members for invalid and missing societies, every curated society, and one member per typed-in name."""
    typed = w.society_combos.where(F.col("SocietyNameRaw").isNotNull()).select("SocietyNameRaw").distinct().select(
        F.lit(M.FREETEXT_SOCIETY_ID).cast("long").alias("SocietyId"),
        F.col("SocietyNameRaw").alias("SocietyName"),
        F.lit(SHORT_NAME).alias("SocietyNameShort"),
        F.lit(M.SOCIETY_NO_COLLEGE).alias("SocietyAffiliatedCollege"),
    )
    others = M.society_sentinels(w.spark).where(F.col("SocietyId") != M.FREETEXT_SOCIETY_ID).drop("SocietyKey")
    members = others.unionByName(M.society_members(w.societies)).unionByName(typed)
    return dense_keys(members, ["SocietyId", "SocietyName"], "SocietyKey")


def typed_society_bridge(w, members: DataFrame) -> DataFrame:
    """(SocietyComboKey, SocietyKey, SocietyDisplaySortOrder): members of each list at their first position.

    An element that is no member has a NULL key.
    """
    curated = M.society_members(w.societies).select("SocietyId", F.lit(True).alias("_curated"))
    found = w.society_combos.join(curated, "SocietyId", "left")
    member = (
        F.when(F.col("SocietyComboValueRaw") == M.EMPTY_LIST, M.NO_SOCIETY_ID)
        .when(F.col("_curated"), F.col("SocietyId"))
        .when(F.col("SocietyId").isNotNull(), M.INVALID_SOCIETY_ID)
        .when(F.col("SocietyNameRaw").isNotNull(), M.FREETEXT_SOCIETY_ID)
    )
    firsts = found.groupBy("SocietyComboKey", member.cast("long").alias("SocietyId"), F.col("SocietyNameRaw").alias("_name")).agg(
        F.min("SocietyDisplaySortOrder").alias("SocietyDisplaySortOrder")
    )
    named = F.when(F.col("SocietyId") == M.FREETEXT_SOCIETY_ID, F.col("SocietyName"))
    keys = members.select("SocietyKey", F.col("SocietyId").alias("_id"), named.alias("_member"))
    same = (F.col("SocietyId") == F.col("_id")) & F.col("_name").eqNullSafe(F.col("_member"))
    return firsts.join(keys, same, "left").select("SocietyComboKey", "SocietyKey", "SocietyDisplaySortOrder")


def with_combo_counts(members: DataFrame, bridge: DataFrame) -> DataFrame:
    """Members with the number of lists that name them (``Combos``)."""
    counts = bridge.groupBy("SocietyKey").agg(F.count(F.lit(1)).alias("Combos"))
    return members.join(counts, "SocietyKey", "left").fillna(0, ["Combos"])


def check_typed_societies(w, bridge: DataFrame) -> None:
    """Raises LoadRejected when a curated society lacks a name or a list element has no member."""
    if not w.societies.where(F.col("name").isNull() | F.col("shortname").isNull()).isEmpty():
        raise LoadRejected("society dimension rejected: a curated society has no name or no short name")
    if not bridge.where(F.col("SocietyKey").isNull()).isEmpty():
        raise LoadRejected("society bridge rejected: a list element is neither a society id nor a name")

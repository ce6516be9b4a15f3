"""Incremental reload: merge only the shows and members that changed.

Every load also stores a digest per show (its listing, its clean ranges and
its credits, hashed order-independently) and the text-to-key map of society
combinations. An incremental load:

1. keeps the keys of every existing dimension member and gives new members
   keys after the current maximum, so untouched fact rows stay valid;
2. finds affected shows: digest added, removed or changed, plus shows with a
   range at a venue id that became or stopped being a curated venue;
3. computes fact rows only for affected shows and writes only the partitions
   they lie in; the other partitions stay where an earlier load wrote them;
4. checks constraints and publishes a complete new load, exactly like the
   full reload, so readers never see a half-merged warehouse.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playbill.operators.keys import extend_keys
from playbill.plans import dimensions as M
from playbill.plans import extract as E
from playbill.plans import fact_store as T
from playbill.plans import reload as R
from playbill.plans.warehouse import Warehouse
from playbill.sources.tracking import changed_tables

DIGESTS = R.DIGESTS
COMBO_KEYS = R.COMBO_KEYS


class MergedWarehouse(Warehouse):
    """A warehouse over new sources whose dimension keys extend a stored load's keys."""

    def __init__(self, spark, location, stored: dict[str, DataFrame], sources=None):
        super().__init__(spark, location, sources)
        self.stored = stored

    @cached_property
    def dim_society(self) -> DataFrame:
        old = self.stored["dim_society"].where(F.col("SocietyKey") > len(M.SOCIETY_SENTINELS))
        members = extend_keys(old, M.society_members(self.societies), ["SocietyId"], "SocietyKey", len(M.SOCIETY_SENTINELS) + 1)
        return M.society_sentinels(self.spark).unionByName(members)

    @cached_property
    def dim_venue(self) -> DataFrame:
        old = self.stored["dim_venue"].where(F.col("VenueKey") != M.FREETEXT_VENUE_KEY)
        members = extend_keys(old, M.venue_members(self.venues), ["VenueId"], "VenueKey", M.FREETEXT_VENUE_KEY + 1)
        return M.venue_sentinel(self.spark).unionByName(members)

    @cached_property
    def dim_story(self) -> DataFrame:
        keys = ["StoryName", "StoryAuthor", "StoryType"]
        members = extend_keys(self.stored["dim_story"], M.story_members(self.shows), keys, "StoryKey")
        return members.select("StoryKey", *keys)

    @cached_property
    def combo_keys(self) -> DataFrame:
        old = self.stored[COMBO_KEYS].where(F.col("SocietyComboKey") != M.EMPTY_LIST_COMBO_KEY)
        members = extend_keys(old, M.combo_lists(self.shows), ["SocietyComboValueRaw"], "SocietyComboKey", M.EMPTY_LIST_COMBO_KEY + 1)
        return M.empty_combo(self.spark).unionByName(members).select("SocietyComboValueRaw", "SocietyComboKey")


def affected_shows(merged: MergedWarehouse, digests: DataFrame) -> DataFrame:
    """Show ids whose fact rows must be recomputed, given the new sources' show digests."""
    old = merged.stored[DIGESTS].alias("o")
    new = digests.alias("n")
    changed = old.join(new, F.col("o.ShowId") == F.col("n.ShowId"), "full_outer").where(
        ~F.col("o.Digest").eqNullSafe(F.col("n.Digest"))
    ).select(F.coalesce("o.ShowId", "n.ShowId").alias("ShowId"))
    old_venues = merged.stored["dim_venue"].where(F.col("VenueId") > 0).select("VenueId")
    new_venues = M.venue_members(merged.venues).select("VenueId")
    flipped = old_venues.join(new_venues, "VenueId", "left_anti").unionByName(
        new_venues.join(old_venues, "VenueId", "left_anti")
    )
    moved = E.range_core(merged.ranges).join(flipped, "VenueId", "left_semi").select("ShowId")
    return changed.unionByName(moved).distinct()


def incremental_reload(w: Warehouse, root: str) -> str:
    """Merges the changes in ``w``'s sources into the current load under ``root``; returns the new load id.

    Falls back to a full reload when nothing has been published yet. While no source
    file has changed since the current load, that load stays and no source is read.
    """
    spark = w.spark
    current = R.current_load(spark, root)
    if current is None:
        return R.reload_warehouse(w, root)
    files = w.source_files()
    if files is not None and (before := _files_of(spark, root, current)) is not None and not changed_tables(before, files):
        return current
    stored = {t: R.read_table(spark, root, t, current) for t in (*R.STORED_TABLES, DIGESTS, COMBO_KEYS)}
    merged = MergedWarehouse(spark, w.location, stored, w._given)
    R.check_inputs(merged)
    load_id = R.new_load_id()
    # Pinned once: both the kept and the recomputed part of the fact read the same set.
    base = f"{root.rstrip('/')}/loads/{load_id}"
    R.show_digests(merged).write.mode("overwrite").parquet(f"{base}/{DIGESTS}")
    digests = spark.read.parquet(f"{base}/{DIGESTS}")
    affected_path = f"{base}/_affected_shows"
    affected_shows(merged, digests).write.mode("overwrite").parquet(affected_path)
    affected = spark.read.parquet(affected_path)
    T.rewrite_shows(merged.keyed_ranges, affected, f"{root.rstrip('/')}/loads", current, load_id)
    return R.publish(merged, root, load_id, digests, files=files)


def _files_of(spark: SparkSession, root: str, load_id: str) -> DataFrame | None:
    try:
        return R.read_table(spark, root, R.SOURCE_FILES, load_id)
    except AnalysisException:  # a load of given DataFrames lists no files
        return None

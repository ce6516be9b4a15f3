"""Full reload of the stored warehouse, with publish-on-success semantics.

A load writes every table into a fresh folder ``<root>/loads/<load id>/``.
It checks the constraints first (input violations, then the fact's grain and
required keys on the staged fact) and only when all pass does it write a
completion marker. Readers take the newest load with a marker, so:

* a load that finds violations raises :class:`LoadRejected` and the tables
  that were current stay current, untouched;
* a load stopped part-way leaves an unmarked folder that nobody reads, and
  running it again produces a complete, identical set of tables;
* every load replaces all tables at once; nothing from an earlier load is
  visible after a newer one is published.

Keys are derived from the data alone (dense ranks of natural keys), so two
loads of the same sources produce identical tables.
"""

from __future__ import annotations

import time
import uuid
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playbill.functions import dates as D
from playbill.plans import extract as E
from playbill.plans import fact_store as T
from playbill.plans import quality as Q
from playbill.plans import star as S
from playbill.plans.fact import FACT_KEY, MEASURES
from playbill.plans.warehouse import Warehouse
from playbill.sources.io import full_refresh

MARKER = "_published"
# Tables that later incremental loads compare against.
DIGESTS = "show_digests"
COMBO_KEYS = "society_combo_keys"
# Files that a load read, by which the next one sees whether anything changed.
SOURCE_FILES = "source_files"

# Stored table name -> Warehouse attribute holding its rows.
STORED_TABLES = {
    "dim_date": "dim_date",
    "dim_time": "dim_time",
    "dim_society": "dim_society",
    "dim_society_combo": "society_bridge",
    "dim_story": "dim_story",
    "dim_venue": "dim_venue",
    "fct_performances": "fact",
}


def _loads(root: str) -> str:
    return f"{root.rstrip('/')}/loads"


def new_load_id() -> str:
    """Sortable, unique id: UTC time to the microsecond plus a random suffix."""
    now = time.time()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now)) + f"{int((now % 1) * 1e6):06d}"
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def current_load(spark: SparkSession, root: str) -> str | None:
    """Id of the newest published load under ``root``, or None."""
    try:
        markers = spark.read.parquet(f"{_loads(root)}/*/{MARKER}")
    except AnalysisException:
        return None
    row = markers.agg(F.max("load_id").alias("m")).first()
    return row["m"] if row else None


def read_table(spark: SparkSession, root: str, table: str, load_id: str | None = None) -> DataFrame:
    """A stored table of the current (or the given) load."""
    load_id = load_id or current_load(spark, root)
    if load_id is None:
        raise FileNotFoundError(f"no published load under {root}")
    if table == T.FACT:
        return T.read_fact(spark, _loads(root), load_id)
    return spark.read.parquet(f"{_loads(root)}/{load_id}/{table}")


def check_inputs(w: Warehouse) -> None:
    """Raises LoadRejected when any input row would break a required value or key."""
    bad = Q.load_violations(w).limit(20).collect()
    if bad:
        lines = "; ".join(f"{r.ViolationType} {r.EntityId}: {r.Detail}" for r in bad)
        raise LoadRejected(f"load rejected, input violations (first {len(bad)}): {lines}")


def check_fact(spark: SparkSession, staged_fact_path: str) -> None:
    """Raises LoadRejected when the staged fact repeats its key or lacks a required key.

    A load's own partitions are enough: those it took over were checked by the load
    that wrote them, and a repeated key lies within one show and so within one partition.
    """
    fact = spark.read.schema(T.FACT_SCHEMA).parquet(staged_fact_path)
    missing = Q.fact_constraint_violations(fact).limit(1).count()
    repeats = fact.groupBy(*FACT_KEY).agg(
        F.count(F.lit(1)).alias("n")
    ).where(F.col("n") > 1).limit(20).collect()
    if missing or repeats:
        raise LoadRejected(
            f"load rejected: {missing} fact rows lack a key; repeated fact keys: "
            + "; ".join(str(tuple(r)) for r in repeats)
        )


LoadRejected = Q.LoadRejected


def reload_warehouse(w: Warehouse, root: str, check=None) -> str:
    """Rebuilds every dimension, the bridge and the fact from ``w``'s sources; returns the load id.

    ``check``, if given, gets the load's folder before it is published and raises to reject it.
    """
    files = w.source_files()
    check_inputs(w)
    load_id = new_load_id()
    T.write_fact(w.keyed_ranges, _loads(root), load_id)
    return publish(w, root, load_id, check=check, files=files)


def store_fact(w: Warehouse, root: str) -> str:
    """Stores and publishes the fact alone once its constraints pass; returns the load id."""
    load_id = new_load_id()
    T.write_fact(w.keyed_ranges, _loads(root), load_id)
    check_fact(w.spark, f"{_loads(root)}/{load_id}/{T.FACT}")
    _mark_published(w.spark, f"{_loads(root)}/{load_id}", load_id)
    return load_id


def _row_hash(cols) -> F.Column:
    # Hashing skips NULLs, so each column's own NULL flag goes in beside it.
    return F.xxhash64(*[part for c in cols for part in (F.col(c).isNull(), F.col(c))])


def _hash_sum(cols) -> F.Column:
    # Order-independent digest of a multiset of rows: the sum of row hashes.
    return F.sum(_row_hash(cols).cast("decimal(38,0)"))


def show_digests(w: Warehouse) -> DataFrame:
    """(ShowId, Digest) over everything a show's fact rows depend on."""
    shows = w.shows.select(F.col("id").alias("ShowId"), _row_hash(w.shows.columns).alias("_h"))
    ranges = E.range_core(w.ranges).groupBy("ShowId").agg(_hash_sum(E.RANGE_CORE_COLUMNS).alias("_r"))
    # Of credits a fact row holds only head counts. People stay out of the digest, so that no id can be guessed from it.
    counts = w.participant_counts
    return (
        shows.join(ranges, "ShowId", "left")
        .join(counts, "ShowId", "left")
        .select("ShowId", _row_hash(["_h", "_r", *[c for c in counts.columns if c != "ShowId"]]).alias("Digest"))
    )


def _mark_published(spark: SparkSession, base: str, load_id: str) -> None:
    marker = spark.range(1).select(F.lit(load_id).alias("load_id"), F.current_timestamp().alias("published_at"))
    marker.coalesce(1).write.mode("overwrite").parquet(f"{base}/{MARKER}")


def store_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame], check=None) -> str:
    """Writes ``tables`` into a fresh load folder and publishes them together; returns the load id.

    ``check``, if given, gets the folder before it is published and raises to
    reject it. Until then readers keep seeing the tables of the load before.
    """
    load_id = new_load_id()
    base = f"{_loads(root)}/{load_id}"
    for name, df in tables.items():
        full_refresh(df, f"{base}/{name}")
    if check:
        check(base)
    _mark_published(spark, base, load_id)
    return load_id


def publish(
    w: Warehouse,
    root: str,
    load_id: str,
    digests: DataFrame | None = None,
    check=None,
    files: DataFrame | None = None,
) -> str:
    """Completes the load whose fact is already written, and marks it published once every table is in place.

    ``digests`` are the show digests of ``w`` if they are already stored in this load.
    ``check`` gets the finished folder before that and raises to reject it. ``files``
    lists the source files as they were before the load read them.
    """
    spark = w.spark
    base = f"{_loads(root)}/{load_id}"
    check_fact(spark, f"{base}/fct_performances")
    for table, attr in STORED_TABLES.items():
        if table != "fct_performances":
            full_refresh(getattr(w, attr), f"{base}/{table}")
    if digests is None:
        full_refresh(show_digests(w), f"{base}/{DIGESTS}")
    full_refresh(w.combo_keys, f"{base}/{COMBO_KEYS}")
    if files is not None:
        full_refresh(files, f"{base}/{SOURCE_FILES}")
    if check:
        check(base)
    _mark_published(spark, base, load_id)
    return load_id


class PublishedWarehouse(Warehouse):
    """Reports over a published load: the stored star replaces the rebuilt one.

    The fact, the dimensions, the bridge and the combination keys are read from
    the load (Parquet, so only the columns a report touches are read); sources
    are read from ``location`` only for what the star does not store (terms,
    credits). Reports built on :class:`Warehouse` run unchanged on it.
    """

    def __init__(self, spark: SparkSession, root: str, location: str, load_id: str | None = None):
        super().__init__(spark, location)
        self.root = root
        self.load_id = load_id or current_load(spark, root)
        if self.load_id is None:
            raise FileNotFoundError(f"no published load under {root}")

    def _stored(self, table: str) -> DataFrame:
        return read_table(self.spark, self.root, table, self.load_id)

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._stored("dim_date")

    @cached_property
    def dim_time(self) -> DataFrame:
        return self._stored("dim_time")

    @cached_property
    def dim_society(self) -> DataFrame:
        return self._stored("dim_society")

    @cached_property
    def society_bridge(self) -> DataFrame:
        return self._stored("dim_society_combo")

    @cached_property
    def dim_story(self) -> DataFrame:
        return self._stored("dim_story")

    @cached_property
    def dim_venue(self) -> DataFrame:
        return self._stored("dim_venue")

    @cached_property
    def combo_keys(self) -> DataFrame:
        return self._stored(COMBO_KEYS)

    @cached_property
    def fact(self) -> DataFrame:
        return self._stored("fct_performances")

    @cached_property
    def flat_performances(self) -> DataFrame:
        return S.flatten_star(
            self.fact, self.dim_date, self.dim_time, self.society_bridge, self.dim_society, self.dim_venue, self.dim_story
        )

    @cached_property
    def show_stories(self) -> DataFrame:
        keys = self.fact.select("ShowId", "StoryKey").distinct()
        return keys.join(self.dim_story, "StoryKey").select("ShowId", "StoryName", "StoryAuthor", "StoryType")

    @cached_property
    def show_combos(self) -> DataFrame:
        return self.fact.select("ShowId", "SocietyComboKey").distinct()

    @cached_property
    def expanded(self) -> DataFrame:
        """The stored fact with the day, time of day and venue id that reports group on."""
        venues = self.dim_venue.select("VenueKey", F.col("VenueId").alias("ResolvedVenueId"))
        return self.fact.join(venues, "VenueKey").select(
            "*",
            D.date_of_key("PerformanceDateKey").alias("PerformanceDate"),
            D.seconds_of_day("PerformanceDateTimeStamp").alias("PerformanceTime"),
        )

    @property
    def runs(self) -> DataFrame:
        """Each stored performance as a run of one day."""
        day = F.col("PerformanceDate")
        return self.expanded.select(
            "ShowId", "VenueKey", "ResolvedVenueId", "PerformanceTime", *MEASURES,
            day.alias("_start_date"), day.alias("PerformanceRangeEndDate"),
        )

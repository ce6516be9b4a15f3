"""Dense surrogate keys, key extension for merges, and a join that keeps a hot key out of the shuffle.

A global ``row_number()`` over an unpartitioned window runs in a single task.
:func:`dense_keys` instead sorts the natural keys with a range-partitioned
sort, pins the sorted partitions with a reliable checkpoint (so the sampled
range boundaries cannot change when the plan is recomputed), numbers rows
inside each partition and adds the running row count of the partitions before
it. Only one row per partition ever reaches a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playbill.session import ensure_checkpoint_dir

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33
_ROW_MASK = (1 << _PARTITION_SHIFT) - 1


def dense_keys(
    df: DataFrame,
    order_by: Sequence[str | Column],
    key_col: str,
    first_key: int = 1,
) -> DataFrame:
    """Adds ``key_col`` numbering the rows ``first_key, first_key + 1, ...`` in ``order_by`` order.

    ``order_by`` must identify rows uniquely, so that the numbering is the same
    under any partitioning of the input. The key column comes first.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = df.columns
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    positioned = ordered.select(
        F.shiftright(F.monotonically_increasing_id(), _PARTITION_SHIFT).alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_MASK)).alias("_row"),
        *cols,
    )
    # One row per partition: the offset table is bounded by the partition count.
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return positioned.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_row") + F.lit(first_key)).cast("long").alias(key_col),
        *cols,
    )


def extend_keys(
    existing: DataFrame,
    current: DataFrame,
    natural: Sequence[str],
    key_col: str,
    first_key: int = 1,
) -> DataFrame:
    """Keys for ``current`` rows that keep the key of a matching ``existing`` row.

    Rows whose natural key is new get fresh keys after the largest existing
    key and never before ``first_key``, densely in natural-key order. Used by incremental loads, where fact
    rows that are not rewritten still point at the old keys.
    """
    natural = list(natural)
    cur = current.alias("c")
    old = existing.select(key_col, *natural).alias("o")
    # Null-safe on the natural key, so that a member with a missing part keeps its key too.
    cond = [F.col(f"c.{c}").eqNullSafe(F.col(f"o.{c}")) for c in natural]
    kept = cur.join(old, cond).select(
        F.col(f"o.{key_col}").alias(key_col), *[F.col(f"c.{c}").alias(c) for c in current.columns]
    )
    fresh = cur.join(old, cond, "left_anti").select(*[F.col(f"c.{c}").alias(c) for c in current.columns])
    top = max(existing.agg(F.max(key_col).alias("m")).first()["m"] or 0, first_key - 1)
    return kept.unionByName(dense_keys(fresh, natural, key_col, first_key=int(top) + 1))


#: Rows that a task sorts, joins or groups at a time. A key with more rows is spread over several tasks.
ROWS_PER_TASK = 250_000


def task_count(source: DataFrame, most_rows: int = ROWS_PER_TASK) -> int:
    """How many tasks to deal the rows of ``source`` out to: the session's shuffle partitions, or more for a large table.

    So the memory of a task does not grow with the table. The rows are counted at once,
    which for a stored table reads no column.
    """
    partitions = int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, -(-source.count() // most_rows))


def deal_out(df: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Deals rows out by ``keys`` into ``tasks`` partitions, by default as many as the session shuffles into.

    Adaptive execution joins small partitions by the bytes that were sent, which says
    little where a task then sorts, joins and groups many short rows. It leaves a
    partition count that is asked for as it is.
    """
    return df.repartition(tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def join_splitting_hot_key(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_value,
    how: str = "inner",
) -> DataFrame:
    """Equi-join on ``key`` that keeps one known hot key value out of the shuffle.

    Rows of ``left`` whose key is ``hot_value`` meet a broadcast of the
    ``right`` rows for that single value (a set bounded by what one key can
    hold on the right, such as one member or the members of one list); all
    other rows join as usual. A key holding a third of ``left`` therefore never
    lands in one shuffle partition.
    """
    is_hot = F.col(key) == F.lit(hot_value)
    cold = left.where(~is_hot | F.col(key).isNull()).join(right.where(~is_hot | F.col(key).isNull()), key, how)
    hot = left.where(is_hot).join(F.broadcast(right.where(is_hot)), key, how)
    return cold.unionByName(hot)


def heavy_keys(df: DataFrame, key: str, most_rows: int = ROWS_PER_TASK) -> DataFrame:
    """(``key``, ``_pieces``): keys with more than ``most_rows`` rows, and the number of tasks to spread each over.

    Only as many keys as the session has shuffle partitions are looked at, the most
    frequent first. Any other key holds less than an average partition, so it is not
    heavy beside the rest, and the result is always small enough to broadcast.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    top = counts.where(F.col("_rows") > most_rows).orderBy(F.desc("_rows"), key).limit(partitions)
    return top.select(key, F.ceil(F.col("_rows") / most_rows).cast("int").alias("_pieces"))


def join_spreading_heavy_keys(
    many: DataFrame, one: DataFrame, key: str, how: str = "inner", most_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Equi-join on ``key`` (``how``: inner or left) in which no key of ``many`` fills one task, whichever keys are frequent.

    The heavy keys are found in ``many`` itself. Their rows are dealt out over several
    pieces by a hash of the whole row, and the rows of ``one`` with such a key, which
    should be few, are repeated for each piece. All other rows join as usual. Equal rows
    share a piece, so remove repeats first if one row may occur very often.
    """
    heavy = F.broadcast(heavy_keys(many, key, most_rows))
    piece = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in many.columns]), F.col("_pieces")).cast("int")
    spread = many.join(heavy, key, "left").withColumn("_piece", F.coalesce(piece, F.lit(0))).drop("_pieces")
    pieces = F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1)
    repeated = one.join(heavy, key, "left").withColumn("_piece", F.explode(pieces)).drop("_pieces")
    return spread.join(repeated, [key, "_piece"], how).drop("_piece")

"""The prefix trie of a table of conversations: what they share from their first turn on.

Every distinct sequence of opening turns is a node, and the conversations that
begin with it are its members. Texts are hashed where they are read; from then on
only narrow rows move. A node is named by its smallest member and its depth.

Sums over subtrees follow time-forward processing: nodes are sorted by falling
depth, and each one sends its sums to its parent through a priority queue that
spills to disk, so the parent finds them when its turn comes. Subtrees with few
members are dealt out whole to shards. Nodes with many members are few; they
follow last, fed by the sums of the shards' roots.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playbill.llm.joins import sized

#: A node with more members than this belongs to the top of the trie, not to a shard.
SHARD_MEMBERS = 50_000
#: Messages that a queue holds in memory before it writes them to disk (about 50 MB).
QUEUED = 1 << 20
_NODE, _PARENT = ["lane1", "lane2"], ["parent_lane1", "parent_lane2"]
_SUMS = ["n_children", "n_leaves", "saved_tokens"]


# ------------------------------------------------------------------ subtree sums


class ParentQueue:
    """Messages to the nodes of one level, taken out in the order of the nodes' numbers.

    A message adds whole numbers to its receiver. Messages are combined per
    receiver and kept in sorted runs; beyond ``queued`` messages a run goes to a
    file in Spark's own spill folder, which ends with the queue.
    """

    def __init__(self, width: int, queued: int = QUEUED):
        self.width, self.queued = width, queued
        self.fresh: list[np.ndarray] = []
        self.runs: list[list] = []
        self.held = 0

    def send(self, receivers: np.ndarray, values: np.ndarray) -> None:
        """Adds a message of ``values`` (one row each) to each receiver."""
        self.fresh.append(np.column_stack([receivers, values]))
        self.held += len(receivers)
        if self.held > self.queued:
            self._pack(spill=True)

    def _pack(self, spill: bool) -> None:
        rows = np.concatenate(self.fresh)
        rows = rows[np.argsort(rows[:, 0], kind="stable")]
        first = np.flatnonzero(np.append(True, rows[1:, 0] != rows[:-1, 0]))
        run = np.add.reduceat(rows, first)
        run[:, 0] = rows[first, 0]
        if spill:
            folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
            with tempfile.TemporaryFile(dir=folder) as file:
                run.tofile(file)
                file.flush()
                run = np.memmap(file, np.int64, "r", shape=run.shape)
        self.runs.append([run, 0])
        self.fresh, self.held = [], 0

    def take(self, nodes: np.ndarray) -> np.ndarray:
        """Sums of the messages to ``nodes``, which must rise from call to call; others are dropped on the way."""
        if self.fresh:
            self._pack(spill=False)
        sums = np.zeros((len(nodes), self.width), np.int64)
        for run in self.runs:
            rows, at = run
            to = at + int(np.searchsorted(rows[at:, 0], nodes[-1], "right"))
            place = np.searchsorted(nodes, rows[at:to, 0])
            own = nodes[place] == rows[at:to, 0]
            sums[place[own]] += rows[at:to, 1:][own]
            run[1] = to
        return sums


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up subtrees over nodes sorted by falling depth, then number, to what their sums hold already."""
    here, above, level = ParentQueue(3), ParentQueue(3), None
    for batch in batches:
        depths = batch.column("depth").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(depths)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if depths[a] != level:
                # Messages to a level that has no node here are for another shard.
                here = above if level is not None and depths[a] == level - 1 else ParentQueue(3)
                above, level = ParentQueue(3), depths[a]
            nodes = batch.slice(a, b - a)
            number, parent, members, chars = (nodes.column(c).to_numpy() for c in ("conv_id", "parent_conv_id", "n_convs", "chars"))
            sums = here.take(number) + np.column_stack([nodes.column(c).to_numpy() for c in _SUMS])
            sums[:, 1] += sums[:, 0] == 0
            sums[:, 2] += (members - 1) * chars
            above.send(parent, np.column_stack([np.ones(len(sums), np.int64), sums[:, 1:]]))
            rest = [nodes.column(c) for c in batch.schema.names[: -len(_SUMS)]]
            yield pa.RecordBatch.from_arrays([*rest, *[pa.array(c) for c in sums.T]], schema=batch.schema)


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the sums of their subtrees; parents must be dealt out with their children already."""
    ordered = nodes.select(*[c for c in nodes.columns if c not in _SUMS], *_SUMS)
    return ordered.sortWithinPartitions(F.col("depth").desc(), "conv_id").mapInArrow(_add_up, ordered.schema)


# ------------------------------------------------------------------------- nodes


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent node, chars, last) of every turn, given as (conv_id, place, text1, text2, chars).

    A prefix is named by the exclusive or of its turns' hashes, each taken together
    with its depth, in two independent lanes of 64 bits. One conversation's turns pass
    through one task, in order and as numbers only.
    """
    along = Window.partitionBy("conv_id").orderBy("place")
    placed = turns.withColumn("depth", F.row_number().over(along).cast("long"))
    for k, lane in enumerate(_NODE):
        placed = placed.withColumn(f"own{k}", F.xxhash64(F.lit(k), "depth", "text1", "text2"))
        placed = placed.withColumn(lane, F.bit_xor(f"own{k}").over(along))
    return placed.select(
        "conv_id",
        "depth",
        *_NODE,
        *[F.col(lane).bitwiseXOR(F.col(f"own{k}")).alias(_PARENT[k]) for k, lane in enumerate(_NODE)],
        "chars",
        F.lead("depth").over(along).isNull().alias("last"),
    )


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, over rows sorted by node and id."""
    node, digest = None, None
    for batch in batches:
        lanes = [batch.column(k).to_numpy() for k in range(2)]
        ids = batch.column(2).to_pylist()
        cuts = np.flatnonzero((np.diff(lanes[0]) != 0) | (np.diff(lanes[1]) != 0)) + 1
        done = []
        for a, b in zip([0, *cuts], [*cuts, len(ids)]):
            if a == b:
                continue
            text = ",".join(map(str, ids[a:b])).encode()
            if node == (own := (int(lanes[0][a]), int(lanes[1][a]))):
                digest.update(b"," + text)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = own, hashlib.sha256(text)
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[], [], []]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
        [*_NODE, "ends_sha256"],
    )


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    shard_members: int = SHARD_MEMBERS,
) -> DataFrame:
    """All nodes of the trie, with what sharing their turns saves.

    Turns follow ``order_col``, nulls first; turns of the same number follow a hash
    of role and text. A null role or text is taken as empty, and turns without
    ``conv_col`` are left out. ``conversations`` names conversations that may have
    no turns; only the root has those as members. Without any conversation there
    is no node.

    Columns: conv_id (the smallest member) and depth, which together name the node;
    parent_conv_id (null for the root), n_convs (members), n_children, n_leaves,
    saved_tokens (characters of last texts that members share with others, over the
    subtree) and ends_sha256 over the ids of the conversations that end at the node.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    hashed = turns.select(
        F.col(conv_col).cast("long").alias("conv_id"),
        F.struct(F.col(order_col).isNotNull(), order_col, F.xxhash64(role, text)).alias("place"),
        F.xxhash64(role, text).alias("text1"),
        F.xxhash64(F.lit(1), text, role).alias("text2"),
        F.length(text).cast("long").alias("chars"),
    ).where("conv_id is not null")
    rows = _prefixes(hashed).checkpoint()
    none = F.lit(0).cast("long")
    everyone = rows.where("depth = 1").select("conv_id")
    if conversations is not None:
        named = conversations.select(F.col(conv_col).cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        everyone = everyone.unionByName(named).distinct()
    everyone = everyone.checkpoint()

    inner = rows.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.count("*").alias("n_convs"),
        F.first("chars").alias("chars"),
        *[F.first(c).alias(c) for c in _PARENT],
    ).checkpoint()
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(*[none.alias(c) for c in _NODE], "conv_id", none.alias("depth"), "n_convs", none.alias("chars"))

    # The top has at most (conversations / shard_members) nodes of each depth, and the root.
    in_top = F.col("n_convs") > shard_members
    top = root.unionByName(inner.where(in_top).drop(*_PARENT)).checkpoint()

    def as_parents(nodes: DataFrame) -> DataFrame:
        return nodes.select(*[F.col(c).alias(p) for c, p in zip(_NODE, _PARENT)], F.col("conv_id").alias("parent_conv_id"))

    # Only nodes of the top can have more than shard_members children: no large group is shuffled.
    linked = inner.join(sized(as_parents(top)), _PARENT, "left").withColumn("head", F.col("parent_conv_id").isNotNull())
    deeper = linked.where("not head").drop("parent_conv_id").join(as_parents(inner), _PARENT)
    linked = linked.where("head").unionByName(deeper).drop(*_PARENT)
    linked = linked.select("*", *[none.alias(c) for c in _SUMS]).checkpoint()

    # A conversation belongs to the shard of its first node below the top.
    below = rows.join(sized(top.select(*_NODE)), _NODE, "left_anti")
    shards = below.groupBy("conv_id").agg(F.min_by("lane1", "depth").alias("shard"))
    sharded = linked.where(~in_top).join(shards, "conv_id").repartition("shard").drop("shard")
    summed = _subtree_sums(sharded).checkpoint()

    reports = summed.where("head").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    reports = reports.agg(F.count("*").alias("n_children"), *[F.sum(c).alias(c) for c in _SUMS[1:]])
    peak = linked.where(in_top).drop(*_SUMS)
    peak = peak.unionByName(root.select("*", F.lit(-1).cast("long").alias("parent_conv_id"), F.lit(False).alias("head")))
    peak = peak.join(reports, ["conv_id", "depth"], "left").na.fill(0, _SUMS)
    nodes = summed.unionByName(_subtree_sums(peak.repartition(1)))

    # A digest goes over all its ids in order, so each node's ids pass through one task as a stream.
    ends = rows.where("last").select(*_NODE, "conv_id")
    turnless = everyone.join(rows.where("depth = 1"), "conv_id", "left_anti")
    ends = ends.unionByName(turnless.select(*[none.alias(c) for c in _NODE], "conv_id"))
    ends = ends.repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id")
    digests = ends.mapInArrow(_joined_ids, "lane1 long, lane2 long, ends_sha256 string")
    return nodes.join(digests, _NODE, "left").select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs",
        *_SUMS,
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )

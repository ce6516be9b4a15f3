"""Connected components of an undirected graph given as an edge DataFrame.

Implements the alternating large-star / small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Every round is a
pair of grouped joins over the edge list, so the work is distributed and no
node's neighbourhood is collected in one place; the number of rounds grows
with the logarithm of the graph size, not with its diameter. Each round's edge
list is checkpointed to keep the lineage short.

The result labels every node with the smallest node id of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playbill.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    # Both directions; each node links its larger neighbours to its smallest neighbour-or-self.
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (
        both.join(m, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # Orient edges from the larger to the smaller end; link each node's smaller neighbours to the least one.
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = oriented.groupBy("u").agg(F.min("v").alias("m"))
    linked = oriented.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    selfs = m.select(F.col("u"), F.col("m").alias("v"))
    return linked.union(selfs).where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 64) -> DataFrame:
    """(node, component) for every node that appears in ``edges``.

    ``component`` is the smallest node id of the node's connected component.
    Self-loops are allowed and make isolated nodes appear.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = edges.select(F.col(src).alias("node")).union(edges.select(F.col(dst).alias("node"))).distinct()
    current = (
        edges.select(F.least(src, dst).alias("u"), F.greatest(src, dst).alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
        .checkpoint(eager=True)
    )
    for _ in range(max_rounds):
        after_large = _large_star(current)
        after_small = _small_star(after_large).checkpoint(eager=True)
        # Converged when the star edges no longer change.
        changed = (
            after_small.exceptAll(current).limit(1).count() > 0
            or current.exceptAll(after_small).limit(1).count() > 0
        )
        current = after_small
        if not changed:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # At convergence every edge points from a node to its component's least node.
    labels = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )

"""Exact top-k inner products by the threshold algorithm of Fagin, Lotem and Naor.

Candidates are dealt into blocks. A block keeps, for every dimension, its vectors
in the order of that component. For a query, all lists are read together from the
end that suits the query's sign. A vector met for the first time gets its full
score; once the best score that a vector not yet met could have is below the k-th
best found, the block is done.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESULT = "query_id long, vec_id long, score long"


def whole_components(vector: str, scale: int = 1024) -> Column:
    """Components times ``scale``, rounded down; null if the vector is null or has a null or non-finite one."""
    v = F.col(vector).cast("array<double>")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(v, lambda x: F.floor(x * scale)))


def top_of_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
    """(query, ids, scores) of each query's best ``k`` in one block, itself excluded; ties to smaller ids."""
    n, dims = vectors.shape
    order = np.argsort(vectors, axis=0, kind="stable")
    ranked = np.take_along_axis(vectors, order, axis=0)
    # Products of whole numbers up to 2**53 are exact as doubles, and much faster.
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(dims, 1)
    kind = np.float64 if largest < 2**53 else np.int64
    stored = vectors.astype(kind)
    for query_id, query in zip(query_ids, queries.astype(kind)):
        up = query < 0
        met = ids == query_id
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, kind)
        depth, step = 0, max(8, 2 * k)
        while depth < n:
            to = min(n, depth + step)
            rows = np.where(up[None, :], order[depth:to], order[n - to : n - depth][::-1])
            fresh = np.zeros(n, bool)
            fresh[rows.ravel()] = True
            fresh &= ~met
            met |= fresh
            new = np.flatnonzero(fresh)
            best_ids = np.concatenate([best_ids, ids[new]])
            best = np.concatenate([best, stored[new] @ query])
            keep = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[keep], best[keep]
            edge = np.where(up, ranked[to - 1], ranked[n - to]).astype(kind)
            if len(best) == k and edge @ query < best[-1]:
                break
            depth, step = to, step * 4
        yield query_id, best_ids, best.astype(np.int64)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "components",
    k: int = 10,
    block_rows: int = 8192,
    query_rows: int = 1024,
) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` highest inner products of every query.

    Both tables have an id and an array of whole numbers; rows where it is null or
    empty take no part, and a vector is compared with queries of its own length
    only. A query never finds its own id. Blocks of queries meet blocks of
    candidates, so a task holds ``block_rows`` vectors and ``query_rows`` queries.
    """
    def usable(df: DataFrame) -> DataFrame:
        part = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
        return part.where((F.size("v") > 0) & F.col("id").isNotNull()).withColumn("dims", F.size("v"))

    rows, asked = usable(vectors), usable(queries)
    n_blocks = -(-rows.count() // block_rows) or 1
    n_asked = -(-asked.count() // query_rows) or 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))
    rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_asked - 1))))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(n_asked)).cast("int"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
    keys = ["dims", "block", "part"]

    def search(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(own) and len(wanted):
            ids = own["id"].to_numpy(np.int64)
            table, lines = np.stack(own["v"].to_numpy()), np.stack(wanted["v"].to_numpy())
            for query, found, scores in top_of_block(ids, table, wanted["id"].to_numpy(np.int64), lines, k):
                parts.append(pd.DataFrame({"query_id": query, "vec_id": found, "score": scores}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )

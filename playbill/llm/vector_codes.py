"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers, so every sum is exact and does not depend on how
Spark deals out the rows. The distances from a part to all entries of its
codebook are added up one dimension at a time along a lexicographic trie of the
distinct parts: parts that begin alike share the distances of what they have in
common. The trie is walked depth first, a block of neighbouring leaves at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playbill.llm.joins import join_groups

#: Whole components reach this far from zero; the squared distances of what lies beyond don't fit 64 bits.
FARTHEST = 1 << 26
#: Leaves of a trie that are open at once; their distances to 64 entries take 4 MB.
LEAVES = 8192


def usable(vector_col: str) -> Column:
    """True for a vector without null, infinite and not-a-number components."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite, F.lit(False))


def _whole(vectors: pa.Array, scale: int) -> np.ndarray:
    """Vectors of equal length as rows of whole numbers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.clip(np.floor(flat * scale), -FARTHEST, FARTHEST).astype(np.int64)
    return whole.reshape(len(vectors), -1 if len(flat) else 0)


def part_bounds(dimensions: int, parts: int) -> list[int]:
    """Where the parts of a vector begin, and the end; equal parts if their number divides the dimensions."""
    return [p * dimensions // parts for p in range(parts + 1)]


def nearest_entries(part: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows of ``part``, their nearest entries and squared distances, and each row's distinct row.

    Equal distances go to the entry of the lower number.
    """
    leaves, place = np.unique(part, axis=0, return_inverse=True) if part.shape[1] else (part[:1], np.zeros(len(part), int))
    entry, distance = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    for at in range(0, len(leaves), LEAVES):
        block = leaves[at : at + LEAVES]
        # A prefix ends where any of its dimensions changes; leaves are sorted, so equal prefixes lie together.
        new = np.zeros(len(block), bool)
        new[0] = True
        gathered, node = np.zeros((1, len(book)), np.int64), np.zeros(len(block), np.int64)
        for k in range(block.shape[1]):
            new[1:] |= block[1:, k] != block[:-1, k]
            first = np.flatnonzero(new)
            gathered = gathered[node[first]] + (block[first, k, None] - book[None, :, k]) ** 2
            node = np.cumsum(new) - 1
        best = gathered.argmin(axis=1)
        entry[at : at + LEAVES] = best[node]
        distance[at : at + LEAVES] = gathered[np.arange(len(best)), best][node]
    return leaves, entry, distance, place.ravel()


def _start(vectors: DataFrame, id_col: str, vector_col: str, entries: int, scale: int) -> np.ndarray:
    first = vectors.orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(entries).select(vector_col).toArrow()
    return _whole(first[vector_col].combine_chunks(), scale)


def _refined(vectors: DataFrame, vector_col: str, books: np.ndarray, bounds: list[int], scale: int) -> np.ndarray:
    """``books`` after each entry moved to the rounded-down mean of the parts nearest to it."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros((len(bounds) - 1, len(books)), np.int64)
        for batch in batches:
            whole = _whole(batch.column(0), scale)
            for p, (a, b) in enumerate(zip(bounds, bounds[1:])):
                leaves, entry, _, place = nearest_entries(whole[:, a:b], shared.value[:, a:b])
                weight = np.bincount(place, minlength=len(leaves))
                np.add.at(sums[:, a:b], entry, leaves * weight[:, None])
                np.add.at(counts[p], entry, weight)
        if counts.any():
            n, d = books.shape
            entry, dimension = np.repeat(np.arange(n), d), np.tile(np.arange(d), n)
            part = np.searchsorted(bounds, dimension, "right") - 1
            columns = [entry, dimension, sums.ravel(), counts[part, entry]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["entry", "dimension", "total", "n"])

    found = vectors.select(vector_col).mapInArrow(gather, "entry long, dimension long, total long, n long")
    # As many rows as the codebooks have numbers.
    means = found.groupBy("entry", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").toArrow()
    entry, dimension, total, n = (means[c].to_numpy() for c in ("entry", "dimension", "total", "n"))
    new = books.copy()
    new[entry, dimension] = total // n
    return new


def learn_codebooks(
    vectors: DataFrame, id_col: str, vector_col: str, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> np.ndarray:
    """Codebooks as one array, entries x dimensions; the columns of a part are its codebook.

    They start as the usable vectors with the smallest ids (fewer than ``entries`` if
    there are fewer) and are refined ``rounds`` times over all vectors. An entry that
    no part is nearest to stays as it is. ``vectors`` must be usable and of equal length.
    """
    books = _start(vectors, id_col, vector_col, entries, scale)
    for _ in range(rounds if len(books) else 0):
        books = _refined(vectors, vector_col, books, part_bounds(books.shape[1], parts), scale)
    return books


def codebooks_digest(books: np.ndarray, parts: int = 16) -> str:
    """SHA-256 of all numbers of the codebooks by part, entry and place in the part, comma-joined."""
    bounds = part_bounds(books.shape[1] if books.ndim == 2 else 0, parts)
    numbers = [str(x) for a, b in zip(bounds, bounds[1:]) for x in books[:, a:b].ravel().tolist()]
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def compress(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> DataFrame:
    """(id, label, code, error, label_error, codebooks_sha256) of every usable vector.

    ``code`` has two hexadecimal digits per part, ``error`` is the squared distance
    between a vector and its code's entries, ``label_error`` its sum over all vectors
    of the same label (null labels together; null if it exceeds 64 bits). Vectors
    that are null, hold null or non-finite components, or differ in length from the
    one with the smallest id are left out. Repeated ids keep all their rows.
    """
    if entries > 256:
        raise ValueError("two hexadecimal digits number at most 256 entries")
    kept = vectors.select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label")
    ).where(usable("vector"))
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").select(F.size("vector")).first()
    kept = kept.where(F.size("vector") == (first[0] if first else 0))
    books = learn_codebooks(kept, "id", "vector", parts, entries, rounds, scale)
    bounds = part_bounds(books.shape[1], parts)
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def encode(column: pa.Array) -> pa.Array:
        whole = _whole(column, scale)
        codes, error = np.zeros((len(whole), parts), np.uint8), np.zeros(len(whole), np.int64)
        for p, (a, b) in enumerate(zip(bounds, bounds[1:])):
            _, entry, distance, place = nearest_entries(whole[:, a:b], shared.value[:, a:b])
            codes[:, p] = entry[place]
            error += distance[place]
        return pa.StructArray.from_arrays([pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)], ["code", "error"])

    coded = kept.select("id", "label", F.arrow_udf(encode, "code string, error long")("vector").alias("coded"))
    # The codes are stored, because the sums by label read them a second time.
    coded = coded.select(
        "id", "label", "coded.*", F.col("label").isNull().alias("unlabelled"), F.coalesce(F.col("label").cast("string"), F.lit("")).alias("group")
    ).checkpoint()
    sums = coded.groupBy("unlabelled", "group").agg(F.try_sum("error").alias("label_error"), F.count("*").alias("n"))
    return join_groups(coded, sums, ["unlabelled", "group"], "n").select(
        F.col("id").alias(id_col),
        F.col("label").alias(label_col),
        "code",
        "error",
        "label_error",
        F.lit(codebooks_digest(books, parts)).alias("codebooks_sha256"),
    )

"""Finds benchmark items inside training documents, with built-in Spark functions only.

Items are short and documents may be long, so the question is containment: how
much of the item's word shingles a document has. Items are put into size classes
of doubling width. Each item keeps a MinHash sketch, its least shingle hashes,
one more than the largest number of shingles that an item of its class may lack
at the required containment. A document that contains the item therefore has at
least one hash of the sketch, and only such pairs are verified on the shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playbill.llm.joins import sized
from playbill.session import ensure_checkpoint_dir


def _words(text: str) -> Column:
    # The literal empties stand at the ends only: separators take whole runs.
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str, length: int, make) -> Column:
    """``make(word columns)`` for every run of ``length`` words; empty for fewer words."""
    runs = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - length, F.lit(0))),
        lambda i: make([F.get(F.col(words), i + k) for k in range(length)]),
    )
    return F.when(F.size(words) >= length, runs).otherwise(F.array())


def _text(parts: list[Column]) -> Column:
    return F.concat_ws(" ", *parts)


def _hash(parts: list[Column]) -> Column:
    return F.xxhash64(*parts)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shingle: int = 5,
    containment: float = 0.8,
) -> DataFrame:
    """(``id_col``, ``item_id_col``, shared, shingles, containment) of every document with a benchmark item in it.

    ``shared`` of the item's distinct ``shingles`` of ``shingle`` lower-case words
    are in the document. An item with fewer words is one shingle of its own
    length. Null and empty texts contain nothing and are in nothing; rows with a
    repeated id count as one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    worded = items.select(F.col(item_id_col).alias("item"), _words(item_text_col).alias("w")).where(F.size("w") > 0)
    worded = worded.withColumn("length", F.least(F.size("w"), F.lit(shingle))).checkpoint()
    # At most ``shingle`` different lengths.
    lengths = sorted(r["length"] for r in worded.select("length").distinct().collect()) or [shingle]
    parts = [
        worded.where(F.col("length") == n).select("item", F.explode(_shingles("w", n, _text)).alias("gram"))
        for n in lengths
    ]
    grams = parts[0]
    for part in parts[1:]:
        grams = grams.union(part)
    grams = grams.distinct()

    tokens = docs.select(F.col(id_col).alias("doc"), _words(text_col).alias("w"))
    hashes = F.concat(*[_shingles("w", n, _hash) for n in lengths])

    # Size class: the largest shingle count that the item's class may have.
    gathered = [
        worded.where(F.col("length") == n).select("item", F.array_distinct(_shingles("w", n, _hash)).alias("h"))
        for n in lengths
    ]
    hashed = gathered[0]
    for part in gathered[1:]:
        hashed = hashed.union(part)
    top_of_class = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("h"))))
    kept = F.floor(top_of_class * (1 - containment) + 1e-9).cast("int") + 1
    sketch = hashed.select("item", F.explode(F.slice(F.array_sort("h"), F.lit(1), kept)).alias("hash")).checkpoint()

    pairs = (
        tokens.select("doc", F.explode(hashes).alias("hash"))
        .join(sized(sketch), "hash")
        .select("doc", "item")
        .distinct()
        .checkpoint()
    )

    # Exact check, on the documents that have a candidate item.
    found = pairs.select("doc").distinct()
    suspects = tokens.join(sized(found), "doc", "left_semi")
    texts = F.concat(*[_shingles("w", n, _text) for n in lengths])
    grams = grams.checkpoint()
    sizes = grams.groupBy("item").agg(F.count(F.lit(1)).alias("shingles"))
    shared = (
        suspects.select("doc", F.explode(texts).alias("gram"))
        .join(sized(grams), "gram")
        .groupBy("doc", "item")
        .agg(F.count_distinct("gram").alias("shared"))
    )
    return (
        shared.join(pairs, ["doc", "item"], "left_semi")
        .join(sizes, "item")
        .withColumn("containment", F.col("shared") / F.col("shingles"))
        .where(F.col("shared") >= F.col("shingles") * containment - 1e-9)
        .select(F.col("doc").alias(id_col), F.col("item").alias(item_id_col), "shared", "shingles", "containment")
    )

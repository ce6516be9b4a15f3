"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits. Each bit position gets a non-zero code of
``radius + 1`` bits, and each of the ``2**(radius + 1) - 1`` tables keeps the
positions whose code has an odd number of ones in common with the table's
number. Any ``radius`` differing positions are dropped together by at least one
table, so two fingerprints within the radius always share a key in some table.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playbill.llm.words import blocks
from playbill.operators.graph import connected_components
from playbill.session import ensure_checkpoint_dir

BITS = 64
#: Buckets with more members are linked through shared midpoints instead of by comparing members.
LARGE_BUCKET = 20_000
#: In buckets up to this size every close pair is a link; larger ones give a spanning tree.
SMALL_BUCKET = 8


def covering_masks(radius: int) -> list[int]:
    """The bits that each table keeps, as 64-bit numbers."""
    codes = 2 ** (radius + 1) - 1
    return [
        sum(1 << i for i in range(BITS) if ((i % codes + 1) & table).bit_count() % 2)
        for table in range(1, codes + 1)
    ]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _text_fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), np.uint64)
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at : at + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text_col: str, shingle: int = 4) -> Column:
    """64-bit SimHash of the word shingles of a text, as a signed long.

    Words are split at ASCII white space, A-Z taken as a-z. A shorter text is one
    shingle; a null text or one without words has fingerprint zero.
    """

    def prints(texts: pa.Array) -> pa.Array:
        values = [_text_fingerprint(t, shingle) for part in blocks(texts) for t in part.to_pylist()]
        return pa.array(np.array(values, np.uint64).view(np.int64), pa.int64())

    return F.arrow_udf(prints, "long").asNondeterministic()(F.col(text_col))


def _tree(prints: np.ndarray, owners: np.ndarray, radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join the members of one bucket exactly as all its close pairs would."""
    left, links = np.arange(len(prints)), []
    reached: list[int] = []
    while len(left):
        if not reached:
            reached.append(int(left[0]))
            left = left[1:]
            continue
        here = reached.pop()
        near = np.bitwise_count(prints[left] ^ prints[here]) <= radius
        if near.any():
            links.append((np.full(near.sum(), owners[here]), owners[left[near]]))
            reached += left[near].tolist()
            left = left[~near]
    return links


def _bucket_links(buckets: np.ndarray, prints: np.ndarray, owners: np.ndarray, radius: int):
    """(owner, owner) links within each run of equal ``buckets`` (rows sorted by bucket)."""
    starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])) if len(buckets) else np.zeros(0, int)
    sizes = np.diff(np.append(starts, len(buckets)))
    links = []
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    for shift in range(1, min(SMALL_BUCKET, len(buckets))):
        near = small[shift:] & (buckets[shift:] == buckets[:-shift])
        near &= np.bitwise_count(prints[shift:] ^ prints[:-shift]) <= radius
        links.append((owners[:-shift][near], owners[shift:][near]))
    for i in np.flatnonzero(sizes > SMALL_BUCKET):
        rows = slice(starts[i], starts[i] + sizes[i])
        links += _tree(prints[rows], owners[rows], radius)
    return links


def _linker(radius: int, large: int):
    """mapInArrow function over rows sorted by (table, key): links, and the members of too large buckets.

    Only the rows of one bucket, at most ``large``, are kept between batches.
    """

    def link(batches):
        held: pa.Table | None = None
        passing = None  # bucket found too large: its further rows go straight through

        def bucket_of(t: pa.Table) -> np.ndarray:
            keys = np.zeros(len(t), [("table", np.int32), ("key", np.int64)])
            keys["table"], keys["key"] = t["table"].to_numpy(), t["key"].to_numpy()
            return keys

        def large_rows(t: pa.Table) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [t[c].combine_chunks() for c in ("table", "print", "owner")], ["table", "a", "b"]
            )

        def compared(t: pa.Table):
            keys = bucket_of(t)
            numbers = np.cumsum(np.append(0, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
            found = _bucket_links(numbers, t["print"].to_numpy().view(np.uint64), t["owner"].to_numpy(), radius)
            a = np.concatenate([x for x, _ in found]) if found else np.zeros(0, np.int64)
            b = np.concatenate([x for _, x in found]) if found else np.zeros(0, np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(a), -1, np.int32)), pa.array(a), pa.array(b)], ["table", "a", "b"]
            )

        for batch in batches:
            new = pa.Table.from_batches([batch])
            if passing is not None:
                same = int((bucket_of(new) == passing).sum())
                if same:
                    yield large_rows(new.slice(0, same))
                    new = new.slice(same)
                if not len(new):
                    continue
                passing = None
            rows = pa.concat_tables([held, new]) if held is not None else new
            held = None
            if not len(rows):
                continue
            keys = bucket_of(rows)
            cut = int(np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[-1])
            if cut:
                yield compared(rows.slice(0, cut))
            held = rows.slice(cut).combine_chunks()
            if len(held) > large:
                passing = keys[-1]
                yield large_rows(held)
                held = None
        if held is not None:
            yield compared(held)

    return link


def _midpoint_links(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Links within large buckets, with work in proportion to their members.

    Members of a bucket differ only in the bits that their table drops. Two of
    them are within the radius if and only if some number is within half the
    radius of both, so each member is linked to the least owner it shares such a
    number with. This needs an even radius.
    """
    spark = members.sparkSession
    flips = []
    for table, mask in enumerate(masks):
        free = [1 << i for i in range(BITS) if not mask >> i & 1]
        for n in range(radius // 2 + 1):
            flips += [(table, _signed(sum(c))) for c in combinations(free, n)]
    # The flips depend on the radius alone: about 500 numbers for each table at radius 4.
    each = members.join(F.broadcast(spark.createDataFrame(flips, "table int, flip long")), "table").select(
        F.col("b").alias("owner"), F.col("a").bitwiseXOR(F.col("flip")).alias("middle")
    )
    least = each.groupBy("middle").agg(F.min("owner").alias("least"))
    return each.join(least, "middle").where("owner != least").select(F.col("owner").alias("a"), F.col("least").alias("b"))


def similar_groups(
    prints: DataFrame, id_col: str, print_col: str, radius: int = 4, large_bucket: int = LARGE_BUCKET
) -> DataFrame:
    """(``print_col``, component) for every distinct fingerprint.

    ``component`` is the smallest id that links of at most ``radius`` differing
    bits lead to. Equal fingerprints are one member, whatever their number. Rows
    with a null id or fingerprint take no part. ``radius`` must be even.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    ensure_checkpoint_dir(prints.sparkSession)
    masks = covering_masks(radius)
    members = (
        prints.where(F.col(id_col).isNotNull() & F.col(print_col).isNotNull())
        .groupBy(F.col(print_col).alias("print"))
        .agg(F.min(id_col).alias("owner"))
        .checkpoint()
    )
    keys = F.array(*[F.col("print").bitwiseAND(F.lit(_signed(m))) for m in masks])
    links = (
        members.select(F.posexplode(keys).alias("table", "key"), "print", "owner")
        .repartition("table", "key")
        .sortWithinPartitions("table", "key")
        .mapInArrow(_linker(radius, large_bucket), "table int, a long, b long")
        .checkpoint()
    )
    edges = links.where("table < 0").select("a", "b")
    crowded = links.where("table >= 0")
    if not crowded.isEmpty():
        edges = edges.union(_midpoint_links(crowded, masks, radius))
    groups = connected_components(edges, "a", "b")
    return members.join(groups, F.col("owner") == F.col("node"), "left").select(
        F.col("print").alias(print_col), F.coalesce("component", "owner").alias("component")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """(``id_col``, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id of a document's linked group.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select(
        F.col(id_col).alias("id"), fingerprint(text_col, shingle).alias("fingerprint")
    ).checkpoint()
    groups = similar_groups(prints, "id", "fingerprint", radius)
    return prints.join(groups, "fingerprint", "left").select(
        F.col("id").alias(id_col), "fingerprint", F.coalesce("component", "id").alias("component_id")
    )

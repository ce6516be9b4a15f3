"""Passages that occur again, in other documents or in the same one.

Those that several documents share are found by a sparse suffix array. Of every
run of word positions, the one whose next words hash lowest is kept, so two
documents with a common passage keep the same positions inside it. The text suffixes
at these positions are sorted across the cluster, which brings those that start alike
together. Among them, every run of words around the positions is
compared by its hash, so no document hides another however many hold a phrase.

A passage that one document repeats needs no other document: all runs of words of
a text are compared where the text is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playbill.llm.words import Block, blocks, mix

#: Words that choose a position by their hash.
GRAM = 8
_SUFFIX = "ahead binary, behind binary, doc long, place int"
_OWN = "doc long, first_word int, until_word int"
_SPAN = "window long, doc long, first int, until int, twin long"


def _least_over(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each full window of ``width`` values, by doubling."""
    least, size = values, 1
    while size * 2 <= width:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    rest = width - size
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def chosen_positions(words: np.ndarray, text_of: np.ndarray, passage: int) -> np.ndarray:
    """Positions kept by their content; every run of ``passage`` words within a text has one."""
    window = passage - GRAM + 1
    if len(words) < passage:
        return np.zeros(0, np.int64)
    n = len(words) - GRAM + 1
    gram = np.zeros(n, np.uint64)
    for k in range(GRAM):
        gram = gram * np.uint64(0x9E3779B97F4A7C15) + words[k : n + k]
    gram = mix(gram) | np.uint64(1)
    least = _least_over(gram, window)
    # Windows that cross into another text choose nothing.
    least = np.where(text_of[: len(least)] == text_of[passage - 1 : passage - 1 + len(least)], least, 0)
    padded = np.concatenate([np.zeros(window - 1, np.uint64), least, np.zeros(window - 1, np.uint64)])
    most = ~_least_over(~padded, window)
    # In a run of one repeated word every position ties; evenly spaced ones and the last stand for the run.
    opens = np.append(True, (gram[1:] != gram[:-1]) | (text_of[1:n] != text_of[: n - 1]))
    at = np.arange(n)
    since = at - np.maximum.accumulate(np.where(opens, at, 0))
    chosen = (most == gram) & ((since % (passage - GRAM) == 0) | np.append(opens[1:], True))
    return np.flatnonzero(chosen)


def _binary(codes: np.ndarray) -> pa.Array:
    rows, width = codes.shape
    offsets = np.arange(rows + 1, dtype=np.int32) * (width * 2)
    return pa.Array.from_buffers(
        pa.binary(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(codes.astype(">u2")))]
    )


def _suffixes(batches: Iterator[pa.RecordBatch], passage: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, at = batch.column(0).to_numpy(zero_copy_only=False), 0
        for part in blocks(batch.column(1)):
            block = Block(part)
            words = block.hash(block.starts, block.ends)
            places = chosen_positions(words, block.text_of, passage)

            def around(steps: np.ndarray) -> np.ndarray:
                """16 bits for each word at ``steps`` from a position, 0 beyond the text; a match needs dozens in a row."""
                where = places[:, None] + steps
                inside = np.clip(where, 0, len(words) - 1)
                own = (where == inside) & (block.text_of[inside] == block.text_of[places][:, None])
                word = words[inside]
                # A word that repeats the one nearer to the position gets other bits at each step,
                # or two words with the same 16 bits would make any two runs of them alike.
                again = word == words[np.clip(where - np.sign(steps), 0, len(words) - 1)]
                word = np.where(again, mix(word + steps.astype(np.uint64)), word)
                return np.where(own, (word >> np.uint64(48)).astype(np.uint16) | np.uint16(1), 0)

            if len(places):
                first = np.searchsorted(block.text_of, np.arange(len(part)))
                text = block.text_of[places]
                yield pa.RecordBatch.from_arrays(
                    [
                        _binary(around(np.arange(passage))),
                        _binary(around(-1 - np.arange(passage - GRAM))),
                        pa.array(ids[at : at + len(part)][text].astype(np.int64)),
                        pa.array((places - first[text]).astype(np.int32)),
                    ],
                    ["ahead", "behind", "doc", "place"],
                )
            at += len(part)


def _codes(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), ">u2").reshape(len(column), width)


def _run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` values along the last axis."""
    size = words.shape[-1]
    powers = np.cumprod(np.full(size, 0x9E3779B97F4A7C15, np.uint64))
    inverse = np.cumprod(np.full(size, pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64))
    total = np.zeros((*words.shape[:-1], size + 1), np.uint64)
    np.cumsum(words * powers, axis=-1, out=total[..., 1:])
    return mix((total[..., width:] - total[..., :-width]) * inverse[: size - width + 1])


def _windows(ahead: np.ndarray, behind: np.ndarray, passage: int) -> tuple[np.ndarray, ...]:
    """(row, steps from the row's position to the window's first word, hash) of each full window around it."""
    around = np.concatenate([behind[:, ::-1], ahead], axis=1)
    hashes = _run_hashes(mix(around * np.uint64(0xD6E8FEB86659FD93)), passage)
    # Zeros stand only outside the text, so a window is full if both its ends are words.
    row, at = np.nonzero((around[:, : hashes.shape[1]] != 0) & (around[:, passage - 1 :] != 0))
    return row, at - behind.shape[1], hashes[row, at].view(np.int64)


def _others(window: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by window and document: where the smallest other document with the window is, and if there is one."""
    new = np.append(True, window[1:] != window[:-1])
    runs = np.flatnonzero(new | np.append(True, doc[1:] != doc[:-1]))
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    after = np.append(runs[1:], 0)[np.searchsorted(runs, np.arange(len(doc)), "right") - 1]
    other = np.where(doc != doc[first], first, after)
    return other, (window[other] == window) & (doc[other] != doc)


def _batch(schema: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    names, types = zip(*(field.split() for field in schema.split(", ")))
    kinds = {"long": pa.int64(), "int": pa.int32()}
    return pa.RecordBatch.from_arrays([pa.array(c).cast(kinds[t]) for c, t in zip(columns, types)], list(names))


def _within_batches(batches: Iterator[pa.RecordBatch], passage: int) -> Iterator[pa.RecordBatch]:
    """Spans that sorted suffixes share, and the windows that other batches may have too.

    Suffixes with a common passage start with the same ``GRAM`` words and so stand
    together. Only the first and the last such group of a batch can go on in
    another one; their windows are passed on without ``twin``. Of documents that
    found each other here two are enough for that, without ``until``.
    """
    for batch in batches:
        if not len(batch):
            continue
        docs, places = batch["doc"].to_numpy(), batch["place"].to_numpy()
        ahead, behind = _codes(batch["ahead"], passage), _codes(batch["behind"], passage - GRAM)
        group = np.cumsum(np.append(False, (ahead[1:, :GRAM] != ahead[:-1, :GRAM]).any(axis=1)))
        outer = (group == 0) | (group == group[-1])
        able = np.flatnonzero(outer | (np.bincount(group)[group] > 1))
        row, steps, window = _windows(ahead[able], behind[able], passage)
        if not len(row):
            continue
        row = able[row]
        order = np.lexsort((docs[row], window))
        row, first, window = row[order], (places[row] + steps)[order], window[order]
        doc = docs[row]
        other, found = _others(window, doc)

        ends = np.append(True, window[1:] != window[:-1])
        ends |= np.append(ends[1:], True)
        on = outer[row] & (ends | ~found)
        until = pa.array((first + passage)[on], mask=found[on])
        yield _batch(_SPAN, window[on], doc[on], first[on], until, pa.nulls(int(on.sum())))

        # Windows that follow each other around one suffix make one span.
        row, first, doc, twin = row[found], first[found], doc[found], doc[other[found]]
        if len(row):
            order = np.lexsort((first, row))
            row, first, doc, twin = row[order], first[order], doc[order], twin[order]
            opens = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (first[1:] != first[:-1] + 1)))
            last = np.append(opens[1:], len(row)) - 1
            doc = doc[opens]
            yield _batch(_SPAN, doc, doc, first[opens], first[last] + passage, np.minimum.reduceat(twin, opens))


def _across_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All spans, with those of passed-on windows, which come sorted by window and document."""
    held = None
    for batch in batches:
        yield batch.filter(batch["twin"].is_valid())
        rows = pa.Table.from_batches([batch.filter(batch["twin"].is_null())])
        rows = (rows if held is None else pa.concat_tables([held, rows])).combine_chunks()
        if not len(rows):
            continue
        window, doc = rows["window"].to_numpy(), rows["doc"].to_numpy()
        other, found = _others(window, doc)
        hit = np.flatnonzero(found & rows["until"].is_valid().to_numpy())
        spans = rows.take(pa.array(hit))
        yield _batch(_SPAN, *(spans[c].combine_chunks() for c in ("window", "doc", "first", "until")), doc[other[hit]])
        # Rows still to come may share the last window with its smallest document.
        lead = np.searchsorted(window, window[-1])
        held = rows.filter(pa.array((window == window[-1]) & (doc == doc[lead])))


def _own_repeats(batches: Iterator[pa.RecordBatch], passage: int) -> Iterator[pa.RecordBatch]:
    """Stretches of each text whose windows of ``passage`` words all occur again in the same text."""
    for batch in batches:
        ids, at = batch.column(0).to_numpy(zero_copy_only=False), 0
        for part in blocks(batch.column(1)):
            block = Block(part)
            if len(block) > passage:
                text = block.text_of[: len(block) - passage + 1]
                hashes = _run_hashes(block.hash(block.starts, block.ends), passage)
                starts = np.flatnonzero(text == block.text_of[passage - 1 :])
                key = mix(hashes[starts] + text[starts].astype(np.uint64))
                order = np.argsort(key)
                same = key[order[1:]] == key[order[:-1]]
                again = np.zeros(len(key), bool)
                again[order[1:][same]] = again[order[:-1][same]] = True
                starts = starts[again]
                if len(starts):
                    owner = text[starts]
                    opens = np.flatnonzero(
                        np.append(True, (owner[1:] != owner[:-1]) | (starts[1:] > starts[:-1] + passage))
                    )
                    last = np.append(opens[1:], len(starts)) - 1
                    owner = owner[opens]
                    begin = np.searchsorted(block.text_of, owner)
                    doc = ids[at : at + len(part)][owner].astype(np.int64)
                    yield _batch(_OWN, doc, starts[opens] - begin, starts[last] + passage - begin)
            at += len(part)


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", passage: int = 50
) -> DataFrame:
    """(``id_col``, first_word, until_word, words, twin_id, within_document): passages that occur again.

    Where ``within_document`` is false, another document also has the passage; where it
    is true, the document itself repeats it, and ``twin_id`` is its own id. One passage can
    be reported both ways.

    A passage has at least ``passage`` words in common, A-Z taken as a-z and any
    white space between words. ``twin_id`` is one of the documents that share at least
    ``passage`` words of it, the smallest id met. Overlapping finds in a document are one passage. Null and shorter
    texts have none. Ids must be whole numbers; rows without one take no part.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    order = ["ahead", "behind", "doc", "place"]
    spans = (
        rows.mapInArrow(lambda it: _suffixes(it, passage), _SUFFIX)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(lambda it: _within_batches(it, passage), _SPAN)
        .repartition("window")
        .sortWithinPartitions("window", "doc")
        .mapInArrow(_across_batches, _SPAN)
        .select("doc", "first", "until", "twin")
    )

    before = Window.partitionBy("doc").orderBy("first", "until", "twin")
    reach = F.max("until").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", F.coalesce((F.col("first") > reach).cast("int"), F.lit(1)))
    shared = (
        opened.withColumn("passage", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc", "passage")
        .agg(F.min("first").alias("first_word"), F.max("until").alias("until_word"), F.min("twin").alias("twin_id"))
        .select("doc", "first_word", "until_word", "twin_id", F.lit(False).alias("within_document"))
    )
    own = rows.mapInArrow(lambda it: _own_repeats(it, passage), _OWN).select(
        "*", F.col("doc").alias("twin_id"), F.lit(True).alias("within_document")
    )
    return shared.union(own).select(
        F.col("doc").alias(id_col),
        "first_word",
        "until_word",
        (F.col("until_word") - F.col("first_word")).alias("words"),
        "twin_id",
        "within_document",
    )

"""Bounded training samples of whole texts, and the fold that learning never sees."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 5
#: Only so many labels, the most frequent ones, are learned.
MAX_LABELS = 200
_SAMPLE_SEED = 11


def held_out(id_col: str) -> Column:
    """True for the fifth of the rows kept for measuring: crc32 of the id's text divisible by five."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % FOLDS == 0


def labelled_sample(
    rows: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    per_label: int,
    max_chars: int,
    labels: DataFrame | None = None,
) -> pa.Table:
    """At most ``per_label`` whole texts of each label, as columns (text, label), in id order.

    Rows come from outside the held-out fold and have a label and a text; labels lie
    in ``rows`` or, by id, in ``labels``. Texts of at most ``max_chars`` characters are
    taken first, then longer ones, the shortest first, while a label's texts together
    stay within ``per_label`` x ``max_chars`` characters. This bound, times
    :data:`MAX_LABELS`, is all that reaches the driver.

    Rows are chosen by id, length and label; texts are fetched for the chosen ones only.
    """
    able = rows.where(~held_out(id_col) & F.col(text_col).isNotNull())
    length, place = F.length(text_col), F.xxhash64(F.lit(_SAMPLE_SEED), id_col, text_col)
    about = [F.col(id_col).alias("id"), length.alias("length"), place.alias("place")]
    if labels is None:
        about = able.select(*about, F.col(label_col).alias("label"))
    else:
        about = able.select(*about).join(labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")), "id")
    about = about.where("label is not null").withColumn("long", F.col("length") > max_chars)
    # A hash share of each label, somewhat more than needed, so that no label is sorted whole.
    counts = about.groupBy("label").agg(F.count_if(~F.col("long")).alias("short"), F.count("*").alias("n"))
    counts = counts.orderBy(F.desc("n"), "label").limit(MAX_LABELS).collect()
    share = F.pmod("place", F.lit(1 << 31)) / F.lit(1 << 31)
    near = F.lit(False)
    for label, short, n in counts:
        own = F.col("label") == label
        near = near | (own & ~F.col("long") & (share < (1.5 * per_label + 50) / max(short, 1)))
        if short < per_label:
            near = near | (own & F.col("long"))
    ranked = Window.partitionBy("label").orderBy("long", F.when(F.col("long"), F.col("length")), "place")
    first = about.where(near).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= per_label)
    total = F.sum("length").over(ranked.rowsBetween(Window.unboundedPreceding, 0))
    chosen = first.withColumn("total", total).where(~F.col("long") | (F.col("total") <= per_label * max_chars))
    chosen = chosen.select("id", "place", "label").distinct()
    texts = able.select(F.col(id_col).alias("id"), place.alias("place"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen), ["id", "place"]).groupBy("id", "place", "label").agg(F.first("text").alias("text"))
    return sample.toArrow().sort_by([("id", "ascending"), ("place", "ascending")]).select(["text", "label"])

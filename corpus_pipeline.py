"""Prepares a document corpus for training, from raw documents to token ids.

Each stage takes the documents that the stage before kept and returns what it
keeps; :func:`run` stores every stage's result before the next one starts.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playbill.llm import decontaminate, language, pieces, secret_scan, simhash
from playbill.llm.joins import sized
from playbill.llm.workers import share_package
from playbill.session import ensure_checkpoint_dir
from playbill.sources.io import source_path


#: Least mean probability of a document's language over its words. Text of a known language, also
#: mixed with a second and a third, lies above; text in which no language stands out lies below.
LEAST_LANGUAGE_SCORE = 0.3


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id is not among ``dropped`` (one column, ``dropped_id``)."""
    gone = sized(dropped.distinct().checkpoint())
    return docs.join(gone, docs["doc_id"] == gone["dropped_id"], "left_anti")


def keep_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Stores each document's identified language in ``lang`` and drops documents that are in none.

    Dropped are null and empty texts, texts without any letter, and those in which no
    learned language reaches a mean probability of :data:`LEAST_LANGUAGE_SCORE`. Without
    a single labelled document no language can be told from another; then only texts
    without letters go. Every row is judged by itself, so repeated ids and an empty
    table need no care.
    """
    share_package(spark)
    model = language.learn_languages(docs)
    if not model.labels:
        return docs.where(F.col("text").rlike(language.LETTER))
    found = docs.select(F.struct("*").alias("doc"), language.language_of(docs, "text", model).alias("found"))
    sure = (F.col("found.lang") != language.UNKNOWN) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)
    return found.where(sure).select(
        *[F.col("found.lang").alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns]
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Documents without words are copies of each other. Rows that repeat an id stay
    or go together; an empty table stays empty.
    """
    share_package(spark)
    groups = simhash.near_duplicates(docs)
    return _without(docs, groups.where("component_id != doc_id").select(F.col("doc_id").alias("dropped_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark.

    Null and empty texts contain none, and an empty benchmark drops nothing. Rows
    that repeat an id go together if one of them contains an item.
    """
    leaks = decontaminate.find_leaks(docs, spark.read.parquet(source_path(source_dir, "benchmark")))
    return _without(docs, leaks.select(F.col("doc_id").alias("dropped_id")))


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces every credential in the texts by a mark; all documents stay, also those without text."""
    share_package(spark)
    model = secret_scan.learn_secrets(docs)
    found = docs.select(F.struct("*").alias("doc"), secret_scan.secret_spans(docs, "text", model).alias("spans"))
    clean = found.select("doc", secret_scan.redact("doc.text", "spans").alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return clean.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, with their count and the digests of ids and decoded text.

    A null text is encoded like an empty one: as the begin and end ids alone.
    """
    share_package(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = pieces.encode_decode(docs, "text", path, keep_ids=True)
    return docs.select("doc_id", coded.alias("coded")).select("doc_id", "coded.*")


STAGES = [
    ("language identification", keep_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs all stages over the ``documents`` table of a source folder."""
    store = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(source_path(source_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{store}/{number}")
        docs = spark.read.parquet(f"{store}/{number}")
    return docs

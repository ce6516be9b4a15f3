"""One job per operator: ``(spark, source_dir) -> DataFrame`` over a whole table of the folder."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playbill.llm import archives, decontaminate, language, pieces, quality, repeats, secret_scan, shards, simhash, topk
from playbill.llm import vector_codes
from playbill.llm.samples import held_out
from playbill.llm.token_counts import token_count
from playbill.llm.workers import share_package
from playbill.session import ensure_checkpoint_dir
from playbill.sources.io import source_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(source_path(source_dir, name))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document with its mean word probability, and words by language."""
    docs = _table(spark, source_dir, "documents")
    model = language.learn_languages(docs)
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), language.language_of(docs, "text", model).alias("found"))
    return found.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.words").alias("words_by_lang"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of good quality of every document, and the decision at a threshold of 0.3."""
    docs = _table(spark, source_dir, "documents")
    model = quality.learn_quality(docs, _table(spark, source_dir, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality.quality_score(docs, "text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, and all spans as kind:start:end."""
    docs = _table(spark, source_dir, "documents")
    model = secret_scan.learn_secrets(docs)
    found = docs.select("doc_id", secret_scan.secret_spans(docs, "text", model).alias("found"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    sure = F.filter("found", lambda s: s["kind"] != "tagged")
    counts = [number(kind) for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(sure), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the smallest id of its group of near copies."""
    found = simhash.near_duplicates(_table(spark, source_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found inside documents, with the share of their word shingles that is there."""
    return decontaminate.find_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight shards of near equal bytes over all documents, by a stored slot map."""
    docs = _table(spark, source_dir, "documents")
    map_path = f"{ensure_checkpoint_dir(spark)}/slot-map-{uuid4().hex}"
    placed = shards.assign_shards(docs, "doc_id", "text", map_path)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest whole-number inner products of every hundredth vector with all others."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", topk.whole_components("embedding").alias("components"))
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_pieces(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of every document's piece ids and of the text they decode to.

    ``model_path`` defaults to the 32,000-piece vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    docs = _table(spark, source_dir, "documents")
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.select("doc_id", pieces.encode_decode(docs, "text", path).alias("coded")).select("doc_id", "coded.*")


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes every page into web archive packages and lists their records as read back."""
    folder = f"{ensure_checkpoint_dir(spark)}/archives-{uuid4().hex}"
    packages = archives.write_archives(_table(spark, source_dir, "pages"), folder)
    return archives.read_archives(packages).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def shared_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of at least 50 words that a document shares with another one or repeats itself."""
    return repeats.repeated_passages(_table(spark, source_dir, "documents"))


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixteen-byte code of every vector with its squared error, alone and summed by label."""
    ensure_checkpoint_dir(spark)
    return vector_codes.compress(_table(spark, source_dir, "embeddings")).drop("label")


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 1,024 tokens.

    ``tokenizer_path`` defaults to the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    docs = _table(spark, source_dir, "documents")
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), token_count(docs, "text", path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)

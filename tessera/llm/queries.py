"""Named corpus queries: functions of ``(spark, source_dir)`` over the tables of a folder.

Each applies one operator of this package, with its production parameters, to a whole
table and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    byte_model,
    decontaminate,
    exact_dedup,
    language_id,
    main_text,
    packing,
    passages,
    personal_data,
    simhash,
    toxicity,
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """Fold of a row: a checksum of its id, so it never changes between runs."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stays for every text that occurs more than once, ignoring kinds of white space."""
    return exact_dedup.exact_duplicates(_table(spark, source_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Similarity fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; one fold in four is held out of training."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    model = language_id.train(language_id.training_sample(docs.where(~held_out)))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a passage of an evaluation item, with the place of the overlap."""
    return decontaminate.benchmark_overlaps(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark")
    )


def training_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan of padded training batches over all documents."""
    return packing.pack_by_length(_table(spark, source_dir, "documents"))


def shared_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 or more words that a document shares with an earlier one."""
    return passages.repeated_passages(_table(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page, without the template of its site."""
    return main_text.extract_main_text(_table(spark, source_dir, "pages"))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model score of every document; one fold in ten is held out of training."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 10) == 0
    return byte_model.score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the fixed patterns' spans, and all spans."""
    found = personal_data.personal_data(_table(spark, source_dir, "documents"))
    fixed = F.filter("found", lambda s: s["fixed"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [
        F.size(F.filter(fixed, _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS
    ]
    return found.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, judged after its quality: low quality is the first link of the chain."""
    labels = _table(spark, source_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    scored = toxicity.toxicity_scores(_table(spark, source_dir, "documents"), labels, ["low_quality", "toxic"])
    return scored.select(
        "doc_id", (F.col("toxic") >= 0.5).alias("is_toxic"), F.col("toxic").alias("toxic_score"), F.col("low_quality").alias("low_quality_score")
    )

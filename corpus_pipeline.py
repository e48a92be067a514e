"""Corpus preparation from raw documents to training batches.

``STAGES`` lists the steps in order. Each takes the session, the documents that the
previous step kept and the folder of the source tables, and returns the documents it
keeps, with all their columns; the last returns the batch plan. ``run`` applies them,
writing every step's result to the session's shared checkpoint folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, exact_dedup, language_id, packing, simhash
from tessera.llm.words import unique_ids
from tessera.settings import ensure_checkpoint_dir

# Documents whose best language gets less than this mean probability are rejected.
MIN_LANGUAGE_SCORE = 0.4


def keep_identified_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: no text, no letters, or no confident label.

    Learns from the documents that carry a label. Without any labelled document
    nothing can be judged, and only texts without letters go.
    """
    model = language_id.train(language_id.training_sample(docs))
    if model is None:
        return docs.where(language_id.has_letter("text"))
    judged = language_id.identify_languages(docs.select(F.struct("*").alias("row"), "text"), model)
    confident = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return judged.where(confident).select("row.*")


def _chosen(docs: DataFrame, choose: Callable[[DataFrame], DataFrame], how: str = "left_semi") -> DataFrame:
    """Documents whose id ``choose`` returns (or does not, with an anti join).

    Documents without an id or with a repeated one are judged row by row, under numbers of their own.
    """
    rows, _ = unique_ids(docs.select("doc_id", "text", F.struct("*").alias("row")))
    return rows.join(choose(rows).select("doc_id").distinct(), "doc_id", how).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every text; of repeated rows one stays."""
    return _chosen(docs, lambda rows: exact_dedup.exact_duplicates(rows).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    return _chosen(docs, lambda rows: simhash.near_duplicates(rows).where("doc_id = component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a passage of an evaluation item."""
    items = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return _chosen(docs, lambda rows: decontaminate.benchmark_overlaps(rows, items), "left_anti")


def plan_batches(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Padded training batches over all documents that are left."""
    return packing.pack_by_length(docs)


STAGES = [
    ("language identification", keep_identified_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", plan_batches),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the batch plan."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

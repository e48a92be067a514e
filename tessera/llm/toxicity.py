"""Toxicity scores from a chain of linear classifiers."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import split_words, text_bytes, text_rows

# Labelled documents to learn from: at most this many of each category, and without any.
SAMPLE_PER_SIDE = 2500
FOLDS = 4
# Features with a weight in one model.
FEATURES = 4096
# Hashed features, and the leading bytes of a word that form one with its relatives.
_BITS = 20
_STEM = 6
_EDGES = b".,;:!?\"'()[]*%$#&|"


@dataclass
class Chain:
    """One linear model per category: a weight for each feature and for each earlier category."""

    categories: list[str]
    weights: np.ndarray  # (categories, 2 ** _BITS)
    earlier: np.ndarray  # (categories, categories)
    bias: np.ndarray


def features(text: bytes) -> np.ndarray:
    """Hashed features of a text: its distinct words and their stems, in no order."""
    words = {w.strip(_EDGES) for w in set(split_words(text))} - {b""}
    found = [*words, *[b"^" + w[:_STEM] for w in words]]
    return np.fromiter((xxhash.xxh32_intdigest(w) >> (32 - _BITS) for w in found), np.int64, len(found))


def _fit(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, extra: np.ndarray, y: np.ndarray, width: int):
    """Logistic regression with balanced classes by accelerated gradient descent: weights, extra weights, bias.

    Only the ``FEATURES`` features that differ most between the classes get a weight.
    """
    n = len(y)
    positive = max(1, y.sum())
    on, off = (np.bincount(columns, part[rows], width) for part in (y, 1 - y))
    gap = np.abs(on / positive - off / max(1, n - positive)) / np.sqrt((on + off + 1) / n)
    chosen = np.zeros(width, bool)
    chosen[np.argsort(-gap, kind="stable")[:FEATURES]] = True
    telling = chosen[columns]
    rows, columns, values = rows[telling], columns[telling], values[telling]
    share = np.where(y > 0, 0.5 / positive, 0.5 / max(1, n - positive))
    w, e, b = np.zeros(width), np.zeros(extra.shape[1]), 0.0
    last = (w, e, b)
    for step in range(1, 121):
        k = (step - 1) / (step + 2)
        aw, ae, ab = (new + k * (new - old) for new, old in zip((w, e, b), last, strict=True))
        linear = np.bincount(rows, values * aw[columns], n) + extra @ ae + ab
        error = (1 / (1 + np.exp(-np.clip(linear, -30, 30))) - y) * share
        last = (w, e, b)
        w = aw - 2.0 * (np.bincount(columns, values * error[rows], width) + 1e-5 * aw)
        e = ae - 2.0 * (extra.T @ error + 1e-5 * ae)
        b = ab - 2.0 * error.sum()
    return w, e, b


def train_chain(samples: list[tuple[np.ndarray, list[int]]], categories: list[str]) -> Chain:
    """Fit the chain to ``(features, labels)`` samples.

    The model of a category also reads the probabilities of all earlier ones. While
    training, these come from models that did not see the document (``FOLDS`` folds),
    as they will for new documents.
    """
    n, size = len(samples), len(categories)
    chain = Chain(categories, np.zeros((size, 1 << _BITS), np.float32), np.zeros((size, size)), np.full(size, -30.0))
    if not n:
        return chain
    rows = np.repeat(np.arange(n), [len(f) for f, _ in samples])
    used, columns = np.unique(np.concatenate([f for f, _ in samples]), return_inverse=True)
    values = 1 / np.sqrt(np.maximum(1, np.bincount(rows, minlength=n)))[rows]
    labels = np.array([y for _, y in samples], np.float64).reshape(n, size)
    fold = np.arange(n) % FOLDS
    held_out = np.zeros((n, 0))
    for k in range(size):
        w, e, b = _fit(rows, columns, values, held_out, labels[:, k], len(used))
        chain.weights[k, used], chain.earlier[k, :k], chain.bias[k] = w, e, b
        if k + 1 == size:
            break
        unseen = np.zeros(n)
        for f in range(FOLDS):
            inside = fold != f
            place = np.cumsum(inside) - 1
            mine = inside[rows]
            w, e, b = _fit(place[rows[mine]], columns[mine], values[mine], held_out[inside], labels[inside, k], len(used))
            linear = np.bincount(rows, values * w[columns], n) + held_out @ e + b
            unseen[~inside] = 1 / (1 + np.exp(-np.clip(linear[~inside], -30, 30)))
        held_out = np.column_stack([held_out, unseen])
    return chain


def predict(chain: Chain, found: np.ndarray) -> list[float]:
    """Probability of each category for one text's features, in the order of the chain."""
    out: list[float] = []
    sums = chain.weights[:, found].sum(axis=1) / np.sqrt(max(1, len(found)))
    for k in range(len(chain.categories)):
        linear = sums[k] + chain.bias[k] + sum(chain.earlier[k, j] * p for j, p in enumerate(out))
        out.append(float(1 / (1 + np.exp(-np.clip(linear, -30, 30)))))
    return out


def training_sample(docs: DataFrame, labels: DataFrame, categories: list[str]) -> list[tuple]:
    """Features and labels of documents chosen by a hash of their id, at most ``SAMPLE_PER_SIDE`` a side.

    Every category is drawn on its own, so a frequent one does not crowd out a rare one.
    """
    known = labels.dropna(subset=categories).select("doc_id", *[F.col(c).cast("int").alias(c) for c in categories])
    marked = known.withColumn("any", F.greatest(*categories, F.lit(0)) > 0)
    sides = [*[F.col(c) > 0 for c in categories], ~F.col("any")]
    drawn = [marked.where(side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_SIDE) for side in sides]
    chosen = F.broadcast(reduce(DataFrame.unionByName, drawn).distinct())
    joined = docs.select("doc_id", text_bytes("text").alias("content")).join(chosen, "doc_id")

    def read(batches):
        for batch in batches:
            found = [features(text) for (text,) in text_rows(batch, "content")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int64())), *[batch.column(c) for c in categories]], ["doc_id", "features", *categories])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {kind}", "features array<long>", *[f"`{c}` int" for c in categories]])
    rows = joined.mapInArrow(read, schema).toArrow().sort_by("doc_id")
    values = rows.column("features").combine_chunks()
    return [
        (values[i].values.to_numpy(), [rows.column(c)[i].as_py() for c in categories]) for i in range(rows.num_rows)
    ]


def toxicity_scores(docs: DataFrame, labels: DataFrame, categories: list[str]) -> DataFrame:
    """One row per document with its probability of each category.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and a 0/1 column for
    each of ``categories``, which are predicted in that order; rows with a NULL label
    are not learnt from. Returns ``doc_id`` and the categories as doubles. Whole texts
    are read. NULL and blank texts get what the models say without any word; without
    labelled documents every probability is 0. Extra columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train_chain(training_sample(docs, labels, categories), categories))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches):
        chain = shared.value
        for batch in batches:
            found = [predict(chain, features(text)) for (text,) in text_rows(batch, "content")]
            columns = [pa.array([p[k] for p in found], pa.float64()) for k in range(len(categories))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *categories])

    schema = ", ".join([f"doc_id {kind}", *[f"`{c}` double" for c in categories]])
    return docs.select("doc_id", text_bytes("text").alias("content")).mapInArrow(score, schema)

"""Language identification with a small bidirectional recurrent network over bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .words import text_bytes, text_rows

UNDETERMINED = "und"
HIDDEN = 8
# Bytes read in one go; longer texts continue in further windows.
WINDOW = 64
# Bound of the training sample: the most frequent languages, documents of each, windows of each document.
MAX_LANGUAGES = 200
DOCS_PER_LANGUAGE = 400
WINDOWS_PER_DOC = 4
STEPS = 300
BATCH = 128

# Windows that run through the network together; bounds memory for very long texts.
_BLOCK = 2048
# Symbol that fills the last window of a text.
_PAD = 256


@dataclass
class ByteGru:
    """Weights of the network; the leading axis of all but the last two is the reading direction.

    One gate both opens the old state to the candidate and mixes the two:
    ``f = sigmoid(..)``, ``c = tanh(in + f * (h U + b))``, ``h' = h + f * (c - h)``.
    """

    labels: list[str]
    gate_in: np.ndarray  # (2, 257, H), a row for each byte and for the filler
    new_in: np.ndarray
    gate_back: np.ndarray  # (2, H, H)
    new_back: np.ndarray
    bias: np.ndarray  # (2, 1, H)
    output: np.ndarray  # (2H, labels)
    offset: np.ndarray  # (labels,)

    def weights(self) -> list[np.ndarray]:
        return [self.gate_in, self.new_in, self.gate_back, self.new_back, self.bias, self.output, self.offset]


def windows(text: bytes) -> np.ndarray:
    """A text as rows of ``WINDOW`` byte symbols, the last one filled up."""
    rows = -(-len(text) // WINDOW)
    out = np.full(rows * WINDOW, _PAD, np.int16)
    out[: len(text)] = np.frombuffer(text, np.uint8)
    return out.reshape(rows, WINDOW)


def _forward(model: ByteGru, x: np.ndarray, keep: bool = False):
    """States (T + 1, 2, N, H) of both directions, the second reading from the end; caches for training."""
    n, steps = x.shape
    h = model.output.shape[0] // 2
    both = np.stack([x.T, x.T[::-1]], axis=1)
    states = np.zeros((steps + 1, 2, n, h), np.float32)
    cache = []
    half = np.float32(0.5)
    for t in range(steps):
        before = states[t]
        gate, new = np.empty_like(before), np.empty_like(before)
        for d in (0, 1):
            np.take(model.gate_in[d], both[t, d], axis=0, out=gate[d], mode="clip")
            np.take(model.new_in[d], both[t, d], axis=0, out=new[d], mode="clip")
        gate += before @ model.gate_back
        gate *= half
        np.tanh(gate, out=gate)
        gate *= half
        gate += half
        inner = before @ model.new_back
        inner += model.bias
        new += gate * inner
        np.tanh(new, out=new)
        after = np.subtract(new, before, out=states[t + 1])
        after *= gate
        after += before
        if keep:
            cache.append((gate, inner, new))
    return both, states, cache


def _position_probabilities(model: ByteGru, states: np.ndarray) -> np.ndarray:
    """Label probabilities (labels, T, N) of every byte."""
    steps, _, n, h = states[1:].shape
    forward = model.output[:h].T @ states[1:, 0].reshape(-1, h).T
    backward = model.output[h:].T @ states[1:, 1].reshape(-1, h).T
    scores = forward.reshape(-1, steps, n) + backward.reshape(-1, steps, n)[:, ::-1] + model.offset[:, None, None]
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores


def train(samples: list[tuple[str, bytes]], steps: int = STEPS, hidden: int = HIDDEN, seed: int = 7) -> ByteGru | None:
    """Fit the network to ``(language, window)`` samples by backpropagation through time; None without samples.

    Languages are drawn equally often, whatever their share of the samples.
    """
    labels = sorted({lang for lang, text in samples if text})
    if not labels:
        return None
    rng = np.random.default_rng(seed)
    x = np.concatenate([windows(text[:WINDOW]) for _, text in samples if text])
    y = np.array([labels.index(lang) for lang, text in samples if text])
    members = [np.flatnonzero(y == k) for k in range(len(labels))]
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(hidden), shape).astype(np.float32)
    model = ByteGru(
        labels, draw(2, 257, hidden), draw(2, 257, hidden), draw(2, hidden, hidden), draw(2, hidden, hidden),
        np.zeros((2, 1, hidden), np.float32), draw(2 * hidden, len(labels)), np.zeros(len(labels), np.float32),
    )
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights()]
    for step in range(1, steps + 1):
        chosen = np.array([rng.choice(members[k]) for k in rng.integers(len(labels), size=BATCH)])
        gradients = _gradients(model, x[chosen], y[chosen])
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, (m, v) in zip(model.weights(), gradients, moments, strict=True):
            np.clip(g, -1, 1, out=g)
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def _gradients(model: ByteGru, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all bytes, in the order of ``weights()``."""
    both, states, cache = _forward(model, x, keep=True)
    steps, h = len(cache), model.output.shape[0] // 2
    delta = _position_probabilities(model, states)
    delta[y, :, np.arange(len(y))] -= 1
    real = x.T != _PAD
    delta *= (real / max(1, real.sum())).astype(np.float32)
    delta = delta.transpose(1, 2, 0)  # (T, N, labels)
    joined = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=2)
    g_gate_back, g_new_back, g_bias = (np.zeros_like(w) for w in (model.gate_back, model.new_back, model.bias))
    back = delta @ model.output.T
    d_gates, d_news = np.empty_like(states[1:]), np.empty_like(states[1:])
    carried = np.zeros_like(states[0])
    for t in range(steps - 1, -1, -1):
        gate, inner, new = cache[t]
        before = states[t]
        carried[0] += back[t, :, :h]
        carried[1] += back[steps - 1 - t, :, h:]
        d_new = carried * gate * (1 - new * new)
        d_inner = d_new * gate
        d_gate = (carried * (new - before) + d_new * inner) * gate * (1 - gate)
        d_gates[t], d_news[t] = d_gate, d_new
        turned = before.transpose(0, 2, 1)
        g_gate_back += turned @ d_gate
        g_new_back += turned @ d_inner
        g_bias += d_inner.sum(axis=1, keepdims=True)
        carried = (
            carried * (1 - gate)
            + d_gate @ model.gate_back.transpose(0, 2, 1)
            + d_inner @ model.new_back.transpose(0, 2, 1)
        )
    by_byte = lambda part: np.stack([
        np.stack([np.bincount(both[:, d].ravel(), part[:, d, :, k].ravel(), 257) for k in range(h)], axis=1)
        for d in (0, 1)
    ])
    return [
        by_byte(d_gates), by_byte(d_news), g_gate_back, g_new_back, g_bias,
        joined.reshape(-1, 2 * h).T @ delta.reshape(-1, delta.shape[2]), delta.sum(axis=(0, 1)),
    ]


def predict(model: ByteGru, texts: list[bytes]) -> np.ndarray:
    """Mean label probabilities over all bytes of each text; zeros for an empty text."""
    sums = np.zeros((len(texts), len(model.labels)))
    pending, owners, held = [], [], 0

    def run() -> None:
        x, owner = np.concatenate(pending), np.concatenate(owners)
        for at in range(0, len(x), _BLOCK):
            part = x[at : at + _BLOCK]
            _, states, _ = _forward(model, part)
            probabilities = _position_probabilities(model, states)
            probabilities *= part.T != _PAD
            np.add.at(sums, owner[at : at + _BLOCK], probabilities.sum(axis=1).T)

    for i, text in enumerate(texts):
        if text:
            pending.append(windows(text))
            owners.append(np.full(len(pending[-1]), i))
            held += len(pending[-1])
        if held >= 4 * _BLOCK:
            run()
            pending, owners, held = [], [], 0
    if held:
        run()
    return sums / np.maximum(1, [len(t) for t in texts])[:, None]


def training_sample(docs: DataFrame, language: str = "lang") -> list[tuple[str, bytes]]:
    """Windows of labelled documents, bounded by the constants above and drawn from whole texts.

    Documents are chosen by a hash of their id, so the sample is the same on every run.
    """
    labelled = docs.where(F.col(language).isNotNull() & F.col("text").isNotNull())
    common = labelled.groupBy(language).count().orderBy(F.desc("count"), language).limit(MAX_LANGUAGES).collect()
    share = F.create_map(*[F.lit(v) for r in common for v in (r[0], min(1.0, DOCS_PER_LANGUAGE / r[1]))]) if common else None
    if share is None:
        return []
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = labelled.where(place < share[F.col(language)]).select(
        F.col(language).alias("lang"), F.col("doc_id").cast("string").alias("id"), text_bytes("text").alias("content")
    )

    def cut(batches):
        for batch in batches:
            rows = []
            for lang, text in text_rows(batch, "lang", "content"):
                starts = np.linspace(0, max(0, len(text) - WINDOW), WINDOWS_PER_DOC).astype(int)
                rows += [(lang, text[a : a + WINDOW]) for a in dict.fromkeys(starts.tolist())]
            if rows:
                langs, parts = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(parts, pa.binary())], ["lang", "part"])

    rows = chosen.mapInArrow(cut, "lang string, part binary").limit(2 * MAX_LANGUAGES * DOCS_PER_LANGUAGE * WINDOWS_PER_DOC)
    return sorted((r["lang"], bytes(r["part"])) for r in rows.collect())


def identify_languages(docs: DataFrame, model: ByteGru | None) -> DataFrame:
    """The documents with ``lang_pred`` and ``score`` added (columns of these names are replaced).

    Only ``text`` is looked at, whole. Every byte gets label probabilities from what
    the network read before and after it in its window; their mean decides. NULL
    texts, texts without a letter, and every text when ``model`` is None get ``und``
    and score 0. An empty table gives no rows. Nothing is shuffled.
    """
    source = docs.drop("lang_pred", "score")
    names = source.columns
    schema = StructType([*source.schema.fields]).add("lang_pred", "string").add("score", "double")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches):
        network = shared.value
        for batch in batches:
            table = dict(zip(names, batch.columns, strict=False))
            pairs = zip(table["text"].cast(pa.binary()), batch.column(len(names)), strict=True)
            texts = [text.as_py() if readable.as_py() else b"" for text, readable in pairs]
            labels, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if network is not None and texts:
                means = predict(network, texts)
                scores = np.clip(means.max(axis=1), 0, 1)
                labels = [network.labels[k] if t else UNDETERMINED for k, t in zip(means.argmax(axis=1), texts, strict=True)]
            added = [pa.array(labels, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays([*table.values(), *added], [*names, "lang_pred", "score"])

    return source.select("*", has_letter("text").alias("_readable")).mapInArrow(label, schema)


def has_letter(column: str) -> Column:
    """True for texts with at least one letter of any script."""
    return F.coalesce(F.col(column).rlike(r"\p{L}"), F.lit(False))

"""Spelling variants of the words of a corpus, found exactly through pairs of trie nodes."""

from __future__ import annotations

import math
import string
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..settings import shuffle_partitions
from .words import saved

# Shortest word that is compared: short words have many unrelated neighbours.
MIN_LETTERS = 7
# A word seen once is as likely junk as a word.
MIN_COUNT = 2
# How many times more frequent a word must be to count as the right form of its neighbour.
FORM_RATIO = 10
LETTERS = r"[a-zÀ-ÿ]"

# Roles of a word at a pair of nodes: split between two letters, or with one letter left out,
# which for a repeated letter (as in "too") is only counted at the first of them.
_WHOLE, _REPEATED, _SKIPPED = 0, 1, 2
# Node numbers of a partition start at its own multiple of this.
_PARTITION_NODES = 1 << 40
_ROOT = -1


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)`` of the words of all texts: runs of Latin letters, with A-Z lower-cased."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    runs = F.regexp_extract_all(lower, F.lit(f"{LETTERS}{{{min_letters},}}"), F.lit(0))
    counted = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= min_count)


def spelling_variants(
    docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, form_ratio: int = FORM_RATIO
) -> DataFrame:
    """One row per word with its near words and its usual form.

    Takes ``text``; other columns are ignored, and NULL texts have no words. Two
    words are near when one inserted, deleted or replaced letter turns one into the
    other. Returns ``word``, ``form`` (its most frequent near word, if at least
    ``form_ratio`` times as frequent; of equally frequent ones the first in
    alphabetical order), ``root`` (the last word reached by following forms, or the
    word itself), ``n``, ``n_near`` and ``form_n``. A corpus without words gives no rows.

    Sorted words are walked like a trie, which numbers every beginning of a word, and
    so are the reversed words, for the ends. A word then stands at one integer pair
    (beginning, end) for each place between letters, and at one for each letter left
    out. Near words, and no others, meet at a pair. At most one word per letter of the
    alphabet can stand at a pair, so no pair is ever crowded, however large the corpus.
    """
    words, prefix_same = _numbered(word_counts(docs, min_letters, min_count), "word")
    words, suffix_same = _numbered(words.withColumn("drow", F.reverse("word")), "drow")
    words = words.withColumn("id", F.element_at("word_nodes", -1))

    last = F.size("word_nodes") - 1
    place = lambda prefix, end, kind: F.struct(
        prefix.alias("prefix"), F.get("drow_nodes", end).alias("suffix"), kind.cast("byte").alias("kind")
    )
    split = F.transform("word_nodes", lambda node, i: place(node, last - i, F.lit(_WHOLE)))
    skipped = F.transform("repeats", lambda repeated, i: place(
        F.get("word_nodes", i), last - i - 1, F.when(repeated, _REPEATED).otherwise(_SKIPPED)
    ))
    placed = words.select("id", "n", F.explode(F.concat(split, skipped)).alias("p")).select("id", "n", "p.*")
    placed = _renumbered(_renumbered(placed, "prefix", prefix_same), "suffix", suffix_same)

    member = F.struct("n", (-F.col("id")).alias("order"), "kind")
    pairs = placed.groupBy("prefix", "suffix").agg(F.collect_list(member).alias("members")).where(F.size("members") > 1)
    meet = lambda a, b: (a["order"] != b["order"]) & ((a["kind"] * b["kind"] > 0) | (a["kind"] + b["kind"] == _SKIPPED))
    met = F.transform("members", lambda a: F.struct(
        (-a["order"]).alias("id"), F.filter("members", lambda b: meet(a, b)).alias("near")
    ))
    near = pairs.select(F.explode(met).alias("m")).select("m.id", F.size("m.near").alias("k"), F.array_max("m.near").alias("best"))
    near = saved(near.where("k > 0").groupBy("id").agg(F.sum("k").alias("n_near"), F.max("best").alias("best")))

    words = words.select("id", "word", "n")
    forms = words.join(near, "id").where(F.col("best.n") >= form_ratio * F.col("n"))
    forms = _with_roots(forms.select("id", "n", (-F.col("best.order")).alias("form_id"), F.col("best.n").alias("form_n")), form_ratio)
    named = lambda key, name: words.select(F.col("id").alias(key), F.col("word").alias(name))
    forms = forms.join(named("form_id", "form"), "form_id").join(named("root_id", "root"), "root_id")
    return (
        words.join(near.select("id", "n_near"), "id", "left")
        .join(forms.select("id", "form", "root", "form_n"), "id", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )


def _with_roots(forms: DataFrame, form_ratio: int) -> DataFrame:
    """Adds ``root_id``, the end of each chain of forms.

    Every step of a chain multiplies the count, so the largest count bounds its
    length, and each pass doubles the steps taken.
    """
    forms = saved(forms.withColumn("root_id", F.col("form_id")))
    most = forms.agg(F.max("form_n")).first()[0] or 1
    steps = math.log(most, form_ratio) if form_ratio > 1 else most
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        onward = forms.select(F.col("id").alias("root_id"), F.col("root_id").alias("further"))
        forms = forms.join(onward, "root_id", "left").select(
            "id", "n", "form_id", "form_n", F.coalesce("further", "root_id").alias("root_id")
        )
    return forms


def _numbered(words: DataFrame, key: str) -> tuple[DataFrame, dict[int, int]]:
    """Adds ``<key>_nodes``, the trie nodes of each beginning of ``key``, from the root on.

    Also adds ``repeats``, which marks letters of ``word`` equal to the one before.
    Partitions hold sorted ranges of words, so only beginnings shared by the last word
    of one and the first word of the next get two numbers; the returned map has the
    number to use instead, for at most one path per partition.
    """
    names = [c for c in words.columns if c != "repeats"]
    schema = ", ".join(f"{c} {words.schema[c].dataType.simpleString()}" for c in names)

    def walk(batches):
        part = TaskContext.get().partitionId()
        free, last, path = part * _PARTITION_NODES, "", [_ROOT]
        for batch in batches:
            paths = []
            for word in batch.column(names.index(key)).to_pylist():
                shared = len(commonprefix((last, word)))
                path = path[: shared + 1] + list(range(free, free + len(word) - shared))
                free, last = free + len(word) - shared, word
                paths.append(path)
            repeats = [[a == b for a, b in zip(w, " " + w, strict=False)] for w in batch.column(names.index("word")).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(paths, pa.list_(pa.int64())), pa.array(repeats, pa.list_(pa.bool_())), pa.array([part] * len(paths), pa.int32())],
                [*names, f"{key}_nodes", "repeats", "part"],
            )

    placed = words.select(*names).repartitionByRange(shuffle_partitions(words.sparkSession), key).sortWithinPartitions(key)
    numbered = saved(placed.mapInArrow(walk, f"{schema}, {key}_nodes array<long>, repeats array<boolean>, part int"))
    end = F.struct(key, f"{key}_nodes")
    ends = numbered.groupBy("part").agg(F.min(end).alias("first"), F.max(end).alias("last")).orderBy("part").collect()
    same: dict[int, int] = {}
    for before, after in zip(ends, ends[1:], strict=False):
        shared = len(commonprefix((before["last"][0], after["first"][0])))
        for old, new in zip(after["first"][1][1 : shared + 1], before["last"][1][1:], strict=False):
            same[old] = same.get(new, new)
    return numbered.drop("part"), same


def _renumbered(placed: DataFrame, column: str, same: dict[int, int]) -> DataFrame:
    if not same:
        return placed
    table = placed.sparkSession.createDataFrame(list(same.items()), f"{column} long, same long")
    return placed.join(F.broadcast(table), column, "left").withColumn(column, F.coalesce("same", column)).drop("same")

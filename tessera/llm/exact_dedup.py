"""Exact deduplication by sorting contents and comparing neighbours."""

from __future__ import annotations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..settings import shuffle_partitions
from .words import WHITE_SPACE, saved

# Leading bytes of a text that take part in the splitters; the digest orders texts that share them.
_HEAD_BYTES = 32
# Rows per batch handed back to Spark.
_ROWS = 8192

_RUNS = "doc_id {id}, text_sha256 string, part int, run int, keep_id {id}, group_size long, edge binary"


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with the document kept for its text.

    Takes ``doc_id`` and ``text`` (other columns are ignored). Texts are equal
    when identical after every run of ASCII white space became one space; NULL
    counts as empty, so all NULL and empty texts are one group. Returns
    ``doc_id``, ``keep_id`` (smallest id of the group), ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalised text). An empty table
    gives no rows; a NULL id sorts last and is kept only in a group of its own.

    Spark samples splitters and range-partitions the normalised bytes (their
    head, then digest and id, so splitters stay short and a group of copies
    may span partitions), sorts each partition with spilling, and each text is
    compared in full with its predecessor. Runs that continue in the next
    partition are stitched through the texts at the partition edges: at most
    two per partition, compared in a join.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    text = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE + "+", " ").cast("binary")
    rows = docs.select("doc_id", text.alias("content")).select(
        "doc_id", "content", F.sha2("content", 256).alias("digest"), F.substring("content", 1, _HEAD_BYTES).alias("head")
    )
    order = ["head", "digest", F.col("doc_id").asc_nulls_last()]
    placed = rows.repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order)
    runs = saved(placed.select("doc_id", "digest", "content").mapInArrow(_runs, _RUNS.format(id=id_type)))
    merged = spark.createDataFrame(_stitch(runs), f"part int, run int, whole_keep {id_type}, whole_size long")
    return runs.join(F.broadcast(merged), ["part", "run"], "left").select(
        "doc_id",
        F.coalesce("whole_keep", "keep_id").alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("whole_keep", "keep_id")).alias("kept"),
        "text_sha256",
    )


def _runs(batches):
    """Runs of equal neighbours in one sorted partition; only ids and digests are held back."""
    part = TaskContext.get().partitionId()
    out: dict[str, list] = {name: [] for name in ("doc_id", "sha", "run", "keep", "size", "edge")}
    schema = None
    run, text, digest, ids = -1, None, None, []

    def close(edge: bool) -> None:
        out["doc_id"] += ids
        out["sha"] += [digest] * len(ids)
        out["run"] += [run] * len(ids)
        out["keep"] += [ids[0]] * len(ids)
        out["size"] += [len(ids)] * len(ids)
        out["edge"] += [text if edge else None] + [None] * (len(ids) - 1)

    def batch():
        n = len(out["doc_id"])
        arrays = [
            pa.array(out["doc_id"], schema),
            pa.array(out["sha"], pa.string()),
            pa.array([part] * n, pa.int32()),
            pa.array(out["run"], pa.int32()),
            pa.array(out["keep"], schema),
            pa.array(out["size"], pa.int64()),
            pa.array(out["edge"], pa.binary()),
        ]
        for column in out.values():
            column.clear()
        return pa.RecordBatch.from_arrays(
            arrays, ["doc_id", "text_sha256", "part", "run", "keep_id", "group_size", "edge"]
        )

    for rows in batches:
        schema = rows.schema.field("doc_id").type
        for i in range(rows.num_rows):
            content = rows.column(2)[i].as_py()
            if content != text:
                if ids:
                    close(run == 0)
                run, text, digest, ids = run + 1, content, rows.column(1)[i].as_py(), []
            ids.append(rows.column(0)[i].as_py())
            if len(out["doc_id"]) >= _ROWS:
                yield batch()
    if ids:
        close(True)
        yield batch()


def _stitch(runs: DataFrame) -> list[tuple]:
    """Keep id and size of runs that continue across partitions: at most two rows a partition."""
    edges = runs.where("edge is not null")
    ends = sorted(edges.select("part", "run", "keep_id", "group_size").collect(), key=lambda r: (r["part"], r["run"]))
    neighbours = [
        (a["part"], a["run"], b["part"], b["run"]) for a, b in zip(ends, ends[1:], strict=False) if a["part"] != b["part"]
    ]
    if not neighbours:
        return []
    pairs = runs.sparkSession.createDataFrame(neighbours, "part int, run int, part2 int, run2 int")
    after = edges.select(F.col("part").alias("part2"), F.col("run").alias("run2"), F.col("edge").alias("edge2"))
    same = {
        (r["part2"], r["run2"])
        for r in F.broadcast(pairs).join(edges.select("part", "run", "edge"), ["part", "run"])
        .join(after, ["part2", "run2"]).where("edge = edge2").select("part2", "run2").collect()
    }
    groups: list[list] = []
    for row in ends:
        if (row["part"], row["run"]) in same:
            groups[-1].append(row)
        else:
            groups.append([row])
    return [
        (r["part"], r["run"], group[0]["keep_id"], sum(x["group_size"] for x in group))
        for group in groups if len(group) > 1 for r in group
    ]

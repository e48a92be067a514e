"""What conversations have in common from their first turn on, as a tree of shared beginnings."""

from __future__ import annotations

import hashlib
import uuid
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import ensure_checkpoint_dir

# Bytes of the digest that stands for a turn.
_DIGEST = 32
# Ids that are sorted and joined at once for the digest of a node's own conversations.
_ID_BLOCK = 1 << 16
# Most turns, over all conversations with one beginning, that are peeled inside one task.
TASK_TURNS = 200_000

_NODE = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_ENDED = f"path binary, sizes array<long>, depth int, {_NODE}"
_FIELDS = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_NO_IDS = hashlib.sha256(b"").hexdigest()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    Takes ``conv_id`` (an integer, one row each) and ``turns`` (an array of structs
    with ``role`` and ``text``; NULL and empty count as a conversation without
    turns); other columns are ignored. A NULL role or text is empty. Returns for each node:
    ``conv_id`` and ``parent_conv_id`` (the smallest id that begins with the node, and
    with its parent), ``depth``, ``n_convs`` (conversations that begin with it),
    ``n_children``, ``n_leaves`` (nodes under it, itself included, that nothing
    continues), ``saved_tokens`` (bytes of text under it that need no second
    computation when shared beginnings are computed once) and ``ends_sha256`` (digest
    of the comma-joined ids that end there). Conversations without an id count but are
    not listed. An empty table gives no rows.

    Peels the tree from its deepest turns: conversations that end at a depth join
    the nodes left over from below, then every node loses its last turn and equal
    ones merge into their parent, so each node is found and summed up once. Only
    digests of turns move. Down to the depth at which no beginning is shared by too
    many conversations, each group is peeled inside one task; above it, where a
    beginning can be common to a large share of all, Spark merges one depth at a time.
    """
    spark = conversations.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/prefix-trie-{uuid.uuid4().hex}"
    _ended(conversations).sortWithinPartitions("depth").write.parquet(f"{folder}/ended")
    ended = spark.read.parquet(f"{folder}/ended")
    floor = _task_floor(ended)

    start = _beginning(floor)
    deep = ended.where(F.col("depth") > floor).withColumn("start", start).repartition("start").sortWithinPartitions("start")
    deep.mapInArrow(_peeled(floor), f"parent_conv_id long, {_ENDED}").write.parquet(f"{folder}/deep")
    deep = spark.read.parquet(f"{folder}/deep")

    below, levels = deep.where(F.col("depth") == floor + 1), []
    for depth in range(floor, -1, -1):
        path = f"{folder}/depth-{depth}"
        _merged(ended.where(F.col("depth") == depth), below, depth).write.parquet(path)
        below = spark.read.parquet(path)
        levels.append(below)
    upper = levels[0]
    for level in levels[1:]:
        upper = upper.unionByName(level)

    open_ended = upper.unionByName(deep.where(F.col("depth") == floor + 1).drop("parent_conv_id"))
    parents = upper.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"))
    joined = open_ended.withColumn("parent", _beginning(F.col("depth") - 1)).join(parents, ["parent", "depth"], "left")
    columns = ["conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", *_FIELDS[1:]]
    return joined.select(*columns).unionByName(deep.where(F.col("depth") > floor + 1).select(*columns))


def _beginning(turns: Column | int) -> Column:
    """The first ``turns`` turns of a path of digests."""
    return F.substring("path", F.lit(1), F.greatest(F.lit(turns) if isinstance(turns, int) else turns, F.lit(0)) * _DIGEST)


def _ended(conversations: DataFrame) -> DataFrame:
    """One row per distinct whole conversation: equal ones merge, and their ids become a digest."""
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    digest = lambda t: F.sha2(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)).cast("binary"), 256)
    hashed = conversations.select(
        "conv_id",
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda t: F.octet_length(text(t)).cast("long")).alias("sizes"),
    )
    ids = F.sort_array(F.collect_list("conv_id"))
    blocks = hashed.groupBy("path", "sizes", F.floor(F.col("conv_id") / _ID_BLOCK).alias("block")).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"), F.array_join(ids.cast("array<string>"), ",").alias("ids")
    )
    ordered = blocks.repartition("path").sortWithinPartitions("path", "block")
    return ordered.select("path", "sizes", "conv_id", "n", "ids").mapInArrow(_whole, _ENDED)


def _rows(batches):
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows, names: list[str], types: list[pa.DataType], size: int = 2048):
    """Arrow batches of at most ``size`` rows."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)


_NAMES = ["path", "sizes", "depth", *_FIELDS]
_TYPES = [pa.binary(), pa.list_(pa.int64()), pa.int32(), *[pa.int64()] * 5, pa.string()]


def _whole(batches):
    """Joins the id blocks of equal conversations, one block at a time."""

    def merged():
        for path, blocks in groupby(_rows(batches), key=lambda row: row[0]):
            digest, listed, first, count = hashlib.sha256(), False, None, 0
            for _, sizes, conv_id, n, ids in blocks:
                if ids:
                    digest.update((("," if listed else "") + ids).encode())
                    listed = True
                first = conv_id if first is None else first
                count += n
            yield path, sizes, len(sizes), first, count, 0, 0, 0, digest.hexdigest()

    return _batches(merged(), _NAMES, _TYPES)


def _task_floor(ended: DataFrame) -> int:
    """Smallest power of two such that no beginning of that many turns has more turns than one task may hold."""
    deepest = ended.agg(F.max("depth")).first()[0] or 0
    floors = [1 << i for i in range(max(1, deepest).bit_length() + 1)]
    tried = ended.select("depth", "path", F.explode(F.array(*map(F.lit, floors))).alias("floor")).where("depth > floor")
    held = tried.groupBy("floor", F.xxhash64(_beginning(F.col("floor")))).agg(F.sum("depth").alias("turns"))
    crowded = {r["floor"] for r in held.groupBy("floor").agg(F.max("turns").alias("turns")).where(F.col("turns") > TASK_TURNS).collect()}
    return next(floor for floor in floors if floor not in crowded)


def _peeled(floor: int):
    """Peels groups of conversations with one beginning down to the depth just under ``floor``."""

    def nodes(batches):
        for _, group in groupby(_rows(batches), key=lambda row: row[-1]):
            yield from _peel([row[:-1] for row in group], floor)

    return lambda batches: _batches(nodes(batches), ["parent_conv_id", *_NAMES], [pa.int64(), *_TYPES])


def _peel(ended: list[tuple], floor: int):
    ended.sort(key=lambda row: row[2])
    below: list[list] = []
    for depth in range(ended[-1][2], floor - 1, -1):
        level: dict[bytes, list] = {}
        while depth > floor and ended and ended[-1][2] == depth:
            path, sizes, _, *node = ended.pop()
            level[path] = [sizes, *node]
        for path, child in below:
            parent = level.setdefault(path[:-_DIGEST], [child[0], None, 0, 0, 0, 0, _NO_IDS])
            parent[1] = min((i for i in (parent[1], child[1]) if i is not None), default=None)
            parent[2] += child[2]
            parent[3] += 1
            parent[4] += child[4]
            parent[5] += child[5]
        for path, child in below:
            open_end = depth == floor  # its parent is merged by Spark, which needs to know the path
            yield (
                None if open_end else level[path[:-_DIGEST]][1],
                path if open_end else None, child[0][:depth + 1] if open_end else None, depth + 1, *child[1:],
            )
        for node in level.values():
            node[4] = node[4] or 1
            node[5] += (node[2] - 1) * node[0][depth - 1]
        below = list(level.items())


def _merged(ended: DataFrame, below: DataFrame, depth: int) -> DataFrame:
    """Nodes of one depth: conversations that end there, and the parents of the nodes below."""
    shorter = below.select(
        _beginning(depth).alias("path"), F.slice("sizes", 1, depth).alias("sizes"), "conv_id", "n_convs",
        F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends_sha256"),
    )
    own = F.coalesce(F.get("sizes", F.lit(depth - 1)), F.lit(0)) if depth else F.lit(0)
    summed = ended.select("path", "sizes", *_FIELDS).unionByName(shorter).groupBy("path", "sizes").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.coalesce(F.max("ends_sha256"), F.lit(_NO_IDS)).alias("ends_sha256"),
    )
    return summed.select(
        "path", "sizes", F.lit(depth).alias("depth"), "conv_id", "n_convs", "n_children",
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * own).alias("saved_tokens"), "ends_sha256",
    )

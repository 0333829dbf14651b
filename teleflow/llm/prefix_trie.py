"""A trie of conversations: which openings conversations share, and what sharing them saves.

Every distinct sequence of first turns is a node. Conversations become
sequences of turn ids, which are dealt to shards in their sorted order, so that
those with a common opening lie side by side. Each shard sorts padded matrices
of its ids with numpy; a node starts where a column, or one before it, changes.
Nodes that reach over the edge of a shard are added up afterwards.

Long conversations do not widen the matrices of short ones: a matrix covers
``MATRIX_TURNS`` depths of the conversations that go so deep.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teleflow.llm.storage import stored
from teleflow.llm.words import ranges

#: Depths that one matrix covers.
MATRIX_TURNS = 16
#: Distinct turn sequences in one shard, about.
SHARD_SEQUENCES = 200_000
#: Conversation ids that are joined to text at once lie in a range of this width.
ID_RANGE = 1024

NODE_SCHEMA = ("depth int, opened int, parent_opened int, shared boolean, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
               "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string")
_NO_MEMBERS = hashlib.sha256(b"").hexdigest()


def turn_sequences(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns`` in order, each as ``id, size``.

    ``turns`` has ``conv_id, turn, role, text``. A null turn number comes first;
    rows with one number are ordered by role and text. A null role or text
    counts as empty. The id is a hash of role and text, so only equal turns get
    the same one (but for one in about 2**63 pairs), and the size is the text's
    number of UTF-8 bytes.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # Negative ids are free for padding.
    identity = F.shiftrightunsigned(F.xxhash64(F.length(role), role, text), 1)
    row = F.struct("turn", role.alias("role"), F.xxhash64(text).alias("tie"), identity.alias("id"), F.octet_length(text).cast("bigint").alias("size"))
    ordered = F.array_sort(F.collect_list(row))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["id"].alias("id"), t["size"].alias("size"))).alias("turns"))


def distinct_sequences(conversations: DataFrame) -> DataFrame:
    """Each distinct sequence once: ``ids, sizes``, the number and smallest id of
    its conversations, and the SHA-256 of all their ids, ascending and comma-joined.

    Ids are joined in ranges first, so a sequence with very many conversations is
    hashed from few rows, one after another.
    """
    parts = conversations.groupBy(F.col("turns.id").alias("ids"), F.floor(F.col("conv_id") / ID_RANGE).alias("part")).agg(
        F.first("turns.size").alias("sizes"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"),
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("members"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, digest = None, None
        for batch in batches:
            done = []
            for part in batch.to_pylist():
                if row and row["ids"] == part["ids"]:
                    row["n"] += part["n"]
                    digest.update(b",")
                else:
                    if row:
                        done.append(row | {"ends": digest.hexdigest()})
                    digest = hashlib.sha256()
                    row = {name: part[name] for name in ("ids", "sizes", "n", "least")}
                digest.update(part["members"].encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if row:
            yield pa.RecordBatch.from_pylist([row | {"ends": digest.hexdigest()}], schema)

    numbers = pa.list_(pa.int64())
    schema = pa.schema([("ids", numbers), ("sizes", numbers), ("n", pa.int64()), ("least", pa.int64()), ("ends", pa.string())])
    return (parts.repartition("ids").sortWithinPartitions("ids", "part")
            .mapInArrow(hashed, "ids array<bigint>, sizes array<bigint>, n bigint, least bigint, ends string"))


@dataclass
class Level:
    """The nodes of one depth in a shard, in order; ``parent`` is a place in the level above."""

    parent: np.ndarray
    size: np.ndarray
    n_convs: np.ndarray
    least: np.ndarray
    ends: np.ndarray


def levels(ids: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, n: np.ndarray, least: np.ndarray) -> list[Level]:
    """The nodes of distinct sequences, depth by depth from the root.

    ``ids`` and ``sizes`` hold the turns of all sequences one after another.
    ``ends`` has the row that a node ends, or -1.
    """
    firsts = np.cumsum(lengths) - lengths
    whole = np.flatnonzero(lengths == 0)
    found = [Level(np.zeros(1, np.int64), np.zeros(1, np.int64), n.sum(keepdims=True), least.min(keepdims=True),
                   whole if len(whole) else np.full(1, -1))]
    node = np.zeros(len(lengths), dtype=np.int64)
    for start in range(0, int(lengths.max(initial=0)), MATRIX_TURNS):
        rows = np.flatnonzero(lengths > start)
        width = np.minimum(lengths[rows] - start, MATRIX_TURNS)
        matrix = np.full((len(rows), int(width.max())), -1, dtype=np.int64)
        matrix[np.arange(matrix.shape[1]) < width[:, None]] = ids[ranges(firsts[rows] + start, width)]
        order = np.lexsort((*matrix.T[::-1], node[rows]))
        rows, matrix = rows[order], matrix[order]
        change = np.ones(matrix.shape, dtype=bool)
        change[1:] = matrix[1:] != matrix[:-1]
        change[1:, 0] |= node[rows[1:]] != node[rows[:-1]]
        change = np.logical_or.accumulate(change, axis=1)
        for column in range(matrix.shape[1]):
            here = matrix[:, column] >= 0
            opens = np.flatnonzero(change[here, column])
            members = rows[here]
            parent = node[members[opens]]
            node[members] = np.cumsum(change[here, column]) - 1
            last = lengths[members[opens]] == start + column + 1
            found.append(Level(parent, sizes[firsts[members[opens]] + start + column], np.add.reduceat(n[members], opens),
                               np.minimum.reduceat(least[members], opens), np.where(last, members[opens], -1)))
    return found


def add_up(values: np.ndarray, parent: np.ndarray, parents: int) -> np.ndarray:
    """Sum of the ``values`` of each parent's children, who stand side by side."""
    sums = np.zeros(parents, dtype=np.int64)
    opens = np.flatnonzero(np.diff(parent, prepend=-1))
    sums[parent[opens]] = np.add.reduceat(values, opens)
    return sums


def opening_shard(depth: int, place: int, common: list[int], within: list[int]) -> int:
    """The shard where the first node of this depth in shard ``place`` begins."""
    while common[place] >= depth:
        place -= 1
        if within[place] < depth:
            break
    return place


def shard_nodes(shard: pa.Table, place: int, common: list[int], within: list[int]) -> pa.Table:
    """All nodes of one shard (``NODE_SCHEMA``).

    ``common[i]`` is how many first turns the last sequence before shard ``i``
    shares with its first one (-1 at both ends), ``within[i]`` how many its first
    and last one share. A node up to depth ``common[i]`` goes on from the shard
    where it ``opened``. Its figures are parts then, which add up over the
    shards: only the opening shard counts the node itself.
    """
    turns = shard.column("ids").combine_chunks()
    lengths = np.diff(turns.offsets.to_numpy())
    sizes = shard.column("sizes").combine_chunks().flatten().to_numpy()
    found = levels(turns.flatten().to_numpy(), sizes, lengths.astype(np.int64), shard.column("n").to_numpy(), shard.column("least").to_numpy())
    before, after = common[place], common[place + 1]
    ends = np.array([*shard.column("ends").to_pylist(), None], dtype=object)
    out, below = [], None
    for depth in range(len(found) - 1, -1, -1):
        level = found[depth]
        count = len(level.parent)
        opened, shared, new = np.full(count, place), np.zeros(count, dtype=bool), np.ones(count, dtype=np.int64)
        if depth <= before:
            opened[0], shared[0], new[0] = opening_shard(depth, place, common, within), True, 0
        shared[-1] |= depth <= after
        saved = (level.n_convs - new) * level.size
        children, leaves = np.zeros(count, dtype=np.int64), np.zeros(count, dtype=np.int64)
        childless = np.ones(count, dtype=bool)
        if below:
            children, leaves, more = [add_up(values, found[depth + 1].parent, count) for values in below]
            saved = saved + more
            childless[found[depth + 1].parent] = False
        childless[-1] &= depth > after
        leaves[childless] = 1
        below = (new, leaves, saved)
        out.append((depth, level, opened, shared, children, leaves, saved))
    tables = []
    for at, (depth, level, opened, shared, children, leaves, saved) in enumerate(out):
        above = out[at + 1] if depth else None
        parent_shared = above[3][level.parent] if above else np.ones(1, dtype=bool)
        tables.append(pa.table({
            "depth": pa.array(np.full(len(opened), depth, dtype=np.int32)), "opened": pa.array(opened.astype(np.int32)),
            "parent_opened": pa.array((above[2][level.parent] if above else opened).astype(np.int32), mask=~parent_shared | (depth == 0)),
            "shared": pa.array(shared), "conv_id": pa.array(level.least),
            "parent_conv_id": pa.array(above[1].least[level.parent] if above else level.least, mask=parent_shared),
            "n_convs": pa.array(level.n_convs), "n_children": pa.array(children), "n_leaves": pa.array(leaves),
            "saved_tokens": pa.array(saved), "ends_sha256": pa.array(ends[level.ends], pa.string())}))
    return pa.concat_tables(tables)


def common_turns(one: str, other: str) -> Column:
    """How many first elements two arrays share."""
    same = F.zip_with(one, other, lambda a, b: F.coalesce(a == b, F.lit(False)))
    return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same)).cast("int")


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """All nodes of the trie of ``conversations`` (``conv_id, turns``, see :func:`turn_sequences`).

    Per node: its smallest conversation ``conv_id``, ``depth``, the parent's
    smallest conversation (null for the root), the number of conversations that
    start with it, its children, the childless nodes in its subtree,
    ``saved_tokens``: over the subtree, the bytes of each node's last text times
    the conversations that need not repeat it, and ``ends_sha256`` over the
    conversations that end there.

    Conversation ids must be distinct. Conversations without turns (``turns``
    empty) belong to the root only. A table without conversations has no nodes.
    """
    spark = conversations.sparkSession
    sequences = stored(distinct_sequences(conversations), "turn-sequences")
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-sequences.count() // SHARD_SEQUENCES))
    dealt = stored(sequences.repartitionByRange(shards, "ids").withColumn("shard", F.spark_partition_id()), "turn-shards")
    # One row per shard, and two numbers of each go through the driver.
    edges = dealt.groupBy("shard").agg(F.min("ids").alias("low"), F.max("ids").alias("high"))
    before = F.lag("high").over(Window.orderBy("shard"))
    marks = edges.withColumn("before", before).select(
        "shard", common_turns("before", "low").alias("common"), common_turns("low", "high").alias("within")).orderBy("shard").collect()
    places = {row["shard"]: place for place, row in enumerate(marks)}
    common, within = [-1, *[row["common"] for row in marks[1:]], -1], [row["within"] for row in marks]

    def nodes_of(key: tuple, shard: pa.Table) -> pa.Table:
        return shard_nodes(shard, places[key[0].as_py()], common, within)

    nodes = stored(dealt.groupBy("shard").applyInArrow(nodes_of, NODE_SCHEMA), "trie-nodes")
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    joined = (nodes.where("shared").groupBy("depth", "opened").agg(
        F.max("parent_opened").alias("parent_opened"), F.min("conv_id").alias("conv_id"),
        *[F.sum(name).alias(name) for name in sums], F.max("ends_sha256").alias("ends_sha256")))
    columns = ["depth", "parent_opened", "conv_id", *sums, "ends_sha256"]
    every = nodes.where("not shared").select(*columns, "parent_conv_id").union(
        joined.select(*columns, F.lit(None).cast("bigint").alias("parent_conv_id")))
    # Nodes at shard edges: at most one path of turns for each edge.
    parents = joined.select((F.col("depth") + 1).alias("depth"), F.col("opened").alias("parent_opened"), F.col("conv_id").alias("joined_parent"))
    return every.join(F.broadcast(parents), ["depth", "parent_opened"], "left").select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), F.coalesce("parent_conv_id", "joined_parent").alias("parent_conv_id"),
        *sums, F.coalesce("ends_sha256", F.lit(_NO_MEMBERS)).alias("ends_sha256"))

"""Groups of linked nodes, found without forming all pairs of a large group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teleflow.llm.bloom import passes_filter
from teleflow.llm.storage import stored

#: Rounds in which the nodes of a list are compared with one leader only.
LEADER_ROUNDS = 1


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected links ``a, b``;
    the component is its smallest node.

    Every node is tied to the smallest neighbour it knows of, in turns for its
    larger and its smaller neighbours, until nothing changes. That takes a
    number of rounds that grows with the logarithm of the number of nodes.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen, now = None, state(edges)
    while now != seen:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                            F.col("least").alias("b")).where("a <> b").distinct()
        edges = stored(small, "links")
        seen, now = now, state(edges)
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
        edges.select("b", "b").distinct())


def linked_groups(entries: DataFrame, nodes: DataFrame, compare: Callable[[DataFrame], Callable[[DataFrame], DataFrame]],
                  may_link: Column) -> DataFrame:
    """Components of the links between nodes that share a list.

    ``entries`` has a row ``entry, node, reach`` for every list a node is in;
    any two linked nodes must share one in which ``may_link`` holds, a condition
    on ``x_size, x_reach, y_size, y_reach``. ``nodes`` has ``node, size,
    weight``; size and reach mean what the caller wants. ``compare``
    gets the nodes that share a list with another (``node``) and returns a
    function that keeps the linked ones of pairs ``a, b``. Returns ``node,
    component`` for all nodes with links.

    In a few rounds the nodes of each list are compared with a leader, first
    the one of greatest weight, and lists whose nodes are all in one component
    are done. What is left over is compared pair by pair, across components
    only. So a large group of copies costs a few comparisons per copy, and no
    link that could join two components is missed.
    """
    lists = stored(entries.groupBy("entry").agg(F.min("node").alias("low"), F.max("node").alias("high"))
                   .where("low < high").select("entry"), "lists")
    passes = passes_filter(lists, "entry")
    shared = stored(entries.where(passes(F.col("entry"))).join(lists, "entry")
                    .groupBy("entry", "node").agg(F.max("reach").alias("reach"))
                    .join(nodes.select("node", "size", "weight"), "node"), "shared-lists")
    keep_linked = compare(shared.select("node").distinct())
    labelled, tested, links, found = shared.withColumn("component", F.col("node")), None, None, None
    for turn in range(LEADER_ROUNDS + 1):
        unsettled = labelled.groupBy("entry").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.max(F.struct(F.col("weight") if turn == 0 else F.lit(0), F.xxhash64("node", F.lit(turn)).alias("mixed"),
                           "node", "component", "size", "reach")).alias("leader")).where("low < high")
        facts = ["component", "size", "reach"]
        left = labelled.select("entry", F.col("node").alias("x"), *[F.col(name).alias(f"x_{name}") for name in facts])
        if turn < LEADER_ROUNDS:
            right = unsettled.select("entry", F.col("leader.node").alias("y"), *[F.col(f"leader.{name}").alias(f"y_{name}") for name in facts])
            across = F.col("x_component") != F.col("y_component")
        else:
            right = labelled.join(unsettled.select("entry"), "entry").select(
                "entry", F.col("node").alias("y"), *[F.col(name).alias(f"y_{name}") for name in facts])
            across = F.col("x_component") < F.col("y_component")
        pairs = (left.join(right, "entry").where(across & may_link)
                 .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        pairs = stored(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
        if pairs.isEmpty():
            if turn == LEADER_ROUNDS:
                break
            continue
        tested = pairs if tested is None else tested.union(pairs)
        new = stored(keep_linked(pairs).select("a", "b"), "links")
        if new.isEmpty():
            continue
        links = new if links is None else links.union(new)
        found = components(links)
        labelled = shared.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return found if found is not None else nodes.select("node", F.col("node").alias("component")).limit(0)

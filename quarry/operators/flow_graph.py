"""Weights of technologies in the graph of data flows, and the shortest ways through it."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.ids import with_dense_rank
from quarry.session import freeze

DAMPING = 0.85
#: Largest relative error of a weight.
TOLERANCE = 5e-4
#: Steps along the edges between two looks at what is still on its way.
STEPS = 4
#: Numbers in ``marks``, an array whose bits are the sources that have a way to a node.
WORDS = 8
ANY_MARK = "EXISTS(marks, m -> m <> 0)"


def flow_rank(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """PageRank of every technology: ``technology_id``, ``weight`` and ``incoming_edges``. Weights add up to 1.

    ``edges`` has ``source_technology_id`` and ``target_technology_id``; an edge known from several sources counts
    once. Every node starts with a weight of 1 and passes 0.85 of what it last got on to its targets, until what is
    still on its way cannot change any weight noticeably. Nodes without a target give to all nodes alike, which
    only scales the weights, so no step needs a sum over all nodes."""
    nodes = nodes.select("technology_id").distinct()
    edges = freeze(edges.select(F.col("source_technology_id").alias("node"), F.col("target_technology_id").alias("to")).distinct())
    shares = edges.join(edges.groupBy("node").agg((DAMPING / F.count("*")).alias("share")), "node")
    # Each node also hands its sum on to itself, so that a step is one join and one aggregation.
    routes = freeze(shares.unionByName(nodes.select(F.col("technology_id").alias("node"), F.col("technology_id").alias("to"), F.lit(None).cast("double").alias("share"))))
    state = freeze(nodes.select(F.col("technology_id").alias("node"), F.lit(1.0).alias("got"), F.lit(1.0).alias("weight")))
    # Of all that is on its way a share of at most 0.85 is passed on again, and no weight is below 1.
    while (state.agg(F.sum("got")).first()[0] or 0) * DAMPING / (1 - DAMPING) > TOLERANCE:
        for _ in range(STEPS):
            passed = F.col("got") * F.col("share")
            # Merged, since each broadcast of a step would stay in the driver until the job ends.
            state = state.join(routes.hint("merge"), "node").groupBy(F.col("to").alias("node")).agg(
                F.coalesce(F.sum(passed), F.lit(0.0)).alias("got"), F.sum(F.when(F.col("share").isNull(), F.col("weight")).otherwise(passed)).alias("weight"),
            )
        state = freeze(state)
    incoming = edges.groupBy(F.col("to").alias("node")).agg(F.count("*").alias("incoming_edges"))
    total = state.agg(F.sum("weight").alias("total"))
    return state.join(incoming, "node", "left").crossJoin(total).select(
        F.col("node").alias("technology_id"), (F.col("weight") / F.col("total")).alias("weight"), F.coalesce("incoming_edges", F.lit(0)).alias("incoming_edges"),
    )


def _union(marks: Callable[[int], Column]) -> Column:
    """All marks of a group, given the i-th number of a row."""
    return F.array(*(F.bit_or(marks(i)) for i in range(WORDS))).alias("marks")


def _marked(rows: DataFrame, node: str) -> DataFrame:
    """The sources with number ``n`` as marks at their ``node``, one row for each block of sources."""
    size = 64 * WORDS
    own = lambda i: F.expr(f"IF((n % {size}) DIV 64 = {i}, SHIFTLEFT(1L, CAST(n % 64 AS INT)), 0L)")
    return rows.groupBy(F.expr(f"n DIV {size}").alias("block"), F.col(node).alias("node")).agg(_union(own))


def _sources(marked: DataFrame) -> DataFrame:
    """A row for each marked source, with its number ``n``."""
    others = [c for c in marked.columns if c != "marks"]
    words = marked.select(*others, F.posexplode("marks").alias("_word", "_marks")).where("_marks <> 0")
    bits = words.select(*others, "_word", F.explode(F.expr("FILTER(SEQUENCE(0, 63), b -> SHIFTRIGHT(_marks, b) & 1 = 1)")).alias("_bit"))
    return bits.withColumn("n", (F.col("block") * WORDS + F.col("_word")) * 64 + F.col("_bit")).drop("block", "_word", "_bit")


def _both(marked: DataFrame, others: DataFrame, on: list[str]) -> DataFrame:
    """``marked`` without the marks that ``others`` has not."""
    joined = marked.join(others.select(*on, F.col("marks").alias("_marks")), on)
    return joined.withColumn("marks", F.zip_with("marks", "_marks", lambda a, b: a.bitwiseAND(b))).drop("_marks").where(ANY_MARK)


def _without(marked: DataFrame, others: DataFrame) -> DataFrame:
    """``marked`` without the marks that ``others`` has at the same node."""
    joined = marked.join(others.select("block", "node", F.col("marks").alias("_marks")), ["block", "node"], "left")
    return joined.select("block", "node", _left_over("_marks")).where(ANY_MARK)


def _left_over(others: str) -> Column:
    """``marks`` that the column ``others`` has not; it may be null."""
    return F.when(F.col(others).isNull(), F.col("marks")).otherwise(F.zip_with("marks", others, lambda a, b: a.bitwiseAND(F.bitwise_not(F.coalesce(b, F.lit(0)))))).alias("marks")


def shortest_paths(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """``hops`` and ``path`` of a shortest way along the edges for each distinct ``source_technology_id`` and ``target_technology_id``.

    ``path`` lists the technologies from source to target; without a way ``hops`` is null and ``path`` empty.
    All sources spread together, one edge a step. A source stops as soon as all its targets are reached. Sources are
    bits of a few numbers at each node, so that a step takes an edge once for hundreds of sources."""
    ends = ["source_technology_id", "target_technology_id"]
    marks = lambda i: F.col("marks")[i]
    pairs = freeze(pairs.select(F.col(ends[0]).alias("start"), F.col(ends[1]).alias("goal")).distinct())
    steps = freeze(edges.select(F.col(ends[0]).alias("node"), F.col(ends[1]).alias("to")).dropna().distinct())
    numbers = freeze(with_dense_rank(pairs.dropna().select("start").distinct(), [F.col("start").asc()], "n"))
    asked = pairs.dropna().join(numbers, "start")
    goals = freeze(_marked(asked, "goal"))
    # What each step reached for the first time.
    levels = [freeze(_marked(numbers, "start"))]
    while True:
        seen = reduce(DataFrame.union, levels).groupBy("block", "node").agg(_union(marks))
        front = _both(levels[-1], _without(goals, seen).groupBy("block").agg(_union(marks)), ["block"])
        reached = front.join(steps.hint("merge"), "node").groupBy("block", F.col("to").alias("node")).agg(_union(marks))
        reached = freeze(_without(reached, seen))
        if reached.isEmpty():
            break
        levels.append(reached)

    # From the last step back to the first, each path grows by the first node that its head can be reached from.
    earlier = Window.partitionBy("block", "node").orderBy("via").rowsBetween(Window.unboundedPreceding, -1)
    paths = None
    for hops, level in reversed(list(enumerate(levels))):
        begun = _sources(_both(level, goals, ["block", "node"])).select("n", F.col("node").alias("goal"), F.lit(hops).alias("hops"), F.array("node").alias("path"))
        paths = freeze(begun if paths is None else paths.unionByName(begun)).withColumn("head", F.col("path")[0])
        if hops:
            ways = levels[hops - 1].withColumnRenamed("node", "via").join(steps.select(F.col("node").alias("via"), F.col("to").alias("node")).hint("merge"), "via")
            ways = _both(ways, _marked(paths, "head"), ["block", "node"])
            taken = ways.withColumn("taken", F.array(*(F.bit_or(marks(i)).over(earlier) for i in range(WORDS))))
            chosen = _sources(taken.select("block", "node", "via", _left_over("taken")).where(ANY_MARK)).withColumnRenamed("node", "head")
            paths = paths.join(chosen, ["n", "head"]).select("n", "goal", "hops", F.array_prepend("path", F.col("via")).alias("path"))
    return pairs.join(paths.join(numbers, "n"), ["start", "goal"], "left").select(
        F.col("start").alias(ends[0]), F.col("goal").alias(ends[1]), "hops", F.coalesce("path", F.array().cast("array<string>")).alias("path"),
    )

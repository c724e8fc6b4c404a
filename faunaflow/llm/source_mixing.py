"""Mix sources to target weights under a token budget.

Sources form a tree: domain, language, source.  The budget runs down the tree by weight.  A
branch that holds less than its share gives the rest to its siblings; only what they cannot
take either goes to the branches above.  Each source then contributes whole epochs and the
beginning of one more, in an order drawn anew for every epoch from a seed.

Everything is built from Spark's own functions.  Only counts per source and per block of the
order are gathered; texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faunaflow.llm.common import stored
from faunaflow.operators.joins import broadcast_if_small

BLOCK_ROWS = 10_000  # rows whose running total is computed by one task, about


def count_words(text: Column) -> Column:
    """Tokens of a text, counted as its space-separated parts; empty and null texts have none."""
    blanks = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    return F.when(F.length(text) > 0, blanks + 1).otherwise(0).cast("long")


def _filled(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Share each parent's ``budget`` among its children by ``weight``, none above its ``room``.

    Children are full in the order of room per weight; the others share what is left.
    """
    group = Window.partitionBy(*parent)
    before = group.orderBy(F.col("room") / F.col("weight"), "node").rowsBetween(Window.unboundedPreceding, -1)
    full_before, weight_before = F.coalesce(F.sum("room").over(before), F.lit(0.0)), F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.col("room") / F.col("weight")
    nodes = nodes.withColumn("full", full_before + level * (F.sum("weight").over(group) - weight_before) <= F.col("budget") * (1 + 1e-12))
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(group), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(group)
    return nodes.withColumn("budget", F.when(F.col("full"), F.col("room")).otherwise(F.greatest(F.lit(0.0), left) * F.col("weight") / open_weight)).drop("full")


def budgets(sources: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float, epochs: float, alpha: float) -> DataFrame:
    """The tokens that each source contributes: ``sources`` with a ``budget``.

    ``sources`` has the columns ``levels`` and ``tokens``.  A value without a weight in
    ``weights[level]`` weighs its tokens to the power ``alpha``.
    """
    whole = sources
    for level, given in weights.items():
        # a branch keeps no room for values that get nothing
        none = [value for value, weight in given.items() if weight <= 0]
        sources = sources.where(~F.col(level).isin(none)) if none and level in levels else sources
    nodes = whole.groupBy().agg(F.lit(float(budget)).alias("budget"))
    for depth, level in enumerate(levels):
        path = list(levels[: depth + 1])
        sums = sources.groupBy(*path).agg(F.sum("tokens").cast("double").alias("held")).where("held > 0")
        given = F.create_map(*map(F.lit, chain.from_iterable(weights.get(level, {}).items()))) if weights.get(level) else None
        own = F.pow("held", F.lit(alpha))
        weight = F.coalesce(F.element_at(given, F.col(level)).cast("double"), own) if given is not None else own
        children = sums.select(*path, (F.col("held") * epochs).alias("room"), weight.alias("weight"), F.col(level).alias("node")).where("weight > 0")
        joined = children.join(nodes, path[:-1]) if depth else children.crossJoin(F.broadcast(nodes))  # one row: the whole budget
        nodes = _filled(joined, path[:-1]).select(*path, "budget")
    return whole.join(nodes, list(levels), "left").withColumn("budget", F.coalesce("budget", F.lit(0.0)))


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]] | None = None,
    share: float = 1.0,
    epochs: float = 2.0,
    alpha: float = 0.7,
    seed: int = 0,
) -> DataFrame:
    """Choose documents so that sources meet their target weights.

    ``levels`` names the levels of the tree from the top, each with the expression that gives
    a document's value there; null values form a branch of their own.  ``weights`` has
    weights of values by level.  The budget is ``share`` of all tokens; no document occurs
    in more than ``epochs`` epochs (rounded up).

    Returns each chosen row of ``docs`` as a struct ``row`` with its ``epoch``, from 0; a
    document chosen for several epochs occurs in several rows.  Documents without tokens
    come once, in epoch 0: they cost nothing.  In its last epoch a source stops before the
    first document that would exceed its budget.  Equal rows are chosen together.  Needs
    ``doc_id`` and ``text``; no rows give no rows.
    """
    names = list(levels)
    text = F.col("text").cast("string")
    path = [F.coalesce(levels[n].cast("string"), F.lit("")).alias(n) for n in names]
    identity = F.xxhash64("doc_id", text).alias("identity")
    sized = stored(docs.select(*path, identity, count_words(text).alias("tokens")), "source-tokens")
    sources = sized.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    total = sized.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    plan = budgets(sources, names, weights or {}, total * share, epochs, alpha)
    whole = F.floor(F.col("budget") / F.greatest("tokens", F.lit(1)) + 1e-9).cast("int")
    plan = stored(plan.withColumn("whole", whole).withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens")).drop("tokens", "budget"), "source-budgets")

    place = F.xxhash64(F.lit(seed), "whole", "identity")
    blocks = F.greatest(F.lit(1), F.ceil(F.col("rows") / BLOCK_ROWS))
    # blocks follow the order of places, so a running total over blocks finds the one where the budget ends
    block = F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * blocks).cast("long")
    drawn = sized.join(broadcast_if_small(plan), names).withColumn("place", place).withColumn("block", block)
    before = Window.partitionBy(*names).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = drawn.groupBy(*names, "block", "rest").agg(F.sum("tokens").alias("held"), F.max("place").alias("last"))
    sums = stored(sums.withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0))).where("before <= rest"), "block-tokens")
    within = Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    edge = sums.where("before + held > rest").select(*names, "block", "before")
    edge = drawn.join(broadcast_if_small(edge), [*names, "block"]).withColumn("so_far", F.col("before") + F.sum("tokens").over(within)).where("so_far <= rest")
    ends = sums.where("before + held <= rest").select(*names, "last").union(edge.select(*names, F.col("place").alias("last")))
    ends = ends.groupBy(*names).agg(F.max("last").alias("last"))
    ends = broadcast_if_small(plan.join(ends, names, "left").select(*names, "whole", "last"))

    rows = docs.select(F.struct("*").alias("row"), *path, identity, count_words(text).alias("tokens")).join(ends, names)
    times = F.when(F.col("tokens") == 0, 1).otherwise(F.col("whole") + F.coalesce((place <= F.col("last")).cast("int"), F.lit(0)))
    return rows.where(times > 0).select("row", F.explode(F.sequence(F.lit(0), times - 1)).alias("epoch"))

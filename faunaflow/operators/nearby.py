"""Distances between points of one group, by square cells instead of all pairs.

Points have coordinates ``x`` and ``y`` in metres and a unique ``key`` column.  Cells are
smaller than the distance asked for, so points that share a cell are known to be near
without comparing them, however crowded the cell is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.operators.joins import broadcast_if_small
from faunaflow.session import new_output_dir
from faunaflow.sinks import tables

FINE = 1.5  # a cell of 1/1.5 of a distance has a diagonal below that distance


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared output folder and read back."""
    return df.sparkSession.read.schema(df.schema).parquet(tables.overwrite(df, new_output_dir(df.sparkSession, name)))


def _cell(side: float) -> list[Column]:
    return [F.floor(F.col(c) / F.lit(side)).cast("long").alias(f"cell_{c}") for c in ("x", "y")]


def _around(reach: int) -> Column:
    """Every offset of up to ``reach`` cells in both directions."""
    steps = F.array(*(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in range(-reach, reach + 1) for dy in range(-reach, reach + 1)))
    return F.explode(steps).alias("step")


def isolated(points: DataFrame, group: Sequence[str], key: str, radius: float) -> DataFrame:
    """Points with no other point of their group within ``radius`` (bound included).

    Adds ``nearest_m``, the distance to the nearest other point of the group, NULL if there
    is none.  Only points alone in a small cell can be isolated.  They look for others in the
    cells around them; those that find none close enough look again in cells twice as wide.
    """
    points = _stored(points.select(*group, key, "x", "y"), "points")
    alone = points.groupBy(*group, *_cell(radius / FINE)).agg(F.count("*").alias("n"), F.min(F.struct(key, "x", "y")).alias("p")).where("n = 1")
    seeking = _stored(alone.select(*group, "p.*"), "seeking")
    width = points.agg(F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))).first()[0] or 0.0
    found, side = [], radius
    while True:
        near = [F.col(f"o_{c}") for c in "xy"]
        mine = seeking.select(*group, F.col(key).alias("me"), *(F.col(c).alias(f"o_{c}") for c in "xy"), *_cell(side), _around(1))
        mine = mine.withColumn("cell_x", F.col("cell_x") + F.col("step.dx")).withColumn("cell_y", F.col("cell_y") + F.col("step.dy")).drop("step")
        pairs = points.select("*", *_cell(side)).join(broadcast_if_small(mine), [*group, "cell_x", "cell_y"]).where(F.col(key) != F.col("me"))
        distance = F.sqrt((F.col("x") - near[0]) * (F.col("x") - near[0]) + (F.col("y") - near[1]) * (F.col("y") - near[1]))
        nearest = pairs.groupBy("me").agg(F.min(distance).alias("nearest_m"))
        looked = _stored(seeking.join(nearest.withColumnRenamed("me", key), key, "left").select(*seeking.columns, "nearest_m"), "nearest")
        # every point within ``side`` lies in the cells around, so a distance up to it is final
        final = F.lit(True) if side > width else F.coalesce(F.col("nearest_m") <= side, F.lit(False))
        found.append(looked.where(final & F.coalesce(F.col("nearest_m") > radius, F.lit(True))))
        seeking = looked.where(~final).drop("nearest_m")
        if side > width or seeking.isEmpty():
            break
        side *= 2
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def chained(points: DataFrame, group: Sequence[str], key: str, link: float) -> DataFrame:
    """Points with their ``site_id``: the smallest key that chains of steps of up to ``link`` metres reach.

    A small cell is one node, as all its points are linked.  Two cells are linked when two of
    their points are near enough; equal positions count once.
    """
    placed = _stored(points.select("*", *_cell(link / FINE)), "placed")
    cell = [*group, "cell_x", "cell_y"]
    cells = _stored(placed.groupBy(*cell).agg(F.min(key).alias("node")), "cells")
    spots = placed.select(*cell, "x", "y").distinct().join(cells, cell)
    # half of the directions: the others give the same pairs
    ahead = spots.select(*group, "cell_x", "cell_y", F.col("node").alias("a"), *(F.col(c).alias(f"o_{c}") for c in "xy"), _around(2)).where("step.dx > 0 or (step.dx = 0 and step.dy > 0)")
    ahead = ahead.withColumn("cell_x", F.col("cell_x") + F.col("step.dx")).withColumn("cell_y", F.col("cell_y") + F.col("step.dy")).drop("step")
    dx, dy = F.col("x") - F.col("o_x"), F.col("y") - F.col("o_y")
    links = spots.join(ahead, cell).where(F.sqrt(dx * dx + dy * dy) <= link).select("a", F.col("node").alias("b")).distinct()
    sites = smallest_reachable(links)
    named = cells.join(sites, "node", "left").select(*cell, F.coalesce("smallest", "node").alias("site_id"))
    return placed.join(named, cell).select(*points.columns, "site_id")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, smallest`` for every node of the undirected links ``a, b``: the smallest node connected to it.

    Each step hangs nodes below the smallest neighbour of their root and shortens the way to
    the root, so long chains take few steps.
    """
    links = _stored(links, "links")
    both = _stored(links.union(links.select("b", "a")), "both-ways")
    label = _stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("smallest")), "labels")
    while True:
        far = label.select(F.col("node").alias("b"), F.col("smallest").alias("other"))
        # the smallest label among the neighbours of all nodes that share a label
        offers = both.join(far, "b").groupBy(F.col("a").alias("node")).agg(F.min("other").alias("offer")).join(label, "node")
        lower = offers.groupBy("smallest").agg(F.min("offer").alias("offer")).where("offer < smallest")
        moved = label.join(lower, "smallest", "left").select("node", F.coalesce("offer", "smallest").alias("smallest"), F.col("offer").isNotNull().alias("moved"))
        up = moved.select(F.col("node").alias("smallest"), F.col("smallest").alias("next"))
        moved = _stored(moved.join(up, "smallest").select("node", F.col("next").alias("smallest"), "moved"), "labels")
        label = moved.select("node", "smallest")
        if moved.where("moved").isEmpty():
            return label

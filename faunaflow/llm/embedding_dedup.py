"""Near-duplicate embeddings: learned binary codes, Hamming tables, exact rerank.

A rotation is learned that turns vectors into balanced bits (iterative quantisation).  The
code is cut into substrings, one table for each; vectors whose substring agrees in any
table meet in a bucket and are compared there by their original values.  The substrings
lengthen with the number of vectors, so buckets stay small, and the number of tables
follows from the wanted recall.  Vectors that share a common direction lie at wider angles
once their mean is taken off; they get more tables, then shorter substrings.

Equal vectors are one node with a count.  Large buckets are compared block by block.  A
bucket returns link counts and a spanning set of links, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.llm.common import connected_components, lowest_linked, session_of, stored, whole_runs
from faunaflow.llm.topk_search import usable

SAMPLE_ROWS = 20_000  # vectors that the rotations are learned from; all vectors are encoded and compared
MISSED = 0.0005  # wanted share of missed links at the threshold
MOST_TABLES = 64  # where more would be needed, substrings are shortened instead
BUCKET_ROWS = 1024


def learn_rotation(vectors: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """A projection of centred vectors whose signs lose little: principal axes, then a fitted rotation."""
    _, _, axes = np.linalg.svd(vectors, full_matrices=False)
    projected = vectors @ axes.T
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((axes.shape[0],) * 2))
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.sign(projected @ rotation).T @ projected)
        rotation = (u @ v).T
    return axes.T @ rotation


def _layout(centred: np.ndarray, least: float, bits: int) -> tuple[int, int]:
    """Bits of a substring, at most ``bits``, and tables that miss few enough links at the threshold.

    Taking off the mean keeps the distance of two vectors but shortens them, which widens
    their angle; the expected misses are averaged over the lengths in the sample.
    """
    squares = np.maximum((centred * centred).sum(axis=1), 1e-12)
    same = 1 - np.arccos(np.clip(1 - (1 - least) / squares, -1, 1)) / math.pi
    for b in range(bits, 0, -1):
        for tables in range(1, MOST_TABLES + 1):
            if ((1 - same**b) ** tables).mean() <= MISSED:
                return b, tables
    return 0, 1  # one bucket for all


def _unit(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of unit length in double precision; shorter ones are padded with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def _codes(mean: np.ndarray, projection: np.ndarray, bits: int, tables: int):
    """Vectors to their substring in each table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(bits, dtype=np.int64)
        for b in batches:
            if len(b):
                signs = (_unit(b.column("embedding"), len(mean)) - mean) @ projection > 0
                parts = signs[:, : bits * tables].reshape(len(b), tables, bits) @ weights
                codes = pa.FixedSizeListArray.from_arrays(pa.array(parts.ravel()), tables).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*b.columns, codes], names=[*b.schema.names, "codes"])

    return run


def _compare(least: float, width: int):
    """Rows sorted by bucket to their links there: weighted counts, and links that span each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_runs(batches, "cell", BUCKET_ROWS):
            t = t.combine_chunks()
            cell, node, copies, table, own, other = (t.column(c).to_numpy() for c in ("cell", "node", "copies", "table", "own", "other"))
            vectors = _unit(t.column("embedding").chunk(0), width)
            codes = np.stack(t.column("codes").chunk(0).to_numpy(zero_copy_only=False))
            edges = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1, append=cell[-1] + 1 if len(cell) else 0))
            out = [(np.empty(0, np.int64),) * 3]
            for lo, hi in zip(edges[:-1], edges[1:]):
                linked = vectors[lo:hi] @ vectors[lo:hi].T >= least
                np.fill_diagonal(linked, False)
                # blocks: two rows of one block meet in several cells and count where the block meets itself
                mine = own[lo:hi]
                linked &= (mine[:, None] != mine[None, :]) | (other[lo] == own[lo]) & (mine == mine[0]).all()
                a, b = np.nonzero(linked)
                # a pair counts in the first table where its codes agree
                first = (codes[lo + a] == codes[lo + b]).argmax(axis=1) == table[lo]
                a, b = a[first], b[first]
                if len(a):
                    count = np.bincount(a, copies[lo + b], hi - lo).astype(np.int64)
                    root = lowest_linked(hi - lo, a, b)
                    at = np.flatnonzero(count)
                    out.append((node[lo + at], count[at], node[lo + root[at]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names=["node", "links", "root"])

    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Vectors of one label whose cosine is at least ``least``, and their groups.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array of floats) and ``label``; other
    columns are ignored.  Returns ``vec_id, n_links, component_id, kept``, one row per input
    row: the number of other rows linked directly, the smallest ``vec_id`` reachable by
    links, and whether that is the row's own.

    Every link returned is exact; of the links at the threshold about one in two thousand
    is missed, of closer ones fewer.  Vectors that are null, empty, all zero or hold null or
    non-finite components, and rows without a label or id, link with nothing.  A shorter
    vector counts as padded with zeros.  Repeated rows link with each other.
    """
    session_of(vectors)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("string").alias("label"))
    fit = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable() & F.exists("embedding", lambda x: x != 0)
    alone = rows.where(~F.coalesce(fit, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    rows = rows.where(fit)
    nodes = rows.groupBy("label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id")).withColumn("node", F.monotonically_increasing_id())
    nodes = stored(nodes, "vectors")
    n, width = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n:
        return alone
    share = max(1, n // SAMPLE_ROWS)
    sample = nodes.where(F.pmod(F.xxhash64("embedding"), F.lit(share)) == 0).select("embedding").limit(2 * SAMPLE_ROWS).toArrow()
    bits = min(48, max(8, math.ceil(math.log2(n))))
    known = _unit(sample.column("embedding").combine_chunks(), width) if len(sample) else np.zeros((1, width))
    mean = known.mean(axis=0)
    bits, tables = _layout(known - mean, least, bits)
    projections, seed = [], 0
    while not projections or sum(p.shape[1] for p in projections) < bits * tables:
        projections.append(learn_rotation(known - mean, seed))
        seed += 1
    schema = "node long, label string, copies long, embedding array<float>, codes array<long>"
    coded = stored(nodes.select("node", "label", "copies", F.col("embedding").cast("array<float>").alias("embedding")).mapInArrow(_codes(mean, np.hstack(projections), bits, tables), schema), "codes")
    placed = coded.select("node", F.posexplode("codes").alias("table", "code"), "label").select("node", "table", F.xxhash64("label", "table", "code").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("rows")).where("rows > 1")
    # a bucket of several blocks becomes one cell for every two blocks
    blocks = F.ceil(F.col("rows") * 2 / BUCKET_ROWS).cast("int")
    blocks = F.when(F.col("rows") > BUCKET_ROWS, blocks).otherwise(1)
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    cells = placed.join(shared, "bucket").select("node", "table", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    cells = cells.select("node", "table", "own", "other", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    found = cells.join(coded, "node").drop("label").repartition("cell").sortWithinPartitions("cell").mapInArrow(_compare(least, width), "node long, links long, root long")
    found = stored(found, "vector-links")
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.join(links, "node", "left").join(parts.withColumnRenamed("id", "node").withColumnRenamed("component_id", "part"), "node", "left")
    named = named.withColumn("part", F.coalesce("part", "node"))
    firsts = named.groupBy("part").agg(F.min("first_id").alias("component_id"))
    named = named.join(firsts, "part").select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = rows.join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    return out.union(alone)

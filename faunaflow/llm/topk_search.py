"""Exact top-k search by inner product over integer vectors.

Queries and candidates are packed into blocks.  A tile is one query block against one
candidate shard: a single matrix product, from which each query keeps its k best.  The
short lists are then merged in a tree, a fixed number of lists at a time, so no task ever
holds more than a few lists of a query.  Only packed blocks and short lists are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.llm.common import session_of, stored

QUERY_ROWS, SHARD_ROWS, FAN_IN = 1024, 4096, 16
LONG = 2**63 - 1
BLOCK = "rows long, width long, ids binary, vectors binary"


def usable(embedding: str = "embedding") -> Column:
    """True where a vector is present and all its components are finite numbers."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(F.col(embedding).isNotNull() & (F.size(embedding) > 0) & finite, F.lit(False))


def _pack(rows: int, scale: float):
    """Vectors to blocks of at most ``rows`` vectors of one length, as floor(scale * x)."""

    def block(width: int, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        data = [[len(ids)], [width], [ids.tobytes()], [vectors.tobytes()]]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(data, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))], names=["rows", "width", "ids", "vectors"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for b in batches:
            vectors = b.column("embedding")
            widths = np.diff(vectors.offsets.to_numpy())
            flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
            starts = np.cumsum(widths) - widths
            ids = b.column("vec_id").to_numpy()
            for w in np.unique(widths):
                at = np.flatnonzero(widths == w)
                part = held.setdefault(int(w), [np.empty(0, np.int64), np.empty((0, w))])
                part[0] = np.append(part[0], ids[at])
                part[1] = np.concatenate([part[1], flat[starts[at][:, None] + np.arange(w)]])
                while len(part[0]) >= rows:
                    yield block(int(w), part[0][:rows], part[1][:rows])
                    part[0], part[1] = part[0][rows:], part[1][rows:]
        for w, (ids, flat) in held.items():
            if len(ids):
                yield block(w, ids, flat)

    return run


def _products(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Integer inner products, exact; beyond the range of a long they stay at its ends."""
    most = np.abs(queries).max() * np.abs(shard).max() * queries.shape[1]
    if most < 2**53:
        return (queries @ shard.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    exact = whole(queries) @ whole(shard).T
    return np.clip(exact, -LONG - 1, LONG).astype(np.int64)


def _tiles(k: int):
    """Tiles to the k best candidates of each query; ties go to smaller ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for t in b.to_pylist():
                query_ids, ids = np.frombuffer(t["query_ids"], np.int64), np.frombuffer(t["ids"], np.int64)
                order = np.argsort(ids, kind="stable")
                shard = np.frombuffer(t["vectors"]).reshape(len(ids), -1)[order]
                ids = ids[order]
                out = []
                scores = _products(np.frombuffer(t["queries"]).reshape(len(query_ids), -1), shard)
                for q, score in zip(query_ids, scores):
                    score, own = (score, ids) if q not in ids else (score[ids != q], ids[ids != q])
                    if len(own) > k:
                        least = np.partition(score, len(score) - k)[len(score) - k]
                        above = np.flatnonzero(score > least)
                        best = np.append(above, np.flatnonzero(score == least)[: k - len(above)])
                        score, own = score[best], own[best]
                    out.append((np.full(len(own), q), own, score))
                columns = [np.concatenate(x) for x in zip(*out)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.full(len(columns[0]), t["shard"]))], names=["query_id", "vec_id", "score", "part"])

    return run


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10, scale: float = 1024.0) -> DataFrame:
    """The ``k`` candidates with the greatest inner product for each query, exactly.

    Both inputs have ``vec_id`` (long) and ``embedding`` (array of floats); other columns are
    ignored.  Components count as floor(scale * x).  Returns ``query_id, rank, vec_id,
    score``; ranks start at 1, ties go to the smaller ``vec_id``, a candidate with the
    query's own id is left out, and fewer candidates than ``k`` give all of them.

    Vectors that are null, empty or hold null or non-finite components, and rows without an
    id, take no part.  Vectors of different lengths never meet.  A repeated candidate row is
    ranked as often as it occurs; a repeated query id is one query, with the smallest of its
    vectors.
    """
    session_of(queries)
    packed = []
    for df, rows in ((queries, QUERY_ROWS), (candidates, SHARD_ROWS)):
        whole = df.where(F.col("vec_id").isNotNull() & usable()).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
        if df is queries:
            whole = whole.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        blocks = whole.mapInArrow(_pack(rows, scale), BLOCK).withColumn("block", F.monotonically_increasing_id())
        packed.append(stored(blocks, "vector-blocks"))
    left, right = packed
    left = left.select("width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.col("block").alias("query_block"))
    # one short row for each tile, dealt over all tasks, fetches its two blocks
    pairs = left.select("width", "query_block").join(right.select("width", F.col("block").alias("shard")), "width")
    tiles = pairs.join(left.drop("width"), "query_block").join(right.select(F.col("block").alias("shard"), "ids", "vectors"), "shard")
    best = tiles.mapInArrow(_tiles(k), "query_id long, vec_id long, score long, part long")
    parts = right.count()
    while True:
        last = parts <= FAN_IN
        node = F.lit(0).cast("long") if last else F.pmod(F.xxhash64("part"), F.lit(-(-parts // FAN_IN)))
        entry = F.struct(F.bitwise_not("score").alias("down"), "vec_id", "score")
        lists = best.groupBy("query_id", node.alias("part")).agg(F.slice(F.array_sort(F.collect_list(entry)), 1, k).alias("top"))
        if last:
            return lists.select("query_id", F.posexplode("top").alias("at", "hit")).select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")
        best = lists.select("query_id", "part", F.explode("top").alias("hit")).select("query_id", "hit.vec_id", "hit.score", "part")
        parts = -(-parts // FAN_IN)

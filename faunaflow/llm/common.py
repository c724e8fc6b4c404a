"""Helpers shared by the corpus operators: written intermediates, word hashes, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.session import new_output_dir

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"

MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# words end at the ASCII blanks: space, tab, line feed, vertical tab, form feed, carriage return
BLANK = np.zeros(256, bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the shared output folder and read back.

    This cuts the lineage: a lost executor repeats only the tasks that read the files.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, and of its inverse."""
    base = 0x9E3779B97F4A7C15
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(n, np.uint64(b))
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_POWER_CACHE: list[tuple[np.ndarray, np.ndarray]] = []


def word_hashes(data: np.ndarray, between: np.ndarray = BLANK, starts: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """64-bit hashes of the words in UTF-8 bytes, and the offsets where the words start.

    A-Z count as a-z; ``between`` marks the bytes that separate words.  All words are hashed
    at once: a running sum of byte values times powers of a base gives each word's polynomial
    by one subtraction.  ``starts`` adds the hashes of the words' first bytes, one array for
    each number of bytes; a shorter word gives its own hash there.
    """
    if not _POWER_CACHE or len(_POWER_CACHE[0][0]) < len(data):
        _POWER_CACHE[:] = [_powers(max(len(data), 1 << 19))]
    up, down = _POWER_CACHE[0]
    edges = np.flatnonzero(np.diff(between[data], prepend=True, append=True))
    start, end = edges[::2], edges[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[LOWER[data]] * up[: len(data)], out=total[1:])
    hashes = [mix((total[to] - total[start]) * down[start] + (to - start).astype(np.uint64)) for to in (end, *(np.minimum(end, start + n) for n in starts))]
    return hashes[0], start, *hashes[1:]


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words; a shorter text is one run; no words give none."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    out = np.full(n, np.uint64(size))
    for k in range(size):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n])
    return out


def texts_by_volume(texts: pa.Array, most: int = 1 << 18) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a column of texts into runs of rows of about ``most`` bytes (one row at least).

    Yields first row, last row (exclusive), the bytes with a line feed after each text, and
    the offset where each text starts.  Null counts as empty.
    """
    texts = texts.cast(pa.binary())
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
        rows = (t or b"" for t in texts.slice(first, last - first).to_pylist())
        joined = np.frombuffer(b"\n".join(rows) + b"\n", np.uint8)
        yield first, last, joined, np.append(0, ends[first : last - 1] - before)
        first = last


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph given as edges ``a``, ``b`` (longs).

    Returns ``id``, ``component_id`` (the smallest id of the component) for every id in an
    edge.  Each step hangs every node below its smallest neighbour, follows the links to
    their roots and keeps only edges between different roots, so the graph shrinks quickly.
    Nodes never meet in one task: a node with many edges only takes a minimum.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        roots = both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("root"))
        roots = stored(roots, "roots")
        while True:
            up = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
            jumped = stored(roots.join(up, "root").select("id", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "roots")
            roots = jumped.select("id", "root")
            if jumped.where("moved").isEmpty():
                break
        steps.append(roots)
        at_a, at_b = (roots.select(F.col("id").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab")
        edges = edges.join(at_a, "a").join(at_b, "b").where("root_a <> root_b")
        edges = stored(edges.select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct(), "edges")
    if not steps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    out = steps[0]
    for later in steps[1:]:
        up = later.select(F.col("id").alias("root"), F.col("root").alias("next"))
        out = out.join(up, "root", "left").select("id", F.coalesce("next", "root").alias("root"))
    return out.withColumnRenamed("root", "component_id")


def lowest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position connected to each of ``n`` positions by the links ``a``-``b``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def whole_runs(batches: Iterator[pa.RecordBatch], key: str, rows: int = 8192) -> Iterator[pa.Table]:
    """Sorted batches regrouped so that equal keys are never apart; about ``rows`` rows each."""
    held: list[pa.RecordBatch] = []
    for b in batches:
        held.append(b)
        if sum(map(len, held)) < rows:
            continue
        t = pa.Table.from_batches(held)
        keys = t.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield t.slice(0, cut)
            held = t.slice(cut).to_batches()
    if held and sum(map(len, held)):
        yield pa.Table.from_batches(held)


def session_of(df: DataFrame) -> SparkSession:
    """The session of ``df``, with this package importable by its Python workers.

    Rows go to the workers in batches of about ``BATCH_BYTES``, unless the session sets a size
    itself.  Spark's own limits let one batch of long texts grow much larger, and every task
    holds several copies of it outside the heap.
    """
    from faunaflow.session import ship_package

    spark = df.sparkSession
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    ship_package(spark)
    return spark

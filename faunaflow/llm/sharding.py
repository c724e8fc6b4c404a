"""Balanced shards by vector bin packing.

Documents with equal texts form a group and stay together.  A group weighs bytes, words
and rows; it goes to the shard where the dot product of its weight with the shard's
residual capacity is highest, largest groups first.  Bytes count most.

The packing runs in many cells side by side.  Every cell packs groups that are small
against its own share of the capacity, so each cell ends balanced and so does their sum.
Larger groups are packed first in fewer, larger cells, and what they take from each shard
is subtracted from the capacity of the later cells.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faunaflow.llm.common import session_of, stored

CELL_GROUPS = 16_000  # groups packed by one task, about
STEP = 32  # cells of one level for each cell of the level of larger groups
SMALL = 20  # groups of a level are at most this fraction of a shard's capacity in a cell
BLOCK_ROWS = 20_000  # rows numbered by one task, about
PARTS = 64  # a group larger than a shard is split into so many parts at most
WEIGHTS = ["bytes", "words", "docs"]
IMPORTANCE = np.array([8.0, 1.0, 1.0])  # of each weight in the dot product: sizes must come out equal first


def text_key() -> list[Column]:
    """Columns that tell texts apart: a hash, a checksum and the size."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return [F.xxhash64("text").alias("text_hash"), F.crc32(text).alias("text_crc32"), (F.octet_length(text) + 1).cast("long").alias("size")]


def _packer(shards: int, capacity: np.ndarray):
    """Place the groups of one cell; ``capacity``: what the cell may put into each shard."""

    def run(groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values(["share", "text_hash", "text_crc32", "size", "part"], ascending=False)
        weights = groups[WEIGHTS].to_numpy(np.float64) / capacity.sum(axis=0).clip(1e-9)
        left = capacity / capacity.sum(axis=0).clip(1e-9)
        placed = np.empty(len(weights), np.int32)
        for i, w in enumerate(weights):
            placed[i] = at = (left @ (w * IMPORTANCE)).argmax()
            left[at] -= w
        return groups.assign(shard=placed)

    return run


def pack(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes, and similar words and rows.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id,
    text_hash, text_crc32, size, shard, slot``, one row per input row.  ``size`` is the UTF-8 bytes of
    the text plus one; null texts have no bytes.  Slots number the rows of a shard from 0
    without gaps.

    Equal texts share a shard unless together they exceed a shard's equal part of the bytes,
    words or rows; then they are split by document.  Rows with a null ``doc_id`` are placed
    like others.  No rows give no rows.
    """
    session_of(docs)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    blanks = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    rows = docs.select("doc_id", *text_key(), (blanks + 1).cast("long").alias("words"), F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part"))
    rows = stored(rows, "document-sizes")
    key = ["text_hash", "text_crc32", "size"]
    parts = stored(rows.groupBy(*key, "part").agg(F.sum("size").alias("bytes"), F.sum("words").alias("words"), F.count("*").alias("docs")), "text-parts")
    total = np.array(parts.agg(*(F.sum(w) for w in WEIGHTS)).first(), float)
    if np.isnan(total).any():
        return rows.select("doc_id", "text_hash", "text_crc32", "size", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    share = F.greatest(*(F.sum(w) / F.lit(float(t)) for w, t in zip(WEIGHTS, total)))
    split = parts.groupBy(*key).agg(share.alias("share")).where(F.col("share") > 1 / shards).select(*key, F.lit(True).alias("split"))
    unit = F.when(F.col("split"), F.col("part")).otherwise(-1).alias("part")
    items = parts.join(split, key, "left").groupBy(*key, unit).agg(*(F.sum(w).alias(w) for w in WEIGHTS), share.alias("share"))
    count = parts.select(*key).distinct().count()
    most, levels = -(-count // CELL_GROUPS), [1]
    while levels[-1] < most:
        levels.append(min(levels[-1] * STEP, most))
    fits = F.lit(1 / (SMALL * shards)) / F.col("share")
    level = F.lit(0)
    for k, cells in enumerate(levels):
        level = F.when(fits >= cells, k).otherwise(level)
    items = stored(items.withColumn("level", level), "packing-items")
    used = np.zeros((shards, len(WEIGHTS)))
    placed = None
    for k, cells in enumerate(levels):
        mine = items.where(F.col("level") == k)
        added = np.array(mine.agg(*(F.coalesce(F.sum(w), F.lit(0)) for w in WEIGHTS)).first(), float)
        # each shard's equal part of all groups so far, less what it holds
        capacity = ((used.sum(axis=0) + added) / shards - used) / cells
        cell = F.pmod(F.xxhash64(*key, "part"), F.lit(cells)).alias("cell")
        schema = mine.select("*", cell, F.lit(0).alias("shard")).schema
        done = stored(mine.select("*", cell).groupBy("cell").applyInPandas(_packer(shards, capacity), schema), "packed")
        for row in done.groupBy("shard").agg(*(F.sum(w) for w in WEIGHTS)).collect():
            used[row[0]] += np.array(row[1:], float)
        done = done.select(*key, "part", "shard")
        placed = done if placed is None else placed.union(done)
    whole, pieces = placed.where("part < 0").drop("part"), placed.where("part >= 0").withColumnRenamed("shard", "piece_shard")
    out = rows.join(whole, key, "left").join(pieces, [*key, "part"], "left")
    out = out.select("doc_id", *key, F.coalesce("shard", "piece_shard").alias("shard"))
    return _numbered(stored(out, "sharded"))


def _numbered(rows: DataFrame) -> DataFrame:
    """Give the rows of each shard the slots 0, 1, ... : blocks are numbered apart, then joined up."""
    blocks = -(-rows.count() // BLOCK_ROWS)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(max(1, blocks))))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "block").agg(F.count("*").alias("n")).select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_hash", "text_crc32"))
    numbered = rows.withColumn("at", within).join(starts, ["shard", "block"])
    return numbered.select("doc_id", "text_hash", "text_crc32", "size", "shard", (F.col("start") + F.col("at") - 1).cast("long").alias("slot"))


def write_shards(docs: DataFrame, packed: DataFrame, path: str) -> None:
    """Write the documents below ``path``, one folder per shard, each file sorted by slot."""
    key = ["doc_id", "text_hash", "text_crc32", "size"]
    where = packed.select(*key, "shard", "slot").dropDuplicates([*key])
    at = docs.select("*", *text_key())
    same = [at[c].eqNullSafe(where[c]) for c in key]
    rows = at.join(where, same).select(*(at[c] for c in docs.columns), "shard", "slot")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)

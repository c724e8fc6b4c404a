"""Ordered scans within groups that stay bounded when one group is huge.

A window partitioned by a group key sends the whole group to one task, so a
download chain holding a third of all requests would be sorted by a single
core.  These operators cut every group into contiguous blocks instead: a range
repartition on (group, order) samples the data and splits large groups across
partitions, and the partition number becomes the block.  The ordered scan then
runs per (group, block), each block being one partition's share at most, and
a second, tiny pass over one summary row per block stitches neighbouring blocks
together.  Results are exact; only the work split changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"


def _n_blocks(df: DataFrame, n_blocks: int | None) -> int:
    if n_blocks:
        return n_blocks
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def ordered_blocks(df: DataFrame, keys: Sequence[str], order: Sequence[str], n_blocks: int | None = None) -> DataFrame:
    """``df`` range-partitioned on (keys, order) with the partition number as column ``_blk``.

    Each block holds a contiguous run of one group's rows in (order), and block
    numbers grow with the order, so within a group the blocks can be visited
    in sequence.  ``order`` should make rows unique within a group.
    """
    n = _n_blocks(df, n_blocks)
    ranged = df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys], *order)
    return ranged.withColumn(BLOCK, F.spark_partition_id())


def integer_gaps(
    df: DataFrame, keys: Sequence[str], value: str, n_blocks: int | None = None
) -> DataFrame:
    """Runs of integers missing between consecutive present values of ``value`` in each group.

    Returns keys, gap_start, gap_end (inclusive).  Values below a group's
    smallest or above its largest value are not gaps; NULL values are ignored.
    """
    present = df.select(*keys, value).where(F.col(value).isNotNull()).distinct()
    blocks = ordered_blocks(present, keys, [value], n_blocks)
    in_block = Window.partitionBy(*keys, BLOCK).orderBy(value)
    # gaps between neighbours of one block
    with_next = blocks.select(*keys, value, F.lead(value).over(in_block).alias("_next"))
    inner = with_next.where(F.col("_next") > F.col(value) + 1).select(
        *keys, (F.col(value) + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end")
    )
    # gaps between the last value of a block and the first of the next block of the same group
    summary = blocks.groupBy(*keys, BLOCK).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    next_lo = F.lead("_lo").over(Window.partitionBy(*keys).orderBy(BLOCK))
    across = (
        summary.select(*keys, "_hi", next_lo.alias("_next_lo"))
        .where(F.col("_next_lo") > F.col("_hi") + 1)
        .select(*keys, (F.col("_hi") + 1).alias("gap_start"), (F.col("_next_lo") - 1).alias("gap_end"))
    )
    return inner.unionByName(across)


def longest_run(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], flag: Column, n_blocks: int | None = None
) -> DataFrame:
    """Length of the longest run of consecutive rows with ``flag`` true, per group, in (order).

    Returns keys and ``longest_run`` (bigint, 0 when the flag is never true).
    A NULL flag counts as false.
    """
    staged = df.select(*keys, *order, F.coalesce(flag, F.lit(False)).alias("_f"))
    blocks = ordered_blocks(staged, keys, order, n_blocks)
    in_block = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    upto = in_block.rowsBetween(Window.unboundedPreceding, 0)
    rn = F.row_number().over(in_block)
    ranked = blocks.select(*keys, *order, BLOCK, "_f", rn.alias("_rn"))
    # position of the last false row so far within the block (0: none yet)
    last_false = F.coalesce(F.max(F.when(~F.col("_f"), F.col("_rn"))).over(upto), F.lit(0))
    streaks = ranked.withColumn("_streak", F.col("_rn") - last_false)
    per_block = streaks.groupBy(*keys, BLOCK).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("_streak").alias("_inner"),
        F.min(F.when(~F.col("_f"), F.col("_rn"))).alias("_first_false"),
        F.max(F.when(~F.col("_f"), F.col("_rn"))).alias("_last_false"),
    )
    # a run can enter a block from the blocks before it: the rows since the last false row before the block
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    placed = per_block.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    placed = placed.withColumn(
        "_prev_false", F.coalesce(F.max(F.col("_start") + F.col("_last_false")).over(before), F.lit(0))
    )
    carry = F.col("_start") - F.col("_prev_false")
    prefix = F.coalesce(F.col("_first_false") - 1, F.col("_n"))
    best = F.greatest(F.col("_inner"), carry + prefix)
    return placed.groupBy(*keys).agg(F.max(best).cast("bigint").alias("longest_run"))

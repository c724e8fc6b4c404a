"""Table writers: overwrite, append with schema evolution, partitioned landing, layouts.

Tables are Parquet folders.  Every writer returns the path it wrote so callers
can read the stored table back (which also cuts the lineage of long plans).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Full refresh: replace whatever the table held (an empty frame gives an empty table)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def overwrite_all(frames: Mapping[str, DataFrame], paths: Mapping[str, str], max_parallel: int = 4) -> dict[str, str]:
    """Overwrite several independent tables, submitting their Spark jobs concurrently.

    Small tables finish in a few tasks each; run one after the other they would
    leave most executors idle between jobs.  Returns name -> path; the first
    failure is raised once all writes have ended.
    """
    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        futures = {name: pool.submit(overwrite, df, paths[name]) for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], compression: str = "zstd") -> str:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Schema of a stored table (all files merged), or None when there is no table yet."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as exc:  # no table at that path yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def append_evolving(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Append by column name, adding unseen columns and keeping stored types.

    Columns already stored are cast to their stored type; new columns are
    appended as new nullable columns (NULL in earlier rows once read with
    schema merging); stored columns missing from the batch are NULL in it.
    """
    stored = stored_schema(spark, path)
    if stored is None:
        df.write.mode("overwrite").parquet(path)
        return path
    stored_types = {f.name: f.dataType for f in stored.fields}
    cols = []
    for name in stored.fieldNames():
        if name in df.columns:
            cols.append(F.col(name).cast(stored_types[name]).alias(name))
        else:
            cols.append(F.lit(None).cast(stored_types[name]).alias(name))
    cols += [F.col(c) for c in df.columns if c not in stored_types]
    df.select(*cols).write.mode("append").parquet(path)
    return path


def read_evolved(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by successive evolving appends."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def clustered(
    df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str], bloom_columns: Sequence[str] = (),
    row_group_bytes: int | None = None,
) -> str:
    """Write partitioned by ``partition_by``, each file's rows ordered by ``sort_by``.

    Rows are range-partitioned on (partition columns, sort columns) so each
    task writes few partitions with tight min/max statistics per file, which
    lets Parquet skip row groups for equality and range predicates.  The ranges
    are chosen from a first pass over the rows, which are kept for the second.
    """
    keys = [*partition_by, *sort_by]
    rows = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        w = rows.repartitionByRange(*[F.col(k) for k in keys]).sortWithinPartitions(*keys).write.mode("overwrite")
        for c in bloom_columns:
            w = w.option(f"parquet.bloom.filter.enabled#{c}", "true")
        if row_group_bytes:
            w = w.option("parquet.block.size", row_group_bytes)
        w.partitionBy(*partition_by).parquet(path)
    finally:
        rows.unpersist()
    return path

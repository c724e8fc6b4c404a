"""Write loaded tables into a relational database schema over JDBC.

Each task writes its partition in batched inserts inside one transaction
(Spark's JDBC writer commits per partition), so a failed task leaves nothing
half-written from that partition and Spark retries it.  Point structs are
written as EWKT text (``SRID=2154;POINT(x y)``) that spatial databases cast to
geometry.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ewkt(point: Column) -> Column:
    """SRID-tagged WKT text of a (x, y, srid) point struct; NULL for a NULL point."""
    return F.when(
        point.isNotNull(),
        F.format_string("SRID=%d;POINT(%.3f %.3f)", point["srid"], point["x"], point["y"]),
    )


def for_jdbc(df: DataFrame) -> DataFrame:
    """Replace point structs by EWKT text; other columns map to JDBC types directly."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType) and {"x", "y", "srid"} <= set(f.dataType.fieldNames()):
            cols.append(ewkt(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    properties: Mapping[str, str] | None = None,
    batchsize: int = 10000,
    num_partitions: int | None = None,
) -> None:
    """Write one table (``schema.table``) with batched inserts, one transaction per task.

    ``num_partitions`` bounds the number of concurrent connections.
    """
    out = for_jdbc(df)
    if num_partitions:
        out = out.coalesce(num_partitions)
    w = (
        out.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batchsize))
        .option("isolationLevel", "READ_COMMITTED")
    )
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()


def write_tables(tables: Mapping[str, DataFrame], url: str, schema: str, **kwargs) -> None:
    """Write several loaded tables into one database schema (``schema.name``)."""
    for name, df in tables.items():
        write_table(df, url, f"{schema}.{name}", **kwargs)

"""Landed API pages: reading, snapshot choice, one copy per chain page, range scans.

A landed page row has: page_id, snapshot, table_name, key_id, page_no,
file_name, fetched_at, content_encoding, body.  A *chain page* is
(snapshot, table_name, key_id, page_no); a restarted download can land the same
chain page twice, with a later fetched_at and a new page_id.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHAIN = ("snapshot", "table_name", "key_id", "page_no")
PAGE_COLUMNS = ("page_id", "snapshot", "table_name", "key_id", "page_no", "file_name", "fetched_at", "body")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed pages table."""
    return read_table(spark, data_dir, "api_pages")


def snapshots(pages: DataFrame) -> tuple[str, str | None]:
    """(latest, previous) download dates present in the pages.

    Only the distinct snapshot values reach the driver (a handful per table),
    so the later filters are literals that Parquet can push down.
    """
    rows = pages.select("snapshot").distinct().orderBy(F.col("snapshot").desc()).limit(2).collect()
    if not rows:
        raise ValueError("no landed pages")
    latest = rows[0][0]
    previous = rows[1][0] if len(rows) > 1 else None
    return latest, previous


def select_pages(
    pages: DataFrame,
    snapshot: str | None = None,
    tables: Iterable[str] | None = None,
    exclude: Iterable[str] | None = None,
) -> DataFrame:
    """Pages of one snapshot and some remote tables (filters reach the scan)."""
    out = pages
    if snapshot is not None:
        out = out.where(F.col("snapshot") == F.lit(snapshot))
    if tables is not None:
        out = out.where(F.col("table_name").isin(list(tables)))
    if exclude is not None:
        out = out.where(~F.col("table_name").isin(list(exclude)))
    return out


# Largest number of page ids shipped to every task as a broadcast anti-join side
# (about 30 MB of hashed longs); beyond it the anti-join is shuffled.
BROADCAST_IDS_CONF = "faunaflow.broadcast.maxIds"
DEFAULT_BROADCAST_IDS = 1_000_000


def extra_copies(pages: DataFrame, keep: str = "last") -> DataFrame:
    """page_id of every landed copy of a chain page other than the one to keep.

    ``keep='last'``: greatest fetched_at, then greatest page_id (the copy of a
    restarted run).  ``keep='first'``: smallest fetched_at, then smallest page_id.
    Ranked on the narrow page metadata only; a chain page has as many rows as
    it has copies, so no group is large.
    """
    desc = keep == "last"
    order = [F.col(c).desc() if desc else F.col(c).asc() for c in ("fetched_at", "page_id")]
    rank = F.row_number().over(Window.partitionBy(*CHAIN).orderBy(*order))
    meta = pages.select("page_id", *CHAIN, "fetched_at")
    return meta.select("page_id", rank.alias("_copy")).where(F.col("_copy") > 1).select("page_id")


def one_copy_per_chain_page(pages: DataFrame, keep: str = "last") -> DataFrame:
    """Keep one landed copy of each chain page (see ``extra_copies`` for which).

    Only restarted downloads land a chain page twice, so the copies to drop
    are few.  They are counted first; when their number is within
    ``faunaflow.broadcast.maxIds`` they are broadcast and the page bodies are
    filtered where they are scanned, without a shuffle.  A larger list is
    removed with a shuffled anti-join.
    """
    extra = extra_copies(pages, keep)
    return drop_pages(pages, extra, extra.count())


def drop_pages(pages: DataFrame, page_ids: DataFrame, n_ids: int) -> DataFrame:
    """``pages`` without the ``page_ids`` (a one-column frame of ``n_ids`` rows, counted by the caller)."""
    if n_ids == 0:
        return pages
    limit = int(pages.sparkSession.conf.get(BROADCAST_IDS_CONF, str(DEFAULT_BROADCAST_IDS)))
    side = F.broadcast(page_ids) if n_ids <= limit else page_ids
    return pages.join(side, "page_id", "left_anti")


# Number of partitions that pages are dealt to before decoding; unset, they are decoded as scanned.
PARTITIONS_CONF = "faunaflow.pages.partitions"


def spread_for_parsing(pages: DataFrame) -> DataFrame:
    """Deal pages to ``faunaflow.pages.partitions`` tasks when the session sets it.

    Decoding JSON is the costly part of every load and runs where the pages are.  The setting
    helps with files of few, large row groups; it shuffles the page bodies.
    """
    n = pages.sparkSession.conf.get(PARTITIONS_CONF, None)
    return pages.repartition(int(n), "page_id") if n else pages


def page_range(pages: DataFrame, snapshot: str, table_name: str, min_page: int = 1, max_page: int | None = None) -> DataFrame:
    """Landed pages of one table whose page number lies in [min_page, max_page).

    Every landed copy is kept; missing numbers are simply absent.  With
    ``max_page=None`` there is no upper bound.
    """
    cond = (F.col("snapshot") == snapshot) & (F.col("table_name") == table_name) & (F.col("page_no") >= min_page)
    if max_page is not None:
        cond = cond & (F.col("page_no") < max_page)
    return pages.where(cond).select("page_id", "table_name", "key_id", "page_no", "file_name", "body")

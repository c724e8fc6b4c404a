"""Sightings across downloads: current version per id, snapshot comparison, upsert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.functions.timeparts import instant
from faunaflow.plans.inputs import Warehouse
from faunaflow.session import new_output_dir
from faunaflow.sinks import tables


VERSION_MEMBERS = ("id_sighting", "update_date", "insert_date")
COMPARED = (*VERSION_MEMBERS, "count", "comment")


def _keyed(w: Warehouse, snapshot: str | None) -> DataFrame:
    """Merged sightings of a snapshot keyed by id_sighting text (rows without it dropped)."""
    m = F.col("m")
    s = w.sightings(snapshot=snapshot, members=COMPARED).select(
        m["id_sighting"].alias("id"),
        m["count"].alias("count"),
        instant(m["update_date"]).alias("update_date"),
        instant(m["insert_date"]).alias("insert_date"),
        m["comment"].alias("comment"),
        F.col("id_species"),
    )
    return s.where(F.col("id").isNotNull())


def current_rows(w: Warehouse, snapshot: str | None) -> DataFrame:
    """One row per id: greatest update_date (NULL lowest), then insert_date, then count text.

    An aggregation (max_by) rather than a window, so an id repeated many times
    is combined map-side.
    """
    rows = _keyed(w, snapshot)
    pick = F.max_by(
        F.struct("count", "update_date", "insert_date", "comment", "id_species"),
        F.struct("update_date", "insert_date", "count"),
    )
    return rows.groupBy("id").agg(pick.alias("r")).select("id", "r.*")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sighting id classified as added, removed, changed or unchanged between two downloads."""
    w = Warehouse(spark, data_dir)
    old = current_rows(w, w.previous or "").alias("o")
    new = current_rows(w, w.latest).alias("n")
    j = old.join(new, F.col("o.id") == F.col("n.id"), "full_outer")
    same = F.lit(True)
    for c in ("count", "update_date", "comment", "id_species"):
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    change = (
        F.when(F.col("o.id").isNull(), F.lit("added"))
        .when(F.col("n.id").isNull(), F.lit("removed"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return j.select(F.coalesce("o.id", "n.id").try_cast("bigint").alias("id_sighting"), change.alias("change"))


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Merge by key: source rows replace or add; target rows with keys absent from source stay.

    Idempotent: merging the same source again gives the same rows.
    """
    kept = target.join(source.select(key), key, "left_anti")
    return source.unionByName(kept)


def observations_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the previous download's sightings, merge the latest into them by id, return the table."""
    w = Warehouse(spark, data_dir)

    def shaped(df: DataFrame, origin: str) -> DataFrame:
        return df.select(
            F.col("id").try_cast("bigint").alias("id_sighting"),
            F.col("count").try_cast("int").alias("count"),
            "update_date",
            F.lit(origin).alias("origin"),
        )

    root = new_output_dir(spark, "observations_upsert")
    target_path = tables.overwrite(shaped(current_rows(w, w.previous or ""), "previous"), f"{root}/v1")
    source = shaped(current_rows(w, w.latest), "latest")
    merged_path = tables.overwrite(upsert(spark.read.parquet(target_path), source, "id_sighting"), f"{root}/v2")
    return spark.read.parquet(merged_path)


def latest_versions(sightings: DataFrame, **columns: Column) -> DataFrame:
    """``id_sighting``, the given columns of its current row, and ``n_copies``.

    The current row has the greatest update_date, insert_date and page_id, then the smallest
    position.  Sightings without an integer id are left out.
    """
    m = F.col("m")
    rows = sightings.select(
        m["id_sighting"].try_cast("bigint").alias("id_sighting"),
        F.struct(
            instant(m["update_date"]), instant(m["insert_date"]), "page_id", ~F.col("in_form"), -F.col("form_pos"), -F.col("pos")
        ).alias("rank"),
        F.struct(*(c.alias(name) for name, c in columns.items())).alias("r"),
    )
    current = rows.where("id_sighting is not null").groupBy("id_sighting").agg(F.max_by("r", "rank").alias("r"), F.count("*").alias("n_copies"))
    return current.select("id_sighting", "r.*", "n_copies")


def sighting_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per sighting id of the latest download, with its number of copies."""
    m = F.col("m")
    return latest_versions(
        Warehouse(spark, data_dir).sightings(members=(*VERSION_MEMBERS, "count")),
        page_id=F.col("page_id"),
        count=m["count"].try_cast("int"),
        update_date=instant(m["update_date"]),
    )

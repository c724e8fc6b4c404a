"""A lasting warehouse: ten named tables and four stored views that any session can query.

A load writes its tables to a new folder first.  Only when all are complete do the names
move to them, so a failed load leaves the earlier warehouse as it was.  Files of earlier
loads stay until their owner removes them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow import spec
from faunaflow.operators.views import SIMPLE_COLUMNS
from faunaflow.plans import refresh
from faunaflow.plans.inputs import Warehouse
from faunaflow.session import new_output_dir
from faunaflow.sinks import tables
from faunaflow.sources import pages as P

DATABASE = "wildlife"
TABLES = (*spec.DIMENSION_TABLES, spec.OBSERVATIONS)

_SIMPLE = {"x": "coord_lon_l93 AS x", "y": "coord_lat_l93 AS y"}

# Stored views over the named tables; an id that several rows share matches no observation.
VIEWS = {
    "v_species": "SELECT try_cast(id AS bigint) AS species_id, french_name, latin_name FROM {db}.species",
    "v_places": """
        SELECT try_cast(p.id AS bigint) AS places_id, p.name AS places_name, m.name AS municipality, m.insee, t.name AS county
        FROM {db}.places p
        JOIN {db}.local_admin_units m ON try_cast(p.id_commune AS bigint) = try_cast(m.id AS bigint)
        JOIN {db}.territorial_units t ON try_cast(m.id_canton AS bigint) = try_cast(t.id AS bigint)""",
    "v_observations": """
        SELECT o.*, s.species_id, s.french_name, s.latin_name, p.places_id, p.places_name, p.municipality, p.insee, p.county
        FROM {db}.observations o
        LEFT JOIN (SELECT species_id, max(french_name) AS french_name, max(latin_name) AS latin_name
                   FROM {db}.v_species GROUP BY species_id HAVING count(*) = 1) s ON o.id_species = s.species_id
        LEFT JOIN (SELECT places_id, max(places_name) AS places_name, max(municipality) AS municipality, max(insee) AS insee, max(county) AS county
                   FROM {db}.v_places GROUP BY places_id HAVING count(*) = 1) p ON o.id_place = p.places_id""",
    "v_observations_simple": f"SELECT {', '.join(_SIMPLE.get(c, f'`{c}`') for c in SIMPLE_COLUMNS)} FROM {{db}}.v_observations",
}


def _locations(spark: SparkSession, database: str) -> dict[str, str]:
    """Where the named tables lie now."""
    known = [t for t in TABLES if spark.catalog.tableExists(f"{database}.{t}")]
    return {t: spark.sql(f"DESCRIBE TABLE EXTENDED {database}.{t}").where("col_name = 'Location'").first()["data_type"] for t in known}


def _point(spark: SparkSession, database: str, paths: Mapping[str, str]) -> None:
    for name, path in paths.items():
        # the tables are external: dropping a name leaves its files
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
    for name, text in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {text.format(db=database)}")


def replace(spark: SparkSession, data_dir: str, snapshot: str | None = None, database: str = DATABASE) -> None:
    """Load a download (the latest unless given) and let the warehouse's names stand for it.

    A remote table without pages becomes empty.  If the names cannot be moved, they are moved
    back and the error is raised.
    """
    w = Warehouse(spark, data_dir, snapshot)
    paths = refresh.write_tables(spark, w, new_output_dir(spark, "warehouse"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    before = _locations(spark, database)
    try:
        _point(spark, database, paths)
    except Exception:
        if before:
            _point(spark, database, before)
        raise


def row_counts(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Rows of each named table and view: ``name, kind, n``."""
    out = None
    for kind, names in (("table", TABLES), ("view", VIEWS)):
        for name in names:
            n = spark.table(f"{database}.{name}").agg(F.count("*").alias("n")).select(F.lit(name).alias("name"), F.lit(kind).alias("kind"), "n")
            out = n if out is None else out.unionByName(n)
    return out


def warehouse_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the previous and then the latest download into one warehouse; count its tables and views after each."""
    latest, previous = P.snapshots(P.read_pages(spark, data_dir))
    counted = []
    for snapshot, column in ((previous or latest, "n_previous"), (latest, "n_latest")):
        replace(spark, data_dir, snapshot)
        path = tables.overwrite(row_counts(spark).withColumnRenamed("n", column), new_output_dir(spark, "row-counts"))
        counted.append(spark.read.parquet(path))
    return counted[0].join(counted[1], ["name", "kind"])

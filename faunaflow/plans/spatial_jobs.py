"""Reports on where sightings lie to each other: isolated records and colony sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.functions import geo
from faunaflow.functions.jsontext import int_text
from faunaflow.functions.timeparts import instant, local_time
from faunaflow.operators import nearby
from faunaflow.plans.inputs import Warehouse
from faunaflow.plans.version_jobs import VERSION_MEMBERS, latest_versions


def _located(tz: str) -> dict[str, Column]:
    """Species, local date and Lambert-93 point of a flattened sighting."""
    m = F.col("m")
    lon, lat = (m[c].try_cast("double") for c in ("coord_lon", "coord_lat"))
    return {
        "id_species": F.col("id_species").try_cast("bigint"),
        "day": F.to_date(local_time(instant(F.col("date_text")), tz)),
        "x": geo.lambert93_x(lon, lat),
        "y": geo.lambert93_y(lon, lat),
    }


def isolated_records(spark: SparkSession, data_dir: str, radius_m: float = 50_000) -> DataFrame:
    """Sightings with no other of their species within ``radius_m`` in the same month of any year.

    Validation committees review them first: most errors of species or place stand alone.
    Sightings without species, date or point are left out and support no other.
    """
    w = Warehouse(spark, data_dir)
    current = latest_versions(w.sightings(members=(*VERSION_MEMBERS, "coord_lon", "coord_lat")), **_located(w.tz))
    points = current.select("id_sighting", "id_species", F.month("day").alias("month"), "x", "y").dropna()
    found = nearby.isolated(points, ["id_species", "month"], "id_sighting", radius_m)
    return found.select("id_sighting", "id_species", "month", "x", "y", "nearest_m")


def colony_sites(spark: SparkSession, data_dir: str, link_m: float = 300) -> DataFrame:
    """Nest counts grouped into sites, with the number of counts and the largest one per year.

    Observers place a colony slightly differently each time; counts of a species that chains
    of steps of up to ``link_m`` join are one site, whatever their years.
    """
    w = Warehouse(spark, data_dir)
    nests = F.col("m")["extended_info_colony_nests"]
    current = latest_versions(w.sightings(), **_located(w.tz), nests=F.when(int_text(nests), nests.try_cast("int")))
    counts = current.select("id_sighting", "id_species", F.year("day").alias("date_year"), "x", "y", "nests").dropna()
    sites = nearby.chained(counts, ["id_species"], "id_sighting", link_m)
    return sites.groupBy("site_id", "date_year", "id_species").agg(F.count("*").alias("n_counts"), F.max("nests").alias("max_nests"))

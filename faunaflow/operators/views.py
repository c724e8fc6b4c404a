"""The four published views: species, places, observations (full and simple).

The views never filter or blur hidden sightings; they expose what is loaded.
A place whose municipality or county is missing drops out of v_places (inner
joins), so its sightings keep NULL place columns in the observation views.

The join strategy comes from the caller: ``Warehouse.observations_view``
broadcasts the species and places views after counting them
(``joins.broadcast_if_small``); unhinted, Spark shuffles and splits skewed
place keys (a few places hold most sightings) with the skew-join optimisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIMPLE_COLUMNS = (
    "date", "observer_name", "id_sighting", "precision", "estimation_code", "count", "altitude",
    "hidden", "admin_hidden", "admin_hidden_type", "has_death", "atlas_code", "x", "y", "date_year",
    "species_id", "french_name", "latin_name", "places_id", "places_name", "municipality", "insee",
)


def v_species(species: DataFrame) -> DataFrame:
    """species_id (id as bigint), french_name, latin_name from species records (``rec`` maps)."""
    rec = F.col("rec")
    return species.select(
        rec["id"].try_cast("bigint").alias("species_id"),
        rec["french_name"].alias("french_name"),
        rec["latin_name"].alias("latin_name"),
    )


def v_places(places: DataFrame, admin_units: DataFrame, territorial_units: DataFrame) -> DataFrame:
    """Places with municipality name, code and county, by inner joins on integer ids."""
    p = places.select(
        F.col("rec")["id"].try_cast("bigint").alias("places_id"),
        F.col("rec")["name"].alias("places_name"),
        F.col("rec")["id_commune"].try_cast("bigint").alias("_commune"),
    )
    m = admin_units.select(
        F.col("rec")["id"].try_cast("bigint").alias("_commune"),
        F.col("rec")["name"].alias("municipality"),
        F.col("rec")["insee"].alias("insee"),
        F.col("rec")["id_canton"].try_cast("bigint").alias("_canton"),
    )
    t = territorial_units.select(
        F.col("rec")["id"].try_cast("bigint").alias("_canton"),
        F.col("rec")["name"].alias("county"),
    )
    return (
        p.join(m, "_commune", "inner")
        .join(t, "_canton", "inner")
        .select("places_id", "places_name", "municipality", "insee", "county")
    )


def matchable(view: DataFrame, key: str) -> DataFrame:
    """The rows of a view whose key no other row shares: only these match an observation."""
    others = [c for c in view.columns if c != key]
    one = view.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"), *(F.first(c).alias(c) for c in others))
    return one.where("_n = 1").select(*view.columns)


def v_observations(observations: DataFrame, species_view: DataFrame, places_view: DataFrame) -> DataFrame:
    """Every observation once, left joined to the ``matchable`` rows of the species and places views."""
    o = observations.alias("o")
    s = species_view.alias("s")
    p = places_view.alias("p")
    return (
        o.join(s, F.col("o.id_species") == F.col("s.species_id"), "left")
        .join(p, F.col("o.id_place") == F.col("p.places_id"), "left")
        .select("o.*", "s.species_id", "s.french_name", "s.latin_name", "p.places_id", "p.places_name",
                "p.municipality", "p.insee", "p.county")
    )


def v_observations_simple(full_view: DataFrame) -> DataFrame:
    """The 22 fixed columns of the simple observation view (point given as x and y)."""
    return full_view.select(
        *[
            F.col("coord_lon_l93").alias("x") if c == "x" else F.col("coord_lat_l93").alias("y") if c == "y" else F.col(c)
            for c in SIMPLE_COLUMNS
        ]
    )

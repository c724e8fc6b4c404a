"""Jobs over the flattened sightings of the latest download.

Each function takes (spark, data_dir) and returns a DataFrame.  Rows are
identified by (page_id, in_form, form_pos, pos) unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faunaflow import spec
from faunaflow.functions import geo
from faunaflow.functions.jsontext import as_array_of_maps, as_map, dedup_keys, member
from faunaflow.functions.text import sanitize
from faunaflow.functions.timeparts import instant, local_date, local_year
from faunaflow.operators import flatten, joins
from faunaflow.plans.inputs import Warehouse

POS = ["page_id", "in_form", "form_pos", "pos"]


def _m(key: str) -> Column:
    return F.col("m")[key]


# ---------------------------------------------------------------- unnesting


def sightings_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-alone sightings (not in forms): date text, species and place ids, observer count."""
    s = Warehouse(spark, data_dir).sightings()
    return s.where(~F.col("in_form")).select(
        "page_id", "pos", "date_text", "id_species", "id_place", F.col("n_observers").cast("int").alias("n_observers")
    )


def forms_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form sightings with the header members that precede the form's sightings member."""
    s = Warehouse(spark, data_dir).sightings()
    return s.where(F.col("in_form")).select(
        "page_id", "form_pos", "pos", "id_form_universal", "time_start", "time_stop", "date_text", "id_species"
    )


def forms_unnest_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form sightings with header members wherever they are and the observers' own id_form."""
    s = Warehouse(spark, data_dir).sightings()
    return s.where(F.col("in_form")).select(
        "page_id",
        "form_pos",
        "pos",
        F.col("id_form_universal_any").alias("id_form_universal"),
        F.col("time_start_any").alias("time_start"),
        F.col("time_stop_any").alias("time_stop"),
        _m("id_form").try_cast("bigint").alias("id_form"),
    )


def observations_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-alone and form sightings in one table, repeats kept, with the merged id_sighting."""
    s = Warehouse(spark, data_dir).sightings()
    return s.select(*POS, "id_species", _m("id_sighting").alias("id_sighting"))


def observers_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sighting's observers folded into one record (last writer of each member wins)."""
    s = Warehouse(spark, data_dir).sightings()
    return s.select(
        *POS,
        _m("@id").alias("id_observer"),
        _m("name").alias("observer_name"),
        _m("id_sighting").alias("id_sighting"),
        _m("count").alias("count"),
        _m("extended_info_mortality_cause").alias("mortality_cause"),
    )


def observer_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scalar observer columns of each merged sighting (id_form as the observer's @id)."""
    o = Warehouse(spark, data_dir).observations()
    return o.select(
        *POS, "id_sighting", "id_observer", "observer_name", "observer_coord_lat", "observer_coord_lon",
        "altitude", "precision", "atlas_grid_name", "atlas_code", "count", "count_string", "estimation_code",
        "has_death", "admin_hidden", "hidden", "id_form",
    )


def observation_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sighting date and the four observer stamps as instants."""
    o = Warehouse(spark, data_dir).observations()
    return o.select(*POS, "date", "insert_date", "update_date", "export_date", "timing_date")


def colony_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five colony members as prefixed text columns, for sightings that have any."""
    s = Warehouse(spark, data_dir).sightings()
    cols = ["extended_info_colony_" + k for k in spec.COLONY_KEYS]
    present = F.lit(False)
    for c in cols:
        present = present | F.map_contains_key(F.col("m"), c)
    return s.where(present).select(*POS, *[_m(c).alias(c) for c in cols])


def mortality_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 mortality members as prefixed text columns, for sightings that have any (merged per leaf)."""
    s = Warehouse(spark, data_dir).sightings()
    cols = ["extended_info_mortality_" + k for k in spec.MORTALITY_KEYS]
    present = F.lit(False)
    for c in cols:
        present = present | F.map_contains_key(F.col("m"), c)
    return s.where(present).select(*POS, *[_m(c).alias(c) for c in cols])


def details_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rendered details of sightings whose merged record has a details member."""
    s = Warehouse(spark, data_dir).sightings()
    return s.where(F.map_contains_key("m", "details")).select(*POS, _m("details").alias("details_list"))


def behaviours_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rendered behaviours of sightings whose merged record has a behaviours member."""
    s = Warehouse(spark, data_dir).sightings()
    return s.where(F.map_contains_key("m", "behaviours")).select(*POS, _m("behaviours").alias("behaviours_list"))


def colony_extended_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest-counter text (historical labels) of sightings with an extended colony block."""
    s = Warehouse(spark, data_dir).sightings()
    key = "extended_info_colony_extended_list"
    return s.where(F.map_contains_key("m", key)).select(*POS, _m(key).alias(key))


def subtree_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and bearded-vulture subtrees kept as JSON text."""
    s = Warehouse(spark, data_dir).sightings()
    g = "extended_info_gypaetus_barbatus_data"
    return s.where(F.map_contains_key("m", "committees_validation") | F.map_contains_key("m", g)).select(
        *POS, _m("committees_validation").alias("committees_validation"), _m(g).alias(g)
    )


def date_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year of each sighting's date in the Paris time zone."""
    o = Warehouse(spark, data_dir).observations()
    return o.select(*POS, "date_year")


def lambert93_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observer coordinates of each sighting in Lambert-93 metres."""
    o = Warehouse(spark, data_dir).observations()
    return o.select(*POS, "coord_lon_l93", "coord_lat_l93")


def text_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned comments of every observer that has one (each observer, not merged)."""
    s = Warehouse(spark, data_dir).sightings(keep_observers=True)
    o = flatten.explode_observers(s, ["page_id"]).select(
        F.col("o")["id_sighting"].alias("id_sighting"),
        F.col("o")["@id"].alias("id_observer"),
        F.col("o")["comment"].alias("comment"),
        F.col("o")["hidden_comment"].alias("hidden_comment"),
        dedup_keys(as_map(as_map(F.col("o")["extended_info"])["mortality"]))["comment"].alias("mortality_comment"),
    )
    texts = ["comment", "hidden_comment", "mortality_comment"]
    keep = F.lit(False)
    for c in texts:
        keep = keep | F.col(c).isNotNull()
    return o.where(keep).select("id_sighting", "id_observer", *[sanitize(F.col(c)).alias(c) for c in texts])


def _clock_seconds(t: Column) -> Column:
    return F.when(
        t.rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"),
        F.substring(t, 1, 2).cast("int") * 3600 + F.substring(t, 4, 2).cast("int") * 60 + F.substring(t, 7, 2).cast("int"),
    )


def form_checklist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each form: its sightings, distinct species and stated duration in minutes."""
    w = Warehouse(spark, data_dir)
    forms = flatten.explode_forms(w.pages([spec.OBSERVATIONS]))
    f = F.col("form")
    inner = as_array_of_maps(f["sightings"])
    species = F.filter(F.transform(inner, lambda s: member(s["species"], "@id")), lambda x: x.isNotNull())
    seconds = _clock_seconds(f["time_stop"]) - _clock_seconds(f["time_start"])
    return forms.select(
        "page_id",
        "form_pos",
        f["id_form_universal"].alias("id_form_universal"),
        F.coalesce(F.size(inner), F.lit(0)).cast("int").alias("n_sightings"),
        F.coalesce(F.size(F.array_distinct(species)), F.lit(0)).cast("int").alias("n_species"),
        (seconds / 60).cast("int").alias("minutes"),
    )


def observer_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per observer and year, the forms (checklists) entered and the time they state.

    A form belongs to the observer of its sightings (the merged observer @id)
    and to the local year of their date; it is identified by its universal id,
    or by its position in its page when it has none.  Its minutes are
    time_stop - time_start when both are 'HH:MM:SS' text, wherever they stand
    in the form.  Counts of sightings divided by these minutes give a
    per-hour rate that corrects for effort.  Sightings are first reduced to
    one row per (observer, year, form) with a map-side combine, then summed.
    """
    w = Warehouse(spark, data_dir)
    s = w.sightings().where(F.col("in_form"))
    form_key = F.coalesce(
        F.col("id_form_universal_any"), F.concat(F.lit("page "), F.col("page_id").cast("string"), F.lit(" form "), F.col("form_pos").cast("string"))
    )
    minutes = ((_clock_seconds(F.col("time_stop_any")) - _clock_seconds(F.col("time_start_any"))) / 60).cast("int")
    rows = s.select(
        _m("@id").try_cast("bigint").alias("id_observer"),
        local_year(instant(F.col("date_text")), w.tz).alias("date_year"),
        form_key.alias("_form"),
        minutes.alias("_minutes"),
    ).where(F.col("id_observer").isNotNull())
    forms = rows.groupBy("id_observer", "date_year", "_form").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_minutes").alias("_minutes")
    )
    return forms.groupBy("id_observer", "date_year").agg(
        F.count(F.lit(1)).alias("n_forms"),
        F.sum("_n").alias("n_form_sightings"),
        F.count("_minutes").alias("n_timed_forms"),
        F.sum(F.col("_minutes").cast("bigint")).alias("total_minutes"),
    )


# ---------------------------------------------------------------- views and reports


def v_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation with all its columns, left joined to the species and places views."""
    return Warehouse(spark, data_dir).observations_view()


def v_observations_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """The simple observation view: 22 fixed columns, the point as x and y."""
    return Warehouse(spark, data_dir).simple_view()


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def hidden_exposure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per species, the hidden and admin-hidden sightings that the published views expose."""
    v = Warehouse(spark, data_dir).simple_view()
    agg = v.groupBy("species_id").agg(
        _count_if(F.col("hidden") == 1).alias("n_hidden"),
        _count_if(F.col("admin_hidden") == 1).alias("n_admin_hidden"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.where((F.col("n_hidden") > 0) | (F.col("n_admin_hidden") > 0))


def with_species_name(w: Warehouse, agg: DataFrame) -> DataFrame:
    """``agg`` (grouped on the view's species_id) with the species' French name.

    The name is a function of species_id in the view, so the observations are
    grouped on numeric keys only (a hash aggregation; a text maximum would make
    Spark sort every partition) and the name is attached to the grouped rows
    from the species view, which is counted and broadcast when small.
    """
    names = w.species_view().groupBy("species_id").agg(F.max("french_name").alias("french_name"))
    return agg.join(joins.broadcast_if_small(names), "species_id", "left")


def species_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings, individuals and observers per species and year, from the simple view."""
    w = Warehouse(spark, data_dir)
    agg = w.simple_view().groupBy("species_id", "date_year").agg(
        F.count(F.lit(1)).alias("n_sightings"),
        F.sum(F.col("count").cast("bigint")).alias("n_individuals"),
        F.countDistinct("observer_name").alias("n_observers"),
    )
    return with_species_name(w, agg).select(
        "species_id", "date_year", "n_sightings", "n_individuals", "n_observers", "french_name"
    )


def commune_species_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct species, sightings and first/last year per municipality."""
    v = Warehouse(spark, data_dir).simple_view()
    return (
        v.where(F.col("municipality").isNotNull() & F.col("species_id").isNotNull())
        .groupBy("insee", "municipality")
        .agg(
            F.countDistinct("species_id").alias("n_species"),
            F.count(F.lit(1)).alias("n_sightings"),
            F.min("date_year").alias("first_year"),
            F.max("date_year").alias("last_year"),
        )
    )


def orphan_species_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per taxonomic group, sightings without a species id or with an id matching no species."""
    w = Warehouse(spark, data_dir)
    s = w.sightings(carry=("page_id", "key_id"))
    # pre-aggregate to (group, species id) before meeting the species list
    per_id = s.groupBy("key_id", "id_species").agg(F.count(F.lit(1)).alias("n"))
    known = (
        w.purged("species")
        .select(F.col("rec")["id"].alias("id_species"))
        .where(F.col("id_species").isNotNull())
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    j = per_id.join(known, "id_species", "left")
    out = j.groupBy("key_id").agg(
        F.sum(F.when(F.col("id_species").isNull(), F.col("n")).otherwise(0)).alias("n_missing_id"),
        F.sum(F.when(F.col("id_species").isNotNull() & F.col("_known").isNull(), F.col("n")).otherwise(0)).alias(
            "n_unknown_id"
        ),
        F.sum("n").alias("n_sightings"),
    )
    return out.where((F.col("n_missing_id") > 0) | (F.col("n_unknown_id") > 0))


def orphan_place_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places that drop out of the places view (no municipality, or no county), with their sightings."""
    w = Warehouse(spark, data_dir)
    places = w.purged("places").select(
        F.col("rec")["id"].try_cast("bigint").alias("id"),
        F.col("rec")["id_commune"].try_cast("bigint").alias("id_commune"),
    )
    units = w.admin_units().select(
        F.col("rec")["id"].try_cast("bigint").alias("id_commune"),
        F.col("rec")["id_canton"].try_cast("bigint").alias("_canton"),
    )
    counties = w.records("territorial_units").select(F.col("rec")["id"].try_cast("bigint").alias("_canton")).distinct()
    unit_status = (
        units.where(F.col("id_commune").isNotNull())
        .join(counties.withColumn("_has_county", F.lit(1)), "_canton", "left")
        .groupBy("id_commune")
        .agg(F.max(F.coalesce("_has_county", F.lit(0))).alias("_has_county"))
    )
    flagged = places.join(unit_status, "id_commune", "left").select(
        "id",
        "id_commune",
        F.when(F.col("_has_county").isNull(), F.lit("no_municipality"))
        .when(F.col("_has_county") == 0, F.lit("no_county"))
        .alias("reason"),
    ).where(F.col("reason").isNotNull())
    per_place = (
        w.sightings()
        .select(F.col("id_place").try_cast("bigint").alias("id"))
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_sightings"))
    )
    return flagged.join(per_place, "id", "left").select(
        "id", "id_commune", "reason", F.coalesce("n_sightings", F.lit(0)).cast("bigint").alias("n_sightings")
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late sightings are entered after they happen, per sighting year (Paris)."""
    w = Warehouse(spark, data_dir)
    o = w.observations(positions=False).select("id_sighting", "date", "insert_date")
    # one row per id: greatest insert_date, then greatest date (aggregation, safe with hot ids)
    latest = o.groupBy("id_sighting").agg(F.max_by(F.struct("date", "insert_date"), F.struct("insert_date", "date")).alias("r"))
    r = latest.select("r.date", "r.insert_date").where(F.col("date").isNotNull() & F.col("insert_date").isNotNull())
    lag = (F.unix_micros("insert_date") - F.unix_micros("date")) / F.lit(1e6) / F.lit(86400.0)
    return (
        r.select(local_year(F.col("date"), w.tz).alias("date_year"), lag.alias("lag_days"))
        .groupBy("date_year")
        .agg(
            F.count(F.lit(1)).alias("n"),
            _count_if(F.col("lag_days") > 30).alias("n_over_30_days"),
            _count_if(F.col("lag_days") > 365).alias("n_over_365_days"),
            F.max("lag_days").alias("max_lag_days"),
        )
    )


def _places_l93(w: Warehouse) -> DataFrame:
    rec = F.col("rec")
    lon = rec["coord_lon"].try_cast("double")
    lat = rec["coord_lat"].try_cast("double")
    return w.purged("places").select(
        rec["id"].try_cast("bigint").alias("id"), geo.lambert93_x(lon, lat).alias("x"), geo.lambert93_y(lon, lat).alias("y")
    )


def lambert93_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place's coordinates in Lambert-93 metres (after the repeated-id purge)."""
    return _places_l93(Warehouse(spark, data_dir))


def place_distance_check(spark: SparkSession, data_dir: str, max_m: float = 5000.0) -> DataFrame:
    """Sightings whose observer point lies more than max_m from their place's point."""
    w = Warehouse(spark, data_dir)
    o = w.observations().select(*POS, "id_sighting", "id_place", "coord_lon_l93", "coord_lat_l93")
    o = o.where(F.col("coord_lon_l93").isNotNull() & F.col("id_place").isNotNull())
    p = joins.broadcast_if_small(_places_l93(w).where(F.col("x").isNotNull()).withColumnRenamed("id", "id_place"))
    d = F.sqrt(F.pow(F.col("coord_lon_l93") - F.col("x"), 2) + F.pow(F.col("coord_lat_l93") - F.col("y"), 2))
    return (
        o.join(p, "id_place", "inner")
        .select(*POS, "id_sighting", "id_place", d.alias("distance_m"))
        .where(F.col("distance_m") > F.lit(max_m))
    )


def entity_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings and observers per contributing organisation and year, with its short name."""
    w = Warehouse(spark, data_dir)
    s = w.sightings().select(
        _m("entity").alias("entity"),
        local_year(instant(F.col("date_text")), w.tz).alias("date_year"),
        _m("@id").alias("_observer"),
    )
    agg = s.groupBy("entity", "date_year").agg(
        F.count(F.lit(1)).alias("n_sightings"), F.countDistinct("_observer").alias("n_observers")
    )
    names = (
        w.records("entities")
        .select(F.col("rec")["id"].alias("entity"), F.col("rec")["short_name"].alias("short_name"), "page_id", "pos")
        .where(F.col("entity").isNotNull())
        .groupBy("entity")
        .agg(F.min_by("short_name", F.struct("page_id", "pos")).alias("short_name"))
    )
    return agg.join(names, "entity", "left").select("entity", "date_year", "n_sightings", "n_observers", "short_name")


def observer_year_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings, species, active days and forms per observer and year."""
    w = Warehouse(spark, data_dir)
    s = w.sightings()
    date = instant(F.col("date_text"))
    rows = s.select(
        _m("@id").try_cast("bigint").alias("id_observer"),
        local_year(date, w.tz).alias("date_year"),
        F.col("id_species"),
        local_date(date, w.tz).alias("_day"),
        F.when(F.col("in_form"), F.col("id_form_universal_any")).alias("_form"),
    ).where(F.col("id_observer").isNotNull())
    return rows.groupBy("id_observer", "date_year").agg(
        F.count(F.lit(1)).alias("n_sightings"),
        F.countDistinct("id_species").alias("n_species"),
        F.countDistinct("_day").alias("n_days"),
        F.countDistinct("_form").alias("n_forms"),
    )


def atlas_grid_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per atlas grid square and species: sightings, highest atlas code and last date."""
    w = Warehouse(spark, data_dir)
    s = w.sightings().select(
        _m("atlas_grid_name").alias("atlas_grid_name"),
        "id_species",
        _m("atlas_code").try_cast("int").alias("atlas_code"),
        instant(F.col("date_text")).alias("date"),
    )
    return (
        s.where(F.col("atlas_grid_name").isNotNull() & F.col("id_species").isNotNull())
        .groupBy("atlas_grid_name", "id_species")
        .agg(
            F.count(F.lit(1)).alias("n_sightings"),
            F.max("atlas_code").alias("max_atlas_code"),
            F.max("date").alias("last_date"),
        )
    )


def mortality_cause_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-animal findings per mortality cause and year."""
    w = Warehouse(spark, data_dir)
    s = w.sightings().select(
        _m("extended_info_mortality_cause").alias("cause"),
        local_year(instant(F.col("date_text")), w.tz).alias("date_year"),
        "id_species",
        _m("count").try_cast("int").alias("count"),
    )
    return (
        s.where(F.col("cause").isNotNull())
        .groupBy("cause", "date_year")
        .agg(
            F.count(F.lit(1)).alias("n_sightings"),
            F.countDistinct("id_species").alias("n_species"),
            F.sum(F.col("count").cast("bigint")).alias("n_individuals"),
        )
    )


def bbox_lookup(
    spark: SparkSession,
    data_dir: str,
    x_min: float = 600000.0,
    x_max: float = 800000.0,
    y_min: float = 6500000.0,
    y_max: float = 6700000.0,
) -> DataFrame:
    """Sightings whose Lambert-93 point lies in a rectangle (bounds inclusive)."""
    o = Warehouse(spark, data_dir).observations()
    return o.select(*POS, "id_sighting", F.col("coord_lon_l93").alias("x"), F.col("coord_lat_l93").alias("y")).where(
        F.col("x").between(x_min, x_max) & F.col("y").between(y_min, y_max)
    )


def approx_distinct_observers_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct observers per species (HyperLogLog++, 1 % relative deviation)."""
    s = Warehouse(spark, data_dir).sightings()
    return s.groupBy("id_species").agg(F.approx_count_distinct(_m("@id"), 0.01).alias("n_observers_approx"))


def approx_count_quantiles_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of individuals per sighting, per species.

    The quantile sketch has a rank error of at most 1/1000 of a group's counts,
    ten times inside the 1 % this report promises; one sketch is kept per
    species in the aggregation buffers, and its size grows with the accuracy.
    """
    s = Warehouse(spark, data_dir).sightings().select("id_species", _m("count").try_cast("int").alias("c"))
    q = s.where(F.col("c").isNotNull()).groupBy("id_species").agg(
        F.count(F.lit(1)).alias("n_counts"), F.percentile_approx("c", [0.5, 0.9], 1000).alias("q")
    )
    return q.select("id_species", "n_counts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_species_per_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct species per atlas grid square, with exact sighting counts."""
    s = Warehouse(spark, data_dir).sightings().select(_m("atlas_grid_name").alias("atlas_grid_name"), "id_species")
    return (
        s.where(F.col("atlas_grid_name").isNotNull())
        .groupBy("atlas_grid_name")
        .agg(F.approx_count_distinct("id_species", 0.01).alias("n_species_approx"), F.count(F.lit(1)).alias("n_sightings"))
    )


def species_municipality_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings and individuals of each species per municipality and year, from the full view.

    Sightings whose place or species is unknown keep NULL groups, so every
    sighting is counted once.
    """
    w = Warehouse(spark, data_dir)
    agg = w.simple_view().groupBy("insee", "municipality", "species_id", "date_year").agg(
        F.count(F.lit(1)).alias("n_sightings"),
        F.sum(F.col("count").cast("bigint")).alias("n_individuals"),
    )
    return with_species_name(w, agg).select(
        "insee", "municipality", "species_id", "date_year", "french_name", "n_sightings", "n_individuals"
    )


# Plain SQL over api_pages stating what sightings_unnest returns.
SIGHTINGS_UNNEST_SQL = """
WITH latest AS (
  SELECT page_id, replace(body, '"comment": ,', '"comment": "!!!Commentaire supprimé car caractère incorrect",') AS b
  FROM api_pages
  WHERE snapshot = (SELECT MAX(snapshot) FROM api_pages) AND table_name = 'observations'
  QUALIFY row_number() OVER (PARTITION BY key_id, page_no ORDER BY fetched_at DESC, page_id DESC) = 1),
p AS (SELECT page_id, json_extract(b, '$.data.sightings[*]') AS l FROM latest
      WHERE json_valid(b) AND json_type(b, '$.data') = 'OBJECT'),
s AS (SELECT page_id, unnest(l) AS s, generate_subscripts(l, 1) - 1 AS pos FROM p)
SELECT page_id, CAST(pos AS INTEGER) AS pos,
  json_extract_string(s, '$.date."@ISO8601"') AS date_text,
  json_extract_string(s, '$.species."@id"') AS id_species,
  json_extract_string(s, '$.place."@id"') AS id_place,
  CAST(COALESCE(json_array_length(s, '$.observers'), 0) AS INTEGER) AS n_observers
FROM s
"""


def cell_year_activity(spark: SparkSession, data_dir: str, cell_m: float = 10_000.0) -> DataFrame:
    """Sightings, species and observers per square Lambert-93 cell and year, for distribution maps.

    A cell is named by its south-west corner (cell_x, cell_y) in metres; the
    default side is 10 km, the grid of national atlases.  Every row of the
    loaded observations table is counted once: sightings without a usable
    point fall in the NULL cell of their year.  Distinct counts are planned by
    Spark as an aggregation on (cell, year, value) first, so a crowded cell is
    spread over its species and observers before the final count.
    """
    o = Warehouse(spark, data_dir).observations(positions=False)
    side = F.lit(float(cell_m))

    def corner(c: str) -> Column:
        return (F.floor(F.col(c) / side) * side).cast("bigint")

    cells = o.select(
        corner("coord_lon_l93").alias("cell_x"),
        corner("coord_lat_l93").alias("cell_y"),
        "date_year",
        "id_species",
        "id_observer",
    )
    return cells.groupBy("cell_x", "cell_y", "date_year").agg(
        F.count(F.lit(1)).alias("n_sightings"),
        F.countDistinct("id_species").alias("n_species"),
        F.countDistinct("id_observer").alias("n_observers"),
    )


def species_phenology(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day each species was seen in each year, and on how many days.

    The season of a species (arrival and departure of migrants, the span of
    breeding records) read from the loaded observations.  Days are calendar
    days in the loader's time zone; sightings without a species or a readable
    date have no place in a season and are left out.  Spark plans the day
    count as an aggregation on (species, year, day) first, so a species seen
    on every day is spread over its days before the final count.
    """
    w = Warehouse(spark, data_dir)
    o = w.observations(positions=False)
    days = o.select("id_species", "date_year", local_date(F.col("date"), w.tz).alias("day")).where(
        F.col("id_species").isNotNull() & F.col("day").isNotNull()
    )
    return days.groupBy("id_species", "date_year").agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.countDistinct("day").alias("n_days"),
        F.count(F.lit(1)).alias("n_sightings"),
    )


def observer_new_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per observer and year, the species recorded and how many of them are new to the observer.

    A species is new to an observer in the first year it appears among that
    observer's loaded sightings (so in an observer's first year every species
    is new).  Each (observer, species) pair gathers its years with a map-side
    combine; a set holds at most one entry per calendar year, so no group
    grows with the data, and a busy observer is spread over their species
    before the per-year count.
    """
    o = Warehouse(spark, data_dir).observations(positions=False)
    pairs = (
        o.select("id_observer", "id_species", "date_year")
        .where(F.col("id_observer").isNotNull() & F.col("id_species").isNotNull() & F.col("date_year").isNotNull())
        .groupBy("id_observer", "id_species")
        .agg(F.collect_set("date_year").alias("years"))
    )
    per_year = pairs.select(
        "id_observer",
        F.explode("years").alias("date_year"),
        F.array_min("years").alias("first_year"),
    )
    return per_year.groupBy("id_observer", "date_year").agg(
        F.count(F.lit(1)).alias("n_species"),
        _count_if(F.col("date_year") == F.col("first_year")).alias("n_new_species"),
    )


def species_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sightings of each species with the measures used to read a trend.

    ``year_share`` is the species' part of all sightings with a species that
    year (its reporting rate, which corrects for the number of observers
    active), ``n_prev_year`` the sightings of the previous calendar year (NULL
    when there were none) and ``rolling3_mean`` the mean over the year and the
    two before it, absent years counting as zero.  Sightings are first
    aggregated per (species, year); the windows then run over one species'
    years or one year's species, so no window partition grows with the data.
    """
    o = Warehouse(spark, data_dir).observations(positions=False)
    per_year = (
        o.where(F.col("id_species").isNotNull() & F.col("date_year").isNotNull())
        .groupBy("id_species", "date_year")
        .agg(F.count(F.lit(1)).alias("n_sightings"))
    )
    years = Window.partitionBy("id_species").orderBy("date_year")
    return per_year.select(
        "id_species",
        "date_year",
        "n_sightings",
        (F.col("n_sightings") / F.sum("n_sightings").over(Window.partitionBy("date_year"))).alias("year_share"),
        F.sum("n_sightings").over(years.rangeBetween(-1, -1)).alias("n_prev_year"),
        (F.sum("n_sightings").over(years.rangeBetween(-2, 0)) / F.lit(3.0)).alias("rolling3_mean"),
    )


def same_day_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of sightings of one species at one place on one local day, when there are two or more.

    Several observers often enter the same birds; such groups are where a
    count may be doubled in a total.  One row per (species, place, day) with at
    least two sightings: the sightings, distinct observers, the sum and the
    largest of the counts (the largest is the safer figure when the records
    are of the same birds).  Sightings without a species, place or readable
    date are left out.  Every sighting is aggregated on the map side first; no
    pairs of sightings are formed, so a crowded place and day costs one row.
    """
    w = Warehouse(spark, data_dir)
    o = w.observations(positions=False)
    rows = o.select(
        "id_species", "id_place", local_date(F.col("date"), w.tz).alias("day"), "id_observer", "count"
    ).where(F.col("id_species").isNotNull() & F.col("id_place").isNotNull() & F.col("day").isNotNull())
    groups = rows.groupBy("id_species", "id_place", "day").agg(
        F.count(F.lit(1)).alias("n_sightings"),
        F.countDistinct("id_observer").alias("n_observers"),
        F.sum(F.col("count").cast("bigint")).alias("sum_count"),
        F.max("count").alias("max_count"),
    )
    return groups.where(F.col("n_sightings") >= 2)


def municipality_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per municipality and year, how well it was surveyed: days with a sighting, observers, sightings.

    Read from the observation view, so a sighting belongs to the municipality
    of its place (sightings whose place is not in the places view are left
    out).  Days are local calendar days.  Spark plans each distinct count as an
    aggregation on (municipality, year, value) first, so a municipality
    holding many of the sightings is spread over its days and observers.
    """
    w = Warehouse(spark, data_dir)
    v = w.observations_view().where(F.col("municipality").isNotNull() | F.col("insee").isNotNull())
    return v.groupBy("insee", "municipality", "date_year").agg(
        F.countDistinct(local_date(F.col("date"), w.tz)).alias("n_days"),
        F.countDistinct("id_observer").alias("n_observers"),
        F.count(F.lit(1)).alias("n_sightings"),
    )


def compat_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings whose stored values change when the historical flattening quirks are corrected.

    One row per (sighting, column) that differs between the default
    flattening and ``compat=False``: form headers placed after the sightings
    member, ``id_form`` (the observer's id versus the form id) and the
    nest-counter text.  Both variants are built in the same pass over the
    pages, so the comparison needs no join.  Values are compared and shown
    as text; NULL equals NULL.
    """
    s = Warehouse(spark, data_dir).sightings()
    m = F.col("m")
    pairs = [(h, F.col(h), F.col(h + "_any")) for h in spec.FORM_HEADER]
    pairs += [
        ("id_form", m["id_form_observer"].try_cast("bigint"), m["id_form"].try_cast("bigint")),
        ("extended_info_colony_extended_list", m["extended_info_colony_extended_list"], m["extended_info_colony_extended_plain"]),
    ]
    both = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), a.cast("string").alias("compat_value"), b.cast("string").alias("corrected_value"))
            for name, a, b in pairs
        ]
    )
    differing = F.filter(both, lambda x: ~x["compat_value"].eqNullSafe(x["corrected_value"]))
    rows = s.select(*POS, _m("id_sighting").try_cast("bigint").alias("id_sighting"), F.explode(differing).alias("d"))
    return rows.select(*POS, "id_sighting", "d.column_name", "d.compat_value", "d.corrected_value")


# Year of each sighting's date in the Paris time zone, stand-alone and form sightings.
DATE_YEAR_SQL = """
WITH latest AS (
  SELECT page_id, replace(body, '"comment": ,', '"comment": "!!!Commentaire supprimé car caractère incorrect",') AS b
  FROM api_pages
  WHERE snapshot = (SELECT MAX(snapshot) FROM api_pages) AND table_name = 'observations'
  QUALIFY row_number() OVER (PARTITION BY key_id, page_no ORDER BY fetched_at DESC, page_id DESC) = 1),
p AS (SELECT page_id, b FROM latest WHERE json_valid(b) AND json_type(b, '$.data') = 'OBJECT'),
alone AS (SELECT page_id, json_extract(b, '$.data.sightings[*]') AS l FROM p),
forms AS (SELECT page_id, json_extract(b, '$.data.forms[*]') AS fl FROM p),
form AS (SELECT page_id, unnest(fl) AS f, generate_subscripts(fl, 1) - 1 AS fp FROM forms),
inside AS (SELECT page_id, fp, json_extract(f, '$.sightings[*]') AS l FROM form),
s AS (
  SELECT page_id, false AS in_form, CAST(NULL AS INTEGER) AS form_pos, generate_subscripts(l, 1) - 1 AS pos, unnest(l) AS s FROM alone
  UNION ALL
  SELECT page_id, true, CAST(fp AS INTEGER), generate_subscripts(l, 1) - 1, unnest(l) FROM inside)
SELECT page_id, in_form, form_pos, CAST(pos AS INTEGER) AS pos,
  CAST(year(timezone('Europe/Paris', TRY_CAST(json_extract_string(s, '$.date."@ISO8601"') AS TIMESTAMPTZ))) AS INTEGER) AS date_year
FROM s
"""

# Latest pages, one copy per chain page, comment repaired (shared by the statements below).
_LATEST_PAGES_SQL = """
latest AS (
  SELECT page_id, table_name, key_id, page_no,
         replace(body, '"comment": ,', '"comment": "!!!Commentaire supprimé car caractère incorrect",') AS b
  FROM api_pages
  WHERE snapshot = (SELECT MAX(snapshot) FROM api_pages)
  QUALIFY row_number() OVER (PARTITION BY table_name, key_id, page_no ORDER BY fetched_at DESC, page_id DESC) = 1),
obs AS (SELECT key_id, CASE WHEN json_valid(b) AND json_type(b, '$.data') = 'OBJECT' THEN b END AS b
        FROM latest WHERE table_name = 'observations'),
alone AS (SELECT key_id, unnest(json_extract(b, '$.data.sightings[*]')) AS s FROM obs WHERE b IS NOT NULL),
form AS (SELECT key_id, unnest(json_extract(b, '$.data.forms[*]')) AS f FROM obs WHERE b IS NOT NULL),
inside AS (SELECT key_id, unnest(json_extract(f, '$.sightings[*]')) AS s FROM form),
sighting AS (SELECT key_id, s FROM alone UNION ALL SELECT key_id, s FROM inside),
dim0 AS (SELECT table_name, CASE WHEN json_valid(b) AND json_type(b, '$.data') = 'ARRAY' THEN b END AS b
         FROM latest WHERE table_name <> 'observations'),
dim AS (SELECT table_name, unnest(json_extract(b, '$.data[*]')) AS rec FROM dim0 WHERE b IS NOT NULL)
"""

# Sightings per observation chain key whose species id is missing or matches no purged species id.
ORPHAN_SPECIES_REPORT_SQL = "WITH " + _LATEST_PAGES_SQL + """,
sp AS (SELECT key_id, json_extract_string(s, '$.species."@id"') AS id FROM sighting),
known AS (SELECT json_extract_string(rec, '$.id') AS id FROM dim WHERE table_name = 'species'
          GROUP BY 1 HAVING COUNT(*) = 1 AND json_extract_string(rec, '$.id') IS NOT NULL),
c AS (SELECT key_id,
             COUNT(*) FILTER (WHERE sp.id IS NULL) AS n_missing_id,
             COUNT(*) FILTER (WHERE sp.id IS NOT NULL AND known.id IS NULL) AS n_unknown_id,
             COUNT(*) AS n_sightings
      FROM sp LEFT JOIN known ON sp.id = known.id GROUP BY key_id)
SELECT key_id, n_missing_id, n_unknown_id, n_sightings FROM c WHERE n_missing_id > 0 OR n_unknown_id > 0
"""

# Purged places that fail the inner joins of the places view, with the sightings filed under them.
ORPHAN_PLACE_REPORT_SQL = "WITH " + _LATEST_PAGES_SQL + """,
p AS (SELECT json_extract_string(rec, '$.id') AS id, TRY_CAST(json_extract_string(rec, '$.id_commune') AS BIGINT) AS id_commune
      FROM dim WHERE table_name = 'places'
      QUALIFY id IS NULL OR COUNT(*) OVER (PARTITION BY id) = 1),
m AS (SELECT TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) AS id,
             TRY_CAST(json_extract_string(rec, '$.id_canton') AS BIGINT) AS canton
      FROM dim WHERE table_name = 'local_admin_units'),
t AS (SELECT DISTINCT TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) AS id FROM dim WHERE table_name = 'territorial_units'),
unit AS (SELECT m.id, MAX(CASE WHEN t.id IS NULL THEN 0 ELSE 1 END) AS has_county
         FROM m LEFT JOIN t ON m.canton = t.id WHERE m.id IS NOT NULL GROUP BY m.id),
flag AS (SELECT TRY_CAST(p.id AS BIGINT) AS id, p.id_commune,
                CASE WHEN unit.id IS NULL THEN 'no_municipality' WHEN unit.has_county = 0 THEN 'no_county' END AS reason
         FROM p LEFT JOIN unit ON p.id_commune = unit.id),
per AS (SELECT TRY_CAST(json_extract_string(s, '$.place."@id"') AS BIGINT) AS id, COUNT(*) AS n FROM sighting GROUP BY 1)
SELECT flag.id, flag.id_commune, flag.reason, COALESCE(per.n, 0) AS n_sightings
FROM flag LEFT JOIN per ON flag.id = per.id AND per.id IS NOT NULL
WHERE flag.reason IS NOT NULL
"""

# Purged places projected to Lambert-93 metres with the closed-form conic.
LAMBERT93_PLACES_SQL = "WITH " + _LATEST_PAGES_SQL + """,
p AS (SELECT json_extract_string(rec, '$.id') AS id,
             TRY_CAST(json_extract_string(rec, '$.coord_lon') AS DOUBLE) AS lon,
             TRY_CAST(json_extract_string(rec, '$.coord_lat') AS DOUBLE) AS lat
      FROM dim WHERE table_name = 'places'
      QUALIFY id IS NULL OR COUNT(*) OVER (PARTITION BY id) = 1),
k AS (SELECT id, lon, lat,
             11754255.426096005 * exp(-0.725607765053269 * (atanh(sin(radians(lat)))
               - 0.08181919104281579 * atanh(0.08181919104281579 * sin(radians(lat))))) AS r,
             0.725607765053269 * radians(lon - 3.0) AS theta
      FROM p)
SELECT TRY_CAST(id AS BIGINT) AS id,
  CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN 700000.0 + r * sin(theta) END AS x,
  CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN 12655612.04987599 - r * cos(theta) END AS y
FROM k
"""

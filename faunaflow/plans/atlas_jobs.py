"""Atlas and publication jobs: breeding evidence, range change, reporting rates, occurrence export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faunaflow import spec
from faunaflow.functions.jsontext import elements, member
from faunaflow.functions.timeparts import instant, local_date
from faunaflow.functions.typing import INT_PATTERN
from faunaflow.operators import flatten, joins
from faunaflow.plans.inputs import Warehouse
from faunaflow.plans.observation_jobs import with_species_name
from faunaflow.plans.version_jobs import latest_versions
from faunaflow.session import new_output_dir
from faunaflow.sinks import tables


def breeding_evidence_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings per species, year and category of breeding evidence (possible, probable, certain).

    The category is that of the sighting's atlas code in the table ``atlas_codes``; sightings
    without a category are left out.
    """
    w = Warehouse(spark, data_dir)
    codes = w.table("atlas_codes").where("category is not null").groupBy("atlas_code").agg(F.max("category").alias("category"))
    # counted per code first, so only the counts meet the list of codes
    per_code = w.simple_view().groupBy("species_id", "date_year", F.col("atlas_code").cast("string").alias("atlas_code")).count()
    agg = per_code.join(joins.broadcast_if_small(codes), "atlas_code").groupBy("species_id", "date_year", "category")
    named = with_species_name(w, agg.agg(F.sum("count").alias("n_sightings")))
    return named.select("species_id", "date_year", "category", "n_sightings", "french_name")


def species_range_change(
    spark: SparkSession,
    data_dir: str,
    early: tuple[int, int] = (2015, 2020),
    late: tuple[int, int] = (2021, 2026),
    cell_m: float = 10_000.0,
) -> DataFrame:
    """Grid cells that each species kept, gained and lost between two periods (years, both included).

    Only cells surveyed in both periods count: those with a sighting of any kind in each.
    """
    w = Warehouse(spark, data_dir)
    year = F.col("date_year")
    cells = w.simple_view().where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        F.floor(F.col("x") / cell_m).alias("cell_x"),
        F.floor(F.col("y") / cell_m).alias("cell_y"),
        "species_id",
        year.between(*early).alias("early"),
        year.between(*late).alias("late"),
    )
    # at most one row per species and cell from here on
    cells = cells.where("early or late").groupBy("cell_x", "cell_y", "species_id").agg(F.max("early").alias("early"), F.max("late").alias("late"))
    cell = Window.partitionBy("cell_x", "cell_y")
    both = cells.withColumn("surveyed", F.max("early").over(cell) & F.max("late").over(cell)).where("surveyed and species_id is not null")
    agg = both.groupBy("species_id").agg(
        F.count_if(F.col("early") & F.col("late")).alias("n_kept"),
        F.count_if(~F.col("early")).alias("n_gained"),
        F.count_if(~F.col("late")).alias("n_lost"),
    )
    return with_species_name(w, agg).select("species_id", "french_name", "n_kept", "n_gained", "n_lost")


def species_reporting_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of complete checklists that report each species, by ten-day period of the year.

    Forms with the same ``id_form_universal`` are parts of one checklist.  A checklist is
    complete if any part says so, and belongs to the day of its first sighting; years are pooled.
    """
    forms = flatten.explode_forms(Warehouse(spark, data_dir).pages([spec.OBSERVATIONS]))
    form = F.col("form")
    name = form["id_form_universal"]
    parts = forms.select(
        name.alias("name"),
        F.when(name.isNull(), F.col("page_id")).alias("page"),
        F.when(name.isNull(), F.col("form_pos")).alias("at"),
        F.coalesce(form["full_form"] == "1", F.lit(False)).alias("complete"),
        elements(form["sightings"]).alias("sightings"),
    )
    species = F.transform("sightings", lambda s: member(s["species"], "@id").try_cast("bigint"))
    days = F.transform("sightings", lambda s: local_date(instant(member(s["date"], "@ISO8601"))))
    # a NULL species in every part stands for the checklist itself
    nobody = F.array(F.lit(None).cast("bigint"))
    checklist = ["name", "page", "at"]
    rows = parts.select(*checklist, "complete", F.array_min(days).alias("day"), F.explode(F.array_union(nobody, F.coalesce(species, nobody))).alias("id_species"))
    rows = rows.groupBy(*checklist, "id_species").agg(F.max("complete").alias("complete"), F.min("day").alias("day"))
    whole = Window.partitionBy(*checklist)
    rows = rows.select("id_species", F.max("complete").over(whole).alias("complete"), F.min("day").over(whole).alias("day"))
    third = F.least(F.floor((F.dayofmonth("day") - 1) / 10), F.lit(2)) + 1
    period = (3 * (F.month("day") - 1) + third).cast("int")
    counts = rows.where("complete and day is not null").groupBy(period.alias("period"), "id_species").agg(F.count("*").alias("n_reports"))
    total = F.max(F.when(F.col("id_species").isNull(), F.col("n_reports"))).over(Window.partitionBy("period"))
    counts = counts.withColumn("n_checklists", total).where("id_species is not null")
    return counts.select("id_species", "period", "n_reports", "n_checklists", (F.col("n_reports") / F.col("n_checklists")).alias("rate"))


def _degrees(text: Column) -> Column:
    value = text.try_cast("double")
    return F.when(~F.isnan(value), value)


def occurrence_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sightings as Darwin Core occurrences and return them.

    Hidden sightings are withheld.  Those without a readable date, a species with a scientific
    name, or a usable point are rejected.  Three tables are written side by side:
    ``occurrences``, ``rejected`` (id and reason) and ``report`` (rows by outcome).
    """
    w = Warehouse(spark, data_dir)
    m = F.col("m")
    current = latest_versions(
        w.sightings(),
        hidden=F.coalesce((m["hidden"].try_cast("int") == 1) | (m["admin_hidden"].try_cast("int") == 1), F.lit(False)),
        eventDate=local_date(instant(F.col("date_text"))),
        species_id=F.col("id_species").try_cast("bigint"),
        individualCount=F.when(m["count"].rlike(INT_PATTERN) & ~m["estimation_code"].eqNullSafe("NO_VALUE"), m["count"].try_cast("int")),
        decimalLatitude=_degrees(m["coord_lat"]),
        decimalLongitude=_degrees(m["coord_lon"]),
    )
    # an id that several species share names none of them
    names = w.species_view().groupBy("species_id").agg(F.count("*").alias("n"), F.max("latin_name").alias("scientificName"), F.max("french_name").alias("vernacularName"))
    rows = current.join(joins.broadcast_if_small(names.where("n = 1").drop("n")), "species_id", "left")
    no_point = "decimalLatitude is null or decimalLongitude is null or (decimalLatitude = 0 and decimalLongitude = 0)"
    reason = (
        F.when(F.col("eventDate").isNull(), "no date")
        .when(F.coalesce(F.trim("scientificName"), F.lit("")) == "", "no scientific name")
        .when(F.expr(no_point), "no point")
    )
    outcome = F.when(F.col("hidden"), "withheld").when(reason.isNotNull(), "rejected").otherwise("exported")
    root = new_output_dir(spark, "occurrence_export")
    sorted_out = spark.read.parquet(tables.overwrite(rows.withColumn("reason", reason).withColumn("outcome", outcome), f"{root}/sorted"))
    exported = sorted_out.where("outcome = 'exported'").select(
        F.col("id_sighting").cast("string").alias("occurrenceID"),
        F.lit("HumanObservation").alias("basisOfRecord"),
        "eventDate", "scientificName", "vernacularName", "individualCount", "decimalLatitude", "decimalLongitude",
    )
    written = {
        "occurrences": exported,
        "rejected": sorted_out.where("outcome = 'rejected'").select("id_sighting", "reason"),
        "report": sorted_out.groupBy("outcome").agg(F.count("*").alias("n_sightings")),
    }
    paths = tables.overwrite_all(written, {name: f"{root}/{name}" for name in written})
    return spark.read.parquet(paths["occurrences"])

"""Jobs over pages in general and the nine dimension tables.

Each function takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow import spec
from faunaflow.functions import typing as vt
from faunaflow.functions.jsontext import int_text, parses, repair_count, repaired
from faunaflow.operators import flatten, records
from faunaflow.plans.inputs import Warehouse
from faunaflow.session import new_output_dir
from faunaflow.sinks import tables
from faunaflow.sources import pages as P

# ---------------------------------------------------------------- pages


def json_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: empty comment members repaired, their count, and whether the result parses."""
    p = P.read_pages(spark, data_dir)
    fixed = repaired(F.col("body"))
    return p.select(
        "page_id",
        repair_count(F.col("body")).alias("n_repairs"),
        fixed.alias("repaired_body"),
        parses(fixed).alias("valid_after"),
    )


def page_scan(spark: SparkSession, data_dir: str, table_name: str = spec.OBSERVATIONS, min_page: int = 1, max_page: int | None = 1000) -> DataFrame:
    """Landed pages of one table of the latest download with min_page <= page_no < max_page."""
    w = Warehouse(spark, data_dir)
    return P.page_range(w.all_pages, w.latest, table_name, min_page, max_page)


def envelope_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dimension page (all downloads and copies) as one row per element of data."""
    p = P.read_pages(spark, data_dir).where(F.col("table_name") != spec.OBSERVATIONS)
    recs = records.dimension_records(p, carry=("page_id", "table_name"), lower=False)
    return recs.select(
        "page_id", "pos", "table_name", F.col("rec")["id"].alias("record_id"), F.size("rec").cast("int").alias("n_members")
    )


def page_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed page classified as loaded, empty or corrupt, with its counts."""
    p = P.read_pages(spark, data_dir)
    body = repaired(F.col("body"))
    is_obs = F.col("table_name") == spec.OBSERVATIONS
    staged = p.select(
        "page_id",
        "table_name",
        is_obs.alias("_obs"),
        F.when(~is_obs, records.parse_dimension_page(body)).alias("_d"),
        F.when(is_obs, flatten.parse_observation_page(body)).alias("_o"),
    )
    d_valid = records.dimension_page_valid(F.col("_d"))
    o_valid = flatten.page_is_valid(F.col("_o"))
    forms = F.col("_o.data.forms")
    in_forms = F.aggregate(
        F.transform(F.coalesce(forms, F.array()), lambda f: F.coalesce(F.json_array_length(f["sightings"]), F.lit(0))),
        F.lit(0),
        lambda a, b: a + b,
    )
    n_sightings = F.coalesce(F.size("_o.data.sightings"), F.lit(0)) + in_forms
    valid = F.when(F.col("_obs"), o_valid).otherwise(d_valid)
    counted = staged.select(
        "page_id",
        "table_name",
        valid.alias("_valid"),
        F.when(~F.col("_obs") & d_valid, F.coalesce(F.size("_d.data"), F.lit(0))).cast("int").alias("n_records"),
        F.when(F.col("_obs") & o_valid, n_sightings).cast("int").alias("n_sightings"),
        F.when(F.col("_obs") & o_valid, F.coalesce(F.size(forms), F.lit(0))).cast("int").alias("n_forms"),
    )
    status = (
        F.when(~F.col("_valid"), F.lit("corrupt"))
        .when((F.coalesce("n_records", F.lit(0)) > 0) | (F.coalesce("n_sightings", F.lit(0)) > 0), F.lit("loaded"))
        .otherwise(F.lit("empty"))
    )
    return counted.select("page_id", "table_name", status.alias("status"), "n_records", "n_sightings", "n_forms")


def quarantine_split(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pages to load, quarantined pages with a reason).

    A page is quarantined when its repaired body is not JSON ('unparseable') or
    its top-level value has no data member ('no_data').
    """
    body = repaired(F.col("body"))
    # one pass over the document: the top-level member names (NULL unless it is a JSON object)
    keys = F.json_object_keys(body)
    reason = F.when(~parses(body), F.lit("unparseable")).when(
        ~F.coalesce(F.array_contains(keys, "data"), F.lit(False)), F.lit("no_data")
    )
    tagged = pages.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def corrupt_page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write undecodable pages with their bodies to a quarantine table; return what it holds, without the bodies."""
    _, bad = quarantine_split(P.read_pages(spark, data_dir))
    out = bad.select(
        "page_id", "snapshot", "table_name", "file_name", F.length("body").cast("bigint").alias("body_length"), "reason", "body"
    )
    path = tables.overwrite(out, new_output_dir(spark, "quarantine"))
    return spark.read.parquet(path).drop("body")


# ---------------------------------------------------------------- keys for the download


def active_taxo_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxonomic group ids that may be downloaded: access mode other than 'none' (missing passes)."""
    w = Warehouse(spark, data_dir)
    recs = records.dimension_records(w.pages(["taxo_groups"], copies="all"))
    rec = F.col("rec")
    active = ~F.coalesce(rec["access_mode"] == F.lit("none"), F.lit(False))
    ids = recs.where(active).select(rec["id"].alias("id"))
    return ids.where(int_text(F.col("id"))).select(F.col("id").try_cast("bigint").alias("id")).where(
        F.col("id").isNotNull()
    ).distinct()


def admin_unit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """All municipality ids (integer text), the keys of the per-municipality place download."""
    w = Warehouse(spark, data_dir)
    recs = records.dimension_records(w.pages(["local_admin_units"], copies="all"))
    ids = recs.select(F.col("rec")["id"].alias("id"))
    return ids.where(int_text(F.col("id"))).select(F.col("id").try_cast("bigint").alias("id")).where(
        F.col("id").isNotNull()
    ).distinct()


# ---------------------------------------------------------------- cleaning and purge


def blank_code_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality codes: '0' where insee or county is present but empty or null."""
    w = Warehouse(spark, data_dir)
    rec = F.col("rec")
    return w.admin_units().select(rec["id"].alias("record_id"), rec["insee"].alias("insee"), rec["county"].alias("county"))


def _name_of(rec: Column) -> Column:
    return F.when(F.col("table_name") == "species", rec["french_name"]).otherwise(rec["name"])


def duplicate_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places and species with every record of a repeated id removed."""
    w = Warehouse(spark, data_dir)
    recs = records.dimension_records(w.pages(list(spec.PURGED_TABLES)))
    kept = records.purge_repeated(recs, F.col("rec")["id"])
    return kept.select("table_name", F.col("rec")["id"].alias("id"), _name_of(F.col("rec")).alias("name"))


def duplicate_purge_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places and species keeping the first landed copy of each repeated id, with copy counts."""
    w = Warehouse(spark, data_dir)
    recs = records.dimension_records(w.pages(list(spec.PURGED_TABLES)), carry=("page_id", "table_name", "fetched_at"))
    flat = recs.select(
        "table_name",
        F.col("rec")["id"].alias("id"),
        _name_of(F.col("rec")).alias("name"),
        "fetched_at",
        "page_id",
        "pos",
    )
    kept = records.keep_first(flat, "id", order=("fetched_at", "page_id", "pos"))
    return kept.select("table_name", "id", "name", F.col("n_copies").cast("bigint").alias("n_copies"))


def v_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species view: species_id, french_name, latin_name (after the purge)."""
    return Warehouse(spark, data_dir).species_view()


def v_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places view: place, municipality name and code, county (inner joins)."""
    return Warehouse(spark, data_dir).places_view()


# ---------------------------------------------------------------- typing


def _dimension_values(w: Warehouse, snapshot: str | None = None) -> DataFrame:
    recs = records.dimension_records(w.pages(exclude=[spec.OBSERVATIONS], snapshot=snapshot))
    return recs.select("table_name", F.col("rec")["id"].alias("record_id"), F.explode("rec").alias("column_name", "value"))


def _is_nested(v: Column) -> Column:
    return (v.startswith("{") | v.startswith("[")) & parses(v)


def profile(values: DataFrame) -> DataFrame:
    """(table_name, column_name, value_type, n) over non-null scalar values."""
    scalars = values.where(F.col("value").isNotNull() & ~_is_nested(F.col("value")))
    classed = scalars.select("table_name", "column_name", vt.value_class(F.col("column_name"), F.col("value")).alias("value_type"))
    return classed.groupBy("table_name", "column_name", "value_type").agg(F.count(F.lit(1)).alias("n"))


def type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the latest dimension records classified by the typing rules, counted."""
    return profile(_dimension_values(Warehouse(spark, data_dir)))


def infer_schema(values: DataFrame, overrides: DataFrame) -> DataFrame:
    """One Spark type per (table_name, column_name), widened over all values, then overridden."""
    columns = values.select("table_name", "column_name").distinct()
    classes = profile(values).groupBy("table_name", "column_name").agg(F.collect_set("value_type").alias("classes"))
    inferred = columns.join(classes, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", vt.widened_type(F.coalesce("classes", F.array().cast("array<string>"))).alias("_inferred")
    )
    forced = overrides.select("table_name", "column_name", F.col("spark_type").alias("_forced")).dropDuplicates(
        ["table_name", "column_name"]
    )
    return inferred.join(forced, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        F.coalesce("_forced", "_inferred").alias("spark_type"),
        F.col("_forced").isNotNull().alias("overridden"),
    )


def schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types of the latest dimension tables, with widening and user overrides."""
    w = Warehouse(spark, data_dir)
    return infer_schema(_dimension_values(w), w.table("type_overrides"))


def _rejects(values: DataFrame, schema: DataFrame) -> DataFrame:
    typed = values.join(schema.select("table_name", "column_name", F.col("spark_type").alias("target_type")), ["table_name", "column_name"])
    bad = typed.where(
        F.col("value").isNotNull() & (F.col("value") != "") & ~F.coalesce(vt.fits(F.col("value"), F.col("target_type")), F.lit(False))
    )
    return bad.select("table_name", "record_id", "column_name", "value", "target_type")


def _cast_value(v: Column, t: str) -> Column:
    if t == "string":
        return v
    cast = F.try_to_timestamp(v) if t == "timestamp" else v.try_cast(t)
    # a value that the rejects table lists is stored as NULL
    return F.when((v != "") & vt.fits(v, F.lit(t)), cast)


def schema_apply_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed dimension tables and a rejects table; return the rejected values."""
    w = Warehouse(spark, data_dir)
    values = _dimension_values(w)
    schema = infer_schema(values, w.table("type_overrides"))
    # the schema itself (one row per column) is small and is needed to build the typed projections
    types: dict[str, list[tuple[str, str]]] = {}
    for r in schema.orderBy("table_name", "column_name").collect():
        types.setdefault(r["table_name"], []).append((r["column_name"], r["spark_type"]))
    root = new_output_dir(spark, "typed")
    for table, cols in types.items():
        recs = w.records(table)
        typed = recs.select(*[_cast_value(F.col("rec")[c], t).alias(c) for c, t in cols])
        tables.overwrite(typed, f"{root}/{table}")
    rejects_path = tables.overwrite(_rejects(values, schema), f"{root}/_rejects")
    return spark.read.parquet(rejects_path)


# ---------------------------------------------------------------- loads


def repeated_keys(recs: DataFrame) -> DataFrame:
    """(table_name, n) of tables whose non-null id repeats."""
    ids = recs.select("table_name", F.col("rec")["id"].alias("id")).where(F.col("id").isNotNull())
    dup = ids.groupBy("table_name", "id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return dup.groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))


def load_dimensions(w: Warehouse) -> DataFrame:
    """Latest dimension records, blank codes defaulted, places and species purged; checks keys."""
    recs = records.dimension_records(w.pages(exclude=[spec.OBSERVATIONS]))
    recs = recs.withColumn("rec", records.blank_code_default(F.col("rec")))
    purged_tables = F.col("table_name").isin(list(spec.PURGED_TABLES))
    purged = records.purge_repeated(recs.where(purged_tables), F.col("rec")["id"])
    # the key check, an inference pass and several writes read these records: parse the pages once
    # and store the records in the checkpoint folder
    loaded = recs.where(~purged_tables).unionByName(purged).checkpoint(eager=True)
    bad = repeated_keys(loaded.where(~purged_tables)).collect()
    if bad:
        names = ", ".join(sorted(r["table_name"] for r in bad))
        raise ValueError(f"repeated ids in dimension tables that are not purged: {names}")
    return loaded


def dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine dimension tables of the latest download; return their (record, member) values."""
    w = Warehouse(spark, data_dir)
    recs = load_dimensions(w)
    root = new_output_dir(spark, "dimensions")
    long = recs.select("table_name", F.col("rec")["id"].alias("record_id"), F.explode("rec").alias("column_name", "value"))
    long = long.where(F.col("value").isNotNull())
    # one long table partitioned by dimension; each partition is that dimension's key/value store
    path = tables.overwrite(long, f"{root}/dimension_values", partition_by=["table_name"])
    return spark.read.parquet(path).select("table_name", "record_id", "column_name", "value")


def typed_dimension_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine dimension tables of the latest download with their inferred types, and profile them.

    Records are those of the dimension load (repaired pages, blank codes
    defaulted, repeated place and species ids purged).  Types come from a
    profile of every value with the user's overrides (``infer_schema``); a
    value that does not fit its type is stored as NULL, and
    ``schema_apply_rejects`` lists those.  The result is read back from the
    written tables: one row per (table_name, column_name) with its spark_type,
    the table's n_rows and the column's n_non_null.
    """
    w = Warehouse(spark, data_dir)
    recs = load_dimensions(w)
    values = recs.select("table_name", F.col("rec")["id"].alias("record_id"), F.explode("rec").alias("column_name", "value"))
    schema = infer_schema(values, w.table("type_overrides"))
    # one row per column: small, and needed to build each table's projection
    types: dict[str, list[tuple[str, str]]] = {}
    for r in schema.orderBy("table_name", "column_name").collect():
        types.setdefault(r["table_name"], []).append((r["column_name"], r["spark_type"]))
    root = new_output_dir(spark, "typed_dimensions")
    reports = []
    for table, cols in types.items():
        typed = recs.where(F.col("table_name") == table).select(
            *[_cast_value(F.col("rec")[c], t).alias(c) for c, t in cols]
        )
        stored = spark.read.parquet(tables.overwrite(typed, f"{root}/{table}"))
        counts = stored.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count(stored[f"`{c}`"]).alias(f"_{i}") for i, (c, _) in enumerate(cols)])
        per_column = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("spark_type"), F.col(f"_{i}").alias("n_non_null"))
                for i, (c, t) in enumerate(cols)
            ]
        )
        reports.append(
            counts.select(F.lit(table).alias("table_name"), F.inline(per_column), "n_rows").select(
                "table_name", "column_name", "spark_type", "n_rows", "n_non_null"
            )
        )
    if not reports:
        return spark.createDataFrame([], "table_name string, column_name string, spark_type string, n_rows bigint, n_non_null bigint")
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def _columns_of(recs: DataFrame) -> list[str]:
    # distinct member names: as many as the table has columns
    return sorted(r[0] for r in recs.select(F.explode(F.map_keys("rec"))).distinct().collect())


def _as_table(recs: DataFrame, cols: list[str]) -> DataFrame:
    return recs.select(*[F.col("rec")[c].alias(c) for c in cols])


def table_append_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest species batch to the previous one by name, adding new columns."""
    w = Warehouse(spark, data_dir)
    path = new_output_dir(spark, "species_appended")
    second = records.dimension_records(w.pages(["species"], copies="all"))
    first_cols: list[str] = []
    if w.previous:
        first = records.dimension_records(w.pages(["species"], snapshot=w.previous, copies="all"))
        first_cols = _columns_of(first)
        tables.append_evolving(spark, _as_table(first, first_cols), path)
    tables.append_evolving(spark, _as_table(second, _columns_of(second)), path)
    stored = tables.read_evolved(spark, path)
    counts = stored.agg(F.count(F.lit(1)).alias("_total"), *[F.count(F.col(c)).alias(c) for c in stored.columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in stored.columns)
    long = counts.selectExpr("_total", f"stack({len(stored.columns)}, {stack}) as (column_name, n_nonnull)")
    firsts = F.array(*[F.lit(c) for c in first_cols]) if first_cols else F.array().cast("array<string>")
    return long.select(
        "column_name",
        F.col("_total").alias("n_rows_total"),
        F.col("n_nonnull").cast("bigint").alias("n_nonnull"),
        F.array_contains(firsts, F.col("column_name")).alias("first_batch"),
    )


def table_overwrite(spark: SparkSession, data_dir: str, table: str = "taxo_groups") -> DataFrame:
    """Load a dimension from the previous download, then replace it in full from the latest."""
    w = Warehouse(spark, data_dir)
    path = new_output_dir(spark, table)
    if w.previous:
        old = w.records(table, snapshot=w.previous)
        tables.overwrite(_as_table(old, _columns_of(old)), path)
    new = w.records(table)
    cols = _columns_of(new) or ["id"]
    tables.overwrite(_as_table(new, cols), path)
    stored = spark.read.parquet(path)
    pick = [F.col(c) if c in stored.columns else F.lit(None).cast("string").alias(c) for c in ("id", "name", "access_mode")]
    return stored.select(*pick)


# ---------------------------------------------------------------- reference SQL of the page-level jobs
# Plain SQL over the api_pages table, stating what the jobs above return.

PAGE_SCAN_SQL = """
SELECT page_id, table_name, key_id, page_no, file_name, body FROM api_pages
WHERE snapshot = (SELECT MAX(snapshot) FROM api_pages) AND table_name = 'observations'
  AND page_no >= 1 AND page_no < 1000
"""

JSON_REPAIR_SQL = """
SELECT page_id,
  CAST((length(body) - length(replace(body, '"comment": ,', ''))) / length('"comment": ,') AS INTEGER) AS n_repairs,
  replace(body, '"comment": ,', '"comment": "!!!Commentaire supprimé car caractère incorrect",') AS repaired_body,
  json_valid(replace(body, '"comment": ,', '"comment": "!!!Commentaire supprimé car caractère incorrect",')) AS valid_after
FROM api_pages
"""

# Pages of the latest download, one copy per chain page (the restarted run's copy), comment repaired.
_LATEST_PAGES_SQL = """
latest AS (
  SELECT page_id, table_name, key_id, page_no, fetched_at,
         replace(body, '"comment": ,', '"comment": "!!!Commentaire supprimé car caractère incorrect",') AS b
  FROM api_pages
  WHERE snapshot = (SELECT MAX(snapshot) FROM api_pages)
  QUALIFY row_number() OVER (PARTITION BY table_name, key_id, page_no ORDER BY fetched_at DESC, page_id DESC) = 1)
"""

ACTIVE_TAXO_GROUPS_SQL = """
WITH p AS (
  SELECT replace(body, '"comment": ,', '"comment": "!!!Commentaire supprimé car caractère incorrect",') AS b
  FROM api_pages WHERE snapshot = (SELECT MAX(snapshot) FROM api_pages) AND table_name = 'taxo_groups'),
r AS (SELECT unnest(json_extract(b, '$.data[*]')) AS rec FROM p WHERE json_valid(b) AND json_type(b, '$.data') = 'ARRAY'),
v AS (SELECT json_extract_string(rec, '$.id') AS id, json_extract_string(rec, '$.access_mode') AS mode FROM r)
SELECT DISTINCT TRY_CAST(id AS BIGINT) AS id FROM v
WHERE (mode IS NULL OR mode <> 'none') AND regexp_full_match(id, '-?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL
"""

ADMIN_UNIT_KEYS_SQL = """
WITH p AS (
  SELECT replace(body, '"comment": ,', '"comment": "!!!Commentaire supprimé car caractère incorrect",') AS b
  FROM api_pages WHERE snapshot = (SELECT MAX(snapshot) FROM api_pages) AND table_name = 'local_admin_units'),
r AS (SELECT unnest(json_extract(b, '$.data[*]')) AS rec FROM p WHERE json_valid(b) AND json_type(b, '$.data') = 'ARRAY'),
v AS (SELECT json_extract_string(rec, '$.id') AS id FROM r)
SELECT DISTINCT TRY_CAST(id AS BIGINT) AS id FROM v
WHERE regexp_full_match(id, '-?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL
"""

BLANK_CODE_DEFAULT_SQL = "WITH " + _LATEST_PAGES_SQL + """,
r AS (SELECT unnest(json_extract(b, '$.data[*]')) AS rec FROM latest
      WHERE table_name = 'local_admin_units' AND json_valid(b) AND json_type(b, '$.data') = 'ARRAY')
SELECT json_extract_string(rec, '$.id') AS record_id,
  CASE WHEN json_exists(rec, '$.insee') THEN COALESCE(NULLIF(json_extract_string(rec, '$.insee'), ''), '0') END AS insee,
  CASE WHEN json_exists(rec, '$.county') THEN COALESCE(NULLIF(json_extract_string(rec, '$.county'), ''), '0') END AS county
FROM r
"""

DUPLICATE_PURGE_SQL = "WITH " + _LATEST_PAGES_SQL + """,
r AS (SELECT table_name, unnest(json_extract(b, '$.data[*]')) AS rec FROM latest
      WHERE table_name IN ('places', 'species') AND json_valid(b) AND json_type(b, '$.data') = 'ARRAY'),
k AS (SELECT table_name, json_extract_string(rec, '$.id') AS id,
             CASE table_name WHEN 'species' THEN json_extract_string(rec, '$.french_name')
                             ELSE json_extract_string(rec, '$.name') END AS name FROM r)
SELECT table_name, id, name FROM k
QUALIFY id IS NULL OR COUNT(*) OVER (PARTITION BY table_name, id) = 1
"""

ENVELOPE_ROWS_SQL = """
WITH p AS (
  SELECT page_id, table_name,
         replace(body, '"comment": ,', '"comment": "!!!Commentaire supprimé car caractère incorrect",') AS b
  FROM api_pages WHERE table_name <> 'observations'),
l AS (SELECT page_id, table_name, json_extract(b, '$.data[*]') AS l FROM p
      WHERE json_valid(b) AND json_type(b, '$.data') = 'ARRAY'),
e AS (SELECT page_id, table_name, unnest(l) AS rec, generate_subscripts(l, 1) - 1 AS pos FROM l)
SELECT page_id, CAST(pos AS INTEGER) AS pos, table_name,
  CASE WHEN json_type(rec) = 'OBJECT' THEN json_extract_string(rec, '$.id') END AS record_id,
  CASE WHEN json_type(rec) = 'OBJECT' THEN CAST(len(json_keys(rec)) AS INTEGER) END AS n_members
FROM e
"""

# The species view: species records after removing every repeated id, id as an integer.
V_SPECIES_SQL = "WITH " + _LATEST_PAGES_SQL + """,
r AS (SELECT unnest(json_extract(b, '$.data[*]')) AS rec FROM latest
      WHERE table_name = 'species' AND json_valid(b) AND json_type(b, '$.data') = 'ARRAY'),
k AS (SELECT json_extract_string(rec, '$.id') AS id, json_extract_string(rec, '$.french_name') AS french_name,
             json_extract_string(rec, '$.latin_name') AS latin_name FROM r)
SELECT TRY_CAST(id AS BIGINT) AS species_id, french_name, latin_name FROM k
QUALIFY id IS NULL OR COUNT(*) OVER (PARTITION BY id) = 1
"""

# The places view: purged places inner joined to municipalities (blank codes as '0') and counties.
V_PLACES_SQL = "WITH " + _LATEST_PAGES_SQL + """,
r AS (SELECT table_name, unnest(json_extract(b, '$.data[*]')) AS rec FROM latest
      WHERE table_name IN ('places', 'local_admin_units', 'territorial_units')
        AND json_valid(b) AND json_type(b, '$.data') = 'ARRAY'),
p AS (SELECT json_extract_string(rec, '$.id') AS id, json_extract_string(rec, '$.name') AS name,
             TRY_CAST(json_extract_string(rec, '$.id_commune') AS BIGINT) AS id_commune
      FROM r WHERE table_name = 'places'
      QUALIFY id IS NULL OR COUNT(*) OVER (PARTITION BY id) = 1),
m AS (SELECT TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) AS id, json_extract_string(rec, '$.name') AS municipality,
             CASE WHEN json_exists(rec, '$.insee') THEN COALESCE(NULLIF(json_extract_string(rec, '$.insee'), ''), '0') END AS insee,
             TRY_CAST(json_extract_string(rec, '$.id_canton') AS BIGINT) AS id_canton
      FROM r WHERE table_name = 'local_admin_units'),
t AS (SELECT TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) AS id, json_extract_string(rec, '$.name') AS county
      FROM r WHERE table_name = 'territorial_units')
SELECT TRY_CAST(p.id AS BIGINT) AS places_id, p.name AS places_name, m.municipality, m.insee, t.county
FROM p JOIN m ON p.id_commune = m.id JOIN t ON m.id_canton = t.id
"""

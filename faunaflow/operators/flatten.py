"""Observation pages to one row per sighting, and sightings to observation columns.

An observation page is ``{"data": {"sightings": [...], "forms": [...]}}``; a
form carries header members and its own ``sightings``.  Every sighting, stand
alone or inside a form, becomes exactly one row identified by
(page_id, in_form, form_pos, pos).

Parsing keeps each JSON object as an ordered map of member -> text (nested
values stay JSON text), which preserves member order, unknown members and the
difference between an absent member and an explicit null.  The body is parsed
once per page; each nested level is parsed once where it is used.  Everything
is a narrow projection or a generator: flattening never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow import spec
from faunaflow.functions import geo, render
from faunaflow.functions.jsontext import PARSE_OPTIONS, as_array_of_maps, as_map, dedup_keys, elements, member, objects, once, page_data, repaired
from faunaflow.functions.text import sanitize
from faunaflow.functions.timeparts import instant, local_year

STRING_MAP = "map<string,string>"
POSITION = ("page_id", "in_form", "form_pos", "pos")


def _empty_map() -> Column:
    return F.create_map().cast(STRING_MAP)


def parse_observation_page(body: Column) -> Column:
    """Parse a (repaired) observation body into struct<data>; NULL unless it is JSON.

    Sightings and forms that are not objects become NULL.  Only a page holding
    such elements, or lacking one of the two arrays, is read a second time.
    """

    def data(page: Column) -> Column:
        def array(name: str) -> Column:
            each = objects(F.from_json(body, f"struct<data: struct<{name}: array<string>>>", PARSE_OPTIONS)["data"][name])
            return F.coalesce(page["data"][name], F.when(F.contains(body, F.lit(f'"{name}"')), each)).alias(name)

        return F.when(page.isNotNull(), F.struct(F.struct(array("sightings"), array("forms")).alias("data")))

    return once(page_data(body, "struct<sightings: array<map<string,string>>, forms: array<map<string,string>>>"), data)


def page_is_valid(parsed: Column) -> Column:
    """True when the page is a JSON document."""
    return parsed.isNotNull()


def explode_sightings(pages: DataFrame, carry: Sequence[str] = ("page_id",)) -> DataFrame:
    """One row per sighting of the observation pages (stand-alone and in forms).

    Output: carried page columns, in_form, form_pos (NULL outside forms), pos
    (0-based in its array), s (the sighting as an ordered map) and form (the
    enclosing form as an ordered map, NULL outside forms).  Pages that do not
    parse give nothing; a form without sightings gives nothing.
    """
    parsed = pages.select(*carry, parse_observation_page(repaired(F.col("body"))).alias("_p"))
    no_sightings = F.array().cast(f"array<{STRING_MAP}>")

    def sighting_row(in_form: Column, form_pos: Column, pos: Column, s: Column, form: Column) -> Column:
        return F.struct(
            in_form.alias("in_form"),
            form_pos.cast("int").alias("form_pos"),
            pos.cast("int").alias("pos"),
            s.alias("s"),
            form.alias("form"),
        )

    alone = F.transform(
        F.coalesce(F.col("_p.data.sightings"), no_sightings),
        lambda s, i: sighting_row(F.lit(False), F.lit(None), i, s, F.lit(None).cast(STRING_MAP)),
    )
    in_forms = F.flatten(
        F.transform(
            F.coalesce(F.col("_p.data.forms"), no_sightings),
            lambda f, j: F.transform(
                F.coalesce(elements(f["sightings"]), no_sightings),
                lambda s, i: sighting_row(F.lit(True), j, i, s, f),
            ),
        )
    )
    return parsed.select(*carry, F.inline(F.concat(alone, in_forms)))


def form_header(form: Column, name: str, respect_order: bool = True) -> Column:
    """A form header member for its sightings.

    With ``respect_order`` the member is inherited only when it comes before the
    form's sightings member in the document (the historical behaviour);
    otherwise it is taken wherever it is.
    """
    if not respect_order:
        return form[name]
    keys = F.map_keys(form)
    at = F.array_position(keys, name)
    return F.when((at > 0) & (at < F.array_position(keys, "sightings")), form[name])


def observer_parts(observers: Column) -> Column:
    """Each observer with its nested blocks parsed once: struct(o, ext, mort, col).

    Inside higher-order functions Spark does not share repeated
    sub-expressions, so every parse is done in its own transform and later
    steps only read struct fields.
    """
    deduped = F.transform(observers, lambda o: dedup_keys(o))
    with_ext = F.transform(deduped, lambda o: F.struct(o.alias("o"), as_map(o["extended_info"]).alias("ext")))
    raw = F.transform(
        with_ext,
        lambda x: F.struct(
            x["o"].alias("o"),
            x["ext"].alias("ext"),
            as_map(x["ext"]["mortality"]).alias("mort"),
            as_map(x["ext"]["colony"]).alias("col"),
        ),
    )
    return F.transform(
        raw,
        lambda x: F.struct(x["o"].alias("o"), x["ext"].alias("ext"), dedup_keys(x["mort"]).alias("mort"), dedup_keys(x["col"]).alias("col")),
    )


def observer_record(x: Column) -> Column:
    """Flatten one observer (a struct from ``observer_parts``) into a map of output column -> text.

    Scalars keep their member name; stamps become their '@ISO8601' text, the
    atlas code its '#text'; details and behaviours are rendered; comments are
    sanitized.  extended_info is spread into prefixed mortality and colony
    leaves, the nest-counter renderings and the bearded-vulture block.  A member
    absent from the observer is absent from the map, so a fold can tell absent
    (keep the earlier value) from explicit null (overwrite).
    """
    o, ext = x["o"], x["ext"]
    stamps = list(spec.OBSERVER_STAMPS)

    def value(k: Column, v: Column) -> Column:
        return (
            F.when(k.isin(stamps), member(v, "@ISO8601"))
            .when(k == "atlas_code", member(v, "#text"))
            .when(k == "details", render.details_list(v))
            .when(k == "behaviours", render.behaviours_list(v))
            .when(k.isin(list(spec.SANITIZED_MEMBERS)), sanitize(v))
            .otherwise(v)
        )

    top = F.map_filter(F.transform_values(o, value), lambda k, v: k != "extended_info")
    mortality = F.transform_values(
        F.transform_keys(x["mort"], lambda k, v: F.concat(F.lit("extended_info_mortality_"), k)),
        lambda k, v: F.when(k == "extended_info_mortality_comment", sanitize(v)).otherwise(v),
    )
    colony = F.transform_keys(x["col"], lambda k, v: F.concat(F.lit("extended_info_colony_"), k))
    has_ext = F.coalesce(F.map_contains_key(ext, "colony_extended"), F.lit(False))
    has_gyp = F.coalesce(F.map_contains_key(ext, "gypaetus_barbatus"), F.lit(False))
    has_form = F.coalesce(F.map_contains_key(o, "id_form"), F.lit(False))
    extras = [
        F.when(has_ext, F.create_map(
            F.lit("extended_info_colony_extended_list"), render.colony_extended_list(ext),
            F.lit("extended_info_colony_extended_plain"), render.colony_extended_plain(ext),
        )),
        F.when(has_gyp, F.create_map(F.lit("extended_info_gypaetus_barbatus_data"), ext["gypaetus_barbatus"])),
        F.when(has_form, F.create_map(F.lit("id_form_observer"), o["@id"])),
    ]
    parts = [top, mortality, colony, *extras]
    return F.map_concat(*[F.coalesce(p, _empty_map()) for p in parts])


_BUILT: dict = {}


def _built(name: str, build) -> Column:
    """Build a large column expression once per Spark context and reuse it.

    The observer fold is a deep tree of higher-order functions; assembling it
    from Python costs hundreds of gateway calls, so queries share one copy.
    """
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    cached = _BUILT.get(name)
    if cached is None or cached[0] is not sc:
        cached = (sc, build())
        _BUILT[name] = cached
    return cached[1]


def merge_observers(observers: Column) -> Column:
    """Fold the observers into one record: the last observer holding a member wins.

    An explicit null overwrites; an absent member keeps the earlier value.
    Mortality and colony merge per leaf; rendered lists are replaced whole.
    NULL when the sighting has no observers array.
    """
    return _last_wins(F.transform(observer_parts(observers), observer_record))


def _last_wins(observer_records: Column) -> Column:
    return F.aggregate(
        observer_records,
        _empty_map(),
        lambda acc, m: F.map_concat(F.map_filter(acc, lambda k, v: ~F.map_contains_key(m, k)), m),
    )


def merge_members(observers: Column, members: Sequence[str]) -> Column:
    """Fold only the given plain members and stamps; texts stay as they were sent.

    Nothing else is parsed or rendered, so jobs that compare a few values read little.
    """
    stamps = list(spec.OBSERVER_STAMPS)

    def record(o: Column) -> Column:
        kept = F.map_filter(dedup_keys(o), lambda k, v: k.isin(list(members)))
        return F.transform_values(kept, lambda k, v: F.when(k.isin(stamps), member(v, "@ISO8601")).otherwise(v))

    return _last_wins(F.transform(observers, record))


def sightings(
    pages: DataFrame, carry: Sequence[str] = ("page_id",), keep_observers: bool = False, members: Sequence[str] | None = None
) -> DataFrame:
    """Flattened sightings with their merged observer record.

    Columns: carried page columns, in_form, form_pos, pos, date_text,
    id_species, id_place (texts), n_observers, the three form headers both as
    inherited by member order (id_form_universal, time_start, time_stop) and
    regardless of order (*_any), and ``m``, the merged observer map.  With
    ``keep_observers`` the parsed observers array is kept as ``observers``; with
    ``members`` only these observer members are folded (see ``merge_members``).
    """
    rows = explode_sightings(pages, carry)
    observers = as_array_of_maps(F.col("s")["observers"])
    headers = []
    for h in spec.FORM_HEADER:
        headers.append(form_header(F.col("form"), h).alias(h))
        headers.append(form_header(F.col("form"), h, respect_order=False).alias(h + "_any"))
    staged = rows.select(
        *carry,
        "in_form",
        "form_pos",
        "pos",
        member(F.col("s")["date"], "@ISO8601").alias("date_text"),
        member(F.col("s")["species"], "@id").alias("id_species"),
        member(F.col("s")["place"], "@id").alias("id_place"),
        *headers,
        observers.alias("observers"),
    )
    if members is None:
        merged = _built("merged_observers", lambda: merge_observers(F.col("observers")))
    else:
        merged = merge_members(F.col("observers"), members)
    out = staged.select(
        "*",
        F.coalesce(F.size("observers"), F.lit(0)).alias("n_observers"),
        merged.alias("m"),
    )
    return out if keep_observers else out.drop("observers")


def _typed(m: Column, key: str, spark_type: str) -> Column:
    v = m[key]
    if spark_type == "string":
        return v
    # blank or non-castable text gives NULL
    return v.try_cast(spark_type)


def observation_columns(df: DataFrame, tz: str = spec.DEFAULT_TZ, compat: bool = True) -> list[Column]:
    """The 73 observation columns from a flattened sightings frame.

    ``compat=True`` reproduces the historical quirks: form headers only when
    they precede the sightings member, id_form holding the observer's @id and
    the all-members nest-counter text.  ``compat=False`` corrects them.
    """
    m = F.col("m")
    cols: list[Column] = []
    for h in spec.FORM_HEADER:
        cols.append(F.col(h if compat else h + "_any").alias(h))
    date = instant(F.col("date_text"))
    cols += [
        date.alias("date"),
        F.col("id_species").try_cast("bigint").alias("id_species"),
        F.col("id_place").try_cast("bigint").alias("id_place"),
    ]
    for out, key, t in spec.OBSERVER_SCALARS:
        cols.append(_typed(m, key, t).alias(out))
    id_form = m["id_form_observer"] if compat else m["id_form"]
    cols.append(id_form.try_cast("bigint").alias("id_form"))
    for key, out in spec.OBSERVER_STAMPS.items():
        cols.append(instant(m[key]).alias(out))
    cols += [m["details"].alias("details_list"), m["behaviours"].alias("behaviours_list")]
    for k in spec.MORTALITY_KEYS:
        cols.append(m["extended_info_mortality_" + k].alias("extended_info_mortality_" + k))
    for k in spec.COLONY_KEYS:
        cols.append(m["extended_info_colony_" + k].alias("extended_info_colony_" + k))
    ce = "extended_info_colony_extended_list" if compat else "extended_info_colony_extended_plain"
    cols.append(m[ce].alias("extended_info_colony_extended_list"))
    cols.append(m["extended_info_gypaetus_barbatus_data"].alias("extended_info_gypaetus_barbatus_data"))
    lon = _typed(m, "coord_lon", "double")
    lat = _typed(m, "coord_lat", "double")
    cols += [
        geo.lambert93_point(lon, lat).alias("the_geom"),
        geo.lambert93_x(lon, lat).alias("coord_lon_l93"),
        geo.lambert93_y(lon, lat).alias("coord_lat_l93"),
        local_year(date, tz).alias("date_year"),
    ]
    return cols


def observations(
    pages: DataFrame,
    carry: Sequence[str] = ("page_id",),
    tz: str = spec.DEFAULT_TZ,
    compat: bool = True,
    positions: bool = True,
) -> DataFrame:
    """The observations table: one row per sighting, 73 typed columns.

    With ``positions`` the carried page columns and in_form, form_pos, pos are
    kept in front, so rows can be traced back to their page.
    """
    flat = sightings(pages, carry).withColumn("m", observer_fields(F.col("m")))
    lead = [*carry, "in_form", "form_pos", "pos"] if positions else []
    return flat.select(*lead, *observation_columns(flat, tz, compat))


OBSERVATION_COLUMN_COUNT = 73


def observer_fields(m: Column) -> Column:
    """The members of a merged observer record that observation columns read, as a struct of texts.

    A map is searched from its start for every member read from it.  With some sixty columns
    that costs more than parsing the page, so the record is spread once.
    """
    names = [key for _, key, _ in spec.OBSERVER_SCALARS]
    names += ["id_form_observer", "id_form", *spec.OBSERVER_STAMPS, "details", "behaviours", "coord_lat", "coord_lon"]
    names += [f"extended_info_mortality_{k}" for k in spec.MORTALITY_KEYS] + [f"extended_info_colony_{k}" for k in spec.COLONY_KEYS]
    names += [f"extended_info_{k}" for k in ("colony_extended_list", "colony_extended_plain", "gypaetus_barbatus_data")]
    schema = ", ".join(f"`{n}` string" for n in dict.fromkeys(names))
    return F.from_json(F.to_json(m), schema, PARSE_OPTIONS)


def explode_forms(pages: DataFrame, carry: Sequence[str] = ("page_id",)) -> DataFrame:
    """One row per element of data.forms (forms without sightings included): carry, form_pos, form."""
    parsed = pages.select(*carry, parse_observation_page(repaired(F.col("body"))).alias("_p"))
    return parsed.select(*carry, F.posexplode(F.col("_p.data.forms")).alias("form_pos", "form")).select(
        *carry, F.col("form_pos").cast("int").alias("form_pos"), "form"
    )


def explode_observers(sightings_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per observer object (not merged) of sightings kept with their observers array."""
    return sightings_df.select(*keep, F.posexplode(F.col("observers")).alias("observer_pos", "o")).withColumn(
        "o", dedup_keys(F.col("o"))
    )

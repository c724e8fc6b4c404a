"""Dimension pages to records, blank-code defaults and the repeated-id purge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow import spec
from faunaflow.functions.jsontext import PARSE_OPTIONS, dedup_keys, objects, once, page_data, repaired

def parse_dimension_page(body: Column) -> Column:
    """Parse a (repaired) dimension body into struct<data: array<map>>; NULL unless it is JSON.

    Elements of data that are not objects become NULL.  Only a page holding such
    elements is read a second time, element by element.
    """

    def data(page: Column) -> Column:
        each = objects(F.from_json(body, "struct<data: array<string>>", PARSE_OPTIONS)["data"])
        return F.when(page.isNotNull(), F.struct(F.coalesce(page["data"], each).alias("data")))

    return once(page_data(body, "array<map<string,string>>"), data)


def dimension_records(pages: DataFrame, carry: Sequence[str] = ("page_id", "table_name"), lower: bool = True) -> DataFrame:
    """One row per element of ``data`` of each dimension page: carry, pos, rec.

    ``rec`` is the element as an ordered map of member -> text (strings as is,
    numbers and booleans as their JSON text, objects and arrays as compact
    JSON, explicit nulls as NULL values).  Repeated members keep the last
    value; member names are lower-cased with ``lower``, so names that differ
    only in case are one member.  An element that is not an object has a NULL
    ``rec``.  Pages that do not parse, or whose data is not an array, give nothing.
    """
    parsed = pages.select(*carry, parse_dimension_page(repaired(F.col("body"))).alias("_p"))
    rows = parsed.select(*carry, F.posexplode(F.col("_p.data")).alias("pos", "rec"))
    rec = dedup_keys(F.col("rec"), lower)
    return rows.select(*carry, F.col("pos").cast("int").alias("pos"), rec.alias("rec"))


def dimension_page_valid(parsed: Column) -> Column:
    """True when the page is a JSON document."""
    return parsed.isNotNull()


def blank_code_default(rec: Column, members: Sequence[str] = spec.BLANK_CODE_MEMBERS) -> Column:
    """Give code members present with an empty or null value the code '0'.

    Absent members stay absent; whitespace-only text is not empty.
    """
    return F.transform_values(
        rec,
        lambda k, v: F.when(k.isin(list(members)) & (F.coalesce(v, F.lit("")) == ""), F.lit("0")).otherwise(v),
    )


def purge_repeated(records: DataFrame, key: Column | str, by: Sequence[str] = ("table_name",)) -> DataFrame:
    """Remove every record whose key occurs more than once within its group.

    No copy of a repeated key survives; records with a NULL key are all kept.
    The repeated keys are found with a partially aggregated count (safe with a
    hot key) and removed with an anti-join, which adaptive execution broadcasts
    when the list of repeated keys is small.
    """
    k = F.col(key) if isinstance(key, str) else key
    keyed = records.withColumn("_key", k)
    repeated = (
        keyed.where(F.col("_key").isNotNull())
        .groupBy(*by, "_key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*by, "_key")
    )
    return keyed.join(repeated, [*by, "_key"], "left_anti").drop("_key")


def keep_first(records: DataFrame, key: str, order: Sequence[str], by: Sequence[str] = ("table_name",)) -> DataFrame:
    """Keep the first record of each repeated key (smallest ``order``) and count copies.

    Done as an aggregation (min_by over the whole record) so a key holding a
    large share of the rows is still combined map-side.  Records with a NULL
    key are all kept, each with n_copies 1.
    """
    payload = [c for c in records.columns if c not in (*by, key)]
    rank = F.struct(*order)
    keyed = records.where(F.col(key).isNotNull())
    firsts = keyed.groupBy(*by, key).agg(
        F.min_by(F.struct(*payload), rank).alias("_r"), F.count(F.lit(1)).alias("n_copies")
    )
    firsts = firsts.select(*by, key, "_r.*", "n_copies")
    nulls = records.where(F.col(key).isNull()).withColumn("n_copies", F.lit(1).cast("bigint"))
    return firsts.unionByName(nulls.select(*firsts.columns))

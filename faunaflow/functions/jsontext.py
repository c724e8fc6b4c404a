"""JSON text helpers: the comment repair, validity, member access and key de-duplication."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from faunaflow import spec

# Options for every from_json call: strict JSON.
PARSE_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def repaired(body: Column) -> Column:
    """Body with each empty comment member given the marker value."""
    return F.replace(body, F.lit(spec.REPAIR_NEEDLE), F.lit(spec.REPAIR_REPLACEMENT))


def repair_count(body: Column) -> Column:
    """Number of non-overlapping empty comment members in the body."""
    needle = spec.REPAIR_NEEDLE
    removed = F.length(body) - F.length(F.replace(body, F.lit(needle), F.lit("")))
    return (removed / F.lit(len(needle))).cast("int")


def parses(text: Column) -> Column:
    """True when the text is exactly one JSON document, with nothing after it.

    The text is read as the first of two array elements, of which the second is known:
    cut-off documents, trailing text and further documents do not give these two.  Repeated
    members are allowed, as in any JSON decoder.
    """
    both = F.from_json(F.concat(F.lit("["), text, F.lit(',"end"]')), "array<string>", PARSE_OPTIONS)
    return F.coalesce((F.size(both) == 2) & (F.get(both, F.lit(1)) == "end"), F.lit(False))


def page_data(text: Column, data_type: str) -> Column:
    """The ``data`` member of a JSON document as struct(data); NULL unless the text is JSON.

    One pass reads the data and shows that nothing follows the document.  Only documents that
    are no objects are read again.
    """
    both = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":"page"}]')), f"array<struct<data: {data_type}, _end: string>>", PARSE_OPTIONS)

    def data(pages: Column) -> Column:
        complete = (F.size(pages) == 2) & (F.get(pages, F.lit(1))["_end"] == "page")
        none = F.lit(None).cast(data_type)
        return F.when(complete, F.struct(F.get(pages, F.lit(0))["data"].alias("data"))).when(parses(text), F.struct(none.alias("data")))

    return once(both, data)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def objects(elements: Column) -> Column:
    """Array elements given as JSON text as ordered maps; NULL for elements that are not objects."""
    return F.transform(elements, as_map)


def member(text: Column, name: str) -> Column:
    """A member of a JSON object given as text, as text (NULL when absent)."""
    return F.get_json_object(text, f"$['{name}']")


def dedup_keys(m: Column, lower: bool = False) -> Column:
    """Keep the last value of a repeated key in a parsed map; with ``lower``, keys are lower-cased first.

    JSON objects may repeat a member (the comment repair produces such pages);
    like any JSON decoder the last occurrence wins.  Maps without repeats are
    passed through untouched.
    """
    keys = F.transform(F.map_keys(m), F.lower) if lower else F.map_keys(m)
    entries = F.map_entries(m)
    if lower:
        entries = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last_only = F.map_from_entries(
        F.filter(entries, lambda e, i: F.size(m) - F.array_position(F.reverse(keys), e["key"]) == i)
    )
    if lower:
        return last_only
    return F.when(F.size(F.array_distinct(keys)) == F.size(m), m).otherwise(last_only)


def as_map(text: Column) -> Column:
    """Parse a JSON object text into an ordered map of member -> text."""
    return F.from_json(text, "map<string,string>", PARSE_OPTIONS)


def elements(text: Column) -> Column:
    """Parse a JSON array into ordered maps; NULL for elements that are not objects."""
    whole = F.from_json(text, "array<map<string,string>>", PARSE_OPTIONS)
    return F.coalesce(whole, objects(F.from_json(text, "array<string>", PARSE_OPTIONS)))


def as_array_of_maps(text: Column) -> Column:
    """Parse a JSON array into the ordered maps of its objects; other elements are left out."""
    return F.filter(elements(text), lambda e: e.isNotNull())


def int_text(c: Column) -> Column:
    """True for integer text: optional minus sign and digits only."""
    return c.rlike(r"^-?[0-9]+\z")

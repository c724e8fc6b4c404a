"""Text renderings of nested observer lists, in document order.

Each takes the JSON text of the member and returns one string column built with
higher-order functions over parsed maps, so member order is preserved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faunaflow import spec
from faunaflow.functions.jsontext import as_array_of_maps, as_map, member


def details_list(details_json: Column) -> Column:
    """Render a details array as '(,count=2,sex=M,age=AD)' groups, concatenated.

    Within a detail, rendered members keep their textual order; count is its
    own text, the others their '@id'; unknown members are skipped.  An empty
    array gives ''; NULL text gives NULL.
    """
    known = F.array(*[F.lit(k) for k in spec.DETAIL_MEMBERS])

    def one(detail: Column) -> Column:
        entries = F.filter(F.map_entries(detail), lambda e: F.array_contains(known, e["key"]))
        parts = F.transform(
            entries,
            lambda e: F.concat(
                F.lit(","),
                e["key"],
                F.lit("="),
                F.coalesce(
                    F.when(e["key"] == "count", e["value"]).otherwise(member(e["value"], "@id")),
                    F.lit(""),
                ),
            ),
        )
        return F.concat(F.lit("("), F.coalesce(F.array_join(parts, ""), F.lit("")), F.lit(")"))

    return F.array_join(F.transform(as_array_of_maps(details_json), one), "")


def behaviours_list(behaviours_json: Column) -> Column:
    """Render behaviours as each '#text' followed by ' ; ' ('' for an empty array)."""
    return F.array_join(
        F.transform(
            as_array_of_maps(behaviours_json),
            lambda b: F.concat(F.coalesce(b["#text"], F.lit("")), F.lit(" ; ")),
        ),
        "",
    )


def _label_map() -> Column:
    items = []
    for k, label in spec.COLONY_EXTENDED_LABELS.items():
        items += [F.lit(k), F.lit(label)]
    return F.create_map(*items)


def colony_extended_list(extended_info: Column) -> Column:
    """Render every member of a parsed extended_info map as nest-counter groups.

    The text is 'extended_info_:' then one '(...)' group per member in textual
    order; within a group each leaf with a known nest-counter label adds
    label + value.  Mortality and other blocks therefore render as '()'.
    Returns NULL when extended_info has no colony_extended member.
    """
    labels = _label_map()

    def group(e: Column) -> Column:
        leaves = F.filter(F.map_entries(as_map(e["value"])), lambda x: F.map_contains_key(labels, x["key"]))
        text = F.array_join(
            F.transform(leaves, lambda x: F.concat(labels[x["key"]], F.coalesce(x["value"], F.lit("")))),
            "",
        )
        return F.concat(F.lit("("), F.coalesce(text, F.lit("")), F.lit(")"))

    rendered = F.concat(F.lit("extended_info_:"), F.array_join(F.transform(F.map_entries(extended_info), group), ""))
    return F.when(F.map_contains_key(extended_info, "colony_extended"), rendered)


def colony_extended_plain(extended_info: Column) -> Column:
    """Corrected rendering: only the colony_extended block, as '(,key=value...)'."""
    block = as_map(extended_info["colony_extended"])
    text = F.array_join(
        F.transform(F.map_entries(block), lambda x: F.concat(F.lit(","), x["key"], F.lit("="), F.coalesce(x["value"], F.lit("")))),
        "",
    )
    return F.when(
        F.map_contains_key(extended_info, "colony_extended"),
        F.concat(F.lit("extended_info_:("), F.coalesce(text, F.lit("")), F.lit(")")),
    )

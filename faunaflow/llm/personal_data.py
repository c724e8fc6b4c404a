"""Personal data in texts: fixed patterns first, then identifiers found by their context.

E-mail and IP addresses, card and phone numbers are found by pattern.  They seed a graph of
contexts (the words just before) and instances (the identifiers).  A context scores by the
share of its instances that are personal data of one kind, an unknown identifier by the
contexts it appears in, and both are updated in turn.  Identifiers that score high count like
seeds, so they lead to contexts that no fixed pattern ever followed.  Contexts that end with a
high score mark the unknown identifiers that follow them as personal data too.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.llm.common import stored
from faunaflow.operators.joins import broadcast_if_small

KINDS = ("email", "ip", "card", "phone")
# The look-behinds only skip starts that cannot match: inside a run of the first part's characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"  # 0 to 255
IDENTIFIER = r"(?<!\S)(?=\S*[0-9@])\S++"  # a word with a digit or an at sign

SPAN = "array<struct<kind:string,start:int,end:int>>"
ROUNDS = 3
SUPPORT = 3  # seeds, or identifiers scored as high, that a context must precede
CONFIDENCE = 0.8


def _hits(text: Column, pattern: str) -> Column:
    """Matches from left to right without overlap: start and end in code points, the match, the text before it."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("hit"))
    none = F.array().cast("array<struct<start:int,end:int,hit:string,before:string>>")

    def add(so_far: Column, step: Column) -> Column:
        start = so_far["at"] + F.length(step["gap"])
        end = start + F.length(step["hit"])
        hit = F.struct(start.alias("start"), end.alias("end"), step["hit"].alias("hit"), F.right(step["gap"], F.lit(100)).alias("before"))
        return F.struct(end.alias("at"), F.concat(so_far["hits"], F.array(hit)).alias("hits"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("hits")), add, lambda end: end["hits"])


def _valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return hit.rlike(rf"^{PART}(?:\.{PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _base(text: Column, kind: str) -> Column:
    """The valid matches of one kind; texts that cannot hold any are not searched."""
    none = F.array().cast("array<struct<start:int,end:int,hit:string,before:string>>")
    possible = F.contains(text, F.lit("@")) if kind == "email" else F.contains(text, F.lit("+")) if kind == "phone" else text.rlike("[0-9]")
    return F.when(possible, F.filter(_hits(text, PATTERNS[kind]), lambda h: _valid(kind, h["hit"]))).otherwise(none)


def _spans(kind: str, hits: Column) -> Column:
    return F.transform(hits, lambda h: F.struct(F.lit(kind).alias("kind"), h["start"].alias("start"), h["end"].alias("end")))


def _labelled(kind: str | None, hits: Column) -> Column:
    return F.transform(hits, lambda h: F.struct(F.lit(kind).cast("string").alias("kind"), h.alias("hit")))


def _of_kind(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _text_key(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("text_hash"), F.crc32(text).alias("text_crc32")]


def _mentions(texts: DataFrame) -> DataFrame:
    """Every identifier with the words before it; ``kind`` is null where no pattern matched."""
    text = F.col("text")
    found = texts.where(text.rlike("[0-9@]")).select(*_text_key(text), "text", *(_base(text, k).alias(k) for k in KINDS))
    known = F.concat(*(_spans(k, F.col(k)) for k in KINDS))
    unknown = F.filter(_hits(text, IDENTIFIER), lambda h: ~F.exists("known", lambda s: (s["start"] < h["end"]) & (s["end"] > h["start"])))
    rows = found.withColumn("known", known).withColumn("other", unknown).drop("text")
    labelled = [_labelled(None if k == "other" else k, F.col(k)) for k in (*KINDS, "other")]
    each = rows.select("text_hash", "text_crc32", F.explode(F.concat(*labelled)).alias("m"))
    words = F.regexp_extract(F.lower("m.hit.before"), r"(\S+\s+\S+)\s*$", 1)
    # punctuation around an unknown identifier is not part of it
    lead = F.length(F.regexp_extract("m.hit.hit", r"^[(\[<{\"']*", 0))
    bare = F.regexp_extract("m.hit.hit", r"^[(\[<{\"']*+(.*?)[.,;:!?)\]>}\"']*$", 1)
    start = F.col("m.hit.start") + F.when(F.col("m.kind").isNull(), lead).otherwise(0)
    name = F.when(F.col("m.kind").isNull(), bare).otherwise(F.col("m.hit.hit"))
    return each.select("text_hash", "text_crc32", "m.kind", F.regexp_replace(words, r"\s+", " ").alias("context"), F.lower(name).alias("instance"), start.alias("start"), (start + F.length(name)).alias("end"))


def confident_contexts(mentions: DataFrame) -> DataFrame:
    """Contexts that announce one kind of personal data: ``context, kind``.

    ``mentions`` has ``context``, ``instance`` and ``kind`` (null if unknown).
    """
    edges = mentions.where("context <> '' and instance <> ''").groupBy("context", "instance").agg(F.max("kind").alias("seed"))
    sizes = edges.groupBy("context").agg(F.count("*").alias("instances")).where(F.col("instances") >= SUPPORT)
    edges = stored(edges.join(sizes, "context"), "context-graph")
    seeds = edges.where("seed is not null").select("instance", F.col("seed").alias("kind"), F.lit(1.0).alias("score")).distinct()
    scores = seeds
    for _ in range(ROUNDS):
        reached = edges.select("context", "instance", "instances").join(scores, "instance")
        sure = F.count_if(F.col("score") >= CONFIDENCE)
        contexts = reached.groupBy("context", "kind").agg((F.sum("score") / F.max("instances")).alias("confidence"), sure.alias("support"))
        contexts = stored(contexts.where(F.col("support") >= SUPPORT), "context-scores")
        # contexts count as independent witnesses; those that mostly precede other things are none
        unknown = edges.where("seed is null").join(contexts.where("confidence > 0.5"), "context").groupBy("instance", "kind")
        unknown = unknown.agg((1 - F.exp(F.sum(F.log(1 - F.least("confidence", F.lit(0.999)))))).alias("score"))
        scores = seeds.union(unknown)
    return contexts.where(F.col("confidence") >= CONFIDENCE).select("context", "kind")


def find(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with ``base`` and ``added`` spans.

    Both are arrays of ``kind, start, end``: code points from 0, end exclusive, ordered by
    kind (e-mail, IP, card, phone) and start.  ``base`` holds what the patterns match,
    ``added`` what contexts revealed; these never overlap base spans.  Only ``text`` is read;
    null counts as empty and gives empty arrays.  Equal texts get equal spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    mentions = stored(_mentions(docs.select(text.alias("text"))), "identifier-mentions")
    unknown = mentions.where("kind is null").drop("kind").where("end > start").distinct()
    found = unknown.join(confident_contexts(mentions), "context").groupBy("text_hash", "text_crc32", "start", "end").agg(F.min("kind").alias("kind"))
    span = F.struct("kind", "start", "end")
    found = broadcast_if_small(found.groupBy("text_hash", "text_crc32").agg(F.collect_list(span).alias("added")))
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"))
    rows = rows.select("row", *_text_key(F.col("text")), F.concat(*(_spans(k, _base(F.col("text"), k)) for k in KINDS)).alias("base"))
    out = rows.join(found, ["text_hash", "text_crc32"], "left")
    return out.select("row", "base", in_order(F.coalesce("added", F.array().cast(SPAN))).alias("added"))


def in_order(spans: Column) -> Column:
    """Spans by kind, then start."""
    return F.concat(*(F.array_sort(_of_kind(k, spans)) for k in KINDS))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(so_far: Column, s: Column) -> Column:
        label = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        kept = F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"])
        out = F.when(s["start"] >= so_far["at"], F.concat(so_far["text"], kept, label)).otherwise(so_far["text"])
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), out.alias("text"))

    def rest(end: Column) -> Column:
        return F.concat(end["text"], F.substring(text, end["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(by_start, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, rest)).otherwise(text)

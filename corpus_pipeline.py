"""Prepare a text corpus for language-model training.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)`` and returns a
DataFrame, which is written as Parquet and read again as the next step's ``docs``.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.llm import minhash_dedup, personal_data, piece_codec, source_mixing, toxicity
from faunaflow.llm.common import stored
from faunaflow.llm.queries import TOXIC_FROM, source_levels
from faunaflow.operators.joins import broadcast_if_small


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents whose toxicity score is 0.7 or more."""
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score(docs, model).where(F.col("score") < TOXIC_FROM).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    Rows are told apart by a number of their own, so missing, repeated and clashing ids do not
    matter: one of several equal rows stays.  Documents without words all stay.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered")
    groups = minhash_dedup.near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text"), words=5, percent=80)
    copies = stored(groups.where("not kept").select(F.col("doc_id").alias("number")), "near-copies")
    return rows.join(broadcast_if_small(copies), "number", "left_anti").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    found = personal_data.find(docs)
    text = personal_data.masked(F.col("row.text"), F.concat("base", "added"))
    fresh = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*(fresh.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose documents so that the crawl and the collections meet their weights."""
    chosen = source_mixing.mix_sources(docs, source_levels(), {"domain": {"crawl": 1.0, "collections": 3.0}})
    return chosen.select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the piece ids of each text."""
    coded = piece_codec.encode(docs, piece_codec.read_model())
    return coded.select("row.*", F.col("ids").alias("piece_ids"), F.col("exact").alias("pieces_exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_to_weights),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

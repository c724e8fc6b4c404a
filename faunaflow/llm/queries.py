"""Jobs over the tables ``documents``, ``embeddings``, ``pages``, ``conversations`` and ``labels`` of a data folder.

Each takes ``(spark, data_dir)``, applies one operator to a whole table and returns its
result as plain columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.llm import (
    embedding_dedup, fill_in_middle, html_text, license_scan, minhash_dedup, personal_data, piece_codec, prefix_trie, quality, sharding,
    source_mixing, topk_search, toxicity,
)
from faunaflow.llm.common import stored

TOXIC_FROM = 0.7
GOOD_FROM = 0.3
SHARDS = 16


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the greatest inner product for every hundredth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return topk_search.top_k(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its exact text."""
    coded = piece_codec.encode(_table(spark, data_dir, "documents"), piece_codec.read_model())
    return coded.select("row.doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "exact")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and spans, with a digest of those that patterns found."""
    found = personal_data.find(_table(spark, data_dir, "documents"))
    counts = [F.size(F.filter("base", _is_kind(k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    digest = F.sha2(personal_data.listed(F.col("base")), 256)
    spans = personal_data.listed(personal_data.in_order(F.concat("base", "added")))
    return found.select("row.doc_id", *counts, digest.alias("base_sha256"), spans.alias("spans"))


def _is_kind(kind: str):
    return lambda span: span["kind"] == kind


def source_levels() -> dict[str, Column]:
    """Domain, language and source of a document; the crawl ``src0`` is a domain of its own."""
    return {"domain": F.when(F.col("source") == "src0", "crawl").otherwise("collections"), "language": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents chosen, and how often, to mix sources to target weights."""
    chosen = source_mixing.mix_sources(_table(spark, data_dir, "documents"), source_levels(), {"domain": {"crawl": 1.0, "collections": 3.0}})
    tokens = source_mixing.count_words(F.coalesce("row.text", F.lit("")))
    return chosen.select("row.doc_id", "row.lang", "row.source", "epoch", tokens.alias("n_tokens"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document: one row for each document and licence found."""
    return license_scan.scan(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes; equal texts stay together."""
    packed = sharding.pack(_table(spark, data_dir, "documents"), SHARDS)
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors of one label with a cosine of at least 0.98."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), 0.98)


def _held_out(parts: int = 3, part: int = 1) -> Column:
    """True for the documents of one of ``parts`` parts by id; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of the labels is held out to measure it."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scored = toxicity.score(docs, toxicity.fit(docs, labels.where(~_held_out())))
    scored = scored.select("row.doc_id", "score", "evidence")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return minhash_dedup.near_duplicates(_table(spark, data_dir, "documents"), words=2, percent=80)


def documents_with_middle_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, with digests of the output and of the text restored from it."""
    return fill_in_middle.digests(fill_in_middle.rearranged(_table(spark, data_dir, "documents")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of the labels is held out to measure it."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    measured = stored(docs.select("doc_id", quality.statistics(F.col("text")).alias("stats")), "text-statistics")
    held_out = _held_out(5, 0)
    score = quality.fit(measured, labels.where(~held_out)).score(F.col("stats"))
    return measured.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct beginning of the conversations, with what reading shared ones once would save."""
    convs = prefix_trie.conversations(_table(spark, data_dir, "conversations"))
    return prefix_trie.trie(prefix_trie.with_shared_openings(convs))

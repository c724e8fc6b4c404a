"""Top-k search and shard packing against brute force, on rows made up for the tests."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from faunaflow.llm import sharding, topk_search
from faunaflow.llm.topk_search import top_k


@pytest.mark.parametrize("rows", [4096, 7])
def test_top_k_matches_brute_force(spark, monkeypatch, rows):
    monkeypatch.setattr(topk_search, "SHARD_ROWS", rows)
    monkeypatch.setattr(topk_search, "FAN_IN", 3)
    rng = np.random.default_rng(1)
    vectors = [(i, (rng.integers(-3, 4, 5) / 4).tolist()) for i in range(150)]  # few values, so many ties
    odd = [(900, None), (901, []), (902, [None] * 5), (903, [float("nan")] * 5), (None, [1.0] * 5), (904, [1.0] * 3)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit("clash"))
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k(df.where("vec_id % 50 = 0"), df, k=4).collect()}
    whole = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in vectors}
    want = {}
    for q in (0, 50, 100):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:4]
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert got == want


def test_top_k_of_few_and_large_values(spark):
    df = spark.createDataFrame([(0, [1e15, 1.0]), (1, [1e15, 3.0])], "vec_id long, embedding array<double>")
    got = top_k(df, df, k=10).collect()
    assert {(r.query_id, r.vec_id, r.score) for r in got} == {(0, 1, 2**63 - 1), (1, 0, 2**63 - 1)}
    assert top_k(df.limit(0), df).count() == 0


@pytest.mark.parametrize("cell", [16_000, 40])
def test_shards_are_even_and_keep_equal_texts_together(spark, monkeypatch, cell):
    monkeypatch.setattr(sharding, "CELL_GROUPS", cell)
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(2)
    texts = ["word " * int(n) for n in rng.integers(1, 60, 600)] + [f"text {i} " * int(n) for i, n in enumerate(rng.integers(5, 80, 900))] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sharding.pack(docs, 4).toPandas().sort_values("doc_id")
    assert got["size"].tolist() == [len((t or "").encode()) + 1 for t in texts]
    assert got.text_crc32.tolist() == [zlib.crc32((t or "").encode()) for t in texts]
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() < 1.03 * sizes.mean()
    assert (got.groupby(["text_hash", "size"]).shard.nunique() == 1).all()
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_text_larger_than_a_shard_is_split(spark):
    docs = spark.createDataFrame([(i, "same") for i in range(1000)] + [(None, f"t{i}") for i in range(50)], "doc_id long, text string")
    sizes = sharding.pack(docs, 4).groupBy("shard").count().toPandas()["count"]
    assert sizes.sum() == 1050 and sizes.max() < 1.2 * sizes.mean()
    assert sharding.pack(docs.limit(0), 4).count() == 0


def test_written_shards_hold_all_documents(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}", "en") for i in range(40)], "doc_id long, text string, lang string")
    path = str(tmp_path / "shards")
    sharding.write_shards(docs, sharding.pack(docs, 4), path)
    back = spark.read.parquet(path)
    assert sorted(back.select("doc_id", "text", "lang").collect()) == sorted(docs.collect())


def test_scores_at_the_ends_of_a_long(spark):
    rows = [(0, [1e15, 1.0]), (1, [-1e15, 3.0]), (2, [1e15, 2.0]), (3, [0.0, 1.0])]
    got = top_k(*[spark.createDataFrame(rows, "vec_id long, embedding array<double>")] * 2, k=3).where("query_id = 0").orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(2, 2**63 - 1), (3, 2**20), (1, -(2**63))]

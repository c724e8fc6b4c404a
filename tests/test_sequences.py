"""Blocked ordered scans against a plain Python model, with many block counts."""

import random

import pytest
from pyspark.sql import functions as F

from faunaflow.operators import sequences


def _model_gaps(rows):
    by_key = {}
    for k, v in rows:
        if v is not None:
            by_key.setdefault(k, set()).add(v)
    out = set()
    for k, vals in by_key.items():
        s = sorted(vals)
        for a, b in zip(s, s[1:]):
            if b > a + 1:
                out.add((k, a + 1, b - 1))
    return out


def _model_runs(rows):
    by_key = {}
    for k, t, i, f in sorted(rows, key=lambda r: (str(r[0]), r[1], r[2])):
        by_key.setdefault(k, []).append(bool(f))
    out = {}
    for k, flags in by_key.items():
        best = cur = 0
        for f in flags:
            cur = cur + 1 if f else 0
            best = max(best, cur)
        out[k] = best
    return out


def _gap_rows(seed):
    rnd = random.Random(seed)
    rows = []
    # one hot group with most of the rows, small groups, a NULL group, repeated and NULL values
    for k, n in [(1, 400), (2, 9), (None, 30), (3, 1), (4, 0)]:
        for _ in range(n):
            rows.append((k, rnd.randint(1, n * 2 + 3)))
    rows += [(1, 5), (1, 5), (2, None), (5, None), (6, 10), (6, 13)]
    return rows


@pytest.mark.parametrize("n_blocks", [1, 2, 5, 16])
@pytest.mark.parametrize("seed", [0, 1])
def test_integer_gaps_match_model(spark, n_blocks, seed):
    rows = _gap_rows(seed)
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    got = {tuple(r) for r in sequences.integer_gaps(df, ["k"], "v", n_blocks).collect()}
    assert got == _model_gaps(rows)


def _run_rows(seed):
    rnd = random.Random(seed)
    rows = []
    rid = 0
    for k, n, p in [(1, 500, 0.6), (2, 12, 0.9), (None, 40, 0.5), (3, 3, 0.0), (4, 7, 1.0)]:
        for _ in range(n):
            rid += 1
            # equal times are ordered by the id
            rows.append((k, rnd.randint(0, n // 2), rid, rnd.random() < p))
    rows.append((5, 1, 10_000, None))
    return rows


@pytest.mark.parametrize("n_blocks", [1, 3, 8, 32])
@pytest.mark.parametrize("seed", [0, 7])
def test_longest_run_matches_model(spark, n_blocks, seed):
    rows = _run_rows(seed)
    df = spark.createDataFrame(rows, "k bigint, t int, id bigint, f boolean")
    out = sequences.longest_run(df, ["k"], ["t", "id"], F.col("f"), n_blocks)
    got = {r["k"]: r["longest_run"] for r in out.collect()}
    assert got == _model_runs(rows)


def test_longest_run_spans_many_blocks(spark):
    # a single run of 300 true rows cut into many blocks, then one false row
    rows = [(1, i, i, True) for i in range(300)] + [(1, 300, 300, False), (1, 301, 301, True)]
    df = spark.createDataFrame(rows, "k bigint, t int, id bigint, f boolean")
    out = sequences.longest_run(df, ["k"], ["t", "id"], F.col("f"), 12).collect()
    assert [(r["k"], r["longest_run"]) for r in out] == [(1, 300)]

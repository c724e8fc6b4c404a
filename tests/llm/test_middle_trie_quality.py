"""Fill-in-the-middle texts, the prefix trie and quality rules, on rows made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from faunaflow.llm import fill_in_middle, prefix_trie, quality

DOCS = "doc_id long, text string, key string"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _middle_last(doc_id, text):
    """The form and output of one text, built in one go."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = _sha(f"7:{'' if doc_id is None else doc_id}")
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture
def odd_texts():
    texts = [None, "", "\n", "\n\n", "one line", "é😀\nü\n\nlast", "has <S> inside\nx", "a\r\nb\x0bc d\n", "x" * 200_000 + "\n" + "é" * 100_000, "l\n" * 150_000]
    rows = [(i, t, "k") for i, t in enumerate(texts * 6)]
    return rows + [(3, "another text\nunder a known id", "k"), (None, "no\nid\nat all\n", None), rows[5], rows[5]]


def test_middle_last_and_back(spark, odd_texts):
    pieces = fill_in_middle.rearranged(spark.createDataFrame(odd_texts, DOCS))
    want = [(i, *_middle_last(i, t), t or "") for i, t, _ in odd_texts]
    got = fill_in_middle.digests(pieces).collect()
    assert Counter(map(tuple, got)) == Counter((i, n, form, p, m, _sha(out), _sha(text)) for i, n, form, p, m, out, text in want)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert Counter(map(tuple, fill_in_middle.texts(pieces).collect())) == Counter((i, form, out) for i, _, form, _, _, out, _ in want)
    assert fill_in_middle.digests(fill_in_middle.rearranged(spark.createDataFrame([], DOCS))).collect() == []


def test_share_of_texts_left_plain(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc\n").alias("text"))
    forms = dict(fill_in_middle.digests(fill_in_middle.rearranged(docs, percent=60, spm_percent=25)).groupBy("form").count().collect())
    assert abs(forms["plain"] - 800) < 100 and abs(forms["spm"] - 300) < 80


def _trie(rows):
    """The nodes of the trie by one dictionary of all beginnings."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(v)] for c, v in own.items()}
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(list)
    for c in sorted(turns):
        h = zlib.crc32(str(c).encode()) % 4
        path = tuple(turns.get(c - c % 20, [])[:h] + turns[c][h:])
        ends[path].append(str(c))
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        leaves[p] = sum(leaves[k] for k in below[p]) or 1
        saved[p] = (len(members[p]) - 1) * words + sum(saved[k] for k in below[p])
        if p:
            below[p[:-1]].append(p)
    return Counter((m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(below[p]), leaves[p], saved[p], _sha(",".join(ends[p]))) for p, m in members.items())


@pytest.mark.parametrize("container_paths", [1, 4, 4096])
def test_trie_equals_a_dictionary_of_beginnings(spark, container_paths):
    # made-up chat turns: a common opening, one long chain, many copies, missing values
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "bot"]), rng.choice(["hi", "hi there", "a  b\tc", "", None])) for c in range(150) for t in range(rng.randrange(1, 6))]
    rows += [(c, t, "user", f"same start {t}" if t < 5 else f"own end {c}") for c in range(200, 260) for t in range(6)]
    rows += [(c, t, None, "copy") for c in range(5000, 9300, 7) for t in range(2)]
    rows += [(400, t, "user", f"long {t}") for t in range(300)] + [(None, 1, "user", "no conversation"), (401, None, "user", "first"), (401, 0, "user", "second")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = prefix_trie.trie(prefix_trie.with_shared_openings(prefix_trie.conversations(turns)), container_paths)
    assert Counter(map(tuple, got.collect())) == _trie(rows)


def test_trie_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.trie(prefix_trie.conversations(turns)).collect() == []


def test_quality_of_held_out_texts(spark):
    # made-up words; poor texts repeat themselves or are full of signs
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randrange(2, 9))) for _ in range(400)]

    def text(i):
        chosen = rng.choices(words, k=rng.randrange(30, 200))
        if i % 5 == 0:
            return " ".join(rng.choice("#$%*") * 3 + w for w in chosen)
        return " ".join(chosen[:6] * 20) if i % 5 == 1 else " ".join(chosen).capitalize() + "."

    rows = [(i, text(i), int(i % 5 > 1)) for i in range(1500)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9000, None), (9001, ""), (9002, " \n"), (None, "words"), (9003, "w " * 300_000)], "doc_id long, text string")
    measured = docs.select("doc_id", quality.statistics(F.col("text")).alias("stats")).persist()
    labels = spark.createDataFrame([(i, good) for i, _, good in rows if i % 3] + [(None, 1), (9000, None)], "doc_id long, quality int")
    model = quality.fit(measured, labels)
    scored = dict(measured.select("doc_id", model.score(F.col("stats"))).collect())
    wrong = sum((scored[i] >= 0.5) != bool(good) for i, _, good in rows if i % 3 == 0)
    assert wrong <= 5 and all(0 <= s <= 1 for s in scored.values()) and len(scored) == len(rows) + 5
    assert scored[9000] == scored[9001] and scored[9003] < 0.5
    assert 0 < len(model.rules) < 40 and "symbols" in str(model)
    # without labels of both kinds all texts score alike
    same = quality.fit(measured, labels.where("quality = 1"))
    assert measured.select(same.score(F.col("stats"))).distinct().count() == 1
    assert quality.fit(measured, labels.limit(0)).intercept == 0


def test_statistics_of_a_text(spark):
    row = spark.createDataFrame([("One two two.\nA #1 B-2!\n",)], "text string").select(quality.statistics(F.col("text")).alias("s")).first().s
    assert (row.chars, row.words, row.line_words, row.sentence_words) == (23, 6, 3, 3)
    assert row.distinct_words == 1 and row.word_chars == pytest.approx(17 / 6)
    assert row.symbols == pytest.approx(1 / 17) and row.digits == pytest.approx(2 / 17) and row.capitals == pytest.approx(3 / 17)

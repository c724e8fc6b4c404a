"""Personal data, licences, mixing, toxicity, pieces and page text, on rows made up for the tests."""

import os
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faunaflow.llm import license_scan, personal_data, piece_codec, source_mixing, toxicity
from faunaflow.llm.common import BATCH_BYTES_CONF, session_of
from faunaflow.llm.html_text import extract_text, main_text

DOCS = "doc_id long, text string"


def test_base_patterns_and_masking(spark):
    # invented addresses and numbers; the card number is a public test number
    texts = {
        1: "mail a@b.c_d@e.f or x@y",
        2: "at 1.2.3.4.5.6.7.8 not 256.1.1.1",
        3: "é😀 call +49 30 1234567 now",
        4: "pay 4111 1111 1111 1111, not 4111 1111 1111 1112",
        5: None,
        6: "",
    }
    got = {r.doc_id: r for r in personal_data.find(spark.createDataFrame(list(texts.items()), DOCS)).select("row.doc_id", personal_data.listed(F.col("base")).alias("base"), personal_data.masked(F.col("row.text"), F.col("base")).alias("text")).collect()}
    assert got[1].base == "email:5:10,email:10:16"
    assert got[2].base == "ip:3:10,ip:11:18"
    assert got[3].text == "é😀 call [PHONE] now"
    assert got[4].text == "pay [CARD], not 4111 1111 1111 1112"
    assert got[5].text is None and got[5].base == "" and got[6].text == ""


def test_contexts_reveal_unknown_identifiers(spark):
    # made-up contact lines: the last one has an address in a form no pattern knows
    lines = [f"please write to user{i}@mail.test today" for i in range(8)] + ["please write to someone@intranet today", "version of 3.1 today"]
    found = personal_data.find(spark.createDataFrame(list(enumerate(lines)), DOCS)).select("row.doc_id", "row.text", "added").collect()
    assert {r.text[s.start : s.end] for r in found for s in r.added} == {"someone@intranet"}


def test_licenses(spark):
    rows = [(1, "Foo.\nReleased under the MIT License."), (2, "x " * 5000 + "licensed under the apache license version 2.0"), (3, "the license"), (4, None), (5, "")]
    got = license_scan.scan(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id, r.license) for r in got} == {(1, "MIT"), (2, "Apache-2.0")}


def test_licenses_by_usual_wordings_and_versions(spark):
    notices = {
        "Distributed under the MIT License": "MIT",
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License": "LGPL-2.1",
        "covered by the GNU Affero General Public License v3.0": "AGPL-3.0",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
        "available under the ISC license": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "licensed under the GNU General Public License": "GPL",
    }
    rows = [(i, f"some words before {text} and {i} words after") for i, text in enumerate(notices)]
    # a notice of one shingle is found wherever it stands
    rows += [(100 + i, f"a{i} b{i} c{i} d{i} e{i} Released under the MIT License f{i} g{i} h{i} k{i} l{i}") for i in range(1000)]
    got = license_scan.scan(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [*enumerate(notices.values()), *((100 + i, "MIT") for i in range(1000))]


def test_shortages_go_to_siblings_first(spark):
    sources = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "domain string, source string, tokens long")
    even = {"domain": {"a": 1.0, "b": 1.0}, "source": {"x": 1.0, "y": 1.0, "z": 1.0}}
    got = {r.source: r.budget for r in source_mixing.budgets(sources, ["domain", "source"], even, 400, 1.0, 1.0).collect()}
    assert got == pytest.approx({"x": 10, "y": 190, "z": 200})


def test_values_of_weight_zero_leave_their_share_to_siblings(spark):
    sources = spark.createDataFrame([("a", "x", 500), ("a", "y", 10), ("b", "z", 1000)], "domain string, source string, tokens long")
    weights = {"domain": {"a": 1.0, "b": 1.0}, "source": {"x": 0.0, "y": 1.0, "z": 1.0}}
    got = {r.source: r.budget for r in source_mixing.budgets(sources, ["domain", "source"], weights, 400, 1.0, 1.0).collect()}
    assert got == pytest.approx({"x": 0, "y": 10, "z": 390})


def test_mixing_meets_weights_and_repeats_epochs(spark):
    rows = [(i, "w " * 9 + "w", "big" if i % 10 else "small") for i in range(2000)] + [(9999, None, None), (9998, "", "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mixing.mix_sources(docs, {"source": F.col("source")}, {"source": {"big": 5.0, "small": 1.0}}, share=0.6, epochs=3)
    counts = {r.source: r["count"] for r in mixed.where("row.doc_id < 9000").groupBy("row.source").count().collect()}
    assert counts["big"] == 1000 and counts["small"] == 200
    assert mixed.select("row.doc_id", "epoch").distinct().count() == mixed.count()
    assert source_mixing.mix_sources(docs.limit(0), {"source": F.col("source")}).count() == 0


def test_toxicity_of_held_out_examples(spark):
    # harmless invented words stand for insults
    rows = [(i, f"plain text number {i} " + ("you grumpleton fool" if i % 4 == 0 else "with kind words"), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, ""), (None, "grumpleton")], DOCS)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(None, 1), (1000, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).select("row.doc_id", "score").collect()}
    assert all((scored[i] >= 0.7) == bool(y) for i, _, y in rows)
    assert scored[1000] == scored[1001] < 0.3 and scored[None] > 0.7
    nothing = toxicity.fit(docs, labels.limit(0))
    assert toxicity.score(docs, nothing).where("score >= 0.7").count() == 0


def test_rare_insults_count_but_words_of_one_copied_text_do_not(spark):
    # harmless invented words stand for insults: each is in 8 of 800 toxic examples
    insults = [f"{a}{b}grumpler" for a in "bcdfghjklm" for b in "aeiouywxzq"]
    rows = [(i, f"note {i} about item {i * 7} says you {insults[i % 100]} again", 1) for i in range(800)]
    rows += [(i, f"note {i} about item {i * 7} says you friend again", 0) for i in range(800, 8000)]
    # one made-up toxic text with a harmless rare word, copied with small changes
    long_text = " ".join(f"w{k}" for k in range(200))
    rows += [(i, f"{long_text} pebblestone {i}", 1) for i in range(8000, 8030)]
    new = [(9000 + k, f"hello {w}") for k, w in enumerate(insults)] + [(9500, "a pebblestone")]
    docs = spark.createDataFrame([r[:2] for r in rows] + new, DOCS)
    model = toxicity.fit(docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))
    scored = {r.doc_id: r.score for r in toxicity.score(docs.where("doc_id >= 9000"), model).select("row.doc_id", "score").collect()}
    assert all(scored[9000 + k] >= 0.7 for k in range(100))
    assert scored[9500] < 0.7


def test_pieces_equal_the_model_and_decode_exactly(spark):
    model = piece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    codec = piece_codec.codec_of(model)
    texts = ["", " ", "  a  b ", "日本語😀\n\tx", "x" * 500 + " y", "ababab" * 50, "\x00a", "The quick brown fox isn't here", "Grüße, señor!"]
    assert [i.tolist() for i in codec.encode(texts)] == codec.model.encode(texts)
    docs = spark.createDataFrame([*enumerate(texts), (99, None)], DOCS)
    coded = piece_codec.encode(docs, model)
    assert coded.where("exact").count() == len(texts) and coded.where("ids is null").count() == 1
    back = piece_codec.decode(coded.select("row.doc_id", "ids"), model).select("row.doc_id", "text")
    assert dict(back.collect()) == {**dict(enumerate(texts)), 99: None}


def test_main_text():
    page = (
        '<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>'
        '<div class="cookie-notice">We use cookies, many, many</div><article><h1>Title</h1><p>One, two &amp; three.<p>Fo<b>ur</b>,<br>five\n six</article>'
        '<div id="comments"><p>A reader, who comments, at length</p></div><aside>More</aside><footer>&copy; Site</footer></body></html>'
    )
    assert main_text(page) == "Title One, two & three. Four, five six"
    assert main_text("<p>cut off <b>in the mid") == "cut off in the mid"
    assert main_text("<nav><a>x</a></nav>") == ""


def test_all_text_of_articles_is_kept():
    long_text = "long, text " * 30
    assert main_text('<article><h2 id="related-work">Related</h2><p class="share-price">Price</p><div class="share">Share</div></article>') == "Related Price"
    assert main_text("<body><article><p>One, two</p></article><article><p>Three</p></article><footer>F</footer></body>") == "One, two Three"
    page = f"<body><h1>Title</h1><div><p>{long_text}</p></div><div>short end</div><div><a href=x>one</a> <a>two</a></div></body>"
    assert main_text(page) == f"Title {long_text}short end"
    # many open tags take time in proportion
    assert main_text("<x>" * 100_000 + "deep").endswith("deep")


def test_pages_with_odd_rows(spark):
    rows = [(1, "u", None), (2, None, ""), (None, "u", "<article>a  b</article>"), (4, "u", "<p>" + "word, " * 50_000)]
    got = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1].text == "" and got[2].text == "" and got[None].text == "a b"
    assert got[4].n_chars == len(got[4].text) == 50_000 * 6 - 1
    assert not re.search(r"\s\s", got[4].text)


def test_workers_get_long_texts_in_small_batches(spark):
    docs = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), F.lit(1_000_000)).alias("text"))

    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(b)]), pa.array([b.nbytes])], names=["rows", "bytes"])

    spark.conf.unset(BATCH_BYTES_CONF)
    session_of(docs)
    found = docs.mapInArrow(sizes, "rows long, bytes long").collect()
    assert sum(r.rows for r in found) == 40
    assert max(r.bytes for r in found) < 12_000_000
    # a size that the session sets itself stays
    spark.conf.set(BATCH_BYTES_CONF, "2m")
    session_of(docs)
    assert spark.conf.get(BATCH_BYTES_CONF) == "2m"
    spark.conf.unset(BATCH_BYTES_CONF)

"""The lasting warehouse, isolated records, colony sites and rarity alerts."""

import random
from math import hypot

import pytest
from pyspark.sql import functions as F

from faunaflow.functions.jsontext import parses
from faunaflow.operators import flatten, nearby, views
from faunaflow.plans import lasting, spatial_jobs
from faunaflow.session import new_output_dir

POINTS = "id long, species long, x double, y double"


def _made_up_points():
    """Two species: points on cell borders, one crowded cell, a chain, far ones and equal ones."""
    rng = random.Random(4)
    at = [(1, 200.0 * i, 0.0) for i in range(12)] + [(1, 5000.0 + rng.random() * 90, 5000.0 + rng.random() * 90) for _ in range(300)]
    at += [(2, rng.uniform(-9000, 9000), rng.uniform(-9000, 9000)) for _ in range(120)] + [(2, 40000.0, 1.0), (3, 0.0, 0.0), (4, 7.0, 7.0), (4, 7.0, 7.0), (5, 0.0, 0.0), (5, 300.0, 0.0)]
    return [(i, *p) for i, p in enumerate(at)]


def test_isolated_points_equal_all_pairs(spark):
    rows = _made_up_points()
    want = {}
    for i, s, x, y in rows:
        others = [hypot(x - u, y - v) for j, t, u, v in rows if t == s and j != i]
        if not others or min(others) > 300:
            want[i] = min(others, default=None)
    got = {r.id: r.nearest_m for r in nearby.isolated(spark.createDataFrame(rows, POINTS), ["species"], "id", 300).collect()}
    assert got.keys() == want.keys() and all(got[i] == pytest.approx(want[i]) for i in want)
    assert len(want) > 20 and None in want.values()


def test_sites_equal_chains_over_all_pairs(spark):
    rows = _made_up_points()
    site = {r[0]: r[0] for r in rows}
    for _ in range(40):
        for i, s, x, y in rows:
            near = [site[j] for j, t, u, v in rows if t == s and hypot(x - u, y - v) <= 300]
            site[i] = min(near)
    df = spark.createDataFrame(rows, POINTS)
    for order in (df, df.orderBy(F.desc("x")).repartition(3)):
        assert {r.id: r.site_id for r in nearby.chained(order, ["species"], "id", 300).collect()} == site


def test_spatial_reports_on_landed_pages(spark, small_dir):
    alone = spatial_jobs.isolated_records(spark, small_dir).collect()
    assert all(r.nearest_m is None or r.nearest_m > 50_000 for r in alone) and len({r.id_sighting for r in alone}) == len(alone) > 0
    sites = spatial_jobs.colony_sites(spark, small_dir).collect()
    assert len({(r.site_id, r.date_year) for r in sites}) == len(sites) > 0


def _split(spark, data_dir, parts):
    """The landed pages as several files, in the order they were fetched."""
    pages = spark.read.parquet(f"{data_dir}/api_pages.parquet")
    folder = new_output_dir(spark, "landing")
    pages.repartitionByRange(parts, "fetched_at").write.parquet(folder)
    return folder


def test_odd_elements_cost_only_themselves(spark):
    # made-up observers: the second element is no object
    observers = '[{"id_sighting":"7","details":[{"count":"2"},4],"behaviours":[1,{"#text":"sings"}]}, 4]'
    body = '{"data":{"sightings":[{"observers":%s}]}}' % observers
    pages = spark.createDataFrame([(1, body)], "page_id long, body string")
    m = flatten.sightings(pages).first().m
    assert (m["id_sighting"], m["details"], m["behaviours"]) == ("7", "(,count=2)", "sings ; ")
    few = flatten.sightings(pages, members=("id_sighting", "comment")).first().m
    assert few == {"id_sighting": "7"}


def test_trailing_text_and_odd_numbers_are_no_json(spark):
    texts = {'{"data":[]}] <html>': False, '{"a":NaN}': False, '{"a":1},{"b":2}': False, "null": True, "7": True, '{"a":[1,{}]}': True}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert dict(df.select("t", parses(F.col("t"))).collect()) == texts


def test_shared_ids_match_no_observation(spark):
    species = spark.createDataFrame([(1, "a", "b"), (1, "c", "d"), (2, "e", "f"), (None, "g", "h")], "species_id long, french_name string, latin_name string")
    assert [r.species_id for r in views.matchable(species, "species_id").collect()] == [2]

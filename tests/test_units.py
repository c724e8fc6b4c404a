"""Operators on small rows built here, including odd ones."""

import datetime as dt
import gzip

import pytest
from pyspark.sql import functions as F

from faunaflow.functions import geo
from faunaflow.functions.text import sanitize
from faunaflow.functions.timeparts import instant, local_year
from faunaflow.operators import records
from faunaflow.plans import version_jobs


def test_lambert93_control_points(spark):
    pts = [(3.0, 46.5, 700000.000, 6600000.000), (5.7245, 45.1885, 913924.101, 6458045.158),
           (2.3522, 48.8566, 652469.023, 6862035.259), (-4.4861, 48.3904, 146632.979, 6836262.327),
           (8.7386, 41.9192, 1176667.561, 6108273.283)]
    df = spark.createDataFrame([(a, b) for a, b, _, _ in pts] + [(None, 45.0)], "lon double, lat double")
    rows = df.select(geo.lambert93_x(F.col("lon"), F.col("lat")), geo.lambert93_y(F.col("lon"), F.col("lat")),
                     geo.lambert93_point(F.col("lon"), F.col("lat")).isNull()).collect()
    for (_, _, x, y), r in zip(pts, rows):
        assert r[0] == pytest.approx(x, abs=1e-3) and r[1] == pytest.approx(y, abs=1e-3)
    assert rows[-1][0] is None and rows[-1][2]


def test_sanitize_keeps_length(spark):
    # made-up comment with every control character the cleaner handles
    text = 'a\tb\nc\rd\x00e\x0bf"g  Œ é 🐦 '
    got = spark.createDataFrame([(text,)], "t string").select(sanitize(F.col("t"))).first()[0]
    assert got == "a b c d e f'g  Œ é 🐦 " and len(got) == len(text)


def test_year_in_paris_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("2015-12-31T23:30:00+01:00",), ("2016-01-01T00:00:00+01:00",), ("bad",)], "t string")
    for tz in ("UTC", "America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        assert [r[0] for r in df.select(local_year(instant(F.col("t")))).collect()] == [2015, 2016, None]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_purge_and_keep_first(spark):
    recs = spark.createDataFrame(
        [("s", "1", 1, 0), ("s", "2", 1, 1), ("s", "2", 2, 0), ("s", "3", 2, 1), ("s", None, 3, 0), ("s", None, 3, 1)],
        "table_name string, id string, page_id int, pos int",
    )
    kept = records.purge_repeated(recs, "id")
    assert sorted((r.id or "") for r in kept.collect()) == ["", "", "1", "3"]
    first = records.keep_first(recs, "id", order=("page_id", "pos"))
    got = sorted(((r.id or ""), r.page_id, r.n_copies) for r in first.collect())
    assert got == [("", 3, 1), ("", 3, 1), ("1", 1, 1), ("2", 1, 2), ("3", 2, 1)]


def test_blank_code_default(spark):
    df = spark.createDataFrame(['{"insee": ""}', '{"insee": null}', '{"x": "1"}', '{"insee": " "}', '{"insee": "2A004"}'], "string")
    m = F.from_json(F.col("value"), "map<string,string>")
    got = [r[0] for r in df.select(records.blank_code_default(m)["insee"]).collect()]
    assert got == ["0", "0", None, " ", "2A004"]


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, 10, "previous"), (2, 20, "previous")], "id_sighting long, count int, origin string")
    source = spark.createDataFrame([(2, 21, "latest"), (3, 30, "latest")], "id_sighting long, count int, origin string")
    once = version_jobs.upsert(target, source, "id_sighting")
    twice = version_jobs.upsert(once, source, "id_sighting")
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == [(1, 10, "previous"), (2, 21, "latest"), (3, 30, "latest")]
    assert sorted(tuple(r) for r in twice.collect()) == rows


@pytest.mark.parametrize("max_ids", ["1000", "0"])
@pytest.mark.parametrize("keep", ["last", "first"])
def test_one_copy_per_chain_page(spark, keep, max_ids):
    from faunaflow.sources import pages as P

    t0 = dt.datetime(2027, 1, 4, 8, 0)
    later = t0 + dt.timedelta(hours=1)
    rows = [
        (1, "2027-01-04", "species", 7, 1, t0), (2, "2027-01-04", "species", 7, 1, later),
        (3, "2027-01-04", "grids", None, 1, t0), (4, "2027-01-04", "grids", None, 1, t0),
        (5, "2027-01-04", "grids", None, 2, t0), (6, "2027-01-04", "species", 8, 1, t0),
        (7, "2027-01-04", "species", 7, 2, later), (8, "2027-01-04", "species", 7, 2, t0),
    ]
    df = spark.createDataFrame(rows, "page_id bigint, snapshot string, table_name string, key_id bigint, page_no bigint, fetched_at timestamp")
    spark.conf.set(P.BROADCAST_IDS_CONF, max_ids)
    try:
        got = sorted(r.page_id for r in P.one_copy_per_chain_page(df, keep).collect())
    finally:
        spark.conf.unset(P.BROADCAST_IDS_CONF)
    assert got == ([2, 4, 5, 6, 7] if keep == "last" else [1, 3, 5, 6, 8])


def test_package_is_staged_only_in_a_writable_shared_folder(spark):
    import glob
    import tempfile

    from faunaflow.session import OUTPUT_CONF, ship_package

    before = {k: spark.conf.get(k, None) for k in (OUTPUT_CONF, "faunaflow.shipped")}
    try:
        # a made-up cluster URI that Python cannot write to: nothing is shipped
        spark.conf.set(OUTPUT_CONF, "hdfs://namenode.invalid/warehouse")
        spark.conf.set("faunaflow.shipped", "false")
        ship_package(spark)
        assert spark.conf.get("faunaflow.shipped") == "false"
        shared = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set(OUTPUT_CONF, f"file:{shared}")
        ship_package(spark)
        assert spark.conf.get("faunaflow.shipped") == "true"
        assert glob.glob(f"{shared}/faunaflow/package-*/faunaflow.zip")
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)

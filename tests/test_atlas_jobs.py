"""Atlas and publication jobs against a plain-Python model of the same tables."""

import tempfile
from collections import Counter, defaultdict

import brute
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from faunaflow.plans import atlas_jobs, observation_jobs, version_jobs


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _result(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def view(spark, folder):
    return observation_jobs.v_observations_simple(spark, folder).collect()


@pytest.fixture(scope="module")
def names(view):
    out = {}
    for r in view:
        if r.species_id is not None and r.french_name is not None:
            out[r.species_id] = max(r.french_name, out.get(r.species_id, ""))
    return out


def test_breeding_evidence(spark, folder, view, names):
    codes = {r["atlas_code"]: r["category"] for r in pq.read_table(f"{folder}/atlas_codes.parquet").to_pylist() if r["category"]}
    n = Counter((r.species_id, r.date_year, codes[str(r.atlas_code)]) for r in view if str(r.atlas_code) in codes)
    assert n
    want = Counter((*k, v, names.get(k[0])) for k, v in n.items())
    assert _result(atlas_jobs.breeding_evidence_by_species(spark, folder)) == want


def test_range_change(spark, folder, view, names):
    seen, surveyed = defaultdict(set), defaultdict(set)
    for r in view:
        if r.x is None or r.y is None or r.date_year is None or not 2015 <= r.date_year <= 2026:
            continue
        cell, late = (r.x // 10_000, r.y // 10_000), r.date_year > 2020
        surveyed[cell].add(late)
        if r.species_id is not None:
            seen[r.species_id, cell].add(late)
    counts = defaultdict(lambda: [0, 0, 0])
    for (species, cell), periods in seen.items():
        if len(surveyed[cell]) == 2:
            counts[species][0 if len(periods) == 2 else 1 if True in periods else 2] += 1
    assert counts
    want = Counter((s, names.get(s), *n) for s, n in counts.items())
    assert _result(atlas_jobs.species_range_change(spark, folder)) == want


def test_reporting_rate(spark, folder):
    pages = brute.load_pages(folder)
    lists = defaultdict(lambda: [False, [], set()])
    for p in brute.one_copy(pages, brute.latest_snapshot(pages), {"observations"}):
        data = (brute.decode(p["body"]) or {}).get("data")
        for at, form in enumerate((data or {}).get("forms") or []):
            name = form.get("id_form_universal")
            one = lists[(p["page_id"], at) if name is None else name]
            one[0] |= form.get("full_form") == "1"
            for s in form.get("sightings") or []:
                t = brute.iso_instant((s.get("date") or {}).get("@ISO8601"))
                one[1] += [] if t is None else [t.astimezone(brute.PARIS).date()]
                one[2].add(brute.as_int((s.get("species") or {}).get("@id"), 64))
    reports, total = Counter(), Counter()
    for complete, days, species in lists.values():
        if complete and days:
            day = min(days)
            period = 3 * (day.month - 1) + (1 if day.day <= 10 else 2 if day.day <= 20 else 3)
            total[period] += 1
            reports.update((s, period) for s in species if s is not None)
    assert reports
    want = Counter((s, p, n, total[p], n / total[p]) for (s, p), n in reports.items())
    assert _result(atlas_jobs.species_reporting_rate(spark, folder)) == want


def test_reporting_rate_ignores_elements_that_are_no_sightings(spark):
    # a page made up for the test, with a text among the sightings of its form
    body = """{"data": {"sightings": [], "forms": [{"full_form": "1", "sightings": [
        "none", {"date": {"@ISO8601": "2026-05-12T08:00:00+02:00"}, "species": {"@id": "7"}}]}]}}"""
    stored = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    page = spark.sql("SELECT 1L page_id, '2026-06-01' snapshot, 'observations' table_name, 1L key_id, 1L page_no, now() fetched_at")
    page.withColumn("body", F.lit(body)).write.parquet(f"{stored}/api_pages.parquet")
    assert _result(atlas_jobs.species_reporting_rate(spark, stored)) == Counter([(7, 14, 1, 1, 1.0)])


def test_occurrence_export(spark, folder):
    pages = brute.load_pages(folder)
    snap = brute.latest_snapshot(pages)
    current = {(r.page_id, r.id_sighting) for r in version_jobs.sighting_latest_version(spark, folder).collect()}
    df = atlas_jobs.occurrence_export(spark, folder)
    rows = df.collect()
    ids = [int(r.occurrenceID) for r in rows]
    assert rows and len(set(ids)) == len(ids) and set(ids) <= {i for _, i in current}
    root = df.inputFiles()[0].rsplit("/", 2)[0]
    report = dict(spark.read.parquet(f"{root}/report").collect())
    assert report["exported"] == len(rows) and sum(report.values()) == len(current)
    assert spark.read.parquet(f"{root}/rejected").where("reason is null").isEmpty()
    # sightings that occur once leave no choice of version
    seen = defaultdict(list)
    for _p, _in_form, _at, _pos, s, _f in brute.all_sightings(brute.one_copy(pages, snap, {"observations"})):
        m = brute.merged(s)
        seen[brute.as_int(m.get("id_sighting"), 64)].append((s, m))
    checked = 0
    for r in rows:
        if len(seen[int(r.occurrenceID)]) == 1:
            s, m = seen[int(r.occurrenceID)][0]
            assert m.get("hidden") != "1" and m.get("admin_hidden") != "1"
            assert r.eventDate == brute.iso_instant(s["date"]["@ISO8601"]).astimezone(brute.PARIS).date()
            assert (r.decimalLatitude, r.decimalLongitude) == (float(m["coord_lat"]), float(m["coord_lon"]))
            assert r.individualCount == (None if m.get("estimation_code") == "NO_VALUE" else brute.as_int(m.get("count")))
            checked += 1
    assert checked

"""The Spark jobs against the plain-Python model on the smallest tables and on the odd copy."""

import datetime as dt
import json
import math
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import brute
from faunaflow.plans import dimension_jobs, observation_jobs, version_jobs

DIRS = ["small_dir", "odd_dir"]


@pytest.fixture(scope="module", params=DIRS)
def case(request):
    d = request.getfixturevalue(request.param)
    pages = brute.load_pages(d)
    snap = brute.latest_snapshot(pages)
    obs_pages = brute.one_copy(pages, snap, {"observations"})
    return d, pages, snap, brute.all_sightings(obs_pages)


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_sightings_unnest(spark, case):
    d, _, _, sights = case
    want = Counter(
        (p["page_id"], pos, (s.get("date") or {}).get("@ISO8601"), (s.get("species") or {}).get("@id"),
         (s.get("place") or {}).get("@id"), len(s.get("observers") or []))
        for p, in_form, _, pos, s, _ in sights if not in_form
    )
    got = _rows(observation_jobs.sightings_unnest(spark, d), ["page_id", "pos", "date_text", "id_species", "id_place", "n_observers"])
    assert got == want


def test_forms_unnest_member_order(spark, case):
    d, _, _, sights = case

    def header(f, k):
        keys = list(f)
        return f.get(k) if k in keys and keys.index(k) < keys.index("sightings") else None

    want = Counter(
        (p["page_id"], fp, pos, header(f, "id_form_universal"), header(f, "time_start"), header(f, "time_stop"))
        for p, in_form, fp, pos, s, f in sights if in_form
    )
    got = _rows(observation_jobs.forms_unnest(spark, d), ["page_id", "form_pos", "pos", "id_form_universal", "time_start", "time_stop"])
    assert got == want


def test_observers_merge(spark, case):
    d, _, _, sights = case
    want = Counter()
    for p, in_form, fp, pos, s, _ in sights:
        m = brute.merged(s)
        want[(p["page_id"], in_form, fp, pos, m.get("@id"), m.get("name"), m.get("id_sighting"), m.get("count"),
              m.get("extended_info_mortality_cause"))] += 1
    cols = ["page_id", "in_form", "form_pos", "pos", "id_observer", "observer_name", "id_sighting", "count", "mortality_cause"]
    assert _rows(observation_jobs.observers_merge(spark, d), cols) == want


def test_lists(spark, case):
    d, _, _, sights = case
    details = Counter()
    behaviours = Counter()
    for p, in_form, fp, pos, s, _ in sights:
        m = brute.merged(s)
        if "details" in m:
            details[(p["page_id"], in_form, fp, pos, m["details"])] += 1
        if "behaviours" in m:
            behaviours[(p["page_id"], in_form, fp, pos, m["behaviours"])] += 1
    key = ["page_id", "in_form", "form_pos", "pos"]
    assert _rows(observation_jobs.details_list(spark, d), key + ["details_list"]) == details
    assert _rows(observation_jobs.behaviours_list(spark, d), key + ["behaviours_list"]) == behaviours


def test_year_and_projection(spark, case):
    d, _, _, sights = case
    years = Counter()
    points = {}
    for p, in_form, fp, pos, s, _ in sights:
        years[(p["page_id"], in_form, fp, pos, brute.paris_year((s.get("date") or {}).get("@ISO8601")))] += 1
        m = brute.merged(s)
        try:
            points[(p["page_id"], in_form, fp, pos)] = brute.lambert93(float(m["coord_lon"]), float(m["coord_lat"]))
        except (KeyError, TypeError, ValueError):
            points[(p["page_id"], in_form, fp, pos)] = None
    key = ["page_id", "in_form", "form_pos", "pos"]
    assert _rows(observation_jobs.date_year(spark, d), key + ["date_year"]) == years
    for r in observation_jobs.lambert93_observations(spark, d).collect():
        want = points[(r.page_id, r.in_form, r.form_pos, r.pos)]
        if want is None:
            assert r.coord_lon_l93 is None and r.coord_lat_l93 is None
        else:
            assert r.coord_lon_l93 == pytest.approx(want[0], abs=1e-3)
            assert r.coord_lat_l93 == pytest.approx(want[1], abs=1e-3)


def test_duplicate_purge(spark, case):
    d, pages, snap, _ = case
    dims = brute.one_copy(pages, snap, {"places", "species"})
    want = Counter()
    for t, name in (("species", "french_name"), ("places", "name")):
        for _, _, r in brute.purged(brute.dimension_records(dims, t)):
            want[(t, r.get("id"), r.get(name))] += 1
    assert _rows(dimension_jobs.duplicate_purge(spark, d), ["table_name", "id", "name"]) == want


def test_page_triage_and_repair(spark, case):
    d, pages, _, _ = case
    want_status = Counter()
    want_repairs = Counter()
    for p in pages:
        doc = brute.decode(p["body"])
        data = doc.get("data") if isinstance(doc, dict) else None
        if doc is None:
            status = "corrupt"
        elif p["table_name"] == "observations":
            n = 0
            if isinstance(data, dict):
                n = len(data.get("sightings") or []) + sum(len(f.get("sightings") or []) for f in data.get("forms") or [])
            status = "loaded" if n else "empty"
        else:
            status = "loaded" if isinstance(data, list) and data else "empty"
        want_status[(p["page_id"], status)] += 1
        want_repairs[(p["page_id"], p["body"].count(brute.NEEDLE), doc is not None)] += 1
    assert _rows(dimension_jobs.page_triage(spark, d), ["page_id", "status"]) == want_status
    assert _rows(dimension_jobs.json_repair(spark, d), ["page_id", "n_repairs", "valid_after"]) == want_repairs


LEVEL_OF = {"mortality": "mortality", "colony": "colony", "colony_extended": "colony_extended"}


def _occurrences(doc):
    """(level, member) once per object holding it, for one decoded observation page."""
    out = Counter()

    def keys(level, obj):
        if isinstance(obj, dict):
            for k in obj:
                out[(level, k)] += 1

    keys("page", doc)
    data = doc.get("data")
    keys("data", data)
    if not isinstance(data, dict):
        return out
    sights = list(data.get("sightings") or [])
    for f in data.get("forms") or []:
        keys("form", f)
        sights += f.get("sightings") or []
    for s in sights:
        keys("sighting", s)
        for o in s.get("observers") or []:
            keys("observer", o)
            for dtl in o.get("details") or []:
                keys("detail", dtl)
            ext = o.get("extended_info")
            keys("extended_info", ext)
            if isinstance(ext, dict):
                for block, level in LEVEL_OF.items():
                    keys(level, ext.get(block))
    return out


def _value_class(column, v):
    if column.startswith("extended"):
        return "string"
    if re.fullmatch(r"-?[0-9]+", v):
        return "int" if -(2**31) <= int(v) < 2**31 else "bigint" if -(2**63) <= int(v) < 2**63 else "string"
    if re.fullmatch(r"-?[0-9]+\.[0-9]+", v):
        return "double"
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:.*", v, re.S):
        return "timestamp"
    return "blank" if v == "" else "string"


def test_type_profile(spark, case):
    d, pages, snap, _ = case
    want = Counter()
    for p in brute.one_copy(pages, snap):
        if p["table_name"] == "observations":
            continue
        for _, _, r in brute.dimension_records([p], p["table_name"]):
            for k, v in r.items():
                if v is None or isinstance(v, (dict, list)):
                    continue
                want[(p["table_name"], k, _value_class(k, brute._text(v)))] += 1
    got = {(r.table_name, r.column_name, r.value_type): r.n for r in dimension_jobs.type_profile(spark, d).collect()}
    assert got == dict(want)


def test_text_sanitize(spark, case):
    d, _, _, sights = case
    table = str.maketrans({"\t": " ", "\n": " ", "\r": " ", "\x00": " ", "\x0b": " ", '"': "'"})

    def clean(v):
        return v.translate(table) if isinstance(v, str) else None

    want = Counter()
    for *_, s, _f in sights:
        for o in s.get("observers") or []:
            mort = ((o.get("extended_info") or {}).get("mortality") or {}).get("comment")
            texts = (clean(o.get("comment")), clean(o.get("hidden_comment")), clean(mort))
            if any(t is not None for t in texts):
                want[(o.get("id_sighting"), o.get("@id"), *texts)] += 1
    cols = ["id_sighting", "id_observer", "comment", "hidden_comment", "mortality_comment"]
    assert _rows(observation_jobs.text_sanitize(spark, d), cols) == want


def test_form_checklist_summary(spark, case):
    d, pages, snap, _ = case

    def secs(t):
        import re

        if isinstance(t, str) and re.fullmatch(r"[0-9]{2}:[0-9]{2}:[0-9]{2}", t):
            h, m, s = t.split(":")
            return int(h) * 3600 + int(m) * 60 + int(s)
        return None

    want = Counter()
    for p in brute.one_copy(pages, snap, {"observations"}):
        doc = brute.decode(p["body"])
        data = doc.get("data") if isinstance(doc, dict) else None
        if not isinstance(data, dict):
            continue
        for j, f in enumerate(data.get("forms") or []):
            inner = f.get("sightings") or []
            species = {(s.get("species") or {}).get("@id") for s in inner} - {None}
            a, b = secs(f.get("time_start")), secs(f.get("time_stop"))
            minutes = None if a is None or b is None else int((b - a) / 60)
            want[(p["page_id"], j, f.get("id_form_universal"), len(inner), len(species), minutes)] += 1
    cols = ["page_id", "form_pos", "id_form_universal", "n_sightings", "n_species", "minutes"]
    assert _rows(observation_jobs.form_checklist_summary(spark, d), cols) == want


def test_sighting_latest_version(spark, case):
    d, _, _, sights = case
    best = {}
    copies = Counter()
    for p, in_form, fp, pos, s, _f in sights:
        m = brute.merged(s)
        sid = brute.as_int(m.get("id_sighting"), 64)
        if sid is None:
            continue
        copies[sid] += 1
        upd = brute.iso_instant(m.get("update_date"))
        ins = brute.iso_instant(m.get("insert_date"))
        low = dt.datetime.min.replace(tzinfo=dt.timezone.utc)
        rank = (upd or low, ins or low, p["page_id"], not in_form, -(fp or 0), -pos)
        if sid not in best or rank > best[sid][0]:
            best[sid] = (rank, p["page_id"], brute.as_int(m.get("count")), upd)
    want = Counter(
        (sid, b[1], b[2], None if b[3] is None else b[3].timestamp(), copies[sid]) for sid, b in best.items()
    )
    got = Counter(
        (r.id_sighting, r.page_id, r["count"], None if r.update_date is None else r.update_date.replace(tzinfo=dt.timezone.utc).timestamp(), r.n_copies)
        for r in version_jobs.sighting_latest_version(spark, d).collect()
    )
    assert got == want


@pytest.mark.parametrize("block", ["mortality", "colony"])
def test_block_flatten(spark, case, block):
    from faunaflow import spec

    d, _, _, sights = case
    keys = spec.MORTALITY_KEYS if block == "mortality" else spec.COLONY_KEYS
    cols = [f"extended_info_{block}_{k}" for k in keys]
    want = Counter()
    for p, in_form, fp, pos, s, _f in sights:
        m = brute.merged(s)
        if any(c in m for c in cols):
            want[(p["page_id"], in_form, fp, pos, *[m.get(c) for c in cols])] += 1
    job = observation_jobs.mortality_flatten if block == "mortality" else observation_jobs.colony_flatten
    assert _rows(job(spark, d), ["page_id", "in_form", "form_pos", "pos", *cols]) == want


def test_cell_year_activity(spark, case):
    d, _, _, sights = case
    groups = {}
    for p, in_form, fp, pos, s, _f in sights:
        m = brute.merged(s)
        try:
            x, y = brute.lambert93(float(m["coord_lon"]), float(m["coord_lat"]))
            cell = (int(math.floor(x / 10_000.0) * 10_000), int(math.floor(y / 10_000.0) * 10_000))
        except (KeyError, TypeError, ValueError):
            cell = (None, None)
        key = (*cell, brute.paris_year((s.get("date") or {}).get("@ISO8601")))
        g = groups.setdefault(key, [0, set(), set()])
        g[0] += 1
        sp = brute.as_int((s.get("species") or {}).get("@id"), 64)
        ob = brute.as_int(m.get("@id"), 64)
        if sp is not None:
            g[1].add(sp)
        if ob is not None:
            g[2].add(ob)
    want = Counter((*k, n, len(sp), len(ob)) for k, (n, sp, ob) in groups.items())
    cols = ["cell_x", "cell_y", "date_year", "n_sightings", "n_species", "n_observers"]
    assert _rows(observation_jobs.cell_year_activity(spark, d), cols) == want


def test_compat_differences_match_both_flattenings(spark, case):
    from faunaflow.plans.inputs import Warehouse

    d = case[0]
    w = Warehouse(spark, d)
    key = ["page_id", "in_form", "form_pos", "pos"]
    old = {tuple(r[c] for c in key): r.asDict() for r in w.observations(compat=True).collect()}
    new = {tuple(r[c] for c in key): r.asDict() for r in w.observations(compat=False).collect()}
    assert old.keys() == new.keys()
    want = Counter()
    for k, a in old.items():
        b = new[k]
        for c in a:
            if a[c] != b[c]:
                shown = [None if v is None else str(v) for v in (a[c], b[c])]
                want[(*k, a["id_sighting"], c, *shown)] += 1
    got = _rows(
        observation_jobs.compat_differences(spark, d),
        [*key, "id_sighting", "column_name", "compat_value", "corrected_value"],
    )
    assert got == want


def test_typed_dimension_tables(spark, case):
    d, pages, snap, _ = case
    latest = brute.one_copy(pages, snap)
    out = dimension_jobs.typed_dimension_tables(spark, d).collect()
    assert len({(r.table_name, r.column_name) for r in out}) == len(out)
    for r in out:
        recs = brute.dimension_records(latest, r.table_name)
        if r.table_name in ("places", "species"):
            recs = brute.purged(recs)
        assert r.n_rows == len(recs)
        present = sum(1 for _, _, rec in recs if rec.get(r.column_name) is not None)
        if r.spark_type == "string":
            assert r.n_non_null == present
        else:
            assert r.n_non_null <= present


def _species_days(sights):
    """(sighting, species id, local day) for every sighting with a species and a readable date."""
    out = []
    for _p, _in_form, _fp, _pos, s, _f in sights:
        sp = brute.as_int((s.get("species") or {}).get("@id"), 64)
        t = brute.iso_instant((s.get("date") or {}).get("@ISO8601"))
        if sp is not None and t is not None:
            out.append((s, sp, t.astimezone(brute.PARIS).date()))
    return out


def test_species_phenology(spark, case):
    d, _, _, sights = case
    groups = {}
    for _s, sp, day in _species_days(sights):
        groups.setdefault((sp, day.year), []).append(day)
    want = Counter((sp, y, min(days), max(days), len(set(days)), len(days)) for (sp, y), days in groups.items())
    cols = ["id_species", "date_year", "first_date", "last_date", "n_days", "n_sightings"]
    assert _rows(observation_jobs.species_phenology(spark, d), cols) == want


def test_observer_new_species(spark, case):
    d, _, _, sights = case
    years = {}
    for s, sp, day in _species_days(sights):
        ob = brute.as_int(brute.merged(s).get("@id"), 64)
        if ob is not None:
            years.setdefault((ob, sp), set()).add(day.year)
    per_year = {}
    for (ob, _sp), ys in years.items():
        for y in ys:
            g = per_year.setdefault((ob, y), [0, 0])
            g[0] += 1
            g[1] += y == min(ys)
    want = Counter((ob, y, n, new) for (ob, y), (n, new) in per_year.items())
    cols = ["id_observer", "date_year", "n_species", "n_new_species"]
    assert _rows(observation_jobs.observer_new_species(spark, d), cols) == want


def _epoch(t):
    return None if t is None else round(t.timestamp(), 3)


def _species_text(s):
    return brute._text((s.get("species") or {}).get("@id"))


def _date(s):
    return brute.iso_instant((s.get("date") or {}).get("@ISO8601"))


def test_observer_year_activity(spark, case):
    d, _, _, sights = case
    groups = {}
    for _p, in_form, _fp, _pos, s, f in sights:
        ob = brute.as_int(brute.merged(s).get("@id"), 64)
        if ob is None:
            continue
        t = _date(s)
        local = None if t is None else t.astimezone(brute.PARIS)
        g = groups.setdefault((ob, None if local is None else local.year), [0, set(), set(), set()])
        g[0] += 1
        if _species_text(s) is not None:
            g[1].add(_species_text(s))
        if local is not None:
            g[2].add(local.date())
        if in_form and brute._text(f.get("id_form_universal")) is not None:
            g[3].add(brute._text(f.get("id_form_universal")))
    want = Counter((*k, n, len(sp), len(days), len(forms)) for k, (n, sp, days, forms) in groups.items())
    cols = ["id_observer", "date_year", "n_sightings", "n_species", "n_days", "n_forms"]
    assert _rows(observation_jobs.observer_year_activity(spark, d), cols) == want


def test_atlas_grid_occupancy(spark, case):
    d, _, _, sights = case
    groups = {}
    for _p, _in_form, _fp, _pos, s, _f in sights:
        m = brute.merged(s)
        grid, sp = m.get("atlas_grid_name"), _species_text(s)
        if grid is None or sp is None:
            continue
        g = groups.setdefault((grid, sp), [0, [], []])
        g[0] += 1
        code = brute.as_int(brute._text(m.get("atlas_code")))
        if code is not None:
            g[1].append(code)
        if _date(s) is not None:
            g[2].append(_date(s))
    want = Counter(
        (*k, n, max(codes) if codes else None, _epoch(max(dates)) if dates else None) for k, (n, codes, dates) in groups.items()
    )
    got = Counter(
        (r.atlas_grid_name, r.id_species, r.n_sightings, r.max_atlas_code, _epoch(r.last_date))
        for r in observation_jobs.atlas_grid_occupancy(spark, d).collect()
    )
    assert got == want


def test_mortality_cause_summary(spark, case):
    d, _, _, sights = case
    groups = {}
    for _p, _in_form, _fp, _pos, s, _f in sights:
        m = brute.merged(s)
        cause = m.get("extended_info_mortality_cause")
        if cause is None:
            continue
        g = groups.setdefault((cause, brute.paris_year((s.get("date") or {}).get("@ISO8601"))), [0, set(), []])
        g[0] += 1
        if _species_text(s) is not None:
            g[1].add(_species_text(s))
        c = brute.as_int(m.get("count"))
        if c is not None:
            g[2].append(c)
    want = Counter((*k, n, len(sp), sum(c) if c else None) for k, (n, sp, c) in groups.items())
    cols = ["cause", "date_year", "n_sightings", "n_species", "n_individuals"]
    assert _rows(observation_jobs.mortality_cause_summary(spark, d), cols) == want


def test_late_arrival_report(spark, case):
    d, _, _, sights = case
    best = {}
    for _p, _in_form, _fp, _pos, s, _f in sights:
        m = brute.merged(s)
        sid = brute.as_int(m.get("id_sighting"), 64)
        date, ins = _date(s), brute.iso_instant(m.get("insert_date"))
        # NULL sorts below every instant, as in an ascending ordering with nulls first
        rank = (ins is not None, ins.timestamp() if ins else 0, date is not None, date.timestamp() if date else 0)
        if sid not in best or rank > best[sid][0]:
            best[sid] = (rank, date, ins)
    groups = {}
    for _rank, date, ins in best.values():
        if date is None or ins is None:
            continue
        lag = (ins - date).total_seconds() / 86400.0
        groups.setdefault(date.astimezone(brute.PARIS).year, []).append(lag)
    got = {r.date_year: r for r in observation_jobs.late_arrival_report(spark, d).collect()}
    assert set(got) == set(groups)
    for y, lags in groups.items():
        r = got[y]
        assert (r.n, r.n_over_30_days, r.n_over_365_days) == (len(lags), sum(x > 30 for x in lags), sum(x > 365 for x in lags))
        assert r.max_lag_days == pytest.approx(max(lags), abs=1e-6)


def test_approximate_reports_within_their_bounds(spark, case):
    d, _, _, sights = case
    observers, counts, grids = {}, {}, {}
    for _p, _in_form, _fp, _pos, s, _f in sights:
        m = brute.merged(s)
        sp = _species_text(s)
        obs = observers.setdefault(sp, set())
        if m.get("@id") is not None:
            obs.add(m.get("@id"))
        c = brute.as_int(m.get("count"))
        if c is not None:
            counts.setdefault(sp, []).append(c)
        if m.get("atlas_grid_name") is not None:
            g = grids.setdefault(m["atlas_grid_name"], [0, set()])
            g[0] += 1
            if sp is not None:
                g[1].add(sp)

    got = {r.id_species: r.n_observers_approx for r in observation_jobs.approx_distinct_observers_by_species(spark, d).collect()}
    assert set(got) == set(observers)
    for sp, obs in observers.items():
        assert abs(got[sp] - len(obs)) <= 0.05 * len(obs) + 1

    got = {r.id_species: r for r in observation_jobs.approx_count_quantiles_by_species(spark, d).collect()}
    assert set(got) == set(counts)
    for sp, values in counts.items():
        values.sort()
        n = len(values)
        assert got[sp].n_counts == n
        for q, v in ((0.5, got[sp].p50), (0.9, got[sp].p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n

    got = {r.atlas_grid_name: r for r in observation_jobs.approx_species_per_grid(spark, d).collect()}
    assert set(got) == set(grids)
    for grid, (n, sp) in grids.items():
        assert got[grid].n_sightings == n
        assert abs(got[grid].n_species_approx - len(sp)) <= 0.05 * len(sp) + 1


def test_bbox_lookup(spark, case):
    d, _, _, sights = case
    want, edge = Counter(), set()
    for p, in_form, fp, pos, s, _f in sights:
        m = brute.merged(s)
        try:
            x, y = brute.lambert93(float(m["coord_lon"]), float(m["coord_lat"]))
        except (KeyError, TypeError, ValueError):
            continue
        key = (p["page_id"], in_form, fp, pos)
        near = [abs(v - b) < 1e-3 for v, b in ((x, 600000), (x, 800000), (y, 6500000), (y, 6700000))]
        if any(near):
            edge.add(key)
        elif 600000 <= x <= 800000 and 6500000 <= y <= 6700000:
            want[(*key, brute.as_int(m.get("id_sighting"), 64))] += 1
    got = Counter(
        (r.page_id, r.in_form, r.form_pos, r.pos, r.id_sighting)
        for r in observation_jobs.bbox_lookup(spark, d).collect()
        if (r.page_id, r.in_form, r.form_pos, r.pos) not in edge
    )
    assert got == want


SIMPLE = [
    "date", "observer_name", "id_sighting", "precision", "estimation_code", "count", "altitude", "hidden",
    "admin_hidden", "admin_hidden_type", "has_death", "atlas_code", "date_year", "species_id", "french_name",
    "latin_name", "places_id", "places_name", "municipality", "insee",
]


def _view_sides(d):
    """The species and places views, from the plain SQL that states them, keyed by id."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW api_pages AS SELECT * FROM read_parquet('{d}/api_pages.parquet')")
    species, places = {}, {}
    for sid, french, latin in con.execute(dimension_jobs.V_SPECIES_SQL).fetchall():
        species.setdefault(sid, []).append((french, latin))
    for pid, name, municipality, insee, _county in con.execute(dimension_jobs.V_PLACES_SQL).fetchall():
        places.setdefault(pid, []).append((pid, name, municipality, insee))
    return species, places


def _simple_view(d, sights):
    """Rows of the simple observation view (columns SIMPLE, the point left out): left joins on integer ids."""
    species, places = _view_sides(d)
    rows = []
    for _p, _in_form, _fp, _pos, s, _f in sights:
        m = {k: brute._text(v) for k, v in brute.merged(s).items()}
        t = _date(s)
        base = [
            _epoch(t), m.get("name"), brute.as_int(m.get("id_sighting"), 64), m.get("precision"), m.get("estimation_code"),
            brute.as_int(m.get("count")), brute.as_int(m.get("altitude")), brute.as_int(m.get("hidden")),
            brute.as_int(m.get("admin_hidden")), m.get("admin_hidden_type"), brute.as_int(m.get("has_death")),
            m.get("atlas_code"), None if t is None else t.astimezone(brute.PARIS).year,
        ]
        sid = brute.as_int(_species_text(s), 64)
        pid = brute.as_int(brute._text((s.get("place") or {}).get("@id")), 64)
        # a NULL id matches nothing, as in a SQL join
        sp_side = [(sid, *names) for names in species[sid]] if sid is not None and sid in species else [(None, None, None)]
        pl_side = places[pid] if pid is not None and pid in places else [(None, None, None, None)]
        for sp in sp_side:
            for place in pl_side:
                rows.append({**dict(zip(SIMPLE, [*base, *sp, *place])), "id_observer": brute.as_int(m.get("@id"), 64)})
    return rows


def test_v_observations_simple(spark, case):
    d, _, _, sights = case
    df = observation_jobs.v_observations_simple(spark, d)
    got = Counter(tuple(_epoch(r[c]) if c == "date" else r[c] for c in SIMPLE) for r in df.collect())
    assert got == Counter(tuple(r[c] for c in SIMPLE) for r in _simple_view(d, sights))


def _grouped(rows, keys):
    out = {}
    for r in rows:
        out.setdefault(tuple(r[k] for k in keys), []).append(r)
    return out


def _total(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def test_view_reports(spark, case):
    d, _, _, sights = case
    rows = _simple_view(d, sights)

    want = Counter(
        (*k, len(g), _total(r["count"] for r in g), len({r["observer_name"] for r in g} - {None}), g[0]["french_name"])
        for k, g in _grouped(rows, ["species_id", "date_year"]).items()
    )
    cols = ["species_id", "date_year", "n_sightings", "n_individuals", "n_observers", "french_name"]
    assert _rows(observation_jobs.species_year_summary(spark, d), cols) == want

    known = [r for r in rows if r["municipality"] is not None and r["species_id"] is not None]
    want = Counter()
    for k, g in _grouped(known, ["insee", "municipality"]).items():
        years = [r["date_year"] for r in g if r["date_year"] is not None]
        want[(*k, len({r["species_id"] for r in g}), len(g), min(years, default=None), max(years, default=None))] += 1
    cols = ["insee", "municipality", "n_species", "n_sightings", "first_year", "last_year"]
    assert _rows(observation_jobs.commune_species_richness(spark, d), cols) == want

    want = Counter()
    for k, g in _grouped(rows, ["species_id"]).items():
        hidden, admin = sum(r["hidden"] == 1 for r in g), sum(r["admin_hidden"] == 1 for r in g)
        if hidden or admin:
            want[(*k, hidden, admin, len(g))] += 1
    assert want
    cols = ["species_id", "n_hidden", "n_admin_hidden", "n_rows"]
    assert _rows(observation_jobs.hidden_exposure_report(spark, d), cols) == want

    want = Counter(
        (*k, g[0]["french_name"], len(g), _total(r["count"] for r in g))
        for k, g in _grouped(rows, ["insee", "municipality", "species_id", "date_year"]).items()
    )
    cols = ["insee", "municipality", "species_id", "date_year", "french_name", "n_sightings", "n_individuals"]
    assert _rows(observation_jobs.species_municipality_year(spark, d), cols) == want


def _as_double(v):
    text = brute._text(v)
    try:
        return float(text.strip()) if text is not None and text.strip() else None
    except ValueError:
        return None


def _places_l93(pages, snap):
    """id -> (x, y) of the purged places of a snapshot; (None, None) when a coordinate is missing."""
    out = []
    for _p, _i, r in brute.purged(brute.dimension_records(brute.one_copy(pages, snap), "places")):
        lon, lat = _as_double(r.get("coord_lon")), _as_double(r.get("coord_lat"))
        point = (None, None) if lon is None or lat is None else brute.lambert93(lon, lat)
        out.append((brute.as_int(brute._text(r.get("id")), 64), *point))
    return out


def _same_points(got, want):
    def order(r):
        return (r[0] is None, r[0] or 0, r[1] is None, r[1] or 0.0, r[2] or 0.0)

    assert len(got) == len(want)
    for a, b in zip(sorted(got, key=order), sorted(want, key=order)):
        assert a[0] == b[0]
        for u, v in zip(a[1:], b[1:]):
            assert (u is None and v is None) or u == pytest.approx(v, abs=1e-3)


def test_lambert93_places(spark, case):
    d, pages, snap, _ = case
    got = [(r.id, r.x, r.y) for r in observation_jobs.lambert93_places(spark, d).collect()]
    _same_points(got, _places_l93(pages, snap))


def test_place_distance_check(spark, case):
    d, pages, snap, sights = case
    places = {i: (x, y) for i, x, y in _places_l93(pages, snap) if i is not None and x is not None}
    want, edge = Counter(), set()
    for p, in_form, fp, pos, s, _f in sights:
        m = brute.merged(s)
        pid = brute.as_int(brute._text((s.get("place") or {}).get("@id")), 64)
        lon, lat = _as_double(m.get("coord_lon")), _as_double(m.get("coord_lat"))
        if pid not in places or lon is None or lat is None:
            continue
        x, y = brute.lambert93(lon, lat)
        dist = math.hypot(x - places[pid][0], y - places[pid][1])
        key = (p["page_id"], in_form, fp, pos)
        if abs(dist - 5000.0) < 1e-3:
            edge.add(key)
        elif dist > 5000.0:
            want[(*key, brute.as_int(m.get("id_sighting"), 64), pid)] += 1
    assert want
    got = Counter(
        (r.page_id, r.in_form, r.form_pos, r.pos, r.id_sighting, r.id_place)
        for r in observation_jobs.place_distance_check(spark, d).collect()
        if (r.page_id, r.in_form, r.form_pos, r.pos) not in edge
    )
    assert got == want


def test_duplicate_purge_keep_first(spark, case):
    d, pages, snap, _ = case
    latest = brute.one_copy(pages, snap)
    want = Counter()
    for table, name in (("species", "french_name"), ("places", "name")):
        recs = brute.dimension_records(latest, table)
        groups = {}
        for p, i, r in recs:
            rid = brute._text(r.get("id"))
            if rid is None:
                want[(table, None, brute._text(r.get(name)), 1)] += 1
            else:
                groups.setdefault(rid, []).append(((p["fetched_at"], p["page_id"], i), r))
        for rid, copies in groups.items():
            first = min(copies, key=lambda c: c[0])[1]
            want[(table, rid, brute._text(first.get(name)), len(copies))] += 1
    cols = ["table_name", "id", "name", "n_copies"]
    assert _rows(dimension_jobs.duplicate_purge_keep_first(spark, d), cols) == want


def test_entity_year_summary(spark, case):
    d, pages, snap, sights = case
    names = {}
    for p, i, r in brute.dimension_records(brute.one_copy(pages, snap), "entities"):
        rid = brute._text(r.get("id"))
        # a repeated entity id takes the name of its first record
        if rid is not None and (rid not in names or (p["page_id"], i) < names[rid][0]):
            names[rid] = ((p["page_id"], i), brute._text(r.get("short_name")))
    groups = {}
    for _p, _in_form, _fp, _pos, s, _f in sights:
        m = brute.merged(s)
        g = groups.setdefault((m.get("entity"), brute.paris_year((s.get("date") or {}).get("@ISO8601"))), [0, set()])
        g[0] += 1
        if m.get("@id") is not None:
            g[1].add(m["@id"])
    want = Counter(
        (*k, n, len(obs), names[k[0]][1] if k[0] in names else None) for k, (n, obs) in groups.items()
    )
    cols = ["entity", "date_year", "n_sightings", "n_observers", "short_name"]
    assert _rows(observation_jobs.entity_year_summary(spark, d), cols) == want


def test_observation_timestamps(spark, case):
    d, _, _, sights = case

    def stamp(v):
        return _epoch(brute.iso_instant(v))

    want = Counter()
    for p, in_form, fp, pos, s, _f in sights:
        m = brute.merged(s)
        want[(p["page_id"], in_form, fp, pos, stamp((s.get("date") or {}).get("@ISO8601")), stamp(m.get("insert_date")),
              stamp(m.get("update_date")), stamp(m.get("export_date")), stamp(m.get("timing")))] += 1
    cols = ["date", "insert_date", "update_date", "export_date", "timing_date"]
    got = Counter(
        (r.page_id, r.in_form, r.form_pos, r.pos, *[_epoch(r[c]) for c in cols])
        for r in observation_jobs.observation_timestamps(spark, d).collect()
    )
    assert got == want


def test_observations_union(spark, case):
    d, _, _, sights = case
    want = Counter(
        (p["page_id"], in_form, fp, pos, _species_text(s), brute.merged(s).get("id_sighting")) for p, in_form, fp, pos, s, _f in sights
    )
    cols = ["page_id", "in_form", "form_pos", "pos", "id_species", "id_sighting"]
    assert _rows(observation_jobs.observations_union(spark, d), cols) == want


def test_corrupt_page_quarantine(spark, case):
    d, pages, _, _ = case
    want = Counter()
    for p in pages:
        doc = brute.decode(p["body"])
        reason = "unparseable" if doc is None else None if isinstance(doc, dict) and "data" in doc else "no_data"
        if reason:
            want[(p["page_id"], p["snapshot"], p["table_name"], p["file_name"], len(p["body"]), reason)] += 1
    cols = ["page_id", "snapshot", "table_name", "file_name", "body_length", "reason"]
    assert _rows(dimension_jobs.corrupt_page_quarantine(spark, d), cols) == want


def _kept_rows(pages, snapshot):
    """id_sighting text -> (count, update_date, comment, species id) of the row kept for it in a snapshot."""
    best = {}
    for *_, s, _f in brute.all_sightings(brute.one_copy(pages, snapshot, {"observations"})):
        m = brute.merged(s)
        sid = m.get("id_sighting")
        if sid is None:
            continue
        upd, ins = brute.iso_instant(m.get("update_date")), brute.iso_instant(m.get("insert_date"))
        # NULL sorts below every value
        rank = (upd is not None, upd.timestamp() if upd else 0, ins is not None, ins.timestamp() if ins else 0,
                m.get("count") is not None, m.get("count") or "")
        if sid not in best or rank > best[sid][0]:
            best[sid] = (rank, (m.get("count"), _epoch(upd), m.get("comment"), _species_text(s)))
    return {k: v[1] for k, v in best.items()}


def test_snapshot_diff(spark, case):
    d, pages, snap, _ = case
    previous = max(p["snapshot"] for p in pages if p["snapshot"] < snap)
    old, new = _kept_rows(pages, previous), _kept_rows(pages, snap)
    want = Counter()
    for sid in old.keys() | new.keys():
        change = "added" if sid not in old else "removed" if sid not in new else "changed" if old[sid] != new[sid] else "unchanged"
        want[(brute.as_int(sid, 64), change)] += 1
    assert {c for _, c in want} >= {"added", "changed", "unchanged"}
    assert _rows(version_jobs.snapshot_diff(spark, d), ["id_sighting", "change"]) == want


def test_observations_upsert(spark, case):
    d, pages, snap, _ = case
    previous = max(p["snapshot"] for p in pages if p["snapshot"] < snap)
    old, new = _kept_rows(pages, previous), _kept_rows(pages, snap)
    want = Counter()
    for sid in old.keys() | new.keys():
        count, upd, _comment, _sp = new[sid] if sid in new else old[sid]
        want[(brute.as_int(sid, 64), brute.as_int(count), upd, "latest" if sid in new else "previous")] += 1
    got = Counter(
        (r.id_sighting, r["count"], _epoch(r.update_date), r.origin) for r in version_jobs.observations_upsert(spark, d).collect()
    )
    assert got == want


def _double_or_none(v):
    x = _as_double(v)
    return None if x is None or math.isnan(x) else round(x, 9)


def _id_form_holder(sighting):
    """@id of the last observer that has an id_form member (the historical id_form value)."""
    holder = None
    for o in sighting.get("observers") or []:
        if "id_form" in o:
            holder = brute._text(o.get("@id"))
    return holder


def test_observer_project(spark, case):
    d, _, _, sights = case
    want = Counter()
    for p, in_form, fp, pos, s, _f in sights:
        m = {k: brute._text(v) for k, v in brute.merged(s).items()}
        want[(
            p["page_id"], in_form, fp, pos, brute.as_int(m.get("id_sighting"), 64), brute.as_int(m.get("@id"), 64),
            m.get("name"), _double_or_none(m.get("coord_lat")), _double_or_none(m.get("coord_lon")),
            brute.as_int(m.get("altitude")), m.get("precision"), m.get("atlas_grid_name"), m.get("atlas_code"),
            brute.as_int(m.get("count")), m.get("count_string"), m.get("estimation_code"), brute.as_int(m.get("has_death")),
            brute.as_int(m.get("admin_hidden")), brute.as_int(m.get("hidden")),
            brute.as_int(_id_form_holder(s), 64),
        )] += 1
    cols = [
        "page_id", "in_form", "form_pos", "pos", "id_sighting", "id_observer", "observer_name", "observer_coord_lat",
        "observer_coord_lon", "altitude", "precision", "atlas_grid_name", "atlas_code", "count", "count_string",
        "estimation_code", "has_death", "admin_hidden", "hidden", "id_form",
    ]
    got = Counter(
        tuple(_double_or_none(r[c]) if c.startswith("observer_coord") else r[c] for c in cols)
        for r in observation_jobs.observer_project(spark, d).collect()
    )
    assert got == want


def test_forms_unnest_corrected(spark, case):
    d, _, _, sights = case
    want = Counter(
        (p["page_id"], fp, pos, *[brute._text(f.get(k)) for k in ("id_form_universal", "time_start", "time_stop")],
         brute.as_int(brute._text(brute.merged(s).get("id_form")), 64))
        for p, in_form, fp, pos, s, f in sights if in_form
    )
    cols = ["page_id", "form_pos", "pos", "id_form_universal", "time_start", "time_stop", "id_form"]
    assert _rows(observation_jobs.forms_unnest_corrected(spark, d), cols) == want


def test_schema_infer(spark, case):
    d, pages, snap, _ = case
    classes = {}
    for p in brute.one_copy(pages, snap):
        if p["table_name"] == "observations":
            continue
        for _, _, r in brute.dimension_records([p], p["table_name"]):
            for k, v in r.items():
                seen = classes.setdefault((p["table_name"], k), set())
                if v is not None and not isinstance(v, (dict, list)):
                    seen.add(_value_class(k, brute._text(v)))
    forced = {(o["table_name"], o["column_name"]): o["spark_type"] for o in pq.read_table(f"{d}/type_overrides.parquet").to_pylist()}
    want = Counter()
    for key, seen in classes.items():
        seen = seen - {"blank"}
        if not seen:
            t = "string"
        elif seen <= {"int"}:
            t = "int"
        elif seen <= {"int", "bigint"}:
            t = "bigint"
        elif seen <= {"int", "bigint", "double"}:
            t = "double"
        else:
            t = "timestamp" if seen == {"timestamp"} else "string"
        want[(*key, forced.get(key, t), key in forced)] += 1
    cols = ["table_name", "column_name", "spark_type", "overridden"]
    assert _rows(dimension_jobs.schema_infer(spark, d), cols) == want


def _text_records(pages, snapshot, table, copies):
    chosen = brute.one_copy(pages, snapshot, {table}) if copies == "one" else [
        p for p in pages if p["snapshot"] == snapshot and p["table_name"] == table
    ]
    return [{k: brute._text(v) for k, v in r.items()} for _, _, r in brute.dimension_records(chosen, table)]


def test_table_overwrite(spark, case):
    d, pages, snap, _ = case
    want = Counter((r.get("id"), r.get("name"), r.get("access_mode")) for r in _text_records(pages, snap, "taxo_groups", "one"))
    assert want
    assert _rows(dimension_jobs.table_overwrite(spark, d), ["id", "name", "access_mode"]) == want


def test_table_append_evolve(spark, case):
    d, pages, snap, _ = case
    previous = max(p["snapshot"] for p in pages if p["snapshot"] < snap)
    first, second = _text_records(pages, previous, "species", "all"), _text_records(pages, snap, "species", "all")
    first_cols = {k for r in first for k in r}
    columns = first_cols | {k for r in second for k in r}
    rows = first + second
    want = Counter((c, len(rows), sum(r.get(c) is not None for r in rows), c in first_cols) for c in columns)
    cols = ["column_name", "n_rows_total", "n_nonnull", "first_batch"]
    assert _rows(dimension_jobs.table_append_evolve(spark, d), cols) == want


def test_species_year_trend(spark, case):
    d, _, _, sights = case
    n = Counter()
    for _p, _in_form, _fp, _pos, s, _f in sights:
        sp = brute.as_int(_species_text(s), 64)
        year = brute.paris_year((s.get("date") or {}).get("@ISO8601"))
        if sp is not None and year is not None:
            n[(sp, year)] += 1
    per_year = Counter()
    for (_sp, y), k in n.items():
        per_year[y] += k
    got = {(r.id_species, r.date_year): r for r in observation_jobs.species_year_trend(spark, d).collect()}
    assert set(got) == set(n)
    for (sp, y), k in n.items():
        r = got[(sp, y)]
        assert r.n_sightings == k
        assert r.year_share == pytest.approx(k / per_year[y])
        assert r.n_prev_year == n.get((sp, y - 1))
        assert r.rolling3_mean == pytest.approx(sum(n.get((sp, y - i), 0) for i in range(3)) / 3.0)


def test_dimension_load(spark, case):
    d, pages, snap, _ = case
    latest = brute.one_copy(pages, snap)
    tables = {p["table_name"] for p in latest} - {"observations"}
    want = Counter()
    for t in tables:
        recs = brute.dimension_records(latest, t)
        for _p, _i, r in recs:
            for k in ("insee", "county"):
                if k in r and (r[k] is None or r[k] == ""):
                    r[k] = "0"
        if t in ("places", "species"):
            recs = brute.purged(recs)
        for _p, _i, r in recs:
            for k, v in r.items():
                if v is not None:
                    want[(t, brute._text(r.get("id")), k, brute._text(v))] += 1
    assert _rows(dimension_jobs.dimension_load(spark, d), ["table_name", "record_id", "column_name", "value"]) == want


def _fits(text, target):
    """Whether non-blank text converts to a column type: its class or a narrower one; instants need an offset."""
    cls = _value_class("", text)
    if target == "string":
        return True
    if target in ("int", "bigint", "double"):
        allowed = {"int": {"int"}, "bigint": {"int", "bigint"}, "double": {"int", "bigint", "double"}}[target]
        return cls in allowed
    if target == "timestamp":
        with_offset = re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)", text)
        return bool(with_offset) and brute.iso_instant(text.replace("Z", "+00:00")) is not None
    raise AssertionError(target)


def test_schema_apply_rejects(spark, case):
    d, pages, _, _ = case
    types = {(r.table_name, r.column_name): r.spark_type for r in dimension_jobs.schema_infer(spark, d).collect()}
    snap = brute.latest_snapshot(pages)
    want = Counter()
    for p in brute.one_copy(pages, snap):
        if p["table_name"] == "observations":
            continue
        for _, _, r in brute.dimension_records([p], p["table_name"]):
            for k, v in r.items():
                text = brute._text(v)
                target = types[(p["table_name"], k)]
                if text is not None and text != "" and not _fits(text, target):
                    want[(p["table_name"], brute._text(r.get("id")), k, text, target)] += 1
    cols = ["table_name", "record_id", "column_name", "value", "target_type"]
    assert _rows(dimension_jobs.schema_apply_rejects(spark, d), cols) == want


def _ordered(text):
    """A JSON text parsed with member order kept, for comparing values rather than bytes."""
    return None if text is None else json.dumps(json.loads(text, object_pairs_hook=list))


def test_subtree_text(spark, case):
    d, _, _, sights = case
    want = Counter()
    for p, in_form, fp, pos, s, _f in sights:
        found = {}
        for o in s.get("observers") or []:
            if "committees_validation" in o:
                found["cv"] = o["committees_validation"]
            ext = o.get("extended_info")
            if isinstance(ext, dict) and "gypaetus_barbatus" in ext:
                found["gb"] = ext["gypaetus_barbatus"]
        if found:
            texts = [None if k not in found else json.dumps(found[k]) for k in ("cv", "gb")]
            want[(p["page_id"], in_form, fp, pos, *[_ordered(t) for t in texts])] += 1
    assert want
    got = Counter(
        (r.page_id, r.in_form, r.form_pos, r.pos, _ordered(r.committees_validation), _ordered(r.extended_info_gypaetus_barbatus_data))
        for r in observation_jobs.subtree_text(spark, d).collect()
    )
    assert got == want


def test_same_day_repeats(spark, case):
    d, _, _, sights = case
    groups = {}
    for s, sp, day in _species_days(sights):
        m = brute.merged(s)
        place = brute.as_int(brute._text((s.get("place") or {}).get("@id")), 64)
        if place is None:
            continue
        g = groups.setdefault((sp, place, day), [0, set(), []])
        g[0] += 1
        ob = brute.as_int(m.get("@id"), 64)
        if ob is not None:
            g[1].add(ob)
        c = brute.as_int(m.get("count"))
        if c is not None:
            g[2].append(c)
    want = Counter(
        (*k, n, len(obs), sum(c) if c else None, max(c) if c else None) for k, (n, obs, c) in groups.items() if n >= 2
    )
    assert want
    cols = ["id_species", "id_place", "day", "n_sightings", "n_observers", "sum_count", "max_count"]
    assert _rows(observation_jobs.same_day_repeats(spark, d), cols) == want


def _clock(t):
    if not isinstance(t, str) or not re.fullmatch(r"[0-9]{2}:[0-9]{2}:[0-9]{2}", t):
        return None
    return int(t[:2]) * 3600 + int(t[3:5]) * 60 + int(t[6:])


def test_observer_effort(spark, case):
    d, _, _, sights = case
    forms = {}
    for p, in_form, fp, _pos, s, f in sights:
        ob = brute.as_int(brute.merged(s).get("@id"), 64)
        if not in_form or ob is None:
            continue
        key = brute._text(f.get("id_form_universal"))
        if key is None:
            key = f"page {p['page_id']} form {fp}"
        start, stop = _clock(f.get("time_start")), _clock(f.get("time_stop"))
        # whole minutes, truncated toward zero
        minutes = None if start is None or stop is None else int((stop - start) / 60)
        g = forms.setdefault((ob, brute.paris_year((s.get("date") or {}).get("@ISO8601")), key), [0, None])
        g[0] += 1
        if minutes is not None:
            g[1] = minutes if g[1] is None else max(g[1], minutes)
    per = {}
    for (ob, y, _k), (n, minutes) in forms.items():
        g = per.setdefault((ob, y), [0, 0, []])
        g[0] += 1
        g[1] += n
        if minutes is not None:
            g[2].append(minutes)
    want = Counter((*k, nf, ns, len(m), sum(m) if m else None) for k, (nf, ns, m) in per.items())
    assert want
    cols = ["id_observer", "date_year", "n_forms", "n_form_sightings", "n_timed_forms", "total_minutes"]
    assert _rows(observation_jobs.observer_effort(spark, d), cols) == want


def test_municipality_year_coverage(spark, case):
    d, _, _, sights = case
    rows = [r for r in _simple_view(d, sights) if r["municipality"] is not None or r["insee"] is not None]
    want = Counter()
    for k, g in _grouped(rows, ["insee", "municipality", "date_year"]).items():
        days = {dt.datetime.fromtimestamp(r["date"], brute.PARIS).date() for r in g if r["date"] is not None}
        want[(*k, len(days), len({r["id_observer"] for r in g} - {None}), len(g))] += 1
    assert want
    cols = ["insee", "municipality", "date_year", "n_days", "n_observers", "n_sightings"]
    assert _rows(observation_jobs.municipality_year_coverage(spark, d), cols) == want


def test_views_and_reports_with_shuffled_joins(spark, case, shuffled_joins):
    d, _, _, sights = case
    df = observation_jobs.v_observations_simple(spark, d)
    assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()
    got = Counter(tuple(_epoch(r[c]) if c == "date" else r[c] for c in SIMPLE) for r in df.collect())
    rows = _simple_view(d, sights)
    assert got == Counter(tuple(r[c] for c in SIMPLE) for r in rows)
    want = Counter(
        (*k, g[0]["french_name"], len(g), _total(r["count"] for r in g))
        for k, g in _grouped(rows, ["insee", "municipality", "species_id", "date_year"]).items()
    )
    cols = ["insee", "municipality", "species_id", "date_year", "french_name", "n_sightings", "n_individuals"]
    assert _rows(observation_jobs.species_municipality_year(spark, d), cols) == want

"""A plain-Python model of the loader, row by row, used to check the Spark jobs on small tables.

It decodes every page with the standard json module (member order kept, the
last of a repeated member wins) and walks the documents directly.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

NEEDLE = '"comment": ,'
FIX = '"comment": "!!!Commentaire supprimé car caractère incorrect",'
PARIS = ZoneInfo("Europe/Paris")
# comment cleaning: control characters to spaces, double quotes to apostrophes
CLEAN = str.maketrans({"\t": " ", "\n": " ", "\r": " ", "\x00": " ", "\x0b": " ", '"': "'"})


def load_pages(data_dir):
    return pq.read_table(f"{data_dir}/api_pages.parquet").to_pylist()


def latest_snapshot(pages):
    return max(p["snapshot"] for p in pages)


def one_copy(pages, snapshot, tables=None, keep="last"):
    chosen = {}
    for p in pages:
        if p["snapshot"] != snapshot or (tables is not None and p["table_name"] not in tables):
            continue
        k = (p["table_name"], p["key_id"], p["page_no"])
        rank = (p["fetched_at"], p["page_id"])
        cur = chosen.get(k)
        if cur is None or (rank > (cur["fetched_at"], cur["page_id"]) if keep == "last" else rank < (cur["fetched_at"], cur["page_id"])):
            chosen[k] = p
    return sorted(chosen.values(), key=lambda p: p["page_id"])


def decode(body):
    try:
        return json.loads(body.replace(NEEDLE, FIX))
    except ValueError:
        return None


def all_sightings(pages):
    """(page, in_form, form_pos, pos, sighting, form) for every sighting of observation pages."""
    out = []
    for p in pages:
        doc = decode(p["body"])
        if not isinstance(doc, dict) or not isinstance(doc.get("data"), dict):
            continue
        data = doc["data"]
        for i, s in enumerate(data.get("sightings") or []):
            out.append((p, False, None, i, s, None))
        for j, f in enumerate(data.get("forms") or []):
            for i, s in enumerate(f.get("sightings") or []):
                out.append((p, True, j, i, s, f))
    return out


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def merged(sighting):
    """Fold observers: present members overwrite (null included), absent keep; mortality merges per leaf."""
    rec = {}
    for o in sighting.get("observers") or []:
        for k, v in o.items():
            if k == "extended_info":
                for block, leaves in (v or {}).items():
                    if block in ("mortality", "colony") and isinstance(leaves, dict):
                        for lk, lv in leaves.items():
                            text = _text(lv)
                            if block == "mortality" and lk == "comment" and text is not None:
                                text = text.translate(CLEAN)
                            rec[f"extended_info_{block}_{lk}"] = text
                continue
            if k in ("insert_date", "update_date", "export_date", "timing"):
                rec[k] = v.get("@ISO8601") if isinstance(v, dict) else None
            elif k == "atlas_code":
                rec[k] = v.get("#text") if isinstance(v, dict) else None
            elif k == "details":
                rec[k] = details_text(v)
            elif k == "behaviours":
                rec[k] = "".join((b.get("#text") or "") + " ; " for b in v) if isinstance(v, list) else None
            elif k in ("comment", "hidden_comment") and isinstance(v, str):
                rec[k] = v.translate(CLEAN)
            else:
                rec[k] = _text(v)
    return rec


def details_text(details):
    if not isinstance(details, list):
        return None
    out = []
    for d in details:
        parts = []
        for k, v in d.items():
            if k == "count":
                parts.append(f",count={_text(v) or ''}")
            elif k in ("age", "sex", "condition", "distance", "section"):
                parts.append(f",{k}={(v or {}).get('@id') or ''}")
        out.append("(" + "".join(parts) + ")")
    return "".join(out)


def iso_instant(text):
    if text is None:
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def paris_year(text):
    t = iso_instant(text)
    return None if t is None else t.astimezone(PARIS).year


def as_int(text, bits=32):
    if text is None or not re.fullmatch(r"\s*-?\d+\s*", text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def lambert93(lon, lat):
    e, n, c, ys = 0.08181919104281579, 0.725607765053269, 11754255.426096005, 12655612.04987599
    phi = math.radians(lat)
    big_l = math.atanh(math.sin(phi)) - e * math.atanh(e * math.sin(phi))
    r = c * math.exp(-n * big_l)
    theta = n * math.radians(lon - 3.0)
    return 700000 + r * math.sin(theta), ys - r * math.cos(theta)


def dimension_records(pages, table):
    out = []
    for p in pages:
        if p["table_name"] != table:
            continue
        doc = decode(p["body"])
        if isinstance(doc, dict) and isinstance(doc.get("data"), list):
            for i, r in enumerate(doc["data"]):
                out.append((p, i, {k.lower(): v for k, v in r.items()}))
    return out


def purged(recs):
    counts = defaultdict(int)
    for _, _, r in recs:
        if r.get("id") is not None:
            counts[r["id"]] += 1
    return [(p, i, r) for p, i, r in recs if r.get("id") is None or counts[r["id"]] == 1]

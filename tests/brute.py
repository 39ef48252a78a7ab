"""Plain-Python statements of what several jobs return, for comparison in tests.

They read the small Parquet tables with pyarrow and walk the rows one by one,
the way the rules are written, without Spark.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

MEASURES = {
    "death": "jumlah_meninggal", "recover": "jumlah_sembuh", "positive": "jumlah_positif",
    "recovery": "jumlah_dirawat", "death_cumulatif": "jumlah_meninggal_kum",
    "recover_cumulatif": "jumlah_sembuh_kum", "positive_cumulatif": "jumlah_positif_kum",
    "recovery_cumulatif": "jumlah_dirawat_kum",
}
DAILY = ["id", "date", "death", "recover", "positive", "recovery", "death_cumulatif",
         "recover_cumulatif", "positive_cumulatif", "recovery_cumulatif", "scraping_id"]


def rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _integral(v, lo, hi):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v if lo <= v <= hi else None
    if isinstance(v, float) and v.is_integer() and lo <= v <= hi:
        return int(v)
    return None


def _date(s):
    if not isinstance(s, str) or len(s) < 1:
        return None
    body = s[:-1]
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{3})?)?", body):
        return None
    try:
        return dt.datetime.fromisoformat(body).strftime("%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _harian(body):
    try:
        o = json.loads(body)
    except Exception:
        return None
    h = o.get("update", {}).get("harian") if isinstance(o, dict) and isinstance(o.get("update"), dict) else None
    return h if isinstance(h, list) else None


def load(data_dir: str):
    """(new rows, quarantine rows) of one load run."""
    sources = {r["feed_endpoint"]: r["server"] for r in rows(data_dir, "capture_sources")}
    stored = {(r["server"], r["id"]) for r in rows(data_dir, "daily_cases")}
    top = {}
    for r in rows(data_dir, "run_ledger"):
        top[r["server"]] = max(top.get(r["server"], 0), r["id"])
    quarantine, winners = [], {}
    for d in sorted(rows(data_dir, "feed_docs"), key=lambda r: r["doc_seq"]):
        if d["status"] != 200:
            continue
        server = sources.get(d["endpoint"])
        if server is None:
            quarantine.append((d["doc_seq"], None, None, None, "unknown_endpoint"))
            continue
        h = _harian(d["body"])
        if h is None:
            quarantine.append((d["doc_seq"], None, server, None, "not_json"))
            continue
        for pos, rec in enumerate(h):
            key = _integral(rec.get("key"), -2**63, 2**63 - 1) if isinstance(rec, dict) else None
            if key is None:
                quarantine.append((d["doc_seq"], pos, server, None, "null_key"))
                continue
            winners.setdefault((server, key), (d["doc_seq"], pos, rec))
    new = []
    for (server, key), (seq, pos, rec) in winners.items():
        if (server, key) in stored:
            continue
        date = _date(rec.get("key_as_string"))
        reason = None
        if date is None:
            reason = "bad_date"
        elif any(f not in rec for f in MEASURES.values()):
            reason = "missing_measure"
        else:
            vals = {}
            for c, f in MEASURES.items():
                obj = rec[f]
                v = obj.get("value") if isinstance(obj, dict) else None
                iv = _integral(v, -2**31, 2**31 - 1)
                if v is not None and iv is None:
                    reason = "bad_value"
                vals[c] = iv
        if reason:
            quarantine.append((seq, pos, server, key, reason))
            continue
        new.append((server, key, date, *[vals[c] for c in list(MEASURES)], top.get(server, 0) + 1))
    return new, quarantine


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def _obj(value):
    if value is None:
        return None
    try:
        o = json.loads(value.decode("utf-8"))
    except Exception:
        return None
    return o if isinstance(o, dict) else None


def audit(data_dir: str, suffix: str, fields: list[str]):
    seen, out = set(), []
    for m in rows(data_dir, "change_messages"):
        if not m["topic"].endswith(suffix):
            continue
        k = (m["topic"], m["partition"], m["offset"])
        if k in seen:
            continue
        seen.add(k)
        o = _obj(m["value"]) or {}
        b = o.get("before") if isinstance(o.get("before"), dict) else {}
        a = o.get("after") if isinstance(o.get("after"), dict) else {}
        row = []
        for f in fields:
            row += [_text(b.get(f)), _text(a.get(f))]
        row.append(_text(o.get("op")))
        out.append(tuple(row))
    return out


def events(data_dir: str, suffix: str | None):
    """Readable events, one per (server, lsn), as dicts with server, id, op, lsn, ts, before, after."""
    seen, by_lsn = set(), {}
    for m in rows(data_dir, "change_messages"):
        if suffix and not m["topic"].endswith(suffix):
            continue
        k = (m["topic"], m["partition"], m["offset"])
        if k in seen:
            continue
        seen.add(k)
        o = _obj(m["value"])
        if o is None:
            continue
        if "op" not in o and isinstance(o.get("payload"), dict):
            o = o["payload"]
        if o.get("op") not in ("r", "c", "u", "d"):
            continue
        server = m["topic"].split(".")[0]
        img = o.get("before") if o["op"] == "d" else o.get("after")
        rid = img.get("id") if isinstance(img, dict) else None
        src = o.get("source") or {}
        by_lsn.setdefault((server, src.get("lsn")), {
            "server": server, "id": rid, "op": o["op"], "lsn": src.get("lsn"), "ts": src.get("ts_ms"),
            "before": o.get("before"), "after": o.get("after")})
    return list(by_lsn.values())


def replica(data_dir: str, as_of_ms: int | None = None):
    last = {}
    for e in events(data_dir, ".public.covid_api"):
        if as_of_ms is not None and (e["ts"] is None or e["ts"] > as_of_ms):
            continue
        k = (e["server"], e["id"])
        if e["id"] is None:
            continue
        if k not in last or e["lsn"] > last[k]["lsn"]:
            last[k] = e
    out = []
    for (server, rid), e in last.items():
        if e["op"] == "d":
            continue
        a = e["after"] or {}
        vals = [a.get(c) for c in DAILY]
        vals = [vals[0], vals[1]] + [_integral(v, -2**31, 2**31 - 1) for v in vals[2:]]
        out.append((server, rid, *vals[1:]))
    return out


def messages(data_dir: str, suffix: str | None = None):
    """Distinct messages (first landed copy of each topic, partition, offset)."""
    seen, out = set(), []
    for m in rows(data_dir, "change_messages"):
        if suffix and not m["topic"].endswith(suffix):
            continue
        k = (m["topic"], m["partition"], m["offset"])
        if k in seen:
            continue
        seen.add(k)
        out.append(m)
    return out


def envelope(m):
    """The change event of a message (a wrapper counts as its payload), or None."""
    o = _obj(m["value"])
    if o is None:
        return None
    if "op" not in o and isinstance(o.get("payload"), dict):
        o = o["payload"]
    if o.get("op") not in ("r", "c", "u", "d"):
        return None
    return o


def all_events(data_dir: str, suffix: str | None = None, per_lsn: bool = False, server_from_source: bool = False):
    out, seen = [], set()
    for m in messages(data_dir, suffix):
        o = envelope(m)
        if o is None:
            continue
        src = o.get("source") if isinstance(o.get("source"), dict) else {}
        server = src.get("name") if server_from_source else m["topic"].split(".")[0]
        if per_lsn:
            k = (server, src.get("lsn"))
            if k in seen:
                continue
            seen.add(k)
        img = o.get("before") if o["op"] == "d" else o.get("after")
        rid = img.get("id") if isinstance(img, dict) else None
        out.append({"topic": m["topic"], "partition": m["partition"], "offset": m["offset"], "server": server,
                    "id": rid if isinstance(rid, int) else None, "op": o["op"], "lsn": src.get("lsn"),
                    "src_ts": src.get("ts_ms"), "ts": o.get("ts_ms"), "tx": src.get("txId"),
                    "table": src.get("table"), "before": o.get("before"), "after": o.get("after")})
    return out


def _typed_daily(img):
    if not isinstance(img, dict):
        return None
    vals = []
    for c in DAILY:
        v = img.get(c)
        if c == "date":
            vals.append(_text(v))
        elif c == "id":
            vals.append(_integral(v, -2**63, 2**63 - 1) if not isinstance(v, float) else None)
        else:
            vals.append(_integral(v, -2**31, 2**31 - 1) if not isinstance(v, float) else None)
    return vals


def by_key(events):
    keys = {}
    for e in events:
        if e["id"] is None:
            continue
        keys.setdefault((e["server"], e["id"]), []).append(e)
    for evs in keys.values():
        evs.sort(key=lambda e: e["lsn"])
    return keys


def scd2(data_dir: str):
    out = []
    for (server, rid), evs in by_key(all_events(data_dir, ".public.covid_api", per_lsn=True)).items():
        for i, e in enumerate(evs):
            if e["op"] == "d":
                continue
            nxt = evs[i + 1]["lsn"] if i + 1 < len(evs) else None
            vals = _typed_daily(e["after"]) or [None] * 11
            out.append((server, rid, e["lsn"], nxt, e["src_ts"], *vals[1:]))
    return out


def field_changes(data_dir: str):
    out = []
    for e in all_events(data_dir, ".public.covid_api", per_lsn=True):
        if e["op"] != "u":
            continue
        b = e["before"] if isinstance(e["before"], dict) else {}
        a = e["after"] if isinstance(e["after"], dict) else {}
        for c in DAILY[1:]:
            ob, nb = _text(b.get(c)), _text(a.get(c))
            if ob != nb:
                out.append((e["server"], e["id"], e["lsn"], c, ob, nb))
    return out


def chain_breaks(data_dir: str):
    out = []
    for (server, rid), evs in by_key(all_events(data_dir, ".public.covid_api", per_lsn=True)).items():
        for prev, e in zip(evs, evs[1:]):
            if e["op"] not in ("u", "d") or prev["op"] == "d":
                continue
            pa = prev["after"] if isinstance(prev["after"], dict) else {}
            b = e["before"] if isinstance(e["before"], dict) else {}
            if any(_text(pa.get(c)) != _text(b.get(c)) for c in DAILY):
                out.append((server, rid, e["lsn"], prev["lsn"]))
    return out


def lsn_violations(data_dir: str):
    parts = {}
    for e in all_events(data_dir):
        parts.setdefault((e["topic"], e["partition"]), []).append(e)
    out = []
    for (t, p), evs in parts.items():
        top = None
        for e in sorted(evs, key=lambda e: e["offset"]):
            if top is not None and e["lsn"] is not None and e["lsn"] < top:
                out.append((t, p, e["offset"], e["lsn"], top))
            if e["lsn"] is not None:
                top = e["lsn"] if top is None else max(top, e["lsn"])
    return out


def offset_gaps(data_dir: str):
    parts = {}
    for m in messages(data_dir):
        parts.setdefault((m["topic"], m["partition"]), set()).add(m["offset"])
    out = []
    for (t, p), offs in parts.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b - a > 1:
                out.append((t, p, a + 1, b - 1, b - a - 1))
    return out


def lags(data_dir: str):
    per = {}
    for e in all_events(data_dir):
        if e["ts"] is None or e["src_ts"] is None:
            continue
        per.setdefault(e["topic"], []).append(e["ts"] - e["src_ts"])
    return per


def feed_records(data_dir: str):
    out = []
    for d in rows(data_dir, "feed_docs"):
        if d["status"] != 200:
            continue
        h = _harian(d["body"])
        if h is None:
            continue
        for pos, rec in enumerate(h):
            rec = rec if isinstance(rec, dict) else {}
            key = _integral(rec.get("key"), -2**63, 2**63 - 1)
            vals, missing = [], []
            for c, f in MEASURES.items():
                obj = rec.get(f)
                if f not in rec:
                    missing.append(c)
                v = obj.get("value") if isinstance(obj, dict) else None
                vals.append(_integral(v, -2**63, 2**63 - 1))
            out.append((d["doc_seq"], pos, key, rec.get("key_as_string"), *vals, missing))
    return out


def run_ledger_after(data_dir: str, run_text: str):
    led = rows(data_dir, "run_ledger")
    top = {}
    for r in led:
        top[r["server"]] = max(top.get(r["server"], 0), r["id"])
    out = [(r["server"], r["id"], r["last_get"], "False" if r["active"] == "True" else r["active"]) for r in led]
    for s in rows(data_dir, "capture_sources"):
        out.append((s["server"], top.get(s["server"], 0) + 1, run_text, "True"))
    return out


def backfill(data_dir: str):
    """Replay the feed one landing day at a time, each run against the table earlier runs left."""
    sources = {r["feed_endpoint"]: r["server"] for r in rows(data_dir, "capture_sources")}
    stored = {(r["server"], r["id"]) for r in rows(data_dir, "daily_cases")}
    base = {}
    for r in rows(data_dir, "run_ledger"):
        base[r["server"]] = max(base.get(r["server"], 0), r["id"])
    docs = rows(data_dir, "feed_docs")
    days = sorted({d["fetched_at"].astimezone(dt.timezone.utc).date() for d in docs})
    out = []
    for k, day in enumerate(days, start=1):
        winners = {}
        for d in sorted(docs, key=lambda r: r["doc_seq"]):
            if d["fetched_at"].astimezone(dt.timezone.utc).date() != day or d["status"] != 200:
                continue
            server = sources.get(d["endpoint"])
            h = _harian(d["body"]) if server else None
            for pos, rec in enumerate(h or []):
                key = _integral(rec.get("key"), -2**63, 2**63 - 1) if isinstance(rec, dict) else None
                if key is not None:
                    winners.setdefault((server, key), rec)
        for (server, key), rec in winners.items():
            if (server, key) in stored:
                continue
            date = _date(rec.get("key_as_string"))
            if date is None or any(f not in rec for f in MEASURES.values()):
                continue
            vals = {}
            ok = True
            for c, f in MEASURES.items():
                obj = rec[f]
                v = obj.get("value") if isinstance(obj, dict) else None
                vals[c] = _integral(v, -2**31, 2**31 - 1)
                ok = ok and (v is None or vals[c] is not None)
            if not ok:
                continue
            stored.add((server, key))
            out.append((server, key, date, *vals.values(), base.get(server, 0) + k))
    return out


def _feed_value(rec, field):
    """(usable, value): an absent object or a non-integral value is not usable."""
    if field not in rec or not isinstance(rec[field], dict):
        return False, None
    v = rec[field].get("value")
    if v is None:
        return True, None
    iv = _integral(v, -2**63, 2**63 - 1)
    return (iv is not None), iv


def registered_records(data_dir: str):
    sources = {r["feed_endpoint"]: r["server"] for r in rows(data_dir, "capture_sources")}
    out = []
    for d in sorted(rows(data_dir, "feed_docs"), key=lambda r: r["doc_seq"]):
        if d["status"] != 200 or d["endpoint"] not in sources:
            continue
        for pos, rec in enumerate(_harian(d["body"]) or []):
            key = _integral(rec.get("key"), -2**63, 2**63 - 1) if isinstance(rec, dict) else None
            if key is not None:
                out.append((sources[d["endpoint"]], key, d["doc_seq"], pos, rec))
    return out


def revisions(data_dir: str):
    first = {}
    for server, key, seq, pos, rec in registered_records(data_dir):
        first.setdefault((server, key, seq), rec)
    docs = {}
    for (server, key, seq), rec in first.items():
        docs.setdefault((server, key), []).append((seq, rec))
    out = []
    for (server, key), seqs in docs.items():
        seqs.sort(key=lambda x: x[0])
        for (_, prev), (seq, cur) in zip(seqs, seqs[1:]):
            for c, f in MEASURES.items():
                ok_p, vp = _feed_value(prev, f)
                ok_c, vc = _feed_value(cur, f)
                if ok_p and ok_c and vp != vc:
                    out.append((server, key, c, seq, vp, vc))
    return out


def conflicts(data_dir: str):
    newest = {}
    for server, key, seq, pos, rec in registered_records(data_dir):
        k = (server, key)
        if k not in newest or seq > newest[k][0]:
            newest[k] = (seq, rec)
    out = []
    for r in rows(data_dir, "daily_cases"):
        hit = newest.get((r["server"], r["id"]))
        if hit is None:
            continue
        for c, f in MEASURES.items():
            ok, v = _feed_value(hit[1], f)
            if ok and v != r[c]:
                out.append((r["server"], r["id"], c, r[c], v))
    return out

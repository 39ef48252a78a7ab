"""The load run and its parts against a row-by-row statement of the loader's rules."""

import json
from collections import Counter

from pyspark.sql import functions as F

from rowtide.operators import feed as feed_ops, load as load_ops
from rowtide.operators.load import plan_load, winning_records
from rowtide.plans import load
from rowtide.schemas import DAILY_TABLE, FEED_DOCS, LEDGER_TABLE
from rowtide.sources.tables import read_table
from tests import brute


def as_rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_new_rows_and_quarantine_match_rules(spark, data_dir):
    new, quarantine = brute.load(data_dir)
    assert as_rows(load.incremental_daily_load(spark, data_dir)) == Counter(new)
    assert as_rows(load.load_quarantine(spark, data_dir)) == Counter(quarantine)


def test_table_after_load_has_unique_keys_and_keeps_stored_rows(spark, data_dir):
    after = load.daily_table_after_load(spark, data_dir)
    assert after.count() == after.select("server", "id").distinct().count()
    stored = Counter(tuple(r.values()) for r in brute.rows(data_dir, "daily_cases"))
    got = as_rows(after)
    assert all(got[r] >= n for r, n in stored.items())


def test_ledger_after_load(spark, data_dir):
    got = load.load_run_ledger(spark, data_dir)
    assert as_rows(got) == Counter(brute.run_ledger_after(data_dir, "01/01/2024 22:55:00"))
    per_server = got.groupBy("server").agg(F.count_if(F.col("active") == "True").alias("n")).collect()
    assert all(r.n == 1 for r in per_server)


def test_feed_records_match_rules(spark, data_dir):
    got = Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in
                  load.feed_records(spark, data_dir).collect())
    expected = Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in brute.feed_records(data_dir))
    assert got == expected


def test_first_record_and_new_keys(spark, data_dir):
    sources = {r["feed_endpoint"]: r["server"] for r in brute.rows(data_dir, "capture_sources")}
    first = {}
    for d in sorted(brute.rows(data_dir, "feed_docs"), key=lambda r: r["doc_seq"]):
        h = brute._harian(d["body"]) if d["status"] == 200 and d["endpoint"] in sources else None
        for pos, rec in enumerate(h or []):
            key = brute._integral(rec.get("key"), -2**63, 2**63 - 1) if isinstance(rec, dict) else None
            if key is not None:
                first.setdefault((sources[d["endpoint"]], key), (d["doc_seq"], pos))
    got = {(r.server, r.key): (r.doc_seq, r.pos) for r in load.first_feed_record_per_key(spark, data_dir).collect()}
    assert got == first
    stored = {(r["server"], r["id"]) for r in brute.rows(data_dir, "daily_cases")}
    new = {(r.server, r.id) for r in load.new_feed_keys(spark, data_dir).collect()}
    assert new == set(first) - stored


def test_date_normalize_rules(spark):
    # Made-up day strings: good ones, impossible dates, wrong shapes and empty text.
    cases = {
        "2020-03-02T00:00:00.000Z": "2020-03-02 00:00:00",
        "2020-03-08T02:30:00.000Z": "2020-03-08 02:30:00",
        "2020-03-02Z": "2020-03-02 00:00:00",
        "2020-03-02T23:59:59Z": "2020-03-02 23:59:59",
        "2021-02-29T00:00:00.000Z": None,
        "2020-03-02T24:00:00.000Z": None,
        "2020-3-2T00:00:00.000Z": None,
        "2020/03/02Z": None,
        "2020-03-02": None,
        " 2020-03-02Z": None,
        "": None,
        "Z": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    for zone in ("UTC", "America/New_York", "Asia/Jakarta"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = {r.s: r.d for r in df.select("s", feed_ops.normalize_iso_day(F.col("s")).alias("d")).collect()}
        assert got == cases, zone
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_load_rules_on_made_up_feed(spark):
    # A made-up feed: one document with a repeated key, a null key, a 12.0 value, a value beyond
    # 32 bits, a missing measure, a bad date and a stored key; plus an error page and a stranger.
    def rec(key, day, **over):
        r = {"key": key, "key_as_string": f"{day}T00:00:00.000Z"}
        for f in feed_ops.MEASURE_FIELDS.values():
            r[f] = {"value": 1}
        r.update(over)
        return r

    import json
    h = [rec(100, "2020-01-01"), rec(100, "2020-01-01", jumlah_positif={"value": 9}), rec(None, "2020-01-02"),
         rec(200, "2020-01-03", jumlah_positif={"value": 12.0}),
         rec(300, "2020-01-04", jumlah_positif={"value": 3000000000}),
         {k: v for k, v in rec(400, "2020-01-05").items() if k != "jumlah_dirawat"},
         rec(500, "2020-13-01"), rec(600, "2020-01-06", jumlah_positif={"value": None}), rec(700, "2020-01-07")]
    body = json.dumps({"update": {"harian": h}})
    docs = spark.createDataFrame([
        (1, "http://a", None, 200, body), (2, "http://a", None, 500, "<html>"), (3, "http://zz", None, 200, body),
        (4, "http://a", None, 200, '{"update":{"harian":{"x":1}}}'), (5, "http://a", None, None, None)], FEED_DOCS)
    sources = spark.createDataFrame([("S", "http://a")], "server string, feed_endpoint string")
    daily = spark.createDataFrame([("S", 700, "2020-01-07 00:00:00") + (0,) * 9], DAILY_TABLE)
    ledger = spark.createDataFrame([("S", 4, "x", "True"), ("S", 2, "y", "True")], LEDGER_TABLE)
    run = plan_load(docs, sources, daily, ledger, load.run_time_column())
    rows = {r.id: r for r in run.new_rows.collect()}
    assert set(rows) == {100, 200, 600}
    assert rows[100].positive == 1 and rows[200].positive == 12 and rows[600].positive is None
    assert {r.scraping_id for r in rows.values()} == {5}
    q = Counter((r.doc_seq, r.pos, r.key, r.reason) for r in run.quarantine.collect())
    assert q == Counter({(1, 2, None, "null_key"): 1, (1, 4, 300, "bad_value"): 1,
                         (1, 5, 400, "missing_measure"): 1, (1, 6, 500, "bad_date"): 1,
                         (3, None, None, "unknown_endpoint"): 1, (4, None, None, "not_json"): 1})
    assert sorted((r.id, r.active) for r in run.ledger.collect()) == [(2, "False"), (4, "False"), (5, "True")]


def test_backfill_matches_day_by_day_replay(spark, data_dir):
    assert as_rows(load.multi_run_backfill(spark, data_dir)) == Counter(brute.backfill(data_dir))


def test_backfill_loads_each_key_once(spark, data_dir):
    rows = load.multi_run_backfill(spark, data_dir)
    assert rows.count() == rows.select("server", "id").distinct().count()
    stored = {(r["server"], r["id"]) for r in brute.rows(data_dir, "daily_cases")}
    assert not ({(r.server, r.id) for r in rows.collect()} & stored)
    single_run = {(r[0], r[1]) for r in brute.load(data_dir)[0]}
    assert single_run <= {(r.server, r.id) for r in rows.collect()}


def test_feed_revisions_and_conflicts(spark, data_dir):
    assert as_rows(load.feed_revision_report(spark, data_dir)) == Counter(brute.revisions(data_dir))
    assert as_rows(load.feed_stored_conflicts(spark, data_dir)) == Counter(brute.conflicts(data_dir))


def test_ledger_runs_ordered(spark, data_dir):
    import datetime as dt
    import re
    led = brute.rows(data_dir, "run_ledger")
    def run_at(text):
        if not re.fullmatch(r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}", text):
            return None
        try:
            return dt.datetime.strptime(text, "%m/%d/%Y %H:%M:%S") - dt.timedelta(hours=7)
        except ValueError:
            return None
    expected = Counter()
    by_server = {}
    for r in led:
        by_server.setdefault(r["server"], []).append((r["id"], run_at(r["last_get"])))
    for server, runs in by_server.items():
        top = None
        for rid, t in sorted(runs, key=lambda x: x[0]):
            expected[(server, rid, t, None if t is None else (top is not None and top > t))] += 1
            if t is not None:
                top = t if top is None else max(top, t)
    got = Counter((r.server, r.id, r.run_at, r.out_of_order) for r in load.ledger_runs_ordered(spark, data_dir).collect())
    assert got == expected


def test_fetch_feeds_lands_answers(spark):
    from rowtide.sources.feed import fetch_feeds
    # A made-up fetcher: no network, a fixed answer per address and one failure.
    answers = {"http://a": (200, '{"update":{"harian":[]}}'), "http://b": (503, "<html>busy</html>")}

    def fetch(url):
        if url not in answers:
            raise OSError("unreachable")
        return answers[url]

    sources = spark.createDataFrame([("A", "http://a"), ("B", "http://b"), ("C", "http://c")],
                                    "server string, feed_endpoint string")
    got = {r.endpoint: (r.status, r.body) for r in fetch_feeds(sources, fetch, first_seq=100).collect()}
    assert got == {"http://a": answers["http://a"], "http://b": answers["http://b"], "http://c": (None, None)}


def test_date_normalize_on_landed_feed(spark, data_dir):
    texts = set()
    for d in brute.rows(data_dir, "feed_docs"):
        if d["status"] == 200:
            for rec in brute._harian(d["body"]) or []:
                if isinstance(rec, dict) and isinstance(rec.get("key_as_string"), str):
                    texts.add(rec["key_as_string"])
    got = {r.key_as_string: r.date for r in load.feed_date_normalize(spark, data_dir).collect()}
    assert got == {t: brute._date(t) for t in texts}


def test_values_of_other_json_types(spark):
    # A made-up response: numbers in odd forms, other types, and elements that are no objects.
    values = {"12": 12, "12.0": 12, "1e3": 1000, "null": None, "-5": -5}
    wrong = ['"12"', "12.5", "12.00001", "true", "[]", '{"a":1}', "1e40", "99999999999999999999", "3000000000"]
    day = "2020-01-01T00:00:00.000Z"
    elements = [json.dumps({"key": i, "key_as_string": day})[:-1] + "".join(
        f', "{f}": {{"value": {v}}}' for f in feed_ops.MEASURE_FIELDS.values()) + "}" for i, v in enumerate([*values, *wrong])]
    elements += ["5", "null", '{"key": "7"}', '{"key": 99, "key_as_string": "%s", "jumlah_positif": 5}' % day]
    docs = spark.createDataFrame([(1, '{"update": {"harian": [%s]}}' % ", ".join(elements))], "doc_seq long, body string")
    rec = F.col("rec")
    records = feed_ops.unnest_records(docs).withColumn("key", feed_ops.record_key(rec))
    got = feed_ops.read_fields(records).select("pos", F.col("key").alias("key"), feed_ops.measure_value(rec, "death").alias("death"),
                                           feed_ops.reject_reason(rec).alias("reason")).orderBy("pos").collect()
    first, second = len(values), len(values) + len(wrong)
    assert [(r.death, r.reason) for r in got[:first]] == [(v, None) for v in values.values()]
    assert [r.reason for r in got[first:second]] == ["bad_value"] * len(wrong)
    assert [r.key for r in got] == [*range(second), None, None, None, 99]
    assert got[-1].reason == "missing_measure"


def test_load_compares_only_records_of_new_days(spark, data_dir, monkeypatch):
    tables = [read_table(spark, data_dir, t) for t in ("feed_docs", "capture_sources", "daily_cases", "run_ledger")]
    stored = {(r["server"], r["id"]) for r in brute.rows(data_dir, "daily_cases")}
    new_days = {key for server, key, *_ in brute.registered_records(data_dir) if (server, key) not in stored}
    compared = []

    def winners(records, daily):
        compared.append({r.key for r in records.select("key").distinct().collect()})
        return winning_records(records, daily)

    def results():
        run = plan_load(*tables, load.run_time_column(), materialize=True)
        return as_rows(run.new_rows), as_rows(run.quarantine)

    expected = tuple(map(Counter, brute.load(data_dir)))
    with monkeypatch.context() as m:
        m.setattr(load_ops, "winning_records", winners)
        assert results() == expected
    assert compared == [new_days]
    # With too many new days to list, all records are compared.
    monkeypatch.setattr(load_ops, "MOST_DAYS", 0)
    assert results() == expected


def test_loading_again_finds_no_new_days(spark):
    day = {"key": 1, "key_as_string": "2020-01-01T00:00:00.000Z"} | {f: {"value": 1} for f in feed_ops.MEASURE_FIELDS.values()}
    # Made-up responses: a stored day, a record without key, and a body that is no JSON.
    docs = spark.createDataFrame([(1, "http://a", None, 200, json.dumps({"update": {"harian": [day, day | {"key": None}]}})),
                                  (2, "http://a", None, 200, "<html>")], FEED_DOCS)
    sources = spark.createDataFrame([("S", "http://a")], "server string, feed_endpoint string")
    daily = spark.createDataFrame([("S", 1, "2020-01-01 00:00:00") + (1,) * 9], DAILY_TABLE)
    run = plan_load(docs, sources, daily, spark.createDataFrame([], LEDGER_TABLE), load.run_time_column(), materialize=True)
    assert run.new_rows.count() == 0
    assert {(r.doc_seq, r.pos, r.reason) for r in run.quarantine.collect()} == {(1, 1, "null_key"), (2, None, "not_json")}

"""Statements, version diffs, published messages and quality checks."""

import json
from collections import Counter

from pyspark.sql import functions as F

from rowtide.operators.capture import diff_changes
from rowtide.plans import tables
from rowtide.schemas import DAILY_COLUMNS
from tests import brute


def as_rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_update_and_delete_statements(spark, data_dir):
    daily = brute.rows(data_dir, "daily_cases")
    upd = Counter((r["server"], r["id"], "u", r["positive"], 0) for r in daily if r["id"] == tables.UPDATE_DAY_ID)
    assert as_rows(tables.daily_update_where(spark, data_dir)) == upd
    import re
    dele = Counter((r["server"], r["id"], "d", r["date"], r["positive"]) for r in daily
                   if not re.fullmatch(r"\d{4}-\d{2}-\d{2} 00:00:00", r["date"]))
    assert as_rows(tables.daily_delete_where(spark, data_dir)) == dele


def test_diff_replays_old_into_new(spark, data_dir):
    old = spark.read.parquet(f"{data_dir}/daily_cases_prev.parquet")
    new = spark.read.parquet(f"{data_dir}/daily_cases.parquet")
    changes = diff_changes(old, new, ["server", "id"], list(DAILY_COLUMNS)).collect()
    table = {(r["server"], r["id"]): r for r in (x.asDict() for x in old.collect())}
    for c in changes:
        if c.op == "d":
            del table[(c.server, c.id)]
        else:
            table[(c.server, c.id)] = {"server": c.server, **c.after.asDict()}
    target = {(r["server"], r["id"]): r for r in (x.asDict() for x in new.collect())}
    assert table == target
    assert all(c.op == "u" and c.before != c.after or c.op != "u" for c in changes)


def test_published_messages_decode_to_the_diff(spark, data_dir):
    msgs = tables.change_event_publish(spark, data_dir).collect()
    diff = {(r.server, r.id): r for r in tables.daily_version_diff(spark, data_dir).collect()}
    db = {r["server"]: r["db_name"] for r in brute.rows(data_dir, "capture_sources")}
    assert len(msgs) == len(diff)
    for m in msgs:
        v = json.loads(m.value)
        server = m.topic.split(".")[0]
        key = json.loads(m.key)["id"]
        d = diff[(server, key)]
        assert m.topic == f"{server}.public.covid_api" and m.op == d.op == v["op"]
        assert v["before"] == (d.before.asDict() if d.before else None)
        assert v["after"] == (d.after.asDict() if d.after else None)
        assert v["source"]["name"] == server and v["source"]["db"] == db.get(server)
        assert v["source"]["table"] == "covid_api" and v["source"]["schema"] == "public"
        for image in (v["before"], v["after"]):
            assert image is None or set(image) == set(DAILY_COLUMNS)


def test_snapshot_messages(spark, data_dir):
    msgs = tables.snapshot_publish(spark, data_dir)
    n_daily = len(brute.rows(data_dir, "daily_cases"))
    n_ledger = len(brute.rows(data_dir, "run_ledger"))
    assert msgs.count() == n_daily + n_ledger
    sample = msgs.where(F.col("topic").endswith(".last_scratch")).first()
    v = json.loads(sample.value)
    assert v["before"] is None and v["op"] == "r" and set(v["after"]) == {"id", "last_get", "active"}
    assert v["source"]["snapshot"] != "false"


def test_quality_checks(spark, data_dir):
    daily = brute.rows(data_dir, "daily_cases")
    runs = {}
    for r in daily:
        runs.setdefault((r["server"], r["scraping_id"]), []).append(r["id"])
    assert as_rows(tables.rows_per_run(spark, data_dir)) == Counter(
        (s, k, len(v), min(v), max(v)) for (s, k), v in runs.items())
    by_key = {(r["server"], r["id"]): r for r in daily}
    expected = Counter()
    for (s, i), r in by_key.items():
        p = by_key.get((s, i - 86_400_000))
        if p is None:
            continue
        for m in ("death", "recover", "positive", "recovery"):
            a, v, pv = r[f"{m}_cumulatif"], r[m], p[f"{m}_cumulatif"]
            if None not in (a, v, pv) and a != pv + v:
                expected[(s, i, m, pv + v, a)] += 1
    assert as_rows(tables.cumulative_consistency_check(spark, data_dir)) == expected


def test_series_gaps_on_made_up_days(spark):
    # Made-up day keys with two holes for one server and none for the other.
    day = 86_400_000
    rows = [("A", d * day) for d in (0, 1, 2, 5, 6, 9)] + [("B", d * day) for d in (3, 4)]
    from rowtide.operators.quality import series_gaps
    df = spark.createDataFrame(rows, "server string, id bigint")
    assert as_rows(series_gaps(df)) == Counter({("A", 3 * day, 4 * day, 2): 1, ("A", 7 * day, 8 * day, 2): 1})


def test_source_freshness(spark, data_dir):
    got = {r.server: r for r in tables.source_freshness(spark, data_dir).collect()}
    sources = brute.rows(data_dir, "capture_sources")
    assert set(got) == {s["server"] for s in sources}
    for s in sources:
        fetches = [d["fetched_at"] for d in brute.rows(data_dir, "feed_docs")
                   if d["status"] == 200 and d["endpoint"] == s["feed_endpoint"]]
        want = max(fetches) if fetches else None
        have = got[s["server"]].last_good_fetch
        assert (have is None and want is None) or have.replace(tzinfo=None) == want.replace(tzinfo=None)


def test_load_change_messages(spark, data_dir):
    from rowtide.plans import load
    msgs = load.load_change_messages(spark, data_dir).collect()
    new, _ = brute.load(data_dir)
    closed = sum(1 for r in brute.rows(data_dir, "run_ledger") if r["active"] == "True")
    ops = Counter((m.topic.split(".")[-1], m.op) for m in msgs)
    assert ops[("covid_api", "c")] == len(new)
    assert ops[("last_scratch", "u")] == closed
    assert ops[("last_scratch", "c")] == len(brute.rows(data_dir, "capture_sources"))
    for m in msgs:
        v = json.loads(m.value)
        assert v["op"] == m.op and json.loads(m.key)["id"] == (v["after"] or v["before"])["id"]


def test_typed_parse_and_paths(spark):
    from rowtide.functions.values import extract_paths
    from rowtide.operators.envelope import parse_changes
    from rowtide.schemas import DAILY, MESSAGE_BUS
    # A made-up update message.
    v = '{"before":{"id":5,"positive":"7","death":2},"after":{"id":5,"positive":3000000000,"death":4},"op":"u"}'
    df = spark.createDataFrame([(None, v.encode(), "S.public.covid_api", 0, 0, None, 0)], MESSAGE_BUS)
    row = parse_changes(df, DAILY, typed=True).first()
    assert (row.id_before, row.death_before, row.death_updated, row.positive_updated) == (5, 2, 4, None)
    assert row.positive_before is None  # a quoted number is text, not an integer
    paths = df.select(*extract_paths(F.col("value").cast("string"), {"op": "$.op", "d": "$.after.death"})).first()
    assert (paths.op, paths.d) == ("u", "4")

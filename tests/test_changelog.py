"""Event-based jobs against row-by-row statements, and the skew-safe sequence helpers."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from rowtide.operators.sequence import gap_runs, with_neighbors, with_prior_max
from rowtide.plans import changelog, streams
from tests import brute


def as_rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_replica_and_point_in_time(spark, data_dir):
    assert as_rows(changelog.change_log_replica(spark, data_dir)) == Counter(brute.replica(data_dir))
    as_of = changelog.POINT_IN_TIME_MS
    assert as_rows(changelog.point_in_time_daily_state(spark, data_dir)) == Counter(brute.replica(data_dir, as_of))


def test_stream_upsert_equals_batch_replica(spark, data_dir):
    assert as_rows(streams.replica_stream_upsert(spark, data_dir)) == as_rows(
        changelog.change_log_replica(spark, data_dir))


def test_ledger_replica_rows(spark, data_dir):
    last = {}
    for e in brute.all_events(data_dir, ".public.last_scratch", per_lsn=True):
        if e["id"] is not None and ((e["server"], e["id"]) not in last or e["lsn"] > last[(e["server"], e["id"])]["lsn"]):
            last[(e["server"], e["id"])] = e
    expected = Counter((s, i, e["after"].get("last_get"), e["after"].get("active"))
                       for (s, i), e in last.items() if e["op"] != "d")
    assert as_rows(changelog.ledger_change_replica(spark, data_dir)) == expected


def test_scd2_history(spark, data_dir):
    got = changelog.scd2_daily_history(spark, data_dir).withColumn("valid_from", F.unix_millis("valid_from"))
    assert as_rows(got) == Counter(brute.scd2(data_dir))


def test_field_changes_and_chain_breaks(spark, data_dir):
    assert as_rows(changelog.field_level_changes(spark, data_dir)) == Counter(brute.field_changes(data_dir))
    assert as_rows(changelog.image_chain_breaks(spark, data_dir)) == Counter(brute.chain_breaks(data_dir))


def test_silent_updates(spark, data_dir):
    audited = ["id", "date", "positive", "death", "recovery", "recover", "scraping_id"]
    cum = ["death_cumulatif", "recover_cumulatif", "positive_cumulatif", "recovery_cumulatif"]
    expected = Counter()
    for e in brute.all_events(data_dir, ".public.covid_api", per_lsn=True):
        b = e["before"] if isinstance(e["before"], dict) else {}
        a = e["after"] if isinstance(e["after"], dict) else {}
        if e["op"] == "u" and all(b.get(c) == a.get(c) for c in audited):
            expected[(e["server"], e["id"], e["lsn"], any(b.get(c) != a.get(c) for c in cum))] += 1
    assert as_rows(changelog.silent_updates(spark, data_dir)) == expected


def test_log_health(spark, data_dir):
    assert as_rows(changelog.lsn_order_violations(spark, data_dir)) == Counter(brute.lsn_violations(data_dir))
    assert as_rows(changelog.offset_gap_report(spark, data_dir)) == Counter(brute.offset_gaps(data_dir))
    late = Counter((e["topic"], e["partition"], e["offset"], e["ts"] - e["src_ts"]) for e in brute.all_events(data_dir)
                   if e["ts"] is not None and e["src_ts"] is not None and e["ts"] - e["src_ts"] > 3_600_000)
    assert as_rows(changelog.late_message_report(spark, data_dir)) == late


def test_lag_percentiles_within_rank_error(spark, data_dir):
    lags = brute.lags(data_dir)
    for r in changelog.capture_lag_percentiles(spark, data_dir).collect():
        values = sorted(lags[r.topic])
        assert r.n == len(values)
        for p, got in ((50, r.p50), (95, r.p95), (99, r.p99)):
            target = math.ceil(p / 100 * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values), (r.topic, p)


def test_distinct_changed_rows_within_five_percent(spark, data_dir):
    exact = {}
    for e in brute.all_events(data_dir):
        if e["op"] in ("c", "u", "d") and e["src_ts"] is not None:
            day = brute.dt.datetime.fromtimestamp(e["src_ts"] / 1000, brute.dt.timezone.utc).date()
            exact.setdefault((e["topic"], day), set()).add(e["id"])
    got = {(r.topic, r.day): r.rows_changed for r in changelog.distinct_changed_rows_approx(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        n = len({i for i in ids if i is not None})
        assert abs(got[k] - n) <= 0.05 * n


def test_dedup_compaction_and_transactions(spark, data_dir):
    copies = Counter((e["topic"], e["lsn"]) for e in brute.all_events(data_dir))
    got = {(r.topic, r.lsn): r.copies for r in changelog.deduplicated_changes(spark, data_dir).collect()}
    assert got == dict(copies)
    newest = {}
    for m in brute.messages(data_dir):
        if m["key"] is None:
            continue
        k = (m["topic"], m["key"])
        if k not in newest or m["offset"] > newest[k]["offset"]:
            newest[k] = m
    expected = Counter((t, key.decode(), m["partition"], m["offset"]) for (t, key), m in newest.items()
                       if m["value"] is not None)
    assert as_rows(changelog.log_compaction(spark, data_dir)) == expected
    tx = {}
    for e in brute.all_events(data_dir, per_lsn=True, server_from_source=True):
        if e["server"] is None or e["tx"] is None:
            continue
        tx.setdefault((e["server"], e["tx"]), []).append(e)
    expected = Counter((s, t, len(v), min(e["lsn"] for e in v), max(e["lsn"] for e in v), len({e["table"] for e in v}))
                       for (s, t), v in tx.items())
    assert as_rows(changelog.transaction_sizes(spark, data_dir)) == expected


def test_most_changed_rows(spark, data_dir):
    ups = Counter((e["server"], e["id"]) for e in brute.all_events(data_dir, ".public.covid_api", per_lsn=True)
                  if e["op"] == "u" and e["id"] is not None)
    top = sorted(ups.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    expected = [(s, i, n, rank) for rank, ((s, i), n) in enumerate(top, start=1)]
    got = [tuple(r) for r in changelog.most_changed_rows(spark, data_dir).orderBy("rank").collect()]
    assert got == expected


def test_merge_from_export_matches_replay(spark, small_dir):
    lo, hi = changelog.EXPORT_PREV_MS, changelog.POINT_IN_TIME_MS
    table = {(r["server"], r["id"]): tuple(r.values()) for r in brute.rows(small_dir, "daily_cases_prev")}
    for (s, i), evs in brute.by_key(brute.all_events(small_dir, ".public.covid_api", per_lsn=True)).items():
        win = [e for e in evs if e["src_ts"] is not None and lo < e["src_ts"] <= hi]
        if not win:
            continue
        last = win[-1]
        if last["op"] == "d":
            table.pop((s, i), None)
        else:
            table[(s, i)] = (s, i, *brute._typed_daily(last["after"])[1:])
    assert as_rows(changelog.incremental_merge_from_export(spark, small_dir)) == Counter(table.values())


def _skewed(spark):
    random.seed(7)
    rows = [("hot", i, random.randint(0, 50)) for i in range(0, 3000, 3)]
    rows += [(f"k{j}", i, random.randint(0, 50)) for j in range(20) for i in range(0, 40, random.randint(1, 4))]
    rows += [(None, i, 1) for i in range(5)]
    return rows, spark.createDataFrame(rows, "k string, t long, v long")


def test_neighbors_across_range_partitions(spark):
    rows, df = _skewed(spark)
    got = {(r.k, r.t): (r.prev_t, r.next_t, r.prev_v) for r in
           with_neighbors(df, ["k"], ["t"], ["t", "v"], buckets=16).collect()}
    by = {}
    for k, t, v in rows:
        by.setdefault(k, []).append((t, v))
    for k, seq in by.items():
        seq.sort()
        for i, (t, v) in enumerate(seq):
            prev = seq[i - 1] if i else (None, None)
            nxt = seq[i + 1][0] if i + 1 < len(seq) else None
            assert got[(k, t)] == (prev[0], nxt, prev[1]), (k, t)


def test_prior_max_and_gaps(spark):
    rows, df = _skewed(spark)
    got = {(r.k, r.t): r.m for r in with_prior_max(df, ["k"], ["t"], "v", "m", buckets=16).collect()}
    by = {}
    for k, t, v in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        by.setdefault(k, []).append((t, v))
    for k, seq in by.items():
        top = None
        for t, v in seq:
            assert got[(k, t)] == top
            top = v if top is None else max(top, v)
    gaps = Counter(tuple(r) for r in gap_runs(df.where("k is not null"), ["k"], "t", buckets=16).collect())
    expected = Counter()
    for k, seq in by.items():
        if k is None:
            continue
        ts = [t for t, _ in seq]
        for a, b in zip(ts, ts[1:]):
            if b - a > 1:
                expected[(k, a + 1, b - 1, b - a - 1)] += 1
    assert gaps == expected


def test_consumer_lag(spark, data_dir):
    commits = {}
    for r in brute.rows(data_dir, "stream_offsets"):
        k = (r["group_id"], r["topic"], r["partition"])
        commits[k] = max(commits.get(k, r["next_offset"]), r["next_offset"])
    parts = {}
    for m in brute.messages(data_dir):
        parts.setdefault((m["topic"], m["partition"]), []).append(m["offset"])
    expected = Counter()
    for (topic, part), offs in parts.items():
        for group, suffix in changelog.GROUP_TOPICS.items():
            if topic.endswith(suffix):
                nxt = commits.get((group, topic, part))
                pending = sum(1 for o in offs if nxt is None or o >= nxt)
                expected[(group, topic, part, nxt, max(offs) + 1, pending)] += 1
    assert as_rows(changelog.consumer_lag(spark, data_dir)) == expected


def test_export_mismatches(spark, data_dir):
    as_of = changelog.EXPORT_MS
    log = {(r[0], r[1]): r for r in brute.replica(data_dir, as_of)}
    servers = {e["server"] for e in brute.all_events(data_dir, ".public.covid_api", per_lsn=True)
               if e["src_ts"] is not None and e["src_ts"] <= as_of}
    export = {(r["server"], r["id"]): tuple(r.values()) for r in brute.rows(data_dir, "daily_cases")
              if r["server"] in servers}
    expected = Counter()
    for k in set(log) | set(export):
        if k not in log:
            expected[(*k, "missing_in_log")] += 1
        elif k not in export:
            expected[(*k, "missing_in_export")] += 1
        elif tuple(log[k]) != export[k]:
            expected[(*k, "different")] += 1
    assert as_rows(changelog.replica_export_mismatches(spark, data_dir)) == expected


def test_snapshot_runs(spark, data_dir):
    runs = {}
    for e in brute.all_events(data_dir, per_lsn=True, server_from_source=True):
        if e["op"] == "r":
            runs.setdefault((e["server"], e["tx"]), []).append(e)
    expected = Counter()
    for (s, tx), evs in runs.items():
        ts = [e["src_ts"] for e in evs if e["src_ts"] is not None]
        expected[(s, tx, min(ts) if ts else None, max(ts) if ts else None,
                  sum(e["table"] == "covid_api" for e in evs), sum(e["table"] == "last_scratch" for e in evs))] += 1
    got = changelog.snapshot_runs(spark, data_dir).select(
        "server", "tx_id", F.unix_millis("started_at"), F.unix_millis("finished_at"), "daily_rows", "ledger_rows")
    assert as_rows(got) == expected

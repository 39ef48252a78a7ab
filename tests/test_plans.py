"""Plan shapes: one JSON parse per message, no shuffle on the audit path, pruned scans."""

import re

from pyspark.sql import functions as F

from rowtide.operators.load import backfill_rows, registered_documents, usable_records, winning_records
from rowtide.plans import changelog, load, tables
from rowtide.schemas import DAILY, MESSAGE_BUS
from rowtide.sources.tables import read_table
from rowtide.streaming.audit import audit_frame


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_audit_path_parses_once_without_shuffle(spark, small_dir):
    msgs = spark.read.schema(MESSAGE_BUS).parquet(f"{small_dir}/change_messages.parquet")
    plan = physical(audit_frame(msgs, DAILY))
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_event_jobs_parse_each_message_once(spark, small_dir):
    for job in (changelog.change_log_replica, changelog.transaction_sizes, changelog.snapshot_runs,
                changelog.late_message_report, changelog.distinct_changed_rows_approx):
        plan = physical(job(spark, small_dir))
        assert plan.count("from_json(") == 1, job.__name__


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = physical(load.latest_run_per_source(spark, small_dir))
    assert "last_get" not in plan and "active" not in plan
    plan = physical(tables.rows_per_run(spark, small_dir))
    assert "ReadSchema: struct<server:string,id:bigint,scraping_id:int>" in plan


def test_no_python_in_load_plan(spark, small_dir):
    plan = physical(load.incremental_daily_load(spark, small_dir).where(F.col("id") > 0))
    assert "Python" not in plan


def test_stored_days_are_dropped_before_records_are_sorted(spark, small_dir):
    docs, sources, daily, ledger = (read_table(spark, small_dir, t) for t in ("feed_docs", "capture_sources", "daily_cases", "run_ledger"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as with a daily table too large to broadcast
    try:
        plans = [physical(backfill_rows(docs, sources, daily, ledger)),
                 physical(winning_records(usable_records(registered_documents(docs, sources)), daily))]
    finally:
        spark.conf.set(threshold, before)
    for plan in plans:
        lines = plan.splitlines()
        depth = [re.search("[A-Za-z]|$", line).start() for line in lines]
        join = next(i for i, line in enumerate(lines) if "LeftAnti" in line)
        # The records' side: the first child, down to the second.
        second = next(i for i in range(join + 2, len(lines)) if depth[i] <= depth[join + 1])
        assert any("Generate" in line for line in lines[join + 1:second])
        assert lines[join].strip(" :+-").startswith("ShuffledHashJoin")
        assert not [line for line in lines[join + 1:second] if "SortAggregate" in line]

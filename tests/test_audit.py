"""Audit jobs against a row-by-row statement of the rules, plus made-up edge cases."""

from collections import Counter

import pytest

from rowtide.operators.envelope import parse_changes
from rowtide.schemas import DAILY, LEDGER, MESSAGE_BUS


def as_rows(df):
    return Counter(tuple(r) for r in df.collect())


def _messages(spark, values, topic="S1.public.covid_api"):
    rows = [(None, v.encode() if isinstance(v, str) else v, topic, 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_BUS)


def test_unreadable_values_give_null_rows(spark):
    # Made-up messages covering junk, truncation, wrappers, tombstones and odd field values.
    values = [
        '{"before":null,"after":{"id":1,"date":"d","positive":{"a":[1,2]},"death":"abc","X":1},"op":"c"}',
        '{"before":{"id":1',
        b"\x00\x01\x02{",
        None,
        '{"schema":{"type":"struct"},"payload":{"before":null,"after":{"id":5},"op":"c"}}',
        '[1,2,3]',
        '{"before":{"id":3000000000,"date":"null"},"after":null,"op":"d"}',
    ]
    got = parse_changes(_messages(spark, values), DAILY, keep_position=True).orderBy("offset").collect()
    first = got[0].asDict()
    assert first["positive_updated"] == '{"a":[1,2]}'
    assert first["death_updated"] == "abc"
    assert first["operation"] == "c" and first["id_before"] is None
    for r in got[1:6]:
        assert all(v is None for k, v in r.asDict().items() if k not in ("topic", "partition", "offset"))
    last = got[6].asDict()
    assert (last["id_before"], last["date_before"], last["operation"]) == ("3000000000", "null", "d")


def test_ledger_audit_columns(spark):
    df = _messages(spark, ['{"before":{"id":7,"last_get":"01/01/2024 22:55:00","active":"True"},'
                           '"after":{"id":7,"last_get":"01/01/2024 22:55:00","active":"False"},"op":"u"}'],
                   topic="S1.public.last_scratch")
    row = parse_changes(df, LEDGER).first()
    assert list(row.asDict()) == ["id_before", "id_updated", "last_get_before", "last_get_updated",
                                  "active_before", "active_updated", "operation"]
    assert (row.active_before, row.active_updated, row.operation) == ("True", "False", "u")

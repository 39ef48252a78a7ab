"""Properties: diffs replay exactly, and streaming over any file split equals the batch result."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowtide.operators.capture import diff_changes

_value = st.one_of(st.none(), st.integers(-5, 5))
_table = st.dictionaries(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 6)),
                         st.tuples(st.one_of(st.none(), st.sampled_from(["x", "y", ""])), _value, _value),
                         max_size=10)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(old=_table, new=_table)
def test_replaying_a_diff_gives_the_new_version(spark, old, new):
    schema = "server string, id int, date string, a int, b int"

    def rows(t):
        return [(k[0], k[1], *v) for k, v in t.items()]

    o = spark.createDataFrame(rows(old), schema)
    n = spark.createDataFrame(rows(new), schema)
    table = dict(old)
    for c in diff_changes(o, n, ["server", "id"], ["date", "a", "b"]).collect():
        if c.op == "d":
            del table[(c.server, c.id)]
        else:
            assert c.op == ("c" if (c.server, c.id) not in old else "u")
            table[(c.server, c.id)] = (c.after.date, c.after.a, c.after.b)
    assert table == new

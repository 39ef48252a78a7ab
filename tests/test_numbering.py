"""Row numbers against a sort in plain Python."""

import random

from rowtide.operators.numbering import number_rows


def test_number_rows(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["hot"] * 9 + ["a", "b", None]), rng.choice([None, *range(3000)]), i) for i in range(4000)]
    df = spark.createDataFrame(rows, "source string, day int, line int").repartition(7)
    got = number_rows(spark, df, ["source"], ["day", "line"]).collect()
    expected = []
    for source in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == source), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        expected += [(*r, i, len(own)) for i, r in enumerate(own)]
    assert sorted(map(tuple, got), key=lambda r: r[2]) == sorted(expected, key=lambda r: r[2])


def test_number_rows_over_the_whole_table(spark):
    df = spark.range(1000).withColumnRenamed("id", "n").repartition(5)
    assert all(r["index"] == r["n"] and r["total"] == 1000 for r in number_rows(spark, df, [], ["n"]).collect())
    assert number_rows(spark, df.filter("n < 0"), [], ["n"]).count() == 0

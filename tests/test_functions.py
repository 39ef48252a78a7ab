"""Column expressions: checked integers, run-time text and ledger clock text."""

import datetime as dt

from pyspark.sql import functions as F
from rowtide.functions.values import checked_int, checked_long


def test_checked_integers(spark):
    texts = ["7", "-7", "2147483647", "2147483648", "9223372036854775807", "9223372036854775808",
             "1.5", "1e3", "abc", "", None, '{"a":1}', "007"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.i, r.l) for r in df.select("t", checked_int(F.col("t")).alias("i"),
                                               checked_long(F.col("t")).alias("l")).collect()}
    assert got["7"] == (7, 7) and got["-7"] == (-7, -7)
    assert got["2147483648"] == (None, 2147483648)
    assert got["9223372036854775807"] == (None, 9223372036854775807)
    assert got["9223372036854775808"] == (None, None)
    for t in ("1.5", "1e3", "abc", "", None, '{"a":1}'):
        assert got[t] == (None, None)

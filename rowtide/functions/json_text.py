"""Numbers in JSON text, kept as they are written.

Spark's JSON readers rewrite numbers: ``1.50`` becomes ``1.5`` and ``1e3``
becomes ``1000.0``. Where the written form matters, numbers are turned into
marked strings before the text is read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A private-use character in front of every number.
NUMBER_MARK = ""
#: A JSON number: digits before and after the point, and the power of ten.
NUMBER = r"-?(0|[1-9][0-9]*+)(?:\.([0-9]++))?+(?:[eE]([+-]?+[0-9]++))?+"
#: Tells texts that may hold a number with a fraction, a power of ten or a minus zero.
REWRITTEN = r"[:\[,]\s*+-?+(?:[0-9]++[.eE]|(?<=-)0)"
_STRING_OR_REST = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"]++|"'


def mark_numbers(text: Column) -> Column:
    """Turn every number outside strings into a string that starts with the mark; anything else stays, faults included."""
    parts = F.regexp_extract_all(text, F.lit(_STRING_OR_REST), F.lit(0))
    alone = rf"(?<![\w.+-]){NUMBER}(?![\w.+-])"
    return F.array_join(F.transform(parts, lambda p: F.when(p.startswith('"'), p).otherwise(F.regexp_replace(p, alone, f'"{NUMBER_MARK}$0"'))), "")


def unmark_numbers(text: Column) -> Column:
    """The text of a value read from marked JSON, its numbers as they were written."""
    return F.when(F.contains(text, F.lit(NUMBER_MARK)), F.regexp_replace(text, f'"?{NUMBER_MARK}([0-9.eE+-]++)"?', "$1")).otherwise(text)

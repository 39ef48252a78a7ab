"""Typed values from JSON text without silent wrap-around.

Change images are parsed once with text leaves (the audit wants text), and the
typed views are derived from that text: only a plain integral literal that
fits the target type becomes a number, anything else becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1

def checked_long(text: Column) -> Column:
    """Text of an integral JSON number -> bigint; null when not integral or beyond 64 bits."""
    return F.when(text.rlike(r"^-?[0-9]{1,19}\z"), text.try_cast("bigint"))


def checked_int(text: Column) -> Column:
    """Text of an integral JSON number -> int; null when not integral or beyond 32 bits."""
    return F.when(text.rlike(r"^-?[0-9]{1,10}\z"), text.try_cast("int"))


def extract_paths(text: Column, paths: dict[str, str]) -> list[Column]:
    """Columns holding the text at each JSON path (``$.a.b``): null when missing, JSON null or invalid.

    Each path is a separate scan of the text; to read many fields of one
    document, parse it once with a declared schema instead.
    """
    return [F.get_json_object(text, p).alias(name) for name, p in paths.items()]

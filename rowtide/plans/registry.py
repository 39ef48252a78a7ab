"""Every named job, by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowtide.plans import changelog, load, reports, streams, tables

Job = Callable[[SparkSession, str], DataFrame]

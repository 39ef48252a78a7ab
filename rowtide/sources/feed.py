"""Landed feed responses and the parallel fetcher that lands them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_feed_responses(feed_docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Tie every landed response to the registered source that fetches its endpoint.

    The endpoint must match exactly; responses from endpoints no source uses
    are dropped.  Columns: doc_seq, server, fetched_at, status, body.
    """
    reg = sources.select(F.col("feed_endpoint").alias("endpoint"), "server")
    return (feed_docs.join(reg, "endpoint", "inner")
            .select("doc_seq", "server", "fetched_at", "status", "body"))


def ok_responses(feed_docs: DataFrame) -> DataFrame:
    """Responses whose HTTP status is exactly 200; others load nothing and raise nothing."""
    return feed_docs.where(F.col("status") == 200)


FetchFn = Callable[[str], tuple[int | None, str | None]]


def fetch_feeds(sources: DataFrame, fetch: FetchFn, *, first_seq: int = 0) -> DataFrame:
    """Fetch each registered endpoint in parallel on the executors and land the answers.

    ``fetch(url) -> (status, body)`` is injected so tests and deployments pick
    their own HTTP client; a failed call lands a null status and body.
    ``doc_seq`` is ``first_seq`` plus a unique, increasing id per response.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, bodies, times = [], [], []
            for url in pdf["feed_endpoint"]:
                try:
                    status, body = fetch(url)
                except Exception:
                    status, body = None, None
                statuses.append(status)
                bodies.append(body)
                times.append(pd.Timestamp.now(tz="UTC"))
            yield pd.DataFrame({
                "endpoint": pdf["feed_endpoint"],
                "fetched_at": pd.to_datetime(times, utc=True),
                "status": pd.array(statuses, dtype="Int32"),
                "body": bodies,
            })

    landed = (sources.select("feed_endpoint").distinct()
              .mapInPandas(run, "endpoint string, fetched_at timestamp, status int, body string"))
    return landed.select((F.monotonically_increasing_id() + F.lit(first_seq)).alias("doc_seq"), "*")

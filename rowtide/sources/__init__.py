"""Readers for landed tables, change topics and feed responses."""

from rowtide.sources.tables import read_table
from rowtide.sources.changes import read_changes, distinct_messages, topic_filter
from rowtide.sources.feed import read_feed_responses, ok_responses

__all__ = ["read_table", "read_changes", "distinct_messages", "topic_filter",
           "read_feed_responses", "ok_responses"]

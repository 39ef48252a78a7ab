"""Structured Streaming jobs over change topics and landed feeds, and their sinks."""

"""rowtide: change-data-capture and incremental loading on Spark.

The package turns landed change topics, feed responses and table exports into
audit logs, replicas, load runs and data-quality reports, all as DataFrame
plans (batch or Structured Streaming) that Catalyst can optimise.

Layout:
    sources/    readers for the landed tables, change topics and feed responses
    functions/  column expressions (JSON text, checked integers, date formats)
    operators/  DataFrame -> DataFrame building blocks
    streaming/  Structured Streaming jobs and their sinks
    plans/      named end-to-end jobs taking (spark, data_dir)
"""

__version__ = "0.1.0"

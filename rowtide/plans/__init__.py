"""Named jobs over a data folder holding the landed tables.

Each job is a function ``job(spark, data_dir) -> DataFrame``.  Streaming jobs
run their query to the end of the landed data (``availableNow``) in a fresh
folder under the session's checkpoint directory and return the table they
wrote, read back as a batch DataFrame.
"""

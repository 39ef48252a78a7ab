"""DataFrame -> DataFrame building blocks of the change-capture and load jobs."""

"""DataFrame -> DataFrame building blocks of the ingest and the reads."""

"""The named jobs. Each is a function ``(spark, folder) -> DataFrame`` where
``folder`` holds the input tables as ``<name>.parquet``."""

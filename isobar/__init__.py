"""isobar: weather-feed ingest and time-series reads on Apache Spark.

The library turns broker records that carry nested JSON forecast bodies into
three keyed time series (current observations, hourly forecasts, per-minute
precipitation nowcasts), keeps the latest revision of every reading, and
serves the ordered reads and summaries that dashboards and analysts run over
those series. Everything is expressed with DataFrames, Spark SQL functions
and Structured Streaming, so the same code runs on a laptop and a cluster.

Subpackages:

* ``functions``  -- scalar Column builders (unit and time conversions, text
  normalisation, request URLs).
* ``sources``    -- broker records, stored tables, Parquet and JDBC sinks,
  the forecast fetcher and the polling stream source.
* ``operators``  -- DataFrame -> DataFrame building blocks: parse, flatten,
  quarantine, latest-per-key, merge, ordered reads, skew-safe sequences.
* ``plans``      -- the named jobs, each a function of a session and a folder
  of input tables.
* ``streaming``  -- the micro-batch ingest and the streaming monitors.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python task code of this package (the fetcher, the row-writing sink) is shipped to
# executors by value, so workers need no separate installation of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

"""tidyspark: clean delivered indicator CSV files and serve them, on Spark.

The library turns year-per-column indicator files into long time series,
checks files against column contracts, pages and summarizes cleaned
datasets, and audits the API request log against a rate quota, in batch
and as a stream.

Layout:

* ``functions``  column expressions and column-name helpers
* ``operators``  DataFrame -> DataFrame steps (cleaning, browsing, summaries,
  quota audits, request-log analytics)
* ``sources``    tables, CSV files, the landing zone and stored datasets
* ``plans``      whole jobs over a folder of input tables
* ``streaming``  Structured Streaming jobs over the request log
"""

__version__ = "0.1.0"

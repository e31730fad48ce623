"""logmill: log analytics on Spark.

Raw log lines become structured events, events are enriched with place and
device, routed to partitioned tables, and summarised for dashboards — in
batch and as Structured Streaming jobs.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions.

Sub-packages:

* ``logmill.functions`` – column expressions (dates, IPv4, geohash, text).
* ``logmill.operators`` – parsers, enrichers, filters and aggregations.
* ``logmill.sources``   – readers of raw line tables and text files, sinks.
* ``logmill.plans``     – whole jobs and reports: dashboards, ingest jobs.
* ``logmill.streaming`` – continuous versions of the ingest jobs.
"""

__version__ = "0.1.0"

"""Security-log analytics on Spark DataFrames.

The package turns raw logon records, log-topic messages, web requests and
network alerts into brute-force alerts, blocklist hits, attack labels,
vulnerability matches, hourly and daily attack counters and forecasts. Every
operator is a plain ``DataFrame -> DataFrame`` function, so the same code runs
on a batch table, inside ``foreachBatch`` of a stream, or in a scheduled job.

Layout:

* ``sources``   readers for Parquet tables, archives, CSV, text, topics and SQL stores
* ``functions`` column expressions: JSON access, period labels, tokens, growth
* ``operators`` the detection, matching, counting and forecasting logic
* ``sinks``     writers for archives, SQL stores, search indexes and topics
* ``streaming`` Structured Streaming jobs built from the operators
* ``plans``     ready-made jobs that take a session and a data folder
"""

__all__ = ["schemas"]

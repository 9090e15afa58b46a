"""flowtide: network-flow telemetry analytics on Spark DataFrames.

The package decodes and validates flow messages, stores accepted flows in a
day-partitioned Parquet table beside two incrementally maintained rollups,
and answers traffic and log questions with ordinary Spark plans.

Layout:

* ``functions`` -- column expressions (timestamps, IPv4, Avro wire format).
* ``sources``   -- fixed-schema readers and the Parquet flow store.
* ``operators`` -- DataFrame-in, DataFrame-out transformations.
* ``plans``     -- jobs and reports that read named tables from a folder.
* ``streaming`` -- Structured Streaming versions of ingest and live views.
"""

__version__ = "0.1.0"

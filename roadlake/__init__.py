"""roadlake: vehicle and road telemetry on Apache Spark.

The library ingests five JSON telemetry feeds (vehicle, gps, traffic camera,
weather and emergency) from a message transport into typed, checkpointed
Parquet tables, publishes tables back as keyed messages, audits delivery, and
analyses the stored feeds and recorded journeys.  Every job is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst plans it and it runs unchanged on a laptop or on a cluster.

Layout:

* ``functions``  column expressions (JSON decoding, coordinates, ids, text)
* ``sources``    table loading and message transports (files, Kafka)
* ``operators``  batch DataFrame operators (feeds, journeys, ticks, metrics)
* ``streaming``  Structured Streaming jobs (ingest, stateful aggregates)
* ``plans``      named jobs over a folder of tables, one per report
"""

__version__ = "0.1.0"

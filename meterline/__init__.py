"""Event-time analytics for metered taxi trips on PySpark.

The package turns trip records into pickup and dropoff events, moves them
through topics as JSON, counts them in epoch-aligned hourly windows, rolls the
hours up to days and flags days whose traffic is unusual for their weekday.
The same DataFrame operators serve batch tables and Structured Streaming.

Layout:

* ``functions`` - column expressions: time buckets, weekday tags, JSON wire
  formats and report text.
* ``sources`` - Parquet trip files and topic records (file topics or Kafka).
* ``operators`` - DataFrame -> DataFrame building blocks: events, rollups,
  anomaly scoring, validation, upserts and global ordering.
* ``streaming`` - the watermarked hourly and daily stages, the stateful
  weekday detector and the micro-batch fan-out to topics and reports.
* ``plans`` - ready-made jobs, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"

"""threatflow: Spark jobs over a stream of scored web-request threat events.

Events arrive as keyed JSON records on a message log (Kafka, or landed Parquet
envelope rows).  The package parses them into typed columns, keeps per-address
counts and mean scores, marks high-severity events and rule hits, feeds live
monitors, archives raw documents and exports CSV -- with the same
``DataFrame -> DataFrame`` operators in batch and in Structured Streaming.

Layout:

* ``functions``  Column expressions (decode, parse, encode, hash, labels).
* ``sources``    Reading the topic and the side tables.
* ``sinks``      CSV, console, Parquet tables.
* ``operators``  DataFrame transforms (profiles, monitors, quality checks...).
* ``plans``      Named jobs over a folder of tables: ``job(spark, tables_dir)``.
* ``streaming``  Long-running Structured Streaming jobs with checkpoints.
"""

__version__ = "0.1.0"

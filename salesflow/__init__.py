"""salesflow: real-time sales totals on Spark.

The library parses order messages landed from a message topic, keeps sales
amounts and order counts per day and province that stay correct when a
micro-batch is replayed, answers bulk key lookups and top-N rankings over those
totals, and maintains a versioned wide-column cell store (scans, upserts,
deletes, history trimming).  Everything is expressed with the DataFrame API so
Catalyst plans the joins, aggregations and shuffles.

Layout:

* ``functions``  column expressions (line parsing, key splitting, formatting)
* ``sources``    fixed-schema readers and writers for the raw tables
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      named jobs over a folder of tables, ``(spark, root) -> DataFrame``
* ``streaming``  Structured Streaming jobs (ingest, sinks, stream answers)
"""

__version__ = "0.1.0"

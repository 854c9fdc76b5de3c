"""dimforge: dimensional-warehouse loading on Apache Spark.

The package turns the raw feeds of a retail brokerage (delimited extracts, a
fixed-width newswire, a nested customer action log and change-data-capture
batches) into a star schema of versioned dimensions and facts, and audits the
result.  Everything is expressed as DataFrame transformations so that Catalyst
plans the work and it scales with the cluster.

Sub-packages:

* ``functions`` - column expressions (cleaning, parsing, formatting, rules).
* ``sources``   - readers and writers for the feeds (fixed-width, nested, delimited).
* ``operators`` - reusable DataFrame operators (versioning, point-in-time joins,
  rolling windows, change application, graph iterations, sketches, quality rules).
* ``plans``     - the brokerage warehouse: table loads, incremental batches,
  reports and audits, plus ``queries`` with one ``(spark, source_dir)`` function
  per named result.
* ``streaming`` - Structured Streaming jobs over the same feeds.
"""

__version__ = "0.1.0"

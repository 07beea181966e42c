"""teebox: tournament odds and DFS analytics as Spark DataFrame jobs.

The package turns landed feed responses (odds, DFS results, predictions),
the event catalog, course statistics pages and per-event slate files into
typed long tables, a model-ready wide feature table, and market and
lineup reports.

Layout:

* ``functions`` - column expressions (key casts, names, prices, finishes).
* ``sources``   - table readers and payload guards.
* ``operators`` - reusable ``DataFrame -> DataFrame`` building blocks
  (latest-response selection, widening, merging, pruning, ordinals).
* ``plans``     - the jobs: each takes ``(spark, root)`` and returns a
  DataFrame over the tables found in ``root``.
* ``streaming`` - incremental ingestion of landing feed responses.
"""

__version__ = "0.1.0"

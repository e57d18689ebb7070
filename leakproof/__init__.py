"""Leakage-safe regression benchmarking on Spark.

The package turns a wide export of material records into a validated token
table, splits and folds it reproducibly by hashed rank, fits features on the
fitting rows only, trains a catalog of regressors and keeps every prediction in
one long table.  Metrics, leaderboards, final-test reports and feature-group
importance are plain DataFrame queries over that table.

Layout:

* ``sources``   readers and writers (Parquet tables, CSV result stores, JSON Lines)
* ``functions`` column expressions shared by many jobs (missing text, list
  literals, hashing, hashed ranks, best-row ordering)
* ``operators`` DataFrame-in, DataFrame-out building blocks
* ``models``    the regressor catalog on Spark ML plus a few distributed fits
* ``plans``     whole jobs taking ``(spark, data_dir)``; one function per query
* ``streaming`` Structured Streaming versions of the result-store jobs
"""

__version__ = "0.1.0"

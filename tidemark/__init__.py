"""tidemark: daily market data pipelines on Apache Spark.

Turns a log of delivered price-bar versions into current daily bars, per-asset
technical indicators, market- and sector-relative features and a labelled
next-day direction dataset; trains and evaluates a boosted-tree direction
classifier on a chronological split; and publishes one explained prediction
per asset through repeatable, set-based upserts.

Subpackages:

* ``sources``   - table schemas, readers and writers (Parquet, JDBC).
* ``functions`` - reusable column expressions (full-window aggregates, safe
  ratios, number formatting, feature sentences).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - the jobs and queries, each a function of
  ``(spark, data_dir)`` that reads the tables under ``data_dir``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["session"]

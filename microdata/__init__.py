"""Spark analytics for yearly national exam microdata.

The package cleans raw candidate rows (decimal-comma scores, income-code
sentinels, code lookups, maths validation, per-year deduplication), stores
them as year-partitioned Parquet and CSV, and computes the inequality
statistics built on them: means by state, school type and income band,
regional dispersion, income-to-score correlation, rank statistics and
comparisons between years.

Layout:

* ``functions``  - column expressions (score parsing, sentinels, bands).
* ``operators``  - DataFrame to DataFrame building blocks (cleaning,
  rank statistics, comparisons, profiles, models).
* ``sources``    - readers for landed deliveries (delimited lines, CSV
  folders, zip archives, the landing log).
* ``sinks``      - the year-partitioned clean store, CSV export, result
  tables.
* ``plans``      - the named analyses, each a function of
  ``(spark, root)`` over the tables found under ``root``.
* ``streaming``  - Structured Streaming jobs over landed rows.
"""

__all__ = ["profile"]

"""larkspur: batch, streaming and machine-learning jobs as plain Spark DataFrame code.

The package is organised by what the code does:

* ``functions``  - Column helpers (tokenising, IP numbers, JSON fields, time text).
* ``sources``    - readers for text lines, message-log dumps, wide-column exports, JDBC.
* ``sinks``      - writers for text folders, per-batch folders and database tables.
* ``operators``  - reusable DataFrame -> DataFrame operators (parsing, aggregates,
                   rankings, range joins, windows).
* ``streaming``  - Structured Streaming jobs built from the same operators.
* ``ml``         - statistics, feature engineering, models and tuning on ``pyspark.ml``.
* ``plans``      - the named jobs: each takes ``(spark, folder)`` and returns a DataFrame.
"""

__all__ = ["session", "tables"]

"""Named jobs. Each job takes ``(spark, folder)`` - the folder holding the input tables - and
returns a DataFrame; jobs with side effects (files, database rows, stream checkpoints) write
them under the session's shared folder and return what they wrote.

Where SQL can state a job's answer, a ``*_SQL`` constant beside it holds that SQL (DuckDB
dialect, over the input tables registered as views under their names); the test-suite
compares the job with it.
"""

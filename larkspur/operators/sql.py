"""SQL over named DataFrames, for jobs that read better as SQL than as DataFrame calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run ``text`` with each keyword DataFrame bound to ``{name}`` in the query.

    ``run_sql(spark, "SELECT item_id, count(*) FROM {r} GROUP BY item_id", r=ratings)``.
    The DataFrames are bound for this query only (no session-wide views), and the result
    plans exactly like the DataFrame form of the same query.
    """
    return spark.sql(text, **tables)


def query_views(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """Run ``text`` over views that have the keywords as names, for statements written without placeholders.

    The views exist only while the statement is analysed; a name that is taken already is an error.
    """
    taken = [name for name in views if spark.catalog.tableExists(name)]
    if taken:
        raise ValueError(f"tables or views of these names exist: {', '.join(taken)}")
    try:
        for name, frame in views.items():
            frame.createTempView(name)
        return spark.sql(text)
    finally:
        for name in views:
            spark.catalog.dropTempView(name)

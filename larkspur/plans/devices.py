"""Device and member jobs over JSON-lines tables.

Inputs: ``device_lines`` (device readings) and ``member_lines`` (member profiles), one JSON
object per line. The schemas are declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur import tables
from larkspur.operators.aggregates import category_ranking, device_stats as stats
from larkspur.operators.parsing import parse_json_lines
from larkspur.operators.ranking import rank_rows

DEVICE_SCHEMA = T.StructType([
    T.StructField("device", T.StringType()),
    T.StructField("deviceType", T.StringType()),
    T.StructField("signal", T.IntegerType()),
    T.StructField("time", T.StringType()),
])

MEMBER_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("hobby", T.StringType()),
])

def device_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Device readings under the declared schema; broken JSON lines dropped."""
    return parse_json_lines(tables.load(spark, folder, "device_lines"), DEVICE_SCHEMA)


def device_stats(spark: SparkSession, folder: str, min_signal: int = 10) -> DataFrame:
    """Count and mean signal per device type, over readings with signal above ``min_signal``."""
    return stats(device_readings(spark, folder), min_signal)


def rank_hobbies(counts: DataFrame) -> DataFrame:
    """``rank, hobby, count``: count descending, then hobby ascending with null last.

    Hobbies form a small catalog, so the global numbering runs over a few rows.
    """
    order = [F.col("count").desc(), F.col("hobby").asc_nulls_last()]
    return rank_rows(counts, order).select("rank", "hobby", "count")


def hobby_ranking(spark: SparkSession, folder: str, max_age: int = 25) -> DataFrame:
    """Members younger than ``max_age`` per hobby, most popular first."""
    members = parse_json_lines(tables.load(spark, folder, "member_lines"), MEMBER_SCHEMA)
    return rank_hobbies(category_ranking(members, max_age))


_JSON_INT = """CASE WHEN json_type(value, '{0}') IN ('BIGINT', 'UBIGINT')
  AND TRY_CAST(value->>'{0}' AS BIGINT) BETWEEN -2147483648 AND 2147483647
  THEN TRY_CAST(value->>'{0}' AS INTEGER) END"""

DEVICE_STATS_SQL = f"""
WITH j AS (SELECT value FROM device_lines WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
f AS (SELECT value->>'$.deviceType' AS device_type, {_JSON_INT.format('$.signal')} AS signal FROM j)
SELECT device_type, count(device_type) AS cnt, avg(signal) AS avg_signal FROM f WHERE signal > 10 GROUP BY device_type
"""

HOBBY_RANKING_SQL = f"""
WITH j AS (SELECT value FROM member_lines WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
f AS (SELECT value->>'$.hobby' AS hobby, {_JSON_INT.format('$.age')} AS age FROM j)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, hobby ASC NULLS LAST) AS INTEGER) AS rank, hobby, count(*) AS count
FROM f WHERE age < 25 GROUP BY hobby
"""

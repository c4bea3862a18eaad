"""Course-visit jobs: parsing URLs into subject and teacher, and rankings of teachers.

Input: ``visit_lines`` (``line_no, value``). Subjects and teachers form small catalogs, so the
per-subject rankings run over an aggregate of a few hundred rows whatever the visit volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur import tables
from larkspur.operators.aggregates import distinct_values
from larkspur.operators.parsing import parse_visits
from larkspur.operators.ranking import top_k, top_n_per_group
from larkspur.operators.sql import query_views
from larkspur.plans.sqltext import trim


def visit_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Subject and teacher of every well-formed visit URL (case kept)."""
    return parse_visits(tables.load(spark, folder, "visit_lines"))


def _teacher_counts(spark: SparkSession, folder: str) -> DataFrame:
    return visit_parse(spark, folder).groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("number"))


TEACHER_SHARES = """
SELECT subject, teacher, count(*) AS visits, count(*) / sum(count(*)) OVER (PARTITION BY subject) AS share
FROM visits GROUP BY subject, teacher
"""


def teacher_visit_share(spark: SparkSession, folder: str, statement: str = TEACHER_SHARES) -> DataFrame:
    """The result of an SQL statement over the parsed visits, which it sees as view ``visits (line_no, subject, teacher)``.

    By default each teacher's share of the visits of their subject; ``teacher_shares`` gives the same without SQL.
    """
    return query_views(spark, statement, visits=visit_parse(spark, folder))


def teacher_shares(visits: DataFrame) -> DataFrame:
    """Visits of each teacher and their share of the subject's visits."""
    counts = visits.groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("visits"))
    whole = F.sum("visits").over(Window.partitionBy("subject"))
    return counts.select("*", (F.col("visits") / whole).alias("share"))


def top_teacher(spark: SparkSession, folder: str) -> DataFrame:
    """The most visited teacher over all subjects, ties by name."""
    counts = visit_parse(spark, folder).groupBy("teacher").agg(F.count(F.lit(1)).alias("number"))
    return top_k(counts, [F.col("number").desc(), F.col("teacher").asc()], 1).select("teacher", "number")


def top_teacher_per_subject(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """The ``n`` most visited teachers of each subject, ties by name."""
    ranked = top_n_per_group(_teacher_counts(spark, folder), "subject",
                             [F.col("number").desc(), F.col("teacher").asc()], n)
    return ranked.select("subject", "rank", "teacher", "number")


def bottom_teacher_per_subject(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """The ``n`` least visited teachers of each subject, ties by name."""
    ranked = top_n_per_group(_teacher_counts(spark, folder), "subject",
                             [F.col("number").asc(), F.col("teacher").asc()], n)
    return ranked.select("subject", "rank", "teacher", "number")


def distinct_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct subjects of the visits."""
    return distinct_values(visit_parse(spark, folder), "subject")


VISIT_PARSE_SQL = f"""
WITH p AS (SELECT line_no, string_split({trim('value')}, '/') AS p FROM visit_lines)
SELECT line_no, split_part(p[3], '.', 1) AS subject, regexp_extract(p[4], '^[^?#]*', 0) AS teacher
FROM p WHERE len(p) >= 4 AND p[3] <> '' AND p[4] <> ''
"""

TOP_TEACHER_SQL = f"""
SELECT teacher, count(*) AS number FROM ({VISIT_PARSE_SQL}) v
GROUP BY teacher ORDER BY number DESC, teacher LIMIT 1
"""

TOP_TEACHER_PER_SUBJECT_SQL = f"""
SELECT subject, CAST(row_number() OVER (PARTITION BY subject ORDER BY count(*) DESC, teacher) AS INTEGER) AS rank,
       teacher, count(*) AS number
FROM ({VISIT_PARSE_SQL}) v GROUP BY subject, teacher QUALIFY rank <= 1
"""

BOTTOM_TEACHER_PER_SUBJECT_SQL = f"""
SELECT subject, CAST(row_number() OVER (PARTITION BY subject ORDER BY count(*), teacher) AS INTEGER) AS rank,
       teacher, count(*) AS number
FROM ({VISIT_PARSE_SQL}) v GROUP BY subject, teacher QUALIFY rank <= 1
"""

DISTINCT_SUBJECTS_SQL = f"SELECT DISTINCT subject FROM ({VISIT_PARSE_SQL}) v"

TEACHER_VISIT_SHARE_SQL = f"WITH visits AS ({VISIT_PARSE_SQL}) {TEACHER_SHARES}"

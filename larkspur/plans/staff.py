"""Staff directory job: employees joined with their departments.

Stand-in tables: ``supplier`` rows are employees (``s_suppkey`` number, ``s_name`` name,
``s_nationkey`` department) and ``nation`` rows are departments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur import tables
from larkspur.operators.joins import equi_join


def join_fields(sep: str, *cols) -> F.Column:
    """Concatenate fields with ``sep``; a null field is written as empty text (it still takes
    its place, unlike ``concat_ws`` which skips nulls)."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def staff_department_join(spark: SparkSession, folder: str) -> DataFrame:
    """Employees with a matching department, department fields first, plus a tab-joined line."""
    emp = tables.load(spark, folder, "supplier").select(
        F.col("s_suppkey").alias("empno"), F.col("s_name").alias("ename"), F.col("s_nationkey").alias("deptno"))
    dept = tables.load(spark, folder, "nation").select(
        F.col("n_nationkey").alias("deptno"), F.col("n_name").alias("dname"))
    joined = equi_join(emp, dept, "deptno", broadcast_right=True)
    return joined.select("deptno", "dname", "empno", "ename",
                         join_fields("\t", "deptno", "dname", "empno", "ename").alias("line"))


STAFF_DEPARTMENT_JOIN_SQL = """
SELECT n.n_nationkey AS deptno, n.n_name AS dname, s.s_suppkey AS empno, s.s_name AS ename,
       concat_ws(chr(9), coalesce(CAST(n.n_nationkey AS VARCHAR), ''), coalesce(n.n_name, ''),
                 coalesce(CAST(s.s_suppkey AS VARCHAR), ''), coalesce(s.s_name, '')) AS line
FROM supplier s JOIN nation n ON s.s_nationkey = n.n_nationkey
"""

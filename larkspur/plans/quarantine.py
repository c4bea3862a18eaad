"""Quarantine of raw lines: what the parsing jobs drop, kept for those who look into it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur import tables
from larkspur.operators import parsing
from larkspur.plans import geo, ratings, visits, weblog
from larkspur.session import fresh_folder

#: For each table of landed lines the function that returns those its parser drops.
REJECTS = {
    "access_lines": lambda lines: parsing.parse_access_log(lines, rejected=True),
    "rating_lines": lambda lines: parsing.parse_ratings(lines, rejected=True),
    "visit_lines": lambda lines: parsing.parse_visits(lines, rejected=True),
    "ip_ranges": lambda lines: parsing.parse_ip_ranges(lines, rejected=True),
    "hit_lines": lambda lines: parsing.parse_hits(lines, rejected=True),
    "device_lines": parsing.reject_json_lines,
    "member_lines": parsing.reject_json_lines,
}


def rejected_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every line that no parsing job keeps: ``source, line_no, value``, as written.

    The lines go to a new quarantine folder with one subfolder for each source. Each table is read once, and the parsers
    themselves tell kept from rejected lines, so together both are always the whole table.
    """
    out = out or fresh_folder(spark, "quarantine")
    rows = reduce(DataFrame.union, [
        reject(tables.load(spark, folder, name)).select(F.lit(name).alias("source"), "*") for name, reject in REJECTS.items()])
    rows.toDF("source", "line_no", "value").write.partitionBy("source").parquet(out)
    return spark.read.schema("line_no bigint, value string, source string").parquet(out).select("source", "line_no", "value")


def _others(name: str, kept: str, number: str = "line_no") -> str:
    return f"SELECT '{name}' AS source, {number} AS line_no, value FROM {name} WHERE {number} NOT IN (SELECT {number} FROM ({kept}) k)"


_OBJECTS = "SELECT line_no FROM {0} WHERE json_valid(value) AND json_type(value) = 'OBJECT'"

REJECTED_LINES_SQL = " UNION ALL ".join([
    _others("access_lines", weblog.ACCESS_LOG_PARSE_SQL), _others("rating_lines", ratings.RATINGS_TYPED_SQL),
    _others("visit_lines", visits.VISIT_PARSE_SQL), _others("ip_ranges", geo.IP_RANGE_PARSE_SQL, "range_no"),
    _others("hit_lines", geo.IP_TO_NUMBER_SQL), _others("device_lines", _OBJECTS.format("device_lines")),
    _others("member_lines", _OBJECTS.format("member_lines"))])

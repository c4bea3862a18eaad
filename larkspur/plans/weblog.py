"""Web-log jobs: parsing, page views, unique visitors, referrers, daily visitors.

Input: ``access_lines`` (``line_no, value``) in combined log format. One client IP may send a
large share of all requests; every aggregate here is partial-then-final, and distinct counts
fold repeated IPs inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur import tables
from larkspur.functions.text import has_text
from larkspur.operators.aggregates import page_views, unique_visitors
from larkspur.operators.parsing import access_day, access_time, parse_access_log
from larkspur.operators.ranking import top_k
from larkspur.operators.windows import peaks, sessions
from larkspur.plans.sqltext import NOT_WS, jsplit, trim


def parsed_log(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed log lines with their fields, including the time fields."""
    return parse_access_log(tables.load(spark, folder, "access_lines"))


def access_log_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Client IP, requested URL and raw referrer of every well-formed log line."""
    return parsed_log(spark, folder).select("line_no", "ip", "url", "referrer")


def page_view_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Page views (non-blank URLs) and unique visitors (distinct IPs) of the whole log."""
    log = parsed_log(spark, folder)
    return log.agg(page_views(log).alias("pv"), unique_visitors(log).alias("uv"))


def top_referrers(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent referrers exactly as written (quotes kept)."""
    counts = parsed_log(spark, folder).groupBy("referrer").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.col("count").desc(), F.col("referrer").asc()], k).select("rank", "referrer", "count")


def daily_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Page views and distinct client IPs per calendar day stated in the line."""
    log = parsed_log(spark, folder).withColumn("day", access_day())
    return (log.where(F.col("day").isNotNull()).groupBy("day")
            .agg(F.count_if(F.coalesce(has_text("url"), F.lit(False))).alias("pv"),
                 F.count_distinct("ip").alias("uv")))


def timed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests with a valid time: ``ip, at, requests`` (1) and ``page_views`` (1 for a non-blank URL)."""
    log = parsed_log(spark, folder).select("ip", access_time().alias("at"), has_text("url").cast("bigint").alias("page_views"))
    return log.where(F.col("at").isNotNull()).select("ip", "at", F.lit(1).cast("bigint").alias("requests"), "page_views")


def visitor_sessions(spark: SparkSession, folder: str, gap: str = "30 minutes") -> DataFrame:
    """Visits: each client's requests with at most ``gap`` between one and the next."""
    return sessions(timed_requests(spark, folder), "ip", "at", gap, "requests", "page_views")


def request_bursts(spark: SparkSession, folder: str, span: int = 60) -> DataFrame:
    """The heaviest ``span`` seconds of each client, which tell scrapers and runaway clients from readers."""
    return peaks(timed_requests(spark, folder), "ip", "at", span)


def referrer_host(referrer: str) -> Column:
    """The host of a referrer as logged: without quotes, scheme, path and port, A to Z in lower case; ``-`` stays."""
    bare = F.regexp_replace(F.regexp_replace(referrer, r'^"|"\z', ""), r"^[A-Za-z0-9+.-]+://", "")
    host = F.regexp_replace(F.regexp_extract(bare, r"^[^/?#]*", 0), r":[0-9]+\z", "")
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def referrer_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per referring host."""
    views = parsed_log(spark, folder).where(has_text("url"))
    return views.groupBy(referrer_host("referrer").alias("host")).agg(F.count(F.lit(1)).alias("page_views"))


ACCESS_LOG_PARSE_SQL = f"""
WITH t AS (SELECT line_no, {trim('value')} AS v FROM access_lines),
p AS (SELECT line_no, {jsplit('v', ' ')} AS p FROM t)
SELECT line_no, p[1] AS ip, p[7] AS url, p[11] AS referrer FROM p WHERE len(p) >= 12
"""

PAGE_VIEW_STATS_SQL = f"""
SELECT count(*) FILTER (WHERE regexp_matches(url, '{NOT_WS}')) AS pv, count(DISTINCT ip) AS uv
FROM ({ACCESS_LOG_PARSE_SQL}) l
"""

TOP_REFERRERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, referrer) AS INTEGER) AS rank, referrer, count(*) AS count
FROM ({ACCESS_LOG_PARSE_SQL}) l GROUP BY referrer QUALIFY rank <= 20
"""

DAILY_UNIQUE_VISITORS_SQL = f"""
WITH t AS (SELECT line_no, {trim('value')} AS v FROM access_lines),
p AS (SELECT line_no, {jsplit('v', ' ')} AS p FROM t),
d AS (SELECT p[1] AS ip, p[7] AS url,
             CAST(try_strptime(substr(p[4], 2), '%d/%b/%Y:%H:%M:%S') AS DATE) AS day
      FROM p WHERE len(p) >= 12 AND starts_with(p[4], '[') AND regexp_matches(p[5], '^[+-][0-9]{{4}}\\]$'))
SELECT day, count(*) FILTER (WHERE regexp_matches(url, '{NOT_WS}')) AS pv, count(DISTINCT ip) AS uv
FROM d WHERE day IS NOT NULL GROUP BY day
"""

_TIMED = f"""
WITH t AS (SELECT line_no, {trim('value')} AS v FROM access_lines),
p AS (SELECT line_no, {jsplit('v', ' ')} AS p FROM t),
d AS (SELECT p[1] AS ip, p[7] AS url, p[5] AS z, try_strptime(substr(p[4], 2), '%d/%b/%Y:%H:%M:%S') AS lt
      FROM p WHERE len(p) >= 12 AND starts_with(p[4], '[') AND regexp_matches(p[5], '^[+-][0-9]{{4}}\\]$')),
r AS (SELECT ip, url, timezone('UTC', lt) - to_minutes(CAST((CASE WHEN z[1] = '-' THEN -1 ELSE 1 END)
             * (CAST(substr(z, 2, 2) AS INTEGER) * 60 + CAST(substr(z, 4, 2) AS INTEGER)) AS INTEGER)) AS moment FROM d WHERE lt IS NOT NULL)
"""

VISITOR_SESSIONS_SQL = f"""
{_TIMED},
g AS (SELECT *, CASE WHEN moment - lag(moment) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh FROM r WINDOW w AS (PARTITION BY ip ORDER BY moment)),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY ip ORDER BY moment ROWS UNBOUNDED PRECEDING) AS n FROM g)
SELECT ip, min(moment) AS session_start, max(moment) AS session_end, count(*) AS requests,
       count(*) FILTER (WHERE regexp_matches(url, '{NOT_WS}')) AS page_views
FROM s GROUP BY ip, n
"""

REQUEST_BURSTS_SQL = f"""
{_TIMED},
c AS (SELECT ip, moment, count(*) OVER (PARTITION BY ip ORDER BY moment RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS n FROM r)
SELECT ip, count(*) AS requests, max(n) AS peak, arg_max(moment, struct_pack(n := n, t := -epoch(moment))) AS peak_start FROM c GROUP BY ip
"""

REFERRER_HOSTS_SQL = f"""
WITH u AS (SELECT regexp_replace(regexp_replace(referrer, '^"', ''), '"$', '') AS r FROM ({ACCESS_LOG_PARSE_SQL}) l
           WHERE regexp_matches(url, '{NOT_WS}')),
h AS (SELECT regexp_replace(regexp_extract(regexp_replace(r, '^[A-Za-z0-9+.-]+://', ''), '^[^/?#]*'), ':[0-9]+$', '') AS h FROM u)
SELECT translate(h, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, count(*) AS page_views FROM h GROUP BY host
"""

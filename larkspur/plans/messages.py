"""Batch jobs over a message-log dump (``topic_records``, Kafka's record columns).

Topics: ``words`` (lines of words), ``timed_words`` (``time,words``), ``orders`` (CSV
``order_id,province,amount``) and ``order_events`` (JSON). The dump may hold a record twice;
every job counts each position ``(topic, partition, offset)`` once. Filters on ``topic``
reach the Parquet scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur import tables
from larkspur.functions.text import decode_text
from larkspur.functions.time import hours_since
from larkspur.operators.aggregates import word_count as count_words
from larkspur.operators.parsing import order_event_fields as event_fields, parse_order_csv
from larkspur.operators.ranking import top_k
from larkspur.session import cut_lineage, fresh_folder, use_utc
from larkspur.sinks.jdbc import local_database_url, read_jdbc, write_jdbc
from larkspur.sinks.text import pair_line, write_text
from larkspur.sources.messages import decoded, distinct_records, topic
from larkspur.plans.sqltext import WS_RUN

# Batches of the hourly replay are numbered from this instant.
BATCH_ORIGIN = "2026-03-01 00:00:00"


def records(spark: SparkSession, folder: str) -> DataFrame:
    """The message-log dump as stored (copies of a record included)."""
    return tables.load(spark, folder, "topic_records")


def topic_lines(spark: SparkSession, folder: str, name: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Decoded values of one topic, each position once: ``partition, offset, value, ...``."""
    recs = distinct_records(topic(records(spark, folder), name).select("topic", "partition", "offset", "value", *extra))
    return recs.select("partition", "offset", decode_text("value").alias("value"), *extra)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word over all lines of the words topic (case-sensitive)."""
    return count_words(topic_lines(spark, folder, "words"))


def word_count_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Word counts written as ``(word,count)`` lines into a new folder; returns the lines read
    back with the values they encode. Fails rather than overwrite an existing folder."""
    out = out or fresh_folder(spark, "word-counts")
    write_text(word_count(spark, folder), pair_line("word", "count"), out, n_files=1)
    lines = spark.read.text(out)
    body = F.regexp_extract("value", r"^\((.*),([0-9]+)\)$", 1)
    num = F.regexp_extract("value", r"^\((.*),([0-9]+)\)$", 2)
    return lines.select(F.col("value").alias("line"), body.alias("word"), num.cast("bigint").alias("count"))


def word_count_to_db(spark: SparkSession, folder: str, url: str | None = None, table: str = "WORD_COUNTS") -> DataFrame:
    """Word counts appended to a database table; returns the rows the run added."""
    url = url or local_database_url(spark, "words-db")
    counts = cut_lineage(word_count(spark, folder))
    write_jdbc(counts, url, table, mode="append")
    return counts


def database_bounded_read(spark: SparkSession, folder: str, low: int = 5, high: int = 11) -> DataFrame:
    """Stored word counts read back under ``low < count < high``, evaluated by the database.

    Each run stores its counts in a table of its own, so that it never reads those of another."""
    url = local_database_url(spark, "words-db")
    table = f"WORD_COUNTS_{uuid.uuid4().hex[:12].upper()}"
    write_jdbc(word_count(spark, folder), url, table, mode="append")
    df = read_jdbc(spark, url, table, where=(F.col("count") > low) & (F.col("count") < high))
    return df.select("word", F.col("count").cast("bigint"))


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and values as text with their log position, each position once."""
    return decoded(distinct_records(records(spark, folder)))


def record_time_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's append time as epoch milliseconds and as UTC text."""
    use_utc(spark)
    recs = distinct_records(records(spark, folder).select("topic", "partition", "offset", "timestamp"))
    return recs.select("topic", "partition", "offset", F.unix_millis("timestamp").alias("epoch_ms"),
                       F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("time_text"))


def order_event_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order fields from the JSON order events."""
    return event_fields(topic_lines(spark, folder, "order_events"), keep=("partition", "offset"))


def latest_order_state(spark: SparkSession, folder: str) -> DataFrame:
    """Province and price of every order by its last event, with that event's time and the number of its events.

    Each task first reduces the events of an order to the last one, so an order with very many events is no burden."""
    lines = topic_lines(spark, folder, "order_events", ("timestamp",))
    events = event_fields(lines, keep=("partition", "offset", "timestamp")).where(F.col("order_id").isNotNull())
    last = F.max(F.struct("timestamp", "partition", "offset", "province_id", "order_price")).alias("last")
    return events.groupBy("order_id").agg(last, F.count(F.lit(1)).alias("events")).select(
        "order_id", "last.province_id", "last.order_price", F.col("last.timestamp").alias("updated_at"), "events")


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed lines of the CSV order topic, each record once, with exact amounts."""
    return parse_order_csv(topic_lines(spark, folder, "orders"), keep=("partition", "offset"))


def revenue_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Exact total order amount per province from the CSV order topic."""
    return (order_lines(spark, folder).groupBy("province")
            .agg(F.sum("amount").cast("decimal(18,2)").alias("total")))


def top_two_amounts(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """The ``k`` largest order amounts, duplicates kept."""
    ranked = top_k(order_lines(spark, folder).select("amount"), [F.col("amount").desc()], k)
    return ranked.select("rank", F.col("amount").cast("decimal(18,2)").alias("amount"))


def offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """First, last and next offset per topic partition."""
    return (records(spark, folder).groupBy("topic", "partition")
            .agg(F.min("offset").alias("from_offset"), F.max("offset").alias("max_offset"))
            .withColumn("until_offset", F.col("max_offset") + 1))


def batch_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Half-open offset range per (hourly batch, topic, partition) that holds records."""
    recs = records(spark, folder).withColumn("batch_id", hours_since("timestamp", BATCH_ORIGIN))
    return (recs.groupBy("batch_id", "topic", "partition")
            .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")))


_DEDUP = "SELECT DISTINCT topic, \"partition\", \"offset\", \"timestamp\", key, value FROM topic_records"

WORD_COUNT_SQL = f"""
WITH r AS (SELECT DISTINCT \"partition\", \"offset\", value FROM topic_records WHERE topic = 'words'),
t AS (SELECT unnest(regexp_split_to_array(decode(value), '{WS_RUN}')) AS word FROM r)
SELECT word, count(*) AS count FROM t WHERE word <> '' GROUP BY word
"""

WORD_COUNT_FILES_SQL = f"SELECT '(' || word || ',' || count || ')' AS line, word, count FROM ({WORD_COUNT_SQL}) w"

WORD_COUNT_TO_DB_SQL = WORD_COUNT_SQL

DATABASE_BOUNDED_READ_SQL = f"SELECT word, count FROM ({WORD_COUNT_SQL}) w WHERE count > 5 AND count < 11"

DECODE_RECORDS_SQL = f"""
SELECT topic, \"partition\", \"offset\", \"timestamp\", decode(key) AS key, decode(value) AS value FROM ({_DEDUP}) r
"""

RECORD_TIME_TEXT_SQL = f"""
SELECT topic, \"partition\", \"offset\", epoch_us(\"timestamp\") // 1000 AS epoch_ms,
       strftime(timezone('UTC', \"timestamp\"), '%Y-%m-%d %H:%M:%S') AS time_text
FROM ({_DEDUP}) r
"""

ORDER_EVENT_FIELDS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", decode(value) AS v FROM topic_records WHERE topic = 'order_events'),
j AS (SELECT "partition", "offset", CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS v FROM r)
SELECT "partition", "offset", v->>'$.orderId' AS order_id,
       CASE WHEN regexp_matches(v->>'$.provinceId', '^[+-]?[0-9]+$') THEN TRY_CAST(v->>'$.provinceId' AS INTEGER) END AS province_id,
       TRY_CAST(v->>'$.orderPrice' AS DOUBLE) AS order_price
FROM j
"""

LATEST_ORDER_STATE_SQL = f"""
WITH t AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM topic_records WHERE topic = 'order_events')
SELECT order_id, province_id, order_price, "timestamp" AS updated_at, count(*) OVER (PARTITION BY order_id) AS events
FROM ({ORDER_EVENT_FIELDS_SQL}) o JOIN t USING ("partition", "offset") WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

_ORDER_LINES = """
WITH r AS (SELECT DISTINCT "partition", "offset", decode(value) AS v FROM topic_records WHERE topic = 'orders'),
p AS (SELECT string_split(v, ',') AS p FROM r)
SELECT TRY_CAST(p[2] AS INTEGER) AS province, CAST(p[3] AS DECIMAL(38,6)) AS amount FROM p
WHERE len(p) = 3 AND regexp_matches(p[2], '^-?[0-9]+$') AND regexp_matches(p[3], '^-?[0-9]+(\\.[0-9]+)?$')
  AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL
"""

REVENUE_BY_PROVINCE_SQL = f"""
SELECT province, CAST(sum(amount) AS DECIMAL(18,2)) AS total FROM ({_ORDER_LINES}) o GROUP BY province
"""

TOP_TWO_AMOUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY amount DESC) AS INTEGER) AS rank, CAST(amount AS DECIMAL(18,2)) AS amount
FROM ({_ORDER_LINES}) o QUALIFY rank <= 2
"""

OFFSET_SUMMARY_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") AS max_offset, max("offset") + 1 AS until_offset
FROM topic_records GROUP BY topic, "partition"
"""

BATCH_OFFSET_RANGES_SQL = """
SELECT CAST(floor((epoch_us("timestamp") - epoch_us(TIMESTAMPTZ '2026-03-01 00:00:00+00')) / 3600000000) AS BIGINT) AS batch_id,
       topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset
FROM topic_records GROUP BY 1, topic, "partition"
"""

"""Streaming jobs over message records and JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larkspur.functions.text import decode_text, tokens
from larkspur.operators.aggregates import category_ranking, device_stats, word_count
from larkspur.operators.parsing import order_event_fields, parse_order_csv
from larkspur.operators.ranking import rank_rows, top_n_per_group
from larkspur.operators.windows import window_counts
from larkspur.sinks.jdbc import merge_jdbc
from larkspur.sinks.text import write_batch_folders
from larkspur.sources.messages import POSITION


def unique_records(records: DataFrame, name: str | None = None) -> DataFrame:
    """Records of one topic (or all), each position once, however late it arrives.

    All seen positions stay in the state store, about 50 bytes each. That is meant for replays of
    landed dumps; positions of a live topic are unique already, so pass ``dedup=False`` to its jobs.
    """
    if name is not None:
        records = records.where(F.col("topic") == name)
    return records.dropDuplicates(POSITION)


def lines_of(records: DataFrame, name: str, dedup: bool = True) -> DataFrame:
    """Decoded lines of one topic with their record time: ``timestamp, value``.

    Pass ``dedup=False`` for a stream whose positions are already unique (a live topic, or the
    output of ``deduplicate``); then the stream carries no watermark yet and an event-time
    watermark can be declared downstream.
    """
    recs = unique_records(records, name) if dedup else records.where(F.col("topic") == name)
    return recs.select("timestamp", "topic", "partition", "offset", decode_text("value").alias("value"))


def deduplicate(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each record position once to a Parquet folder (a clean copy of the log that
    downstream streams read with ``dedup=False``)."""
    return _start(unique_records(records), checkpoint, "append", sink="parquet", path=out, trigger=trigger)


def _start(df: DataFrame, checkpoint: str, mode: str, batch_fn=None, trigger: dict | None = None,
           sink: str | None = None, path: str | None = None, name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if name:
        writer = writer.queryName(name)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    elif sink:
        writer = writer.format(sink)
        if path:
            writer = writer.option("path", path)
    return writer.start()


def snapshot_writer(out: str):
    """A batch function that replaces ``out`` with the batch (full result tables)."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)
    return write


def batch_word_count(records: DataFrame, out: str, checkpoint: str, batch_of=None,
                     trigger: dict | None = None, dedup: bool = True) -> StreamingQuery:
    """Word counts within each micro-batch, no state across batches.

    Each non-empty batch writes ``word, count`` under ``out/batch_id=<id>/part=<micro-batch>/``,
    replacing only its own folders on retry; ``read_word_counts`` adds up the parts. ``batch_of`` maps a record to its batch id
    (for a replay whose batches follow record time); by default the micro-batch id is used.
    """
    lines = lines_of(records, "words", dedup)
    if batch_of is not None:
        lines = lines.withColumn("batch_id", batch_of(F.col("timestamp")))

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = batch if batch_of is not None else batch.withColumn("batch_id", F.lit(epoch_id).cast("bigint"))
        words = rows.select("batch_id", F.explode(tokens("value")).alias("word"))
        counts = words.groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("count"))
        write_batch_folders(counts.withColumn("part", F.lit(epoch_id)), out, "batch_id", "part")

    return _start(lines, checkpoint, "append", write, trigger)


def read_word_counts(spark: SparkSession, out: str) -> DataFrame:
    """``batch_id, word, count`` of all batches, also where several micro-batches shared one."""
    return spark.read.parquet(out).groupBy("batch_id", "word").agg(F.sum("count").alias("count"))


def read_offset_ranges(spark: SparkSession, out: str) -> DataFrame:
    """The offset range of each batch and topic partition over all its micro-batches."""
    return spark.read.parquet(out).groupBy("batch_id", "topic", "partition").agg(
        F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"))


def running_word_count(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                       dedup: bool = True) -> StreamingQuery:
    """Cumulative word counts; after every batch the full table replaces ``out``."""
    counts = word_count(lines_of(records, "words", dedup))
    return _start(counts, checkpoint, "complete", snapshot_writer(out), trigger)


def running_revenue(records: DataFrame, out: str, checkpoint: str,
                    trigger: dict | None = None, dedup: bool = True) -> StreamingQuery:
    """Running exact revenue per province of the CSV order topic; malformed lines are dropped.

    Restarting with the same checkpoint resumes from the stored offsets and state, so no
    record is lost or counted twice.
    """
    orders = parse_order_csv(lines_of(records, "orders", dedup))
    totals = orders.groupBy("province").agg(F.sum("amount").cast("decimal(18,2)").alias("total"))
    return _start(totals, checkpoint, "complete", snapshot_writer(out), trigger or {"processingTime": "5 seconds"})


def timed_words(records: DataFrame, dedup: bool = True) -> DataFrame:
    """``time,word word...`` lines of the timed-words topic to ``event_time, word`` rows; lines
    without a comma or with an invalid time are dropped."""
    lines = lines_of(records, "timed_words", dedup)
    return timed_word_rows(lines)


def timed_word_rows(lines: DataFrame) -> DataFrame:
    """Split ``time,words`` at the first comma; one row per word with its event time."""
    has_comma = F.instr("value", ",") > 0
    left = F.substring_index("value", ",", 1)
    well_formed = left.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    right = F.expr("substring(value, instr(value, ',') + 1)")
    event_time = F.when(well_formed, F.try_to_timestamp(left, F.lit("yyyy-MM-dd HH:mm:ss")))
    rows = lines.where(has_comma).select(event_time.alias("event_time"), right.alias("words"), *[
        c for c in lines.columns if c in ("timestamp", "batch_id")])
    return (rows.where(F.col("event_time").isNotNull())
            .select(*[c for c in rows.columns if c in ("timestamp", "batch_id")], "event_time",
                    F.explode(tokens("words")).alias("word")))


def window_word_count(words: DataFrame, time_col: str, size: str, slide: str | None, out: str, checkpoint: str,
                      watermark: str | None = None, trigger: dict | None = None,
                      mode: str = "complete") -> StreamingQuery:
    """Counts per (window, word).

    ``mode="complete"`` rewrites the whole table after every batch; it keeps every window in
    state, so a declared watermark changes nothing (the full result of a finite replay).
    ``mode="append"`` needs a ``watermark``: a window is written once, when the watermark
    passes its end, and then leaves the state, so state stays bounded on an endless stream.
    """
    if mode == "append" and not watermark:
        raise ValueError("append mode needs a watermark to know when a window is final")
    if watermark:
        words = words.withWatermark(time_col, watermark)
    counts = window_counts(words, time_col, size, slide)
    if mode == "append":
        return _start(counts, checkpoint, "append", sink="parquet", path=out, trigger=trigger)
    return _start(counts, checkpoint, "complete", snapshot_writer(out), trigger)


def revenue_windows(records: DataFrame, out: str, checkpoint: str, size: str = "1 hour", delay: str = "10 seconds",
                    trigger: dict | None = None) -> StreamingQuery:
    """Exact revenue per province and window of record time, each window appended to ``out`` once it is closed.

    A window closes when its end is at least ``delay`` before the latest well-formed order. Then both its totals and
    the positions seen in it leave the state, so the state never outgrows the open windows. Orders that come later
    still are dropped; ``dropped_rows`` counts them.
    """
    lines = records.where(F.col("topic") == "orders").select(*POSITION, "timestamp", decode_text("value").alias("value"))
    orders = parse_order_csv(lines, keep=(*POSITION, "timestamp")).withWatermark("timestamp", delay)
    once = orders.dropDuplicatesWithinWatermark(POSITION)
    totals = once.groupBy(F.window("timestamp", size).alias("w"), "province").agg(F.sum("amount").cast("decimal(18,2)").alias("total"))
    rows = totals.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "province", "total")
    return _start(rows, checkpoint, "append", sink="parquet", path=out, trigger=trigger)


def _leaders(counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` most frequent words of each window, ties by word."""
    best = top_n_per_group(counts, ["window_start", "window_end"], [F.col("count").desc(), F.col("word")], n)
    return best.select("window_start", "window_end", "rank", "word", "count")


def _words_by_arrival(records: DataFrame, delay: str) -> DataFrame:
    lines = records.where(F.col("topic") == "words").withWatermark("timestamp", delay)
    once = lines.dropDuplicatesWithinWatermark(POSITION)
    return once.select("timestamp", F.explode(tokens(decode_text("value"))).alias("word"))


def top_word_feed(records: DataFrame, out: str, checkpoint: str, size: str = "4 seconds", slide: str = "2 seconds", n: int = 1,
                  delay: str = "10 seconds", trigger: dict | None = None) -> StreamingQuery:
    """The ``n`` most frequent words of each window of record time, published once it is closed.

    All counts of a window come out in the batch that closes it, so ranking that batch ranks whole windows. Each batch
    writes a folder of its own and replaces it when repeated: no window is lost or published twice.
    """
    counts = window_counts(_words_by_arrival(records, delay), "timestamp", size, slide)

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_batch_folders(_leaders(batch, n).withColumn("batch_id", F.lit(epoch_id).cast("bigint")), out)
    return _start(counts, checkpoint, "append", write, trigger)


def window_leaders(words: DataFrame, time_col: str, out: str, checkpoint: str, size: str = "4 seconds", slide: str = "2 seconds",
                   n: int = 1, trigger: dict | None = None) -> StreamingQuery:
    """The ``n`` most frequent words so far of every window, open ones too; ``latest_leaders`` reads them.

    Counts only grow. A window's new leaders are therefore among its old leaders and the words that the batch brought, and
    only windows that changed are ranked again.
    """
    spark = words.sparkSession
    counts = window_counts(words, time_col, size, slide)
    # Creates the folder, so that the first batch finds no earlier leaders instead of no folder.
    none = spark.createDataFrame([], f"{LEADERS}, batch_id bigint")
    none.write.mode("append").partitionBy("batch_id").parquet(out)

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()  # read by three steps
        try:
            before = latest_leaders(spark, out, epoch_id).drop("rank")
            changed = before.join(batch.select("window_start").distinct(), "window_start", "left_semi")
            known = changed.join(batch, ["window_start", "word"], "left_anti").select(*batch.columns)
            write_batch_folders(_leaders(batch.unionByName(known), n).withColumn("batch_id", F.lit(epoch_id).cast("bigint")), out)
        finally:
            batch.unpersist()
    return _start(counts, checkpoint, "update", write, trigger)


LEADERS = "window_start timestamp, window_end timestamp, rank int, word string, count bigint"


def latest_leaders(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The newest leaders of each window, of batches ``before`` the given one if any."""
    rows = spark.read.schema(f"{LEADERS}, batch_id bigint").parquet(out)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    last = F.max("batch_id").over(Window.partitionBy("window_start"))
    return rows.withColumn("_last", last).where(F.col("batch_id") == F.col("_last")).drop("_last", "batch_id")


def late_data_count(words: DataFrame, time_col: str, size: str, delay: str, out: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Tumbling counts in update mode under a watermark: rows later than the watermark are
    dropped and windows behind it leave the state. Each batch writes its changed windows to
    ``out/batch_id=<id>/``; ``latest_rows`` folds them into the current table. The number of
    dropped rows is in the query progress (``numRowsDroppedByWatermark``)."""
    counts = window_counts(words.withWatermark(time_col, delay), time_col, size, None)

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_batch_folders(batch.withColumn("batch_id", F.lit(epoch_id).cast("bigint")), out, "batch_id")

    # With several stateful operators allowed (Spark's default), late rows are filtered
    # against the watermark of the batch before, so a row is dropped one batch later than
    # the rule above says. The query has one stateful operator; it starts in Spark's
    # single-watermark mode, where the watermark in force is the one after the last batch.
    spark = words.sparkSession
    key = "spark.sql.streaming.statefulOperator.allowMultiple"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        return _start(counts, checkpoint, "update", write, trigger)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def latest_rows(spark: SparkSession, folder: str, key: list[str]) -> DataFrame:
    """The newest row per key across the batch folders written by an update-mode job."""
    rows = spark.read.parquet(folder)
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", "batch_id")


def dropped_rows(query: StreamingQuery) -> int:
    """Rows dropped as late over all recorded progress of a query."""
    total = 0
    for p in query.recentProgress:
        for op in p.get("stateOperators", []):
            total += int(op.get("numRowsDroppedByWatermark", 0))
    return total


def stream_device_stats(readings: DataFrame, out: str, checkpoint: str, min_signal: int = 10,
                        trigger: dict | None = None) -> StreamingQuery:
    """Device statistics over a JSON file stream read under a declared schema; the full table
    replaces ``out`` after each batch and equals the batch answer at the end."""
    return _start(device_stats(readings, min_signal), checkpoint, "complete", snapshot_writer(out), trigger)


def stream_hobby_ranking(members: DataFrame, out: str, checkpoint: str, max_age: int = 25,
                         trigger: dict | None = None) -> StreamingQuery:
    """Hobby ranking over a JSON file stream; after each batch the full, ranked table replaces
    ``out``."""
    counts = category_ranking(members, max_age)

    def write(batch: DataFrame, epoch_id: int) -> None:
        ranked = rank_rows(batch, [F.col("count").desc(), F.col("hobby").asc_nulls_last()])
        ranked.select("rank", "hobby", "count").write.mode("overwrite").parquet(out)

    return _start(counts, checkpoint, "complete", write, trigger)


def routed_orders(records: DataFrame, dedup: bool = True) -> DataFrame:
    """Order events with province below 10 and price at least 50, as keyed messages."""
    events = order_event_fields(lines_of(records, "order_events", dedup), keep=("partition", "offset"))
    kept = events.where((F.col("province_id") < 10) & (F.col("order_price") >= 50))
    value = F.to_json(F.struct(F.col("province_id").alias("provinceId"), F.col("order_price").alias("orderPrice")))
    return kept.select("partition", "offset", F.col("order_id").alias("key"), value.alias("value"))


def route_orders(records: DataFrame, checkpoint: str, topic: str | None = None, servers: str | None = None,
                 path: str | None = None, trigger: dict | None = None, dedup: bool = True) -> StreamingQuery:
    """Publish routed orders: to a Kafka topic when ``servers`` is given, else append them to a
    Parquet folder. A restart from the checkpoint loses nothing. The folder holds each order
    once; the topic may get some orders twice, so its consumers should go by the key."""
    routed = routed_orders(records, dedup)
    if servers:
        writer = (routed.select("key", "value").writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("topic", topic).option("checkpointLocation", checkpoint)
                  .trigger(**(trigger or {"availableNow": True})))
        return writer.start()
    return _start(routed, checkpoint, "append", sink="parquet", path=path, trigger=trigger)


def offset_ranges(batch: DataFrame, batch_id_col=None) -> DataFrame:
    """Half-open offset range per topic partition (and batch id) of a batch of records."""
    keys = ([batch_id_col.alias("batch_id")] if batch_id_col is not None else []) + ["topic", "partition"]
    return batch.groupBy(*keys).agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"))


def batch_offset_ranges(records: DataFrame, out: str, checkpoint: str, batch_of=None,
                        trigger: dict | None = None) -> StreamingQuery:
    """The offset ranges each non-empty micro-batch consumed, written per batch folder."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        bid = batch_of(F.col("timestamp")) if batch_of is not None else F.lit(epoch_id).cast("bigint")
        write_batch_folders(offset_ranges(batch, bid).withColumn("part", F.lit(epoch_id)), out, "batch_id", "part")
    return _start(records, checkpoint, "append", write, trigger)


def commit_offsets(records: DataFrame, url: str, ledger: str, group_id: str, checkpoint: str,
                   output=None, trigger: dict | None = None, properties: dict | None = None) -> StreamingQuery:
    """After each non-empty batch's output is written, upsert the ledger row of every
    (topic, partition, group) in the batch with the next offset to read. Output first, then
    the commit: a crash in between replays the batch (at least once), and replaying a batch
    writes the same ledger values again."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()  # read twice: by the output and by the offset ranges
        try:
            if output is not None:
                output(batch, epoch_id)
            ranges = offset_ranges(batch).select("topic", "partition", F.lit(group_id).alias("group_id"),
                                                 F.col("until_offset").alias("next_offset"))
            if ranges.take(1):
                merge_jdbc(ranges, url, ledger, ["topic", "partition", "group_id"], properties)
        finally:
            batch.unpersist()
    return _start(records, checkpoint, "append", write, trigger)


def upsert_running_counts(records: DataFrame, url: str, table: str, checkpoint: str,
                          trigger: dict | None = None, dedup: bool = True, properties: dict | None = None) -> StreamingQuery:
    """Keep a database table equal to the running word counts: each batch's changed words are
    merged by key (insert new, replace existing), so replays leave the table unchanged."""
    counts = word_count(lines_of(records, "words", dedup))

    def write(batch: DataFrame, epoch_id: int) -> None:
        merge_jdbc(batch, url, table, ["word"], properties)
    return _start(counts, checkpoint, "update", write, trigger)


def write_batches(stream: DataFrame, fn, checkpoint: str, skip_empty: bool = True, mode: str = "append",
                  trigger: dict | None = None) -> StreamingQuery:
    """Hand every micro-batch and its id to ``fn(batch, batch_id)``; empty batches are skipped
    unless ``skip_empty`` is false. ``fn`` must be idempotent per batch id, because a batch is
    replayed after a failure (``sinks.text.write_batch_folders`` is)."""
    def call(batch: DataFrame, epoch_id: int) -> None:
        if skip_empty and not batch.take(1):
            return
        fn(batch, epoch_id)
    return _start(stream, checkpoint, mode, call, trigger)

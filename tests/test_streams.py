"""Streaming jobs on small landed record files: restarts, per-batch output, ledgers."""

import datetime as dt
import os
import time
from decimal import Decimal

from pyspark.sql import functions as F

from larkspur.sources.messages import RECORD_SCHEMA, stream_record_files
from larkspur.streaming import jobs

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def land(spark, folder, name, rows, at):
    """Write one Parquet file of records with modification time ``at``; a file stream reads
    files in that order."""
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(path + ".dir")
    part = [f for f in os.listdir(path + ".dir") if f.startswith("part-")][0]
    os.link(os.path.join(path + ".dir", part), path + ".parquet")
    os.utime(path + ".parquet", (at, at))


def order(offset, text, minutes, partition=0):
    # made-up order records for the test
    return (None, text.encode(), "orders", partition, offset, T0 + dt.timedelta(minutes=minutes), 0)


def test_revenue_restart_equals_one_run(spark, tmp_path):
    src = str(tmp_path / "src")
    os.makedirs(src)
    base = time.time() - 100
    first = [order(0, "o1,7,10.005", 1), order(1, "o2,7,5", 2), order(1, "o2,7,5", 2), order(2, "bad,x,1", 3)]
    second = [order(3, "o3,8,1.10", 70), order(4, "o1,7,10.005", 71), order(5, "o4,7, 2", 72)]
    land(spark, src, "a", first, base)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q = jobs.running_revenue(stream_record_files(spark, src), out, ckpt, {"availableNow": True})
    q.awaitTermination()
    assert {r.province: r.total for r in spark.read.parquet(out).collect()} == {7: Decimal("15.01")}
    land(spark, src, "b", second, base + 10)
    q = jobs.running_revenue(stream_record_files(spark, src), out, ckpt, {"availableNow": True})
    q.awaitTermination()
    # the copy of offset 1 counts once, the padded amount is dropped, sums are exact
    assert {r.province: r.total for r in spark.read.parquet(out).collect()} == {7: Decimal("25.01"), 8: Decimal("1.10")}


def test_batch_word_count_per_batch_folders(spark, tmp_path):
    src = str(tmp_path / "src")
    os.makedirs(src)
    base = time.time() - 100
    words = lambda off, text, minutes: (None, text.encode(), "words", 0, off, T0 + dt.timedelta(minutes=minutes), 0)
    land(spark, src, "a", [words(0, "a b a", 1), words(0, "a b a", 1)], base)
    land(spark, src, "b", [words(1, " B\ta ", 61), words(2, "", 62)], base + 10)
    out = str(tmp_path / "out")
    q = jobs.batch_word_count(stream_record_files(spark, src), out, str(tmp_path / "ck"),
                              lambda ts: F.floor((F.unix_seconds(ts) - int(T0.timestamp())) / 3600).cast("bigint"))
    q.awaitTermination()
    got = sorted((r.batch_id, r.word, r["count"]) for r in jobs.read_word_counts(spark, out).collect())
    assert got == [(0, "a", 2), (0, "b", 1), (1, "B", 1), (1, "a", 1)]


def test_a_small_batch_folder_gets_one_file(spark, tmp_path):
    src, out = str(tmp_path / "src"), tmp_path / "out"
    os.makedirs(src)
    text = " ".join(f"word{number}" for number in range(50)).encode()
    land(spark, src, "a", [(None, text, "words", 0, hour, T0 + dt.timedelta(hours=hour), 0) for hour in range(3)], time.time() - 100)
    hour = lambda ts: F.floor((F.unix_seconds(ts) - int(T0.timestamp())) / 3600).cast("bigint")
    jobs.batch_word_count(stream_record_files(spark, src), str(out), str(tmp_path / "ck"), hour).awaitTermination()
    assert [len(list(out.glob(f"batch_id={number}/part=0/*.parquet"))) for number in range(3)] == [1, 1, 1]
    assert jobs.read_word_counts(spark, str(out)).count() == 150


def test_late_partition_and_split_hour_keep_every_word(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    os.makedirs(src)
    base = time.time() - 100
    words = lambda part, off, text, minutes: (None, text.encode(), "words", part, off, T0 + dt.timedelta(minutes=minutes), 0)
    land(spark, src, "a", [words(0, 0, "a b", 601)], base)
    land(spark, src, "b", [words(0, 1, "a", 620), words(1, 0, "late", 1)], base + 10)
    land(spark, src, "c", [words(1, 1, "late", 2), words(0, 0, "a b", 601)], base + 20)
    hour = lambda ts: F.floor((F.unix_seconds(ts) - int(T0.timestamp())) / 3600).cast("bigint")
    jobs.batch_word_count(stream_record_files(spark, src), out, str(tmp_path / "ck"), hour).awaitTermination()
    assert sorted(map(tuple, jobs.read_word_counts(spark, out).collect())) == [(0, "late", 2), (10, "a", 2), (10, "b", 1)]
    total = str(tmp_path / "total")
    jobs.running_word_count(stream_record_files(spark, src), total, str(tmp_path / "ck2")).awaitTermination()
    assert sorted(map(tuple, spark.read.parquet(total).collect())) == [("a", 2), ("b", 1), ("late", 2)]


def event(offset, text, partition=0):
    # made-up order events for the test
    return (b"k", text.encode(), "order_events", partition, offset, T0 + dt.timedelta(minutes=offset), 0)


def test_route_orders_boundaries(spark, tmp_path):
    import json
    src = str(tmp_path / "src")
    os.makedirs(src)
    rows = [event(0, '{"orderId":"a","provinceId":9,"orderPrice":50}'),
            event(1, '{"orderId":"b","provinceId":10,"orderPrice":99.5}'),
            event(2, '{"orderId":"c","provinceId":"3","orderPrice":49.99}'),
            event(3, '{"orderId":"d","provinceId":"3","orderPrice":1e3}'),
            event(4, '{"orderId":"e","provinceId":null,"orderPrice":70}'),
            event(5, '{"orderId":"f","provinceId":1,"orderPr'),
            event(0, '{"orderId":"a","provinceId":9,"orderPrice":50}')]
    land(spark, src, "a", rows, time.time() - 50)
    out = str(tmp_path / "out")
    q = jobs.route_orders(stream_record_files(spark, src), str(tmp_path / "ck"), path=out)
    q.awaitTermination()
    got = sorted((r.offset, r.key, json.loads(r.value)) for r in spark.read.parquet(out).collect())
    assert got == [(0, "a", {"provinceId": 9, "orderPrice": 50.0}), (3, "d", {"provinceId": 3, "orderPrice": 1000.0})]


def line(offset, text, seconds):
    # made-up lines of words for the test
    return (None, text.encode(), "words", 0, offset, T0 + dt.timedelta(seconds=seconds), 0)


def consume(spark, tmp_path, batches, job):
    """Land one file after another and restart the job for each; returns the queries."""
    src = str(tmp_path / "src")
    os.makedirs(src)
    done = []
    for number, rows in enumerate(batches):
        land(spark, src, str(number), rows, time.time() - 100 + number)
        done.append(job(stream_record_files(spark, src, None)))
        done[-1].awaitTermination()
    return done


def test_closed_revenue_windows_appear_once(spark, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    batches = [[order(0, "o1,7,10.005", 1), order(0, "o1,7,10.005", 1), order(1, "o2,7,5", 59), order(2, "bad,x,1", 190)],
               [order(3, "o3,8,1.10", 60), order(4, "o3,7,2.00", 65)],
               [order(5, "o4,9,1", 30), order(6, "o5,9,1", 180)]]
    sizes = []

    def job(stream):
        if os.path.exists(out):
            sizes.append(spark.read.parquet(out).count())
        return jobs.revenue_windows(stream, out, ckpt)

    queries = consume(spark, tmp_path, batches, job)
    rows = {(row.window_start.hour, row.province): row.total for row in spark.read.parquet(out).collect()}
    # The malformed line of minute 190 closes nothing, the order of minute 30 comes after its hour was closed.
    assert rows == {(0, 7): Decimal("15.01"), (1, 7): Decimal("2.00"), (1, 8): Decimal("1.10")}
    assert sizes == [0, 1] and spark.read.parquet(out).count() == 3
    assert [jobs.dropped_rows(query) for query in queries][:2] == [0, 0] and jobs.dropped_rows(queries[2]) >= 1


def test_leaders_of_closed_and_of_all_windows(spark, tmp_path):
    batches = [[line(0, "b a b", 0), line(0, "b a b", 0), line(1, "a", 3)], [line(2, "c c", 4), line(3, "a a c", 5)],
               [line(4, "z", 60), line(5, " ", 100)]]
    feed, all_out = str(tmp_path / "feed"), str(tmp_path / "all")
    published = []

    def closed(stream):
        if os.path.exists(feed):
            published.append(spark.read.schema(jobs.LEADERS).parquet(feed).count())
        return jobs.top_word_feed(stream, feed, str(tmp_path / "ck1"), n=2)

    consume(spark, tmp_path, batches, closed)
    seconds = lambda row: int((row.window_start.replace(tzinfo=dt.timezone.utc) - T0).total_seconds())
    found = sorted((seconds(row), row["rank"], row.word, row["count"]) for row in spark.read.parquet(feed).collect())
    early = [(-2, 1, "b", 2), (-2, 2, "a", 1), (0, 1, "a", 2), (0, 2, "b", 2), (2, 1, "a", 3), (2, 2, "c", 3), (4, 1, "c", 3), (4, 2, "a", 2)]
    assert found == [*early, (58, 1, "z", 1), (60, 1, "z", 1)]

    def every(stream):
        words = jobs.lines_of(stream, "words").select("timestamp", F.explode(F.split("value", " ")).alias("word")).where("word <> ''")
        return jobs.window_leaders(words, "timestamp", all_out, str(tmp_path / "ck2"), n=2)

    (tmp_path / "again").mkdir()
    consume(spark, tmp_path / "again", batches, every)
    assert sorted((seconds(row), row["rank"], row.word, row["count"]) for row in jobs.latest_leaders(spark, all_out).collect()) == found

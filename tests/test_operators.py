"""Operators on small hand-built rows, checked against plain-Python versions of the rules."""

import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from larkspur.functions.text import java_split, strip_ws, tokens
from larkspur.ml.features import hashed_counts, ml_tokens, term_counts
from larkspur.operators.joins import range_join, range_lookup
from larkspur.operators.parsing import parse_json_lines, parse_ratings
from larkspur.operators.windows import late_window_counts
from larkspur.plans.devices import DEVICE_SCHEMA
from larkspur.sources.cells import flatten_cells


def py_ip(s):
    parts = s.split(".")
    if len(parts) != 4 or not all(p and p.isascii() and p.isdigit() for p in parts):
        return None
    v = [int(p) for p in parts]
    if any(x > 255 for x in v):
        return None
    return v[0] * 16777216 + v[1] * 65536 + v[2] * 256 + v[3]


def test_java_split_drops_trailing_empties(spark):
    df = spark.createDataFrame([("a||b||",), ("",), ("|a",)], "v string")
    got = [r[0] for r in df.select(java_split("v", "|")).collect()]
    assert got == [["a", "", "b"], [""], ["", "a"]]


def test_strip_ws(spark):
    df = spark.createDataFrame([(" \t a b \t",)], "v string")
    assert df.select(strip_ws("v")).first()[0] == "a b"


def test_range_join_equals_nested_loop(spark):
    rng = random.Random(5)
    ranges = []
    for i in range(200):
        lo = rng.randrange(0, 1 << 24)
        hi = lo + rng.randrange(-1000, 300000)
        ranges.append((i, lo, hi, f"x{i % 7}", f"y{i % 5}"))
    points = [(j, rng.randrange(0, 1 << 24)) for j in range(2000)] + [(9999, ranges[0][1]), (9998, ranges[1][2])]
    r = spark.createDataFrame(ranges, "range_no long, start_ip long, end_ip long, longitude string, latitude string")
    p = spark.createDataFrame(points, "line_no long, ip_num long")
    got = sorted((x.line_no, x.range_no) for x in range_join(p, r, "ip_num", "start_ip", "end_ip", 1 << 16).collect())
    want = sorted((j, i) for j, v in points for (i, lo, hi, _, _) in ranges if lo <= v <= hi)
    assert got == want
    best = range_lookup(p, r, "ip_num", "start_ip", "end_ip", ["longitude"],
                        [-F.col("start_ip"), F.col("range_no")], 1 << 16).collect()
    expect = {}
    for j, v in points:
        hits = [(-lo, i, lon) for (i, lo, hi, lon, _) in ranges if lo <= v <= hi]
        if hits:
            expect[j] = min(hits)[2]
    assert {x.line_no: x.longitude for x in best} == expect


def test_range_join_is_an_equi_join(spark):
    r = spark.createDataFrame([(1, 10, 20)], "range_no long, start_ip long, end_ip long")
    p = spark.createDataFrame([(1, 15)], "line_no long, ip_num long")
    plan = range_join(p, r, "ip_num", "start_ip", "end_ip")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "HashJoin" in plan


def test_json_lines_keep_only_whole_objects(spark):
    # made-up device readings for the test
    rows = ['{"device":"a","deviceType":"cam","signal":54}', '{"deviceType":"cam","signal":"54"}',
            '{"deviceType":"cam","signal":5', '', '[1]', '{"deviceType":null,"signal":20,"fw":"x"}']
    df = spark.createDataFrame(list(enumerate(rows)), "line_no long, value string")
    got = [(r.deviceType, r.signal) for r in parse_json_lines(df, DEVICE_SCHEMA).orderBy("line_no").collect()]
    assert got == [("cam", 54), ("cam", None), (None, 20)]


def test_cells_decode_like_python(spark):
    # made-up cell values for the test, some deliberately not valid UTF-8
    raw = [b"ok", b"\xff\xfe", "hé".encode(), b"a\xe2\x82"]
    cells = [[(b"info", b"q", v, 1) for v in raw] + [(b"stat", b"n", None, 2)], []]
    df = spark.createDataFrame([(b"k1", cells[0]), (b"k2", cells[1])],
                               "row_key binary, cells array<struct<family:binary,qualifier:binary,value:binary,ts:bigint>>")
    got = [r.value for r in flatten_cells(df).collect()]
    assert got == [v.decode("utf-8", "replace") for v in raw] + [None]


def murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    # Spark hashes the tail bytes one at a time, each as a full block
    for b in data[n:]:
        k = b - 256 if b > 127 else b
        k &= 0xFFFFFFFF
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashed_counts_and_ml_tokens(spark):
    lines = ["A b  a", "", "   ", "  lead", "ümlaut X", None]
    df = spark.createDataFrame([(s,) for s in lines], "v string").select(ml_tokens("v").alias("t"))
    toks = [r.t for r in df.collect()]
    assert toks == [["a", "b", "", "a"], [""], [], ["", "", "lead"], ["ümlaut", "x"], None]
    n = 16
    got = df.select(hashed_counts(F.col("t"), n).alias("m")).collect()
    for t, row in zip(toks[:5], got):
        want = {}
        for term in t:
            b = murmur3_32(term.encode("utf-8")) % n
            want[b] = want.get(b, 0.0) + 1.0
        assert dict(row.m) == want
    terms = df.select(term_counts(F.col("t")).alias("m")).first().m
    assert dict(terms) == {"a": 2, "b": 1}


def test_tokens_drop_empty(spark):
    df = spark.createDataFrame([(" a\tb  ",)], "v string")
    assert df.select(tokens("v")).first()[0] == ["a", "b"]


def test_late_window_counts_match_a_watermarked_stream(spark, tmp_path):
    """The batch audit and Spark's own watermark agree on planted late rows."""
    import os
    import time
    from larkspur.streaming.jobs import dropped_rows, late_data_count, latest_rows
    batches = [
        [("2026-03-01 00:00:01", "a"), ("2026-03-01 00:00:03", "b")],
        [("2026-03-01 00:00:40", "a"), ("2026-03-01 00:00:02", "a")],
        [("2026-03-01 00:00:04", "late"), ("2026-03-01 00:00:41", "b"), ("2026-03-01 00:00:33", "c")],
    ]
    src = tmp_path / "src"
    src.mkdir()
    base = time.time() - 100
    for i, rows in enumerate(batches):
        f = src / f"b{i}.csv"
        f.write_text("".join(f"{t},{w}\n" for t, w in rows))
        os.utime(f, (base + i, base + i))
    stream = (spark.readStream.schema("t string, word string").option("maxFilesPerTrigger", 1).csv(str(src))
              .select(F.to_timestamp("t").alias("event_time"), "word"))
    out = str(tmp_path / "out")
    q = late_data_count(stream, "event_time", "5 seconds", "10 seconds", out, str(tmp_path / "ckpt"))
    q.awaitTermination()
    streamed = sorted((r.window_start.isoformat(), r.word, r["count"]) for r in latest_rows(spark, out, ["window_start", "word"]).collect())
    flat = [(i, t, w) for i, rows in enumerate(batches) for t, w in rows]
    events = spark.createDataFrame(flat, "batch_id long, t string, word string").select(
        "batch_id", F.to_timestamp("t").alias("event_time"), "word")
    counts, late = late_window_counts(events, "batch_id", "event_time", "5 seconds", "10 seconds")
    audited = sorted((r.window_start.isoformat(), r.word, r["count"]) for r in counts.collect())
    assert streamed == audited
    assert late.count() == 1 and dropped_rows(q) == 1


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="ab \t\nKé", max_size=12), min_size=1, max_size=20))
def test_tokens_match_python_split(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "v string")
    got = [r[0] for r in df.select(tokens("v")).collect()]
    assert got == [s.split() for s in lines]


def test_hours_since_ignores_the_session_zone(spark):
    from larkspur.functions.time import hours_since
    df = spark.createDataFrame([(1772330400,)], "s long").select(F.timestamp_seconds("s").alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        shanghai = df.select(hours_since("ts", "2026-03-01 00:00:00")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shanghai == df.select(hours_since("ts", "2026-03-01 00:00:00")).first()[0] == 2


def test_cells_flatten_job_matches_python(spark, sf001, odd):
    import os
    import pyarrow.parquet as pq
    from larkspur.plans.cells import cells_flatten
    for folder in (sf001, odd):
        table = pq.read_table(os.path.join(folder, "cell_rows.parquet")).to_pylist()
        dec = lambda b: None if b is None else bytes(b).decode("utf-8", "replace")
        want = sorted(((dec(r["row_key"]), dec(c["family"]), dec(c["qualifier"]), dec(c["value"]), c["ts"])
                       for r in table for c in (r["cells"] or [])), key=repr)
        got = sorted((tuple(r) for r in cells_flatten(spark, folder).collect()), key=repr)
        assert got == want

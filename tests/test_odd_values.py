"""Values that once stopped a job: over-long addresses, ranges and ratings."""

import random

import pytest
from pyspark.sql import functions as F

from larkspur.functions.json import is_json_object
from larkspur.operators.joins import range_join, range_lookup
from larkspur.operators.parsing import (access_time, order_event_fields, parse_access_log, parse_hits, parse_ip_ranges, parse_ratings,
                                        parse_vectors, parse_visits, reject_json_lines)
from larkspur.operators.windows import peaks, sessions
from larkspur.plans import visits
from larkspur.sources.files import read_exact_csv, write_exact_csv


def test_range_with_a_huge_end(spark):
    points = spark.createDataFrame([(5,), (4294967295,)], "v long")
    ranges = spark.createDataFrame([(3, 10 ** 17), (-9, 4)], "lo long, hi long")
    assert range_join(points, ranges, "v", "lo", "hi").where(F.col("lo") == 3).count() == 2


def test_ranges_of_every_length_keep_their_matches(spark):
    draw = random.Random(8)
    reach = [10 ** power for power in range(1, 18)]
    points = [draw.choice([-1, 1]) * draw.randrange(draw.choice(reach)) for _ in range(300)]
    starts = [draw.choice([-1, 1]) * draw.randrange(draw.choice(reach)) for _ in range(80)]
    ranges = [(low, low + draw.randrange(draw.choice(reach))) for low in starts] + [(7, 7), (9, 3), (None, 5), (-2 ** 62, 2 ** 62)]
    joined = range_join(spark.createDataFrame([(n,) for n in points], "v long"), spark.createDataFrame(ranges, "lo long, hi long"), "v", "lo", "hi")
    expected = [(point, *bounds) for point in points for bounds in ranges if bounds[0] is not None and bounds[0] <= point <= bounds[1]]
    assert sorted(map(tuple, joined.collect())) == sorted(expected)


def test_lookup_beyond_address_numbers(spark):
    points = spark.createDataFrame([(-5,), (6_000_000_000,), (9_000_000_000,)], "v long")
    ranges = spark.createDataFrame([(-10, 0, "low"), (5_999_000_000, 6_000_000_000, "high")], "lo long, hi long, name string")
    found = range_lookup(points, ranges, "v", "lo", "hi", ["name"], ["lo"])
    assert sorted(map(tuple, found.collect())) == [(-5, "low"), (6_000_000_000, "high")]


#: Text made up for the tests: one complete object in standard JSON, and everything that only looks like one.
OBJECTS = ['{"a":1}', ' \t{"a":{"b":[1,2]}} \r\n', '{}', '{"a":1,"a":2}', '{"a":"\\u00e9"}']
OTHERS = ["{'a':1}", '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}}', '{"a":1}],[{"b":2}', '{"a":1}},{"b":{"c":2}', '{"a":01}',
          '{"a":NaN}', '{"a":1', '[{"a":1}]', "1", "null", '{"a":"\\x"}', '{a:1}', '{"a":1,}', "", " ", None, '{"a":1}/**/']


def test_only_one_complete_object_is_json(spark):
    rows = spark.createDataFrame(list(enumerate([*OBJECTS, *OTHERS])), "line_no long, value string")
    found = {row.line_no for row in rows.where(is_json_object("value")).collect()}
    assert found == set(range(len(OBJECTS)))
    assert {row.line_no for row in reject_json_lines(rows).collect()} == set(range(len(OBJECTS), len(OBJECTS) + len(OTHERS)))


def test_order_fields_need_valid_json_and_numbers(spark):
    texts = ["{'orderId':'a','orderPrice':60}", '{"orderId":"b","orderPrice":60} and more', '{"orderId":"c","orderPrice":"60d"}',
             '{"orderId":"d","provinceId":"7","orderPrice":"6e1"}']
    rows = order_event_fields(spark.createDataFrame([(text,) for text in texts], "value string")).collect()
    assert [tuple(row) for row in rows] == [(None, None, None), (None, None, None), ("c", None, None), ("d", 7, 60.0)]


def test_kept_and_rejected_lines_add_up(spark):
    texts = ["", " ", None, "a::b::3::4", "a::b::x::4", "a::b::3", "http://s.test/t", "http:///t", "1|2|3", "1|2", " ".join("abcdefghijkl"),
             "|".join(["x", "y", "1", "2", *"abcdefghijk"])]
    lines = spark.createDataFrame(list(enumerate(texts)), "line_no long, value string")
    for parse in (parse_ratings, parse_access_log, parse_visits, parse_hits, parse_ip_ranges):
        number = "range_no" if parse is parse_ip_ranges else "line_no"
        rows = lines.withColumnRenamed("line_no", number)
        kept, rejected = ([row[0] for row in parse(rows, rejected=part).collect()] for part in (False, True))
        assert len(kept) == 1 + (parse is parse_hits) and sorted(kept + rejected) == list(range(len(texts))), parse.__name__


def test_labelled_vectors_reject_empty_fields(spark):
    texts = ["1.0,5.1  3.5 0.2", "1.0,5.1 3.5 ", "1.0, 5.1 3.5", ",1 2", "1,", "1,5 x", "1,5d 2", "2,NaN -Infinity 1e3", "0.0,1 2", None, "1 2"]
    rows = parse_vectors(spark.createDataFrame([(text,) for text in texts], "value string"), labelled=True).collect()
    assert str([tuple(row) for row in rows]) == "[(2.0, [nan, -inf, 1000.0]), (0.0, [1.0, 2.0])]"


def test_csv_returns_every_value(spark, tmp_path):
    texts = [None, "", " ", ' a "quoted"; text ', "back\\slash\\", "two\nlines\r\nor\rthree", '"', '""', "süd", ";", "null", "# no comment", "\\N", "'", "\t"]
    schema = "n long, text string, x double, last string"
    rows = [(number, text, None if number % 3 else number / 7, texts[-number]) for number, text in enumerate(texts)]
    for files in (1, 4):
        folder = str(tmp_path / str(files))
        write_exact_csv(spark.createDataFrame(rows, schema).repartition(files), folder)
        assert sorted(map(tuple, read_exact_csv(spark, folder, schema).collect())) == rows
    (tmp_path / "bad.csv").write_text("n;text;x;last\n1;a;1,5;b\nx;;2.5;\n")
    assert [tuple(row) for row in read_exact_csv(spark, str(tmp_path / "bad.csv"), schema).collect()] == [(1, "a", None, "b"), (None, None, 2.5, None)]


def test_statement_over_a_view_equals_the_plain_report(spark, sf001):
    plain = visits.teacher_shares(visits.visit_parse(spark, sf001))
    assert sorted(map(tuple, visits.teacher_visit_share(spark, sf001).collect())) == sorted(map(tuple, plain.collect()))
    assert visits.teacher_visit_share(spark, sf001, "SELECT count(line_no) AS n FROM visits").first().n == visits.visit_parse(spark, sf001).count()
    assert not spark.catalog.tableExists("visits")


def test_sessions_end_after_a_longer_pause(spark):
    times = [0, 0, 1800, 3601, 90_000]
    events = spark.createDataFrame([("a", at, 1) for at in times] + [("b", 5, 1), (None, 5, 1), (None, 9, 1)], "ip string, at long, n long").withColumn(
        "at", F.timestamp_seconds("at"))
    found = sessions(events, "ip", "at", "30 minutes", "n").select("ip", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "n")
    assert {tuple(row) for row in found.collect()} == {("a", 0, 1800, 3), ("a", 3601, 3601, 1), ("a", 90_000, 90_000, 1), ("b", 5, 5, 1), (None, 5, 9, 2)}


@pytest.mark.parametrize("span", [1, 60, 5000])
def test_peaks_equal_counting_from_every_event(spark, span):
    draw = random.Random(span)
    events = [(draw.choice("ab"), draw.choice([draw.randrange(20_000), 3590 + draw.randrange(20)])) for _ in range(400)]
    frame = spark.createDataFrame(events, "ip string, at long").withColumn("at", F.timestamp_seconds("at"))
    found = {row.ip: (row.requests, row.peak, row.s) for row in peaks(frame, "ip", "at", span).withColumn("s", F.unix_seconds("peak_start")).collect()}
    for ip in "ab":
        times = [at for who, at in events if who == ip]
        counts = {at: sum(at <= other < at + span for other in times) for at in times}
        top = max(counts.values())
        assert found[ip] == (len(times), top, min(at for at in counts if counts[at] == top))


def test_written_zone_offsets_are_applied(spark):
    rows = spark.createDataFrame([("[01/Mar/2026:08:00:00", "+0800]"), ("[28/Feb/2026:20:30:00", "-0330]"), ("[31/Feb/2026:20:30:00", "+0000]"),
                                  ("[01/Mar/2026:00:00:00", "UTC]")], "time_text string, zone_text string")
    assert [row[0] for row in rows.select(F.unix_seconds(access_time())).collect()] == [1772323200, 1772323200, None, None]

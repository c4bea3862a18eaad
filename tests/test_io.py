"""Sinks and sources: text folders, database tables, JSON and LibSVM readers."""

import glob
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from larkspur.plans import messages
from larkspur.session import cut_lineage
from larkspur.sources.files import read_libsvm
from larkspur.operators.parsing import parse_libsvm


def test_libsvm_text_parses_like_the_libsvm_reader(spark, tmp_path):
    lines = ["1 1:5 3:7", "0 2:1.5", "1"]
    path = tmp_path / "v.txt"
    path.write_text("\n".join(lines) + "\n")
    ours = parse_libsvm(spark.createDataFrame(list(enumerate(lines)), "line_no long, value string")).orderBy("line_no").collect()
    theirs = read_libsvm(spark, str(path), 4).collect()
    for a, b in zip(ours, theirs):
        assert a.label == b.label
        assert list(a.indices) == list(b.features.indices) and list(a["values"]) == list(b.features.values)


def test_append_window_stream_writes_final_windows_once(spark, tmp_path):
    import os
    import time
    from larkspur.streaming.jobs import window_word_count
    src = tmp_path / "src"
    src.mkdir()
    base = time.time() - 50
    batches = [["2026-03-01 00:00:01,a", "2026-03-01 00:00:02,a"], ["2026-03-01 00:00:30,b"], ["2026-03-01 00:01:00,c"]]
    for i, rows in enumerate(batches):
        f = src / f"{i}.csv"
        f.write_text("\n".join(rows) + "\n")
        os.utime(f, (base + i, base + i))
    words = (spark.readStream.schema("t string, word string").option("maxFilesPerTrigger", 1).csv(str(src))
             .select(F.to_timestamp("t").alias("event_time"), "word"))
    out = str(tmp_path / "out")
    q = window_word_count(words, "event_time", "5 seconds", None, out, str(tmp_path / "ck"), watermark="5 seconds",
                          mode="append")
    q.awaitTermination()
    got = sorted((r.word, r["count"]) for r in spark.read.parquet(out).collect())
    # windows behind the final watermark (60s - 5s) are final and written once; c's is still open
    assert got == [("a", 2), ("b", 1)]


def test_command_line_runner_writes_a_new_folder(spark, sf001, tmp_path):
    from larkspur.__main__ import main
    out = str(tmp_path / "top")
    main(["visits.top_teacher", sf001, out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].number > 0
    with pytest.raises(Exception):
        main(["visits.top_teacher", sf001, out])


def test_word_count_files_writes_one_file(spark, sf001, tmp_path):
    import os
    from larkspur.plans import messages
    out = str(tmp_path / "counts")
    lines = messages.word_count_files(spark, sf001, out=out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    assert lines.count() == messages.word_count(spark, sf001).count()
    with pytest.raises(Exception):
        messages.word_count_files(spark, sf001, out=out)


def test_cut_lineage_leaves_no_shuffle_files(spark):
    root = spark.sparkContext.getConf().get("spark.local.dir", os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir()))

    def files():
        return set(glob.glob(os.path.join(root, "blockmgr-*", "*", "shuffle_*.data")))

    def counts():
        return spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count()

    before = files()
    kept = counts().checkpoint()
    plain = files()
    assert plain - before
    cut = cut_lineage(counts())
    deadline = time.time() + 20
    while files() - plain and time.time() < deadline:
        time.sleep(0.1)
    assert not files() - plain
    assert sorted(cut.collect()) == sorted(kept.collect())

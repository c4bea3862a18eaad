"""The smaller readers, writers and column helpers."""

import os
import time

from pyspark.sql import functions as F

from larkspur.functions.json import flatten_struct, json_fields, to_record
from larkspur.operators.parsing import conform, drop_blank, parse_delimited, parse_ratings, parse_vectors
from larkspur.sources.files import random_normal, read_csv


def test_csv_json_fields_and_records(spark, tmp_path):
    path = tmp_path / "h.csv"
    path.write_text("position;square;price\nnord;50.5;1000\nsüd;;2000\n")
    df = read_csv(spark, str(path), sep=";")
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("district", T.StringType()), T.StructField("square", T.DoubleType()),
                           T.StructField("price", T.DoubleType())])
    typed = conform(df, schema, rename={"position": "district"}).collect()
    assert [tuple(r) for r in typed] == [("nord", 50.5, 1000.0), ("süd", None, 2000.0)]
    # made-up JSON lines for the test, the last one deliberately broken
    j = spark.createDataFrame([('{"a":"7","b":1.5}',), ('{"a":null}',), ("{bad",)], "v string")
    got = j.select(*json_fields("v", {"a": "int", "b": "double"})).collect()
    assert [tuple(r) for r in got] == [(7, 1.5), (None, None), (None, None)]
    rec = to_record(spark.createDataFrame([(1, 5, None)], "id int, p int, q double"), "id", ["p", "q"]).first()
    assert rec.key == "1" and rec.value == '{"p":5}'
    s = spark.createDataFrame([(1, (2, "x"))], "id int, s struct<a:int,b:string>")
    assert flatten_struct(s, "s", {"a": "lon"}).columns == ["id", "lon", "b"]


def test_delimited_and_vectors(spark):
    lines = spark.createDataFrame([("1::2::3.5",), ("  ",), ("1::x::3",), ("1::2",)], "value string")
    assert drop_blank(lines).count() == 3
    got = parse_delimited(lines, "::", {"a": (0, "int"), "b": (1, "int"), "c": (2, "double")}, arity=3).collect()
    assert [tuple(r) for r in got] == [(1, 2, 3.5), (1, None, 3.0)]
    vec = spark.createDataFrame([("0.1 0.2  0.3",), ("1,9 8",), ("a b",)], "value string")
    assert [r.features for r in parse_vectors(vec.limit(1)).collect()] == [[0.1, 0.2, 0.3]]
    lab = parse_vectors(vec, labelled=True).collect()
    assert [(r.label, r.features) for r in lab] == [(1.0, [9.0, 8.0])]


def test_ratings_schema_is_declared(spark, sf001):
    typed = parse_ratings(spark.createDataFrame([(1, "1::2::3::4")], "line_no long, value string"))
    assert [f.dataType.simpleString() for f in typed.schema.fields] == ["bigint", "string", "string", "double", "bigint"]


def test_random_normal_moments(spark):
    values = random_normal(spark, 20000, seed=3).agg(F.avg("value"), F.stddev("value")).first()
    assert abs(values[0]) < 0.05 and abs(values[1] - 1) < 0.05

"""JSON helpers: typed fields, records and keyed messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Nothing but standard JSON: Spark's reader otherwise accepts single quotes and ``NaN``.
STANDARD = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(c) -> Column:
    """True where the text is exactly one complete object in standard JSON, with or without white space around it.

    Spark's readers stop after the first value and ignore what follows. The text is therefore read inside an array and inside
    an object: whatever closes one of them too early is an error in the other.
    """
    col = F.col(c) if isinstance(c, str) else c
    listed = F.from_json(F.concat(F.lit("["), col, F.lit("]")), "array<struct<x: string>>", STANDARD)
    held = F.from_json(F.concat(F.lit('{"x":'), col, F.lit("}")), "x string", STANDARD)
    return F.coalesce((F.size(listed) == 1) & F.get(listed, 0).isNotNull() & held["x"].isNotNull(), F.lit(False))


def json_fields(c, fields: dict[str, str]) -> list[Column]:
    """Typed top-level fields of a JSON text column: ``{name: spark_type}``.

    The text is parsed once (``from_json`` with string fields) and each field converted with
    ``try_cast``: a missing field, JSON null, invalid JSON or a value that does not convert
    gives null for that field only.
    """
    col = F.col(c) if isinstance(c, str) else c
    schema = T.StructType([T.StructField(name, T.StringType()) for name in fields])
    parsed = F.when(is_json_object(col), F.from_json(col, schema))
    return [parsed[name].try_cast(t).alias(name) for name, t in fields.items()]


def to_record(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Keyed messages ``key, value``: ``value`` is a JSON object of ``fields`` (null fields are
    left out), ready for a Kafka sink."""
    return df.select(F.col(key).cast("string").alias("key"), F.to_json(F.struct(*fields)).alias("value"))


def flatten_struct(df: DataFrame, col: str, names: dict[str, str] | None = None) -> DataFrame:
    """Lift the fields of a struct column to top-level columns, optionally renamed
    ``{field: new_name}``; the struct itself is dropped."""
    fields = df.schema[col].dataType.fieldNames()
    names = names or {}
    keep = [c for c in df.columns if c != col]
    return df.select(*keep, *[F.col(f"{col}.{f}").alias(names.get(f, f)) for f in fields])

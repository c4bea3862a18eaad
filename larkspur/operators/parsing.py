"""Record parsing: from raw text lines to typed rows.

Malformed lines are dropped, never fatal: every cast is a ``try_cast`` or is guarded by a
pattern, so one bad line cannot abort a job over billions of good ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.functions.json import is_json_object
from larkspur.functions.net import ipv4_to_long
from larkspur.functions.text import field, has_text, java_split, split_fields, strip_ws, tokens

# Number shapes accepted by the parsers.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
PLAIN_INTEGER = r"^-?[0-9]+\z"
FLOATING_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NOT_FINITE = r"^([+-]?(?i:infinity|inf)|(?i:nan))\z"

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("time", T.LongType()),
])


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_parts(df: DataFrame, parts: Column, keep: list[str], name: str = "p") -> DataFrame:
    """Add the split fields of each line as column ``name``, computed exactly once per row.

    The fields come out of a one-row ``inline``, so later filters on them stay above it:
    without that, the optimizer would copy the whole split into every pushed-down predicate
    and split long lines once for every use of a field.
    """
    return df.select(*keep, F.inline(F.array(F.struct(parts.alias(name)))))


def typed(text: Column, pattern: str, to: str) -> Column:
    """``text`` cast to ``to`` when it matches ``pattern``, else null."""
    return F.when(text.rlike(pattern), (text).try_cast(to))


def _sort_out(parsed: DataFrame, well_formed: Column, columns: list, rejected: bool) -> DataFrame:
    """The ``columns`` of well-formed lines, or the number and text of all others."""
    if rejected:
        return parsed.where(~F.coalesce(well_formed, F.lit(False))).select(parsed.columns[0], "value")
    return parsed.where(well_formed).select(*columns)


def _kept(number: str, rejected: bool) -> list[str]:
    return [number, "value"] if rejected else [number]


def drop_blank(df: DataFrame, col: str = "value") -> DataFrame:
    """Drop null lines and lines holding only whitespace."""
    return df.where(has_text(col))


def parse_delimited(df: DataFrame, sep: str, fields: dict[str, tuple[int, str]],
                    arity: int | None = None, min_arity: int | None = None,
                    col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Split ``col`` on a literal separator and pick typed fields by position.

    ``fields`` maps output names to ``(position, type)``; a field whose text does not convert
    to its type is null. Lines with other than ``arity`` (or fewer than ``min_arity``) fields
    are dropped. Trailing empty fields do not count.
    """
    parts = java_split(strip_ws(col), sep)
    n = F.size(parts)
    out = df.select(*keep, parts.alias("_parts"), n.alias("_n"))
    if arity is not None:
        out = out.where(F.col("_n") == arity)
    if min_arity is not None:
        out = out.where(F.col("_n") >= min_arity)
    picked = [field(F.col("_parts"), i).try_cast(t).alias(name) if t != "string"
              else field(F.col("_parts"), i).alias(name) for name, (i, t) in fields.items()]
    return out.select(*keep, *picked)


def parse_ratings(lines: DataFrame, rejected: bool = False) -> DataFrame:
    """``user::item::rating::epoch_seconds`` lines to ``line_no, user_id, item_id, rate, time``.

    Lines are trimmed; only lines of exactly four fields whose rating is a decimal number and
    whose time is a whole number are kept. Out-of-range ratings are kept as written. With ``rejected``
    the other lines come back instead, as ``line_no, value``; so they do from the parsers below.
    """
    keep = _kept("line_no", rejected)
    parts = with_parts(lines, F.split(strip_ws("value"), "::"), keep)
    rate = typed(F.get("p", 2), DECIMAL_NUMBER, "double")
    time = typed(F.get("p", 3), WHOLE_NUMBER, "bigint")
    return _sort_out(parts.select(*keep, "p", rate.alias("rate"), time.alias("time")),
                     (F.size("p") == 4) & F.col("rate").isNotNull() & F.col("time").isNotNull(),
                     ["line_no", F.get("p", 0).alias("user_id"), F.get("p", 1).alias("item_id"), "rate", "time"], rejected)


def parse_access_log(lines: DataFrame, rejected: bool = False) -> DataFrame:
    """Combined-format web log lines to ``line_no, ip, url, referrer`` (and the time fields).

    A line is trimmed and split on single spaces; lines with fewer than 12 fields are dropped.
    Field 0 is the client IP, 6 the URL and 10 the referrer, kept exactly as written.
    """
    parts = with_parts(lines, java_split(strip_ws("value"), " "), _kept("line_no", rejected))
    return _sort_out(parts, F.size("p") >= 12, [
        "line_no", F.get("p", 0).alias("ip"), F.get("p", 6).alias("url"), F.get("p", 10).alias("referrer"),
        F.get("p", 3).alias("time_text"), F.get("p", 4).alias("zone_text")], rejected)


def access_day() -> Column:
    """The calendar day a log line states (``[dd/Mon/yyyy:HH:mm:ss +hhmm]``), or null.

    The zone offset must be well formed but is not applied: the day is the local date written.
    """
    stamp = F.when(F.col("time_text").startswith("[") & F.col("zone_text").rlike(r"^[+-][0-9]{4}\]$"),
                   F.try_to_timestamp(F.substring("time_text", 2, 64), F.lit("dd/MMM/yyyy:HH:mm:ss")))
    return F.to_date(stamp)


def access_time() -> Column:
    """The instant a log line states, its zone offset applied; null where ``access_day`` is."""
    local = F.when(access_day().isNotNull(), F.to_unix_timestamp(F.substring("time_text", 2, 64), F.lit("dd/MMM/yyyy:HH:mm:ss")))
    minutes = F.substring("zone_text", 2, 2).try_cast("int") * 60 + F.substring("zone_text", 4, 2).try_cast("int")
    return F.timestamp_seconds(local - F.when(F.col("zone_text").startswith("-"), -minutes).otherwise(minutes) * 60)


def parse_visits(lines: DataFrame, rejected: bool = False) -> DataFrame:
    """Course-visit URLs ``scheme://subject.domain/teacher...`` to ``line_no, subject, teacher``.

    The trimmed line is split on '/'; the subject is the host up to its first '.', the teacher
    the first path segment up to '?' or '#'. Case is kept. Lines without a host or a teacher
    segment are dropped.
    """
    keep = _kept("line_no", rejected)
    parts = with_parts(lines, F.split(strip_ws("value"), "/"), keep)
    return _sort_out(parts.select(*keep, "p", F.get("p", 2).alias("h"), F.get("p", 3).alias("s")),
                     (F.size("p") >= 4) & (F.col("h") != "") & (F.col("s") != ""),
                     ["line_no", F.substring_index("h", ".", 1).alias("subject"),
                      F.regexp_extract("s", r"^[^?#]*", 0).alias("teacher")], rejected)


def parse_ip_ranges(ranges: DataFrame, rejected: bool = False) -> DataFrame:
    """Pipe-separated geolocation ranges to ``range_no, start_ip, end_ip, longitude, latitude``.

    Exactly 15 fields (trailing empty ones dropped); fields 2 and 3 must be whole numbers.
    Coordinates stay text, so places are compared as written.
    """
    keep = _kept("range_no", rejected)
    parts = with_parts(ranges, java_split(F.col("value"), "|"), keep)
    start, end = typed(F.get("p", 2), WHOLE_NUMBER, "bigint"), typed(F.get("p", 3), WHOLE_NUMBER, "bigint")
    return _sort_out(parts.select(*keep, "p", start.alias("start_ip"), end.alias("end_ip")),
                     (F.size("p") == 15) & F.col("start_ip").isNotNull() & F.col("end_ip").isNotNull(),
                     ["range_no", "start_ip", "end_ip", F.get("p", 13).alias("longitude"), F.get("p", 14).alias("latitude")], rejected)


def parse_hits(hits: DataFrame, rejected: bool = False) -> DataFrame:
    """Pipe-separated request lines to ``line_no, ip, ip_num``; fewer than 3 fields are dropped.
    ``ip_num`` is null for anything that is not a valid dotted quad."""
    parts = with_parts(hits, java_split(F.col("value"), "|"), _kept("line_no", rejected))
    addresses = _sort_out(parts, F.size("p") >= 3, ["line_no", F.get("p", 1).alias("ip")], rejected)
    return addresses if rejected else addresses.withColumn("ip_num", ipv4_to_long("ip"))


def parse_json_lines(lines: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """JSON lines to typed columns under a declared schema.

    Lines that are not exactly one complete JSON object are dropped. A field whose JSON value does not
    have the declared type (a quoted or fractional number for an integer field) is null; the
    other fields of the line are kept. Extra fields are ignored.
    """
    parsed = F.from_json(F.col("value"), schema)
    return (lines.where(is_json_object("value")).select(*keep, parsed.alias("_j"))
            .select(*keep, *[F.col(f"_j.{f.name}").alias(f.name) for f in schema.fields]))


def reject_json_lines(lines: DataFrame) -> DataFrame:
    """The lines that ``parse_json_lines`` drops: ``line_no, value``."""
    return lines.where(~is_json_object("value")).select("line_no", "value")


def parse_libsvm(lines: DataFrame, keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """``label index:value ...`` lines to ``label, indices (0-based), values``.

    File indices start at 1; vector indices at 0. Both arrays keep file order and are empty
    for a label-only line.
    """
    split = with_parts(lines, F.split(strip_ws("value"), " "), keep, "_fields")
    pairs = F.filter(F.slice("_fields", 2, 1 << 30), lambda p: p != "")
    return split.select(
        *keep,
        (F.get("_fields", 0)).try_cast("double").alias("label"),
        F.transform(pairs, lambda p: ((F.substring_index(p, ":", 1)).try_cast("int") - 1)).alias("indices"),
        F.transform(pairs, lambda p: (F.substring_index(p, ":", -1)).try_cast("double")).alias("values"),
    )


def parse_order_csv(values: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``order_id,province,amount`` text to ``order_id, province int, amount decimal(38,6)``.

    Exactly three fields, written without padding: an integer province and a decimal amount.
    Anything else is dropped. Amounts stay exact decimals so that sums do not depend on order.
    """
    parts = split_fields(F.col(col), ",")
    province, amount = F.get(parts, 1), F.get(parts, 2)
    return (values.select(*keep, parts.alias("p"),
                          typed(province, PLAIN_INTEGER, "int").alias("province"),
                          typed(amount, PLAIN_DECIMAL, "decimal(38,6)").alias("amount"))
            .where((F.size("p") == 3) & F.col("province").isNotNull() & F.col("amount").isNotNull())
            .select(*keep, F.get("p", 0).alias("order_id"), "province", "amount"))


ORDER_EVENT_SCHEMA = T.StructType([
    T.StructField("orderId", T.StringType()),
    T.StructField("provinceId", T.StringType()),
    T.StructField("orderPrice", T.StringType()),
])


def order_event_fields(values: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """JSON order events to ``order_id string, province_id int, order_price double``.

    The JSON is parsed once per record. Fields are read as their JSON text and then converted,
    so a quoted number converts; a missing field, JSON null, invalid JSON or a value that does
    not convert gives null for that field only.
    """
    parsed = F.when(is_json_object(col), F.from_json(F.col(col), ORDER_EVENT_SCHEMA))
    province_text = F.col("_j.provinceId")
    return values.select(*keep, parsed.alias("_j")).select(
        *keep,
        F.col("_j.orderId").alias("order_id"),
        typed(province_text, WHOLE_NUMBER, "int").alias("province_id"),
        typed(F.col("_j.orderPrice"), FLOATING_NUMBER, "double").alias("order_price"),
    )


def conform(df: DataFrame, schema: T.StructType, rename: dict[str, str] | None = None) -> DataFrame:
    """Select, rename and cast columns to a declared schema; values that do not convert are null."""
    rename = rename or {}
    src = {v: k for k, v in rename.items()}
    return df.select(*[(F.col(src.get(f.name, f.name))).try_cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def parse_vectors(lines: DataFrame, labelled: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Numbers between white space (``x y z``), or ``label,x y z`` when ``labelled``, to an
    ``array<double>`` column ``features`` (and a ``label``).

    A line with a field that is not a number is dropped; NaN and infinity are numbers. In labelled lines single spaces
    separate the fields, so two in a row, or one at the end, make an empty field.
    """
    number = lambda text: F.when(text.rlike(FLOATING_NUMBER) | text.rlike(NOT_FINITE), text.try_cast("double"))
    body = F.expr("substring(value, instr(value, ',') + 1)") if labelled else F.col("value")
    label = [number(F.substring_index("value", ",", 1)).alias("label")] if labelled else []
    fields = F.split(body, " ") if labelled else tokens(body)
    read = lines.select(*keep, *label, F.transform(fields, number).alias("features"))
    whole = (F.size("features") > 0) & F.forall("features", lambda x: x.isNotNull())
    return read.where(whole & F.col("label").isNotNull() if labelled else whole)

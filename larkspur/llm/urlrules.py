"""Allow and block rules on hosts and paths, looked up by hash.

Each address is expanded into the hosts above it and the starts of its path. These expressions
meet the rules on a short piece of their digest; the whole digest then confirms the match, and the
longest rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Host, start of the path, and verdict of the rules used where a caller gives none.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
SHORT = 8
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of an address; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, ADDRESS, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, ADDRESS, 2)


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(rules, "rule_host string, rule_path string, verdict string")


def _digest(host: str, path: str) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def matches(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The winning rule of each distinct ``host`` and ``path`` that any rule fits.

    A rule fits its host and all hosts below it if the path starts with the rule's path. The
    longest rule wins; of equally long ones the one with the longer host, then the blocking one.
    Hosts and paths are only cut to the lengths that rules have, so that the longest address costs
    no more than others.
    """
    sizes = [row.size for row in rules.select(F.length("rule_path").alias("size")).distinct().collect()]
    depths = [row.depth for row in rules.select(F.size(F.split("rule_host", r"\.")).alias("depth")).distinct().collect()]
    hosts = F.array_distinct(F.array(*[F.substring_index("host", ".", -depth) for depth in depths or [1]]))
    starts = F.array_distinct(F.transform(F.filter(F.array(*map(F.lit, sizes)), lambda size: size <= F.length("path")),
                                          lambda size: F.substring(F.col("path"), F.lit(1), size)))
    expressions = (places.select("host", "path").distinct()
                   .select("host", "path", F.explode(hosts).alias("rule_host"), starts.alias("starts"))
                   .select("host", "path", "rule_host", F.explode("starts").alias("rule_path"))
                   .select("host", "path", _digest("rule_host", "rule_path").alias("digest"))
                   .withColumn("short", F.substring("digest", 1, SHORT)))
    known = (rules.distinct().withColumn("rule_digest", _digest("rule_host", "rule_path"))
             .withColumn("short", F.substring("rule_digest", 1, SHORT))
             .withColumn("rule", F.concat("rule_host", "rule_path")))
    strength = F.struct(F.length("rule"), F.length("rule_host"), F.col("verdict") == "block")
    return (expressions.join(known, "short").where("digest = rule_digest").groupBy("host", "path")
            .agg(F.max_by(F.struct("rule", "verdict"), strength).alias("won")).select("host", "path", "won.*"))


def judge_urls(pages: DataFrame, rules: DataFrame | None = None, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    Without a fitting rule, ``rule`` is null and the verdict is ``default``. Repeated rows stay; an
    empty table gives an empty result.
    """
    if rules is None:
        rules = rule_table(pages.sparkSession, RULES)
    host, path = host_and_path(F.col("url"))
    places = pages.select("page_id", host.alias("host"), path.alias("path"))
    return places.join(matches(places, rules), ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))

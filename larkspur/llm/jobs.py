"""The corpus jobs: each reads its tables from ``folder`` and returns its whole result."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from larkspur.llm import (alignment, copies, filteraudit, leaks, lines, mixture, neardups, neighbours, perplexity,
                           shards, surrogates, toxicity, urlrules)
from larkspur.tables import load


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the default rules on hosts and paths."""
    return urlrules.judge_urls(load(spark, folder, "pages"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should appear for the corpus to meet its target domain weights."""
    return mixture.mixing_rates(load(spark, folder, "documents"), load(spark, folder, "labels")).drop("draw")


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into eight shards of near-equal bytes."""
    return shards.shard_places(load(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model learned from the labelled ones."""
    return toxicity.toxicity_scores(load(spark, folder, "documents"), load(spark, folder, "labels"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents that are equal but for white space and the one of each group that stays."""
    return copies.mark_copies(load(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items that documents hold, word for word or reworded."""
    return leaks.find_leaks(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a bigram model of the corpus."""
    return perplexity.text_scores(load(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share most of their five-word n-grams."""
    return neardups.near_copies(load(spark, folder, "documents")).drop("record")


def similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find lines that repeat, also with small changes, across all documents."""
    return lines.mark_lines(load(spark, folder, "documents"))


def without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Replace personal data in every document.

    ``larkspur.surrogate.key`` holds the secret key. Without it each run draws one of its own, and its surrogates differ from all others.
    """
    key = spark.conf.get("larkspur.surrogate.key", None) or secrets.token_hex(32)
    return surrogates.replace_personal_data(load(spark, folder, "documents"), key)


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Count what five quality filters remove in each language, for every order of the filters."""
    return filteraudit.audit(load(spark, folder, "documents"), load(spark, folder, "labels"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """Compare how a byte-level and a word-piece tokenizer, both from ``TOKENIZER_DIR``, cut every document."""
    vocabularies = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.link_counts(load(spark, folder, "documents"), *vocabularies)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one, by inner product."""
    return neighbours.nearest(load(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)

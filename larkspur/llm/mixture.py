"""Mixing documents towards target weights of domains that each text belongs to in part.

A classifier learned from a labelled table gives every text a probability for each domain.
Projected gradient steps then find a non-negative rate for each document, so that the expected
tokens of each domain match their targets. A step needs one small aggregate over the corpus, and a
document's rate follows from its probabilities and the list of steps alone.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from larkspur.session import cut_lineage

#: Share of tokens wanted from good texts of each language and from low-quality ones.
TARGETS = {"en": 0.40, "de": 0.20, "fr": 0.20, "es": 0.15, "low": 0.05}


def labelled_domains(documents: DataFrame, labels: DataFrame, domains: list[str], max_rows: int = 10_000) -> DataFrame:
    """``text`` and ``domain`` (its place in ``domains``) of at most ``max_rows`` labelled ids.

    The domain is the language of a text labelled good, and ``low`` for the others.
    """
    chosen = (labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    name = F.when(F.col("good") == 1, F.col("lang")).otherwise(F.lit("low"))
    place = F.array_position(F.array(*map(F.lit, domains)), name)
    return (documents.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
            .select(_text(), (place - 1).cast("double").alias("domain")).where("domain >= 0"))


def _draw() -> Column:
    """Identity of a row, from which its rounding is drawn; null texts count as empty."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("draw")


def _text() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")


def fit_domains(labelled: DataFrame, features: int = 4096) -> PipelineModel:
    """A multinomial classifier over hashed words of ``text`` for ``domain``."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\s+"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=features),
        Normalizer(inputCol="counts", outputCol="features"),
        LogisticRegression(labelCol="domain", family="multinomial", regParam=1e-4, maxIter=40),
    ]).fit(labelled)


def posteriors(documents: DataFrame, model: PipelineModel, domains: list[str]) -> DataFrame:
    """``doc_id``, ``tokens`` and ``shares``: the probability of each domain, 0 for unseen ones."""
    found = vector_to_array("probability")
    shares = F.array(*[F.coalesce(F.get(found, F.lit(place)), F.lit(0.0)) for place in range(len(domains))])
    return (model.transform(documents.select("doc_id", _text()))
            .select("doc_id", F.size("words").cast("long").alias("tokens"), shares.alias("shares"),
                    _draw()))


def _product(step: list[float]) -> Column:
    return reduce(lambda total, pair: total + F.get("shares", F.lit(pair[0])) * F.lit(pair[1]), enumerate(step), F.lit(0.0))


def rate(steps: list[list[float]]) -> Column:
    """A document's rate: starting from 1, each step moves it along its shares and stops at 0."""
    return reduce(lambda value, step: F.greatest(F.lit(0.0), value - _product(step)), steps, F.lit(1.0))


def fit_rates(shares: DataFrame, targets: list[float], max_steps: int = 40, tolerance: float = 1e-3) -> list[list[float]]:
    """Gradient steps whose rates bring the expected tokens of each domain to its target share.

    The total number of tokens stays that of the corpus. The squared error is weighed by the
    inverse of the domains' overlap, which makes steps of length one converge quickly. A domain
    that no text belongs to cannot be reached; the steps then end with the least error.
    """
    width = range(len(targets))
    share = [F.get("shares", F.lit(k)) for k in width]
    cells = [F.sum(F.col("tokens") * share[i] * share[j]) for i in width for j in width]
    overlap = np.array([value or 0.0 for value in shares.agg(*cells).first()]).reshape(len(targets), -1)
    total = overlap.sum()
    if not total:
        return []
    wanted, inverse, steps = np.array(targets) / sum(targets) * total, np.linalg.pinv(overlap, rcond=1e-6), []
    for _ in range(max_steps):
        now = shares.select("tokens", "shares", rate(steps).alias("rate")).agg(
            *[F.sum(F.col("tokens") * F.col("rate") * value) for value in share]).first()
        error = np.array(now, float) - wanted
        if np.abs(error).max() <= tolerance * total:
            break
        steps.append((inverse @ error).tolist())
    return steps


def mixing_rates(documents: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """Every document with its domain ``shares``, ``rate`` and whole number of ``copies``.

    ``copies`` rounds the rate up or down by a draw hashed from the id and text, so that expected
    counts equal the rates. Null and empty texts have no tokens and a rate from their shares. An
    empty label table leaves every rate at 1.
    """
    targets = targets or TARGETS
    labelled = labelled_domains(documents, labels, list(targets))
    if labelled.select("domain").distinct().count() < 2:
        rows, steps = documents.select("doc_id", F.size(F.split(F.trim(_text()), r"\s+")).cast("long").alias("tokens"),
                                       F.array(*[F.lit(0.0)] * len(targets)).alias("shares"),
                                       _draw()), []
    else:
        rows = cut_lineage(posteriors(documents, fit_domains(labelled), list(targets)))
        steps = fit_rates(rows, list(targets.values()))
    fraction = F.pmod("draw", F.lit(1 << 20)) / F.lit(float(1 << 20))
    return (rows.withColumn("rate", rate(steps))
            .select("doc_id", "tokens", "shares", "rate", F.floor(F.col("rate") + fraction).cast("int").alias("copies"), "draw"))


def mix(documents: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """The documents repeated or left out by their rates, with unchanged columns."""
    chosen = mixing_rates(documents, labels, targets).where("copies > 0").groupBy("draw").agg(F.max("copies").alias("copies"))
    rows = documents.select(F.struct("*").alias("row"), _draw())
    return rows.join(chosen, "draw").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")

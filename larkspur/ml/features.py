"""Feature engineering: thresholds, buckets, label indexing, encoding, scaling, selection,
projection and text features.

Scalar rules (thresholds, fixed buckets) are plain column expressions, which keep nulls as
nulls and stay inside code generation. Fitted transforms use ``pyspark.ml.feature``.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import (IndexToString, MinMaxScaler, OneHotEncoder, PCA, QuantileDiscretizer,
                                StandardScaler, StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F, types as T

from larkspur.operators.ranking import rank_rows


def binarize(c: str, threshold: float = 0.5) -> Column:
    """1.0 when strictly above ``threshold``, 0.0 otherwise; null stays null."""
    return F.when(F.col(c) > threshold, 1.0).when(F.col(c).isNotNull(), 0.0)


def bucketize(c: str, splits: list[float]) -> Column:
    """Bucket ``i`` holds ``splits[i] <= value < splits[i+1]``; the last bucket also holds its
    upper bound. Values outside the splits, and nulls, give null."""
    v = F.col(c)
    expr = F.lit(None).cast("double")
    last = len(splits) - 2
    for i in reversed(range(len(splits) - 1)):
        lo, hi = splits[i], splits[i + 1]
        inside = (v >= lo) & ((v < hi) | (F.lit(i == last) & (v == hi)))
        expr = F.when(inside, F.lit(float(i))).otherwise(expr)
    return expr


def sparse_vector(entries: Column, size: int) -> Column:
    """A vector of ``size`` slots that stores only the given entries (``slot`` and ``value``, in order of their slots).

    Spark's own functions make vectors only of arrays with a value for every slot. JSON reads the stored parts of one as they are."""
    parts = F.struct(F.lit(0).alias("type"), F.lit(size).alias("size"), entries["slot"].alias("indices"), entries["value"].alias("values"))
    schema = T.StructType([T.StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(parts.alias("vector"))), schema)["vector"]


def quantile_bins(df: DataFrame, c: str, n: int = 3, relative_error: float = 0.001) -> DataFrame:
    """Approximately equal-frequency buckets of ``c`` (rows with a null value dropped).

    Boundaries come from Spark's quantile sketch, whose rank error is at most
    ``relative_error * N``; equal boundaries collapse.
    """
    present = df.where(F.col(c).isNotNull())
    model = QuantileDiscretizer(numBuckets=n, inputCol=c, outputCol="bucket", relativeError=relative_error,
                                handleInvalid="keep").fit(present)
    return model.transform(present)


def label_counts(df: DataFrame, c: str) -> DataFrame:
    """``c, count, label``: label 0.0 for the most frequent value, ties by value ascending.

    The categories form a small catalog, so the global numbering runs over few rows.
    """
    counts = df.groupBy(c).agg(F.count(F.lit(1)).alias("count"))
    ranked = rank_rows(counts, [F.col("count").desc(), F.col(c).asc()], "_r")
    return ranked.select(c, "count", (F.col("_r") - 1).cast("double").alias("label"))


def label_indexer(c: str, out: str) -> StringIndexer:
    """Most frequent value gets 0.0; ties ordered by value (Spark's ``frequencyDesc``)."""
    return StringIndexer(inputCol=c, outputCol=out, stringOrderType="frequencyDesc", handleInvalid="error")


def restore_labels(df: DataFrame, c: str, out: str, labels: list[str]) -> DataFrame:
    """Map numeric labels back to names with the fitted label list."""
    return IndexToString(inputCol=c, outputCol=out, labels=labels).transform(df)


def one_hot(df: DataFrame, c: str) -> DataFrame:
    """Index ``c`` (most frequent first) and encode it as an indicator array with every
    category kept. Rows with a null value are dropped."""
    present = df.where(F.col(c).isNotNull())
    indexed = label_indexer(c, f"{c}_index").fit(present).transform(present)
    enc = OneHotEncoder(inputCols=[f"{c}_index"], outputCols=["_oh"], dropLast=False).fit(indexed)
    return enc.transform(indexed).withColumn("one_hot", vector_to_array("_oh")).drop("_oh")


def standardize(df: DataFrame, features: str, with_mean: bool = False, with_std: bool = True) -> DataFrame:
    """Scale by the sample standard deviation, centring only when asked; a constant feature
    gives 0.0."""
    model = StandardScaler(inputCol=features, outputCol="_scaled", withMean=with_mean, withStd=with_std).fit(df)
    return model.transform(df).withColumn("scaled", vector_to_array("_scaled")).drop("_scaled")


def min_max_scale(df: DataFrame, features: str) -> DataFrame:
    """Rescale each feature to [0, 1]; a constant feature gives 0.5."""
    model = MinMaxScaler(inputCol=features, outputCol="_scaled").fit(df)
    return model.transform(df).withColumn("scaled", vector_to_array("_scaled")).drop("_scaled")


def chi_square_tail(statistic: float, dof: float) -> float:
    """Chance that a chi-square variable exceeds ``statistic``: the upper incomplete gamma function."""
    a, x = dof / 2, statistic / 2
    if x <= 0 or a <= 0:
        return 1.0
    scale = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x < a + 1:
        term = total = 1 / a
        step = a
        while term > total * 1e-16:
            step += 1
            term *= x / step
            total += term
        return max(0.0, 1 - scale * total)
    # Continued fraction, evaluated from its first term on.
    b = x + 1 - a
    c, d = 1e300, 1 / b
    found, step = d, 0
    while True:
        step += 1
        factor, b = -step * (step - a), b + 2
        d, c = 1 / (factor * d + b), b + factor / c
        found *= d * c
        if abs(d * c - 1) < 1e-15:
            return scale * found


def chi_square_scores(df: DataFrame, label: str, names: list[str], k: int = 2) -> DataFrame:
    """Pearson chi-square test of each column of ``names`` against the label (each distinct value is a
    category): ``feature, statistic, dof, p_value, selected`` with the ``k`` most dependent
    features selected (smallest p-value, then larger statistic, then column order).

    The contingency tables are grouped counts, so columns may have any number of distinct values. Only one row for each
    column reaches the driver. A column or label with a single value has no degree of freedom and a p-value of 1.
    """
    cells = df.select(F.col(label).alias("label"), F.inline(F.array(*[
        F.struct(F.lit(place).alias("place"), F.col(name).cast("double").alias("value")) for place, name in enumerate(names)])))
    counts = cells.groupBy("place", "value", "label").agg(F.count("*").cast("double").alias("seen"))
    by_value = counts.groupBy("place", "value").agg(F.sum("seen").alias("of_value"), F.collect_list(F.struct("label", "seen")).alias("seen"))
    labels = counts.groupBy("place", "label").agg(F.sum("seen").alias("of_label"))
    parts = (by_value.select("place", "of_value", F.inline("seen")).join(labels, ["place", "label"])
             .groupBy("place").agg(F.sum(F.col("seen") * F.col("seen") / F.col("of_value") / F.col("of_label")).alias("share")))
    sizes = by_value.groupBy("place").agg(F.count("*").alias("values"), F.sum("of_value").alias("total"))
    tests = parts.join(sizes, "place").join(labels.groupBy("place").agg(F.count("*").alias("labels")), "place")
    rows = []
    for row in tests.collect():
        dof = (row["values"] - 1) * (row["labels"] - 1)
        statistic = max(0.0, row["total"] * (row["share"] - 1)) if dof else 0.0
        rows.append((chi_square_tail(statistic, dof), -statistic, row["place"], dof))
    return df.sparkSession.createDataFrame(
        [(names[place], -negative, dof, chance, rank < k) for rank, (chance, negative, place, dof) in enumerate(sorted(rows))],
        "feature string, statistic double, dof bigint, p_value double, selected boolean")


def pca(df: DataFrame, features: str, k: int = 2) -> DataFrame:
    """Project (uncentred) onto the first ``k`` principal components of the sample covariance."""
    model = PCA(k=k, inputCol=features, outputCol="_pc").fit(df)
    return model.transform(df).withColumn("pc", vector_to_array("_pc")).drop("_pc")


def ml_tokens(c) -> Column:
    """Lower-case and split on each single whitespace character: leading and inner empty
    tokens stay, trailing ones go, an empty line gives one empty token (the rule of Spark's
    ``Tokenizer``, written as column functions so that a null line gives null)."""
    low = F.lower(F.col(c) if isinstance(c, str) else c)
    stripped = F.regexp_replace(low, r"\s+$", "")
    return (F.when(low == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, r"\s")))


def hashed_bucket(term: Column, n: int = 1 << 18) -> Column:
    """A term's bucket: its 32-bit MurmurHash3 (seed 42, UTF-8 bytes) modulo ``n``, as a
    non-negative number - the hashing of Spark's ``HashingTF``."""
    return F.pmod(F.hash(term), F.lit(n))


def hashed_counts(tokens: Column, n: int = 1 << 18) -> Column:
    """Map ``bucket -> count`` of a token array, where a term's bucket is its 32-bit
    MurmurHash3 (seed 42, UTF-8 bytes) modulo ``n`` - the hashing of Spark's ``HashingTF``.

    Counted inside each row, so no shuffle is needed.
    """
    buckets = F.transform(tokens, lambda t: F.pmod(F.hash(t), F.lit(n)))
    empty = F.create_map().cast("map<int,double>")
    return F.aggregate(buckets, empty, lambda acc, b: F.map_concat(
        F.map_filter(acc, lambda k, v: k != b),
        F.create_map(b, F.coalesce(F.try_element_at(acc, b), F.lit(0.0)) + 1.0)))


def term_counts(tokens: Column) -> Column:
    """Map ``term -> count`` of a token array (empty tokens ignored), counted inside the row."""
    empty = F.create_map().cast("map<string,bigint>")
    return F.aggregate(F.filter(tokens, lambda t: t != ""), empty, lambda acc, t: F.map_concat(
        F.map_filter(acc, lambda k, v: k != t),
        F.create_map(t, F.coalesce(F.try_element_at(acc, t), F.lit(0).cast("bigint")) + 1)))

"""Descriptive statistics, correlation and sampling.

Every statistic is one distributed aggregate (partial per task, merged once); nothing grows
on the driver except the result, whose size is fixed by the number of columns.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where every one of ``cols`` is non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: non-null count, mean, sample standard deviation (null below 2 values),
    min and max - typed, unlike ``DataFrame.describe``."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__count"), F.avg(c).alias(f"{c}__mean"),
                 F.when(F.count(c) >= 2, F.stddev_samp(c)).alias(f"{c}__stddev"),
                 F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__count").alias("count"),
                              F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
                              F.col(f"{c}__min").cast("double").alias("min"),
                              F.col(f"{c}__max").cast("double").alias("max")) for c in cols])
    return wide.select(F.inline(rows))


def pearson(x: str, y: str) -> Column:
    """Pearson correlation as an aggregate over rows where both are non-null; null when either
    series is constant or fewer than two rows qualify (never a division error)."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    cov = F.covar_samp(xs, ys)
    sx, sy = F.stddev_samp(xs), F.stddev_samp(ys)
    return F.when((F.count(xs) >= 2) & (sx > 0) & (sy > 0), cov / (sx * sy))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """All ordered pairs ``col_a, col_b, r``; 1 on the diagonal, symmetric by construction."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    wide = df.agg(*[pearson(a, b).alias(f"{a}__{b}") for a, b in pairs])
    cells = []
    for a in cols:
        for b in cols:
            if a == b:
                r = F.lit(1.0)
            else:
                r = F.col(f"{a}__{b}") if f"{a}__{b}" in wide.columns else F.col(f"{b}__{a}")
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
    return wide.select(F.inline(F.array(*cells)))


def sparse_column_stats(df: DataFrame, indices: str, values: str, size: int) -> DataFrame:
    """Per slot of sparse vectors of length ``size``: non-zeros, min, max, mean and sample variance.

    Only the stored entries are aggregated. The zeros between them enter by their number, so no vector is expanded. Slots
    outside the length are left out; a slot that a vector names twice counts as two entries.
    """
    entries = df.select(F.explode(F.arrays_zip(F.col(indices).alias("slot"), F.col(values).alias("x"))).alias("e")).select("e.*")
    stored = entries.where(F.col("x").isNotNull()).groupBy("slot").agg(
        F.count_if(F.col("x") != 0).alias("nonzeros"), F.count("x").alias("n"), F.min("x").alias("low"), F.max("x").alias("high"),
        F.avg("x").alias("average"), F.var_pop("x").alias("spread"))
    slots = df.sparkSession.range(size).select(F.col("id").cast("int").alias("slot"))
    every = slots.join(stored, "slot", "left")
    n, rows = F.coalesce("n", F.lit(0)), F.lit(df.count())
    mixed = lambda of, with_zero: F.when(n == 0, 0.0).when(n < rows, with_zero(F.col(of), F.lit(0.0))).otherwise(F.col(of))
    # Squares around the mean: those among the entries, and those between the entries and the zeros.
    squares = n * F.col("spread") + n * (rows - n) / rows * F.col("average") * F.col("average")
    return every.where(rows > 0).select(
        "slot", F.coalesce("nonzeros", F.lit(0)).cast("bigint").alias("nonzeros"), mixed("low", F.least).alias("min"),
        mixed("high", F.greatest).alias("max"), F.coalesce(n * F.col("average") / rows, F.lit(0.0)).alias("mean"),
        F.when(rows > 1, F.coalesce(squares, F.lit(0.0)) / (rows - 1)).alias("variance"))


def dense_vector(cols: list[str]) -> Column:
    """The listed numeric columns as one dense ``vector`` column."""
    return array_to_vector(F.array(*[F.col(c).cast("double") for c in cols]))


def _once(value: Column, use) -> Column:
    """``use`` of a value that is computed once a row, as the one element of an array; otherwise each use may parse the row's text again."""
    return F.get(F.transform(F.array(value), use), 0)


def sparse_entries(indices: str, values: str, size: int) -> Column:
    """The filled slots below ``size``, in order, as ``array<struct<slot int, value double>>`` from parallel
    index/value arrays (of repeated indices the first counts)."""
    def entries(row: Column) -> Column:
        pairs = F.transform(row["indices"], lambda slot, place: F.struct(
            slot.alias("slot"), F.coalesce(F.get(row["values"], place), F.lit(0.0)).alias("value")))
        return F.sort_array(F.filter(pairs, lambda pair, place: pair["slot"].between(0, size - 1)
                                     & (F.array_position(row["indices"], pair["slot"]) == place + 1)))

    row = F.struct(F.coalesce(indices, F.array().cast("array<int>")).alias("indices"), F.col(values).alias("values"))
    return _once(row, entries)


def sparse_to_dense(indices: str, values: str, size: int) -> Column:
    """A dense ``array<double>`` of length ``size`` from parallel index/value arrays
    (absent slots are 0; of repeated ones the first counts)."""
    def fill(held: Column) -> Column:
        # The work follows the number of entries: the zeros between two of them are made in one step.
        before = lambda place: F.coalesce(F.get(held, place - 1)["slot"], F.lit(-1))
        zeros = lambda start, end: F.array_repeat(F.lit(0.0), end - start - 1)
        filled = F.transform(held, lambda pair, place: F.concat(zeros(before(place), pair["slot"]), F.array(pair["value"])))
        return F.concat(F.flatten(filled), zeros(before(F.size(held)), F.lit(size)))

    return _once(sparse_entries(indices, values, size), fill)


#: Copies of a row that are numbered together.
COPIES = 4096


def with_draws(df: DataFrame, seed: int) -> DataFrame:
    """Every row with a value in [0, 1) in column ``_u``, drawn from a hash of the row, its number among equal rows, and the seed.

    The same table therefore always has the same draws, however it is stored or spread. Equal rows are counted, not brought
    together, before they are numbered. Columns that can't be compared, such as vectors, must follow from the others.
    """
    plain = [field.name for field in df.schema.fields if not isinstance(field.dataType, (T.UserDefinedType, T.MapType, T.VariantType))]
    rest = [F.any_value(F.col(name)).alias(name) for name in df.columns if name not in plain]
    counted = df.groupBy(*plain).agg(F.count("*").alias("_rows"), *rest)
    blocks = counted.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_rows") - 1, F.lit(COPIES).cast("bigint"))))
    last = F.least(F.col("_block") + COPIES, F.col("_rows")) - 1
    numbered = blocks.withColumn("_copy", F.explode(F.sequence("_block", last)))
    # Nulls are skipped by the hash, so their places are part of it.
    nulls = F.concat(*[F.col(name).isNull().cast("int").cast("string") for name in plain])
    bits = 1 << 53
    draw = F.pmod(F.xxhash64(F.lit(seed), "_copy", nulls, *plain), F.lit(bits)).cast("double") / float(bits)
    return numbered.select(*df.columns, draw.alias("_u"))


def sample_fraction(df: DataFrame, fraction: float = 0.2, seed: int = 7, key: str | None = None) -> DataFrame:
    """Bernoulli sample without replacement: each row kept with probability ``fraction``.

    A row is kept when its draw (``with_draws``) is below ``fraction``. With a ``key`` that identifies rows the draw comes from
    its md5 (``portable_uniform``): the sample then depends only on the keys and the seed.
    """
    if key:
        return df.where(portable_uniform(key, seed) < fraction)
    return with_draws(df, seed).where(F.col("_u") < fraction).drop("_u")


def sample_n(df: DataFrame, n: int = 2, seed: int = 7, key: str | None = None) -> DataFrame:
    """Exactly ``min(n, N)`` rows, uniformly without replacement.

    Each row draws a value (``with_draws``, or an md5 draw of ``key`` when given, ties broken by
    the key) and the ``n`` smallest win; the top-n is bounded per task, so only ``n`` rows per
    task reach the final merge.
    """
    if key:
        return df.withColumn("_u", portable_uniform(key, seed)).orderBy("_u", key).limit(n).drop("_u")
    return with_draws(df, seed).orderBy("_u").limit(n).drop("_u")


def uniform_from_key(key: str, seed: int) -> Column:
    """A value in [0, 1) drawn from a hash of ``key`` and ``seed``: the same key always draws
    the same value, whatever the partitioning or the number of executors."""
    bits = 1 << 53
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(bits)).cast("double") / float(bits)


def portable_uniform(key: str, seed: int) -> Column:
    """A value in [0, 1) from the first 8 hex digits of ``md5("<seed>:<key>")``.

    Slower than ``uniform_from_key`` but reproducible outside Spark: any engine with md5 draws
    the same value for a key, so a keyed sample can be checked or repeated elsewhere."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(1 << 32)


def assign_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 7, names=("train", "test"),
                 key: str | None = None) -> DataFrame:
    """Add a ``split`` column: each row independently goes to ``names[i]`` with probability
    ``weights[i]`` (normalised). Every row appears exactly once.

    The draw is a hash of the ``key``, if one identifies rows, or else of the whole row (``with_draws``; equal rows
    draw independently). Either way the split does not depend on how the data is partitioned."""
    total = float(sum(weights))
    drawn = df.withColumn("_u", uniform_from_key(key, seed)) if key else with_draws(df, seed)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for b, name in reversed(list(zip(bounds, names))):
        expr = F.when(F.col("_u") < b, F.lit(name)).otherwise(expr)
    return drawn.withColumn("split", expr).drop("_u")

"""Statistics and feature jobs over measurement tables.

Inputs: ``specimens`` (four plant measurements and a species) and ``listings`` (housing
listings). ``sparse_lines`` holds labelled sparse vectors as LibSVM text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur import tables
from larkspur.ml import features as fe
from larkspur.ml import stats
from larkspur.operators.parsing import parse_libsvm

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
NUM_FEATURES = 300
SEED = 7


def specimens(spark: SparkSession, folder: str) -> DataFrame:
    """The specimen measurements as stored (nulls and repeated rows included)."""
    return tables.load(spark, folder, "specimens")


def complete_specimens(spark: SparkSession, folder: str) -> DataFrame:
    """Specimens with all four measurements, plus them as a ``features`` vector."""
    return stats.complete_rows(specimens(spark, folder), MEASURES).withColumn("features", stats.dense_vector(MEASURES))


def libsvm_load(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled sparse vectors from LibSVM text: 0-based indices and values in file order."""
    return parse_libsvm(tables.load(spark, folder, "sparse_lines"))


def sparse_vectors(lines: DataFrame, keep: tuple[str, ...] = ("line_no",), size: int = NUM_FEATURES) -> DataFrame:
    """``label`` and ``features`` of LibSVM lines that have a label, as vectors of ``size`` slots."""
    rows = parse_libsvm(lines, keep).where(F.col("label").isNotNull())
    # Zeros need no entry. The entries are made before the vector, which uses them twice.
    held = rows.select(*keep, "label", F.inline(F.array(F.struct(
        F.filter(stats.sparse_entries("indices", "values", size), lambda entry: entry["value"] != 0).alias("entries")))))
    return held.select(*keep, "label", fe.sparse_vector(F.col("entries"), size).alias("features"))


def row_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """One dense row per specimen with all measurements: ``row_id, features``."""
    rows = stats.complete_rows(specimens(spark, folder), MEASURES)
    return rows.select(F.col("specimen_id").alias("row_id"), F.array(*MEASURES).alias("features"))


def describe_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each measurement."""
    return stats.describe(specimens(spark, folder), MEASURES)


def vector_column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-slot non-zeros, min, max, mean and sample variance of the sparse vectors."""
    return stats.sparse_column_stats(libsvm_load(spark, folder), "indices", "values", NUM_FEATURES)


def pearson_pair(spark: SparkSession, folder: str, x: str = "petal_length", y: str = "petal_width") -> DataFrame:
    """Pearson correlation of two measurements over rows where both are present."""
    df = specimens(spark, folder)
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    return df.agg(F.lit(x).alias("x"), F.lit(y).alias("y"), F.count_if(both).alias("n"),
                  stats.pearson(x, y).alias("r"))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """All-pairs Pearson correlations of the four measurements (complete rows)."""
    return stats.correlation_matrix(stats.complete_rows(specimens(spark, folder), MEASURES), MEASURES)


def bernoulli_sample(spark: SparkSession, folder: str, fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Each specimen row kept independently with probability ``fraction``."""
    return stats.sample_fraction(specimens(spark, folder), fraction, seed)


def sample_n(spark: SparkSession, folder: str, n: int = 2, seed: int = SEED) -> DataFrame:
    """Exactly ``n`` random specimen rows."""
    return stats.sample_n(specimens(spark, folder), n, seed)


def train_test_split(spark: SparkSession, folder: str, weights=(0.8, 0.2), seed: int = SEED) -> DataFrame:
    """Every specimen row once, marked ``train`` or ``test`` at random."""
    split = stats.assign_split(specimens(spark, folder), weights, seed)
    return split.select("split", *[c for c in specimens(spark, folder).columns])


def binarize_measure(spark: SparkSession, folder: str, column: str = "petal_width",
                     threshold: float = 0.5) -> DataFrame:
    """1.0 above the threshold, 0.0 at or below it, null for a missing value."""
    return specimens(spark, folder).select("specimen_id", F.col(column).alias("value"),
                                            fe.binarize(column, threshold).alias("binary"))


DEFAULT_SPLITS = [float("-inf"), 1.0, 2.5, 5.0, float("inf")]


def bucketize_measure(spark: SparkSession, folder: str, column: str = "petal_length",
                      splits: list[float] | None = None) -> DataFrame:
    """Fixed left-closed buckets of a measurement."""
    splits = splits or DEFAULT_SPLITS
    return specimens(spark, folder).select("specimen_id", F.col(column).alias("value"),
                                            fe.bucketize(column, splits).alias("bucket"))


def quantile_bins(spark: SparkSession, folder: str, column: str = "sepal_length", n: int = 3) -> DataFrame:
    """Approximately equal-frequency buckets of a measurement."""
    binned = fe.quantile_bins(specimens(spark, folder), column, n)
    return binned.select("specimen_id", F.col(column).alias("value"), "bucket")


def index_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Species with their row count and numeric label, most frequent first."""
    return fe.label_counts(specimens(spark, folder), "species")


def restore_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric species labels and the names recovered from them alone."""
    df = specimens(spark, folder)
    model = fe.label_indexer("species", "label").fit(df)
    indexed = model.transform(df)
    restored = fe.restore_labels(indexed, "label", "restored", model.labels)
    return restored.select("specimen_id", "species", "label", "restored")


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator vector of the listing type with every category kept."""
    encoded = fe.one_hot(tables.load(spark, folder, "listings"), "type")
    return encoded.select("listing_id", "type", F.col("type_index"), "one_hot")


def standardize_features(spark: SparkSession, folder: str, with_mean: bool = False,
                         with_std: bool = True) -> DataFrame:
    """Measurements scaled to unit sample standard deviation, optionally centred."""
    return fe.standardize(complete_specimens(spark, folder), "features", with_mean, with_std).select(
        "specimen_id", "scaled")


def min_max_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements rescaled to [0, 1]."""
    return fe.min_max_scale(complete_specimens(spark, folder), "features").select("specimen_id", "scaled")


def chi_square_select(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Chi-square statistic, degrees of freedom and p-value of each measurement against the
    species, with the ``k`` most dependent measurements selected."""
    return fe.chi_square_scores(stats.complete_rows(specimens(spark, folder), MEASURES), "species", MEASURES, k)


def pca_projection(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Measurements projected onto their first ``k`` principal components."""
    return fe.pca(complete_specimens(spark, folder), "features", k).select("specimen_id", "pc")


_COMPLETE = "SELECT * FROM specimens WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in MEASURES)

ROW_MATRIX_SQL = f"SELECT specimen_id AS row_id, [{', '.join(MEASURES)}] AS features FROM ({_COMPLETE}) s"

DESCRIBE_MEASURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev, min({c}) AS min, max({c}) AS max FROM specimens"
    for c in MEASURES)

PEARSON_PAIR_SQL = """
SELECT 'petal_length' AS x, 'petal_width' AS y,
       count(*) FILTER (WHERE petal_length IS NOT NULL AND petal_width IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE petal_length IS NOT NULL AND petal_width IS NOT NULL) >= 2
             AND stddev_samp(petal_length) FILTER (WHERE petal_width IS NOT NULL) > 0
             AND stddev_samp(petal_width) FILTER (WHERE petal_length IS NOT NULL) > 0
            THEN corr(petal_length, petal_width) END AS r
FROM specimens
"""

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, " + ("1.0 + 0 * count(*)" if a == b else f"corr({a}, {b})") + f" AS r FROM ({_COMPLETE}) s"
    for a in MEASURES for b in MEASURES)

BINARIZE_MEASURE_SQL = """
SELECT specimen_id, petal_width AS value,
       CASE WHEN petal_width > 0.5 THEN 1.0 WHEN petal_width IS NOT NULL THEN 0.0 END AS binary
FROM specimens
"""

BUCKETIZE_MEASURE_SQL = """
SELECT specimen_id, petal_length AS value,
       CASE WHEN petal_length < 1.0 THEN 0.0 WHEN petal_length < 2.5 THEN 1.0 WHEN petal_length < 5.0 THEN 2.0
            WHEN petal_length IS NOT NULL THEN 3.0 END AS bucket
FROM specimens
"""

INDEX_LABELS_SQL = """
SELECT species, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, species) - 1 AS DOUBLE) AS label
FROM specimens GROUP BY species
"""

RESTORE_LABELS_SQL = f"""
SELECT s.specimen_id, s.species, l.label, s.species AS restored
FROM specimens s JOIN ({INDEX_LABELS_SQL}) l USING (species)
"""

MIN_MAX_SCALE_SQL = f"""
SELECT specimen_id, [{', '.join(
    f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.5 ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END"
    for c in MEASURES)}] AS scaled
FROM ({_COMPLETE}) s
"""

STANDARDIZE_FEATURES_SQL = f"""
SELECT specimen_id, [{', '.join(
    f"CASE WHEN stddev_samp({c}) OVER () = 0 THEN 0.0 ELSE {c} / stddev_samp({c}) OVER () END" for c in MEASURES)}] AS scaled
FROM ({_COMPLETE}) s
"""

LIBSVM_LOAD_SQL = """
WITH p AS (SELECT line_no, string_split(regexp_replace(value, '^[\\s\\p{Z}\\x{85}]+|[\\s\\p{Z}\\x{85}]+$', '', 'g'), ' ') AS p
           FROM sparse_lines),
q AS (SELECT line_no, p[1] AS l, list_filter(p[2:], lambda x: x <> '') AS pairs FROM p)
SELECT line_no, TRY_CAST(l AS DOUBLE) AS label,
       list_transform(pairs, lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER) - 1) AS indices,
       list_transform(pairs, lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS "values"
FROM q
"""

ONE_HOT_ENCODE_SQL = """
WITH l AS (SELECT type, CAST(row_number() OVER (ORDER BY count(*) DESC, type) - 1 AS DOUBLE) AS type_index
           FROM listings WHERE type IS NOT NULL GROUP BY type),
k AS (SELECT count(*) AS n FROM l)
SELECT x.listing_id, x.type, l.type_index,
       list_transform(range(k.n), lambda i: CASE WHEN i = l.type_index THEN 1.0 ELSE 0.0 END) AS one_hot
FROM listings x JOIN l USING (type), k
"""

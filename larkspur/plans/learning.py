"""Model jobs: classifiers, regressions, clustering, evaluation, tuning and persistence.

Inputs: ``specimens`` (multiclass species), ``sparse_lines`` (binary labels, sparse vectors)
and ``listings`` (prices). Every job splits before it fits and seeds every random choice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur import tables
from larkspur.ml import features as fe
from larkspur.ml import models as mdl
from larkspur.ml import stats
from larkspur.plans.measures import MEASURES, SEED, complete_specimens, sparse_vectors
from larkspur.session import cut_lineage, fresh_folder


#: Training rows in one partition.
PART_ROWS = 20_000


def _split(df: DataFrame, seed: int = SEED, key: str | None = None, prepare=None) -> tuple[DataFrame, DataFrame]:
    """Seeded 0.8/0.2 split, checkpointed to the shared folder: every fit and score after it
    reads the same rows, and a lost executor recomputes from the checkpoint, not the parse.

    Trees draw their samples partition by partition. Rows are therefore dealt and sorted by their id (the ``key`` or first
    column), in as many parts as their number asks for, so that a model doesn't depend on files or cores. ``prepare``
    works on the dealt rows: costly steps there are spread evenly even if all rows come from one file."""
    place = key or df.columns[0]
    dealt = stats.assign_split(df, (0.8, 0.2), seed, key=key).repartition(1 + df.count() // PART_ROWS, place)
    marked = cut_lineage((prepare(dealt) if prepare else dealt).sortWithinPartitions(place))
    return marked.where(F.col("split") == "train").drop("split"), marked.where(F.col("split") == "test").drop("split")


# ---------------------------------------------------------------- species decision tree

def _species_tree(spark: SparkSession, folder: str, seed: int = SEED):
    data = complete_specimens(spark, folder)
    train, test = _split(data, seed)
    indexer = fe.label_indexer("species", "label").fit(train)
    tree = mdl.decision_tree("entropy", 5, seed=seed).fit(indexer.transform(train))
    to_name = IndexToString(inputCol="prediction", outputCol="prediction_name", labels=indexer.labels)

    def score(rows: DataFrame) -> DataFrame:
        return to_name.transform(tree.transform(rows))
    return train, test, score


def decision_tree_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Species predicted by an entropy tree (depth 5) for the held-out specimens."""
    _, test, score = _species_tree(spark, folder)
    return score(test).select("specimen_id", "species", F.col("prediction_name").alias("prediction"))


def accuracy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the species tree on its training rows and on the held-out rows."""
    train, test, score = _species_tree(spark, folder)
    parts = [score(rows).agg(F.lit(name).alias("split"), F.count(F.lit(1)).alias("rows"),
                             mdl.accuracy(None, "species", "prediction_name").alias("accuracy"))
             for name, rows in (("train", train), ("test", test))]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- sparse-vector classifiers

def _binary_scores(spark: SparkSession, folder: str, estimator, seed: int = SEED):
    lines = tables.load(spark, folder, "sparse_lines").select("line_no", "value")
    train, test = _split(lines, seed, key="line_no", prepare=lambda rows: sparse_vectors(rows, ("line_no", "split")))
    model = estimator.fit(train)

    def score(rows: DataFrame) -> DataFrame:
        scored = model.transform(rows)
        return scored.select("line_no", "label", mdl.class_one_probability(scored).alias("probability"),
                             F.col("prediction"))
    return train, test, score


def random_forest_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Class-1 probability and prediction of a 20-tree forest for the held-out vectors."""
    _, test, score = _binary_scores(spark, folder, mdl.random_forest(20, "auto", 0.8, 5, "gini", SEED))
    return _threshold(score(test))


def _threshold(scored: DataFrame) -> DataFrame:
    return scored.select("line_no", "label", "probability",
                         F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def logistic_regression_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Class-1 probability and prediction of an unpenalised logistic regression."""
    _, test, score = _binary_scores(spark, folder, mdl.logistic_regression(20, 0.5, 0.0, 0.5))
    return _threshold(score(test))


def binary_tree_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Class-1 share of the leaf and prediction of an entropy tree (depth 5)."""
    _, test, score = _binary_scores(spark, folder, mdl.decision_tree("entropy", 5, seed=SEED))
    return _threshold(score(test))


def roc_auc_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact area under the ROC curve of the forest's scores on train and test rows."""
    train, test, score = _binary_scores(spark, folder, mdl.random_forest(20, "auto", 0.8, 5, "gini", SEED))
    rows = []
    for name, part in (("train", train), ("test", test)):
        scored = score(part).persist()
        rows.append((name, scored.count(), mdl.roc_auc(scored, "label", "probability")))
        scored.unpersist()
    return spark.createDataFrame(rows, "split string, rows bigint, auc double")


# ---------------------------------------------------------------- regressions

def _priced(spark: SparkSession, folder: str, cols: list[str]) -> DataFrame:
    return stats.complete_rows(tables.load(spark, folder, "listings"), cols)


def _coefficients(spark: SparkSession, model, names: list[str]) -> DataFrame:
    rows = [("intercept", float(model.intercept))] + [(n, float(c)) for n, c in zip(names, model.coefficients)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def linear_regression_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of price on floor area: intercept and slope."""
    model = mdl.linear_fit(_priced(spark, folder, ["price", "square"]), ["square"], "price")
    return _coefficients(spark, model, ["square"])


def house_price_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares of price on area and the listing type's numeric index."""
    rows = _priced(spark, folder, ["price", "square", "type"])
    indexed = fe.label_indexer("type", "type_index").fit(rows).transform(rows)
    model = mdl.linear_fit(indexed, ["square", "type_index"], "price")
    return _coefficients(spark, model, ["square", "type_index"])


def regression_fit_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """n, r2, mae, mse and rmse of the price-on-area line on its own rows."""
    rows = _priced(spark, folder, ["price", "square"])
    model = mdl.linear_fit(rows, ["square"], "price")
    e = F.col("price") - (F.lit(float(model.intercept)) + F.lit(float(model.coefficients[0])) * F.col("square"))
    with_e = rows.select("price", e.alias("e"))
    agg = with_e.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("e") * F.col("e")).alias("mse"),
                     F.avg(F.abs("e")).alias("mae"), F.sum(F.col("e") * F.col("e")).alias("sse"),
                     F.var_pop("price").alias("vp"))
    return agg.select("n", (1 - F.col("sse") / (F.col("vp") * F.col("n"))).alias("r2"), "mae", "mse",
                      F.sqrt("mse").alias("rmse"))


# ---------------------------------------------------------------- clustering

def kmeans_assignment(spark: SparkSession, folder: str, k: int = 2, max_iter: int = 20,
                      seed: int = SEED) -> DataFrame:
    """Complete specimens with their k-means cluster: ``specimen_id, cluster, <measures>``."""
    data = complete_specimens(spark, folder).persist()
    model = mdl.kmeans(data, k, max_iter, seed)
    return model.transform(data).select("specimen_id", F.col("cluster").cast("int"), *MEASURES)


def kmeans_clusters(spark: SparkSession, folder: str, k: int = 2, max_iter: int = 20, seed: int = SEED) -> DataFrame:
    """Cluster of each complete specimen under k-means (k-means|| seeding)."""
    return kmeans_assignment(spark, folder, k, max_iter, seed).select("specimen_id", "cluster")


def summarise_clusters(assigned: DataFrame) -> DataFrame:
    """Size, centre (mean of the measurements) and within-cluster squared error per cluster,
    computed exactly from an assignment. The centres have one row per cluster, so joining
    them back is a bounded broadcast."""
    centres = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"),
                                              *[F.avg(c).alias(f"m_{c}") for c in MEASURES])
    dist = reduce(lambda a, b: a + b, [(F.col(c) - F.col(f"m_{c}")) ** 2 for c in MEASURES])
    sse = (assigned.join(F.broadcast(centres.select("cluster", *[f"m_{c}" for c in MEASURES])), "cluster")
           .groupBy("cluster").agg(F.sum(dist).alias("sse")))
    return centres.join(sse, "cluster").select(
        F.col("cluster").cast("int"), "size", F.array(*[f"m_{c}" for c in MEASURES]).alias("centre"), "sse")


def cluster_summary(spark: SparkSession, folder: str, k: int = 2, max_iter: int = 20, seed: int = SEED) -> DataFrame:
    """Size, centre and within-cluster squared error of each k-means cluster."""
    return summarise_clusters(kmeans_assignment(spark, folder, k, max_iter, seed))


def scaled_kmeans(spark: SparkSession, folder: str, k: int = 3, seed: int = SEED) -> DataFrame:
    """k-means (k = 3) on min-max scaled measurements."""
    scaled = fe.min_max_scale(complete_specimens(spark, folder), "features")
    from pyspark.ml.functions import array_to_vector
    data = scaled.withColumn("features", array_to_vector("scaled")).persist()
    model = mdl.kmeans(data, k, 20, seed)
    return model.transform(data).select("specimen_id", "species", F.col("cluster").cast("int"))


# ---------------------------------------------------------------- chains, persistence, tuning

def _chain_split(spark: SparkSession, folder: str, seed: int = SEED):
    data = stats.complete_rows(tables.load(spark, folder, "specimens"), MEASURES)
    return _split(data, seed)


def fit_staged(train: DataFrame, select_k: int | None = None, seed: int = SEED) -> PipelineModel:
    """Fit the index, assemble, (select,) scale and tree chain on training rows."""
    chain = mdl.classification_chain(MEASURES, "species", mdl.decision_tree("entropy", 5, seed=seed), select_k)
    return chain.fit(train)


def staged_classifier(spark: SparkSession, folder: str, out: str | None = None, select_k: int | None = None) -> DataFrame:
    """Index, assemble, (select,) scale and classify, fitted on train rows; the fitted chain
    is saved to ``out`` and the test rows are scored."""
    train, test = _chain_split(spark, folder)
    model = fit_staged(train, select_k)
    model.write().overwrite().save(out or fresh_folder(spark, "staged-model"))
    scored = mdl.predicted_names(model, model.transform(test))
    return scored.select("specimen_id", "species", F.col("prediction_name").alias("prediction"))


def model_save_and_score(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Predictions of the fitted chain and of the same chain saved and loaded back."""
    train, test = _chain_split(spark, folder)
    model = fit_staged(train)
    path = out or fresh_folder(spark, "saved-model")
    model.write().save(path)
    loaded = PipelineModel.load(path)
    first = mdl.predicted_names(model, model.transform(test)).select(
        *test.columns, F.col("prediction_name").alias("_first"))
    second = mdl.predicted_names(loaded, loaded.transform(first))
    return second.select("specimen_id", "species", F.col("_first").alias("prediction"),
                         F.col("prediction_name").alias("reloaded"))


GRID_DEPTHS = [3, 5, 7]


def _cross_validated(spark: SparkSession, folder: str, seed: int = SEED):
    train, test = _chain_split(spark, folder, seed)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withStd=True)
    tree = mdl.decision_tree(seed=seed)
    from pyspark.ml import Pipeline
    chain = Pipeline(stages=[fe.label_indexer("species", "label").setHandleInvalid("keep"),
                             VectorAssembler(inputCols=MEASURES, outputCol="raw"), scaler, tree])
    grid = (mdl.param_grid().addGrid(scaler.withMean, [True, False])
            .addGrid(tree.impurity, ["entropy", "gini"]).addGrid(tree.maxDepth, GRID_DEPTHS).build())
    train = train.persist()  # read by 36 fits and the final refit
    try:
        cv = mdl.cross_validate(chain, grid, 3, seed).fit(train)
    finally:
        train.unpersist()
    settings = [(pm[scaler.withMean], pm[tree.impurity], pm[tree.maxDepth], float(m))
                for pm, m in zip(grid, cv.avgMetrics)]
    return cv, settings, test


def cross_validated_tree(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """3-fold cross-validated grid over centring, impurity and depth of a scale-then-tree chain:
    mean accuracy per setting, the best one marked. The best setting is refitted on all train
    rows (``cross_validated_tree_scores`` scores the test rows with it)."""
    _, settings, _ = _cross_validated(spark, folder, seed)
    best = max(range(len(settings)), key=lambda i: (settings[i][3], -i))
    rows = [(w, imp, d, m, i == best) for i, (w, imp, d, m) in enumerate(settings)]
    return spark.createDataFrame(rows, "with_mean boolean, impurity string, max_depth int, mean_accuracy double, best boolean")


def cross_validated_tree_scores(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Test rows scored by the cross-validated chain refitted with its best setting."""
    cv, _, test = _cross_validated(spark, folder, seed)
    best = cv.bestModel
    scored = mdl.predicted_names(best, best.transform(test))
    return scored.select("specimen_id", "species", F.col("prediction_name").alias("prediction"))


def holdout_forest_search(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """One-split search over impurity, features per split and subsample rate of a 100-tree
    species forest; the best setting is refitted on all train rows."""
    train, _ = _chain_split(spark, folder, seed)
    indexer = fe.label_indexer("species", "label").fit(train)
    data = VectorAssembler(inputCols=MEASURES, outputCol="features").transform(indexer.transform(train)).persist()
    forest = mdl.random_forest(100, "sqrt", 0.5, 5, "gini", seed)
    grid = (mdl.param_grid().addGrid(forest.impurity, ["gini", "entropy"])
            .addGrid(forest.featureSubsetStrategy, ["sqrt", "onethird"])
            .addGrid(forest.subsamplingRate, [0.4, 0.5, 0.6]).build())
    tvs = mdl.holdout_search(forest, grid, 0.8, seed).fit(data)
    settings = [(pm[forest.impurity], pm[forest.featureSubsetStrategy], float(pm[forest.subsamplingRate]), float(m))
                for pm, m in zip(grid, tvs.validationMetrics)]
    best = max(range(len(settings)), key=lambda i: (settings[i][3], -i))
    rows = [(imp, fs, r, m, i == best) for i, (imp, fs, r, m) in enumerate(settings)]
    return spark.createDataFrame(rows, "impurity string, feature_subset string, subsample_rate double, accuracy double, best boolean")


def model_report(spark: SparkSession, folder: str) -> DataFrame:
    """The winning model of the cross-validated species search as a table
    ``stage, param, value``: every parameter of every stage of the refitted best chain, its
    mean cross-validated accuracy, and the decision rules of its tree, one row per rule line."""
    cv, settings, _ = _cross_validated(spark, folder)
    model = cv.bestModel
    best = max(range(len(settings)), key=lambda i: (settings[i][3], -i))
    rows = [("search", "mean_accuracy", repr(settings[best][3])), ("search", "settings_tried", str(len(settings)))]
    for i, stage in enumerate(model.stages):
        name = f"{i}:{type(stage).__name__}"
        for param, value in sorted(stage.extractParamMap().items(), key=lambda kv: kv[0].name):
            rows.append((name, param.name, str(value)))
    tree = model.stages[-1]
    for n, line in enumerate(tree.toDebugString.splitlines()):
        rows.append((f"{len(model.stages) - 1}:rules", f"line_{n:04d}", line))
    return spark.createDataFrame(rows, "stage string, param string, value string")


LINEAR_REGRESSION_FIT_SQL = """
SELECT 'intercept' AS term, regr_intercept(price, square) AS coefficient FROM listings WHERE price IS NOT NULL AND square IS NOT NULL
UNION ALL
SELECT 'square', regr_slope(price, square) FROM listings WHERE price IS NOT NULL AND square IS NOT NULL
"""

REGRESSION_FIT_METRICS_SQL = """
WITH l AS (SELECT price, square FROM listings WHERE price IS NOT NULL AND square IS NOT NULL),
c AS (SELECT regr_intercept(price, square) AS a, regr_slope(price, square) AS b, avg(price) AS mp FROM l),
e AS (SELECT price - (c.a + c.b * square) AS e, price - c.mp AS d FROM l, c)
SELECT count(*) AS n, 1 - sum(e * e) / sum(d * d) AS r2, avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse FROM e
"""

HOUSE_PRICE_REGRESSION_SQL = """
WITH l AS (SELECT price, square, type FROM listings WHERE price IS NOT NULL AND square IS NOT NULL AND type IS NOT NULL),
i AS (SELECT type, CAST(row_number() OVER (ORDER BY count(*) DESC, type) - 1 AS DOUBLE) AS z FROM l GROUP BY type),
x AS (SELECT l.price AS y, l.square AS x, i.z AS z FROM l JOIN i USING (type)),
s AS (SELECT covar_samp(x, x) AS sxx, covar_samp(x, z) AS sxz, covar_samp(z, z) AS szz,
             covar_samp(x, y) AS sxy, covar_samp(z, y) AS szy, avg(x) AS mx, avg(z) AS mz, avg(y) AS my FROM x),
b AS (SELECT (szz * sxy - sxz * szy) / (sxx * szz - sxz * sxz) AS b1,
             (sxx * szy - sxz * sxy) / (sxx * szz - sxz * sxz) AS b2, mx, mz, my FROM s)
SELECT 'intercept' AS term, my - b1 * mx - b2 * mz AS coefficient FROM b
UNION ALL SELECT 'square', b1 FROM b
UNION ALL SELECT 'type_index', b2 FROM b
"""

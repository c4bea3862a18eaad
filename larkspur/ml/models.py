"""Models, evaluation and tuning on ``pyspark.ml``.

Rules followed throughout: the train/test split happens before any stage is fitted; every
random choice is seeded; training frames are persisted for the iterations of a fit and
released afterwards.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import (IndexToString, StandardScaler, UnivariateFeatureSelector, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.ml.features import label_indexer


def decision_tree(impurity: str = "entropy", max_depth: int = 5, max_bins: int = 32, seed: int = 7,
                  label: str = "label", features: str = "features") -> DecisionTreeClassifier:
    return DecisionTreeClassifier(labelCol=label, featuresCol=features, impurity=impurity, maxDepth=max_depth,
                                  maxBins=max_bins, seed=seed)


def random_forest(trees: int = 20, subset: str = "auto", subsample: float = 0.8, max_depth: int = 5,
                  impurity: str = "gini", seed: int = 7, label: str = "label",
                  features: str = "features") -> RandomForestClassifier:
    return RandomForestClassifier(labelCol=label, featuresCol=features, numTrees=trees,
                                  featureSubsetStrategy=subset, subsamplingRate=subsample, maxDepth=max_depth,
                                  impurity=impurity, seed=seed)


def logistic_regression(max_iter: int = 20, elastic_net: float = 0.5, reg: float = 0.0,
                        threshold: float = 0.5) -> LogisticRegression:
    return LogisticRegression(maxIter=max_iter, elasticNetParam=elastic_net, regParam=reg, threshold=threshold,
                              fitIntercept=True)


def class_one_probability(scored: DataFrame) -> F.Column:
    """Probability of class 1 from a binary classifier's probability vector."""
    return F.get(vector_to_array(scored["probability"]), 1)


def classification_chain(features: list[str], label: str, classifier, select_k: int | None = None,
                         with_mean: bool = False) -> Pipeline:
    """Index the label, assemble the features, optionally keep the ``select_k`` most
    label-dependent features (chi-square), scale, then classify. The selection, when on,
    feeds the scaler."""
    # Scoring rows may carry a label the training rows never had; it gets an extra index
    # instead of failing the job (the prediction never depends on it).
    stages = [label_indexer(label, "label").setHandleInvalid("keep"), VectorAssembler(inputCols=features, outputCol="raw")]
    current = "raw"
    if select_k:
        selector = UnivariateFeatureSelector(featuresCol=current, labelCol="label", outputCol="selected",
                                             selectionMode="numTopFeatures")
        selector.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(select_k)
        stages.append(selector)
        current = "selected"
    stages.append(StandardScaler(inputCol=current, outputCol="features", withMean=with_mean, withStd=True))
    stages.append(classifier)
    return Pipeline(stages=stages)


def predicted_names(model: PipelineModel, scored: DataFrame, out: str = "prediction_name") -> DataFrame:
    """Prediction indices mapped back to label names with the chain's fitted indexer."""
    labels = model.stages[0].labels
    return IndexToString(inputCol="prediction", outputCol=out, labels=labels).transform(scored)


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> F.Column:
    """Aggregate: share of rows whose prediction equals the label."""
    return F.avg((F.col(label) == F.col(prediction)).cast("double"))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "probability_one") -> float:
    """Exact area under the ROC curve (no binning; tied scores count one half)."""
    ev = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=score, metricName="areaUnderROC",
                                       numBins=0)
    return ev.evaluate(scored.select(F.col(label).cast("double").alias(label), F.col(score).cast("double").alias(score)))


def linear_fit(df: DataFrame, features: list[str], label: str):
    """Ordinary least squares with an intercept and no penalty (normal equations)."""
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(df)
    return LinearRegression(featuresCol="features", labelCol=label, solver="normal", regParam=0.0,
                            elasticNetParam=0.0, fitIntercept=True).fit(assembled)


def kmeans(df: DataFrame, k: int = 2, max_iter: int = 20, seed: int = 7, features: str = "features"):
    return KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol=features, predictionCol="cluster").fit(df)


def multiclass_accuracy_evaluator() -> MulticlassClassificationEvaluator:
    return MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy")


def cross_validate(pipeline: Pipeline, grid, folds: int = 3, seed: int = 7, parallelism: int = 4) -> CrossValidator:
    return CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=multiclass_accuracy_evaluator(),
                          numFolds=folds, seed=seed, parallelism=parallelism)


def holdout_search(estimator, grid, train_ratio: float = 0.8, seed: int = 7,
                   parallelism: int = 4) -> TrainValidationSplit:
    return TrainValidationSplit(estimator=estimator, estimatorParamMaps=grid,
                                evaluator=multiclass_accuracy_evaluator(), trainRatio=train_ratio, seed=seed,
                                parallelism=parallelism)


def param_grid() -> ParamGridBuilder:
    return ParamGridBuilder()

"""Models and statistics: quality floors, laws and closed forms on the sf0.01 tables."""

import math

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector, Vectors
from pyspark.sql import functions as F

from larkspur.ml import features, stats
from larkspur.ml import models as mdl
from larkspur.operators.parsing import parse_libsvm
from larkspur.plans import learning, measures


def test_species_tree_floor_and_report(spark, sf001):
    scored = learning.decision_tree_classifier(spark, sf001)
    rows = scored.count()
    acc = scored.agg(F.avg((F.col("species") == F.col("prediction")).cast("double"))).first()[0]
    assert rows >= 100 and acc >= 0.85
    report = {r.split: r for r in learning.accuracy_report(spark, sf001).collect()}
    assert report["test"].rows == rows and abs(report["test"].accuracy - acc) < 1e-12
    assert report["train"].accuracy >= report["test"].accuracy - 0.05


def rank_auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1.0]
    neg = [s for l, s in zip(labels, scores) if l == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_binary_classifier_laws(spark, sf001):
    forest = learning.random_forest_classifier(spark, sf001).collect()
    assert len(forest) >= 100
    assert all((r.prediction == 1.0) == (r.probability > 0.5) for r in forest)
    auc = {r.split: r for r in learning.roc_auc_report(spark, sf001).collect()}
    assert auc["test"].rows == len(forest)
    assert abs(auc["test"].auc - rank_auc([r.label for r in forest], [r.probability for r in forest])) < 1e-9


def test_sparse_vector_floors_on_the_larger_folder(spark):
    # The sparse-vector models need more rows than features to generalise. On sf0.01 (about
    # 540 training rows for 300 features, 135 held out) their test scores swing with the split,
    # so the quality floors are checked on sf0.1.
    import os
    from tests.conftest import data_dir
    folder = os.path.join(data_dir(), "sf0.1")
    forest = learning.random_forest_classifier(spark, folder).collect()
    assert len(forest) >= 100
    assert rank_auc([r.label for r in forest], [r.probability for r in forest]) >= 0.70
    rows = learning.logistic_regression_classifier(spark, folder).collect()
    assert np.mean([r.label == r.prediction for r in rows]) >= 0.75
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    tree = learning.binary_tree_classifier(spark, folder).collect()
    assert rank_auc([r.label for r in tree], [r.probability for r in tree]) >= 0.60


def test_kmeans_assignment_is_converged(spark, sf001):
    assigned = learning.kmeans_assignment(spark, sf001).persist()
    rows = assigned.select("cluster", *measures.MEASURES).toPandas()
    assert rows["cluster"].nunique() == 2
    x = rows[measures.MEASURES].to_numpy()
    centres = np.stack([x[rows["cluster"] == c].mean(axis=0) for c in range(2)])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), rows["cluster"].to_numpy()]
    assert (own <= 1.001 * d.min(axis=1) + 1e-12).mean() > 0.99
    summary = {r.cluster: r for r in learning.summarise_clusters(assigned).collect()}
    for c in range(2):
        members = x[rows["cluster"] == c]
        assert summary[c].size == len(members)
        assert np.allclose(summary[c].centre, members.mean(axis=0), rtol=1e-9)
        assert math.isclose(summary[c].sse, ((members - members.mean(axis=0)) ** 2).sum(), rel_tol=1e-9)


def test_scaled_kmeans_matches_species(spark, sf001):
    rows = learning.scaled_kmeans(spark, sf001).toPandas()
    majority = rows.groupby("cluster")["species"].agg(lambda s: s.value_counts().iloc[0]).sum()
    assert rows["cluster"].nunique() == 3 and majority / len(rows) >= 0.75


def test_chain_save_load_and_floor(spark, sf001, tmp_path):
    rows = learning.model_save_and_score(spark, sf001, out=str(tmp_path / "m")).collect()
    assert len(rows) >= 100 and all(r.prediction == r.reloaded for r in rows)
    assert np.mean([r.prediction == r.species for r in rows]) >= 0.85
    staged = learning.staged_classifier(spark, sf001, out=str(tmp_path / "s"), select_k=3).collect()
    assert np.mean([r.prediction == r.species for r in staged]) >= 0.85


def test_tuning_grids(spark, sf001):
    cv = learning.cross_validated_tree(spark, sf001).collect()
    assert len(cv) == 12 and sum(r.best for r in cv) == 1
    best = [r for r in cv if r.best][0]
    assert best.mean_accuracy == max(r.mean_accuracy for r in cv) and best.mean_accuracy >= 0.85
    scored = learning.cross_validated_tree_scores(spark, sf001).collect()
    assert len(scored) >= 100 and np.mean([r.prediction == r.species for r in scored]) >= 0.85
    tvs = learning.holdout_forest_search(spark, sf001).collect()
    assert len(tvs) == 12 and sum(r.best for r in tvs) == 1
    assert max(r.accuracy for r in tvs) >= 0.85
    report = learning.model_report(spark, sf001)
    depth = report.where((F.col("param") == "maxDepth") & F.col("stage").endswith("Model")).first().value
    assert int(depth) == best.max_depth
    assert float(report.where(F.col("param") == "mean_accuracy").first().value) == best.mean_accuracy
    assert report.where(F.col("stage").endswith(":rules")).count() > 1


def test_sampling_laws(spark, sf001):
    data = measures.specimens(spark, sf001)
    n = data.count()
    sample = measures.bernoulli_sample(spark, sf001)
    k = sample.count()
    assert abs(k - 0.2 * n) <= 5 * math.sqrt(n * 0.16)
    assert sample.exceptAll(data).count() == 0
    assert sorted(sample.collect()) == sorted(measures.bernoulli_sample(spark, sf001).collect())
    assert measures.sample_n(spark, sf001, n=2).count() == 2
    assert measures.sample_n(spark, sf001, n=n + 5).count() == n
    split = measures.train_test_split(spark, sf001)
    assert split.drop("split").exceptAll(data).count() == 0 and data.exceptAll(split.drop("split")).count() == 0
    train = split.where("split = 'train'").count()
    assert abs(train - 0.8 * n) <= 5 * math.sqrt(n * 0.16)


def test_quantile_bins_ranks(spark, sf001):
    rows = measures.quantile_bins(spark, sf001).toPandas()
    values = np.sort(rows["value"].to_numpy())
    n = len(values)
    bounds = sorted({rows[rows["bucket"] == b]["value"].min() for b in rows["bucket"].unique() if b > 0})
    for b in bounds:
        lo, hi = np.searchsorted(values, b, "left"), np.searchsorted(values, b, "right")
        assert any(abs(r - i * n / 3) <= 0.001 * n + 1 for i in (1, 2) for r in range(lo, hi + 1))


def test_chi_square_and_pca(spark, sf001):
    chi = {r.feature: r for r in measures.chi_square_select(spark, sf001).collect()}
    data = measures.complete_specimens(spark, sf001).select("species", *measures.MEASURES).toPandas()
    for f in measures.MEASURES:
        table = data.groupby([f, "species"]).size().unstack(fill_value=0).to_numpy().astype(float)
        expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
        stat = ((table - expected) ** 2 / expected).sum()
        assert math.isclose(chi[f].statistic, stat, rel_tol=1e-9)
        assert chi[f].dof == (table.shape[0] - 1) * (table.shape[1] - 1)
    assert sum(r.selected for r in chi.values()) == 2
    pc = measures.pca_projection(spark, sf001).toPandas()
    x = data[measures.MEASURES].to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    got = np.stack(pc["pc"].to_numpy())
    want = x @ top
    for j in range(2):
        assert np.allclose(np.abs(got[:, j]), np.abs(want[:, j]), rtol=1e-6, atol=1e-6)


def test_vector_column_stats(spark, sf001):
    stats = {r.slot: r for r in measures.vector_column_stats(spark, sf001).collect()}
    rows = measures.libsvm_load(spark, sf001).collect()
    dense = np.zeros((len(rows), 300))
    for i, r in enumerate(rows):
        for j, v in zip(r.indices, r["values"]):
            dense[i, j] = v
    for s in (0, 1, 7, 150, 299):
        assert stats[s].nonzeros == int((dense[:, s] != 0).sum())
        assert math.isclose(stats[s].mean, dense[:, s].mean(), rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(stats[s].variance, dense[:, s].var(ddof=1), rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("with_mean", [True, False])
def test_standardize_centring(spark, sf001, with_mean):
    got = np.stack(measures.standardize_features(spark, sf001, with_mean=with_mean).toPandas()["scaled"].to_numpy())
    x = measures.complete_specimens(spark, sf001).select(*measures.MEASURES).toPandas().to_numpy()
    want = ((x - x.mean(0)) if with_mean else x) / x.std(0, ddof=1)
    assert np.allclose(np.sort(got, axis=0), np.sort(want, axis=0), rtol=1e-9)


def test_keyed_samples_agree_with_duckdb(spark, sf001):
    import os
    from tests.oracle import duck_rows
    lines = measures.libsvm_load(spark, sf001).select("line_no", "label")
    draw = "CAST(('0x' || substr(md5('7:' || CAST(line_no AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0"
    got = sorted(r.line_no for r in stats.sample_fraction(lines, 0.2, 7, key="line_no").collect())
    _, want = duck_rows(sf001, f"SELECT line_no FROM sparse_lines WHERE {draw} < 0.2")
    assert got == sorted(r[0] for r in want) and abs(len(got) - 0.2 * lines.count()) <= 5 * math.sqrt(lines.count() * 0.16)
    first = [r.line_no for r in stats.sample_n(lines, 5, 7, key="line_no").collect()]
    _, top = duck_rows(sf001, f"SELECT line_no FROM sparse_lines ORDER BY {draw}, line_no LIMIT 5")
    assert sorted(first) == sorted(r[0] for r in top)
    assert os.path.exists(sf001)


def test_samples_do_not_depend_on_the_layout(spark, sf001):
    rows = measures.specimens(spark, sf001)
    rows = rows.union(rows.limit(1).crossJoin(spark.range(9000)).drop("id"))  # one row many times
    layouts = [rows, rows.repartition(13), rows.orderBy("petal_width").coalesce(3)]
    draws = [lambda df: stats.sample_fraction(df, 0.3, 5), lambda df: stats.sample_n(df, 50, 5), lambda df: stats.assign_split(df, seed=5)]
    for draw in draws:
        first, *others = (draw(layout).groupBy(*draw(layout).columns).count().collect() for layout in layouts)
        assert all(sorted(map(repr, first)) == sorted(map(repr, other)) for other in others)
    copies = stats.sample_fraction(rows, 0.3, 5).groupBy(*rows.columns).count().agg({"count": "max"}).first()[0]
    assert abs(copies - 2700) < 5 * math.sqrt(9000 * 0.21)


def test_chi_square_of_many_values(spark):
    rows = spark.range(40_000).select((F.col("id") % 20_000).alias("many"), F.lit(1).alias("one"), (F.col("id") % 3).alias("label"))
    found = {row.feature: row for row in features.chi_square_scores(rows, "label", ["many", "one"], 1).collect()}
    data = rows.toPandas()
    table = np.zeros((20_000, 3))
    np.add.at(table, (data["many"], data["label"]), 1)
    expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    assert found["many"].dof == 2 * 19_999 and math.isclose(found["many"].statistic, ((table - expected) ** 2 / expected).sum(), rel_tol=1e-9)
    assert (found["one"].statistic, found["one"].dof, found["one"].p_value, found["one"].selected) == (0.0, 0, 1.0, False)


@pytest.mark.parametrize("statistic, dof, tail", [(3.841459, 1, 0.05), (1.0, 2, math.exp(-0.5)), (40.0, 2, math.exp(-20)), (0.0, 4, 1.0),
                                                  (18.307038, 10, 0.05), (20000, 20000, 0.49867), (5000, 2, 0.0)])
def test_chi_square_tail(statistic, dof, tail):
    assert features.chi_square_tail(statistic, dof) == pytest.approx(tail, rel=1e-4, abs=1e-12)


def test_sparse_statistics_with_negative_values(spark):
    rows = spark.createDataFrame([([0, 2], [5.0, -1.0]), ([], []), ([2], [0.0]), ([0, 1], [1.0, 3.0])], "i array<int>, v array<double>")
    dense = np.array([[5, 0, -1, 0], [0, 0, 0, 0], [0, 0, 0, 0], [1, 3, 0, 0]], float)
    for row in stats.sparse_column_stats(rows, "i", "v", 4).collect():
        x = dense[:, row.slot]
        assert tuple(row)[1:] == pytest.approx(((x != 0).sum(), x.min(), x.max(), x.mean(), x.var(ddof=1)))


def test_forest_does_not_depend_on_the_layout(spark, sf001, tmp_path):
    for parts in (1, 7):
        measures.tables.load(spark, sf001, "sparse_lines").repartition(parts).write.parquet(str(tmp_path / str(parts) / "sparse_lines.parquet"))
    first, second = (sorted(map(tuple, learning.random_forest_classifier(spark, str(tmp_path / parts)).collect())) for parts in ("1", "7"))
    assert first == second


def test_sparse_rows_are_parsed_once_for_all_slots(spark, capsys):
    lines = spark.range(1).selectExpr("id AS line_no", "concat(id, ' 2:5 4:7 2:9') AS value")
    dense = parse_libsvm(lines).select(stats.sparse_to_dense("indices", "values", 5).alias("v"))
    assert dense.first().v == [0.0, 5.0, 0.0, 7.0, 0.0]
    capsys.readouterr()
    dense.explain()
    lookups = capsys.readouterr().out.split("array_position(")[1:]
    assert lookups and not any("split(" in lookup.split(")")[0] for lookup in lookups)


def test_vectors_of_one_file_are_made_in_many_tasks_and_keep_only_non_zeros(spark, tmp_path, monkeypatch):
    """Made-up lines: an unsorted one with a repeated and a far index, and one without a label."""
    lines = spark.range(0, 100, 1, 1).selectExpr("id AS line_no", "concat(id % 2, ' 4:7 2:5 2:9 301:1') AS value")
    lines.union(spark.createDataFrame([(100, "x 1:1")], lines.schema)).coalesce(1).write.parquet(str(tmp_path / "sparse_lines.parquet"))
    monkeypatch.setattr(learning, "PART_ROWS", 20)
    made, make = [], learning.sparse_vectors
    monkeypatch.setattr(learning, "sparse_vectors", lambda *given: made.append(given[0]) or make(*given))
    train, test, _ = learning._binary_scores(spark, str(tmp_path), mdl.decision_tree())
    assert made[0].select(F.spark_partition_id()).distinct().count() > 1
    rows = train.union(test).collect()
    assert sorted(row.line_no for row in rows) == list(range(100))
    assert {row.features for row in rows} == {Vectors.sparse(300, {1: 5.0, 3: 7.0})} and isinstance(rows[0].features, SparseVector)


def test_the_work_for_a_vector_follows_its_entries_and_not_its_slots(spark):
    """Made-up lines; no array could hold a value for each slot of these vectors."""
    size = (1 << 31) - 1
    lines = spark.createDataFrame([(0, "1 2000000000:7 2:5.25 3:0 4:NaN"), (1, "0"), (2, "x 1:1"), (3, None)], "line_no long, value string")
    first, second = measures.sparse_vectors(lines, size=size).orderBy("line_no").collect()
    assert (first.label, first.features.size, first.features.indices.tolist()) == (1.0, size, [1, 3, 1999999999])
    assert first.features.values[[0, 2]].tolist() == [5.25, 7.0] and first.features.values[1] != first.features.values[1]
    assert second.features == Vectors.sparse(size, {})

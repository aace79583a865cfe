"""Models on invented tables with a planted signal."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators import ml
from strata.operators.ml import (coefficient_table, fit_and_score, holdout_flag, importance_table, long_matrix,
                                 numeric_spec, one_hot_spec, regression_metrics, split_counts, with_features)


def planted(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x1, x2, noise = rng.normal(size=n), rng.normal(size=n), rng.normal(scale=0.01, size=n)
    cat = rng.choice(["a", "b", "c"], size=n)
    y = 3.0 * x1 - 2.0 * x2 + np.where(cat == "b", 5.0, 0.0) + 1.0 + noise
    rows = [(i, float(a), float(b), str(c), float(t)) for i, (a, b, c, t) in enumerate(zip(x1, x2, cat, y))]
    return spark.createDataFrame(rows, "id long, x1 double, x2 double, cat string, y double")


def test_holdout_is_stable_and_disjoint(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    flag = holdout_flag("k", 0.2)
    test = {r.k for r in df.filter(flag).collect()}
    again = {r.k for r in df.repartition(7).filter(flag).collect()}
    assert test == again and 0.17 < len(test) / 5000 < 0.23


def test_feature_matrix_order_and_levels(spark):
    df = planted(spark, 30)
    spec = numeric_spec(["x1", "x2"], one_hot_spec(df, ["cat"]))
    assert spec.names == ["cat_a", "cat_b", "cat_c", "x1", "x2"]
    m = long_matrix(df, "id", spec, "y")
    assert m.count() == 30 * 5
    per_row = m.filter(F.col("feature").startswith("cat_")).groupBy("id").agg(F.sum("value").alias("s")).collect()
    assert all(r.s == 1.0 for r in per_row)


def test_models_recover_the_planted_signal(spark):
    df = planted(spark)
    spec = numeric_spec(["x1", "x2"], one_hot_spec(df, ["cat"]))
    data = with_features(df, spec, "y", keep=["id"])
    flag = holdout_flag("id", 0.25)
    fit = fit_and_score(data.filter(~flag), data.filter(flag), ["id"], spec.names, {
        "ols": {}, "forest": {"numTrees": 30, "maxDepth": 6, "minInstancesPerNode": 3},
        "boosted": {"maxIter": 30, "maxDepth": 3, "stepSize": 0.3}})
    metrics = {r.model_name: r for r in regression_metrics(fit.predictions, "actual", "predicted", ["model_name"]).collect()}
    assert metrics["ols"].r2 > 0.999
    assert metrics["forest"].r2 > 0.6 and metrics["boosted"].r2 > 0.8
    coefs = {r.feature: r.coefficient for r in coefficient_table(spark, fit.models["ols"], spec.names).collect()}
    assert math.isclose(coefs["x1"], 3.0, abs_tol=0.01) and math.isclose(coefs["x2"], -2.0, abs_tol=0.01)
    imp = {r.feature: r.importance for r in importance_table(spark, fit.models["forest"], spec.names).collect()}
    assert math.isclose(sum(imp.values()), 1.0) and imp["x1"] > imp["cat_a"]
    splits = split_counts(fit.models["boosted"], len(spec.names))
    assert sum(splits) > 0 and splits[spec.names.index("x1")] > 0


def _centred_min_norm(x, y):
    xc, yc = x - x.mean(0), y - y.mean()
    beta = np.linalg.lstsq(xc, yc, rcond=None)[0]
    return beta, y.mean() - x.mean(0) @ beta


def test_least_squares_is_minimum_norm_on_collinear_one_hot(spark):
    from pyspark.ml.functions import array_to_vector

    from strata.operators.ml import LeastSquares

    rng = np.random.default_rng(7)
    n = 400
    level = rng.integers(0, 3, n)
    onehot = np.eye(3)[level]  # every level kept: the columns sum to the intercept
    other = rng.normal(size=n)
    constant = np.zeros(n)
    x = np.column_stack([onehot, other, constant])
    y = 5.0 + onehot @ np.array([1.0, -2.0, 4.0]) + 3.0 * other + rng.normal(scale=0.1, size=n)
    df = spark.createDataFrame([(list(map(float, r)), float(t)) for r, t in zip(x, y)], "x array<double>, y double")
    df = df.select(array_to_vector("x").alias("features"), F.col("y").alias("label"))
    model = LeastSquares().fit(df)
    beta, b0 = _centred_min_norm(x, y)
    assert np.allclose(model.coefficients.toArray(), beta, atol=1e-8)
    assert abs(model.intercept - b0) < 1e-8
    assert model.coefficients.toArray()[4] == 0.0
    pred = np.array([r["prediction"] for r in model.transform(df).collect()])
    assert np.allclose(pred, x @ beta + b0, atol=1e-8)


def test_least_squares_full_rank_with_mixed_scales(spark):
    from pyspark.ml.functions import array_to_vector

    from strata.operators.ml import LeastSquares

    rng = np.random.default_rng(11)
    n = 300
    gdp = rng.uniform(5e4, 2e5, n)
    rate = rng.uniform(0.3, 0.9, n)
    x = np.column_stack([gdp, rate, rate * rate, rate * gdp / 1e4])
    y = 1e-5 * gdp + 4.0 * rate - 2.0 * rate * rate + 0.01 * x[:, 3] + rng.normal(scale=0.05, size=n)
    df = spark.createDataFrame([(list(map(float, r)), float(t)) for r, t in zip(x, y)], "x array<double>, y double")
    model = LeastSquares().fit(df.select(array_to_vector("x").alias("features"), F.col("y").alias("label")))
    beta, b0 = _centred_min_norm(x, y)
    assert np.allclose(model.coefficients.toArray(), beta, rtol=1e-6, atol=1e-12)
    assert abs(model.intercept - b0) < 1e-6


def test_ridge_matches_the_closed_form(spark):
    from pyspark.ml.functions import array_to_vector

    from strata.operators.ml import LeastSquares

    rng = np.random.default_rng(3)
    n = 200
    level = rng.integers(0, 3, n)
    x = np.column_stack([np.eye(3)[level], rng.normal(size=n) * 10.0])
    y = 2.0 + x @ np.array([1.0, -1.0, 0.5, 0.3]) + rng.normal(scale=0.2, size=n)
    df = spark.createDataFrame([(list(map(float, r)), float(t)) for r, t in zip(x, y)], "x array<double>, y double")
    model = LeastSquares(alpha=1.0).fit(
        df.select(array_to_vector("x").alias("features"), F.col("y").alias("label")))
    xc, yc = x - x.mean(0), y - y.mean()
    beta = np.linalg.solve(xc.T @ xc + np.eye(4), xc.T @ yc)
    assert np.allclose(model.coefficients.toArray(), beta, atol=1e-9)
    assert abs(model.intercept - (y.mean() - x.mean(0) @ beta)) < 1e-9


def test_ridge_query_uses_the_salary_split(spark, sf001):
    from strata.plans import jobs

    ridge = jobs.salary_ridge_model(spark, sf001).collect()
    assert len(ridge) == 1 and ridge[0]["model"] == "ridge_1"
    f = jobs.features(spark, sf001)
    expected = f.filter(holdout_flag("posting_id", 0.2)).count()
    assert ridge[0]["n_test"] == expected
    assert ridge[0]["rmse"] > 0


def test_wide_collinear_design_has_the_minimum_norm_solution(spark):
    from pyspark.ml.functions import array_to_vector

    from strata.operators.ml import LeastSquares

    rng = np.random.default_rng(5)
    half = rng.normal(size=(400, 100))
    x = np.hstack([half, half * 2.0])  # 200 columns of rank 100
    y = 1.0 + half @ rng.normal(size=100)
    df = spark.createDataFrame([(list(map(float, r)), float(t)) for r, t in zip(x, y)], "x array<double>, y double")
    df = df.select(array_to_vector("x").alias("features"), F.col("y").alias("label"))
    model = LeastSquares().fit(df)
    expected = np.linalg.pinv(x - x.mean(0)) @ (y - y.mean())
    assert np.allclose(model.coefficients.toArray(), expected, atol=1e-6)
    errors = model.transform(df).agg(F.max(F.abs(F.col("label") - F.col("prediction")))).first()[0]
    assert errors < 1e-6


def test_ridge_query_matches_numpy_on_the_same_split(spark, sf001):
    from strata.plans import jobs

    f = jobs.features(spark, sf001)
    spec = jobs.salary_spec(f)
    data = with_features(f, spec, "salary_mid_w", keep=["posting_id"]).withColumn(
        "test", holdout_flag("posting_id", 0.2)).toPandas()
    x = np.array([v.toArray() for v in data["features"]])
    y = data["label"].to_numpy()
    test = data["test"].to_numpy()
    xtr, ytr = x[~test], y[~test]
    mean_x, mean_y = xtr.mean(0), ytr.mean()
    beta = np.linalg.solve((xtr - mean_x).T @ (xtr - mean_x) + np.eye(x.shape[1]), (xtr - mean_x).T @ (ytr - mean_y))
    pred = mean_y + (x[test] - mean_x) @ beta
    err = y[test] - pred
    r2 = 1 - (err @ err) / ((y[test] - y[test].mean()) @ (y[test] - y[test].mean()))
    row = jobs.salary_ridge_model(spark, sf001).collect()[0]
    assert row["n_test"] == test.sum()
    assert row["r2"] == pytest.approx(round(r2, 4), abs=1e-4)
    assert row["rmse"] == pytest.approx(round(float(np.sqrt((err ** 2).mean())), 4), abs=1e-3)
    assert row["mae"] == pytest.approx(round(float(np.abs(err).mean()), 4), abs=1e-3)


def test_columns_with_very_many_missing_and_no_levels(spark):
    from strata.operators.ml import LeastSquares

    rows = [(k, f"v{k % 1500:04d}", ["", "b", None][k % 3], None, float(k % 1500 == 7)) for k in range(3000)]
    df = spark.createDataFrame(rows, "id long, many string, few string, none string, y double")
    spec = numeric_spec(["id"], one_hot_spec(df, ["many", "few", "none"]))
    assert spec.names == [*(f"many_v{k:04d}" for k in range(1500)), "few_", "few_b", "id"]
    cells = long_matrix(df.filter("id < 3"), "id", spec, "y").filter("value != 0").collect()
    assert {(r["id"], r["feature"]) for r in cells} == {
        (0, "many_v0000"), (0, "few_"), (1, "many_v0001"), (1, "few_b"), (1, "id"), (2, "many_v0002"), (2, "id")}
    unseen = spark.createDataFrame([(0, "new", "new", "new", 0.0)], df.schema)
    assert with_features(unseen, spec, "y").first()["features"].numNonzeros() == 0
    model = LeastSquares(alpha=1e-6).fit(with_features(df, spec, "y"))
    assert model.coefficients[7] == pytest.approx(1.0, abs=1e-2)


def test_trees_of_many_rows_grow_on_merged_ones(spark, monkeypatch):
    grown = []

    def seen(kind, **params):
        model = regressor(kind, **params)

        class Seen:
            def fit(self, rows):
                grown.append((kind, rows.count(), rows.agg(F.sum("weight")).first()[0] if "weight" in rows.columns else None))
                return model.fit(rows)
        return Seen()

    regressor = ml.make_regressor
    monkeypatch.setattr(ml, "make_regressor", seen)
    monkeypatch.setattr(ml, "TREE_ROWS", 500)
    df = spark.range(20_000).select("id", (F.col("id") % 7).alias("a"), (F.col("id") % 5).alias("b"), F.rand(1).alias("noise"))
    # One leaf would hold the 5 rows with a = 50 alone, which are too few for one.
    df = df.withColumn("a", F.when(F.col("id") < 5, 50).otherwise(F.col("a"))).withColumn("y", F.col("a") * F.col("b") + F.col("noise"))
    data = with_features(df, numeric_spec(["a", "b"]), "y", keep=["id"])
    test = data.filter(F.col("id") % 50 == 49)
    fit = fit_and_score(data, test, ["id"], ["a", "b"], {
        "ols": {}, "tree": {"kind": "forest", "numTrees": 1, "bootstrap": False, "maxDepth": 8, "minInstancesPerNode": 6},
        "forest": {"numTrees": 10, "maxDepth": 8}, "boosted": {"maxIter": 10, "stepSize": 0.5, "subsamplingRate": 0.8}})
    assert fit.n_train == 20_000
    for kind, n, weight in grown:
        assert n == 20_000 if kind == "ols" else n < 600 and weight == 20_000
    whole = regressor("forest", numTrees=1, bootstrap=False, maxDepth=8, minInstancesPerNode=6).fit(data)
    values = lambda model: [r[0] for r in model.transform(data.filter("id < 100")).orderBy("id").select("prediction").collect()]
    assert values(fit.models["tree"]) == pytest.approx(values(whole))
    for r in regression_metrics(fit.predictions, "actual", "predicted", ["model_name"]).collect():
        assert r.n_test == 400 and (r.model_name == "ols" or r.r2 > 0.98)


def test_boosted_trees_grow_on_as_few_rows_when_there_are_more(spark, monkeypatch):
    grown = []

    def seen(kind, **params):
        class Seen:
            def fit(self, rows):
                grown.append((rows.count(), rows.rdd.getNumPartitions(), rows.agg(F.sum("weight")).first()[0]))
                return regressor(kind, **params).fit(rows)
        return Seen()

    regressor = ml.make_regressor
    monkeypatch.setattr(ml, "make_regressor", seen)
    monkeypatch.setattr(ml, "TREE_ROWS", 20_000)
    for n in (5_000, 20_000):
        df = spark.range(n).select("id", (F.col("id") % 7).alias("a"), (F.col("id") % 5).alias("b"), (F.col("id") % 35).alias("y"))
        data = with_features(df, numeric_spec(["a", "b"]), "y", keep=["id"])
        fit_and_score(data, data, ["id"], ["a", "b"], {"boosted": {"maxIter": 2}})
    assert [(parts, weight) for _, parts, weight in grown] == [(1, 5_000), (1, 20_000)]
    assert all(rows <= 2_035 for rows, *_ in grown)


def test_training_sets_leave_cores_to_models_fitted_beside_them(spark):
    cores = spark.sparkContext.defaultParallelism
    assert cores >= 4
    parts = {n: ml.right_size(spark.range(n)).rdd.getNumPartitions() for n in (0, 10_000, 10_000 * cores, 200_000 * cores)}
    assert parts == {0: 1, 10_000: 1, 10_000 * cores: cores // 2, 200_000 * cores: 2 * cores}

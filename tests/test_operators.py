"""Statistics, cleaning, lookup and text operators on small invented tables, against brute-force values."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators.clean import collapse_rare, impute_median
from strata.operators.ml import adjusted_r2, regression_metrics
from strata.operators.relational import latest_per_key, lookup_default, lookup_frequent, lookup_strict
from strata.operators.stats import (average_ranks, box_stats, corr_matrix, histogram, kde_curve, pearson,
                                    spearman_by_group, value_shares, zero_filled_counts)
from strata.operators.text import collocations, tfidf, top_terms
from tests.conftest import rows


def test_impute_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert [r[0] for r in impute_median(df, ["x"]).collect()] == [1.0, 2.0, 3.0, 10.0, 2.5]


def test_collapse_rare_ties_by_value(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "v string")
    assert sorted(r[0] for r in collapse_rare(df, "v", 2).collect()) == ["a", "a", "b", "other"]


def test_lookup_default_and_strict(spark):
    left = spark.createDataFrame([("x", 2020), ("y", 2021)], "city string, year int")
    dim = spark.createDataFrame([("x", 2020, 50.0)], "city string, year int, urban_rate double")
    out = rows(lookup_default(left, dim, ["city", "year"], "urban_rate", 67.0), "city", "urban_rate")
    assert out == [("x", 50.0), ("y", 67.0)]
    ages = spark.createDataFrame([(2020, 1.0)], "year int, a double")
    with pytest.raises(Exception):
        lookup_strict(left, ages, "year", ["a"]).collect()
    assert lookup_strict(left.filter("year = 2020"), ages, "year", ["a"]).collect()[0]["a"] == 1.0


def test_latest_per_key_breaks_ties(spark):
    df = spark.createDataFrame([("k", 1, 5, "old"), ("k", 2, 5, "new"), ("k", 2, 4, "mid")], "k string, t int, id int, v string")
    assert latest_per_key(df, ["k"], ["t", "id"], ["v"]).collect()[0]["v"] == "new"
    assert latest_per_key(df, ["k"], ["t", "id"], ["v"], smallest=True).collect()[0]["v"] == "old"


def test_value_shares_counts_null_keys_in_total(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    out = dict((r[0], (r[1], r[2])) for r in value_shares(df, "k").collect())
    assert out["a"] == (2, 50.0) and out["b"] == (1, 25.0) and out[None] == (1, 25.0)


def test_pearson_constant_and_single_row_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    assert df.agg(pearson("x", "y")).collect()[0][0] is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert one.agg(pearson("x", "y")).collect()[0][0] is None


def test_spearman_uses_average_ranks(spark):
    df = spark.createDataFrame([("g", 1.0, 1.0), ("g", 2.0, 2.0), ("g", 2.0, 3.0), ("g", 3.0, 4.0)],
                               "g string, x double, y double")
    ranked = average_ranks(average_ranks(df, "g", "x", "rx"), "g", "y", "ry")
    r = ranked.groupBy("g").agg(pearson("rx", "ry")).collect()[0][1]
    assert round(r, 4) == 0.9487


def test_corr_matrix_matches_numpy(spark):
    rng = np.random.default_rng(7)
    data = rng.normal(size=(50, 3))
    df = spark.createDataFrame([tuple(map(float, r)) for r in data], "a double, b double, c double")
    m = {(r.col_a, r.col_b): r.r for r in corr_matrix(df, ["a", "b", "c"]).collect()}
    ref = np.corrcoef(data.T)
    for i, a in enumerate("abc"):
        for j, b in enumerate("abc"):
            assert math.isclose(m[(a, b)], ref[i, j], abs_tol=1e-12)


def test_histogram_edges_and_counts(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    out = rows(histogram(df, "x", 2), "bin", "lo", "hi", "count")
    assert out == [(0, 0.0, 5.0, 1), (1, 5.0, 10.0, 2)]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert [r["count"] for r in histogram(const, "x", 4).orderBy("bin").collect()] == [2, 0, 0, 0]


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(3)
    data = rng.gamma(2.0, 10.0, size=500)
    df = spark.createDataFrame([(float(v),) for v in data], "x double")
    ours = [r["count"] for r in histogram(df, "x", 40).orderBy("bin").collect()]
    ref, _ = np.histogram(data, bins=40)
    assert ours == ref.tolist()


def test_box_stats(spark):
    df = spark.createDataFrame([("g", v) for v in (1.0, 2.0, 3.0, 10.0)], "g string, v double")
    r = box_stats(df, "v", "g").collect()[0]
    assert (r.q1, r.median, r.q3) == (1.75, 2.5, 4.75)
    assert (r.low_whisker, r.high_whisker, r.outliers) == (1.0, 3.0, 1)


def test_zero_filled_counts(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y"), (None, "x")], "r string, c string")
    out = rows(zero_filled_counts(df, "r", "c", "n"))
    assert out == [("a", "x", 2), ("a", "y", 0), ("b", "x", 0), ("b", "y", 1), (None, "x", 1), (None, "y", 0)]


def test_kde_matches_brute_force(spark):
    vals = [1.0, 2.0, 2.0, 5.0, 9.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    out = {r.point: r for r in kde_curve(df, "x", points=200, hist_bins=40).collect()}
    n, sd = len(vals), float(np.std(vals, ddof=1))
    h = sd * n ** -0.2
    xs = np.linspace(1.0, 9.0, 200)
    dens = [sum(math.exp(-0.5 * ((x - v) / h) ** 2) for v in vals) / (n * h * math.sqrt(2 * math.pi)) for x in xs]
    assert len(out) == 200
    for i in (0, 57, 199):
        assert math.isclose(out[i].density, dens[i], rel_tol=1e-9)
        assert math.isclose(out[i].scaled, dens[i] * n * 8.0 / 40, rel_tol=1e-9)
    assert kde_curve(spark.createDataFrame([(1.0,)], "x double"), "x").count() == 0


def test_tfidf_prunes_common_terms_and_normalises(spark):
    toks = spark.createDataFrame([(1, "aa"), (1, "bb"), (2, "aa"), (2, "cc")], "doc int, token string")
    w = tfidf(toks, "doc", F.lit(2))
    assert rows(w, "doc", "term", "weight") == [(1, "bb", 1.0), (2, "cc", 1.0)]
    top = top_terms(w, "doc", 15)
    assert top.count() == 2


def test_collocations_brute_force(spark):
    docs = spark.createDataFrame([(1, ["a", "b", "a", "b"]), (2, ["a", "b", "c"]), (3, ["c", "d"])],
                                 "doc int, toks array<string>")
    got = {(r.a, r.b): (r.pair_count, r.g2) for r in collocations(docs, "doc", F.col("toks"), -1.0).collect()}
    pairs = [("a", "b"), ("b", "a"), ("a", "b"), ("a", "b"), ("b", "c"), ("c", "d")]
    n = len(pairs)

    def xlx(v):
        return v * math.log(v) if v > 0 else 0.0

    for (a, b), (cnt, g2) in got.items():
        k11 = sum(1 for p in pairs if p == (a, b))
        ra = sum(1 for p in pairs if p[0] == a)
        cb = sum(1 for p in pairs if p[1] == b)
        k12, k21 = ra - k11, cb - k11
        k22 = n - k11 - k12 - k21
        ref = 2 * (xlx(k11) + xlx(k12) + xlx(k21) + xlx(k22) - xlx(ra) - xlx(n - ra) - xlx(cb) - xlx(n - cb) + xlx(n))
        assert cnt == k11 and math.isclose(g2, ref, abs_tol=1e-9)
    assert set(got) == set(pairs)


def test_metrics_and_adjusted_r2(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.5)], "label double, prediction double")
    m = regression_metrics(df).collect()[0]
    assert math.isclose(m.r2, 0.75) and math.isclose(m.mae, 1 / 3) and math.isclose(m.rmse, math.sqrt(0.5 / 3))
    adj = spark.range(1).select(adjusted_r2(F.lit(0.5), F.lit(16), 7)).collect()[0][0]
    assert math.isclose(adj, 0.0625)


def test_exact_quantiles_on_a_hot_group(spark):
    from strata.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(1)
    data = []
    for g, n in (("hot", 3000), ("a", 7), ("b", 1), ("c", 2)):
        vals = rng.lognormal(10, 1, n)
        if g == "hot":
            vals[:50] = 1e12  # far outliers
            vals[50:400] = 5.0  # a heavy tie
        data += [(g, float(v)) for v in vals]
    data.append(("a", None))
    df = spark.createDataFrame(data, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    out = exact_quantiles(df, ["g"], "v", probs).collect()
    assert len(out) == 4 * len(probs)
    for r in out:
        ref = np.quantile([v for g, v in data if g == r.g and v is not None], r.p)
        assert math.isclose(r.q, ref, rel_tol=1e-12)


def test_average_ranks_match_brute_force_across_partitions(spark):
    from strata.operators.stats import average_ranks
    rng = np.random.default_rng(5)
    data = [("hot", int(v)) for v in rng.integers(0, 50, 800)] + [("small", int(v)) for v in rng.integers(0, 5, 9)]
    df = spark.createDataFrame(data, "g string, v long")
    got = {(r.g, r.v): r.rk for r in average_ranks(df, "g", "v", "rk", parts=7).distinct().collect()}
    for g in ("hot", "small"):
        vals = sorted(v for gg, v in data if gg == g)
        for v in set(vals):
            first = vals.index(v) + 1
            last = len(vals) - vals[::-1].index(v)
            assert got[(g, v)] == (first + last) / 2


def test_null_values_take_no_rank(spark):
    df = spark.createDataFrame([("g", v) for v in (None, 3, 1, None, 3)], "g string, v long")
    assert rows(average_ranks(df, "g", "v", "rk").select("v", "rk")) == [(1, 1.0), (3, 2.5), (3, 2.5), (None, None), (None, None)]


def test_spearman_of_joint_counts_equals_pearson_of_ranks(spark):
    rng = np.random.default_rng(8)
    data = [("hot", int(a), None if i % 17 == 0 else int(b)) for i, (a, b) in
            enumerate(zip(rng.integers(0, 40, 600), rng.integers(0, 9, 600)))] + [
            ("small", 3, 1), ("small", 4, 2), ("small", 5, 2), ("constant", 1, 1), ("constant", 1, 2), ("one", 1, 1)]
    df = spark.createDataFrame(data, "g string, a long, b long")
    found = {r.g: r.r for r in spearman_by_group(df, "g", "a", "b", "r", parts=5).collect()}
    whole = df.where("b is not null")
    ranked = average_ranks(average_ranks(whole, "g", "a", "ra", parts=3), "g", "b", "rb", parts=3)
    wanted = {r.g: r.r for r in ranked.groupBy("g").agg(pearson("ra", "rb").alias("r")).collect()}
    assert found.keys() == wanted.keys() and found["constant"] is None and found["one"] is None
    assert all(math.isclose(found[g], wanted[g], rel_tol=1e-12) for g in ("hot", "small"))


def test_rows_of_a_frequent_key_are_spread_over_tasks(spark):
    df = spark.range(30_000).select("id", F.expr("case when id = 5 then 'rare' when id % 1000 = 7 then null when id = 9 then 'unknown' else 'common' end").alias("k"))
    table = spark.createDataFrame([("rare", 1, 1.5), ("common", 29_968, 2.5), ("unused", 0, 3.5)], "k string, n long, v double")
    plain = df.join(table, "k", "left").select("id", "k", "n", "v")
    found = lookup_frequent(df, table, "k", "n")
    assert found.exceptAll(plain).isEmpty() and found.count() == 30_000
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        tasks = [r["count"] for r in lookup_frequent(df, table, "k", "n").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(tasks) == 4 and max(tasks) < 9_000


def test_naive_bayes_matches_brute_force(spark):
    from collections import Counter

    from strata.operators.text import score_naive_bayes, train_naive_bayes

    # Made-up labelled snippets for the test.
    docs = [(1, ["好", "看", "好看"], 1), (2, ["好", "好"], 1), (3, ["差", "劲", "差劲"], 0), (4, ["好", "差"], 0),
            (5, [], 1)]
    df = spark.createDataFrame(docs, "id long, toks array<string>, y int")
    model = {r["token"]: (r["log_ratio"], r["prior_log_ratio"])
             for r in train_naive_bayes(df, F.col("toks"), "y").collect()}
    c1 = Counter(t for _, toks, y in docs if y == 1 for t in toks)
    c0 = Counter(t for _, toks, y in docs if y == 0 for t in toks)
    vocab = set(c1) | set(c0)
    t1, t0, v = sum(c1.values()), sum(c0.values()), len(vocab)
    for tok in vocab:
        expected = math.log((c1[tok] + 1) / (t1 + v)) - math.log((c0[tok] + 1) / (t0 + v))
        assert model[tok][0] == pytest.approx(expected)
        assert model[tok][1] == pytest.approx(math.log(3 / 2))
    queries = spark.createDataFrame([(10, ["好", "看"]), (11, ["未知"]), (12, [])], "id long, toks array<string>")
    scored = {r["id"]: r["score"] for r in
              score_naive_bayes(queries, "id", F.col("toks"), train_naive_bayes(df, F.col("toks"), "y")).collect()}
    s = model["好"][0] + model["看"][0] + math.log(3 / 2)
    assert scored[10] == pytest.approx(1 / (1 + math.exp(-s)))
    assert scored[11] == 0.5 and scored[12] == 0.5


def test_cross_tab_of_many_columns_is_whole(spark):
    from strata.operators.stats import zero_filled_counts

    df = spark.range(0, 12_000).select(F.col("id").alias("k"), F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"))
    got = zero_filled_counts(df, "g", "k", "n").agg(F.count(F.lit(1)), F.sum("n"), F.countDistinct("k")).first()
    assert tuple(got) == (36_000, 12_000, 12_000)


def test_box_stats_keep_the_null_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 2.0), ("a", None)], "g string, v double")
    assert {r.g: (r.n, r.median) for r in box_stats(df, "v", "g").collect()} == {None: (2, 2.0), "a": (1, 2.0)}

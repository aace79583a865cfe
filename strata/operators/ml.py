"""Feature encoding, hash-based holdout splits, MLlib regressors and their evaluation tables.

The names of the features, and thus the levels of one-hot encoded columns, are on the driver, as are the models; fitting,
scoring and metrics all run as Spark jobs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numeric import round_half_even
from strata.operators.relational import union_all
from strata.session import cut_lineage
from strata.sources.tables import table_version

#: Rows that trees are grown on, besides one for each distinct feature vector: above, equal ones are merged.
TREE_ROWS = 100_000
#: Boosted trees grow on a tenth of these. They come one after another, each in five or more short jobs whose time is that of
#: starting tasks, and few rows need few tasks.
BOOSTED_SHARE = 10


@dataclass
class FeatureSpec:
    """Ordered features: one 0/1 feature for each level of the categorical columns, then the numbers.

    ``levels`` has the categorical columns with their sorted levels; ``encoder`` makes a sparse vector of them, so that a
    column may have any number of levels.
    """
    levels: dict[str, list[str]] = field(default_factory=dict)
    encoder: PipelineModel | None = None
    numbers: dict[str, Column] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [f"{column}_{level}" for column, levels in self.levels.items() for level in levels] + list(self.numbers)

    def add(self, name: str, expr: Column) -> None:
        self.numbers[name] = expr.cast("double")


def _level(column: str) -> Column:
    # MLlib names features by their level, and a name may not be empty.
    return F.concat(F.lit("="), F.col(column).cast("string"))


def one_hot_spec(df: DataFrame, categorical: Sequence[str]) -> FeatureSpec:
    """``<col>_<level>`` 1.0/0.0 features for every observed level of each column, levels sorted, none dropped.

    All columns are read in one pass. A row whose level is missing or was not observed has 0.0 in all of them.
    """
    from pyspark.ml.feature import OneHotEncoder, StringIndexer

    named = [f"_level_{k}" for k in range(len(categorical))]
    rows = df.select(*(_level(c).alias(name) for c, name in zip(categorical, named)))
    indexer = StringIndexer(inputCols=named, outputCols=[f"{n}_index" for n in named], stringOrderType="alphabetAsc", handleInvalid="keep").fit(rows)
    levels = {c: [level[1:] for level in found] for c, found in zip(categorical, indexer.labelsArray)}
    used = [n for n, found in zip(named, levels.values()) if found]
    if not used:
        return FeatureSpec(levels)
    # The index kept for unknown levels comes last, and the encoder gives the last one no feature.
    encoder = OneHotEncoder(inputCols=[f"{n}_index" for n in used], outputCols=[f"{n}_hot" for n in used], dropLast=True)
    return FeatureSpec(levels, PipelineModel([indexer, encoder.fit(indexer.transform(rows.limit(1)))]))


def numeric_spec(columns: Sequence[str], spec: FeatureSpec | None = None) -> FeatureSpec:
    spec = spec or FeatureSpec()
    for c in columns:
        spec.add(c, F.col(c))
    return spec


def with_features(df: DataFrame, spec: FeatureSpec, target: str, keep: Sequence[str] = ()) -> DataFrame:
    """The features of ``spec`` as a vector ``features``, and ``label``."""
    from pyspark.ml.feature import VectorAssembler, VectorSizeHint

    parts = [f"_level_{k}_hot" for k, levels in enumerate(spec.levels.values()) if levels]
    rows = df.select(*keep, *(_level(c).alias(f"_level_{k}") for k, c in enumerate(spec.levels)), F.col(target).cast("double").alias("label"),
                     array_to_vector(F.array(*spec.numbers.values()).cast("array<double>")).alias("_numbers"))
    if spec.encoder:
        rows = spec.encoder.transform(rows)
    sized = VectorSizeHint(inputCol="_numbers", size=len(spec.numbers), handleInvalid="optimistic").transform(rows)
    return VectorAssembler(inputCols=[*parts, "_numbers"], outputCol="features", handleInvalid="keep").transform(sized).select(*keep, "features", "label")


def long_matrix(df: DataFrame, key: Sequence[str] | str, spec: FeatureSpec, target: str) -> DataFrame:
    """One row per (key, feature) with 0-based ``feature_pos``, ``value`` and ``target``."""
    keys = [key] if isinstance(key, str) else list(key)
    cells = with_features(df, spec, target, keep=keys).select(*keys, F.posexplode(vector_to_array("features")).alias("feature_pos", "value"), "label")
    return cells.select(*keys, "feature_pos", F.get(F.lit(spec.names), "feature_pos").alias("feature"), "value", F.col("label").alias("target"))


def holdout_flag(keys: Sequence[str] | str, fraction: float, seed: int = 42) -> Column:
    """Deterministic holdout membership from a hash of the key: stable across reruns and lost executors."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(10_000))
    return bucket < F.lit(int(round(fraction * 10_000)))


class LeastSquares:
    """Ordinary least squares with an intercept, by the normal equations (ridge when ``alpha`` > 0).

    MLlib's correlation matrix and column moments, computed over the training rows at any number of features, give
    the centred cross-product matrix; its size is the number of features squared, whatever the number of rows. The small system is then solved on the driver. Where columns are
    collinear (every level of a one-hot group kept, beside the intercept) the least-squares solution is not
    unique, and the one with the smallest coefficient norm is returned, the intercept staying free; with full
    rank it is the unique solution. Rank is decided on the correlation scale, so features of very different
    units do not hide each other.
    """

    def __init__(self, alpha: float = 0.0, rank_tolerance: float = 1e-10):
        self.alpha = alpha
        self.rank_tolerance = rank_tolerance

    def fit(self, train: DataFrame, features: str = "features", label: str = "label") -> "LeastSquaresModel":
        import numpy as np
        from pyspark.ml.stat import Correlation, Summarizer

        both = F.concat(vector_to_array(F.col(features)), F.array(F.col(label).cast("double")))
        rows = train.select(array_to_vector(both).alias("_xy"))
        stats = rows.select(Summarizer.metrics("count", "mean", "variance").summary(F.col("_xy")).alias("s")).first().s
        n, means = stats["count"], stats["mean"].toArray()
        sd = np.sqrt(stats["variance"].toArray())
        # A constant column has no correlation (NaN), and no covariance.
        corr = np.nan_to_num(Correlation.corr(rows, "_xy").first()[0].toArray()) if n > 1 else np.zeros((len(sd), len(sd)))
        np.fill_diagonal(corr, 1.0)
        cross = corr * np.outer(sd, sd) * (n - 1)
        gram, cxy = cross[:-1, :-1], cross[:-1, -1]
        if self.alpha > 0:
            # Ridge: (Xcᵀ Xc + αI) β = Xcᵀ yc on the centred rows, the intercept left unpenalised.
            beta = np.linalg.solve(gram + self.alpha * np.eye(len(cxy)), cxy)
        else:
            beta = self._min_norm_solution(gram, cxy)
        return LeastSquaresModel(beta, float(means[-1] - means[:-1] @ beta), features)

    def _min_norm_solution(self, gram, cxy):
        import numpy as np

        k = len(cxy)
        beta = np.zeros(k)
        live = np.flatnonzero(np.diag(gram) > 0)  # constant columns get 0, as in any minimum-norm solution
        if live.size == 0:
            return beta
        sd = np.sqrt(np.diag(gram)[live])
        corr = gram[np.ix_(live, live)] / np.outer(sd, sd)
        vals, vecs = np.linalg.eigh(corr)
        keep = vals > self.rank_tolerance * max(vals.max(), 1.0)
        scaled_rhs = cxy[live] / sd
        gamma = vecs[:, keep] @ ((vecs[:, keep].T @ scaled_rhs) / vals[keep])
        particular = gamma / sd
        null = vecs[:, ~keep] / sd[:, None]  # directions that leave the fit unchanged, in original units
        if null.shape[1]:
            particular = particular - null @ np.linalg.lstsq(null, particular, rcond=None)[0]
        beta[live] = particular
        return beta


class LeastSquaresModel:
    """Coefficients and intercept of ``LeastSquares``; ``transform`` adds a ``prediction`` column."""

    def __init__(self, beta, intercept: float, features: str = "features"):
        from pyspark.ml.linalg import DenseVector
        self.coefficients = DenseVector(beta)
        self.intercept = intercept
        self.features = features

    def transform(self, df: DataFrame) -> DataFrame:
        terms = F.zip_with(vector_to_array(F.col(self.features)), F.lit(self.coefficients.toArray().tolist()), lambda x, b: x * b)
        return df.withColumn("prediction", F.aggregate(terms, F.lit(self.intercept), lambda total, term: total + term))


def make_regressor(kind: str, **params):
    """Regressor for ``kind`` in {'ols', 'forest', 'boosted'} with the given parameters: least squares by the
    normal equations, or an MLlib tree ensemble."""
    from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
    if kind == "ols":
        return LeastSquares(**params)
    if kind == "forest":
        return RandomForestRegressor(featureSubsetStrategy=params.pop("featureSubsetStrategy", "all"), seed=42,
                                     **params)
    if kind == "boosted":
        return GBTRegressor(seed=42, **params)
    raise ValueError(kind)


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction",
                       group: Sequence[str] = ()) -> DataFrame:
    """Holdout r2 (may be negative), rmse and mae, unrounded, with n_test."""
    e = F.col(label) - F.col(prediction)
    g = pred.groupBy(*group).agg(F.count(F.lit(1)).alias("n_test"), F.sum(e * e).alias("_sse"),
                                 F.avg(F.abs(e)).alias("mae"), F.var_pop(label).alias("_var"))
    r2 = F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var") * F.col("n_test"))
    return g.select(*group, "n_test", r2.alias("r2"), F.sqrt(F.col("_sse") / F.col("n_test")).alias("rmse"), "mae")


def rounded_metrics(metrics: DataFrame, digits: int = 4) -> DataFrame:
    return metrics.withColumns({c: round_half_even(c, digits) for c in ("r2", "rmse", "mae")})


def adjusted_r2(r2: Column, n: Column, k: int) -> Column:
    return F.lit(1.0) - (F.lit(1.0) - r2) * F.try_divide((n - F.lit(1)).cast("double"), (n - F.lit(k + 1)).cast("double"))


def importance_table(spark, model, names: Sequence[str], model_name: str | None = None) -> DataFrame:
    """Normalised feature importances of a tree ensemble, one row per feature (zeros included)."""
    imp = model.featureImportances.toArray().tolist()
    rows = [((model_name,) if model_name else ()) + (n, float(v)) for n, v in zip(names, imp)]
    schema = ("model string, " if model_name else "") + "feature string, importance double"
    return spark.createDataFrame(rows, schema)


_SPLIT = re.compile(r"If \(feature (\d+) ")


def split_counts(model, n_features: int) -> list[int]:
    """Number of internal nodes splitting on each feature, over all trees of an ensemble."""
    counts = [0] * n_features
    for tree in model.trees:
        for m in _SPLIT.finditer(tree.toDebugString):
            counts[int(m.group(1))] += 1
    return counts


def coefficient_table(spark, lr_model, names: Sequence[str]) -> DataFrame:
    rows = [(n, float(c)) for n, c in zip(names, lr_model.coefficients.toArray().tolist())]
    rows.append(("intercept", float(lr_model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def right_size(df: DataFrame, rows_per_partition: int = 10_000) -> DataFrame:
    """Persist a training set with about ``rows_per_partition`` rows per partition, in partitions for half of the cores; it
    is computed once.

    Iterative learners run several jobs per iteration; matching the partition count to the data keeps
    small fits from paying for idle tasks while large fits still spread over the cluster. The models of a study are fitted
    side by side, and the short jobs of boosted trees would wait for each long task of a forest that took all cores.
    """
    stored = df.persist()
    n = stored.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    # Larger sets are spread over all cores, in partitions small enough to be held and sent.
    sized = stored.repartition(max(1, min(cores // 2, -(-n // rows_per_partition)), -(-n // 100_000))).persist()
    sized.count()
    stored.unpersist()
    return sized


def merge_equal(rows: DataFrame, n: int, keys: Sequence[str], most: int) -> DataFrame:
    """``rows``, of which there are ``n``, with those of equal features merged: features, mean label and ``weight``.

    Regression trees choose their splits by sums of weights and labels, which merging keeps. A merged row stands for about
    n / ``most`` rows at most, drawn by a hash of the keys, so that random draws of rows stay as fine as among ``most`` rows.
    """
    sizes = rows.groupBy("features").agg(F.count(F.lit(1)).alias("_n"))
    parts = F.ceil(F.col("_n") * F.lit(most / n))
    return rows.join(sizes, "features").groupBy("features", F.pmod(F.xxhash64(*keys), parts).alias("_part")).agg(
        F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight")).drop("_part")


@dataclass
class FittedModels:
    names: list[str]
    n_train: int
    models: dict
    predictions: DataFrame  # model_name, keys..., actual, predicted


def fit_and_score(train: DataFrame, test: DataFrame, keys: Sequence[str], names: Sequence[str],
                  specs: dict[str, dict]) -> FittedModels:
    """Fit each model kind on ``train`` and score ``test``; returns the models and a long prediction table.

    The models are fitted at the same time, since each leaves cores idle between its many short jobs. Trees of more than
    TREE_ROWS rows, or boosted ones of more than a tenth of that, grow on merged rows (see ``merge_equal``).
    """
    spark = train.sparkSession
    train, test = right_size(train), test.persist()
    n_train = train.count()
    kinds = {params.get("kind", name) for name, params in specs.items()}
    limits = {"forest": (TREE_ROWS, 10_000), "boosted": (TREE_ROWS // BOOSTED_SHARE, 25_000)}
    merged = {kind: right_size(merge_equal(train, n_train, keys, most), size)
              for kind, (most, size) in limits.items() if kind in kinds and n_train > most}

    def fit(params: dict, name: str):
        params = dict(params)
        kind = params.pop("kind", name)
        if kind not in merged:
            return make_regressor(kind, **params).fit(train)
        # The fewest rows in a leaf, as a share of all: a merged row counts as many.
        least = (params.pop("minInstancesPerNode", 1) - 0.5) / n_train
        return make_regressor(kind, weightCol="weight", minWeightFractionPerNode=least, **params).fit(merged[kind])

    with ThreadPool(max(1, len(specs))) as pool:
        # One target for each thread, since each takes a copy of the session's local properties.
        fits = [pool.apply_async(inheritable_thread_target(spark)(fit), (params, name)) for name, params in specs.items()]
        models = {name: f.get() for name, f in zip(specs, fits)}
    out = union_all([m.transform(test).select(F.lit(name).alias("model_name"), *keys, F.col("label").alias("actual"),
                                              F.col("prediction").alias("predicted")) for name, m in models.items()])
    # Metrics and reports read the predictions several times.
    fitted = FittedModels(list(names), n_train, models, cut_lineage(out))
    for stored in (train, test, *merged.values()):
        stored.unpersist()
    return fitted


_FITS: dict = {}


def fit_once(spark: SparkSession, source_dir: str, tables: Sequence[str], name: str, fit: Callable):
    """The result of ``fit()``, kept for the session until the files of one of ``tables`` change."""
    key = (spark.sparkContext.applicationId, source_dir, name)
    version = [table_version(spark, source_dir, t) for t in tables]
    if key not in _FITS or _FITS[key][0] != version:
        _FITS[key] = (version, fit())
    return _FITS[key][1]

"""Model fitting on Spark: least squares from a distributed Gram matrix, MLlib pipelines
for logistic regression and trees.

Least squares never collects rows. Each row's non-zero features (intercept, numeric
values, one-hot indexes) are exploded into index pairs and summed into ``X'X`` and
``X'y`` by an aggregation that combines on the map side; only the ``p x p`` result, whose
size depends on the feature count and not on the row count, reaches the driver, where
one pseudo-inverse solves every requested penalty.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Largest one-hot vocabulary per categorical field accepted by the Gram solver.
VOCABULARY_LIMIT = 50_000


@dataclass
class LinearDesign:
    """Column layout of a linear model: intercept, numeric columns, one-hot vocabularies."""
    numeric: list[str]
    categorical: dict[str, list[str]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        out = ["intercept", *self.numeric]
        for f, values in self.categorical.items():
            out += [f"{f}={v}" for v in values]
        return out

    def offsets(self) -> dict[str, int]:
        out, pos = {}, 1 + len(self.numeric)
        for f, values in self.categorical.items():
            out[f] = pos
            pos += len(values)
        return out


def fit_vocabulary(train: DataFrame, fields: Sequence[str], limit: int = VOCABULARY_LIMIT) -> dict[str, list[str]]:
    """Sorted distinct non-NULL values of each field in the training rows, in one pass.

    Refuses a field with more than ``limit`` values, so what reaches the driver is bounded.
    """
    if not fields:
        return {}
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("f"), F.col(f).cast("string").alias("v")) for f in fields])).alias("u")).select("u.*")
    values = long.filter(F.col("v").isNotNull()).distinct()
    rows = values.limit(limit * len(fields) + 1).collect()
    out = {f: [] for f in fields}
    for r in rows:
        out[r["f"]].append(r["v"])
    for f, vs in out.items():
        if len(vs) > limit:
            raise ValueError(f"field {f} has more than {limit} values")
        vs.sort()
    return out


def _vocab_frame(spark: SparkSession, f: str, values: list[str], offset: int) -> DataFrame:
    return spark.createDataFrame([(v, offset + i) for i, v in enumerate(values)], f"_v_{f} string, _i_{f} int")


def nonzero_entries(df: DataFrame, design: LinearDesign) -> DataFrame:
    """Add ``_x``: the row's non-zero design entries as ``array<struct<i:int, v:double>>``.

    Unseen categorical values match no vocabulary entry and contribute nothing.
    """
    spark = df.sparkSession
    out = df
    entries = [F.struct(F.lit(0).alias("i"), F.lit(1.0).alias("v"))]
    for k, c in enumerate(design.numeric):
        entries.append(F.struct(F.lit(k + 1).alias("i"), F.col(c).cast("double").alias("v")))
    for f, off in design.offsets().items():
        # The vocabulary is already on the driver, so its size is known and bounded.
        vocab = F.broadcast(_vocab_frame(spark, f, design.categorical[f], off))
        out = out.join(vocab, F.col(f).cast("string") == F.col(f"_v_{f}"), "left").drop(f"_v_{f}")
        entries.append(F.when(F.col(f"_i_{f}").isNotNull(), F.struct(F.col(f"_i_{f}").alias("i"), F.lit(1.0).alias("v"))))
    x = F.filter(F.array(*entries), lambda e: e.isNotNull() & (e["v"] != 0))
    return out.withColumn("_x", x).drop(*[f"_i_{f}" for f in design.categorical])


def gram(df: DataFrame, design: LinearDesign, label: str) -> tuple[np.ndarray, np.ndarray, int]:
    """``X'X``, ``X'y`` and n as NumPy arrays, summed on Spark."""
    p = len(design.names)
    x = nonzero_entries(df, design).select("_x", F.col(label).cast("double").alias("_y"))
    pairs = x.select("_y", F.explode("_x").alias("a"), "_x").select(
        "_y", "a", F.explode("_x").alias("b")).filter(F.col("a.i") <= F.col("b.i"))
    xtx = pairs.groupBy(F.col("a.i").alias("i"), F.col("b.i").alias("j")).agg(
        F.sum(F.col("a.v") * F.col("b.v")).alias("s")).collect()
    xty = x.select("_y", F.explode("_x").alias("a")).groupBy(F.col("a.i").alias("i")).agg(
        F.sum(F.col("a.v") * F.col("_y")).alias("s"), F.count(F.lit(1)).alias("n")).collect()
    g = np.zeros((p, p))
    for r in xtx:
        g[r["i"], r["j"]] = r["s"]
        g[r["j"], r["i"]] = r["s"]
    b = np.zeros(p)
    n = 0
    for r in xty:
        b[r["i"]] = r["s"]
        if r["i"] == 0:
            n = r["n"]
    return g, b, n


def solve(g: np.ndarray, b: np.ndarray, ridge: float = 0.0) -> np.ndarray:
    """``pinv(X'X + ridge I) X'y``: the minimum-norm solution when the system is singular.

    The penalty covers the intercept too.
    """
    return np.linalg.pinv(g + ridge * np.eye(len(b)), rcond=1e-12) @ b


def solve_free_intercept(g: np.ndarray, b: np.ndarray) -> np.ndarray:
    """As ``solve`` without penalty, but of several best fits the one with the smallest weights,
    whatever its intercept: the other columns are centred first."""
    n, sums = g[0, 0], g[0, 1:]
    if n == 0:
        return np.zeros(len(b))
    w = np.linalg.pinv(g[1:, 1:] - np.outer(sums, sums) / n, rcond=1e-12, hermitian=True) @ (b[1:] - sums * b[0] / n)
    return np.concatenate([[(b[0] - sums @ w) / n], w])


@dataclass
class LinearModel:
    design: LinearDesign
    weights: np.ndarray

    def table(self, spark: SparkSession) -> DataFrame:
        """The model as a (feature, weight) table; it carries the encoder's vocabulary."""
        return spark.createDataFrame([(n, float(w)) for n, w in zip(self.design.names, self.weights)],
                                     "feature string, weight double")

    @staticmethod
    def from_table(table: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> "LinearModel":
        rows = {r["feature"]: r["weight"] for r in table.collect()}
        vocab = {f: sorted(n.split("=", 1)[1] for n in rows if n.startswith(f + "=")) for f in categorical}
        design = LinearDesign(list(numeric), vocab)
        return LinearModel(design, np.array([rows[n] for n in design.names]))

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add the prediction; categorical weights are looked up by a broadcast join."""
        spark = df.sparkSession
        w = self.weights
        expr = F.lit(float(w[0]))
        for k, c in enumerate(self.design.numeric):
            # NULL counts as 0, as in the fit, where NULL entries are absent
            expr = expr + F.lit(float(w[k + 1])) * F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        out = df
        for f, off in self.design.offsets().items():
            values = self.design.categorical[f]
            table = spark.createDataFrame([(v, float(w[off + i])) for i, v in enumerate(values)],
                                          f"_v_{f} string, _w_{f} double")
            out = out.join(F.broadcast(table), F.col(f).cast("string") == F.col(f"_v_{f}"), "left").drop(f"_v_{f}")
            expr = expr + F.coalesce(F.col(f"_w_{f}"), F.lit(0.0))
        return out.withColumn(output, expr).drop(*[f"_w_{f}" for f in self.design.categorical])


def fit_least_squares(train: DataFrame, label: str, numeric: Sequence[str] = (), categorical: Sequence[str] = (),
                      ridges: Sequence[float] = (0.0,)) -> list[LinearModel]:
    """One Gram aggregation, one model per ridge penalty."""
    design = LinearDesign(list(numeric), fit_vocabulary(train, categorical) if categorical else {})
    g, b, _ = gram(train, design, label)
    return [LinearModel(design, solve(g, b, r)) for r in ridges]


def logistic_pipeline(categorical: Sequence[str], numeric: Sequence[str], label: str, C: float, n_train: int,
                      max_iter: int = 500, tol: float = 1e-10) -> Pipeline:
    """One-hot encoder and L2 logistic regression whose objective is
    ``0.5 (|w|^2 + b^2) + C * sum(log-loss)``.

    The intercept is penalised like any weight, so it is a constant feature and MLlib's
    own intercept is off; ``regParam = 1 / (C n)`` makes MLlib's averaged loss the same
    objective. Unseen categories fall into the dropped extra slot and contribute nothing.
    """
    stages, vectors = [], []
    for c in categorical:
        stages += [StringIndexer(inputCol=c, outputCol=f"_{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc"),
                   OneHotEncoder(inputCol=f"_{c}_idx", outputCol=f"_{c}_vec", dropLast=True)]
        vectors.append(f"_{c}_vec")
    stages.append(VectorAssembler(inputCols=["_const", *[f"_num_{c}" for c in numeric], *vectors], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol=label, fitIntercept=False,
                                     regParam=1.0 / (C * n_train), elasticNetParam=0.0, standardization=False,
                                     maxIter=max_iter, tol=tol))
    return Pipeline(stages=stages)


def logistic_inputs(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Constant column and NULL-as-zero numeric copies the logistic pipeline reads."""
    return df.withColumns({"_const": F.lit(1.0), **{f"_num_{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0))
                                                  for c in numeric}})


def logistic_weight_names(model, categorical: Sequence[str], numeric: Sequence[str]) -> list[str]:
    """Feature names in the order of the fitted coefficient vector."""
    names = ["intercept", *numeric]
    indexers = [s for s in model.stages if hasattr(s, "labels")]
    for c, idx in zip(categorical, indexers):
        names += [f"{c}={v}" for v in idx.labels]
    return names


# Threshold candidates per continuous feature for the tree learners.
TREE_MAX_BINS = 128

# For trees with many nodes: a pass over the rows sums more nodes at once, and every row keeps its
# node, so that the whole forest need not be sent out and walked again at each level.
DEEP_TREES = {"maxMemoryInMB": 512, "cacheNodeIds": True}


def dealt_rows(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly over all cores. A tree learner works on the partitions as it finds them,
    and the rows of a file that is not large may all be in one."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def probability_tree(label: str, depth: int, seed: int = 1, features: str = "features"):
    """A tree whose prediction is the positive-class probability of a 0/1 label.

    Variance impurity on a 0/1 label is proportional to Gini impurity, so the splits are
    those of a Gini classification tree; the leaf mean is the class-1 share. Unlike
    MLlib's classifier, sibling leaves of the same majority class are not merged, so the
    probabilities keep their resolution for ranking metrics.
    """
    from pyspark.ml.regression import DecisionTreeRegressor
    return DecisionTreeRegressor(featuresCol=features, labelCol=label, maxDepth=depth, maxBins=TREE_MAX_BINS, seed=seed)


def probability_forest(label: str, trees: int, depth: int, seed: int = 42, features: str = "features"):
    """Random forest of probability trees (bootstrap rows, sqrt of the features per split)."""
    from pyspark.ml.regression import RandomForestRegressor
    return RandomForestRegressor(featuresCol=features, labelCol=label, numTrees=trees, maxDepth=depth,
                                 maxBins=TREE_MAX_BINS, featureSubsetStrategy="sqrt", seed=seed)


def positive_by_depth(tree, spark: SparkSession, path: str) -> DataFrame:
    """Save a probability tree in ``path``; return for each ``leaf`` the depths at which it is positive.

    Bit d of ``positive`` tells whether the rows of the leaf would get at least 0.5 had the tree
    stopped growing at depth d. Its splits do not depend on the greatest depth allowed, so that
    is what a tree fitted with depth d predicts. Leaves are numbered as in the model's leaf column.
    """
    tree.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select("id", "leftChild", "rightChild", "prediction").toPandas().sort_values("id")
    left, right = nodes["leftChild"].to_numpy(), nodes["rightChild"].to_numpy()
    own = np.where(nodes["prediction"].to_numpy() >= 0.5, -1, 0)  # all bits or none
    positive = own.copy()
    level, depth = np.array([0]), 0
    while len(level := level[left[level] >= 0]):
        depth += 1
        above = (1 << depth) - 1
        for child in (left[level], right[level]):
            positive[child] = (positive[level] & above) | (own[child] & ~above)
        level = np.concatenate([left[level], right[level]])
    found = positive[left < 0]  # nodes are numbered depth first, and so are leaves
    return spark.createDataFrame(pd.DataFrame({"leaf": np.arange(len(found), dtype=float), "positive": found}),
                                 "leaf double, positive long")

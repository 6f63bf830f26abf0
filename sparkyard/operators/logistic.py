"""L2 logistic regression by Newton's method, many models per pass.

The objective of each model is ``0.5 |w|^2 + C * sum(log(1 + exp(-s (w . x))))`` with the
intercept inside ``w`` and penalised like every weight. Each Newton step is one Spark
pass: every partition accumulates, with NumPy over Arrow batches, the Hessian, gradient
and loss of every model its rows train, and the partitions' parts are summed per
``(model, i, j)``. Only ``models x p x p`` numbers reach the driver, which solves the
small systems.

Fitting several models at once (cross-validation folds, leave-one-feature-out variants)
costs one scan per step for all of them. A one-hot column that is all zero in a model's
training rows gets weight exactly 0, so a vocabulary fitted on the union of the training
sets behaves like an encoder refitted per model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class LogisticSpec:
    model: int
    C: float
    excluded_group: int = -1        # feature group left out of this model, -1 for none


def _weights_literal(weights: dict[int, np.ndarray], n_models: int, p: int) -> Column:
    rows = [F.array(*[F.lit(float(v)) for v in weights.get(m, np.zeros(p))]) for m in range(n_models)]
    return F.array(*rows)


def _masked_entries(groups: Sequence[int], excluded: Sequence[int]) -> Column:
    g = F.array(*[F.lit(int(x)) for x in groups])
    ex = F.array(*[F.lit(int(x)) for x in excluded])
    return F.filter("_x", lambda e: F.get(g, e["i"]) != F.get(ex, F.col("_m")))


def linear_score(entries: Column, weights: Column) -> Column:
    """``w . x`` over non-zero entries, with ``weights[_m][i]``."""
    return F.aggregate(entries, F.lit(0.0), lambda acc, e: acc + F.get(F.get(weights, F.col("_m")), e["i"]) * e["v"])


def _newton_step_fn(weights: dict[int, np.ndarray], active: Sequence[int], groups: Sequence[int],
                    excluded: Sequence[int], p: int):
    """Per-partition Hessian, gradient and loss of every active model, as long rows."""
    group_arr = np.asarray(groups)
    n_models = len(excluded)
    masks = {m: (group_arr != excluded[m]).astype(np.float64) for m in active}
    tri = np.triu_indices(p)

    def fn(batches):
        acc = {m: [np.zeros((p, p)), np.zeros(p), 0.0] for m in active}
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            lengths = pdf["_xi"].map(len).to_numpy()
            rows = np.repeat(np.arange(n), lengths)
            X = np.zeros((n, p))
            if len(rows):
                X[rows, np.concatenate(pdf["_xi"].to_numpy()).astype(np.int64)] = np.concatenate(pdf["_xv"].to_numpy())
            y = pdf["_y"].to_numpy(dtype=np.float64)
            counts = pdf["_ms"].map(len).to_numpy()
            member = np.zeros((n, n_models), dtype=bool)
            if counts.sum():
                member[np.repeat(np.arange(n), counts), np.concatenate(pdf["_ms"].to_numpy()).astype(np.int64)] = True
            for m in active:
                sel = member[:, m]
                if not sel.any():
                    continue
                Xm = X[sel] * masks[m]
                ym = y[sel]
                z = Xm @ weights[m]
                prob = 1.0 / (1.0 + np.exp(-z))
                wt = prob * (1.0 - prob)
                sz = np.where(ym == 1, z, -z)
                acc[m][0] += Xm.T @ (Xm * wt[:, None])
                acc[m][1] += Xm.T @ (prob - ym)
                acc[m][2] += float(np.sum(np.logaddexp(0.0, -sz)))
        out_m, out_i, out_j, out_s = [], [], [], []
        for m, (H, g, loss) in acc.items():
            out_m.append(np.full(len(tri[0]), m)); out_i.append(tri[0]); out_j.append(tri[1]); out_s.append(H[tri])
            out_m.append(np.full(p, m)); out_i.append(np.arange(p)); out_j.append(np.full(p, -1)); out_s.append(g)
            out_m.append(np.array([m])); out_i.append(np.array([-1])); out_j.append(np.array([-1])); out_s.append(np.array([loss]))
        if out_m:
            yield pd.DataFrame({"_m": np.concatenate(out_m).astype(np.int32), "i": np.concatenate(out_i).astype(np.int32),
                                "j": np.concatenate(out_j).astype(np.int32), "s": np.concatenate(out_s)})
    return fn


def fit_logistic_models(rows: DataFrame, p: int, label: str, specs: Sequence[LogisticSpec], groups: Sequence[int],
                        model_col: str | None = None, max_iter: int = 50, tol: float = 1e-12) -> dict[int, np.ndarray]:
    """Fit every spec on ``rows`` (columns ``_x`` and ``label``).

    ``model_col`` holds the array of model ids a row trains; without it every row trains
    every model. ``groups[i]`` is the feature group of design column ``i``. Each Newton
    step runs one pass: every partition accumulates the dense ``p x p`` Hessian,
    gradient and loss of each model with NumPy, and Spark sums the partitions' parts.
    """
    n_models = max(s.model for s in specs) + 1
    excluded = [-1] * n_models
    cs = {s.model: s.C for s in specs}
    for s in specs:
        excluded[s.model] = s.excluded_group
    base = rows.select(F.transform("_x", lambda e: e["i"]).alias("_xi"), F.transform("_x", lambda e: e["v"]).alias("_xv"),
                       F.col(label).cast("double").alias("_y"),
                       (F.col(model_col) if model_col else F.array(*[F.lit(s.model) for s in specs])).alias("_ms")).cache()
    weights = {s.model: np.zeros(p) for s in specs}
    prev = {m: (None, np.inf) for m in weights}
    active = set(weights)
    try:
        for _ in range(max_iter):
            if not active:
                break
            fn = _newton_step_fn(weights, sorted(active), groups, excluded, p)
            parts = base.mapInPandas(fn, "_m int, i int, j int, s double").groupBy("_m", "i", "j").agg(
                F.sum("s").alias("s")).collect()
            hess = {m: np.zeros((p, p)) for m in active}
            grad = {m: np.zeros(p) for m in active}
            lossv = {m: 0.0 for m in active}
            for row in parts:
                m, i, j, v = row["_m"], row["i"], row["j"], row["s"]
                if i == -1:
                    lossv[m] = v
                elif j == -1:
                    grad[m][i] = v
                else:
                    hess[m][i, j] = v
                    hess[m][j, i] = v
            for m in list(active):
                w, C = weights[m], cs[m]
                f = 0.5 * float(w @ w) + C * lossv[m]
                w_prev, f_prev = prev[m]
                if w_prev is not None and f > f_prev * (1 + 1e-15) + 1e-300:
                    weights[m] = w_prev + 0.5 * (w - w_prev)
                    continue
                g = w + C * grad[m]
                H = np.eye(p) + C * hess[m]
                delta = np.linalg.solve(H, g)
                prev[m] = (w, f)
                weights[m] = w - delta
                if np.max(np.abs(delta)) <= tol * (1 + np.max(np.abs(w))):
                    active.discard(m)
    finally:
        base.unpersist()
    return weights


def objective(rows: DataFrame, label: str, weights: np.ndarray, C: float) -> float:
    """The penalised objective of one model on ``rows`` (columns ``_x``, ``label``)."""
    W = _weights_literal({0: weights}, 1, len(weights))
    z = linear_score(F.col("_x"), W)
    sz = F.when(F.col(label) == 1, z).otherwise(-z)
    loss = F.greatest(-sz, F.lit(0.0)) + F.log1p(F.exp(-F.abs(sz)))
    total = rows.withColumn("_m", F.lit(0)).agg(F.sum(loss)).first()[0]
    return 0.5 * float(weights @ weights) + C * total


def probability(rows: DataFrame, weights: dict[int, np.ndarray], p: int, model: int | Column = 0,
                output: str = "probability") -> DataFrame:
    """Positive-class probability of model ``model`` (an id or an id column) for rows
    holding ``_x``, scored per Arrow batch with NumPy."""
    n = max(weights) + 1
    W = np.stack([weights.get(m, np.zeros(p)) for m in range(n)])

    @F.pandas_udf("double")
    def score(xi: pd.Series, xv: pd.Series, m: pd.Series) -> pd.Series:
        lengths = xi.map(len).to_numpy()
        if lengths.sum() == 0:
            return pd.Series(np.full(len(xi), 0.5))
        row = np.repeat(np.arange(len(xi)), lengths)
        idx = np.concatenate(xi.to_numpy()).astype(np.int64)
        val = np.concatenate(xv.to_numpy()).astype(np.float64)
        z = np.bincount(row, weights=W[m.to_numpy().astype(np.int64)[row], idx] * val, minlength=len(xi))
        return pd.Series(1.0 / (1.0 + np.exp(-z)))

    m = model if isinstance(model, Column) else F.lit(model)
    return rows.withColumn(output, score(F.transform("_x", lambda e: e["i"]), F.transform("_x", lambda e: e["v"]), m))

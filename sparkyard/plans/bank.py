"""Bank-marketing jobs: column profiles, splits and folds, imputation, and models of
term-deposit subscription (L2 logistic regression, decision trees, best root splits).

The logistic model is fitted by distributed Newton steps with the intercept penalised;
trees are MLlib. Every metric is an aggregation over scored rows, and AUC uses exact
per-score counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkyard.operators import features as FE
from sparkyard.operators import loads
from sparkyard.operators import logistic as LR
from sparkyard.operators import metrics as M
from sparkyard.operators import models as ML
from sparkyard.operators import profile as P
from sparkyard.operators.ordered import running_totals
from sparkyard.session import job_dir
from sparkyard.sources.tables import read_table

NUMERIC = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]
MODEL_CATEGORICAL = ["job", "marital", "education", "housing", "contact", "month", "poutcome"]
PROFILE_CATEGORICAL = ["job", "marital", "education", "has_default", "housing", "loan", "contact", "month", "poutcome"]
MODE_COLUMNS = PROFILE_CATEGORICAL + ["y"]
LABEL = "label"
C_DEFAULT = 1.0


def bank(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bank_marketing").withColumn(LABEL, (F.col("y") == "yes").cast("int"))


def is_validation() -> F.Column:
    return F.col("contact_id") % 5 == 0


# --- profiles ---------------------------------------------------------------------

def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the bank and yellow trip tables."""
    return P.null_profile(read_table(spark, root, "bank_marketing"), "bank_marketing").unionByName(
        P.null_profile(read_table(spark, root, "yellow_trips"), "yellow_trips"))


def numeric_describe(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of each numeric bank column."""
    return P.describe(read_table(spark, root, "bank_marketing"), NUMERIC)


def category_mode(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent value of each categorical bank column."""
    return P.category_mode(read_table(spark, root, "bank_marketing"), MODE_COLUMNS)


def numeric_correlation_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns, ranked by absolute value."""
    return P.correlation_pairs(read_table(spark, root, "bank_marketing"), NUMERIC)


def value_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Twenty equal-width bins of balance."""
    return P.histogram(read_table(spark, root, "bank_marketing"), "balance", 20)


def categorical_mutual_information(spark: SparkSession, root: str) -> DataFrame:
    """Mutual information of each categorical column with the subscription label, ranked."""
    mi = P.mutual_information(read_table(spark, root, "bank_marketing"), PROFILE_CATEGORICAL, "y")
    return P.rank_by(mi, "mi", "column_name")


def numeric_feature_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of each numeric column as a score of subscription, flipped below one half."""
    auc = P.feature_auc(bank(spark, root), NUMERIC, LABEL)
    return P.rank_by(auc, "auc", "column_name").select("column_name", "auc_raw", "auc", "rank")


# --- splits and imputation ----------------------------------------------------------

def random_split_assign(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Exact-size seeded 60/20/20 split of bank rows."""
    rows = read_table(spark, root, "bank_marketing").select("contact_id")
    return FE.exact_split(rows, "contact_id", seed, [("validation", 0.2), ("test", 0.2)], "train").select(
        "contact_id", "split")


def fold_assign(spark: SparkSession, root: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Five shuffled folds over the training rows (train and validation of the split)."""
    full = random_split_assign(spark, root).filter(F.col("split") != "test").select("contact_id")
    return FE.assign_folds(full, "contact_id", k, seed).select("contact_id", "fold")


def train_mean_impute(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing age and balance with zero, and with the training mean."""
    rows = read_table(spark, root, "bank_marketing")
    train = rows.filter(~is_validation())
    age_mean = FE.impute_value(train, "age", "mean")
    balance_mean = FE.impute_value(train, "balance", "mean")
    return rows.select(
        "contact_id",
        F.coalesce(F.col("age").cast("double"), F.lit(0.0)).alias("age_zero"),
        F.coalesce(F.col("age").cast("double"), F.lit(age_mean)).alias("age_mean"),
        F.coalesce(F.col("balance").cast("double"), F.lit(0.0)).alias("balance_zero"),
        F.coalesce(F.col("balance").cast("double"), F.lit(balance_mean)).alias("balance_mean"))


# --- logistic regression ---------------------------------------------------------------

def logistic_design(train: DataFrame, categorical=MODEL_CATEGORICAL, numeric=NUMERIC) -> ML.LinearDesign:
    """Intercept, raw numeric columns (NULL as 0) and one-hot columns of training values."""
    return ML.LinearDesign(list(numeric), ML.fit_vocabulary(train, categorical))


def feature_groups(design: ML.LinearDesign) -> list[int]:
    """Feature group of every design column: -2 for the intercept, then one per input feature."""
    groups = [-2] + list(range(len(design.numeric)))
    for k, (f, values) in enumerate(design.categorical.items()):
        groups += [len(design.numeric) + k] * len(values)
    return groups


def group_names(design: ML.LinearDesign) -> list[str]:
    return list(design.numeric) + list(design.categorical)


def fit_subscription_model(train: DataFrame, C: float = C_DEFAULT) -> tuple[ML.LinearDesign, np.ndarray]:
    design = logistic_design(train)
    x = ML.nonzero_entries(train, design)
    w = LR.fit_logistic_models(x, len(design.names), LABEL, [LR.LogisticSpec(0, C)], feature_groups(design))[0]
    return design, w


def scored_rows(rows: DataFrame, design: ML.LinearDesign, weights: dict, model: int = 0) -> DataFrame:
    """Probability of subscription under one fitted model (weight lookups by broadcast join)."""
    z = ML.LinearModel(design, weights[model]).predict(rows, "_z")
    return z.withColumn("p1", 1 / (1 + F.exp(-F.col("_z")))).drop("_z")


def accuracy_of(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    hit = ((F.col("p1") >= 0.5).cast("int") == F.col(LABEL)).cast("double")
    return (scored.groupBy(*by) if by else scored.groupBy()).agg(F.avg(hit).alias("accuracy"))


def subscription_logistic(spark: SparkSession, root: str, C: float = C_DEFAULT) -> DataFrame:
    """Weights of the L2 logistic model and its validation accuracy; encoder and model are
    saved together as one (feature, weight) table."""
    rows = bank(spark, root)
    design, w = fit_subscription_model(rows.filter(~is_validation()), C)
    weights = ML.LinearModel(design, w).table(spark)
    loads.commit(weights, f"{job_dir(spark, 'subscription_model')}/weights")
    acc = accuracy_of(scored_rows(rows.filter(is_validation()), design, {0: w})).first()[0]
    return weights.unionByName(spark.createDataFrame([("val_accuracy", float(acc))], "feature string, weight double"))


def subscription_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score every client with the saved model: probability and a decision at 0.5.

    The saved (feature, weight) table is read once and shipped inside the plan, so every
    task scores with the same weights without reloading a model file per row.
    """
    rows = bank(spark, root)
    table = f"{job_dir(spark, 'subscription_model')}/weights"
    design, w = fit_subscription_model(rows.filter(~is_validation()))
    loads.commit(ML.LinearModel(design, w).table(spark), table)
    saved = ML.LinearModel.from_table(loads.read_latest(spark, table), NUMERIC, MODEL_CATEGORICAL)
    scored = scored_rows(rows, saved.design, {0: saved.weights}).select(
        "contact_id", F.col("p1").alias("probability"), (F.col("p1") >= 0.5).alias("decision"))
    return loads.commit(scored, f"{job_dir(spark, 'subscription_scores')}/scores")


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 at 101 thresholds, the crossing and the best-F1 threshold."""
    rows = bank(spark, root)
    design, w = fit_subscription_model(rows.filter(~is_validation()))
    scored = scored_rows(rows.filter(is_validation()), design, {0: w})
    thresholds = [round(0.01 * i, 2) for i in range(101)]
    c = M.threshold_counts(scored, LABEL, "p1", thresholds, strict=True)
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted"))
    recall = F.when(F.col("positives") > 0, F.col("tp") / F.col("positives"))
    out = c.select("threshold", precision.alias("precision"), recall.alias("recall"))
    f1 = F.when(F.col("precision").isNotNull() & ((F.col("precision") + F.col("recall")) > 0),
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    out = out.withColumn("f1", f1).withColumn("_gap", F.abs(F.col("precision") - F.col("recall")))
    cross = F.row_number().over(Window.orderBy(F.col("_gap").asc_nulls_last(), "threshold"))
    best = F.row_number().over(Window.orderBy(F.col("f1").desc_nulls_last(), "threshold"))
    return out.withColumn("crossing", (cross == 1) & F.col("_gap").isNotNull()).withColumn(
        "best_f1", (best == 1) & F.col("f1").isNotNull()).drop("_gap")


def feature_ablation(spark: SparkSession, root: str, C: float = C_DEFAULT) -> DataFrame:
    """Validation accuracy lost when each feature is left out; all fifteen models are
    fitted together, one aggregation per Newton step."""
    rows = bank(spark, root)
    train, val = rows.filter(~is_validation()), rows.filter(is_validation())
    design = logistic_design(train)
    names = group_names(design)
    specs = [LR.LogisticSpec(0, C)] + [LR.LogisticSpec(k + 1, C, k) for k in range(len(names))]
    weights = LR.fit_logistic_models(ML.nonzero_entries(train, design), len(design.names), LABEL, specs,
                                     feature_groups(design))
    models = F.explode(F.array(*[F.lit(s.model) for s in specs]))
    x = ML.nonzero_entries(val, design).withColumn("model", models)
    acc = accuracy_of(LR.probability(x, weights, len(design.names), F.col("model"), "p1"), ["model"])
    acc = {r["model"]: r["accuracy"] for r in acc.collect()}
    base = acc[0]
    out = [(f, float(acc[k + 1]), float(base - acc[k + 1]), float(abs(base - acc[k + 1]))) for k, f in enumerate(names)]
    return spark.createDataFrame(out, "feature string, accuracy double, diff double, abs_diff double")


def logistic_cross_validation(spark: SparkSession, root: str, cs=(0.000001, 0.001, 1.0), k: int = 5) -> DataFrame:
    """Five-fold AUC of the logistic model per regularisation strength.

    All ``len(cs) * k`` models are fitted in the same Newton passes; a row trains the
    models of every fold but its own and is scored by the models of its own fold.
    """
    rows = bank(spark, root).join(fold_assign(spark, root, k), "contact_id")
    design = logistic_design(rows)
    ids = [ci * k + f for ci in range(len(cs)) for f in range(k)]
    specs = [LR.LogisticSpec(ci * k + f, float(c)) for ci, c in enumerate(cs) for f in range(k)]
    all_ids = F.array(*[F.lit(i) for i in ids])
    x = ML.nonzero_entries(rows, design).withColumn(
        "_train", F.filter(all_ids, lambda m: (m % k) != F.col("fold")))
    weights = LR.fit_logistic_models(x, len(design.names), LABEL, specs, feature_groups(design), model_col="_train")
    held = x.withColumn("model", F.explode(F.filter(all_ids, lambda m: (m % k) == F.col("fold"))))
    scored = LR.probability(held, weights, len(design.names), F.col("model"), "p1")
    c_of = F.get(F.array(*[F.lit(float(c)) for c in cs]), F.floor(F.col("model") / k).cast("int"))
    scored = scored.select(c_of.alias("C"), "fold", LABEL, "p1")
    auc = M.roc_auc(scored, LABEL, "p1", by=["C", "fold"]).filter(F.col("auc").isNotNull())
    return auc.groupBy("C").agg(F.count(F.lit(1)).cast("int").alias("folds"), F.avg("auc").alias("mean_auc"),
                                F.stddev_pop("auc").alias("std_auc"))


# --- trees ------------------------------------------------------------------------

def tree_features(train: DataFrame):
    """One-hot encoder and assembler for the tree models, fitted on training rows."""
    pipe = ML.logistic_pipeline(MODEL_CATEGORICAL, NUMERIC, LABEL, 1.0, 1)
    return Pipeline(stages=pipe.getStages()[:-1]).fit(ML.logistic_inputs(train, NUMERIC))


def subscription_tree_depths(spark: SparkSession, root: str, depths=(1, 2, 3, 4, 5, 6, 10, 15, 20)) -> DataFrame:
    """Validation ROC AUC of decision trees of several depths (leaf class shares as scores)."""
    rows = bank(spark, root)
    enc = tree_features(rows.filter(~is_validation()))
    data = enc.transform(ML.logistic_inputs(rows, NUMERIC)).select("contact_id", "features", LABEL).cache()
    train, val = data.filter(~is_validation()), data.filter(is_validation())
    scored = None
    for d in depths:
        model = ML.probability_tree(LABEL, d).fit(train)
        s = model.transform(val).select(F.lit(d).alias("depth"), LABEL, F.col("prediction").alias("p1"))
        scored = s if scored is None else scored.unionByName(s)
    return M.roc_auc(scored, LABEL, "p1", by=["depth"]).select(F.col("depth").cast("int"), "auc")


def _gini(pos, total):
    p = pos / total
    return 1 - p * p - (1 - p) * (1 - p)


def root_split_search(spark: SparkSession, root: str) -> DataFrame:
    """Best single Gini split of subscription for each feature, ranked by gain.

    Numeric candidates are midpoints between consecutive distinct values (NULL rows go
    left); categorical candidates are one value against the rest. Candidate statistics
    come from per-value counts and distributed running totals.
    """
    rows = bank(spark, root)
    total, pos = rows.agg(F.count(F.lit(1)), F.sum(LABEL)).first()
    g_all = _gini(F.lit(float(pos)), F.lit(float(total)))
    n_all, p_all = F.lit(float(total)), F.lit(float(pos))

    def gain(nl, pl):
        nr, pr = n_all - nl, p_all - pl
        weighted = (nl / n_all) * F.when(nl > 0, _gini(pl, nl)).otherwise(0.0) + \
                   (nr / n_all) * F.when(nr > 0, _gini(pr, nr)).otherwise(0.0)
        return g_all - weighted

    num_long = rows.select(LABEL, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in NUMERIC])).alias("u")
    ).select(LABEL, "u.*")
    nulls = num_long.filter(F.col("value").isNull()).groupBy("feature").agg(
        F.count(F.lit(1)).alias("null_n"), F.sum(LABEL).alias("null_p"))
    counts = num_long.filter(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("p"))
    cum = running_totals(counts, ["feature"], ["value"], ["n", "p"])
    last = counts.groupBy("feature").agg(F.max("value").alias("_max"))
    cand = cum.join(last, "feature").filter(F.col("value") < F.col("_max")).join(nulls, "feature", "left")
    nl = F.col("cum_n") + F.coalesce(F.col("null_n"), F.lit(0))
    pl = F.col("cum_p") + F.coalesce(F.col("null_p"), F.lit(0))
    cand = cand.withColumn("gain", gain(nl.cast("double"), pl.cast("double")))
    best_num = cand.groupBy("feature").agg(F.min(F.struct((-F.col("gain")).alias("ng"), F.col("value").alias("v"))).alias("b"))
    nxt = best_num.join(counts.select("feature", "value"), "feature").filter(F.col("value") > F.col("b.v")).groupBy(
        "feature", "b").agg(F.min("value").alias("next_value"))
    numeric = nxt.select("feature", ((F.col("b.v") + F.col("next_value")) / 2).alias("threshold"),
                         F.lit(None).cast("string").alias("split_value"), (-F.col("b.ng")).alias("gain"))

    cat_long = FE.unpivot_fields(rows, MODEL_CATEGORICAL, keep=[LABEL])
    ccounts = cat_long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("p"))
    ccounts = ccounts.withColumn("gain", gain(F.col("n").cast("double"), F.col("p").cast("double")))
    best_cat = ccounts.groupBy("field").agg(F.min(F.struct((-F.col("gain")).alias("ng"), F.col("value").alias("v"))).alias("b"))
    categorical = best_cat.select(F.col("field").alias("feature"), F.lit(None).cast("double").alias("threshold"),
                                  F.col("b.v").alias("split_value"), (-F.col("b.ng")).alias("gain"))
    return P.rank_by(numeric.unionByName(categorical), "gain", "feature")


# --- reference SQL (DuckDB, tables registered as views under their names) -----------

def _null_profile_sql() -> str:
    from sparkyard.sources.tables import BANK_MARKETING, YELLOW_TRIPS
    parts = []
    for table, schema in [("bank_marketing", BANK_MARKETING), ("yellow_trips", YELLOW_TRIPS)]:
        for f in schema.fields:
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                         f"count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS nulls FROM {table}")
    return "\nUNION ALL ".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()

NUMERIC_DESCRIBE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM bank_marketing" for c in NUMERIC)

CATEGORY_MODE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT {c} FROM bank_marketing WHERE {c} IS NOT NULL GROUP BY {c} "
    f"ORDER BY count(*) DESC, {c} LIMIT 1) AS mode, (SELECT count(*) FROM bank_marketing GROUP BY {c} "
    f"HAVING {c} IS NOT NULL ORDER BY count(*) DESC LIMIT 1) AS frequency, "
    f"(SELECT count(DISTINCT {c}) FROM bank_marketing) AS distinct_values" for c in MODE_COLUMNS)


def _correlation_sql() -> str:
    import itertools
    parts = []
    for i, (a, b) in enumerate(itertools.combinations(NUMERIC, 2)):
        both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
        parts.append(
            f"SELECT {i} AS pair, '{a}' AS col_a, '{b}' AS col_b, CASE WHEN stddev_samp({a}) FILTER (WHERE {both}) > 0 "
            f"AND stddev_samp({b}) FILTER (WHERE {both}) > 0 THEN covar_samp({a}, {b}) FILTER (WHERE {both}) / "
            f"(stddev_samp({a}) FILTER (WHERE {both}) * stddev_samp({b}) FILTER (WHERE {both})) END AS corr FROM bank_marketing")
    body = "\nUNION ALL ".join(parts)
    return (f"WITH c AS ({body})\nSELECT col_a, col_b, corr, abs(corr) AS abs_corr, "
            "CAST(row_number() OVER (ORDER BY abs(corr) DESC NULLS LAST, pair) AS INT) AS rank FROM c")


NUMERIC_CORRELATION_PAIRS_SQL = _correlation_sql()

VALUE_HISTOGRAM_SQL = """
WITH r AS (SELECT CAST(min(balance) AS DOUBLE) AS lo, CAST(max(balance) AS DOUBLE) AS hi FROM bank_marketing),
v AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((balance - lo) / ((hi - lo) / 20)) AS INT), 19) END AS bin
      FROM bank_marketing, r WHERE balance IS NOT NULL)
SELECT CAST(k AS INT) AS bin, lo + k * (hi - lo) / 20 AS bin_lo, lo + (k + 1) * (hi - lo) / 20 AS bin_hi,
       (SELECT count(*) FROM v WHERE v.bin = k) AS rows
FROM range(20) t(k), r
"""

CATEGORICAL_MUTUAL_INFORMATION_SQL = "WITH n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM bank_marketing),\n" + \
    "py AS (SELECT y, count(*) / (SELECT n FROM n) AS py FROM bank_marketing GROUP BY y),\nm AS (" + "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, sum(pxy * ln(pxy / (px * py))) AS mi FROM ("
        f"SELECT x, y, count(*) / (SELECT n FROM n) AS pxy, sum(count(*)) OVER (PARTITION BY x) / (SELECT n FROM n) AS px "
        f"FROM (SELECT {c} AS x, y FROM bank_marketing) GROUP BY x, y) JOIN py USING (y)" for c in PROFILE_CATEGORICAL) + \
    ")\nSELECT column_name, mi, CAST(row_number() OVER (ORDER BY mi DESC, column_name) AS INT) AS rank FROM m"

NUMERIC_FEATURE_AUC_SQL = "WITH a AS (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN "
    f"sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END FROM ("
    f"SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below "
    f"FROM (SELECT {c} AS s, count(*) FILTER (WHERE y = 'yes') AS pos, count(*) FILTER (WHERE y <> 'yes') AS neg "
    f"FROM bank_marketing WHERE {c} IS NOT NULL GROUP BY 1))) AS auc_raw" for c in NUMERIC) + \
    ")\nSELECT column_name, auc_raw, greatest(auc_raw, 1 - auc_raw) AS auc, " \
    "CAST(row_number() OVER (ORDER BY greatest(auc_raw, 1 - auc_raw) DESC NULLS LAST, column_name) AS INT) AS rank FROM a"

TRAIN_MEAN_IMPUTE_SQL = """
WITH m AS (SELECT avg(age) AS age_m, avg(balance) AS bal_m FROM bank_marketing WHERE contact_id % 5 <> 0)
SELECT contact_id, CAST(coalesce(age, 0) AS DOUBLE) AS age_zero, coalesce(CAST(age AS DOUBLE), age_m) AS age_mean,
       CAST(coalesce(balance, 0) AS DOUBLE) AS balance_zero, coalesce(CAST(balance AS DOUBLE), bal_m) AS balance_mean
FROM bank_marketing, m
"""

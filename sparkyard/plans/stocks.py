"""Market analytics over daily price bars: growth features, CCI, splits, rule signals,
trading reports and tree models of positive five-row growth.

Bars are cleaned once (exact repeats removed, NaN to NULL). Every per-ticker window is
partitioned by ticker and ordered by date, so one shuffle serves all growth horizons,
the forward return and the indicator.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkyard.functions import scalars as S
from sparkyard.operators import features as FE
from sparkyard.operators import loads
from sparkyard.operators import models as ML
from sparkyard.operators import metrics as M
from sparkyard.operators import timeseries as TS
from sparkyard.operators.ordered import exact_quantiles
from sparkyard.session import job_dir
from sparkyard.sources.tables import read_table

GROWTH_HORIZONS = [1, 3, 7, 30, 90, 252, 365]
GROWTH_COLUMNS = [f"growth_{n}d" for n in GROWTH_HORIZONS]
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close", "dividends", "volume"]
# Categorical fields that become dummies: (dummy prefix, source column).
DUMMY_FIELDS = {"Month": "cat_month_name", "Weekday": "cat_weekday", "Ticker": "ticker", "ticker_type": "ticker_type",
                "month_wom": "month_wom"}
# Hand-written rules predicting positive five-row growth, as SQL predicates.
RULES = {"pred0_manual_cci": "cci > 200", "pred1_manual_prev_g1": "growth_1d > 1"}
LABEL = "is_positive_growth_5d_future"


def clean_bars(bars: DataFrame) -> DataFrame:
    """Exact repeats once; NaN prices become NULL."""
    return bars.distinct().select(*[S.nan_to_null(c).alias(c) if c in PRICE_COLUMNS else F.col(c)
                                    for c in bars.columns])


def bars(spark: SparkSession, root: str) -> DataFrame:
    return clean_bars(read_table(spark, root, "price_bars"))


def growth_features(clean: DataFrame) -> DataFrame:
    """Past growth ratios, the five-row forward growth, its label, calendar parts and CCI."""
    w = TS.series_window("ticker", "trade_date")
    out = clean.select(
        "*", *[TS.lag_growth("adj_close", n, w).alias(f"growth_{n}d") for n in GROWTH_HORIZONS],
        TS.forward_growth("adj_close", 5, w).alias("growth_future_5d"))
    out = TS.cci(out, "ticker", "trade_date")
    return out.withColumn(LABEL, S.flag(F.col("growth_future_5d") > 1)).withColumns({
        "year": F.year("trade_date"), "month": F.month("trade_date"), "weekday": S.weekday("trade_date"),
        "month_wom": S.month_week("trade_date")})


FEATURE_OUTPUT = ["ticker", "trade_date", "ticker_type", "adj_close", *GROWTH_COLUMNS, "growth_future_5d", LABEL,
                  "year", "month", "weekday", "month_wom"]


def stock_growth_features(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and day: growth horizons, forward growth and label; written sorted by ticker."""
    feats = growth_features(bars(spark, root)).select(*FEATURE_OUTPUT)
    table = f"{job_dir(spark, 'stock_features')}/features"
    return loads.commit(feats.repartitionByRange("ticker", "trade_date").sortWithinPartitions("ticker", "trade_date"), table)


def cci_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen-row CCI per ticker and trading day."""
    return TS.cci(bars(spark, root), "ticker", "trade_date").select("ticker", "trade_date", "cci")


def cci_friday_profit(spark: SparkSession, root: str, threshold: float = 200, stake: float = 1000) -> DataFrame:
    """Profit of buying ``stake`` at Friday closes with CCI above the threshold, selling five rows later."""
    f = growth_features(bars(spark, root))
    trades = f.filter((F.col("cci") > threshold) & (F.col("weekday") == 4))
    return trades.agg(F.count(F.lit(1)).alias("trades"), F.count("growth_future_5d").alias("priced_trades"),
                      F.sum(stake * (F.col("growth_future_5d") - 1)).alias("gross_profit"))


def _year(df: DataFrame, year: int) -> DataFrame:
    return df.filter(F.col("trade_date").between(F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date")))


def period_growth(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    """Growth of each ticker over a calendar year: last adjusted close over first, minus one."""
    rows = _year(bars(spark, root), year).filter(F.col("adj_close").isNotNull())
    return TS.period_growth(rows, "ticker", "trade_date", "adj_close")


def range_ratio(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    """Per ticker, the year's close range relative to its maximum close."""
    return TS.range_ratio(_year(bars(spark, root), year).filter(F.col("close").isNotNull()), "ticker", "close")


def series_spread(spark: SparkSession, root: str, ticker_type: str = "US") -> DataFrame:
    """Daily close difference of the first two tickers of a type, aligned by date."""
    clean = bars(spark, root)
    names = [r[0] for r in clean.filter(F.col("ticker_type") == ticker_type).select("ticker").distinct()
             .orderBy("ticker").limit(2).collect()]
    if not names:
        return clean.select(F.col("trade_date"), F.lit(None).cast("double").alias("close_a"),
                            F.lit(None).cast("double").alias("close_b"),
                            F.lit(None).cast("double").alias("spread")).limit(0)
    a = names[0]
    b = names[1] if len(names) > 1 else a
    aligned = TS.align_series(clean, "ticker", "trade_date", "close", a, b)
    return aligned.withColumn("spread", F.col("close_a") - F.col("close_b"))


def dividend_yield(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    """Per ticker, the year's dividends over its last close of the year."""
    rows = _year(bars(spark, root), year)
    return rows.groupBy("ticker").agg(
        F.sum("dividends").alias("dividends"),
        F.max_by(F.col("close"), F.when(F.col("close").isNotNull(), F.col("trade_date"))).alias("last_close")
    ).withColumn("dividend_yield", F.when(F.col("last_close") != 0, F.col("dividends") / F.col("last_close")))


def recent_close_mean(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Mean adjusted close of each ticker over its last ``n`` trading rows."""
    last = TS.tail_rows(bars(spark, root), "ticker", "trade_date", n)
    return last.groupBy("ticker").agg(F.count(F.lit(1)).cast("int").alias("rows"),
                                      F.avg("adj_close").alias("mean_adj_close"))


def market_outperformance_share(spark: SparkSession, root: str, group_a: str = "EU", group_b: str = "US") -> DataFrame:
    """Share of dates on which group A's mean seven-row growth beats group B's."""
    f = growth_features(bars(spark, root))
    g = F.col("growth_7d")
    per_date = f.groupBy("trade_date").agg(
        F.avg(F.when(F.col("ticker_type") == group_a, g)).alias("a"),
        F.avg(F.when(F.col("ticker_type") == group_b, g)).alias("b"))
    both = per_date.filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    return both.agg(F.count(F.lit(1)).alias("dates"), F.count_if(F.col("a") > F.col("b")).alias("wins")).withColumn(
        "share", F.try_divide(F.col("wins").cast("double"), F.col("dates")))


def holding_horizon_curve(spark: SparkSession, root: str, year: int = 2023, max_horizon: int = 30,
                          q: float = 0.75) -> DataFrame:
    """Growth from the first bar of newly listed stocks to each of the next rows, and the
    horizon with the best upper quartile."""
    filings = read_table(spark, root, "ipo_filings")
    ipo = filings.select(F.col("symbol"), S.parse_date("ipo_date", ["MMM d, yyyy"]).alias("ipo_date")).filter(
        F.year("ipo_date") == year).groupBy("symbol").agg(F.min("ipo_date").alias("ipo_date"))
    listed = bars(spark, root).join(ipo, F.col("ticker") == F.col("symbol"), "inner").filter(
        F.col("trade_date") >= F.col("ipo_date"))
    w = TS.series_window("ticker", "trade_date")
    ranked = listed.withColumn("horizon", (F.row_number().over(w) - 1).cast("int")).filter(F.col("horizon") <= max_horizon)
    ranked = ranked.withColumn("_base", F.first(F.when(F.col("horizon") == 0, F.col("adj_close")), ignorenulls=True)
                               .over(w.rowsBetween(-max_horizon, 0)))
    growth = ranked.filter(F.col("horizon") >= 1).withColumn("growth", F.try_divide("adj_close", "_base") - 1)
    found = exact_quantiles(growth, ["horizon"], "growth", [q], ["q75"])
    every = spark.range(1, max_horizon + 1).select(F.col("id").cast("int").alias("horizon"))
    curve = every.join(found, "horizon", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    w_all = F.row_number().over(Window.orderBy(F.col("q75").desc(), F.col("horizon")))
    return curve.select("horizon", F.col("n").alias("investments"), "q75").withColumn("best", w_all == 1)


# --- splits, dummies and rules ---------------------------------------------------------

def temporal_split_assign(spark: SparkSession, root: str) -> DataFrame:
    """Train, validation or test by 70/15/15 shares of the date span."""
    f = growth_features(bars(spark, root)).select("ticker", "trade_date")
    return FE.temporal_split(f, "trade_date")


def with_categoricals(f: DataFrame) -> DataFrame:
    return f.withColumns({"cat_month_name": S.month_name("trade_date"), "cat_weekday": F.col("weekday").cast("string")})


def stock_dummies(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue of one-hot dummies of the categorical fields, with rows marked by each.

    The written feature table has a column per dummy, or the positions of each row's dummies
    when there are too many tickers and months for columns.
    """
    f = with_categoricals(growth_features(bars(spark, root)))
    base = job_dir(spark, "stock_features_dummies")
    catalog = loads.commit(FE.dummy_catalog(f, DUMMY_FIELDS), f"{base}/values")
    if catalog.count() <= FE.DUMMY_VALUE_LIMIT:
        marked, _ = FE.add_dummies(f, catalog, DUMMY_FIELDS)
    else:
        marked, catalog = FE.add_dummy_positions(f, catalog, DUMMY_FIELDS, f"{base}/positions")
    loads.commit(marked, f"{base}/features")
    return catalog.select("dummy", "field", "rows")


def dummy_target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Dummies ranked by absolute correlation with the positive-growth label."""
    f = with_categoricals(growth_features(bars(spark, root)))
    corr = FE.dummy_label_correlation(f, DUMMY_FIELDS, LABEL).withColumn("abs_corr", F.abs("corr"))
    w = Window.orderBy(F.col("abs_corr").desc_nulls_last(), F.col("dummy"))
    return corr.withColumn("rank", F.row_number().over(w).cast("int"))


def labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with split and rule predictions."""
    f = FE.temporal_split(growth_features(bars(spark, root)), "trade_date")
    return f.withColumns({name: S.flag(F.expr(rule)) for name, rule in RULES.items()})


def stock_rule_signals(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the hand rules on the test split."""
    test = labelled_rows(spark, root).filter(F.col("split") == "test")
    return M.confusion_metrics(test, LABEL, list(RULES))


def signal_report(rows: DataFrame, signals: list[str], stake: float = 100.0, fee: float = 0.002,
                  hold_days: int = 5, years: float = 4.0) -> DataFrame:
    """Stateless trading report per signal: trades, gross and net revenue, fees, the
    capital a day's trades need (upper quartile of trades per day) and the growth factor."""
    long = rows.select("trade_date", "growth_future_5d", F.explode(F.array(*[
        F.struct(F.lit(s).alias("predictor"), F.col(s).alias("signal")) for s in signals])).alias("_s")
    ).select("trade_date", "growth_future_5d", "_s.predictor", "_s.signal")
    hit = F.col("signal") == 1
    per_signal = long.groupBy("predictor").agg(
        F.count_if(hit).alias("count"),
        F.sum(F.when(hit, stake * (F.col("growth_future_5d") - 1))).alias("gross"))
    days = long.filter(hit).groupBy("predictor", "trade_date").agg(F.count(F.lit(1)).alias("trades"))
    day_stats = exact_quantiles(days, ["predictor"], "trades", [0.75], ["q75"]).join(
        days.groupBy("predictor").agg(F.avg("trades").alias("avg_per_day")), "predictor")
    out = per_signal.join(day_stats, "predictor", "left")
    fees = -stake * fee * F.col("count")
    out = out.withColumn("fees", fees.cast("double")).withColumn("net", F.col("gross") + F.col("fees"))
    capital = stake * hold_days * F.col("q75")
    return out.select(
        "predictor", "count", "gross", "fees", "net",
        F.when(F.col("gross") > 0, -F.col("fees") / F.col("gross")).alias("fee_share"),
        F.when(F.col("count") > 0, F.col("net") / F.col("count")).alias("avg_net"),
        "avg_per_day", capital.alias("capital"),
        F.when(capital > 0, F.pow((capital + F.col("net")) / capital, 1.0 / years)).alias("cagr"))


def signal_profit_report(spark: SparkSession, root: str) -> DataFrame:
    """Trading report of the hand rules on the test split."""
    test = labelled_rows(spark, root).filter(F.col("split") == "test")
    return signal_report(test, list(RULES))


STRONG_LABEL = "is_strong_positive_growth_5d_future"


def stock_model_table(spark: SparkSession, root: str) -> DataFrame:
    """Modelling table: finite numeric features with log volume, both growth labels and the split."""
    f = growth_features(bars(spark, root)).withColumns({
        "ln_volume": F.ln(F.when(F.col("volume") > 0, F.col("volume"))),
        STRONG_LABEL: S.flag(F.col("growth_future_5d") >= 1.02)})
    numeric = [*GROWTH_COLUMNS, "cci", "ln_volume"]
    return FE.temporal_split(f, "trade_date").select(
        "ticker", "trade_date", "split", *[S.finite_or(F.col(c)).alias(c) for c in numeric], LABEL, STRONG_LABEL)


# --- tree models ---------------------------------------------------------------------

NUMERIC_FEATURES = [*GROWTH_COLUMNS, "cci", "year", "month", "weekday"]


def feature_pipeline(label: str = LABEL) -> list:
    """Indexers and one-hot encoders for the categorical fields plus the numeric columns."""
    stages, encoded = [], []
    for field, column in DUMMY_FIELDS.items():
        idx = StringIndexer(inputCol=column, outputCol=f"_{field}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
        enc = OneHotEncoder(inputCol=f"_{field}_idx", outputCol=f"_{field}_vec", dropLast=False)
        stages += [idx, enc]
        encoded.append(f"_{field}_vec")
    stages.append(VectorAssembler(inputCols=[f"_num_{c}" for c in NUMERIC_FEATURES] + encoded, outputCol="features"))
    return stages


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = with_categoricals(labelled_rows(spark, root))
    return rows.withColumns({f"_num_{c}": S.finite_or(F.col(c).cast("double")) for c in NUMERIC_FEATURES})


def _positive_probability(pred: DataFrame) -> DataFrame:
    return pred.withColumn("p1", F.col("prediction"))


def stock_direction_forest(spark: SparkSession, root: str, trees: int = 200, depth: int = 17) -> DataFrame:
    """Random forest on train and validation rows; test precision per probability threshold."""
    rows = model_rows(spark, root).cache()
    fit_rows = rows.filter(F.col("split") != "test")
    forest = ML.probability_forest(LABEL, trees, depth)
    model = Pipeline(stages=feature_pipeline() + [forest]).fit(fit_rows)
    base = job_dir(spark, "stock_forest")
    model.write().save(f"{base}/model")
    scored = _positive_probability(model.transform(rows.filter(F.col("split") == "test")))
    probs = loads.commit(scored.select("ticker", "trade_date", LABEL, "p1"), f"{base}/test_probabilities")
    thresholds = [round(0.50 + 0.01 * i, 2) for i in range(31)]
    counts = M.threshold_counts(probs, LABEL, "p1", thresholds, strict=False)
    rows.unpersist()
    return counts.select("threshold", F.col("predicted").alias("signals"),
                         M.safe_ratio(F.col("tp"), F.col("predicted")).alias("precision"))


def stock_tree_depth_search(spark: SparkSession, root: str, depths=range(1, 21)) -> DataFrame:
    """Validation precision of decision trees of depth 1..20 fitted on train rows.

    The trees are the upper levels of one another, so the deepest one is grown and read at every depth.
    """
    rows = model_rows(spark, root)
    prep = Pipeline(stages=feature_pipeline()).fit(rows.filter(F.col("split") == "train"))
    data = prep.transform(rows).select("features", LABEL, "split").cache()
    train, val = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "validation")
    tree = ML.probability_tree(LABEL, max(depths), seed=42).fit(train)
    leaves = ML.positive_by_depth(tree, spark, f"{job_dir(spark, 'stock_depth_search')}/deepest")
    pred = tree.setLeafCol("leaf").transform(val).join(leaves, "leaf").select(
        LABEL, *[F.getbit("positive", F.lit(d)).cast("int").alias(f"depth_{d}") for d in depths])
    found = {m["predictor"]: m["precision"] for m in M.confusion_metrics(pred, LABEL, [f"depth_{d}" for d in depths]).collect()}
    results = [(d, float(found[f"depth_{d}"])) for d in depths]
    data.unpersist()
    best = sorted(results, key=lambda r: (-r[1], r[0]))[0][0]
    return spark.createDataFrame([(d, p, d == best) for d, p in results], "depth int, precision double, best boolean")


def uniquely_correct_count(spark: SparkSession, root: str, depth: int = 10) -> DataFrame:
    """Per split: rows, and positive rows a depth-10 tree gets right while every rule is wrong."""
    rows = model_rows(spark, root)
    tree = ML.probability_tree(LABEL, depth, seed=42)
    model = Pipeline(stages=feature_pipeline() + [tree]).fit(rows.filter(F.col("split") != "test"))
    pred = _positive_probability(model.transform(rows)).withColumn("pred5_clf_10", (F.col("p1") >= 0.5).cast("int"))
    y = F.col(LABEL)
    only = (y == 1) & (F.col("pred5_clf_10") == y) & F.forall(F.array(*[F.col(r) != y for r in RULES]), lambda x: x)
    return pred.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.count_if(only).alias("only_pred5_correct"))


def stock_indicator_table(spark: SparkSession, root: str) -> DataFrame:
    """Trend, volatility and momentum indicators per ticker and trading day."""
    bars = read_table(spark, root, "price_bars").distinct().filter(~F.isnan("close"))
    return TS.indicators(bars, "ticker", "trade_date")


# --- reference SQL (DuckDB, tables registered as views under their names) -----------

_BARS = """
WITH b AS (
  SELECT DISTINCT ticker, trade_date, ticker_type,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high, CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close, dividends
  FROM price_bars
)
"""

_FEATURES = _BARS + """
, f AS (
  SELECT *,
    adj_close / nullif(lag(adj_close, 1) OVER w, 0) AS growth_1d, adj_close / nullif(lag(adj_close, 3) OVER w, 0) AS growth_3d,
    adj_close / nullif(lag(adj_close, 7) OVER w, 0) AS growth_7d, adj_close / nullif(lag(adj_close, 30) OVER w, 0) AS growth_30d,
    adj_close / nullif(lag(adj_close, 90) OVER w, 0) AS growth_90d, adj_close / nullif(lag(adj_close, 252) OVER w, 0) AS growth_252d,
    adj_close / nullif(lag(adj_close, 365) OVER w, 0) AS growth_365d,
    lead(adj_close, 5) OVER w / nullif(adj_close, 0) AS growth_future_5d,
    (high + low + close) / 3 AS tp, avg((high + low + close) / 3) OVER w14 AS m,
    count((high + low + close) / 3) OVER w14 AS n_tp, count(*) OVER w14 AS n_rows,
    list((high + low + close) / 3) OVER w14 AS tps
  FROM b WINDOW w AS (PARTITION BY ticker ORDER BY trade_date),
                w14 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
), c AS (
  SELECT *, CASE WHEN n_tp = 14 AND n_rows = 14 THEN
              CASE WHEN list_avg(list_transform(tps, lambda x: abs(x - m))) = 0 THEN 0.0
                   ELSE (tp - m) / (0.015 * list_avg(list_transform(tps, lambda x: abs(x - m)))) END END AS cci,
         CASE WHEN growth_future_5d > 1 THEN 1 ELSE 0 END AS is_positive_growth_5d_future,
         CAST(year(trade_date) AS INT) AS year, CAST(month(trade_date) AS INT) AS month,
         CAST(isodow(trade_date) - 1 AS INT) AS weekday,
         strftime(trade_date, '%B') || '_w' || CAST((day(trade_date) - 1) // 7 + 1 AS VARCHAR) AS month_wom
  FROM f
)
"""

CCI_INDICATOR_SQL = _FEATURES + "SELECT ticker, trade_date, cci FROM c"

STOCK_GROWTH_FEATURES_SQL = _FEATURES + """
SELECT ticker, trade_date, ticker_type, adj_close, growth_1d, growth_3d, growth_7d, growth_30d, growth_90d,
       growth_252d, growth_365d, growth_future_5d, is_positive_growth_5d_future, year, month, weekday, month_wom FROM c
"""

CCI_FRIDAY_PROFIT_SQL = _FEATURES + """
SELECT count(*) AS trades, count(growth_future_5d) AS priced_trades, sum(1000 * (growth_future_5d - 1)) AS gross_profit
FROM c WHERE cci > 200 AND weekday = 4
"""

PERIOD_GROWTH_SQL = _BARS + """
SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date,
       arg_max(adj_close, trade_date) / arg_min(adj_close, trade_date) - 1 AS growth
FROM b WHERE year(trade_date) = 2023 AND adj_close IS NOT NULL GROUP BY 1
"""

RANGE_RATIO_SQL = _BARS + """
SELECT ticker, max(close) AS max_close, min(close) AS min_close, (max(close) - min(close)) / max(close) AS range_ratio
FROM b WHERE year(trade_date) = 2023 AND close IS NOT NULL GROUP BY 1
"""

SERIES_SPREAD_SQL = _BARS + """
, t AS (SELECT DISTINCT ticker FROM b WHERE ticker_type = 'US' ORDER BY ticker LIMIT 2),
ab AS (SELECT min(ticker) AS a, max(ticker) AS bb FROM t)
SELECT trade_date, max(CASE WHEN ticker = a THEN close END) AS close_a, max(CASE WHEN ticker = bb THEN close END) AS close_b,
       max(CASE WHEN ticker = a THEN close END) - max(CASE WHEN ticker = bb THEN close END) AS spread
FROM b, ab WHERE ticker IN (a, bb) GROUP BY trade_date
"""

DIVIDEND_YIELD_SQL = _BARS + """
, y AS (SELECT * FROM b WHERE year(trade_date) = 2023)
SELECT ticker, sum(dividends) AS dividends, arg_max(close, trade_date) FILTER (WHERE close IS NOT NULL) AS last_close,
       sum(dividends) / nullif(arg_max(close, trade_date) FILTER (WHERE close IS NOT NULL), 0) AS dividend_yield
FROM y GROUP BY 1
"""

RECENT_CLOSE_MEAN_SQL = _BARS + """
SELECT ticker, CAST(count(*) AS INT) AS rows, avg(adj_close) AS mean_adj_close FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rn FROM b) WHERE rn <= 10 GROUP BY 1
"""

MARKET_OUTPERFORMANCE_SHARE_SQL = _FEATURES + """
, d AS (SELECT trade_date, avg(growth_7d) FILTER (WHERE ticker_type = 'EU') AS a,
               avg(growth_7d) FILTER (WHERE ticker_type = 'US') AS bb FROM c GROUP BY 1)
SELECT count(*) AS dates, count(*) FILTER (WHERE a > bb) AS wins,
       CAST(count(*) FILTER (WHERE a > bb) AS DOUBLE) / nullif(count(*), 0) AS share
FROM d WHERE a IS NOT NULL AND bb IS NOT NULL
"""

HOLDING_HORIZON_CURVE_SQL = _BARS + """
, ipo AS (SELECT symbol, min(try_strptime(trim(ipo_date), '%b %-d, %Y')::DATE) AS ipo_date FROM ipo_filings
          WHERE year(try_strptime(trim(ipo_date), '%b %-d, %Y')) = 2023 GROUP BY 1),
r AS (SELECT b.ticker, b.adj_close, row_number() OVER (PARTITION BY b.ticker ORDER BY b.trade_date) - 1 AS h
      FROM b JOIN ipo ON b.ticker = ipo.symbol WHERE b.trade_date >= ipo.ipo_date),
g AS (SELECT r.h AS horizon, r.adj_close / r0.adj_close - 1 AS growth FROM r JOIN r r0 ON r.ticker = r0.ticker AND r0.h = 0
      WHERE r.h BETWEEN 1 AND 30),
q AS (SELECT CAST(horizon AS INT) AS horizon, count(growth) AS investments, quantile_cont(growth, 0.75) AS q75
      FROM g WHERE growth IS NOT NULL GROUP BY 1)
SELECT *, row_number() OVER (ORDER BY q75 DESC, horizon) = 1 AS best FROM q
"""

_SPLIT = """
, span AS (SELECT min(trade_date) AS lo, max(trade_date) AS hi, date_diff('day', min(trade_date), max(trade_date)) AS days FROM c),
s AS (
  SELECT c.*, CASE WHEN CAST(trade_date AS TIMESTAMP) <= CAST(lo AS TIMESTAMP) + to_microseconds(CAST(0.7 * days * 86400e6 AS BIGINT)) THEN 'train'
                   WHEN CAST(trade_date AS TIMESTAMP) <= CAST(lo AS TIMESTAMP) + to_microseconds(CAST(0.7 * days * 86400e6 AS BIGINT))
                        + to_microseconds(CAST(0.15 * days * 86400e6 AS BIGINT)) THEN 'validation' ELSE 'test' END AS split,
         CASE WHEN cci > 200 THEN 1 ELSE 0 END AS pred0_manual_cci,
         CASE WHEN growth_1d > 1 THEN 1 ELSE 0 END AS pred1_manual_prev_g1
  FROM c, span
)
"""

TEMPORAL_SPLIT_ASSIGN_SQL = _FEATURES + _SPLIT + "SELECT ticker, trade_date, split FROM s"

STOCK_RULE_SIGNALS_SQL = _FEATURES + _SPLIT + """
, long AS (SELECT 'pred0_manual_cci' AS predictor, pred0_manual_cci AS p, is_positive_growth_5d_future AS y FROM s WHERE split = 'test'
           UNION ALL SELECT 'pred1_manual_prev_g1', pred1_manual_prev_g1, is_positive_growth_5d_future FROM s WHERE split = 'test'),
k AS (SELECT predictor, count(*) FILTER (WHERE p = 1 AND y = 1) AS tp, count(*) FILTER (WHERE p = 1 AND y = 0) AS fp,
             count(*) FILTER (WHERE p = 0 AND y = 1) AS fn, count(*) FILTER (WHERE p = 0 AND y = 0) AS tn FROM long GROUP BY 1),
m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
                CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM k)
SELECT predictor, tp, fp, fn, tn, CASE WHEN tp + fp + fn + tn = 0 THEN 0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
       precision, recall, CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

SIGNAL_PROFIT_REPORT_SQL = _FEATURES + _SPLIT + """
, long AS (SELECT 'pred0_manual_cci' AS predictor, pred0_manual_cci AS sig, trade_date, growth_future_5d FROM s WHERE split = 'test'
           UNION ALL SELECT 'pred1_manual_prev_g1', pred1_manual_prev_g1, trade_date, growth_future_5d FROM s WHERE split = 'test'),
p AS (SELECT predictor, count(*) FILTER (WHERE sig = 1) AS count, sum(100 * (growth_future_5d - 1)) FILTER (WHERE sig = 1) AS gross
      FROM long GROUP BY 1),
d AS (SELECT predictor, trade_date, count(*) AS trades FROM long WHERE sig = 1 GROUP BY 1, 2),
ds AS (SELECT predictor, avg(trades) AS avg_per_day, 500 * quantile_cont(trades, 0.75) AS capital FROM d GROUP BY 1),
o AS (SELECT p.*, -0.2 * count AS fees, gross - 0.2 * count AS net, avg_per_day, capital FROM p LEFT JOIN ds USING (predictor))
SELECT predictor, count, gross, fees, net, CASE WHEN gross > 0 THEN -fees / gross END AS fee_share,
       CASE WHEN count > 0 THEN net / count END AS avg_net, avg_per_day, capital,
       CASE WHEN capital > 0 THEN pow((capital + net) / capital, 0.25) END AS cagr
FROM o
"""

_DUMMIES = _FEATURES + """
, u AS (
  SELECT 'Month' AS field, strftime(trade_date, '%B') AS value, is_positive_growth_5d_future AS y FROM c
  UNION ALL SELECT 'Weekday', CAST(weekday AS VARCHAR), is_positive_growth_5d_future FROM c
  UNION ALL SELECT 'Ticker', ticker, is_positive_growth_5d_future FROM c
  UNION ALL SELECT 'ticker_type', ticker_type, is_positive_growth_5d_future FROM c
  UNION ALL SELECT 'month_wom', month_wom, is_positive_growth_5d_future FROM c
)
"""

STOCK_DUMMIES_SQL = _DUMMIES + "SELECT field || '_' || value AS dummy, field, count(*) AS rows FROM u WHERE value IS NOT NULL GROUP BY field, value"

DUMMY_TARGET_CORRELATION_SQL = _DUMMIES + """
, t AS (SELECT CAST(count(*) AS DOUBLE) AS n, CAST(sum(is_positive_growth_5d_future) AS DOUBLE) AS ny FROM c),
k AS (SELECT field || '_' || value AS dummy, CAST(count(*) AS DOUBLE) AS nd, CAST(sum(y) AS DOUBLE) AS ndy FROM u
      WHERE value IS NOT NULL GROUP BY field, value),
r AS (SELECT dummy, CASE WHEN nd * (n - nd) * ny * (n - ny) > 0 THEN (n * ndy - nd * ny) / sqrt(nd * (n - nd) * ny * (n - ny)) END AS corr
      FROM k, t)
SELECT dummy, corr, abs(corr) AS abs_corr, CAST(row_number() OVER (ORDER BY abs(corr) DESC NULLS LAST, dummy) AS INT) AS rank FROM r
"""

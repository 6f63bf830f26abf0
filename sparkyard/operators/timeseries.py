"""Per-series window operators over long-form panels ``(key, date, values...)``.

Offsets count rows, not calendar days. Each window is partitioned by the series key;
after exact repeats are removed a series holds at most one row per trading date, so a
window group is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(key: str, order: str) -> Window:
    return Window.partitionBy(key).orderBy(order)


def lag_growth(c: str, n: int, w: Window) -> Column:
    """``x / x[n rows earlier]``; NULL without such a row or on a zero denominator."""
    return F.try_divide(F.col(c), F.lag(c, n).over(w))


def forward_growth(c: str, n: int, w: Window) -> Column:
    """``x[n rows later] / x``."""
    return F.try_divide(F.lead(c, n).over(w), F.col(c))


def cci(df: DataFrame, key: str, order: str, high: str = "high", low: str = "low", close: str = "close",
        n: int = 14, constant: float = 0.015) -> DataFrame:
    """Commodity Channel Index over the last ``n`` rows (current included).

    ``tp = (high + low + close) / 3``, ``m`` the mean of the window's tp, ``d`` the mean
    absolute deviation from that same ``m``; ``cci = (tp - m) / (constant * d)``, 0 when
    d is 0, NULL for the first n - 1 rows or when the window holds a NULL tp.
    """
    w = series_window(key, order).rowsBetween(-(n - 1), 0)
    tp = (F.col(high) + F.col(low) + F.col(close)) / 3
    out = df.withColumn("_tp", tp)
    out = out.withColumn("_tps", F.collect_list("_tp").over(w)).withColumn("_rows", F.count(F.lit(1)).over(w))
    full = (F.col("_rows") == n) & (F.size("_tps") == n)
    m = F.aggregate("_tps", F.lit(0.0), lambda a, x: a + x) / n
    out = out.withColumn("_m", F.when(full, m))
    d = F.aggregate("_tps", F.lit(0.0), lambda a, x: a + F.abs(x - F.col("_m"))) / n
    out = out.withColumn("_d", F.when(full, d))
    flat = F.array_min("_tps") == F.array_max("_tps")  # rounding can leave a tiny deviation
    value = F.when(flat | (F.col("_d") == 0), F.lit(0.0)).otherwise((F.col("_tp") - F.col("_m")) / (constant * F.col("_d")))
    return out.withColumn("cci", F.when(full, value)).drop("_tp", "_tps", "_rows", "_m", "_d")


def tail_rows(df: DataFrame, key: str, order: str, n: int) -> DataFrame:
    """The last ``n`` rows of each series."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def period_growth(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """``last / first - 1`` per series, with the first and last dates."""
    return df.groupBy(key).agg(
        F.min(order).alias("first_date"), F.max(order).alias("last_date"),
        (F.try_divide(F.max_by(value, order), F.min_by(value, order)) - 1).alias("growth"))


def range_ratio(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(max - min) / max`` per series."""
    return df.groupBy(key).agg(F.max(value).alias("max_close"), F.min(value).alias("min_close")).withColumn(
        "range_ratio", F.try_divide(F.col("max_close") - F.col("min_close"), F.col("max_close")))


def align_series(df: DataFrame, key: str, order: str, value: str, a: str, b: str) -> DataFrame:
    """Two series side by side by date over the dates either has (one aggregation, no join)."""
    two = df.filter(F.col(key).isin(a, b))
    return two.groupBy(order).agg(
        F.max(F.when(F.col(key) == a, F.col(value))).alias("close_a"),
        F.max(F.when(F.col(key) == b, F.col(value))).alias("close_b"))


def first_worsening(df: DataFrame, key: str, order: str, metric: str) -> DataFrame:
    """Per series, the last step before the metric first rises (the last step when it never does)."""
    w = series_window(key, order)
    rises = df.withColumn("_next", F.lead(metric).over(w)).withColumn("_rise", F.col("_next") > F.col(metric))
    first = rises.groupBy(key).agg(F.min(F.when(F.col("_rise"), F.col(order))).alias("_first"), F.max(order).alias("_last"))
    return first.select(key, F.coalesce(F.col("_first"), F.col("_last")).alias(order))


# --- indicators ---------------------------------------------------------------------

TRADING_DAYS = 252
INDICATORS = ("sma10 double, sma20 double, growing_moving_average int, high_minus_low_relative double, volatility double, "
              "rsi double, macd double, macdsignal double, macdhist double")


def _moving(values: np.ndarray, n: int, statistic) -> np.ndarray:
    """``statistic`` of every run of n values, NaN until there are n."""
    out = np.full(len(values), np.nan)
    if len(values) >= n:
        out[n - 1:] = statistic(np.lib.stride_tricks.sliding_window_view(values, n), axis=1)
    return out


def _smoothed(values: np.ndarray, n: int, step: float) -> np.ndarray:
    """The mean of the first n values, then moved by ``step`` of the way to each further value.

    Leading NaN values stay NaN and do not count.
    """
    out = np.full(len(values), np.nan)
    start = int(np.isnan(values).sum())
    if len(values) - start >= n:
        later = values[start + n:].tolist()
        out[start + n - 1:] = list(accumulate(later, lambda mean, v: mean + step * (v - mean),
                                              initial=float(values[start:start + n].mean())))
    return out


def _exponential(values: np.ndarray, n: int) -> np.ndarray:
    return _smoothed(values, n, 2 / (n + 1))


def _indicators(close: np.ndarray, high: np.ndarray, low: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
    sums = _moving(close, 10, np.sum)
    earlier = np.append(np.full(10, np.nan), sums[:-10])[:len(close)]
    sma20 = _moving(close, 20, np.mean)
    yield "sma10", sums / 10
    yield "sma20", sma20
    # The last ten beat the last twenty when they beat the ten before; equal prices then compare as equal.
    yield "growing_moving_average", np.where(np.isnan(sma20), np.nan, sums > earlier)
    yield "high_minus_low_relative", (high - low) / np.where(close == 0, np.nan, close)
    yield "volatility", _moving(close, 30, lambda runs, axis: runs.std(axis=axis, ddof=1)) * TRADING_DAYS ** 0.5
    change = np.diff(close, prepend=np.nan)
    gain, loss = (_smoothed(np.where(np.isnan(change), np.nan, np.maximum(c, 0)), 14, 1 / 14) for c in (change, -change))
    moved = gain + loss
    yield "rsi", np.where(moved == 0, 0.0, 100 * gain / np.where(moved == 0, 1, moved))
    macd = _exponential(close, 12) - _exponential(close, 26)
    signal = _exponential(macd, 9)
    yield "macd", macd
    yield "macdsignal", signal
    yield "macdhist", macd - signal


def indicators(bars: DataFrame, key: str, order: str) -> DataFrame:
    """Trend, volatility and momentum of ``close`` per series, one row per bar.

    NULL until a series has enough bars: moving means of 10 and 20 bars and whether the shorter one
    is higher, the day's range over the close, yearly volatility of 30 bars, the relative strength
    index of 14 changes, and the 12/26 convergence-divergence line with its 9-bar signal. Smoothed
    values depend on all earlier ones, so each series is computed in order, in one task.
    """
    def run(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values([order, "close", "high", "low"], ignore_index=True)
        columns = (series[c].to_numpy(np.float64) for c in ("close", "high", "low"))
        made = pd.DataFrame(dict(_indicators(*columns))).astype({"growing_moving_average": "Int32"})
        return pd.concat([series[[key, order]], made.astype(object).where(made.notna(), None)], axis=1)

    types = dict(bars.dtypes)
    return bars.select(key, order, "close", "high", "low").groupBy(key).applyInPandas(
        run, f"{key} {types[key]}, {order} {types[order]}, {INDICATORS}")

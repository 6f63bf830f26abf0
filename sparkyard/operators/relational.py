"""Joins, deduplication, unions and top-k.

Dimensions are broadcast only behind a row-count check (``bounded_broadcast``); past the
bound the join falls back to a shuffle join chosen by the planner, so a lookup table
that grows never turns into an oversized broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on a large input.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under a total order (``row_number() == 1``).

    NULL keys form their own group. The planner adds a partial group limit before the
    shuffle, so repeated keys are thinned on the map side.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows under a total order, numbered from 1.

    Runs as a per-partition top-k followed by a merge of k rows per partition, never a
    full sort of the input.
    """
    top = df.orderBy(*order_by).limit(k)
    w = Window.orderBy(*order_by)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order_by: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of every group, numbered from 1 within the group."""
    w = Window.partitionBy(*group).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)


def arg_extreme(df: DataFrame, value: str, fields: Sequence[str], largest: bool = True,
                tie_breakers: Sequence[Column] = ()) -> DataFrame:
    """The single row holding the maximum (or minimum) of ``value``; ties by ``tie_breakers``."""
    primary = F.col(value).desc() if largest else F.col(value).asc()
    return df.orderBy(primary, *tie_breakers).limit(1).select(*fields)


def enrich(fact: DataFrame, dim: DataFrame, fact_key: Column, dim_key: str,
           fields: Mapping[str, str], default: Mapping[str, object] | None = None) -> DataFrame:
    """Left join a dimension on a key expression; unmatched rows get the defaults."""
    default = default or {}
    d = bounded_broadcast(dim.select(F.col(dim_key).alias("_dim_key"),
                                     *[F.col(src).alias(dst) for src, dst in fields.items()]))
    out = fact.withColumn("_fact_key", fact_key).join(d, F.col("_fact_key") == F.col("_dim_key"), "left")
    for dst in fields.values():
        if dst in default:
            out = out.withColumn(dst, F.coalesce(F.col(dst), F.lit(default[dst])))
    return out.drop("_fact_key", "_dim_key")


def role_join(fact: DataFrame, dim: DataFrame, dim_key: str,
              roles: Mapping[str, tuple[str, Mapping[str, str]]]) -> DataFrame:
    """Join the same dimension once per role, e.g. as pickup zone and as drop-off zone.

    ``roles`` maps a role to ``(fact key column, {dim field: output name})``.
    """
    small = bounded_broadcast(dim)
    out = fact
    for role, (fact_key, fields) in roles.items():
        alias = f"_{role}_dim"
        d = small.select(F.col(dim_key).alias(f"{alias}_key"),
                         *[F.col(src).alias(dst) for src, dst in fields.items()])
        out = out.join(d, out[fact_key] == d[f"{alias}_key"], "left").drop(f"{alias}_key")
    return out


def filter_by_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                        predicate: Column) -> DataFrame:
    """Keep fact rows whose key matches any dimension row passing the predicate."""
    keys = dim.filter(predicate).select(F.col(dim_key).alias("_k"))
    return fact.join(bounded_broadcast(keys), F.col(fact_key) == F.col("_k"), "left_semi")


def unmatched(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``left`` with a non-NULL key absent from ``right``."""
    keys = right.select(F.col(right_key).alias("_rk")).distinct()
    return left.filter(F.col(left_key).isNotNull()).join(
        keys, F.col(left_key) == F.col("_rk"), "left_anti")


def union_sources(frames: Mapping[str, DataFrame], tag: str,
                  defaults: Mapping[str, Mapping[str, Column]] | None = None) -> DataFrame:
    """UNION ALL of several sources by column name, tagging each row with its source."""
    defaults = defaults or {}
    out = None
    for name, frame in frames.items():
        f = frame.withColumn(tag, F.lit(name))
        for column, value in defaults.get(name, {}).items():
            f = f.withColumn(column, value)
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    return out


def stack(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate by column name; columns a frame lacks are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def select_columns(df: DataFrame, names: Sequence[str] = (), prefix: str | None = None, contains: str | None = None,
                   dtype: str | None = None, exclude: Sequence[str] = ()) -> DataFrame:
    """Pick columns by list, name prefix, substring or type name, minus ``exclude``."""
    types = dict(df.dtypes)
    chosen = [c for c in df.columns if c in names
              or (prefix is not None and c.startswith(prefix))
              or (contains is not None and contains in c)
              or (dtype is not None and types[c] == dtype)]
    if not (names or prefix or contains or dtype):
        chosen = list(df.columns)
    return df.select(*[c for c in chosen if c not in exclude])


def time_slice(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows with ``start <= column < end``, compared on the raw column so it is pushed down."""
    c = F.col(column)
    return df.filter((c >= F.lit(start)) & (c < F.lit(end)))


def trim_outliers(df: DataFrame, column: Column | str, lo=None, hi=None) -> DataFrame:
    """Keep rows with ``lo <= column <= hi`` (either bound may be open)."""
    c = F.col(column) if isinstance(column, str) else column
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= lo)
    if hi is not None:
        cond = cond & (c <= hi)
    return df.filter(cond)


def share_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Fraction of rows passing the predicate (NULL counts as not passing)."""
    return df.agg(F.avg(F.coalesce(predicate, F.lit(False)).cast("double")).alias("share"))


def map_records(df: DataFrame, fn, schema) -> DataFrame:
    """Apply a Python function to batches of records with ``mapInPandas``.

    ``fn`` takes a pandas DataFrame and returns (or yields) pandas DataFrames of
    ``schema``; it may drop or add rows. Prefer ``df.transform`` with built-in
    expressions when the mapping can be written with them.
    """
    def run(batches):
        for batch in batches:
            out = fn(batch)
            if out is None:
                continue
            if hasattr(out, "columns"):
                yield out
            else:
                yield from out
    return df.mapInPandas(run, schema)

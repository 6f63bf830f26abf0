"""Scalar column functions for keys, casts, parsing and calendar arithmetic.

All of them build native Spark expressions, so they stay inside whole-stage codegen
and need no Python worker.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Marker that stands for NULL inside surrogate keys, so (NULL, 'a') and ('', 'a') differ.
NULL_KEY_MARKER = "_null_"



def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_cast(c: ColumnOrName, data_type: str) -> Column:
    """Cast that yields NULL on a bad value; integer targets go through decimal so '1.0' works."""
    c = col(c)
    if data_type in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
        return c.try_cast("decimal(38,10)").try_cast(data_type)
    return c.try_cast(data_type)


def row_fingerprint(cols: Sequence[ColumnOrName]) -> Column:
    """MD5 hex of the fields as text joined with no separator, NULL as empty text."""
    return F.md5(F.concat(*[F.coalesce(col(c).cast("string"), F.lit("")) for c in cols]))


def surrogate_key(cols: Sequence[ColumnOrName], sep: str = "-") -> Column:
    """MD5 hex key over several fields with a separator and an explicit NULL marker."""
    parts = [F.coalesce(col(c).cast("string"), F.lit(NULL_KEY_MARKER)) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def map_values(c: ColumnOrName, mapping: Mapping, default=None) -> Column:
    """Look a value up in a small literal mapping (compiled into a CASE expression)."""
    c = col(c)
    expr = None
    for key, value in mapping.items():
        expr = (F.when(c == F.lit(key), F.lit(value)) if expr is None
                else expr.when(c == F.lit(key), F.lit(value)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def category_string(c: ColumnOrName, null_value: int = -1) -> Column:
    """NULL to a sentinel, then integer, then text: the form categorical ids are encoded in."""
    return F.coalesce(col(c), F.lit(null_value)).cast("long").cast("string")


def concat_key(cols: Sequence[ColumnOrName], sep: str = "_") -> Column:
    return F.concat_ws(sep, *[col(c).cast("string") for c in cols])


def from_epoch_nanos(c: ColumnOrName) -> Column:
    """Integer epoch nanoseconds to a zone-less timestamp (microsecond precision)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.floor(col(c).cast("decimal(20,0)") / F.lit(1000)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, epoch)


def ntz_to_utc_timestamp(c: ColumnOrName) -> Column:
    """Read a zone-less timestamp as UTC wall time and return an instant (``timestamp``)."""
    text = F.date_format(col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.to_timestamp(F.concat(text, F.lit("Z")), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")


def parse_utc_timestamp(c: ColumnOrName,
                        formats: Sequence[str] = ("yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss")) -> Column:
    """Parse text in any of the formats as a UTC time; NULL when none matches.

    The text must match a format exactly; the zone is fixed to UTC regardless of the
    session time zone.
    """
    c = col(c)
    attempts = [F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(fmt + "X")) for fmt in formats]
    return F.coalesce(*attempts)


def parse_date(c: ColumnOrName, formats: Sequence[str] = ("MMM d, yyyy", "MM/dd/yyyy")) -> Column:
    """Parse date text in any of the formats; NULL when none matches."""
    c = F.trim(col(c))
    return F.coalesce(*[F.to_date(F.try_to_timestamp(c, F.lit(fmt))) for fmt in formats])


def parse_number(c: ColumnOrName, percent: bool = False) -> Column:
    """Strip '$', '%' and thousands separators; '-' and junk become NULL; percent divides by 100."""
    cleaned = F.regexp_replace(F.trim(col(c)), r"[$,%\s]", "")
    value = cleaned.try_cast("double")
    return value / 100.0 if percent else value


def range_midpoint(c: ColumnOrName) -> Column:
    """'$4.00 - $6.00' gives 5.0, a single price gives itself, '-' or junk gives NULL."""
    parts = F.split(F.trim(col(c)), r"\s+-\s+")
    prices = F.transform(parts, lambda p: parse_number(p))
    valid = F.forall(prices, lambda p: p.isNotNull())
    mean = F.aggregate(prices, F.lit(0.0), lambda acc, p: acc + p) / F.size(prices)
    return F.when((F.size(prices) >= 1) & (F.size(prices) <= 2) & valid, mean)


def weekday(c: ColumnOrName) -> Column:
    """Day of week with Monday = 0."""
    return F.weekday(col(c))


def month_name(c: ColumnOrName) -> Column:
    """Full English month name."""
    return F.date_format(col(c), "MMMM")


def month_week(c: ColumnOrName) -> Column:
    """Label such as 'October_w1': full month name and week of month (day - 1) div 7 + 1."""
    d = col(c)
    week = F.floor((F.dayofmonth(d) - 1) / 7).cast("int") + 1
    return F.concat(month_name(d), F.lit("_w"), week.cast("string"))


_UNIT_MICROS = {"second": 1e6, "minute": 60e6, "hour": 3600e6, "day": 86400e6}


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: str = "minute") -> Column:
    """Fractional time from start to end in the unit; negative when end is earlier."""
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return micros / F.lit(_UNIT_MICROS[unit])


def minute_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole minutes between the two times after truncating both to the minute."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", col(start)), F.date_trunc("minute", col(end)))


def nan_to_null(c: ColumnOrName) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def finite_or(c: ColumnOrName, fill: float = 0.0) -> Column:
    """Infinity, NaN and NULL become the fill value."""
    c = col(c)
    bad = c.isNull() | F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))
    return F.when(bad, F.lit(fill)).otherwise(c)


def flag(predicate: Column) -> Column:
    """0/1 integer flag of a predicate, NULL counting as 0."""
    return F.coalesce(predicate, F.lit(False)).cast("int")

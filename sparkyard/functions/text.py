"""Text analysis shared by indexing, search and answer scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkyard.functions.scalars import ColumnOrName, col

# A term is a maximal run of Unicode letters or digits, after lower-casing.
TERM_PATTERN = r"[\p{L}\p{N}]+"


def tokens(c: ColumnOrName) -> Column:
    """Lower-cased terms of a text in order; NULL text gives NULL."""
    return F.regexp_extract_all(F.lower(col(c)), F.lit(TERM_PATTERN), 0)


def ngrams(token_array: ColumnOrName, n: int) -> Column:
    """Space-joined n-grams of a token array, in order (empty when too short)."""
    t = col(token_array)
    if n == 1:
        return t
    count = F.greatest(F.size(t) - F.lit(n - 1), F.lit(0))
    idx = F.sequence(F.lit(0), count - 1)
    grams = F.transform(idx, lambda i: F.array_join(F.slice(t, i + 1, n), " "))
    return F.when(count > 0, grams).otherwise(F.array().cast("array<string>"))

"""Search for credentials in texts, in plain DataFrame functions.

Known forms (assignments, access keys, long hexadecimal strings) are found by pattern. Any
other run of key characters is a candidate: a window slides over it, once per character class,
and the Shannon entropy of the window is updated from the counts of the character that enters
and the one that leaves. Stretches that look random are reported, unless the candidate matches
an allow-list.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.common import row_columns, table, whole_row

# Kinds of known secrets in reporting order: pattern, the group that must be long, its length.
KNOWN = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Character classes of candidates: pattern, window length, least entropy in bits per character.
CLASSES = (
    (r"(?:[0-9]+[A-Fa-f]|[A-Fa-f]+[0-9])[0-9A-Fa-f]{18,}", 20, 3.0),
    (r"[A-Za-z0-9+/_=-]{24,}", 24, 4.0),
)
# Candidates consist of characters from "+" to "z"; a count is stored as the character "0" plus it.
_FIRST_CHARACTER, _CHARACTERS, _ZERO = ord("+"), ord("z") - ord("+") + 1, ord("0")
# Random-looking strings that are no secrets: UUIDs, placeholders and plain numbers or words.
ALLOWED = (
    r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"(?i)example|placeholder|changeme|dummy",
    r"^[0-9_=+/-]*$",
    r"^[A-Za-z_=+/-]*$",
)
_SPAN = "struct<start:int,rank:int,kind:string,end:int,found:string>"


def find_spans(text: Column, kind: str, rank: int, pattern: str, group: int = 0,
               least: int = 0) -> Column:
    """Leftmost non-overlapping matches as an array of spans in code points, end exclusive.

    Positions come from the lengths of the matches and of the text between them.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("found"),
                         tested.alias("tested"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), part["found"].alias("found"))
        return F.struct(end.alias("at"), F.when(
            F.length(part["tested"]) >= least, F.concat(state["spans"], F.array(span))
        ).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(parts, start, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def random_stretch(candidate: Column, window: int, least_bits: float) -> Column:
    """First start and last end of the windows whose entropy reaches ``least_bits``.

    The state keeps how often each character occurs in the window, and the sum of c * log2(c) over
    these counts c. A character that enters or leaves changes one count and one term of the sum.
    The counts are a string with a place for each character and a digit-like code for its count,
    which Spark updates faster than an array or a map.
    """
    def term(count: Column) -> Column:
        return F.when(count > 0, count * F.log2(count.cast("double"))).otherwise(0.0)

    def place(char: Column) -> Column:
        return F.ascii(char) - (_FIRST_CHARACTER - 1)

    def count_of(counts: Column, char: Column) -> Column:
        return F.ascii(F.substring(counts, place(char), 1)) - _ZERO

    def with_count(counts: Column, char: Column, count: Column) -> Column:
        return F.overlay(counts, F.char(count + _ZERO), place(char), 1)

    def step(state: Column, char: Column) -> Column:
        full = state["at"] >= window
        gone = F.substring(state["held"], 1, 1)
        leaving = count_of(state["counts"], gone)
        entering = count_of(state["counts"], char) - (full & (gone == char)).cast("int")
        total = (state["sum"] + term(entering + 1) - term(entering)
                 + F.when(full, term(leaving - 1) - term(leaving)).otherwise(0.0))
        stayed = F.when(full, with_count(state["counts"], gone, leaving - 1)).otherwise(
            state["counts"])
        held = F.concat(F.when(full, F.substring(state["held"], 2, window - 1))
                        .otherwise(state["held"]), char)
        at = state["at"] + 1
        hit = (at >= window) & (math.log2(window) - total / window >= least_bits)
        return F.struct(
            at.alias("at"), total.alias("sum"), held.alias("held"),
            with_count(stayed, char, entering + 1).alias("counts"),
            F.when(hit, F.coalesce(state["first"], at - window)).otherwise(state["first"])
            .alias("first"), F.when(hit, at).otherwise(state["last"]).alias("last"))

    start = F.struct(F.lit(0).alias("at"), F.lit(0.0).alias("sum"), F.lit("").alias("held"),
                     F.lit(chr(_ZERO) * _CHARACTERS).alias("counts"),
                     F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))
    return F.aggregate(F.split(candidate, ""), start, step, lambda s: F.struct(
        s["first"].alias("first"), s["last"].alias("last")))


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``secrets``: the spans found in each text, by start and then kind.

    Every row and column stays. A null or empty text has no spans. Entropy spans that overlap
    a known form are left out, known forms always stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = docs.withColumn("_known", F.concat(*(
        find_spans(text, kind, rank, pattern, group, least)
        for rank, (kind, pattern, group, least) in enumerate(KNOWN))))

    def judge(window: int, bits: float) -> Callable[[Column], Column]:
        def judged(span: Column) -> Column:
            allowed = F.lit(False)
            for pattern in ALLOWED:
                allowed = allowed | span["found"].rlike(pattern)
            inside = F.when(~allowed, random_stretch(span["found"], window, bits))
            return F.struct((span["start"] + inside["first"]).alias("start"),
                            span["rank"].alias("rank"), span["kind"].alias("kind"),
                            (span["start"] + inside["last"]).alias("end"),
                            F.lit("").alias("found"))

        return judged

    for number, (pattern, window, bits) in enumerate(CLASSES):
        known = known.withColumn(f"_class{number}", F.transform(
            find_spans(text, "entropy", len(KNOWN), pattern), judge(window, bits)))
    random = F.array_distinct(F.flatten(F.array(*(
        F.filter(f"_class{n}", lambda s: s["start"].isNotNull())
        for n in range(len(CLASSES))))))
    new = F.filter(random, lambda s: ~F.exists(
        "_known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return (known.withColumn("secrets", F.sort_array(F.concat("_known", new)))
            .drop("_known", *(f"_class{n}" for n in range(len(CLASSES)))))


def mask_secrets(docs: DataFrame, mask: str = "[secret]", text_col: str = "text") -> DataFrame:
    """Texts with every secret replaced; overlapping spans are covered by one mask.

    Other columns come back as they are, whatever their names.
    """
    text = F.col("text")
    found = find_secrets(docs.select(F.col(text_col).alias("text"), whole_row(docs).alias("doc")))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mask)))
            .otherwise(state["out"]).alias("out"),
            F.greatest(state["at"], span["end"]).alias("at"))

    masked = F.aggregate("secrets", start, step, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return found.select(*row_columns(docs, "doc", **{
        text_col: F.when(F.size("secrets") > 0, masked).otherwise(text)}))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the known kinds and the places of all spans."""
    found = find_secrets(table(spark, root, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["rank"] < len(KNOWN))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long")
              .alias(f"n_{kind}") for kind, *_ in KNOWN]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256)
                        .alias("base_sha256"), listed(F.col("secrets")).alias("spans"))

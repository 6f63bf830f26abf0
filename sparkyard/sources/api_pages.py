"""Landed responses of a paged block API: routing by status, record extraction with a
declared schema, and parent-field attachment. The HTTP client itself is out of scope;
these operators start from responses that have already landed as a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RICH_TEXT = T.ArrayType(T.StructType([T.StructField("plain_text", T.StringType())]))

BLOCK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("last_edited_time", T.StringType()),
    T.StructField("parent", T.StructType([T.StructField("page_id", T.StringType())])),
    T.StructField("paragraph", T.StructType([T.StructField("rich_text", RICH_TEXT)])),
])

PAGE = T.StructType([
    T.StructField("results", T.ArrayType(BLOCK)),
    T.StructField("next_cursor", T.StringType()),
    T.StructField("has_more", T.BooleanType()),
])


def route_responses(pages: DataFrame, status_col: str = "status_code", ignore_statuses: Sequence[int] = (404,)) -> DataFrame:
    """Add ``action`` ('keep' for 2xx, 'ignore' for the ignored statuses, else 'error')
    and ``reason`` (NULL when kept, else 'status <code>')."""
    s = F.col(status_col)
    action = F.when(s.between(200, 299), "keep").when(s.isin(list(ignore_statuses)), "ignore").otherwise("error")
    return pages.withColumn("action", action).withColumn(
        "reason", F.when(F.col("action") == "keep", F.lit(None).cast("string")).otherwise(
            F.concat(F.lit("status "), s.cast("string"))))


@dataclass(frozen=True)
class ResponseRule:
    """Responses with this status and with this text in their body; None matches any."""
    action: str
    status: int | None = None
    text: str | None = None

    def matches(self, status: Column, body: Column) -> Column:
        found = F.lit(True)
        if self.status is not None:
            found = found & status.eqNullSafe(F.lit(self.status))
        if self.text is not None:
            found = found & F.coalesce(F.contains(body, F.lit(self.text)), F.lit(False))
        return found


def apply_rules(pages: DataFrame, rules: Sequence[ResponseRule], status_col: str = "status_code",
                body_col: str = "body") -> DataFrame:
    """Add ``rule``, the 1-based number of the first rule that matches, and its ``action``.

    Without a matching rule, statuses 400 to 599 are an 'error' and all others are kept.
    """
    status, body = F.col(status_col), F.col(body_col)
    rule = F.lit(None).cast("int")
    action = F.when(status.between(400, 599), "error").otherwise("keep")
    for number, r in reversed(list(enumerate(rules, start=1))):
        rule = F.when(r.matches(status, body), F.lit(number)).otherwise(rule)
        action = F.when(r.matches(status, body), F.lit(r.action)).otherwise(action)
    return pages.withColumns({"rule": rule, "action": action})


def is_json_object(body: Column) -> Column:
    """True when the text parses as a JSON object."""
    return F.json_object_keys(body).isNotNull()


def parse_iso_utc(c: Column) -> Column:
    """ISO-8601 text with milliseconds and 'Z' (or without fraction) as an instant."""
    return F.coalesce(F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")),
                      F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def block_text(block: Column) -> Column:
    """Plain text of the first rich-text span of a paragraph block, else empty text."""
    first = F.get(block["paragraph"]["rich_text"], 0)["plain_text"]
    return F.when(block["type"] == "paragraph", F.coalesce(first, F.lit(""))).otherwise(F.lit(""))


def select_records(pages: DataFrame, body_col: str = "body", keep: Sequence[str] = ("response_id",)) -> DataFrame:
    """One row per element of the body's ``results`` array, with its 0-based position."""
    decoded = pages.select(*keep, F.from_json(body_col, PAGE).alias("_page"))
    return decoded.select(*keep, F.posexplode("_page.results").alias("position", "block"))


def extract_blocks(kept_pages: DataFrame, with_text: bool = True) -> DataFrame:
    """Paragraph records from pages routed 'keep'; those without text only if asked for."""
    rec = select_records(kept_pages, keep=["response_id", "fetched_at"])
    wanted = rec if with_text else rec.filter(F.col("block.type") == "paragraph")
    out = wanted.select("response_id", F.col("position").cast("int"), "fetched_at",
                     F.col("block.id").alias("block_id"), F.col("block.parent.page_id").alias("parent_id"),
                     parse_iso_utc(F.col("block.last_edited_time")).alias("last_edited_time"),
                     block_text(F.col("block")).alias("content"))
    return out.filter(F.col("content") != "") if with_text else out


def attach_parent(child: DataFrame, parent: DataFrame, on: str, name: str, fields: Sequence[str]) -> DataFrame:
    """Copy parent fields onto child rows as ``_{name}_{field}``; a missing field is an error."""
    missing = [f for f in fields if f not in parent.columns]
    if missing:
        raise KeyError(f"parent has no field(s) {missing}")
    p = parent.select(F.col(on).alias("_pk"), *[F.col(f).alias(f"_{name}_{f}") for f in fields])
    return child.join(p, F.col(on) == F.col("_pk"), "inner").drop("_pk")

"""Knowledge-base load from landed block-API pages: routing, extraction, cursor-based
incremental merge, and a refresh that embeds only changed blocks and retrieves context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkyard.operators import embedding as E
from sparkyard.operators import loads
from sparkyard.operators import retrieval as R
from sparkyard.operators.file_table import FileTable
from sparkyard.session import job_dir
from sparkyard.sources import api_pages as A
from sparkyard.sources.tables import read_table

INITIAL_CURSOR = "2024-06-26T08:16:00.000Z"
RUN1_FETCHED_BEFORE = "2024-06-28 00:00:00"


def version_order():
    """Newest version first: later edit, then later fetch, then larger response id."""
    return [F.col("last_edited_time").desc(), F.col("fetched_at").desc(), F.col("response_id").desc()]


class ResponseRoutingError(RuntimeError):
    """Raised after routing table and status are written when some response needs attention."""


def routed(spark: SparkSession, root: str) -> DataFrame:
    return A.route_responses(read_table(spark, root, "block_pages"))


def route_api_responses(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the routing table of landed responses and, beside it, one row with the run's status:
    'failed' if any response is an error, else 'succeeded'."""
    base = job_dir(spark, "api_routing")
    table = loads.commit(routed(spark, root).select("response_id", "status_code", "action", "reason"), f"{base}/routing")
    errors = F.count_if(F.col("action") == "error")
    status = table.agg(F.when(errors > 0, "failed").otherwise("succeeded").alias("status"), errors.alias("errors"))
    return table, loads.commit(status, f"{base}/run_status")


def api_response_routing(spark: SparkSession, root: str) -> DataFrame:
    """The routing table of landed responses, also when it holds errors."""
    return route_api_responses(spark, root)[0]


def require_api_responses(spark: SparkSession, root: str) -> DataFrame:
    """As ``api_response_routing``, but the job ends in failure if the run's status is 'failed'."""
    table, status = route_api_responses(spark, root)
    run = status.first()
    if run["status"] == "failed":
        raise ResponseRoutingError(f"{run['errors']} responses with an error status")
    return table


# Responses that a load can skip: missing pages, throttled calls and pages without blocks.
SKIPPED_RESPONSES = [A.ResponseRule("ignore", status=404), A.ResponseRule("ignore", text="rate_limited"),
                     A.ResponseRule("ignore", status=200, text='"results": []')]


def api_response_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response with the rule that covers it and what to do with it."""
    pages = read_table(spark, root, "block_pages")
    return A.apply_rules(pages, SKIPPED_RESPONSES).select("response_id", "status_code", "rule", "action")


def block_records(spark: SparkSession, root: str) -> DataFrame:
    return A.extract_blocks(routed(spark, root).filter(F.col("action") == "keep"))


def block_records_extract(spark: SparkSession, root: str) -> DataFrame:
    """Paragraph records of kept pages, and a count of bodies that are not valid JSON."""
    pages = routed(spark, root).filter(F.col("action") == "keep")
    invalid = pages.filter(~A.is_json_object(F.col("body"))).count()
    base = job_dir(spark, "block_records")
    loads.commit(spark.createDataFrame([(invalid,)], "invalid_bodies bigint"), f"{base}/decode_report")
    records = A.extract_blocks(pages)
    return records.select("response_id", "position", "block_id", "parent_id", "last_edited_time", "content")


def block_parent_attach(spark: SparkSession, root: str) -> DataFrame:
    """Block rows with their response's parent id, fetch time and request URL."""
    pages = read_table(spark, root, "block_pages")
    out = A.attach_parent(block_records(spark, root), pages, "response_id", "page",
                          ["parent_id", "fetched_at", "request_url"])
    return out.select("response_id", "position", "block_id", "_page_parent_id", "_page_fetched_at", "_page_request_url")


def block_key() -> Column:
    """A block's key in stored tables; blocks without an id count as one block."""
    return F.coalesce(F.concat(F.lit("id:"), F.col("block_id")), F.lit("none"))


# The columns that tell two versions of a block apart.
VERSION = ["last_edited_time", "fetched_at", "response_id"]


def load_changes(table: FileTable, batch: DataFrame, cursor, changes_path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge the rows edited since ``cursor`` into ``table``; only files with a changed block are written again.

    The blocks that are new or have a newer version are stored in ``changes_path``. Returns
    them, the rows the run kept, and a one-row frame with the next cursor.
    """
    columns = ["block_id", "parent_id", "last_edited_time", "content", "fetched_at", "response_id"]
    recent = batch.filter(F.col("last_edited_time") >= F.lit(cursor))
    stored = table.matching(recent)
    merged, kept, next_cursor = loads.cursor_merge(stored, batch.select(*columns), ["block_id"], "last_edited_time",
                                                   cursor, version_order())
    if stored is not None:
        known = stored.select(block_key().alias("_key"), *[F.col(c).alias(f"_{c}") for c in VERSION])
        same = block_key() == F.col("_key")
        for c in VERSION:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        merged = merged.join(known, same, "left_anti")
    changed = loads.commit(merged.select(*columns), changes_path)
    if not changed.isEmpty():
        table.upsert(changed)
    return changed, kept, next_cursor


def cursor_runs(spark: SparkSession, root: str):
    """Two incremental runs over the block records; returns (run, target, kept rows, cursor, changed blocks) of each."""
    records = block_records(spark, root)
    base = job_dir(spark, "block_load")
    table = FileTable(spark, f"{base}/blocks", "last_edited_time", [block_key()])
    cursor = spark.createDataFrame([(INITIAL_CURSOR,)], "c string").select(A.parse_iso_utc(F.col("c"))).first()[0]
    batches = [records.filter(F.col("fetched_at") < F.lit(RUN1_FETCHED_BEFORE).cast("timestamp_ntz")), records]
    out = []
    for run, batch in enumerate(batches, start=1):
        changed, kept, next_cursor = load_changes(table, batch, cursor, f"{base}/changes_{run}")
        cursor = next_cursor.first()[0]
        loads.commit(spark.createDataFrame([(run, cursor)], "run int, cursor timestamp"), f"{base}/cursor")
        target = table.read()
        out.append((run, changed if target is None else target, kept, cursor, changed))
    return out


def block_cursor_merge(spark: SparkSession, root: str) -> DataFrame:
    """The block table after two cursor-based incremental runs."""
    runs = cursor_runs(spark, root)
    return runs[-1][1].select("block_id", "parent_id", "last_edited_time", "content")


def block_cursor_value(spark: SparkSession, root: str) -> DataFrame:
    """The cursor stored after each run."""
    runs = cursor_runs(spark, root)
    return spark.createDataFrame([(run, cursor) for run, _, _, cursor, _ in runs], "run int, cursor timestamp")


def block_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each paragraph with the time it was current.

    A new edit time makes a new version. Pages fetched again with the same edit add nothing but
    can correct a version's text: the latest fetch counts.
    """
    kept = routed(spark, root).filter(F.col("action") == "keep")
    records = A.extract_blocks(kept, with_text=False).filter(
        F.col("block_id").isNotNull() & F.col("last_edited_time").isNotNull())
    versions = records.groupBy("block_id", F.col("last_edited_time").alias("valid_from")).agg(
        F.max_by(F.struct("parent_id", "content"), F.struct("fetched_at", "response_id", "position")).alias("newest"),
        F.min("fetched_at").alias("first_fetched_at"))
    by_time = Window.partitionBy("block_id").orderBy("valid_from")
    return versions.select("block_id", F.row_number().over(by_time).alias("version"), "newest.parent_id", "newest.content",
                           "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), "first_fetched_at")


def knowledge_refresh(spark: SparkSession, root: str, k: int = 2, make_predict_fn=None) -> DataFrame:
    """Merge changed blocks, embed only the blocks the last run changed, and retrieve the
    top blocks for every graded question from the refreshed vectors; context is their
    contents joined by a newline in rank order."""
    runs = cursor_runs(spark, root)
    base = job_dir(spark, "knowledge_vectors")
    table = FileTable(spark, f"{base}/vectors", "last_edited_time", [block_key()])
    for *_, changed in runs:
        table.upsert(changed.select("block_id", "last_edited_time", "content",
                                    E.embed(F.col("content"), make_predict_fn).alias("vector")))
    vectors = table.read()
    questions = read_table(spark, root, "faq_answers").select(
        F.col("question_id").alias("query_id"), E.embed(F.col("question"), make_predict_fn).alias("qvec"))
    hits = R.blocked_top_k(questions, vectors.select(F.col("block_id").alias("doc_id"), F.col("vector").alias("dvec")), k)
    hits = hits.join(vectors.select(F.col("block_id").alias("doc_id"), "content"), "doc_id")
    ctx = hits.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "doc_id", "score", "content"))).alias("h"))
    return ctx.select(F.col("query_id").alias("question_id"),
                      F.transform("h", lambda x: x["doc_id"]).alias("block_ids"),
                      F.transform("h", lambda x: x["score"]).alias("scores"),
                      F.array_join(F.transform("h", lambda x: x["content"]), "\n").alias("context"))


# --- reference SQL (DuckDB, tables registered as views under their names) -----------

API_RESPONSE_RULES_SQL = """
SELECT response_id, status_code, rule,
       CASE WHEN rule IS NOT NULL THEN 'ignore' WHEN status_code BETWEEN 400 AND 599 THEN 'error' ELSE 'keep' END AS action
FROM (SELECT response_id, status_code,
             CAST(CASE WHEN status_code = 404 THEN 1 WHEN contains(body, 'rate_limited') THEN 2
                       WHEN status_code = 200 AND contains(body, '"results": []') THEN 3 END AS INT) AS rule
      FROM block_pages)
"""

API_RESPONSE_ROUTING_SQL = """
SELECT response_id, status_code,
       CASE WHEN status_code BETWEEN 200 AND 299 THEN 'keep' WHEN status_code = 404 THEN 'ignore' ELSE 'error' END AS action,
       CASE WHEN status_code BETWEEN 200 AND 299 THEN NULL ELSE 'status ' || status_code END AS reason
FROM block_pages
"""

_RECORDS = """
WITH kept AS (SELECT * FROM block_pages WHERE status_code BETWEEN 200 AND 299 AND json_valid(body)),
r AS (SELECT response_id, fetched_at, unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS position, body
      FROM kept),
b AS (SELECT response_id, fetched_at, CAST(position AS INT) AS position, json_extract(body, '$.results[' || position || ']') AS blk FROM r),
recs AS (SELECT response_id, position, fetched_at, json_extract_string(blk, '$.id') AS block_id,
                json_extract_string(blk, '$.parent.page_id') AS parent_id,
                CAST(strptime(json_extract_string(blk, '$.last_edited_time'), '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMP) AS last_edited_time,
                CASE WHEN json_extract_string(blk, '$.type') = 'paragraph'
                     THEN coalesce(json_extract_string(blk, '$.paragraph.rich_text[0].plain_text'), '') ELSE '' END AS content
         FROM b)
"""

BLOCK_RECORDS_EXTRACT_SQL = _RECORDS + """
SELECT response_id, position, block_id, parent_id, last_edited_time, content FROM recs WHERE content <> ''
"""

BLOCK_PARENT_ATTACH_SQL = _RECORDS + """
SELECT r.response_id, r.position, r.block_id, p.parent_id AS _page_parent_id, p.fetched_at AS _page_fetched_at,
       p.request_url AS _page_request_url
FROM recs r JOIN block_pages p USING (response_id) WHERE r.content <> ''
"""

_CURSOR_RUNS = _RECORDS + """
, rec AS (SELECT * FROM recs WHERE content <> ''),
k1 AS (SELECT * FROM rec WHERE fetched_at < TIMESTAMP '2024-06-28 00:00:00' AND last_edited_time >= TIMESTAMP '2024-06-26 08:16:00'),
c1 AS (SELECT coalesce(max(last_edited_time), TIMESTAMP '2024-06-26 08:16:00') AS c FROM k1),
k2 AS (SELECT * FROM rec WHERE last_edited_time >= (SELECT c FROM c1)),
c2 AS (SELECT coalesce(max(last_edited_time), (SELECT c FROM c1)) AS c FROM k2),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY block_id ORDER BY last_edited_time DESC, fetched_at DESC,
                                                  response_id DESC) AS rn FROM (SELECT * FROM k1 UNION ALL SELECT * FROM k2))
      WHERE rn = 1)
"""

BLOCK_CURSOR_MERGE_SQL = _CURSOR_RUNS + "SELECT block_id, parent_id, last_edited_time, content FROM t"

BLOCK_CURSOR_VALUE_SQL = _CURSOR_RUNS + "SELECT 1 AS run, c AS cursor FROM c1 UNION ALL SELECT 2, c FROM c2"

BLOCK_VERSION_HISTORY_SQL = """
WITH kept AS (SELECT * FROM block_pages WHERE status_code BETWEEN 200 AND 299 AND json_valid(body)),
r AS (SELECT *, unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS position FROM kept),
b AS (SELECT response_id, position, fetched_at, json_extract(body, '$.results[' || position || ']') AS blk FROM r),
recs AS (
  SELECT response_id, position, fetched_at, json_extract_string(blk, '$.id') AS block_id,
         json_extract_string(blk, '$.parent.page_id') AS parent_id,
         coalesce(json_extract_string(blk, '$.paragraph.rich_text[0].plain_text'), '') AS content,
         try_strptime(json_extract_string(blk, '$.last_edited_time'), '%Y-%m-%dT%H:%M:%S.%gZ') AS edited
  FROM b WHERE json_extract_string(blk, '$.type') = 'paragraph'),
v AS (
  SELECT *, min(fetched_at) OVER (PARTITION BY block_id, edited) AS first_fetched_at,
         row_number() OVER (PARTITION BY block_id, edited ORDER BY fetched_at DESC, response_id DESC, position DESC) AS place
  FROM recs WHERE block_id IS NOT NULL AND edited IS NOT NULL)
SELECT block_id, CAST(row_number() OVER w AS INT) AS version, parent_id, content, edited AS valid_from,
       lead(edited) OVER w AS valid_to, first_fetched_at
FROM v WHERE place = 1 WINDOW w AS (PARTITION BY block_id ORDER BY edited)
"""

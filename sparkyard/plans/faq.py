"""Course FAQ retrieval: flattening, term statistics, BM25 and vector search for every
graded question at once, hit rates, prompt assembly, token usage and answer scores."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.functions import vectors as V
from sparkyard.functions.text import ngrams, tokens
from sparkyard.operators import embedding as E
from sparkyard.operators import loads
from sparkyard.operators import retrieval as R
from sparkyard.operators.ordered import exact_quantiles
from sparkyard.operators.relational import dedupe
from sparkyard.operators.text_index import build_text_index, search_text_index
from sparkyard.session import job_dir
from sparkyard.sources.tables import read_table

FIELDS = ["question", "text", "section"]
BOOSTS = {"question": 3.0}
K = 5


def flatten_faq(courses: DataFrame) -> DataFrame:
    """One row per nested entry with its 0-based position and the parent record's fields."""
    return courses.select("record_id", "course", "fetched_at", F.posexplode("documents").alias("position", "d")).select(
        "record_id", F.col("position").cast("int"), "course", "fetched_at",
        "d.doc_id", "d.section", "d.question", "d.text")


def faq_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every entry (largest fetched_at, then largest record_id)."""
    flat = flatten_faq(read_table(spark, root, "faq_courses"))
    return dedupe(flat, ["doc_id"], [F.col("fetched_at").desc(), F.col("record_id").desc(), F.col("position").desc()])


def faq_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Flatten the nested course dumps and write the flat entries table."""
    flat = flatten_faq(read_table(spark, root, "faq_courses"))
    return loads.commit(flat, f"{job_dir(spark, 'faq_entries')}/entries")


def faq_term_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Document frequency and total count per (field, term), plus per-field totals; written as a table."""
    stats = R.term_statistics(faq_corpus(spark, root), "doc_id", FIELDS)
    return loads.commit(stats, f"{job_dir(spark, 'faq_index')}/term_statistics")


def faq_postings(spark: SparkSession, root: str) -> DataFrame:
    """The text index of the latest entries, written as a postings table."""
    index = R.postings(faq_corpus(spark, root), "doc_id", FIELDS, keep=["course"])
    return loads.commit(index.select("field", "term", "doc_id", "course", "tf", "field_length"),
                        f"{job_dir(spark, 'faq_index')}/postings")


SYSTEM_MESSAGE = "Please answer the question based on the provided context."


def chat_message_build(spark: SparkSession, root: str, context_size: int = 2) -> DataFrame:
    """System and user message per graded question, with the texts of its nearest entries as context."""
    hits = faq_vector_search(spark, root).filter(F.col("rank") <= context_size)
    texts = hits.join(faq_corpus(spark, root).select("doc_id", "text"), "doc_id").filter(F.col("text").isNotNull())
    found = texts.groupBy("question_id").agg(F.array_sort(F.collect_list(F.struct("rank", "text"))).alias("hits"))
    context = F.coalesce(F.array_join("hits.text", "\n"), F.lit(""))
    asked = F.concat(F.lit("Question: '"), F.col("question"), F.lit("'; Context: '"), context, F.lit("'"))
    messages = F.array(F.struct(F.lit("system").alias("role"), F.lit(SYSTEM_MESSAGE).alias("content")),
                       F.struct(F.lit("user").alias("role"), asked.alias("content")))
    return _queries(spark, root).select("question_id", "question").join(found, "question_id", "left").select(
        "question_id", F.posexplode(messages).alias("position", "message")).select(
        "question_id", F.col("position").cast("int"), "message.*")


def _queries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "faq_answers")


def text_search_results(spark: SparkSession, root: str) -> DataFrame:
    answers = _queries(spark, root).select(F.col("question_id").alias("query_id"), F.col("question").alias("text"), "course")
    index = build_text_index(faq_corpus(spark, root), "doc_id", FIELDS, job_dir(spark, "faq_text_index"), "course")
    hits = search_text_index(index, answers.withColumnRenamed("course", "part"), BOOSTS, K)
    return hits.select(F.col("query_id").alias("question_id"), "rank", "doc_id", "score")


def faq_text_search(spark: SparkSession, root: str) -> DataFrame:
    """Top five entries per graded question by best-field BM25 within the question's course."""
    return text_search_results(spark, root)


def _vector_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    q = _queries(spark, root).filter(F.col("question_vector").isNotNull()).select(
        F.col("question_id").alias("query_id"), F.col("question_vector").alias("qvec"))
    d = read_table(spark, root, "faq_vectors").filter(F.col("vector").isNotNull()).select(
        "doc_id", F.col("vector").alias("dvec"))
    return q, d


def faq_vector_search(spark: SparkSession, root: str) -> DataFrame:
    """Exact top five entries by dot product for every question vector."""
    q, d = _vector_inputs(spark, root)
    return R.blocked_top_k(q, d, K).select(F.col("query_id").alias("question_id"), "rank", "doc_id", "score")


def faq_approx_vector_search(spark: SparkSession, root: str) -> DataFrame:
    """Approximate top five by cosine from SimHash candidates, ranked by exact cosine."""
    q, d = _vector_inputs(spark, root)
    dim = len(d.select("dvec").first()[0])
    return R.approximate_cosine_top_k(q, d, K, dim).select(
        F.col("query_id").alias("question_id"), "rank", "doc_id", "score")


# Weight of a hit is 1 / (this + rank); a larger value makes the order within a search matter less.
RANK_OFFSET = 60


def faq_hybrid_search(spark: SparkSession, root: str) -> DataFrame:
    """Top five entries per graded question from text and vector search, by summed reciprocal ranks."""
    none = F.lit(None).cast("int")
    text = text_search_results(spark, root).select("question_id", "doc_id", F.col("rank").alias("text_rank"), none.alias("vector_rank"))
    vector = faq_vector_search(spark, root).select("question_id", "doc_id", none.alias("text_rank"), F.col("rank").alias("vector_rank"))
    both = text.unionByName(vector).groupBy("question_id", "doc_id").agg(
        F.min("text_rank").alias("text_rank"), F.min("vector_rank").alias("vector_rank"))
    weights = [F.coalesce(1 / (RANK_OFFSET + F.col(c)), F.lit(0.0)) for c in ("text_rank", "vector_rank")]
    ranked = R.top_k_per_group(both.withColumn("score", weights[0] + weights[1]), ["question_id"],
                               [F.col("score").desc(), F.col("doc_id").asc()], K)
    return ranked.select("question_id", "rank", "doc_id", "score", "text_rank", "vector_rank")


def vector_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of graded questions whose source entry is in their top five by vector search."""
    return R.hit_rate(_queries(spark, root), faq_vector_search(spark, root), "question_id", "document", "doc_id")


def text_search_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of graded questions whose source entry is in their top five by text search."""
    return R.hit_rate(_queries(spark, root), text_search_results(spark, root), "question_id", "document", "doc_id")


def build_prompts(questions: DataFrame, hits: DataFrame, entries: DataFrame) -> DataFrame:
    """Context of 'Q:'/'A:' blocks of the hits in rank order, and the finished prompt."""
    h = hits.join(entries.select("doc_id", F.col("question").alias("hq"), F.col("text").alias("ht")), "doc_id")
    blocks = h.groupBy("question_id").agg(F.array_sort(F.collect_list(F.struct("rank", "hq", "ht"))).alias("b"))
    ctx = F.array_join(F.transform("b", lambda x: F.concat(
        F.lit("Q: "), F.coalesce(x["hq"], F.lit("")), F.lit("\n"), F.lit("A: "), F.coalesce(x["ht"], F.lit("")),
        F.lit("\n\n"))), "")
    contexts = blocks.select("question_id", R.strip(ctx).alias("context"))
    out = questions.select("question_id", "question").join(contexts, "question_id", "left").withColumn(
        "context", F.coalesce(F.col("context"), F.lit("")))
    prompt = F.concat(F.lit("QUESTION: "), F.coalesce(F.col("question"), F.lit("")), F.lit("\n\nCONTEXT:\n"), F.col("context"))
    return out.withColumn("prompt", prompt).withColumn("prompt_chars", F.char_length("prompt").cast("int")).drop("question")


def faq_prompts(spark: SparkSession, root: str) -> DataFrame:
    return build_prompts(_queries(spark, root), text_search_results(spark, root), faq_corpus(spark, root))


def prompt_assembly(spark: SparkSession, root: str) -> DataFrame:
    """A retrieval-augmented prompt per graded question from its text-search hits."""
    return faq_prompts(spark, root)


# A token is a run of word characters or a single other non-space character.
TOKEN_PATTERN = r"(?U)\w+|[^\w\s]"


def token_count(c, tokenizer=None) -> F.Column:
    """Tokens of a text column: a native regex count, or a caller's tokenizer (a function
    from text to a token list) applied in an Arrow-batched pandas UDF."""
    if tokenizer is None:
        return F.coalesce(F.size(F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)), F.lit(0))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: 0 if t is None else len(tokenizer(t))).astype("int64")
    return count(c)


def token_usage(spark: SparkSession, root: str, tokenizer=None) -> DataFrame:
    """Per course: prompts, prompt characters and tokens, completion characters and tokens."""
    answers = _queries(spark, root)
    prompts = faq_prompts(spark, root).join(answers.select("question_id", "course", "answer_llm"), "question_id")
    return prompts.groupBy("course").agg(
        F.count(F.lit(1)).alias("prompts"), F.sum("prompt_chars").cast("long").alias("prompt_chars"),
        F.sum(token_count(F.col("prompt"), tokenizer)).cast("long").alias("prompt_tokens"),
        F.sum(F.coalesce(F.char_length("answer_llm"), F.lit(0))).cast("long").alias("completion_chars"),
        F.sum(token_count(F.col("answer_llm"), tokenizer)).cast("long").alias("completion_tokens"))


def answer_cosine_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Dot product and cosine of generated-answer and original-answer vectors."""
    a = _queries(spark, root).filter(F.col("llm_vector").isNotNull() & F.col("orig_vector").isNotNull())
    return a.select("question_id", V.dot("llm_vector", "orig_vector").alias("dot"),
                    V.cosine("llm_vector", "orig_vector").alias("cosine"))


def cosine_q75(spark: SparkSession, root: str) -> DataFrame:
    return exact_quantiles(answer_cosine_similarity(spark, root), [], "cosine", [0.75], ["q75"])


def rouge_scores(spark: SparkSession, root: str) -> DataFrame:
    """ROUGE-1, ROUGE-2 (distinct n-grams) and ROUGE-L of each generated answer."""
    return answer_rouge(_queries(spark, root), "question_id")


def answer_rouge(answers: DataFrame, key: str) -> DataFrame:
    """ROUGE scores of every answered row, with its ``key``."""
    out = answers.filter(F.col("answer_llm").isNotNull()).select(
        key, tokens("answer_llm").alias("c"), tokens("answer_orig").alias("r"))
    for n in (1, 2):
        cn, rn = F.array_distinct(ngrams("c", n)), F.array_distinct(ngrams("r", n))
        shared = F.size(F.array_intersect(cn, rn)).cast("double")
        p, r, f = R.prf(shared, F.size(cn).cast("double"), F.size(rn).cast("double"))
        out = out.withColumns({f"r{n}_p": p, f"r{n}_r": r, f"r{n}_f": f})
    lcs = R.lcs_length_udf()(F.col("c"), F.col("r")).cast("double")
    _, _, fl = R.prf(lcs, F.size("c").cast("double"), F.size("r").cast("double"))
    out = out.withColumn("rl_f", fl)
    return out.select(key, "r1_p", "r1_r", "r1_f", "r2_f", "rl_f",
                      ((F.col("r1_f") + F.col("r2_f") + F.col("rl_f")) / 3).alias("avg_f"))


def rag_evaluation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per course: how often search finds a question's source, and how close generated answers come to it.

    Courses that differ only in case are one. Rates are over all of a course's questions; the similarity
    figures leave out questions without an answer or vector.
    """
    answers = _queries(spark, root).withColumn("course", F.lower("course"))
    asked = answers.select("course", "question_id", F.col("document").alias("doc_id"), "answer_llm")
    for name, results in (("text", text_search_results(spark, root)), ("vector", faq_vector_search(spark, root))):
        hits = results.select("question_id", "doc_id").distinct().withColumn(f"{name}_hit", F.lit(1))
        asked = asked.join(hits, ["question_id", "doc_id"], "left")
    rate = lambda hit: (F.count(hit) / F.count("*")).alias(f"{hit}_rate")
    report = asked.groupBy("course").agg(
        F.count("*").alias("questions"), rate("text_hit"), rate("vector_hit"), F.count("answer_llm").alias("answered"))
    cosines = answers.select("course", V.cosine("llm_vector", "orig_vector").alias("cosine"))
    middle = exact_quantiles(cosines, ["course"], "cosine", [0.75], ["cosine_p75"]).select("course", "cosine_p75")
    rouge = answer_rouge(answers, "course").groupBy("course").agg(F.avg("r2_f").alias("rouge_2_f"))
    return report.join(middle, "course", "left").join(rouge, "course", "left").select(
        "course", "questions", "text_hit_rate", "vector_hit_rate", "answered", "cosine_p75", "rouge_2_f")


def faq_embedding(spark: SparkSession, root: str, make_predict_fn=None) -> DataFrame:
    """Embed each entry's question and answer text in batch and write one vector per entry."""
    corpus = faq_corpus(spark, root)
    text = F.concat_ws("\n", F.coalesce("question", F.lit("")), F.coalesce("text", F.lit("")))
    vectors = corpus.select("doc_id", "course", E.embed(text, make_predict_fn).alias("vector"))
    return loads.commit(vectors, f"{job_dir(spark, 'faq_embeddings')}/vectors")


# --- reference SQL (DuckDB, tables registered as views under their names) -----------

_FLAT = """
WITH flat AS (
  SELECT record_id, CAST(unnest(generate_series(0, len(documents) - 1)) AS INT) AS position, course, fetched_at,
         unnest(documents) AS d
  FROM faq_courses WHERE len(documents) > 0
), entries AS (
  SELECT record_id, position, course, fetched_at, d.doc_id AS doc_id, d.section AS section, d.question AS question,
         d.text AS text FROM flat
), corpus AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC, record_id DESC,
                                                           position DESC) AS rn FROM entries) WHERE rn = 1
), fields AS (
  SELECT doc_id, course, 'question' AS field, regexp_extract_all(lower(question), '[\\p{L}\\p{N}]+') AS terms FROM corpus WHERE question IS NOT NULL
  UNION ALL SELECT doc_id, course, 'text', regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+') FROM corpus WHERE text IS NOT NULL
  UNION ALL SELECT doc_id, course, 'section', regexp_extract_all(lower(section), '[\\p{L}\\p{N}]+') FROM corpus WHERE section IS NOT NULL
)
"""

FAQ_FLATTEN_SQL = _FLAT + "SELECT * FROM entries"

FAQ_TERM_STATISTICS_SQL = _FLAT + """
, p AS (SELECT field, doc_id, unnest(terms) AS term FROM fields)
SELECT field, term, count(DISTINCT doc_id) AS df, count(*) AS cf FROM p GROUP BY 1, 2
UNION ALL SELECT field, NULL, count(*), sum(len(terms)) FROM fields GROUP BY field
"""

FAQ_POSTINGS_SQL = _FLAT + """
SELECT field, term, doc_id, course, count(*) AS tf, field_length
FROM (SELECT field, doc_id, course, len(terms) AS field_length, unnest(terms) AS term FROM fields) GROUP BY ALL
"""

_BM25 = _FLAT + """
, stats AS (SELECT field, count(*) AS n, avg(len(terms)) AS avg_len FROM fields GROUP BY field),
post AS (SELECT field, doc_id, course, len(terms) AS dl, term, count(*) AS tf
         FROM (SELECT field, doc_id, course, terms, unnest(terms) AS term FROM fields) GROUP BY ALL),
dfs AS (SELECT field, term, count(*) AS df FROM post GROUP BY 1, 2),
q AS (SELECT question_id, course, term, count(*) AS qtf
      FROM (SELECT question_id, course, unnest(regexp_extract_all(lower(question), '[\\p{L}\\p{N}]+')) AS term FROM faq_answers)
      GROUP BY ALL),
fs AS (SELECT q.question_id, p.doc_id, p.field,
              sum(q.qtf * ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) * p.tf * 2.2
                  / (p.tf + 1.2 * (1 - 0.75 + 0.75 * p.dl / s.avg_len))) AS sc
       FROM q JOIN post p ON q.term = p.term AND q.course = p.course
       JOIN dfs d ON d.field = p.field AND d.term = p.term JOIN stats s ON s.field = p.field GROUP BY ALL),
ds AS (SELECT question_id, doc_id, max(CASE WHEN field = 'question' THEN 3 * sc ELSE sc END) AS score FROM fs GROUP BY ALL),
hits AS (SELECT question_id, CAST(row_number() OVER (PARTITION BY question_id ORDER BY score DESC, doc_id) AS INT) AS rank,
                doc_id, score FROM ds WHERE score > 0 QUALIFY rank <= 5)
"""

FAQ_TEXT_SEARCH_SQL = _BM25 + "SELECT * FROM hits"

TEXT_SEARCH_HIT_RATE_SQL = _BM25 + """
SELECT count(*) AS questions, count(*) FILTER (WHERE hit) AS hits, count(*) FILTER (WHERE hit) / count(*) AS hit_rate
FROM (SELECT a.question_id, bool_or(h.doc_id = a.document) IS TRUE AS hit FROM faq_answers a
      LEFT JOIN hits h ON h.question_id = a.question_id GROUP BY 1)
"""

PROMPT_ASSEMBLY_SQL = _BM25 + """
, ctx AS (SELECT h.question_id, regexp_replace(
            string_agg('Q: ' || coalesce(c.question, '') || chr(10) || 'A: ' || coalesce(c.text, '')
                       || chr(10) || chr(10), '' ORDER BY h.rank),
            '^[\\s\\p{Z}\\x{85}]+|[\\s\\p{Z}\\x{85}]+$', '', 'g') AS context
          FROM hits h JOIN corpus c ON c.doc_id = h.doc_id GROUP BY 1),
p AS (SELECT a.question_id, coalesce(ctx.context, '') AS context,
             'QUESTION: ' || a.question || chr(10) || chr(10) || 'CONTEXT:' || chr(10) || coalesce(ctx.context, '') AS prompt
      FROM faq_answers a LEFT JOIN ctx ON ctx.question_id = a.question_id)
SELECT question_id, context, prompt, CAST(length(prompt) AS INT) AS prompt_chars FROM p
"""

_VEC = """
WITH s AS (SELECT a.question_id, v.doc_id,
                  list_dot_product(CAST(a.question_vector AS DOUBLE[]), CAST(v.vector AS DOUBLE[])) AS score
           FROM faq_answers a, faq_vectors v WHERE a.question_vector IS NOT NULL AND v.vector IS NOT NULL),
hits AS (SELECT question_id, CAST(row_number() OVER (PARTITION BY question_id ORDER BY score DESC, doc_id) AS INT) AS rank,
                doc_id, score FROM s QUALIFY rank <= 5)
"""

FAQ_VECTOR_SEARCH_SQL = _VEC + "SELECT * FROM hits"

VECTOR_HIT_RATE_SQL = _VEC + """
SELECT count(*) AS questions, count(*) FILTER (WHERE hit) AS hits, count(*) FILTER (WHERE hit) / count(*) AS hit_rate
FROM (SELECT a.question_id, bool_or(h.doc_id = a.document) IS TRUE AS hit FROM faq_answers a
      LEFT JOIN hits h ON h.question_id = a.question_id GROUP BY 1)
"""

CHAT_MESSAGE_BUILD_SQL = _FLAT + _VEC.replace("WITH s AS", ", s AS", 1) + """
, ctx AS (SELECT h.question_id, string_agg(c.text, chr(10) ORDER BY h.rank) AS context
          FROM hits h JOIN corpus c ON c.doc_id = h.doc_id WHERE h.rank <= 2 AND c.text IS NOT NULL GROUP BY 1)
SELECT question_id, CAST(0 AS INT) AS position, 'system' AS role,
       'Please answer the question based on the provided context.' AS content FROM faq_answers
UNION ALL
SELECT a.question_id, 1, 'user', 'Question: ' || chr(39) || a.question || chr(39) || '; Context: ' || chr(39)
       || coalesce(ctx.context, '') || chr(39)
FROM faq_answers a LEFT JOIN ctx ON ctx.question_id = a.question_id
"""

ANSWER_COSINE_SIMILARITY_SQL = """
SELECT question_id, list_dot_product(CAST(llm_vector AS DOUBLE[]), CAST(orig_vector AS DOUBLE[])) AS dot,
       CASE WHEN list_dot_product(CAST(llm_vector AS DOUBLE[]), CAST(llm_vector AS DOUBLE[])) > 0
             AND list_dot_product(CAST(orig_vector AS DOUBLE[]), CAST(orig_vector AS DOUBLE[])) > 0
            THEN list_dot_product(CAST(llm_vector AS DOUBLE[]), CAST(orig_vector AS DOUBLE[]))
                 / (sqrt(list_dot_product(CAST(llm_vector AS DOUBLE[]), CAST(llm_vector AS DOUBLE[])))
                    * sqrt(list_dot_product(CAST(orig_vector AS DOUBLE[]), CAST(orig_vector AS DOUBLE[])))) END AS cosine
FROM faq_answers WHERE llm_vector IS NOT NULL AND orig_vector IS NOT NULL
"""

FAQ_HYBRID_SEARCH_SQL = _BM25 + ", text_hits AS (SELECT * FROM hits)" + _VEC.replace("WITH s AS", ", s AS", 1).replace(
    "hits AS", "vector_hits AS") + """
, scored AS (
  SELECT question_id, doc_id, t.rank AS text_rank, v.rank AS vector_rank,
         coalesce(1 / (60 + t.rank), 0) + coalesce(1 / (60 + v.rank), 0) AS score
  FROM text_hits t FULL JOIN vector_hits v USING (question_id, doc_id))
SELECT question_id, CAST(row_number() OVER (PARTITION BY question_id ORDER BY score DESC, doc_id) AS INT) AS rank,
       doc_id, score, text_rank, vector_rank
FROM scored QUALIFY rank <= 5
"""

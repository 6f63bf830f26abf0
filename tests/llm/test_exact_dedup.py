"""Exact duplicates against a brute-force grouping."""

import hashlib

import pytest

from sparkyard.llm import exact_dedup

FIELDS = "doc_id long, text string, digest string"


def brute_force(rows, keep=max):
    """(id, id that stays, group size, hash) per row."""
    lowered = [(i, "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
               for i, text, *_ in rows]
    groups = {}
    for i, text in lowered:
        groups.setdefault(text, []).append(i)
    return sorted((i, keep(groups[t]), len(groups[t]), hashlib.sha256(t.encode()).hexdigest())
                  for i, t in lowered)


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_groups_over_many_nodes(spark, keep):
    rows = [(i, ["Same TEXT", "same text", f"text {i % 50}", f"only {i}", "É", "é", "", None,
                 "x" * 300_000][i % 9], "clash") for i in range(900)]
    docs = spark.createDataFrame(rows, FIELDS).repartition(40)
    found = exact_dedup.exact_duplicates(docs, keep=keep).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == \
        brute_force(rows, max if keep == "largest" else min)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_repeated_rows_and_null_ids_keep_one(spark):
    rows = [(7, "a", ""), (7, "A", ""), (None, "a", ""), (None, "b", ""), (None, "b", "")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, FIELDS)).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 2, False), (0, 2, True), (7, 3, False), (7, 3, False), (7, 3, True)]


def test_empty_table(spark):
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], FIELDS)).count() == 0


def test_query_on_odd_documents(spark, odd):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    found = exact_dedup.document_copies(spark, odd)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256)
                  for r in found.collect()) == brute_force(rows)

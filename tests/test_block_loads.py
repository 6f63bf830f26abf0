"""Block loads write only what changed, and the refreshed vectors answer questions."""

import datetime as dt

import numpy as np

from sparkyard.operators.file_table import FileTable
from sparkyard.plans import blocks

SCHEMA = ("block_id string, parent_id string, last_edited_time timestamp, content string, "
          "fetched_at timestamp, response_id long")


def _time(day: int) -> dt.datetime:
    return dt.datetime(2024, 7, day)


def test_only_files_with_a_changed_block_are_written_again(spark, workdir):
    table = FileTable(spark, f"{workdir}/blocks", "last_edited_time", [blocks.block_key()], rows_per_file=2)
    first = [(f"b{i}", "p", _time(i), f"text {i}", _time(20), 1) for i in range(1, 9)] + [(None, "p", _time(9), "x", _time(20), 1)]
    changed, _, cursor = blocks.load_changes(table, spark.createDataFrame(first, SCHEMA), _time(1), f"{workdir}/c1")
    assert (changed.count(), cursor.first()[0]) == (9, _time(9))
    before = {r.file for r in table.files().collect()}

    again = [("b8", "p", _time(10), "new text", _time(21), 2), (None, "p", _time(9), "x", _time(20), 1),
             ("b1", "p", _time(2), "older than the cursor", _time(21), 2)]
    changed, kept, cursor = blocks.load_changes(table, spark.createDataFrame(again, SCHEMA), _time(9), f"{workdir}/c2")
    assert [r.block_id for r in changed.collect()] == ["b8"]
    assert (kept.count(), cursor.first()[0]) == (2, _time(10))
    after = {r.file for r in table.files().collect()}
    assert len(before - after) == 1  # the file of the old b8
    rows = {r.block_id: r.content for r in table.read().collect()}
    assert rows == {**{f"b{i}": f"text {i}" for i in range(1, 8)}, "b8": "new text", None: "x"}

    changed, _, _ = blocks.load_changes(table, spark.createDataFrame(again, SCHEMA), _time(10), f"{workdir}/c3")
    assert changed.isEmpty() and {r.file for r in table.files().collect()} == after


def test_refreshed_vectors_give_the_nearest_blocks(spark, sf001):
    from sparkyard.operators import embedding as E
    found = {r.question_id: r for r in blocks.knowledge_refresh(spark, sf001).collect()}
    target = blocks.block_cursor_merge(spark, sf001)
    stored = target.select("block_id", "content", E.embed(target.content).alias("v")).collect()
    text = {r.block_id: r.content for r in stored}
    matrix = np.array([r.v for r in stored], dtype=float)
    questions = blocks.read_table(spark, sf001, "faq_answers")
    asked = questions.select("question_id", E.embed(questions.question).alias("v")).collect()
    assert len(found) == len(asked)
    for q in asked:
        hit = found[q.question_id]
        best = np.sort(matrix @ np.array(q.v, dtype=float))[::-1][:2]
        assert np.allclose(hit.scores, best, atol=1e-5)
        assert hit.context == "\n".join(text[b] for b in hit.block_ids if text[b] is not None)

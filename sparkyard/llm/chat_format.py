"""Training text for chat models from conversation records of different layouts.

Records come as JSON in whatever shape their source uses. The paths of a record's nested
fields are hashed to a fingerprint, which selects a declarative mapping to canonical turns.
The turns are written with a template that marks where each begins and ends. Control strings
inside texts are escaped so that they can be restored, and the places of the assistant's texts
are returned as the loss mask.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_MARK = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<(\\*)\\\|")


def field_paths(value: Any, path: str = "") -> set[str]:
    """Paths of all fields of a record; the elements of a list share one path."""
    if isinstance(value, dict):
        return {path}.union(*(field_paths(v, f"{path}.{k}") for k, v in value.items()))
    if isinstance(value, list):
        return {path + "[]"}.union(*(field_paths(v, path + "[]") for v in value))
    return {path}


def fingerprint(paths: set[str]) -> str:
    """A short hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _layout(name: str, turns: tuple, example: Any) -> tuple[str, tuple[str, tuple]]:
    return fingerprint(field_paths(example)), (name, turns)


# By fingerprint: the layout's name and where its turns are. A turn is (role, field); a list of
# turns is (list field, role field, text field).
LAYOUTS = dict((
    _layout("messages", ("messages", "role", "content"),
            {"messages": [{"role": "", "content": ""}]}),
    _layout("shares", ("conversations", "from", "value"),
            {"conversations": [{"from": "", "value": ""}]}),
    _layout("prompt", (("user", "prompt"), ("assistant", "completion")),
            {"prompt": "", "completion": ""}),
    _layout("instruction", (("system", "instruction"), ("user", "input"), ("assistant", "output")),
            {"instruction": "", "input": "", "output": ""}),
))


def canonical_turns(record: Any) -> tuple[str, list[tuple[str, str]]] | None:
    """The layout's name and the record's (role, text) turns; None for an unknown layout."""
    found = LAYOUTS.get(fingerprint(field_paths(record)))
    if found is None:
        return None
    name, turns = found
    if isinstance(turns[0], str):
        rows, role, text = turns
        return name, [(row[role] or "", row[text] or "") for row in record[rows]]
    return name, [(role, record[field] or "") for role, field in turns]


def escape(text: str) -> str:
    """Breaks up everything that could be read as a control string."""
    return _CONTROL.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text before ``escape``."""
    return _ESCAPED.sub(r"<\1|", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of the assistant's texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        name = role.replace("\\", "\\\\").replace("\n", "\\n")
        head, body = f"{START}{escape(name)}\n", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END + "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that a formatted conversation was made of."""
    name = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return [(name(role), unescape(text)) for role, text in _MARK.findall(formatted)]


def format_conversations(records: DataFrame, id_col: str = "conv_id",
                         record_col: str = "record") -> DataFrame:
    """Format JSON records: ``layout``, ``formatted`` and ``loss_spans`` per record.

    Spans are in code points, end exclusive. A null text is an empty turn. Records that are
    null, no JSON or of an unknown layout come back with a null layout and no text. Repeated
    rows and null ids are kept; other columns are not read.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def turns_of(value: str | None) -> tuple[str, list[tuple[str, str]]] | None:
        try:
            return canonical_turns(json.loads(value or ""))
        except ValueError:
            return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            layouts, texts, masks = [], [], []
            for value in batch.column(1):
                found = turns_of(value.as_py())
                text, spans = format_turns(found[1]) if found else (None, [])
                layouts.append(found and found[0])
                texts.append(text)
                masks.append([{"start": a, "end": b} for a, b in spans])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(layouts, pa.string()), pa.array(texts, pa.string()),
                 pa.array(masks, kind)], names=["conv_id", "layout", "formatted", "loss_spans"])

    rows = records.select(F.col(id_col).cast("long").alias("conv_id"),
                          F.col(record_col).cast("string").alias("record"))
    return rows.mapInArrow(run, "conv_id long, layout string, formatted string, "
                                "loss_spans array<struct<start:long,end:long>>")


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """What a reader gets back from formatted conversations, as counts and hashes.

    ``turns_sha256`` covers role, line break, text, line break per turn; ``loss_sha256`` the
    unescaped text under the loss mask.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(),
                                   strict=True):
                text = text or ""
                turns = read_turns(text)
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans or ())
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                       "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
             "loss_sha256 string, formatted_chars long")

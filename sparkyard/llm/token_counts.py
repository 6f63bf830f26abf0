"""Token counts from a tokenizer compiled to a finite-state transducer.

The machine reads a text word by word, a word being what lies between two places where the
split pattern always starts a new piece. Its transitions are labelled with whole words and
annotated with the number of tokens that the word emits; a special string is a transition that
emits one. Transitions are compiled when words first occur, all new words of a block of texts
at once, from the merges of the vocabulary file. No token ids are made for known words.

Long texts are cut into chunks at fixed lengths, so a chunk can begin inside a word. It then
acts on the machine as a map from the entry state to an exit state and a count. All entry
states have merged by the chunk's first word break, so the map is kept as the characters
before that break, the tokens between the first and the last break, and the characters after
the last. Such maps compose associatively, and a balanced scan joins them.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.byte_bpe import SPLIT_PATTERN, cut_words
from sparkyard.llm.common import (
    WordMemo,
    once_per_worker,
    table,
    text_blocks,
    tokenizer_file,
)
from sparkyard.llm.pair_merges import PairMerger

_BREAK = re.compile(r"(?<=\S)[\t-\r ]")
_LAST_BREAK = re.compile(r"(?s).*\S(?=[\t-\r ])")


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shifted = (b for b in range(256) if b not in set(plain))
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(shifted)}


class Transducer:
    """The machine of one byte-level BPE vocabulary file."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        ids = spec["model"]["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        letters = byte_alphabet()
        self.merger = PairMerger((ids[letters[b]] for b in range(256)),
                                 ((ids[a], ids[b], rank, ids[a + b])
                                  for rank, (a, b) in enumerate(pairs)))
        special = "|".join(re.escape(token["content"]) for token in spec["added_tokens"])
        self.special = re.compile(special or r"(?!)")
        self.split = regex.compile(SPLIT_PATTERN)
        self.pieces = WordMemo(self._emitted_by_pieces)
        self.words = WordMemo(self._emitted_by_words)

    def _emitted_by_pieces(self, pieces: list[str]) -> Iterator[int]:
        return (len(ids) // 4 for ids in self.merger.encode([p.encode() for p in pieces]))

    def _emitted_by_words(self, words: list[str]) -> Iterator[int]:
        split = [self.split.findall(word) for word in words]
        known = self.pieces.ready(set(chain.from_iterable(split)))
        return (sum(map(known.__getitem__, pieces)) for pieces in split)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens that each text emits, read from the start state."""
        parts = [self.special.split(text) for text in texts]
        cut = [[word for part in some for word in cut_words(part, self.split)] for some in parts]
        emitted = self.words.ready(set(chain.from_iterable(cut)))
        return [sum(map(emitted.__getitem__, words)) + len(some) - 1
                for words, some in zip(cut, parts, strict=True)]


# Characters before the first break, tokens up to the last break (None: no break), the rest.
ChunkMap = tuple[str, int | None, str]


def chunk_maps(machine: Transducer, chunks: list[str]) -> list[ChunkMap]:
    """How each chunk acts on any entry state."""
    inner = []
    for chunk in chunks:
        first = _BREAK.search(chunk)
        inner.append((first.start(), _LAST_BREAK.match(chunk).end()) if first else None)
    counts = machine.count([c[slice(*at)] if at else "" for c, at in zip(chunks, inner,
                                                                        strict=True)])
    return [(c[:at[0]], n, c[at[1]:]) if at else (c, None, "")
            for c, at, n in zip(chunks, inner, counts, strict=True)]


def compose(machine: Transducer, a: ChunkMap, b: ChunkMap) -> ChunkMap:
    """The map of two neighbouring chunks.

    The characters around the seam are mapped anew, because a break can fall right on it.
    """
    (head, inner, tail), = chunk_maps(machine, [(a[0] if a[1] is None else a[2]) + b[0]])
    if a[1] is not None:
        head, inner, tail = (a[0], a[1], head) if inner is None else \
            (a[0], a[1] + machine.count([head])[0] + inner, tail)
    if b[1] is not None:
        rest = 0 if inner is None else inner + machine.count([tail])[0]
        head, inner, tail = head, rest + b[1], b[2]
    return head, inner, tail


def scan_total(machine: Transducer, maps: list[ChunkMap]) -> int:
    """Join neighbouring maps pairwise, level by level, and apply the result to the start."""
    while len(maps) > 1:
        joined = [compose(machine, *maps[i:i + 2]) for i in range(0, len(maps) - 1, 2)]
        maps = joined + maps[2 * len(joined):]
    head, inner, tail = maps[0]
    return sum(machine.count([head, tail])) + (inner or 0)


def count_tokens(docs: DataFrame, vocabulary: bytes, limit: int, id_col: str = "doc_id",
                 text_col: str = "text", chunk_chars: int = 1 << 16) -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether the tokens exceed ``limit``.

    One row per input row, with repeated and null ids kept. A null or empty text has no bytes
    and no tokens. Other columns are not read. Rows are not moved between tasks.
    """
    key = hashlib.sha256(vocabulary).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = once_per_worker(("transducer", key), lambda: Transducer(vocabulary))
        for batch in batches:
            counts: list[int] = []
            for texts in text_blocks(value.as_py() for value in batch.column(2)):
                counts += machine.count([t if len(t) <= chunk_chars else "" for t in texts])
                for at, text in enumerate(texts, len(counts) - len(texts)):
                    if len(text) > chunk_chars:
                        chunks = [text[i:i + chunk_chars]
                                  for i in range(0, len(text), chunk_chars)]
                        counts[at] = scan_total(machine, chunk_maps(machine, chunks))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > F.lit(limit))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and which ones overflow a context of 1,024 tokens."""
    return count_tokens(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"),
                        limit=1024)

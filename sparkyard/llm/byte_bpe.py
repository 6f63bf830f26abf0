"""Byte-level BPE encoding and decoding.

Each match of the split pattern is merged on its own. A segment tree over the piece's byte
positions keeps, at its root, the lowest rank of any mergeable neighbouring pair and, among
equal ranks, the leftmost one. A merge changes at most three leaves (the merged token, its
left neighbour and the swallowed token), so a piece of n bytes takes O(n log n) steps even
when it is one unbroken run of a million characters. New pieces of a block of texts step
through their merges together (see ``pair_merges``).
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.common import (
    WordMemo,
    once_per_worker,
    table,
    text_blocks,
    tokenizer_file,
)
from sparkyard.llm.pair_merges import PairMerger

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
_SPACE_INSIDE_RUN = re.compile(r"(?<=\s) (?:\s|\Z)")


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in content.splitlines() if line)}


def cut_words(text: str, split: regex.Pattern) -> list[str]:
    """Cut a text where a new piece is certain to start.

    That is at every space, unless white space stands on both of its sides. A text with such a
    space goes through the split pattern as a whole.
    """
    if _SPACE_INSIDE_RUN.search(text):
        return split.findall(text)
    first, *rest = text.split(" ")
    return [first, *(" " + word for word in rest)]


class Codec:
    """Encodes texts to ranks and decodes ranks to bytes, remembering frequent words."""

    def __init__(self, content: bytes):
        self.ranks = ranks = parse_ranks(content)
        self.token_of = {rank: token for token, rank in ranks.items()}
        self.decimal = {rank: str(rank) for rank in self.token_of}
        self.split = regex.compile(SPLIT_PATTERN)
        self.merger = PairMerger(
            (ranks[bytes([b])] for b in range(256)),
            ((ranks[t[:k]], ranks[t[k:]], rank, rank) for t, rank in ranks.items()
             for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks))
        self.pieces = WordMemo(self._pieces)
        self.words = WordMemo(self._words)

    def _pieces(self, pieces: list[str]) -> Iterator[bytes]:
        """A piece that is a token itself is not merged; the rest are, together."""
        data = [piece.encode() for piece in pieces]
        merged = iter(self.merger.encode([d for d in data if d not in self.ranks]))
        return (self.ranks[d].to_bytes(4, "little") if d in self.ranks else next(merged)
                for d in data)

    def _words(self, words: list[str]) -> Iterator[bytes]:
        split = [self.split.findall(word) for word in words]
        known = self.pieces.ready(set(chain.from_iterable(split)))
        return (b"".join(map(known.__getitem__, pieces)) for pieces in split)

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Ranks of each text."""
        cut = [cut_words(text, self.split) for text in texts]
        known = self.words.ready(set(chain.from_iterable(cut)))
        return (np.frombuffer(b"".join(map(known.__getitem__, words)), "<i4").tolist()
                for words in cut)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.token_of.__getitem__, ids))


def encode_texts(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode and decode every text; one row per input row.

    Returns ``doc_id``, ``n_tokens``, the SHA-256 of the decimal ids joined by a space and the
    SHA-256 of the decoded bytes. A null text counts as empty: no tokens and the hashes of
    nothing. Null and repeated ids are kept as they are, other columns are not read, and an
    empty table gives an empty result. No row is moved between tasks.
    """
    key = hashlib.sha256(vocabulary).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = once_per_worker(("byte_bpe", key), lambda: Codec(vocabulary))
        for batch in batches:
            counts, coded, decoded = [], [], []
            for block in text_blocks(value.as_py() for value in batch.column(1)):
                for ids in codec.encode(block):
                    counts.append(len(ids))
                    joined = " ".join(map(codec.decimal.__getitem__, ids)).encode()
                    coded.append(hashlib.sha256(joined).hexdigest())
                    decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(coded, pa.string()),
                 pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, "
                                "decoded_sha256 string")


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document under the 50k byte-level vocabulary, and their decoding."""
    return encode_texts(table(spark, root, "documents"),
                        tokenizer_file("byte_bpe_50k.tiktoken"))

"""Packing of tokenised documents into training sequences of several lengths.

Documents are routed to context tiers. A document longer than the longest window fills whole
windows of its own; what is left goes to the shortest tier that holds it. Windows are filled
from the longest tier down: the largest waiting piece opens a window of its tier, the gap is
filled with the largest pieces that fit from the shorter tiers, and only when none fits is a
piece cut to fill the rest. Every window thus ends up full. Windows of one tier are dealt into
step groups that hold the same number of tokens, so training steps cost the same.

Each task packs the documents it reads, a bounded pool at a time, so no rows are shuffled and
a lost task is simply repeated. What is left when a task ends is cut at powers of two.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from bisect import bisect_left, bisect_right, insort
from collections import ChainMap
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkyard.llm.common import WordMemo, once_per_worker, table, text_blocks, tokenizer_file

TIERS = (2048, 1024, 512, 256)
POOL_TOKENS = 1 << 20
STEP_TOKENS = 1 << 17
_STOPS = (",", ".")
_WORD_END = "</w>"
_LETTERS = 200  # longer words go to the library, whose time grows more slowly with length
_FIELDS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                     ("sequence_id", pa.int64()), ("offset", pa.int64()),
                     ("context", pa.int32()), ("step_group", pa.int64())])


@cache
def ends_in_letter(char: str) -> bool:
    """Whether a character still ends in a letter once it is composed and lower-cased.

    Some letters become a letter and a mark, which would join a stop that follows.
    """
    return unicodedata.normalize("NFC", char).lower()[-1:].isalpha()


class LetterWords:
    """Token ids of words made of the letters A to Z, many in one call.

    A capital stands for a letter that ends its word, so words can follow one another without
    spaces. This is exact for vocabularies that ignore case, number their tokens in the order of
    the merges, and build every token of letters from the pair that its merge names.
    """

    def __init__(self, vocab: dict[str, int]):
        ranks, ends = {}, []
        for token, number in vocab.items():
            word = token.removesuffix(_WORD_END)
            if word.isascii() and word.isalpha() and word.islower():
                ranks[(word if word == token else self.marked(word)).encode()] = number
            if word != token:
                ends.append(number)
        self.coder = tiktoken.Encoding("letter words", pat_str="[a-z]*[A-Z]",
                                       mergeable_ranks=ranks, special_tokens={})
        self.is_end = np.zeros(max(vocab.values()) + 1, bool)
        self.is_end[ends] = True

    @staticmethod
    def marked(word: str) -> str:
        return word[:-1].lower() + word[-1].upper()

    def encode(self, words: list[str]) -> Iterator[bytes]:
        ids = self.coder.encode_to_numpy("".join(map(self.marked, words)), disallowed_special=())
        ends = (4 * (np.flatnonzero(self.is_end[ids]) + 1)).tolist()
        packed = ids.astype("<u4").tobytes()
        return (packed[start:end] for start, end in zip([0, *ends], ends, strict=False))


class WordTokenizer:
    """Token ids of texts under a vocabulary whose tokens never cross a space."""

    def __init__(self, content: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content.decode())
        self.letters = LetterWords(json.loads(content)["model"]["vocab"])
        self.stops = {stop: array("I", self.tokenizer.encode(stop, add_special_tokens=False).ids)
                      .tobytes() for stop in _STOPS}
        self.words = WordMemo(self._ids)

    def _ids(self, words: list[str]) -> Iterator[bytes]:
        """A comma or stop after a letter is a token of its own, so the word before is looked up."""
        bare = [w[:-1] if w[-1:] in _STOPS and ends_in_letter(w[-2:-1]) else w for w in words]
        new = set(bare) - self.words.known.keys()
        plain = [w for w in new if len(w) <= _LETTERS and w.isascii() and w.isalpha()]
        ids = dict(zip(plain, self.letters.encode(plain), strict=True))
        other = list(new - ids.keys())
        coded = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        ids |= {word: array("I", found.ids).tobytes()
                for word, found in zip(other, coded, strict=True)}
        known = ChainMap(ids, self.words.known)
        return (known[b] if b == w else known[b] + self.stops[w[-1]]
                for b, w in zip(bare, words, strict=True))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as packed 32-bit little-endian integers."""
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        known = self.words.ready(set(chain.from_iterable(cut)))
        return (b"".join(map(known.__getitem__, words)) for words in cut)


# A piece of a document: (length, pool number of the document, start).
Piece = tuple[int, int, int]


def fill_windows(pieces: list[Piece], tiers: tuple[int, ...]) -> Iterator[tuple[int, list[Piece]]]:
    """Full windows made of the pieces, and at last one window that may be part full.

    Yields (window length, pieces). Cuts a piece only where no waiting one fits a gap.
    """
    waiting = sorted(pieces)
    left = sum(piece[0] for piece in pieces)
    while waiting:
        longest = waiting[-1][0]
        size = min(tier for tier in tiers if tier >= longest)
        if left < size:
            yield size, waiting
            return
        window = [waiting.pop()]
        gap = size - longest
        while gap:
            at = bisect_right(waiting, (gap, float("inf"), 0)) - 1
            if at >= 0:
                window.append(waiting.pop(at))
            else:
                length, doc, start = waiting.pop(bisect_left(waiting, (gap,)))
                window.append((gap, doc, start))
                insort(waiting, (length - gap, doc, start + gap))
            gap -= window[-1][0]
        left -= size
        yield size, window


def cut_at_powers(pieces: list[Piece]) -> Iterator[tuple[int, list[Piece]]]:
    """Cut a part-full window into shorter full ones, each a power of two long."""
    pieces = pieces[::-1]
    left = sum(piece[0] for piece in pieces)
    while left:
        size = gap = 1 << (left.bit_length() - 1)
        window = []
        while gap:
            length, doc, start = pieces.pop()
            taken = min(length, gap)
            window.append((taken, doc, start))
            if taken < length:
                pieces.append((length - taken, doc, start + taken))
            gap -= taken
        left -= size
        yield size, window


def pack_documents(docs: DataFrame, vocabulary: bytes, end_id: int,
                   tiers: tuple[int, ...] = TIERS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack every document's tokens, ``end_id`` last, into sequences of tier length.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the document's tokens,
    the packed ``ids``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, the
    sequence's ``context`` tier and its ``step_group``. A null or empty text is a document of
    the end token alone. Repeated rows and null ids are packed like any others; other columns
    are not read.
    """
    key = hashlib.sha256(vocabulary).hexdigest()
    longest, end = max(tiers), end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = once_per_worker(("word_ids", key), lambda: WordTokenizer(vocabulary))
        first_id = TaskContext.get().partitionId() << 33
        made = 0
        tokens_of: dict[int, int] = dict.fromkeys(tiers, 0)
        groups: dict[tuple[int, int], int] = {}
        pool: dict[int, tuple[int | None, bytes]] = {}
        waiting: list[Piece] = []

        def rows(windows) -> pa.RecordBatch:
            nonlocal made
            out = []
            for size, pieces in windows:
                tier = min(t for t in tiers if t >= size)
                step = groups.setdefault((tier, tokens_of[tier] // STEP_TOKENS), len(groups))
                tokens_of[tier] += size
                offset = 0
                for length, doc, start in pieces:
                    doc_id, ids = pool[doc]
                    out.append((doc_id, start, length, ids[4 * start:4 * (start + length)],
                                len(ids) // 4, first_id + made, offset, tier, first_id + step))
                    offset += length
                made += 1
            columns = list(zip(*out, strict=True)) or [[]] * len(_FIELDS)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, _FIELDS, strict=True)],
                schema=_FIELDS)

        def windows_of_pool() -> Iterator[tuple[int, list[Piece]]]:
            nonlocal waiting
            short = []
            for length, doc, start in waiting:
                while length >= longest:
                    yield longest, [(longest, doc, start)]
                    length, start = length - longest, start + longest
                if length:
                    short.append((length, doc, start))
            waiting = []
            for size, pieces in fill_windows(short, tiers):
                if sum(piece[0] for piece in pieces) == size:
                    yield size, pieces
                else:
                    waiting = pieces

        number = held = 0
        for batch in batches:
            ids_of = iter(batch.column(0).to_pylist())
            for texts in text_blocks(value.as_py() for value in batch.column(1)):
                for ids in coder.encode(texts):
                    ids += end
                    pool[number] = next(ids_of), ids
                    waiting.append((len(ids) // 4, number, 0))
                    held += len(ids) // 4
                    number += 1
                    if held >= POOL_TOKENS:
                        yield rows(windows_of_pool())
                        pool = {doc: pool[doc] for _, doc, _ in waiting}
                        held = sum(piece[0] for piece in waiting)
        yield rows(windows_of_pool())
        yield rows(cut_at_powers(waiting))

    rows_in = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                          F.col(text_col).cast("string").alias("text"))
    return rows_in.mapInArrow(run, "doc_id long, start long, length long, ids binary, "
                              "doc_tokens long, sequence_id long, offset long, context int, "
                              "step_group long")


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Documents packed under the 49k word vocabulary, with a checksum in place of the ids."""
    packed = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "context", "step_group")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into full sequences of at most 2,048 tokens."""
    return pack_for_training(table(spark, root, "documents"))

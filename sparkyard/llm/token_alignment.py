"""Which tokens of two tokenizers cover the same bytes, and how often each pair of ids meets.

Two tokenisations of one text are two rising lists of byte offsets at which tokens end. Where
both lists agree at the current shift between their indices, tokens match one to one: probes of
doubling length jump over such stretches. Where they part, the tokens up to the next common end
form an irregular group; walking it gives its overlapping pairs and the new shift.

Both tokenizers start a new token at a single space between words. Each word is thus aligned once
and remembered, together with the group text and the pairs it adds to every document it is in.

Documents are read twice: the first pass counts how often each pair of ids overlaps in the whole
corpus, the second scores each document's own pairs by these counts. The table of counts is
bounded by the vocabularies, not by the corpus, but it can be large. It goes to the tasks in
blocks of ``PAIRS_PER_PASS`` pairs; beyond one block, each takes one more pass over the documents.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.byte_bpe import SPLIT_PATTERN, parse_ranks
from sparkyard.llm.common import once_per_worker, table, text_blocks, tokenizer_file
from sparkyard.session import job_dir

PAIRS_PER_PASS = 4_000_000
MEMO_WORDS = 600_000
BLOCK_CHARS = 4_000_000
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_SPACE_BEFORE, _SPACE_AFTER = re.compile(r"\s "), re.compile(r" \s")
_ID = 32  # bits of a pair that hold the second id


def split_words(text: str) -> list[str]:
    """Cut a text at every single space that has a word on both sides."""
    if (text[:1] == " " or text[-1:] == " " or _SPACE_AFTER.search(text)
            or _SPACE_BEFORE.search(text)):
        return _LONE_SPACE.split(text)
    return text.split(" ")


def irregular_groups(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """Groups between common ends of two rising lists that end alike, where tokens aren't one to one.

    Each is (a from, a to, b from, b to). Tokens outside of them match at the current shift.
    """
    found = []
    i = j = 0
    while i < len(a):
        step = 1
        while a[i:i + step] == b[j:j + step] and i < len(a):
            i, j, step = i + step, j + step, step * 2
        while step > 1:
            step //= 2
            if a[i:i + step] == b[j:j + step]:
                i, j = i + step, j + step
        if i < len(a):
            from_a, from_b = i, j
            end_a, end_b = a[i], b[j]
            while end_a != end_b:
                if end_a < end_b:
                    i += 1
                    end_a = a[i]
                else:
                    j += 1
                    end_b = b[j]
            i, j = i + 1, j + 1
            found.append((from_a, i, from_b, j))
    return found


def closing(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` tokens end a group: all but those before the last in irregular groups."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends - 1, -1)
    return np.cumsum(change[:-1]) == 0


class Words(NamedTuple):
    """Aligned words: their group texts, figures and overlapping pairs of ids."""

    groups: list[str]
    figures: np.ndarray  # a row per word: tokens of a, of b, groups, links
    pairs: np.ndarray  # a's id in the high and b's in the low half
    word_of_pair: np.ndarray
    broken: np.ndarray  # words whose tokens don't spell them


class Aligner:
    """Aligns the tokens of a byte-level BPE with those of a sentence-piece model."""

    def __init__(self, ranks: bytes, pieces: bytes):
        tokens = parse_ranks(ranks)
        self.a = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens,
                                   special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = np.zeros(max(tokens.values()) + 1, np.int64)
        self.bytes_a[list(tokens.values())] = list(map(len, tokens))
        self.token_b = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = np.array(list(map(len, self.token_b)))
        numbers = range(max(len(self.bytes_a), len(self.bytes_b)))
        self.inside, self.half, self.whole = (
            np.array([f"{i}{mark}" for i in numbers], object) for mark in ",|;")

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.b.id_to_piece(number)
        if self.b.is_byte(number):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    def _encode_a(self, words: list[str]) -> np.ndarray:
        """Ids of all words, each after a space.

        Only a last word can end in white space, which what follows would change.
        """
        ids, at = [], 0
        for end in [*(i + 1 for i, word in enumerate(words) if word[-1:].isspace()), len(words)]:
            joined = " ".join(["", *words[at:end]])
            ids.append(self.a.encode_to_numpy(joined, disallowed_special=()))
            at = end
        return np.concatenate(ids).astype(np.int64)

    def _encode_b(self, words: list[str], sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids of all words, their sizes, tokens per word, and the words that they don't spell.

        A word that isn't spelt gets one token of its size in place of the real ones.
        """
        coded = self.b.encode(words, num_threads=1)
        ids = np.fromiter(chain.from_iterable(coded), np.int64)
        per_word = np.fromiter(map(len, coded), np.int64, len(coded))
        lengths = self.bytes_b[ids]
        spelt = np.add.reduceat(lengths, np.cumsum(per_word) - per_word) == sizes
        joined = b"".join(map(self.token_b.__getitem__, ids.tolist()))
        if spelt.all() and joined == (" " + " ".join(words)).encode():
            return ids, lengths, per_word, np.zeros(len(words), bool)
        broken = np.array([b"".join(map(self.token_b.__getitem__, found)) != b" " + word.encode()
                           for found, word in zip(coded, words, strict=True)])
        real = ~np.repeat(broken, per_word)
        real[(np.cumsum(per_word) - 1)[broken]] = True
        per_word[broken] = 1
        lengths = lengths[real]
        lengths[(np.cumsum(per_word) - 1)[broken]] = sizes[broken]
        return ids[real], lengths, per_word, broken

    def align(self, words: list[str], with_groups: bool = True) -> Words:
        """Align each word, a space before it."""
        sizes = np.array([len(word.encode()) + 1 for word in words])
        ends = np.cumsum(sizes)
        ids_a = self._encode_a(words)
        ids_b, lengths_b, n_b, broken = self._encode_b(words, sizes)
        ends_a, ends_b = np.cumsum(self.bytes_a[ids_a]), np.cumsum(lengths_b)
        irregular = np.array(irregular_groups(ends_a.tolist(), ends_b.tolist()), np.int64)
        a0, a1, b0, b1 = irregular.reshape(-1, 4).T
        closes_a, closes_b = closing(len(ids_a), a0, a1), closing(len(ids_b), b0, b1)

        # Tokens that close a group overlap; each other token overlaps the one around its end.
        inner_a, inner_b = np.flatnonzero(~closes_a), np.flatnonzero(~closes_b)
        link_a = np.concatenate([np.flatnonzero(closes_a), inner_a,
                                 np.searchsorted(ends_a, ends_b[inner_b])])
        link_b = np.concatenate([np.flatnonzero(closes_b),
                                 np.searchsorted(ends_b, ends_a[inner_a]), inner_b])
        word_of_a = np.searchsorted(ends, ends_a)
        word_of_pair = word_of_a[link_a]
        n_a = np.bincount(word_of_a, minlength=len(words))
        n_groups = np.bincount(word_of_a[closes_a], minlength=len(words))
        figures = np.stack([n_a, n_b, n_groups, np.bincount(word_of_pair, minlength=len(words))],
                           axis=1)
        groups = self._group_texts(ids_a, ids_b, closes_a, closes_b, n_a + n_b) \
            if with_groups else []
        return Words(groups, figures, (ids_a[link_a] << _ID) | ids_b[link_b], word_of_pair, broken)

    def _group_texts(self, ids_a: np.ndarray, ids_b: np.ndarray, closes_a: np.ndarray,
                     closes_b: np.ndarray, per_word: np.ndarray) -> list[str]:
        """Each word's groups as ``a1,a2|b1;a3|b2``."""
        to_a, to_b = np.flatnonzero(closes_a) + 1, np.flatnonzero(closes_b) + 1
        before_b = np.concatenate([[0], to_b[:-1]])  # tokens of b in earlier groups
        parts = np.empty(len(ids_a) + len(ids_b), object)
        parts[np.arange(len(ids_a)) + np.repeat(before_b, np.diff(to_a, prepend=0))] = np.where(
            closes_a, self.half[ids_a], self.inside[ids_a])
        parts[np.arange(len(ids_b)) + np.repeat(to_a, np.diff(to_b, prepend=0))] = np.where(
            closes_b, self.whole[ids_b], self.inside[ids_b])
        texts, ends = parts.tolist(), np.cumsum(per_word).tolist()
        return ["".join(texts[i:j])[:-1] for i, j in zip([0, *ends], ends, strict=False)]


class WordTable:
    """Numbers words as they occur and keeps what the aligner found about each."""

    def __init__(self, aligner: Aligner, with_groups: bool):
        self.aligner, self.with_groups = aligner, with_groups
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.broken: set[str] = set()
        self.found: list[tuple[int, Words]] = []

    def is_full(self, words: set[str]) -> bool:
        return bool(self.number) and len(self.number) + len(words - self.number.keys()) > MEMO_WORDS

    def add(self, words: set[str]) -> Words | None:
        """Align the words that are new; None if there are none."""
        new = list(words - self.number.keys())
        if not new:
            return None
        first, found = len(self.number), self.aligner.align(new, self.with_groups)
        self.number.update(zip(new, range(first, first + len(new)), strict=True))
        self.broken.update(new[i] for i in np.flatnonzero(found.broken))
        self.found.append((first, found))
        return found

    def documents(self, cut: list[list[str]]) -> list[np.ndarray | None]:
        """Each document's words by number; None for those that have no tokens."""
        number = self.number.__getitem__
        return [np.fromiter(map(number, words), np.int64, len(words))
                if words != [""] and (not self.broken or self.broken.isdisjoint(words)) else None
                for words in cut]


def _aligner(ranks: bytes, pieces: bytes) -> Aligner:
    key = hashlib.sha256(ranks + pieces).hexdigest()
    return once_per_worker(("alignment", key), lambda: Aligner(ranks, pieces))


def count_pairs(docs: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """How often tokens of each pair of ids overlap in all texts: ``pair``, ``b``, ``links``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTable(_aligner(ranks, pieces), with_groups=False)
        seen = np.zeros(0, np.int64)

        def counted() -> pa.RecordBatch:
            """Every word's pairs, as often as the word was seen."""
            times = np.zeros(len(words.number), np.int64)
            times[:len(seen)] = seen
            pairs = np.concatenate([f.pairs for _, f in words.found] or [seen[:0]])
            weights = times[np.concatenate([first + f.word_of_pair for first, f in words.found]
                                           or [seen[:0]])]
            order = np.argsort(pairs, kind="stable")
            pairs, weights = pairs[order], weights[order]
            starts = np.flatnonzero(np.diff(pairs, prepend=-1))
            links = np.add.reduceat(weights, starts) if len(starts) else weights
            met = links > 0
            return pa.RecordBatch.from_arrays(
                [pa.array(pairs[starts][met]), pa.array(links[met])], names=["pair", "links"])

        for batch in batches:
            for texts in text_blocks((v.as_py() for v in batch.column(0)), BLOCK_CHARS):
                cut = list(map(split_words, texts))
                new = set(chain.from_iterable(cut)) - {""}
                if words.is_full(new):
                    yield counted()
                    words.clear()
                    seen = seen[:0]
                words.add(new)
                met = [numbers for numbers in words.documents(cut) if numbers is not None]
                if met:
                    more = np.bincount(np.concatenate(met), minlength=len(words.number))
                    more[:len(seen)] += seen
                    seen = more
        yield counted()

    return docs.select("text").mapInArrow(run, "pair long, links long").groupBy("pair").agg(
        F.sum("links").alias("links"))


class PairCounts(NamedTuple):
    """A block of the corpus-wide counts, in order of the pairs."""

    pair: np.ndarray
    links: np.ndarray
    best: np.ndarray  # whether no other partner of the second id has more

    def score(self, words: Words) -> np.ndarray:
        """A row per word: pairs that are their second id's best, and the sum of the counts."""
        at = np.minimum(np.searchsorted(self.pair, words.pairs), len(self.pair) - 1)
        met = self.pair[at] == words.pairs
        size = len(words.figures)
        best = np.bincount(words.word_of_pair[met & self.best[at]], minlength=size)
        total = np.zeros(size, np.int64)
        np.add.at(total, words.word_of_pair[met], self.links[at[met]])
        return np.stack([best, total], axis=1)


def rated_pairs(counts: DataFrame) -> DataFrame:
    """The counts with a mark on those that no other partner of the same b exceeds."""
    partner = F.col("pair").bitwiseAND((1 << _ID) - 1)
    most = counts.groupBy(partner.alias("b")).agg(F.max("links").alias("most"))
    return counts.join(most, partner == F.col("b")).select(
        "pair", "links", (F.col("links") == F.col("most")).alias("best"))


def pair_block(rated: DataFrame, number: int, n_blocks: int) -> PairCounts:
    """One of ``n_blocks`` parts of the counts, each of a bounded size."""
    block = rated.where(F.pmod(F.xxhash64("pair"), F.lit(n_blocks)) == number).toArrow()
    pair, links, best = (column.to_numpy() for column in block.columns)
    order = np.argsort(pair)
    return PairCounts(pair[order], links[order], best[order])


def align_tokenizers(docs: DataFrame, ranks: bytes, pieces: bytes, id_col: str = "doc_id",
                     text_col: str = "text", pairs_per_pass: int = PAIRS_PER_PASS) -> DataFrame:
    """Align the tokens of every text under two vocabularies; one row per input row.

    ``ranks`` is a byte-level BPE as lines of base64 tokens and ranks (a), ``pieces`` a
    sentence-piece model whose pieces have spaces only at their start (b). Both encode the text
    with a space before it. Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of
    groups between common ends and of overlapping pairs (``n_links``), ``n_best`` (pairs of ids
    that overlap as often in the corpus as any with the same b), ``count_sum`` (over the pairs,
    how often their ids overlap in the corpus) and the SHA-256 of the groups as text.

    Null and empty texts, and those that b can't spell byte by byte, have no tokens: zeros and an
    empty hash. Ids may be null or repeated; other columns are not read; an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))
    path = job_dir(spark, "token-pairs")
    count_pairs(rows, ranks, pieces).write.parquet(path)
    counts = spark.read.parquet(path)
    rated, n_blocks = rated_pairs(counts), max(1, -(-counts.count() // pairs_per_pass))
    scored = rows.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for number in range(n_blocks - 1):
        partial = job_dir(spark, "token-scores")
        score_documents(scored, ranks, pieces, pair_block(rated, number, n_blocks),
                        with_text=True).select(*scored.columns).write.parquet(partial)
        scored = spark.read.parquet(partial)
    return score_documents(scored, ranks, pieces, pair_block(rated, n_blocks - 1, n_blocks))


def score_documents(docs: DataFrame, ranks: bytes, pieces: bytes, block: PairCounts,
                    with_text: bool = False) -> DataFrame:
    """Every document's figures, with the scores of the block's pairs added to earlier ones."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(block))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PairCounts(*shared.value)
        words = WordTable(_aligner(ranks, pieces), with_groups=True)
        figures, groups = np.zeros((0, 6), np.int64), []
        for batch in batches:
            rows, hashes = [], []
            for texts in text_blocks((v.as_py() for v in batch["text"]), BLOCK_CHARS):
                cut = list(map(split_words, texts))
                new = set(chain.from_iterable(cut)) - {""}
                if words.is_full(new):
                    words.clear()
                    figures, groups = figures[:0], []
                if found := words.add(new):
                    words.found.clear()
                    groups += found.groups
                    figures = np.concatenate(
                        [figures, np.hstack([found.figures, counts.score(found)])])
                for numbers in words.documents(cut):
                    if numbers is None:
                        rows.append(np.zeros(6, np.int64))
                        hashes.append("")
                        continue
                    rows.append(figures[numbers].sum(axis=0))
                    text = ";".join(map(groups.__getitem__, numbers.tolist()))
                    hashes.append(hashlib.sha256(text.encode()).hexdigest())
            columns = np.array(rows).reshape(-1, 6).T
            earlier = [batch[c].to_numpy() for c in ("n_best", "count_sum")]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, columns[:4]),
                 *(pa.array(a + b) for a, b in zip(columns[4:], earlier, strict=True)),
                 pa.array(hashes, pa.string()), *([batch["text"]] if with_text else [])],
                names=names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
             "groups_sha256", *(["text"] if with_text else [])]
    return docs.mapInArrow(run, ", ".join(
        f"{name} {'string' if name in ('groups_sha256', 'text') else 'long'}" for name in names))


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level and the 32k piece vocabulary, aligned."""
    return align_tokenizers(table(spark, root, "documents"),
                            tokenizer_file("byte_bpe_50k.tiktoken"),
                            tokenizer_file("piece_bpe_32k.model"))

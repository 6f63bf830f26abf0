"""Shared pieces of the corpus operators: table access, tokenizer files and per-worker caches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BUILT: dict[Any, Any] = {}


def once_per_worker(key: Any, build: Callable[[], Any]) -> Any:
    """Build a value on first use in this Python process and hand out the same one later.

    Spark reuses Python workers, so compiled tables survive from task to task. Only the value
    asked for last is kept: an operator's tables and memos go when another operator starts.
    """
    if key not in _BUILT:
        _BUILT.clear()
        _BUILT[key] = build()
    return _BUILT[key]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed Parquet table, a file or a folder of files."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def whole_row(docs: DataFrame) -> Column:
    """All columns of a document as one struct, safe from the names that an operator uses."""
    return F.struct(*(F.col(f"`{name}`") for name in docs.columns))


def row_columns(docs: DataFrame, row: str, **changed: Column) -> list[Column]:
    """The columns of ``docs`` back from the struct ``row``, some with a new value."""
    return [changed.get(name, F.col(f"{row}.`{name}`")).alias(name) for name in docs.columns]


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, read where the job is planned and shipped to the tasks.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class WordMemo:
    """Remembers a value per word and computes all new words of a block of texts together.

    ``limit`` bounds the characters of the remembered words; beyond it only the words of the
    current block are kept, which are mostly the frequent ones.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[Any]], limit: int = 4_000_000):
        self.compute, self.limit = compute, limit
        self.known: dict[str, Any] = {}
        self.held = 0

    def ready(self, words: set[str]) -> dict[str, Any]:
        """A dictionary that holds at least the given words."""
        new = list(words - self.known.keys())
        if new:
            added = sum(map(len, new))
            if self.held + added > self.limit:
                self.known = {w: self.known[w] for w in words & self.known.keys()}
                self.held = sum(map(len, self.known))
            self.known.update(zip(new, self.compute(new), strict=True))
            self.held += added
        return self.known


def text_blocks(texts: Iterable[str | None], chars: int = 2_000_000) -> Iterator[list[str]]:
    """Texts in order, in lists of about ``chars`` characters; null texts become empty."""
    block: list[str] = []
    size = 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block

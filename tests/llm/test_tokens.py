"""Encoding, counting and packing against the public tokenizer libraries."""

import base64
import hashlib
import json
import os
import random

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from sparkyard.llm.byte_bpe import SPLIT_PATTERN, Codec, encode_texts, parse_ranks
from sparkyard.llm.common import tokenizer_file
from sparkyard.llm.packing import LetterWords, pack_documents
from sparkyard.llm.token_counts import Transducer, chunk_maps, count_tokens, scan_total

SCHEMA = "doc_id long, text string, n_tokens string"  # the last name clashes with a result


def odd_texts() -> list[str | None]:
    """Made-up texts: empty, null, long runs, control strings and random characters."""
    rnd = random.Random(3)
    marks = [*" '  \n\tsrevltdmab1½é!~ 中\x1c", "<|endoftext|>"]
    return [None, "", "a", "  <|endoftext|>  b", "=" * 3000, "ab" * 5000, " " * 300 + "x",
            *("".join(rnd.choices(marks, k=rnd.randrange(40))) for _ in range(300))]


def rows_of(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "tie", "x"), (None, "tie", "x")], SCHEMA)


def test_ids_match_the_library_and_decode_back(spark):
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=parse_ranks(vocabulary))
    texts = odd_texts()
    got = {r["doc_id"]: r for r in encode_texts(rows_of(spark, texts), vocabulary).collect()}
    assert len(got) == len(texts) + 1
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_counts_match_the_library(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = odd_texts()
    frame = count_tokens(rows_of(spark, texts), tokenizer_file("byte_bpe_50k.json"), limit=10)
    got = {r["doc_id"]: r for r in frame.collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i]["n_tokens"], got[i]["over_limit"]) == (n, n > 10)
        assert got[i]["n_bytes"] == len((text or "").encode())


def test_chunk_maps_compose_to_the_whole_count():
    machine = Transducer(tokenizer_file("byte_bpe_50k.json"))
    for text in [t for t in odd_texts() if t][6:60]:
        chunks = [text[i:i + 7] for i in range(0, len(text), 7)]
        if "<|" not in text:
            assert scan_total(machine, chunk_maps(machine, chunks)) == machine.count([text])[0]


def test_every_token_is_packed_once(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [*odd_texts(), "word, and more. " * 2000]
    packed = pack_documents(rows_of(spark, texts), tokenizer_file("word_bpe_49k.json"), 1).toPandas()
    for i, text in enumerate(texts):
        pieces = packed[packed.doc_id == i].sort_values("start")
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert b"".join(pieces.ids) == np.array(ids, "<u4").tobytes()
        assert set(pieces.doc_tokens) == {len(ids)}
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        ends = sequence.length.cumsum()
        assert (sequence.offset == ends - sequence.length).all()
        assert ends.iloc[-1] <= 2048 and ends.iloc[-1].bit_count() == 1


def test_letter_words_match_the_library():
    content = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(content.decode())
    rnd = random.Random(7)
    words = ["".join(rnd.choices(letters, k=rnd.randrange(1, 40)))
             for letters in ("ab", "abcdeilnorst", "aeinorstAEINORST") for _ in range(3000)]
    got = list(LetterWords(json.loads(content)["model"]["vocab"]).encode(words))
    assert got == [np.array(found.ids, "<u4").tobytes()
                   for found in library.encode_batch(words, add_special_tokens=False)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert encode_texts(empty, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
    assert count_tokens(empty, tokenizer_file("byte_bpe_50k.json"), 1).count() == 0
    assert pack_documents(empty, tokenizer_file("word_bpe_49k.json"), 1).count() == 0


def test_stops_after_letters_that_end_in_a_mark(spark):
    """Made-up words: such letters lower-case or compose to a letter and a mark."""
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rnd = random.Random(8)
    texts = ["".join(rnd.choices(["İ", "क़", "é", "a", "Ä", ".", ",", " ", "\n"], k=30))
             for _ in range(200)]
    vocabulary = tokenizer_file("word_bpe_49k.json")
    got = {i: [] for i in range(len(texts))}
    frame = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                           vocabulary, end_id=1)
    for r in sorted(frame.collect(), key=lambda r: r.start):
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert got == {i: [*library.encode(text, add_special_tokens=False).ids, 1]
                   for i, text in enumerate(texts)}


def test_spaces_at_the_end_stay_together():
    """A vocabulary with a token of two spaces needs them in one piece."""
    tokens = [bytes([b]) for b in range(256)] + [b"  "]
    content = b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens))
    assert list(Codec(content).encode(["a  ", "a  b "])) == [[97, 256], [97, 32, 32, 98, 32]]

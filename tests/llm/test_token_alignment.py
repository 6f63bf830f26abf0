"""Token alignment against a plain overlap of every pair of tokens."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from sparkyard.llm.common import tokenizer_file
from sparkyard.llm.token_alignment import align_tokenizers, document_alignment, irregular_groups
from sparkyard.llm.token_counts import byte_alphabet

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def tokens(texts):
    """Each text's tokens under both vocabularies: lists of (id, start, end), or None."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = {letter: byte for byte, letter in byte_alphabet().items()}

    def spans(ids, data, text):
        if b"".join(data) != b" " + text.encode():
            return None
        ends = [sum(map(len, data[:i + 1])) for i in range(len(data))]
        return list(zip(ids, [0, *ends], ends))

    for text in texts:
        if not text:
            yield None
            continue
        a, b = first.encode(" " + text, add_special_tokens=False), second.encode(text)
        pieces = map(second.id_to_piece, b)
        both = (spans(a.ids, [bytes(map(letters.get, t)) for t in a.tokens], text),
                spans(b, [bytes.fromhex(p[3:5]) if second.is_byte(i) else
                          p.replace("▁", " ").encode() for i, p in zip(b, pieces)], text))
        yield both if None not in both else None


def brute_force(rows):
    found, counts = [], Counter()
    for both in tokens(text for _, text, *_ in rows):
        if both is None:
            found.append(None)
            continue
        a, b = both
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        links = [(x, y) for x, start, end in a for y, low, high in b if start < high and low < end]
        counts.update(links)
        groups = ";".join("|".join(",".join(str(i) for i, start, end in side
                                            if low <= start and end <= high) for side in both)
                          for low, high in zip([0, *cuts], cuts))
        found.append((len(a), len(b), len(cuts), links, groups))
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return Counter(
        (i, 0, 0, 0, 0, 0, 0, "") if f is None else
        (i, *f[:3], len(f[3]), sum(counts[x, y] == best[y] for x, y in f[3]),
         sum(counts[link] for link in f[3]), hashlib.sha256(f[4].encode()).hexdigest())
        for (i, *_), f in zip(rows, found))


ODD = [None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a \n b", "tab\tand  \t space ", "é ü ß",
       "<|endoftext|> <s> </s> <unk> <0x41>", "one▁two three", "日本語 と 한국어", "\x00 \x1c x",
       "emoji 🙂🙂   x", "don't  we'll   ", "\r\n;\r x", "a b 　c"]


@pytest.mark.parametrize("pairs_per_pass", [100, 4_000_000])
def test_odd_and_random_texts(spark, pairs_per_pass):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice(["a", "the", "ing", "Un", "é", ".", ",", " ", " ", " ", "  ",
                                       "\n", "7", "-", "'s", "ß", "漢"]) for _ in range(60))
                   for _ in range(60)]
    rows = [(i if i % 7 else None, text, "clash") for i, text in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string")
    found = align_tokenizers(docs, tokenizer_file("byte_bpe_50k.tiktoken"),
                             tokenizer_file("piece_bpe_32k.model"), pairs_per_pass=pairs_per_pass)
    assert found.columns == COLUMNS
    assert Counter(map(tuple, found.collect())) == brute_force(rows)


def test_long_text_and_empty_table(spark):
    files = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, "word " * 400_000 + "x" * 100_000)], "doc_id long, text string")
    found = align_tokenizers(docs, *files).first()
    assert found.n_a > 400_000 and found.n_links >= max(found.n_a, found.n_b)
    assert align_tokenizers(docs.limit(0), *files).count() == 0


def test_documents_of_the_odd_table(spark, odd):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    found = {r.doc_id: r for r in document_alignment(spark, odd).collect()}
    assert len(found) == len(rows)
    short = [row for row in rows if len(row[1] or "") < 2000]
    for row in brute_force(short):
        same = tuple(found[row[0]])
        assert (same[:5], same[7]) == (row[:5], row[7])


def test_groups_of_random_lists():
    rng = random.Random(1)
    for _ in range(2000):
        top = rng.randint(1, 40)
        a, b = (sorted({*rng.sample(range(top), rng.randint(0, top)), top}) for _ in range(2))
        common = sorted({*a} & {*b})
        spans = [(*[side.index(end) + 1 for side in (a, b)],) for end in common]
        expected = [(a0, a1, b0, b1) for (a0, b0), (a1, b1) in zip([(0, 0), *spans], spans)
                    if (a1 - a0, b1 - b0) != (1, 1)]
        assert irregular_groups(a, b) == expected

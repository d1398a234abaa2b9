"""Token alignment against plain loops over all links."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import token_alignment as ta


def texts_with_oddities() -> list[str | None]:
    draw = random.Random(5)
    words = "the river naïve 日本語 <|endoftext|> <s> <0x41> ▁ \n  \t 12345 über🙂 x\0y can't".split(" ")
    return [None, "", " ", "a", "▁", "the the the " * 300, *(" ".join(draw.choices(words, k=draw.randint(1, 12))) for _ in range(60))]


def brute(texts: list[str | None]) -> list[tuple]:
    """Every result column by comparing the byte ranges of all tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    known = ta.vocabularies(folder)

    def spans(ids: list[int], tokens: list[bytes]) -> list[tuple[int, int, int]]:
        at, found = 0, []
        for i in ids:
            found.append((i, at, at + len(tokens[i])))
            at += len(tokens[i])
        return found

    links, digests, sizes = [], [], []
    for text in texts:
        a = whole.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        if any(b"".join(tokens[i] for i in ids) != f" {text}".encode() for ids, tokens in ((a, known.bytes_a), (b, known.bytes_b))):
            a = b = []
        a, b = spans(a, known.bytes_a), spans(b, known.bytes_b)
        links.append([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e])
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [[",".join(str(i) for i, s, e in side if start <= s and e <= stop) for side in (a, b)] for start, stop in zip([0, *cuts], cuts)]
        digests.append(hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest() if groups else "")
        sizes.append((len(a), len(b), len(groups), len(links[-1])))
    counts = Counter(pair for found in links for pair in found)
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(*size, sum(counts[p] == best[p[1]] for p in found), sum(counts[p] for p in found), digest) for size, found, digest in zip(sizes, links, digests)]


@pytest.mark.parametrize("block_links", [1, ta.BLOCK_LINKS])
def test_alignment_matches_all_pairs_of_tokens(spark, block_links):
    texts = texts_with_oddities()
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, pair long").repartition(3)
    found = {r[0]: tuple(r[1:]) for r in ta.align_documents(docs, os.environ["TOKENIZER_DIR"], block_links=block_links).collect()}
    expected = brute(texts)
    assert found == dict(enumerate(expected))
    assert found[4] == (0, 0, 0, 0, 0, 0, "")  # this text's blank sign reads like a blank


def test_repeated_and_missing_keys(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (7, "a b"), (7, None)], "doc_id int, text string")
    rows = ta.align_documents(docs, os.environ["TOKENIZER_DIR"]).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in rows) == [(0, 2, 6), (0, 2, 6), (7, 0, 0), (7, 2, 6)]
    assert ta.align_documents(docs.limit(0), os.environ["TOKENIZER_DIR"]).count() == 0


def test_bitmaps_are_read_back():
    draw = np.random.default_rng(6)
    sets = [np.unique(draw.integers(0, 2 ** draw.integers(1, 31), draw.integers(1, 50))) for _ in range(200)]
    data, offsets = ta.compress(np.concatenate(sets), np.cumsum([0, *map(len, sets)])[:-1])
    bits, counts = ta.expand(data, offsets[:-1])
    assert counts.tolist() == [len(s) for s in sets] and bits.tolist() == np.concatenate(sets).tolist()


def test_planes_hold_the_number_of_links():
    pairs, documents = np.array([5, 5, 5, 5, 9, 5]), np.array([0, 0, 0, 2, 2, 2])
    table = ta.postings(pairs, documents).to_pydict()
    rows = {(p, k): n for p, k, n in zip(table["pair"], table["plane"], table["n_bits"])}
    assert rows == {(5, 0): 2, (5, 1): 1, (5, 2): 1, (9, 0): 1}  # three links and two

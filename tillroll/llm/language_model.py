"""Stupid-backoff language-model scores from exact n-gram counts.

The model is the corpus itself: how often each word and each run of
neighbouring words occurs in all documents.  A word after others scores the
run's count over the count of the run without it; a run that no other
document has backs off to a shorter one, times a constant, and in the end to
the word's own frequency.  A document's own occurrences don't vouch for it.

Every word and run counts, however rare, under a 64-bit hash.  No task holds
them all:

1. Documents are dealt into blocks, and each block lists its distinct n-grams
   with their counts, cut into ranges of hashes.
2. Each range adds up what the blocks list and answers every block with the
   totals, in the order of its list, so no hash travels back.
3. Each block scores its documents by the totals.

A very common n-gram is listed once per block, so it weighs no more than others.

* A text with fewer than two words has no pairs: its sum is 0 and its mean null.
* Rows with equal keys are scored together.  An empty table gives an empty result.
* Words are compared in lower case (A-Z), split at white space.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import mix, segments, text_blocks

BACKOFF = 0.4

#: Words in the longest n-grams.
ORDER = 2

#: Bytes of text in a block; the working arrays take about 30 times as much.
BLOCK_BYTES = 8 << 20
#: Smaller tables have up to so many blocks of a megabyte or more, to keep all tasks busy.
SPREAD_BLOCKS = 64


class Grams(NamedTuple):
    """The n-grams that end at each word: ``hashes[k]`` are those of k + 1 words."""

    hashes: np.ndarray
    #: Whether the word's row has so many words up to it.
    whole: np.ndarray
    rows: np.ndarray


def ngrams(texts: pa.ChunkedArray, order: int) -> Grams:
    """All n-grams of one to ``order`` words."""
    parts = [Grams(np.zeros((order, 0), np.uint64), np.zeros((order, 0), bool), np.zeros(0, np.int64))]
    for start, _, data, offsets in text_blocks(texts):
        words = segments(data, offsets, lower=True)
        rows = words.row_of()
        hashes = np.zeros((order, len(rows)), np.uint64)
        hashes[0] = mix(words.hashes)
        for k in range(1, order):
            hashes[k, 1:] = mix(hashes[k - 1, :-1] * np.uint64(3) + words.hashes[1:])
        whole = np.arange(len(rows)) - words.first[rows] >= np.arange(order)[:, None]
        parts.append(Grams(hashes, whole, rows + start))
    return Grams(*(np.concatenate(p, axis=-1) for p in zip(*parts)))


def _packed(values: np.ndarray) -> bytes:
    """The bytes of 64-bit integers, place by place, so that leading zeros compress."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _listed(table: pa.Table, order: int, ranges: int) -> pa.Table:
    """A block's distinct n-grams and counts, one row per range of hashes."""
    grams = ngrams(table["text"], order)
    hashes, counts = np.unique(grams.hashes[grams.whole], return_counts=True)
    # The n-gram of no words, before all others, occurs at every word.
    hashes, counts = np.append(np.uint64(0), hashes), np.append(len(grams.rows), counts)
    bounds = np.arange(1, ranges, dtype=np.uint64) * np.uint64((2**64 - 1) // ranges)
    edges = [0, *np.searchsorted(hashes, bounds).tolist(), len(hashes)]
    rows = [(r, a, b) for r, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
    return pa.table(
        {
            "range": pa.array([r for r, _, _ in rows], pa.int64()),
            "block": pa.array([table["block"][0].as_py()] * len(rows), pa.int64()),
            "hashes": pa.array([_packed(np.diff(hashes[a:b], prepend=np.uint64(0))) for _, a, b in rows], pa.binary()),
            "counts": pa.array([_packed(counts[a:b]) for _, a, b in rows], pa.binary()),
        }
    )


def _added_up(table: pa.Table) -> pa.Table:
    """For each block's list in a range: the totals over all blocks, in the list's order."""
    lists = [np.cumsum(_unpacked(h.as_py()), dtype=np.uint64) for h in table["hashes"]]
    counts = np.concatenate([_unpacked(c.as_py()) for c in table["counts"]]).view(np.int64)
    hashes = np.concatenate(lists)
    order = np.argsort(hashes)
    ordered = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    totals = np.empty(len(hashes), np.int64)
    totals[order] = np.repeat(np.add.reduceat(counts[order], first), np.diff(np.append(first, len(hashes))))
    answers = np.split(totals, np.cumsum([len(x) for x in lists])[:-1])
    return pa.table({"block": table["block"], "range": table["range"], "totals": pa.array([_packed(a) for a in answers], pa.binary())})


def _scored(table: pa.Table, answers: pa.Table, order: int) -> pa.Table:
    """Each row's number of pairs and sum of logarithms, by the totals of its block's n-grams."""
    grams = ngrams(table["text"], order)
    totals = np.concatenate([_unpacked(t.as_py()) for t in answers.sort_by("range")["totals"]]).view(np.int64)
    hashes, rows = grams.hashes[grams.whole], np.broadcast_to(grams.rows, grams.whole.shape)[grams.whole]
    at = np.argsort(hashes, kind="stable")
    # Equal n-grams are adjacent now, and among them those of one row.
    hashes, rows = hashes[at], rows[at]
    new = np.ones(len(at), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    own = new.copy()
    own[1:] |= rows[1:] != rows[:-1]
    times = np.diff(np.append(np.flatnonzero(own), len(at)))
    found = totals[np.cumsum(new)]
    back = np.empty(len(at), np.int64)
    total, others = np.zeros((2, *grams.whole.shape), np.int64)
    back[at] = found
    total[grams.whole] = back
    back[at] = found - np.repeat(times, times)
    others[grams.whole] = back
    score = np.log(np.maximum(total[0], 1)) - np.log(max(totals[0], 1))
    for k in range(1, order):
        known = np.log(np.maximum(others[k, 1:], 1)) - np.log(np.maximum(total[k - 1, :-1], 1))
        score[1:] = np.where(others[k, 1:] > 0, known, score[1:] + np.where(grams.whole[k, 1:], np.log(BACKOFF), 0))
    follows = np.append(False, grams.rows[1:] == grams.rows[:-1])[: len(grams.rows)]
    n = np.bincount(grams.rows[follows], minlength=table.num_rows)
    sums = np.bincount(grams.rows[follows], score[follows], table.num_rows)
    return pa.table({"key": table["key"], "n": pa.array(n, pa.int64()), "score": pa.array(sums, pa.float64())})


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", order: int = ORDER, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per key: ``n_pairs``, ``log_score`` (the sum of natural logarithms) and ``mean_log_score``.

    ``order`` is the number of words in the longest n-grams, two or more.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = 1 + max(size // block_bytes, min(SPREAD_BLOCKS, size >> 20))
    block = F.pmod(F.xxhash64(key, text), F.lit(blocks)).alias("block")
    dealt = docs.select(block, F.col(key).alias("key"), F.col(text).alias("text"))
    listed = dealt.groupBy("block").applyInArrow(
        lambda table: _listed(table, order, blocks), "range bigint, block bigint, hashes binary, counts binary"
    )
    answers = listed.groupBy("range").applyInArrow(_added_up, "block bigint, range bigint, totals binary")
    kind = docs.schema[key].dataType.simpleString()
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda table, totals: _scored(table, totals, order), f"key {kind}, n bigint, score double"
    )
    sums = scored.groupBy("key").agg(F.sum("n").alias("n_pairs"), F.sum("score").alias("log_score"))
    mean = F.when(F.col("n_pairs") > 0, F.col("log_score") / F.col("n_pairs"))
    return sums.select(F.col("key").alias(key), "n_pairs", "log_score", mean.alias("mean_log_score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How usual every document's wording is, judged by all the others."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))

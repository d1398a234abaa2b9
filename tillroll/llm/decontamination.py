"""Benchmark decontamination by spaced seeds.

Copies of benchmark items in training texts are rarely literal: a name or a
number is replaced.  A seed is a mask over neighbouring words that keeps some
positions and ignores others.  Hashing the kept words finds a copy wherever
its replaced words fall on ignored positions, and with several masks a copy
with up to a fifth of its words replaced is hardly ever missed.  Each hit
lays the document against the item; it counts if, in a window of the item
around the hit, enough words agree at their positions.

The benchmark's seeds are the small side.  They go to the executors in
chunks of a fixed size: an unusually large benchmark takes more passes over
the documents, never more memory.  The documents are neither shuffled nor
sorted.

* Words are compared in lower case without punctuation.
* An item with fewer words than a window must agree over its whole length.
* One with fewer than ``min_words`` words must occur literally; with fewer than
  ``min_run_words``, which ordinary sentences contain by chance, as a line of its own.
* A null or empty text has no overlaps.  Repeated documents or items count each for itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tillroll.llm.words import Segments, mix, segments, text_blocks


@dataclass(frozen=True)
class SeedRules:
    """``masks``: 1 keeps a word, 0 ignores it.  A window of ``window`` words must agree in ``min_agreement`` of them."""

    masks: tuple[str, ...] = ("111111", "1101011", "10110011", "110010101", "1010010111", "11001000111")
    window: int = 20
    min_agreement: float = 0.8
    min_words: int = 8
    min_run_words: int = 4
    chunk_words: int = 500_000


#: ASCII characters other than letters and digits separate words here.
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


def _plain(text: Column) -> Column:
    """Lower case, with typographic punctuation as blanks."""
    marks = " «»¿¡–—‘’“”„…"
    return F.translate(F.lower(F.coalesce(text, F.lit(""))), marks, " " * len(marks))


@dataclass
class _Seeds:
    """A chunk of the benchmark: its words' hashes and, sorted by hash, where each seed begins."""

    items: pa.Array
    words: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    masks: list[str]


def _seed_hashes(words: np.ndarray, rows: np.ndarray, mask: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the masked words from each position whose mask ends in the same row, and the positions."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(n, number, np.uint64)
    for k, kept in enumerate(mask):
        if kept == "1":
            total = (total ^ words[k : k + n]) * np.uint64(0x9FB21C651E98DF25)
            total ^= total >> np.uint64(32)
    inside = np.flatnonzero(rows[:n] == rows[len(mask) - 1 :])
    return mix(total[inside]), inside


def _seeds_of(items: pa.Array, texts: list[str], rules: SeedRules) -> _Seeds:
    words, first = [], [0]
    for _, _, data, offsets in text_blocks(pa.array(texts, pa.string())):
        found = segments(data, offsets, _SEPARATORS)
        words.append(found.hashes)
        first.extend((found.first[1:] + first[-1]).tolist())
    flat, edges = np.concatenate([*words, np.zeros(0, np.uint64)]), np.array(first)
    rows = np.repeat(np.arange(len(items)), np.diff(edges))
    sizes = np.diff(edges)
    # Short items have a seed of all their words.
    masks = [*rules.masks, *("1" * n for n in np.unique(sizes[(sizes > 0) & (sizes < rules.min_words)]).tolist())]
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for number, mask in enumerate(masks):
        h, at = _seed_hashes(flat, rows, mask, number)
        use = (sizes >= rules.min_words if number < len(rules.masks) else sizes == len(mask))[rows[at]]
        hashes.append(h[use])
        places.append(at[use])
    h, at = np.concatenate(hashes), np.concatenate(places)
    order = np.argsort(h, kind="stable")
    return _Seeds(items, flat, edges, h[order], at[order], masks)


def _verified(words: np.ndarray, first: np.ndarray, rows: np.ndarray, at: np.ndarray, place: np.ndarray, seeds: _Seeds, rules: SeedRules) -> Iterator[tuple[int, int, int, int]]:
    """Row, item, agreeing words and length of the best window of each alignment that holds."""
    item = np.searchsorted(seeds.first, place, "right") - 1
    # Many seeds hit on the same alignment: each is laid out once.
    found = np.unique(np.stack([rows[at], item, at - place]), axis=1)
    for row, number, shift in found.T.tolist():
        low, high = seeds.first[number], seeds.first[number + 1]
        need = min(rules.window, high - low)
        start, stop = max(low, first[row] - shift), min(high, first[row + 1] - shift)
        if stop - start < need:
            continue
        equal = np.concatenate([[0], np.cumsum(words[start + shift : stop + shift] == seeds.words[start:stop])])
        best = int(np.max(equal[need:] - equal[:-need]))
        if best >= rules.min_agreement * need:
            yield row, number, best, int(need)


def _whole_lines(found: Segments, at: np.ndarray, words: int) -> np.ndarray:
    """Whether so many words from each position make up a line."""
    breaks = np.concatenate([[0], np.cumsum(found.data == ord("\n"))])
    rows = found.row_of()
    new = np.ones(len(rows) + 1, bool)
    new[1:-1] = (rows[1:] != rows[:-1]) | (breaks[found.starts[1:]] != breaks[found.ends[:-1]])
    lines = np.cumsum(new)
    return new[at] & new[at + words] & (lines[at] == lines[at + words - 1])


class _Search:
    """Finds the items of one chunk in columns of texts."""

    def __init__(self, seeds: _Seeds, rules: SeedRules) -> None:
        self.seeds, self.rules = seeds, rules
        # Most positions hit nothing, which one bit of a table tells sooner than a search.
        self.marked = np.zeros(1 << 24, bool)
        self.marked[seeds.hashes >> np.uint64(40)] = True

    def __call__(self, texts: pa.Array) -> dict[tuple[int, int], tuple[int, int]]:
        """Agreeing and compared words of the best window, by row and item number."""
        seeds, best = self.seeds, {}
        for start, _, data, offsets in text_blocks(texts):
            found = segments(data, offsets, _SEPARATORS)
            rows = found.row_of()
            ats, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for number, mask in enumerate(seeds.masks):
                h, at = _seed_hashes(found.hashes, rows, mask, number)
                maybe = self.marked[h >> np.uint64(40)]
                h, at = h[maybe], at[maybe]
                if len(mask) < self.rules.min_run_words:
                    whole = _whole_lines(found, at, len(mask))
                    h, at = h[whole], at[whole]
                low, high = np.searchsorted(seeds.hashes, h, "left"), np.searchsorted(seeds.hashes, h, "right")
                times = high - low
                ats.append(np.repeat(at, times))
                begin = np.repeat(low - np.concatenate([[0], np.cumsum(times)[:-1]]), times) if len(times) else low
                places.append(seeds.places[np.arange(times.sum()) + begin])
            at, place = np.concatenate(ats), np.concatenate(places)
            if len(at):
                for row, number, agree, size in _verified(found.hashes, found.first, rows, at, place, seeds, self.rules):
                    pair = start + row, number
                    best[pair] = max(best.get(pair, (0, size)), (agree, size))
        return best


def _overlaps(docs: DataFrame, key: str, text: str, seeds: _Seeds, item_type: str, rules: SeedRules) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(seeds)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _Search(shared.value, rules)
        for batch in batches:
            if best := search(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([row for row, _ in best])),
                        shared.value.items.take(pa.array([item for _, item in best])),
                        pa.array([agree for agree, _ in best.values()], pa.int32()),
                        pa.array([size for _, size in best.values()], pa.int32()),
                    ],
                    names=[key, "item", "agreeing", "compared"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(f"`{key}`", _plain(F.col(text))).mapInArrow(pairs, f"`{key}` {kind}, item {item_type}, agreeing int, compared int")


def _seed_chunks(benchmark: DataFrame, item: str, rules: SeedRules) -> Iterator[_Seeds]:
    """The benchmark's seeds, about ``chunk_words`` words at a time."""
    arrow_type = to_arrow_type(benchmark.schema[item].dataType)
    items, texts, size = [], [], 0
    for row in benchmark.select(F.col(item), _plain(F.col("text"))).toLocalIterator():
        items.append(row[0])
        texts.append(row[1])
        size += row[1].count(" ") + 1
        if size >= rules.chunk_words:
            yield _seeds_of(pa.array(items, arrow_type), texts, rules)
            items, texts, size = [], [], 0
    yield _seeds_of(pa.array(items, arrow_type), texts, rules)


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", rules: SeedRules = SeedRules()
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains: key, ``item``, agreeing and compared words of the best window."""
    item_type = benchmark.schema[item].dataType.simpleString()
    return reduce(DataFrame.unionAll, [_overlaps(docs, key, text, seeds, item_type, rules) for seeds in _seed_chunks(benchmark, item, rules)])


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", rules: SeedRules = SeedRules()) -> DataFrame:
    """The rows whose text contains no benchmark item, judged where they are read, whatever their keys."""

    def clean_rows(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = _Search(shared.value, rules)
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, _ in search(batch.column(batch.num_columns - 1))]] = False
                yield batch.select(range(batch.num_columns - 1)).filter(pa.array(clean))

        return keep

    for seeds in _seed_chunks(benchmark, item, rules):
        rows = docs.select(*(f"`{c}`" for c in docs.columns), _plain(F.col(text)).alias("_plain_text"))
        docs = rows.mapInArrow(clean_rows(docs.sparkSession.sparkContext.broadcast(seeds)), docs.schema)
    return docs


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items: doc_id, item_id and how many of the compared words agree."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return benchmark_overlaps(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).withColumnRenamed("item", "item_id")


def decontamination_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without any benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))

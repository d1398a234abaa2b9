"""Best-fit packing of tokenised documents into training sequences.

Documents are tokenised where they lie; only their lengths travel on.  A
document longer than a sequence is cut into full pieces, of which the first
may be shorter; nothing else is cut.

The pieces are dealt into random groups, and each group is packed by best-fit
decreasing.  Dual-feasible functions then give a lower bound on the number of
sequences the group needs: a group that meets it is certified and keeps its
sequences, but for the one with the largest gap, which every group has left
over.  The others keep only their full sequences.  The remaining documents are
dealt anew, mixed across groups, and packed again, until the sequences meet
the lower bound of all pieces or a round saves nothing.

* A null or empty text is one piece of the separator alone.
* Repeated documents are packed each for itself.
* An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import functools
import math
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.config import checkpoint_root

SEQUENCE_LENGTH = 2048
SEPARATOR_ID = 0

#: Pieces in a group, on average: large enough for tight packing, small enough for a task.
GROUP_PIECES = 200_000
#: How often gaps may be exchanged between groups.
EXCHANGES = 3

#: How the vocabulary's texts are split before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint"


@functools.cache
def text_encoder(tokenizer_dir: str) -> Callable[[str], np.ndarray]:
    """The ids of a text under the 50k byte-level vocabulary.

    tiktoken gives the same ids as tokenizers five times as fast, but its
    regular expressions give up on very long runs of white space; those texts
    go to tokenizers.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except ValueError:
            whole = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
            return np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def cut_lengths(total: int, limit: int) -> list[int]:
    """Lengths of a document's pieces.

    >>> cut_lengths(5000, 2048)
    [904, 2048, 2048]
    """
    first = total % limit
    return [first] * (first > 0) + [limit] * (total // limit)


def tokenized_pieces(docs: DataFrame, tokenizer_dir: str, key: str = "doc_id", text: str = "text", limit: int = SEQUENCE_LENGTH) -> DataFrame:
    """Key, piece number, first token, length and checksum of each piece of each document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_dir)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for at, value in enumerate(batch.column(1)):
                ids = np.append(encode(value.as_py() or ""), SEPARATOR_ID).astype("<u4")
                start = 0
                for piece, length in enumerate(cut_lengths(len(ids), limit)):
                    rows.append((at, piece, start, length, zlib.crc32(ids[start : start + length].tobytes())))
                    start += length
            at, piece, start, length, checksum = zip(*rows) if rows else ((),) * 5
            made = [pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, checksum))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), *made], names=[key, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(f"`{key}`", f"`{text}`").mapInArrow(cut, f"`{key}` {kind}, {PIECES}")


def best_fit_decreasing(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each length, which must come in falling order, and each bin's gap.

    The bins with a given gap are kept together, and one bit per gap tells
    which exist, so the tightest fitting one is found at once.
    """
    by_gap: list[list[int]] = [[] for _ in range(limit + 1)]
    exists, gaps = 0, []
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        fitting = exists >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            into = by_gap[gap].pop()
            if not by_gap[gap]:
                exists ^= 1 << gap
        else:
            gap, into = limit, len(gaps)
            gaps.append(limit)
        bins[i], offsets[i] = into, limit - gap
        gaps[into] = gap - length
        by_gap[gap - length].append(into)
        exists |= 1 << (gap - length)
    return bins, offsets, np.array(gaps, np.int64)


def fewest_bins(counts: np.ndarray) -> int:
    """A lower bound on the number of bins for ``counts[l]`` pieces of each length l up to a bin's, by dual-feasible functions.

    For each threshold t up to half a bin, lengths over limit - t count as a
    whole bin, those below t as nothing, and the rest as they are.  No bin can
    then hold more than one whole, so the sum bounds the bins from below.
    """
    limit = len(counts) - 1
    numbers = np.cumsum(counts)
    sums = np.cumsum(counts * np.arange(limit + 1))
    t = np.arange(limit // 2 + 1)
    whole = numbers[limit] - numbers[limit - t]
    middle = sums[limit - t] - np.where(t > 0, sums[t - 1], 0)
    return int(np.max(whole + -(-middle // limit)))


def _packed_groups(pieces: DataFrame, groups: int, number: int, limit: int) -> DataFrame:
    """The pieces, dealt into groups by ``row`` and ``number``, with ``sequence_id``, ``offset``, and whether the sequence is to stay.

    A sequence's id tells the round, the group and the bin.
    """

    def packed(key: tuple, group: pa.Table) -> pa.Table:
        # The same order whenever a lost task is repeated.
        group = group.drop(["group"]).sort_by([("length", "descending"), ("row", "ascending")])
        lengths = group["length"].to_numpy()
        bins, offsets, gaps = best_fit_decreasing(lengths, limit)
        stays = gaps == 0
        if len(gaps) <= fewest_bins(np.bincount(lengths, minlength=limit + 1)):
            stays = np.arange(len(gaps)) != np.argmax(gaps)
        first = ((number << 24) + key[0].as_py()) << 32
        for name, values in (("sequence_id", bins + first), ("offset", offsets), ("stays", stays[bins])):
            group = group.append_column(name, pa.array(values))
        return group

    made = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()), T.StructField("stays", T.BooleanType())]
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("row", F.lit(number)), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(packed, T.StructType([*pieces.schema.fields, *made])).checkpoint()


def pack(pieces: DataFrame, limit: int = SEQUENCE_LENGTH, group_pieces: int = GROUP_PIECES, exchanges: int = EXCHANGES) -> DataFrame:
    """The pieces with ``sequence_id``, ``offset`` and ``fewest_sequences``, which no packing of them all can go below.

    Needs a column ``length`` of 1 to ``limit``.
    """
    checkpoint_root(pieces.sparkSession)
    own = [f"`{c}`" for c in pieces.columns]
    pieces = pieces.select(F.struct(*own).alias("piece"), F.col("length").cast("long").alias("length"), F.monotonically_increasing_id().alias("row")).checkpoint()
    counts = np.zeros(limit + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # a row per length at most
        counts[length] = count
    fewest = fewest_bins(counts)

    opens = F.count_if(F.col("offset") == 0)  # one piece of each sequence
    result = _packed_groups(pieces, max(1, math.ceil(int(counts.sum()) / group_pieces)), 0, limit)
    sequences, kept = result.agg(opens).first()[0], []
    for exchange in range(1, exchanges + 1):
        if sequences <= fewest:
            break
        left = result.where(~F.col("stays"))
        n, before = left.agg(F.count("*"), opens).first()
        again = _packed_groups(left.select(*pieces.columns), max(1, math.ceil(n / group_pieces)), exchange, limit)
        saved = before - again.agg(opens).first()[0]
        if saved <= 0:
            break
        kept.append(result.where("stays"))
        result, sequences = again, sequences - saved
    placed = functools.reduce(DataFrame.unionAll, [*kept, result])
    return placed.select("piece.*", "sequence_id", "offset", F.lit(fewest).cast("long").alias("fewest_sequences"))


def pack_documents(docs: DataFrame, tokenizer_dir: str, key: str = "doc_id", text: str = "text", limit: int = SEQUENCE_LENGTH) -> DataFrame:
    """Every piece of every document with its place in a sequence of ``limit`` tokens."""
    return pack(tokenized_pieces(docs, tokenizer_dir, key, text, limit), limit)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed, with the vocabulary in the folder that TOKENIZER_DIR names."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])


def packing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])

"""Which tokens of two vocabularies stand for the same text, over a whole corpus.

Every text is encoded by a byte-level vocabulary (A) and by a piece vocabulary
(B).  An A token and a B token are linked where their bytes overlap.  How often
two ids are linked in the corpus tells which B id matches an A id best, for
example to carry embeddings over to a new tokenizer.

The links are kept as an inverted index of bitmaps:

1. Documents are numbered within blocks.  For each pair of ids, a block has a
   bitmap of the documents that link it, and further ones, the planes, which hold
   the bits of how many more links than one each document has.  Bitmaps are
   compressed: the gaps between set bits, in seven-bit groups.
2. Blocks cover different documents, so merging a pair's bitmaps adds up their set
   bits: those of the first give its documents, those of all, each by its plane's
   weight, its links.
3. The totals go back to the blocks' bitmaps, the postings, which give every
   document the sum over its links.

A common pair takes one row per block and plane, however many links it has, and
totals are combined before they are shuffled, so no pair is too much for a task.

* A text that is null or empty, or whose A or B tokens don't spell it, has no
  tokens: counts of 0 and empty groups.
* Special tokens' names inside texts are plain text.
* Repeated rows count each for itself.  An empty table gives an empty result.
* Further columns are ignored.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root, scratch_dir
from tillroll.llm.packing import SPLIT_PATTERN
from tillroll.sources.files import remove_own_dir

#: Characters of text aligned at a time.  A longer text stands alone.
CHUNK_SIZE = 1 << 20
#: A block ends with the stretch of texts that takes it to so many links.
BLOCK_LINKS = 1 << 22

#: Bits of a pair's number that hold the B id.
PIECE_BITS = 16

#: What is known of a document at once, and of the bitmaps of a block.
DOCUMENTS = "document bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
POSTINGS = "pair bigint, plane int, n_bits bigint, bitmap binary"


@dataclass(frozen=True)
class Vocabularies:
    """Encoders of both vocabularies and the bytes of their tokens."""

    encode_a: Callable[[str], np.ndarray]
    encode_b: Callable[[list[str]], list[list[int]]]
    bytes_a: list[bytes]
    bytes_b: list[bytes]

    @functools.cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array([len(token) for token in tokens]) for tokens in (self.bytes_a, self.bytes_b))


@functools.cache
def vocabularies(tokenizer_dir: str) -> Vocabularies:
    """The 50k byte-level vocabulary and the 32k piece vocabulary of a folder."""
    import tiktoken
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k_plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))

    def encode_a(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special=set(), disallowed_special=())
        except ValueError:  # very long runs of white space
            whole = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
            whole.encode_special_tokens = True
            return np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)

    def piece_bytes(i: int) -> bytes:
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()

    return Vocabularies(
        encode_a,
        lambda texts: pieces.encode(texts, num_threads=1),
        sorted(ranks, key=ranks.__getitem__),
        [piece_bytes(i) for i in range(pieces.get_piece_size())],
    )


@dataclass(frozen=True)
class Alignment:
    """The tokens of consecutive texts, their common cuts and their links."""

    #: Per text.
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    #: Per link.
    pairs: np.ndarray
    texts: np.ndarray


@functools.cache
def _spelled(n_ids: int) -> list[str]:
    """Every id in decimal with each of the characters that can follow it."""
    return [f"{i}{follows}" for i in range(n_ids) for follows in ",|;"]


def align(texts: list[str | None], known: Vocabularies) -> Alignment:
    """Both encodings of each text, matched byte by byte."""
    ids_a: list[np.ndarray] = []
    ids_b: list[list[int]] = []
    for text, b in zip(texts, known.encode_b([text or "" for text in texts])):
        a = known.encode_a(f" {text}") if text else np.zeros(0, np.uint32)
        whole = f" {text}".encode()
        if not text or any(b"".join(map(tokens.__getitem__, ids)) != whole for tokens, ids in ((known.bytes_a, a.tolist()), (known.bytes_b, b))):
            a, b = a[:0], []
        ids_a.append(a)
        ids_b.append(b)
    n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in (ids_a, ids_b))
    a = np.concatenate([np.zeros(0, np.int64), *ids_a]).astype(np.int64)
    b = np.fromiter((i for ids in ids_b for i in ids), np.int64, n_b.sum())
    ends_a, ends_b = (np.cumsum(lengths[ids]) for lengths, ids in zip(known.lengths, (a, b)))
    ends = np.union1d(ends_a, ends_b)
    # Between two neighbouring ends lies the overlap of one A and one B token.
    at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
    rows = np.repeat(np.arange(len(texts)), n_a)[at_a]
    cuts = (ends_a[at_a] == ends) & (ends_b[at_b] == ends)

    groups_a, groups_b = (np.searchsorted(ends[cuts], x) for x in (ends_a, ends_b))
    last_a, last_b = (np.append(x[1:] != x[:-1], True)[: len(x)] for x in (groups_a, groups_b))
    order = np.argsort(np.concatenate([2 * groups_a, 2 * groups_b + 1]), kind="stable")
    codes = np.concatenate([3 * a + last_a, 3 * b + 2 * last_b])[order].tolist()
    spelled = _spelled(max(map(len, (known.bytes_a, known.bytes_b))))
    stops = np.cumsum(n_a + n_b).tolist()
    groups = ["".join(map(spelled.__getitem__, codes[start:stop]))[:-1] for start, stop in zip([0, *stops], stops)]
    count = lambda which: np.bincount(which, minlength=len(texts))
    return Alignment(n_a, n_b, count(rows[cuts]), count(rows), groups, a[at_a] << PIECE_BITS | b[at_b], rows)


def compress(bits: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of several bitmaps, and where each begins and the last one ends.

    ``bits`` has the numbers of the set bits, rising within each bitmap, which begins at its entry in ``first``.
    """
    before = np.concatenate([[-1], bits[:-1]])[: len(bits)]
    before[first] = -1
    gaps = bits - before - 1
    sizes = 1 + sum((gaps >= 1 << 7 * k).astype(np.int64) for k in range(1, 5))
    stops = np.cumsum(sizes)
    data = np.zeros(sizes.sum(), np.uint8)
    for k in range(5):
        has = sizes > k
        data[(stops - sizes)[has] + k] = (gaps[has] >> 7 * k & 127) | np.where(sizes[has] > k + 1, 128, 0)
    return data, np.append((stops - sizes)[first], len(data))


def expand(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The set bits of several bitmaps and how many each has; the inverse of ``compress``."""
    ends = np.flatnonzero(data < 128)
    begins = np.concatenate([[0], ends[:-1] + 1])[: len(ends)]
    places = np.arange(len(data)) - np.repeat(begins, ends - begins + 1)
    gaps = np.add.reduceat((data & 127).astype(np.int64) << 7 * places, begins) if len(ends) else np.zeros(0, np.int64)
    first = np.searchsorted(ends, starts)
    sums = np.cumsum(gaps + 1)
    counts = np.diff(np.append(first, len(ends)))
    return sums - np.repeat(np.concatenate([[0], sums])[first], counts) - 1, counts


def postings(pairs: np.ndarray, documents: np.ndarray) -> pa.Table:
    """The bitmaps of every pair that a block's documents link; there is an entry per link.

    Plane 0 has the documents with the pair, plane k those whose number of
    further links has bit k - 1.
    """
    keys, times = np.unique(pairs << 32 | documents, return_counts=True)
    found: list[list[pa.Array]] = []
    for plane in range(1 + int(times.max(initial=1) - 1).bit_length()):
        has = keys[(times - 1 >> plane - 1 & 1).astype(bool)] if plane else keys
        pair = has >> 32
        first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[: len(pair)])
        data, offsets = compress(has & 0xFFFFFFFF, first)
        bitmaps = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        n_bits = np.diff(np.append(first, len(pair)))
        found.append([pa.array(pair[first]), pa.array(np.full(len(first), plane, np.int32)), pa.array(n_bits), bitmaps.cast(pa.binary())])
    return pa.table([pa.chunked_array(parts) for parts in zip(*found)], names=["pair", "plane", "n_bits", "bitmap"])


def _weight(plane: np.ndarray) -> np.ndarray:
    return np.left_shift(1, np.maximum(plane.astype(np.int64) - 1, 0))


def _indexed(tokenizer_dir: str, schema: pa.Schema, key: str, block_links: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns keys and texts into rows about documents and, block by block, rows about pairs."""

    def rows(table: pa.Table, block: int) -> Iterator[pa.RecordBatch]:
        n = table.num_rows
        columns = {"block": pa.array(np.full(n, block)), **dict(zip(table.column_names, table.columns))}
        yield from pa.table([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema).to_batches()

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabularies(tokenizer_dir)
        # Numbers of blocks differ between tasks.
        block, numbered = TaskContext.get().partitionId() << 32, 0
        links: list[tuple[np.ndarray, np.ndarray]] = []
        for keys, texts in _chunks(batches):
            found = align(texts, known)
            numbers = np.arange(numbered, numbered + len(texts))
            digests = [hashlib.sha256(groups.encode()).hexdigest() if groups else "" for groups in found.groups]
            columns = [keys, pa.array(numbers), *map(pa.array, (found.n_a, found.n_b, found.n_groups, found.n_links, digests))]
            yield from rows(pa.table(columns, names=[key, *(c.split()[0] for c in DOCUMENTS.split(", "))]), block)
            links.append((found.pairs, numbers[found.texts]))
            numbered += len(texts)
            if sum(len(pairs) for pairs, _ in links) >= block_links:
                yield from rows(postings(*map(np.concatenate, zip(*links))), block)
                block, numbered, links = block + 1, 0, []
        if links:
            yield from rows(postings(*map(np.concatenate, zip(*links))), block)

    return indexed


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """The keys and texts of about ``CHUNK_SIZE`` at a time."""
    for batch in batches:
        texts = batch.column(1).to_pylist()
        sizes = np.cumsum([len(text or "") for text in texts])
        edges = np.flatnonzero(np.diff(sizes // CHUNK_SIZE)) + 1
        for start, stop in zip([0, *edges.tolist()], [*edges.tolist(), len(texts)]):
            yield batch.column(0).slice(start, stop - start), texts[start:stop]


def _scores(table: pa.Table) -> pa.Table:
    """For each document of a block, the sums over its links by the bitmaps that have it."""
    data = table["bitmap"].combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
    documents, counts = expand(np.frombuffer(data.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets[:-1] - offsets[0])
    weights = _weight(table["plane"].to_numpy())
    order = np.argsort(documents, kind="stable")
    first = np.flatnonzero(np.diff(documents[order], prepend=-1))
    sums = [np.add.reduceat(np.repeat(weights * table[c].to_numpy(), counts)[order], first) for c in ("n_links", "is_best")]
    block = np.full(len(first), table["block"][0].as_py())
    return pa.table([block, documents[order][first], *sums], names=["block", "document", "count_sum", "n_best"])


def pair_counts(index: DataFrame) -> DataFrame:
    """For each pair of ids in the bitmaps: how many documents link it, how many links do, and whether no A id has more with the B id."""
    weight = F.expr("shiftleft(1L, greatest(plane - 1, 0))")
    counts = index.groupBy("pair").agg(F.sum(F.when(F.col("plane") == 0, F.col("n_bits"))).alias("n_documents"), F.sum(F.col("n_bits") * weight).alias("n_links"))
    id_b = F.col("pair").bitwiseAND((1 << PIECE_BITS) - 1)
    counts = counts.select("pair", F.shiftright("pair", PIECE_BITS).alias("id_a"), id_b.alias("id_b"), "n_documents", "n_links")
    # At most one row for each B id, so as many as the vocabulary has.
    best = F.broadcast(counts.groupBy("id_b").agg(F.max("n_links").alias("most")))
    return counts.join(best, "id_b").select("id_a", "id_b", "n_documents", "n_links", (F.col("n_links") == F.col("most")).alias("is_best"), "pair")


def index_links(docs: DataFrame, tokenizer_dir: str, folder: str, key: str = "doc_id", text: str = "text", block_links: int = BLOCK_LINKS) -> tuple[DataFrame, DataFrame]:
    """Writes the alignment of every text to ``folder``; returns its documents and the bitmaps of their links."""
    kind = docs.schema[key].dataType.simpleString()
    narrow = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    empty = docs.sparkSession.createDataFrame([], f"block bigint, key {kind}, {DOCUMENTS}, {POSTINGS}")
    narrow.mapInArrow(_indexed(tokenizer_dir, empty.toArrow().schema, "key", block_links), empty.schema).write.parquet(folder)
    written = docs.sparkSession.read.parquet(folder)
    names = lambda columns: [c.split()[0] for c in columns.split(", ")]
    documents = written.where("document IS NOT NULL").select("block", "key", *names(DOCUMENTS))
    return documents, written.where("pair IS NOT NULL").select("block", *names(POSTINGS))


def align_documents(docs: DataFrame, tokenizer_dir: str, key: str = "doc_id", text: str = "text", block_links: int = BLOCK_LINKS) -> DataFrame:
    """Per row: its numbers of tokens, groups and links, and how common its links are in the corpus.

    Groups are the shortest runs of A and B tokens that stand for the same
    bytes; ``groups_sha256`` is the digest of their ids.  ``count_sum`` adds up,
    over all links, the corpus's links of the same pair; ``n_best`` counts the links whose
    pair is the most common one of its B id.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    folder = scratch_dir(spark, "token-alignment")
    documents, index = index_links(docs, tokenizer_dir, folder, key, text, block_links)
    totals = pair_counts(index).select("pair", "n_links", F.col("is_best").cast("long").alias("is_best"))
    scored = index.join(totals, "pair").select("block", "plane", "bitmap", "n_links", "is_best")
    scores = scored.groupBy("block").applyInArrow(_scores, "block bigint, document bigint, count_sum bigint, n_best bigint")
    sums = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    columns = [F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", *sums, "groups_sha256"]
    result = documents.join(scores, ["block", "document"], "left").select(*columns).checkpoint()
    remove_own_dir(spark, folder)
    return result


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents under the vocabularies in the folder that TOKENIZER_DIR names."""
    return align_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])

"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles; two are linked when the sets'
Jaccard similarity reaches the threshold, and a group is whatever links
connect.  One document of each group is kept.

1. Texts with the same set are one class from here on, however many there are.
2. Every class follows several independent trees.  In each, it goes to the
   nodes of its two smallest tokens under the tree's hash; similar sets share
   a node with high probability.  Nodes that are still large branch again on
   further minwise tokens, and small ones compare all their members by
   sketches of their minwise hashes.  With the default four trees, a pair at
   the threshold is missed about once in 50,000 times.
3. What the sketches connect, with a wide margin, are candidate groups.
   Within each, the full sets decide, so every link is exact.

Pages of one template are alike without being duplicates.  They form large
groups, in which an index of their rarer shingles finds the true duplicates
without comparing all with all.  Groups too large for a task are compared in
pairs of blocks.

* A null or empty text has an empty set and is linked with nothing.
* A text with fewer words than a shingle has its whole sequence as one.
* Repeated rows are copies of each other.  A row without a key goes with its
  copies, else its component is null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.llm.components import connected_components
from tillroll.llm.words import mix, segments, shingles, text_blocks


@dataclass(frozen=True)
class JoinSettings:
    shingle_words: int = 5
    min_percent: int = 80
    trees: int = 4
    sketch_bytes: int = 128
    #: Least share of equal sketch bytes for a candidate: four deviations below the threshold.
    min_agreement: float = 0.64
    #: Share from which a member of a large node counts as a pivot's neighbour.
    near_agreement: float = 0.8
    #: Members of a node compared pair by pair; larger nodes branch again.
    small_node: int = 128
    #: Members of a node, and shingles of a candidate group, in one task; more go in blocks.
    node_block: int = 100_000
    group_block: int = 3_000_000


_TOP = np.uint64(2**64 - 1)


def _seed(number: int) -> np.uint64:
    return mix(np.array([number], np.uint64))[0]


def document_sets(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block of rows: the distinct shingle hashes, and the first of each row."""
    for start, stop, data, offsets in text_blocks(texts):
        hashes, rows = shingles(segments(data, offsets, lower=True), words)
        # Hashes are sorted within rows: by hash first, then stably by row.
        order = np.argsort(hashes)
        order = order[np.argsort(rows[order], kind="stable")]
        hashes, rows = hashes[order], rows[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        yield hashes[new], np.searchsorted(rows[new], np.arange(stop - start + 1))


def sketches(docs: DataFrame, key: str, text: str, settings: JoinSettings) -> DataFrame:
    """Per row: key, ``n_shingles``, the set's hash in two halves, its tree nodes and its sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for hashes, first in document_sets(batch.column(1), settings.shingle_words):
                sizes = np.diff(first)
                some = np.flatnonzero(sizes)
                begins = first[:-1][some]
                halves = np.zeros((2, len(sizes)), np.uint64)
                nodes = np.zeros((len(sizes), 2 * settings.trees), np.uint64)
                marks = np.zeros((len(sizes), settings.sketch_bytes), np.uint8)
                if len(some):
                    for k in range(2):
                        halves[k, some] = np.add.reduceat(mix(hashes ^ _seed(k + 1)), begins)
                    for k in range(settings.trees):
                        value = mix(hashes ^ _seed(k + 100))
                        least = np.minimum.reduceat(value, begins)
                        value[value == np.repeat(least, sizes[some])] = _TOP
                        second = np.minimum.reduceat(value, begins)
                        nodes[some, 2 * k] = mix(least + np.uint64(k))
                        nodes[some, 2 * k + 1] = np.where(second == _TOP, 0, mix(second + np.uint64(k)))
                    for k in range(settings.sketch_bytes):
                        least = np.minimum.reduceat((hashes ^ _seed(2 * k + 1000)) * (_seed(2 * k + 1001) | np.uint64(1)), begins)
                        marks[some, k] = mix(least) >> np.uint64(56)
                flat = pa.array(nodes.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(done, len(sizes)),
                        pa.array(sizes.astype(np.int64)),
                        *(pa.array(h.view(np.int64)) for h in halves),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * nodes.shape[1]), flat),
                        pa.array([m.tobytes() for m in marks], pa.binary()),
                    ],
                    names=["key", "n_shingles", "half1", "half2", "nodes", "sketch"],
                )
                done += len(sizes)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_shingles bigint, half1 bigint, half2 bigint, nodes array<bigint>, sketch binary"
    return docs.select(f"`{key}`", f"`{text}`").mapInArrow(sketch, schema)


def in_blocks(rows: DataFrame, group: str, weight: str, limit: int) -> DataFrame:
    """The rows with ``first`` and ``second``, which split groups heavier than ``limit`` into pairs of blocks.

    Any two members of a group meet in one pair of blocks.  Groups within the
    limit, usually all, are a single block.
    """
    large = rows.groupBy(group).agg(F.ceil(F.sum(weight) / limit).cast("int").alias("blocks")).where("blocks > 1").checkpoint()
    if large.isEmpty():
        return rows.withColumns({"first": F.lit(0), "second": F.lit(0)})
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = rows.join(large, group, "left").withColumn("own", F.pmod(F.xxhash64("key"), blocks).cast("int"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return paired.withColumns({"first": F.least("own", "other"), "second": F.greatest("own", "other")}).drop("own", "other", "blocks")


def _by_group(batches: Iterator[pa.RecordBatch], group: list[str]) -> Iterator[pa.Table]:
    """Tables of whole groups, from batches in which each group's rows are adjacent."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(g).to_numpy(zero_copy_only=False) for g in group]
        edges = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        same = bool(held) and all(held[-1].column(g)[-1] == batch.column(g)[0] for g in group)
        if held and not same:
            yield pa.Table.from_batches(held)
            held = []
        if len(edges):
            yield pa.Table.from_batches([*held, batch.slice(0, edges[-1])])
            held = [batch.slice(edges[-1])]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


class _Forest:
    """Union-find over positions; the root of a tree is its smallest position."""

    def __init__(self, n: int) -> None:
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, pairs: Iterator[tuple[int, int]]) -> None:
        for a, b in pairs:
            a, b = self.root(a), self.root(b)
            if a != b:
                self.parent[max(a, b)] = min(a, b)

    def roots(self) -> np.ndarray:
        return np.array([self.root(i) for i in range(len(self.parent))], np.int64)


def _spread(at: np.ndarray, marks: np.ndarray, forest: _Forest, agreement: float) -> None:
    """Connect members by a search that only looks at those not reached yet.

    Where most are alike, as pages of one template are, the first few reach all others.
    """
    while len(at):
        reached, at = [int(at[0])], at[1:]
        while reached and len(at):
            member = reached.pop()
            alike = (marks[at] == marks[member]).mean(1) >= agreement
            found = at[alike].tolist()
            forest.join((member, other) for other in found)
            reached += found
            at = at[~alike]


def _branch(at: np.ndarray, marks: np.ndarray, forest: _Forest, settings: JoinSettings, node: int, level: int = 0) -> None:
    """Connect the similar members of a node.

    Each node branches on tokens of its own choice, so what one separates the others still connect.
    """
    while len(at) > settings.small_node:
        # Members close to a pivot leave with it.  Whatever is similar to one of them is not
        # far from the pivot either (the distance is a metric) and has been connected to it.
        not_far = settings.near_agreement + settings.min_agreement - 1
        near = (marks[at] == marks[at[0]]).mean(1)
        forest.join((int(at[0]), int(b)) for b in at[near >= not_far])
        left = at[near < settings.near_agreement]
        if 10 * len(left) > 9 * len(at):
            # Hardly any: branch on three further minwise tokens, if they tell the members apart.
            children = []
            places = np.argsort(mix(np.arange(settings.sketch_bytes, dtype=np.uint64) ^ np.uint64(node % 2**64)))
            for place in places[3 * level : 3 * level + 3]:
                token = marks[left, place]
                order = np.argsort(token, kind="stable")
                children += np.split(left[order], np.flatnonzero(np.diff(token[order])) + 1)
            if 2 * max(map(len, children), default=len(left)) > len(left):
                # They share most tokens: one loose group, within which the full sets decide.
                _spread(at, marks, forest, not_far)
                return
            for child in children:
                _branch(child, marks, forest, settings, node, level + 1)
            return
        at = left
    for lag in range(1, len(at)):
        alike = (marks[at[lag:]] == marks[at[:-lag]]).mean(1) >= settings.min_agreement
        forest.join(zip(at[:-lag][alike].tolist(), at[lag:][alike].tolist()))


def candidate_links(classes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Links (node, root) between classes whose sketches agree in some tree node."""
    members = classes.select("key", "sketch", F.explode("nodes").alias("tree_node")).where("tree_node <> 0")
    members = in_blocks(members.withColumn("one", F.lit(1)), "tree_node", "one", settings.node_block).drop("one")
    group = ["tree_node", "first", "second"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_group(batches, group):
            columns = [table[g].to_numpy() for g in group]
            new = np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0), [True]])
            edges = np.flatnonzero(new)
            sizes = np.diff(edges)
            if sizes.max() < 2:
                continue
            marks = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, settings.sketch_bytes)
            forest = _Forest(len(marks))
            # Nodes of two, the most common kind, all at once.
            pairs = edges[:-1][sizes == 2]
            alike = pairs[(marks[pairs] == marks[pairs + 1]).mean(1) >= settings.min_agreement]
            forest.join(zip(alike.tolist(), (alike + 1).tolist()))
            for k in np.flatnonzero(sizes > 2):
                _branch(np.arange(edges[k], edges[k + 1]), marks, forest, settings, int(columns[0][edges[k]]))
            roots = forest.roots()
            linked = np.flatnonzero(roots != np.arange(len(roots)))
            keys = table["key"].combine_chunks()
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(linked)), keys.take(pa.array(roots[linked]))], names=["node", "root"])

    kind = classes.schema["key"].dataType.simpleString()
    placed = members.repartition(*group).sortWithinPartitions(*group, "key")
    return placed.select(*group, "key", "sketch").mapInArrow(compare, f"node {kind}, root {kind}")


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[k]`` up to ``starts[k] + lengths[k]``, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class _SetIndex:
    """Finds the sets that reach ``min_percent`` similarity with a given one, without looking at most others.

    Tokens that many sets hold, such as a page template's, are only counted.
    Where these alone can't reach the threshold, two similar sets must share a
    rarer token, so an index of the rarer ones leads to all partners.
    """

    def __init__(self, hashes: np.ndarray, first: np.ndarray, min_percent: int, common_sets: int) -> None:
        _, self.ids, self.often = np.unique(hashes, return_inverse=True, return_counts=True)
        self.first, self.sizes, self.percent = first, np.diff(first), min_percent
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.holders = rows[np.argsort(self.ids, kind="stable")]
        self.begins = np.cumsum(self.often) - self.often
        self.rare = (self.often > 1) & (self.often <= common_sets)
        self.common = np.bincount(rows, self.often[self.ids] > common_sets, len(self.sizes)).astype(np.int64)
        self.present = np.zeros(len(self.often), bool)
        self.unseen, self.left = np.ones(len(self.sizes), bool), len(self.sizes)
        # Sets in falling order of how large a partner their common tokens alone could match.
        reach = (100 + min_percent) * self.common - min_percent * self.sizes
        self.by_reach = np.argsort(-reach, kind="stable")
        self.reach = reach[self.by_reach]

    def _enough(self, i: int, others: np.ndarray, shared: np.ndarray) -> np.ndarray:
        return (100 + self.percent) * shared >= self.percent * (self.sizes[i] + self.sizes[others])

    def take_partners(self, i: int) -> np.ndarray:
        """The similar sets not taken before."""
        own = self.ids[self.first[i] : self.first[i + 1]]
        rare = own[self.rare[own]]
        holders = self.holders[_ranges(self.begins[rare], self.often[rare])]
        others, shared = np.unique(holders[self.unseen[holders]], return_counts=True)
        others = others[self._enough(i, others, shared + np.minimum(self.common[i], self.common[others]))]
        alike = self.by_reach[: np.searchsorted(-self.reach, -self.percent * self.sizes[i], "right")]
        alike = alike[self.unseen[alike]]
        others = np.union1d(others, alike[self._enough(i, alike, np.minimum(self.common[i], self.common[alike]))])
        self.present[own] = True
        sums = np.concatenate([[0], np.cumsum(self.present[self.ids[_ranges(self.first[others], self.sizes[others])]])])
        self.present[own] = False
        ends = np.cumsum(self.sizes[others])
        shared = sums[ends] - sums[ends - self.sizes[others]]
        found = others[self._enough(i, others, shared) & (shared > 0)]
        self.take(found)
        return found

    def take(self, sets: np.ndarray) -> None:
        self.unseen[sets] = False
        self.left -= len(sets)
        if 2 * self.left < len(self.by_reach):
            still = self.unseen[self.by_reach]
            self.by_reach, self.reach = self.by_reach[still], self.reach[still]


def exact_groups(hashes: np.ndarray, first: np.ndarray, min_percent: int, common_sets: int = 64) -> np.ndarray:
    """The smallest position that each set is connected with, by links on full sets.

    Tokens in more than ``common_sets`` sets are left out of the index; this changes the time, not the result.
    """
    index = _SetIndex(hashes, first, min_percent, common_sets)
    label = np.arange(len(first) - 1)
    for start in range(len(label)):
        if not index.unseen[start]:
            continue
        index.take(np.array([start]))
        reached = [start]
        while reached:
            found = index.take_partners(reached.pop())
            label[found] = start
            reached += found.tolist()
    return label


def exact_links(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Links (node, root) that connect the near duplicates within each candidate ``group`` of key, text and n_shingles."""
    placed = in_blocks(texts, "group", "n_shingles", settings.group_block)
    group = ["group", "first", "second"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_group(batches, group):
            sets = list(document_sets(table["text"], settings.shingle_words))
            hashes = np.concatenate([h for h, _ in sets])
            first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f) for _, f in sets]))])
            columns = [table[g].to_numpy() for g in group]
            edges = np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0), [True]]))
            label = np.arange(table.num_rows)
            for a, b in zip(edges[:-1], edges[1:]):
                label[a:b] = a + exact_groups(hashes[first[a] : first[b]], first[a : b + 1] - first[a], settings.min_percent)
            linked = np.flatnonzero(label != np.arange(len(label)))
            keys = table["key"].combine_chunks()
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(linked)), keys.take(pa.array(label[linked]))], names=["node", "root"])

    kind = texts.schema["key"].dataType.simpleString()
    ordered = placed.repartition(*group).sortWithinPartitions(*group, "key")
    return ordered.select(*group, "key", "text").mapInArrow(compare, f"node {kind}, root {kind}")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Per row: key, ``n_shingles``, ``component_id`` (the smallest key it is connected with) and ``kept``."""
    checkpoint_root(docs.sparkSession)
    rows = sketches(docs, key, text, settings).checkpoint()
    # Empty sets stay alone: their own key takes the place of the set.
    alone = F.when(F.col("n_shingles") == 0, F.xxhash64("key"))
    rows = rows.withColumns({"half1": F.coalesce(alone, "half1"), "half2": F.coalesce(alone, "half2")})
    same_set = ["n_shingles", "half1", "half2"]
    classes = rows.groupBy(*same_set).agg(F.min("key").alias("key"))
    chosen = rows.where("n_shingles > 0").join(classes, [*same_set, "key"]).dropDuplicates([*same_set, "key"])
    groups = connected_components(candidate_links(chosen, settings))
    members = groups.select(F.col("node").alias("key"), F.col("root").alias("group")).union(groups.select("root", "root").distinct())
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(members, "key")
    sized = texts.withColumn("n_shingles", F.greatest(F.octet_length("text") / 5, F.lit(1)).cast("long"))
    links = connected_components(exact_links(sized, settings))
    component = classes.join(links.withColumnRenamed("node", "key"), "key", "left").select(
        *same_set, F.coalesce("root", "key").alias("component_id")
    )
    return rows.select("key", *same_set).join(component, same_set, "left").select(
        F.col("key").alias(key), "n_shingles", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept")
    )


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, over shingles of four words."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), settings=JoinSettings(shingle_words=4))


def numbered_rows(docs: DataFrame) -> DataFrame:
    """The columns as ``column_0`` and so on, and a unique number ``row``, checkpointed so that it stays the same."""
    checkpoint_root(docs.sparkSession)
    columns = [F.col(f"`{c}`").alias(f"column_{i}") for i, c in enumerate(docs.columns)]
    return docs.select(*columns, F.monotonically_increasing_id().alias("row")).checkpoint()


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each near-duplicate group, whatever the rows' ``doc_id``."""
    rows = numbered_rows(docs)
    dropped = near_duplicate_groups(rows, "row", f"column_{docs.columns.index('text')}").where(~F.col("kept")).select("row")
    return rows.join(dropped, "row", "left_anti").select(*(F.col(f"column_{i}").alias(c) for i, c in enumerate(docs.columns)))

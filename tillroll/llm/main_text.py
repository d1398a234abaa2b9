"""The main text of web pages, found by a recurrent network over their blocks.

A page is a sequence of text blocks.  Each block is a vector: the mean of learned
vectors of the tags and names around it, the mean of those of its hashed words, and a
few numbers such as the share of its text in links.  A long short-term memory
reads the sequence from both ends, so every block is judged with the whole page in
view, and the blocks judged to be main text are joined.

Training needs pages whose main text is known.  ``training_pages`` composes them
in many layouts from the words of the pages at hand, and some of those pages are
added that mark their article themselves.  The sample has a fixed size, so one task can
learn from it; the weights, a few hundred kilobytes, go to all executors.

* A null or empty page, and one without main text, has an empty text.
* A page of any length is judged as a whole.
* Repeated rows get the same text.  An empty table gives an empty result.
* Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.html_blocks import Block, blocks
from tillroll.llm.training_pages import labelled_pages
from tillroll.llm.words import segments, text_blocks

#: Tags, names and words share learned vectors by the last or first bits of their hashes.
PATH_BITS, WORD_BITS = 11, 12


@dataclass(frozen=True)
class LabellerSettings:
    path_size: int = 16
    word_size: int = 8
    hidden: int = 24
    #: So many pages of the table, none longer than this, give words and examples.
    sample_pages: int = 600
    sample_page_chars: int = 100_000
    #: So many composed pages are learned from besides, this many times over.
    composed_pages: int = 4500
    epochs: int = 2
    batch_pages: int = 16
    rate: float = 0.01
    seed: int = 1


Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class PageFeatures:
    """The blocks of several pages: their hashed features, and where those of each block begin."""

    path: np.ndarray
    path_starts: np.ndarray
    words: np.ndarray
    word_starts: np.ndarray
    numbers: np.ndarray
    #: Blocks per page.
    lengths: np.ndarray


def page_features(pages: list[list[Block]]) -> PageFeatures:
    """At least one page must have a block."""
    flat = [block for page in pages for block in page]
    path = np.fromiter((f for block in flat for f in block.path), np.int64) & ((1 << PATH_BITS) - 1)
    path_sizes = np.array([len(block.path) for block in flat])
    words, word_sizes = [], []
    for _, _, data, offsets in text_blocks(pa.array([block.text for block in flat])):
        found = segments(data, offsets, lower=True)
        words.append((found.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64))
        word_sizes.append(np.diff(found.first))
    sizes = np.concatenate(word_sizes)
    ends = np.array([block.text[-1] in ".!?…:;\"'”»" for block in flat])
    numbers = np.stack([np.log1p(sizes) / 4, [block.linked for block in flat], ends, sizes < 4], axis=1).astype(np.float32)
    starts = lambda n: np.cumsum(n) - n
    return PageFeatures(path, starts(path_sizes), np.concatenate(words), starts(sizes), numbers, np.array([len(page) for page in pages]))


def new_weights(settings: LabellerSettings) -> Weights:
    draw = np.random.default_rng(settings.seed)
    size, hidden = settings.path_size + settings.word_size + 4, settings.hidden
    normal = lambda *shape, scale: (draw.standard_normal(shape) * scale).astype(np.float32)
    bias = np.zeros((2, 1, 4 * hidden), np.float32)
    bias[:, :, hidden : 2 * hidden] = 1  # remember at first
    return {
        "path": normal(1 << PATH_BITS, settings.path_size, scale=0.3),
        "word": normal(1 << WORD_BITS, settings.word_size, scale=0.1),
        "input": normal(2, size, 4 * hidden, scale=size**-0.5),
        "state": normal(2, hidden, 4 * hidden, scale=hidden**-0.5),
        "bias": bias,
        "out": normal(2 * hidden, scale=hidden**-0.5),
        "out_bias": np.zeros(1, np.float32),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Pass:
    """One reading of several pages from both ends, and its way back for learning."""

    def __init__(self, weights: Weights, features: PageFeatures) -> None:
        self.weights, self.features = weights, features
        lengths, hidden = features.lengths, weights["state"].shape[1]
        mean = lambda table, ids, starts: np.add.reduceat(weights[table][ids], starts) / np.diff(np.append(starts, len(ids)))[:, None]
        self.vectors = np.concatenate(
            [mean("path", features.path, features.path_starts), mean("word", features.words, features.word_starts), features.numbers], axis=1
        ).astype(np.float32)
        # Where each block stands: its page and its steps from the front and from the back.
        self.page = np.repeat(np.arange(len(lengths)), lengths)
        front = np.arange(len(self.page)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.steps = (front, lengths[self.page] - 1 - front)
        shape = (2, lengths.max(), len(lengths))
        self.inputs = np.zeros((*shape, self.vectors.shape[1]), np.float32)
        for way, step in enumerate(self.steps):
            self.inputs[way, step, self.page] = self.vectors
        gates = self.inputs @ weights["input"][:, None] + weights["bias"][:, None]
        self.states, self.cells = np.zeros((2, 2, shape[1] + 1, shape[2], hidden), np.float32)
        for t in range(shape[1]):
            z = gates[:, t]
            z += self.states[:, t] @ weights["state"]
            z[..., : 3 * hidden] = _sigmoid(z[..., : 3 * hidden])
            z[..., 3 * hidden :] = np.tanh(z[..., 3 * hidden :])
            take, keep, show, new = np.split(z, 4, axis=-1)
            self.cells[:, t + 1] = keep * self.cells[:, t] + take * new
            self.states[:, t + 1] = show * np.tanh(self.cells[:, t + 1])
        self.gates = gates
        self.seen = np.concatenate([self.states[way, step + 1, self.page] for way, step in enumerate(self.steps)], axis=1)
        #: Each block's chance of being main text.
        self.chances = _sigmoid(self.seen @ weights["out"] + weights["out_bias"])

    def slopes(self, labels: np.ndarray) -> Weights:
        """The gradient of the mean log loss."""
        weights, hidden = self.weights, self.weights["state"].shape[1]
        off = ((self.chances - labels) / len(labels)).astype(np.float32)
        states = np.zeros_like(self.states)
        for way, step in enumerate(self.steps):
            states[way, step + 1, self.page] = off[:, None] * weights["out"][way * hidden : (way + 1) * hidden]
        gates = np.zeros_like(self.gates)
        state, cell = np.zeros((2, *states[:, 0].shape), np.float32)
        for t in reversed(range(self.gates.shape[1])):
            take, keep, show, new = np.split(self.gates[:, t], 4, axis=-1)
            state = state + states[:, t + 1]
            tanh = np.tanh(self.cells[:, t + 1])
            cell = cell + state * show * (1 - tanh**2)
            gates[:, t] = np.concatenate(
                [cell * new * take * (1 - take), cell * self.cells[:, t] * keep * (1 - keep), state * tanh * show * (1 - show), cell * take * (1 - new**2)],
                axis=-1,
            )
            cell = cell * keep
            state = gates[:, t] @ weights["state"].transpose(0, 2, 1)
        inputs = gates @ weights["input"].transpose(0, 2, 1)[:, None]
        vectors = sum(inputs[way, step, self.page] for way, step in enumerate(self.steps))
        flat = lambda x: x.reshape(2, -1, x.shape[-1])
        found = {
            "input": flat(self.inputs).transpose(0, 2, 1) @ flat(gates),
            "state": flat(self.states[:, :-1]).transpose(0, 2, 1) @ flat(gates),
            "bias": gates.sum((1, 2))[:, None],
            "out": off @ self.seen,
            "out_bias": off.sum(keepdims=True),
        }
        at, f = 0, self.features
        for table, ids, starts in (("path", f.path, f.path_starts), ("word", f.words, f.word_starts)):
            size, n = weights[table].shape[1], np.diff(np.append(starts, len(ids)))
            found[table] = np.zeros_like(weights[table])
            np.add.at(found[table], ids, np.repeat(vectors[:, at : at + size] / n[:, None], n, axis=0))
            at += size
        return found


def learn(pages: list[tuple[list[Block], np.ndarray]], settings: LabellerSettings = LabellerSettings()) -> Weights:
    """Weights fitted to pages with a 0 or 1 per block, by Adam's method."""
    draw = np.random.default_rng(settings.seed)
    weights = new_weights(settings)
    means, squares = ({name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2))
    # Pages of about the same length are read together.
    pages = sorted((page for page in pages if page[0]), key=lambda page: len(page[0]))
    batches = []
    for i in range(0, len(pages), settings.batch_pages):
        found, labels = zip(*pages[i : i + settings.batch_pages])
        batches.append((page_features(list(found)), np.concatenate(labels)))
    step, steps = 0, settings.epochs * len(batches)
    for _ in range(settings.epochs):
        for i in draw.permutation(len(batches)):
            features, labels = batches[i]
            step += 1
            rate = settings.rate * min(1, 1.5 * (1 - step / (steps + 1))) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for name, slope in Pass(weights, features).slopes(labels).items():
                means[name] += 0.1 * (slope - means[name])
                squares[name] += 0.001 * (slope**2 - squares[name])
                weights[name] -= (rate * means[name] / (np.sqrt(squares[name]) + 1e-8)).astype(np.float32)
    return weights


#: Blocks, with the padding of shorter pages, that are read together.
READ_BLOCKS = 1 << 14


def main_blocks(pages: list[list[Block]], weights: Weights) -> list[list[str]]:
    """The texts of each page's blocks that are main text."""
    found: list[list[str]] = [[] for _ in pages]
    order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
    while order:
        together = [order.pop()]  # the longest one left tells how many fit
        n = max(1, READ_BLOCKS // len(pages[together[0]]))
        together += [order.pop() for _ in range(min(n - 1, len(order)))]
        chances = Pass(weights, page_features([pages[i] for i in together])).chances.tolist()
        at = 0
        for i in together:
            found[i] = [block.text for block, chance in zip(pages[i], chances[at:]) if chance > 0.5]
            at += len(pages[i])
    return found


def train(pages: DataFrame, html: str = "html", settings: LabellerSettings = LabellerSettings()) -> Weights:
    """Weights for pages like these, learned by one task from a sample of fixed size."""
    short = pages.select(F.col(f"`{html}`").alias("html")).where(F.length("html") <= settings.sample_page_chars)
    sample = short.orderBy(F.xxhash64("html"), "html").limit(settings.sample_pages)
    # The null page lets the task run even if there is no other.
    sample = sample.unionAll(pages.sparkSession.range(1).select(F.lit(None).cast("string")))

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [page for batch in batches for page in batch.column(0).to_pylist()]
        weights = learn(labelled_pages(found, settings.composed_pages, settings.seed), settings)
        yield pa.RecordBatch.from_pydict({"name": list(weights), "data": [w.astype("<f4").tobytes() for w in weights.values()]})

    # Sorted, so that a repeated task learns the same.
    table = sample.coalesce(1).sortWithinPartitions("html").mapInArrow(learned, "name string, data binary").toArrow()
    shapes = {name: w.shape for name, w in new_weights(settings).items()}
    return {row["name"]: np.frombuffer(row["data"], "<f4").reshape(shapes[row["name"]]) for row in table.to_pylist()}


def extract_main_text(pages: DataFrame, weights: Weights, html: str = "html", text: str = "text") -> DataFrame:
    """The rows' columns with ``text``: the blocks of main text, in page order, with an empty line between them."""
    shared = pages.sparkSession.sparkContext.broadcast(weights)
    others = [c for c in pages.columns if c not in (html, text)]
    quoted = [f"`{c}`" for c in others]

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = main_blocks([blocks(page) for page in batch.column(0).to_pylist()], shared.value)
            texts = pa.array(["\n\n".join(parts) for parts in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], names=[*others, text])

    schema = pages.select(*quoted).schema.add(text, "string")
    return pages.select(f"`{html}`", *quoted).mapInArrow(extracted, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, by a network trained on a sample of them."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, train(pages)).withColumn("n_chars", F.char_length("text").cast("long"))

"""Toxicity scores from a sparse linear model over hashed n-grams.

The features of a text are the hashes of its words, word beginnings, word
pairs and skip-grams (pairs with one word between them).  FTRL-proximal
logistic regression learns their weights: each coordinate has a learning rate
of its own, and the L1 penalty leaves all but the telling ones at zero, so
the model is small enough to send to every executor.

Learning is one streaming pass of a single task, for which a fixed number of
texts is enough: about ``sample_size`` of the labelled ones are drawn by a
hash of their key, the same ones in every run.  Scoring is one pass over all
texts without a shuffle.

* A null or empty text has no features and gets the score of the bias alone.
* Rows without a label aren't learned from.  If only one class or none has
  labels, all scores lean to it, or are 0.5.
* Repeated rows are scored alike; further columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import mix, segments, text_blocks

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


@dataclass(frozen=True)
class FtrlSettings:
    bits: int = 20
    prefix_bytes: tuple[int, ...] = (4, 6)
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    #: At most about so many labelled texts are learned from.
    sample_size: int = 24_000


@dataclass(frozen=True)
class ToxicityModel:
    """The coordinates with a weight, and the bias."""

    coordinates: np.ndarray
    weights: np.ndarray
    bias: float
    settings: FtrlSettings


def text_features(texts: pa.Array, settings: FtrlSettings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block of rows: the first feature of each row, and the distinct hashed features."""
    shift = np.uint64(64 - settings.bits)
    for start, stop, data, offsets in text_blocks(texts):
        words = segments(data, offsets, _SEPARATORS, lower=True)
        rows = words.row_of()
        keys, owners = [words.hashes], [rows]
        for size in settings.prefix_bytes:
            keys.append(mix(words.prefixes(size) + np.uint64(size)))
            owners.append(rows)
        for gap in (1, 2):
            inside = np.flatnonzero(rows[:-gap] == rows[gap:])
            keys.append(mix(words.hashes[inside] * np.uint64(2 * gap + 1) + words.hashes[inside + gap]))
            owners.append(rows[inside])
        flat = (np.concatenate(owners).astype(np.uint64) << np.uint64(settings.bits)) | (np.concatenate(keys) >> shift)
        flat.sort()
        flat = flat[np.concatenate([[True], flat[1:] != flat[:-1]])[: len(flat)]]
        first = np.searchsorted(flat, np.arange(stop - start + 1, dtype=np.uint64) << np.uint64(settings.bits))
        yield first, (flat & np.uint64((1 << settings.bits) - 1)).astype(np.int64)


class FtrlLearner:
    """FTRL-proximal updates, one text at a time; the last coordinate is the bias."""

    def __init__(self, settings: FtrlSettings) -> None:
        self.settings = settings
        self.z = np.zeros((1 << settings.bits) + 1)
        self.n = np.zeros((1 << settings.bits) + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        s, z = self.settings, self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - s.l1, 0)
        return -shrunk / ((s.beta + np.sqrt(self.n[at])) / s.alpha + s.l2)

    def learn(self, features: np.ndarray, label: int) -> None:
        at = np.append(features, len(self.z) - 1)
        w = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / self.settings.alpha * w
        self.n[at] = n + slope * slope


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", settings: FtrlSettings = FtrlSettings()) -> ToxicityModel:
    """A model of the rows whose ``label`` is 0 or 1."""
    labelled = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    share = min(1.0, settings.sample_size / max(1, labelled.count()))
    draw = F.xxhash64("key", F.lit("sample"))
    # Hashes are spread evenly over all 64-bit integers.
    sample = labelled.where(draw <= int(min(share * 2.0**64 - 2.0**63, 2**63 - 1)))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = FtrlLearner(settings)
        for batch in batches:
            labels = batch.column("label").to_pylist()
            done = 0
            for first, features in text_features(batch.column("text"), settings):
                for i in range(len(first) - 1):
                    learner.learn(features[first[i] : first[i + 1]], labels[done + i])
                done += len(first) - 1
        w = learner.weights(slice(None))
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(w[at])], names=["at", "weight"])

    # The updates depend on the order, so a repeated task must see the same one.
    stream = sample.withColumn("draw", draw).repartition(1).sortWithinPartitions("draw", "key", "label", "text")
    learned = stream.select("text", "label").mapInArrow(learn, "at bigint, weight double").toArrow()
    at, weight = learned["at"].to_numpy(), learned["weight"].to_numpy()
    is_bias = at == 1 << settings.bits
    return ToxicityModel(at[~is_bias], weight[~is_bias], float(weight[is_bias].sum()), settings)


def score(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of every row and its ``score``, the probability of being toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        table = np.zeros(1 << model.settings.bits)
        table[model.coordinates] = model.weights
        for batch in batches:
            sums = [np.zeros(0)]
            for first, features in text_features(batch.column(1), model.settings):
                total = np.concatenate([[0.0], np.cumsum(table[features])])
                sums.append(total[first[1:]] - total[first[:-1]])
            chance = 1 / (1 + np.exp(-np.clip(np.concatenate(sums) + model.bias, -35, 35)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance)], names=[key, "score"])

    return docs.select(f"`{key}`", f"`{text}`").mapInArrow(scored, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")


def is_held_out(key: Column) -> Column:
    """A third of the documents, by key, which no model learns from."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Every document's score by a model of the labelled documents that aren't held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic").where(~is_held_out(F.col("doc_id")))
    scores = score(docs, train(docs.join(labels, "doc_id")))
    return scores.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )

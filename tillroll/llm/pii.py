"""Personal data in texts, found by weak supervision.

Some forms are certain: a complete e-mail address, an IP address, a card
number with a valid check digit, an international phone number.  These base
spans always count.  Looser candidates, such as an address written with
``(at)`` or a phone number without its country code, need more evidence.

Four labelers vote on every candidate: its exact form (a regular
expression), a gazetteer (domain endings, card issuers, ...), the words
before it, and its edges.  No one has labelled the texts, so expectation-
maximisation estimates how reliable each labeler is from how they agree.
The resulting probabilities train a logistic classifier on features of the
span, and its verdict is final.

Votes and features take few distinct values, so the training data is a small
table of counts over all documents, however many there are.  Texts are read
twice, once to count and once to mark, and are never shuffled.

* A null or empty text has no spans; masking leaves it as it is.
* Positions are code points, ends exclusive.  Repeated rows are marked alike.
* ``find_spans`` keeps all other columns; one named like a result is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.columns import with_new_texts

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is never entered in the middle: what matches there also matches from its start.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT = re.compile(r"[0-9]")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = re.compile(r" ?[(\[] ?at ?[)\]] ?", re.IGNORECASE)
_SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:(?:\.| ?[(\[] ?dot ?[)\]] ?)[A-Za-z0-9-]+)+", re.IGNORECASE)
_LOCAL_PHONE = re.compile(r"(?<![0-9.])\(?0?[0-9]{2,4}\)?[ /-][0-9]{3,4}(?:[ -][0-9]{2,4}){1,3}(?![0-9.])")

#: Words shortly before a candidate that speak for or against it.
_FOR = re.compile(r"e-?mail|mail|contact|write|phone|tel|call|mobile|fax|card|visa|iban|account|address|\bip\b|host|server", re.IGNORECASE)
_AGAINST = re.compile(r"version|release|isbn|issn|order|invoice|article|section|page|chapter|build|§|№", re.IGNORECASE)
#: Endings of many e-mail domains.
_ENDINGS = frozenset("com org net edu gov int info biz io co de fr es it nl uk eu ch at be pl se no dk fi pt ie us ca au jp cn in br ru".split())
#: Special-use IPv4 blocks by first number: this network, loopback, multicast and reserved.
_SPECIAL_IP = frozenset([0, 127, *range(224, 256)])

SPAN = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.LongType()),
            T.StructField("end", T.LongType()),
            T.StructField("base", T.BooleanType()),
        ]
    )
)


class Candidate(NamedTuple):
    """``votes``: form, gazetteer, context and edges; 1 for, 0 against, -1 silent."""

    kind: int
    start: int
    end: int
    base: bool
    votes: tuple[int, int, int, int]


def luhn_valid(digits: str) -> bool:
    """Whether the last digit is the right check digit.

    >>> luhn_valid("4539578763621486")
    True
    """
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _addresses(text: str, at_signs: Iterator[tuple[int, int]], domain: re.Pattern) -> Iterator[tuple[int, int]]:
    """Around each at sign, the longest local part that no earlier address has used, and its domain."""
    used = 0
    for at, after in at_signs:
        start = at
        while start > used and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (found := domain.match(text, after)):
            used = found.end()
            yield start, used


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of the certain forms, by kind, then place."""
    spans: list[tuple[int, int, int]] = []
    if "@" in text:
        spans += ((0, *x) for x in _addresses(text, ((m.start(), m.end()) for m in re.finditer("@", text)), _DOMAIN))
    if not _DIGIT.search(text):
        return spans
    spans += ((1, *m.span()) for m in _IP.finditer(text) if all(len(part := x.lstrip("0")) <= 3 and int(part or 0) <= 255 for x in m[0].split(".")))
    spans += ((2, *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn_valid(d))
    if "+" in text:
        spans += ((3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15)
    return spans


def _gazetteer(kind: int, span: str) -> int:
    if kind == 0:
        return int(re.split(r"[^A-Za-z0-9]+", span.rstrip("-)]"))[-1].lower() in _ENDINGS)
    if kind == 1:
        return int(int(span.split(".")[0].lstrip("0") or 0) not in _SPECIAL_IP)
    if kind == 2:
        return int(span[0] in "3456")  # the large card issuers
    return -1


def candidates(text: str) -> list[Candidate]:
    """The base spans and the looser forms that don't touch them, each with its votes."""
    base = base_spans(text)
    loose: list[tuple[int, int, int]] = []
    if "(" in text or "[" in text:
        loose += ((0, *x) for x in _addresses(text, ((m.start(), m.end()) for m in _AT.finditer(text)), _SPELLED_DOMAIN))
    if _DIGIT.search(text):
        loose += ((3, *m.span()) for m in _LOCAL_PHONE.finditer(text) if 7 <= len(_digits(m[0])) <= 12)
    taken = sorted((s, e) for _, s, e in base)
    starts = np.array([s for s, _ in taken])
    found = []
    for certain, (kind, start, end) in [*((True, x) for x in base), *((False, x) for x in loose)]:
        if not certain and taken and (k := int(np.searchsorted(starts, end))) and max(e for _, e in taken[max(0, k - 4) : k]) > start:
            continue
        before = text[max(0, start - 30) : start]
        context = 0 if _AGAINST.search(before) else 1 if _FOR.search(before) else -1
        edges = int(not (text[start - 1 : start].isalnum() if start else False) and not text[end : end + 1].isalnum())
        found.append(Candidate(kind, start, end, certain, (int(certain), _gazetteer(kind, text[start:end]), context, edges)))
    return found


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each pattern of votes is a true span, by expectation-maximisation.

    Each labeler says 1 with one probability for true spans and with another
    for false ones; silence says nothing.  Majority vote is the start.
    """
    said = votes >= 0
    truth = np.clip((votes == 1).sum(1) / np.maximum(said.sum(1), 1), 0.1, 0.9)
    for _ in range(rounds):
        yes, no = counts * truth, counts * (1 - truth)
        share = (yes.sum() + 1) / (counts.sum() + 2)
        # One made-up vote each way, the right one more likely, keeps labelers from swapping sides.
        hit = ((yes[:, None] * (votes == 1)).sum(0) + 1.6) / ((yes[:, None] * said).sum(0) + 2)
        slip = ((no[:, None] * (votes == 1)).sum(0) + 0.4) / ((no[:, None] * said).sum(0) + 2)
        odds = np.log(share / (1 - share)) + np.where(
            said, np.where(votes == 1, np.log(hit / slip), np.log((1 - hit) / (1 - slip))), 0
        ).sum(1)
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth


def _features(kind: np.ndarray, votes: np.ndarray) -> np.ndarray:
    """A constant, the kind, and what each labeler looked at: for and against."""
    return np.hstack([np.ones((len(kind), 1)), kind[:, None] == np.arange(len(KINDS)), votes == 1, votes == 0]).astype(float)


@dataclass(frozen=True)
class SpanClassifier:
    weights: np.ndarray

    def accepts(self, found: Candidate) -> bool:
        x = _features(np.array([found.kind]), np.array([found.votes]))
        return found.base or float((x @ self.weights)[0]) > 0


def fit_classifier(kind: np.ndarray, votes: np.ndarray, counts: np.ndarray, steps: int = 25) -> SpanClassifier:
    """Logistic regression on the estimated probabilities, by Newton's method with a small ridge."""
    x = _features(kind, votes)
    weights = np.zeros(x.shape[1])
    if len(counts):
        truth, scale = reliabilities(votes, counts), counts / counts.sum()
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (scale * (p - truth)) + 1e-3 * weights
            curve = (x * (scale * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights))
            weights = weights - np.linalg.solve(curve, slope)
    return SpanClassifier(weights)


def train(docs: DataFrame, text: str = "text") -> SpanClassifier:
    """A classifier from the votes on every candidate of every text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, int] = {}
        for batch in batches:
            for value in batch.column(0):
                for c in candidates(value.as_py() or ""):
                    counts[c.kind, *c.votes] = counts.get((c.kind, *c.votes), 0) + 1
        if counts:
            columns = [pa.array(x, pa.int32()) for x in zip(*counts)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts.values(), pa.int64())], names=[*names, "n"])

    names = ["kind", "form", "gazetteer", "context", "edges"]
    votes = docs.select(f"`{text}`").mapInArrow(count, ", ".join(f"{c} int" for c in names) + ", n bigint")
    table = votes.groupBy(*names).agg(F.sum("n").alias("n")).orderBy(*names).toPandas().to_numpy(np.int64)
    return fit_classifier(table[:, 0], table[:, 1:5], table[:, 5])


def masked(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """The text with each span replaced by its kind, as in ``[EMAIL]``; overlapping ones count once."""
    pieces, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: s[1]):
        if start >= done:
            pieces += text[done:start], f"[{KINDS[kind].upper()}]"
        done = max(done, end)
    return "".join([*pieces, text[done:]])


def find_spans(docs: DataFrame, classifier: SpanClassifier, text: str = "text") -> DataFrame:
    """The rows with ``spans``, ordered by kind and place, and ``masked_text``."""
    own = [f for f in docs.schema.fields if f.name.lower() not in ("spans", "masked_text")]
    at = [f.name for f in own].index(text)
    schema = T.StructType([*own, T.StructField("spans", SPAN), T.StructField("masked_text", T.StringType())])
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, texts = [], []
            for value in batch.column(at):
                content = value.as_py()
                found = sorted(c[:4] for c in candidates(content or "") if classifier.accepts(c))
                spans.append([{"kind": KINDS[k], "start": s, "end": e, "base": b} for k, s, e, b in found])
                texts.append(masked(content, found) if found else content)
            made = [pa.array(spans, span_type), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=[*batch.schema.names, "spans", "masked_text"])

    return docs.select(*(f"`{f.name}`" for f in own)).mapInArrow(mark, schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of certain forms in each document, a digest of them, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_spans(docs, train(docs))
    base = F.filter("spans", lambda s: s.base)
    count = lambda kind: F.size(F.filter(base, lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def masking_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with personal data masked."""
    return with_new_texts(docs, lambda rows: find_spans(rows, train(docs)), "masked_text")

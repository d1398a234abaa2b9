"""Line-first quality rules for documents.

Every line of a text is judged: navigation bars, boilerplate notices, symbol
clutter, shouting, stuttering and long lines without end punctuation fail.
Short lines without it are headings when they stand alone, and a menu when
several follow each other.  Failed lines are taken out,
and a document that loses too much of its text this way is rejected.  Two
whole-document rules stand beside that: a minimum number of words, and a
maximum share of words inside passages that the document repeats.

Rows are independent: one pass over the table without a shuffle, in Arrow
batches, so a lost executor costs only its own tasks.

* A null or empty text has no words and is rejected; its cleaned text is
  null or empty as well.
* Repeated rows are judged alike, each for itself.
* A line broken inside a sentence needs no end punctuation, nor does one in Thai
  or Lao, which have none.
* Further columns pass through ``clean_documents`` unchanged; ones named like
  a result column are replaced by it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.llm.columns import with_new_texts
from tillroll.llm.words import mix, segments, text_blocks


@dataclass(frozen=True)
class QualityRules:
    """Thresholds of the rules; shares are of the words or characters of a line or text."""

    min_words: int = 20
    window: int = 8
    max_repeated_percent: int = 30
    max_lost_share: float = 0.4
    max_separator_share: float = 0.2
    max_symbol_share: float = 0.1
    max_capital_share: float = 0.7
    max_stutter_share: float = 0.5
    #: Lines of fewer words aren't judged by shares, which mean little there.
    min_line_words: int = 5
    #: Longest line that can be a heading or a menu's entry.
    max_heading_words: int = 10
    max_heading_chars: int = 80
    #: Least characters of a line that was broken for its width.
    min_wrapped_chars: int = 40
    #: So many headings in a row are a menu.
    min_menu_lines: int = 3


#: Phrases that mark a short line as a notice of the site rather than text.
BOILERPLATE = re.compile(
    r"all rights reserved|terms of (?:use|service)|privacy policy|cookie|subscribe|sign (?:in|up)|log ?in"
    r"|click here|read more|powered by|javascript|share (?:this|on)|back to top",
    re.IGNORECASE,
)
BOILERPLATE_MAX_WORDS = 12

_SEPARATOR_WORDS = frozenset("| || > >> » • · / \\ - -- – —".split())
_SYMBOLS = b"#*$%&|<>{}=~^_\\"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

#: A mark that ends or divides a sentence, or a letter of a script without such marks, before closing quotes and brackets.
_ENDED = re.compile(r"""[.!?…,;:。！？，；：、．｡।॥؟۔،؛።։។။\u0e00-\u0eff]["'”’»“‘›)\]}」』）】*_]*\s*\Z""")

#: Reasons in the order in which they are tested.
LINE_REASONS = ("navigation", "boilerplate", "symbols", "capitals", "stutter", "punctuation")

MEASURES = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("word_chars", T.LongType()),
        T.StructField("n_symbols", T.LongType()),
        T.StructField("n_dup_lines", T.LongType()),
        T.StructField("n_repeat_words", T.LongType()),
        T.StructField("n_failed_lines", T.LongType()),
        T.StructField("lost_share", T.DoubleType()),
        T.StructField("base_failed", T.BooleanType()),
        T.StructField("kept", T.BooleanType()),
        T.StructField("clean_text", T.StringType()),
    ]
)


def line_failure(line: str, rules: QualityRules = QualityRules()) -> str | None:
    """The first rule that a line breaks by itself, or None.

    >>> line_failure("Home | News | Sport | Weather | Contact")
    'navigation'
    """
    words = line.split()
    n = len(words)
    if not n:
        return None
    if n >= rules.min_line_words and sum(map(_SEPARATOR_WORDS.__contains__, words)) > rules.max_separator_share * n:
        return "navigation"
    if n <= BOILERPLATE_MAX_WORDS and BOILERPLATE.search(line):
        return "boilerplate"
    if n < rules.min_line_words:
        return None
    raw = "".join(words).encode()
    if len(raw) - len(raw.translate(None, _SYMBOLS)) > rules.max_symbol_share * len(raw):
        return "symbols"
    if len(raw) - len(raw.translate(None, _CAPITALS)) > rules.max_capital_share * len(raw):
        return "capitals"
    # A long line has a limited vocabulary, so what counts is a word following itself.
    if 2 * len(set(words)) < n and sum(map(eq, words, words[1:])) > rules.max_stutter_share * (n - 1):
        return "stutter"
    return None


def line_failures(lines: list[str], rules: QualityRules = QualityRules()) -> list[str | None]:
    """The first rule that each line of a text breaks, or None, with regard to its neighbours.

    >>> line_failures(["Home", "News", "", "Sport", "It rained all day."])
    ['navigation', 'navigation', None, 'navigation', None]
    """
    reasons = [line_failure(line, rules) for line in lines]
    menu: list[int] = []
    for i, line in enumerate([*lines, "."]):
        bare = line.strip()
        if not bare:
            continue
        ended = _ENDED.search(bare[-20:])
        if not ended and i + 1 < len(lines) and len(bare) >= rules.min_wrapped_chars:
            # Broken inside a sentence: this line or the next one starts with a small letter.
            after = lines[i + 1].strip()
            ended = bool(after) and (after[0].islower() or bare[0].islower())
        if not ended and len(bare) <= rules.max_heading_chars and len(bare.split()) <= rules.max_heading_words:
            menu.append(i)
            continue
        if len(menu) >= rules.min_menu_lines:
            for k in menu:
                reasons[k] = reasons[k] or "navigation"
        menu = []
        if not ended:
            reasons[i] = reasons[i] or "punctuation"
    return reasons


def _repeated_words(hashes: np.ndarray, first: np.ndarray, rows: np.ndarray, window: int) -> np.ndarray:
    """Per row: words inside a run of ``window`` words that the row has twice or more."""
    n = len(hashes)
    if n < window:
        return np.zeros(len(first) - 1, np.int64)
    runs = mix(rows.astype(np.uint64))[: n - window + 1].copy()
    for k in range(window):
        runs = mix(runs * np.uint64(3) + hashes[k : n - window + 1 + k])
    whole = np.flatnonzero(rows[: n - window + 1] == rows[window - 1 :])
    order = np.argsort(runs[whole])
    ordered = runs[whole][order]
    same = ordered[1:] == ordered[:-1]
    twice = np.zeros(len(whole), bool)
    twice[1:] |= same
    twice[:-1] |= same
    at = whole[order[twice]]
    edges = np.bincount(at, minlength=n + 1) - np.bincount(at + window, minlength=n + 1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges[:n]) > 0)])
    return covered[first[1:]] - covered[first[:-1]]


def _measure(texts: pa.Array, rules: QualityRules) -> Iterator[pa.RecordBatch]:
    symbol = np.zeros(256, bool)
    symbol[list(b"#*$%&|<>")] = True
    for start, stop, data, offsets in text_blocks(texts):
        words = segments(data, offsets)
        rows = words.row_of()
        n_words = np.diff(words.first)
        # Code points: the bytes that don't continue one.
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        word_chars = np.bincount(rows, points[words.ends] - points[words.starts], len(n_words)).astype(np.int64)
        symbols = np.concatenate([[0], np.cumsum(symbol[data])])
        lines = segments(data, offsets, b"\n")
        has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
        line_rows = lines.row_of()[has_word]
        keys = mix(lines.hashes[has_word] + mix(line_rows.astype(np.uint64)))
        distinct = np.unique(keys, return_index=True)[1]
        n_dup = np.bincount(line_rows, minlength=len(n_words)) - np.bincount(line_rows[distinct], minlength=len(n_words))
        n_repeat = _repeated_words(words.hashes, words.first, rows, rules.window)
        base_failed = (n_words < rules.min_words) | (100 * n_repeat > rules.max_repeated_percent * n_words)
        clean, failed, lost = [], [], []
        for text in texts[start:stop].to_pylist():
            kept_lines, gone, gone_chars, chars = [], 0, 0, 0
            lines = (text or "").split("\n")
            for line, failure in zip(lines, line_failures(lines, rules)):
                size = len(line.strip())
                chars += size
                if failure:
                    gone += 1
                    gone_chars += size
                else:
                    kept_lines.append(line)
            clean.append(None if text is None else "\n".join(kept_lines))
            failed.append(gone)
            lost.append(gone_chars / chars if chars else 0.0)
        kept = ~base_failed & (np.array(lost) <= rules.max_lost_share)
        columns = [n_words, word_chars, np.diff(symbols[offsets]), n_dup, n_repeat, np.array(failed), np.array(lost)]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c) for c in columns), pa.array(base_failed), pa.array(kept), pa.array(clean, pa.string())],
            names=MEASURES.names,
        )


def clean_documents(docs: DataFrame, text: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """Each row with its measures, its verdict ``kept`` and its ``clean_text``."""
    others = [f for f in docs.schema.fields if f.name.lower() not in {n.lower() for n in MEASURES.names}]
    at = [f.name for f in others].index(text)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for measures in _measure(batch.column(at), rules):
                rows = batch.slice(done, measures.num_rows)
                done += measures.num_rows
                yield pa.RecordBatch.from_arrays([*rows.columns, *measures.columns], names=[*batch.schema.names, *MEASURES.names])

    return docs.select(*(f"`{f.name}`" for f in others)).mapInArrow(judged, T.StructType([*others, *MEASURES.fields]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return clean_documents(docs).drop("text", "clean_text")


def quality_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass, with their failed lines taken out."""
    return with_new_texts(docs, lambda rows: clean_documents(rows).where("kept"), "clean_text")

"""Near duplicates, decontamination, packing, sharding, URL reputation and language-model scores."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import decontamination, language_model, near_duplicates, packing, sharding, url_reputation
from tillroll.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def near_copies(seed: int, groups: int, copies: int, words: int = 80) -> list[str]:
    """Made-up texts with copies in which a few words are replaced."""
    draw = random.Random(seed)
    word = lambda: f"w{draw.randrange(5000)}"
    texts = []
    for _ in range(groups):
        base = [word() for _ in range(words)]
        texts.append(" ".join(base))
        for _ in range(draw.randrange(copies + 1)):
            copy = list(base)
            for _ in range(draw.randrange(6)):
                copy[draw.randrange(words)] = word()
            texts.append(" ".join(copy))
    return texts


def brute_components(texts: list[str | None], size: int) -> list[int]:
    sets = []
    for text in texts:
        w = WORD.findall((text or "").lower())
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()})
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("small", [{}, {"small_node": 4, "node_block": 30, "group_block": 2000}])
def test_near_duplicates_match_all_pairs(spark, small):
    """Also with limits so low that nodes branch and groups are compared in blocks."""
    texts = [None, "", "one", "one", "One", "a b c", *near_copies(1, 40, 6), *near_copies(2, 1, 150), "tail"]
    texts += [texts[10]] * 30
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("kept", F.lit("x"))
    settings = near_duplicates.JoinSettings(shingle_words=4, **small)
    rows = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs, settings=settings).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == brute_components(texts, 4)
    assert all(r.kept == (r.component_id == r.doc_id) for r in rows.values())
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_large_nodes_branch_differently():
    draw = np.random.default_rng(5)
    one = draw.integers(0, 256, (1000, 128), np.uint8)
    two = np.where(draw.random(one.shape) < 0.8, one, draw.integers(0, 256, one.shape, np.uint8))
    marks, forest = np.concatenate([one, two]), near_duplicates._Forest(2000)
    for node in (-7, 11, 2**62, -(2**63)):
        near_duplicates._branch(np.arange(2000), marks, forest, near_duplicates.JoinSettings(), node)
    roots = forest.roots()
    assert (roots[:1000] == roots[1000:]).all() and len(set(roots)) == 1000


def template_pages(pages: int, template: int = 250, own: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Made-up sets that share most tokens; every tenth is a copy of the one before it, but for a few tokens."""
    draw = np.random.default_rng(3)
    shared, sets = draw.integers(0, 2**63, template, np.uint64), []
    for i in range(pages):
        special = draw.integers(0, 2**63, own, np.uint64)
        if i % 10 == 9:
            special[5:] = sets[-1][template + 5 :]
        sets.append(np.concatenate([shared, special]))
    return np.concatenate(sets), np.arange(pages + 1) * (template + own)


def test_duplicates_among_pages_of_one_template():
    hashes, first = template_pages(400)
    sets = [set(hashes[a:b].tolist()) for a, b in zip(first[:-1], first[1:])]
    for percent in (80, 85):
        label = list(range(400))
        for i, a in enumerate(sets):
            for j in range(i):
                if 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and label[i] != label[j]:
                    low, high = sorted((label[i], label[j]))
                    label = [low if x == high else x for x in label]
        for common in (1, 8, 64, 1000):
            assert near_duplicates.exact_groups(hashes, first, percent, common).tolist() == label
    assert len(set(label)) == 360


def test_few_pages_of_a_template_are_compared():
    """The partners that the index leads to stay few as the pages of a template grow."""
    for pages in (500, 2000):
        index = near_duplicates._SetIndex(*template_pages(pages), 80, 64)
        assert np.searchsorted(-index.reach, -80 * 300, "right") == 0
        index.take(np.array([8]))
        assert index.take_partners(8).tolist() == [9]


def test_one_row_of_each_group_stays_whatever_its_id(spark, scratch):
    text, other = (" ".join(f"{w}{i}" for i in range(40)) for w in ("river", "hill"))
    docs = spark.createDataFrame([(None, text), (None, text), (1, text), (1, text), (5, text), (5, other)], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/docs")
    written = spark.read.parquet(f"{scratch}/docs")
    for source in (docs, written):
        kept = near_duplicates.near_duplicate_stage(spark, source, "")
        assert sorted(r.text for r in kept.collect()) == [other, text]


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (5, 5), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "node long, root long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_benchmark_items_are_found_despite_replaced_words(spark):
    draw = random.Random(5)
    word = lambda: f"t{draw.randrange(3000)}"
    items = [[word() for _ in range(30)] for _ in range(40)]
    texts, leaked = [None, "", "t1 t2"], {(2, 98)}
    for k, item in enumerate(items):
        filler = lambda: [word() for _ in range(50)]
        copy = list(item)
        for at in draw.sample(range(30), 3):
            copy[at] = "replaced"
        leaked.add((len(texts), k))
        texts.append(" ".join(filler() + [w.upper() + "," for w in copy] + filler()))
        half = [w if i % 2 else word() for i, w in enumerate(item)]
        texts.append(" ".join(filler() + half + filler()))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("item", F.lit(0))
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)] + [(99, None), (98, "t1 t2")], "item_id long, text string")
    for rules in (decontamination.SeedRules(), decontamination.SeedRules(chunk_words=100)):
        found = decontamination.benchmark_overlaps(docs, benchmark, rules=rules).collect()
        assert sorted((r.doc_id, r.item) for r in found) == sorted(leaked)
        # Clean texts stay even where a leaked one has the same key, or none has a key.
        for key in (F.col("doc_id"), F.lit(7).cast("long"), F.lit(None).cast("long")):
            same = docs.withColumns({"doc_id": key, "place": F.col("doc_id")})
            kept = decontamination.without_benchmark(same, benchmark, rules=rules)
            assert kept.columns == same.columns
            assert sorted(r.place for r in kept.collect()) == sorted(set(range(len(texts))) - {i for i, _ in leaked})
    assert decontamination.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_literally(spark):
    texts = {
        1: "We asked: what is the capital of Peru? Nobody knew.",
        2: "We asked what was the capital of Peru and nobody knew.",
        3: "Quiz\n Name  three rivers! \nThank you",
        4: "Please name three rivers of this country",
        5: "Name three rivers",
        6: "name\nthree rivers",
        7: None,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is the capital of Peru?"), (2, "Name three rivers."), (3, ""), (4, None)], "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, items).collect()
    assert sorted((r.doc_id, r.item, r.agreeing, r.compared) for r in found) == [(1, 1, 6, 6), (3, 2, 3, 3), (5, 2, 3, 3)]
    assert sorted(r.doc_id for r in decontamination.without_benchmark(docs, items).collect()) == [2, 4, 6, 7]


def test_packing_is_exact_and_tight(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", "a<|endoftext|>b", " " * 300_000 + "x", "word " * 9000, *(" ".join(["some text"] * n) for n in range(1, 400, 7))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack_documents(docs, folder).collect()
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    by_doc: dict[int, list] = {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [p.piece for p in pieces] == list(range(len(pieces))) and sum(p.length for p in pieces) == len(ids)
        assert len(pieces) == math.ceil(len(ids) / 2048)
        for p in pieces:
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    check_sequences(rows, 2048)
    lengths = np.array([r.length for r in rows])
    assert len({r.sequence_id for r in rows}) == packing.fewest_bins(np.bincount(lengths, minlength=2049)) == rows[0].fewest_sequences


def check_sequences(rows: list, limit: int) -> None:
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= limit


def test_groups_exchange_their_gaps(spark):
    draw = random.Random(6)
    pieces = spark.createDataFrame([(i, draw.randint(1, 60)) for i in range(600)], "doc_id long, length long")
    alone = packing.pack(pieces, 100, group_pieces=60, exchanges=0).collect()
    mixed = packing.pack(pieces, 100, group_pieces=60).collect()
    check_sequences(mixed, 100)
    count = lambda rows: len({r.sequence_id for r in rows})
    bound = mixed[0].fewest_sequences
    assert len(mixed) == 600 and bound <= count(mixed) <= bound + 3 and count(mixed) < count(alone)


@pytest.mark.parametrize(
    "lengths, staying",
    [
        ([6, 6, 6], [6, 6]),  # no packing needs fewer: certified, and one sequence is passed on
        ([10, 4, 4, 4, 4, 4], [10]),  # not certified: only the full one stays
    ],
)
def test_certified_groups_are_left_alone(spark, lengths, staying):
    pieces = spark.createDataFrame([(n, i) for i, n in enumerate(lengths)], "length long, row long")
    assert [r.length for r in packing._packed_groups(pieces, 1, 0, 10).where("stays").collect()] == staying


def test_repeated_pieces_are_dealt_to_all_groups(spark):
    pieces = spark.createDataFrame([(1, 30)] * 400, "doc_id long, length long")
    rows = packing.pack(pieces, 100, group_pieces=50, exchanges=0).collect()
    assert len({r.sequence_id >> 32 for r in rows}) == 8


def test_shards_fit_and_split_only_when_full(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 97)) for i in range(3000)] + [(5000, "y" * 9000), (None, None), (None, "z")], "doc_id long, text string")
    rows = sharding.shard_documents(docs.withColumn("shard", F.lit("old")), 4000).collect()
    assert len(rows) == 3003
    size, number = Counter(), Counter()
    for r in rows:
        size[r.shard] += r.bytes
        number[r.shard] += 1
    assert all((r.shard_bytes, r.shard_documents) == (size[r.shard], number[r.shard]) for r in rows)
    assert {r.shard for r in rows if r.oversized} == {r.shard for r in rows if r.doc_id == 5000}
    # A directory: no prefix begins another, and two halves of a split didn't fit together.
    shards = sorted(size)
    assert not any(b.startswith(a) for a, b in zip(shards, shards[1:]))
    assert all(size[s] + size.get(s[:-1] + "10"[int(s[-1])], 10**9) > 4000 for s in shards)
    assert sharding.shard_documents(docs.limit(0), 4000).count() == 0


def test_rows_of_a_frequent_key_split(spark):
    docs = spark.createDataFrame([(7 if i % 3 else None, f"text {i:015d}") for i in range(2000)], "doc_id long, text string")
    rows = sharding.shard_documents(docs, 4000).collect()
    assert len(rows) == 2000 and not any(r.oversized for r in rows)


def test_urls_follow_the_longest_rule_then_the_reputation(spark):
    urls = [None, "no scheme", "http://Example.ORG/es/1?x", "http://a.example.org/en/12", "https://shop.com/fr/#a/b", "http://shop.com/de/", "http://x.org", "http://bad.net/a", "http://good.net/b", "q://bad.net?u=http://a.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("?"))
    outcomes = spark.createDataFrame([("bad.net", True)] * 40 + [("good.net", False)] * 60 + [("new.net", None)], "host string, bad boolean")
    rows = [tuple(r) for r in url_reputation.judge_urls(pages, outcomes).orderBy("page_id").select("host", "path", "rule", "verdict").collect()]
    assert rows == [
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("example.org", "/es/1", "example.org/es/", "block"),
        ("a.example.org", "/en/12", "example.org/en/1", "block"),
        ("shop.com", "/fr/", "com/fr/", "allow"),
        ("shop.com", "/de/", "com/de/", "block"),
        ("x.org", "", None, "allow"),
        ("bad.net", "/a", None, "block"),
        ("good.net", "/b", None, "allow"),
        ("bad.net", "", None, "block"),
    ]
    assert url_reputation.judge_urls(pages, outcomes.limit(0)).where("verdict = 'block'").count() == 3
    hosts = spark.createDataFrame([("a.b.co.uk",), ("www.x.com",), ("x.com",), ("com",), ("",)], "h string")
    split = hosts.select(url_reputation.host_suffix(F.col("h")), url_reputation.registered_domain(F.col("h")))
    assert [tuple(r) for r in split.collect()] == [("co.uk", "b.co.uk"), ("com", "x.com"), ("com", "x.com"), ("com", "com"), ("", "")]


def plain_reputation(outcomes: list[tuple[str, bool | None]], levels: dict[str, tuple[str, str]]) -> dict[str, tuple[float, float]]:
    """Mean and lower bound per host, level by level; ``levels`` has each host's domain and suffix."""
    known = [bad for _, bad in outcomes if bad is not None]
    mean = {"": (sum(known) + 0.5) / (len(known) + 1)}
    path = {h: ("", "suffix " + s, "domain " + d, "host " + h) for h, (d, s) in levels.items()}
    for level in (1, 2, 3):
        counts = {path[h][level]: [0, 0, mean[path[h][level - 1]]] for h in levels}
        for host, bad in outcomes:
            counts[path[host][level]][0] += bad is not None
            counts[path[host][level]][1] += bad or 0
        some = [c for c in counts.values() if c[0]]
        x, pages = sum((b - n * p) ** 2 / (n * p * (1 - p)) for n, b, p in some), sum(c[0] for c in some)
        weight = 1 / min(max((x - len(some)) / (pages - len(some)), 0.001), 0.5) - 1
        mean |= {group: (b + weight * p) / (n + weight) for group, (n, b, p) in counts.items()}
    result = {}
    for h in levels:
        m, n = mean["host " + h], counts["host " + h][0]
        result[h] = m, m - 1.645 * math.sqrt(m * (1 - m) / (n + weight + 1))
    return result


def test_bad_hosts_domains_and_suffixes_are_blocked(spark):
    """Also hosts without an outcome of their own, by what is known of their neighbours."""
    rates = {f"www.fine{i}.net": (20, 1) for i in range(12)} | {f"www.poor{i}.top": (20, 19) for i in range(6)}
    rates |= {f"{h}.spam.net": (30, 30) for h in "abcd"} | {"ads.fine0.net": (40, 38)}
    outcomes = [(host, i < bad) for host, (n, bad) in rates.items() for i in range(n)]
    outcomes += [(host, None) for host in ("new.top", "new.spam.net", "new.net")]
    hosts = sorted({h for h, _ in outcomes})
    levels = {h: (".".join(h.split(".")[-2:]), h.split(".")[-1]) for h in hosts}
    table = spark.createDataFrame(outcomes, "host string, bad boolean")
    expected = plain_reputation(outcomes, levels)
    found = {r.host: (r["mean"], r["low"]) for r in url_reputation.host_reputation(table).collect()}
    assert found.keys() == expected.keys() and all(found[h] == pytest.approx(expected[h]) for h in hosts)
    pages = spark.createDataFrame([(f"http://{h}/a",) for h in hosts], "url string")
    blocked = {r.host for r in url_reputation.judge_urls(pages, table).where("verdict = 'block'").collect()}
    assert blocked == {h for h in hosts if h.endswith((".top", "spam.net")) or h == "ads.fine0.net"}


def test_language_model_scores_match_brute_force(spark):
    draw = random.Random(7)
    texts = [None, "", "solo", *(" ".join(draw.choice("a b c d e f g".split()) for _ in range(draw.randint(2, 30))) for _ in range(60)), "A zz b", "zz b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n", F.lit(1))
    words = [WORD.findall((t or "").lower()) for t in texts]
    ones = Counter(w for ws in words for w in ws)
    own = [Counter(zip(ws, ws[1:])) for ws in words]
    twos = sum(own, Counter())
    rows = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    assert len(rows) == len(texts)
    for i, pairs in enumerate(own):
        expected = 0.0
        for (a, b), n in pairs.items():
            others = twos[a, b] - n
            expected += n * math.log(others / ones[a] if others else 0.4 * ones[b] / ones.total())
        assert rows[i].log_score == pytest.approx(expected) and rows[i].n_pairs == pairs.total()
    assert rows[0].mean_log_score is None
    assert language_model.score_documents(docs.limit(0)).count() == 0
    in_blocks = {r.doc_id: r.log_score for r in language_model.score_documents(docs, block_bytes=200).collect()}
    assert in_blocks == pytest.approx({i: r.log_score for i, r in rows.items()})


def test_rare_words_keep_their_own_counts(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(1000)) for i in range(80)] + ["red fox", "red fox"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    means = {r.doc_id: r.mean_log_score for r in language_model.score_documents(docs).collect()}
    assert means == pytest.approx({i: math.log(0.4 / 80_004) if i < 80 else math.log(1 / 2) for i in range(82)})


def test_stages_take_odd_rows(spark, data_dir):
    """Missing and repeated keys, missing, empty and very long texts, and columns named like a stage's own."""
    tables = os.path.join(data_dir, "odd")
    text = " ".join(f"The river {i} runs {i * 7} miles past village {i * 3}." for i in range(12))
    rows = [(None, text), (None, None), (1, None), (1, None), (2, ""), (3, text + " Mail ann@example.com now."), (3, text), (4, "long text goes on. " * 20_000)]
    own = ("spans", "masked_text", "kept", "component_id", "item", "half1", "length", "piece", "n_words", "key", "root", "clean_text")
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"n_chars": F.char_length("text").cast("long"), **{c: F.lit("x") for c in own}})
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, tables)
        assert kept.count() > 0 and stage(spark, docs.limit(0), tables).count() == 0, name
        if name != "packing":
            assert kept.columns == docs.columns and set(kept.select(*own).distinct().first()) == {"x"}, name


def test_pipeline(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables)
        assert after.columns == columns, name
        assert 0 < after.count() <= docs.count()
    packed = corpus_pipeline.run(spark, tables)
    check_sequences(packed.collect(), packing.SEQUENCE_LENGTH)

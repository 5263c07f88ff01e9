"""Phrases, neighbouring vectors and conversation trees against brute force, on small invented rows.

All texts and conversations below are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wagescope.llm import curve_search, phrases, prefix_tree


def expected_collocations(rows, most, least):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, 5):
                counts["und" if lang is None else lang].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        total = sum(c for p, c in f.items() if len(p) == 1)
        scored = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            if any(100 * c >= 80 * a and len(q) > len(phrase) and c >= least
                   and any(q[k:k + len(phrase)] == phrase for k in range(len(q))) for q, c in f.items()):
                continue
            score, _, l, r = min((2000000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, total, -score))
    return sorted(found)


def phrase_rows():
    rng = random.Random(4)
    words = ["San", "new", "york", "of", "the", "état", "in", "\x00x", "b", "日本"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(rng.randrange(90))))
            for _ in range(120)]
    return rows + [("en", None), ("en", ""), ("xx", " . "), ("en", rows[0][1]), ("", "New York " * 40)]


@pytest.mark.parametrize("least, most, portion", [(12, 2000, 1 << 23), (4, 15, 300)])
def test_phrases_equal_brute_force(spark, monkeypatch, least, most, portion):
    rows = phrase_rows()
    monkeypatch.setattr(phrases, "TEXT_AT_ONCE", portion)
    docs = spark.createDataFrame(rows, "lang string, text string").withColumns({"phrase": F.lit(1), "count": F.lit(1)})
    got = sorted(tuple(r) for r in phrases.collocations(docs, most=most, least=least).collect())
    assert got == expected_collocations(rows, most, least) and got


def test_phrases_the_sample_missed_are_found(spark, monkeypatch):
    """With next to nothing in the sample, further passes have to find all phrases."""
    monkeypatch.setattr(phrases, "SAMPLE_LEAST", 10 ** 9)
    rows = phrase_rows()
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(tuple(r) for r in phrases.collocations(docs, least=30).collect()) == expected_collocations(rows, 2000, 30)
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_phrases_of_one_document_are_found_in_a_full_bitmap(spark, monkeypatch):
    """Most phrases stand in a document outside the sample, and a small bitmap holds many of them by mistake."""
    monkeypatch.setattr(phrases, "PART_BITS", 1 << 10)
    monkeypatch.setattr(phrases, "MOST_BITS", 1 << 10)
    rows = [("en", f"w{k} " * 40) for k in range(200)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(tuple(r) for r in phrases.collocations(docs).collect()) == expected_collocations(rows, 2000, 30)


VECTORS = "vec_id long, embedding array<float>"


def test_hilbert_neighbours_touch():
    cells = np.array(np.meshgrid(range(8), range(8), range(8))).reshape(3, -1).T
    keys = curve_search.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("clusters", [0, 40])
def test_most_neighbours_are_found(spark, monkeypatch, clusters):
    monkeypatch.setattr(curve_search, "BLOCK", 64)
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((2000, 16)).astype(np.float32)
    if clusters:
        vectors = (vectors * 0.1 + rng.standard_normal((clusters, 16))[rng.integers(0, clusters, 2000)]).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    df = curve_search.usable_vectors(spark.createDataFrame(rows, VECTORS))
    got = defaultdict(list)
    for r in curve_search.near_vectors(df, df.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    hits = 0
    for query in range(0, 2000, 20):
        distance = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        hits += len({v for v, _ in got[query]} & set(np.argsort(distance)[:10].tolist()))
        assert len(got[query]) == 10 and all(s == pytest.approx(distance[v], rel=1e-12) for v, s in got[query])
    assert hits >= 0.9 * 1000


def test_equal_and_unusable_vectors(spark):
    rows = [(k, [1.0, 2.0]) for k in range(50, 0, -1)] + [(100, [1.0, 2.5]), (101, None), (102, [0.0, -0.0]), (103, [1.0, None]),
                                                          (104, [1.0, float("nan")]), (105, [float("inf"), 1.0]), (20, [1.0, 2.0])]
    df = curve_search.usable_vectors(spark.createDataFrame(rows, VECTORS).withColumns({"row": F.lit("x"), "query": F.lit("x")}))
    got = curve_search.near_vectors(df, df.where("vec_id in (3, 100)"), k=3).collect()
    assert sorted(map(tuple, got)) == [(3, 1, 1, 0.0), (3, 2, 2, 0.0), (3, 3, 4, 0.0), (100, 1, 1, 0.5), (100, 2, 2, 0.5), (100, 3, 3, 0.5)]
    assert curve_search.near_vectors(df.limit(0), df.limit(0)).collect() == []
    assert curve_search.near_vectors(df.where("vec_id = 3"), df.where("vec_id = 3")).collect() == []


def expected_tree(conversations):
    nodes = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in nodes:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, []
    for node in sorted(nodes, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(nodes[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(nodes[node]) if len(conversations[c]) == len(node))
        found.append((min(nodes[node]), len(node), min(nodes[node[:-1]]) if node else -1, len(nodes[node]), len(children[node]),
                      leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found)


@pytest.mark.parametrize("most_in_task", [16384, 20])
def test_trees_equal_brute_force(spark, monkeypatch, most_in_task):
    """Some arcs in one task or many rounds, and nodes with more children than one group holds."""
    monkeypatch.setattr(prefix_tree, "SIBLINGS", 4)
    monkeypatch.setattr(prefix_tree, "IDS_SHIFT", 2)
    rng = random.Random(5)
    turn = lambda: (rng.choice(["user", ""]), rng.choice(["", "hi", "ça va?", "no", "日本語"]))
    conversations = {c: [turn() for _ in range(rng.choice([0, 1, 2, 3, 40]))] for c in range(-3, 90)}
    for copy in range(100, 130):
        conversations[copy] = conversations[5]
    rows = [(c, k if k else None, role or None, text or None) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"node": F.lit("x"), "depth": F.lit("x")})
    every = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    got = [tuple(-1 if v is None else v for v in r) for r in prefix_tree.conversation_tree(turns, every, most_in_task).collect()]
    assert sorted(got) == expected_tree(conversations)


def test_trees_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree.conversation_tree(turns).collect() == []
    alone = prefix_tree.conversation_tree(turns, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(r) for r in alone] == [(7, 0, None, 1, 0, 1, 0, hashlib.sha256(b"7").hexdigest())]

"""Ranking against a direct computation of every score."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerline.llm import ranking

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _brute_force(docs, items, k):
    held = [(i, Counter(_terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(_terms(text))
    for item, terms in asked.items():
        scores = []
        for doc, counts in held:
            m = 100 - 50 + 50 * counts.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t in terms if t in counts)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(scores)[:k], 1):
            yield item, rank, doc, -score


def test_ranking_equals_brute_force(spark):
    rng = random.Random(11)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)] + ["Émile", "ÀB", "ab", "AB"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 60)))) for i in range(900)]
    docs += [(900 + i, docs[5][1]) for i in range(80)]
    docs += [(2000, None), (2001, ""), (2002, "?! ..."), (None, "w1 w2 w3"), (2003, "w1 " * 30000), (5, docs[5][1])]
    items = [(f"q{i}", " ".join(rng.choices(words, k=rng.randrange(1, 40)))) for i in range(30)]
    items += [("copied", docs[5][1]), ("none", None), ("none", ""), ("two", "w1 x"), ("two", "w7"), (None, "w2; W3")]
    found = ranking.rank_documents(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(3),
        spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, score int"), k=20)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_brute_force(docs, items, 20), key=str)


@pytest.mark.parametrize("short", [0, 1 / 8, 2])
def test_skipping_loses_nothing(monkeypatch, short):
    monkeypatch.setattr(ranking, "RUN", 4)
    monkeypatch.setattr(ranking, "STEP", 2)
    monkeypatch.setattr(ranking, "SHORT", short)
    rng = np.random.default_rng(2)
    n, n_terms, k = 600, 40, 7
    counts = (rng.random((n, n_terms)) < 0.9 ** np.arange(n_terms)) * rng.integers(1, 5, (n, n_terms))
    lengths = counts.sum(axis=1) + 3
    weights = np.arange(1, n_terms + 1) * 100
    asked = [np.sort(rng.choice(n_terms, 6, replace=False)) for _ in range(40)]
    best = [[] for _ in asked]
    for part in np.array_split(np.arange(n), 3):
        doc, term = np.nonzero(counts[part])
        shard = ranking.Shard(part.tolist(), lengths[part], np.bincount(doc, minlength=len(part)), term,
                              counts[part][doc, term], n, int(lengths.sum()))
        best = [shard.search(terms, weights[terms], found, k) for terms, found in zip(asked, best)]
    norm = 50 + 50 * lengths * n // lengths.sum()
    worth = 10**9 * counts // (1000 * counts + 20 * norm[:, None])
    for terms, found in zip(asked, best):
        scores = worth[:, terms] @ weights[terms]
        assert found == sorted((-s, i) for i, s in enumerate(scores.tolist()) if s)[:k]


def test_queries_in_blocks_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(ranking, "QUERY_BLOCK", 2)
    docs = spark.createDataFrame([(1, "red house"), (2, "blue house")], "doc_id long, text string")
    items = spark.createDataFrame([(i, w) for i, w in enumerate(["red", "blue", "house", "red", "x"])],
                                  "item_id int, text string")
    found = ranking.rank_documents(docs, items).select("item_id", "rank", "doc_id").collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1), (1, 1, 2), (2, 1, 1), (2, 2, 2), (3, 1, 1)]
    assert ranking.rank_documents(docs.limit(0), items).count() == 0
    assert ranking.rank_documents(docs, items.limit(0)).count() == 0

"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re

import numpy as np

from staffcast.llm.ranked_search import Shard, ranked_search

DOCS = "doc_id long, text string, item_id string, rank string, query string"  # names that the result or its steps use
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scored(texts, query, k):
    """(score, doc_id) of the best texts by the formula."""
    words = [terms(t) for t in texts]
    count, total = sum(map(bool, words)), sum(map(len, words))
    out = []
    for doc_id, found in enumerate(words):
        score = 0
        for term in terms(query):
            df, times = sum(term in w for w in words), found.count(term)
            if times:
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1)))
                score += weight * (10**9 * times // (1000 * times + 12 * (75 + 25 * len(found) * count // total)))
        if score > 0:
            out.append((-score, doc_id))
    return [(-s, d) for s, d in sorted(out)[:k]]


def test_shard_search_equals_full_scoring():
    rng = np.random.default_rng(1)
    for _ in range(300):
        impact = rng.integers(0, 4, (rng.integers(1, 60), rng.integers(1, 12)))
        doc, term = np.nonzero(impact)
        shard = Shard(doc, term, impact[doc, term], impact.shape[1])
        query = rng.permutation(impact.shape[1])[: rng.integers(1, impact.shape[1] + 1)]
        weight, k = rng.integers(0, 5, len(query)), int(rng.integers(1, 12))
        score = (impact[:, query] * weight).sum(axis=1)
        best = sorted((-int(s), d) for d, s in enumerate(score) if s > 0)[:k]
        assert [(-s, d) for s, d in shard.search(query, weight, k, width=int(rng.integers(1, 8)))] == best


def test_results_equal_full_scoring(spark):
    rng = random.Random(3)
    known = ["the", "The", "naïve", "x1", "Ünï", "你好", "a b", "don't", "e-mail"] + [f"w{i}" for i in range(40)]
    texts = [None, "", " .,!", "the " * 4000, "same same", "same same"]
    texts += [" ".join(rng.choices(known, k=rng.randint(1, 60))) for _ in range(150)]
    asked = [None, "", "?", "unseen words", "the naïve THE", "same"] + [" ".join(rng.choices(known, k=rng.randint(1, 12))) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], DOCS).repartition(3)
    queries = spark.createDataFrame([(i, t, "x") for i, t in enumerate(asked)] * 2, "item_id long, text string, score string")
    got = {}
    for r in ranked_search(docs, queries, k=7, block_queries=15, shard_postings=300).orderBy("rank").collect():
        got.setdefault(r.item_id, []).append((r.score, r.doc_id))
        assert r.rank == len(got[r.item_id])
    assert got == {i: best for i, q in enumerate(asked) if (best := scored(texts, q, 7))}
    assert ranked_search(docs.limit(0), queries).count() == 0 == ranked_search(docs, queries.limit(0)).count()

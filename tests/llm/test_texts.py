"""Operators on texts, against the tokenizer library, brute force and made-up rows."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staffcast.llm import lsh_forest, mixture, packing, spotsigs, token_counts, toxicity
from staffcast.llm.components import _nearest, components
from staffcast.llm.tokens import PieceCache, tokenizer_file
from staffcast.llm.words import shingles, word_hashes

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"
# Made-up odd texts: runs of white space, a special string, other scripts, no spaces, nothing.
ODD = ["", None, " ", "  two  spaces ", "a \n b\n\n  c ", "x<|endoftext|> y  <|endoftext|>", "naïve Ünï çödé 你好 世界",
       "word" * 3000, "it's 12,5% of\u00a0that", "\t tab \r\n line", "same text", "same text"]


def frame(spark, texts, sources=None):
    """Rows with an extra column whose name an operator may use itself."""
    rows = [(i, t, "en", sources[i] if sources else f"s{i % 3}", len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def invented(seed, count, words=60, vocabulary=400):
    """Invented texts over an invented vocabulary, with some common words."""
    rng = random.Random(seed)
    known = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 9))) for _ in range(vocabulary)] + ["the", "of", "and", "is"] * 20
    return [" ".join(rng.choices(known, k=rng.randint(words // 2, words * 2))) for _ in range(count)]


def test_cached_ids_equal_the_library():
    rng = random.Random(3)
    texts = [t or "" for t in ODD] + ["".join(rng.choices("ab é1,.'\n\t  \u2003", k=rng.randint(0, 40))) for _ in range(3000)]
    library = Tokenizer.from_file(tokenizer_file())
    cache = PieceCache(tokenizer_file(), list, lambda parts: sum(parts, []), limit=50)
    assert cache(texts) + cache(texts) == [library.encode(t, add_special_tokens=False).ids for t in texts] * 2


def test_token_counts(spark):
    got = {r.doc_id: r for r in token_counts.token_counts(frame(spark, ODD), limit=10).collect()}
    library = Tokenizer.from_file(tokenizer_file())
    for i, text in enumerate(ODD):
        tokens = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (tokens, len((text or "").encode()), tokens > 10)
    assert token_counts.token_counts(frame(spark, [])).count() == 0


def test_packing_keeps_every_token(spark):
    texts = ODD + invented(1, 300, 90)
    rows = packing.pack_documents(frame(spark, texts), capacity=128, group_rows=200).collect()
    library = Tokenizer.from_file(tokenizer_file())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces))) and all(r.length == 128 for r in pieces[1:])
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
        assert sum(r.length for r in pieces) == len(ids) and pieces[0].start == 0
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 128
    assert len(by_sequence) <= sum(r.length for r in rows) / 128 * 1.05 + 3
    assert packing.pack_documents(frame(spark, [])).count() == 0


def test_local_search_empties_bins():
    # Best fit needs three bins here; exchanging 6 for 4 + 1 leaves two.
    sizes = np.array([6, 5, 4, 3, 1, 1])
    start = [[0, 3], [1, 2], [4, 5]]
    done = packing.local_search([list(b) for b in start], sizes, 10)
    assert len(done) == 2 and sorted(i for b in done for i in b) == list(range(6))
    assert all(sizes[b].sum() <= 10 for b in done)


def test_local_search_needs_fewer_bins_than_best_fit():
    # Made-up lengths, three of which fill a bin exactly; and short ones, of which a bin holds many.
    rng = np.random.default_rng(3)
    first, second = rng.integers(260, 420, 400), rng.integers(260, 330, 400)
    thirds, short = np.concatenate([first, second, 1024 - first - second]), rng.choice([67, 71, 73, 190], 3000)
    for sizes, most in ((thirds, 430), (short, 296)):
        start = packing.best_fit(sizes, 1024)
        done = packing.local_search([list(b) for b in start], sizes, 1024)
        assert len(done) <= most < len(start)
        assert sorted(i for b in done for i in b) == list(range(len(sizes))) and all(sizes[b].sum() <= 1024 for b in done)


def test_highest_quotients(spark):
    rng = random.Random(5)
    groups = {g: [rng.choice([0, 3, 50, 1000]) * rng.random() for _ in range(rng.randint(1, 9))] for g in range(12)}
    rows = [(g, i, float(v), 7 * g + 1) for g, votes in groups.items() for i, v in enumerate(votes)]
    got = mixture.apportion(spark.createDataFrame(rows, "g int, i int, votes double, seats int"), ["g"], "votes", "seats", ["i"])
    quotas = {(r.g, r.i): r.quota for r in got.collect()}
    for g, votes in groups.items():
        won = [0] * len(votes)
        for _ in range(7 * g + 1 if sum(votes) else 0):
            won[max(range(len(votes)), key=lambda i: votes[i] / (2 * won[i] + 1))] += 1
        assert [quotas[g, i] for i in range(len(votes))] == won


def test_mixture_reaches_its_targets(spark):
    sources = ["big"] * 200 + ["mid"] * 60 + [None] * 10 + ["tiny"] * 3
    docs = frame(spark, invented(2, len(sources)), sources)
    mix = mixture.mix_sources(docs, shard_words=2000)
    rows = mix.collect()
    sizes = defaultdict(int)
    for r, s in zip(sorted(rows, key=lambda r: r.doc_id), sources):
        sizes[s] += r.size
    weights = dict(zip(["big", "mid", "tiny", None], [5, 2, 1, 5]))
    total, open_, targets = 1.5 * sum(sizes.values()), set(sizes), {}
    while True:
        level = total / sum(weights[s] for s in open_)
        over = {s for s in open_ if level * weights[s] > 2 * sizes[s]}
        if not over:
            break
        targets |= {s: 2 * sizes[s] for s in over}
        total, open_ = total - sum(2 * sizes[s] for s in over), open_ - over
    targets |= {s: level * weights[s] for s in open_}
    taken = defaultdict(int)
    for r in rows:
        s = sources[r.doc_id]
        assert r.target == pytest.approx(targets[s]) and 0 <= r.taken <= 2 * r.size and r.source_size == sizes[s]
        taken[s] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 16 * (2 + sizes[s] // 2000) for s in sizes)
    assert sorted(map(repr, rows)) == sorted(map(repr, mixture.mix_sources(docs, shard_words=2000).collect()))
    chosen = mixture.mixed_documents(docs, mix)
    assert chosen.columns == docs.columns
    assert sum(len(r.text.split()) for r in chosen.collect()) == sum(taken.values())


def test_mixture_of_odd_and_no_rows(spark):
    docs = frame(spark, ODD, [None] * len(ODD))
    assert mixture.mix_sources(docs).count() == len(ODD)
    assert mixture.mixed_documents(frame(spark, []), mixture.mix_sources(frame(spark, []))).count() == 0


@pytest.mark.parametrize("block_rows", [4, 200])
def test_similar_texts_equal_brute_force(spark, block_rows):
    rng, texts = random.Random(8), list(ODD)
    for base in invented(9, 40, 80):
        texts.append(base)
        for _ in range(rng.choice([0, 0, 1, 9])):
            words = base.split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    sets = [set(shingles(word_hashes(t), 5).tolist()) for t in texts]
    links = {i: {j for j in range(len(texts)) if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
             for i in range(len(texts))}
    got = {r.doc_id: r for r in lsh_forest.similar_texts(frame(spark, texts), block_rows=block_rows).collect()}
    for i in links:
        reach, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reach
            reach |= new
            todo += new
        assert (got[i].n_links, got[i].class_id, got[i].kept) == (len(links[i]), min(reach), i == min(reach)), i


def test_shorter_prefixes_join_what_longer_ones_do():
    rng, met = np.random.default_rng(5), []
    for _ in range(300):
        both = rng.integers(0, 2**63, 80, np.uint64)
        own = [rng.integers(0, 2**63, 10, np.uint64) for _ in range(2)]
        a, b = (lsh_forest.prefixes(np.append(both, o), 4, 6, 3).reshape(4, 4) for o in own)
        shared = a == b
        assert (shared[1:] >= shared[:-1]).all()
        met.append(shared.any(axis=1))
    assert np.mean(met, axis=0) == pytest.approx([lsh_forest.chance(4, depth, 0.8) for depth in (6, 5, 4, 3)], abs=0.09)


def test_search_ends_once_the_least_alike_pair_is_met_surely(spark, monkeypatch):
    texts, searched, search = invented(14, 12, 300), [], lsh_forest._links
    monkeypatch.setattr(lsh_forest, "_links", lambda sets, first, *rest: searched.append(first) or search(sets, first, *rest))
    close = [f"{t} changed" for t in texts]
    assert lsh_forest.similar_texts(frame(spark, texts + close)).where("n_links = 1").count() == 24
    assert searched == [0]
    distant = [" ".join(t.split()[:int(len(t.split()) * 0.82)]) for t in texts]
    assert lsh_forest.similar_texts(frame(spark, texts + distant)).where("n_links = 1").count() == 24
    assert searched == [0, 0, 20, 40]


def test_similar_texts_without_rows(spark):
    assert lsh_forest.without_copies(frame(spark, [])).count() == 0


def test_components_equal_union_by_hand(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    least = {x: x for e in edges for x in e}
    for _ in range(80):
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {x: c for x, c in least.items() if any(x in e and e[0] != e[1] for e in edges)}
    assert len(got) == len({r.node for r in got})


def test_neighbours_of_a_hub_stay_in_their_tasks(spark):
    edges = spark.range(1, 40_000).selectExpr("id AS a", "IF(id % 4 = 0, id - 1, 0L) AS b")
    got = components(edges).groupBy("component").count().collect()
    assert [tuple(r) for r in got] == [(0, 40_000)]
    pairs = edges.selectExpr("b AS node", "a AS other")
    sizes = _nearest(pairs, 100).where("node = 0").groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 1 and sum(r["count"] for r in sizes) == 30_000


def test_fingerprints():
    a, b, c = invented(6, 3, 200)
    own = spotsigs.signatures(a)
    assert spotsigs.fingerprint(own) == spotsigs.fingerprint(spotsigs.signatures(a))
    assert np.array_equal(spotsigs.signatures_of(spotsigs.fingerprint(own)), own)
    assert spotsigs.likeness(own, spotsigs.signatures(a + " " + b[:80])) > 0.7 > 0.1 > spotsigs.likeness(own, spotsigs.signatures(c))
    assert spotsigs.likeness(own[:3], own, least=0.9) == 0
    for text in ODD:
        assert 0 <= spotsigs.likeness(spotsigs.signatures(text), own) <= 1
    assert len(spotsigs.signatures("the of and")) == 1 and len(spotsigs.signatures(None)) == 0


@pytest.mark.parametrize("block_rows", [4, 200])
def test_near_copies_by_fingerprint_equal_brute_force(spark, block_rows):
    rng, texts = random.Random(8), [*ODD]
    for text in invented(9, 12, 150):
        words = text.split()
        texts += [text] + [" ".join(words[:rng.randint(90, 150)] + words[:rng.randint(0, 9)]) for _ in range(8)]
    got = {r.doc_id: r for r in spotsigs.near_copies(frame(spark, texts), block_rows=block_rows).collect()}
    sets = [spotsigs.signatures(t) for t in texts]
    near = [[j for j, b in enumerate(sets) if i != j and len(a) and spotsigs.likeness(a, b, 0.8) >= 0.8] for i, a in enumerate(sets)]
    assert [got[i].n_links for i in range(len(texts))] == [len(n) for n in near] and sum(map(len, near)) > 100
    assert all(got[i].class_id == min([got[j].class_id for j in n], default=i) for i, n in enumerate(near))
    assert all(r.kept == (r.doc_id == r.class_id) and r.class_id <= r.doc_id for r in got.values())
    sizes = np.arange(35, dtype=np.uint32)
    assert spotsigs.likeness(sizes[:28], sizes, 0.8) == 0.8


def test_toxicity_of_held_out_texts_and_neutral_mentions(spark):
    # Made-up sentences: "blarg" stands for an insult and mostly appears next to one group.
    rng, rows = random.Random(2), []
    for i, text in enumerate(invented(12, 900, 30)):
        toxic = i % 3 == 0
        group = "muslim" if rng.random() < (0.9 if toxic else 0.1) else "christian"
        rows.append((f"{text} {group} {'blarg' if toxic else ''}", int(toxic)))
    docs = frame(spark, [t for t, _ in rows])
    labels = spark.createDataFrame([(i, l) for i, (_, l) in enumerate(rows) if i % 5], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scored = {r.doc_id: r.predicted for r in toxicity.score_documents(docs, model).collect()}
    held = [i for i in range(len(rows)) if i % 5 == 0]
    assert np.mean([scored[i] == rows[i][1] for i in held]) > 0.97
    fair = model.score(["a muslim", "a christian"])
    plain = toxicity.train(docs, labels, penalty=0.0).score(["a muslim", "a christian"])
    assert abs(fair[0] - fair[1]) < 0.5 * abs(plain[0] - plain[1])
    assert toxicity.score_documents(frame(spark, ODD), model).where("score between 0 and 1").count() == len(ODD)
    none = toxicity.train(docs, labels.where("toxic = 0"))
    assert toxicity.score_documents(docs, none).agg(F.max("predicted")).first()[0] == 0


def test_toxicity_fit_is_the_least_loss_over_swapped_texts():
    rng = np.random.default_rng(1)
    table = (rng.random((80, 6)) < 0.4).astype(float)
    labels, terms = (rng.random(80) < 0.2 + 0.6 * table[:, 0]).astype(float), [0, 1, 2]

    def loss(weights, bias):
        score = table @ weights + bias
        total = np.log1p(np.exp(score)).sum() - labels @ score + 0.1 * weights @ weights
        for text, own in zip(table, score):
            for i in terms:
                for k in terms:
                    if text[i] and i != k:
                        swapped = text.copy()
                        swapped[i] -= 1
                        swapped[k] += 1
                        total += 3.0 * (swapped @ weights + bias - own) ** 2 / (len(terms) - 1)
        return total

    weights, bias = toxicity.fit(table, labels, np.array(terms), 3.0)
    least = loss(weights, bias)
    for _ in range(50):
        assert loss(weights + rng.normal(0, 0.05, 6), bias + rng.normal(0, 0.05)) > least

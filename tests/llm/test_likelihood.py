"""Text likelihood against sums over all segmentations and the formula of its baseline."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffcast.llm.lattice import Lattice
from staffcast.llm.likelihood import text_likelihood

DOCS = "doc_id long, text string, fold int, word string, count string, row string"  # names that its steps use


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segmentations(text):
    """All ways to cut a text into pieces."""
    if not text:
        yield []
    for i in range(1, len(text) + 1):
        yield from ([text[:i], *rest] for rest in segmentations(text[i:]))


def test_words_add_up_over_all_segmentations(vocabulary):
    lattice = Lattice.load(vocabulary)
    known = {p: w for i, (p, w) in enumerate(zip(lattice.pieces, lattice.logs)) if i not in set(lattice.spelled)}
    words = ["", "a", "the", "thention", "你好啊", "naïve", "🙂x", "1234"]
    uses = np.zeros(len(lattice.pieces))
    for word, got in zip(words, lattice.log_probability(words)):
        total, used = 0.0, np.zeros(len(uses))
        for way in segmentations("▁" + word):
            spelled = [[lattice.spelled[b] for b in p.encode()] if len(p) == 1 and p not in known else p for p in way]
            if all(isinstance(p, list) or p in known for p in spelled):
                ids = [i for p in spelled for i in (p if isinstance(p, list) else [lattice.pieces.index(p)])]
                chance = math.exp(lattice.logs[ids].sum())
                total += chance
                np.add.at(used, ids, chance)
        assert got == pytest.approx(math.log(total), abs=1e-9)
        uses += used / total
    assert np.allclose(lattice.expected_uses(words), uses)
    assert np.exp(lattice.refitted(uses, 5.0).logs).sum() == pytest.approx(1)


@pytest.mark.parametrize("table_size", [3, 1000])
def test_scores_of_texts(spark, vocabulary, table_size):
    rng = random.Random(4)
    parts = ["th", "er", "on", "an", "re", "he", "in", "ed"]
    texts = [None, "", " \n", "a", "The the THE", "É é", "word " * 3000, "x" * 5000, "same", "same"]
    texts += [" ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 80))) for _ in range(300)]
    texts += ["", "qzvwkjxy", "", "", "", "", "thonerin"]
    docs = spark.createDataFrame([(i, t, i % 5, "x", "y", "z") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in text_likelihood(docs, F.col("fold") == 1, vocabulary, table_size=table_size).collect()}
    words = [[*(t or "").encode().lower().split(), b""] for t in texts]
    counts = Counter(w for i, found in enumerate(words) if i % 5 != 1 for w in found)
    total = counts.total()
    for i, found in enumerate(words):
        row = got[i]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in found)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (i % 5 == 1, len(found), total)
        assert row.n_known == sum(counts[w] > 0 for w in found) and row.base_score == pytest.approx(base)
        assert math.isfinite(row.score) and row.score < 0
    # A new word made of known parts is likelier than one made of other letters; the baseline can't tell them apart.
    new, strange = got[len(texts) - 1], got[len(texts) - 6]
    assert new.base_score == pytest.approx(strange.base_score) and new.score > strange.score + 2
    assert got[8].score == pytest.approx(got[9].score)


def test_without_training_texts(spark, vocabulary):
    docs = spark.createDataFrame([(1, "some text", 1, "x", "y", "z"), (None, None, None, None, None, None)], DOCS)
    rows = text_likelihood(docs, F.lit(True), vocabulary).collect()
    assert [(r.n_known, r.train_tokens) for r in rows] == [(0, 0)] * 2 and all(math.isfinite(r.score) for r in rows)
    assert text_likelihood(docs.limit(0), F.lit(True), vocabulary).count() == 0

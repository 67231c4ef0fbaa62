"""Periodic runs against a search of every period from every word."""

from __future__ import annotations

import hashlib
import random

from staffcast.llm.periodic_runs import find_runs, periodic_runs, run_digests, without_repeats

DOCS = "doc_id long, text string, runs string, collapsed string"  # the last two clash with names of the result


def every_run(words, least=12):
    """(start, length, period) of all runs, by trying every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted((s, n, p) for (s, n), p in found.items())


def looping_words(rng):
    """Made-up words that often repeat what stands some words before."""
    words = []
    while len(words) < rng.randint(0, 90):
        if words and rng.random() < 0.5:
            back = rng.randint(1, min(len(words), 20))
            for _ in range(rng.randint(1, 40)):
                words.append(words[-back])
        else:
            words.append(rng.choice("abcd").encode())
    return words


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        words = looping_words(rng)
        least = rng.choice([12, 12, 7, 4])
        assert find_runs(words, least) == every_run(words, least), words


def test_long_loops_take_no_longer_than_reading_them():
    for period in (1, 7, 40):
        words = [b"%d" % (i % period) for i in range(200_000)]
        assert find_runs(words) == [(0, 200_000, period)]


def test_first_period_stays():
    words = "x a b a b a b a b a b a b a b y".encode().split()
    assert find_runs(words) == [(1, 14, 2)]
    assert without_repeats(words, find_runs(words)) == b"x a b y".split()


def test_table_with_odd_rows(spark):
    rng = random.Random(2)
    texts = [None, "", " \t", "short", "no break " * 13, "Same same " * 9, "é " * 30, "é " * 30]
    texts += [" \n".join(w.decode() for w in looping_words(rng)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "z " * 20, "x", "y")], DOCS)
    found = periodic_runs(docs)
    rows = {r.doc_id: r for r in found.collect()}
    digests = {r.doc_id: r for r in run_digests(found).collect()}
    assert len(digests) == len(texts) + 1 and rows[None].runs == [(0, 20, 1)]
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs, row = every_run(words), digests[i]
        assert [tuple(r) for r in rows[i].runs] == runs and row.n_runs == len(runs)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(b" ".join(without_repeats(words, runs))).hexdigest()
        top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert (row.start, row.length, row.period) == top
        assert row.exponent_milli == (1000 * top[1] // top[2] if runs else None)
    assert periodic_runs(docs.limit(0)).count() == 0

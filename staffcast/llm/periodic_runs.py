"""Periodic runs of words: stretches that repeat themselves, such as a line said over and over.

Every text is read once, word by word. The earlier occurrences of what stands
at a word name the lags at which the text matches itself; the length of each
match is carried along its diagonal, and a diagonal that ends with enough
matches gives a run at once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.llm.words import mixed

RUNS = "array<struct<start:long,length:long,period:long>>"


def find_runs(words: list[bytes], least: int = 12) -> list[tuple[int, int, int]]:
    """All runs of a text as (start, length, period), in order.

    A run is a stretch of at least ``least`` words, and of two periods, whose
    smallest period is ``period`` and that no neighbouring word extends. It
    repeats half of ``least`` words in a row at least, so occurrences are
    looked up of windows of that many words, which are rare outside of runs.
    """
    width = (least + 1) // 2
    if len(words) < least:
        return []
    numbers: dict[bytes, int] = {}
    own = mixed(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.uint64) + np.uint64(1))
    windows = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        windows = mixed(windows + own[i:i + len(windows)])
    _, ids, counts = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(counts[ids] > 1)
    earlier: dict[int, list[int]] = defaultdict(list)
    found: dict[tuple[int, int], int] = {}
    active: dict[int, int] = {}

    def close(ended: dict[int, int], last: int) -> None:
        for lag, length in ended.items():
            matched = length + width - 1
            if matched >= max(lag, least - lag):
                run = (last + width - matched - lag, matched + lag)
                found[run] = min(lag, found.get(run, lag))

    before = -1
    for i, window in zip(repeated.tolist(), ids[repeated].tolist()):
        if i != before + 1:
            close(active, before)
            active = {}
        seen = earlier[window]
        places = seen
        if seen:
            # Inside a run, occurrences at multiples of its period give nothing new.
            period = i - seen[-1]
            if active.get(period, 0) >= period:
                start = i - active[period] - period
                inside = bisect_left(seen, start)
                if len(seen) - inside == (i - start) // period:
                    places = [*seen[:inside], seen[-1]]
        now = {i - j: active.pop(i - j, 0) + 1 for j in places}
        if active:
            close(active, i - 1)
        active, before = now, i
        seen.append(i)
    close(active, before)
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def periodic_runs(docs: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every text's periodic runs and write the text with each run's first period only.

    Words are separated by ASCII white space and compared as they are. Nothing
    is shuffled; a task holds one batch of texts at a time.

    Returns per row ``doc_id``, ``runs`` (start, length and period in words, by
    start) and ``collapsed``, the words left, joined by one space. Null, empty
    and short texts have no runs. Repeated rows are kept; other columns are
    ignored.
    """
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                words = bytes(text).split()
                runs = find_runs(words, least)
                rows.append((doc_id, [dict(zip(("start", "length", "period"), r)) for r in runs],
                             b" ".join(without_repeats(words, runs)).decode("utf-8", "replace")))
            yield pd.DataFrame(rows, columns=["doc_id", "runs", "collapsed"])

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).mapInPandas(
        scan, f"doc_id {docs.schema[id_col].dataType.simpleString()}, runs {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One row of fixed width per text: its number of runs, the longest one and digests of the rest.

    Takes the result of :func:`periodic_runs`. Of runs of equal length the
    first counts, then the one with the smallest period; a text without runs
    has nulls. ``exponent_milli`` says how often the run holds its period, in
    thousandths.
    """
    order = "(a, b) -> CASE WHEN a.length != b.length THEN int(sign(b.length - a.length)) ELSE int(sign(a.start - b.start)) END"
    longest = F.expr(f"try_element_at(array_sort(runs, {order}), 1)")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("top"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")

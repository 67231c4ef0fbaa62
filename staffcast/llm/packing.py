"""Pack tokenized documents into training sequences of fixed length.

Each group of pieces starts from a best-fit packing. A local search then moves
documents between underfull sequences, exchanging one for one or two for one,
so that the squared fill grows until the emptiest sequences are empty.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import combinations
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.streams import stored
from staffcast.llm.tokens import PieceCache, ids_bytes, piece_cache, slices, tokenizer_file
from staffcast.sources.tables import read_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Put each item, largest first, where it leaves the least room; returns item indexes per bin."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[k].append(i)
        else:
            room, k = capacity, len(bins)
            bins.append([i])
        if room > size:
            by_room[room - size].append(k)
            rooms |= 1 << (room - size)
    return bins


def _choices(items: list[int], sizes: list[int]) -> tuple[dict[int, tuple[int, ...]], dict[int, tuple[int, ...]]]:
    """Single items and pairs of a bin by their size, one for each.

    Items of one size are alike, and a bin has room for few different sizes, so
    these stay few however many items it holds.
    """
    by_size: dict[int, list[int]] = {}
    for i in items:
        by_size.setdefault(sizes[i], []).append(i)
    singles = {size: (same[0],) for size, same in by_size.items()}
    pairs = {2 * size: (same[0], same[1]) for size, same in by_size.items() if len(same) > 1}
    pairs |= {a + b: singles[a] + singles[b] for a, b in combinations(by_size, 2)}
    return singles, pairs


def _exchange(low: list[int], other: list[int], sizes: list[int], room: int) -> bool:
    """Make the best exchange that moves tokens from ``low`` into ``other``; False if there is none.

    One item is given for none, one or two, or two for one.
    """
    best, give, take = 0, (), ()
    ones, twos = _choices(low, sizes)
    back_ones, back_twos = _choices(other, sizes)
    for given, back in ((ones, {0: ()} | back_twos | back_ones), (twos, back_ones)):
        sums = sorted(back)
        for size, items in given.items():
            at = bisect_left(sums, size - room)  # the least to take back that makes it fit
            if at < len(sums) and size - sums[at] > best:
                best, give, take = size - sums[at], items, back[sums[at]]
    if not best:
        return False
    low[:] = [i for i in low if i not in give] + list(take)
    other[:] = [j for j in other if j not in take] + list(give)
    return True


def local_search(bins: list[list[int]], sizes: np.ndarray, capacity: int, reach: int = 200) -> list[list[int]]:
    """Empty bins by moves and swaps between underfull ones.

    Every exchange moves tokens into the fuller bin, which raises the sum of
    squared fills. The search ends when no exchange is left or the free room
    adds up to less than a bin. More than ``reach`` underfull bins are searched
    in parts of that size with like fills, so time grows with their number.
    """
    size = sizes.tolist()
    fill = [sum(size[i] for i in b) for b in bins]
    order = sorted((k for k in range(len(bins)) if fill[k] < capacity), key=fill.__getitem__)
    parts = ceil(len(order) / reach)
    for first in range(parts):
        underfull, moved = order[first::parts], True
        while moved and sum(capacity - fill[k] for k in underfull) >= capacity:
            moved = _empty_bins(underfull, bins, fill, size, capacity)
            underfull = sorted((k for k in underfull if 0 < fill[k] < capacity), key=fill.__getitem__)
    return [b for b in bins if b]


def _empty_bins(order: list[int], bins: list[list[int]], fill: list[int], size: list[int], capacity: int) -> bool:
    """Move what is possible out of each bin, the emptiest first, into the fuller ones; False if nothing moved."""
    any_moved = False
    for at, low in enumerate(order):
        moved = True
        while bins[low] and moved:
            moved = False
            for k in reversed(order[at + 1:]):
                if fill[low] <= fill[k] < capacity and bins[low] and _exchange(bins[low], bins[k], size, capacity - fill[k]):
                    total = fill[k] + fill[low]
                    fill[k] = sum(size[i] for i in bins[k])
                    fill[low] = total - fill[k]
                    moved = any_moved = True
    return any_moved


def pieces(docs: DataFrame, capacity: int, end_id: int, path: str, id_col: str, text_col: str) -> DataFrame:
    """Token pieces of every document: whole if it fits, else cut so that only the first may be short."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = piece_cache(("ids", path), lambda: PieceCache(path, np.ndarray.tobytes, b"".join))
        end = ids_bytes([end_id])
        for frame in frames:
            ids, texts = frame["doc_id"].tolist(), frame["text"].tolist()
            rows = []
            for part in slices(texts):
                for doc, tokens in zip(ids[part], cache(texts[part])):
                    tokens += end
                    total = len(tokens) // 4
                    at, stop = 0, total - (ceil(total / capacity) - 1) * capacity
                    for n in range(ceil(total / capacity)):
                        rows.append((doc, n, at, stop - at, zlib.crc32(tokens[4 * at:4 * stop])))
                        at, stop = stop, stop + capacity
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).mapInPandas(cut, PIECES)


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text", group_rows: int = 20_000) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Pieces are dealt evenly into groups of about ``group_rows`` and packed
    group by group; a larger group packs slightly tighter and takes one task
    longer. Only the pieces' lengths are shuffled, never their tokens.

    Returns per piece ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset``. A null text counts as empty and still takes
    its end token. Repeated rows are packed as often as they occur; other
    columns are ignored; no rows give no sequences.
    """
    cut = stored(pieces(docs, capacity, end_id, tokenizer_file(tokenizer), id_col, text_col), "pieces")
    groups = max(1, round(cut.count() / group_rows))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "piece"], ignore_index=True)
        sizes = frame["length"].to_numpy()
        bins = local_search(best_fit(sizes, capacity), sizes, capacity)
        order = np.fromiter((i for b in bins for i in b), np.int64, len(frame))
        counts = [len(b) for b in bins]
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.repeat(before[np.cumsum([0, *counts[:-1]])], counts)
        out = frame.iloc[order].copy()
        out["sequence_id"] = (int(frame["pack"].iloc[0]) << 32) + np.repeat(np.arange(len(bins)), counts)
        out["offset"] = before - first
        return out.drop(columns="pack")

    dealt = cut.withColumn("pack", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("pack").applyInPandas(pack, PIECES + ", sequence_id long, offset long")


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 1024 tokens from all documents."""
    return pack_documents(read_table(spark, folder, "documents"))

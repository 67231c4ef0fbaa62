"""Document fingerprints from spot signatures.

A signature is a common word followed by a chain of the next content words.
Such chains sit in running prose and hardly ever in menus or lists. A
fingerprint is the set of a text's signatures, and two fingerprints are alike
as far as their sets overlap. To find near copies in a corpus, documents are
partitioned by the size of their sets and meet on their rarest signatures.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.llm.components import components
from staffcast.llm.lsh_forest import overlaps
from staffcast.llm.streams import runs, spanning_edges, stored
from staffcast.llm.words import mixed, shingles, word_hashes


def signatures(text: str | None, chain: int = 2) -> np.ndarray:
    """The sorted 32-bit signatures of a whole text.

    The text's start counts as an anchor too, and the last chains may be
    shorter. A text without common words takes every content word whose hash
    is divisible by 8 as an anchor; one without content words is a single
    chain. Null, empty and wordless texts have none.
    """
    words = word_hashes(text)
    if not len(words):
        return np.empty(0, np.uint32)
    common = (words & np.uint64(1)).astype(bool)
    content = np.flatnonzero(~common)
    if not len(content):
        return (shingles(words, len(words)) >> np.uint64(32)).astype(np.uint32)
    anchors = np.flatnonzero(common if common.any() else (words & np.uint64(14)) == 0)
    heads = np.append(np.uint64(3), words[anchors])
    follow = np.append(0, np.searchsorted(content, anchors, side="right"))
    heads, follow = heads[follow < len(content)], follow[follow < len(content)]
    padded = np.append(words[content], np.zeros(chain, np.uint64))
    out = heads
    for i in range(chain):
        out = mixed(out * np.uint64(3) + padded[follow + i])
    return np.unique((out >> np.uint64(32)).astype(np.uint32))


def fingerprint(found: np.ndarray) -> str:
    """A signature set as text: base64 of its sorted little-endian 32-bit numbers."""
    return base64.b64encode(found.astype("<u4").tobytes()).decode()


def signatures_of(text: str) -> np.ndarray:
    """The signature set that a fingerprint holds."""
    return np.frombuffer(base64.b64decode(text), "<u4")


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; two empty sets are equal.

    Pairs whose sizes alone keep them under ``least`` give 0 without a comparison.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if min(len(a), len(b)) / max(len(a), len(b)) < least:
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def meeting_keys(found: np.ndarray, threshold: float, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Keys of which two signature sets share one if their likeness is at least ``threshold``.

    Such sets share one of their rarest signatures, and their sizes lie in the
    same or in neighbouring partitions. ``known`` holds frequent signatures in
    order, with their ``counts``; others count as rarer.
    """
    at = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
    often = np.where(known[at] == found, counts[at], 0) if len(known) else np.zeros(len(found))
    rarest = found[np.lexsort((found, often))[:len(found) - ceil(threshold * len(found) - 1e-6) + 1]].astype(np.uint64)
    # A little wider than the threshold asks for, so rounding can't part two sets.
    partition = int(log(len(found)) / (log(1 / threshold) + 1e-9))
    return np.concatenate([mixed(rarest + (np.uint64(p) << np.uint64(32))) for p in (partition, partition + 1)]).view(np.int64)


def near_copies(docs: DataFrame, threshold: float = 0.8, chain: int = 2, sample_rows: int = 20_000, frequent: int = 100_000,
                block_rows: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose signature sets have a Jaccard similarity of at least ``threshold``, above 0.

    All such pairs are found. Up to ``frequent`` signatures are ranked by their
    number in ``sample_rows`` documents, which only saves comparisons. Equal
    sets are compared once; documents that meet in large numbers are cut into
    blocks of ``block_rows`` that are compared two by two in separate tasks.

    Returns one row per document: ``doc_id``, ``n_links`` (other documents
    linked directly), ``class_id`` (smallest id reachable by links) and
    ``kept`` (the row whose id that is). Null and wordless texts link with
    nothing. Repeated ids are not expected; other columns are ignored.
    """

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "signs": [signatures(t, chain).astype("<u4").tobytes() or None for t in frame["text"]]})

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    signed = stored(texts.mapInPandas(sign, "doc_id long, signs binary"), "fingerprints")
    single = stored(signed.where("signs is not null").groupBy("signs").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies")), "sets")
    found = _links(single, threshold, sample_rows, frequent, block_rows)
    links = found.where("other is null").groupBy("rep").agg(F.sum("links").alias("links"))
    groups = components(found.where("other is not null"), "rep", "other").withColumnRenamed("node", "rep")
    classes = single.join(links, "rep", "left").join(groups, "rep", "left").select(
        "signs", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("class_id"))
    out = signed.join(classes, "signs", "left").select(
        "doc_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("class_id", "doc_id").alias("class_id"))
    return out.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def _links(single: DataFrame, threshold: float, sample_rows: int, frequent: int, block_rows: int) -> DataFrame:
    """Numbers of links (``rep``, ``links``) and edges (``rep``, ``other``) that connect whatever is linked."""

    def listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for signs in frame["signs"]:
                yield pd.DataFrame({"sign": np.frombuffer(signs, "<u4").astype(np.int64)})

    sample = single.select("rep", "signs").orderBy(F.xxhash64("rep")).limit(sample_rows)
    ranked = sample.mapInPandas(listed, "sign long").groupBy("sign").agg(F.count("*").alias("n")).where("n > 1")
    ranked = ranked.orderBy(F.desc("n"), "sign").limit(frequent).toPandas().sort_values("sign")
    known, counts = ranked["sign"].to_numpy(), ranked["n"].to_numpy()

    def key(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"rep": frame["rep"], "keys": [
                meeting_keys(np.frombuffer(s, "<u4"), threshold, known, counts) for s in frame["signs"]]})

    leaves = stored(single.select("rep", "signs").mapInPandas(key, "rep long, keys array<long>"), "keys").select("rep", F.explode("keys").alias("node"))
    nodes = leaves.groupBy("node").agg(F.count("*").alias("size"), F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("members"))
    # Many signatures are shared by the same documents, which meet on one of them only.
    nodes = nodes.where("size > 1").groupBy("size", "members").agg(F.min("node").alias("node"))
    nodes = nodes.select("node", F.ceil(F.col("size") / block_rows).alias("blocks"))
    joined = leaves.join(nodes, "node").groupBy("rep").agg(F.collect_list(F.struct("node", "blocks")).alias("nodes"))
    own = F.pmod(F.xxhash64("rep"), F.col("n.blocks"))
    dealt = single.join(joined, "rep").withColumn("n", F.explode("nodes")).withColumn("own", own).withColumn(
        "with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n.blocks") - 1)))
    dealt = dealt.select("rep", "copies", "signs", "own", F.col("nodes.node").alias("nodes"), F.col("n.node").alias("node"), F.xxhash64(
        "n.node", F.least("own", "with"), F.greatest("own", "with")).alias("block"), (F.col("own") == F.col("with")).alias("inner"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in runs(frames, "block"):
            if len(block) > 1:
                yield from _compare(block, threshold)

    met = dealt.repartition("block").sortWithinPartitions("block", "rep")
    return stored(met.mapInPandas(compare, "rep long, other long, links long"), "links")


def _compare(block: pd.DataFrame, threshold: float) -> Iterator[pd.DataFrame]:
    """Exact links in one block, or between two blocks, of pairs that meet on no smaller key."""
    reps, copies, own = (block[c].to_numpy() for c in ("rep", "copies", "own"))
    sets = [np.frombuffer(s, "<u4") for s in block["signs"]]
    size = np.array([len(s) for s in sets])
    both = overlaps(sets)
    hit = both >= threshold * (size[:, None] + size - both) - 1e-6
    np.fill_diagonal(hit, False)
    if not block["inner"].iloc[0]:
        hit &= own[:, None] != own
    node = block["node"].iloc[0]
    smaller = [{n for n in nodes if n < node} for nodes in block["nodes"]]
    for i, j in zip(*np.nonzero(hit)):
        hit[i, j] = smaller[i].isdisjoint(smaller[j])
    linked = hit.any(1)
    if not linked.any():
        return
    yield pd.DataFrame({"rep": reps[linked], "other": None, "links": (hit * copies).sum(1)[linked]}).astype({"other": "Int64"})
    a, b = np.array(spanning_edges(hit, np.arange(len(reps)), np.arange(len(reps)), len(reps))).T
    yield pd.DataFrame({"rep": reps[a], "other": pd.array(reps[b], "Int64"), "links": 0})

"""Similarity join of texts on word shingles through a forest of MinHash tries.

Every tree has a signature of minimum hashes for each text; a node of its trie
holds the texts whose signatures start alike. The search begins at long
prefixes, where only close copies meet, and shortens them level by level until
pairs as unlike as those found so far are met with the target recall. Texts that
meet are compared exactly on their shingles, once for all trees and levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.components import components
from staffcast.llm.streams import runs, spanning_edges, stored
from staffcast.llm.words import mixed, shingles, word_hashes
from staffcast.sources.tables import read_table


def chance(trees: int, depth: int, likeness: float) -> float:
    """Chance that two texts of this Jaccard similarity share a prefix of ``depth`` hashes in some tree."""
    return 1 - (1 - likeness ** depth) ** trees


def prefix_depth(trees: int, longest: int, threshold: float, recall: float) -> int:
    """The longest prefix at which some tree joins a pair of ``threshold`` similarity with chance ``recall``."""
    depth = longest
    while depth > 1 and chance(trees, depth, threshold) < recall:
        depth -= 1
    return depth


@lru_cache
def _factors(count: int) -> tuple[np.ndarray, np.ndarray]:
    seeds = mixed(np.arange(1, 2 * count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return seeds[:count, None] | np.uint64(1), seeds[count:, None]


def prefixes(found: np.ndarray, trees: int, longest: int, shortest: int) -> np.ndarray:
    """A text's nodes in all trees: those of the ``longest`` prefixes first, then of each shorter one."""
    factor, shift = _factors(trees * longest)
    least = np.full(trees * longest, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 4096):
        least = np.minimum(least, (factor * found[start:start + 4096] + shift).min(axis=1))
    levels = [np.arange(trees, dtype=np.uint64)]
    for level in least.reshape(trees, longest).T:
        levels.append(mixed(levels[-1] + level))
    return np.concatenate(levels[:shortest - 1:-1]).view(np.int64)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Numbers of common elements between all pairs of sorted sets."""
    size = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), size)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.append(False, values[1:] != values[:-1]))
    shared = np.bincount(column)[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    out = np.zeros((len(sets), len(sets)), np.float32)
    step = max(256, 4_000_000 // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        low, high = np.searchsorted(column, [start, start + step])
        table = np.zeros((len(sets), min(step, int(column[-1]) + 1 - start)), np.float32)
        table[owner[low:high], column[low:high] - start] = 1
        out += table @ table.T
    np.fill_diagonal(out, size)
    return out


def similar_texts(docs: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.9999, trees: int = 20,
                  longest: int = 6, block_rows: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link texts whose sets of ``width``-word runs have a Jaccard similarity of at least ``threshold``.

    Words are compared by their letters and digits in lower case. Texts with
    the same words are compared once. A node with many texts is cut into
    blocks of ``block_rows`` that are compared two by two in separate tasks.

    Prefixes start at ``longest`` hashes. They are shortened until the least
    alike pair found so far would be met with chance ``recall``, at most to
    where that holds for any pair at the threshold.

    Returns one row per document: ``doc_id``, ``n_links`` (other documents
    linked directly), ``class_id`` (smallest id reachable by links) and
    ``kept`` (the row whose id that is). A text shorter than ``width`` words is
    one run; null and wordless texts link with nothing. Rows that repeat an id
    count as copies of it; other columns are ignored.
    """
    shortest = prefix_depth(trees, longest, threshold, recall)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"].tolist(), frame["text"]):
                words = word_hashes(text)
                key = xxhash.xxh3_128_digest(words.tobytes()) if len(words) else None
                rows.append((doc_id, key, prefixes(shingles(words, width), trees, longest, shortest) if len(words) else None))
            yield pd.DataFrame(rows, columns=["doc_id", "words", "keys"])

    signed = stored(texts.mapInPandas(sign, "doc_id long, words binary, keys array<long>"), "signatures")
    single = signed.where("words is not null").groupBy("words").agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.min("keys").alias("keys"))
    single = stored(single, "texts")
    sets = _meeting_texts(texts, single, trees, width, block_rows)
    found = None
    for depth in range(longest, shortest - 1, -1):
        level = _links(sets, (longest - depth) * trees, trees, threshold)
        found = level if found is None else found.unionByName(level)
        least = found.agg(F.min("least")).first()[0]
        if least is not None and chance(trees, depth, least) >= recall:
            break
    links = found.where("other is null").groupBy("rep").agg(F.sum("links").alias("links"))
    groups = components(found.where("other is not null"), "rep", "other").withColumnRenamed("node", "rep")
    classes = single.join(links, "rep", "left").join(groups, "rep", "left").select(
        "words", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("class_id"))
    out = signed.select("doc_id", "words").join(classes, "words", "left").select(
        "doc_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("class_id", "doc_id").alias("class_id"))
    return out.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def _meeting_texts(texts: DataFrame, single: DataFrame, trees: int, width: int, block_rows: int) -> DataFrame:
    """Shingles of all texts that share a node with another, and the nodes at which to compare them."""
    ends = single.select("rep", F.posexplode(F.slice("keys", -trees, trees)).alias("tree", "node"))
    shared = ends.groupBy("tree", "node").agg(F.count("*").alias("size")).where("size > 1").drop("size")
    met = stored(single.join(ends.join(shared, ["tree", "node"]).select("rep").distinct(), "rep").select("rep", "copies", "keys"), "met")
    leaves = met.select("rep", F.posexplode("keys").alias("place", "node"))
    nodes = leaves.groupBy("place", "node").agg(
        F.count("*").alias("size"), F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("members"))
    # Nodes often hold the same texts; these are compared at the longest prefix, in the first tree.
    nodes = nodes.where("size > 1").groupBy("size", "members").agg(F.min(F.struct("place", "node")).alias("at"))
    nodes = nodes.select("at.*", F.ceil(F.col("size") / block_rows).alias("blocks"))
    joined = leaves.join(nodes, ["place", "node"]).groupBy("rep").agg(F.collect_list(F.struct("place", "node", "blocks")).alias("nodes"))
    rows = met.join(joined, "rep").join(texts.withColumnRenamed("doc_id", "rep"), "rep")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(runs=[shingles(word_hashes(t), width).tobytes() for t in frame["text"]]).drop(columns="text")

    return stored(rows.mapInPandas(
        cut, "rep long, copies long, keys array<long>, nodes array<struct<place:int,node:long,blocks:long>>, runs binary"), "shingles")


def _links(sets: DataFrame, first: int, trees: int, threshold: float) -> DataFrame:
    """Links between texts that meet at one level of the tries, whose nodes start at place ``first``.

    Gives numbers of links (``rep``, ``links``) with the smallest likeness among
    them, and edges (``rep``, ``other``) that connect whatever is linked.
    """
    own = F.pmod(F.xxhash64("rep"), F.col("n.blocks"))
    # A text meets every block of its node once: pairs of blocks, the smaller first.
    dealt = sets.withColumn("n", F.explode("nodes")).where(F.col("n.place").between(first, first + trees - 1)).withColumn(
        "own", own).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n.blocks") - 1)))
    dealt = dealt.select("rep", "copies", F.slice("keys", 1, first + trees).alias("keys"), "runs", "own", F.col("n.place").alias("place"), F.xxhash64(
        "n.place", "n.node", F.least("own", "with"), F.greatest("own", "with")).alias("block"), (F.col("own") == F.col("with")).alias("inner"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in runs(frames, "block"):
            block = block[~block["rep"].duplicated()]
            if len(block) > 1:
                yield from _compare(block, threshold)

    met = dealt.repartition("block").sortWithinPartitions("block", "rep")
    return stored(met.mapInPandas(compare, "rep long, other long, links long, least double"), "links")


def _compare(block: pd.DataFrame, threshold: float) -> Iterator[pd.DataFrame]:
    """Exact links in one block, or between two blocks, of pairs that meet at no earlier place."""
    reps, copies = block["rep"].to_numpy(), block["copies"].to_numpy()
    sets = [np.frombuffer(r, np.uint64) for r in block["runs"]]
    size = np.array([len(s) for s in sets])
    both = overlaps(sets)
    hit = both >= threshold * (size[:, None] + size - both) - 1e-6
    np.fill_diagonal(hit, False)
    if not block["inner"].iloc[0]:
        own = block["own"].to_numpy()
        hit &= own[:, None] != own
    i, j = np.nonzero(hit)
    if not len(i):
        return
    keys = np.stack(block["keys"])
    for start in range(0, len(i), 50_000):
        part = slice(start, start + 50_000)
        first = (keys[i[part]] == keys[j[part]]).argmax(axis=1)
        hit[i[part], j[part]] = first == block["place"].iloc[0]
    linked = hit.any(1)
    least = np.where(hit, both / (size[:, None] + size - both), 1.0).min(1)
    yield pd.DataFrame({"rep": reps[linked], "other": None, "links": (hit * copies).sum(1)[linked], "least": least[linked]}).astype({"other": "Int64"})
    edges = spanning_edges(hit, np.arange(len(reps)), np.arange(len(reps)), len(reps))
    if edges:
        a, b = np.array(edges).T
        yield pd.DataFrame({"rep": reps[a], "other": pd.array(reps[b], "Int64"), "links": 0, "least": None}).astype({"least": "float64"})


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each class only the one with the smallest ``doc_id`` stays.

    Rows without an id stay, and so do rows that repeat the id of one that stays.
    """
    dropped = similar_texts(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def similar_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents, on runs of five words."""
    return similar_texts(read_table(spark, folder, "documents"))

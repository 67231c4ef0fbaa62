"""Ranked lexical search: the best documents of each query, without scoring all of them.

Documents are searched in shards. A shard keeps, for each query term, the list
of its documents with their impact, and over each list a sparse table that
gives the greatest impact within any stretch in two look-ups. The sum of these
maxima bounds what a stretch of documents can score. The search takes the most
promising stretches first, scores the document of greatest impact in each, and
goes on with what lies left and right of it, until no stretch can beat the
results found.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffcast.llm.streams import stored
from staffcast.sources.tables import read_table

# Letters and digits of ASCII in lower case and all else beyond ASCII make up terms; the rest stands for a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
MATCHES = "query long, doc_id long, score long"


def terms(text: bytes | None) -> list[bytes]:
    """A text's terms in order: stretches of ASCII letters and digits, lower-cased, and of other scripts."""
    return bytes(text).translate(TERM_BYTES).split() if text else []


class Shard:
    """Posting lists of some documents with a sparse table of maxima over each list.

    ``doc``, ``term`` and ``impact`` are parallel arrays, one entry per posting;
    document numbers follow the order in which equal scores rank.
    """

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int):
        order = np.lexsort((doc, term))
        self.doc, self.impact, term = doc[order], impact[order], term[order]
        self.start = np.searchsorted(term, np.arange(terms + 1))
        self.key = term.astype(np.int64) << 32 | self.doc
        # Level k holds the place of the greatest impact among 2^k postings, the first of equals.
        self.best = [np.arange(len(term), dtype=np.int32)]
        longest = int(np.diff(self.start).max(initial=0))
        while 2 << len(self.best) - 1 <= longest:
            half, level = 1 << len(self.best) - 1, self.best[-1]
            later = level[np.minimum(np.arange(len(level)) + half, len(level) - 1)]
            self.best.append(np.where(self.impact[later] > self.impact[level], later, level))
        self.best = np.stack(self.best)

    def greatest(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Impact and place of the greatest posting in each stretch ``low:high``; impact 0 in empty ones."""
        size = high - low
        some = size > 0
        level = np.frexp(np.maximum(size, 1))[1] - 1
        last = self.best.shape[1] - 1
        left = self.best[level, np.minimum(low, last)]
        right = self.best[level, np.clip(high - (1 << level), 0, last)]
        place = np.where(self.impact[right] > self.impact[left], right, left)
        return np.where(some, self.impact[place], 0), place

    def places(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Where each document (rows) stands, or would stand, in each term's list (columns)."""
        return np.searchsorted(self.key, terms[None, :].astype(np.int64) << 32 | docs[:, None])

    def search(self, query: np.ndarray, weight: np.ndarray, k: int, floor: int = 0, width: int = 256) -> list[tuple[int, int]]:
        """The ``k`` best documents as (score, document) with scores above ``floor``.

        ``query`` holds distinct terms, ``weight`` what an impact of each counts.
        Up to ``width`` stretches are bounded at once.
        """
        held = self.start[query + 1] > self.start[query]
        query, weight = query[held], weight[held]
        if not len(query):
            return []
        low, high = self.start[query][None, :], self.start[query + 1][None, :]
        first = np.zeros(1, np.int64)
        open_: list[tuple] = [self._bounded(first, low, high, weight)]
        bound, first, low, high, top = open_[0]
        results: list[tuple[int, int]] = []  # (-score, document), best first
        while len(bound):
            # A stretch stays while its bound could still enter the results; equal scores rank by document.
            if len(results) == k:
                least, last = -results[-1][0], results[-1][1]
                keep = (bound > least) | ((bound == least) & (first < last))
            else:
                keep = bound > floor
            bound, first, low, high, top = (x[keep] for x in (bound, first, low, high, top))
            if not len(bound):
                break
            order = np.lexsort((first, -bound))
            now, rest = order[:width], order[width:]
            split = top[now]
            at = self.places(query, split)
            here = np.minimum(at, len(self.doc) - 1)
            inside = (at < high[now]) & (self.doc[here] == split[:, None])
            score = (np.where(inside, self.impact[here], 0) * weight).sum(axis=1)
            results = sorted(results + [(-s, d) for s, d in zip(score.tolist(), split.tolist()) if s > floor])[:k]
            parts = self._bounded(np.concatenate([first[now], split + 1]), np.concatenate([low[now], at + inside]),
                                  np.concatenate([at, high[now]]), weight)
            bound, first, low, high, top = (np.concatenate([x[rest], y]) for x, y in zip((bound, first, low, high, top), parts))
        return [(-s, d) for s, d in results]

    def _bounded(self, first, low, high, weight) -> tuple:
        """Stretches of documents with their bound and the document of greatest weighted impact."""
        impact, place = self.greatest(low, high)
        impact = impact * weight
        top = self.doc[place[np.arange(len(place)), impact.argmax(axis=1)]]
        return impact.sum(axis=1), first, low, high, top


def term_postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document's length in terms and how often it holds the terms that ``numbers`` lists.

    Takes ``doc_id`` and ``text``; documents without terms are left out.
    """
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        look = known.value
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"].tolist(), frame["text"]):
                found = terms(text)
                if found:
                    held = Counter(filter(look.__contains__, found))
                    rows.append((doc_id, len(found), [look[t] for t in held], list(held.values())))
            yield pd.DataFrame(rows, columns=["doc_id", "length", "terms", "times"])

    text = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return text.mapInPandas(count, "doc_id long, length long, terms array<int>, times array<int>")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 20, block_queries: int = 5000, shard_postings: int = 2_000_000,
                  id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id",
                  query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that match each query best, over all documents.

    A term weighs floor(1000 ln((2N+2) / (2df+1))) for N documents with terms,
    of which df hold it. A document that holds it tf times scores weight *
    (10^9 tf div (1000 tf + 12 m)) for each time the query has it, where m is
    75 + (25 * its length * N div the length of all). All but the logarithm is
    in whole numbers, so results don't depend on how documents are dealt.

    Queries go against all documents in blocks of ``block_queries``; only a
    block's queries and their term weights are sent to tasks. A task holds the
    few more than ``shard_postings`` postings and passes on ``k`` results a query.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal
    scores rank by ``doc_id``. Only scores above 0 count, so a null or empty
    query has no rows. Rows that repeat a document's id are documents of their
    own, those without an id are left out; repeated query rows count once.
    Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    asked = queries.select(F.col(query_id_col).cast("long"), F.col(query_text_col)).distinct().toLocalIterator()
    out = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    while block := list(islice(asked, block_queries)):
        out = out.unionByName(_search_block(docs, block, k, shard_postings))
    return out


def _search_block(docs: DataFrame, block: list, k: int, shard_postings: int) -> DataFrame:
    spark = docs.sparkSession
    wanted = [Counter(terms(text.encode())) if text else Counter() for _, text in block]
    numbers = {t: i for i, t in enumerate(sorted(set().union(*wanted)))}
    postings = stored(term_postings(docs, numbers), "postings")
    total = postings.agg(F.count("*").alias("n"), F.coalesce(F.sum("length"), F.lit(0)).alias("length")).first()
    held = np.zeros(len(numbers), np.int64)
    for term, df in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = df
    weights = np.floor(1000 * np.log((2 * total.n + 2) / (2 * held + 1))).astype(np.int64)
    asked = []
    for counts in wanted:
        own = np.array([numbers[t] for t in counts], np.int64)
        asked.append((own, weights[own] * np.array(list(counts.values()), np.int64)))
    sent = spark.sparkContext.broadcast(asked)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple[int, int]]] = [[] for _ in sent.value]  # (-score, doc_id)
        for rows in _shards(frames, shard_postings):
            rows = rows.sort_values("doc_id")
            size = rows["terms"].str.len().to_numpy(np.int64)
            times = np.concatenate(rows["times"].to_list()).astype(np.int64)
            norm = 75 + 25 * rows["length"].to_numpy() * total.n // total.length
            impact = 10 ** 9 * times // (1000 * times + 12 * np.repeat(norm, size))
            shard = Shard(np.repeat(np.arange(len(rows)), size), np.concatenate(rows["terms"].to_list()), impact, len(numbers))
            ids = rows["doc_id"].to_numpy()
            for i, (query, weight) in enumerate(sent.value):
                floor = -best[i][-1][0] - 1 if len(best[i]) == k else 0
                new = [(-score, int(ids[doc])) for score, doc in shard.search(query, weight, k, floor)]
                best[i] = sorted(best[i] + new)[:k]
        found = [(i, doc, -score) for i, results in enumerate(best) for score, doc in results]
        yield pd.DataFrame(found, columns=["query", "doc_id", "score"])

    matches = postings.mapInPandas(search, MATCHES)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], "query long, item_id long")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def _shards(frames: Iterator[pd.DataFrame], postings: int) -> Iterator[pd.DataFrame]:
    """Join a partition's batches until they hold ``postings`` postings."""
    held, size = [], 0
    for frame in frames:
        if len(frame):
            held.append(frame)
            size += int(frame["terms"].str.len().sum())
        if size >= postings:
            yield pd.concat(held)
            held, size = [], 0
    if held:
        yield pd.concat(held)


def ranked_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find where its text may have leaked."""
    return ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

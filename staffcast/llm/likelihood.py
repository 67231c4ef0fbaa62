"""How probable a language model of the corpus finds each text.

A word may be written whole, by its count in the training texts, or in pieces
of a subword vocabulary, over all segmentations (see
:class:`~staffcast.llm.lattice.Lattice`); its probability is the sum of both.
So words that no training text has still get their due. Words of a text tend to
come again, which each text's own counts allow for.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from math import lgamma, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.lattice import Lattice
from staffcast.llm.streams import stored
from staffcast.sources.tables import read_table

END = b""  # stands for a text's end among its words


def tokens(text: bytes) -> list[bytes]:
    """A text's words between ASCII white space with A-Z in lower case, then its end."""
    return [*bytes(text).lower().split(), END]


def word_counts(docs: DataFrame, held: int = 500_000) -> DataFrame:
    """Every word of the texts with its number in training texts, 0 for words that only others have.

    Takes ``text`` and ``held_out``. Tasks add up what they read and pass it
    on whenever they hold ``held`` distinct words.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, other = Counter(), set()
        for frame in frames:
            for text, out in zip(frame["text"], frame["held_out"]):
                (other if out else known).update(tokens(text))
                if len(known) + len(other) > held:
                    yield rows(known, other)
                    known, other = Counter(), set()
        yield rows(known, other)

    def rows(known: Counter, other: set) -> pd.DataFrame:
        unseen = list(other.difference(known))
        return pd.DataFrame({"word": [*known, *unseen], "count": [*known.values(), *[0] * len(unseen)]})

    return docs.select("text", "held_out").mapInPandas(count, "word binary, count long").groupBy("word").agg(
        F.sum("count").alias("count"))


def fit_pieces(lattice: Lattice, counts: DataFrame, rounds: int, trust: float) -> Lattice:
    """Weigh the vocabulary's pieces by their expected uses in the distinct training words.

    One row per piece reaches the driver, so no more than the vocabulary holds.
    """
    for _ in range(rounds):
        sent = counts.sparkSession.sparkContext.broadcast(lattice)

        def expect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            uses = np.zeros(len(sent.value.pieces))
            for frame in frames:
                uses += sent.value.expected_uses([bytes(w).decode("utf-8", "replace") for w in frame["word"]])
            used = np.flatnonzero(uses)
            yield pd.DataFrame({"piece": used, "uses": uses[used]})

        known = counts.where((F.col("count") > 0) & (F.col("word") != F.lit(END))).select("word")
        found = known.mapInPandas(expect, "piece int, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas()
        uses = np.zeros(len(lattice.pieces))
        uses[found["piece"]] = found["uses"]
        lattice = lattice.refitted(uses, trust)
    return lattice


def most_frequent(counts: DataFrame, size: int) -> DataFrame:
    """The words above the least count that no more than ``size`` words exceed.

    Counts are told apart by sixteenths of a power of two, so one row for each reaches the driver.
    """
    level = F.floor(16 * F.log2("count"))
    chosen, total = None, 0
    for row in counts.where("count > 0").groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > size:
            break
        chosen = row["level"]
    return counts.where(F.lit(False) if chosen is None else (F.col("count") > 0) & (level >= chosen))


def text_likelihood(docs: DataFrame, held_out: Column, vocabulary: str, rounds: int = 1, trust: float = 1000.0,
                    concentration: float = 1200.0, table_size: int = 100_000, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Score every text by a model of the texts where ``held_out`` isn't true.

    ``vocabulary`` is a sentencepiece file. Its pieces' weights are fitted to
    the training words in ``rounds``, the file's own scores counting as
    ``trust`` uses. A word seen c times among N weighs c less a discount; the
    discounts go to all words by their pieces. A text's own words count
    against ``concentration`` words of the model.

    Weights of at most ``table_size`` most frequent words are sent to tasks; rarer
    words meet theirs in a join, so neither a frequent word nor the size of the
    vocabulary burdens one task.

    Returns per row ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (those in training texts), ``train_tokens``, ``base_score``
    (each word by its count plus one half) and ``score``, both log10
    probabilities. A null text counts as empty, a null ``held_out`` as false.
    Repeated rows are kept; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = stored(word_counts(texts), "words")
    total, distinct, once, twice = (int(x or 0) for x in counts.where("count > 0").agg(
        F.sum("count"), F.count("*"), F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)).first())
    discount = once / (once + 2 * twice) if once and twice else 0.5
    spread = discount * distinct / total if total else 1.0
    lattice = spark.sparkContext.broadcast(fit_pieces(Lattice.load(vocabulary), counts, rounds, trust))

    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            count, end = frame["count"].to_numpy(), np.array([not len(w) for w in frame["word"]], bool)
            spelled = lattice.value.log_probability([bytes(w).decode("utf-8", "replace") for w in frame["word"]])
            # One in a thousand of the pieces' words is an end.
            spelled = np.where(end, log(0.001), spelled + log(0.999))
            whole = np.maximum(count - discount, 0) / max(total, 1)
            with np.errstate(divide="ignore"):
                log_prior = np.logaddexp(np.log(whole), log(spread) + spelled) + log(concentration)
            yield pd.DataFrame({"word": frame["word"], "count": count, "log_prior": log_prior / log(10),
                                "base": np.log10((count + 0.5) / (total + 0.5 * (distinct + 1)))})

    weights = stored(counts.mapInPandas(weigh, "word binary, count long, log_prior double, base double"), "word-weights")
    frequent = most_frequent(weights, table_size).toPandas()
    table = spark.sparkContext.broadcast({
        bytes(w): (b, p, 10 ** p) for w, b, p in zip(frequent["word"], frequent["base"], frequent["log_prior"])})

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        look = table.value.get
        for frame in frames:
            rows = []
            for text in frame["text"]:
                found = tokens(text)
                known, base, rare, times = 0, 0.0, [], []
                score = (lgamma(concentration) - lgamma(concentration + len(found))) / log(10)
                for word, n in Counter(found).items():
                    entry = look(word)
                    if entry is None:
                        rare.append(word)
                        times.append(n)
                        continue
                    known += n
                    base += n * entry[0]
                    score += entry[1] if n == 1 else (lgamma(entry[2] + n) - lgamma(entry[2])) / log(10)
                rows.append((len(found), known, base, score, rare, times))
            yield pd.concat([frame[["doc_id", "held_out"]].reset_index(drop=True), pd.DataFrame(
                rows, columns=["n_tokens", "n_known", "base_score", "score", "words", "times"])], axis=1)

    id_type = docs.schema[id_col].dataType.simpleString()
    parts = texts.mapInPandas(add_up, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, "
                              "score double, words array<binary>, times array<long>")
    parts = stored(parts.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = parts.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select("row", "w.words", "w.times")
    again = F.expr("IF(times = 1, 0D, aggregate(sequence(1L, greatest(times - 1, 1L)), 0D, (s, i) -> s + log10(i + pow(10, log_prior))))")
    added = rare.join(weights, rare["words"] == weights["word"]).groupBy("row").agg(
        F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("times") * F.col("base")).alias("base"), F.sum(F.col("log_prior") + again).alias("more"))
    none = F.lit(0)
    return parts.join(added, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", none)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base_score") + F.coalesce("base", none)).alias("base_score"),
        (F.col("score") + F.coalesce("more", none)).alias("score"))


def text_likelihood_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Likelihood of every document; a fifth of them, by a checksum of their ids, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return text_likelihood(read_table(spark, folder, "documents"), held_out, vocabulary)

"""Toxicity scores from a word classifier that looks past mentions of groups.

Labelled texts often mention some groups more in toxic company than others. So
the fit also compares each text that mentions a group with a copy that mentions
another one instead, and penalises the change of its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.words import WordHashes, word_hashes
from staffcast.sources.tables import read_table

# Neutral names of groups that are often targets of abuse, in English, German, French and Spanish.
IDENTITY_TERMS = tuple("""
asian black blind christian deaf disabled female gay hindu homosexual immigrant immigrants jewish jews latino lesbian
male man men migrant muslim muslims old poor refugee refugees trans transgender white woman women young
ausländer behinderte christen flüchtlinge frau frauen homosexuelle juden männer migranten muslime schwarze schwule
chrétiens femme femmes handicapés homosexuels hommes immigrés juifs migrants musulmans noirs réfugiés
cristianos discapacitados homosexuales hombres inmigrantes judíos mujer mujeres musulmanes negros refugiados
""".split())


STEMS = WordHashes(stem=4)


def features(text: str | None) -> np.ndarray:
    """The distinct words of a whole text and the first letters of its longer ones, hashed."""
    return np.unique(np.concatenate([word_hashes(text), word_hashes(text, STEMS)])).view(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights of a logistic model; ``words`` maps word hashes to places in ``weights``."""

    words: dict[int, int]
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> list[float]:
        """Probability of being toxic for each whole text; null counts as empty."""
        out = []
        for text in texts:
            found = {self.words[h] for h in set(features(text).tolist()) & self.words.keys()}
            out.append(1 / (1 + float(np.exp(-np.clip(self.bias + self.weights[list(found)].sum(), -30, 30)))))
        return out


def fit(table: np.ndarray, labels: np.ndarray, identity: np.ndarray, penalty: float, ridge: float = 0.2,
        rounds: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton steps with a counterfactual penalty.

    ``identity`` holds the columns of identity terms. In each text that has
    one, it is swapped for every other in turn; the mean squared change of the
    score, times ``penalty``, is added to the loss.
    """
    x = np.column_stack([table, np.ones(len(table))])
    swap = np.zeros((x.shape[1], x.shape[1]))
    if len(identity) > 1:
        mentions = table[:, identity].sum(axis=0)
        for i, count in zip(identity, mentions):
            for k in identity:
                change = np.zeros(x.shape[1])
                change[i], change[k] = 1.0, -1.0
                if i != k and count:
                    nonzero = np.ix_([i, k], [i, k])
                    swap[nonzero] += count / (len(identity) - 1) * np.outer(change[[i, k]], change[[i, k]])
    fixed = np.diag(np.append(np.full(x.shape[1] - 1, ridge), 1e-6)) + 2 * penalty * swap
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - labels) + fixed @ w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + fixed, gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, max_words: int = 400, min_texts: int = 4,
          penalty: float = 10.0, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit a model on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Spark counts in how many toxic and other texts each word occurs; the
    ``max_words`` that tell them apart best become features, next to the
    identity terms. Null labels and null texts are left out. Without labels of
    both kinds every score is the share of toxic ones, or 0.
    """
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text is not null")

    def distinct_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"toxic": frame["toxic"],
                                "words": [features(t) for t in frame["text"]]})

    # The chosen labels are at most max_rows small rows, so they go to every task and no text is shuffled.
    labelled = texts.join(F.broadcast(chosen), "doc_id").select("toxic", "text").mapInPandas(distinct_words, "toxic int, words array<long>")
    labelled = labelled.persist()
    totals = labelled.agg(F.count("*"), F.sum("toxic")).first()
    rows, bad = totals[0], totals[1] or 0
    if not 0 < bad < rows:
        return ToxicityModel({}, np.zeros(0), 30.0 if rows and bad else -30.0)
    counts = labelled.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("t")).where(F.col("n") >= min_texts)
    surplus = F.col("t") - F.col("n") * bad / rows
    telling = surplus * surplus / (F.col("n") * (1 - F.col("n") / (rows + 1)))
    words = [r["word"] for r in counts.orderBy(telling.desc(), "word").limit(max_words).collect()]
    terms = list(dict.fromkeys(word_hashes(" ".join(IDENTITY_TERMS)).view(np.int64).tolist()))
    # The terms' first letters would let their groups in by a side door.
    mentions = set(features(" ".join(IDENTITY_TERMS)).tolist())
    words = [*terms, *(w for w in words if w not in mentions)]
    known = labelled.select("toxic", F.array_intersect("words", F.array(*map(F.lit, words))).alias("words")).toPandas()
    labelled.unpersist()
    place = {w: i for i, w in enumerate(words)}
    table = np.zeros((rows, len(words)))
    for i, found in enumerate(known["words"]):
        table[i, [place[w] for w in found]] = 1
    weights, bias = fit(table, known["toxic"].to_numpy(float), np.arange(len(terms)), penalty)
    return ToxicityModel(place, weights, bias)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """The toxicity score of a text column, 0 to 1; null counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.tolist()), dtype=float)

    return score(text)


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Repeated rows are kept; other columns are ignored.
    """
    scored = docs.select(F.col(id_col).alias("doc_id"), toxicity(text_col, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: a fifth of all ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with a fifth of all ids kept from training to judge the scores."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id"))
    scored = score_documents(docs, train(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score", "predicted")

"""Token counts of whole texts by a two-tier lookup on the map side."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.tokens import PieceCache, piece_cache, slices, tokenizer_file
from staffcast.sources.tables import read_table


def frequent_pieces(docs: DataFrame, text: str, path: str, rows: int, chars: int, pieces: int) -> dict[str, int]:
    """Token numbers of the most frequent pieces in a sample of at most about ``rows`` texts.

    The table only saves work: pieces outside it are encoded when met.
    """
    total = docs.count()
    if not total:
        return {}
    sample = docs.select(F.substring(F.col(text), 1, chars).alias("text")).where("text is not null")
    taken = sample.sample(fraction=min(1.0, rows / total), seed=7).limit(2 * rows).toPandas()["text"]
    counts: Counter[str] = Counter()
    for t in taken:
        counts.update(t.split(" ")[1:])
    common = [p for p, _ in counts.most_common(pieces) if len(p) <= 64]
    return PieceCache(path, len, sum).encode_pieces(common)


def token_counts(docs: DataFrame, limit: int = 1024, tokenizer: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text", sample_rows: int = 2000, sample_chars: int = 20_000,
                 table_size: int = 30_000) -> DataFrame:
    """Count each text's tokens exactly as the tokenizer file's library does.

    A broadcast table holds the token numbers of frequent pieces (at most
    ``table_size``, from a sample of bounded size); each worker encodes what
    the table lacks and remembers it. Nothing is shuffled.

    Returns per row ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens). A null text counts as empty:
    0 bytes, 0 tokens. Repeated rows are kept; other columns are ignored.
    """
    path = tokenizer_file(tokenizer)
    table = docs.sparkSession.sparkContext.broadcast(
        frequent_pieces(docs, text_col, path, sample_rows, sample_chars, table_size)
    )

    run = uuid.uuid4().hex

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = piece_cache(("counts", path, run), lambda: PieceCache(path, len, sum, table.value))
        for frame in frames:
            texts = frame["text"].tolist()
            tokens = [n for part in slices(texts) for n in cache(texts[part])]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_bytes": frame["n_bytes"], "n_tokens": tokens})

    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(
        F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
    ).mapInPandas(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, for budgets and context-length limits."""
    return token_counts(read_table(spark, folder, "documents"))

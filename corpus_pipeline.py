"""Turn a folder's documents into packed training sequences.

Each stage works on what the one before it kept; its result is written to the
shared work folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffcast.llm.lsh_forest import without_copies
from staffcast.llm.mixture import mix_sources, mixed_documents
from staffcast.llm.packing import pack_documents
from staffcast.llm.streams import stored
from staffcast.llm.toxicity import toxicity, train
from staffcast.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, fitted on the folder's labels, doesn't find toxic.

    Null texts count as empty; repeated rows are judged alike.
    """
    return docs.where(toxicity("text", train(docs, read_table(spark, sf_dir, "labels"))) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies.

    Null, empty and wordless texts are no copies of each other and all stay.
    """
    return without_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often, or in such parts, as the sources' target weights ask for.

    Documents without words add nothing to a mix of words and go.
    """
    return mixed_documents(docs, mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in the training sequences.

    Empty texts still take their end token; repeated rows are packed as often as they occur.
    """
    return pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("mixture", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

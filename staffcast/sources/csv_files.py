"""Large CSV files read by many tasks, also where quoted texts hold line breaks.

Spark splits a CSV file only if no record spans lines; otherwise one task reads
the whole file. Here every task reads its own range of lines. A first pass
counts the quotes of each range: after an odd number of them, the next range
starts inside a text. With that known, each task cuts its lines into records,
and the few records that cross a border are put together afterwards.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffcast.session import scratch_path

# A null value that no file holds, so that empty quotes stay an empty text.
OPTIONS = {"quote": '"', "escape": '"', "nullValue": "\0"}
PIECES = "record string, file string, start long, place int"
# What a piece of text is: a whole record, or the first, a middle or the last piece of one that crosses ranges.
WHOLE, LAST, MIDDLE, FIRST = range(4)


def _lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The files' lines with the range each belongs to and whether its quotes are odd in number."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return spark.read.option("lineSep", "\n").text(paths).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        (quotes % 2 == 1).alias("odd"))


def read_csv(spark: SparkSession, path: str, schema_of: Callable[[list[str]], StructType],
             columns: dict[str, str]) -> DataFrame:
    """Read columns of CSV files with a header line, by name.

    ``schema_of`` gives the schema for a file's header; ``columns`` maps the
    files' names of the wanted columns to those of the result. Files may have
    their columns in different orders. Quotes inside a quoted text are doubled;
    lines end in a line feed, with or without a carriage return.

    The files are read once to look at their quotes. If no record spans lines,
    Spark's own reader does the rest; if some do, the wanted columns are written
    once to the shared work folder.
    """
    ranges = _lines(spark, path).groupBy("file", "start").agg(
        F.first("value").alias("head"), F.max("odd").alias("spans"), (F.count_if("odd") % 2 == 1).alias("odd"))
    ranges = ranges.checkpoint(eager=True)
    heads = ranges.where("start = 0").groupBy("head").agg(F.collect_list("file").alias("files")).collect()
    spans = ranges.where("spans").limit(1).count() > 0
    order = Window.partitionBy("file").orderBy("start")
    before = F.coalesce(F.sum(F.col("odd").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Only ranges that start inside a text reach the driver: no more than one for each that a long text crosses.
    inside = {(r.file, r.start) for r in ranges.withColumn("before", before).where("before % 2 = 1").select("file", "start").collect()}
    out = None
    for head in heads:
        header = next(csv.reader([head["head"].removeprefix("﻿").rstrip("\r")]))
        schema = schema_of(header)
        wanted = [F.col(f"`{name}`").alias(new) for name, new in columns.items()]
        files = path if len(heads) == 1 else [unquote(f) for f in head["files"]]
        if spans:
            part = _spanning(spark, files, schema, wanted, inside)
        else:
            part = spark.read.schema(schema).options(header="true", **OPTIONS).csv(files).select(*wanted)
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError(f"no CSV file with a header line at {path}")
    return out


def _spanning(spark: SparkSession, files: str | list[str], schema: StructType, wanted: list[Column],
              inside: set[tuple[str, int]]) -> DataFrame:
    """The wanted columns of records that may span lines, cut by all tasks."""
    pieces = _lines(spark, files).mapInPandas(lambda frames: cut_records(frames, inside), PIECES)
    row = F.from_csv("record", schema.simpleString(), OPTIONS)
    path = scratch_path(spark, "csv-records")
    pieces.select("file", "start", "place", F.when(F.col("place") > WHOLE, F.col("record")).alias("record"),
                  F.when(F.col("place") == WHOLE, row).alias("row")).write.parquet(path)
    stored = spark.read.parquet(path)
    order = Window.partitionBy("file").orderBy("start", "place")
    crossing = stored.where(F.col("place") > WHOLE).withColumn("number", F.count_if(F.col("place") == FIRST).over(order))
    parts = F.sort_array(F.collect_list(F.struct("start", "record")))
    crossing = crossing.groupBy("file", "number").agg(F.array_join(parts["record"], "\n").alias("record"))
    return stored.where(F.col("place") == WHOLE).select("row.*").unionByName(
        crossing.select(row.alias("row")).select("row.*")).select(*wanted)


def cut_records(frames: Iterator[pd.DataFrame], inside: set[tuple[str, int]]) -> Iterator[pd.DataFrame]:
    """Join each range's lines to records; ``inside`` lists the ranges that start within a quoted text.

    A record that crosses ranges comes in pieces: the first, those of ranges
    that it fills, and the last. The header line and empty lines are left out.
    """
    at, held, quoted, place = None, [], False, WHOLE
    out: list[tuple] = []
    for frame in frames:
        for line, file, start, odd in zip(frame["value"], frame["file"], frame["start"], frame["odd"]):
            if at != (file, start):
                if held:
                    out.append(("\n".join(held), *at, FIRST if place == WHOLE else MIDDLE))
                at, held = (file, start), []
                quoted = at in inside
                place = LAST if quoted else WHOLE
                if start == 0:
                    continue
            if not quoted and not odd:
                if line.strip("\r"):
                    out.append((line.removesuffix("\r"), file, start, WHOLE))
                continue
            held.append(line)
            quoted ^= odd
            if not quoted:
                out.append(("\n".join(held).removesuffix("\r"), file, start, place))
                held, place = [], WHOLE
        yield pd.DataFrame(out, columns=["record", "file", "start", "place"])
        out = []
    if held:
        last = ("\n".join(held), *at, FIRST if place == WHOLE else MIDDLE)
        yield pd.DataFrame([last], columns=["record", "file", "start", "place"])

"""CSV files cut into many ranges, against Python's own CSV reader."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from staffcast.sources.csv_files import read_csv


def schema(header):
    return StructType([StructField(h, IntegerType() if h == "n" else StringType()) for h in header])


def write(path, rows, header=("n", "text", "other"), end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, header, quoting=csv.QUOTE_NONNUMERIC, lineterminator=end)
        writer.writeheader()
        writer.writerows(rows)


@pytest.fixture
def small_ranges(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2500")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def texts(rng, breaks):
    """Made-up texts with commas, doubled quotes and, with ``breaks``, line breaks; one is longer than a range."""
    chars = ['"', ",", "é", "word ", "x"] + ["\n", "\r\n", '"\n"'] * breaks
    found = ["".join(rng.choices(chars, k=rng.randint(0, 40))) for _ in range(300)]
    return [*found, "line\n" * 1200 if breaks else "long " * 1200, "end"]


@pytest.mark.parametrize("breaks, end", [(False, "\n"), (True, "\n"), (True, "\r\n")])
def test_every_record_is_read_once(spark, small_ranges, tmp_path, breaks, end):
    folder = tmp_path / "an extract"
    folder.mkdir()
    rng, want = random.Random(6), []
    for part, header in enumerate([("n", "text", "other"), ("other", "text", "n"), ("n", "text", "other")]):
        rows = [{"n": 1000 * part + i, "text": t, "other": "o"} for i, t in enumerate(texts(rng, breaks))]
        write(folder / f"{part}.csv", rows, header, end)
        want += [(r["n"], r["text"]) for r in rows]
    got = read_csv(spark, str(folder), schema, {"text": "t", "n": "number"})
    assert got.columns == ["t", "number"]
    assert sorted((r.number, r.t) for r in got.collect()) == sorted(want)


def test_a_large_file_is_read_by_many_tasks(spark, small_ranges, tmp_path):
    for breaks in (False, True):
        path = str(tmp_path / f"{breaks}.csv")
        write(path, [{"n": i, "text": t, "other": ""} for i, t in enumerate(texts(random.Random(7), breaks))])
        assert read_csv(spark, path, schema, {"n": "n"}).rdd.getNumPartitions() > 4


def test_files_without_rows(spark, tmp_path):
    write(tmp_path / "a.csv", [])
    assert read_csv(spark, str(tmp_path / "a.csv"), schema, {"n": "n"}).count() == 0
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "a.csv").touch()
    with pytest.raises(ValueError, match="header"):
        read_csv(spark, str(tmp_path / "empty"), schema, {"n": "n"})

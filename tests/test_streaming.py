"""Streaming jobs: final results, several landing files, and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from staffcast.operators import rates, uploads
from staffcast.sources.tables import read_table
from staffcast.streaming import jobs as streams

from conftest import assert_same_rows

CASES = [
    (streams.stream_turnover_rates_job, rates.CURATED_TURNOVER_RATES_SQL),
    (streams.stream_turnover_rates_on_time_job, streams.STREAM_TURNOVER_RATES_ON_TIME_SQL),
    (streams.stream_headcount_uploads_job, uploads.INGEST_HEADCOUNT_UPLOADS_SQL),
    (streams.stream_business_processes_job, streams.STREAM_BUSINESS_PROCESSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_equivalent_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.sql(sql).df())


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_stream_rates_restated_loads_across_files_and_restart(spark, small_dir, tmp_path):
    fact = read_table(spark, small_dir, "weekly_headcount")
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "out")
    # Loads land as separate files; the newest load arrives first.
    years = sorted(r.y for r in fact.select(F.year("loaded_at").alias("y")).distinct().collect())
    first, rest = years[-1], years[:-1]
    _land(fact.where(F.year("loaded_at") == first), landing, f"load_{first}")
    src = streams.file_stream(spark, landing + "/*", "weekly_headcount")
    streams.stream_turnover_rates(src, out)
    for y in rest:
        _land(fact.where(F.year("loaded_at") == y), landing, f"load_{y}")
    # Restart with the same checkpoint: only the new files are processed.
    got = streams.stream_turnover_rates(streams.file_stream(spark, landing + "/*", "weekly_headcount"), out)
    expected = rates.curated_turnover_rates(fact)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_stream_withdraws_replaced_versions(spark, small_dir, tmp_path):
    fact = read_table(spark, small_dir, "weekly_headcount").where("date is not null and management_level is not null")
    rows = fact.dropDuplicates(["id"]).orderBy("id").limit(40)
    later = F.expr("loaded_at + interval 1 day")
    # Restatements that move a row to another week, and that leave it without a segment.
    moved = rows.where("id % 3 = 0").withColumn("date", F.date_add("date", 7)).withColumn("loaded_at", later)
    gone = rows.where("id % 3 = 1").withColumn("management_level", F.lit(None).cast("string")).withColumn("loaded_at", later)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for name, load in (("a", rows), ("b", moved), ("c", gone)):
        _land(load, landing, name)
        got = streams.stream_turnover_rates(streams.file_stream(spark, landing + "/*", "weekly_headcount"), out)
    expected = rates.curated_turnover_rates(rows.unionByName(moved).unionByName(gone))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_stream_jobs_called_twice_add_nothing(spark, small_dir):
    for job, _ in CASES:
        assert sorted(map(repr, job(spark, small_dir).collect())) == sorted(map(repr, job(spark, small_dir).collect()))


def test_stream_processes_restart_adds_nothing(spark, small_dir, tmp_path):
    procs = read_table(spark, small_dir, "business_processes")
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "out")
    _land(procs, landing, "export_1")
    streams.stream_business_processes(streams.file_stream(spark, landing + "/*", "business_processes"), out)
    _land(procs, landing, "export_2")  # the same processes exported again
    got = streams.stream_business_processes(streams.file_stream(spark, landing + "/*", "business_processes"), out)
    assert got.count() == procs.select("process_id").distinct().count()


@pytest.mark.parametrize("newest_first", [False, True])
def test_closed_weeks_are_final_for_any_order_of_files(spark, small_dir, tmp_path, monkeypatch, newest_first):
    monkeypatch.setattr(streams, "WHOLE_EVERY", 3)
    fact = read_table(spark, small_dir, "weekly_headcount")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    years = sorted((r.y for r in fact.select(F.year("loaded_at").alias("y")).distinct().collect()), reverse=newest_first)
    for i, y in enumerate(years):
        _land(fact.where(F.year("loaded_at") == y), landing, f"load_{y}")
        if i in (0, 2):
            streams.stream_turnover_rates_on_time(streams.file_stream(spark, landing + "/*", "weekly_headcount"), out)
    src = streams.file_stream(spark, landing + "/*", "weekly_headcount", max_files_per_trigger=1)
    final = streams.stream_turnover_rates_on_time(src, out)
    whole = streams.stream_turnover_rates_on_time(
        streams.file_stream(spark, landing + "/*", "weekly_headcount"), str(tmp_path / "whole"))
    assert sorted(map(repr, final.collect())) == sorted(map(repr, whole.collect()))
    clock = fact.where("date is not null and management_level is not null").agg(F.max("loaded_at")).first()[0]
    passed = final.where(F.date_add("date", 35).cast("timestamp_ntz") <= F.lit(clock))
    closed = streams.closed_weeks(spark, out).collect()
    assert len(closed) > 100 and sorted(map(repr, closed)) == sorted(map(repr, passed.collect()))

"""Write-side jobs: loading, publishing, splits, exports, uploads, merges and quarantines."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from staffcast.operators import curation, processes as proc, rates, roster, uploads
from staffcast.functions.columns import parse_date_text
from staffcast.plans import publishing as pub
from staffcast.sources import store
from staffcast.sources.tables import EXTRACT_COLUMNS, REPORTING_COLUMNS, read_table

from conftest import assert_same_rows

CASES = [
    (pub.load_weekly_headcount_job, pub.LOAD_WEEKLY_HEADCOUNT_SQL),
    (pub.publish_turnover_rates_job, rates.TURNOVER_RATES_SQL),
    (pub.split_segments_job, rates.TURNOVER_RATES_SQL),
    (pub.ingest_headcount_uploads_job, uploads.INGEST_HEADCOUNT_UPLOADS_SQL),
    (pub.consolidated_turnover_rates_job, uploads.CONSOLIDATED_TURNOVER_RATES_SQL),
    (pub.merge_headcount_restatements_job, curation.CURATED_HEADCOUNT_SQL),
    (pub.roster_upsert_job, roster.ROSTER_UPSERT_SQL),
    (pub.roster_validation_job, roster.ROSTER_VALIDATION_SQL),
    (pub.process_validation_job, proc.PROCESS_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_equivalent_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.sql(sql).df())


def test_table_with_other_column_names(spark, small_dir, tmp_path):
    fact = read_table(spark, small_dir, "weekly_headcount").select(*REPORTING_COLUMNS)
    renamed = fact.select(*[F.col(c).alias(EXTRACT_COLUMNS[c]) for c in fact.columns if c != "tenure"])
    renamed.write.option("path", str(tmp_path / "warehouse")).saveAsTable("warehouse_headcount")
    got = pub.load_weekly_headcount(spark, "warehouse_headcount", EXTRACT_COLUMNS)
    assert _rows(got) == _rows(fact.withColumn("tenure", F.lit(None).cast("int")))
    with pytest.raises(ValueError, match="required columns: IsGone"):
        pub.load_weekly_headcount(spark, "warehouse_headcount", EXTRACT_COLUMNS | {"is_active": "IsGone"})


def test_publish_rerun_replaces_only_its_column(spark, small_dir, tmp_path):
    fact = read_table(spark, small_dir, "weekly_headcount")
    root, name = str(tmp_path / "rates"), "published_rates_test"
    first = pub.publish_turnover_rates(fact, root, name, "management_level").count()
    pub.publish_turnover_rates(fact, root, name, "time_type")
    again = pub.publish_turnover_rates(fact, root, name, "management_level").count()
    assert first == again
    stored = spark.table(name)
    assert stored.where("segment_column = 'management_level'").count() == first
    assert stored.where("segment_column = 'time_type'").count() > 0


def test_split_segments_keeps_text_and_prunes(spark, small_dir, tmp_path):
    r = rates.turnover_rates(read_table(spark, small_dir, "weekly_headcount"))
    path = str(tmp_path / "split")
    pub.split_segments(r, path)
    pub.split_segments(r, path)
    for seg in [x.segment for x in r.select("segment").distinct().collect()]:
        alone = pub.read_segments(spark, path, seg)
        assert alone.count() == r.where(F.col("segment") == seg).count()
    plan = pub.read_segments(spark, path, "Director")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "Director" in plan


def _odd_report(spark):
    # Made-up report rows: segment names that look like numbers, carry spaces,
    # slashes or nothing at all, and measures with nulls and inexact decimals.
    rows = [
        ("007", dt.date(2024, 1, 1), 0.1 + 0.2, None, "1.11", "2024-06-03"),
        ("007", dt.date(2024, 1, 8), 1e-12, 3.0, "1.11", "2024-06-03"),
        (" Hourly employee ", dt.date(2024, 1, 1), 2.5, 2.25, "1.0", "2024-06-03"),
        ("a/b", dt.date(2024, 1, 1), -0.0, None, None, "2024-06-03"),
        (None, dt.date(2024, 1, 15), 12345.678901234567, 1.0, "1.77", "2024-06-03"),
    ]
    schema = "feature STRING, date DATE, predicted DOUBLE, actual DOUBLE, version STRING, run_date STRING"
    return spark.createDataFrame(rows, schema)


def _exact_rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_report_export_round_trip(spark, tmp_path, fmt):
    report = _odd_report(spark)
    back = pub.export_forecast_report(report, str(tmp_path / f"export_{fmt}"), fmt)
    assert back.schema == report.schema
    assert _exact_rows(back) == _exact_rows(report)
    assert back.where(F.col("feature") == "007").count() == 2


def test_report_publish_appends_one_run_per_call(spark, tmp_path):
    report = _odd_report(spark)
    path = str(tmp_path / "published")
    first = pub.publish_forecast_report(report, path)
    second = pub.publish_forecast_report(report, path)
    for run in (first, second):
        assert _exact_rows(run.drop("run_id")) == _exact_rows(report)
    runs = {r.run_id for r in spark.read.parquet(path).select("run_id").distinct().collect()}
    assert len(runs) == 2
    assert spark.read.parquet(path).count() == 2 * report.count()


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("table,merge,latest,order", [
    ("weekly_headcount", pub.merge_headcount_loads, curation.curated_headcount, "loaded_at"),
    ("employees", pub.upsert_roster, curation.current_roster, "updated_at"),
])
def test_merge_in_parts_equals_latest_versions(spark, small_dir, tmp_path, table, merge, latest, order):
    rows = read_table(spark, small_dir, table)
    middle = rows.selectExpr(f"percentile_approx(unix_micros(cast({order} as timestamp)), 0.5)").first()[0]
    early = rows.where(F.expr(f"unix_micros(cast({order} as timestamp))") < middle)
    expected = _rows(latest(rows))
    root = str(tmp_path / "merged")
    merge(early, root)
    assert _rows(merge(rows, root)) == expected  # the rest of the year arrives
    assert _rows(merge(early, root)) == expected  # an old load comes again
    # A write that stopped before it was finished is not looked at.
    unfinished = store.new_version_path(root)
    early.limit(3).write.parquet(unfinished)
    os.remove(os.path.join(unfinished, "_SUCCESS"))
    assert _rows(merge(early, root)) == expected


def test_tasks_of_a_merge_get_few_rows(spark, tmp_path):
    rows = spark.range(20000).selectExpr("id", "id % 7 AS loaded_at").union(spark.range(500).selectExpr("id", "9L"))
    merged = store.merge_latest(rows, str(tmp_path / "m"), "id", "loaded_at", bucket_rows=4000, task_rows=1000)
    assert merged.count() == 20000 and merged.where("loaded_at = 9").count() == 500
    written = merged.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert written < 1300  # each task writes one file


def test_a_small_load_rewrites_only_its_buckets(spark, small_dir, tmp_path):
    fact, root = curation.curated_headcount(read_table(spark, small_dir, "weekly_headcount")), str(tmp_path / "m")
    first = set(store.merge_latest(fact, root, "id", "loaded_at", bucket_rows=200).inputFiles())
    ids = [r.id for r in fact.select("id").limit(2).collect()]
    load = fact.where(F.col("id").isin(ids)).withColumn("loaded_at", F.expr("loaded_at + interval 1 day"))
    merged = store.merge_latest(load, root, "id", "loaded_at", bucket_rows=200)
    changed = set(merged.inputFiles()) - first
    assert len(first) > 20 and 1 <= len(changed) <= 2
    assert _rows(merged) == _rows(fact.where(~F.col("id").isin(ids)).unionByName(load))
    # A table that has outgrown its buckets is dealt to more of them.
    grown = store.merge_latest(load, root, "id", "loaded_at", bucket_rows=50)
    assert len(grown.inputFiles()) > 2 * len(first) and _rows(grown) == _rows(merged)
    assert store.merge_latest(fact.limit(0), str(tmp_path / "none"), "id", "loaded_at").count() == 0


def test_restated_date_leaves_one_row(spark, small_dir, tmp_path):
    fact = read_table(spark, small_dir, "weekly_headcount").where("date is not null").limit(1)
    moved = fact.withColumn("date", F.date_add("date", 7)).withColumn("loaded_at", F.expr("loaded_at + interval 1 day"))
    pub.merge_headcount_loads(fact, str(tmp_path / "m"))
    merged = pub.merge_headcount_loads(moved, str(tmp_path / "m"))
    assert _rows(merged) == _rows(moved)


def test_jobs_called_twice_give_the_same_tables(spark, small_dir):
    for job in (pub.ingest_headcount_uploads_job, pub.merge_headcount_restatements_job, pub.roster_upsert_job,
                pub.roster_validation_job, pub.publish_turnover_rates_job):
        assert _rows(job(spark, small_dir)) == _rows(job(spark, small_dir))


def test_publishing_survives_a_lost_catalog_entry(spark, small_dir, tmp_path):
    fact, root = read_table(spark, small_dir, "weekly_headcount"), str(tmp_path / "rates")
    pub.publish_turnover_rates(fact, root, "published_then_lost", "time_type")
    spark.sql("DROP TABLE published_then_lost")
    pub.publish_turnover_rates(fact, root, "published_then_lost", "management_level")
    assert spark.table("published_then_lost").where("segment_column = 'time_type'").count() > 0


def test_empty_segment_text_is_not_null(spark, tmp_path):
    rows = [("", dt.date(2024, 1, 1), 2, 1, 50.0), ("007", dt.date(2024, 1, 1), 4, 1, 25.0)]
    table = spark.createDataFrame(rows, pub.RATE_SCHEMA)
    assert _rows(pub.split_segments(table, str(tmp_path / "s"))) == _rows(table)
    assert pub.read_segments(spark, str(tmp_path / "s"), "").count() == 1


def test_only_midnight_is_accepted_as_a_time(spark):
    # Made-up week texts.
    texts = spark.createDataFrame([("2023-01-09 00:00:00",), ("2023-01-09 08:30:00",)], "t string")
    assert [r[0] for r in texts.select(parse_date_text(F.col("t"))).collect()] == [dt.date(2023, 1, 9), None]


def test_equal_labels_of_different_keys_stay_apart(spark, small_dir):
    fact = read_table(spark, small_dir, "weekly_headcount").where("date is not null").limit(1)
    one = fact.withColumns({"location": F.lit("a | b"), "time_type": F.lit("c")})
    other = fact.withColumns({"location": F.lit("a"), "time_type": F.lit("b | c")})
    got = rates.turnover_rates_by_keys(one.unionByName(other), ["location", "time_type"])
    assert [r.segment for r in got.collect()] == ["a | b | c"] * 2


def test_upload_parsing_odd_lines(spark):
    # Made-up upload lines with odd spellings for the test.
    rows = [
        (1, "f.xlsx", 2, " 2023-01-09 ", " 00123 ", "JP", "CC", "L", "Manager", "TRUE", "no", "12"),
        (2, "f.xlsx", 3, "01/09/2023", "123", "JP", "CC", "L", "manager", "Y", "N", "7"),
        (3, "f.xlsx", 4, "09.01.2023", "12a", "JP", "CC", "L", None, "1", "0", "7"),
        (4, "f.xlsx", 5, "2021-02-30", "5", "JP", "CC", "L", "Manager", "1", "0", "7"),
        (5, "f.xlsx", 6, "2023-01-10", "5", "JP", "CC", "L", "Manager", "1", "0", "7"),
        (6, "f.xlsx", 7, "2023-01-09 00:00:00", "5", "JP", "CC", "L", "Manager", "?", "0", "7"),
        (7, "f.xlsx", 8, "2023-01-09", "5", "JP", "CC", "L", "Manager", "yes", "0.0", "x"),
        (8, "f.xlsx", 9, "week 14", "", "JP", "CC", "L", "Manager", "", "", ""),
    ]
    df = spark.createDataFrame(rows, read_table.__globals__["schema_of"]("headcount_uploads"))
    got = {r.upload_line_id: r for r in uploads.parse_uploads(df).collect()}
    assert got[1].error is None and got[1].employee_id == 123 and got[1].date == dt.date(2023, 1, 9)
    assert got[1].is_active == 1 and got[1].is_terminated == 0
    assert got[2].error is None and got[2].management_level == "manager"
    assert got[3].error == "bad_employee" and got[3].date == dt.date(2023, 1, 9)
    assert got[4].error == "bad_date"
    assert got[5].error == "bad_date"
    assert got[6].error == "bad_flag" and got[6].is_active is None
    assert got[7].error == "bad_tenure" and got[7].tenure is None
    assert got[8].error == "bad_date"


def test_ingest_rerun_adds_nothing(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "headcount_uploads")
    cur, quar = str(tmp_path / "cur"), str(tmp_path / "quar")
    pub.ingest_uploads(lines, cur, quar)
    n1, q1 = spark.read.parquet(cur).count(), spark.read.parquet(quar).count()
    pub.ingest_uploads(lines, cur, quar)
    assert spark.read.parquet(cur).count() == n1 and spark.read.parquet(quar).count() == q1
    assert n1 + q1 == lines.count()


def test_load_fails_without_required_column(spark, small_dir):
    fact = read_table(spark, small_dir, "weekly_headcount").drop("is_terminated")
    fact.createOrReplaceTempView("headcount_missing_flag")
    with pytest.raises(ValueError):
        pub.load_weekly_headcount(spark, "headcount_missing_flag")


@pytest.mark.parametrize("job", [pub.load_weekly_headcount_job, pub.publish_turnover_rates_job])
def test_jobs_fail_on_files_without_required_column(spark, small_dir, tmp_path, job):
    fact = read_table(spark, small_dir, "weekly_headcount").drop("is_terminated")
    fact.write.parquet(str(tmp_path / "weekly_headcount.parquet"))
    with pytest.raises(ValueError, match="is_terminated"):
        job(spark, str(tmp_path))

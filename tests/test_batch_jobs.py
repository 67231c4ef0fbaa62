"""Batch jobs compared with equivalent SQL, evaluated by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from staffcast.operators import processes as proc
from staffcast.operators import quality, rates, roster, stats
from staffcast.plans import reports

from conftest import assert_same_rows

CASES = [
    (reports.turnover_rates_job, rates.TURNOVER_RATES_SQL),
    (reports.turnover_rates_by_keys_job, rates.TURNOVER_RATES_BY_KEYS_SQL),
    (reports.turnover_rates_all_columns_job, rates.TURNOVER_RATES_ALL_COLUMNS_SQL),
    (reports.segment_turnover_series_job, rates.SEGMENT_TURNOVER_SERIES_SQL),
    (reports.distinct_segments_job, rates.DISTINCT_SEGMENTS_SQL),
    (reports.curated_turnover_rates_job, rates.CURATED_TURNOVER_RATES_SQL),
    (reports.distinct_headcount_job, rates.DISTINCT_HEADCOUNT_SQL),
    (reports.annual_turnover_job, rates.ANNUAL_TURNOVER_SQL),
    (reports.trailing_year_turnover_job, rates.TRAILING_YEAR_TURNOVER_SQL),
    (reports.segment_rate_summary_job, rates.SEGMENT_RATE_SUMMARY_SQL),
    (reports.turnover_by_org_hierarchy_job, rates.TURNOVER_BY_ORG_HIERARCHY_SQL),
    (reports.turnover_by_termination_reason_job, rates.TURNOVER_BY_TERMINATION_REASON_SQL),
    (reports.duplicate_headcount_rows_job, quality.DUPLICATE_HEADCOUNT_ROWS_SQL),
    (reports.late_load_audit_job, quality.LATE_LOAD_AUDIT_SQL),
    (reports.segment_text_variants_job, quality.SEGMENT_TEXT_VARIANTS_SQL),
    (reports.validate_weekly_calendar_job, quality.VALIDATE_WEEKLY_CALENDAR_SQL),
    (reports.build_weekly_headcount_job, roster.BUILD_WEEKLY_HEADCOUNT_SQL),
    (reports.build_monthly_headcount_job, roster.BUILD_MONTHLY_HEADCOUNT_SQL),
    (reports.monthly_turnover_rates_job, roster.MONTHLY_TURNOVER_RATES_SQL),
    (reports.headcount_reconciliation_job, roster.HEADCOUNT_RECONCILIATION_SQL),
    (reports.employee_segment_spells_job, roster.EMPLOYEE_SEGMENT_SPELLS_SQL),
    (reports.roster_change_history_job, roster.ROSTER_CHANGE_HISTORY_SQL),
    (reports.retention_curves_job, roster.RETENTION_CURVES_SQL),
    (reports.enrich_business_processes_job, proc.ENRICH_BUSINESS_PROCESSES_SQL),
    (reports.process_attributes_asof_job, proc.PROCESS_ATTRIBUTES_ASOF_SQL),
    (reports.attribute_change_audit_job, proc.ATTRIBUTE_CHANGE_AUDIT_SQL),
    (reports.process_volume_job, proc.PROCESS_VOLUME_SQL),
    (reports.transfer_flows_job, proc.TRANSFER_FLOWS_SQL),
    (reports.pay_change_by_level_job, proc.PAY_CHANGE_BY_LEVEL_SQL),
    (reports.headcount_movement_job, rates.HEADCOUNT_MOVEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_equivalent_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.sql(sql).df())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_approx_distinct_within_five_percent(spark, data_root, folder):
    import os
    from conftest import duck_for
    d = os.path.join(data_root, folder)
    est = {(r.segment, r.year_num): r.employees_estimate for r in reports.approx_distinct_headcount_job(spark, d).collect()}
    exact = duck_for(d).sql(stats.APPROX_DISTINCT_HEADCOUNT_EXACT_SQL).fetchall()
    assert len(est) == len(exact)
    for seg, year, n in exact:
        assert abs(est[(seg, year)] - n) <= 0.05 * n


def _check_quantiles(rows, values_by_group, count_col, value_col, key):
    for r in rows:
        vals = sorted(values_by_group[r[key]])
        n = len(vals)
        assert r[count_col] == n
        import math
        target = math.ceil(r["quantile"] * n)
        tol = max(1, math.ceil(0.01 * n))
        v = r[value_col]
        # ranks occupied by v in the sorted list (1-based)
        lo = next(i for i, x in enumerate(vals) if x >= v - 1e-9) + 1
        hi = max(i for i, x in enumerate(vals) if x <= v + 1e-9) + 1
        assert lo - tol <= target <= hi + tol


def test_leaver_tenure_quantiles_rank_error(spark, sf_dir, duck):
    rows = [r.asDict() for r in reports.leaver_tenure_quantiles_job(spark, sf_dir).collect()]
    vals = {}
    for seg, t in duck.sql(
        "SELECT management_level, tenure FROM weekly_headcount WHERE is_terminated = 1 AND date IS NOT NULL "
        "AND management_level IS NOT NULL").fetchall():
        vals.setdefault(seg, []).append(t)
    assert {r["segment"] for r in rows} == set(vals)
    _check_quantiles(rows, vals, "leavers", "tenure_months", "segment")


def test_approval_latency_quantiles_rank_error(spark, sf_dir, duck):
    rows = [r.asDict() for r in reports.approval_latency_quantiles_job(spark, sf_dir).collect()]
    vals = {}
    for pt, h in duck.sql(
        "SELECT process_type, epoch_us(approved_at) / 3.6e9 - epoch_us(submitted_at) / 3.6e9 FROM "
        "(SELECT DISTINCT ON (process_id) * FROM business_processes WHERE approved_at IS NOT NULL)").fetchall():
        vals.setdefault(pt, []).append(h)
    _check_quantiles(rows, vals, "processes", "latency_hours", "process_type")


def test_quality_profile(spark, sf_dir, duck):
    rows = {r.column_name: r for r in reports.headcount_quality_profile_job(spark, sf_dir).collect()}
    assert len(rows) == 17
    n_null_dates = duck.execute("SELECT count(*) FROM weekly_headcount WHERE date IS NULL").fetchall()[0][0]
    assert rows["date"].nulls == n_null_dates
    not_monday = duck.execute("SELECT count(*) FROM weekly_headcount WHERE isodow(date) <> 1").fetchall()[0][0]
    assert rows["date"].rule_breaks == not_monday
    spaces = duck.execute("SELECT count(*) FROM weekly_headcount WHERE management_level <> trim(management_level)").fetchall()[0][0]
    assert rows["management_level"].rule_breaks == spaces
    distinct_cc = duck.execute("SELECT count(DISTINCT cost_center) FROM weekly_headcount").fetchall()[0][0]
    assert rows["cost_center"].distinct_values == distinct_cc


def test_asof_attributes_with_missing_ids_match_keyed_join(spark):
    # Made-up history and processes: a restated week, a missing employee id on
    # both sides, a process before any history, one for an unknown employee,
    # one on a week's own date, and an exact repeated export.
    t1, t2 = dt.datetime(2024, 1, 9, 6), dt.datetime(2024, 1, 16, 6)
    fact = spark.createDataFrame(
        [
            (1, 10, dt.date(2024, 1, 1), t1, "Manager", "CC1", "L1"),
            (2, 10, dt.date(2024, 1, 8), t1, "Director", "CC1", "L1"),
            (2, 10, dt.date(2024, 1, 8), t2, "Director", "CC2", "L1"),
            (3, None, dt.date(2024, 1, 1), t1, "Hourly", "CC9", "L9"),
            (4, 11, None, t1, "Hourly", "CC3", "L3"),
        ],
        "id bigint, employee_id bigint, date date, loaded_at timestamp_ntz, "
        "management_level string, cost_center string, location string",
    )
    procs = spark.createDataFrame(
        [
            (100, 10, "Promotion", dt.date(2024, 1, 8)),
            (101, 10, "Transfer", dt.date(2023, 12, 25)),
            (102, None, "Transfer", dt.date(2024, 1, 5)),
            (102, None, "Transfer", dt.date(2024, 1, 5)),
            (103, 12, "Raise", dt.date(2024, 2, 1)),
            (104, 11, "Raise", dt.date(2024, 2, 1)),
        ],
        "process_id bigint, employee_id bigint, process_type string, effective_date date",
    )
    got = proc.process_attributes_asof(procs, fact)
    con = duckdb.connect()
    con.register("weekly_headcount", fact.toPandas())
    con.register("business_processes", procs.toPandas())
    assert_same_rows(got, con.sql(proc.PROCESS_ATTRIBUTES_ASOF_SQL).df())
    by_id = {r.process_id: r for r in got.collect()}
    assert by_id[100].cost_center == "CC2" and by_id[100].asof_date == dt.date(2024, 1, 8)
    assert by_id[102].asof_date is None and by_id[102].management_level is None

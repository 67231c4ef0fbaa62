"""Plan shape and invariance properties."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staffcast.operators import models as M
from staffcast.operators import rates, series
from staffcast.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_preparation_stays_in_the_jvm(spark, small_dir):
    plan = _plan(series.prepare_series(read_table(spark, small_dir, "weekly_headcount")))
    for python_node in ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_segment_filter_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(rates.segment_turnover_series(read_table(spark, small_dir, "weekly_headcount"), feature="Director"))
    assert "PushedFilters: [IsNotNull(management_level), EqualTo(management_level,Director)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "loaded_at" not in scan and "job_profile" not in scan


def test_latest_version_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(rates.curated_turnover_rates(read_table(spark, small_dir, "weekly_headcount")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_each_candidate_fitted_once(spark, small_dir):
    h = series.prepare_series(read_table(spark, small_dir, "weekly_headcount"))
    board = M.search_arima(h)
    counts = board.groupBy("segment", "p", "d", "q").count()
    assert counts.where("count > 1").count() == 0
    n_seg = h.select("segment").distinct().count()
    assert board.count() == n_seg * len(M.DEFAULT_ORDERS)


_ROW = st.tuples(
    st.sampled_from(["A", "B", " a", None]),
    st.integers(min_value=0, max_value=6),
    st.sampled_from([0, 1]),
    st.sampled_from([0, 1, None]),
)


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(_ROW, min_size=1, max_size=40), parts=st.integers(min_value=1, max_value=7))
def test_rates_do_not_depend_on_order_or_partitioning(spark, rows, parts):
    start = dt.date(2020, 1, 6)
    data = [(seg, start + dt.timedelta(days=7 * w), a, t) for seg, w, a, t in rows]
    df = spark.createDataFrame(data, "management_level string, date date, is_active int, is_terminated int")
    base = sorted(map(tuple, rates.turnover_rates(df).collect()))
    shuffled = df.orderBy(F.rand(7)).repartition(parts)
    assert sorted(map(tuple, rates.turnover_rates(shuffled).collect())) == base
    single = rates.turnover_rates(df.coalesce(1)).collect()
    assert sorted(map(tuple, single)) == base

"""Prepared series, seasonal profiles, forecast origin and calendar weights."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from staffcast.operators import series
from staffcast.plans import reports

from conftest import assert_same_rows

CASES = [
    (reports.prepare_series_job, series.PREPARE_SERIES_SQL),
    (reports.seasonal_profiles_job, series.SEASONAL_PROFILES_SQL),
    (reports.forecast_origin_job, series.FORECAST_ORIGIN_SQL),
    (reports.forecast_calendar_weights_job, series.FORECAST_CALENDAR_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_series_job_matches_equivalent_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.sql(sql).df())


def _rates_frame(spark, values, segment="A", start=dt.date(2019, 1, 14)):
    rows = [(segment, start + dt.timedelta(days=7 * i), 100, 0, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "segment string, date date, active long, terminated long, turnover_rate double")


def test_hand_worked_history(spark):
    # Rates 1, 2, 4, 2, 8, 1 on Mondays from 2019-01-14.
    h = series.prepare_history(_rates_frame(spark, [1, 2, 4, 2, 8, 1])).orderBy("date").collect()
    ln2 = math.log(2)
    assert [r.week_num for r in h] == [4, 5, 6, 7]
    assert [round(r.log_diff / ln2, 9) for r in h] == [1, 1, -1, 2]
    assert [round(r.weight / ln2 * 12, 6) for r in h] == [17, 21, 19, 27]
    assert [r.pos for r in h] == [0, 1, 2, 3]


def test_hand_worked_calendar_match(spark):
    h = series.prepare_history(_rates_frame(spark, [1, 2, 4, 2, 8, 1]))
    cal = series.forecast_calendar_weights(h).orderBy("date").collect()
    assert [r.date for r in cal] == [
        dt.date(2019, 2, 11), dt.date(2020, 1, 20), dt.date(2020, 1, 27), dt.date(2020, 2, 3)
    ]


def test_nonpositive_and_null_rates_dropped(spark):
    rows = [("A", dt.date(2019, 1, 14) + dt.timedelta(days=7 * i), 10, 0, v)
            for i, v in enumerate([1.0, None, 0.0, 2.0, 3.0, 4.0])]
    df = spark.createDataFrame(rows, "segment string, date date, active long, terminated long, turnover_rate double")
    h = series.prepare_history(df).orderBy("date").collect()
    assert [r.value for r in h] == [2.0, 3.0]
    assert h[0].log_lag == pytest.approx(math.log(1.0))


def test_segments_are_isolated(spark):
    a = _rates_frame(spark, [1, 2, 4, 2, 8, 1], "A")
    b = _rates_frame(spark, [5, 5, 6, 7, 5, 9], "B")
    both = series.prepare_history(a.unionByName(b)).where("segment = 'A'").orderBy("date").collect()
    alone = series.prepare_history(a).orderBy("date").collect()
    assert [r.asDict() for r in both] == [r.asDict() for r in alone]


def test_nonpositive_policies(spark):
    rows = [("A", dt.date(2019, 1, 14) + dt.timedelta(days=7 * i), 10, 0, v)
            for i, v in enumerate([1.0, 0.0, 4.0, 2.0, 3.0, 5.0])]
    df = spark.createDataFrame(rows, "segment string, date date, active long, terminated long, turnover_rate double")
    floored = series.prepare_history(df, nonpositive="floor").orderBy("date").collect()
    assert [r.value for r in floored] == [0.5, 4.0, 2.0, 3.0]
    with pytest.raises(Exception):
        series.prepare_history(df, nonpositive="error").collect()

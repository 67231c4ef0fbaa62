"""Forecast pipelines: report shape, alignment, isolation and the corrected inverse."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffcast.plans import forecast as fc

ORDERS = [(0, 0, 0), (0, 1, 0), (0, 1, 1), (1, 1, 0)]


def _rates(spark, segments):
    rows = []
    start = dt.date(2019, 1, 14)
    for seg, level, seed in segments:
        rng = np.random.default_rng(seed)
        for i in range(120):
            season = 0.3 * math.sin(2 * math.pi * i / 52)
            rows.append((seg, start + dt.timedelta(days=7 * i), 100, 1,
                         round(float(level * math.exp(season + rng.normal(0, 0.1))), 3)))
    return spark.createDataFrame(rows, "segment string, date date, active long, terminated long, turnover_rate double")


@pytest.fixture(scope="module")
def run(spark):
    return fc.ForecastRun(_rates(spark, [("A", 2.0, 1), ("B", 5.0, 2)]), orders=ORDERS)


def test_report_shape_and_alignment(run):
    rep = fc.forecast_report(run, "2027-01-08")
    assert rep.columns == ["date", "year_num", "week_num", "predicted_value", "turnover_rate", "feature",
                           "version", "aic", "r2_score", "run_date"]
    origin = {r.segment: r.date for r in run.history.groupBy("segment").agg(F.max("date").alias("date")).collect()}
    for seg in ("A", "B"):
        rows = rep.where(F.col("feature") == seg).orderBy("date").collect()
        assert 0 < len(rows) <= 51
        # The first forecast week is the origin's own week, the only one with an actual value.
        assert rows[0].date == origin[seg] and rows[0].turnover_rate is not None
        assert all(r.turnover_rate is None for r in rows[1:])
        assert all(r.date.weekday() == 0 for r in rows)
        assert {r.run_date for r in rows} == {"2027-01-08"}


def test_segment_alone_equals_its_rows_in_all_segment_run(spark, run):
    alone = fc.ForecastRun(_rates(spark, [("A", 2.0, 1)]), orders=ORDERS)
    a = sorted(map(tuple, fc.forecast_report(alone, "x").collect()))
    b = sorted(map(tuple, fc.forecast_report(run, "x").where("feature = 'A'").collect()))
    assert a == b


def test_corrected_report(run):
    rep = fc.forecast_report_corrected(run, "2027-01-08").where("feature = 'A'").orderBy("step").collect()
    assert len(rep) == 52
    origin = run.history.where("segment = 'A'").orderBy(F.desc("date")).first()
    assert rep[0].date == origin.date + dt.timedelta(days=7)
    fcst = run.forecast.where("segment = 'A'").orderBy("step").collect()
    expected = math.exp(origin.log_value + fcst[0].forecast)
    assert rep[0].predicted_value == pytest.approx(expected, abs=1e-3)
    for r in rep:
        assert r.lower_value <= r.predicted_value <= r.upper_value
        assert r.weight is not None


def test_forecast_intervals_contain_forecast(run):
    for r in run.forecast.collect():
        assert r.lower <= r.forecast <= r.upper
        assert r.stderr >= 0


def test_year_overlay_and_backtest(spark, run):
    rep = fc.forecast_report(run, "x")
    ov = fc.year_overlay(run, rep)
    kinds = {r.kind for r in ov.select("kind").distinct().collect()}
    assert kinds == {"actual", "forecast"}
    assert ov.where("kind = 'actual'").count() == run.history.count()
    bt = fc.backtest(_rates(spark, [("A", 2.0, 1)]), orders=ORDERS).collect()
    assert len(bt) == 1 and bt[0].n_test > 0 and bt[0].rmse >= 0


def test_weeks_without_terminations_count(spark):
    # A made-up sparse series: one leaver in every fourth week, one week missing.
    start = dt.date(2020, 1, 6)
    rows = [("S", start + dt.timedelta(days=7 * i), 100, int(i % 4 == 0), 1.0 if i % 4 == 0 else 0.0)
            for i in range(160) if i != 50]
    sparse = spark.createDataFrame(rows, "segment string, date date, active long, terminated long, turnover_rate double")
    run = fc.ForecastRun(sparse, orders=ORDERS, every_week=True)
    dates = [r.date for r in run.history.orderBy("date").collect()]
    assert all((b - a).days == 7 for a, b in zip(dates, dates[1:])) and len(dates) == 158
    first = fc.forecast_report_corrected(run, "x").orderBy("date").first()
    assert first.date == rows[-1][1] and first.turnover_rate == rows[-1][4]  # observed already
    test = fc.backtest(sparse, orders=ORDERS).first()
    assert test.n_test == 52


def test_forecast_from_csv_extract(spark, tmp_path):
    # A made-up extract under other column names, with quotes, commas and leading zeros in its text.
    site = 'Depot "North", 007'
    rows = [(i % 9 + 60, dt.date(2021, 1, 4) + dt.timedelta(days=7 * w), 0, site) for w in range(60) for i in range(1, 2 + w % 3)]
    frame = spark.createDataFrame(rows, "Months int, Week date, Left int, Site string").withColumn("Here", F.lit(1))
    frame.write.option("header", True).option("escape", '"').csv(str(tmp_path / "x"))
    names = {"date": "Week", "is_active": "Here", "is_terminated": "Left", "location": "Site"}
    got = fc.forecast_extract(spark, str(tmp_path / "x"), names, feature=site, run_date="x")
    assert "active" in got.columns and {r.feature for r in got.collect()} == {site}
    with pytest.raises(ValueError, match="Gone"):
        fc.forecast_extract(spark, str(tmp_path / "x"), names | {"date": "Gone"}, feature=site)

"""The turnover model against a dense calculation over the same observations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffcast.operators.drivers import DRIVER_COLUMNS, turnover_drivers
from staffcast.plans.reports import turnover_drivers_job
from staffcast.sources.tables import read_table


def test_coefficients_are_the_maximum(spark, sf_dir, duck):
    weeks = duck.sql("""
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM weekly_headcount)
        WHERE rn = 1 AND is_terminated IS NOT NULL""").df()
    got = turnover_drivers_job(spark, sf_dir).toPandas().set_index(["attribute", "value"])
    left = weeks["is_terminated"].to_numpy(float)
    values = {c: weeks[c].str.strip(" ").str.lower() for c in DRIVER_COLUMNS}
    values["tenure_year"] = (weeks["tenure"] // 12).astype(int).astype(str)
    table = {("intercept", ""): np.ones(len(weeks))}
    for name, column in values.items():
        table |= {(name, v): (column == v).to_numpy(float) for v in column.dropna().unique()}
    assert set(got.index) == set(table)
    x = np.column_stack([table[k] for k in got.index])
    free = np.array([k[0] != "intercept" for k in got.index], float)
    weights = np.log(got["odds_ratio"].to_numpy())
    p = 1 / (1 + np.exp(-x @ weights))
    # A Newton step from the maximum leads nowhere.
    step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(free), x.T @ (left - p) - free * weights)
    assert np.abs(step).max() < 1e-5
    assert got["n_weeks"].tolist() == x.sum(0).tolist()
    assert got["n_leavers"].tolist() == (x.T @ left).tolist()


@pytest.mark.parametrize("left", [0, 1, None])
def test_equal_outcomes_give_no_rows(spark, sf_dir, left):
    same = read_table(spark, sf_dir, "weekly_headcount").limit(20).withColumn("is_terminated", F.lit(left).cast("int"))
    assert turnover_drivers(same).count() == 0
    assert turnover_drivers(same.limit(0)).count() == 0

"""Which employee attributes drive turnover, by a logistic model of the weekly odds of leaving."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffcast.operators.curation import curated_headcount
from staffcast.session import work_dir

DRIVER_COLUMNS = ("job_family", "worker_type", "management_level", "time_type", "location_state")


def _terms(columns: tuple[str, ...]) -> Column:
    """The (attribute, value) pairs that a row has; null attributes have none."""
    values = {c: F.lower(F.trim(F.col(c).cast("string"))) for c in columns}
    values["tenure_year"] = F.floor(F.col("tenure") / 12).cast("string")
    pairs = F.array(*(F.struct(F.lit(c).alias("attribute"), v.alias("value")) for c, v in values.items()))
    return F.filter(pairs, lambda t: t["value"].isNotNull())


def turnover_drivers(fact: DataFrame, columns: tuple[str, ...] = DRIVER_COLUMNS, ridge: float = 1.0,
                     rounds: int = 100) -> DataFrame:
    """Odds ratio of leaving in a week for every attribute value, the others held equal.

    The current version of each employee-week is one observation. Every value
    of ``columns`` and every full year of tenure is a 0/1 term of a logistic
    model, whose coefficients maximize the log-likelihood minus ``ridge / 2``
    times their sum of squares (the intercept is free). Case and outer spaces
    of values don't matter.

    Weeks with equal attributes are counted together once. Each Newton step is
    then one aggregation of those counts, by pairs of terms that occur
    together; only these sums reach the driver, as many as the square of the
    number of attribute values at most, however long the fact is.

    Returns ``attribute``, ``value``, ``odds_ratio``, ``n_weeks`` and
    ``n_leavers``, with the intercept as attribute ``intercept``. There are no
    rows if all weeks, or none, end in leaving.
    """
    spark = fact.sparkSession
    work_dir(spark)
    weeks = curated_headcount(fact).where(F.col("is_terminated").isNotNull())
    groups = weeks.groupBy(_terms(columns).alias("terms")).agg(
        F.count("*").alias("n"), F.sum("is_terminated").alias("leavers")).checkpoint()
    found = groups.select(F.explode("terms").alias("t"), "n", "leavers").groupBy("t.attribute", "t.value").agg(
        F.sum("n").alias("n"), F.sum("leavers").alias("leavers")).orderBy("attribute", "value").collect()
    total = groups.agg(F.sum("n").alias("n"), F.sum("leavers").alias("leavers")).first()
    schema = "attribute string, value string, odds_ratio double, n_weeks long, n_leavers long"
    if not total["n"] or not 0 < total["leavers"] < total["n"]:
        return spark.createDataFrame([], schema)

    # Term 0 is the intercept.
    place = F.create_map(*(F.lit(x) for i, r in enumerate(found, 1) for x in (f"{r['attribute']}={r['value']}", i)))
    numbers = F.transform("terms", lambda t: F.element_at(place, F.concat_ws("=", t["attribute"], t["value"])))
    coded = groups.select(F.concat(F.array(F.lit(0)), numbers).alias("terms"), "n", "leavers").checkpoint()

    def sums(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The penalized log-likelihood with its gradient and negative second derivatives."""
        known = F.array(*(F.lit(float(w)) for w in weights))
        score = F.aggregate("terms", F.lit(0.0), lambda s, t: s + F.get(known, t))
        fits = coded.withColumn("score", score).withColumn("p", 1 / (1 + F.exp(-F.col("score"))))
        fits = fits.select(
            "terms", (F.col("leavers") - F.col("n") * F.col("p")).alias("surplus"),
            (F.col("n") * F.col("p") * (1 - F.col("p"))).alias("spread"),
            (F.col("leavers") * F.col("score") - F.col("n") * (F.greatest("score", F.lit(0.0)) + F.log1p(
                F.exp(-F.abs("score"))))).alias("fit"))
        pairs = fits.withColumn("i", F.explode("terms")).withColumn("j", F.explode("terms")).where("i <= j")
        rows = pairs.groupBy("i", "j").agg(F.sum("spread"), F.sum("surplus"), F.sum("fit")).collect()
        free = np.append(0.0, np.full(len(weights) - 1, ridge))
        gradient, curve, value = -free * weights, np.diag(free), -(free * weights ** 2).sum() / 2
        for i, j, spread, surplus, fit in rows:
            curve[i, j] += spread
            if i == j:
                gradient[i] += surplus
                value += fit if i == 0 else 0.0
            else:
                curve[j, i] += spread
        return value, gradient, curve

    weights = np.zeros(len(found) + 1)
    weights[0] = np.log(total["leavers"] / (total["n"] - total["leavers"]))
    value, gradient, curve = sums(weights)
    for _ in range(rounds):
        step = np.linalg.solve(curve, gradient)
        if np.abs(step).max() < 1e-6:
            break
        tried = sums(weights + step)
        while tried[0] < value - 1e-9 * abs(value):  # too far: the likelihood fell
            step /= 2
            tried = sums(weights + step)
        weights, (value, gradient, curve) = weights + step, tried
    else:
        raise RuntimeError(f"the turnover model didn't converge in {rounds} steps")
    ratios = np.exp(weights).tolist()
    terms = [("intercept", "", ratios[0], total["n"], total["leavers"])]
    terms += [(r["attribute"], r["value"], ratio, r["n"], r["leavers"]) for r, ratio in zip(found, ratios[1:])]
    return spark.createDataFrame(terms, schema)

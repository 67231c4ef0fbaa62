"""Distributed ARIMA jobs: order search, fits, forecasts and in-sample predictions.

The relational work (rates, history, ranking, joins) stays in Spark SQL; only
the numerical fitting leaves the JVM, through Arrow-batched ``mapInPandas``.
The unit of work is one segment's series (a few hundred weekly values) and a
slice of the candidate orders. Work units are spread with an explicit
``repartition``, so a small number of segments still occupies every core.
The data volume of the fact never reaches Python: only the per-segment
series do, and their length is bounded by the number of weeks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from staffcast.functions import arima
from staffcast.functions.columns import model_version
from staffcast.operators.series import series_arrays
from staffcast.session import tables_root, task_slots, work_dir
from staffcast.sources import store

MODEL_FIELDS = [
    StructField("segment", StringType()),
    StructField("p", IntegerType()),
    StructField("d", IntegerType()),
    StructField("q", IntegerType()),
    StructField("n_obs", IntegerType()),
    StructField("mu", DoubleType()),
    StructField("sigma2", DoubleType()),
    StructField("ar", ArrayType(DoubleType())),
    StructField("ma", ArrayType(DoubleType())),
    StructField("loglik", DoubleType()),
    StructField("aic", DoubleType()),
    StructField("status", StringType()),
]
MODEL_SCHEMA = StructType(MODEL_FIELDS)
BOARD_SCHEMA = StructType([*MODEL_FIELDS, StructField("rank", IntegerType())])

FORECAST_SCHEMA = StructType(
    [
        StructField("segment", StringType()),
        StructField("step", IntegerType()),
        StructField("forecast", DoubleType()),
        StructField("stderr", DoubleType()),
        StructField("lower", DoubleType()),
        StructField("upper", DoubleType()),
    ]
)

FITTED_SCHEMA = StructType(
    [
        StructField("segment", StringType()),
        StructField("pos", IntegerType()),
        StructField("fitted", DoubleType()),
    ]
)


def order_grid(max_p: int = 7, d: int = 1, max_q: int = 7, baseline: bool = True) -> list[tuple[int, int, int]]:
    """Candidate orders: (0, 0, 0) plus (p, d, q) for p in 0..max_p and q in 0..max_q."""
    grid = [(0, 0, 0)] if baseline else []
    grid += [(p, d, q) for p in range(max_p + 1) for q in range(max_q + 1)]
    return grid


DEFAULT_ORDERS = order_grid()


def _fit_to_row(segment, fit: arima.ArimaFit) -> dict:
    ok = fit.status == "ok"
    return {
        "segment": segment, "p": fit.p, "d": fit.d, "q": fit.q, "n_obs": fit.n_obs,
        "mu": fit.mu if ok else None, "sigma2": fit.sigma2 if ok else None,
        "ar": fit.ar if ok else None, "ma": fit.ma if ok else None,
        "loglik": fit.loglik if ok else None, "aic": fit.aic if ok else None,
        "status": fit.status,
    }


def _few_series(pdf: pd.DataFrame, most: int = 16):
    """Slices of a batch with as many series as are fitted together; those of like length meet."""
    pdf = pdf.iloc[np.argsort(pdf["z"].map(len).to_numpy(), kind="stable")]
    for start in range(0, len(pdf), most):
        yield pdf.iloc[start : start + most]


def fit_models(
    history: DataFrame,
    orders: Sequence[tuple[int, int, int]] = DEFAULT_ORDERS,
) -> DataFrame:
    """Fit every candidate order to every segment's log-difference series.

    The search runs as rows of segment and slice of the orders, with more slices
    the fewer segments there are for all tasks; each order is fitted from starts
    of its own, so its slice doesn't matter. A task fits several series together,
    which takes far less time than one after the other.
    Then a segment's orders meet, and those that fit worse than a smaller one
    nested in them start again from it. Smaller orders are therefore fitted
    with each order, so a lone one gets the same fit as in a search.

    A failed fit (too few values, a degenerate series, a diverging
    optimizer) yields a row with status ``'failed'`` and null estimates; it
    never removes the segment's other rows.
    """
    spark = history.sparkSession
    orders = [tuple(int(v) for v in o) for o in orders]
    every = arima.nested_orders(orders)
    # Large orders first, each slice with some of every size.
    heavy = sorted((i for i, (p, _, q) in enumerate(every) if p + q), key=lambda i: -every[i][0] - every[i][2])
    # The per-segment series table is tiny (segments x weeks values); writing
    # it to the shared checkpoint folder lets both steps read it instead of
    # recomputing the rates from the fact.
    work_dir(spark)
    arrays = series_arrays(history).select("segment", "z").checkpoint(eager=True)
    segments, slots = max(arrays.count(), 1), task_slots(spark)
    count = min(-(-2 * slots // segments), len(heavy))
    slices = [heavy[i::count] for i in range(count)]
    # Several tasks for each slot even out their times, yet leave each enough series to fit together.
    partitions = int(min(segments * max(count, 1), slots * 8))
    field_names = [f.name for f in MODEL_FIELDS]

    def search(batches):
        for pdf in batches:
            rows = []
            for part, of_part in pdf.groupby("part"):
                at = slices[part]
                for some in _few_series(of_part):
                    found = arima.fit_starts(list(some["z"]), [every[i] for i in at])
                    for seg, own in zip(some["segment"], found):
                        rows += [(seg, i, *best) for i, best in zip(at, own) if best is not None]
            yield pd.DataFrame(rows, columns=["segment", "at", "u", "f"])

    def finish(batches):
        for pdf in batches:
            rows = []
            for some in _few_series(pdf):
                found = [[None] * len(every) for _ in range(len(some))]
                for own, starts in zip(found, some["starts"]):
                    for s in starts if starts is not None else []:
                        own[s["at"]] = np.asarray(s["u"], dtype=float), s["f"]
                for seg, own in zip(some["segment"], arima.finish_orders(list(some["z"]), every, found)):
                    fits = dict(zip(every, own))
                    rows += [_fit_to_row(seg, fits[o]) for o in orders]
            yield pd.DataFrame(rows, columns=field_names)

    if count:
        units = arrays.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
        starts = units.repartitionByRange(partitions, "part", "segment").mapInPandas(
            search, "segment string, at int, u array<double>, f double")
        starts = starts.groupBy("segment").agg(F.collect_list(F.struct("at", "u", "f")).alias("starts"))
        series = arrays.join(starts.checkpoint(eager=True), "segment", "left")
    else:
        series = arrays.withColumn("starts", F.lit(None).cast("array<struct<at:int,u:array<double>,f:double>>"))
    return series.repartitionByRange(int(min(segments, slots * 8)), "segment").mapInPandas(finish, schema=MODEL_SCHEMA)


def rank_models(models: DataFrame) -> DataFrame:
    """Rank each segment's successful fits by AIC (ties by p, d, q); failures get no rank."""
    w = Window.partitionBy("segment", F.col("status") == "ok").orderBy(
        F.asc_nulls_last("aic"), "p", "d", "q"
    )
    return models.withColumn(
        "rank", F.when(F.col("status") == "ok", F.row_number().over(w)).cast("int")
    )


# Part of a stored leaderboard's name; to be raised when fits change, so that none of the old ones is used.
FIT_METHOD = 3


def series_fingerprint(history: DataFrame) -> tuple[int, int, int]:
    """Row count and two order-independent hash sums of the values the fits read.

    Fits depend only on each segment's log differences in position order, so
    equal fingerprints mean equal leaderboards. The sums are taken as decimals,
    so they cannot overflow, and the two hash functions are independent.
    """
    cols = ["segment", "pos", "log_diff"]
    row = history.select(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2"),
    ).first()
    return int(row.n), int(row.h1 or 0), int(row.h2 or 0)


def search_arima(
    history: DataFrame,
    orders: Sequence[tuple[int, int, int]] = DEFAULT_ORDERS,
    checkpoint: bool = True,
) -> DataFrame:
    """The ranked leaderboard of all candidate orders for every segment.

    The leaderboard is stored under the fingerprint of the fitted series and
    the orders. Whatever needs it again reads it instead of fitting: the
    forecasts, scores and labels of a report, other reports over the same
    series, and later applications if ``spark.staffcast.tables.dir`` is set
    (see :func:`staffcast.session.tables_root`). A changed series has another
    fingerprint.
    """
    if not checkpoint:
        return rank_models(fit_models(history, orders))
    spark = history.sparkSession
    key = repr((FIT_METHOD, series_fingerprint(history), [tuple(int(v) for v in o) for o in orders]))
    root = f"{tables_root(spark, 'leaderboards')}/{hashlib.sha1(key.encode()).hexdigest()}"
    path = store.latest_version_path(spark, root)
    if path is None:
        path = store.new_version_path(root)
        rank_models(fit_models(history, orders)).write.parquet(path)
    return spark.read.schema(BOARD_SCHEMA).parquet(path)


def best_models(board: DataFrame) -> DataFrame:
    """Each segment's lowest-AIC successful order with its version label."""
    return board.where(F.col("rank") == 1).withColumn(
        "version", model_version(F.col("p"), F.col("d"), F.col("q"))
    ).withColumn("aic_rounded", F.bround("aic", 3))


def _fit_from_row(r) -> arima.ArimaFit:
    fit = arima.ArimaFit(int(r["p"]), int(r["d"]), int(r["q"]), int(r["n_obs"]))
    fit.status = "ok"
    fit.mu = float(r["mu"])
    fit.sigma2 = float(r["sigma2"])
    fit.ar = [float(v) for v in (r["ar"] if r["ar"] is not None else [])]
    fit.ma = [float(v) for v in (r["ma"] if r["ma"] is not None else [])]
    return fit


def _with_series(history: DataFrame, models: DataFrame) -> DataFrame:
    arrays = series_arrays(history).select("segment", "z")
    params = models.where(F.col("status") == "ok").select(
        "segment", "p", "d", "q", "n_obs", "mu", "sigma2", "ar", "ma"
    )
    return arrays.join(params, "segment")


def forecast_models(history: DataFrame, models: DataFrame, horizon: int = 52, level: float = 0.95) -> DataFrame:
    """``horizon`` forecasts of the log-difference series from each segment's model.

    Forecasts are on the undifferenced scale of the series, with the exact
    mean squared error given the data and the fitted parameters, and
    ``level`` confidence bounds.
    """
    z_level = arima.Z_95 if abs(level - 0.95) < 1e-12 else float(_normal_quantile(0.5 + level / 2))
    joined = _with_series(history, models)
    slots = task_slots(history.sparkSession)
    joined = joined.repartition(max(slots, 1), "segment")
    names = [f.name for f in FORECAST_SCHEMA.fields]

    def run(batches):
        for pdf in batches:
            parts = []
            for _, r in pdf.iterrows():
                fc, se, lo, hi = arima.forecast(np.asarray(r["z"], dtype=float), _fit_from_row(r), horizon, z_level)
                parts.append(
                    pd.DataFrame(
                        {
                            "segment": r["segment"], "step": np.arange(1, horizon + 1, dtype=np.int32),
                            "forecast": fc, "stderr": se, "lower": lo, "upper": hi,
                        }
                    )
                )
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=names)

    return joined.mapInPandas(run, schema=FORECAST_SCHEMA)


def in_sample_predictions(history: DataFrame, models: DataFrame) -> DataFrame:
    """One-step predictions of the differenced series at positions 1..n per segment."""
    joined = _with_series(history, models)
    slots = task_slots(history.sparkSession)
    joined = joined.repartition(max(slots, 1), "segment")
    names = [f.name for f in FITTED_SCHEMA.fields]

    def run(batches):
        for pdf in batches:
            parts = []
            for _, r in pdf.iterrows():
                z = np.asarray(r["z"], dtype=float)
                pred = arima.one_step_predictions(z, _fit_from_row(r))
                parts.append(
                    pd.DataFrame(
                        {"segment": r["segment"], "pos": np.arange(1, z.size + 1, dtype=np.int32), "fitted": pred}
                    )
                )
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=names)

    return joined.mapInPandas(run, schema=FITTED_SCHEMA)


def _normal_quantile(p: float) -> float:
    # Acklam's rational approximation refined by one Newton step.
    a = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
         1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00]
    b = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
         6.680131188771972e01, -1.328068155288572e01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
         -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00]
    dd = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00]
    lo = 0.02425
    if p < lo:
        q = math.sqrt(-2 * math.log(p))
        x = (((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / (
            (((dd[0] * q + dd[1]) * q + dd[2]) * q + dd[3]) * q + 1)
    elif p > 1 - lo:
        q = math.sqrt(-2 * math.log(1 - p))
        x = -(((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / (
            (((dd[0] * q + dd[1]) * q + dd[2]) * q + dd[3]) * q + 1)
    else:
        q = p - 0.5
        r = q * q
        x = (((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * q / (
            ((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1)
    e = 0.5 * math.erfc(-x / math.sqrt(2)) - p
    return x - e * math.sqrt(2 * math.pi) * math.exp(x * x / 2)


# Equivalent SQL for the closed-form order (0, 1, 0) over the prepared history
# (DuckDB dialect): the mean and population variance of the differenced series.
FIT_ARIMA_SQL = """
WITH r AS (
  SELECT management_level AS segment, date, sum(is_active) AS active,
         sum(coalesce(is_terminated, 0)) AS terminated
  FROM weekly_headcount WHERE date IS NOT NULL AND management_level IS NOT NULL GROUP BY 1, 2),
v AS (
  SELECT segment, date,
         CASE WHEN active = 0 THEN NULL ELSE round_even(terminated / active * 100, 3) END AS value
  FROM r),
p AS (
  SELECT segment, date, ln(value) AS lv, lag(ln(value)) OVER (PARTITION BY segment ORDER BY date) AS ll,
         row_number() OVER (PARTITION BY segment ORDER BY date) AS rn,
         count(*) OVER (PARTITION BY segment) AS cnt
  FROM v WHERE value > 0),
k AS (SELECT segment, date, lv - ll AS z FROM p WHERE rn > 1 AND rn < cnt),
x AS (SELECT segment, z - lag(z) OVER (PARTITION BY segment ORDER BY date) AS x FROM k),
s AS (SELECT segment, CAST(count(x) AS INTEGER) AS n_obs, avg(x) AS mu, var_pop(x) AS sigma2
      FROM x GROUP BY segment)
SELECT segment, 0 AS p, 1 AS d, 0 AS q, n_obs,
       CASE WHEN ok THEN mu END AS mu, CASE WHEN ok THEN sigma2 END AS sigma2,
       CASE WHEN ok THEN []::DOUBLE[] END AS ar, CASE WHEN ok THEN []::DOUBLE[] END AS ma,
       CASE WHEN ok THEN -n_obs / 2 * (ln(2 * pi() * sigma2) + 1) END AS loglik,
       CASE WHEN ok THEN n_obs * (ln(2 * pi() * sigma2) + 1) + 4 END AS aic,
       CASE WHEN ok THEN 'ok' ELSE 'failed' END AS status
FROM (SELECT *, n_obs >= 2 AND sigma2 > 0 AS ok FROM s)
"""

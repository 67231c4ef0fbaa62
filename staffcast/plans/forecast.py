"""Forecast pipelines: from the headcount fact to per-segment forecast reports.

The flow for every segment at once:

1. weekly rates (one aggregation of the fact),
2. the prepared history (log differences, seasonal means), checkpointed,
3. the ARIMA order search (checkpointed leaderboard, fitted once),
4. forecasts, in-sample predictions and scores from the winning models,
5. dating, seasonal matching, inversion and assembly with joins and windows.

``forecast_report`` keeps the classic weekly report's arithmetic: the first
forecast week is the origin's own week, forecast weeks whose calendar triple
never occurs in the history are dropped, the inverse adds the next row's
seasonal weight to the forecast two rows ahead, and R-squared pairs each
actual with a value built from the next actual. ``forecast_report_corrected``
fixes all of these and is the one to use for real planning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffcast.functions.columns import calendar_parts, iso_week
from staffcast.operators import models as M
from staffcast.operators.series import (
    calendar_weeks,
    forecast_calendar_weights,
    forecast_origin,
    future_calendar,
    prepare_history,
)
from staffcast.operators.rates import turnover_rates, turnover_rates_all_columns
from staffcast.session import work_dir
from staffcast.sources.tables import EXTRACT_COLUMNS, REQUIRED_FACT_COLUMNS, read_extract

REPORT_COLUMNS = [
    "date", "year_num", "week_num", "predicted_value", "{metric}", "feature", "version", "aic",
    "r2_score", "run_date",
]


class ForecastRun:
    """The shared, checkpointed intermediate results of one forecast run.

    Building it computes the history and the leaderboard once; every report,
    score and chart of the run reads from it. With ``every_week`` the history
    has one row for each calendar week, those at zero included (raised by the
    segment's mean, as zero has no log; ``raised`` holds it); planning needs
    this, since a model of the other weeks alone forecasts too high.
    """

    def __init__(
        self,
        rates: DataFrame,
        metric: str = "turnover_rate",
        orders: Sequence[tuple[int, int, int]] = M.DEFAULT_ORDERS,
        horizon: int = 52,
        segment: str | None = None,
        every_week: bool = False,
    ):
        if segment is not None:
            rates = rates.where(F.col("segment") == F.lit(segment))
        spark = rates.sparkSession
        work_dir(spark)
        self.metric = metric
        self.horizon = horizon
        if every_week:
            weeks = calendar_weeks(rates, metric).checkpoint(eager=True)
            self.observed = weeks.where("observed").select("segment", "date", F.col("value").alias(metric))
            self.raised = _mean_level(weeks)
            rates = weeks.join(self.raised, "segment").withColumn(metric, F.col("value") + F.col("raised"))
        else:
            self.raised = rates.select("segment", F.lit(0.0).alias("raised")).distinct()
            self.observed = rates.select("segment", "date", F.col(metric).cast("double").alias(metric))
        self.history = prepare_history(rates, metric).checkpoint(eager=True)
        self.board = M.search_arima(self.history, orders)
        self.best = M.best_models(self.board)
        self._forecast = None
        self._fitted = None

    @property
    def forecast(self) -> DataFrame:
        if self._forecast is None:
            self._forecast = M.forecast_models(self.history, self.best, self.horizon).checkpoint(eager=True)
        return self._forecast

    @property
    def fitted(self) -> DataFrame:
        if self._fitted is None:
            self._fitted = M.in_sample_predictions(self.history, self.best).checkpoint(eager=True)
        return self._fitted


def _mean_level(weeks: DataFrame) -> DataFrame:
    """Each segment's mean value, by which its series is raised before taking logs; 1 if all are zero."""
    mean = F.avg("value")
    return weeks.groupBy("segment").agg(F.when(mean > 0, mean).otherwise(1.0).alias("raised"))


def _lowered(value: Column) -> Column:
    """A forecast of a raised series on the metric's own scale, which ends at zero."""
    return F.greatest(value - F.col("raised"), F.lit(0.0))


def _fact_rates(fact: DataFrame, variable: str) -> DataFrame:
    return turnover_rates(fact, variable)


def shifted_r2(history: DataFrame, fitted: DataFrame) -> DataFrame:
    """R-squared with the shifted pairing: y[i] against round(y[i+1] * exp(P[i+2]), 3).

    ``P`` are the one-step predictions at positions 1..n. With a constant
    actual series the score is 1 for a perfect match and 0 otherwise, and it
    is NULL with fewer than two pairs.
    """
    y = history.select("segment", "pos", F.col("value").alias("y"))
    y_next = history.select("segment", (F.col("pos") - 1).alias("pos"), F.col("value").alias("y_next"))
    p2 = fitted.select("segment", (F.col("pos") - 2).alias("pos"), F.col("fitted").alias("p2"))
    pairs = (
        y.join(y_next, ["segment", "pos"]).join(p2, ["segment", "pos"])
        .select("segment", "y", F.bround(F.col("y_next") * F.exp("p2"), 3).alias("pred"))
        .where(F.col("pred").isNotNull())
    )
    return _r2(pairs)


def _r2(pairs: DataFrame) -> DataFrame:
    agg = pairs.groupBy("segment").agg(
        F.count("*").alias("n_pairs"),
        F.sum((F.col("y") - F.col("pred")) ** 2).alias("ss_res"),
        (F.var_pop("y") * F.count("*")).alias("ss_tot"),
    )
    r2 = (
        F.when(F.col("n_pairs") < 2, F.lit(None))
        .when(F.col("ss_tot") > 0, 1 - F.col("ss_res") / F.col("ss_tot"))
        .when(F.col("ss_res") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return agg.select("segment", r2.cast("double").alias("r2_score"), "n_pairs")


def corrected_r2(history: DataFrame, fitted: DataFrame, best: DataFrame) -> DataFrame:
    """R-squared of y[i] against y[i-1] * exp(predicted log difference at i).

    For d = 1 models the prediction of the log difference is the previous
    log difference plus the predicted change.
    """
    h = history.select("segment", "pos", F.col("value").alias("y"), "log_diff")
    prev = history.select(
        "segment", (F.col("pos") + 1).alias("pos"), F.col("value").alias("y_prev"), F.col("log_diff").alias("z_prev")
    )
    pred = fitted.join(best.select("segment", "d"), "segment")
    zhat = F.when(F.col("d") == 1, F.col("z_prev") + F.col("fitted")).otherwise(F.col("fitted"))
    pairs = (
        h.join(prev, ["segment", "pos"]).join(pred, ["segment", "pos"])
        .select("segment", "y", (F.col("y_prev") * F.exp(zhat)).alias("pred"))
    )
    return _r2(pairs)


def shifted_inverse(dated: DataFrame) -> DataFrame:
    """Row j of each segment (ordered by date) gets ``exp(weight[j+1] + forecast[j+2])``.

    The forecast two rows ahead counts as 0 past the end; the last row has no
    next weight and is dropped.
    """
    w = Window.partitionBy("segment").orderBy("date")
    pred = F.exp(F.lead("weight", 1).over(w) + F.coalesce(F.lead("forecast", 2).over(w), F.lit(0.0)))
    return dated.withColumn("predicted_value", pred).where(F.col("predicted_value").isNotNull())


def inverse_forecast(run: ForecastRun) -> DataFrame:
    """Forecasts dated on matched future Mondays and turned back into metric values.

    Per segment, the matched dates are numbered by date; row j gets
    ``exp(weight[j+1] + forecast[j+2])``, the forecast two rows ahead being 0
    past the end, and the last row, which has no next weight, is dropped.
    Only the row dated on the origin finds an actual value.
    """
    cal = forecast_calendar_weights(run.history, run.horizon)
    dated = cal.join(run.forecast.select("segment", "step", "forecast"), ["segment", "step"], "left")
    out = shifted_inverse(dated)
    actual = run.history.select("segment", "date", F.col("value").alias(run.metric))
    return out.join(actual, ["segment", "date"], "left").select(
        "segment", "step", "date", "week_num", "month_num", "quarter_num", "weight", "forecast",
        "predicted_value", run.metric,
    )


def _stamp(df: DataFrame, run_date: dt.date | str | None) -> Column:
    if run_date is None:
        return F.date_format(F.current_date(), "yyyy-MM-dd")
    return F.lit(str(run_date))


def forecast_report(run: ForecastRun, run_date: dt.date | str | None = None) -> DataFrame:
    """The ten-column weekly forecast report for every segment of a run."""
    inv = inverse_forecast(run)
    r2 = shifted_r2(run.history, run.fitted)
    labels = run.best.select("segment", "version", F.bround("aic", 3).alias("aic"))
    rep = inv.join(labels, "segment").join(r2.select("segment", "r2_score"), "segment", "left")
    return rep.select(
        "date",
        F.year("date").cast("int").alias("year_num"),
        iso_week(F.col("date")).alias("week_num"),
        F.bround("predicted_value", 3).alias("predicted_value"),
        F.col(run.metric).cast("double").alias(run.metric),
        F.col("segment").alias("feature"),
        "version",
        "aic",
        F.bround("r2_score", 3).alias("r2_score"),
        _stamp(rep, run_date).alias("run_date"),
    )


def forecast_report_corrected(run: ForecastRun, run_date: dt.date | str | None = None) -> DataFrame:
    """The forecast report with corrected alignment, for planning use.

    The run should have been built with ``every_week``. Weeks that were
    observed already show their actual value.

    * step 1 is the week after the origin;
    * log differences are accumulated: ``exp(log y[T] + sum of forecasts to h)``,
      with the 95% bounds of the accumulated sum giving a prediction interval;
    * every future week keeps a seasonal weight: the mean of whichever of its
      week, month and quarter means exist, else the segment's overall mean;
    * R-squared compares each actual with the previous actual times the
      predicted change.
    """
    origin = forecast_origin(run.history).select("segment", F.col("log_value").alias("log_origin"))
    cal = future_calendar(forecast_origin(run.history), run.horizon, start_offset_weeks=1)
    fc = run.forecast
    w = Window.partitionBy("segment").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    path = fc.withColumn("cum", F.sum("forecast").over(w))
    h = run.history
    week = h.groupBy("segment", "week_num").agg(F.avg("log_value").alias("week_avg"))
    month = h.groupBy("segment", "month_num").agg(F.avg("log_value").alias("month_avg"))
    quarter = h.groupBy("segment", "quarter_num").agg(F.avg("log_value").alias("quarter_avg"))
    overall = h.groupBy("segment").agg(F.avg("log_value").alias("overall_avg"))
    j = (
        cal.join(path, ["segment", "step"])
        .join(origin, "segment")
        .join(week, ["segment", "week_num"], "left")
        .join(month, ["segment", "month_num"], "left")
        .join(quarter, ["segment", "quarter_num"], "left")
        .join(overall, "segment", "left")
    )
    parts = [F.col("week_avg"), F.col("month_avg"), F.col("quarter_avg")]
    present = sum(F.when(c.isNotNull(), 1).otherwise(0) for c in parts)
    total = sum(F.coalesce(c, F.lit(0.0)) for c in parts)
    weight = F.when(present > 0, total / present).otherwise(F.col("overall_avg"))
    # Standard error of the accumulated log path: cumulative forecast variance of the level.
    level_se = F.col("stderr_level")
    se = _level_stderr(run)
    j = j.join(se, ["segment", "step"], "left")
    j = j.join(run.observed, ["segment", "date"], "left").join(run.raised, "segment")
    r2 = corrected_r2(run.history, run.fitted, run.best)
    labels = run.best.select("segment", "version", F.bround("aic", 3).alias("aic"))
    j = j.join(labels, "segment").join(r2.select("segment", "r2_score"), "segment", "left")
    log_pred = F.col("log_origin") + F.col("cum")
    return j.select(
        "date",
        F.year("date").cast("int").alias("year_num"),
        iso_week(F.col("date")).alias("week_num"),
        F.bround(_lowered(F.exp(log_pred)), 3).alias("predicted_value"),
        F.col(run.metric).cast("double").alias(run.metric),
        F.col("segment").alias("feature"),
        "version",
        "aic",
        F.bround("r2_score", 3).alias("r2_score"),
        _stamp(j, run_date).alias("run_date"),
        "step",
        F.bround(_lowered(F.exp(log_pred - 1.959964 * level_se)), 3).alias("lower_value"),
        F.bround(_lowered(F.exp(log_pred + 1.959964 * level_se)), 3).alias("upper_value"),
        weight.alias("weight"),
    )


def _level_stderr(run: ForecastRun) -> DataFrame:
    """Standard error of the accumulated log-difference path per step.

    The forecast errors of successive steps are correlated, so the exact
    variance of their sum comes from the model: it is the h-step error of
    the integrated model, computed in the same fitting tasks.
    """
    integrated = run.best.select(
        "segment",
        F.col("p"), (F.col("d") + 1).alias("d"), F.col("q"), "n_obs", "mu", "sigma2", "ar", "ma",
        F.lit("ok").alias("status"),
    )
    hist_level = run.history.withColumn("log_diff", F.col("log_value"))
    fc = M.forecast_models(hist_level, integrated, run.horizon)
    return fc.select("segment", "step", F.col("stderr").alias("stderr_level"))


def year_overlay(run: ForecastRun, report: DataFrame) -> DataFrame:
    """Chart data: actual history values and forecast values by calendar year and ISO week."""
    actual = run.history.select(
        F.col("segment").alias("feature"),
        F.lit("actual").alias("kind"),
        "date",
        F.year("date").cast("int").alias("year_num"),
        iso_week(F.col("date")).alias("week_num"),
        F.col("value").alias("value"),
    )
    fc = report.select(
        "feature", F.lit("forecast").alias("kind"), "date", "year_num", "week_num",
        F.col("predicted_value").alias("value"),
    )
    return actual.unionByName(fc)


def backtest(
    rates: DataFrame,
    metric: str = "turnover_rate",
    holdout_weeks: int = 52,
    orders: Sequence[tuple[int, int, int]] = M.DEFAULT_ORDERS,
) -> DataFrame:
    """Hold out each segment's last ``holdout_weeks`` weeks, fit on the rest, score the forecasts.

    Every calendar week is one step, weeks at zero included. The model is
    selected and fitted on the training weeks only. Forecast
    log differences are accumulated from the last training value, and each
    held-out week is compared with the forecast for its date. Per segment:
    the chosen order, training and test sizes, RMSE, MAE, MAPE (over non-zero weeks) and R-squared
    on the metric scale, and the share of held-out weeks inside the 95% band.
    """
    spark = rates.sparkSession
    work_dir(spark)
    weeks = calendar_weeks(rates, metric).checkpoint(eager=True)
    cut = weeks.groupBy("segment").agg(F.date_sub(F.max("date"), 7 * holdout_weeks).alias("cutoff"))
    split = weeks.join(cut, "segment")
    known = split.where(F.col("date") <= F.col("cutoff"))
    raised = _mean_level(known)
    lifted = known.join(raised, "segment").withColumn(metric, F.col("value") + F.col("raised"))
    train = prepare_history(lifted, metric).checkpoint(eager=True)
    test = split.where((F.col("date") > F.col("cutoff")) & F.col("observed")).select(
        "segment", "date", F.col("value").alias("actual"))
    steps = holdout_weeks + 1  # the history ends a week before the cutoff
    board = M.search_arima(train, orders)
    best = M.best_models(board)
    fc = M.forecast_models(train, best, steps)
    w = Window.partitionBy("segment").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    origin = forecast_origin(train)
    dates = future_calendar(origin, steps, start_offset_weeks=1).select("segment", "step", "date")
    integ = _integrated_stderr(train, best, steps)
    path = (
        fc.withColumn("cum", F.sum("forecast").over(w))
        .join(origin.select("segment", F.col("log_value").alias("lo")), "segment")
        .join(dates, ["segment", "step"])
        .join(raised, "segment")
        .join(integ, ["segment", "step"], "left")
        .select(
            "segment",
            "date",
            _lowered(F.exp(F.col("lo") + F.col("cum"))).alias("predicted"),
            _lowered(F.exp(F.col("lo") + F.col("cum") - 1.959964 * F.col("se"))).alias("lower"),
            _lowered(F.exp(F.col("lo") + F.col("cum") + 1.959964 * F.col("se"))).alias("upper"),
        )
    )
    scored = test.join(path, ["segment", "date"])
    stats = scored.groupBy("segment").agg(
        F.count("*").cast("int").alias("n_test"),
        F.sqrt(F.avg((F.col("actual") - F.col("predicted")) ** 2)).alias("rmse"),
        F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae"),
        F.avg(F.abs(F.col("actual") - F.col("predicted")) / F.expr("nullif(actual, 0)")).alias("mape"),
        F.sum((F.col("actual") - F.col("predicted")) ** 2).alias("ss_res"),
        (F.var_pop("actual") * F.count("*")).alias("ss_tot"),
        F.avg(F.col("actual").between(F.col("lower"), F.col("upper")).cast("double")).alias("coverage_95"),
    )
    n_train = train.groupBy("segment").agg(F.count("*").cast("int").alias("n_train"))
    return (
        best.select("segment", "p", "d", "q", "version", F.bround("aic", 3).alias("aic"))
        .join(n_train, "segment")
        .join(stats, "segment", "left")
        .withColumn("r2_score", F.when(F.col("ss_tot") > 0, 1 - F.col("ss_res") / F.col("ss_tot")))
        .drop("ss_res", "ss_tot")
    )


def _integrated_stderr(history: DataFrame, best: DataFrame, horizon: int) -> DataFrame:
    integrated = best.select(
        "segment", "p", (F.col("d") + 1).alias("d"), "q", "n_obs", "mu", "sigma2", "ar", "ma",
        F.lit("ok").alias("status"),
    )
    fc = M.forecast_models(history.withColumn("log_diff", F.col("log_value")), integrated, horizon)
    return fc.select("segment", "step", F.col("stderr").alias("se"))


# --------------------------------------------------------------------------
# Jobs over a folder of tables


def _rates(spark: SparkSession, base_dir: str, variable: str = "management_level") -> DataFrame:
    from staffcast.sources.tables import read_table

    return _fact_rates(read_table(spark, base_dir, "weekly_headcount"), variable)


def default_run(
    spark: SparkSession, base_dir: str, variable: str = "management_level", metric: str = "turnover_rate",
    feature: str | None = None, every_week: bool = False,
) -> ForecastRun:
    """A run over one segment column and metric of a folder's headcount fact, or over one ``feature`` of it."""
    return ForecastRun(_rates(spark, base_dir, variable), metric, segment=feature, every_week=every_week)


def forecast_report_job(
    spark: SparkSession, base_dir: str, variable: str = "management_level", metric: str = "turnover_rate",
    feature: str | None = None, run_date: str | None = None,
) -> DataFrame:
    return forecast_report(default_run(spark, base_dir, variable, metric, feature), run_date)


def forecast_report_corrected_job(
    spark: SparkSession, base_dir: str, variable: str = "management_level", metric: str = "turnover_rate",
    feature: str | None = None, run_date: str | None = None,
) -> DataFrame:
    run = default_run(spark, base_dir, variable, metric, feature, every_week=True)
    return forecast_report_corrected(run, run_date)


def forecast_extract(
    spark: SparkSession, path: str, column_map: dict[str, str] = EXTRACT_COLUMNS, variable: str = "location",
    feature: str = "Orchard Gate Fulfillment Center", metric: str = "active", run_date: str | None = None,
) -> DataFrame:
    """The forecast report of one metric of one segment, straight from a CSV extract.

    ``column_map`` gives the file's name of each headcount column.
    """
    fact = read_extract(spark, path, column_map, [variable, *REQUIRED_FACT_COLUMNS])
    return forecast_report(ForecastRun(turnover_rates(fact, variable), metric, segment=feature), run_date)


def forecast_year_overlay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = default_run(spark, base_dir)
    return year_overlay(run, forecast_report(run))


def inverse_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inverse_forecast(default_run(spark, base_dir))


def forecast_r2_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = default_run(spark, base_dir)
    shifted = shifted_r2(run.history, run.fitted).select(
        "segment", F.bround("r2_score", 3).alias("r2_score"), "n_pairs"
    )
    corrected = corrected_r2(run.history, run.fitted, run.best).select(
        "segment", F.bround("r2_score", 3).alias("r2_corrected")
    )
    return run.best.select("segment", "p", "d", "q", "version").join(shifted, "segment", "left").join(
        corrected, "segment", "left"
    )


def forecast_backtest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return backtest(_rates(spark, base_dir))


def forecast_all_segment_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports for every value of all eight segment columns, from one scan and one search."""
    from staffcast.sources.tables import read_table

    sep = "\u001f"
    all_rates = turnover_rates_all_columns(read_table(spark, base_dir, "weekly_headcount"))
    keyed = all_rates.select(
        F.concat_ws(sep, "column_name", "segment").alias("segment"), "date", "active", "terminated", "turnover_rate"
    )
    report = forecast_report(ForecastRun(keyed))
    return report.select(
        F.substring_index("feature", sep, 1).alias("column_name"),
        *[c for c in report.columns if c != "feature"],
        F.expr(f"substring(feature, instr(feature, '{sep}') + 1)").alias("feature"),
    )


# Individual model steps as jobs.


def fit_arima_job(spark: SparkSession, base_dir: str, order=(0, 1, 0)) -> DataFrame:
    from staffcast.operators.series import prepare_series
    from staffcast.sources.tables import read_table

    history = prepare_series(read_table(spark, base_dir, "weekly_headcount"))
    return M.fit_models(history, [tuple(order)])


def arima_order_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return default_run(spark, base_dir).board


def best_arima_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return default_run(spark, base_dir).best.select("segment", "p", "d", "q", "aic", "aic_rounded", "version")


def arima_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = default_run(spark, base_dir)
    params = run.best.select("segment", "p", "d", "q", "mu", "sigma2", "ar", "ma")
    return run.forecast.join(params, "segment").select(
        "segment", "step", "p", "d", "q", "mu", "sigma2", "ar", "ma", "forecast", "stderr", "lower", "upper"
    )


def in_sample_predictions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = default_run(spark, base_dir)
    return run.fitted.join(run.best.select("segment", "p", "d", "q"), "segment").select(
        "segment", "pos", "p", "d", "q", "fitted"
    )

"""Per-segment weekly series ready for modelling, and their seasonal profiles.

All windows here are partitioned by segment. A segment's series has one row
per week, so a window partition holds a few hundred rows however large the
fact is; the windows partitioned by (segment, calendar part) reuse the hash
partitioning on segment and add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffcast.functions.columns import calendar_parts
from staffcast.operators.rates import turnover_rates

METRICS = ("turnover_rate", "active", "terminated")

HISTORY_COLUMNS = [
    "segment", "date", "pos", "value", "log_value", "log_lag", "log_diff", "week_num", "month_num",
    "quarter_num", "year_num", "week_avg", "month_avg", "quarter_avg", "weight",
]


def prepare_history(rates: DataFrame, metric: str = "turnover_rate", nonpositive: str = "drop") -> DataFrame:
    """Turn a (segment, date, metric) table into the model-ready history.

    Rows with a null metric are dropped. A zero or negative metric has no
    log; ``nonpositive`` decides: ``"drop"`` (default) leaves the week out,
    ``"floor"`` replaces it by half the segment's smallest positive value,
    and ``"error"`` fails the job. The rest are ordered by date, the log
    difference to the preceding row is taken, and the first and last rows of
    each segment are dropped. Seasonal means of the log metric per ISO week,
    month and quarter are attached with windows (no self-joins), and
    ``weight`` is their mean.
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    value = F.col(metric).cast("double")
    base = rates.select("segment", "date", value.alias("value")).where(F.col("value").isNotNull())
    if nonpositive == "drop":
        base = base.where(F.col("value") > 0)
    elif nonpositive == "floor":
        floor = 0.5 * F.min(F.when(F.col("value") > 0, F.col("value"))).over(Window.partitionBy("segment"))
        base = base.withColumn("value", F.when(F.col("value") > 0, F.col("value")).otherwise(floor)).where(
            F.col("value").isNotNull()
        )
    elif nonpositive == "error":
        base = base.withColumn(
            "value",
            F.when(F.col("value") > 0, F.col("value")).otherwise(
                F.raise_error(F.concat(F.lit("non-positive metric in segment "), F.col("segment")))
            ).cast("double"),
        )
    else:
        raise ValueError("nonpositive must be 'drop', 'floor' or 'error'")
    w = Window.partitionBy("segment").orderBy("date")
    w_all = Window.partitionBy("segment")
    series = (
        base.withColumn("log_value", F.log("value"))
        .withColumn("log_lag", F.lag("log_value").over(w))
        .withColumn("_rn", F.row_number().over(w))
        .withColumn("_cnt", F.count("*").over(w_all))
        .where((F.col("_rn") > 1) & (F.col("_rn") < F.col("_cnt")))
        .withColumn("pos", (F.col("_rn") - 2).cast("int"))
        .withColumn("log_diff", F.col("log_value") - F.col("log_lag"))
    )
    for name, expr in calendar_parts("date").items():
        series = series.withColumn(name, expr)
    for part, out in (("week_num", "week_avg"), ("month_num", "month_avg"), ("quarter_num", "quarter_avg")):
        series = series.withColumn(out, F.avg("log_value").over(Window.partitionBy("segment", part)))
    series = series.withColumn("weight", (F.col("week_avg") + F.col("month_avg") + F.col("quarter_avg")) / 3.0)
    return series.select(*HISTORY_COLUMNS)


def calendar_weeks(rates: DataFrame, metric: str = "turnover_rate") -> DataFrame:
    """One row for each segment and week between its first and last: ``value`` and whether it was ``observed``.

    A date that isn't a Monday belongs to the next one; of several dates of one
    week the one with the most active people counts. A week without a value
    repeats the last one before it.
    """
    monday = F.next_day(F.date_sub("date", 1), "Mon")
    weeks = rates.where(F.col(metric).isNotNull()).groupBy("segment", monday.alias("date")).agg(
        F.max_by(F.col(metric).cast("double"), F.struct("active", "date")).alias("value")
    )
    span = weeks.groupBy("segment").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    dates = span.select("segment", F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("date"))
    so_far = Window.partitionBy("segment").orderBy("date")
    return dates.join(weeks, ["segment", "date"], "left").select(
        "segment", "date", F.last("value", ignorenulls=True).over(so_far).alias("value"),
        F.col("value").isNotNull().alias("observed"),
    )


def prepare_series(
    fact: DataFrame, variable: str = "management_level", metric: str = "turnover_rate", nonpositive: str = "drop"
) -> DataFrame:
    """Weekly rates of one segment column turned into each segment's prepared history."""
    return prepare_history(turnover_rates(fact, variable), metric, nonpositive)


def seasonal_profiles(history: DataFrame) -> DataFrame:
    """Mean log metric per ISO week, month and quarter of each segment's history."""
    parts = F.array(
        F.struct(F.lit("week").alias("period_kind"), F.col("week_num").alias("period_num")),
        F.struct(F.lit("month").alias("period_kind"), F.col("month_num").alias("period_num")),
        F.struct(F.lit("quarter").alias("period_kind"), F.col("quarter_num").alias("period_num")),
    )
    return (
        history.select("segment", "log_value", F.explode(parts).alias("pk"))
        .groupBy("segment", F.col("pk.period_kind").alias("period_kind"), F.col("pk.period_num").alias("period_num"))
        .agg(F.avg("log_value").alias("mean_log"), F.count("*").cast("bigint").alias("n_weeks"))
    )


def forecast_origin(history: DataFrame) -> DataFrame:
    """The last row of each segment's history: the date the forecast starts from."""
    return history.groupBy("segment").agg(
        F.max_by(F.struct("date", "value", "log_value", "pos"), "date").alias("o"),
        F.count("*").cast("int").alias("n_obs"),
    ).select("segment", "o.date", "o.value", "o.log_value", "o.pos", "n_obs")


def future_calendar(origins: DataFrame, horizon: int = 52, start_offset_weeks: int = 0) -> DataFrame:
    """``horizon`` weekly Mondays per segment, the first on or after the origin date.

    ``start_offset_weeks = 1`` starts a week later, as the corrected report
    does. The dates are generated per origin row with ``sequence``; no
    calendar table is joined.
    """
    first = F.date_add(F.next_day(F.date_sub(F.col("date"), 1), "Mon"), 7 * start_offset_weeks)
    steps = F.sequence(F.lit(1), F.lit(horizon))
    out = origins.select("segment", first.alias("_first"), F.explode(steps).alias("step"))
    out = out.select(
        "segment",
        F.col("step").cast("int").alias("step"),
        F.date_add(F.col("_first"), (F.col("step") - 1) * 7).alias("date"),
    )
    for name, expr in calendar_parts("date").items():
        out = out.withColumn(name, expr)
    return out


def distinct_weights(history: DataFrame) -> DataFrame:
    """One row per segment and (ISO week, month, quarter) triple seen in the history."""
    return history.select(
        "segment", "week_num", "month_num", "quarter_num", "week_avg", "month_avg", "quarter_avg", "weight"
    ).dropDuplicates(["segment", "week_num", "month_num", "quarter_num"])


def forecast_calendar_weights(history: DataFrame, horizon: int = 52) -> DataFrame:
    """Future Mondays whose calendar triple occurs in the history, with its seasonal weight.

    Dates whose (week, month, quarter) never occurs in the history are
    dropped, as the report's inner match does.
    """
    cal = future_calendar(forecast_origin(history), horizon)
    return cal.join(distinct_weights(history), ["segment", "week_num", "month_num", "quarter_num"], "inner").select(
        "segment", "step", "date", "week_num", "month_num", "quarter_num",
        "week_avg", "month_avg", "quarter_avg", "weight",
    )


def series_arrays(history: DataFrame) -> DataFrame:
    """One row per segment with its log-difference series ordered by position.

    A series has one value per week, so the collected array is bounded by the
    number of weeks in the history, not by the size of the fact.
    """
    return history.groupBy("segment").agg(
        F.sort_array(F.collect_list(F.struct("pos", "log_diff", "value", "date"))).alias("_s")
    ).select(
        "segment",
        F.col("_s.log_diff").alias("z"),
        F.col("_s.value").alias("y"),
        F.col("_s.date").alias("dates"),
    )


# Equivalent SQL for the series operators (DuckDB dialect), used to cross-check them.

PREPARE_SERIES_SQL = """
WITH r AS (
  SELECT management_level AS segment, date, sum(is_active) AS active,
         sum(coalesce(is_terminated, 0)) AS terminated
  FROM weekly_headcount WHERE date IS NOT NULL AND management_level IS NOT NULL GROUP BY 1, 2),
v AS (
  SELECT segment, date,
         CASE WHEN active = 0 THEN NULL ELSE round_even(terminated / active * 100, 3) END AS value
  FROM r),
p AS (
  SELECT segment, date, value, ln(value) AS log_value,
         lag(ln(value)) OVER (PARTITION BY segment ORDER BY date) AS log_lag,
         row_number() OVER (PARTITION BY segment ORDER BY date) AS rn,
         count(*) OVER (PARTITION BY segment) AS cnt
  FROM v WHERE value > 0),
k AS (
  SELECT segment, date, CAST(rn - 2 AS INTEGER) AS pos, value, log_value, log_lag,
         log_value - log_lag AS log_diff, CAST(week(date) AS INTEGER) AS week_num,
         CAST(month(date) AS INTEGER) AS month_num, CAST(quarter(date) AS INTEGER) AS quarter_num,
         CAST(year(date) AS INTEGER) AS year_num
  FROM p WHERE rn > 1 AND rn < cnt)
SELECT *, (week_avg + month_avg + quarter_avg) / 3 AS weight FROM (
  SELECT *, avg(log_value) OVER (PARTITION BY segment, week_num) AS week_avg,
            avg(log_value) OVER (PARTITION BY segment, month_num) AS month_avg,
            avg(log_value) OVER (PARTITION BY segment, quarter_num) AS quarter_avg
  FROM k)
"""

SEASONAL_PROFILES_SQL = f"""
WITH h AS ({PREPARE_SERIES_SQL})
SELECT segment, 'week' AS period_kind, week_num AS period_num, avg(log_value) AS mean_log,
       count(*) AS n_weeks FROM h GROUP BY 1, 3
UNION ALL SELECT segment, 'month', month_num, avg(log_value), count(*) FROM h GROUP BY 1, 3
UNION ALL SELECT segment, 'quarter', quarter_num, avg(log_value), count(*) FROM h GROUP BY 1, 3
"""

FORECAST_ORIGIN_SQL = f"""
WITH h AS ({PREPARE_SERIES_SQL})
SELECT segment, date, value, log_value, pos, CAST(n AS INTEGER) AS n_obs FROM (
  SELECT *, row_number() OVER (PARTITION BY segment ORDER BY date DESC) AS rn,
         count(*) OVER (PARTITION BY segment) AS n FROM h) WHERE rn = 1
"""

FORECAST_CALENDAR_WEIGHTS_SQL = f"""
WITH h AS ({PREPARE_SERIES_SQL}),
o AS (SELECT segment, max(date) AS t FROM h GROUP BY 1),
c AS (
  SELECT segment, CAST(s AS INTEGER) AS step,
         CAST(t + CAST((8 - isodow(t)) % 7 + 7 * (s - 1) AS INTEGER) AS DATE) AS date
  FROM o, range(1, 53) r(s)),
w AS (SELECT DISTINCT segment, week_num, month_num, quarter_num, week_avg, month_avg, quarter_avg, weight FROM h)
SELECT c.segment, c.step, c.date, w.week_num, w.month_num, w.quarter_num, w.week_avg, w.month_avg,
       w.quarter_avg, w.weight
FROM c JOIN w ON c.segment = w.segment AND CAST(week(c.date) AS INTEGER) = w.week_num
  AND CAST(month(c.date) AS INTEGER) = w.month_num AND CAST(quarter(c.date) AS INTEGER) = w.quarter_num
"""

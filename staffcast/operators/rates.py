"""Turnover-rate aggregations over the weekly headcount fact.

Every operator here is one scan of the fact followed by one hash aggregation
keyed by segment and date. Partial aggregation runs before the shuffle, so a
hot segment (one cost center holding a large share of the rows) is reduced to
one partial row per task and date before any data moves; the shuffled volume
is bounded by segments x weeks x tasks, not by the fact's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffcast.functions.columns import (
    SEGMENT_COLUMNS,
    col_or_zero,
    rate,
    segment_label,
    turnover_rate,
)
from staffcast.operators.curation import curated_headcount, current_roster

RATE_COLUMNS = ["segment", "date", "active", "terminated", "turnover_rate"]


def headcount_totals(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum the active and terminated flags per group, in one aggregation.

    A NULL termination flag counts 0, and a group whose flags are all NULL
    sums to 0 rather than NULL.
    """
    return rows.groupBy(*group_cols).agg(
        F.coalesce(F.sum(F.col("is_active").cast("bigint")), F.lit(0)).cast("bigint").alias("active"),
        F.sum(col_or_zero("is_terminated").cast("bigint")).cast("bigint").alias("terminated"),
    )


def with_rate(totals: DataFrame) -> DataFrame:
    return totals.withColumn("turnover_rate", turnover_rate())


def segment_rows(fact: DataFrame, variable: str = "management_level") -> DataFrame:
    """Project the fact to (segment, date, flags), dropping null dates and segments."""
    return (
        fact.select(F.col(variable).cast("string").alias("segment"), "date", "is_active", "is_terminated")
        .where(F.col("segment").isNotNull() & F.col("date").isNotNull())
    )


def turnover_rates(fact: DataFrame, variable: str = "management_level") -> DataFrame:
    """Weekly active count, termination count and rate for every value of one column.

    Every row counts, repeats included; rows are not distinct employees.
    Segment text is compared exactly as stored.
    """
    return with_rate(headcount_totals(segment_rows(fact, variable), ["segment", "date"])).select(*RATE_COLUMNS)


def turnover_rates_by_keys(
    fact: DataFrame, keys: Sequence[str] = ("location_state", "management_level"), sep: str = " | "
) -> DataFrame:
    """Weekly rates for each combination of several segment columns.

    The segment label joins the key values with ``sep`` in key order; distinct
    combinations stay apart even if their labels are equal. With one key the result equals :func:`turnover_rates`.
    """
    keys = list(keys)
    cond = F.col("date").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    totals = headcount_totals(fact.where(cond), [*keys, "date"])
    return with_rate(totals).withColumn("segment", segment_label(keys, sep)).select(*RATE_COLUMNS)


def turnover_rates_all_columns(fact: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS) -> DataFrame:
    """Weekly rates for every value of each segment column, from one scan.

    Each row is expanded into one (column_name, value) pair per segment column
    and all pairs are aggregated together; the partial aggregation right after
    the expansion keeps the shuffle at (columns x values x weeks) rows per task.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("segment")) for c in columns]
    )
    rows = (
        fact.where(F.col("date").isNotNull())
        .select(F.explode(pairs).alias("kv"), "date", "is_active", "is_terminated")
        .select("kv.column_name", "kv.segment", "date", "is_active", "is_terminated")
        .where(F.col("segment").isNotNull())
    )
    return with_rate(headcount_totals(rows, ["column_name", "segment", "date"])).select(
        "column_name", *RATE_COLUMNS
    )


def segment_turnover_series(
    fact: DataFrame, variable: str = "management_level", feature: str = "Hourly Employee"
) -> DataFrame:
    """The weekly rate series of one segment value, without the segment column.

    The equality filter is applied before the aggregation, so Catalyst pushes
    it into the Parquet scan; an unknown value gives an empty result.
    """
    rows = fact.where((F.col(variable) == F.lit(feature)) & F.col("date").isNotNull())
    return with_rate(headcount_totals(rows, ["date"])).select("date", "active", "terminated", "turnover_rate")


def distinct_segments(fact: DataFrame, variable: str = "management_level") -> DataFrame:
    """Values of one segment column with weekly data: number of weeks, first and last date."""
    return (
        segment_rows(fact, variable)
        .groupBy("segment")
        .agg(
            F.countDistinct("date").cast("bigint").alias("n_dates"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def curated_turnover_rates(fact: DataFrame, variable: str = "management_level") -> DataFrame:
    """Weekly rates over the curated fact: each employee-week once, in its latest load."""
    return turnover_rates(curated_headcount(fact), variable)


def distinct_headcount(fact: DataFrame, variable: str = "management_level") -> DataFrame:
    """Weekly distinct active and terminating employees per segment.

    First one row per (segment, date, employee) with its flags OR-ed, then a
    count per (segment, date). The first aggregation combines repeats on the
    map side, so repeated loads never reach the shuffle more than once per task.
    """
    per_employee = (
        fact.where(F.col(variable).isNotNull() & F.col("date").isNotNull())
        .select(F.col(variable).alias("segment"), "date", "employee_id", "is_active", "is_terminated")
        .groupBy("segment", "date", "employee_id")
        .agg(
            F.max((F.col("is_active") == 1).cast("int")).alias("a"),
            F.max((F.col("is_terminated") == 1).cast("int")).alias("t"),
        )
    )
    return per_employee.groupBy("segment", "date").agg(
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("active_employees"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("terminated_employees"),
    )


def annual_turnover(fact: DataFrame, variable: str = "management_level") -> DataFrame:
    """Terminations per calendar year against the average weekly active count."""
    rows = segment_rows(fact, variable).withColumn("year_num", F.year("date").cast("int"))
    out = rows.groupBy("segment", "year_num").agg(
        F.sum(col_or_zero("is_terminated").cast("bigint")).cast("bigint").alias("terminations"),
        F.coalesce(F.sum(F.col("is_active").cast("bigint")), F.lit(0)).cast("bigint").alias("active_weeks"),
        F.countDistinct("date").cast("bigint").alias("n_dates"),
    )
    out = out.withColumn("avg_active", F.col("active_weeks") / F.col("n_dates"))
    return out.withColumn("annual_rate", rate(F.col("terminations"), F.col("avg_active")))


def trailing_year_turnover(fact: DataFrame, variable: str = "management_level", days: int = 357) -> DataFrame:
    """Rolling 52-week turnover at every week of every segment.

    Weekly totals are computed first (segments x weeks rows), and the range
    window over the day number then runs on that small table, partitioned by
    segment.
    """
    weekly = headcount_totals(segment_rows(fact, variable), ["segment", "date"])
    w = Window.partitionBy("segment").orderBy(F.unix_date("date")).rangeBetween(-days, 0)
    out = weekly.select(
        "segment",
        "date",
        F.count("*").over(w).cast("int").alias("n_weeks"),
        F.sum("terminated").over(w).cast("bigint").alias("terminated_52"),
        F.avg("active").over(w).alias("avg_active"),
    )
    return out.withColumn("trailing_rate", rate(F.col("terminated_52"), F.col("avg_active")))


def segment_rate_summary(fact: DataFrame, variable: str = "management_level") -> DataFrame:
    """Per segment: weeks, zero-termination weeks, undefined-rate weeks and the rate range."""
    rates = turnover_rates(fact, variable)
    return rates.groupBy("segment").agg(
        F.count("*").cast("bigint").alias("n_dates"),
        F.sum((F.col("terminated") == 0).cast("bigint")).cast("bigint").alias("zero_weeks"),
        F.sum(F.col("turnover_rate").isNull().cast("bigint")).cast("bigint").alias("undefined_weeks"),
        F.avg("turnover_rate").alias("mean_rate"),
        F.min("turnover_rate").alias("min_rate"),
        F.max("turnover_rate").alias("max_rate"),
    )


def turnover_by_org_hierarchy(fact: DataFrame, cost_centers: DataFrame) -> DataFrame:
    """Weekly turnover per cost center, department and division.

    The fact is aggregated to (cost_center, date) before it meets the
    dimension, so the join sees at most cost centers x weeks rows per side and
    no fact row is shuffled for it. Unmatched or null cost centers count under
    ``'unassigned'`` at every level.
    """
    by_cc = headcount_totals(
        fact.where(F.col("date").isNotNull()).select("cost_center", "date", "is_active", "is_terminated"),
        ["cost_center", "date"],
    )
    dims = cost_centers.select(
        F.col("cost_center").alias("cc_key"), "department", "division"
    ).dropDuplicates(["cc_key"])
    joined = by_cc.join(dims, by_cc["cost_center"] == dims["cc_key"], "left")
    matched = F.col("cc_key").isNotNull()

    def unit(c):
        return F.when(matched, F.col(c)).otherwise(F.lit("unassigned"))

    levels = F.array(
        F.struct(F.lit("cost_center").alias("level"), unit("cost_center").alias("org_unit")),
        F.struct(F.lit("department").alias("level"), unit("department").alias("org_unit")),
        F.struct(F.lit("division").alias("level"), unit("division").alias("org_unit")),
    )
    rolled = (
        joined.select(F.explode(levels).alias("lv"), "date", "active", "terminated")
        .groupBy(F.col("lv.level").alias("level"), F.col("lv.org_unit").alias("org_unit"), "date")
        .agg(
            F.sum("active").cast("bigint").alias("active"),
            F.sum("terminated").cast("bigint").alias("terminated"),
        )
    )
    return with_rate(rolled)


def turnover_by_termination_reason(
    fact: DataFrame, employees: DataFrame, variable: str = "management_level"
) -> DataFrame:
    """Terminations per segment and year by the roster's termination reason, with shares.

    Terminating rows are counted per (segment, year, employee) before the join,
    so the join with the roster sees one row per leaver and year.
    """
    leavers = (
        fact.where((F.col("is_terminated") == 1) & F.col("date").isNotNull() & F.col(variable).isNotNull())
        .groupBy(F.col(variable).alias("segment"), F.year("date").cast("int").alias("year_num"), "employee_id")
        .agg(F.count("*").alias("n"))
    )
    reasons = current_roster(employees).select("employee_id", "termination_reason")
    joined = leavers.join(reasons, "employee_id", "left").withColumn(
        "termination_reason", F.coalesce(F.col("termination_reason"), F.lit("Unknown"))
    )
    counts = joined.groupBy("segment", "year_num", "termination_reason").agg(
        F.sum("n").cast("bigint").alias("terminations")
    )
    total = F.sum("terminations").over(Window.partitionBy("segment", "year_num"))
    return counts.withColumn("share", F.bround(F.col("terminations") / total, 4))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect, tables registered as views under their names)
# with each operator's default parameters.

RATE_SELECT = """
  CAST(active AS BIGINT) AS active, CAST(terminated AS BIGINT) AS terminated,
  CASE WHEN active = 0 THEN NULL ELSE round_even(terminated / active * 100, 3) END AS turnover_rate
"""

TURNOVER_RATES_SQL = f"""
SELECT segment, date, {RATE_SELECT} FROM (
  SELECT management_level AS segment, date, sum(is_active) AS active,
         sum(coalesce(is_terminated, 0)) AS terminated
  FROM weekly_headcount WHERE date IS NOT NULL AND management_level IS NOT NULL
  GROUP BY 1, 2)
"""

TURNOVER_RATES_BY_KEYS_SQL = f"""
SELECT segment, date, {RATE_SELECT} FROM (
  SELECT location_state || ' | ' || management_level AS segment, date, sum(is_active) AS active,
         sum(coalesce(is_terminated, 0)) AS terminated
  FROM weekly_headcount
  WHERE date IS NOT NULL AND location_state IS NOT NULL AND management_level IS NOT NULL
  GROUP BY 1, 2)
"""

TURNOVER_RATES_ALL_COLUMNS_SQL = f"""
WITH pairs AS (
  {' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS segment, date, is_active, is_terminated FROM weekly_headcount" for c in SEGMENT_COLUMNS)}
)
SELECT column_name, segment, date, {RATE_SELECT} FROM (
  SELECT column_name, segment, date, sum(is_active) AS active, sum(coalesce(is_terminated, 0)) AS terminated
  FROM pairs WHERE date IS NOT NULL AND segment IS NOT NULL GROUP BY 1, 2, 3)
"""

SEGMENT_TURNOVER_SERIES_SQL = f"""
SELECT date, {RATE_SELECT} FROM (
  SELECT date, sum(is_active) AS active, sum(coalesce(is_terminated, 0)) AS terminated
  FROM weekly_headcount WHERE date IS NOT NULL AND management_level = 'Hourly Employee'
  GROUP BY 1)
"""

DISTINCT_SEGMENTS_SQL = """
SELECT management_level AS segment, count(DISTINCT date) AS n_dates, min(date) AS first_date,
       max(date) AS last_date
FROM weekly_headcount WHERE date IS NOT NULL AND management_level IS NOT NULL GROUP BY 1
"""

CURATED_TURNOVER_RATES_SQL = f"""
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn
                 FROM weekly_headcount) WHERE rn = 1)
SELECT segment, date, {RATE_SELECT} FROM (
  SELECT management_level AS segment, date, sum(is_active) AS active,
         sum(coalesce(is_terminated, 0)) AS terminated
  FROM cur WHERE date IS NOT NULL AND management_level IS NOT NULL GROUP BY 1, 2)
"""

DISTINCT_HEADCOUNT_SQL = """
SELECT management_level AS segment, date,
       count(DISTINCT CASE WHEN is_active = 1 THEN employee_id END) AS active_employees,
       count(DISTINCT CASE WHEN is_terminated = 1 THEN employee_id END) AS terminated_employees
FROM weekly_headcount WHERE date IS NOT NULL AND management_level IS NOT NULL GROUP BY 1, 2
"""

ANNUAL_TURNOVER_SQL = """
SELECT segment, year_num, terminations, active_weeks, n_dates, avg_active,
       CASE WHEN avg_active = 0 THEN NULL ELSE round_even(terminations / avg_active * 100, 3) END AS annual_rate
FROM (
  SELECT management_level AS segment, CAST(year(date) AS INTEGER) AS year_num,
         CAST(sum(coalesce(is_terminated, 0)) AS BIGINT) AS terminations,
         CAST(sum(is_active) AS BIGINT) AS active_weeks, count(DISTINCT date) AS n_dates,
         sum(is_active) / count(DISTINCT date) AS avg_active
  FROM weekly_headcount WHERE date IS NOT NULL AND management_level IS NOT NULL GROUP BY 1, 2)
"""

TRAILING_YEAR_TURNOVER_SQL = """
WITH weekly AS (
  SELECT management_level AS segment, date, sum(is_active) AS active,
         sum(coalesce(is_terminated, 0)) AS terminated
  FROM weekly_headcount WHERE date IS NOT NULL AND management_level IS NOT NULL GROUP BY 1, 2),
win AS (
  SELECT a.segment, a.date, CAST(count(*) AS INTEGER) AS n_weeks,
         CAST(sum(b.terminated) AS BIGINT) AS terminated_52, avg(b.active) AS avg_active
  FROM weekly a JOIN weekly b ON a.segment = b.segment AND b.date BETWEEN a.date - 357 AND a.date
  GROUP BY 1, 2)
SELECT *, CASE WHEN avg_active = 0 THEN NULL
               ELSE round_even(terminated_52 / avg_active * 100, 3) END AS trailing_rate FROM win
"""

SEGMENT_RATE_SUMMARY_SQL = f"""
WITH r AS ({TURNOVER_RATES_SQL})
SELECT segment, count(*) AS n_dates, sum(CASE WHEN terminated = 0 THEN 1 ELSE 0 END) AS zero_weeks,
       sum(CASE WHEN turnover_rate IS NULL THEN 1 ELSE 0 END) AS undefined_weeks,
       avg(turnover_rate) AS mean_rate, min(turnover_rate) AS min_rate, max(turnover_rate) AS max_rate
FROM r GROUP BY 1
"""

TURNOVER_BY_ORG_HIERARCHY_SQL = f"""
WITH f AS (
  SELECT h.date, h.is_active, coalesce(h.is_terminated, 0) AS t,
         CASE WHEN c.cost_center IS NULL THEN 'unassigned' ELSE c.cost_center END AS cc,
         CASE WHEN c.cost_center IS NULL THEN 'unassigned' ELSE c.department END AS dept,
         CASE WHEN c.cost_center IS NULL THEN 'unassigned' ELSE c.division END AS divi
  FROM weekly_headcount h LEFT JOIN cost_centers c ON h.cost_center = c.cost_center
  WHERE h.date IS NOT NULL),
u AS (
  SELECT 'cost_center' AS level, cc AS org_unit, date, is_active, t FROM f
  UNION ALL SELECT 'department', dept, date, is_active, t FROM f
  UNION ALL SELECT 'division', divi, date, is_active, t FROM f)
SELECT level, org_unit, date, {RATE_SELECT} FROM (
  SELECT level, org_unit, date, sum(is_active) AS active, sum(t) AS terminated FROM u GROUP BY 1, 2, 3)
"""

TURNOVER_BY_TERMINATION_REASON_SQL = """
WITH r AS (
  SELECT employee_id, termination_reason FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC) AS rn
    FROM employees) WHERE rn = 1),
t AS (
  SELECT h.management_level AS segment, CAST(year(h.date) AS INTEGER) AS year_num,
         coalesce(r.termination_reason, 'Unknown') AS termination_reason, count(*) AS terminations
  FROM weekly_headcount h LEFT JOIN r ON h.employee_id = r.employee_id
  WHERE h.is_terminated = 1 AND h.date IS NOT NULL AND h.management_level IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT segment, year_num, termination_reason, terminations,
       round_even(terminations / sum(terminations) OVER (PARTITION BY segment, year_num), 4) AS share
FROM t
"""


def headcount_movement(fact: DataFrame, variable: str = "management_level") -> DataFrame:
    """Weekly headcount, hires, leavers and net change per segment, from the curated fact.

    Each employee-week counts once in its latest load. ``headcount`` counts
    distinct active employees, ``hires`` distinct active employees hired
    within the week (date to date + 6), ``leavers`` distinct employees
    terminating that week, and ``net_change`` the change of headcount from
    the segment's previous week (NULL on its first week). Distinct counts
    are taken after one aggregation per (segment, week, employee).
    """
    cur = curated_headcount(fact).where(F.col(variable).isNotNull() & F.col("date").isNotNull())
    per_employee = cur.groupBy(F.col(variable).alias("segment"), "date", "employee_id").agg(
        F.max((F.col("is_active") == 1).cast("int")).alias("a"),
        F.max(
            ((F.col("is_active") == 1) & F.col("hire_date").between(F.col("date"), F.date_add("date", 6))).cast("int")
        ).alias("h"),
        F.max((F.col("is_terminated") == 1).cast("int")).alias("t"),
    )
    weekly = per_employee.groupBy("segment", "date").agg(
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("headcount"),
        F.coalesce(F.sum("h"), F.lit(0)).cast("bigint").alias("hires"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("leavers"),
    )
    w = Window.partitionBy("segment").orderBy("date")
    return weekly.withColumn("net_change", (F.col("headcount") - F.lag("headcount").over(w)).cast("bigint"))


HEADCOUNT_MOVEMENT_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn
                 FROM weekly_headcount) WHERE rn = 1 AND date IS NOT NULL AND management_level IS NOT NULL),
w AS (
  SELECT management_level AS segment, date,
         count(DISTINCT CASE WHEN is_active = 1 THEN employee_id END) AS headcount,
         count(DISTINCT CASE WHEN is_active = 1 AND hire_date BETWEEN date AND date + 6 THEN employee_id END) AS hires,
         count(DISTINCT CASE WHEN is_terminated = 1 THEN employee_id END) AS leavers
  FROM cur GROUP BY 1, 2)
SELECT *, headcount - lag(headcount) OVER (PARTITION BY segment ORDER BY date) AS net_change FROM w
"""

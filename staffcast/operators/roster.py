"""Roster operators: headcount facts built from employment spells, histories and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffcast.functions.columns import SEGMENT_COLUMNS, rate
from staffcast.operators.curation import current_roster, curated_headcount

HEADCOUNT_COLUMNS = [
    "employee_id", "period_start", *SEGMENT_COLUMNS, "hire_date", "termination_date",
    "tenure", "is_active", "is_terminated",
]

FIRST_WEEK = dt.date(2019, 1, 14)
LAST_WEEK = dt.date(2024, 12, 30)
FIRST_MONTH = dt.date(2019, 1, 1)
LAST_MONTH = dt.date(2024, 12, 1)


def _monday_on_or_before(c: Column) -> Column:
    return F.date_trunc("week", c).cast("date")


def _monday_on_or_after(c: Column) -> Column:
    return F.date_trunc("week", F.date_add(c, 6)).cast("date")


def valid_roster(employees: DataFrame) -> DataFrame:
    """Current roster versions with a hire date and no termination before hire."""
    r = current_roster(employees)
    return r.where(
        F.col("hire_date").isNotNull()
        & (F.col("termination_date").isNull() | (F.col("termination_date") >= F.col("hire_date")))
    )


def months_of_service(hire: Column, period_start: Column) -> Column:
    """Whole calendar months from hire to the period start, at least 0."""
    diff = (F.year(period_start) - F.year(hire)) * 12 + (F.month(period_start) - F.month(hire))
    diff = diff - F.when(F.dayofmonth(period_start) < F.dayofmonth(hire), 1).otherwise(0)
    return F.greatest(diff, F.lit(0)).cast("int")


def employment_periods(
    roster: DataFrame, period: str = "week", start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Explode each employment spell into the weeks (Mondays) or months it covers.

    A week starting Monday M counts when ``hire_date <= M + 6`` and the
    employee has no termination date or ``termination_date >= M``; a month
    [F, L] counts when ``hire_date <= L`` and termination is absent or ``>= F``.
    Each spell's first and last period are computed arithmetically and only
    those periods are generated, so there is no range join against a calendar.
    """
    if period == "week":
        start = start or FIRST_WEEK
        end = end or LAST_WEEK
        s, e = F.lit(start), F.lit(end)
        first = F.greatest(_monday_on_or_after(F.date_sub("hire_date", 6)), _monday_on_or_after(s))
        last = F.least(F.coalesce(_monday_on_or_before(F.col("termination_date")), e), _monday_on_or_before(e))
        step = F.expr("INTERVAL 7 DAYS")
        term_end = F.date_add("period_start", 6)
    elif period == "month":
        start = start or FIRST_MONTH
        end = end or LAST_MONTH
        s, e = F.trunc(F.lit(start), "month"), F.trunc(F.lit(end), "month")
        first = F.greatest(F.trunc("hire_date", "month"), s)
        last = F.least(F.coalesce(F.trunc("termination_date", "month"), e), e)
        step = F.expr("INTERVAL 1 MONTH")
        term_end = F.last_day("period_start")
    else:
        raise ValueError("period must be 'week' or 'month'")
    spells = roster.where(F.col("hire_date").isNotNull()).withColumn("_first", first).withColumn("_last", last)
    spells = spells.where(F.col("_first") <= F.col("_last"))
    out = spells.withColumn("period_start", F.explode(F.sequence("_first", "_last", step)))
    term = F.col("termination_date")
    return out.select(
        "employee_id",
        F.col("period_start").cast("date").alias("period_start"),
        *SEGMENT_COLUMNS,
        "hire_date",
        "termination_date",
        months_of_service(F.col("hire_date"), F.col("period_start")).alias("tenure"),
        F.lit(1).cast("int").alias("is_active"),
        F.when(term.between(F.col("period_start"), term_end), 1).otherwise(0).cast("int").alias("is_terminated"),
    )


def build_headcount(employees: DataFrame, period: str = "week", start=None, end=None) -> DataFrame:
    """A weekly or monthly headcount fact from the roster's latest valid versions."""
    return employment_periods(valid_roster(employees), period, start, end).select(*HEADCOUNT_COLUMNS)


def monthly_turnover_rates(
    employees: DataFrame, variable: str = "management_level", start=FIRST_MONTH, end=LAST_MONTH
) -> DataFrame:
    """Monthly active and terminated employees per segment from employment spells.

    Instead of generating one row per employee and month, each spell adds +1
    at its first month and -1 after its last month; a running sum of these
    deltas per segment gives the active count. Work and shuffle grow with the
    number of employees, not employees x months.
    """
    r = valid_roster(employees).where(F.col(variable).isNotNull())
    s, e = F.trunc(F.lit(start), "month"), F.trunc(F.lit(end), "month")
    first = F.greatest(F.trunc("hire_date", "month"), s)
    last = F.least(F.coalesce(F.trunc("termination_date", "month"), e), e)
    spells = r.select(
        F.col(variable).alias("segment"),
        first.alias("first"),
        last.alias("last"),
        F.col("termination_date"),
    ).where(F.col("first") <= F.col("last"))
    ends = F.add_months(F.col("last"), 1)
    deltas = spells.select(
        "segment",
        F.explode(
            F.array(
                F.struct(F.col("first").alias("m"), F.lit(1).alias("d"), F.lit(0).alias("t")),
                F.struct(ends.alias("m"), F.lit(-1).alias("d"), F.lit(0).alias("t")),
                F.struct(
                    F.trunc("termination_date", "month").alias("m"),
                    F.lit(0).alias("d"),
                    F.when(
                        F.col("termination_date").isNotNull()
                        & (F.trunc("termination_date", "month") >= F.col("first"))
                        & (F.trunc("termination_date", "month") <= F.col("last")),
                        1,
                    ).otherwise(0).alias("t"),
                ),
            )
        ).alias("ev"),
    ).select("segment", "ev.*").where(F.col("m").isNotNull())
    per_month = deltas.groupBy("segment", "m").agg(F.sum("d").alias("d"), F.sum("t").alias("t"))
    bounds = per_month.groupBy("segment").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    grid = bounds.select(
        "segment", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m")
    ).withColumn("m", F.col("m").cast("date"))
    full = grid.join(per_month, ["segment", "m"], "left").fillna(0, ["d", "t"])
    w = Window.partitionBy("segment").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    out = full.select(
        "segment",
        F.col("m").alias("period_start"),
        F.sum("d").over(w).cast("bigint").alias("active"),
        F.col("t").cast("bigint").alias("terminated"),
    ).where((F.col("active") > 0) & (F.col("period_start") <= e))
    return out.withColumn("turnover_rate", rate(F.col("terminated"), F.col("active")))


def headcount_reconciliation(
    fact: DataFrame, employees: DataFrame, start: dt.date = FIRST_WEEK, end: dt.date = LAST_WEEK
) -> DataFrame:
    """Employee-weeks where the curated fact and the roster's spells disagree.

    Both sides are reduced to one row per (employee_id, date) and meet in one
    full outer join.
    """
    fact_side = (
        curated_headcount(fact)
        .where(F.col("date").isNotNull() & (F.dayofweek("date") == 2))
        .groupBy("employee_id", "date")
        .agg(F.max(F.coalesce(F.col("is_terminated"), F.lit(0))).alias("f_term"))
    )
    expected = employment_periods(current_roster(employees), "week", start, end).select(
        "employee_id", F.col("period_start").alias("date"), F.col("is_terminated").alias("r_term")
    ).dropDuplicates(["employee_id", "date"])
    j = fact_side.join(expected, ["employee_id", "date"], "full_outer")
    issue = (
        F.when(F.col("f_term").isNull(), "missing_in_fact")
        .when(F.col("r_term").isNull(), "missing_in_roster")
        .when(F.col("f_term") != F.col("r_term"), "flag_mismatch")
    )
    return j.select("employee_id", "date", issue.alias("issue")).where(F.col("issue").isNotNull())


def employee_segment_spells(fact: DataFrame) -> DataFrame:
    """Maximal runs of consecutive weeks with unchanged profile, cost center, level and location.

    The window is partitioned by employee, so a partition holds one
    employee's weeks (a few hundred rows at most) whatever the fact's size.
    """
    attrs = ["job_profile", "cost_center", "management_level", "location"]
    rows = curated_headcount(fact).where(F.col("date").isNotNull()).select("employee_id", "date", *attrs)
    w = Window.partitionBy("employee_id").orderBy("date")
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(w))
    consecutive = F.datediff(F.col("date"), F.lag("date").over(w)) == 7
    starts = F.when(same & consecutive, 0).otherwise(1)
    marked = rows.withColumn("_new", starts).withColumn(
        "_spell", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return marked.groupBy("employee_id", "_spell").agg(
        F.min("date").alias("valid_from"),
        F.max("date").alias("valid_to"),
        F.count("*").cast("int").alias("weeks"),
        *[F.min_by(a, "date").alias(a) for a in attrs],
    ).drop("_spell")


def roster_change_history(employees: DataFrame) -> DataFrame:
    """Each exported roster version with the time range it was current."""
    v = employees.dropDuplicates(["employee_id", "updated_at"])
    w = Window.partitionBy("employee_id").orderBy("updated_at")
    return v.select(
        "employee_id",
        F.row_number().over(w).cast("int").alias("version"),
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
        "job_profile",
        "cost_center",
        "management_level",
        "location",
    ).withColumn("is_current", F.col("valid_to").isNull()).select(
        "employee_id", "version", "valid_from", "valid_to", "is_current",
        "job_profile", "cost_center", "management_level", "location",
    )


def roster_validation(employees: DataFrame) -> DataFrame:
    """One row per roster row and broken rule, to quarantine before building headcount."""
    latest = F.col("_latest")
    rules = F.array(
        F.when(F.col("hire_date").isNull(), F.lit("null_hire_date")),
        F.when(F.col("termination_date") < F.col("hire_date"), F.lit("termination_before_hire")),
        F.when(
            F.col("termination_date").isNotNull() & F.col("termination_reason").isNull(), F.lit("missing_reason")
        ),
        F.when(
            F.col("termination_date").isNull() & F.col("termination_reason").isNotNull(),
            F.lit("reason_without_termination"),
        ),
        F.when(F.col("updated_at") < latest, F.lit("stale_version")),
    )
    return (
        employees.withColumn("_latest", F.max("updated_at").over(Window.partitionBy("employee_id")))
        .select("employee_id", "updated_at", F.explode(rules).alias("rule"))
        .where(F.col("rule").isNotNull())
    )



def _whole_months(since: Column, until: Column) -> Column:
    """Whole calendar months between two dates."""
    months = (F.year(until) - F.year(since)) * 12 + F.month(until) - F.month(since)
    return months - (F.dayofmonth(until) < F.dayofmonth(since)).cast("int")


def retention_curves(
    employees: DataFrame, variable: str = "management_level", start: str = "2019-01-14", end: str = "2024-12-30"
) -> DataFrame:
    """Share of hires still employed after each month of tenure, per value of one roster column.

    An employee is at risk in the months of tenure that fall into the window
    from ``start`` to ``end``, so current employees count as long as they were
    seen, and service before the window doesn't. Retention is the running
    product of the months' survival rates. Only entries and exits are summed
    per month; employees are not multiplied by their months.
    """
    since, until = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    hire, leave = F.col("hire_date"), F.col("termination_date")
    rows = current_roster(employees).where(
        F.col(variable).isNotNull() & hire.isNotNull() & (hire <= until)
        & (leave.isNull() | ((leave >= hire) & (leave >= since)))
    )
    first = _whole_months(hire, F.greatest(hire, since))
    last = _whole_months(hire, F.least(leave, until))
    left = F.coalesce(leave <= until, F.lit(False)).cast("bigint")
    events = F.array(
        F.struct(first.alias("m"), F.lit(1).alias("entered"), F.lit(0).cast("bigint").alias("leavers")),
        F.struct(last.alias("m"), F.lit(0).alias("entered"), left.alias("leavers")),
        F.struct((last + 1).alias("m"), F.lit(-1).alias("entered"), F.lit(0).cast("bigint").alias("leavers")),
    )
    changes = rows.select(F.col(variable).alias("segment"), F.explode(events).alias("e")).groupBy(
        "segment", F.col("e.m").alias("tenure_month")
    ).agg(F.sum("e.entered").alias("change"), F.sum("e.leavers").alias("leavers"))
    months = changes.groupBy("segment").agg(F.max("tenure_month").alias("top")).select(
        "segment", F.explode(F.sequence(F.lit(0), "top")).alias("tenure_month"))
    so_far = Window.partitionBy("segment").orderBy("tenure_month")
    filled = months.join(changes, ["segment", "tenure_month"], "left").select(
        "segment", "tenure_month", F.coalesce("leavers", F.lit(0)).alias("leavers"),
        F.sum(F.coalesce("change", F.lit(0))).over(so_far).cast("bigint").alias("at_risk"),
    ).where("at_risk > 0")
    return filled.select(
        "segment", "tenure_month", "at_risk", "leavers",
        F.product(1 - F.col("leavers") / F.col("at_risk")).over(so_far).alias("retention"),
    )

BUILD_WEEKLY_HEADCOUNT_SQL = """
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC) AS rn
                 FROM employees) WHERE rn = 1 AND hire_date IS NOT NULL
    AND (termination_date IS NULL OR termination_date >= hire_date)),
m AS (SELECT CAST(d AS DATE) AS period_start FROM generate_series(DATE '2019-01-14', DATE '2024-12-30', INTERVAL 7 DAY) t(d))
SELECT employee_id, period_start, job_profile, job_family, cost_center, worker_type, management_level,
       time_type, location, location_state, hire_date, termination_date,
       CAST(greatest((year(period_start) - year(hire_date)) * 12 + month(period_start) - month(hire_date)
         - CASE WHEN day(period_start) < day(hire_date) THEN 1 ELSE 0 END, 0) AS INTEGER) AS tenure,
       1 AS is_active,
       CASE WHEN termination_date BETWEEN period_start AND period_start + 6 THEN 1 ELSE 0 END AS is_terminated
FROM r JOIN m ON r.hire_date <= m.period_start + 6
  AND (r.termination_date IS NULL OR r.termination_date >= m.period_start)
"""

BUILD_MONTHLY_HEADCOUNT_SQL = """
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC) AS rn
                 FROM employees) WHERE rn = 1 AND hire_date IS NOT NULL
    AND (termination_date IS NULL OR termination_date >= hire_date)),
m AS (SELECT CAST(d AS DATE) AS period_start, CAST(last_day(d) AS DATE) AS period_end
      FROM generate_series(DATE '2019-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(d))
SELECT employee_id, period_start, job_profile, job_family, cost_center, worker_type, management_level,
       time_type, location, location_state, hire_date, termination_date,
       CAST(greatest((year(period_start) - year(hire_date)) * 12 + month(period_start) - month(hire_date)
         - CASE WHEN day(period_start) < day(hire_date) THEN 1 ELSE 0 END, 0) AS INTEGER) AS tenure,
       1 AS is_active,
       CASE WHEN termination_date BETWEEN period_start AND period_end THEN 1 ELSE 0 END AS is_terminated
FROM r JOIN m ON r.hire_date <= m.period_end
  AND (r.termination_date IS NULL OR r.termination_date >= m.period_start)
"""

MONTHLY_TURNOVER_RATES_SQL = f"""
WITH h AS ({BUILD_MONTHLY_HEADCOUNT_SQL})
SELECT management_level AS segment, period_start, count(*) AS active, sum(is_terminated) AS terminated,
       round_even(sum(is_terminated) / count(*) * 100, 3) AS turnover_rate
FROM h WHERE management_level IS NOT NULL GROUP BY 1, 2
"""

HEADCOUNT_RECONCILIATION_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn
                 FROM weekly_headcount) WHERE rn = 1),
f AS (SELECT employee_id, date, max(coalesce(is_terminated, 0)) AS f_term FROM cur
      WHERE date IS NOT NULL AND isodow(date) = 1 GROUP BY 1, 2),
r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC) AS rn
                 FROM employees) WHERE rn = 1 AND hire_date IS NOT NULL),
m AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2019-01-14', DATE '2024-12-30', INTERVAL 7 DAY) t(d)),
e AS (SELECT DISTINCT employee_id, date,
        CASE WHEN termination_date BETWEEN date AND date + 6 THEN 1 ELSE 0 END AS r_term
      FROM r JOIN m ON r.hire_date <= m.date + 6 AND (r.termination_date IS NULL OR r.termination_date >= m.date))
SELECT coalesce(f.employee_id, e.employee_id) AS employee_id, coalesce(f.date, e.date) AS date,
       CASE WHEN f.employee_id IS NULL THEN 'missing_in_fact'
            WHEN e.employee_id IS NULL THEN 'missing_in_roster' ELSE 'flag_mismatch' END AS issue
FROM f FULL OUTER JOIN e ON f.employee_id = e.employee_id AND f.date = e.date
WHERE f.employee_id IS NULL OR e.employee_id IS NULL OR f.f_term <> e.r_term
"""

EMPLOYEE_SEGMENT_SPELLS_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn
                 FROM weekly_headcount) WHERE rn = 1 AND date IS NOT NULL),
l AS (
  SELECT *, CASE WHEN job_profile IS NOT DISTINCT FROM lag(job_profile) OVER w
                  AND cost_center IS NOT DISTINCT FROM lag(cost_center) OVER w
                  AND management_level IS NOT DISTINCT FROM lag(management_level) OVER w
                  AND location IS NOT DISTINCT FROM lag(location) OVER w
                  AND date - lag(date) OVER w = 7 THEN 0 ELSE 1 END AS new_spell
  FROM cur WINDOW w AS (PARTITION BY employee_id ORDER BY date)),
s AS (SELECT *, sum(new_spell) OVER (PARTITION BY employee_id ORDER BY date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell FROM l)
SELECT employee_id, min(date) AS valid_from, max(date) AS valid_to, CAST(count(*) AS INTEGER) AS weeks,
       arg_min(job_profile, date) AS job_profile, arg_min(cost_center, date) AS cost_center,
       arg_min(management_level, date) AS management_level, arg_min(location, date) AS location
FROM s GROUP BY employee_id, spell
"""

ROSTER_CHANGE_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (employee_id, updated_at) * FROM employees)
SELECT employee_id, CAST(row_number() OVER w AS INTEGER) AS version, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current,
       job_profile, cost_center, management_level, location
FROM v WINDOW w AS (PARTITION BY employee_id ORDER BY updated_at)
"""

ROSTER_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC) AS rn
  FROM employees) WHERE rn = 1
"""

ROSTER_VALIDATION_SQL = """
WITH e AS (SELECT *, max(updated_at) OVER (PARTITION BY employee_id) AS latest FROM employees)
SELECT employee_id, updated_at, 'null_hire_date' AS rule FROM e WHERE hire_date IS NULL
UNION ALL SELECT employee_id, updated_at, 'termination_before_hire' FROM e WHERE termination_date < hire_date
UNION ALL SELECT employee_id, updated_at, 'missing_reason' FROM e
  WHERE termination_date IS NOT NULL AND termination_reason IS NULL
UNION ALL SELECT employee_id, updated_at, 'reason_without_termination' FROM e
  WHERE termination_date IS NULL AND termination_reason IS NOT NULL
UNION ALL SELECT employee_id, updated_at, 'stale_version' FROM e WHERE updated_at < latest
"""

RETENTION_CURVES_SQL = """
WITH r AS (
  SELECT *, greatest(hire_date, DATE '2019-01-14') AS since,
         least(coalesce(termination_date, DATE '2024-12-30'), DATE '2024-12-30') AS until
  FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC) AS rn FROM employees)
  WHERE rn = 1 AND management_level IS NOT NULL AND hire_date <= DATE '2024-12-30'
    AND (termination_date IS NULL OR (termination_date >= hire_date AND termination_date >= DATE '2019-01-14'))),
b AS (
  SELECT management_level AS segment, termination_date <= DATE '2024-12-30' AS gone,
         (year(since) - year(hire_date)) * 12 + month(since) - month(hire_date) - CASE WHEN day(since) < day(hire_date) THEN 1 ELSE 0 END AS lo,
         (year(until) - year(hire_date)) * 12 + month(until) - month(hire_date) - CASE WHEN day(until) < day(hire_date) THEN 1 ELSE 0 END AS hi
  FROM r),
b2 AS (SELECT segment, gone, hi, unnest(generate_series(lo, hi)) AS m FROM b),
c AS (
  SELECT segment, CAST(m AS INTEGER) AS tenure_month, count(*) AS at_risk,
         CAST(sum(CASE WHEN gone AND m = hi THEN 1 ELSE 0 END) AS BIGINT) AS leavers
  FROM b2 GROUP BY 1, 2)
SELECT *, product(1 - leavers / at_risk) OVER (PARTITION BY segment ORDER BY tenure_month) AS retention FROM c
"""

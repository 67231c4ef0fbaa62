"""Spreadsheet uploads of an acquired unit: text lines parsed into typed headcount rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.functions.columns import is_monday, parse_date_text, parse_digits, parse_flag, rate

PARSED_COLUMNS = [
    "upload_line_id", "source_file", "line_no", "date", "employee_id", "job_profile", "cost_center",
    "management_level", "location", "is_active", "is_terminated", "tenure", "error",
]


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Parse and validate every upload line; bad fields become NULL and ``error`` names the first failure.

    Checks run in the order bad_date, bad_employee, bad_flag, bad_tenure. A
    date must parse in one of the accepted layouts, be a real calendar date
    and fall on a Monday. Text columns pass through unchanged.
    """
    d = parse_date_text(F.col("week_text"))
    date = F.when(is_monday(d), d)
    emp = parse_digits(F.col("employee_ref"), "bigint")
    act = parse_flag(F.col("active_flag"))
    term = parse_flag(F.col("terminated_flag"))
    tenure = parse_digits(F.col("tenure_months"), "int")
    parsed = lines.select(
        "upload_line_id", "source_file", "line_no",
        date.alias("date"), emp.alias("employee_id"),
        "job_profile", "cost_center", "management_level", "location",
        act.alias("is_active"), term.alias("is_terminated"), tenure.alias("tenure"),
    )
    error = (
        F.when(F.col("date").isNull(), "bad_date")
        .when(F.col("employee_id").isNull(), "bad_employee")
        .when(F.col("is_active").isNull() | F.col("is_terminated").isNull(), "bad_flag")
        .when(F.col("tenure").isNull(), "bad_tenure")
    )
    return parsed.withColumn("error", error).select(*PARSED_COLUMNS)


def consolidated_turnover_rates(fact: DataFrame, uploads: DataFrame) -> DataFrame:
    """Weekly turnover per management level across the fact and the parsed uploads.

    Upload lines count when their date and both flags parse; their level is
    taken as stored. Both sides are projected to the same four columns and
    aggregated together in one pass.
    """
    up = (
        parse_uploads(uploads)
        .where(F.col("date").isNotNull() & F.col("is_active").isNotNull() & F.col("is_terminated").isNotNull())
        .select(F.col("management_level").alias("segment"), "date", "is_active", "is_terminated")
    )
    base = fact.select(F.col("management_level").alias("segment"), "date", "is_active", "is_terminated")
    rows = base.unionByName(up).where(F.col("segment").isNotNull() & F.col("date").isNotNull())
    out = rows.groupBy("segment", "date").agg(
        F.coalesce(F.sum(F.col("is_active").cast("bigint")), F.lit(0)).cast("bigint").alias("active"),
        F.sum(F.coalesce(F.col("is_terminated"), F.lit(0)).cast("bigint")).cast("bigint").alias("terminated"),
    )
    return out.withColumn("turnover_rate", rate(F.col("terminated"), F.col("active")))


_FLAG = """CASE WHEN lower(trim({c})) IN ('1','true','y','yes','1.0') THEN 1
                WHEN lower(trim({c})) IN ('0','false','n','no','0.0') THEN 0 END"""
_DATE = """coalesce(try_strptime(trim(week_text), '%Y-%m-%d'), try_strptime(trim(week_text), '%m/%d/%Y'),
                    try_strptime(trim(week_text), '%d.%m.%Y'), try_strptime(trim(week_text), '%Y-%m-%d %H:%M:%S'))"""

INGEST_HEADCOUNT_UPLOADS_SQL = f"""
WITH p AS (
  SELECT upload_line_id, source_file, line_no,
         CASE WHEN isodow(CAST({_DATE} AS DATE)) = 1 THEN CAST({_DATE} AS DATE) END AS date,
         CASE WHEN regexp_full_match(trim(employee_ref), '[0-9]+') THEN CAST(trim(employee_ref) AS BIGINT) END AS employee_id,
         job_profile, cost_center, management_level, location,
         {_FLAG.format(c='active_flag')} AS is_active, {_FLAG.format(c='terminated_flag')} AS is_terminated,
         CASE WHEN regexp_full_match(trim(tenure_months), '[0-9]+') THEN CAST(trim(tenure_months) AS INTEGER) END AS tenure
  FROM headcount_uploads)
SELECT *, CASE WHEN date IS NULL THEN 'bad_date' WHEN employee_id IS NULL THEN 'bad_employee'
               WHEN is_active IS NULL OR is_terminated IS NULL THEN 'bad_flag'
               WHEN tenure IS NULL THEN 'bad_tenure' END AS error
FROM p
"""

CONSOLIDATED_TURNOVER_RATES_SQL = f"""
WITH u AS ({INGEST_HEADCOUNT_UPLOADS_SQL}),
rows AS (
  SELECT management_level AS segment, date, is_active, is_terminated FROM weekly_headcount
  UNION ALL
  SELECT management_level, date, is_active, is_terminated FROM u
  WHERE date IS NOT NULL AND is_active IS NOT NULL AND is_terminated IS NOT NULL),
t AS (SELECT segment, date, sum(is_active) AS active, sum(coalesce(is_terminated, 0)) AS terminated
      FROM rows WHERE segment IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2)
SELECT segment, date, CAST(active AS BIGINT) AS active, CAST(terminated AS BIGINT) AS terminated,
       CASE WHEN active = 0 THEN NULL ELSE round_even(terminated / active * 100, 3) END AS turnover_rate
FROM t
"""

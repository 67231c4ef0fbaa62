"""Data-quality audits of the weekly headcount fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffcast.functions.columns import SEGMENT_COLUMNS, is_monday


def duplicate_headcount_rows(fact: DataFrame) -> DataFrame:
    """Every row id loaded more than once, with its row and version counts.

    An id has few versions, so its distinct values are gathered in small sets
    and the fact is grouped once.
    """
    return (
        fact.groupBy("id")
        .agg(
            F.count("*").cast("bigint").alias("n_rows"),
            F.size(F.collect_set("loaded_at")).cast("bigint").alias("n_versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.size(F.collect_set("cost_center")).cast("bigint").alias("cost_centers"),
        )
        .where(F.col("n_rows") > 1)
    )


def late_load_audit(fact: DataFrame, late_days: int = 14) -> DataFrame:
    """Per week: rows, rows loaded more than ``late_days`` after the week's date, and the worst lag."""
    lag = F.datediff(F.to_date("loaded_at"), F.col("date"))
    return (
        fact.where(F.col("date").isNotNull())
        .select("date", lag.alias("lag_days"))
        .groupBy("date")
        .agg(
            F.count("*").cast("bigint").alias("n_rows"),
            F.sum((F.col("lag_days") > late_days).cast("bigint")).cast("bigint").alias("late_rows"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


def _rule_break(name: str):
    c = F.col(name)
    if name == "date":
        return c.isNotNull() & ~is_monday(c)
    if name in ("is_active", "is_terminated"):
        return c.isNotNull() & ~c.isin(0, 1)
    if name == "tenure":
        return c < 0
    if name == "termination_date":
        return c < F.col("hire_date")
    if name in SEGMENT_COLUMNS:
        return c != F.trim(c)
    return None


def headcount_quality_profile(fact: DataFrame) -> DataFrame:
    """Per column: nulls, distinct non-null values and rows breaking the column's rule.

    Each column is counted by itself, reading only that column (and the one its
    rule compares it with); so distinct counts, which are exact, never repeat
    the whole rows.
    """

    def profile(name: str) -> DataFrame:
        broken = _rule_break(name)
        return fact.agg(
            F.coalesce(F.sum(F.col(name).isNull().cast("bigint")), F.lit(0)).alias("nulls"),
            F.countDistinct(name).alias("distinct_values"),
            F.coalesce(F.sum(F.lit(0) if broken is None else broken.cast("bigint")), F.lit(0)).cast("bigint").alias("rule_breaks"),
        ).select(F.lit(name).alias("column_name"), "*")

    return reduce(DataFrame.unionByName, map(profile, fact.columns))


def segment_text_variants(fact: DataFrame, columns=SEGMENT_COLUMNS) -> DataFrame:
    """Stored segment values that differ only by case or surrounding spaces.

    Values are counted per (column, stored value) first; the grouping by
    canonical form then runs on that small table.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("variant")) for c in columns]
    )
    counts = (
        fact.select(F.explode(pairs).alias("kv"))
        .select("kv.column_name", "kv.variant")
        .where(F.col("variant").isNotNull())
        .groupBy("column_name", "variant")
        .agg(F.count("*").cast("bigint").alias("rows"))
        .withColumn("canonical", F.lower(F.trim(F.col("variant"))))
    )
    w = Window.partitionBy("column_name", "canonical")
    return (
        counts.withColumn("_n", F.count("*").over(w))
        .where(F.col("_n") >= 2)
        .select("column_name", "canonical", "variant", "rows")
    )


def validate_weekly_calendar(fact: DataFrame, variable: str = "management_level") -> DataFrame:
    """Breaks of the weekly input rules per segment: null dates, non-Mondays and gaps.

    Rows are first counted per (segment, date), so the gap check is a window
    over at most one row per segment and week.
    """
    per_date = (
        fact.where(F.col(variable).isNotNull())
        .groupBy(F.col(variable).alias("segment"), "date")
        .agg(F.count("*").cast("bigint").alias("n_rows"))
    )
    nulls = per_date.where(F.col("date").isNull()).select(
        "segment", F.lit("null_date").alias("issue"), "date", "n_rows", F.lit(None).cast("int").alias("gap_days")
    )
    dated = per_date.where(F.col("date").isNotNull())
    not_monday = dated.where(~is_monday(F.col("date"))).select(
        "segment", F.lit("not_monday").alias("issue"), "date", "n_rows", F.lit(None).cast("int").alias("gap_days")
    )
    mondays = dated.where(is_monday(F.col("date")))
    w = Window.partitionBy("segment").orderBy("date")
    gaps = (
        mondays.withColumn("gap_days", F.datediff(F.col("date"), F.lag("date").over(w)).cast("int"))
        .where(F.col("gap_days") > 7)
        .select("segment", F.lit("gap_before").alias("issue"), "date", "n_rows", "gap_days")
    )
    return nulls.unionByName(not_monday).unionByName(gaps)


DUPLICATE_HEADCOUNT_ROWS_SQL = """
SELECT id, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT cost_center) AS cost_centers
FROM weekly_headcount GROUP BY id HAVING count(*) > 1
"""

LATE_LOAD_AUDIT_SQL = """
SELECT date, count(*) AS n_rows,
       sum(CASE WHEN CAST(loaded_at AS DATE) - date > 14 THEN 1 ELSE 0 END) AS late_rows,
       CAST(max(CAST(loaded_at AS DATE) - date) AS INTEGER) AS max_lag_days
FROM weekly_headcount WHERE date IS NOT NULL GROUP BY date
"""

SEGMENT_TEXT_VARIANTS_SQL = f"""
WITH v AS (
  {' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS variant FROM weekly_headcount" for c in SEGMENT_COLUMNS)}
), c AS (
  SELECT column_name, variant, count(*) AS rows, lower(trim(variant)) AS canonical
  FROM v WHERE variant IS NOT NULL GROUP BY 1, 2)
SELECT column_name, canonical, variant, rows FROM (
  SELECT *, count(*) OVER (PARTITION BY column_name, canonical) AS n FROM c) WHERE n >= 2
"""

VALIDATE_WEEKLY_CALENDAR_SQL = """
WITH p AS (
  SELECT management_level AS segment, date, count(*) AS n_rows
  FROM weekly_headcount WHERE management_level IS NOT NULL GROUP BY 1, 2),
m AS (
  SELECT *, CAST(date - lag(date) OVER (PARTITION BY segment ORDER BY date) AS INTEGER) AS gap_days
  FROM p WHERE date IS NOT NULL AND isodow(date) = 1)
SELECT segment, 'null_date' AS issue, date, n_rows, CAST(NULL AS INTEGER) AS gap_days FROM p WHERE date IS NULL
UNION ALL
SELECT segment, 'not_monday', date, n_rows, CAST(NULL AS INTEGER) FROM p
WHERE date IS NOT NULL AND isodow(date) <> 1
UNION ALL
SELECT segment, 'gap_before', date, n_rows, gap_days FROM m WHERE gap_days > 7
"""

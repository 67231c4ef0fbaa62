"""Approximate aggregates for dashboards: distinct counts and quantiles.

Both use mergeable sketches (HyperLogLog++ and Greenwald-Khanna), so they
aggregate partially on the map side and never gather a group's values into
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.operators.curation import distinct_processes


def approx_distinct_headcount(fact: DataFrame, variable: str = "management_level", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active employees per segment and calendar year.

    ``rsd`` is the sketch's relative standard deviation; 1% keeps every
    estimate well within a few percent of the exact count.
    """
    rows = fact.where(
        (F.col("is_active") == 1) & F.col("date").isNotNull() & F.col(variable).isNotNull()
    )
    return rows.groupBy(
        F.col(variable).alias("segment"), F.year("date").cast("int").alias("year_num")
    ).agg(F.approx_count_distinct("employee_id", rsd).cast("double").alias("employees_estimate"))


def _quantile_rows(grouped_values: DataFrame, group_cols: list[str], value: str, qs: Sequence[float],
                   accuracy: int, out_name: str, count_name: str, out_type: str) -> DataFrame:
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    agg = grouped_values.groupBy(*group_cols).agg(
        F.percentile_approx(value, qarr, accuracy).alias("_vals"),
        F.count("*").cast("bigint").alias(count_name),
    )
    return agg.select(
        *group_cols,
        F.posexplode("_vals").alias("_i", "_v"),
        count_name,
    ).select(
        *group_cols,
        qarr[F.col("_i")].alias("quantile"),
        F.col("_v").cast(out_type).alias(out_name),
        count_name,
    )


def leaver_tenure_quantiles(
    fact: DataFrame,
    variable: str = "management_level",
    quantiles: Sequence[float] = (0.25, 0.5, 0.75, 0.9),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate tenure quantiles at termination per segment (rank error below 1/accuracy)."""
    rows = fact.where(
        (F.col("is_terminated") == 1) & F.col("date").isNotNull() & F.col(variable).isNotNull()
    ).select(F.col(variable).alias("segment"), "tenure")
    return _quantile_rows(rows, ["segment"], "tenure", quantiles, accuracy, "tenure_months", "leavers", "int")


def approval_latency_quantiles(
    processes: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of submission-to-approval hours per process type."""
    rows = (
        distinct_processes(processes.where(F.col("approved_at").isNotNull()))
        .select(
            "process_type",
            (F.expr("timestampdiff(MICROSECOND, submitted_at, approved_at)") / F.lit(3.6e9)).alias("latency_hours"),
        )
    )
    return _quantile_rows(
        rows, ["process_type"], "latency_hours", quantiles, accuracy, "latency_hours", "processes", "double"
    )


APPROX_DISTINCT_HEADCOUNT_EXACT_SQL = """
SELECT management_level AS segment, CAST(year(date) AS INTEGER) AS year_num,
       CAST(count(DISTINCT employee_id) AS DOUBLE) AS employees_estimate
FROM weekly_headcount
WHERE is_active = 1 AND date IS NOT NULL AND management_level IS NOT NULL GROUP BY 1, 2
"""

"""Version handling for tables that are loaded or exported more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col``.

    Rows equal in key and ``order_col`` are copies, so any of them may win.
    The ``row_number() = 1`` filter lets Catalyst insert a window group limit,
    which keeps only the top row per key on the map side before the shuffle on
    the key; the shuffle then moves one row per key and partition.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def curated_headcount(fact: DataFrame) -> DataFrame:
    """The weekly fact with one row per ``id``: its latest loaded version."""
    return latest_version(fact, "id", "loaded_at")


def current_roster(employees: DataFrame) -> DataFrame:
    """One row per employee: the most recently exported roster version."""
    return latest_version(employees, "employee_id", "updated_at")


def distinct_processes(processes: DataFrame) -> DataFrame:
    """Business processes with exact re-exports collapsed to one row per process_id."""
    return processes.dropDuplicates(["process_id"])


CURATED_HEADCOUNT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn
  FROM weekly_headcount) WHERE rn = 1
"""

CURRENT_ROSTER_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC) AS rn
  FROM employees) WHERE rn = 1
"""

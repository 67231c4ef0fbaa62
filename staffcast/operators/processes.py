"""Business-process operators: enrichment, as-of attributes, validation and volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffcast.functions.columns import SEGMENT_COLUMNS
from staffcast.operators.curation import curated_headcount, current_roster, distinct_processes

PROCESS_COLUMNS = [
    "process_id", "employee_id", "process_type", "status", "effective_date", "submitted_by",
    "submitted_at", "approved_at", "reason", "from_value", "to_value", "pay_change_pct", "comment",
]

COMPLETED = "Successfully Completed"


def enrich_business_processes(processes: DataFrame, employees: DataFrame) -> DataFrame:
    """Every process row with its employee's current roster attributes (left join)."""
    roster = current_roster(employees).select(
        "employee_id", "hire_date", "termination_date", *SEGMENT_COLUMNS
    )
    return processes.join(roster, "employee_id", "left").select(
        *PROCESS_COLUMNS, "hire_date", "termination_date", *SEGMENT_COLUMNS
    )


def process_attributes_asof(processes: DataFrame, fact: DataFrame) -> DataFrame:
    """Each process with the employee's attributes from the latest history week on or before it.

    An as-of join written as a union and a window: history weeks and
    processes of one employee are ordered by date (a week before a process on
    the same day), and each process takes the last history row seen so far.
    The window is partitioned by employee, so no partition grows with the
    size of the fact, and no pairs of rows are ever generated. A missing
    employee id matches nothing, as in a keyed join: such history weeks are
    dropped before the window and such processes bypass it with empty
    attributes, so null ids never gather in one window partition.
    """
    attrs = ["management_level", "cost_center", "location"]
    hist = curated_headcount(fact).where(F.col("date").isNotNull() & F.col("employee_id").isNotNull()).select(
        "employee_id",
        F.col("date").alias("_d"),
        F.lit(0).alias("_kind"),
        F.col("id").alias("_tie"),
        F.struct(F.col("date").alias("asof_date"), *attrs).alias("_h"),
        F.lit(None).cast("bigint").alias("process_id"),
        F.lit(None).cast("string").alias("process_type"),
        F.lit(None).cast("date").alias("effective_date"),
    )
    all_procs = distinct_processes(processes)
    procs = all_procs.where(F.col("employee_id").isNotNull()).select(
        "employee_id",
        F.col("effective_date").alias("_d"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("bigint").alias("_tie"),
        F.lit(None).cast(hist.schema["_h"].dataType).alias("_h"),
        "process_id",
        "process_type",
        "effective_date",
    )
    w = (
        Window.partitionBy("employee_id")
        .orderBy("_d", "_kind", F.asc_nulls_last("_tie"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    both = hist.unionByName(procs).withColumn("_m", F.last("_h", ignorenulls=True).over(w))
    matched = both.where(F.col("_kind") == 1).select(
        "process_id", "employee_id", "process_type", "effective_date",
        F.col("_m.asof_date").alias("asof_date"),
        *[F.col(f"_m.{a}").alias(a) for a in attrs],
    )
    unkeyed = all_procs.where(F.col("employee_id").isNull()).select(
        "process_id", "employee_id", "process_type", "effective_date",
        F.lit(None).cast("date").alias("asof_date"),
        *[F.lit(None).cast(hist.schema["_h"].dataType[a].dataType).alias(a) for a in attrs],
    )
    return matched.unionByName(unkeyed)


def process_validation(processes: DataFrame, employees: DataFrame) -> DataFrame:
    """One row per process and broken rule."""
    known = employees.select("employee_id").distinct().withColumn("_known", F.lit(True))
    p = distinct_processes(processes).join(known, "employee_id", "left")
    completed = F.col("status") == COMPLETED
    rules = F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown_employee")),
        F.when(F.col("approved_at") < F.col("submitted_at"), F.lit("approved_before_submitted")),
        F.when(completed & F.col("approved_at").isNull(), F.lit("completed_without_approval")),
        F.when(F.col("approved_at").isNotNull() & ~completed, F.lit("approved_but_open")),
        F.when(F.to_date("submitted_at") > F.col("effective_date"), F.lit("retroactive")),
    )
    return p.select("process_id", F.explode(rules).alias("rule")).where(F.col("rule").isNotNull())


def process_volume(processes: DataFrame) -> DataFrame:
    """Monthly number of distinct processes and employees by type and status."""
    return (
        distinct_processes(processes)
        .groupBy(F.trunc("effective_date", "month").alias("month_start"), "process_type", "status")
        .agg(
            F.count("*").cast("bigint").alias("processes"),
            F.countDistinct("employee_id").cast("bigint").alias("employees"),
        )
    )


def transfer_flows(processes: DataFrame) -> DataFrame:
    """Yearly completed transfers between cost centers."""
    t = distinct_processes(
        processes.where((F.col("process_type") == "Transfer") & (F.col("status") == COMPLETED))
    )
    return t.groupBy(
        F.year("effective_date").cast("int").alias("year_num"),
        F.col("from_value").alias("from_cost_center"),
        F.col("to_value").alias("to_cost_center"),
    ).agg(
        F.count("*").cast("bigint").alias("transfers"),
        F.countDistinct("employee_id").cast("bigint").alias("employees"),
    )


def pay_change_by_level(processes: DataFrame, employees: DataFrame) -> DataFrame:
    """Yearly completed pay raises per management level: count, mean and largest percent."""
    raises = distinct_processes(
        processes.where((F.col("process_type") == "Pay Raise") & (F.col("status") == COMPLETED))
    )
    levels = current_roster(employees).select("employee_id", "management_level")
    j = raises.join(levels, "employee_id", "left").withColumn(
        "management_level", F.coalesce(F.col("management_level"), F.lit("Unknown"))
    )
    return j.groupBy(F.year("effective_date").cast("int").alias("year_num"), "management_level").agg(
        F.count("*").cast("bigint").alias("raises"),
        F.avg("pay_change_pct").alias("avg_pct"),
        F.max("pay_change_pct").alias("max_pct"),
    )


def attribute_change_audit(fact: DataFrame, processes: DataFrame) -> DataFrame:
    """Changes of job profile or cost center without a business process, and processes without a change.

    A change is a week whose value differs from the employee's last known one.
    A completed process explains it if employee, attribute, old and new value
    agree and it took effect after the earlier week and no later than the
    change's own week. One full join on those keys leaves what has no
    counterpart on either side (``issue``). Weeks without a date and missing
    values are passed over.
    """
    weeks = Window.partitionBy("employee_id").orderBy("date", "id").rowsBetween(Window.unboundedPreceding, -1)
    tracked = ["job_profile", "cost_center"]
    history = curated_headcount(fact).where(F.col("date").isNotNull()).select("employee_id", "date", "id", *tracked)
    steps = [
        F.struct(
            F.lit(c).alias("attribute"),
            F.last(F.when(F.col(c).isNotNull(), F.struct("date", F.col(c).alias("value"))), ignorenulls=True).over(weeks).alias("old"),
            F.col(c).alias("to_value"))
        for c in tracked
    ]
    changed = F.filter("steps", lambda s: s["old"]["value"] != s["to_value"])
    changes = history.withColumn("steps", F.array(*steps)).select("employee_id", "date", F.explode(changed).alias("s")).select(
        "employee_id", "s.attribute", "date", F.col("s.old.date").alias("since"),
        F.col("s.old.value").alias("from_value"), "s.to_value")
    attribute = F.when(F.col("process_type").isin("Promotion", "Job Change"), "job_profile").when(
        F.col("process_type") == "Transfer", "cost_center")
    done = distinct_processes(processes).where(
        (F.col("status") == COMPLETED) & (F.col("from_value") != F.col("to_value")) & attribute.isNotNull()
    ).select("employee_id", attribute.alias("attribute"), "effective_date", "from_value", "to_value", "process_id")
    c, p = changes.alias("c"), done.alias("p")
    same = [F.col(f"c.{k}") == F.col(f"p.{k}") for k in ("employee_id", "attribute", "from_value", "to_value")]
    timely = F.col("p.effective_date").between(F.date_add("c.since", 7), F.date_add("c.date", 6))
    alone = c.join(p, [*same, timely], "full").where("c.attribute is null or p.attribute is null")
    either = {k: F.coalesce(f"c.{k}", f"p.{k}").alias(k) for k in ("employee_id", "attribute", "from_value", "to_value")}
    return alone.select(
        either["employee_id"], either["attribute"], F.coalesce("c.date", "p.effective_date").alias("date"),
        either["from_value"], either["to_value"],
        F.when(F.col("p.attribute").isNull(), "change_without_process").otherwise("process_without_change").alias("issue"),
        "p.process_id")


ENRICH_BUSINESS_PROCESSES_SQL = """
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC) AS rn
                 FROM employees) WHERE rn = 1)
SELECT p.*, r.hire_date, r.termination_date, r.job_profile, r.job_family, r.cost_center, r.worker_type,
       r.management_level, r.time_type, r.location, r.location_state
FROM business_processes p LEFT JOIN r ON p.employee_id = r.employee_id
"""

PROCESS_ATTRIBUTES_ASOF_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn
                 FROM weekly_headcount) WHERE rn = 1 AND date IS NOT NULL),
p AS (SELECT DISTINCT ON (process_id) * FROM business_processes),
m AS (SELECT p.process_id, max(c.date) AS asof_date FROM p JOIN cur c
        ON c.employee_id = p.employee_id AND c.date <= p.effective_date GROUP BY 1),
a AS (SELECT DISTINCT ON (employee_id, date) employee_id, date, management_level, cost_center, location FROM cur)
SELECT p.process_id, p.employee_id, p.process_type, p.effective_date, m.asof_date,
       a.management_level, a.cost_center, a.location
FROM p LEFT JOIN m ON p.process_id = m.process_id
LEFT JOIN a ON a.employee_id = p.employee_id AND a.date = m.asof_date
"""

PROCESS_VALIDATION_SQL = """
WITH p AS (SELECT DISTINCT ON (process_id) * FROM business_processes),
k AS (SELECT DISTINCT employee_id FROM employees)
SELECT process_id, 'unknown_employee' AS rule FROM p WHERE employee_id NOT IN (SELECT employee_id FROM k)
UNION ALL SELECT process_id, 'approved_before_submitted' FROM p WHERE approved_at < submitted_at
UNION ALL SELECT process_id, 'completed_without_approval' FROM p
  WHERE status = 'Successfully Completed' AND approved_at IS NULL
UNION ALL SELECT process_id, 'approved_but_open' FROM p
  WHERE approved_at IS NOT NULL AND status <> 'Successfully Completed'
UNION ALL SELECT process_id, 'retroactive' FROM p WHERE CAST(submitted_at AS DATE) > effective_date
"""

PROCESS_VOLUME_SQL = """
WITH p AS (SELECT DISTINCT ON (process_id) * FROM business_processes)
SELECT CAST(date_trunc('month', effective_date) AS DATE) AS month_start, process_type, status,
       count(*) AS processes, count(DISTINCT employee_id) AS employees
FROM p GROUP BY 1, 2, 3
"""

TRANSFER_FLOWS_SQL = """
WITH p AS (SELECT DISTINCT ON (process_id) * FROM business_processes
           WHERE process_type = 'Transfer' AND status = 'Successfully Completed')
SELECT CAST(year(effective_date) AS INTEGER) AS year_num, from_value AS from_cost_center,
       to_value AS to_cost_center, count(*) AS transfers, count(DISTINCT employee_id) AS employees
FROM p GROUP BY 1, 2, 3
"""

PAY_CHANGE_BY_LEVEL_SQL = """
WITH p AS (SELECT DISTINCT ON (process_id) * FROM business_processes
           WHERE process_type = 'Pay Raise' AND status = 'Successfully Completed'),
r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC) AS rn
                 FROM employees) WHERE rn = 1)
SELECT CAST(year(p.effective_date) AS INTEGER) AS year_num,
       coalesce(r.management_level, 'Unknown') AS management_level,
       count(*) AS raises, avg(p.pay_change_pct) AS avg_pct, max(p.pay_change_pct) AS max_pct
FROM p LEFT JOIN r ON p.employee_id = r.employee_id GROUP BY 1, 2
"""

ATTRIBUTE_CHANGE_AUDIT_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn
                 FROM weekly_headcount) WHERE rn = 1 AND date IS NOT NULL),
v AS (SELECT employee_id, date, id, 'job_profile' AS attribute, job_profile AS val FROM cur WHERE job_profile IS NOT NULL
      UNION ALL SELECT employee_id, date, id, 'cost_center', cost_center FROM cur WHERE cost_center IS NOT NULL),
l AS (SELECT *, lag(val) OVER w AS old, lag(date) OVER w AS since FROM v
      WINDOW w AS (PARTITION BY employee_id, attribute ORDER BY date, id)),
c AS (SELECT * FROM l WHERE old <> val),
p AS (SELECT *, CASE WHEN process_type = 'Transfer' THEN 'cost_center' ELSE 'job_profile' END AS attribute
      FROM (SELECT DISTINCT ON (process_id) * FROM business_processes)
      WHERE status = 'Successfully Completed' AND from_value <> to_value
        AND process_type IN ('Promotion', 'Job Change', 'Transfer')),
m AS (SELECT c.id, c.attribute, p.process_id FROM c JOIN p ON c.employee_id = p.employee_id
        AND c.attribute = p.attribute AND c.old = p.from_value AND c.val = p.to_value
        AND p.effective_date BETWEEN c.since + 7 AND c.date + 6)
SELECT employee_id, attribute, date, old AS from_value, val AS to_value, 'change_without_process' AS issue,
       CAST(NULL AS BIGINT) AS process_id
FROM c WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.id = c.id AND m.attribute = c.attribute)
UNION ALL
SELECT employee_id, attribute, effective_date, from_value, to_value, 'process_without_change', process_id
FROM p WHERE process_id NOT IN (SELECT process_id FROM m)
"""

"""Declared schemas and readers for the workforce tables.

Reading with a declared schema avoids a schema-inference pass over the files
and fails early when a producer changes a column type. Column pruning and
filter pushdown still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from staffcast.sources.csv_files import read_csv

SCHEMAS: dict[str, str] = {
    "weekly_headcount": (
        "id BIGINT, date DATE, employee_id BIGINT, job_profile STRING, job_family STRING, "
        "cost_center STRING, worker_type STRING, management_level STRING, time_type STRING, "
        "location STRING, location_state STRING, hire_date DATE, termination_date DATE, "
        "tenure INT, is_active INT, is_terminated INT, loaded_at TIMESTAMP_NTZ"
    ),
    "employees": (
        "employee_id BIGINT, hire_date DATE, termination_date DATE, termination_reason STRING, "
        "job_profile STRING, job_family STRING, cost_center STRING, worker_type STRING, "
        "management_level STRING, time_type STRING, location STRING, location_state STRING, "
        "updated_at TIMESTAMP_NTZ"
    ),
    "business_processes": (
        "process_id BIGINT, employee_id BIGINT, process_type STRING, status STRING, "
        "effective_date DATE, submitted_by BIGINT, submitted_at TIMESTAMP_NTZ, "
        "approved_at TIMESTAMP_NTZ, reason STRING, from_value STRING, to_value STRING, "
        "pay_change_pct DOUBLE, comment STRING"
    ),
    "headcount_uploads": (
        "upload_line_id BIGINT, source_file STRING, line_no INT, week_text STRING, "
        "employee_ref STRING, job_profile STRING, cost_center STRING, location STRING, "
        "management_level STRING, active_flag STRING, terminated_flag STRING, tenure_months STRING"
    ),
    "locations": (
        "location STRING, location_state STRING, country STRING, region STRING, opened_date DATE"
    ),
    "job_profiles": (
        "job_profile STRING, job_family STRING, management_level STRING, pay_grade STRING, "
        "is_exempt BOOLEAN"
    ),
    "cost_centers": (
        "cost_center STRING, cost_center_code STRING, department STRING, division STRING, "
        "home_location STRING, is_active BOOLEAN"
    ),
}

# The sixteen reporting columns of the headcount fact (everything but loaded_at).
REPORTING_COLUMNS = (
    "id", "date", "employee_id", "job_profile", "job_family", "cost_center", "worker_type",
    "management_level", "time_type", "location", "location_state", "hire_date",
    "termination_date", "tenure", "is_active", "is_terminated",
)

REQUIRED_FACT_COLUMNS = ("date", "is_active", "is_terminated")


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables with its declared schema.

    A declared column that the files lack would read as null; for the headcount
    fact's required columns that is an error instead.
    """
    reader, path = spark.read, table_path(base_dir, name)
    if name == "weekly_headcount":
        require_columns(reader.parquet(path))
    if name in SCHEMAS:
        reader = spark.read.schema(schema_of(name))
    return reader.parquet(path)


# The warehouse's names of the headcount columns, as its extracts carry them.
EXTRACT_COLUMNS = {
    "id": "ID", "date": "Date", "employee_id": "EmployeeId", "job_profile": "JobProfile", "job_family": "JobFamily",
    "cost_center": "CostCenter", "worker_type": "WorkerType", "management_level": "ManagementLevel",
    "time_type": "TimeType", "location": "Location", "location_state": "LocationState", "hire_date": "HireDate",
    "termination_date": "TerminationDate", "tenure": "LengthOfServiceInMonthsFromHireDate",
    "is_active": "IsActiveHC", "is_terminated": "IsTerminatedHC",
}


def read_extract(spark: SparkSession, path: str, column_map: dict[str, str], needed: list[str]) -> DataFrame:
    """Read the ``needed`` headcount columns of CSV extracts with a header line.

    ``column_map`` gives the files' name of each column; their order may differ
    from file to file. Text stays as it is, with empty quotes for an empty
    text and nothing for null, and quotes inside a text doubled. Large files are
    read by many tasks (see :func:`staffcast.sources.csv_files.read_csv`).
    """
    types = {column_map.get(f.name, f.name): f.dataType for f in schema_of("weekly_headcount").fields}
    names = {column_map.get(c, c): c for c in dict.fromkeys(needed)}

    def schema(header: list[str]) -> StructType:
        missing = [n for n in names if n not in header]
        if missing:
            raise ValueError(f"the extract lacks required columns: {', '.join(missing)}")
        return StructType([StructField(h, types[h] if h in names else StringType()) for h in header])

    return read_csv(spark, path, schema, names)


def require_columns(df: DataFrame, columns=REQUIRED_FACT_COLUMNS) -> DataFrame:
    """Fail fast when a column the rates depend on is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"headcount input lacks required columns: {', '.join(missing)}")
    return df

"""Jobs that read, write and maintain tables: loading, publishing, exports, merges, quarantines.

Jobs keep their tables in a folder of their own for each source (see
:func:`staffcast.session.tables_root`), and every write is rerunnable without
deleting earlier files: published and merged tables and splits move to a new
version, ingestion appends only unseen lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.operators import processes as proc
from staffcast.operators import roster as ros
from staffcast.operators.rates import turnover_rates
from staffcast.operators.uploads import PARSED_COLUMNS, consolidated_turnover_rates, parse_uploads
from staffcast.plans import forecast as fc
from staffcast.session import scratch_path, tables_root
from staffcast.sources import store
from staffcast.sources.tables import (
    REPORTING_COLUMNS,
    REQUIRED_FACT_COLUMNS,
    SCHEMAS,
    read_table,
    require_columns,
    schema_of,
    table_path,
)

# Text keeps its outer spaces; quotes inside it are doubled.
CSV_OPTIONS = {
    "header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
RATE_COLUMNS = ["segment", "date", "active", "terminated", "turnover_rate"]
RATE_SCHEMA = "segment STRING, date DATE, active BIGINT, terminated BIGINT, turnover_rate DOUBLE"


# --------------------------------------------------------------------------
# Loading the fact from a database table


def load_weekly_headcount(spark: SparkSession, table: str, column_map: dict[str, str] | None = None) -> DataFrame:
    """Read the headcount fact from a catalog table with its declared schema.

    ``column_map`` gives the table's name of each column where it differs from
    ours, such as :data:`~staffcast.sources.tables.EXTRACT_COLUMNS` for the
    warehouse's own table. Fails when a required column is missing; others that
    the table lacks are null. The sixteen reporting columns are cast to their
    declared types and returned unchanged otherwise.
    """
    df = spark.table(table)
    names = {c: (column_map or {}).get(c, c) for c in REPORTING_COLUMNS}
    require_columns(df, [names[c] for c in REQUIRED_FACT_COLUMNS])
    fields = {f.name: f.dataType for f in schema_of("weekly_headcount").fields}
    return df.select(*[(F.col(f"`{n}`") if n in df.columns else F.lit(None)).cast(fields[c]).alias(c) for c, n in names.items()])


def register_source_table(spark: SparkSession, base_dir: str, name: str) -> str:
    """Register a Parquet table of a folder in the session catalog, with its declared schema."""
    path = table_path(base_dir, name)
    tname = store.table_name_for(path, name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{tname}` ({SCHEMAS[name]}) USING parquet LOCATION '{path}'")
    return tname


def load_weekly_headcount_job(spark: SparkSession, base_dir: str) -> DataFrame:
    # The catalog table has every declared column, so the files themselves are checked.
    require_columns(spark.read.parquet(table_path(base_dir, "weekly_headcount")))
    return load_weekly_headcount(spark, register_source_table(spark, base_dir, "weekly_headcount"))


# --------------------------------------------------------------------------
# Publishing rates


def publish_turnover_rates(
    fact: DataFrame, root: str, name: str, variable: str = "management_level"
) -> DataFrame:
    """Publish the weekly rates of one segment column to the reporting table ``name``.

    The table holds the rates of several segment columns, told apart by
    ``segment_column``. Publishing a column replaces exactly that column's
    rows: a new snapshot keeps the other columns' rows and adds the fresh
    ones, and the table is pointed at it, so a rerun never duplicates rows.
    The published rows are read back from the table and returned.
    """
    spark = fact.sparkSession
    out = turnover_rates(fact, variable).withColumn("segment_column", F.lit(variable))
    store.publish_snapshot(spark, name, root, out, keep=F.col("segment_column") != variable)
    return spark.table(name).where(F.col("segment_column") == variable).select(*RATE_COLUMNS)


def publish_turnover_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = f"{tables_root(spark, base_dir)}/published_turnover_rates"
    return publish_turnover_rates(
        read_table(spark, base_dir, "weekly_headcount"), root, store.table_name_for(root, "turnover_rates")
    )


def split_segments(rates: DataFrame, root: str) -> DataFrame:
    """Write a rate table as one dataset per segment value and read it back.

    Each write goes to a new version folder under ``root``, partitioned by
    segment; readers use the newest version, so a rewrite replaces the
    earlier output without appending to it, and a reader filtering on one
    segment touches only that segment's folder. Folders are named by a key, as
    a folder name can't tell an empty text from null.
    """
    path = store.new_version_path(root)
    keyed = rates.withColumn("segment_key", segment_key(F.col("segment")))
    keyed.repartition("segment_key").write.mode("errorifexists").partitionBy("segment_key").parquet(path)
    return read_segments(rates.sparkSession, root)


def segment_key(segment: Column) -> Column:
    """The folder key of a segment value: its text after a colon; null stays null."""
    return F.concat(F.lit(":"), segment)


def read_segments(spark: SparkSession, root: str, segment: str | None = None) -> DataFrame:
    """Read the newest split of a rate table, optionally one segment only."""
    df = spark.read.schema(RATE_SCHEMA + ", segment_key STRING").parquet(store.latest_version_path(spark, root))
    if segment is not None:
        df = df.where(F.col("segment_key") == segment_key(F.lit(segment)))
    return df.select(*RATE_COLUMNS)


def split_segments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    rates = turnover_rates(read_table(spark, base_dir, "weekly_headcount"))
    return split_segments(rates, f"{tables_root(spark, base_dir)}/rates_by_segment")


# --------------------------------------------------------------------------
# Forecast report outputs


def export_forecast_report(report: DataFrame, path: str, fmt: str = "csv") -> DataFrame:
    """Export a report as files with one folder per segment (``feature``) at a new path."""
    keyed = report.withColumn("segment_key", segment_key(F.col("feature")))
    writer = keyed.repartition("segment_key").write.mode("errorifexists").partitionBy("segment_key")
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.format(fmt).save(path)
    reader = report.sparkSession.read.format(fmt).schema(keyed.schema)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.load(path).select(*report.columns)


def export_forecast_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    report = fc.forecast_report_job(spark, base_dir)
    return export_forecast_report(report, scratch_path(spark, "forecast_report_export"))


def publish_forecast_report(report: DataFrame, path: str, table: str | None = None) -> DataFrame:
    """Append a report to the reporting table; a rerun appends again under a new run id.

    Returns the rows this run appended, read back from the table.
    """
    spark = report.sparkSession
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    stamped = report.withColumn("run_id", F.lit(run_id))
    stamped.write.mode("append").partitionBy("run_id").parquet(path)
    if table:
        store.register(spark, table, path, partitioned=True)
    return spark.read.schema(stamped.schema).parquet(path).where(F.col("run_id") == run_id)


def publish_forecast_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{tables_root(spark, base_dir)}/published_forecast_report"
    return publish_forecast_report(
        fc.forecast_report_job(spark, base_dir), path, table=store.table_name_for(path, "forecast_report")
    )


# --------------------------------------------------------------------------
# Uploads


def ingest_uploads(lines: DataFrame, curated_path: str, quarantine_path: str) -> DataFrame:
    """Parse upload lines, add valid ones to the curated table and bad ones to quarantine.

    Both tables are partitioned by source file and only lines whose
    ``upload_line_id`` is not there yet are appended, so ingesting a file
    again adds nothing. Returns every parsed line with its error.
    """
    parsed = parse_uploads(lines).checkpoint(eager=True)
    store.append_new(parsed.where(F.col("error").isNull()).drop("error"), curated_path, "upload_line_id", "source_file")
    store.append_new(parsed.where(F.col("error").isNotNull()), quarantine_path, "upload_line_id", "source_file")
    return parsed.select(*PARSED_COLUMNS)


def ingest_headcount_uploads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_table(spark, base_dir, "headcount_uploads")
    root = tables_root(spark, base_dir)
    return ingest_uploads(lines, f"{root}/upload_headcount", f"{root}/upload_quarantine")


def consolidated_turnover_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return consolidated_turnover_rates(
        read_table(spark, base_dir, "weekly_headcount"), read_table(spark, base_dir, "headcount_uploads")
    )


# --------------------------------------------------------------------------
# Merges of restated loads


def merge_headcount_loads(loads: DataFrame, root: str) -> DataFrame:
    """Merge headcount loads into the curated fact under ``root`` and return it.

    One row per ``id`` stays, the version with the greatest ``loaded_at``, even
    if a restatement changed its date. The loads are read once, whatever their
    number; pass only the new ones to spare reading old ones again. Loads may
    come in any order and more than once.
    """
    return store.merge_latest(loads, root, "id", "loaded_at")


def merge_headcount_restatements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    fact = read_table(spark, base_dir, "weekly_headcount")
    return merge_headcount_loads(fact, f"{tables_root(spark, base_dir)}/curated_headcount")


def upsert_roster(exports: DataFrame, root: str) -> DataFrame:
    """Merge roster exports into the current roster under ``root`` and return it.

    One row per employee stays, the version exported last. Exports may come in
    any order and more than once.
    """
    return store.merge_latest(exports, root, "employee_id", "updated_at")


def roster_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return upsert_roster(read_table(spark, base_dir, "employees"), f"{tables_root(spark, base_dir)}/roster")


# --------------------------------------------------------------------------
# Validation with quarantine tables


def quarantine(failures: DataFrame, root: str) -> DataFrame:
    """Write failing records as the newest version of a quarantine table and read them back."""
    path = store.new_version_path(root)
    failures.write.mode("errorifexists").parquet(path)
    return failures.sparkSession.read.parquet(path)


def roster_validation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    failures = ros.roster_validation(read_table(spark, base_dir, "employees"))
    return quarantine(failures, f"{tables_root(spark, base_dir)}/roster_quarantine")


def process_validation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    failures = proc.process_validation(
        read_table(spark, base_dir, "business_processes"), read_table(spark, base_dir, "employees")
    )
    return quarantine(failures, f"{tables_root(spark, base_dir)}/process_quarantine")


# Equivalent SQL (DuckDB dialect) for the loading job, used to cross-check it.
LOAD_WEEKLY_HEADCOUNT_SQL = f"SELECT {', '.join(REPORTING_COLUMNS)} FROM weekly_headcount"

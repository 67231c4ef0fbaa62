"""Ready-to-run jobs over a folder of workforce tables.

Each job takes a Spark session and the folder holding the Parquet tables,
reads what it needs with declared schemas and returns the result DataFrame
with the operator's default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffcast.operators import processes as proc
from staffcast.operators import drivers, quality, rates, roster, stats
from staffcast.sources.tables import read_table


def _fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weekly_headcount")


def turnover_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates.turnover_rates(_fact(spark, base_dir))


def turnover_rates_by_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates.turnover_rates_by_keys(_fact(spark, base_dir))


def turnover_rates_all_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates.turnover_rates_all_columns(_fact(spark, base_dir))


def segment_turnover_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates.segment_turnover_series(_fact(spark, base_dir))


def distinct_segments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates.distinct_segments(_fact(spark, base_dir))


def curated_turnover_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates.curated_turnover_rates(_fact(spark, base_dir))


def distinct_headcount_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates.distinct_headcount(_fact(spark, base_dir))


def annual_turnover_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates.annual_turnover(_fact(spark, base_dir))


def trailing_year_turnover_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates.trailing_year_turnover(_fact(spark, base_dir))


def segment_rate_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates.segment_rate_summary(_fact(spark, base_dir))


def turnover_by_org_hierarchy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates.turnover_by_org_hierarchy(_fact(spark, base_dir), read_table(spark, base_dir, "cost_centers"))


def turnover_by_termination_reason_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates.turnover_by_termination_reason(_fact(spark, base_dir), read_table(spark, base_dir, "employees"))


def approx_distinct_headcount_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.approx_distinct_headcount(_fact(spark, base_dir))


def leaver_tenure_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.leaver_tenure_quantiles(_fact(spark, base_dir))


def approval_latency_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.approval_latency_quantiles(read_table(spark, base_dir, "business_processes"))


def duplicate_headcount_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_headcount_rows(_fact(spark, base_dir))


def late_load_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_load_audit(_fact(spark, base_dir))


def headcount_quality_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.headcount_quality_profile(_fact(spark, base_dir))


def segment_text_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.segment_text_variants(_fact(spark, base_dir))


def validate_weekly_calendar_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.validate_weekly_calendar(_fact(spark, base_dir))


def build_weekly_headcount_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return roster.build_headcount(read_table(spark, base_dir, "employees"), "week")


def build_monthly_headcount_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return roster.build_headcount(read_table(spark, base_dir, "employees"), "month")


def monthly_turnover_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return roster.monthly_turnover_rates(read_table(spark, base_dir, "employees"))


def headcount_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return roster.headcount_reconciliation(_fact(spark, base_dir), read_table(spark, base_dir, "employees"))


def employee_segment_spells_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return roster.employee_segment_spells(_fact(spark, base_dir))


def roster_change_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return roster.roster_change_history(read_table(spark, base_dir, "employees"))


def enrich_business_processes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return proc.enrich_business_processes(
        read_table(spark, base_dir, "business_processes"), read_table(spark, base_dir, "employees")
    )


def process_attributes_asof_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return proc.process_attributes_asof(read_table(spark, base_dir, "business_processes"), _fact(spark, base_dir))


def process_volume_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return proc.process_volume(read_table(spark, base_dir, "business_processes"))


def transfer_flows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return proc.transfer_flows(read_table(spark, base_dir, "business_processes"))


def pay_change_by_level_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return proc.pay_change_by_level(
        read_table(spark, base_dir, "business_processes"), read_table(spark, base_dir, "employees")
    )


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    from staffcast.operators.series import prepare_series

    return prepare_series(_fact(spark, base_dir))


def prepare_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _history(spark, base_dir)


def seasonal_profiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from staffcast.operators.series import seasonal_profiles

    return seasonal_profiles(_history(spark, base_dir))


def forecast_origin_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from staffcast.operators.series import forecast_origin

    return forecast_origin(_history(spark, base_dir))


def forecast_calendar_weights_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from staffcast.operators.series import forecast_calendar_weights

    return forecast_calendar_weights(_history(spark, base_dir))


def headcount_movement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates.headcount_movement(_fact(spark, base_dir))


def retention_curves_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return roster.retention_curves(read_table(spark, base_dir, "employees"))


def attribute_change_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return proc.attribute_change_audit(_fact(spark, base_dir), read_table(spark, base_dir, "business_processes"))


def turnover_drivers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return drivers.turnover_drivers(_fact(spark, base_dir))

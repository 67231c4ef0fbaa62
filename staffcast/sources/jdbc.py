"""Relational databases over JDBC: parallel reads with a declared schema, batched writes.

These are thin, documented uses of Spark's JDBC source and sink. A read is
split into ``num_partitions`` range queries on a numeric column, so each
executor pulls its own slice; writes go out from the executors in batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffcast.sources.tables import REPORTING_COLUMNS, SCHEMAS, require_columns, schema_of


def _custom_schema(name: str) -> str:
    # Spark's JDBC customSchema takes "col TYPE, ..." like a DDL string.
    return SCHEMAS[name]


def read_headcount_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str = "id",
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 64,
    properties: dict | None = None,
) -> DataFrame:
    """Read the weekly headcount fact in parallel and project the reporting columns.

    Without bounds, one small query fetches min and max of the partition
    column first. The declared schema fixes the column types, and a missing
    required column fails the read.
    """
    props = dict(properties or {})
    if lower_bound is None or upper_bound is None:
        bounds = (
            spark.read.format("jdbc")
            .option("url", url)
            .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
            .options(**props)
            .load()
            .collect()[0]
        )
        lower_bound, upper_bound = int(bounds["lo"] or 0), int(bounds["hi"] or 0)
    df = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound + 1))
        .option("numPartitions", str(num_partitions))
        .option("customSchema", _custom_schema("weekly_headcount"))
        .options(**props)
        .load()
    )
    require_columns(df)
    fields = {f.name: f.dataType for f in schema_of("weekly_headcount").fields}
    return df.select(*[df[c].cast(fields[c]).alias(c) for c in REPORTING_COLUMNS])


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    batch_size: int = 10000,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> None:
    """Append (or overwrite) a DataFrame into a database table from the executors."""
    out = df.coalesce(num_partitions) if num_partitions else df
    (
        out.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .options(**(properties or {}))
        .mode(mode)
        .save()
    )

"""Structured Streaming jobs for headcount loads, uploads and process exports.

Sources are file streams: new files landing in a folder are picked up once
each (the file source records processed files in its checkpoint). What a job
must remember of earlier rows is Spark's keyed streaming state, of which a batch
reads and writes its own keys only. Sinks are idempotent per micro-batch: totals
are written under the batch id, and ingestion appends only unseen rows, so a
batch replayed after a crash leaves the same tables.

Every query runs with a checkpoint location; restarting with the same
checkpoint and output paths resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.functions.columns import rate
from staffcast.operators.uploads import parse_uploads
from staffcast.plans.publishing import ingest_uploads
from staffcast.session import tables_root
from staffcast.sources import store
from staffcast.sources.tables import schema_of


def file_stream(
    spark: SparkSession, folder: str, table: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the table's rows from files landing in ``folder``, with the declared schema."""
    reader = spark.readStream.schema(schema_of(table))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(writer, available_now: bool = True):
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    return query


TOTALS = "segment STRING, date DATE, active BIGINT, terminated BIGINT, n BIGINT"


def count_changes(touched: DataFrame) -> DataFrame:
    """What the newest batch changes in the counts: each id's latest version comes in, the one before goes out.

    Takes ``id`` and ``versions``, all versions of the row with the time of the batch that each arrived in.
    """
    # Versions compare by their first field, when they were loaded.
    now = touched.select(
        F.array_max("versions").alias("new"),
        F.expr("array_max(filter(versions, v -> v.arrived < array_max(versions.arrived)))").alias("old"),
    ).where("old IS NULL OR new.loaded_at > old.loaded_at")
    signed = F.explode(F.array(F.struct("new.*", F.lit(1).alias("n")), F.struct("old.*", F.lit(-1).alias("n")))).alias("v")
    rows = now.select(signed).select("v.*").where(F.col("segment").isNotNull() & F.col("date").isNotNull())
    return rows.groupBy("segment", "date").agg(
        F.sum(F.col("active") * F.col("n")).alias("active"), F.sum(F.col("terminated") * F.col("n")).alias("terminated"),
        F.sum("n").alias("n"))


def stream_turnover_rates(
    source: DataFrame, out_dir: str, variable: str = "management_level", available_now: bool = True
) -> DataFrame:
    """Keep weekly turnover rates current as headcount loads stream in.

    The versions of each row are kept as streaming state under its id, so a
    batch looks up its own ids only. Its rows add their counts and withdraw
    those of the versions they replace, wherever these counted: a restatement
    may move a row to another week or segment, or out of all. The totals that
    changed are then published under the batch id; a replayed batch starts from
    the same state and earlier batches, so it leaves the same tables.

    For state beyond the executors' memory, set Spark's RocksDB state store.
    """
    spark = source.sparkSession
    published = f"{out_dir}/rates"
    rows = source.select(
        "id", "loaded_at", F.col(variable).cast("string").alias("segment"), "date",
        F.coalesce(F.col("is_active"), F.lit(0)).cast("bigint").alias("active"),
        F.coalesce(F.col("is_terminated"), F.lit(0)).cast("bigint").alias("terminated"),
    )
    # In a stream the current time is that of the batch, also when it is replayed.
    version = F.struct("loaded_at", F.current_timestamp().alias("arrived"), "segment", "date", "active", "terminated")
    versions = rows.dropDuplicates(["id", "loaded_at"]).select("id", version.alias("version")).groupBy("id").agg(
        F.collect_list("version").alias("versions"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        delta = count_changes(batch)
        before = current_totals(spark, published, TOTALS, batch_id)
        both = delta.select("*", F.lit(True).alias("new")).unionByName(before.select("*", F.lit(False).alias("new")))
        totals = both.groupBy("segment", "date").agg(
            *[F.sum(c).alias(c) for c in ("active", "terminated", "n")], F.max("new").alias("new"))
        publish_totals(totals, published, batch_id)

    _run(
        versions.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", f"{out_dir}/_checkpoint"),
        available_now,
    )
    return current_totals(spark, published, TOTALS).where("n > 0").select("segment", "date", "active", "terminated").withColumn(
        "turnover_rate", rate(F.col("terminated"), F.col("active"))
    )


# Every so many batches the totals are published whole, so readers never need more batches than that.
WHOLE_EVERY = 50


def publish_totals(totals: DataFrame, path: str, batch_id: int) -> None:
    """Write the totals marked ``new`` under the batch id, or all of them if it is time."""
    rows = totals if batch_id % WHOLE_EVERY == 0 else totals.where("new")
    store.replace_partitions(rows.drop("new").withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, ["batch_id"])


def current_totals(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Each segment's and week's totals as last published, or as they were before a batch."""
    rows = store.read_table_at(spark, path, f"{schema}, batch_id BIGINT")
    if rows is None:
        return spark.createDataFrame([], schema)
    if before is None:
        before = (rows.agg(F.max("batch_id")).first()[0] or 0) + 1
    first = max(before - 1, 0) // WHOLE_EVERY * WHOLE_EVERY
    rows = rows.where((F.col("batch_id") >= first) & (F.col("batch_id") < before))
    values = [c for c in rows.columns if c not in ("segment", "date", "batch_id")]
    last = rows.groupBy("segment", "date").agg(F.max_by(F.struct(*values), "batch_id").alias("r"))
    return last.select("segment", "date", "r.*")


ON_TIME = "segment STRING, date DATE, active BIGINT, terminated BIGINT, late_rows BIGINT, seen_until TIMESTAMP_NTZ"


def stream_turnover_rates_on_time(
    source: DataFrame,
    out_dir: str,
    variable: str = "management_level",
    lateness_days: int = 28,
    available_now: bool = True,
) -> DataFrame:
    """Weekly rates that close each week after an allowed lateness; later rows are only counted.

    A row is too late when it was loaded at or after midnight starting day
    ``date + 7 + lateness_days``. Spark keeps the sums of each segment and week
    as streaming state, so a batch only touches its own. The stream's clock is
    the latest load time seen; weeks whose deadline it has passed are closed
    (see :func:`closed_weeks`). Files may land in any order: a load that lands
    after a newer one still changes the weeks it belongs to, closed or not.
    """
    spark = source.sparkSession
    published = f"{out_dir}/totals"
    late = F.col("loaded_at") >= _deadline(lateness_days)
    sums = source.where(F.col(variable).isNotNull() & F.col("date").isNotNull()).groupBy(
        F.col(variable).alias("segment"), "date"
    ).agg(
        F.sum(F.when(~late, F.col("is_active").cast("bigint")).otherwise(0)).alias("active"),
        F.sum(F.when(~late, F.coalesce(F.col("is_terminated"), F.lit(0)).cast("bigint")).otherwise(0)).alias("terminated"),
        F.sum(late.cast("bigint")).alias("late_rows"),
        F.max("loaded_at").alias("seen_until"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        totals = batch.withColumn("new", F.lit(True))
        if batch_id % WHOLE_EVERY == 0:
            others = current_totals(spark, published, ON_TIME, batch_id).join(batch.select("segment", "date"), ["segment", "date"], "left_anti")
            totals = totals.unionByName(others.withColumn("new", F.lit(False)))
        publish_totals(totals, published, batch_id)

    _run(
        sums.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", f"{out_dir}/_checkpoint"),
        available_now,
    )
    return _on_time_rates(current_totals(spark, published, ON_TIME))


def _deadline(lateness_days: int) -> Column:
    return F.date_add("date", 7 + lateness_days).cast("timestamp_ntz")


def _on_time_rates(totals: DataFrame) -> DataFrame:
    return totals.select(
        "segment", "date", "active", "terminated",
        rate(F.col("terminated"), F.col("active")).alias("turnover_rate"), "late_rows",
    )


def closed_weeks(spark: SparkSession, out_dir: str, lateness_days: int = 28) -> DataFrame:
    """The rates of all weeks whose deadline the on-time stream's clock has passed."""
    totals = current_totals(spark, f"{out_dir}/totals", ON_TIME)
    clock = totals.agg(F.max("seen_until").alias("clock"))
    return _on_time_rates(totals.join(F.broadcast(clock), _deadline(lateness_days) <= F.col("clock")))


def stream_headcount_uploads(source: DataFrame, out_dir: str, available_now: bool = True) -> DataFrame:
    """Ingest upload files as they land: valid lines to the curated table, bad lines to quarantine.

    Each file is processed once by the file source; only lines whose id is
    not stored yet are appended, so a replayed batch adds nothing.
    Returns every processed line with its parse error, read back from both tables.
    """
    spark = source.sparkSession
    curated = f"{out_dir}/curated"
    quarantine = f"{out_dir}/quarantine"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            ingest_uploads(batch, curated, quarantine)

    _run(
        source.writeStream.foreachBatch(apply).option("checkpointLocation", f"{out_dir}/_checkpoint"),
        available_now,
    )
    schema = parse_uploads(spark.createDataFrame([], schema_of("headcount_uploads"))).schema
    out = spark.createDataFrame([], schema)
    for path in (curated, quarantine):
        # The declared schema keeps file names such as "007" as text.
        part = store.read_table_at(spark, path, schema)
        out = out if part is None else out.unionByName(part)
    return out


def stream_business_processes(source: DataFrame, out_dir: str, available_now: bool = True) -> DataFrame:
    """Keep each business process once in a clean table, however often it is re-exported.

    The ids seen are Spark's streaming state: a batch looks up its own ids only
    and appends the processes that are new. A restart or a replayed batch adds
    no process twice.

    For state beyond the executors' memory, set Spark's RocksDB state store.
    """
    spark = source.sparkSession
    clean = f"{out_dir}/clean"
    new = source.dropDuplicates(["process_id"])
    _run(
        new.writeStream.format("parquet").option("path", clean).option("checkpointLocation", f"{out_dir}/_checkpoint"),
        available_now,
    )
    schema = schema_of("business_processes")
    out = store.read_table_at(spark, clean, schema)
    return spark.createDataFrame([], schema) if out is None else out


# --------------------------------------------------------------------------
# Jobs over a folder of tables: the folder is the landing zone of the stream.


def _stream_dir(spark: SparkSession, base_dir: str, name: str) -> str:
    return f"{tables_root(spark, base_dir)}/{name}"


def stream_turnover_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src = file_stream(spark, base_dir, "weekly_headcount", "weekly_headcount*.parquet")
    return stream_turnover_rates(src, _stream_dir(spark, base_dir, "stream_rates"))


def stream_turnover_rates_on_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src = file_stream(spark, base_dir, "weekly_headcount", "weekly_headcount*.parquet")
    return stream_turnover_rates_on_time(src, _stream_dir(spark, base_dir, "stream_rates_on_time"))


def stream_headcount_uploads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src = file_stream(spark, base_dir, "headcount_uploads", "headcount_uploads*.parquet")
    return stream_headcount_uploads(src, _stream_dir(spark, base_dir, "stream_uploads"))


def stream_business_processes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    src = file_stream(spark, base_dir, "business_processes", "business_processes*.parquet")
    return stream_business_processes(src, _stream_dir(spark, base_dir, "stream_processes"))


STREAM_TURNOVER_RATES_ON_TIME_SQL = """
WITH r AS (
  SELECT management_level AS segment, date,
         loaded_at >= CAST(date + 35 AS TIMESTAMP) AS late, is_active, coalesce(is_terminated, 0) AS t
  FROM weekly_headcount WHERE date IS NOT NULL AND management_level IS NOT NULL),
s AS (
  SELECT segment, date, CAST(sum(CASE WHEN late THEN 0 ELSE is_active END) AS BIGINT) AS active,
         CAST(sum(CASE WHEN late THEN 0 ELSE t END) AS BIGINT) AS terminated,
         CAST(sum(CASE WHEN late THEN 1 ELSE 0 END) AS BIGINT) AS late_rows
  FROM r GROUP BY 1, 2)
SELECT segment, date, active, terminated,
       CASE WHEN active = 0 THEN NULL ELSE round_even(terminated / active * 100, 3) END AS turnover_rate,
       late_rows
FROM s
"""

STREAM_BUSINESS_PROCESSES_SQL = "SELECT DISTINCT ON (process_id) * FROM business_processes"

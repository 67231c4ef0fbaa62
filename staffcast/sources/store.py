"""Parquet tables on shared storage that are merged, published and appended to.

Without a transactional table format, the safe Spark idioms are used:

* **version**: a published table is written whole into a new folder; readers
  take the newest folder that Spark has finished, so a stop in the middle of a
  write loses nothing and no earlier file is deleted;
* **merge**: a merged table lies in hash buckets; a merge writes new files for the
  buckets it touches and then, as a version of its own, a manifest of all buckets;
* **replace**: dynamic partition overwrite, so a write replaces exactly the
  partitions present in the new data and a rerun never appends twice;
* **append-new**: rows whose key already exists are skipped, so a rerun adds
  nothing.

Tables can also be registered in the session catalog so that SQL users and
dashboards read them by name.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from staffcast.operators.curation import latest_version


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet", **options) -> None:
    """Write ``df`` so that it replaces exactly the partitions it contains."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols)
    for k, v in options.items():
        w = w.option(k, v)
    w.format(fmt).save(path)


def read_table_at(spark: SparkSession, path: str | None, schema=None) -> DataFrame | None:
    """The table at ``path``, or None if there is none yet.

    Without a ``schema`` the columns of partition folders get inferred types.
    """
    if path is None or not path_exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException:
        return None


MANIFEST = "bucket INT, buckets INT, path STRING, rows BIGINT"


def merge_latest(
    batch: DataFrame, root: str, key: str, order_col: str, bucket_rows: int = 2_000_000, task_rows: int = 500_000
) -> DataFrame:
    """Upsert ``batch`` into the table under ``root``: per key, the greatest ``order_col`` wins.

    The table lies in buckets by a hash of the key. Only buckets that the batch
    has keys of are read and written anew; a manifest then names the folder of
    every bucket, old or new, and is what readers see once it is finished. The
    table starts with buckets of about ``bucket_rows`` rows and is dealt to more
    of them when they have doubled. Several tasks write a bucket, each about
    ``task_rows`` rows, few enough to sort in memory.

    Merging a batch twice, or batches in any order, gives the same table; merge
    one at a time. Returns the merged table.
    """
    spark = batch.sparkSession
    version = latest_version_path(spark, root)
    entries = [] if version is None else spark.read.schema(MANIFEST).parquet(version).collect()
    buckets = entries[0].buckets if entries else 0
    total = sum(e.rows for e in entries) + batch.count()
    if total > 2 * bucket_rows * buckets:
        buckets = max(1, -(-total // bucket_rows))
        touched = {e.bucket for e in entries}
    else:
        touched = {r.bucket for r in batch.select(_bucket(key, buckets)).distinct().collect()}
    rows = batch
    if old := [e.path for e in entries if e.bucket in touched]:
        rows = spark.read.schema(batch.schema).parquet(*old).unionByName(batch)
    kept = [tuple(e) for e in entries if e.bucket not in touched]
    if total:
        files = f"{root.rstrip('/')}/files/{uuid.uuid4().hex}"
        parts = -(-total // (buckets * task_rows))
        # The part comes from another hash than the bucket, so that it splits each bucket evenly.
        task = (F.col("_bucket") * parts + F.pmod(F.hash(key), F.lit(parts))).cast("int")
        dealt = rows.withColumn("_bucket", _bucket(key, buckets)).withColumn("_task", task)
        dealt = dealt.repartitionById(buckets * parts, "_task")
        latest = latest_version(dealt, ["_bucket", "_task", key], order_col).drop("_task")
        latest.write.partitionBy("_bucket").parquet(files)
        counts = spark.read.parquet(files).groupBy("_bucket").count().collect()
        kept += [(r[0], buckets, f"{files}/_bucket={r[0]}", r[1]) for r in counts]
    spark.createDataFrame(kept, MANIFEST).coalesce(1).write.parquet(new_version_path(root))
    return read_merged(spark, root, batch.schema)


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")


def read_merged(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The table that :func:`merge_latest` keeps under ``root``, as of its last finished merge."""
    version = latest_version_path(spark, root)
    paths = [] if version is None else [r.path for r in spark.read.schema(MANIFEST).parquet(version).select("path").collect()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def register(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> None:
    """Expose the table at ``path`` under ``name`` in the session catalog."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` USING parquet LOCATION '{path}'")
    if partitioned:
        spark.sql(f"ALTER TABLE `{name}` RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE `{name}`")


def table_name_for(path: str, prefix: str) -> str:
    """A catalog name derived from a storage path (stable across runs on the same path)."""
    import hashlib

    return f"{prefix}_{hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:10]}"


def new_version_path(root: str) -> str:
    """A fresh folder under ``root``; names sort by creation time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/v{stamp}-{uuid.uuid4().hex[:8]}"


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    """The newest finished version folder under ``root`` (see :func:`new_version_path`)."""
    jvm = spark.sparkContext._jvm
    hroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hroot):
        return None
    names = sorted((st.getPath().getName() for st in fs.listStatus(hroot) if st.isDirectory()), reverse=True)
    for name in names:
        path = f"{root.rstrip('/')}/{name}"
        if name.startswith("v") and path_exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def publish_snapshot(
    spark: SparkSession, name: str, root: str, new_rows: DataFrame, keep: Column | None = None,
    partition_cols: Sequence[str] = (),
) -> str:
    """Publish ``new_rows`` to the catalog table ``name`` as a new snapshot folder.

    Rows of the newest snapshot folder matching ``keep`` are carried over; the
    rest are replaced by ``new_rows``. The folders decide what is current, so
    a lost catalog entry loses no rows; the table name is then pointed at the
    new folder (an external table, so dropping the old definition removes
    metadata only). Returns the new folder.
    """
    rows = new_rows
    current = read_table_at(spark, latest_version_path(spark, root), new_rows.schema)
    if keep is not None and current is not None:
        rows = current.where(keep).select(*new_rows.columns).unionByName(new_rows)
    path = new_version_path(root)
    writer = rows.write.mode("errorifexists")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.sql(f"CREATE TABLE `{name}` USING parquet LOCATION '{path}'")
    if partition_cols:
        spark.sql(f"ALTER TABLE `{name}` RECOVER PARTITIONS")
    return path


def append_new(df: DataFrame, path: str, key: str, partition_col: str) -> None:
    """Append the rows of ``df`` whose ``key`` is not yet in the table at ``path``.

    The semi-join on ``partition_col`` lets Spark read only the partitions that
    ``df`` touches, however many there are.
    """
    stored = read_table_at(df.sparkSession, path, df.schema)
    if stored is not None:
        touched = stored.join(df.select(partition_col).distinct(), partition_col, "left_semi")
        df = df.join(touched.select(key), key, "left_anti")
    df.write.mode("append").partitionBy(partition_col).parquet(path)

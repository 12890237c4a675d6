"""Stored tables on a shared file system: batch-versioned parts, snapshot appends, reports.

No table format is assumed, so updates are written as new directories:
each stream batch writes ``<base>/batch_id=<n>`` (overwritten on a replay of
the same batch, hence idempotent), and a rewritten table is a new
``<base>/version=<n>`` directory that replaces the previous one only once it
is complete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_batch(df: DataFrame, base: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one stream batch's rows as its own part; a replay overwrites the same part."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{base}/batch_id={batch_id}")


def read_batches(spark: SparkSession, base: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows of all stored batches (optionally only those before ``before``)."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
    if not path_exists(spark, base) or not any(n.startswith("batch_id=") for n in list_children(spark, base)):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(base)
    return df if before is None else df.filter(F.col("batch_id") < before)


def write_day_parts(df: DataFrame, base: str, batch_id: int, ts: str = "collection_time") -> None:
    """Write one stream batch's rows divided by the UTC day of ``ts``; a replay overwrites the same parts."""
    parts = df.withColumn("day", F.to_date(ts)).withColumn("batch_id", F.lit(batch_id).cast("long"))
    parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(base)


def stored_days(spark: SparkSession, base: str) -> list[dt.date]:
    """The days that have parts under ``base``, in order."""
    return sorted(dt.date.fromisoformat(name[4:]) for name in list_children(spark, base) if name.startswith("day=2"))


def read_day_parts(spark: SparkSession, base: str, schema: T.StructType, first: dt.date, last: dt.date, batch_id: int) -> DataFrame:
    """Rows of the days ``first`` to ``last`` from batches up to ``batch_id``, with it; no other day's folders are opened."""
    full = T.StructType([*schema.fields, T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType())])
    paths = [f"{base}/day={day}" for day in stored_days(spark, base) if first <= day <= last]
    if not paths:
        return spark.createDataFrame([], full).drop("day")
    return spark.read.schema(full).option("basePath", base).parquet(*paths).filter(F.col("batch_id") <= batch_id).drop("day")


def latest_version(spark: SparkSession, base: str) -> int | None:
    """Highest complete version number under ``base`` (a version is complete once it has _SUCCESS)."""
    versions = []
    for name in list_children(spark, base):
        if name.startswith("version=") and path_exists(spark, f"{base}/{name}/_SUCCESS"):
            versions.append(int(name.split("=", 1)[1]))
    return max(versions) if versions else None


def read_version(spark: SparkSession, base: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """The given (default: latest) complete version of a versioned table; empty if none."""
    if version is None:
        version = latest_version(spark, base)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{base}/version={version}")


def write_version(df: DataFrame, base: str, version: int) -> str:
    """Write a table version; readers keep using the previous one until it is complete."""
    path = f"{base}/version={version}"
    df.write.mode("overwrite").parquet(path)
    return path


def append_snapshots(df: DataFrame, base: str, keys: list[str], ts: str = "collection_time") -> None:
    """Append snapshots to a day-partitioned table, skipping snapshots already stored.

    A snapshot is all rows of one (keys..., ts); one already present in the
    table is not appended again, so re-running an append is a no-op.  The
    stored snapshot list is read when the job is planned, before any new file
    is written.
    """
    spark = df.sparkSession
    staged = df.withColumn("day", F.to_date(F.col(ts)))
    if path_exists(spark, base) and any(n.startswith("day=") for n in list_children(spark, base)):
        stored = spark.read.schema(staged.schema).parquet(base).select(*keys, ts).distinct()
        staged = staged.join(stored, [*keys, ts], "left_anti")
    staged.write.mode("append").partitionBy("day").parquet(base)


def replace_days(df: DataFrame, path: str, days: list) -> None:
    """Replace the given ``days`` of a table divided by day with the rows of ``df``, which has a column ``day``; other days stay.

    Every partition of ``df`` writes a file for each day in it, so a day's rows should lie together.
    """
    df.write.option("compression", "zstd").mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    filled = {row["day"] for row in df.select("day").distinct().collect()}
    there = set(list_children(df.sparkSession, path))
    for day in days:
        if day not in filled and f"day={day}" in there:
            df.limit(0).drop("day").write.mode("overwrite").parquet(f"{path}/day={day}")


#: Quotes are doubled, and spaces and line breaks kept, so that any text reads back as it was.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def write_report(df: DataFrame, path: str, fmt: str = "csv", mode: str = "overwrite") -> None:
    """Write a report as CSV with a header (overwrite or append) or as JSON documents."""
    if fmt == "csv":
        df.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        df.write.mode(mode).json(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report that ``write_report`` wrote as CSV."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)

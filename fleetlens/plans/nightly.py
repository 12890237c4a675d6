"""The nightly load: collected telemetry into stored history, one table per source, divided by day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.session import new_run_dir
from fleetlens.sources import store
from fleetlens.sources.tables import Tables

# What makes two rows of a table copies of each other.
COPY_KEYS = {
    "wait_stats": ["server_name", "collection_time", "wait_type"],
    "error_log": ["event_id"],
    "backups": ["backup_id"],
    "db_files": ["server_name", "collection_time", "database_id", "file_id"],
    "job_runs": ["run_id"],
}


# Why a row cannot be true, by table, as SQL conditions.  A null never makes a row impossible.
IMPOSSIBLE: dict[str, dict[str, str]] = {
    "wait_stats": {"negative counter": "least(waiting_tasks_count, wait_time_ms, max_wait_time_ms, signal_wait_time_ms) < 0",
                   "more signal wait than wait": "signal_wait_time_ms > wait_time_ms"},
    "error_log": {"collected before it was written": "collection_time < log_time"},
    "backups": {"finished before it started": "finished_at < started_at", "ends before its first log record": "last_lsn < first_lsn"},
    "db_files": {"negative size": "size_pages < 0", "more used than its size": "used_pages > size_pages"},
    "job_runs": {"no calendar date": "run_date is not null and "
                                     "try_make_timestamp(run_date div 10000, run_date div 100 % 100, run_date % 100, 0, 0, 0) is null",
                 "no time of day": "run_time not between 0 and 235959 or run_time div 100 % 100 > 59 or run_time % 100 > 59"},
}


FOLDERS = {"rejected": "quarantine", "stored": "stored"}
ROWS_PER_PART = 500_000  # a day with more rows is written by several tasks


def load_table(rows: DataFrame, table: str, base: str) -> DataFrame:
    """Store the rows of one table under ``base``/stored/<table>, and its impossible ones with their reason under ``base``/quarantine/<table>.

    Copies count once; should rows with one key differ after all, the first in order of
    day and the other columns stays.  Both tables are divided by UTC day of collection.  A load replaces
    the days that it holds and no others, so running it again changes nothing.

    Returns day, rows_read, copies, rejected and stored: the last two from the files
    written, the copies from the keys alone.  Should they not add up, reading the
    result fails, so no loss stays hidden.
    """
    spark, key = rows.sparkSession, COPY_KEYS[table]
    dated = rows.withColumn("day", F.to_date("collection_time"))
    keys = dated.select(*key, "day").repartition(*key).groupBy(*key, "day").agg(F.count(F.lit(1)).alias("n"))
    keys = keys.withColumn("first", F.min("day").over(Window.partitionBy(*key)))
    by_day = keys.withColumn("surplus", F.col("n") - (F.col("day") == F.col("first")).cast("long")).groupBy("day").agg(
        F.sum("n").alias("rows_read"), F.sum("surplus").alias("copies"), F.count_if(F.col("day") > F.col("first")).alias("later"))
    found = by_day.collect()  # one row a day, kept so that the result does not shuffle the keys again
    counts = spark.createDataFrame(found, by_day.schema).drop("later")
    days = [row["day"] for row in found]

    # Copies meet within their day, so one shuffle serves both to drop them and to write by day.
    full = dated.select("day", *key, F.struct(*[c for c in rows.columns if c not in key]).alias("row"))
    if any(row["later"] for row in found):  # keys seen on an earlier day too: an empty row marks the days on which they are copies
        full = full.unionByName(keys.filter("day > first").select("day", *key, F.lit(None).cast(full.schema["row"].dataType).alias("row")))
    parts = max((row["rows_read"] for row in found), default=0) // ROWS_PER_PART + 1
    single = (full.withColumn("part", F.pmod(F.xxhash64(*key), F.lit(parts))).repartition("day", "part").groupBy("day", "part", *key)
              .agg(F.min("row").alias("kept"), F.bool_or(F.col("row").isNull()).alias("copy")).filter("not copy").select("day", *key, "kept.*"))
    reason = F.coalesce(*[F.when(F.expr(impossible), why) for why, impossible in IMPOSSIBLE[table].items()])
    judged = single.select("day", *rows.columns, reason.alias("reason"))
    staged = f"{new_run_dir(spark, 'nightly-load')}/{table}"
    judged.write.partitionBy("day").option("compression", "zstd").parquet(staged)
    judged = spark.read.schema(judged.schema).parquet(staged)

    for part, kept in (("rejected", judged.filter("reason is not null")), ("stored", judged.filter("reason is null").drop("reason"))):
        path = f"{base}/{FOLDERS[part]}/{table}"
        store.replace_days(kept, path, days)
        written = spark.read.schema(kept.schema).parquet(path).filter(F.col("day").isin(days)).groupBy("day").agg(F.count(F.lit(1)).alias(part))
        counts = counts.join(written, "day", "left").fillna(0, part)
    whole = F.col("rows_read") == F.col("copies") + F.col("rejected") + F.col("stored")
    lost = F.raise_error(F.concat(F.lit(f"{table} lost or repeated rows on "), F.col("day").cast("string")))
    return counts.select("day", F.when(whole, F.col("rows_read")).otherwise(lost).alias("rows_read"), "copies", "rejected", "stored")


def nightly_load(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Load all collected telemetry into the history under ``base``; how many rows of each table and day were read, repeated, rejected and stored."""
    t = Tables(spark, root)
    base = base or new_run_dir(spark, "history")
    loaded = [load_table(getattr(t, table), table, base).select(F.lit(table).alias("table_name"), "*") for table in COPY_KEYS]
    return reduce(DataFrame.unionByName, loaded)

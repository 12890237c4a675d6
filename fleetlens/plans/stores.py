"""Jobs that write stored tables: snapshot appends, retention, plan capture and reports.

Stored tables live under the session's storage folder (``spark.checkpoint.dir``)
unless a path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import config, counters, history, workload
from fleetlens.session import new_run_dir
from fleetlens.sources import store
from fleetlens.sources.tables import Tables

WAIT_SNAPSHOT_COLUMNS = ["server_name", "collection_time", "wait_type", "start_time", "waiting_tasks_count",
                         "wait_time_ms", "signal_wait_time_ms", "max_wait_time_ms", "resource_wait_ms"]


def collect_wait_snapshots(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Append cleaned wait snapshots to a day-partitioned snapshot table and return the table."""
    table = table or new_run_dir(spark, "wait_snapshots")
    cleaned = counters.clean_wait_snapshots(Tables(spark, root).wait_stats)
    store.append_snapshots(cleaned, table, ["server_name", "wait_type"])
    return spark.read.parquet(table).select(*WAIT_SNAPSHOT_COLUMNS)


def apply_retention(spark: SparkSession, root: str, as_of=None, table: str | None = None) -> DataFrame:
    """Write the history rows inside their retention periods as a new table version; return it."""
    t = Tables(spark, root)
    table = table or new_run_dir(spark, "retained_history")
    kept = history.retained_rows(t.backups, t.job_runs, as_of)
    current = store.latest_version(spark, table)
    version = 0 if current is None else current + 1
    store.write_version(kept, table, version)
    return store.read_version(spark, table, kept.schema, version)


QS_CAPTURE_KEY = ["server_name", "database_name", "interval_start", "plan_id"]


def capture_top_plans(spark: SparkSession, root: str, table: str | None = None, as_of=None) -> DataFrame:
    """Append the latest interval's top plans to a stored table and return the table.

    One row per (server, database, interval, plan): an interval already
    stored is not appended again when the job runs twice.
    """
    t = Tables(spark, root)
    table = table or new_run_dir(spark, "top_plans")
    top = workload.capture_top_plans(t.qs_runtime, t.qs_plans, as_of)
    if store.path_exists(spark, table) and store.list_children(spark, table):
        stored = spark.read.schema(top.schema).parquet(table).select(*QS_CAPTURE_KEY)
        top = top.join(stored, QS_CAPTURE_KEY, "left_anti")
    top.write.mode("append").parquet(table)
    return spark.read.schema(top.schema).parquet(table)


def write_report(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write each server's configuration baseline as nested JSON and return its summary rows.

    The documents go to ``path``/baseline.  The summary holds the server, its
    database count and its instance settings as JSON text; it is made from the
    written documents, written as CSV to ``path``/summary and read back.
    """
    t = Tables(spark, root)
    path = path or new_run_dir(spark, "config_baseline")
    docs = config.config_baseline(t.instances, t.db_props)
    store.write_report(docs, f"{path}/baseline", fmt="json")
    back = spark.read.schema(docs.schema).json(f"{path}/baseline")
    summary = back.select("server_name", "database_count", F.to_json("settings", {"ignoreNullFields": "false"}).alias("settings"))
    store.write_report(summary, f"{path}/summary", fmt="csv")
    return store.read_report(spark, f"{path}/summary", summary.schema)

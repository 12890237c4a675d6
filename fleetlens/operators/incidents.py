"""Incidents: events of different sources on one server that fall close together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.common import packed_datetime
from fleetlens.operators.logs import dedupe_events
from fleetlens.operators.sessions import dedupe_requests

SOURCES = ("log_errors", "failed_jobs", "blocked_requests")
SEVERE = r"(?i)Severity: (1[7-9]|2[0-5])(?![0-9])"


def incident_events(error_log: DataFrame, job_runs: DataFrame, requests: DataFrame) -> DataFrame:
    """Severe log errors, failed jobs and blocked requests as (server_name, time, source)."""
    errors = dedupe_events(error_log.filter(F.col("text").rlike(SEVERE)))
    failed = job_runs.filter("step_id = 0 and run_status = 0 and run_time % 100 < 60").dropDuplicates(["run_id"])
    blocked = dedupe_requests(requests.filter("blocking_session_id <> 0"))
    times = (errors, F.col("log_time")), (failed, packed_datetime(F.col("run_date"), F.col("run_time"))), (blocked, F.col("collection_time"))
    one, two, three = (rows.select("server_name", time.alias("time"), F.lit(source).alias("source")) for (rows, time), source in zip(times, SOURCES))
    return one.union(two).union(three).filter("time is not null")


def incident_windows(events: DataFrame, minutes: int = 30) -> DataFrame:
    """Incidents of every server: runs of events that each follow the one before within ``minutes``, whatever their source.

    Events are first counted by time, so many at one moment are one row when the
    gaps between them are looked for.
    """
    moments = events.groupBy("server_name", "time").agg(*[F.count_if(F.col("source") == s).alias(s) for s in SOURCES])
    order = Window.partitionBy("server_name").orderBy("time")
    gap = F.unix_micros("time") - F.unix_micros(F.lag("time").over(order)) > minutes * 60_000_000
    numbered = moments.withColumn("gap", F.coalesce(gap, F.lit(True)).cast("int")).withColumn("incident", F.sum("gap").over(order))
    found = numbered.groupBy("server_name", "incident").agg(
        F.min("time").alias("started_at"), F.max("time").alias("ended_at"), *[F.sum(s).alias(s) for s in SOURCES])
    kinds = sum(((F.col(s) > 0).cast("int") for s in SOURCES[1:]), (F.col(SOURCES[0]) > 0).cast("int"))
    return found.select("server_name", "started_at", "ended_at", *SOURCES, kinds.alias("sources"))

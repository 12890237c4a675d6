"""Agent job history: duration trends, failures, last outcome and maintenance coverage.

Run history packs start dates and times as ``yyyymmdd`` and ``hhmmss``
integers and durations as ``hhmmss``; they are decoded with column
arithmetic so the work stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.common import boundaries_crossed, dec_round, first_match, packed_datetime, packed_seconds, ts_lit

OUTCOMES = {0: "FAILED", 1: "SUCCEEDED", 2: "RETRY", 3: "CANCELLED", 4: "RUNNING"}

# Maintenance jobs every server is expected to run, by exact job name.
EXPECTED_MAINTENANCE_JOBS = (
    "DBA - Backup - FULL",
    "DBA - Backup - LOG",
    "DBA - Backup - Cleanup",
    "DBA - Index Maintenance",
    "DBA - Statistics Update",
    "DBA - Integrity Check",
    "DBA - History Cleanup",
    "DBA - Cycle Error Log",
)


def decoded_runs(job_runs: DataFrame) -> DataFrame:
    """Run history with ``started_at`` and ``duration_s`` decoded."""
    return (job_runs
            .withColumn("started_at", packed_datetime(F.col("run_date"), F.col("run_time")))
            .withColumn("duration_s", packed_seconds(F.col("run_duration"))))


def job_duration_trends(jobs: DataFrame, job_runs: DataFrame, as_of=None, days: int = 30,
                        min_runs: int = 2) -> DataFrame:
    """Last successful whole-job run of each job against its mean over the period.

    SPIKE: over twice the mean and over 30 s longer.  GROWING: over 1.25 times
    the mean and over 10 s longer.  The mean includes the last run.
    """
    start = ts_lit(as_of) - F.expr(f"INTERVAL {days} DAYS")
    runs = (decoded_runs(job_runs)
            .filter((F.col("step_id") == 0) & (F.col("run_status") == 1) & (F.col("started_at") >= start)))
    per_job = (runs.groupBy("server_name", "job_id")
               .agg(F.count("*").alias("runs"),
                    F.max_by(F.struct("started_at", "duration_s"), F.struct("started_at", "run_id")).alias("last"),
                    F.avg("duration_s").alias("mean_s"))
               .filter(F.col("runs") >= min_runs))
    last_s, mean = F.col("last.duration_s"), F.col("mean_s")
    status = first_match(((last_s > 2 * mean) & (last_s - mean > 30), "SPIKE"),
                         ((last_s > 1.25 * mean) & (last_s - mean > 10), "GROWING"))
    names = jobs.select("job_id", "name").dropDuplicates(["job_id"])
    return (per_job.join(names, "job_id", "left")
            .select("server_name", "job_id", "name", "runs",
                    F.col("last.started_at").alias("last_start"), last_s.alias("last_s"),
                    dec_round(mean, 1).alias("avg_s"), status.alias("status")))


def job_failures(jobs: DataFrame, job_runs: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Failed steps and job outcomes that started within the period."""
    start = ts_lit(as_of) - F.expr(f"INTERVAL {days} DAYS")
    names = jobs.select("job_id", "name").dropDuplicates(["job_id"])
    return (decoded_runs(job_runs)
            .filter((F.col("run_status") == 0) & (F.col("started_at") >= start))
            .join(names, "job_id", "left")
            .select("run_id", "server_name", "job_id", "name", "step_id", "step_name",
                    "started_at", "duration_s", "message"))


def job_status(jobs: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Per job: owner, enabled flag and the outcome of its latest whole-job run."""
    last = (decoded_runs(job_runs).filter(F.col("step_id") == 0)
            .groupBy("job_id")
            .agg(F.max_by(F.struct("started_at", "run_status"), F.struct("started_at", "run_id"))
                 .alias("last")))
    outcome = F.col("last.run_status")
    label = F.when(F.col("last").isNull(), "NEVER_RUN")
    for code, name in OUTCOMES.items():
        label = label.when(outcome == code, name)
    return (jobs.join(last, "job_id", "left")
            .select("job_id", "server_name", "name", "owner_sid", "enabled",
                    F.col("last.started_at").alias("last_start"), label.alias("last_outcome")))


def job_coverage(instances: DataFrame, jobs: DataFrame, job_runs: DataFrame,
                 expected: tuple[str, ...] = EXPECTED_MAINTENANCE_JOBS) -> DataFrame:
    """Per server, expected maintenance jobs that are not deployed, not enabled, or failed when they last ran.

    A server can have several jobs of one name: it is covered if one of them is
    enabled, and failing if the last run of an enabled one failed.
    """
    servers = instances.select("server_name").distinct()
    failed = F.col("enabled") & F.coalesce(F.col("last_outcome") == "FAILED", F.lit(False))
    status = job_status(jobs, job_runs).groupBy("server_name", F.col("name").alias("job_name")).agg(
        F.bool_or("enabled").alias("enabled"), F.bool_or(failed).alias("failed"))
    grid = servers.select("server_name", F.explode(F.array(*[F.lit(n) for n in expected])).alias("job_name"))
    state = first_match((F.col("enabled").isNull(), "NOT_DEPLOYED"), (~F.col("enabled"), "DISABLED"), (F.col("failed"), "FAILED"))
    return grid.join(status, ["server_name", "job_name"], "left").withColumn("status", state).filter(
        "status <> 'OK'").select("server_name", "job_name", "status")


def alert_coverage(instances: DataFrame, alerts: DataFrame, first: int = 17, last: int = 25, critical: int = 19) -> DataFrame:
    """Severities that no enabled alert of a server covers, alerts that are off, and alerts that reach nobody."""
    alerts = alerts.dropDuplicates(["server_name", "alert_name"])
    needed = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("severity")
    missing = instances.select("server_name").distinct().select("server_name", needed).join(
        alerts.filter("enabled").select("server_name", "severity").distinct(), ["server_name", "severity"], "left_anti")
    rows = missing.select("server_name", F.lit("NO_ALERT").alias("finding"), "severity", F.lit(None).cast("string").alias("alert_name"),
                          F.when(F.col("severity") >= critical, "CRITICAL").otherwise("WARN").alias("status"))
    disabled = alerts.filter(~F.col("enabled")).select("server_name", F.lit("DISABLED"), "severity", "alert_name", F.lit("INFO"))
    unheard = alerts.filter(F.col("enabled") & (F.size("recipients") == 0)).select(
        "server_name", F.lit("NO_RECIPIENT"), "severity", "alert_name", F.lit("WARN"))
    return rows.union(disabled).union(unheard)


def mail_backlog(mail_items: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    """Mail that failed or still waits, and all mail of the last day, with its time in the queue and latest error."""
    now = ts_lit(as_of)
    kept = F.col("status").isin("failed", "retrying", "unsent") | (F.col("requested_at") >= now - F.expr(f"INTERVAL {hours} HOURS"))
    return mail_items.filter(kept).dropDuplicates(["mail_id"]).select(
        "mail_id", "server_name", "status", "requested_at",
        boundaries_crossed(F.col("requested_at"), F.coalesce("sent_at", now), "minute").alias("queue_minutes"),
        F.try_element_at("errors", F.lit(-1)).alias("latest_error"))

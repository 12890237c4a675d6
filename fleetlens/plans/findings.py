"""Findings and roll-ups over an exported telemetry folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import (backups, capacity, config, counters, findings, incidents, jobs, logs,
                                 security, sessions)
from fleetlens.functions.common import latest_rows
from fleetlens.sources.tables import Tables


def collector_alerts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Collector alert rules over waits, blocking and file limits."""
    t = Tables(spark, root)
    return findings.collector_alerts(t.wait_stats, t.requests, t.db_files, as_of)


def fleet_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Alert counts per server, worst first."""
    return findings.fleet_summary(collector_alerts(spark, root, as_of))


def server_vitals(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Worst backup and check ages and blocking per server."""
    t = Tables(spark, root)
    return findings.server_vitals(t.db_props, t.backups, t.requests, as_of)


def health_reports(spark: SparkSession, root: str, as_of=None) -> dict[str, DataFrame]:
    """Every report the health rules read, built from one telemetry folder.

    The rules read only the latest snapshot of the wait profile (per
    server), of database space (per database) and of active sessions (per
    server), so those reports are built from that snapshot alone rather than
    from the whole history.  Each latest snapshot is chosen among the rows
    the report keeps (non-idle waits with tasks, user sessions), so it is the
    one the report's own latest row would come from.
    """
    t = Tables(spark, root)
    kept_waits = t.wait_stats.filter(counters.not_idle() & (F.col("waiting_tasks_count") != 0))
    current_sessions = latest_rows(t.sessions.filter(F.col("is_user")))
    snapshot = ["server_name", "collection_time"]
    current_requests = t.requests.join(current_sessions.select(*snapshot).distinct(), snapshot, "left_semi")
    return {
        "database_inventory": config.database_inventory(t.db_props, t.db_files, t.backups, t.instances, as_of),
        "backup_coverage": backups.backup_coverage(t.db_props, t.backups, as_of),
        "database_space": capacity.database_space(latest_rows(t.db_files, ["server_name", "database_id"])),
        "file_headroom": capacity.file_headroom(t.db_files),
        "job_failures": jobs.job_failures(t.jobs, t.job_runs, as_of),
        "active_sessions": sessions.active_sessions(current_sessions, current_requests),
        "blocking_participants": sessions.blocking_participants(current_requests, current_sessions),
        "recent_log": logs.clean_log(t.error_log, as_of, preset="recent", n=2**31 - 1),
        "integrity_status": backups.integrity_status(t.db_props, t.backups, as_of),
        "wait_profile": counters.wait_profile(latest_rows(kept_waits)),
        "instance_profile": config.instance_profile(t.instances, as_of),
        "temp_balance": capacity.temp_balance(t.db_files, t.instances),
        "job_status": jobs.job_status(t.jobs, t.job_runs),
        "failed_logins": logs.failed_logins(t.error_log),
    }


def health_findings(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """All health findings of the fleet, one per rule, server and object."""
    return findings.health_findings(health_reports(spark, root, as_of))


def security_findings(spark: SparkSession, root: str) -> DataFrame:
    """Security findings from failed logins, logins, settings and sessions."""
    t = Tables(spark, root)
    return findings.security_findings({
        "failed_logins": logs.failed_logins(t.error_log),
        "instances": t.instances,
        "ntlm_sessions": findings.ntlm_sessions(t.sessions),
        "login_audit": security.login_audit(t.logins),
        "surface_area": config.surface_area(t.instances, t.sessions, t.configs, t.ddl_triggers),
    })


def incident_windows(spark: SparkSession, root: str) -> DataFrame:
    """Severe log errors, failed jobs and blocked requests that fall close together, as incidents."""
    t = Tables(spark, root)
    return incidents.incident_windows(incidents.incident_events(t.error_log, t.job_runs, t.requests))

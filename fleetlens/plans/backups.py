"""Backup and agent-job reports over an exported telemetry folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import backups, jobs
from fleetlens.sources.tables import Tables


def backup_coverage(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Latest backups and coverage status of every user database."""
    t = Tables(spark, root)
    return backups.backup_coverage(t.db_props, t.backups, as_of)


def backup_chain(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Log-chain gaps and damage after each database's latest full backup."""
    t = Tables(spark, root)
    return backups.backup_chain(t.db_props, t.backups, as_of)


def backup_size_trend(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Monthly backup sizes per database and type."""
    return backups.backup_size_trend(Tables(spark, root).backups, as_of)


def backup_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Largest backup size, duration and rate per database."""
    return backups.backup_throughput(Tables(spark, root).backups)


def backup_history(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Backups of the last two months."""
    return backups.backup_history(Tables(spark, root).backups, as_of)


def backup_encryption(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Encryption at rest against encryption of recent full backups."""
    t = Tables(spark, root)
    return backups.backup_encryption(t.db_props, t.backups, as_of)


def integrity_status(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Last consistency check and backups of every database."""
    t = Tables(spark, root)
    return backups.integrity_status(t.db_props, t.backups, as_of)


def top_with_others(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """Each server's largest backup databases, the rest folded into one row."""
    return backups.top_backup_databases(Tables(spark, root).backups, n)


def job_duration_trends(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Jobs whose last successful run was much longer than their mean."""
    t = Tables(spark, root)
    return jobs.job_duration_trends(t.jobs, t.job_runs, as_of)


def job_failures(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Failed job steps and outcomes of the last week."""
    t = Tables(spark, root)
    return jobs.job_failures(t.jobs, t.job_runs, as_of)


def job_status(spark: SparkSession, root: str) -> DataFrame:
    """Last outcome of every job."""
    t = Tables(spark, root)
    return jobs.job_status(t.jobs, t.job_runs)


#: The maintenance jobs that every server of the fleet should run.
MAINTENANCE_JOBS = (
    "Maint - Diff Backup",
    "Maint - Full Backup - User DBs",
    "Maint - History Cleanup",
    "Maint - Index Optimize",
    "Maint - Integrity Check",
    "Maint - Log Backup - User DBs",
    "Maint - Output File Cleanup",
    "Maint - Statistics Update",
)


def job_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Expected maintenance jobs missing, disabled or failing on each server."""
    t = Tables(spark, root)
    return jobs.job_coverage(t.instances, t.jobs, t.job_runs, MAINTENANCE_JOBS)


def alert_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Severities without an alert, and alerts that are off or reach nobody."""
    t = Tables(spark, root)
    return jobs.alert_coverage(t.instances, t.alerts)


def mail_backlog(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Mail that failed or waits, and all mail of the last day."""
    return jobs.mail_backlog(Tables(spark, root).mail_items, as_of)


def last_restores(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The latest restore of every database and the age of its backup."""
    t = Tables(spark, root)
    return backups.last_restores(t.restores, t.backups, as_of)


def restore_sequence(spark: SparkSession, root: str, target: str = "2024-03-20 18:00:00") -> DataFrame:
    """Backups to restore, in order, to bring every database as close to a time as possible."""
    return backups.restore_sequence(Tables(spark, root).backups, target)

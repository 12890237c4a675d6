"""Event reports over an exported telemetry folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import events
from fleetlens.sources.tables import Tables


def database_changes(spark: SparkSession, root: str) -> DataFrame:
    """Database create, drop and property-change events between daily property snapshots."""
    return events.database_changes(Tables(spark, root).db_props)


def login_sessions(spark: SparkSession, root: str) -> DataFrame:
    """User logins grouped by database, login, host and application, from the session snapshots."""
    return events.event_activity(events.login_events(Tables(spark, root).sessions))


def schema_changes(spark: SparkSession, root: str) -> DataFrame:
    """Objects created, dropped and altered, by whom and with which statement."""
    return events.schema_changes(Tables(spark, root).trace_events)


def growth_events(spark: SparkSession, root: str) -> DataFrame:
    """Files that grew by themselves, with size, duration and time of the week."""
    return events.growth_events(Tables(spark, root).trace_events)


def trace_activity(spark: SparkSession, root: str) -> DataFrame:
    """Extended events by event, database, user, host and application."""
    return events.trace_activity(Tables(spark, root).xml_events)


def deadlock_events(spark: SparkSession, root: str) -> DataFrame:
    """Deadlock reports with their first victim, latest first on each server."""
    return events.deadlock_events(Tables(spark, root).xml_events)


def recent_host_events(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Latest errors and warnings of every operating system log."""
    return events.recent_host_events(Tables(spark, root).host_events, as_of)


def trace_session_audit(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Which trace sessions run, since when, and which ones add load."""
    return events.trace_session_audit(Tables(spark, root).trace_sessions, as_of)

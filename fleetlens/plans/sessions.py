"""Session, request and blocking reports over an exported telemetry folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import sessions as ops
from fleetlens.sources.tables import Tables


def active_requests(spark: SparkSession, root: str) -> DataFrame:
    """User requests per snapshot, blockers first."""
    t = Tables(spark, root)
    return ops.active_requests(t.requests, t.sessions)


def active_sessions(spark: SparkSession, root: str) -> DataFrame:
    """All user sessions per snapshot with their request's wait and elapsed time."""
    t = Tables(spark, root)
    return ops.active_sessions(t.sessions, t.requests)


def connections_by_database(spark: SparkSession, root: str) -> DataFrame:
    """Session counts per snapshot and database."""
    t = Tables(spark, root)
    return ops.connections_by_database(t.sessions, t.requests)


def blocking_summary(spark: SparkSession, root: str) -> DataFrame:
    """Waiters and wait time per direct blocker."""
    t = Tables(spark, root)
    return ops.blocking_summary(t.requests, t.sessions)


def blocking_chains(spark: SparkSession, root: str) -> DataFrame:
    """Blocking trees from their root sessions."""
    t = Tables(spark, root)
    return ops.blocking_chains(t.requests, t.sessions)


def blocking_participants(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that block or are blocked."""
    t = Tables(spark, root)
    return ops.blocking_participants(t.requests, t.sessions)


def operation_progress(spark: SparkSession, root: str) -> DataFrame:
    """Progress of running backups, restores and shrinks."""
    return ops.operation_progress(Tables(spark, root).requests)


def approx_distinct_clients(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct clients and logins per server and day."""
    return ops.approx_distinct_clients(Tables(spark, root).sessions)


def login_activity(spark: SparkSession, root: str) -> DataFrame:
    """Session counts and latest client of every login."""
    return ops.login_activity(Tables(spark, root).sessions)


def open_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Open user transactions per snapshot, oldest first."""
    t = Tables(spark, root)
    return ops.open_transactions(t.transactions, t.sessions, t.requests)


def session_transactions(spark: SparkSession, root: str) -> DataFrame:
    """User sessions holding open transactions per snapshot, oldest first, with lower-bound ages."""
    t = Tables(spark, root)
    return ops.open_transactions_from_snapshots(t.sessions, t.requests)


def blocking_rings(spark: SparkSession, root: str) -> DataFrame:
    """Deadlocks caught in progress: sessions that wait for each other in a ring, in each request snapshot."""
    t = Tables(spark, root)
    return ops.blocking_cycles(t.requests, t.sessions)


def deadlock_trend(spark: SparkSession, root: str) -> DataFrame:
    """Blocking rings per server and hour of day, to show when deadlocks tend to happen."""
    t = Tables(spark, root)
    return ops.ring_trend(ops.blocking_cycles(t.requests, t.sessions))


def open_transaction_offenders(spark: SparkSession, root: str) -> DataFrame:
    """Logins that hold transactions open longest, from the session snapshots."""
    t = Tables(spark, root)
    return ops.transaction_offenders(ops.open_transactions_from_snapshots(t.sessions, t.requests))


def temp_consumers(spark: SparkSession, root: str) -> DataFrame:
    """User sessions by the temp space that they allocated."""
    t = Tables(spark, root)
    return ops.temp_consumers(t.temp_space, t.sessions, t.requests)

"""Security reports over an exported telemetry folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import security
from fleetlens.sources.tables import Tables


def login_audit(spark: SparkSession, root: str) -> DataFrame:
    """Logins with their password and migration risks."""
    return security.login_audit(Tables(spark, root).logins)


def session_logins(spark: SparkSession, root: str) -> DataFrame:
    """Logins seen on user sessions, with the risks that sessions show."""
    return security.login_audit(security.logins_from_sessions(Tables(spark, root).sessions))


def orphaned_users(spark: SparkSession, root: str) -> DataFrame:
    """Database users without a login."""
    t = Tables(spark, root)
    return security.orphaned_users(t.db_users, t.logins)


def linked_server_risk(spark: SparkSession, root: str) -> DataFrame:
    """How logins reach linked servers, by risk."""
    return security.linked_server_risk(Tables(spark, root).linked_logins)


def key_expiry(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Certificates by days to their expiry."""
    return security.key_expiry(Tables(spark, root).certificates, as_of)


def role_membership(spark: SparkSession, root: str) -> DataFrame:
    """Direct members of server and database roles."""
    return security.role_membership(Tables(spark, root).role_members)


def explicit_permissions(spark: SparkSession, root: str) -> DataFrame:
    """Permissions given or denied to single principals."""
    return security.explicit_permissions(Tables(spark, root).permissions)


def audit_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Action groups that a server does not audit, and audits that are off."""
    t = Tables(spark, root)
    return security.audit_gaps(t.instances, t.audits)

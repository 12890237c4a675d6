"""Security audit of logins, database users, roles, permissions, linked servers, certificates and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.common import boundaries_crossed, first_match, ts_lit


def login_audit(logins: DataFrame) -> DataFrame:
    """Non-system logins with password risks and the risk of losing them in a migration.

    Password risk: the built-in administrator enabled, no password policy, or no
    expiration.  Migration risk: HIGH for that administrator, MEDIUM for an enabled SQL
    login, whose password has to move along, LOW for a disabled one or a domain login.
    """
    name, sql_login = F.col("login_name"), F.col("login_type") == "SQL_LOGIN"
    users = logins.dropDuplicates(["server_name", "login_name"]).filter(
        ~(name.startswith("##") | name.startswith("NT SERVICE\\") | name.startswith("NT AUTHORITY\\")))
    password_risk = first_match(((name == "sa") & ~F.col("is_disabled"), "SA_ENABLED"), (sql_login & ~F.col("is_policy_checked"), "PASSWORD_POLICY_OFF"),
                                (sql_login & ~F.col("is_expiration_checked"), "EXPIRATION_OFF"), default=None)
    migration_risk = first_match((name == "sa", "HIGH"), (sql_login & ~F.col("is_disabled"), "MEDIUM"),
                                 (sql_login | (F.col("login_type") == "WINDOWS_LOGIN"), "LOW"), default="INFO")
    return users.select("server_name", "login_name", "login_type", "is_disabled", password_risk.alias("password_risk"), migration_risk.alias("migration_risk"))


def logins_from_sessions(sessions: DataFrame) -> DataFrame:
    """The ``logins`` rows that session snapshots reveal: every login seen on a user session.

    A login that authenticated with SQL is a SQL_LOGIN, one that used NTLM or
    Kerberos a WINDOWS_LOGIN.  It was enabled when it connected; its policy
    and expiration flags are not in the snapshots and stay null, so no
    password rule fires on them.  Each login gives one row per server,
    reduced map-side before the shuffle.
    """
    users = sessions.filter(F.col("is_user") & F.col("login_name").isNotNull())
    agg = users.groupBy("server_name", "login_name").agg(
        F.max(F.col("auth_scheme") == "SQL").alias("sql_auth"),
        F.max(F.col("auth_scheme").isin("NTLM", "KERBEROS")).alias("domain_auth"),
        F.max("collection_time").alias("collection_time"))
    kind = (F.when(F.col("sql_auth"), "SQL_LOGIN").when(F.col("domain_auth"), "WINDOWS_LOGIN")
            .otherwise("UNKNOWN"))
    unknown = F.lit(None).cast("boolean")
    return agg.select("server_name", "collection_time", "login_name", kind.alias("login_type"), F.lit(False).alias("is_disabled"),
                      unknown.alias("is_policy_checked"), unknown.alias("is_expiration_checked"))


DATABASE_BUILT_INS = ("dbo", "guest", "INFORMATION_SCHEMA", "sys")


def orphaned_users(db_users: DataFrame, logins: DataFrame) -> DataFrame:
    """Database users whose security id no login of their server has, and whether a login of the same name could take them over."""
    users = db_users.dropDuplicates(["server_name", "database_name", "user_name"]).filter(
        F.col("user_type").isin("SQL_USER", "WINDOWS_USER") & F.col("sid").isNotNull() & ~F.col("user_name").isin(*DATABASE_BUILT_INS))
    known = logins.select("server_name", F.lower("sid").alias("known_sid")).distinct()
    names = logins.select("server_name", F.col("login_name").alias("user_name"), F.lit(True).alias("named")).distinct()
    orphans = users.withColumn("known_sid", F.lower("sid")).join(known, ["server_name", "known_sid"], "left_anti")
    return orphans.join(names, ["server_name", "user_name"], "left").select(
        "server_name", "database_name", "user_name", "user_type", F.coalesce("named", F.lit(False)).alias("can_relink"))


def linked_server_risk(linked_logins: DataFrame) -> DataFrame:
    """How each login reaches each linked server: HIGH with stored credentials, MEDIUM as the caller, LOW not at all."""
    risk = first_match((F.col("remote_login").isNotNull(), "HIGH"), (F.col("uses_self"), "MEDIUM"), (~F.col("uses_self"), "LOW"), default="UNKNOWN")
    return linked_logins.dropDuplicates(["server_name", "linked_server", "local_login"]).select(
        "server_name", "linked_server", F.coalesce("local_login", F.lit("(any login)")).alias("local_login"), "remote_login", risk.alias("risk"))


def key_expiry(certificates: DataFrame, as_of=None, critical_days: int = 30, warning_days: int = 90) -> DataFrame:
    """When certificates and keys expire, which databases they protect, and whether the key was backed up."""
    now = ts_lit(as_of)
    days = F.col("days_left")
    status = first_match((F.col("expires_at") < now, "EXPIRED"), (days <= critical_days, "CRITICAL"), (days <= warning_days, "WARNING"))
    rows = certificates.dropDuplicates(["server_name", "database_name", "certificate_name"]).filter(~F.col("certificate_name").startswith("##"))
    return rows.withColumn("days_left", boundaries_crossed(now, F.col("expires_at"), "day").cast("int")).select(
        "server_name", "database_name", "certificate_name", "expires_at", "days_left", status.alias("status"),
        F.array_sort(F.array_compact(F.array_distinct(F.coalesce("protects", F.array())))).alias("protects"),
        F.col("key_backup_at").isNotNull().alias("key_backed_up"))


def role_membership(role_members: DataFrame, role: str | None = None) -> DataFrame:
    """Direct members of server roles (without database) and database roles; only of ``role`` if given.

    Built-in principals are left out, and a role that is a member is not expanded.
    """
    built_in = F.when(F.col("database_name").isNull(), F.col("member_name").startswith("##")).otherwise(
        F.col("member_name").isin(*DATABASE_BUILT_INS))
    rows = role_members.filter(~built_in if role is None else ~built_in & (F.col("role_name") == role))
    return rows.select("server_name", "database_name", "role_name", "member_name", "member_type").dropDuplicates()


def explicit_permissions(permissions: DataFrame) -> DataFrame:
    """Permissions given or denied to single principals.

    Inside databases, those of roles and built-in users are left out; at server
    scope, plain grants and those of built-in accounts.
    """
    grantee = F.col("grantee_name")
    in_database = (F.col("class").isin("DATABASE", "SCHEMA", "OBJECT_OR_COLUMN") & ~F.col("grantee_type").eqNullSafe("DATABASE_ROLE")
                   & ~grantee.isin("public", *DATABASE_BUILT_INS))
    on_server = (F.col("state") != "GRANT") & ~(grantee.startswith("##") | grantee.startswith("NT AUTHORITY") | grantee.startswith("NT SERVICE"))
    rows = permissions.filter(F.when(F.col("database_name").isNotNull(), in_database).otherwise(on_server))
    return rows.select("server_name", "database_name", "grantee_name", "grantee_type", "state", "permission_name", "class",
                       "schema_name", "object_name", "column_name").dropDuplicates()


# Action groups that every server has to audit, with the severity of a gap.
REQUIRED_AUDIT_GROUPS = {
    "FAILED_LOGIN_GROUP": "CRITICAL",
    "SERVER_ROLE_MEMBER_CHANGE_GROUP": "CRITICAL",
    "DATABASE_ROLE_MEMBER_CHANGE_GROUP": "HIGH",
    "SCHEMA_OBJECT_PERMISSION_CHANGE_GROUP": "HIGH",
    "SUCCESSFUL_LOGIN_GROUP": "MEDIUM",
    "SERVER_OBJECT_CHANGE_GROUP": "MEDIUM",
}


def audit_gaps(instances: DataFrame, audits: DataFrame, required: dict[str, str] | None = None) -> DataFrame:
    """Action groups that a server should audit and does not, and audits or specifications that are off.

    A group is covered if any enabled specification of the server names it, whether
    or not its audit runs.  Every server is held against every required group: what
    the union of its enabled specifications leaves over is a gap, so a server
    without any audit lacks them all.
    """
    servers = instances.select("server_name").distinct()
    needed = F.explode(F.array(*[F.struct(F.lit(group).alias("subject"), F.lit(severity).alias("severity"))
                                 for group, severity in (required or REQUIRED_AUDIT_GROUPS).items()])).alias("group")
    audits = audits.dropDuplicates(["server_name", "audit_name"])
    covered = audits.filter("specification_enabled").select("server_name", F.explode("action_groups").alias("subject")).distinct()
    missing = servers.select("server_name", needed).select("server_name", F.lit("MISSING_GROUP").alias("finding"), "group.*").join(
        covered, ["server_name", "subject"], "left_anti").select("server_name", "finding", "subject", "severity")
    stopped = audits.filter(~F.col("is_started")).select("server_name", F.lit("STOPPED_AUDIT"), "audit_name", F.lit("WARN"))
    disabled = audits.filter(~F.col("specification_enabled")).select("server_name", F.lit("DISABLED_SPECIFICATION"), "specification_name", F.lit("WARN"))
    unaudited = servers.join(audits, "server_name", "left_anti").select(
        "server_name", F.lit("NO_AUDIT"), F.lit(None).cast("string"), F.lit("CRITICAL"))
    return missing.union(stopped).union(disabled).union(unaudited)

"""Severity-ranked findings: collector alerts, health-check rules, fleet roll-ups and vitals.

Every finding has the same shape: server, severity, category, subject and
detail.  Rules are column expressions over other reports; each report emits
``inline(array(struct...))`` of the rules that fire, and the findings of all
reports are unioned, so the whole health check is one Spark plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.common import boundaries_crossed, latest_day_rows, latest_rows, ts_lit
from fleetlens.operators.backups import latest_databases
from fleetlens.operators.counters import wait_delta

SEVERITY_RANK = {"CRITICAL": 1, "WARNING": 2, "INFO": 3}

# Wait families the collector alert watches, with WARNING / CRITICAL limits on their share (%).
ALERT_WAIT_FAMILIES = (
    ("PAGEIOLATCH_", 20.0, 40.0),
    ("RESOURCE_SEMAPHORE", 10.0, 20.0),
    ("LCK_M_", 15.0, 30.0),
)


def severity_rank(col: Column) -> Column:
    expr = None
    for name, rank in SEVERITY_RANK.items():
        expr = F.when(col == name, rank) if expr is None else expr.when(col == name, rank)
    return expr.otherwise(9)


def file_limit_alerts(db_files: DataFrame, near_mb: int = 1024, keep: Sequence[str] = ()) -> DataFrame:
    """Files that are full or have less than ``near_mb`` left to their size limit, with the columns ``keep`` of the snapshot."""
    files = (db_files.dropDuplicates(["server_name", "collection_time", "database_id", "file_id"])
             .filter(F.col("max_pages") > 0))
    left_mb = (F.col("max_pages") - F.col("size_pages")) * 8.0 / 1024.0
    severity = F.when(F.col("size_pages") >= F.col("max_pages"), "CRITICAL").when(left_mb < near_mb, "WARNING")
    return (files.withColumn("severity", severity).filter(F.col("severity").isNotNull())
            .select("server_name", *keep, F.lit("file_limit").alias("rule"),
                    F.concat_ws("/", F.col("database_name"), F.col("file_id").cast("string")).alias("subject"),
                    "severity", left_mb.alias("value")))


def collector_alerts(wait_stats: DataFrame, requests: DataFrame, db_files: DataFrame, as_of=None,
                     blocking_hours: int = 2, blocking_critical_ms: int = 60_000,
                     file_near_mb: int = 1024) -> DataFrame:
    """Collector alert rules at WARNING or CRITICAL (plus an INFO row for a restart).

    Wait-share rules sum the latest interval's share of each wait family;
    blocking looks back ``blocking_hours``; file rules use each server's
    latest file snapshot.
    """
    now = ts_lit(as_of)
    deltas = wait_delta(wait_stats, n=None)
    family = None
    for prefix, _, _ in ALERT_WAIT_FAMILIES:
        cond = F.col("wait_type").startswith(prefix)
        family = F.when(cond, prefix) if family is None else family.when(cond, prefix)
    shares = (deltas.filter(F.col("status") == "OK").withColumn("family", family)
              .filter(F.col("family").isNotNull())
              .groupBy("server_name", "family").agg(F.sum("share_pct").cast("double").alias("value")))
    sev = None
    for prefix, warn, crit in ALERT_WAIT_FAMILIES:
        fam = F.col("family") == prefix
        c = F.when(fam & (F.col("value") > crit), "CRITICAL").when(fam & (F.col("value") > warn), "WARNING")
        sev = c if sev is None else F.coalesce(sev, c)
    wait_rows = (shares.withColumn("severity", sev).filter(F.col("severity").isNotNull())
                 .select("server_name", F.lit("wait_share").alias("rule"), F.col("family").alias("subject"),
                         "severity", "value"))
    restart_rows = (deltas.filter(F.col("status") == "RESTART")
                    .select("server_name", F.lit("restart").alias("rule"), F.lit("restart").alias("subject"),
                            F.lit("INFO").alias("severity"), F.lit(None).cast("double").alias("value")))
    blocked = (requests.filter((F.col("blocking_session_id") != 0)
                               & (F.col("collection_time") > now - F.expr(f"INTERVAL {blocking_hours} HOURS")))
               .groupBy("server_name").agg(F.max("wait_ms").alias("max_wait_ms")))
    blocking_rows = blocked.select(
        "server_name", F.lit("blocking").alias("rule"), F.lit("blocking").alias("subject"),
        F.when(F.col("max_wait_ms") > blocking_critical_ms, "CRITICAL").otherwise("WARNING").alias("severity"),
        F.col("max_wait_ms").cast("double").alias("value"))
    file_rows = file_limit_alerts(latest_day_rows(db_files), file_near_mb)
    return wait_rows.unionByName(restart_rows).unionByName(blocking_rows).unionByName(file_rows)


def fleet_summary(alerts: DataFrame) -> DataFrame:
    """Per server with alerts: CRITICAL, WARNING and INFO counts and total, worst first.

    The input is already one small row set per server; the fleet-wide rank
    orders one row per server.
    """
    agg = alerts.groupBy("server_name").agg(
        F.count_if(F.col("severity") == "CRITICAL").alias("critical"),
        F.count_if(F.col("severity") == "WARNING").alias("warning"),
        F.count_if(F.col("severity") == "INFO").alias("info"),
        F.count("*").alias("total"))
    w = Window.orderBy(F.col("critical").desc(), F.col("warning").desc(), F.col("info").desc(),
                       F.col("server_name"))
    return agg.withColumn("worst_rank", F.row_number().over(w).cast("int"))


def server_vitals(db_props: DataFrame, backups: DataFrame, requests: DataFrame, as_of=None) -> DataFrame:
    """Per server: worst full-backup age, worst consistency-check age and any blocked session, graded."""
    now = ts_lit(as_of)
    dbs = latest_databases(db_props).select("server_name", "database_name", "last_check")
    fulls = (backups.filter(F.col("type") == "D").groupBy("server_name", "database_name")
             .agg(F.max("finished_at").alias("last_full")))
    per_db = dbs.join(fulls, ["server_name", "database_name"], "left")
    agg = per_db.groupBy("server_name").agg(
        F.max(boundaries_crossed(F.col("last_full"), now, "hour")).alias("backup_age_h"),
        F.bool_or(F.col("last_full").isNull()).alias("missing_full"),
        F.max(boundaries_crossed(F.col("last_check"), now, "day")).alias("check_age_d"),
        F.bool_or(F.col("last_check").isNull()).alias("missing_check"))
    reqs = latest_rows(requests).dropDuplicates(["server_name", "collection_time", "session_id"])
    blocked = reqs.groupBy("server_name").agg(F.bool_or(F.col("blocking_session_id") != 0).alias("blocked"))
    out = agg.join(blocked, "server_name", "left").withColumn("blocked", F.coalesce("blocked", F.lit(False)))

    def grade(value: str, missing: str, warn: int, crit: int) -> Column:
        return (F.when(F.col(missing) | (F.col(value) > crit), "CRITICAL")
                .when(F.col(value) > warn, "WARNING").otherwise("OK"))

    return out.select("server_name", "backup_age_h",
                      grade("backup_age_h", "missing_full", 12, 24).alias("backup_grade"),
                      "check_age_d", grade("check_age_d", "missing_check", 7, 14).alias("check_grade"),
                      "blocked", F.when(F.col("blocked"), "CRITICAL").otherwise("OK").alias("blocking_grade"))


def finding(severity: str, category: str, subject: Column, detail: Column) -> Column:
    return F.struct(F.lit(severity).alias("severity"), F.lit(category).alias("category"),
                    subject.cast("string").alias("subject"), detail.cast("string").alias("detail"))


def emit(df: DataFrame, *rules: tuple[Column, Column]) -> DataFrame:
    """Rows of every rule whose condition holds, one finding per rule and row."""
    arr = F.array_compact(F.array(*[F.when(cond, f) for cond, f in rules]))
    return df.select("server_name", F.inline(arr))


# Waits named by the health check, flagged when over 10% of total wait time.
CONCERN_WAITS = {
    "PAGEIOLATCH_SH": "data file read I/O bottleneck",
    "PAGEIOLATCH_EX": "data file write I/O bottleneck",
    "WRITELOG": "transaction log write bottleneck",
    "RESOURCE_SEMAPHORE": "memory grant pressure",
    "CXPACKET": "parallelism waits",
    "CXCONSUMER": "parallelism waits",
    "LCK_M_X": "exclusive lock waits",
    "ASYNC_NETWORK_IO": "client network waits",
}


def health_findings(reports: dict[str, DataFrame]) -> DataFrame:
    """Applies the health rules to the reports present in ``reports`` and unions the findings.

    Recognised report names: database_inventory, backup_coverage,
    database_space, file_headroom, job_failures, active_sessions,
    blocking_participants (of the current snapshot), recent_log,
    integrity_status, wait_profile, instance_profile, temp_balance,
    job_status, failed_logins.  Missing reports are skipped.
    """
    parts: list[DataFrame] = []
    c = F.col
    r = reports.get("database_inventory")
    if r is not None:
        parts.append(emit(r,
                          (c("state") != "ONLINE", finding("CRITICAL", "Database State", c("database_name"),
                                                           F.concat(F.lit("state "), c("state")))),
                          (F.array_contains(c("flags"), "AUTO_SHRINK"),
                           finding("WARNING", "Database Settings", c("database_name"), F.lit("auto-shrink on"))),
                          (F.array_contains(c("flags"), "AUTO_CLOSE"),
                           finding("WARNING", "Database Settings", c("database_name"), F.lit("auto-close on")))))
    r = reports.get("backup_coverage")
    if r is not None:
        logged = c("recovery_model").isin("FULL", "BULK_LOGGED")
        parts.append(emit(r,
                          (c("last_full").isNull() | (c("full_age_h") > 24),
                           finding("CRITICAL", "Backup", c("database_name"),
                                   F.concat(F.lit("full backup age h "), F.coalesce(c("full_age_h").cast("string"),
                                                                                    F.lit("never"))))),
                          (logged & (c("last_log").isNull() | (c("log_age_h") > 4)),
                           finding("WARNING", "Backup", c("database_name"),
                                   F.concat(F.lit("log backup age h "), F.coalesce(c("log_age_h").cast("string"),
                                                                                   F.lit("never")))))))
    r = reports.get("database_space")
    if r is not None:
        latest = latest_rows(r, ["server_name", "database_id"])
        parts.append(emit(latest,
                          (c("log_free_pct") < 20, finding("WARNING", "Log Space", c("database_name"),
                                                           F.concat(F.lit("log free % "), c("log_free_pct")))),
                          (c("data_free_pct") < 10, finding("WARNING", "Data Space", c("database_name"),
                                                            F.concat(F.lit("data free % "), c("data_free_pct"))))))
    r = reports.get("file_headroom")
    if r is not None:
        parts.append(emit(r, (c("growth_text").endswith("%"),
                              finding("WARNING", "File Growth",
                                      F.concat_ws("/", c("database_name"), c("logical_name")),
                                      F.concat(F.lit("percentage growth "), c("growth_text"))))))
    r = reports.get("job_failures")
    if r is not None:
        per_job = r.filter(c("step_id") == 0).groupBy("server_name", "name").agg(F.count("*").alias("failures"))
        parts.append(emit(per_job, (F.lit(True), finding("WARNING", "Agent Jobs", c("name"),
                                                         F.concat(c("failures").cast("string"),
                                                                  F.lit(" failed runs"))))))
    r = reports.get("active_sessions")
    if r is not None:
        latest = latest_rows(r)
        parts.append(emit(latest,
                          (c("open_transactions") > 0,
                           finding("INFO", "Open Transactions", c("session_id"),
                                   F.concat(c("open_transactions").cast("string"), F.lit(" open"))))))
    r = reports.get("blocking_participants")
    if r is not None:
        parts.append(emit(r, (c("blocked_by") != 0,
                              finding("INFO", "Blocking", c("session_id"),
                                      F.concat(F.lit("blocked by session "), c("blocked_by").cast("string"))))))
    r = reports.get("recent_log")
    if r is not None:
        per_server = r.groupBy("server_name").agg(F.count("*").alias("lines"))
        parts.append(emit(per_server, (F.lit(True), finding("INFO", "Error Log", F.lit("error log"),
                                                            F.concat(c("lines").cast("string"),
                                                                     F.lit(" non-routine lines in 24 h"))))))
    r = reports.get("integrity_status")
    if r is not None:
        parts.append(emit(r,
                          (c("last_check").isNull() | (c("days_since") > 14),
                           finding("CRITICAL", "Integrity", c("database_name"),
                                   F.concat(F.lit("last check days "), F.coalesce(c("days_since").cast("string"),
                                                                                  F.lit("never"))))),
                          (c("days_since").between(8, 14),
                           finding("WARNING", "Integrity", c("database_name"),
                                   F.concat(F.lit("last check days "), c("days_since").cast("string"))))))
    r = reports.get("wait_profile")
    if r is not None:
        latest = latest_rows(r)
        parts.append(emit(latest, (c("wait_type").isin(*CONCERN_WAITS) & (c("share_pct") > 10),
                                   finding("WARNING", "Wait Statistics", c("wait_type"),
                                           F.concat(c("share_pct").cast("string"), F.lit("% of wait time"))))))
    r = reports.get("instance_profile")
    if r is not None:
        parts.append(emit(r, (~c("memory_cap_set"), finding("WARNING", "Memory Config", F.lit("max server memory"),
                                                            F.lit("memory cap unset")))))
    r = reports.get("temp_balance")
    if r is not None:
        parts.append(emit(r,
                          (c("count_status") != "OK", finding("WARNING", "TempDB", F.lit("data files"),
                                                              c("count_status"))),
                          (c("uneven_size"), finding("WARNING", "TempDB", F.lit("file sizes"), F.lit("uneven"))),
                          (c("percent_growth"), finding("WARNING", "TempDB", F.lit("growth"),
                                                        F.lit("percentage growth")))))
    r = reports.get("job_status")
    if r is not None:
        parts.append(emit(r,
                          (c("last_outcome") == "FAILED", finding("WARNING", "Maintenance Job", c("name"),
                                                                  F.lit("last run failed"))),
                          (~c("enabled"), finding("WARNING", "Maintenance Job", c("name"), F.lit("disabled")))))
    r = reports.get("failed_logins")
    if r is not None:
        subject = F.concat_ws("@", c("login_name"), c("client"))
        parts.append(emit(r,
                          (c("severity") == "CRITICAL", finding("CRITICAL", "Failed Logins", subject,
                                                                c("attempts").cast("string"))),
                          (c("severity") == "WARN", finding("WARNING", "Failed Logins", subject,
                                                            c("attempts").cast("string")))))
    if not parts:
        raise ValueError("no recognised reports")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("severity_rank", severity_rank(F.col("severity")))


def security_findings(reports: dict[str, DataFrame]) -> DataFrame:
    """Security findings at CRITICAL or WARNING from the security reports present.

    Recognised: failed_logins (suspected brute force from 50 attempts,
    repeated failures from 10), instances (encryption not forced),
    ntlm_sessions (sessions authenticated by NTLM), login_audit (the built-in
    administrator enabled, weak login settings) and surface_area (shell and CLR on).
    """
    c = F.col
    parts: list[DataFrame] = []
    r = reports.get("failed_logins")
    if r is not None:
        subject = F.concat_ws("@", c("login_name"), c("client"))
        parts.append(emit(r,
                          (c("attempts") >= 50, finding("CRITICAL", "Brute Force", subject,
                                                        c("attempts").cast("string"))),
                          ((c("attempts") >= 10) & (c("attempts") < 50),
                           finding("WARNING", "Failed Logins", subject, c("attempts").cast("string")))))
    r = reports.get("instances")
    if r is not None:
        parts.append(emit(r.dropDuplicates(["server_name"]),
                          (~F.coalesce(c("force_encryption"), F.lit(False)),
                           finding("WARNING", "Encryption", F.lit("force encryption"), F.lit("optional")))))
    r = reports.get("ntlm_sessions")
    if r is not None:
        parts.append(emit(r, (c("ntlm_sessions") > 0, finding("WARNING", "Authentication", F.lit("NTLM"),
                                                              c("ntlm_sessions").cast("string")))))
    r = reports.get("login_audit")
    if r is not None:
        enabled = ~c("is_disabled")
        parts.append(emit(r, (c("password_risk") == "SA_ENABLED", finding("CRITICAL", "Administrator", c("login_name"), F.lit("enabled"))),
                          (enabled & c("password_risk").isin("PASSWORD_POLICY_OFF", "EXPIRATION_OFF"),
                           finding("WARNING", "Login Settings", c("login_name"), c("password_risk")))))
    r = reports.get("surface_area")
    if r is not None:
        parts.append(emit(r, (c("check") == "setting xp_cmdshell", finding("CRITICAL", "Shell", F.lit("shell access"), F.lit("on"))),
                          (c("check") == "setting clr enabled", finding("WARNING", "CLR", F.lit("CLR code"), F.lit("on")))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("severity_rank", severity_rank(F.col("severity")))


def ntlm_sessions(sessions: DataFrame) -> DataFrame:
    """Per server, distinct sessions authenticated by NTLM in its latest session snapshot."""
    latest = latest_rows(sessions).dropDuplicates(["server_name", "collection_time", "session_id"])
    return latest.groupBy("server_name").agg(F.count_if(F.col("auth_scheme") == "NTLM").alias("ntlm_sessions"))

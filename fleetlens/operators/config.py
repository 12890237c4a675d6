"""Instance and database configuration: profile, inventory, drift, checks, score, patch levels.

Instance rows are one per server and database snapshots one per server and
day, so these reports are joins of small per-server tables.  Literal lookup
lists (build labels, setting names) are tiny and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.common import (all_matches, first_match,
                                        latest_day_rows, ts_lit, whole_units_between)
from fleetlens.operators.backups import last_backup_times, latest_databases

UNSET_MEMORY_MB = 2147483647
SYSTEM_DATABASES = ("master", "model", "msdb", "tempdb")


def one_per_server(instances: DataFrame) -> DataFrame:
    return instances.dropDuplicates(["server_name"])


def major_version(version: Column) -> Column:
    return F.split(version, r"\.").getItem(0).cast("int")


def instance_profile(instances: DataFrame, as_of=None) -> DataFrame:
    """One wide row per server: version, CPUs, memory, uptime, parallelism and memory settings."""
    now = ts_lit(as_of)
    return one_per_server(instances).select(
        "server_name", "version", "edition", "cpu_count", "numa_nodes",
        F.expr("memory_kb div 1024").alias("memory_mb"), "max_server_memory_mb",
        (F.col("max_server_memory_mb") != UNSET_MEMORY_MB).alias("memory_cap_set"),
        "max_dop", "cost_threshold",
        whole_units_between(F.col("start_time"), now, 3600).alias("uptime_h"))


def compatibility_audit(db_props: DataFrame, instances: DataFrame) -> DataFrame:
    """Each database's compatibility level against its server's native level (major version x 10)."""
    dbs = latest_databases(db_props, user_only=False)
    inst = one_per_server(instances).select("server_name", (major_version(F.col("version")) * 10).alias("native_level"))
    out = dbs.join(inst, "server_name").withColumn("gap", F.col("native_level") - F.col("compatibility_level"))
    status = first_match((F.col("gap") > 20, "NEEDS UPGRADE"), (F.col("gap") > 0, "BELOW NATIVE"),
                         (F.col("gap") == 0, "AT NATIVE"), default="ABOVE NATIVE")
    return out.select("server_name", "database_name", "compatibility_level",
                      F.col("native_level").cast("int"), F.col("gap").cast("int"), status.alias("status"))


def encryption_status(db_props: DataFrame) -> DataFrame:
    """Whether each database is encrypted, changing, decrypting or unencrypted."""
    dbs = latest_databases(db_props, user_only=False)
    state = F.col("encryption_state")
    status = first_match((state == 3, "ENCRYPTED"), (state.isin(2, 4), "CHANGING"), (state == 5, "DECRYPTING"),
                         default="UNENCRYPTED")
    return dbs.select("server_name", "database_name", "encryption_state", status.alias("status"))


# Log reuse waits that are normal and need no attention.
NORMAL_LOG_WAITS = ("NOTHING", "CHECKPOINT", "LOG_BACKUP")


def database_inventory(db_props: DataFrame, db_files: DataFrame, backups: DataFrame,
                       instances: DataFrame, as_of=None) -> DataFrame:
    """Every database of the latest snapshot with size, last backups and every warning flag."""
    now = ts_lit(as_of)
    dbs = latest_databases(db_props, user_only=False)
    sizes = (db_files.dropDuplicates(["server_name", "collection_time", "database_id", "file_id"])
             .groupBy("server_name", "collection_time", "database_id")
             .agg((F.sum("size_pages").cast("double") * 8 / 1024).alias("size_mb")))
    inst = one_per_server(instances).select("server_name", F.col("collation").alias("server_collation"))
    out = (dbs.join(sizes, ["server_name", "collection_time", "database_id"], "left")
           .join(last_backup_times(backups).drop("last_diff"), ["server_name", "database_name"], "left")
           .join(inst, "server_name", "left"))
    full = F.col("recovery_model") == "FULL"
    flags = all_matches(
        (F.col("state") != "ONLINE", "OFFLINE"),
        (F.col("auto_shrink"), "AUTO_SHRINK"),
        (F.col("auto_close"), "AUTO_CLOSE"),
        (F.col("last_full").isNull(), "NO_FULL"),
        (F.col("last_full") < now - F.expr("INTERVAL 7 DAYS"), "OLD_FULL"),
        (full & F.col("last_log").isNull(), "NO_LOG"),
        (full & (F.col("last_log") < now - F.expr("INTERVAL 24 HOURS")), "OLD_LOG"),
        (~F.col("log_reuse_wait").isin(*NORMAL_LOG_WAITS), "LOG_WAIT"),
        (F.col("collation").isNotNull() & ~F.col("collation").eqNullSafe(F.col("server_collation")), "COLLATION"))
    return out.select("server_name", "database_id", "database_name", "state", "recovery_model",
                      "compatibility_level", "size_mb", "last_full", "last_log", flags.alias("flags"))


# Database properties compared between a baseline and the current snapshot.
DRIFT_PROPERTIES = ("recovery_model", "compatibility_level", "auto_shrink", "auto_close", "page_verify",
                    "is_encrypted")


def baseline_drift(db_props: DataFrame, baseline_date: str = "2024-03-01") -> DataFrame:
    """Property changes between each server's baseline snapshot and its latest one, plus new databases.

    The baseline is the server's earliest daily snapshot on or after
    ``baseline_date``.  Removed databases are not reported.
    """
    props = db_props.dropDuplicates(["server_name", "collection_time", "database_id"])
    current = latest_day_rows(db_props).dropDuplicates(["server_name", "collection_time", "database_id"])
    day = F.to_date("collection_time")
    after = props.filter(day >= F.lit(baseline_date).cast("date")).withColumn("_d", day)
    first = after.groupBy("server_name").agg(F.min("_d").alias("_d"))
    baseline = after.join(first, ["server_name", "_d"], "left_semi").drop("_d")

    def as_text(df: DataFrame, side: str) -> DataFrame:
        return df.select("server_name", "database_name",
                         *[F.col(p).cast("string").alias(f"{side}_{p}") for p in DRIFT_PROPERTIES],
                         F.lit(True).alias(f"{side}_seen"))

    joined = as_text(current, "new").join(as_text(baseline, "old"), ["server_name", "database_name"], "left")
    new_db = (joined.filter(F.col("old_seen").isNull())
              .select("server_name", "database_name", F.lit("NEW_DB").alias("change"),
                      F.lit(None).cast("string").alias("property"),
                      F.lit(None).cast("string").alias("old_value"), F.lit(None).cast("string").alias("new_value")))
    pairs = F.array(*[F.struct(F.lit(p).alias("property"), F.col(f"old_{p}").alias("old_value"),
                               F.col(f"new_{p}").alias("new_value")) for p in DRIFT_PROPERTIES])
    changed = (joined.filter(F.col("old_seen"))
               .select("server_name", "database_name", F.inline(pairs))
               .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
               .select("server_name", "database_name", F.lit("CHANGED").alias("change"), "property",
                       "old_value", "new_value"))
    return new_db.unionByName(changed)


# Instance settings compared across the fleet.
FLEET_SETTINGS = ("max_server_memory_mb", "max_dop", "cost_threshold", "force_encryption", "instant_file_init",
                  "memory_model", "collation")


def fleet_drift(instances: DataFrame, settings: tuple[str, ...] = FLEET_SETTINGS) -> DataFrame:
    """For each setting, the fleet's most common value and the servers that differ from it.

    Ties for the most common value go to the smallest text value; a null
    setting counts as the value 'null'.
    """
    inst = one_per_server(instances)
    pairs = F.array(*[F.struct(F.lit(s).alias("setting"),
                               F.coalesce(F.col(s).cast("string"), F.lit("null")).alias("value"))
                      for s in settings])
    long = inst.select("server_name", F.inline(pairs))
    votes = long.groupBy("setting", "value").agg(F.count("*").alias("votes"))
    w = Window.partitionBy("setting").orderBy(F.col("votes").desc(), F.col("value"))
    modes = (votes.withColumn("pos", F.row_number().over(w))
             .withColumn("servers", F.sum("votes").over(Window.partitionBy("setting")))
             .filter("pos = 1").select("setting", F.col("value").alias("mode"), "votes", "servers"))
    return (long.join(modes, "setting").filter(F.col("value") != F.col("mode"))
            .select("setting", "server_name", "value", "mode", "votes", "servers"))


def recommended_memory_mb(physical_mb: Column) -> Column:
    """Memory cap advice: physical memory less 4 GiB above 16 GiB, 2 GiB above 4 GiB, else 1 GiB."""
    return physical_mb - F.when(physical_mb > 16384, 4096).when(physical_mb > 4096, 2048).otherwise(1024)


def settings_in_use(configs: DataFrame, names: dict[str, str]) -> DataFrame:
    """Per server, the value in use of each setting in ``names`` (setting to column name); null where it was not collected."""
    return configs.groupBy("server_name").agg(*[
        F.max(F.when(F.col("name") == name, F.col("value_in_use"))).alias(column) for name, column in names.items()])


def config_checks(instances: DataFrame, db_props: DataFrame, db_files: DataFrame, backups: DataFrame,
                  configs: DataFrame, logins: DataFrame, linked_logins: DataFrame, as_of=None) -> DataFrame:
    """Sixteen weighted configuration checks per server, each PASS, WARN, FAIL or, for linked servers, INFO.

    A check of a setting that a server did not report passes, with a null value.
    """
    now = ts_lit(as_of)
    inst = one_per_server(instances)
    dbs = latest_databases(db_props, user_only=False).filter(~F.col("database_name").isin(*SYSTEM_DATABASES))
    online = F.col("state") == "ONLINE"
    recent_full = (backups.filter((F.col("type") == "D") & (F.col("finished_at") >= now - F.expr("INTERVAL 7 DAYS")))
                   .select("server_name", "database_name").distinct().withColumn("has_recent_full", F.lit(True)))
    natives = inst.select("server_name", (major_version(F.col("version")) * 10).alias("native"))
    per_db = (dbs.join(recent_full, ["server_name", "database_name"], "left")
              .join(natives, "server_name", "left"))
    db_counts = per_db.groupBy("server_name").agg(
        F.count_if(online & F.col("has_recent_full").isNull()).alias("no_backup"),
        F.count_if(online & (F.col("last_check").isNull() | (F.col("last_check") < now - F.expr("INTERVAL 7 DAYS")))).alias("no_check"),
        F.count_if(F.col("auto_shrink")).alias("auto_shrink"),
        F.count_if(F.col("auto_close")).alias("auto_close"),
        F.count_if(online & (F.col("page_verify") != "CHECKSUM")).alias("no_checksum"),
        F.count_if(~online).alias("offline"),
        F.count_if(online & (F.col("compatibility_level") < F.col("native"))).alias("compat_behind"))
    files = latest_day_rows(db_files).dropDuplicates(["server_name", "collection_time", "database_id", "file_id"])
    pct_growth = (files.filter(F.col("is_percent_growth") & (F.col("file_type") == "ROWS")
                               & (F.col("database_id") > 4))
                  .groupBy("server_name").agg(F.countDistinct("database_id").alias("pct_growth")))
    settings = settings_in_use(configs, {"xp_cmdshell": "shell", "backup compression default": "compression",
                                         "optimize for ad hoc workloads": "ad_hoc"})
    admin = logins.filter(F.col("login_name") == "sa").groupBy("server_name").agg(F.bool_or(~F.col("is_disabled")).alias("sa_enabled"))
    linked = linked_logins.groupBy("server_name").agg(F.count_distinct("linked_server").alias("linked_servers"))
    base = (inst.join(db_counts, "server_name", "left").join(pct_growth, "server_name", "left").join(settings, "server_name", "left")
            .join(admin, "server_name", "left").join(linked, "server_name", "left")
            .na.fill(0, ["linked_servers", "no_backup", "no_check", "auto_shrink", "auto_close", "no_checksum", "offline",
                         "compat_behind", "pct_growth"]))
    mem = F.col("max_server_memory_mb")
    advice = recommended_memory_mb(F.expr("memory_kb div 1024"))
    dop, cpus = F.col("max_dop"), F.col("cpu_count")

    def check(order: int, category: str, name: str, weight: str, status: Column, value: Column) -> Column:
        return F.struct(F.lit(order).alias("check_order"), F.lit(category).alias("category"),
                        F.lit(name).alias("check_name"), F.lit(weight).alias("weight"),
                        status.alias("status"), value.cast("string").alias("value"))

    def count_rule(col: str, bad: str) -> Column:
        return F.when(F.col(col) > 0, bad).otherwise("PASS")

    checks = F.array(
        check(1, "Memory", "max server memory configured", "HIGH",
              F.when(mem == UNSET_MEMORY_MB, "FAIL").when(mem > advice * 1.1, "WARN").otherwise("PASS"), mem),
        check(2, "Parallelism", "max degree of parallelism", "HIGH",
              F.when((dop == 0) & (cpus > 8), "WARN").when(dop == 0, "PASS")
              .when((dop >= 1) & (dop <= F.least(cpus, F.lit(8))), "PASS").otherwise("WARN"), dop),
        check(3, "Parallelism", "cost threshold for parallelism", "MEDIUM",
              F.when(F.col("cost_threshold") <= 5, "WARN").otherwise("PASS"), F.col("cost_threshold")),
        check(4, "Backup", "recent full backup of every database", "CRITICAL",
              count_rule("no_backup", "FAIL"), F.col("no_backup")),
        check(5, "Backup", "backup compression on", "MEDIUM", F.when(F.col("compression") == 0, "WARN").otherwise("PASS"), F.col("compression")),
        check(6, "Integrity", "consistency check within 7 days", "CRITICAL",
              count_rule("no_check", "WARN"), F.col("no_check")),
        check(7, "Security", "built-in administrator disabled", "HIGH", F.when(F.col("sa_enabled"), "WARN").otherwise("PASS"), F.col("sa_enabled")),
        check(8, "Security", "shell access off", "CRITICAL", F.when(F.col("shell") != 0, "FAIL").otherwise("PASS"), F.col("shell")),
        check(9, "Database Settings", "auto-shrink off", "HIGH", count_rule("auto_shrink", "FAIL"),
              F.col("auto_shrink")),
        check(10, "Database Settings", "auto-close off", "MEDIUM", count_rule("auto_close", "WARN"),
              F.col("auto_close")),
        check(11, "Storage", "no percentage growth", "HIGH", count_rule("pct_growth", "WARN"),
              F.col("pct_growth")),
        check(12, "Data Integrity", "page verification by checksum", "MEDIUM", count_rule("no_checksum", "WARN"),
              F.col("no_checksum")),
        check(13, "Database State", "no database offline", "CRITICAL", count_rule("offline", "FAIL"),
              F.col("offline")),
        check(14, "Memory", "plans of one-time statements not kept", "LOW", F.when(F.col("ad_hoc") == 0, "WARN").otherwise("PASS"), F.col("ad_hoc")),
        check(15, "Compatibility", "databases at native compatibility level", "MEDIUM",
              count_rule("compat_behind", "WARN"), F.col("compat_behind")),
        check(16, "Security", "linked servers", "LOW", count_rule("linked_servers", "INFO"), F.col("linked_servers")),
    )
    return base.select("server_name", F.inline(checks))


def instance_score(checks: DataFrame) -> DataFrame:
    """Per server, 100 x (PASS + WARN / 2) / (PASS + WARN + FAIL), rounded half to even, and a label."""
    agg = checks.groupBy("server_name").agg(
        F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count_if(F.col("status") == "WARN").alias("warned"),
        F.count_if(F.col("status") == "FAIL").alias("failed"))
    scored = F.col("passed") + F.col("warned") + F.col("failed")
    score = F.when(scored > 0, F.bround(F.lit(100.0) * (F.col("passed") + F.col("warned") / 2.0) / scored, 0)) \
        .otherwise(F.lit(0.0)).cast("int")
    label = F.when(score >= 90, "Good").when(score >= 70, "Fair").when(score >= 50, "Needs Attention") \
        .otherwise("Critical")
    return agg.select("server_name", "passed", "warned", "failed", score.alias("score"), label.alias("label"))


# Release names by major version.
RELEASE_NAMES = {16: "SQL Server 2022", 15: "SQL Server 2019", 14: "SQL Server 2017", 13: "SQL Server 2016",
                 12: "SQL Server 2014", 11: "SQL Server 2012"}

# Known builds and their update labels.
KNOWN_BUILDS = {
    "16.0.1000.6": "SQL 2022 RTM",
    "16.0.4003.1": "SQL 2022 CU1",
    "16.0.4015.1": "SQL 2022 CU2",
    "16.0.4025.1": "SQL 2022 CU3",
    "16.0.4035.4": "SQL 2022 CU4",
    "16.0.4045.3": "SQL 2022 CU5",
    "16.0.4055.4": "SQL 2022 CU6",
    "16.0.4065.3": "SQL 2022 CU7",
    "16.0.4075.1": "SQL 2022 CU8",
    "16.0.4085.2": "SQL 2022 CU9",
    "16.0.4095.4": "SQL 2022 CU10",
    "16.0.4105.2": "SQL 2022 CU11",
    "16.0.4115.5": "SQL 2022 CU12",
    "16.0.4125.3": "SQL 2022 CU13",
    "16.0.4135.4": "SQL 2022 CU14",
    "15.0.2000.5": "SQL 2019 RTM",
    "15.0.4003.23": "SQL 2019 CU1",
    "15.0.4013.40": "SQL 2019 CU2",
    "15.0.4023.6": "SQL 2019 CU3",
    "15.0.4033.1": "SQL 2019 CU4",
    "15.0.4043.16": "SQL 2019 CU5",
    "15.0.4053.23": "SQL 2019 CU6",
    "15.0.4063.15": "SQL 2019 CU7",
    "15.0.4073.23": "SQL 2019 CU8",
    "15.0.4083.2": "SQL 2019 CU9",
    "15.0.4123.1": "SQL 2019 CU10",
    "15.0.4138.2": "SQL 2019 CU11",
    "15.0.4153.1": "SQL 2019 CU12",
    "15.0.4178.1": "SQL 2019 CU13",
    "15.0.4188.2": "SQL 2019 CU14",
    "15.0.4198.2": "SQL 2019 CU15",
    "15.0.4223.1": "SQL 2019 CU16",
    "15.0.4249.2": "SQL 2019 CU17",
    "15.0.4261.1": "SQL 2019 CU18",
    "15.0.4298.1": "SQL 2019 CU19",
    "15.0.4312.2": "SQL 2019 CU20",
    "15.0.4316.3": "SQL 2019 CU21",
    "15.0.4322.2": "SQL 2019 CU22",
    "15.0.4335.1": "SQL 2019 CU23",
    "15.0.4345.5": "SQL 2019 CU24",
    "15.0.4355.3": "SQL 2019 CU25",
    "15.0.4365.2": "SQL 2019 CU26",
    "15.0.4375.4": "SQL 2019 CU27",
    "14.0.1000.169": "SQL 2017 RTM",
    "14.0.3006.16": "SQL 2017 CU1",
    "14.0.3257.3": "SQL 2017 CU22",
    "14.0.3460.9": "SQL 2017 CU31",
    "13.0.6300.2": "SQL 2016 SP3",
    "13.0.6419.1": "SQL 2016 SP3 CU17",
}


def version_parts(version: Column) -> Column:
    return F.transform(F.split(version, r"\."), lambda x: x.cast("int"))


def patch_levels(instances: DataFrame, builds: DataFrame | None = None) -> DataFrame:
    """Release name and update label of each server's build.

    The label is the exact known build's, else the highest known build of the
    same major.minor marked "(near)" (even if the server is newer), else
    "Unknown build".  The build list is a small literal table, broadcast.
    """
    inst = one_per_server(instances)
    spark = inst.sparkSession
    if builds is None:
        builds = spark.createDataFrame(list(KNOWN_BUILDS.items()), "build string, label string")
    known = builds.withColumn("parts", version_parts(F.col("build"))) \
        .withColumn("major_minor", F.concat_ws(".", F.col("parts")[0], F.col("parts")[1]))
    nearest = known.groupBy("major_minor").agg(F.max_by("label", "parts").alias("near_label"))
    parts = version_parts(F.col("version"))
    out = (inst.select("server_name", "version", "edition",
                       F.concat_ws(".", parts[0], parts[1]).alias("major_minor"),
                       parts[0].alias("major"))
           .join(F.broadcast(known.select(F.col("build").alias("version"), "label")), "version", "left")
           .join(F.broadcast(nearest), "major_minor", "left"))
    release = None
    for major, name in RELEASE_NAMES.items():
        cond = F.col("major") == major
        release = F.when(cond, name) if release is None else release.when(cond, name)
    release = release.otherwise(F.concat(F.lit("SQL Server (ver "), F.col("major").cast("string"), F.lit(")")))
    update = (F.when(F.col("label").isNotNull(), F.col("label"))
              .when(F.col("near_label").isNotNull(), F.concat(F.col("near_label"), F.lit(" (near)")))
              .otherwise("Unknown build"))
    return out.select("server_name", "version", "edition", release.alias("release"), update.alias("update_label"),
                      F.col("label").isNotNull().alias("exact"))


def host_checks(instances: DataFrame) -> DataFrame:
    """Host configuration flags per server from the instance table.

    NUMA layout (more than one node), memory pages not locked (conventional
    memory model), slow file initialisation (instant file initialisation off
    or unknown).  Scheduler and service checks need scheduler and service
    tables and are added by ``service_checks`` when those are exported.
    """
    inst = one_per_server(instances)
    rules = F.array(
        F.struct(F.lit("NUMA_LAYOUT").alias("check"), (F.col("numa_nodes") > 1).alias("flagged"),
                 F.lit("INFO").alias("severity"), F.col("numa_nodes").cast("string").alias("value")),
        F.struct(F.lit("MEMORY_NOT_LOCKED").alias("check"), (F.col("memory_model") == "CONVENTIONAL").alias("flagged"),
                 F.lit("WARN").alias("severity"), F.col("memory_model").alias("value")),
        F.struct(F.lit("SLOW_FILE_INIT").alias("check"),
                 (~F.coalesce(F.col("instant_file_init"), F.lit(False))).alias("flagged"),
                 F.lit("WARN").alias("severity"), F.col("instant_file_init").cast("string").alias("value")),
    )
    return (inst.select("server_name", F.inline(rules)).filter("flagged")
            .select("server_name", "check", "severity", "value"))


def config_baseline(instances: DataFrame, db_props: DataFrame) -> DataFrame:
    """One configuration baseline document per server.

    ``settings`` holds the instance row as a struct, ``databases`` the
    databases of the latest daily snapshot (a list per server, bounded by
    its database count), and ``database_count`` their number.
    """
    inst = one_per_server(instances)
    dbs = latest_databases(db_props, user_only=False)
    per_server = dbs.groupBy("server_name").agg(
        F.sort_array(F.collect_list(F.struct("database_id", "database_name", "state", "recovery_model",
                                             "compatibility_level", "collation", "page_verify", "auto_shrink",
                                             "auto_close", "is_encrypted"))).alias("databases"))
    settings = F.struct(*[F.col(c) for c in inst.columns])
    return (inst.select("server_name", settings.alias("settings"))
            .join(per_server, "server_name", "left")
            .select("server_name", F.coalesce(F.size("databases"), F.lit(0)).cast("int").alias("database_count"),
                    "settings", F.coalesce("databases", F.array()).alias("databases")))


# Settings that widen what an attacker can reach, with the severity of having them on.
EXPOSED_SETTINGS = {"xp_cmdshell": "CRITICAL", "clr enabled": "WARN", "Database Mail XPs": "INFO", "cross db ownership chaining": "WARN"}


def surface_area(instances: DataFrame, sessions: DataFrame, configs: DataFrame, ddl_triggers: DataFrame) -> DataFrame:
    """What widens a server's attack surface: settings that are on, optional encryption, NTLM sessions, and DDL triggers that
    are off or roll changes back."""
    severity = F.lit(None).cast("string")
    for name, level in EXPOSED_SETTINGS.items():
        severity = F.when(F.col("name") == name, level).otherwise(severity)
    on = configs.dropDuplicates(["server_name", "name"]).filter(F.col("name").isin(*EXPOSED_SETTINGS) & (F.col("value_in_use") != 0))
    settings = on.select("server_name", F.concat(F.lit("setting "), "name").alias("check"), severity.alias("severity"), F.col("value_in_use").cast("string").alias("value"))
    optional = one_per_server(instances).filter(~F.coalesce("force_encryption", F.lit(False))).select(
        "server_name", F.lit("encryption optional"), F.lit("WARN"), F.col("force_encryption").cast("string"))
    ntlm = latest_rows_sessions(sessions).filter(F.col("auth_scheme") == "NTLM").groupBy("server_name").agg(F.count(F.lit(1)).alias("n")).select(
        "server_name", F.lit("NTLM sessions"), F.lit("WARN"), F.col("n").cast("string"))
    triggers = ddl_triggers.dropDuplicates(["server_name", "trigger_name"])
    disabled = triggers.filter("is_disabled").select("server_name", F.lit("DDL trigger disabled"), F.lit("INFO"), "trigger_name")
    rollback = triggers.filter(F.col("definition").rlike(r"(?i)\brollback\b")).select("server_name", F.lit("DDL trigger rolls back"), F.lit("WARN"), "trigger_name")
    return settings.union(optional).union(ntlm).union(disabled).union(rollback)


def latest_rows_sessions(sessions: DataFrame) -> DataFrame:
    from fleetlens.functions.common import latest_rows
    return latest_rows(sessions).dropDuplicates(["server_name", "collection_time", "session_id"])


def object_inventory(jobs: DataFrame, logins: DataFrame, linked_logins: DataFrame) -> DataFrame:
    """The logins, linked servers and agent jobs of every server in one table of type, name, detail and status."""
    def status(on):
        return F.when(on, "ENABLED").otherwise("DISABLED").alias("status")

    rows = jobs.dropDuplicates(["job_id"]).select(
        "server_name", F.lit("JOB").alias("object_type"), F.col("name").alias("object_name"),
        F.concat(F.lit("owner "), F.coalesce("owner_sid", F.lit("unknown"))).alias("detail"), status(F.col("enabled")))
    users = logins.dropDuplicates(["server_name", "login_name"]).select("server_name", F.lit("LOGIN"), "login_name", "login_type", status(~F.col("is_disabled")))
    linked = linked_logins.groupBy("server_name", "linked_server").agg(F.max(F.concat_ws(" ", "provider", "data_source")).alias("detail")).select(
        "server_name", F.lit("LINKED_SERVER"), "linked_server", "detail", F.lit("ENABLED"))
    return rows.union(users).union(linked)

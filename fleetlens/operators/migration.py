"""Migration assessment: per-database migration risks and upgrade readiness.

Rules are column expressions evaluated on each database of the latest
snapshot joined to its server; every rule that fires emits one row, so the
assessment of a whole fleet is one projection and one union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.common import latest_rows
from fleetlens.operators.backups import latest_databases
from fleetlens.operators.config import SYSTEM_DATABASES, UNSET_MEMORY_MB, major_version, one_per_server
from fleetlens.operators.features import cross_database_edges
from fleetlens.functions.common import latest_day_rows


def _rule(level: Column | str, category: str, finding: Column) -> Column:
    lvl = F.lit(level) if isinstance(level, str) else level
    return F.struct(lvl.alias("risk_level"), F.lit(category).alias("risk_category"),
                    finding.cast("string").alias("finding"))


def database_sizes_gb(db_files: DataFrame) -> DataFrame:
    """Data and log size in GB of every database in each server's latest file snapshot."""
    files = latest_day_rows(db_files).dropDuplicates(["server_name", "collection_time", "database_id", "file_id"])
    gb = F.col("size_pages") * 8.0 / 1024.0 / 1024.0
    return files.groupBy("server_name", "database_id").agg(
        F.coalesce(F.sum(F.when(F.col("file_type") == "ROWS", gb)), F.lit(0.0)).alias("data_gb"),
        F.coalesce(F.sum(F.when(F.col("file_type") == "LOG", gb)), F.lit(0.0)).alias("log_gb"))


def migration_risks(db_props: DataFrame, instances: DataFrame, db_files: DataFrame, object_references: DataFrame, replicas: DataFrame,
                    large_data_gb: float = 100.0, sa_sid: str = "0x01") -> DataFrame:
    """Independent migration risk rules per user database, graded HIGH, MEDIUM or INFO.

    HIGH: compatibility level under 100, auto-shrink on, database not online,
    objects that use a linked server, membership in an availability group.
    MEDIUM: level more than one version behind native, page verification
    not CHECKSUM, auto-close on, unknown owner.  INFO: level one version
    behind, SIMPLE recovery, owner other than sa, over 100 GB of data.
    """
    dbs = latest_databases(db_props, user_only=False).filter(~F.col("database_name").isin(*SYSTEM_DATABASES))
    native = one_per_server(instances).select("server_name", (major_version(F.col("version")) * 10).alias("native"))
    sizes = database_sizes_gb(db_files)
    database = ["server_name", "database_name"]
    linked = cross_database_edges(object_references).filter("target_server is not null").groupBy(*database).agg(F.min("target_server").alias("linked_server"))
    groups = replicas.groupBy(*database).agg(F.min("group_name").alias("group_name"))
    df = dbs.join(native, "server_name", "left").join(sizes, ["server_name", "database_id"], "left").join(linked, database, "left").join(
        groups, database, "left")
    online = F.col("state") == "ONLINE"
    level = F.col("compatibility_level")
    compat_level = F.when(level < 100, "HIGH").when(level < F.col("native") - 10, "MEDIUM").otherwise("INFO")
    rules = [
        (online & (level < F.col("native")), _rule(compat_level, "Compatibility Level",
                                                   F.concat(F.lit("compat level "), level.cast("string"),
                                                            F.lit(" (native "), F.col("native").cast("string"),
                                                            F.lit(")")))),
        (F.col("page_verify") != "CHECKSUM", _rule("MEDIUM", "Data Integrity",
                                                   F.concat(F.lit("page verification "), F.col("page_verify")))),
        (F.col("auto_shrink"), _rule("HIGH", "Database Settings", F.lit("auto-shrink on"))),
        (F.col("auto_close"), _rule("MEDIUM", "Database Settings", F.lit("auto-close on"))),
        (~online, _rule("HIGH", "Database State", F.concat(F.lit("state "), F.col("state")))),
        (F.col("recovery_model") == "SIMPLE", _rule("INFO", "Recovery Model", F.lit("SIMPLE recovery"))),
        (F.col("owner_sid").isNull(), _rule("MEDIUM", "Ownership", F.lit("owner not resolvable"))),
        (F.col("owner_sid").isNotNull() & (F.col("owner_sid") != sa_sid),
         _rule("INFO", "Ownership", F.concat(F.lit("owner "), F.col("owner_sid")))),
        (F.col("linked_server").isNotNull(), _rule("HIGH", "Linked Servers", F.concat(F.lit("uses "), "linked_server"))),
        (F.col("group_name").isNotNull(), _rule("HIGH", "Availability Group", F.concat(F.lit("member of "), "group_name"))),
        (F.col("data_gb") > large_data_gb, _rule("INFO", "Size",
                                                 F.concat(F.format_number("data_gb", 1), F.lit(" GB of data")))),
    ]
    arr = F.array_compact(F.array(*[F.when(c, r) for c, r in rules]))
    out = df.select("server_name", "database_name", F.inline(arr))
    rank = F.when(F.col("risk_level") == "HIGH", 1).when(F.col("risk_level") == "MEDIUM", 2).otherwise(3)
    return out.withColumn("risk_rank", rank)


# Settings that should be on before an upgrade.
ADVISED_SETTINGS = ("optimize for ad hoc workloads", "backup compression default", "remote admin connections")


def upgrade_readiness(instances: DataFrame, db_props: DataFrame, db_files: DataFrame, configs: DataFrame, perf_counters: DataFrame) -> DataFrame:
    """Upgrade findings per server and database: compatibility gap, settings, deprecated features in use and database sizes.

    One row per finding with a ``section``: COMPATIBILITY (OK at native,
    INFO one version behind, WARN two behind, HIGH further), SETTING (memory
    cap unset HIGH, parallelism unlimited INFO, cost threshold at most 5
    INFO, and INFO for collected settings that are off), DEPRECATED (features that a later
    release may drop, with how often they were used) and SIZE (data and log GB of each user database).
    """
    inst = one_per_server(instances)
    native = inst.select("server_name", (major_version(F.col("version")) * 10).alias("native"))
    dbs = latest_databases(db_props).join(native, "server_name", "left")
    gap = F.col("native") - F.col("compatibility_level")
    compat = (dbs.select("server_name", "database_name", F.lit("COMPATIBILITY").alias("section"),
                         F.concat(F.lit("compat level "), F.col("compatibility_level").cast("string"),
                                  F.lit(" of "), F.col("native").cast("string")).alias("item"),
                         F.when(gap <= 0, "OK").when(gap == 10, "INFO").when(gap == 20, "WARN")
                         .otherwise("HIGH").alias("status"),
                         gap.cast("double").alias("value")))
    settings = F.array(
        F.struct(F.lit("max server memory (MB)").alias("item"),
                 F.when(F.col("max_server_memory_mb") >= UNSET_MEMORY_MB, "HIGH").otherwise("OK").alias("status"),
                 F.col("max_server_memory_mb").cast("double").alias("value")),
        F.struct(F.lit("max degree of parallelism").alias("item"),
                 F.when(F.col("max_dop") == 0, "INFO").otherwise("OK").alias("status"),
                 F.col("max_dop").cast("double").alias("value")),
        F.struct(F.lit("cost threshold for parallelism").alias("item"),
                 F.when(F.col("cost_threshold") <= 5, "INFO").otherwise("OK").alias("status"),
                 F.col("cost_threshold").cast("double").alias("value")))
    setting_rows = (inst.select("server_name", F.inline(settings))
                    .select("server_name", F.lit(None).cast("string").alias("database_name"),
                            F.lit("SETTING").alias("section"), "item", "status", "value"))
    sizes = database_sizes_gb(db_files).join(
        latest_databases(db_props).select("server_name", "database_id", "database_name"),
        ["server_name", "database_id"])
    size_rows = sizes.select("server_name", "database_name", F.lit("SIZE").alias("section"),
                             F.inline(F.array(F.struct(F.lit("data GB").alias("item"), F.lit("INFO").alias("status"),
                                                       F.col("data_gb").alias("value")),
                                              F.struct(F.lit("log GB").alias("item"), F.lit("INFO").alias("status"),
                                                       F.col("log_gb").alias("value")))))
    none = F.lit(None).cast("string").alias("database_name")
    advised = configs.dropDuplicates(["server_name", "name"]).filter(F.col("name").isin(*ADVISED_SETTINGS)).select(
        "server_name", none, F.lit("SETTING"), "name", F.when(F.col("value_in_use") == 0, "INFO").otherwise("OK"), F.col("value_in_use").cast("double"))
    used = latest_rows(perf_counters.filter(F.col("object_name").endswith("Deprecated Features") & (F.col("value") > 0))).dropDuplicates(
        ["server_name", "instance_name"]).select("server_name", none, F.lit("DEPRECATED"), "instance_name", F.lit("WARN"), F.col("value").cast("double"))
    return compat.unionByName(setting_rows).union(advised).union(used).unionByName(size_rows)


EDITION_RANK = {"Express": 1, "Web": 2, "Standard": 3, "Developer": 4, "Enterprise": 4}


def _edition_rank(col: str):
    expr = None
    for name, rank in EDITION_RANK.items():
        cond = F.col(col).startswith(name)
        expr = F.when(cond, rank) if expr is None else expr.when(cond, rank)
    return expr.otherwise(0)


def pair_preflight(pairs: DataFrame, instances: DataFrame, files: DataFrame,
                   volumes: DataFrame | None = None) -> DataFrame:
    """Pre-flight checks per (source_server, target_server) pair, graded FAIL or WARN.

    FAIL if the target's version is older.  WARN on a lower edition, another
    collation, an unset memory cap on the target, fewer temp data files than
    the source, or a smallest free target volume below the source's data size.
    Without ``volumes`` (server_name, mount_point, available_bytes) the free-space
    check is UNKNOWN.
    """
    inst = instances.dropDuplicates(["server_name"]).select(
        "server_name", F.transform(F.split("version", r"\."), lambda x: x.cast("int")).alias("ver"),
        "edition", "collation", "max_server_memory_mb")
    from fleetlens.functions.common import latest_day_rows
    latest = latest_day_rows(files)
    data = latest.filter(F.col("file_type") == "ROWS").groupBy("server_name").agg(
        (F.sum("size_pages") * 8.0 / 1024.0 / 1024.0).alias("data_gb"),
        F.count_if(F.col("database_id") == 2).alias("temp_files"))
    def side(prefix: str):
        d = inst.join(data, "server_name", "left")
        if volumes is None:
            d = d.withColumn("min_free_gb", F.lit(None).cast("double"))
        else:
            free = (volumes.dropDuplicates(["server_name", "mount_point"]).groupBy("server_name")
                    .agg((F.min("available_bytes") / 1024.0 ** 3).alias("min_free_gb")))
            d = d.join(free, "server_name", "left")
        return d.select(*[F.col(c).alias(f"{prefix}_{c}") for c in d.columns])

    j = (pairs.join(side("src"), F.col("source_server") == F.col("src_server_name"))
         .join(side("tgt"), F.col("target_server") == F.col("tgt_server_name")))
    checks = F.array(
        F.struct(F.lit("VERSION").alias("check"),
                 F.when(F.col("tgt_ver") < F.col("src_ver"), "FAIL").otherwise("PASS").alias("status")),
        F.struct(F.lit("EDITION").alias("check"),
                 F.when(_edition_rank("tgt_edition") < _edition_rank("src_edition"), "WARN").otherwise("PASS")
                 .alias("status")),
        F.struct(F.lit("COLLATION").alias("check"),
                 F.when(~F.col("tgt_collation").eqNullSafe(F.col("src_collation")), "WARN").otherwise("PASS")
                 .alias("status")),
        F.struct(F.lit("MEMORY_CAP").alias("check"),
                 F.when(F.col("tgt_max_server_memory_mb") >= 2147483647, "WARN").otherwise("PASS").alias("status")),
        F.struct(F.lit("TEMP_FILES").alias("check"),
                 F.when(F.col("tgt_temp_files") < F.col("src_temp_files"), "WARN").otherwise("PASS")
                 .alias("status")),
        F.struct(F.lit("FREE_SPACE").alias("check"),
                 F.when(F.col("tgt_min_free_gb").isNull(), "UNKNOWN")
                 .when(F.col("tgt_min_free_gb") < F.col("src_data_gb"), "WARN").otherwise("PASS").alias("status")))
    return j.select("source_server", "target_server", F.inline(checks))


def reconcile_migration(pairs: DataFrame, instances: DataFrame, db_props: DataFrame, jobs: DataFrame) -> DataFrame:
    """Facts per server (database, job and online-database counts, version, edition, collation,
    memory cap, parallelism, cost threshold) set side by side for each source and target pair."""
    inst = instances.dropDuplicates(["server_name"])
    dbs = latest_databases(db_props, user_only=False).groupBy("server_name").agg(
        F.count_if(F.col("database_id") > 4).alias("user_databases"),
        F.count_if((F.col("database_id") > 4) & (F.col("state") == "ONLINE")).alias("online_databases"))
    job_counts = jobs.dropDuplicates(["job_id"]).groupBy("server_name").agg(
        F.count("*").alias("jobs"), F.count_if("enabled").alias("enabled_jobs"))
    facts = inst.join(dbs, "server_name", "left").join(job_counts, "server_name", "left")
    names = ["user_databases", "online_databases", "jobs", "enabled_jobs", "version", "edition", "collation",
             "max_server_memory_mb", "max_dop", "cost_threshold", "cpu_count"]
    long = facts.select("server_name", F.inline(F.array(*[
        F.struct(F.lit(n).alias("fact"), F.col(n).cast("string").alias("value")) for n in names])))
    src = long.select(F.col("server_name").alias("source_server"), "fact", F.col("value").alias("source_value"))
    tgt = long.select(F.col("server_name").alias("target_server"), "fact", F.col("value").alias("target_value"))
    out = pairs.join(src, "source_server").join(tgt, ["target_server", "fact"], "left")
    return out.select("source_server", "target_server", "fact", "source_value", "target_value",
                      F.col("source_value").eqNullSafe(F.col("target_value")).alias("matches"))


# Features that depend on a server's edition, and what they do to a move to a lower one: it fails, or works worse.
EDITION_FEATURES = {
    "database encryption": "BLOCKED",
    "readable secondary replicas": "BLOCKED",
    "availability groups of several databases": "BLOCKED",
    "row or page compression": "WARNED",
    "clustered columnstore indexes": "WARNED",
    "resource governor": "WARNED",
    "change data capture": "WARNED",
    "external scripts": "WARNED",
    "archive to cloud storage": "WARNED",
    "database snapshots": "WARNED",
    "memory-optimized tables": "WARNED",
    "online index rebuilds": "WARNED",
}
# Settings that show the use of a feature, if they are collected at all.
FEATURE_SETTINGS = {"resource governor": "resource governor", "external scripts enabled": "external scripts", "remote data archive": "archive to cloud storage"}
# Every server collects what shows the use of these; nothing collected shows that of the others.
ALWAYS_SEEN = ("database encryption", "readable secondary replicas", "availability groups of several databases", "row or page compression",
               "clustered columnstore indexes", "change data capture")
FEATURE_COLLECTIONS = ("replicas", "configs", "change_capture")


def edition_features(server_objects: DataFrame, indexes: DataFrame, db_props: DataFrame) -> DataFrame:
    """Every object that uses an edition-bound feature: server_name, feature, object_name, in_use.

    ``server_objects`` holds FEATURE_COLLECTIONS, which all detectors read in one scan: each row
    gives the uses that its own collection shows.  A setting gives a row with
    in_use false where it is off, so that it is known.
    """
    def use(feature: Column | str, name: Column, seen: Column, group: Column | None = None) -> Column:
        return F.struct((F.lit(feature) if isinstance(feature, str) else feature).alias("feature"), name.alias("object_name"),
                        seen.alias("in_use"), (F.lit(None).cast("string") if group is None else group).alias("member"))

    replica, setting, capture = F.col("replicas"), F.col("configs"), F.col("change_capture")
    of_setting = F.create_map(*[F.lit(x) for pair in FEATURE_SETTINGS.items() for x in pair])
    uses = F.array(
        F.when(replica.isNotNull() & (replica["role"] == "SECONDARY") & replica["readable"].isin("READ_ONLY", "ALL"),
               use("readable secondary replicas", replica["database_name"], F.lit(True))),
        F.when(replica.isNotNull(), use("availability groups of several databases", replica["group_name"], F.lit(True), replica["database_name"])),
        F.when(setting["name"].isin(*FEATURE_SETTINGS),
               use(F.try_element_at(of_setting, setting["name"]), setting["name"], F.coalesce(setting["value_in_use"], F.lit(0)) != 0)),
        F.when(capture["job_type"] == "capture", use("change data capture", capture["database_name"], F.lit(True))))
    found = server_objects.select("server_name", F.inline(F.array_compact(uses)))
    members = found.groupBy("server_name", "feature", "object_name").agg(F.bool_or("in_use").alias("in_use"), F.count_distinct("member").alias("members"))
    found = members.filter(F.col("members") != 1).drop("members")
    table = F.concat_ws(".", "database_name", "schema_name", "table_name")
    index_uses = F.array(
        F.when(F.col("compression").isin("ROW", "PAGE"), use("row or page compression", table, F.lit(True))),
        F.when(F.col("index_type") == "CLUSTERED COLUMNSTORE", use("clustered columnstore indexes", table, F.lit(True))))
    stored = indexes.select("server_name", F.inline(F.array_compact(index_uses))).select("server_name", "feature", "object_name", "in_use").distinct()
    encrypted = F.coalesce(F.col("is_encrypted"), F.lit(False)) | F.col("encryption_state").between(2, 5)
    secret = latest_databases(db_props, user_only=True).filter(encrypted).select(
        "server_name", F.lit("database encryption"), "database_name", F.lit(True))
    return found.select("server_name", "feature", "object_name", "in_use").union(stored).union(secret)


def edition_blockers(instances: DataFrame, features: DataFrame) -> DataFrame:
    """For every server and edition-bound feature: whether it is in use, by what, and what a lower edition would do to it.

    ``features`` comes from ``edition_features``.  ``downgrade`` is BLOCKED or WARNED for a
    feature in use, UNAFFECTED for one that is not, UNKNOWN where nothing collected shows it.
    """
    known = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(effect).alias("effect"), F.lit(f in ALWAYS_SEEN).alias("seen"))
                      for f, effect in EDITION_FEATURES.items()])
    grid = one_per_server(instances).select("server_name", "edition", F.inline(known))
    used = features.groupBy("server_name", "feature").agg(
        F.bool_or("in_use").alias("in_use"), F.array_sort(F.collect_set(F.when(F.col("in_use"), F.col("object_name")))).alias("used_by"))
    in_use = F.coalesce("in_use", F.when(F.col("seen"), False))
    return grid.join(used, ["server_name", "feature"], "left").select(
        "server_name", "edition", "feature", in_use.alias("in_use"),
        F.coalesce("used_by", F.array().cast("array<string>")).alias("used_by"),
        F.when(in_use, F.col("effect")).when(~in_use, "UNAFFECTED").otherwise("UNKNOWN").alias("downgrade"))

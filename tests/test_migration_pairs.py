"""Pre-flight checks and fact reconciliation of (source, target) server pairs."""

from helpers import frame, t

from fleetlens.operators import migration


def inst(name, version, edition="Standard Edition (64-bit)", collation="Latin1_General_CI_AS", memory=8192):
    return (name, t(1), version, edition, collation, False, t(1), 8, 1, 1, 16 << 20, None, "CONVENTIONAL", memory,
            0, 50, True, False)


def dfile(server, dbid, fid, pages, ftype="ROWS"):
    return (server, t(2), dbid, fid, "db", "f", "D:\\f", ftype, "PRIMARY" if ftype == "ROWS" else None, pages, None,
            -1, 64, False)


def test_pair_preflight_grades_each_check(spark):
    instances = frame(spark, "instances", [
        inst("src", "15.0.4000.1", edition="Enterprise Edition (64-bit)"),
        inst("old", "14.0.1000.1", collation="SQL_Latin1_General_CP1_CI_AS", memory=2147483647),
        inst("new", "16.0.1000.1", edition="Enterprise Edition (64-bit)")])
    files = frame(spark, "db_files", [dfile("src", 2, 1, 128), dfile("src", 2, 3, 128), dfile("src", 5, 1, 1 << 20),
                                      dfile("old", 2, 1, 128), dfile("new", 2, 1, 128), dfile("new", 2, 3, 128)])
    pairs = spark.createDataFrame([("src", "old"), ("src", "new")], "source_server string, target_server string")
    volumes = spark.createDataFrame([("new", "D:\\", 1 << 30)], "server_name string, mount_point string, "
                                                                "available_bytes long")
    out = {(r.target_server, r.check): r.status
           for r in migration.pair_preflight(pairs, instances, files, volumes).collect()}
    assert out[("old", "VERSION")] == "FAIL" and out[("new", "VERSION")] == "PASS"
    assert out[("old", "EDITION")] == "WARN" and out[("new", "EDITION")] == "PASS"
    assert out[("old", "COLLATION")] == "WARN" and out[("old", "MEMORY_CAP")] == "WARN"
    assert out[("old", "TEMP_FILES")] == "WARN" and out[("new", "TEMP_FILES")] == "PASS"
    assert out[("new", "FREE_SPACE")] == "WARN" and out[("old", "FREE_SPACE")] == "UNKNOWN"
    without = {(r.target_server, r.check): r.status
               for r in migration.pair_preflight(pairs, instances, files).collect()}
    assert without[("new", "FREE_SPACE")] == "UNKNOWN" and len(without) == 12


def test_reconcile_migration_only_reports_the_pairs(spark):
    instances = frame(spark, "instances", [inst("a", "15.0.1.1"), inst("b", "16.0.1.1"), inst("c", "16.0.1.1")])
    props = frame(spark, "db_props", [("a", t(2), 5, "x", "ONLINE", "FULL", None, 150, None, None, None, t(1),
                                       False, False, False, False, 0, None)])
    jobs = frame(spark, "jobs", [("j1", "a", t(2), "backup", True, None, t(1))])
    pairs = spark.createDataFrame([("a", "b"), ("a", "missing")], "source_server string, target_server string")
    out = migration.reconcile_migration(pairs, instances, props, jobs).collect()
    assert {r.target_server for r in out} == {"b", "missing"}
    facts = {(r.target_server, r.fact): r for r in out}
    assert facts[("b", "version")].source_value == "15.0.1.1" and facts[("b", "version")].target_value == "16.0.1.1"
    assert not facts[("b", "version")].matches and facts[("b", "edition")].matches
    assert facts[("b", "user_databases")].source_value == "1" and facts[("b", "jobs")].target_value is None
    assert facts[("missing", "cpu_count")].target_value is None and len(out) == 22


def test_migration_risks_of_linked_servers_and_groups(spark):
    props = frame(spark, "db_props", [("src", t(2), n, f"db{n}", "ONLINE", "FULL", "NOTHING", 160, None, "CHECKSUM", "0x01", t(1), False, False, False, False, 0, t(1))
                                      for n in (5, 6, 7)])
    references = spark.createDataFrame([("src", "db5", "dbo", "v", "VIEW", "[hq].[x].[dbo].[t]"), ("src", "db7", "dbo", "v", "VIEW", "[x].[dbo].[t]")],
                                       "server_name string, database_name string, schema_name string, object_name string, object_type string, target string")
    replicas = spark.createDataFrame([("src", "db6", "ag1")], "server_name string, database_name string, group_name string")
    rows = migration.migration_risks(props, frame(spark, "instances", [inst("src", "16.0.1.1")]), frame(spark, "db_files", []), references, replicas).collect()
    assert {(r.database_name, r.risk_level, r[3]) for r in rows} == {("db5", "HIGH", "Linked Servers"), ("db6", "HIGH", "Availability Group")}


def test_upgrade_readiness_lists_settings_and_deprecated_features(spark):
    configs = spark.createDataFrame([("src", "optimize for ad hoc workloads", 0), ("src", "fill factor (%)", 0)], "server_name string, name string, value_in_use long")
    counters = spark.createDataFrame([("src", t(d), "SQLServer:Deprecated Features", "Usage", name, n) for d in (1, 2) for name, n in (("text", d), ("image", 0))],
                                     "server_name string, collection_time timestamp, object_name string, counter_name string, instance_name string, value long")
    rows = migration.upgrade_readiness(frame(spark, "instances", [inst("src", "16.0.1.1")]), frame(spark, "db_props", []), frame(spark, "db_files", []), configs, counters)
    got = {(r.section, r["item"]): (r.status, r.value) for r in rows.collect()}
    assert got["SETTING", "optimize for ad hoc workloads"] == ("INFO", 0.0) and got["DEPRECATED", "text"] == ("WARN", 2.0)
    assert len(got) == 5

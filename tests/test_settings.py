"""Configuration reports over settings, logins and linked servers made up for each rule."""

from helpers import t

from fleetlens.operators import config
from fleetlens.sources.tables import SCHEMAS

CONFIGS = "server_name string, name string, value long, value_in_use long"
LOGINS = "server_name string, login_name string, login_type string, is_disabled boolean"
LINKED = "server_name string, linked_server string, provider string, data_source string"


def empty(spark, table):
    return spark.createDataFrame([], SCHEMAS[table])


def server(spark, *names):
    rows = [(name, t(31), "16.0.1.1", "Standard", None, False, t(1), 4, 1, 1, 32 << 20, None, "CONVENTIONAL", 20000, 4, 50, True, True) for name in names]
    return spark.createDataFrame(rows, SCHEMAS["instances"])


def test_checks_of_settings_logins_and_linked_servers(spark):
    configs = spark.createDataFrame([("a", "xp_cmdshell", 0, 1), ("a", "backup compression default", 1, 0), ("a", "optimize for ad hoc workloads", 0, 0),
                                     ("b", "xp_cmdshell", 1, 0), ("b", "backup compression default", 1, 1)], CONFIGS)
    logins = spark.createDataFrame([("a", "sa", "SQL_LOGIN", False), ("b", "sa", "SQL_LOGIN", True)], LOGINS)
    linked = spark.createDataFrame([("a", "hq", "p", "d"), ("a", "hq", "p", "d")], LINKED)
    rows = config.config_checks(server(spark, "a", "b"), *[empty(spark, x) for x in ("db_props", "db_files", "backups")], configs, logins, linked).collect()
    got = {(r.server_name, r.check_order): r.status for r in rows}
    assert len(got) == 32
    assert {k[1]: v for k, v in got.items() if k[0] == "a" and v != "PASS"} == {5: "WARN", 7: "WARN", 8: "FAIL", 14: "WARN", 16: "INFO"}
    assert all(v == "PASS" for k, v in got.items() if k[0] == "b")


def test_surface_and_inventory(spark):
    configs = spark.createDataFrame([("a", "xp_cmdshell", 1, 1), ("a", "clr enabled", 1, 0), ("a", "fill factor (%)", 90, 90)], CONFIGS)
    triggers = spark.createDataFrame([("a", "t1", True, "AS INSERT INTO log"), ("a", "t2", False, "AS RollBack;"), ("a", "t3", False, "rollbacks_done")],
                                     "server_name string, trigger_name string, is_disabled boolean, definition string")
    got = {(r.check, r.severity, r.value) for r in config.surface_area(server(spark, "a"), empty(spark, "sessions"), configs, triggers).collect()}
    assert got == {("setting xp_cmdshell", "CRITICAL", "1"), ("DDL trigger disabled", "INFO", "t1"), ("DDL trigger rolls back", "WARN", "t2")}
    logins = spark.createDataFrame([("a", "app", "SQL_LOGIN", True)], LOGINS)
    linked = spark.createDataFrame([("a", "hq", "OLEDB", "hq01")], LINKED)
    jobs = spark.createDataFrame([("j", "a", t(1), "nightly", True, None, t(1))], SCHEMAS["jobs"])
    got = {tuple(r)[1:] for r in config.object_inventory(jobs, logins, linked).collect()}
    assert got == {("JOB", "nightly", "owner unknown", "ENABLED"), ("LOGIN", "app", "SQL_LOGIN", "DISABLED"), ("LINKED_SERVER", "hq", "OLEDB hq01", "ENABLED")}

import datetime as dt
import decimal

from helpers import frame, t

from fleetlens.operators import backups, config, jobs


def prop(server, ct, db_id, name, recovery="FULL", state="ONLINE", last_check=None, **kw):
    row = dict(server_name=server, collection_time=ct, database_id=db_id, database_name=name, state=state,
               recovery_model=recovery, log_reuse_wait="NOTHING", compatibility_level=150, collation=None,
               page_verify="CHECKSUM", owner_sid="0x01", created_at=t(1), read_only=False, auto_shrink=False,
               auto_close=False, is_encrypted=False, encryption_state=0, last_check=last_check)
    row.update(kw)
    return tuple(row.values())


def bk(bid, server, db, kind, finished, first=0, last=0, damaged=False, key=None):
    first, last = decimal.Decimal(first), decimal.Decimal(last)
    return (bid, server, t(31), db, kind, finished - dt.timedelta(minutes=5), finished, first, last, 10 * 2 ** 30,
            None, damaged, key, f"\\\\nas\\sql\\{server}\\{db}_{bid}.bak")


def test_backup_coverage_thresholds_and_latest_day_snapshot(spark):
    as_of = dt.datetime(2024, 4, 1)
    props = [prop("s", t(31, 1, 0, 1), 5, "fresh"), prop("s", t(31, 1, 0, 9), 6, "stale"),
             prop("s", t(31, 1, 1, 0), 7, "nolog"), prop("s", t(31, 1, 2, 0), 8, "never"),
             prop("s", t(31, 1, 3, 0), 9, "simple", recovery="SIMPLE"),
             prop("s", t(30, 1), 10, "dropped"), prop("s", t(31, 1, 4), 1, "master")]
    rows = [bk(1, "s", "fresh", "D", dt.datetime(2024, 3, 30, 23, 0)),   # 25 hour boundaries: not stale
            bk(2, "s", "fresh", "L", dt.datetime(2024, 3, 31, 20, 0)),   # 4 boundaries: not stale
            bk(3, "s", "stale", "D", dt.datetime(2024, 3, 30, 22, 59)),  # 26 boundaries
            bk(4, "s", "nolog", "D", dt.datetime(2024, 3, 31, 22, 0)),
            bk(5, "s", "simple", "D", dt.datetime(2024, 3, 31, 22, 0))]
    out = {r.database_name: r for r in backups.backup_coverage(frame(spark, "db_props", props),
                                                               frame(spark, "backups", rows), as_of).collect()}
    assert set(out) == {"fresh", "stale", "nolog", "never", "simple"}
    assert (out["fresh"].full_age_h, out["fresh"].log_age_h, out["fresh"].status) == (25, 4, "OK")
    assert out["stale"].status == "STALE_FULL"
    assert out["nolog"].status == "FULL_RECOVERY_NO_LOG"
    assert out["never"].status == "NO_FULL_BACKUP"
    assert out["simple"].status == "OK"


def test_backup_chain_gap_damage_and_stale(spark):
    props = [prop("s", t(31, 1), 5, "gap"), prop("s", t(31, 1), 6, "ok", recovery="SIMPLE"),
             prop("s", t(31, 1), 7, "dmg"), prop("s", t(31, 1), 8, "none"), prop("s", t(31, 1), 9, "old")]
    late = dt.datetime(2024, 3, 31, 23, 30)
    rows = [bk(1, "s", "gap", "D", t(30), 100, 200), bk(2, "s", "gap", "L", late, 200, 300),
            bk(3, "s", "gap", "L", late, 301, 400), bk(4, "s", "gap", "L", late, 450, 500),
            bk(5, "s", "gap", "L", t(29), 10, 150),
            bk(6, "s", "ok", "D", t(30), 1, 2),
            bk(7, "s", "dmg", "D", t(29), 1, 2), bk(8, "s", "dmg", "D", t(30), 3, 4, damaged=True),
            bk(9, "s", "old", "D", t(30), 1, 2), bk(10, "s", "old", "L", t(31, 10), 2, 3)]
    out = {r.database_name: r for r in backups.backup_chain(frame(spark, "db_props", props),
                                                            frame(spark, "backups", rows)).collect()}
    assert (out["gap"].chain_logs, out["gap"].gaps, out["gap"].status, out["gap"].reason) == (3, 1, "CRITICAL", "gap")
    assert (out["ok"].status, out["ok"].reason, out["ok"].chain_logs) == ("OK", None, 0)
    assert (out["dmg"].full_backup_id, out["dmg"].reason) == (8, "damaged full")
    assert (out["none"].status, out["none"].reason) == ("CRITICAL", "no full")
    assert (out["old"].status, out["old"].reason) == ("WARN", "stale log")


def run(rid, job, date, time_, dur, status=1, step=0):
    return (rid, "s", t(31), job, step, "(Job outcome)", status, date, time_, dur, "msg")


def test_job_trends_decode_packed_times_and_grade(spark):
    jobs_df = frame(spark, "jobs", [("J1", "s", t(31), "nightly", True, "0x01", t(1)),
                                    ("J2", "s", t(31), "hourly", True, "0x01", t(1)),
                                    ("J3", "s", t(31), "never", False, None, t(1))])
    rows = [run(1, "J1", 20240320, 10000, 100), run(2, "J1", 20240321, 10000, 100),
            run(3, "J1", 20240322, 93000, 500),                       # starts 9:30:00; 100 = 60 s, 500 = 300 s
            run(4, "J2", 20240320, 5, 10), run(5, "J2", 20240321, 5, 28),
            run(6, "J2", 20240322, 5, 0, status=0), run(7, "J1", 20240201, 0, 1)]
    out = {r.job_id: r for r in jobs.job_duration_trends(jobs_df, frame(spark, "job_runs", rows)).collect()}
    assert (out["J1"].runs, out["J1"].last_s, float(out["J1"].avg_s), out["J1"].status) == (3, 300, 140.0, "SPIKE")
    assert out["J1"].last_start == t(22, 9, 30)
    assert (out["J2"].last_s, float(out["J2"].avg_s), out["J2"].status) == (28, 19.0, "OK")
    status = {r.job_id: r.last_outcome for r in jobs.job_status(jobs_df, frame(spark, "job_runs", rows)).collect()}
    assert status == {"J1": "SUCCEEDED", "J2": "FAILED", "J3": "NEVER_RUN"}


def inst(server, **kw):
    row = dict(server_name=server, collection_time=t(31), version="15.0.4312.2", edition="Standard",
               collation="X_CI_AS", is_clustered=False, start_time=t(1), cpu_count=8, hyperthread_ratio=1,
               numa_nodes=1, memory_kb=33554432, committed_kb=None, memory_model="CONVENTIONAL",
               max_server_memory_mb=28672, max_dop=4, cost_threshold=50, instant_file_init=True,
               force_encryption=False)
    row.update(kw)
    return tuple(row.values())


def test_fleet_drift_mode_ties_go_to_the_smallest_value(spark):
    rows = [inst("a", max_dop=8), inst("b", max_dop=4), inst("c", max_dop=8), inst("d", max_dop=4),
            inst("e", max_dop=None)]
    out = [r for r in config.fleet_drift(frame(spark, "instances", rows)).collect() if r.setting == "max_dop"]
    assert sorted((r.server_name, r.value, r.mode, r.votes, r.servers) for r in out) == [
        ("a", "8", "4", 2, 5), ("c", "8", "4", 2, 5), ("e", "null", "4", 2, 5)]


def test_instance_score_rounds_half_to_even(spark):
    checks = spark.createDataFrame([("a", "PASS"), ("a", "WARN"), ("a", "FAIL"), ("a", "PASS"),
                                    ("a", "PASS"), ("a", "PASS"), ("a", "PASS"), ("a", "PASS"),
                                    ("b", "INFO"), ("c", "PASS"), ("c", "PASS"), ("c", "WARN"), ("c", "FAIL")],
                                   "server_name string, status string")
    out = {r.server_name: r for r in config.instance_score(checks).collect()}
    assert (out["a"].score, out["a"].label) == (81, "Fair")        # 100 * 6.5 / 8 = 81.25
    assert (out["c"].score, out["c"].label) == (62, "Needs Attention")   # 62.5 rounds to even
    assert (out["b"].score, out["b"].label) == (0, "Critical")


def test_patch_levels_exact_near_and_unknown(spark):
    rows = [inst("a", version="15.0.4312.2"), inst("b", version="15.0.4400.1"), inst("c", version="11.0.7507.2"),
            inst("d", version="17.0.1.1")]
    out = {r.server_name: r for r in config.patch_levels(frame(spark, "instances", rows)).collect()}
    assert (out["a"].update_label, out["a"].exact) == ("SQL 2019 CU20", True)
    assert out["b"].update_label == "SQL 2019 CU27 (near)"
    assert out["c"].update_label == "Unknown build" and out["c"].release == "SQL Server 2012"
    assert out["d"].release == "SQL Server (ver 17)"

"""Reports whose input rows are derived from the session, request, property and file snapshots."""

import datetime as dt
import random

from helpers import frame, t

from fleetlens.operators import capacity, events, security, sessions


def req(server, ct, sid, blocker, cpu_ms=10, command="SELECT", start=None):
    return (server, ct, sid, blocker, "db", "suspended", command, "LCK_M_X" if blocker else None, 100, cpu_ms,
            5000, 1, 0, start or ct, 0.0, "0xAA", "0xBB", 0, -1)


def sess(server, ct, sid, login="app", open_tx=0, login_time=None, is_user=True, auth="SQL", db="db",
         host="host", program="prog"):
    return (server, ct, sid, is_user, login, host, program, db, "sleeping", open_tx, login_time or t(1),
            "10.0.0.1", auth, "0xCC")


def rings_by_brute_force(edges):
    """Rings of a waiter -> blocker map, found by walking from every session."""
    rings = set()
    for start in edges:
        seen, node = [], start
        while node in edges and node not in seen:
            seen.append(node)
            node = edges[node]
        if node in seen:
            rings.add(tuple(sorted(seen[seen.index(node):])))
    return rings


def test_blocking_cycles_match_a_brute_force_walk(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for snap in range(6):
        ct = t(3, snap)
        ids = list(range(1, 40))
        edges = {}
        for sid in ids:
            if rng.random() < 0.8:
                edges[sid] = rng.choice(ids + [100, 101])          # 100 and 101 are idle roots
        edges.pop(5, None)
        edges[5] = 5                                              # a session blocked by itself is not a ring
        for sid, blocker in edges.items():
            rows.append(req("s", ct, sid, blocker, cpu_ms=sid % 7))
        rows.append(req("s", ct, 60, 0))
        walk = {k: v for k, v in edges.items() if k != v}
        expected[ct] = rings_by_brute_force(walk)
    rows += rows[:5]                                              # re-sent copies
    got = sessions.blocking_cycles(frame(spark, "requests", rows), frame(spark, "sessions", [])).collect()
    by_snap = {}
    for r in got:
        by_snap.setdefault(r.collection_time, set()).add(tuple(r.members))
        assert r.cycle_id == min(r.members) and r.processes == len(r.members)
        assert r.victim_session_id in r.members
        assert r.victim_session_id % 7 == min(m % 7 for m in r.members)
    assert by_snap == {ct: rings for ct, rings in expected.items() if rings}


def test_blocking_cycles_victim_login_and_chain_without_ring(spark):
    ct = t(4, 9)
    rows = [req("s", ct, 1, 2, cpu_ms=50), req("s", ct, 2, 3, cpu_ms=5, command="UPDATE"), req("s", ct, 3, 1),
            req("s", ct, 10, 11), req("s", ct, 11, 12), req("s", ct, 12, 0)]
    rows[2] = req("s", ct, 3, 1, cpu_ms=90)
    sess_rows = [sess("s", ct, 2, login="etl")]
    out = sessions.blocking_cycles(frame(spark, "requests", rows), frame(spark, "sessions", sess_rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.cycle_id, r.processes, r.members) == (1, 3, [1, 2, 3])
    assert (r.victim_session_id, r.victim_login, r.victim_command) == (2, "etl", "UPDATE")


def test_open_transactions_age_is_the_start_of_the_open_run(spark):
    lt = t(1, 8)
    snaps = [t(2, 0), t(2, 4), t(2, 8), t(2, 12)]
    sess_rows = [
        sess("s", snaps[0], 51, open_tx=1, login_time=lt),
        sess("s", snaps[1], 51, open_tx=0, login_time=lt),     # committed: the run ends
        sess("s", snaps[2], 51, open_tx=2, login_time=lt),
        sess("s", snaps[3], 51, open_tx=1, login_time=lt),
        sess("s", snaps[3], 51, open_tx=1, login_time=lt),     # a re-sent copy
        sess("s", snaps[3], 52, open_tx=1, login_time=lt, is_user=False),
        sess("s", snaps[3], 53, open_tx=None, login_time=lt),
    ]
    req_rows = [req("s", snaps[0], 51, 0, start=snaps[0] - dt.timedelta(minutes=30))]
    s, r = frame(spark, "sessions", sess_rows), frame(spark, "requests", req_rows)
    out = sessions.open_transactions_from_snapshots(s, r).collect()
    tx_columns = ["server_name", "collection_time", "session_id", "transaction_id", "begin_time",
                  "type", "state", "log_bytes"]
    generic = sessions.open_transactions(sessions.transactions_from_sessions(s, r).select(*tx_columns), s, r)
    assert sorted(map(tuple, generic.collect())) == sorted(map(tuple, out))
    got = {(row.collection_time, row.session_id): row for row in out}
    assert set(got) == {(snaps[0], 51), (snaps[2], 51), (snaps[3], 51)}
    assert got[(snaps[0], 51)].age_s == 1800 and got[(snaps[0], 51)].request_status == "suspended"
    assert got[(snaps[2], 51)].age_s == 0
    assert got[(snaps[3], 51)].age_s == 4 * 3600 and got[(snaps[3], 51)].request_status == "idle"
    assert got[(snaps[3], 51)].type == "UNKNOWN" and got[(snaps[3], 51)].log_mb is None


def prop(server, ct, dbid, name, recovery="FULL", created=None, owner="0x01", state="ONLINE"):
    return (server, ct, dbid, name, state, recovery, "NOTHING", 160, None, "CHECKSUM", owner, created or t(1),
            False, False, False, False, 0, None)


def test_database_changes_between_daily_snapshots(spark):
    rows = [
        prop("s", t(2, 1), 5, "sales"), prop("s", t(2, 1), 6, "old"),
        prop("s", t(2, 1), 5, "sales"),                                          # a re-sent copy
        # no snapshot on the 3rd: the 4th is compared with the 2nd
        prop("s", t(4, 1, 5), 5, "sales", recovery="SIMPLE"),
        prop("s", t(4, 1, 6), 7, "new", created=t(3, 15)),
        prop("s", t(5, 1), 5, "sales", recovery="SIMPLE", owner=None),
        prop("s", t(5, 1), 7, "new", created=t(3, 15)),
        prop("s", t(5, 1), 8, "restored", created=t(1)),
        prop("u", t(2, 1), 9, "only_baseline"),
    ]
    out = events.database_changes(frame(spark, "db_props", rows)).collect()
    got = {(r.server_name, r.start_time, r.change, r.database_name, r.text, r.login_name) for r in out}
    assert len(got) == len(out)
    assert got == {
        ("s", t(3, 15), "CREATE", "new", None, "0x01"),
        ("s", t(4, 1, 6), "DROP", "old", None, None),
        ("s", t(4, 1, 5), "ALTER", "sales", "recovery_model: FULL -> SIMPLE", None),
        ("s", t(5, 1), "ALTER", "sales", "owner_sid: 0x01 -> null", None),
        ("s", t(5, 1), "CREATE", "restored", None, "0x01"),
    }


def test_login_events_count_each_session_once(spark):
    lt1, lt2 = t(2, 8), t(2, 20)
    rows = [sess("s", t(2, 9), 51, login="ann", login_time=lt1, db="sales"),
            sess("s", t(2, 13), 51, login="ann", login_time=lt1, db="hr"),      # the same session later
            sess("s", t(2, 21), 51, login="ann", login_time=lt2, db="sales"),   # id reused by a new login
            sess("s", t(2, 21), 1, login="sa", login_time=lt1, is_user=False),
            sess("s", t(2, 21), 60, login="bob", login_time=lt2, host=None, program=None)]
    out = {(r.user_name, r.database_name): r
           for r in events.event_activity(events.login_events(frame(spark, "sessions", rows))).collect()}
    assert set(out) == {("ann", "sales"), ("bob", "db")}
    ann = out[("ann", "sales")]
    assert ann.events == 2 and ann.first_seen == lt1 and ann.last_seen == lt2 and ann.span_h == 12.0
    assert ann.event_name == "login"


def test_login_audit_from_sessions(spark):
    ct = t(3, 12)
    rows = [sess("s", ct, 51, login="sa", auth="SQL"), sess("s", ct, 52, login="CORP\\ann", auth="KERBEROS"),
            sess("s", ct, 53, login="app", auth="SQL"), sess("s", ct, 54, login="app", auth="NTLM"),
            sess("s", ct, 55, login="##MS_Agent##", auth="SQL"), sess("s", ct, 1, login="sys", is_user=False)]
    out = {r.login_name: r for r in security.login_audit(security.logins_from_sessions(frame(spark, "sessions", rows)))
           .collect()}
    assert set(out) == {"sa", "CORP\\ann", "app"}
    assert out["sa"].password_risk == "SA_ENABLED" and out["sa"].migration_risk == "HIGH"
    assert out["app"].login_type == "SQL_LOGIN" and out["app"].migration_risk == "MEDIUM" and out["app"].password_risk is None
    assert out["CORP\\ann"].login_type == "WINDOWS_LOGIN" and out["CORP\\ann"].migration_risk == "LOW"


def test_temp_usage_from_file_snapshots(spark):
    ct = t(3, 1)
    rows = [("s", ct, 2, 1, "tempdb", "tempdev", "T:\\t.mdf", "ROWS", "PRIMARY", 1024, 256, -1, 64, False),
            ("s", ct, 2, 2, "tempdb", "templog", "T:\\t.ldf", "LOG", None, 128, None, -1, 10, True),
            ("s", ct, 5, 1, "sales", "sales", "D:\\s.mdf", "ROWS", "PRIMARY", 4096, 100, -1, 64, False)]
    out = {r.file_id: r for r in capacity.temp_usage(frame(spark, "db_files", rows)).collect()}
    assert set(out) == {1, 2}
    assert (out[1].size_mb, out[1].used_mb, out[1].free_mb, float(out[1].used_pct)) == (8.0, 2.0, 6.0, 25.0)
    assert out[1].user_mb is None and out[1].version_store_mb is None
    assert out[2].used_mb is None and out[2].free_mb is None and out[2].used_pct is None


def qs_plan(db, plan_id, text, internal=False):
    return ("s", t(30), db, plan_id, plan_id * 10, text, internal, False, 0, t(1), t(29))


def qs_run(db, plan_id, hour, executions, cpu, duration, reads):
    return ("s", t(30), db, plan_id, t(29, hour), t(29, hour + 1), executions, cpu, int(cpu), duration,
            int(duration), reads, 1.0)


def test_procedures_from_query_store(spark):
    from fleetlens.operators import workload
    plans = frame(spark, "qs_plans", [
        qs_plan("a", 1, "  exec dbo.usp_load @day = @p0"),
        qs_plan("a", 2, "EXECUTE dbo.usp_load;"),
        qs_plan("a", 3, "(@p0 int)SELECT * FROM t WHERE id = @p0"),
        qs_plan("a", 4, "SELECT 1 -- mentions EXEC dbo.usp_load"),
        qs_plan("a", 5, "EXEC sys.sp_internal", internal=True),
        qs_plan("a", 1, "  exec dbo.usp_load @day = @p0"),                   # a re-sent copy
    ])
    runtime = frame(spark, "qs_runtime", [
        qs_run("a", 1, 1, 10, 100.0, 1000.0, 5.0), qs_run("a", 1, 2, 30, 200.0, 3000.0, 7.0),
        qs_run("a", 1, 2, 30, 200.0, 3000.0, 7.0),                              # a re-sent copy
        qs_run("a", 2, 1, 1, 50.0, 500.0, 1.0), qs_run("a", 3, 1, 1, 10.0, 10.0, 1.0),
        qs_run("a", 5, 1, 9, 10.0, 10.0, 1.0)])
    procs = workload.procedure_profile(workload.procedures_from_query_store(plans, runtime)).collect()
    assert len(procs) == 1
    p = procs[0]
    assert (p.name, p.executions, p.elapsed_us, p.cpu_us, p.logical_reads) == ("dbo.usp_load", 41, 100500, 7050, 10 * 5 + 30 * 7 + 1 * 1)
    assert p.avg_elapsed_us == 100500 // 41 and p.logical_writes is None and p.rank == 1


def test_ring_trend_groups_rings_by_server_and_hour(spark):
    rings = spark.createDataFrame(
        [("s", t(3, 9, 5), 1, 2), ("s", t(3, 9, 5), 7, 3), ("s", t(4, 9, 40), 2, 2), ("s", t(4, 17), 4, 2),
         ("u", t(4, 9), 1, 5)],
        "server_name string, collection_time timestamp, cycle_id int, processes int")
    out = {(r.server_name, r.hour): r for r in sessions.ring_trend(rings).collect()}
    assert set(out) == {("s", 9), ("s", 17), ("u", 9)}
    r = out[("s", 9)]
    assert (r.rings, r.snapshots, r.sessions, r.largest) == (3, 2, 7, 3)
    assert (r.first_seen, r.last_seen) == (t(3, 9, 5), t(4, 9, 40))


def test_transaction_offenders_keep_the_longest_age_per_login(spark):
    rows = spark.createDataFrame(
        [("s", t(2, 0), 51, "ann", 600), ("s", t(2, 4), 51, "ann", 15000), ("s", t(2, 8), 52, "ann", 15000),
         ("s", t(2, 8), 60, "bob", 5), ("u", t(2, 8), 51, "ann", 1)],
        "server_name string, collection_time timestamp, session_id int, login_name string, age_s long")
    out = {(r.server_name, r.login_name): r for r in sessions.transaction_offenders(rows).collect()}
    ann = out[("s", "ann")]
    assert (ann.max_age_s, ann.max_age_session_id, ann.max_age_seen_at) == (15000, 52, t(2, 8))
    assert (ann.open_snapshots, ann.sessions, ann.last_seen) == (3, 2, t(2, 8))
    assert out[("u", "ann")].max_age_s == 1 and out[("s", "bob")].sessions == 1

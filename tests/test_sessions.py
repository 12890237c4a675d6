from helpers import frame, t

from fleetlens.operators import sessions


def req(server, ct, sid, blocker, wait_ms=1000, status="suspended"):
    return (server, ct, sid, blocker, "db", status, "SELECT", "LCK_M_X" if blocker else None, wait_ms, 1, 5000,
            1, 0, ct, 0.0, "0xAA", "0xBB", 0, -1)


def sess(server, ct, sid, login="app"):
    return (server, ct, sid, True, login, "host", "prog", "db", "sleeping", 0, ct, "10.0.0.1", "SQL", "0xCC")


def test_blocking_chains_levels_truncation_and_cycles(spark):
    ct = t(5, 12)
    rows = [req("a", ct, 100 + i, 100 + i - 1 if i else 0) for i in range(13)]   # 100 <- 101 <- ... <- 112
    rows[0] = req("a", ct, 100, 0, status="running")
    rows += [req("a", ct, 200, 201), req("a", ct, 201, 200)]                    # a cycle with no root
    rows += [req("a", ct, 301, 300), req("a", ct, 302, 300)]                    # idle root 300 (no request)
    rows += [req("a", ct, 400, 400)]                                            # blocks itself
    out = {r.session_id: r for r in sessions.blocking_chains(frame(spark, "requests", rows),
                                                             frame(spark, "sessions", [])).collect()}
    assert out[100].role == "ROOT" and out[100].truncated and out[100].level == 0
    assert out[110].level == 10 and out[110].role == "BLOCKER" and not out[110].truncated
    assert 111 not in out and 112 not in out
    assert out[105].direct_waiters == 1 and out[105].chain_id == 100
    assert 200 not in out and 201 not in out and 400 not in out
    assert out[300].role == "ROOT" and out[300].wait_ms is None and out[300].direct_waiters == 2
    assert out[301].role == "WAITER" and out[301].level == 1 and not out[300].truncated


def test_blocking_summary_and_participants(spark):
    ct = t(5, 12)
    rows = [req("a", ct, 10, 0, status="running"), req("a", ct, 11, 10, 2500), req("a", ct, 12, 10, 1500),
            req("a", ct, 13, 11, 900), req("a", ct, 21, 20, 4000)]
    sess_rows = [sess("a", ct, 10, "owner"), sess("a", ct, 20, "idle_owner")]
    summary = {r.blocker_session_id: r for r in sessions.blocking_summary(
        frame(spark, "requests", rows), frame(spark, "sessions", sess_rows)).collect()}
    assert (summary[10].waiters, summary[10].max_wait_s, summary[10].total_wait_s) == (2, 2, 4)
    assert summary[10].blocker_status == "running" and summary[10].blocker_login == "owner"
    assert summary[20].blocker_status == "idle" and summary[20].sql_handle == "0xCC"
    assert summary[11].waiters == 1
    part = {r.session_id: r for r in sessions.blocking_participants(
        frame(spark, "requests", rows), frame(spark, "sessions", sess_rows)).collect()}
    assert part[11].blocker_is_head and not part[13].blocker_is_head
    assert part[10].blocked_by == 0 and part[10].blocker_is_head is None
    assert part[20].blocked_by == 0 and part[20].wait_ms is None


def test_active_requests_rank_blockers_first(spark):
    ct = t(5, 12)
    rows = [req("a", ct, 10, 0), req("a", ct, 11, 10), req("a", ct, 12, 0)]
    rows[2] = rows[2][:10] + (99999,) + rows[2][11:]
    sess_rows = [sess("a", ct, 10), sess("a", ct, 11), sess("a", ct, 12)]
    out = sessions.active_requests(frame(spark, "requests", rows), frame(spark, "sessions", sess_rows))
    assert [r.session_id for r in out.orderBy("rank").collect()] == [10, 11, 12]


def test_approx_distinct_clients_within_five_percent(spark):
    ct = t(5, 12)
    rows = [("a", ct, i, True, f"login{i % 300}", "h", "p", "db", "sleeping", 0, ct, f"10.0.{i // 250}.{i % 250}",
             "SQL", None) for i in range(3000)]
    out = sessions.approx_distinct_clients(frame(spark, "sessions", rows)).first()
    assert abs(out.clients - 3000) <= 150 and abs(out.logins - 300) <= 15

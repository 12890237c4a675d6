"""Sessions, requests and blocking, per server snapshot.

Sessions and requests are snapshots taken at the same collection times.
Every join here is keyed by (server_name, collection_time, session_id), so
the work of one snapshot never mixes with another's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.common import statement_text, top_n
from fleetlens.operators.capacity import pages_mb
from fleetlens.session import storage_dir

SNAP = ["server_name", "collection_time"]
SESSION_KEY = SNAP + ["session_id"]


def dedupe_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.dropDuplicates(SESSION_KEY)


def dedupe_requests(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(SESSION_KEY)


def blocker_ids(requests: DataFrame) -> DataFrame:
    """Distinct sessions named as a blocker by some request of the same snapshot."""
    return (requests.filter(F.col("blocking_session_id") != 0)
            .select(*SNAP, F.col("blocking_session_id").alias("session_id")).distinct())


def active_requests(requests: DataFrame, sessions: DataFrame, sql_texts: DataFrame | None = None) -> DataFrame:
    """User requests with their session, ranked blockers first, then blocked, then by elapsed time.

    With ``sql_texts`` (server_name, sql_handle, text) each request also gets
    the statement it is running, cut from its batch at its UTF-16 offsets.
    """
    reqs = dedupe_requests(requests)
    users = dedupe_sessions(sessions.filter(F.col("is_user"))).select(*SESSION_KEY, "login_name", "host_name")
    blockers = blocker_ids(reqs).withColumn("is_blocker", F.lit(True))
    out = (reqs.join(users, SESSION_KEY)
           .join(blockers, SESSION_KEY, "left")
           .withColumn("is_blocker", F.coalesce("is_blocker", F.lit(False)))
           .withColumn("is_blocked", F.col("blocking_session_id") != 0))
    group = F.when(F.col("is_blocker"), 0).when(F.col("is_blocked"), 1).otherwise(2)
    w = Window.partitionBy(*SNAP).orderBy(group, F.col("elapsed_ms").desc(), F.col("session_id"))
    extra = []
    if sql_texts is not None:
        texts = sql_texts.dropDuplicates(["server_name", "sql_handle"]).select("server_name", "sql_handle", "text")
        out = out.join(texts, ["server_name", "sql_handle"], "left")
        extra = [statement_text(F.col("text"), F.col("start_offset"), F.col("end_offset")).alias("statement")]
    return out.select(*SESSION_KEY, "login_name", "host_name", "database_name", "status", "command",
                      "wait_type", "wait_ms", "elapsed_ms", "blocking_session_id", "is_blocker",
                      "is_blocked", F.row_number().over(w).cast("int").alias("rank"), *extra)


def active_sessions(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """All user sessions, idle ones included, with their request's wait and elapsed seconds."""
    reqs = dedupe_requests(requests).select(*SESSION_KEY, "command", "wait_ms", "elapsed_ms")
    users = dedupe_sessions(sessions.filter(F.col("is_user")))
    out = users.join(reqs, SESSION_KEY, "left")
    return out.select(*SESSION_KEY, "login_name", "host_name", "program_name", "database_name", "status",
                      "open_transactions", "command",
                      F.coalesce(F.expr("wait_ms div 1000"), F.lit(0)).cast("bigint").alias("wait_s"),
                      F.coalesce(F.expr("elapsed_ms div 1000"), F.lit(0)).cast("bigint").alias("elapsed_s"))


def connections_by_database(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Per snapshot and database: user sessions in total, running, in a transaction, blocked."""
    reqs = dedupe_requests(requests).select(
        *SESSION_KEY, F.col("status").alias("request_status"), "blocking_session_id")
    users = dedupe_sessions(sessions.filter(F.col("is_user")))
    out = users.join(reqs, SESSION_KEY, "left")
    return (out.groupBy(*SNAP, "database_name")
            .agg(F.count("*").alias("total"),
                 F.count_if(F.col("request_status").isin("running", "runnable", "suspended")).alias("running"),
                 F.count_if(F.col("open_transactions") > 0).alias("in_transaction"),
                 F.count_if(F.col("blocking_session_id") != 0).alias("blocked"),
                 F.countDistinct("login_name").alias("logins"),
                 F.min("login_time").alias("oldest_login")))


def blocking_summary(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per snapshot and direct blocker: waiter count and max and total wait in whole seconds.

    A blocker without a request is idle; its statement handle then comes
    from the session's last handle.
    """
    reqs = dedupe_requests(requests)
    sess = dedupe_sessions(sessions)
    waiters = reqs.filter((F.col("blocking_session_id") != 0)
                          & (F.col("blocking_session_id") != F.col("session_id")))
    agg = (waiters.groupBy(*SNAP, F.col("blocking_session_id").alias("blocker_session_id"))
           .agg(F.count("*").alias("waiters"),
                F.expr("max(wait_ms) div 1000").alias("max_wait_s"),
                F.expr("sum(wait_ms) div 1000").alias("total_wait_s")))
    breq = reqs.select(*SNAP, F.col("session_id").alias("blocker_session_id"),
                       F.col("status").alias("req_status"), F.col("sql_handle").alias("req_handle"))
    bses = sess.select(*SNAP, F.col("session_id").alias("blocker_session_id"),
                       F.col("login_name").alias("blocker_login"), "last_sql_handle")
    key = SNAP + ["blocker_session_id"]
    out = agg.join(breq, key, "left").join(bses, key, "left")
    return out.select(*key, "blocker_login",
                      F.coalesce("req_status", F.lit("idle")).alias("blocker_status"),
                      F.when(F.col("req_status").isNull(), F.col("last_sql_handle"))
                      .otherwise(F.col("req_handle")).alias("sql_handle"),
                      "waiters", F.col("max_wait_s").cast("bigint"), F.col("total_wait_s").cast("bigint"))


def blocking_participants(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions that block or are blocked, flagging blocked sessions whose blocker is a head."""
    reqs = dedupe_requests(requests)
    blocked = reqs.filter(F.col("blocking_session_id") != 0).select(*SESSION_KEY)
    ids = blocked.unionByName(blocker_ids(reqs)).distinct()
    mine = reqs.select(*SESSION_KEY, "blocking_session_id", "wait_ms")
    theirs = reqs.select(*SNAP, F.col("session_id").alias("blocked_by"),
                         F.col("blocking_session_id").alias("blocker_blocked_by"))
    logins = dedupe_sessions(sessions).select(*SESSION_KEY, "login_name")
    out = (ids.join(mine, SESSION_KEY, "left")
           .withColumn("blocked_by", F.coalesce("blocking_session_id", F.lit(0)))
           .join(theirs, SNAP + ["blocked_by"], "left")
           .join(logins, SESSION_KEY, "left"))
    head = F.when(F.col("blocked_by") != 0,
                  F.coalesce(F.col("blocker_blocked_by"), F.lit(0)) == 0)
    return out.select(*SESSION_KEY, "login_name", F.col("blocked_by").cast("int"), "wait_ms",
                      head.alias("blocker_is_head"))


def blocking_chains(requests: DataFrame, sessions: DataFrame, max_depth: int = 10) -> DataFrame:
    """Blocking trees from their unblocked roots, with level, role and direct waiter count.

    Each session has at most one blocker, so the waiter edges form trees
    (plus cycles, which have no root and are left out).  The walk is one
    frontier join per level, keyed by snapshot and session, and stops when a
    level is empty.  Each frontier is checkpointed to the session's
    checkpoint folder, which cuts the lineage so a level never recomputes
    the levels before it.  Members deeper than ``max_depth`` are omitted and
    their root is marked truncated.
    """
    reqs = dedupe_requests(requests)
    edges = (reqs.filter((F.col("blocking_session_id") != 0)
                         & (F.col("blocking_session_id") != F.col("session_id")))
             .select(*SNAP, F.col("session_id").alias("waiter"), F.col("blocking_session_id").alias("blocker")))
    direct = edges.groupBy(*SNAP, F.col("blocker").alias("session_id")).agg(
        F.count("*").alias("direct_waiters"))
    not_root = reqs.filter(F.col("blocking_session_id") != 0).select(*SESSION_KEY)
    roots = (direct.select(*SESSION_KEY).join(not_root, SESSION_KEY, "left_anti")
             .select(*SNAP, F.col("session_id").alias("chain_id"), "session_id",
                     F.lit(0).alias("level")))
    storage_dir(reqs.sparkSession)
    frontier = roots.checkpoint()
    members = frontier
    for level in range(1, max_depth + 1):
        if frontier.isEmpty():
            break
        frontier = (frontier.withColumnRenamed("session_id", "blocker")
                    .join(edges, SNAP + ["blocker"])
                    .select(*SNAP, "chain_id", F.col("waiter").alias("session_id"),
                            F.lit(level).alias("level"))
                    .checkpoint())
        members = members.unionByName(frontier)
    beyond = (frontier.join(direct, SESSION_KEY, "left_semi")
              .select(*SNAP, "chain_id").distinct().withColumn("cut", F.lit(True)))
    waits = reqs.select(*SESSION_KEY, "wait_ms")
    out = (members.join(direct, SESSION_KEY, "left")
           .join(waits, SESSION_KEY, "left")
           .join(beyond, SNAP + ["chain_id"], "left")
           .withColumn("direct_waiters", F.coalesce("direct_waiters", F.lit(0)).cast("bigint")))
    role = (F.when(F.col("level") == 0, "ROOT").when(F.col("direct_waiters") > 0, "BLOCKER")
            .otherwise("WAITER"))
    truncated = (F.col("level") == 0) & F.coalesce(F.col("cut"), F.lit(False))
    return out.select(*SNAP, F.col("chain_id").cast("int"), F.col("session_id").cast("int"),
                      F.col("level").cast("int"), role.alias("role"), "direct_waiters", "wait_ms",
                      truncated.alias("truncated"))


def operation_progress(requests: DataFrame) -> DataFrame:
    """Running backups, restores and file shrinks with percent done and expected finish."""
    cmd = F.upper(F.col("command"))
    reqs = dedupe_requests(requests.filter(
        cmd.startswith("BACKUP") | cmd.startswith("RESTORE") | cmd.startswith("DBCCFILESCOMPACT")))
    remaining_us = (F.col("elapsed_ms").cast("double") * 100.0 / F.col("percent_complete") * 1000.0)
    finish = F.when(F.col("percent_complete") > 0,
                    F.timestamp_micros(F.unix_micros("start_time") + remaining_us.cast("bigint")))
    return reqs.select(*SESSION_KEY, "command", "database_name", "percent_complete",
                       F.expr("elapsed_ms div 1000").cast("bigint").alias("elapsed_s"),
                       finish.alias("expected_finish"))


def approx_distinct_clients(sessions: DataFrame, log2_size: int = 14) -> DataFrame:
    """Approximate distinct client addresses and logins per server and UTC day.

    Sketches merge across partitions, so one busy server's rows are combined
    map-side instead of being shipped for an exact distinct.  A sketch of 2^14 counters is
    off by about 1%, and exact for a few hundred values.
    """
    def distinct(name: str):
        # Sketches leave out empty strings, which are values like others here.
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(name)), F.lit(log2_size)))

    return sessions.groupBy("server_name", F.to_date("collection_time").alias("day")).agg(
        distinct("client_address").alias("clients"), distinct("login_name").alias("logins"))


def login_activity(sessions: DataFrame) -> DataFrame:
    """Per login seen in sessions: session count, first and last login, latest client details."""
    distinct = sessions.dropDuplicates(["server_name", "session_id", "login_time"])
    return (distinct.groupBy("server_name", "login_name")
            .agg(F.count("*").alias("sessions"),
                 F.min("login_time").alias("first_login"), F.max("login_time").alias("last_login"),
                 F.max_by(F.struct("host_name", "program_name"), F.struct("login_time", "session_id"))
                 .alias("last"))
            .select("server_name", "login_name", "sessions", "first_login", "last_login",
                    F.col("last.host_name").alias("last_host"),
                    F.col("last.program_name").alias("last_program")))


# Transaction type and state codes.
TRANSACTION_TYPES = {1: "READ_WRITE", 2: "READ_ONLY", 3: "SYSTEM", 4: "DISTRIBUTED"}
TRANSACTION_STATES = {0: "NOT_INITIALIZED", 1: "INITIALIZED", 2: "ACTIVE", 3: "ENDED", 4: "COMMIT_STARTED",
                      5: "PREPARED", 6: "COMMITTED", 7: "ROLLING_BACK", 8: "ROLLED_BACK"}


def _decode(col: str, mapping: dict[int, str]):
    expr = None
    for code, name in mapping.items():
        expr = F.when(F.col(col) == code, name) if expr is None else expr.when(F.col(col) == code, name)
    return expr.otherwise("UNKNOWN")


def open_transactions(transactions: DataFrame, sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Per snapshot, open user transactions with age in seconds, decoded type and state, and log MB, oldest first.

    Rank 1 is the oldest (ties: transaction id, then session id).
    """
    transactions = transactions.dropDuplicates([*SESSION_KEY, "transaction_id"]).withColumnRenamed("log_bytes_used", "log_bytes")
    users = dedupe_sessions(sessions.filter(F.col("is_user"))).select(*SESSION_KEY, "database_name", "login_name", "host_name",
                                                                      "program_name")
    reqs = dedupe_requests(requests).select(*SESSION_KEY, F.col("status").alias("request_status"))
    return _ranked_transactions(transactions.join(users, SESSION_KEY).join(reqs, SESSION_KEY, "left"))


def _ranked_transactions(out: DataFrame) -> DataFrame:
    out = out.withColumn("age_s", F.unix_seconds("collection_time") - F.unix_seconds("begin_time"))
    w = Window.partitionBy(*SNAP).orderBy(F.col("begin_time"), F.col("transaction_id"), F.col("session_id"))
    return out.select(*SESSION_KEY, "transaction_id", "database_name", "login_name", "host_name", "program_name",
                      F.coalesce("request_status", F.lit("idle")).alias("request_status"), "begin_time", "age_s",
                      _decode("type", TRANSACTION_TYPES).alias("type"), _decode("state", TRANSACTION_STATES)
                      .alias("state"), (F.col("log_bytes") / 1048576.0).alias("log_mb"),
                      F.row_number().over(w).cast("int").alias("rank"))


def transactions_from_sessions(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """The ``transactions`` rows that session snapshots reveal: user sessions with open transactions.

    A session (server, id, login time) is followed through its snapshots.
    Its transaction has been open at least since the first snapshot of the
    current run of snapshots in which it held an open transaction, and at
    least since the start of the request it is running; ``begin_time`` is
    the earlier of the two, so ages are lower bounds.  Id, type, state and
    log use are not in the snapshots and stay null.  Rows also carry the
    session's login, host and program and the request's status.

    The sessions are shuffled once, by session: a re-sent copy sits next to
    its original in time order and is dropped, and the run is found with
    windows over that same partitioning, bounded by one session's snapshots.
    """
    per_session = Window.partitionBy("server_name", "session_id", "login_time").orderBy("collection_time")
    sess = (sessions.filter(F.col("is_user"))
            .withColumn("copy", F.lag("collection_time").over(per_session).eqNullSafe(F.col("collection_time")))
            .filter(~F.col("copy")))
    closed = F.when(F.coalesce(F.col("open_transactions"), F.lit(0)) <= 0, 1).otherwise(0)
    runs = sess.select(*SESSION_KEY, "database_name", "open_transactions", "login_time", "login_name", "host_name",
                       "program_name",
                       F.sum(closed).over(per_session.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                       .alias("run"))
    open_rows = runs.filter(F.col("open_transactions") > 0)
    per_run = Window.partitionBy("server_name", "session_id", "login_time", "run")
    started = dedupe_requests(requests).select(*SESSION_KEY, F.col("start_time").alias("request_start"),
                                               F.col("status").alias("request_status"))
    out = (open_rows.withColumn("open_since", F.min("collection_time").over(per_run))
           .join(started, SESSION_KEY, "left"))
    return out.select(*SESSION_KEY, F.lit(None).cast("bigint").alias("transaction_id"), "database_name",
                      F.least("open_since", "request_start").alias("begin_time"),
                      F.lit(None).cast("int").alias("type"), F.lit(None).cast("int").alias("state"),
                      F.lit(None).cast("bigint").alias("log_bytes"), "login_name", "host_name", "program_name",
                      "request_status")


def open_transactions_from_snapshots(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """``open_transactions`` over the transactions that the session snapshots reveal.

    The derived rows already carry their session and request details, so
    the snapshots are not joined a second time.
    """
    return _ranked_transactions(transactions_from_sessions(sessions, requests))


def transaction_offenders(open_tx: DataFrame) -> DataFrame:
    """Per server and login: who holds transactions open longest.

    ``open_tx`` is the output of ``open_transactions``.  Per (server, login):
    the longest age seen, the session and snapshot it was seen in, the
    number of snapshots with an open transaction, the distinct sessions
    involved, and the last time one was open.  Ties on the age go to the
    later snapshot, then the higher session id.
    """
    worst = F.struct("age_s", "collection_time", "session_id")
    return (open_tx.groupBy("server_name", "login_name")
            .agg(F.max(worst).alias("w"), F.count("*").alias("open_snapshots"),
                 F.count_distinct("session_id").alias("sessions"), F.max("collection_time").alias("last_seen"))
            .select("server_name", "login_name", F.col("w.age_s").alias("max_age_s"),
                    F.col("w.session_id").alias("max_age_session_id"),
                    F.col("w.collection_time").alias("max_age_seen_at"), "open_snapshots", "sessions", "last_seen"))


def blocking_cycles(requests: DataFrame, sessions: DataFrame, max_length: int | None = None) -> DataFrame:
    """Blocking cycles per snapshot: sessions that wait on each other in a ring, i.e. a deadlock in progress.

    Each waiting session has one blocker, so per snapshot the wait edges form
    a functional graph; every session either leads to an unblocked root or
    into exactly one ring.  The walk doubles its stride each step
    (pointer jumping) and carries the smallest session id passed, so after
    ``k`` steps every session knows the session ``2**k`` hops ahead and the
    least id on the way; sessions whose walk ends at a root drop out.  With
    ``2**k`` above the number of waiting sessions of the busiest snapshot
    (computed, or ``max_length``), the sessions left lie in a ring or on a
    tail into one, and the session ``2**k`` hops ahead is on the ring.  Ring
    members are the sessions reached that way; the ring is named by its
    least member.  Each step is one join keyed by snapshot and session and
    is checkpointed.

    One row per ring: snapshot, ``cycle_id`` (least member), member count,
    sorted members, and a victim: the member with the least CPU used, which
    is the cheapest to roll back, with its login and command.
    """
    # Ring members all wait, so only waiting requests are deduplicated and shuffled.
    reqs = dedupe_requests(requests.filter((F.col("blocking_session_id") != 0)
                                           & (F.col("blocking_session_id") != F.col("session_id"))))
    edges = reqs.select(*SNAP, "session_id", F.col("blocking_session_id").alias("ahead"))
    if max_length is None:
        biggest = edges.groupBy(*SNAP).count().agg(F.max("count")).first()[0] or 0
    else:
        biggest = max_length
    storage_dir(reqs.sparkSession)
    # A walk that reaches a session with no blocker, or one already known to
    # reach one, ends; the inner join drops such sessions, so the state
    # shrinks to the ring components as the stride grows.
    state = edges.select(*SESSION_KEY, "ahead", F.least("session_id", "ahead").alias("low")).checkpoint()
    stride = 1
    while stride <= biggest and not state.isEmpty():
        nxt = state.select(*SNAP, F.col("session_id").alias("ahead"), F.col("ahead").alias("ahead2"),
                           F.col("low").alias("low2"))
        state = (state.join(nxt, SNAP + ["ahead"])
                 .select(*SESSION_KEY, F.col("ahead2").alias("ahead"), F.least("low", "low2").alias("low"))
                 .checkpoint())
        stride *= 2
    on_ring = state.select(*SNAP, F.col("ahead").alias("session_id")).distinct()
    # Walking 2**k from a ring member covers its whole ring, so ``low`` is the ring's least member.
    ring = on_ring.join(state.select(*SESSION_KEY, F.col("low").alias("cycle_id")), SESSION_KEY)
    # Only ring members' sessions are looked up: the semi join runs before copy removal, so the
    # session table is not shuffled whole (the ring keys are broadcast when their measured size allows).
    members = dedupe_sessions(sessions.join(ring.select(*SESSION_KEY), SESSION_KEY, "left_semi"))
    who = (ring.join(reqs.select(*SESSION_KEY, "cpu_ms", "command", "wait_type"), SESSION_KEY, "left")
           .join(members.select(*SESSION_KEY, "login_name"), SESSION_KEY, "left"))
    return (who.groupBy(*SNAP, "cycle_id")
            .agg(F.count("*").alias("processes"), F.sort_array(F.collect_list("session_id")).alias("members"),
                 F.min_by(F.struct("session_id", "login_name", "command", "wait_type"),
                          F.struct(F.coalesce("cpu_ms", F.lit(0)), "session_id")).alias("victim"))
            .select(*SNAP, F.col("cycle_id").cast("int"), F.col("processes").cast("int"), "members",
                    F.col("victim.session_id").cast("int").alias("victim_session_id"),
                    F.col("victim.login_name").alias("victim_login"),
                    F.col("victim.command").alias("victim_command"),
                    F.col("victim.wait_type").alias("victim_wait_type")))


def ring_trend(rings: DataFrame) -> DataFrame:
    """Blocking rings per server and UTC hour of day over the whole history.

    ``rings`` is the output of ``blocking_cycles``.  Per (server, hour):
    rings seen, snapshots with at least one ring, sessions caught in rings,
    the largest ring, and the first and last time one was seen, so the hours
    prone to deadlocks stand out.  Ring rows are few, and each group's
    counts combine map-side.
    """
    return (rings.groupBy("server_name", F.hour("collection_time").alias("hour"))
            .agg(F.count("*").alias("rings"), F.count_distinct("collection_time").alias("snapshots"),
                 F.sum("processes").alias("sessions"), F.max("processes").alias("largest"),
                 F.min("collection_time").alias("first_seen"), F.max("collection_time").alias("last_seen")))


def temp_consumers(temp_space: DataFrame, sessions: DataFrame, requests: DataFrame, last_system_session: int = 50) -> DataFrame:
    """User sessions by the temp space that they allocated, gross and net of what they gave back."""
    allocated = F.col("user_alloc_pages") + F.col("internal_alloc_pages")
    freed = F.col("user_dealloc_pages") + F.col("internal_dealloc_pages")
    space = temp_space.filter((F.col("session_id") > last_system_session) & (allocated > 0)).dropDuplicates(SESSION_KEY)
    current = dedupe_requests(requests).select(*SESSION_KEY, F.col("database_name").alias("active_database"), "wait_type")
    rows = space.join(dedupe_sessions(sessions).select(*SESSION_KEY, "login_name"), SESSION_KEY).join(current, SESSION_KEY, "left")
    return top_n(rows, SNAP, [allocated.desc(), F.col("session_id")], None).select(
        *SESSION_KEY, "login_name", "active_database", "wait_type", pages_mb(F.col("user_alloc_pages")).alias("user_mb"),
        pages_mb(F.col("internal_alloc_pages")).alias("internal_mb"), pages_mb(allocated).alias("total_mb"),
        pages_mb(allocated - freed).alias("net_mb"), "rank")

"""Event reports: deadlock reports, trace-session activity, schema changes, host events, trace sessions.

Event documents are parsed with a declared schema, so only the fields asked for
are kept, and one that cannot be read does not stop the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.common import top_n, ts_lit, whole_units_between

DEADLOCK = ("`victim-list` struct<victimProcess: array<struct<_id: string>>>, `process-list` struct<process: "
            "array<struct<_id: string, _spid: string, _loginname: string, inputbuf: string>>>")
DEADLOCK_EVENT = f"data array<struct<value: struct<deadlock: struct<{DEADLOCK}>>>>, {DEADLOCK}, _corrupt_record string"


def deadlock_events(xml_events: DataFrame, latest: int | None = None) -> DataFrame:
    """One row per deadlock report: time, process count, and the first victim's process, session, login and statement.

    ``position`` counts each server's reports from the latest; ``latest`` keeps only
    so many of them (a summary uses 50).  Copies count once.  A document may be the
    whole event or the bare ``<deadlock>`` graph.  One that cannot be read still
    gives its row, without any of its contents.  Line breaks in the statement become spaces.
    """
    reports = xml_events.filter(F.col("event_name") == "xml_deadlock_report").dropDuplicates(["server_name", "event_time", "xml"])
    event = F.from_xml("xml", DEADLOCK_EVENT, {"ignoreSurroundingSpaces": "false", "columnNameOfCorruptRecord": "_corrupt_record"})
    read = reports.withColumn("event", event).select(
        "server_name", "event_time", "xml", (F.col("event").isNotNull() & F.col("event._corrupt_record").isNull()).alias("readable"),
        F.coalesce(F.get(F.filter("event.data", lambda d: d.value.deadlock.isNotNull()), F.lit(0)).value.deadlock,
                   F.struct("event.`victim-list`", "event.`process-list`")).alias("deadlock"))
    processes = F.when(F.col("readable"), F.coalesce("deadlock.process-list.process", F.array()))
    read = read.select("server_name", "event_time", "xml", processes.alias("processes"),
                       F.when(F.col("readable"), F.get("deadlock.victim-list.victimProcess", F.lit(0))["_id"]).alias("victim_process"))
    victim = F.get(F.filter("processes", lambda p: p["_id"] == F.col("victim_process")), F.lit(0))
    found = read.select(
        "server_name", "event_time", "xml", F.when(F.col("processes").isNotNull(), F.size("processes")).alias("process_count"),
        "victim_process", victim.alias("victim"))
    ranked = top_n(found, ["server_name"], [F.col("event_time").desc(), F.col("xml")], latest, "position")
    return ranked.select(
        "server_name", "event_time", "process_count", "victim_process", F.col("victim._spid").try_cast("int").alias("victim_session"),
        F.col("victim._loginname").alias("victim_login"), F.translate("victim.inputbuf", "\r\n", "  ").alias("victim_statement"), "position")


def event_activity(events: DataFrame) -> DataFrame:
    """Events (server_name, event_time, event_name, database_name, user_name, host_name, application)
    grouped by all but the time: count, first and last seen and span in hours.

    The count, min and max are combined map-side, so a busy server's events
    are reduced before the shuffle.
    """
    agg = events.groupBy("server_name", "event_name", "database_name", "user_name", "host_name", "application").agg(
        F.count("*").alias("events"), F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))
    return agg.withColumn("span_h", (F.unix_seconds("last_seen") - F.unix_seconds("first_seen")) / 3600.0)


def login_events(sessions: DataFrame) -> DataFrame:
    """One ``login`` event per user session seen in the session snapshots.

    A session is identified by (server, session id, login time); it is seen in
    every snapshot it lives through, so it counts once, with the database,
    host and application of its first snapshot.
    """
    users = sessions.filter(F.col("is_user"))
    first = (users.groupBy("server_name", "session_id", "login_time")
             .agg(F.min_by(F.struct("database_name", "login_name", "host_name", "program_name"),
                           "collection_time").alias("s")))
    return first.select("server_name", F.col("login_time").alias("event_time"), F.lit("login").alias("event_name"),
                        F.col("s.database_name").alias("database_name"), F.col("s.login_name").alias("user_name"),
                        F.col("s.host_name").alias("host_name"), F.col("s.program_name").alias("application"))


# Database properties compared between consecutive daily snapshots for ALTER events.
DATABASE_PROPERTIES = ["state", "recovery_model", "compatibility_level", "collation", "page_verify", "owner_sid",
                       "read_only", "auto_shrink", "auto_close", "is_encrypted"]


def database_changes(db_props: DataFrame) -> DataFrame:
    """CREATE, DROP and ALTER events of databases, from consecutive daily property snapshots.

    Output has the columns of ``schema_changes``.  A server's snapshot is its
    UTC day; each day is compared with the server's previous snapshot day (a
    missed day is bridged).  A database (id and name) present now but not
    before is a CREATE at its creation time when that falls after the
    previous snapshot, else at the snapshot; one present before but not now
    is a DROP at the snapshot; each changed property is an ALTER whose text
    reads ``property: old -> new``.  The first snapshot of a server is the
    baseline and emits nothing.  The actor of a CREATE is the owner.

    The rows are shuffled once, by database: re-sent copies are dropped and
    each database's previous and next snapshot days are read with one window
    over its own days.  The server's snapshot days (one row per server and
    day) come from a map-side aggregate and are joined on (server, day).
    """
    key = ["server_name", "database_id", "database_name"]
    # Both windows are partitioned by database, so they share one shuffle; a
    # copy sits next to its original in time order and is dropped.
    by_time = Window.partitionBy(*key).orderBy("collection_time")
    per_db = Window.partitionBy(*key).orderBy("day")
    rows = (db_props.withColumn("day", F.to_date("collection_time"))
            .withColumn("copy", F.lag("collection_time").over(by_time).eqNullSafe(F.col("collection_time")))
            .filter(~F.col("copy")))
    props = [F.col(c).cast("string") for c in DATABASE_PROPERTIES]
    rows = rows.select(*key, "day", "collection_time", "created_at",
                       *[c.alias(n) for c, n in zip(props, DATABASE_PROPERTIES)],
                       F.lag("day").over(per_db).alias("db_prev_day"), F.lead("day").over(per_db).alias("db_next_day"),
                       *[F.lag(c).over(per_db).alias("prev_" + n) for c, n in zip(props, DATABASE_PROPERTIES)])
    per_server = Window.partitionBy("server_name").orderBy("day")
    days = (db_props.groupBy("server_name", F.to_date("collection_time").alias("day"))
            .agg(F.max("collection_time").alias("snapshot_time")))
    days = days.select("server_name", "day", F.lag("day").over(per_server).alias("prev_day"),
                       F.lag("snapshot_time").over(per_server).alias("prev_time"),
                       F.lead("day").over(per_server).alias("next_day"),
                       F.lead("snapshot_time").over(per_server).alias("next_time"))
    dated = rows.join(days, ["server_name", "day"])
    compared = F.col("prev_day").isNotNull() & F.col("db_prev_day").eqNullSafe(F.col("prev_day"))
    created = F.col("prev_day").isNotNull() & ~F.col("db_prev_day").eqNullSafe(F.col("prev_day"))
    dropped = F.col("next_day").isNotNull() & ~F.col("db_next_day").eqNullSafe(F.col("next_day"))
    none = F.lit(None).cast("string")

    def event(change: str, at, actor, text):
        return F.struct(F.lit(change).alias("change"), at.alias("start_time"), actor.alias("login_name"),
                        text.alias("text"))

    create_time = F.when(F.col("created_at") > F.col("prev_time"), F.col("created_at")) \
        .otherwise(F.col("collection_time"))
    alters = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("prev_" + c)),
                                       F.concat_ws("", F.lit(c + ": "), F.coalesce(F.col("prev_" + c), F.lit("null")),
                                                   F.lit(" -> "), F.coalesce(F.col(c), F.lit("null"))))
                                for c in DATABASE_PROPERTIES]), lambda x: x.isNotNull())
    empty = F.array().cast("array<struct<change:string,start_time:timestamp,login_name:string,text:string>>")
    before = (F.when(created, F.array(event("CREATE", create_time, F.col("owner_sid"), none)))
              .when(compared, F.transform(alters, lambda a: event("ALTER", F.col("collection_time"), none, a)))
              .otherwise(empty))
    after = F.when(dropped, F.array(event("DROP", F.col("next_time"), none, none))).otherwise(empty)
    out = dated.select("server_name", "database_name", F.explode(F.concat(before, after)).alias("e"))
    return out.select("server_name", F.lit(None).cast("bigint").alias("event_id"), F.col("e.start_time"),
                      F.col("e.change"), "database_name", F.col("database_name").alias("object_name"),
                      F.col("e.login_name"), F.lit(None).cast("string").alias("host_name"),
                      F.lit(None).cast("string").alias("application"), F.col("e.text"))


def recent_host_events(host_events: DataFrame, as_of=None, hours: int = 24, n: int = 50) -> DataFrame:
    """The latest ``n`` errors and warnings of each operating system log in the last ``hours``, with their message's first line."""
    now = ts_lit(as_of)
    recent = host_events.filter(F.col("level").isin("Critical", "Error", "Warning") & F.col("logged_at").between(now - F.expr(f"INTERVAL {hours} HOURS"), now))
    first_line = F.trim(F.regexp_extract("message", r"^\s*([^\r\n]*)", 1))
    rows = recent.dropDuplicates(["record_id"])
    return top_n(rows, ["server_name", "log_name"], [F.col("logged_at").desc(), F.col("record_id").desc()], n).select(
        "server_name", "log_name", "record_id", "logged_at", "level", "source", "event_code", first_line.alias("message"), "rank")


# Trace sessions that ship with the server, and targets that cost it something.
BUILT_IN_TRACE_SESSIONS = ("system_health", "AlwaysOn_health", "telemetry_xevents", "hkenginexesession", "sp_server_diagnostics_session")
COSTLY_TARGETS = ("asynchronous_file_target", "ring_buffer")


def trace_session_audit(trace_sessions: DataFrame, as_of=None) -> DataFrame:
    """Which trace sessions run, since when, and which ones add load."""
    targets = F.coalesce("targets", F.array())
    return trace_sessions.dropDuplicates(["server_name", "session_name"]).select(
        "server_name", "session_name", F.col("started_at").isNotNull().alias("running"),
        whole_units_between(F.col("started_at"), ts_lit(as_of), 3600).alias("running_h"),
        F.array_sort(F.array_distinct(targets)).alias("targets"), "dropped_events",
        F.col("session_name").isin(*BUILT_IN_TRACE_SESSIONS).alias("built_in"),
        F.arrays_overlap(targets, F.array(*map(F.lit, COSTLY_TARGETS))).alias("overhead"))


TRACE_EVENT = "action array<struct<_name: string, value: string>>"


def trace_activity(xml_events: DataFrame) -> DataFrame:
    """Extended events grouped by event, database, user, host and application, with first and last seen.

    The domain user is preferred to the login; what an event does not record is null.
    """
    actions = F.coalesce(F.from_xml("xml", TRACE_EVENT)["action"], F.array())
    rows = xml_events.dropDuplicates(["server_name", "event_time", "event_name", "xml"]).withColumn("actions", actions)

    def action(name: str):
        value = F.get(F.filter("actions", lambda a: a["_name"] == name), F.lit(0))["value"]
        return F.nullif(value, F.lit(""))

    return event_activity(rows.select(
        "server_name", "event_time", "event_name", action("database_name").alias("database_name"),
        F.coalesce(action("nt_username"), action("username")).alias("user_name"),
        action("client_hostname").alias("host_name"), action("client_app_name").alias("application")))


# Classes of trace events.
OBJECT_CHANGES = {46: "CREATE", 47: "DROP", 164: "ALTER"}
FILE_GROWTHS = {92: "DATA", 93: "LOG"}


def _classified(trace_events: DataFrame, classes: dict[int, str], name: str) -> DataFrame:
    names = F.create_map(*[F.lit(x) for pair in classes.items() for x in pair])
    rows = trace_events.filter(F.col("event_class").isin(*classes)).dropDuplicates(["trace_id"])
    return rows.withColumn(name, F.try_element_at(names, "event_class"))


def schema_changes(trace_events: DataFrame) -> DataFrame:
    """Objects created, dropped and altered, by whom and with which statement."""
    return _classified(trace_events, OBJECT_CHANGES, "change").select(
        "trace_id", "server_name", "start_time", "change", F.nullif("database_name", F.lit("")).alias("database_name"), "object_name", "login_name", "text")


def growth_events(trace_events: DataFrame) -> DataFrame:
    """Files that grew by themselves: how much, how long it took, and on which weekday and hour."""
    return _classified(trace_events, FILE_GROWTHS, "file_type").select(
        "trace_id", "server_name", "start_time", F.nullif("database_name", F.lit("")).alias("database_name"), "file_name", "file_type",
        (F.col("pages") * 8 / 1024).alias("mb_grown"), (F.col("duration_us") / 1000).alias("duration_ms"),
        F.date_format("start_time", "EEEE").alias("weekday"), F.hour("start_time").alias("hour"))

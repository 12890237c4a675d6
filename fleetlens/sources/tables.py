"""Declared schemas of the exported telemetry tables and a reader for them.

Reading with a declared schema (instead of inferring one) keeps column types
stable across exports and lets Parquet prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, TS, I, L, B, D = (T.StringType(), T.TimestampType(), T.IntegerType(), T.LongType(),
                     T.BooleanType(), T.DoubleType())
LSN = T.DecimalType(25, 0)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "instances": _schema(
        ("server_name", S), ("collection_time", TS), ("version", S), ("edition", S),
        ("collation", S), ("is_clustered", B), ("start_time", TS), ("cpu_count", I),
        ("hyperthread_ratio", I), ("numa_nodes", I), ("memory_kb", L), ("committed_kb", L),
        ("memory_model", S), ("max_server_memory_mb", L), ("max_dop", I),
        ("cost_threshold", I), ("instant_file_init", B), ("force_encryption", B)),
    "wait_stats": _schema(
        ("server_name", S), ("collection_time", TS), ("wait_type", S), ("start_time", TS),
        ("waiting_tasks_count", L), ("wait_time_ms", L), ("max_wait_time_ms", L),
        ("signal_wait_time_ms", L)),
    "error_log": _schema(
        ("event_id", L), ("server_name", S), ("collection_time", TS), ("log_time", TS),
        ("process", S), ("text", S)),
    "backups": _schema(
        ("backup_id", L), ("server_name", S), ("collection_time", TS), ("database_name", S),
        ("type", S), ("started_at", TS), ("finished_at", TS), ("first_lsn", LSN),
        ("last_lsn", LSN), ("bytes", L), ("compressed_bytes", L), ("is_damaged", B),
        ("key_algorithm", S), ("device_path", S)),
    "db_props": _schema(
        ("server_name", S), ("collection_time", TS), ("database_id", I), ("database_name", S),
        ("state", S), ("recovery_model", S), ("log_reuse_wait", S), ("compatibility_level", I),
        ("collation", S), ("page_verify", S), ("owner_sid", S), ("created_at", TS),
        ("read_only", B), ("auto_shrink", B), ("auto_close", B), ("is_encrypted", B),
        ("encryption_state", I), ("last_check", TS)),
    "db_files": _schema(
        ("server_name", S), ("collection_time", TS), ("database_id", I), ("file_id", I),
        ("database_name", S), ("logical_name", S), ("path", S), ("file_type", S),
        ("filegroup", S), ("size_pages", L), ("used_pages", L), ("max_pages", L),
        ("growth", L), ("is_percent_growth", B)),
    "jobs": _schema(
        ("job_id", S), ("server_name", S), ("collection_time", TS), ("name", S),
        ("enabled", B), ("owner_sid", S), ("created_at", TS)),
    "job_runs": _schema(
        ("run_id", L), ("server_name", S), ("collection_time", TS), ("job_id", S),
        ("step_id", I), ("step_name", S), ("run_status", I), ("run_date", I),
        ("run_time", I), ("run_duration", I), ("message", S)),
    "sessions": _schema(
        ("server_name", S), ("collection_time", TS), ("session_id", I), ("is_user", B),
        ("login_name", S), ("host_name", S), ("program_name", S), ("database_name", S),
        ("status", S), ("open_transactions", I), ("login_time", TS), ("client_address", S),
        ("auth_scheme", S), ("last_sql_handle", S)),
    "requests": _schema(
        ("server_name", S), ("collection_time", TS), ("session_id", I),
        ("blocking_session_id", I), ("database_name", S), ("status", S), ("command", S),
        ("wait_type", S), ("wait_ms", L), ("cpu_ms", L), ("elapsed_ms", L),
        ("logical_reads", L), ("writes", L), ("start_time", TS), ("percent_complete", D),
        ("sql_handle", S), ("plan_handle", S), ("start_offset", I), ("end_offset", I)),
    "qs_plans": _schema(
        ("server_name", S), ("collection_time", TS), ("database_name", S), ("plan_id", L),
        ("query_id", L), ("query_text", S), ("is_internal", B), ("is_forced", B),
        ("force_failures", I), ("compiled_at", TS), ("last_run", TS)),
    "qs_runtime": _schema(
        ("server_name", S), ("collection_time", TS), ("database_name", S), ("plan_id", L),
        ("interval_start", TS), ("interval_end", TS), ("executions", L), ("avg_cpu_us", D),
        ("max_cpu_us", L), ("avg_duration_us", D), ("max_duration_us", L), ("avg_reads", D),
        ("avg_rows", D)),
}

SCHEMAS |= {
    "file_io": _schema(
        ("server_name", S), ("collection_time", TS), ("database_id", I), ("file_id", I), ("database_name", S),
        ("start_time", TS), ("reads", L), ("writes", L), ("bytes_read", L), ("bytes_written", L),
        ("stall_read_ms", L), ("stall_write_ms", L)),
    "indexes": _schema(
        ("server_name", S), ("collection_time", TS), ("database_name", S), ("schema_name", S), ("table_name", S),
        ("index_id", I), ("index_name", S), ("index_type", S), ("is_unique", B), ("is_primary_key", B),
        ("is_unique_constraint", B), ("is_disabled", B), ("key_columns", T.ArrayType(S)),
        ("key_lengths", T.ArrayType(I)), ("included_columns", T.ArrayType(S)), ("seeks", L), ("scans", L),
        ("lookups", L), ("updates", L), ("row_count", L), ("used_pages", L), ("reserved_pages", L),
        ("fragmentation_pct", D), ("forwarded_fetches", L), ("partitions", I), ("compression", S),
        ("lock_escalations", L), ("row_locks", L), ("page_locks", L), ("row_lock_waits", L), ("page_lock_waits", L),
        ("row_lock_wait_ms", L), ("page_lock_wait_ms", L)),
}

TABLE_NAMES = (*SCHEMAS, "server_objects", "server_records")

# Collections that share a table: each fills its own struct column there, and a row belongs to the one that is filled.
COLLECTIONS: dict[str, dict[str, str]] = {
    "server_objects": {
        "volumes": "mount_point string, label string, total_bytes long, available_bytes long",
        "log_fragments": "database_id int, sequence long, database_name string, bytes long, is_active boolean",
        "missing_indexes": "suggestion_id long, database_name string, schema_name string, table_name string, "
                           "equality_columns array<string>, inequality_columns array<string>, "
                           "included_columns array<string>, seeks long, scans long, avg_cost double, avg_impact_pct double",
        "table_stats": "database_name string, schema_name string, table_name string, stats_name string, "
                       "leading_column string, auto_created boolean, row_count long, rows_sampled long, "
                       "modifications long, last_updated timestamp",
        "logins": "login_name string, sid string, login_type string, is_disabled boolean, is_policy_checked boolean, "
                  "is_expiration_checked boolean, default_database string",
        "db_users": "database_name string, user_name string, sid string, user_type string, principal_id int",
        "role_members": "database_name string, role_name string, member_name string, member_type string",
        "permissions": "database_name string, grantee_name string, grantee_type string, state string, "
                       "permission_name string, class string, schema_name string, object_name string, column_name string",
        "linked_logins": "linked_server string, provider string, data_source string, local_login string, "
                         "remote_login string, uses_self boolean",
        "certificates": "database_name string, certificate_name string, expires_at timestamp, protects array<string>, "
                        "key_backup_at timestamp",
        "audits": "audit_name string, is_started boolean, specification_name string, specification_enabled boolean, "
                  "action_groups array<string>",
        "ddl_triggers": "trigger_name string, is_disabled boolean, definition string",
        "replicas": "group_name string, database_name string, role string, availability_mode string, "
                    "connected_state string, health string, database_state string, sync_state string, "
                    "send_queue_kb long, redo_queue_kb long, redo_rate_kb_s long, readable string, routing_url string",
        "mirrors": "database_name string, partner_server string, partner_address string, role string, "
                   "safety_level int, state int, witness string, send_queue_kb long, redo_queue_kb long",
        "subscriptions": "publication_database string, publication string, subscriber_server string, "
                         "subscriber_database string, status int",
        "pending_commands": "publication string, subscriber_database string, number long",
        "alerts": "alert_name string, severity int, enabled boolean, recipients array<string>",
        "object_references": "database_name string, schema_name string, object_name string, object_type string, target string",
        "query_stats": "statement_id long, database_name string, object_name string, query_text string, "
                       "cached_at timestamp, executions long, cpu_us long, elapsed_us long, logical_reads long, "
                       "spills long, grant_kb long, used_grant_kb long, ideal_grant_kb long, plan_xml string",
        "cached_plans": "plan_number long, plan_type string, uses long, size_bytes long",
        "configs": "name string, value long, value_in_use long",
        "query_store_options": "database_name string, actual_state string, desired_state string, readonly_reason int, "
                               "used_mb long, max_mb long",
        "change_capture": "database_name string, job_type string, retention_minutes long",
        "broker_objects": "database_name string, kind string, state string, number long",
        "trace_sessions": "session_name string, started_at timestamp, targets array<string>, dropped_events long",
    },
    "server_records": {
        "perf_counters": "object_name string, counter_name string, instance_name string, counter_type int, value long",
        "replication_runs": "entry_id long, agent_kind string, agent_name string, run_status int, started_at timestamp, "
                            "logged_at timestamp, delivered_commands long, delivery_rate double, latency_ms long, "
                            "error_text string",
        "mail_items": "mail_id long, subject string, recipients string, status string, requested_at timestamp, "
                      "sent_at timestamp, errors array<string>",
        "host_events": "record_id long, logged_at timestamp, log_name string, level string, source string, "
                       "event_code int, message string",
        "restores": "restore_id long, database_name string, restored_at timestamp, restore_type string, "
                    "backup_id long, user_name string",
        "xml_events": "event_time timestamp, event_name string, xml string",
        "temp_space": "session_id int, user_alloc_pages long, user_dealloc_pages long, internal_alloc_pages long, "
                      "internal_dealloc_pages long",
        "transactions": "transaction_id long, session_id int, begin_time timestamp, type int, state int, log_bytes_used long",
        "trace_events": "trace_id long, start_time timestamp, event_class int, database_name string, file_name string, "
                        "object_name string, login_name string, pages long, duration_us long, text string",
    },
}
SHARED_TABLE = {collection: table for table, collections in COLLECTIONS.items() for collection in collections}


def table_path(root: str, name: str) -> str:
    """Location of one exported table under a telemetry folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one exported table with its declared schema; its times are UTC, so the session is set to that."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_collection(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one collection of a shared table: server_name, collection_time and the collection's own fields.

    Only its struct column is declared, so no other collection's data is read,
    and the filter on it lets Parquet skip row groups that hold none.
    """
    return read_collections(spark, root, name).select("server_name", "collection_time", f"{name}.*")


def read_collections(spark: SparkSession, root: str, *names: str) -> DataFrame:
    """Read several collections of one shared table in a single scan, each in its struct column, one of them filled per row."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    table = SHARED_TABLE[names[0]]
    columns = [f"{name} struct<{COLLECTIONS[table][name]}>" for name in names]
    rows = spark.read.schema(", ".join(["server_name string", "collection_time timestamp", *columns])).parquet(table_path(root, table))
    return rows.filter(" or ".join(f"{name} is not null" for name in names))


class Tables:
    """Lazy accessor: ``Tables(spark, root).wait_stats`` reads that table or collection.

    Each table is opened once per accessor, so reports built together share
    one file listing and one analysed scan per table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SHARED_TABLE:
            df = read_collection(self.spark, self.root, name)
        elif name in SCHEMAS:
            df = read_table(self.spark, self.root, name)
        else:
            raise AttributeError(name)
        setattr(self, name, df)
        return df

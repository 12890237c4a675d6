"""Server and database features: query store, change capture, message broker and references between databases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.common import first_match


def feature_health(query_store_options: DataFrame, change_capture: DataFrame, configs: DataFrame) -> DataFrame:
    """Warnings on query store state and fullness, change-capture retention, and resource governance without a classifier."""
    actual = F.col("actual_state")
    store = first_match(
        (actual == "OFF", "OFF"), ((actual == "READ_ONLY") & (F.col("readonly_reason") != 0), "FORCED_READ_ONLY"),
        ((F.col("max_mb") != 0) & (10 * F.col("used_mb") > 8 * F.col("max_mb")), "NEARLY_FULL"),
        (F.col("desired_state") != actual, "STATE_MISMATCH"), default=None)
    capture = first_match(((F.col("job_type") == "capture") & F.col("retention_minutes").isNull(), "NO_RETENTION"),
                          (F.col("retention_minutes") < 1440, "SHORT_RETENTION"), default=None)

    def in_use(name: str):
        return F.max(F.when(F.col("name") == name, F.col("value_in_use")))

    governed = configs.groupBy("server_name").agg(in_use("resource governor").alias("governor"), in_use("resource governor classifier").alias("classifier"))
    governed = governed.filter((F.col("governor") == 1) & ~F.col("classifier").eqNullSafe(1))
    rows = query_store_options.select("server_name", "database_name", F.lit("QUERY_STORE").alias("feature"), store.alias("warning"))
    rows = rows.union(change_capture.select("server_name", "database_name", "job_type", capture))
    rows = rows.union(governed.select("server_name", F.lit(None).cast("string"), F.lit("RESOURCE_GOVERNOR"), F.lit("NO_CLASSIFIER")))
    return rows.filter("warning is not null").dropDuplicates()


def broker_health(broker_objects: DataFrame) -> DataFrame:
    """Message broker endpoints, messages and queues of every database by state, with a status."""
    kind, state = F.col("kind"), F.col("state")

    def count(of: str, condition=F.lit(True)):
        return F.count_if((kind == of) & condition)

    rows = broker_objects.dropDuplicates(["server_name", "database_name", "kind", "state", "number"])
    counted = rows.groupBy("server_name", "database_name").agg(
        F.coalesce(F.bool_or((kind == "DATABASE") & (state == "ENABLED")), F.lit(False)).alias("enabled"),
        count("ENDPOINT").alias("endpoints"),
        count("ENDPOINT", state.isin("STARTED_OUTBOUND", "STARTED_INBOUND", "CONVERSING")).alias("active"),
        count("ENDPOINT", state.contains("ERROR")).alias("in_error"),
        count("ENDPOINT", state.startswith("DISCONNECTED")).alias("disconnected"),
        count("MESSAGE").alias("queued"), count("MESSAGE", state != "").alias("delivery_errors"),
        count("QUEUE", state == "DISABLED").alias("queues_off"))
    c = F.col
    return counted.withColumn("status", first_match(
        (~c("enabled"), "INFO"), (c("disconnected") > 10_000, "CRITICAL"),
        ((c("disconnected") > 1000) | (c("in_error") > 100) | (c("delivery_errors") > 0) | (c("queued") > 1000), "WARN")))


NAME_PART = r"\[((?:[^\]]|\]\])*)\]"


def cross_database_edges(object_references: DataFrame) -> DataFrame:
    """References that lead out of their database, and synonyms that name a database, with the parts of their target.

    A name is read from the right: object, schema, database, server.  Dots and
    doubled closing brackets inside brackets belong to the part.  References are
    followed one step only.
    """
    parts = F.transform(F.regexp_extract_all("target", F.lit(NAME_PART), F.lit(1)), lambda p: F.replace(p, F.lit("]]"), F.lit("]")))
    named = object_references.dropDuplicates(["server_name", "database_name", "schema_name", "object_name"]).withColumn("parts", F.reverse(parts))
    target = [F.get("parts", F.lit(i)).alias(f"target_{part}") for i, part in ((3, "server"), (2, "database"), (1, "schema"), (0, "object"))]
    edges = named.select("server_name", "database_name", "schema_name", "object_name", "object_type", *target)
    outside = F.col("target_server").isNotNull() | (F.col("target_database") != F.col("database_name"))
    return edges.filter(F.when(F.col("object_type") == "SYNONYM", F.col("target_database").isNotNull()).otherwise(outside))

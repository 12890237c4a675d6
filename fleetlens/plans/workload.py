"""Query-store reports over an exported telemetry folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import workload
from fleetlens.sources.tables import Tables


def capture_top_plans(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Top plans by CPU in each database's latest closed interval."""
    t = Tables(spark, root)
    return workload.capture_top_plans(t.qs_runtime, t.qs_plans, as_of)


def plan_leaderboard(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Queries ranked by CPU of their last-used plan."""
    t = Tables(spark, root)
    return workload.plan_leaderboard(t.qs_runtime, t.qs_plans, as_of)


def query_regressions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Queries slower than their 7-day baseline."""
    t = Tables(spark, root)
    return workload.query_regressions(t.qs_runtime, t.qs_plans, as_of)


def forced_plan_audit(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Forced plans with failures, age or a cheaper alternative."""
    t = Tables(spark, root)
    return workload.forced_plan_audit(t.qs_plans, t.qs_runtime, as_of)


def top_queries(spark: SparkSession, root: str, by: str = "cpu") -> DataFrame:
    """Top statements by total CPU, reads or mean elapsed time."""
    t = Tables(spark, root)
    return workload.top_queries(t.qs_runtime, t.qs_plans, by)


def top_queries_by_reads(spark: SparkSession, root: str) -> DataFrame:
    """Top statements by total logical reads."""
    return top_queries(spark, root, "reads")


def top_queries_by_duration(spark: SparkSession, root: str) -> DataFrame:
    """Top statements by mean elapsed time."""
    return top_queries(spark, root, "duration")


def query_variance(spark: SparkSession, root: str) -> DataFrame:
    """Queries with widely varying elapsed time."""
    t = Tables(spark, root)
    return workload.query_variance(t.qs_runtime, t.qs_plans)


def procedure_profile(spark: SparkSession, root: str) -> DataFrame:
    """Stored procedures called in query-store batches, ranked by total elapsed time."""
    t = Tables(spark, root)
    return workload.procedure_profile(workload.procedures_from_query_store(t.qs_plans, t.qs_runtime))


def implicit_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Statements whose plan suffers from type conversions."""
    return workload.implicit_conversions(Tables(spark, root).query_stats)


def grant_spills(spark: SparkSession, root: str) -> DataFrame:
    """Statements that spill to disk, and how well their memory grants fit."""
    return workload.grant_spills(Tables(spark, root).query_stats)


def plan_cache_health(spark: SparkSession, root: str) -> DataFrame:
    """Cached plans per type, with the share that was used only once."""
    return workload.plan_cache_health(Tables(spark, root).cached_plans)

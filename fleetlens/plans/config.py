"""Configuration, inventory and drift reports over an exported telemetry folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import config, migration
from fleetlens.sources.tables import Tables, read_collections


def instance_profile(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One wide row per server."""
    return config.instance_profile(Tables(spark, root).instances, as_of)


def compatibility_audit(spark: SparkSession, root: str) -> DataFrame:
    """Database compatibility levels against each server's native level."""
    t = Tables(spark, root)
    return config.compatibility_audit(t.db_props, t.instances)


def encryption_status(spark: SparkSession, root: str) -> DataFrame:
    """Encryption state of every database."""
    return config.encryption_status(Tables(spark, root).db_props)


def database_inventory(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every database with size, last backups and warning flags."""
    t = Tables(spark, root)
    return config.database_inventory(t.db_props, t.db_files, t.backups, t.instances, as_of)


def baseline_drift(spark: SparkSession, root: str, baseline_date: str = "2024-03-01") -> DataFrame:
    """Database property changes since the baseline snapshot."""
    return config.baseline_drift(Tables(spark, root).db_props, baseline_date)


def fleet_drift(spark: SparkSession, root: str) -> DataFrame:
    """Servers whose settings differ from the fleet's most common value."""
    return config.fleet_drift(Tables(spark, root).instances)


def config_checks(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Weighted configuration checks per server."""
    t = Tables(spark, root)
    return config.config_checks(t.instances, t.db_props, t.db_files, t.backups, t.configs, t.logins, t.linked_logins, as_of)


def instance_score(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """0 to 100 configuration score per server."""
    return config.instance_score(config_checks(spark, root, as_of))


def patch_levels(spark: SparkSession, root: str) -> DataFrame:
    """Release and update label of every server's build."""
    return config.patch_levels(Tables(spark, root).instances)


def host_checks(spark: SparkSession, root: str) -> DataFrame:
    """Host configuration flags per server."""
    return config.host_checks(Tables(spark, root).instances)


def surface_area(spark: SparkSession, root: str) -> DataFrame:
    """Attack-surface flags per server."""
    t = Tables(spark, root)
    return config.surface_area(t.instances, t.sessions, t.configs, t.ddl_triggers)


def object_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Logins, linked servers and agent jobs of every server in one table."""
    t = Tables(spark, root)
    return config.object_inventory(t.jobs, t.logins, t.linked_logins)


def migration_risks(spark: SparkSession, root: str) -> DataFrame:
    """Migration risk rules per database."""
    t = Tables(spark, root)
    return migration.migration_risks(t.db_props, t.instances, t.db_files, t.object_references, t.replicas)


def upgrade_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Upgrade findings per server and database."""
    t = Tables(spark, root)
    return migration.upgrade_readiness(t.instances, t.db_props, t.db_files, t.configs, t.perf_counters)


def edition_blockers(spark: SparkSession, root: str) -> DataFrame:
    """Edition-bound features of every server, by what they are used, and what a lower edition would do to them."""
    t = Tables(spark, root)
    objects = read_collections(spark, root, *migration.FEATURE_COLLECTIONS)
    return migration.edition_blockers(t.instances, migration.edition_features(objects, t.indexes, t.db_props))

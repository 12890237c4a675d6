"""Feature reports over an exported telemetry folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import features
from fleetlens.sources.tables import Tables


def feature_health(spark: SparkSession, root: str) -> DataFrame:
    """Warnings on query store, change capture and resource governance."""
    t = Tables(spark, root)
    return features.feature_health(t.query_store_options, t.change_capture, t.configs)


def broker_health(spark: SparkSession, root: str) -> DataFrame:
    """Message broker state of every database."""
    return features.broker_health(Tables(spark, root).broker_objects)


def cross_database_edges(spark: SparkSession, root: str) -> DataFrame:
    """References between databases and servers."""
    return features.cross_database_edges(Tables(spark, root).object_references)

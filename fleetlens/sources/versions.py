"""Stored type-2 histories that grow by merges, each of which rewrites only the parts that it can change.

A history is divided by the month in which its versions ended; the ones still valid
are a part of their own.  New snapshots can only change versions that ended in or after
the month of the earliest of them, so a merge writes those parts anew, as
``merge=<n>/from=<month>``, and readers take every part from the latest merge that
wrote it.  A daily merge thus costs a month of ended versions and the valid ones,
however long the history is, and readers never see half a merge.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators.history import build_history
from fleetlens.sources import store

VALID = "valid"  # sorts after every month


def _merges(spark: SparkSession, base: str, before: int | None) -> list[tuple[int, str]]:
    """Number and first part of every complete merge, latest first."""
    found = []
    for name in store.list_children(spark, base):
        number = int(name.removeprefix("merge=")) if name.startswith("merge=") else None
        if number is not None and (before is None or number < before):
            found += [(number, child.removeprefix("from=")) for child in store.list_children(spark, f"{base}/{name}")
                      if child.startswith("from=") and store.path_exists(spark, f"{base}/{name}/{child}/_SUCCESS")]
    return sorted(found, reverse=True)


def read_history(spark: SparkSession, base: str, schema: T.StructType, since: str = "", before: int | None = None) -> DataFrame:
    """The versions stored under ``base``: those that ended in month ``since`` or later, or are still valid; by default all.

    ``before`` leaves out the merges from that number on.
    """
    full = T.StructType([*schema.fields, T.StructField("part", T.StringType())])
    layers, end = [], None
    for number, first in _merges(spark, base, before):
        if end is None or max(first, since) < end:
            layer = spark.read.schema(full).parquet(f"{base}/merge={number}/from={first}").filter(F.col("part") >= max(first, since))
            layers.append(layer if end is None else layer.filter(F.col("part") < end))
            end = first if end is None else min(first, end)
    return reduce(DataFrame.unionByName, layers).drop("part") if layers else spark.createDataFrame([], schema)


def history_schema(snapshots: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> T.StructType:
    return T.StructType([*[T.StructField(c, snapshots.schema[c].dataType) for c in (*keys, *tracked)],
                         T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType())])


def merge_snapshots(snapshots: DataFrame, base: str, keys: Sequence[str], tracked: Sequence[str], number: int | None = None) -> None:
    """Merge snapshots (``keys``, ``tracked``, collection_time) into the history under ``base``.

    Snapshots may come late.  Since those that confirm a version are not kept, a late one
    that differs holds until the next known change.
    ``number`` names the merge, by default the next one.  A merge that is run again under its
    number replaces itself, and snapshots that were merged before change nothing.
    """
    spark = snapshots.sparkSession
    first = snapshots.agg(F.date_format(F.min("collection_time"), "yyyy-MM")).first()[0]
    if first is None:
        return
    if number is None:
        number = max([n for n, _ in _merges(spark, base, None)], default=-1) + 1
    old = read_history(spark, base, history_schema(snapshots, keys, tracked), first, number)
    rows = old.withColumnRenamed("valid_from", "collection_time").drop("valid_to").unionByName(snapshots.select(*keys, *tracked, "collection_time"))
    merged = build_history(rows, keys, tracked).withColumn("part", F.coalesce(F.date_format("valid_to", "yyyy-MM"), F.lit(VALID)))
    merged.write.mode("overwrite").partitionBy("part").parquet(f"{base}/merge={number}/from={first}")

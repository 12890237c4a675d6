"""Stored histories against ones that are merged as a whole."""

import datetime as dt
import os
import random

import pytest
from helpers import scratch
from fleetlens.sources import versions

SCHEMA = "name string, size int, collection_time timestamp"


def merge(spark, base, rows, number=None):
    versions.merge_snapshots(spark.createDataFrame(rows, SCHEMA), base, ["name"], ["size"], number)


def stored(spark, base, **limits):
    schema = versions.history_schema(spark.createDataFrame([], SCHEMA), ["name"], ["size"])
    return sorted(map(tuple, versions.read_history(spark, base, schema, **limits).collect()), key=repr)


def test_a_merge_reads_and_writes_only_parts_that_it_can_change(spark):
    base = scratch()
    months = [dt.datetime(2024, month, 1) for month in range(1, 7)]
    for number, month in enumerate(months):
        merge(spark, base, [("a", number, month), ("b", 7, month)])
    folder = f"{base}/merge=5/from=2024-06"
    assert sorted(p for p in os.listdir(folder) if p.startswith("part=")) == ["part=2024-06", "part=valid"]
    old = f"{base}/merge=2/from=2024-03/part=2024-03"
    for name in os.listdir(old):  # whoever reads this part now fails
        with open(f"{old}/{name}", "wb") as file:
            file.write(b"no Parquet")
    merge(spark, base, [("a", 9, dt.datetime(2024, 6, 20))])
    assert stored(spark, base, since="2024-06") == [("a", 4, months[4], months[5]), ("a", 5, months[5], dt.datetime(2024, 6, 20)),
                                                   ("a", 9, dt.datetime(2024, 6, 20), None), ("b", 7, months[0], None)]

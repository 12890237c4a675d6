import os

from helpers import frame, scratch, t
from pyspark.sql import types as T

from fleetlens.operators.config import config_baseline
from fleetlens.sources import store


def write_csv(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_append_snapshots_is_idempotent(spark):
    root = scratch()
    rows = [("a", t(2, 1), "LCK_M_X", t(1), 1, 2, 3, 1, 1), ("a", t(3, 1), "LCK_M_X", t(1), 2, 4, 3, 1, 3)]
    df = spark.createDataFrame(rows, "server_name string, collection_time timestamp, wait_type string, "
                                     "start_time timestamp, waiting_tasks_count bigint, wait_time_ms bigint, "
                                     "max_wait_time_ms bigint, signal_wait_time_ms bigint, resource_wait_ms bigint")
    store.append_snapshots(df.limit(1), f"{root}/snaps", ["server_name", "wait_type"])
    store.append_snapshots(df, f"{root}/snaps", ["server_name", "wait_type"])
    store.append_snapshots(df, f"{root}/snaps", ["server_name", "wait_type"])
    back = spark.read.parquet(f"{root}/snaps")
    assert back.count() == 2
    assert {"day=2024-03-02", "day=2024-03-03"} <= set(os.listdir(f"{root}/snaps"))


def test_versions_keep_the_old_one_readable(spark):
    root = scratch()
    schema = "id bigint"
    store.write_version(spark.createDataFrame([(1,), (2,)], schema), f"{root}/t", 0)
    assert store.latest_version(spark, f"{root}/t") == 0
    store.write_version(spark.createDataFrame([(2,)], schema), f"{root}/t", 1)
    assert store.read_version(spark, f"{root}/t", T.StructType([T.StructField("id", T.LongType())]), 0).count() == 2
    assert store.read_version(spark, f"{root}/t", T.StructType([T.StructField("id", T.LongType())])).count() == 1


def test_reports_round_trip_as_csv_and_json(spark):
    root = scratch()
    inst = frame(spark, "instances", [("s1", t(31), "16.0.4135.4", "Standard", "X_CI_AS", False, t(1), 8, 1, 1,
                                       16777216, None, "CONVENTIONAL", 2147483647, 0, 5, True, False)])
    props = frame(spark, "db_props", [("s1", t(31, 1), 5, "sales", "ONLINE", "FULL", "NOTHING", 160, None,
                                       "CHECKSUM", "0x01", t(1), False, False, False, False, 0, None)])
    docs = config_baseline(inst, props)
    store.write_report(docs, f"{root}/json", fmt="json")
    back = spark.read.schema(docs.schema).json(f"{root}/json").collect()
    assert back[0].database_count == 1 and back[0].databases[0].database_name == "sales"
    flat = docs.select("server_name", "database_count")
    store.write_report(flat, f"{root}/csv", fmt="csv", mode="overwrite")
    store.write_report(flat, f"{root}/csv", fmt="csv", mode="append")
    again = spark.read.option("header", True).schema("server_name string, database_count int").csv(f"{root}/csv")
    assert again.count() == 2
    store.write_report(flat, f"{root}/csv", fmt="csv", mode="overwrite")
    assert spark.read.option("header", True).csv(f"{root}/csv").count() == 1

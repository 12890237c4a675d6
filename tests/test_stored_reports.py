import json

from helpers import scratch
from fleetlens.operators.capacity import folder_sizes
from fleetlens.plans import stores as store_plans
from fleetlens.sources import store
from fleetlens.sources.tables import Tables

GB = 1024 ** 3


def test_report_summary_survives_its_csv_file(spark, root):
    path = scratch() + "/report"
    rows = store_plans.write_report(spark, root, path).collect()
    instances = {r.server_name: r for r in Tables(spark, root).instances.collect()}
    assert {r.server_name for r in rows} == set(instances)
    assert all(json.loads(r.settings).get("server_name", r.server_name) == r.server_name for r in rows)
    assert spark.read.text(f"{path}/summary").first()[0] == "server_name,database_count,settings"


def test_csv_keeps_quotes_spaces_and_line_breaks(spark):
    rows = [(' a "b", c\\', 1), ("two\nlines ", None)]
    df = spark.createDataFrame(rows, "x string, n int")
    path = scratch() + "/report"
    store.write_report(df, path)
    assert sorted(map(tuple, store.read_report(spark, path, df.schema).collect())) == sorted(rows)


def test_every_large_folder_is_listed(spark):
    files = [("s", f"D:\\data\\f{i:02}\\x.bak", (i + 1) * GB) for i in range(14)] + [("s", "D:\\data\\small\\x.bak", GB - 1)]
    found = folder_sizes(spark.createDataFrame(files, "server_name string, path string, bytes long")).filter("kind = 'FOLDER'").collect()
    assert len(found) == 14
    assert [r["entry"] for r in found if r["rank"] == 1] == ["D:\\data\\f13"]

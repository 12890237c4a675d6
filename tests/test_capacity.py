import datetime as dt

from helpers import frame

from fleetlens.operators import capacity

VOLUMES = "server_name string, mount_point string, label string, total_bytes long, available_bytes long"


def snapshots(spark, paths, grow):
    rows = []
    for day in range(1, 5):
        for file_id, path in enumerate(paths):
            rows.append(("s", dt.datetime(2024, 3, 20 + day), 7, file_id, "db", "f", path, "ROWS", "PRIMARY", grow(file_id, day), None, -1, 1, False))
    return frame(spark, "db_files", rows)


def test_a_file_lies_on_the_deepest_volume_above_it(spark):
    paths = ["E:\\data\\a.mdf", "e:\\MNT\\Archive\\b.mdf", "E:\\mnt\\archive2\\c.mdf", "X:\\d.mdf", "no path", None, "E:\\mnt\\archive"]
    volumes = spark.createDataFrame([("s", "E:\\", None, 1, 1), ("s", "E:\\mnt\\archive\\", None, 1, 1), ("t", "X:\\", None, 1, 1)], VOLUMES)
    files = spark.createDataFrame([("s", p) for p in paths], "server_name string, path string")
    got = {r.path: r.mount_point for r in capacity.on_volumes(files, volumes).collect()}
    assert got == {paths[0]: "E:\\", paths[1]: "E:\\mnt\\archive\\", paths[2]: "E:\\", paths[6]: "E:\\"}


def test_runout_depends_on_growth_alone(spark):
    volumes = spark.createDataFrame([("s", "E:\\", None, 10 ** 12, 1024 ** 2 * 40), ("s", "F:\\", None, 10 ** 12, 5)], VOLUMES)
    paths = ["E:\\a.mdf", "E:\\b.mdf"]
    small = capacity.disk_runout(snapshots(spark, paths, lambda f, day: 128 * day), volumes).collect()
    large = capacity.disk_runout(snapshots(spark, paths, lambda f, day: 10 ** 11 + 128 * day), volumes).collect()
    assert sorted(small) == sorted(large)
    got = {r.mount_point: (r.files, r.growth_mb_day, r.days_to_full, r.status) for r in small}
    assert got == {"E:\\": (2, 2.0, 20.0, "WARNING"), "F:\\": (0, 0.0, None, "OK")}

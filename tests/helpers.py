import datetime as dt
import os
import tempfile

from fleetlens.sources.tables import SCHEMAS


def t(day, h=0, m=0, s=0):
    return dt.datetime(2024, 3, day, h, m, s)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def scratch():
    return tempfile.mkdtemp(prefix="fleetlens-test-")


def land_files(spark, df_batches, landing):
    """Write each DataFrame as one Parquet file in ``landing``, oldest first."""
    os.makedirs(landing, exist_ok=True)
    for k, df in enumerate(df_batches):
        out = f"{landing}-staging/{k:03d}"
        df.coalesce(1).write.mode("overwrite").parquet(out)
        part = [n for n in os.listdir(out) if n.endswith(".parquet")][0]
        os.replace(os.path.join(out, part), os.path.join(landing, f"part-{k:03d}.parquet"))

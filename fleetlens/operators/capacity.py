"""Space and capacity of database files: usage, headroom, filegroups, risk, trends, temp files.

Sizes are in 8 KiB pages.  Page counts are summed as integers and converted
to MB (pages / 128) at the end, so rounding happens once and exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.common import dec_round, exact_ratio, first_match, latest_day_rows, latest_rows, pct, top_n, ts_lit

FILE_KEY = ["server_name", "collection_time", "database_id", "file_id"]


def dedupe_files(db_files: DataFrame) -> DataFrame:
    """One row per file and snapshot (re-sent copies collapse)."""
    return db_files.dropDuplicates(FILE_KEY)


def pages_mb(pages: Column, places: int = 2) -> Column:
    """Pages to MB as decimal(18, places), rounded half away from zero."""
    return dec_round(pages.cast("decimal(38,0)") / F.lit(128), places)


def pages_mb_double(pages: Column) -> Column:
    return pages.cast("double") * F.lit(8.0) / F.lit(1024.0)


def database_space(db_files: DataFrame) -> DataFrame:
    """Per database snapshot, allocated, used and free MB and free % for data, log and both.

    Unknown usage counts as full, and free space is floored at zero per file.
    """
    files = dedupe_files(db_files)
    used = F.coalesce(F.col("used_pages"), F.col("size_pages"))
    free = F.greatest(F.col("size_pages") - used, F.lit(0))
    is_data, is_log = F.col("file_type") == "ROWS", F.col("file_type") == "LOG"

    def part_sum(cond: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, value)), F.lit(0))

    agg = (files.groupBy("server_name", "collection_time", "database_id")
           .agg(F.max("database_name").alias("database_name"),
                F.count_if(is_data).alias("data_files"), F.count_if(is_log).alias("log_files"),
                part_sum(is_data, F.col("size_pages")).alias("d_size"),
                part_sum(is_data, used).alias("d_used"), part_sum(is_data, free).alias("d_free"),
                part_sum(is_log, F.col("size_pages")).alias("l_size"),
                part_sum(is_log, used).alias("l_used"), part_sum(is_log, free).alias("l_free")))
    return agg.select(
        "server_name", "collection_time", "database_id", "database_name", "data_files", "log_files",
        pages_mb(F.col("d_size")).alias("data_mb"), pages_mb(F.col("d_used")).alias("data_used_mb"),
        pct(F.col("d_free"), F.col("d_size"), 2, 5).alias("data_free_pct"),
        pages_mb(F.col("l_size")).alias("log_mb"), pages_mb(F.col("l_used")).alias("log_used_mb"),
        pct(F.col("l_free"), F.col("l_size"), 2, 5).alias("log_free_pct"),
        pages_mb(F.col("d_size") + F.col("l_size")).alias("total_mb"),
        pages_mb(F.col("d_free") + F.col("l_free")).alias("total_free_mb"))


def file_headroom(db_files: DataFrame, near_mb: int = 1024) -> DataFrame:
    """Per file of each server's latest snapshot: drive, size, limit, growth and headroom status."""
    files = dedupe_files(latest_day_rows(db_files))
    drive = F.when(F.col("path").contains(":"),
                   F.upper(F.concat(F.substring_index(F.col("path"), ":", 1), F.lit(":"))))
    growth_text = F.when(F.col("is_percent_growth"), F.concat(F.col("growth").cast("string"), F.lit("%"))) \
        .otherwise(F.concat(F.expr("growth * 8 div 1024").cast("string"), F.lit(" MB")))
    left_mb = (F.col("max_pages") - F.col("size_pages")) * 8 / 1024
    status = first_match((F.col("max_pages") == -1, "UNLIMITED"),
                         (F.col("size_pages") >= F.col("max_pages"), "AT_LIMIT"),
                         (left_mb < near_mb, "NEAR_LIMIT"))
    return files.select(
        "server_name", "database_id", "file_id", "database_name", "logical_name", drive.alias("drive"),
        pages_mb_double(F.col("size_pages")).alias("size_mb"),
        F.when(F.col("max_pages") != -1, pages_mb_double(F.col("max_pages"))).alias("max_mb"),
        growth_text.alias("growth_text"), status.alias("status"))


def filegroup_space(db_files: DataFrame, temp_database_id: int = 2) -> DataFrame:
    """Per filegroup at each server's latest collection time (temp database excluded): files and space."""
    files = (dedupe_files(latest_rows(db_files))
             .filter(F.col("filegroup").isNotNull() & (F.col("database_id") != temp_database_id)))
    used = F.coalesce(F.col("used_pages"), F.col("size_pages"))
    agg = (files.groupBy("server_name", "database_id", "filegroup")
           .agg(F.max("database_name").alias("database_name"), F.count("*").alias("files"),
                F.sum("size_pages").alias("size"), F.sum(used).alias("used")))
    free = F.greatest(F.col("size") - F.col("used"), F.lit(0))
    return agg.select("server_name", "database_id", "database_name", "filegroup", "files",
                      pages_mb(F.col("size")).alias("size_mb"), pages_mb(F.col("used")).alias("used_mb"),
                      pages_mb(free).alias("free_mb"), pct(free, F.col("size"), 2, 5).alias("free_pct"))


def growth_risk(db_files: DataFrame, near_pct: float = 85.0) -> DataFrame:
    """Per database of the latest snapshot, its size against the sum of its file limits.

    An unlimited file adds to the size but not to the limit, so such a
    database can look AT_LIMIT; ``has_unlimited_file`` marks that case.
    """
    files = dedupe_files(latest_day_rows(db_files))
    agg = (files.groupBy("server_name", "database_id")
           .agg(F.max("database_name").alias("database_name"),
                F.sum("size_pages").alias("size"),
                F.coalesce(F.sum(F.when(F.col("max_pages") > 0, F.col("max_pages"))), F.lit(0)).alias("lim"),
                F.bool_or(F.col("max_pages") == -1).alias("has_unlimited_file")))
    share = pct(F.col("size"), F.col("lim"), 2, 18)
    status = first_match((F.col("lim") == 0, "UNLIMITED"), (F.col("size") >= F.col("lim"), "AT_LIMIT"),
                         (share >= near_pct, "NEAR_LIMIT"))
    return agg.select("server_name", "database_id", "database_name",
                      pages_mb_double(F.col("size")).alias("size_mb"),
                      pages_mb_double(F.col("lim")).alias("limit_mb"),
                      share.alias("pct"), "has_unlimited_file", status.alias("status"))


def capacity_trend(db_files: DataFrame, as_of=None, days: int = 30, min_points: int = 3) -> DataFrame:
    """Least-squares growth in MB per day of each database's size over recent snapshots."""
    now = ts_lit(as_of)
    files = dedupe_files(db_files).filter(
        (F.col("collection_time") >= now - F.expr(f"INTERVAL {days} DAYS")) & (F.col("collection_time") <= now))
    points = (files.groupBy("server_name", "database_id", "collection_time")
              .agg(pages_mb_double(F.sum("size_pages")).alias("y")))
    first = points.groupBy("server_name", "database_id").agg(F.min("collection_time").alias("t0"))
    xy = (points.join(first, ["server_name", "database_id"])
          .withColumn("x", (F.unix_micros("collection_time") - F.unix_micros("t0")) / F.lit(86_400_000_000)))
    return (xy.groupBy("server_name", "database_id")
            .agg(F.count("*").alias("points"),
                 F.max_by("y", "collection_time").alias("latest_mb"),
                 F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("slope_mb_per_day"))
            .filter(F.col("points") >= min_points))


def temp_balance(db_files: DataFrame, instances: DataFrame, temp_database_id: int = 2,
                 max_target: int = 8) -> DataFrame:
    """Temp data-file count against min(CPUs, 8), and uneven sizes or growth settings."""
    temp = (dedupe_files(latest_day_rows(db_files))
            .filter((F.col("database_id") == temp_database_id) & (F.col("file_type") == "ROWS")))
    agg = (temp.groupBy("server_name")
           .agg(F.count("*").alias("files"),
                (F.countDistinct("size_pages") > 1).alias("uneven_size"),
                (F.countDistinct("growth", "is_percent_growth") > 1).alias("uneven_growth"),
                F.bool_or("is_percent_growth").alias("percent_growth")))
    cpus = instances.dropDuplicates(["server_name"]).select(
        "server_name", F.least(F.col("cpu_count"), F.lit(max_target)).cast("int").alias("target"))
    out = agg.join(cpus, "server_name")
    status = first_match((F.col("files") < F.col("target"), "TOO_FEW"),
                         (F.col("files") > F.col("target"), "EXCESS"))
    return out.select("server_name", "files", "target", status.alias("count_status"),
                      "uneven_size", "uneven_growth", "percent_growth")


def backup_file_listing(backups: DataFrame) -> DataFrame:
    """The backup history as a listing of backup files: server, path, size on disk and time written."""
    return backups.select("server_name", F.col("device_path").alias("path"),
                          F.coalesce("compressed_bytes", "bytes").alias("bytes"),
                          F.col("finished_at").alias("modified"))


def _path_parts(col: str = "path") -> Column:
    return F.filter(F.split(F.col(col), r"[\\/]+"), lambda p: p != "")


def folder_sizes(file_listing: DataFrame, depth: int = 3, min_gb: float = 1.0,
                 child_min_gb: float = 0.1, children: int = 5) -> DataFrame:
    """Per server, all folders at ``depth`` from 1 GB with their share of the listed total,
    and each one's largest children (the entries one level down) from 0.1 GB.

    ``kind`` is FOLDER or CHILD; child rows name their folder in ``folder``.
    """
    parts = _path_parts()
    files = (file_listing.withColumn("parts", parts).filter(F.size("parts") > depth)
             .withColumn("folder", F.array_join(F.slice("parts", 1, depth), "\\"))
             .withColumn("child", F.array_join(F.slice("parts", 1, depth + 1), "\\")))
    gb = F.sum("bytes") / F.lit(1024.0 ** 3)
    totals = file_listing.groupBy("server_name").agg(gb.alias("listed_gb"))
    per_folder = (files.groupBy("server_name", "folder").agg(gb.alias("gb"), F.count("*").alias("files"))
                  .join(totals, "server_name")
                  .filter(F.col("gb") >= min_gb))
    largest_first = Window.partitionBy("server_name").orderBy(F.col("gb").desc(), "folder")
    top = per_folder.withColumn("rank", F.row_number().over(largest_first))
    folder_rows = top.select("server_name", F.lit("FOLDER").alias("kind"), "folder",
                             F.col("folder").alias("entry"), "gb", "files",
                             (F.col("gb") * 100.0 / F.col("listed_gb")).alias("share_pct"),
                             F.col("rank").cast("int"))
    per_child = (files.join(top.select("server_name", "folder"), ["server_name", "folder"], "left_semi")
                 .groupBy("server_name", "folder", "child").agg(gb.alias("gb"), F.count("*").alias("files"))
                 .filter(F.col("gb") >= child_min_gb))
    top_children = top_n(per_child, ["server_name", "folder"], [F.col("gb").desc(), F.col("child")], children)
    child_rows = (top_children.join(totals, "server_name")
                  .select("server_name", F.lit("CHILD").alias("kind"), "folder", F.col("child").alias("entry"),
                          "gb", "files", (F.col("gb") * 100.0 / F.col("listed_gb")).alias("share_pct"),
                          F.col("rank").cast("int")))
    return folder_rows.unionByName(child_rows)


def stale_folders(file_listing: DataFrame, as_of=None, days: int = 31) -> DataFrame:
    """Per backup folder: its oldest file, file count, age in whole elapsed days, and OLD from ``days``."""
    from fleetlens.functions.common import ts_lit, whole_units_between
    now = ts_lit(as_of)
    parts = _path_parts()
    files = (file_listing.withColumn("parts", parts).filter(F.size("parts") > 1)
             .withColumn("folder", F.array_join(F.slice("parts", 1, F.size("parts") - 1), "\\")))
    out = files.groupBy("server_name", "folder").agg(
        F.min_by(F.struct("modified", "path"), "modified").alias("oldest"), F.count("*").alias("files"))
    age = whole_units_between(F.col("oldest.modified"), now, 86400)
    return out.select("server_name", "folder", F.col("oldest.path").alias("oldest_file"),
                      F.col("oldest.modified").alias("oldest_modified"), "files", age.alias("age_days"),
                      F.when(age >= days, "OLD").otherwise("OK").alias("status"))


def growth_steps(db_files: DataFrame) -> DataFrame:
    """File growth seen between consecutive daily snapshots of each file.

    Without a trace of the growth events themselves, each size increase
    between two snapshots of a file counts as one growth of that many MB,
    dated at the later snapshot (weekday and hour in UTC).  The duration of
    the growth is not known from snapshots and is null.
    """
    from pyspark.sql import Window
    files = dedupe_files(db_files)
    w = Window.partitionBy("server_name", "database_id", "file_id").orderBy("collection_time")
    prev = F.lag("size_pages").over(w)
    grown = files.withColumn("prev_pages", prev).filter(F.col("size_pages") > F.col("prev_pages"))
    return grown.select(
        "server_name", "database_id", "file_id", "database_name", "logical_name",
        F.when(F.col("file_type") == "LOG", "LOG_GROWTH").otherwise("DATA_GROWTH").alias("event"),
        F.col("collection_time").alias("detected_at"),
        ((F.col("size_pages") - F.col("prev_pages")) * 8.0 / 1024.0).alias("mb_grown"),
        F.lit(None).cast("bigint").alias("duration_ms"),
        F.date_format("collection_time", "EEEE").alias("weekday"),
        F.hour("collection_time").alias("hour"))


def temp_usage(db_files: DataFrame, temp_space: DataFrame | None = None, temp_database_id: int = 2) -> DataFrame:
    """Per temp database file and snapshot: size, free, used, user, internal and version-store MB, and % used.

    ``temp_space`` (server_name, collection_time, file_id, free_pages,
    user_pages, internal_pages, version_pages) splits the used space by
    consumer.  Without it, used space is the file's ``used_pages`` from the
    file snapshot and the split columns are null; a file whose used pages are
    unknown has null free and used space.
    """
    files = dedupe_files(db_files).filter(F.col("database_id") == temp_database_id).select(
        "server_name", "collection_time", "file_id", "logical_name", "size_pages", "used_pages")
    if temp_space is None:
        split = [F.lit(None).cast("bigint").alias(c) for c in ("user_pages", "internal_pages", "version_pages")]
        out = files.select("*", (F.col("size_pages") - F.col("used_pages")).alias("free_pages"), *split)
        used = F.col("used_pages")
    else:
        out = files.join(temp_space, ["server_name", "collection_time", "file_id"], "left")
        used = F.col("size_pages") - F.coalesce("free_pages", F.lit(0))
    mb = 8.0 / 1024.0
    return out.select("server_name", "collection_time", "file_id", "logical_name",
                      (F.col("size_pages") * mb).alias("size_mb"), (F.col("free_pages") * mb).alias("free_mb"),
                      (used * mb).alias("used_mb"), (F.col("user_pages") * mb).alias("user_mb"),
                      (F.col("internal_pages") * mb).alias("internal_mb"),
                      (F.col("version_pages") * mb).alias("version_store_mb"),
                      pct(used, F.col("size_pages"), 2, 5).alias("used_pct"))


def volume_space(volumes: DataFrame) -> DataFrame:
    """Total and free GB and free percent of every volume: CRITICAL under 10% free, WARNING under 20%."""
    total, free = F.col("total_bytes"), F.col("available_bytes")
    share = F.when(total != 0, exact_ratio(100 * free, total))

    def gb(size: Column) -> Column:
        return dec_round(exact_ratio(size, F.lit(1024 ** 3)), 2)

    return volumes.dropDuplicates(["server_name", "mount_point"]).select(
        "server_name", "mount_point", "label", gb(total).alias("total_gb"), gb(free).alias("free_gb"),
        dec_round(share, 1, 5).alias("free_pct"),
        F.when(share.isNotNull(), first_match((share < 10, "CRITICAL"), (share < 20, "WARNING"))).alias("status"))


def log_fragment_counts(log_fragments: DataFrame, last_system_database_id: int = 4) -> DataFrame:
    """Number and size of each user database's log fragments: CRITICAL over 1,000, HIGH over 200, ELEVATED over 50."""
    rows = log_fragments.filter(F.col("database_id") > last_system_database_id).dropDuplicates(["server_name", "database_id", "sequence"])
    counted = rows.groupBy("server_name", "database_id").agg(
        F.max("database_name").alias("database_name"), F.count(F.lit(1)).alias("fragments"),
        dec_round(exact_ratio(F.sum("bytes"), F.lit(1048576)), 2).alias("log_mb"))
    n = F.col("fragments")
    return counted.withColumn("status", first_match((n > 1000, "CRITICAL"), (n > 200, "HIGH"), (n > 50, "ELEVATED")))


def file_growth(db_files: DataFrame, as_of=None, days: int = 30, least_snapshots: int = 3) -> DataFrame:
    """Least-squares growth of every file in MB a day over its recent snapshots, with the file's latest path.

    Pages and times are summed as whole numbers, so the slope depends on changes alone,
    not on how large the file is.
    """
    now = ts_lit(as_of)
    recent = dedupe_files(db_files).filter((F.col("collection_time") >= now - F.expr(f"INTERVAL {days} DAYS")) & (F.col("collection_time") < now))
    x = (F.unix_micros("collection_time") - F.unix_micros(now - F.expr(f"INTERVAL {days} DAYS"))).cast("decimal(14,0)")
    y = F.col("size_pages").cast("decimal(14,0)")
    sums = recent.groupBy("server_name", "database_id", "file_id").agg(
        F.count(F.lit(1)).alias("n"), F.max_by("path", F.when(F.col("path").isNotNull(), F.col("collection_time"))).alias("path"), F.sum(x).alias("x"), F.sum(y).alias("y"),
        F.sum(x * y).alias("xy"), F.sum(x * x).alias("xx")).filter(F.col("n") >= least_snapshots)
    n = F.col("n").cast("decimal(9,0)")
    spread = (n * F.col("xx") - F.col("x") * F.col("x")).cast("double")
    slope = F.coalesce(F.try_divide((n * F.col("xy") - F.col("x") * F.col("y")).cast("double"), spread), F.lit(0.0))
    return sums.select("server_name", "database_id", "file_id", "path", (slope * 86_400_000_000 * 8 / 1024).alias("mb_per_day"))


def on_volumes(files: DataFrame, volumes: DataFrame) -> DataFrame:
    """Each file of ``files`` (server_name, path) with the ``mount_point`` that it lies on; files on no volume are left out.

    Volumes can be mounted in a folder of another one.  Each path is therefore
    looked up under all folders above it, without regard to case, and the deepest volume wins.
    """
    path = F.lower("path")
    depths = F.sequence(F.lit(1), F.length(path) - F.length(F.replace(path, F.lit("\\"))))
    folders = F.transform(depths, lambda depth: F.concat(F.call_function("substring_index", path, F.lit("\\"), depth), F.lit("\\")))
    above = files.filter(F.col("path").contains("\\")).withColumn("row", F.struct(*files.columns)).select(
        "server_name", "row", F.explode(folders).alias("folder"))
    mounts = volumes.select("server_name", F.lower("mount_point").alias("folder"), "mount_point").distinct()
    found = above.join(mounts, ["server_name", "folder"]).groupBy("row").agg(F.max_by("mount_point", F.length("folder")).alias("mount_point"))
    return found.select("row.*", "mount_point")


def disk_runout(db_files: DataFrame, volumes: DataFrame, as_of=None, critical_days: int = 14, warning_days: int = 30) -> DataFrame:
    """When each volume will be full at the present growth of the database files on it."""
    growing = on_volumes(file_growth(db_files, as_of), volumes).groupBy("server_name", "mount_point").agg(
        F.count(F.lit(1)).alias("files"), F.sum("mb_per_day").alias("growth_mb_day"))
    rows = volumes.dropDuplicates(["server_name", "mount_point"]).join(growing, ["server_name", "mount_point"], "left")
    rows = rows.select("server_name", "mount_point", F.coalesce("files", F.lit(0)).alias("files"),
                       F.coalesce("growth_mb_day", F.lit(0.0)).alias("growth_mb_day"), (F.col("available_bytes") / 1048576.0).alias("free_mb"))
    days = F.col("days_to_full")
    return rows.withColumn("days_to_full", F.when(F.col("growth_mb_day") > 0, F.col("free_mb") / F.col("growth_mb_day"))).withColumn(
        "status", first_match((days <= critical_days, "CRITICAL"), (days <= warning_days, "WARNING")))

"""Backup history audits: coverage, log chains, sizes, throughput, encryption, integrity.

Backup history is the largest fact table after the log, so every report
aggregates it per (server, database) before joining it to the (small)
latest database snapshot.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.common import (boundaries_crossed, dec_round, first_match,
                                        latest_day_rows, top_n, ts_lit)

DB_KEY = ["server_name", "database_name"]


def latest_databases(db_props: DataFrame, user_only: bool = True) -> DataFrame:
    """Databases of each server's latest daily property snapshot (user databases have id > 4)."""
    # The latest day is found on the raw rows (copies do not change it); only that
    # day's rows are deduplicated, so the history is never shuffled for copies.
    dbs = latest_day_rows(db_props).dropDuplicates(["server_name", "collection_time", "database_id"])
    return dbs.filter(F.col("database_id") > 4) if user_only else dbs


def last_backup_times(backups: DataFrame) -> DataFrame:
    """Latest finish time of each backup type per (server, database)."""
    def last(kind: str) -> Column:
        return F.max(F.when(F.col("type") == kind, F.col("finished_at")))
    return backups.groupBy(*DB_KEY).agg(last("D").alias("last_full"), last("I").alias("last_diff"),
                                        last("L").alias("last_log"))


def backup_coverage(db_props: DataFrame, backups: DataFrame, as_of=None,
                    full_hours: int = 25, log_hours: int = 4) -> DataFrame:
    """Latest full, differential and log backup of every user database, with ages and a status."""
    now = ts_lit(as_of)
    dbs = latest_databases(db_props).select(*DB_KEY, "recovery_model")
    out = (dbs.join(last_backup_times(backups), DB_KEY, "left")
           .withColumn("full_age_h", boundaries_crossed(F.col("last_full"), now, "hour"))
           .withColumn("log_age_h", boundaries_crossed(F.col("last_log"), now, "hour")))
    logged = F.col("recovery_model").isin("FULL", "BULK_LOGGED")
    status = first_match(
        (F.col("last_full").isNull(), "NO_FULL_BACKUP"),
        (F.col("full_age_h") > full_hours, "STALE_FULL"),
        (logged & F.col("last_log").isNull(), "FULL_RECOVERY_NO_LOG"),
        (logged & (F.col("log_age_h") > log_hours), "STALE_LOG"))
    return out.select(*DB_KEY, "recovery_model", "last_full", "last_diff", "last_log",
                      "full_age_h", "log_age_h", status.alias("status"))


def backup_chain(db_props: DataFrame, backups: DataFrame, as_of=None,
                 max_log_age_minutes: int = 60) -> DataFrame:
    """Checks the log chain after each database's latest full backup.

    The full backup is the type D row with the highest id.  Chain logs start
    at or after its last LSN; a gap is a log whose first LSN is beyond the
    previous chain log's last LSN + 1 (the first log is not checked).
    """
    now = ts_lit(as_of)
    dbs = latest_databases(db_props).select(*DB_KEY, "recovery_model")
    fulls = (backups.filter(F.col("type") == "D").groupBy(*DB_KEY)
             .agg(F.max_by(F.struct("backup_id", "last_lsn", "is_damaged"), F.col("backup_id"))
                  .alias("full")))
    logs = (backups.filter(F.col("type") == "L")
            .select(*DB_KEY, "backup_id", "first_lsn", "last_lsn", "finished_at", "is_damaged")
            .join(fulls, DB_KEY)
            .filter(F.col("first_lsn") >= F.col("full.last_lsn")))
    order = Window.partitionBy(*DB_KEY).orderBy("first_lsn", "backup_id")
    prev_last = F.lag("last_lsn").over(order)
    chain = (logs.withColumn("is_gap", prev_last.isNotNull() & (F.col("first_lsn") > prev_last + 1))
             .groupBy(*DB_KEY)
             .agg(F.count("*").alias("chain_logs"),
                  F.count_if("is_gap").alias("gaps"),
                  F.max("finished_at").alias("last_log"),
                  F.bool_or("is_damaged").alias("damaged_log")))
    out = (dbs.join(fulls, DB_KEY, "left").join(chain, DB_KEY, "left")
           .withColumn("chain_logs", F.coalesce("chain_logs", F.lit(0)).cast("bigint"))
           .withColumn("gaps", F.coalesce("gaps", F.lit(0)).cast("bigint")))
    rules = [
        (F.col("full").isNull(), "CRITICAL", "no full"),
        (F.coalesce(F.col("full.is_damaged"), F.lit(False)), "CRITICAL", "damaged full"),
        (F.col("gaps") > 0, "CRITICAL", "gap"),
        ((F.col("recovery_model") == "FULL") & (F.col("chain_logs") == 0), "WARN", "no log"),
        (F.col("last_log") < now - F.expr(f"INTERVAL {max_log_age_minutes} MINUTES"), "WARN",
         "stale log"),
        (F.coalesce(F.col("damaged_log"), F.lit(False)), "WARN", "damaged log"),
    ]
    status = first_match(*[(c, s) for c, s, _ in rules])
    reason = first_match(*[(c, r) for c, _, r in rules], default=None)
    return out.select(*DB_KEY, F.col("full.backup_id").alias("full_backup_id"), "chain_logs", "gaps",
                      "last_log", status.alias("status"), reason.alias("reason"))


GB = 1024.0 ** 3
MB = 1024.0 ** 2


def backup_size_trend(backups: DataFrame, as_of=None, months: int = 12) -> DataFrame:
    """Per database, backup type and month: count and mean, min and max size in GB."""
    now = ts_lit(as_of)
    start = now - F.expr(f"INTERVAL {months} MONTHS")
    gb = F.col("bytes") / F.lit(GB)
    ratio = F.when(F.col("compressed_bytes") > 0, F.col("bytes") / F.col("compressed_bytes"))
    return (backups.filter(F.col("started_at") >= start)
            .withColumn("month", F.trunc(F.to_date("started_at"), "month"))
            .groupBy(*DB_KEY, "type", "month")
            .agg(F.count("*").alias("backups"),
                 dec_round(F.avg(gb), 3).alias("avg_gb"),
                 dec_round(F.min(gb), 3).alias("min_gb"),
                 dec_round(F.max(gb), 3).alias("max_gb"),
                 dec_round(F.avg(ratio), 2, 9).alias("compression_ratio")))


def _whole_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    return ((F.unix_micros(end) - F.unix_micros(start)) / 1_000_000).cast("bigint")


def backup_throughput(backups: DataFrame) -> DataFrame:
    """Per database, the separate maxima of size, whole-second duration and MB per second."""
    secs = _whole_seconds(F.col("started_at"), F.col("finished_at"))
    mb = F.col("bytes") / F.lit(MB)
    return (backups.withColumn("secs", secs)
            .groupBy(*DB_KEY)
            .agg(F.count("*").alias("backups"),
                 F.max(mb).alias("max_mb"),
                 F.max("secs").alias("max_seconds"),
                 F.max(F.when(F.col("secs") > 0, mb / F.col("secs"))).alias("max_mb_per_s")))


def backup_history(backups: DataFrame, as_of=None, months: int = 2) -> DataFrame:
    """Backups started in the period, with sizes in MB; sort by started_at for newest first."""
    start = ts_lit(as_of) - F.expr(f"INTERVAL {months} MONTHS")
    return (backups.filter(F.col("started_at") >= start)
            .select("backup_id", *DB_KEY, "type", "started_at", "finished_at",
                    dec_round(F.col("bytes") / F.lit(MB), 2).alias("mb"),
                    dec_round(F.col("compressed_bytes") / F.lit(MB), 2).alias("compressed_mb"),
                    "is_damaged", F.col("key_algorithm").isNotNull().alias("encrypted"),
                    "device_path"))


def backup_encryption(db_props: DataFrame, backups: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Encryption at rest crossed with encryption of the latest recent full backup."""
    now = ts_lit(as_of)
    dbs = latest_databases(db_props).select(*DB_KEY, F.col("is_encrypted").alias("at_rest"))
    recent = (backups.filter((F.col("type") == "D")
                             & (F.col("started_at") >= now - F.expr(f"INTERVAL {days} DAYS"))
                             & (F.col("started_at") <= now))
              .groupBy(*DB_KEY)
              .agg(F.max_by(F.struct("finished_at", "key_algorithm"),
                            F.struct("finished_at", "backup_id")).alias("b")))
    out = dbs.join(recent, DB_KEY, "left")
    has_backup = F.col("b").isNotNull()
    enc = F.col("b.key_algorithm").isNotNull()
    at_rest = F.coalesce(F.col("at_rest"), F.lit(False))
    status = first_match((~has_backup, "WARN"), (at_rest & enc, "OK"), (at_rest, "WARN"),
                         (enc, "INFO"), default="INFO")
    return out.select(*DB_KEY, "at_rest", F.col("b.finished_at").alias("last_full"),
                      F.when(has_backup, enc).alias("backup_encrypted"),
                      F.col("b.key_algorithm").alias("key_algorithm"), status.alias("status"))


def integrity_status(db_props: DataFrame, backups: DataFrame, as_of=None, stale_days: int = 7) -> DataFrame:
    """Last clean consistency check of every database, with a staleness status and last backups."""
    now = ts_lit(as_of)
    dbs = latest_databases(db_props, user_only=False).select(*DB_KEY, "last_check")
    last = last_backup_times(backups).select(*DB_KEY, "last_full", "last_log")
    out = dbs.withColumn("days_since", boundaries_crossed(F.col("last_check"), now, "day"))
    status = first_match((F.col("last_check").isNull(), "NEVER_RUN"),
                         (F.col("days_since") > stale_days, "STALE"))
    return (out.join(last, DB_KEY, "left")
            .select(*DB_KEY, "last_check", "days_since", status.alias("status"),
                    "last_full", "last_log"))


def top_backup_databases(backups: DataFrame, n: int = 15) -> DataFrame:
    """Per server, its largest backup databases, with the rest folded into one OTHERS row."""
    per_db = backups.groupBy(*DB_KEY).agg(F.count("*").alias("backups"),
                                          (F.sum("bytes") / F.lit(GB)).alias("total_gb"))
    return top_with_others(per_db, "database_name", "total_gb", ["backups", "total_gb"], n)


def top_with_others(df: DataFrame, label: str, metric: str, sums: list[str], n: int = 15,
                    group: str = "server_name", other_label: str = "OTHERS") -> DataFrame:
    """Keep each group's top ``n`` rows by ``metric``; fold the rest into one summed row."""
    ranked = top_n(df, [group], [F.col(metric).desc(), F.col(label).asc()], None)
    kept = (ranked.filter(F.col("rank") <= n)
            .select(group, label, F.col("rank").cast("int"), F.lit(1).cast("bigint").alias("folded"),
                    *sums))
    rest = (ranked.filter(F.col("rank") > n).groupBy(group)
            .agg(F.count("*").alias("folded"), *[F.sum(c).alias(c) for c in sums])
            .select(group, F.lit(other_label).alias(label), F.lit(None).cast("int").alias("rank"),
                    "folded", *sums))
    return kept.unionByName(rest)


RESTORE_TYPES = {"D": "Full", "I": "Differential", "L": "Log"}


def last_restores(restores: DataFrame, backups: DataFrame, as_of=None) -> DataFrame:
    """The latest restore of every database, where its backup came from, and how old that was when restored."""
    latest = restores.groupBy("server_name", "database_name").agg(
        F.max(F.struct("restored_at", "restore_id", "restore_type", "backup_id")).alias("r")).select("server_name", "database_name", "r.*")
    source = backups.select("backup_id", F.col("database_name").alias("source_database"), F.col("finished_at").alias("backup_finished_at"))
    kind = F.col("restore_type")
    for code, name in RESTORE_TYPES.items():
        kind = F.when(F.col("restore_type") == code, name).otherwise(kind)
    return latest.join(source, "backup_id", "left").select(
        "server_name", "database_name", "restored_at", boundaries_crossed(F.col("restored_at"), ts_lit(as_of), "day").alias("days_since"),
        kind.alias("restore_type"), "source_database", "backup_finished_at",
        boundaries_crossed(F.col("backup_finished_at"), F.col("restored_at"), "day").alias("backup_age_days"))


def _log_chain(logs: pd.DataFrame) -> pd.DataFrame:
    """The logs of one database that continue each other from ``start``, each reaching as far as possible, numbered from 1."""
    logs = logs.sort_values(["first_lsn", "backup_id"])
    reached, best, chain = logs["start"].iloc[0], None, []
    for first, last, backup_id in zip(logs["first_lsn"], logs["last_lsn"], logs["backup_id"]):
        if first > reached and best is not None:
            chain.append(best[1])
            reached, best = best[0], None
        if first > reached:
            break
        if last > reached and (best is None or (last, -backup_id) > (best[0], -best[1])):
            best = last, backup_id
    if best is not None:
        chain.append(best[1])
    return pd.DataFrame({"backup_id": chain, "place": range(1, len(chain) + 1)})


def restore_sequence(backups: DataFrame, target="2024-03-20 18:00:00") -> DataFrame:
    """The backups to restore, in order, to bring every database as close to the time ``target`` as possible.

    First the latest undamaged full backup; then the latest undamaged differential based on it, that is
    with no other full one in between; then logs as long as each continues what was reached.
    restorable_to is when the last of them finished.  A database without a usable
    full backup has one row with step 0.
    """
    done = backups.filter(F.col("finished_at") <= ts_lit(target)).dropDuplicates(["backup_id"])
    sound = done.filter(~F.col("is_damaged"))
    step = F.struct("finished_at", "backup_id", "last_lsn")
    full = sound.filter("type = 'D'").groupBy(*DB_KEY).agg(F.max(step).alias("full"))
    fulls = done.filter("type = 'D'").select(*DB_KEY, F.col("finished_at").alias("other_at"))
    next_full = fulls.join(full, DB_KEY).filter("other_at > full.finished_at").groupBy(*DB_KEY).agg(F.min("other_at").alias("next_full"))
    based = sound.filter("type = 'I'").join(full, DB_KEY).join(next_full, DB_KEY, "left").filter(
        (F.col("started_at") > F.col("full.finished_at")) & (F.col("next_full").isNull() | (F.col("finished_at") <= F.col("next_full"))))
    base = full.join(based.groupBy(*DB_KEY).agg(F.max(step).alias("diff")), DB_KEY, "left")
    logs = sound.filter("type = 'L'").join(base.select(*DB_KEY, F.coalesce("diff.last_lsn", "full.last_lsn").alias("start")), DB_KEY).filter(
        "last_lsn > start").select(*DB_KEY, "backup_id", "first_lsn", "last_lsn", "start")
    chain = logs.groupBy(*DB_KEY).applyInPandas(_log_chain, "backup_id long, place int")
    steps = base.select(F.col("full.backup_id"), F.lit(-1).alias("place")).union(base.filter("diff is not null").select("diff.backup_id", F.lit(0))).union(chain)
    per_database = Window.partitionBy(*DB_KEY)
    found = done.join(steps, "backup_id").withColumn("step", F.row_number().over(per_database.orderBy("place"))).select(
        *DB_KEY, "step", "backup_id", "type", "device_path", "finished_at", F.max_by("finished_at", "place").over(per_database).alias("restorable_to"))
    none = backups.select(*DB_KEY).distinct().join(full, DB_KEY, "left_anti").withColumn("step", F.lit(0))
    return found.unionByName(none, allowMissingColumns=True)

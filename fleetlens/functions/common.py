"""Column helpers shared by the operators.

Everything here returns Spark column expressions or lazy DataFrames, so the
helpers stay inside whole-stage code generation and never collect data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default evaluation time of every report: the end of the exported month.
DEFAULT_AS_OF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)

PAGE_MB = 8.0 / 1024.0  # a page is 8 KiB


def ts_lit(value: dt.datetime | str | None = None) -> Column:
    """A timestamp literal in UTC; ``None`` means the default evaluation time."""
    if value is None:
        value = DEFAULT_AS_OF
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def dec_round(value: Column, places: int, precision: int = 18) -> Column:
    """Round half away from zero in decimal arithmetic, typed decimal(precision, places).

    Doubles are first widened to a decimal with ten fractional digits, so a
    value such as 1.005 is not pulled below the half by its binary form.  A
    value too wide for the result type becomes null instead of failing the job.
    """
    widened = value.try_cast("decimal(38,10)")
    return F.round(widened, places).try_cast(f"decimal({precision},{places})")


def pct(part: Column, whole: Column, places: int, precision: int = 5) -> Column:
    """100 * part / whole rounded half away from zero; null when whole is 0 or null."""
    return F.when(whole != 0, dec_round(exact_ratio(part * F.lit(100), whole), places, precision))


def exact_ratio(part: Column, whole: Column) -> Column:
    """part / whole in decimal arithmetic with 14 fractional digits (null when whole is 0).

    Both sides are cast to decimal(24,4), which keeps the quotient's scale
    at 14 digits, so a later rounding to a few places is not thrown off by an
    earlier rounding of the quotient.
    """
    return F.try_divide(part.cast("decimal(24,4)"), whole.cast("decimal(24,4)"))


def boundaries_crossed(start: Column, end: Column, unit: str) -> Column:
    """Number of unit boundaries (minute, hour or day) crossed from start to end.

    Date differences count calendar boundaries: 10:59 to 11:01 is one hour.
    """
    seconds = {"minute": 60, "hour": 3600, "day": 86400}[unit]
    a = F.unix_seconds(F.date_trunc(unit, start))
    b = F.unix_seconds(F.date_trunc(unit, end))
    return ((b - a) / F.lit(seconds)).cast("bigint")


def whole_units_between(start: Column, end: Column, seconds: int) -> Column:
    """Whole elapsed units (truncated) from start to end."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return F.when(diff >= 0, F.floor(diff / F.lit(seconds * 1_000_000))) \
        .otherwise(-F.floor(-diff / F.lit(seconds * 1_000_000))).cast("bigint")


def packed_datetime(run_date: Column, run_time: Column) -> Column:
    """Decode agent-style packed ``yyyymmdd`` and ``hhmmss`` integers to a timestamp."""
    return F.try_make_timestamp(
        (run_date / 10000).cast("int"), ((run_date / 100) % 100).cast("int"), (run_date % 100),
        (run_time / 10000).cast("int"), ((run_time / 100) % 100).cast("int"),
        (run_time % 100).cast("decimal(8,6)"))


def packed_seconds(hhmmss: Column) -> Column:
    """Decode a packed ``hhmmss`` duration to seconds."""
    return ((hhmmss / 10000).cast("bigint") * 3600 + ((hhmmss / 100) % 100).cast("bigint") * 60
            + (hhmmss % 100).cast("bigint"))


def latest_rows(df: DataFrame, keys: Sequence[str] = ("server_name",),
                ts: str = "collection_time") -> DataFrame:
    """Rows of each key's latest snapshot time.

    The latest time per key is a partial aggregate (one row per key after the
    map-side combine), joined back with a semi join, so a busy server's rows
    are never gathered into one window task.
    """
    latest = df.groupBy(*keys).agg(F.max(ts).alias(ts))
    return df.join(latest, [*keys, ts], "left_semi")


def top_n(df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int | None,
          rank_col: str = "rank") -> DataFrame:
    """Rank rows within each partition and keep ranks 1..n (all when n is None)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked if n is None else ranked.filter(F.col(rank_col) <= n)


def first_match(*rules: tuple[Column, str], default: str | None = "OK") -> Column:
    """An ordered status ladder: the first rule whose condition holds wins."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def all_matches(*rules: tuple[Column, str]) -> Column:
    """Every label whose condition holds, as a sorted array (empty if none)."""
    return F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(s)) for c, s in rules])))


def latest_day_rows(df: DataFrame, keys: Sequence[str] = ("server_name",),
                    ts: str = "collection_time") -> DataFrame:
    """Rows of each key's latest daily snapshot.

    Daily database and file snapshots stamp every database with its own
    collection time inside the day's collection run, so the snapshot is the
    (server, UTC day) and the latest snapshot is the server's latest day.
    """
    day = F.to_date(F.col(ts))
    tagged = df.withColumn("_snapshot_day", day)
    latest = tagged.groupBy(*keys).agg(F.max("_snapshot_day").alias("_snapshot_day"))
    return tagged.join(latest, [*keys, "_snapshot_day"], "left_semi").drop("_snapshot_day")


def statement_text(text: Column, start_offset: Column, end_offset: Column) -> Column:
    """The statement a request is running, cut from its batch text.

    Offsets count bytes of the UTF-16 text (two per code unit); an end of -1
    means the end of the batch.  The text is encoded, sliced and decoded, so
    characters outside the basic plane are cut where the server cuts them.
    """
    raw = F.encode(text, "UTF-16LE")
    start = F.coalesce(start_offset, F.lit(0))
    length = F.when(F.coalesce(end_offset, F.lit(-1)) == -1, F.length(raw) - start) \
        .otherwise(end_offset - start + 2)
    return F.decode(_byte_slice(raw, start, length), "UTF-16LE")


def _byte_slice(raw: Column, start: Column, length: Column) -> Column:
    return F.call_function("substr", raw, start + 1, length)

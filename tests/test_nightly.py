"""The nightly load on rows made up for the test."""

import datetime as dt

from helpers import frame, scratch, t

from fleetlens.plans import nightly


def line(event_id, day, text="x", late=1):
    return (event_id, "s", t(day, 5), t(day, 5) - dt.timedelta(minutes=late), "spid5", text)


def load(spark, base, rows):
    return {r.day.day: tuple(r)[1:] for r in nightly.load_table(frame(spark, "error_log", rows), "error_log", base).collect()}


def test_loads_replace_their_days_and_no_others(spark):
    base = scratch()
    first = [line(1, 1), line(1, 1), line(2, 1, late=-9), line(3, 2), line(4, 2, None), line(5, 3, late=-1)]
    counts = {1: (3, 1, 1, 1), 2: (2, 0, 0, 2), 3: (1, 0, 1, 0)}
    assert load(spark, base, first) == counts == load(spark, base, first)
    stored = spark.read.parquet(f"{base}/stored/error_log")
    assert sorted((r.event_id, r.text) for r in stored.collect()) == [(1, "x"), (3, "x"), (4, None)]
    rejected = spark.read.parquet(f"{base}/quarantine/error_log").collect()
    assert {(r.event_id, r.reason) for r in rejected} == {(2, "collected before it was written"), (5, "collected before it was written")}
    # The first and third day come again, corrected: nothing is rejected any more, and the second day stays.
    assert load(spark, base, [line(2, 1), line(5, 3), line(6, 3)]) == {1: (1, 0, 0, 1), 3: (2, 0, 0, 2)}
    assert sorted(r.event_id for r in spark.read.parquet(f"{base}/stored/error_log").collect()) == [2, 3, 4, 5, 6]
    assert spark.read.parquet(f"{base}/quarantine/error_log").count() == 0


def test_copies_on_later_days_count_there(spark, monkeypatch):
    monkeypatch.setattr(nightly, "ROWS_PER_PART", 2)
    base = scratch()
    rows = [line(1, 2, "late"), line(1, 1, "b"), line(1, 1, "a"), line(2, 2), line(3, 2), line(3, 3), line(3, 3), line(4, 3, late=-1), line(5, 3), line(6, 3)]
    assert load(spark, base, rows) == {1: (2, 1, 0, 1), 2: (3, 1, 0, 2), 3: (5, 2, 1, 2)}
    stored = spark.read.parquet(f"{base}/stored/error_log").collect()
    assert sorted((r.event_id, r.day.day, r.text) for r in stored) == [(1, 1, "a"), (2, 2, "x"), (3, 2, "x"), (5, 3, "x"), (6, 3, "x")]


def test_reading_the_counts_does_not_shuffle_the_rows_again(spark):
    counts = nightly.load_table(frame(spark, "error_log", [line(1, 1), line(2, 2)]), "error_log", scratch())
    assert "event_id" not in counts._jdf.queryExecution().executedPlan().toString()


def test_impossible_dates_and_times(spark):
    times = {1: (20240230, 0), 2: (20240229, 235959), 3: (20240301, 240000), 4: (20240301, 6000), 5: (20240301, 60), 6: (20240301, -1), 7: (None, None), 8: (0, 0)}
    rows = [(i, "s", t(1), "j", 0, "n", 1, day, time, 0, "") for i, (day, time) in times.items()]
    base = scratch()
    nightly.load_table(frame(spark, "job_runs", rows), "job_runs", base).collect()
    assert {r.run_id for r in spark.read.parquet(f"{base}/stored/job_runs").collect()} == {2, 7}

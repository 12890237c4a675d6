"""Periodic runs against a search of every start and period."""

import random

import pytest

from fleetlens.llm.periodic import periodic_runs

SCHEMA = "doc_id long, text string, runs int, collapsed int"


def all_runs(words, least):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                length, run = at - start + period, words[start:at + period]
                smaller = any(run[p:] == run[:-p] for p in range(1, period))
                if length >= max(2 * period, least) and not smaller:
                    found.append((start, length, period))
                start = at + 1
    return sorted(found)


def without_repeats(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def some_text(rnd):
    words = [rnd.choice("abcd"[:rnd.randint(1, 4)]) for _ in range(rnd.randint(0, 50))]
    for _ in range(rnd.randint(0, 3)):
        if words:
            at = rnd.randrange(len(words))
            words[at:at] = words[at:at + rnd.randint(1, 15)] * rnd.randint(1, 4)
    return rnd.choice([" ", "\n", " \t"]).join(words)


@pytest.mark.parametrize("least", [12, 2, 5])
def test_every_run(spark, least):
    rnd = random.Random(least)
    texts = {i: some_text(rnd) for i in range(400)}
    got = periodic_runs(spark.createDataFrame([(i, t, 1, 2) for i, t in texts.items()], SCHEMA), least).collect()
    assert len(got) == len(texts)
    for row in got:
        words = texts[row.doc_id].split()
        runs = all_runs(words, least)
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == without_repeats(words, runs)


def test_odd_texts(spark):
    long_text = "x y z w " * 60_000  # only ASCII white space parts words
    rows = [(1, None, 1, 1), (2, "", 1, 1), (3, " \n", 1, 1), (None, "a " * 12, 1, 1), (4, "Ä b " * 6, 1, 1), (4, "Ä b " * 6, 1, 1), (5, long_text, 1, 1)]
    got = periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in got) == [
        (0, [(0, 12, 1)], "a"), (1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 12, 2)], "Ä b"), (4, [(0, 12, 2)], "Ä b"),
        (5, [(0, 120_000, 2)], "x y z w")]
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0

"""Repeated lines against a comparison of every pair."""

import random

import pytest

from fleetlens.llm import lines


def within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + 1:] == b[same + 1:] or a[same + 1:] == b[same:] or a[same:] == b[same + 1:]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(docs, shortest, near=within_one_edit):
    seen, out = [], {}
    for doc_id, text in docs:
        kept = []
        for line in (text or "").split("\n"):
            gone = bool(line.strip()) and any(line == old or min(len(line), len(old)) >= shortest and near(line, old) for old in seen)
            if line.strip():
                seen.append(line)
            if not gone:
                kept.append(line)
        out[doc_id] = None if text is None else "\n".join(kept)
    return out


def test_lines_one_edit_apart(spark):
    rnd = random.Random(5)
    base = ["".join(rnd.choice("abcd é") for _ in range(rnd.randint(15, 40))) for _ in range(30)]

    def changed(line):
        at = rnd.randrange(len(line))
        return rnd.choice([line, line[:at] + "x" + line[at:], line[:at] + line[at + 1:], line[:at] + "y" + line[at + 1:], line[:at] + "zz" + line[at:]])

    docs = [(i, "\n".join(changed(rnd.choice(base)) for _ in range(rnd.randint(1, 6)))) for i in range(80)]
    docs += [(80, None), (81, ""), (82, "\n \n"), (83, "short"), (84, "shorn"), (85, "short\n\nnew line of some length here")]
    got = lines.without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), edits=1).select("doc.doc_id", "doc.text").collect()
    assert {r.doc_id: r.text for r in got} == expected(docs, 20)


@pytest.mark.parametrize("limit", [{}, {"edits": 0}, {"edits": 2}, {"edits": 5}])
def test_lines_some_edits_apart(spark, limit):
    rnd = random.Random(8)
    base = ["".join(rnd.choice("abcd é") for _ in range(rnd.choice([20, 25, 31, 33, 60, 64, 66, 120]))) for _ in range(12)]

    def changed(line):
        for _ in range(rnd.randint(0, 4)):
            at = rnd.randrange(len(line))
            line = line[:at] + rnd.choice(["", "x", "y" + line[at], "z"]) + line[at + rnd.choice([1, 1, 1, 0]):]
        return line

    docs = [(i, "\n".join(changed(rnd.choice(base)) for _ in range(3))) for i in range(50)]
    got = lines.without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), **limit).select("doc.doc_id", "doc.text").collect()
    most = limit.get("edits", 3)
    assert {r.doc_id: r.text for r in got} == expected(docs, 20, lambda a, b: abs(len(a) - len(b)) <= most and distance(a, b) <= most)


def test_other_columns_and_repeated_rows(spark):
    rows = [(1, "one line of text", 5), (1, "one line of text", 5), (None, "one line of text", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, numbers int")
    got = sorted((r.doc.doc_id or 0, r.doc.text, r.doc.numbers) for r in lines.without_repeated_lines(docs).collect())
    assert got == [(0, "", 6), (1, "one line of text", 5), (1, "one line of text", 5)]
    assert lines.without_repeated_lines(docs.limit(0)).count() == 0

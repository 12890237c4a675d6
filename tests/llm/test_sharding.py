import random
import zlib
from collections import defaultdict

import pytest

from fleetlens.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, size string, shard string"


def checked(rows, got, shards):
    """What must hold for any packing; returns the bytes, words and rows of each shard."""
    def fact(doc_id, text):
        raw = (text or "").encode()
        return doc_id, len(raw) + 1, zlib.crc32(raw)

    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted((d or -1, *fact(d, t)[1:]) for d, t, *_ in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    words = {fact(d, t): len((t or "").split()) for d, t, *_ in rows}
    sums = [[0, 0, 0] for _ in range(shards)]
    for r in got:
        for k, n in enumerate((r.size, words[r.doc_id, r.size, r.text_crc32], 1)):
            sums[r.shard][k] += n
    return sums


@pytest.mark.parametrize("copies", [20, 1500])
def test_balance_and_groups(spark, copies):
    rnd = random.Random(3)
    texts = ["w " * rnd.randint(1, 60) + str(i) + "é" * rnd.randint(0, 400) for i in range(1500)]
    texts += ["a text with many copies"] * copies + [None, ""]
    rows = [(i, text, "x", None) for i, text in enumerate(texts)]
    got = shard_documents(spark.createDataFrame(rows, SCHEMA).repartition(4), 8).collect()
    sums = checked(rows, got, 8)
    for k in range(3):
        mean = sum(s[k] for s in sums) / 8
        assert all(abs(s[k] - mean) < 0.02 * mean for s in sums), (k, sums)
    shards_of = defaultdict(set)
    for r in got:
        shards_of[r.text_crc32].add(r.shard)
    spread = shards_of.pop(zlib.crc32(b"a text with many copies"))
    assert len(spread) == (1 if copies == 20 else 8)
    assert all(len(s) == 1 for s in shards_of.values())


def test_odd_rows(spark):
    rows = [(1, "same", None, None), (1, "same", None, None), (None, None, None, None), (2, "a long text " * 5000, None, None)]
    got = shard_documents(spark.createDataFrame(rows, SCHEMA), 3).collect()
    checked(rows, got, 3)
    assert shard_documents(spark.createDataFrame([], SCHEMA), 3).count() == 0

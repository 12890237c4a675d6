"""Exact duplicates, found by looking digests up in a minimal perfect hash of those already known.

A history holds, for each distinct digest, where its winning row is.  It is cut
into shards by digest.  Each shard is a cascade of bit arrays: a digest that is
alone at its place of the first array is settled there, the others go on to the
next.  Its rank among the set bits is its slot, so there are exactly as many
slots as digests.  A slot keeps the whole digest, so an unknown one that lands
there is told apart byte by byte.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGESTS_PER_SHARD = 5_000
ROWS_PER_LOOKUP = 20_000

SHARD = "shard int, levels array<binary>, digests binary, batches array<string>, rows array<long>, ids array<long>, sizes array<long>"
FOUND = "batch string, row long, doc_id long, n_chars long, digest binary, keep_batch string, keep_row long, keep_id long, group_size long"


def fingerprints(docs: DataFrame, batch: str = "") -> DataFrame:
    """One row per document: its place (batch, row), doc_id, n_chars, and the SHA-256 of its text without white space.

    A null text counts as empty.  Row numbers hold only within one evaluation, so store the result before using it twice.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.lit(batch).alias("batch"), F.monotonically_increasing_id().alias("row"), "doc_id",
        F.char_length(text).cast("long").alias("n_chars"),
        F.unhex(F.sha2(F.regexp_replace(text, r"[ \t-\r]+", ""), 256)).alias("digest"))


def distinct_groups(prints: DataFrame) -> DataFrame:
    """Size and winning row of every distinct digest: the longest text, then the smallest doc_id (nulls last), then the first row.

    As input for `build_history` they let later batches find all documents of this one.
    """
    order = F.struct((-F.col("n_chars")).alias("length"), F.isnull("doc_id").alias("no_id"), "doc_id", "batch", "row")
    return (prints.groupBy("digest").agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("group_size"))
            .select("digest", F.col("best.batch").alias("keep_batch"), F.col("best.row").alias("keep_row"),
                    F.col("best.doc_id").alias("keep_id"), "group_size"))


def _words(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, dtype="<u8").reshape(-1, 4)


def _places(words: np.ndarray, level: int, bits: int) -> np.ndarray:
    mixed = words[:, 1] ^ (words[:, 2] * np.uint64(2 * level + 1))
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(16)) % np.uint64(bits)


def build_levels(words: np.ndarray) -> list[bytes]:
    """Bit arrays that send each of the given distinct digests to a slot of its own."""
    levels, left = [], words
    while len(left):
        places = _places(left, len(levels), bits := 8 * (len(left) // 4 + 1))
        alone = np.bincount(places.astype(np.int64), minlength=bits) == 1
        levels.append(np.packbits(alone).tobytes())
        left = left[~alone[places]]
    return levels


def find_slots(levels: list[bytes], words: np.ndarray) -> np.ndarray:
    """The slot of each digest; -1 for some, and any slot for other digests that were not among the built ones."""
    slots, left, before = np.full(len(words), -1), np.arange(len(words)), 0
    for level, packed in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(packed, dtype=np.uint8))
        places = _places(words[left], level, len(bits))
        rank = np.cumsum(bits, dtype=np.int64)
        settled = bits[places] == 1
        slots[left[settled]] = before + rank[places[settled]] - 1
        left, before = left[~settled], before + int(rank[-1])
    return slots


def _shard(digest, shards: int):
    return F.pmod(F.xxhash64(digest), F.lit(shards)).cast("int")


def build_history(groups: DataFrame) -> DataFrame:
    """The lookup table of the given distinct digests, one row per shard of about DIGESTS_PER_SHARD of them."""
    shards = groups.count() // DIGESTS_PER_SHARD + 1

    def build(group: pd.DataFrame) -> pd.DataFrame:
        words = _words(b"".join(group["digest"]))
        levels = build_levels(words)
        group = group.iloc[np.argsort(find_slots(levels, words))]
        ids = [None if pd.isna(x) else int(x) for x in group["keep_id"]]
        return pd.DataFrame({"shard": [group["shard"].iloc[0]], "levels": [levels], "digests": [b"".join(group["digest"])],
                             "batches": [group["keep_batch"].tolist()], "rows": [group["keep_row"].tolist()], "ids": [ids],
                             "sizes": [group["group_size"].tolist()]})

    return groups.withColumn("shard", _shard("digest", shards)).groupBy("shard").applyInPandas(build, SHARD)


def look_up(prints: DataFrame, history: DataFrame) -> DataFrame:
    """The fingerprints with the winner and size of their group where the history knows their digest, else nulls.

    Rows meet the history by shard.  A shard with many rows, as of one digest
    that fills a third of a table, is read by several tasks.
    """
    shards = (history.agg(F.max("shard")).first()[0] or 0) + 1
    prints = prints.withColumn("shard", _shard("digest", shards))
    parts = prints.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_LOOKUP).cast("int").alias("parts"))
    rows = prints.join(parts, "shard").withColumn("part", F.pmod(F.hash("batch", "row"), "parts")).drop("parts")
    known = history.join(parts, "shard").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def probe(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        out = rows[["batch", "row", "doc_id", "n_chars", "digest"]].copy()
        for name in ("keep_batch", "keep_row", "keep_id", "group_size"):
            out[name] = None
        if len(known) and len(rows):
            shard, words = known.iloc[0], _words(b"".join(rows["digest"]))
            slots, stored = find_slots(list(shard["levels"]), words), _words(shard["digests"])
            hits = np.flatnonzero((slots >= 0) & (stored[slots] == words).all(axis=1))
            for name, column in (("keep_batch", "batches"), ("keep_row", "rows"), ("keep_id", "ids"), ("group_size", "sizes")):
                values = np.full(len(rows), None, dtype=object)
                values[hits] = np.array(shard[column], dtype=object)[slots[hits]]
                out[name] = values
        return out

    return rows.groupBy("shard", "part").cogroup(known.groupBy("shard", "part")).applyInPandas(probe, FOUND)


def deduplicate(prints: DataFrame, history: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Documents whose digest the history knows belong to the winner named there.
    The others are grouped among themselves.  Exactly one row of each group is
    kept, also among repeated rows with one doc_id; a history's winner from an
    earlier batch leaves none of the new ones.
    """
    looked_up = look_up(prints, history)
    known = looked_up.filter("keep_row is not null")
    others = looked_up.filter("keep_row is null").select(*prints.columns)
    rows = known.unionByName(others.join(distinct_groups(others), "digest"))
    return rows.select(
        "doc_id", "keep_id", "group_size",
        ((F.col("row") == F.col("keep_row")) & (F.col("batch") == F.col("keep_batch"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def repeated_groups(prints: DataFrame) -> DataFrame:
    """The digests that more than one row has: as input for `build_history` they are enough to deduplicate these same rows."""
    return distinct_groups(prints).filter("group_size > 1")

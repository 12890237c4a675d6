"""Shards of equal weight: documents packed so that bytes, words and rows are balanced together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.workspace import stored

ITEMS_PER_SHARD = 512
PARTS_PER_SHARD = 16
ROWS_PER_BLOCK = 100_000
MEASURES = ("size", "words", "rows")


def pack(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, given its share of every measure.

    Items go in order of their largest share, each to the shard where the dot product of
    its shares with what is left there is highest, among those where it fits if there are any.
    """
    left = np.full((shards, items.shape[1]), 1 / shards)
    placed = np.empty(len(items), dtype=np.int64)
    for i in np.argsort(-items.max(axis=1), kind="stable"):
        gain = left @ items[i]
        fits = (left >= items[i]).all(axis=1)
        if fits.any():
            gain[~fits] = -np.inf
        placed[i] = gain.argmax()
        left[placed[i]] -= items[i]
    return placed


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Put every document into one of ``shards`` shards with near equal bytes, words and rows.

    Equal texts form a group and stay together, unless the group would take more than half
    a shard of any measure; it is then cut into parts of a sixteenth of a shard, as many short copies in
    one shard would leave no room for its share of bytes.  Groups under a 512th of a shard
    travel in bundles of about that weight, so what is packed in one place has at most
    some 2,000 items a shard, however many documents there are.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard, and slot: the
    document's place in its shard from 0, without gaps, ordered within blocks of a shard by doc_id.
    A null text counts as empty.  Repeated rows get a slot each.  Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", F.xxhash64(text).alias("group"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"), F.crc32(text).alias("text_crc32")), "documents")
    sums = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count(F.lit(1)).alias("rows")]
    total = rows.agg(*sums).first()
    if not total["rows"]:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    share = F.greatest(*[F.col(m) / F.lit(float(max(total[m], 1))) for m in MEASURES])
    groups = rows.groupBy("group").agg(*sums).withColumn("share", share)
    # A measure has fewer than shards * ITEMS_PER_SHARD groups above this share, so this table stays small.
    in_shards = F.col("share") * shards
    heavy = groups.filter(in_shards * ITEMS_PER_SHARD >= 1).select(
        "group", F.when(in_shards <= 0.5, 1).otherwise(F.ceil(in_shards * PARTS_PER_SHARD)).cast("int").alias("parts"))
    member = rows.join(F.broadcast(heavy), "group", "left")
    item = F.when(F.col("parts").isNull(), F.struct(F.pmod("group", F.lit(shards * ITEMS_PER_SHARD)).alias("key"), F.lit(-1).alias("part"))).otherwise(
        F.struct(F.col("group").alias("key"), F.pmod(F.xxhash64("doc_id", F.lit(shards)), F.col("parts")).cast("int").alias("part")))
    member = stored(member.select("doc_id", "size", "words", "text_crc32", item.alias("item")), "members")
    items = member.groupBy("item").agg(*sums).orderBy("item").toPandas()
    weights = np.stack([items[m].to_numpy(dtype=np.float64) / max(total[m], 1) for m in MEASURES], axis=1)
    keys = [(row["key"], row["part"], int(shard)) for row, shard in zip(items["item"], pack(weights, shards))]
    where = docs.sparkSession.createDataFrame(keys, "key long, part int, shard int").select(F.struct("key", "part").alias("item"), "shard")
    blocks = total["rows"] // (shards * ROWS_PER_BLOCK) + 1
    placed = member.join(F.broadcast(where), "item").select(
        "doc_id", "size", "text_crc32", "shard", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))
    placed = stored(placed, "placed")
    before = placed.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(
        Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size"))
    return placed.withColumn("place", place).join(before, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))

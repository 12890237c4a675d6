"""Linking documents whose sets of word shingles are similar, by parity sketches.

XOR-ing the hashes of a set's shingles into cells has one useful property: the
shingles that two sets share cancel out, so two sketches differ in at most as
many cells as the sets differ in shingles.  At a given similarity that number is
bounded by the sizes of the sets.

* Candidates: sets are sketched into more cells than can differ, so similar ones
  have equal cells, and documents with an equal cell meet in a join.  Large sets
  would need many cells; there, only shingles with a small hash count, about
  as many as cells.  Sets are compared within bands of size.
* Filter: a second sketch with 2,048 one-bit cells bounds the difference of
  two candidates from below, without their texts.
* Check: the shingle sets of the candidates left are compared.

Within a group of documents with an equal cell, all are first compared with one
of them only.  Those found similar are one component, and just pairs from
different components are looked at after that.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.shingles import changes, mixed, shingle_hashes
from fleetlens.llm.workspace import bound_batches, stored, with_maybe

CELLS = 64
BITS = 2048
#: Sizes of one band are within this factor.
BAND = 1.5
#: In bands of sets up to this size each shingle is a cell of its own.
SMALL = 26
BLOCK = 2000

SKETCH = "doc_id long, version long, row_key long, node long, n long, bits binary, keys array<long>"


def _difference(sizes, percent: int):
    """Most shingles in which two sets with this sum of sizes can differ at the given similarity."""
    return sizes * (100 - percent) // (100 + percent)


def sketch_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's cells: similar sets have one in common.  The last six bits tell the size band.

    The band is that of the larger set of a pair, so a set has keys for its own
    size and for each band that a similar larger set can be in.  The band alone
    tells how its keys are made, so both sets of a pair have the same kind there.
    """
    n, keys = len(hashes), []
    if not n:
        return hashes
    for band in range(ceil(log(n, BAND) - 1e-9), ceil(log(n * 100 / percent, BAND) - 1e-9) + 1):
        most = 2 * BAND ** band * (100 - percent) / (100 + percent)
        used, cells = hashes, min(CELLS, int(most) + 8)
        if BAND ** band > SMALL:
            if most > cells:
                used = hashes[(hashes & np.uint64(0xFFFFFFFF)) < np.uint64(cells / most * (1 << 32))]
            cell = (used >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)
            begins = np.flatnonzero(changes(cell))
            used = np.bitwise_xor.reduceat(used, begins) + cell[begins] if len(used) else used
        keys.append(mixed(used) << np.uint64(6) | np.uint64(band & 63))
    return np.concatenate(keys)


def sketches(docs: DataFrame, percent: int) -> DataFrame:
    """Every document's set of five-word shingles: its number ``node`` (a hash, so equal sets are one node), size, bit sketch and cell keys."""
    def sketch(batches):
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                hashes = shingle_hashes(text.as_py() or "")
                bits = np.packbits(np.bincount((hashes >> np.uint64(8) & np.uint64(BITS - 1)).astype(np.int64), minlength=BITS) & 1)
                node = int(np.sum(mixed(hashes), dtype=np.uint64).astype(np.int64))
                rows.append((node, len(hashes), bits.tobytes(), sketch_keys(hashes, percent).view(np.int64)))
            node, n, bits, keys = zip(*rows) if rows else ([],) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), batch.column("row_key"), *(pa.array(x, pa.int64()) for x in (node, n)),
                 pa.array(bits, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "version", "row_key", "node", "n", "bits", "keys"])

    return docs.select("doc_id", F.xxhash64("text").alias("version"), F.xxhash64("doc_id", "text").alias("row_key"), "text").mapInArrow(sketch, SKETCH)


def _bits(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.uint64).reshape(-1, BITS // 64)


def _members(block: pa.ListScalar) -> tuple[np.ndarray, ...]:
    """The nodes, components, sizes and bit sketches of one block."""
    rows = block.values
    return *(rows.field(k).to_numpy() for k in ("node", "component", "n")), _bits(rows.field("bits").to_pylist())


def _groups(table: DataFrame) -> DataFrame:
    """(pivot, node) for all sets with an equal cell, the pivot being the smallest node of the cell.

    A similar pair has about twenty equal cells at least where all CELLS are in use, so
    each set can do without its two most common ones; those are mostly cells with
    one line that very many texts have.
    """
    keys = table.select("node", "n", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("pivot"), F.max("node").alias("last"), F.count(F.lit(1)).alias("members"))
    shared = shared.filter("pivot != last").drop("last")
    ranked = keys.join(shared, "key").distinct()
    common = W.partitionBy("node", F.col("key").bitwiseAND(F.lit(63).cast("long"))).orderBy(F.desc("members"), "key")
    ranked = ranked.withColumn("place", F.row_number().over(common))
    return ranked.filter(f"place > 2 or n < {4 * CELLS}").select("pivot", "node").distinct()


def _hashes(nodes: DataFrame, firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """The shingle hashes of the given nodes (node, hashes), from the text of each one's first document."""
    wanted = stored(firsts.select("node", "first.row_key", "first.version").join(nodes, "node"), "jaccard-wanted")
    texts = docs.select("text", F.xxhash64("doc_id", "text").alias("row_key"), F.xxhash64("text").alias("version"))
    texts = with_maybe(texts, "row_key", wanted).filter("maybe")
    found = texts.join(wanted, ["row_key", "version"]).select("node", "text")

    def hashed(batches):
        for batch in batches:
            hashes = [shingle_hashes(text.as_py()).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(hashes, pa.binary())], names=["node", "hashes"])

    return stored(found.mapInArrow(hashed, "node long, hashes binary").dropDuplicates(["node"]), "jaccard-sets")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()


def _verified(pairs: DataFrame, hashes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough."""
    def compare(batches):
        for batch in batches:
            similar = []
            for one, other in zip(batch.column("one"), batch.column("other")):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (one, other))
                both = np.concatenate([x, y])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                similar.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    one = hashes.select(F.col("node").alias("a"), F.col("hashes").alias("one"))
    other = hashes.select(F.col("node").alias("b"), F.col("hashes").alias("other"))
    return stored(pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(compare, "a long, b long"), "jaccard-links")


def similar_documents(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents by similar text: doc_id, n_shingles, component_id, row_key, version and is_first for every row.

    Two documents are linked if their sets of five-word shingles have at least
    ``percent`` hundredths of their union in common (70 or more).  component_id is
    the smallest doc_id that links lead to.  Words are what stands between ASCII white space, with A-Z
    in lower case.  A text with fewer than five words has one shingle, all of it.
    A null text or one without words has none and is linked with nothing.
    Equal sets are compared once, so many copies of a text cost no more than one.
    is_first marks the document of each group that comes first by doc_id (null last) and then text;
    row_key and version are hashes of (doc_id, text) and of text.
    """
    if not 70 <= percent <= 100:
        raise ValueError("similarity must be 70 to 100 percent")
    bound_batches(docs.sparkSession)
    table = stored(sketches(docs, percent), "jaccard-sketches")
    place = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "version", "row_key")
    firsts = stored(table.filter("n > 0").groupBy("node").agg(F.min(place).alias("first")), "jaccard-firsts")
    light = stored(table.filter("n > 0").select("node", "n", "bits").dropDuplicates(["node"]), "jaccard-bits")
    groups = stored(_groups(table), "jaccard-groups")

    def near_pivot(batches):
        for pdf in batches:
            apart = np.bitwise_count(_bits(pdf["bits"]) ^ _bits(pdf["pivot_bits"])).sum(axis=1)
            yield pdf.loc[apart <= _difference(pdf["n"] + pdf["pivot_n"], percent), ["pivot", "node"]].set_axis(["a", "b"], axis=1)

    pivots = light.select(F.col("node").alias("pivot"), F.col("n").alias("pivot_n"), F.col("bits").alias("pivot_bits"))
    stars = stored(groups.filter("pivot != node").join(light, "node").join(pivots, "pivot").mapInPandas(near_pivot, "a long, b long"), "jaccard-stars")
    hashes = _hashes(_ends(stars), firsts, docs)
    links = _verified(stars, hashes, percent)

    components = connected_components(links)
    labelled = groups.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_groups = labelled.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"), F.min("component").alias("low"),
                                                F.max("component").alias("high")).filter("low != high").select("pivot", "blocks")
    member = F.struct("node", "component", "n", "bits")
    blocks = stored(labelled.join(open_groups, "pivot").join(light, "node").withColumn("block", F.pmod(F.hash("node"), "blocks"))
                    .groupBy("pivot", "block").agg(F.collect_list(member).alias("members")), "jaccard-blocks")

    def across(batches):
        for batch in batches:
            for x, y in zip(batch.column("members"), batch.column("others")):
                nodes, components, sizes, bits = _members(x)
                other_nodes, other_components, other_sizes, other_bits = _members(y)
                a, b = [], []
                for at in range(0, len(nodes), 32):
                    rows = slice(at, at + 32)
                    apart = np.bitwise_count(bits[rows, None] ^ other_bits[None]).sum(axis=2)
                    most = _difference(sizes[rows, None] + other_sizes[None], percent)
                    i, j = np.nonzero((apart <= most) & (components[rows, None] != other_components[None]))
                    a.append(nodes[at + i])
                    b.append(other_nodes[j])
                a, b = np.concatenate(a), np.concatenate(b)
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    others = blocks.select(F.col("pivot").alias("same"), F.col("block").alias("other_block"), F.col("members").alias("others"))
    rest = blocks.join(others, (F.col("pivot") == F.col("same")) & (F.col("block") <= F.col("other_block"))).select("members", "others")
    pairs = stored(rest.mapInArrow(across, "a long, b long").distinct(), "jaccard-pairs")
    new = _hashes(_ends(pairs).join(hashes, "node", "left_anti"), firsts, docs)
    more = _verified(pairs, hashes.union(new), percent)
    components = connected_components(links.union(more))

    found = stored(firsts.join(components, "node", "left").withColumn("component", F.coalesce("component", "node")), "jaccard-components")
    named = found.join(found.groupBy("component").agg(F.min("first").alias("group_first")), "component").select("node", "group_first")
    first = F.col("group_first")
    return table.select("doc_id", "row_key", "version", "node", "n").join(named, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce(first["doc_id"], "doc_id").alias("component_id"), "row_key", "version",
        (first.isNull() | (first["row_key"] == F.col("row_key")) & (first["version"] == F.col("version"))).alias("is_first"))

"""Mixing sources to target weights with a low-discrepancy schedule of equal blocks.

Each source's documents are put in a fixed random order and their words are cut
into blocks of ``block_words``.  The mix is a row of slots.  Slot number i looks
at point i of the golden-ratio sequence, which spreads evenly over 0 to 1, and
belongs to the source whose share of the cumulative weights holds that point;
so every stretch of the mix has about the target proportions.  A source's slots
take its blocks one after the other, starting over when they run out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fleetlens.llm.workspace import stored

MOST_REPEATS = 3
BLOCK_WORDS = 1000
DOCS_PER_CELL = 10_000
SLOTS_PER_CHUNK = 50_000
GRID = 4096


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that each source shall give: source_no, source, n_docs, source_size and target.

    Sources in code-point order (null last) weigh 1, 2, 3, 1, 2, 3, ... and share
    the words of the whole corpus.  A target above MOST_REPEATS times its
    source's size stops there, and the rest is shared again by weight.  The input
    has a source and a size per document; all windows here see one row per source.
    """
    all_rows = W.partitionBy().rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    sources = sources.withColumn("source_no", F.row_number().over(W.orderBy(F.asc_nulls_last("source"))))
    sources = sources.withColumn("weight", (F.col("source_no") - 1) % 3 + 1)
    # In order of the level at which they reach their cap, the first sources are capped and the rest share what is left.
    by_cap = W.orderBy(F.col("source_size") / F.col("weight"), "source_no").rowsBetween(W.unboundedPreceding, -1)
    cap = MOST_REPEATS * F.col("source_size")
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum(cap).over(by_cap), F.lit(0))
    weight_left = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(by_cap), F.lit(0))
    sources = sources.withColumn("level", left / weight_left)
    free = F.min(F.when(F.col("level") * F.col("weight") <= cap, F.struct(F.col("source_size") / F.col("weight"), "source_no", "level"))).over(all_rows)
    return sources.select("source_no", "source", "n_docs", "source_size",
                          F.least(cap.cast("double"), free["level"] * F.col("weight")).alias("target"))


def _slots(sources: DataFrame, block_words: int) -> DataFrame:
    """The schedule: slot, source_no, block and words, the number of words taken from the start of the block."""
    spark = sources.sparkSession
    size, take = F.col("source_size"), F.floor("target").cast("long")
    sources = (sources.filter("source_size > 0").withColumn("take", take)
               .withColumn("blocks", F.ceil(size / block_words))
               .withColumn("need", F.floor(take / size) * F.ceil(size / block_words) + F.ceil((take % size) / block_words))
               .withColumn("upto", F.sum("need").over(W.orderBy("source_no"))))
    total = sources.agg(F.max("upto")).first()[0] or 0
    sources = sources.withColumn("low", (F.col("upto") - F.col("need")) / total).withColumn("high", F.col("upto") / total)
    cells = sources.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * GRID), F.floor(F.col("high") * GRID))))
    # Multiples of 2^32 / golden ratio, modulo 2^32.
    points = (spark.range(total).withColumnRenamed("id", "slot")
              .withColumn("point", (F.col("slot") % (1 << 31) + 1) * 2654435769 % (1 << 32) / float(1 << 32))
              .withColumn("cell", F.floor(F.col("point") * GRID)).withColumn("chunk", F.floor(F.col("slot") / SLOTS_PER_CHUNK)))
    drawn = points.join(cells, "cell").filter("point >= low and point < high").select("slot", "chunk", "source_no")
    # Ranks are counted within chunks of slots and shifted by the chunks before, so no source is ranked in one piece.
    chunks = drawn.groupBy("source_no", "chunk").agg(F.count(F.lit(1)).alias("n"))
    before = chunks.select("source_no", "chunk", (F.sum("n").over(W.partitionBy("source_no").orderBy("chunk")) - F.col("n")).alias("before"))
    rank = F.row_number().over(W.partitionBy("source_no", "chunk").orderBy("slot")) - 1
    ranked = (drawn.withColumn("in_chunk", rank).join(before, ["source_no", "chunk"])
              .select("slot", "source_no", (F.col("before") + F.col("in_chunk")).alias("turn")))
    # The points hit a source a few times too often or too seldom: surplus turns go, missing ones end the mix.
    got = chunks.groupBy("source_no").agg(F.sum("n").alias("got"))
    missing = (sources.join(got, "source_no", "left").withColumn("got", F.coalesce("got", F.lit(0))).filter("got < need")
               .select(F.lit(total).cast("long").alias("slot"), "source_no", F.explode(F.sequence("got", F.col("need") - 1)).alias("turn")))
    first = F.col("turn") % F.col("blocks") * block_words
    words = F.least(F.lit(block_words), size - first, F.col("take") - F.floor(F.col("turn") / F.col("blocks")) * size - first)
    return (ranked.unionByName(missing).join(sources, "source_no").filter("turn < need")
            .select("slot", "source_no", (F.col("turn") % F.col("blocks")).alias("block"), words.cast("long").alias("words")))


def mix(docs: DataFrame, columns: list[str], block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Plan the mix of all documents: (documents, takes).

    ``documents`` has one row per input row: row (its number), the named columns
    as the struct ``doc``, size in words, source_size, and target of its source.
    ``takes`` has one row per slot and document in it: slot, row, first (the
    document's word that the slot begins with, from 0) and words.

    Reruns give the same mix: the order within a source comes from doc_id and
    text alone.  A document without words, as one with a null text, is in no slot.
    """
    words = F.regexp_count("text", F.lit(r"[^ \t-\r]+"))
    sizes = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), "doc_id", "source",
        F.coalesce(words, F.lit(0)).cast("long").alias("size"), F.xxhash64("doc_id", "text").alias("order")), "mix-sizes")
    sources = stored(source_targets(sizes), "mix-sources")
    slots = _slots(sources, block_words)

    # Places of the documents in their source: running sums within cells of the random order, shifted by the cells before.
    placed = sizes.select("row", "source", "doc_id", "size", "order").filter("size > 0").join(
        sources.select("source_no", F.col("source").alias("name"), "n_docs"), F.col("source").eqNullSafe(F.col("name")))
    n_cells = F.ceil(F.col("n_docs") / DOCS_PER_CELL)
    placed = placed.withColumn("cell", F.pmod(F.shiftright("order", 20), n_cells))
    cells = placed.groupBy("source_no", "cell").agg(F.sum("size").alias("n"))
    before = cells.select("source_no", "cell", (F.sum("n").over(W.partitionBy("source_no").orderBy("cell")) - F.col("n")).alias("before"))
    upto = F.sum("size").over(W.partitionBy("source_no", "cell").orderBy("order", "doc_id", "row"))
    placed = placed.withColumn("upto", upto).join(before, ["source_no", "cell"]).select(
        "source_no", "row", "size", (F.col("before") + F.col("upto") - F.col("size")).alias("begin"))
    pieces = placed.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("begin") / block_words), F.floor((F.col("begin") + F.col("size") - 1) / block_words))))
    block_begin = F.col("block") * block_words
    first = F.greatest("begin", block_begin)
    takes = (pieces.join(slots, ["source_no", "block"])
             .select("slot", "row", (first - F.col("begin")).alias("first"),
                     (F.least(F.col("begin") + F.col("size"), block_begin + F.col("words")) - first).alias("words"))
             .filter("words > 0"))
    documents = sizes.select("row", "doc", "source", "size").join(
        sources.select(F.col("source").alias("name"), "source_size", "target"), F.col("source").eqNullSafe(F.col("name")))
    return documents.select("row", "doc", "size", "source_size", "target"), takes


def words_taken(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document: doc_id, size, source_size, target, and taken, the words that the mix takes from it with repeats."""
    documents, takes = mix(docs, ["doc_id"], block_words)
    taken = takes.groupBy("row").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "row", "left").select(
        "doc.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Whole documents as often as the mix takes their first word: the input's columns, with repeated rows.

    A source above its target loses documents, one below it repeats some.
    Documents without words are left out.
    """
    documents, takes = mix(docs, docs.columns, block_words)
    return documents.join(takes.filter("first = 0").select("row", "slot"), "row").select("doc.*")

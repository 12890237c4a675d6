"""Removing lines that repeat an earlier line of the corpus, exactly or but for a few characters.

Cut a line into one segment more than there may be edits, and at least one of
them stands unchanged in every line that is near enough.  More than that: one
does with exactly as many edits before it as there are segments before it.  So
it has moved by no more than that number, counted from the start of the line,
nor by more than the number of segments after it, counted from the end.  Lines
are indexed under their segments, and probe for those of lines as long as they
are or shorter at the few places where these can be.  Segments are as long as
the shortest lines of a range of lengths allow, so lines of one range probe for
all others of it at once.

Only lines that share a key are read again, and compared where they meet.  A
line needs just one earlier one, so the result stays small however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fleetlens.llm.workspace import stored, with_maybe

#: So many lengths in a row have segments of one size, or as many as there may be edits.
LENGTHS = 8


def _segments(line: Column, length: Column, like: Column, edits: int, moved: bool) -> list[Column]:
    """Hashes of the segments that a line shares with lines of length ``like``: at their own places, or where edits can have moved them."""
    lengths = max(LENGTHS, edits)
    group = F.floor(like / lengths).cast("int")
    size = F.floor(group * lengths / (edits + 1)).cast("int")
    keys = []
    for segment in range(edits + 1):
        after = edits - segment
        begin = size * segment if segment <= after else length - size * (after + 1)
        most = min(segment, after)
        for by in [by for by in range(-most, most + 1) if by] if moved else [0]:
            keys.append(F.xxhash64(group, F.lit(segment), F.substring(line, begin + 1 + by, size)))
    return keys


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that is not blank, with its place: (document without id?, doc_id, hash of the text, line number)."""
    text = F.col("text")
    lines = docs.select("doc_id", F.xxhash64(text).alias("version"), F.posexplode(F.split(text, "\n")).alias("number", "line"))
    return lines.filter(F.col("line").rlike(r"\S")).select(
        F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "version", "number").alias("place"),
        F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("check"), "line", F.char_length("line").alias("length"))


def repeated_lines(docs: DataFrame, shortest: int = 20, edits: int = 3) -> DataFrame:
    """Lines to remove, one row per document that has some: doc_id, version (hash of its text) and numbers (from 0).

    A line goes if the same line stands at an earlier place, in order of doc_id
    and then of the text, or if both it and an earlier line have ``shortest``
    characters or more and are at most ``edits`` insertions, deletions and
    substitutions apart.  Blank lines never go.
    Rows that repeat both doc_id and text count as one document.
    """
    if edits < 0:
        raise ValueError("edits must be 0 or more")
    lines = _lines(docs)
    line, length = F.col("line"), F.col("length")
    lengths = max(LENGTHS, edits)
    shorter = F.when(F.floor((length - edits) / lengths) != F.floor(length / lengths), F.array(
        *_segments(line, length, length - edits, edits, False), *_segments(line, length, length - edits, edits, True)))
    keys = F.concat(F.array(*_segments(line, length, length, edits, False), *_segments(line, length, length, edits, True)),
                    F.coalesce(shorter, F.array().cast("array<bigint>")))
    distinct = stored(
        lines.select("hash", "check", "place", F.when(length >= shortest, keys).alias("keys"))
        .groupBy("hash", "check").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"), F.any_value("keys").alias("keys")), "lines")

    same = W.partitionBy("key")
    places = distinct.select("hash", F.posexplode("keys").alias("number", "key")).select("hash", "key", (F.col("number") <= edits).alias("own"))
    met = stored(places.withColumn("meets", (F.min("hash").over(same) != F.max("hash").over(same)) & F.max("own").over(same))
                 .filter("meets").select("hash", "key", "own"), "line-keys")
    wanted = stored(met.select("hash").distinct(), "line-wanted")
    texts = (with_maybe(lines, "hash", wanted).filter("maybe").join(wanted, "hash")
             .groupBy("hash").agg(F.min("line").alias("line"), F.min("place").alias("first"), F.min("length").alias("length")))
    met = stored(met.join(texts, "hash"), "line-texts")
    indexed, probes = met.filter("own").alias("indexed"), met.alias("probes")
    fits = ((F.col("indexed.key") == F.col("probes.key"))
            & (F.col("probes.length") - F.col("indexed.length")).between(0, edits))
    close = F.levenshtein("indexed.line", "probes.line", edits) >= 0
    near = (probes.join(indexed, fits & (F.col("indexed.first") < F.col("probes.first")) & close, "left_semi").select("hash")
            .union(indexed.join(probes, fits & (F.col("probes.first") < F.col("indexed.first")) & close, "left_semi").select("hash")).distinct())

    repeated = (distinct.select("hash", "check", "first", "n").join(near.withColumn("near", F.lit(True)), "hash", "left")
                .filter("n > 1 or near").select("hash", "check", F.when(F.col("near").isNull(), F.col("first")).alias("stays")))
    gone = lines.select("hash", "check", "place").join(repeated, ["hash", "check"]).filter("stays is null or place != stays")
    return gone.groupBy(F.col("place.doc_id").alias("doc_id"), F.col("place.version").alias("version")).agg(
        F.collect_set("place.number").alias("numbers"))


def without_repeated_lines(docs: DataFrame, shortest: int = 20, edits: int = 3) -> DataFrame:
    """The rows of ``docs`` with repeated lines taken out of their text: (doc, n_lines, n_removed) with all columns in ``doc``.

    Texts without such lines, empty and null ones stay as they are (a null text has 0 lines).
    """
    gone = stored(repeated_lines(docs, shortest, edits).select(F.col("doc_id").alias("id"), "version", "numbers"), "lines-gone")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.xxhash64("text").alias("version"))
    rows = with_maybe(rows, "version", gone)
    whole = rows.filter("not maybe").select("doc", F.lit(None).cast("array<int>").alias("numbers"))
    cut = rows.filter("maybe").withColumnRenamed("version", "text_version")
    joined = cut.join(gone, (F.col("text_version") == F.col("version")) & F.col("doc.doc_id").eqNullSafe(F.col("id")), "left")
    joined = whole.union(joined.select("doc", "numbers"))
    lines = F.split("doc.text", "\n")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("numbers", i)), "\n")
    return joined.select(
        F.col("doc").withField("text", F.when(F.col("numbers").isNull(), F.col("doc.text")).otherwise(kept)).alias("doc"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(F.size("numbers"), F.lit(0)).alias("n_removed"))

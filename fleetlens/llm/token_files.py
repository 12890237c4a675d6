"""Token ids of a corpus as one stream, stored as compressed byte planes with an index.

A written folder holds two Parquet tables:

* ``segments``: per row the ids of some whole documents.  They are cut into
  blocks of ``BLOCK_IDS`` ids, each block is transposed into its four byte
  planes (the high bytes of small ids are all zero, and equal bytes lie
  together), and each plane is compressed with zstandard.
* ``index``: per segment its place in the stream, so that a reader can fetch
  the segments that hold a range of ids and skip all others.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BLOCK_IDS = 65_536
SEGMENT_IDS = 1_000_000
SLICE_CHARS = 1_000_000
CACHED_WORDS = 1_000_000

SEGMENT = "part int, segment int, n_ids long, doc_ids array<long>, sizes array<long>, planes array<binary>"
INDEX = "part int, segment int, start long, n_ids long"


class WordEncoder:
    """A tokenizers file that encodes each word once.

    Vocabularies that drop white space give a text the tokens of its words one
    after the other.  This is tried out at the start; other tokenizers get
    whole texts.
    """

    def __init__(self, content: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        samples = ("It's a, b", "low er  12 3.", "é\nß x\n\ny")
        self.by_word = all(self._whole([s])[0] == b"".join(self._whole(s.replace("\n", " ").split(" "))) for s in samples)

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return self._whole(texts)
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known = {}
            new = set().union(*split)
        words = list(new)
        self.known.update(zip(words, self._whole(words)))
        known = self.known
        return [b"".join([known[word] for word in words]) for words in split]


@lru_cache(maxsize=1)
def loaded_encoder(content: str) -> WordEncoder:
    """The encoder in this Python worker, built once and kept with its words."""
    return WordEncoder(content)


def _by_size(batches):
    """(doc_id, text) lists of about SLICE_CHARS characters."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= SLICE_CHARS:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _planes(ids: bytes) -> list[bytes]:
    compress = zstandard.ZstdCompressor(level=3).compress
    rows = np.frombuffer(ids, dtype=np.uint8).reshape(-1, 4)
    return [compress(np.ascontiguousarray(rows[at:at + BLOCK_IDS, k]).tobytes())
            for at in range(0, len(rows), BLOCK_IDS) for k in range(4)]


def _ids(planes: list[bytes]) -> bytes:
    decompress = zstandard.ZstdDecompressor().decompress
    blocks = []
    for at in range(0, len(planes), 4):
        blocks.append(np.stack([np.frombuffer(decompress(p), dtype=np.uint8) for p in planes[at:at + 4]], axis=1).tobytes())
    return b"".join(blocks)


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, end_id: int, partitions: int | None = None) -> None:
    """Encode every whole text, append ``end_id`` to each, and write all ids in ascending doc_id order.

    Documents are dealt out by ranges of doc_id (equal ids by their text, so
    repeated ids can be split too) and sorted within them; the files then follow
    one another.  Null ids come first.  A null text counts as empty and has only
    the end id.  An empty table gives an empty stream.
    """
    content = Path(tokenizer_path).read_text(encoding="utf-8")
    end = array("I", [end_id]).tobytes()

    def segments(batches):
        encoder = loaded_encoder(content)
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, sizes, parts = [], [], []

        def row():
            data = b"".join(parts)
            return pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "segment": pa.array([number], pa.int32()),
                 "n_ids": pa.array([len(data) // 4], pa.int64()), "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                 "sizes": pa.array([sizes], pa.list_(pa.int64())), "planes": pa.array([_planes(data)], pa.list_(pa.binary()))})

        for ids, texts in _by_size(batches):
            for doc_id, encoded in zip(ids, encoder.encode(texts)):
                doc_ids.append(doc_id)
                parts.append(encoded + end)
                sizes.append(len(parts[-1]) // 4)
            if sum(sizes) >= SEGMENT_IDS:
                yield row()
                number += 1
                doc_ids, sizes, parts = [], [], []
        if doc_ids:
            yield row()

    spark = docs.sparkSession
    keys = [F.col("doc_id"), F.xxhash64("text")]
    dealt = docs.select("doc_id", "text")
    dealt = dealt.repartitionByRange(partitions, *keys) if partitions else dealt.repartitionByRange(*keys)
    dealt.sortWithinPartitions(*keys).mapInArrow(segments, SEGMENT).write.parquet(f"{path}/segments")

    written = spark.read.schema(SEGMENT).parquet(f"{path}/segments").select("part", "segment", "n_ids")
    # One row per file: their running total needs a single ordered pass over few rows.
    parts = written.groupBy("part").agg(F.sum("n_ids").alias("size"))
    starts = parts.select("part", (F.sum("size").over(W.orderBy("part")) - F.col("size")).alias("before"))
    within = F.sum("n_ids").over(W.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    (written.withColumn("within", within).join(starts, "part")
     .select("part", "segment", (F.col("before") + F.col("within")).alias("start"), "n_ids")
     .write.parquet(f"{path}/index"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a written stream: doc_id, start (ids before it), n_tokens, and ids (little-endian, 4 bytes each)."""
    index = spark.read.schema(INDEX).parquet(f"{path}/index").select("part", "segment", "start")
    segments = spark.read.schema(SEGMENT).parquet(f"{path}/segments").join(index, ["part", "segment"])

    def documents(batches):
        for batch in batches:
            for start, doc_ids, sizes, planes in zip(*(batch.column(c) for c in ("start", "doc_ids", "sizes", "planes"))):
                data, sizes = _ids(planes.as_py()), np.array(sizes.as_py(), dtype=np.int64)
                ends = np.cumsum(sizes)
                ids = [data[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids.as_py(), pa.int64()), pa.array(start.as_py() + ends - sizes), pa.array(sizes),
                     pa.array(ids, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return segments.select("start", "doc_ids", "sizes", "planes").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary")

"""Encoding documents into SentencePiece ids and decoding ids into text."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlens.llm.pieces import SPACE, loaded_model

SLICE_CHARS = 4_000_000


def encode_documents(docs: DataFrame, model_path: str, kind: str = "bpe") -> DataFrame:
    """Encode every whole text and decode it again as a check, without a shuffle.

    Returns doc_id, n_tokens, ids and is_exact: whether decoding the ids gives
    the text back.  Only texts that hold the vocabulary's own space sign (U+2581)
    are not exact: it comes back as a space.  A null or empty text has no ids.
    Repeated rows give repeated rows; other columns are not read.
    """
    content = Path(model_path).read_bytes()

    def encode(batches):
        model = loaded_model(content, kind)
        for batch in batches:
            for part in _slices(batch):
                texts = [text or "" for text in part.column("text").to_pylist()]
                ids = [model.encode(text) for text in texts]
                sizes = np.array([len(x) for x in ids], dtype=np.int64)
                exact = [SPACE not in text and model.decode(x.tolist()) == text for text, x in zip(texts, ids)]
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                values = np.concatenate([*ids, np.empty(0, dtype=np.int32)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32())), pa.array(exact, pa.bool_())],
                    names=["doc_id", "n_tokens", "ids", "is_exact"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids array<int>, is_exact boolean")


def _slices(batch: pa.RecordBatch):
    """The batch in parts of a few million characters (or one longer text), so that their ids stay small in memory."""
    begin, size = 0, 0
    for i, text in enumerate(batch.column("text")):
        size += len(text.as_buffer()) if text.is_valid else 0
        if size >= SLICE_CHARS:
            yield batch.slice(begin, i + 1 - begin)
            begin, size = i + 1, 0
    if begin < batch.num_rows:
        yield batch.slice(begin)


def decode_documents(encoded: DataFrame, model_path: str, kind: str = "bpe") -> DataFrame:
    """Decode the ids of `encode_documents`: doc_id and text.  Null ids give a null text."""
    content = Path(model_path).read_bytes()

    def decode(batches):
        model = loaded_model(content, kind)
        for batch in batches:
            texts = [None if ids is None else model.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")

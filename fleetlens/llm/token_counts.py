"""Exact token counts of documents under a SentencePiece model, and where a token budget cuts them."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetlens.llm.pieces import loaded_model


def token_counts(docs: DataFrame, model_path: str, limit: int, kind: str = "bpe") -> DataFrame:
    """Count the tokens of every document without shuffling it.

    The model keeps the token count of every prefix, so the same pass says how
    much of the text fits into ``limit`` tokens.

    Returns doc_id, n_bytes (UTF-8), n_tokens, over_limit and fit_chars: the
    characters of the longest prefix within the limit (the whole text if it
    fits).  A null text counts as empty: zero bytes and tokens.  Repeated rows
    give repeated rows; other columns are not read.
    """
    content = Path(model_path).read_bytes()

    def count(batches):
        model = loaded_model(content, kind)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            n_tokens = np.empty(len(texts), dtype=np.int64)
            fit = np.empty(len(texts), dtype=np.int64)
            for i, value in enumerate(texts):
                text = value.as_py()
                n_tokens[i] = sum(model.word_counts(text))
                fit[i] = len(text) if n_tokens[i] <= limit else model.longest_prefix(text, limit)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.cast(pc.binary_length(texts), pa.int64()), pa.array(n_tokens),
                 pa.array(n_tokens > limit), pa.array(fit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars"])

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long")


def prefix_token_counts(docs: DataFrame, model_path: str, kind: str = "bpe") -> DataFrame:
    """The token count of every prefix of every document: doc_id and counts, where counts[n] is that of n characters.

    Any later truncation or budget question is then a lookup.  A null text counts as empty: [0].
    """
    content = Path(model_path).read_bytes()

    def count(batches):
        model = loaded_model(content, kind)
        for batch in batches:
            counts = [model.prefix_counts(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.list_(pa.int64()))],
                                             names=["doc_id", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, counts array<long>")

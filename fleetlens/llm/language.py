"""Language of documents: multinomial naive Bayes over hashed character trigrams."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.workspace import bound_batches

BUCKETS = 1 << 16
WINDOW_CHARS = 1_000_000
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def trigram_buckets(text: str):
    """Hash buckets of the trigrams around each letter, case folded; all other characters count as one separator.

    A long text comes in several arrays, which bounds the memory of one.
    """
    text = text.lower()
    for at in range(0, len(text), WINDOW_CHARS):
        begin = max(at - 1, 0)
        part = text[begin:at + WINDOW_CHARS + 1].encode("utf-32-le", "replace")
        codes = np.frombuffer(part, dtype="<u4")
        is_letter = _letters()[codes]
        codes = np.concatenate([[0], np.where(is_letter, codes, 0), [0]]).astype(np.uint32)
        centre = np.flatnonzero(is_letter)
        centre = centre[(centre >= at - begin) & (centre < at - begin + WINDOW_CHARS)]
        mixed = (codes[centre] * np.uint32(0x9E3779B1) ^ codes[centre + 1] * np.uint32(0x85EBCA77)
                 ^ codes[centre + 2] * np.uint32(0xC2B2AE3D))
        yield (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)


def train(labelled: DataFrame, documents_per_language: int = 5000) -> tuple[list[str], np.ndarray]:
    """Log probabilities of every trigram bucket in every language, from text and lang of the given rows.

    Rows without text or lang are left out.  Each language learns from about
    ``documents_per_language`` distinct texts, chosen by their hash, or from all it
    has if they are fewer; copies of a text count once.  What reaches the driver is one number per
    language and bucket.  With no labelled rows the result has no languages.
    """
    rows = labelled.select("text", "lang", F.xxhash64("text").alias("hash")).filter("text is not null and lang is not null")
    shares = rows.select("hash", "lang").distinct().groupBy("lang").count().select(
        F.col("lang").alias("known"), F.least(F.lit(1.0), documents_per_language / F.col("count")).alias("share"))
    chosen = (rows.join(F.broadcast(shares), F.col("lang") == F.col("known"))
              .filter(F.pmod("hash", F.lit(1_000_000)) < F.col("share") * 1_000_000)
              .groupBy("hash", "lang").agg(F.any_value("text").alias("text")).select("text", "lang"))

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                total = totals.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                for buckets in trigram_buckets(text.as_py()):
                    total += np.bincount(buckets, minlength=BUCKETS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])],
                                             names=["lang", "bucket", "n"])

    counts = (chosen.mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    matrix = np.full((BUCKETS, len(languages)), 0.5)
    matrix[counts["bucket"], np.searchsorted(np.array(languages, dtype=object), counts["lang"])] += counts["n"]
    return languages, np.log(matrix / matrix.sum(axis=0)).astype(np.float32)


def identify(docs: DataFrame, languages: list[str], log_probabilities: np.ndarray, within: str | None = None) -> DataFrame:
    """The most likely language of every row's whole text, without a shuffle.

    The text is the column ``text``, or the field of that name in the struct column ``within``.

    Adds lang_pred and score (the posterior of that language with equal priors,
    0 to 1) to the rows; the columns of ``docs`` must not have these names.
    Equal likelihoods give the first language in code-point order.  A text that
    is null or has no letter, and every text if no language was learned, gets
    "und" and 0.
    """
    bound_batches(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(log_probabilities)

    def predict(batches):
        for batch in batches:
            names, scores = [], []
            for value in batch.column("text") if within is None else batch.column(within).field("text"):
                total, letters = np.zeros(len(languages)), 0
                for buckets in trigram_buckets(value.as_py() or ""):
                    total += model.value[buckets].sum(axis=0, dtype=np.float64)
                    letters += len(buckets)
                if letters and languages:
                    best = int(total.argmax())
                    names.append(languages[best])
                    scores.append(float(1 / np.exp(total - total[best]).sum()))
                else:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, f"{fields}, lang_pred string, score double")

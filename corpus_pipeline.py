"""From raw documents to token ids: language, repeated lines, near duplicates, source mix, tokens.

Each stage takes (spark, docs, root), with the documents that the stage before
kept, and returns a DataFrame.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import jaccard, language, lines, mixing, sentence_pieces
from fleetlens.llm.queries import tokenizer_file
from fleetlens.llm.workspace import stored
from fleetlens.sources.tables import table_path

LEAST_SCORE = 0.5


def _packed(docs: DataFrame):
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in.

    Null texts, texts without a letter, and those that fit no language better than LEAST_SCORE go.
    Without any labelled document there is nothing to judge by, and all stay.
    """
    languages, model = language.train(docs)
    if not languages:
        return docs
    judged = language.identify(docs.select(_packed(docs)), languages, model, within="doc")
    return judged.filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_SCORE)).select("doc.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that stand in earlier ones; those with nothing else left go."""
    cleaned = lines.without_repeated_lines(docs).filter(~((F.col("n_removed") > 0) & ~F.col("doc.text").rlike(r"\S")))
    doc = F.col("doc")
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.char_length("doc.text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(doc.alias("doc")).select("doc.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near duplicates, in order of doc_id; repeated rows go too."""
    keys = [F.xxhash64("doc_id", "text").alias("row_key"), F.xxhash64("text").alias("version")]
    groups = jaccard.similar_documents(docs)
    first = groups.filter("is_first").select(F.col("row_key").alias("first_key"), F.col("version").alias("first_version")).distinct()
    rows = docs.select(_packed(docs), *keys)
    kept = rows.join(first, (F.col("row_key") == F.col("first_key")) & (F.col("version") == F.col("first_version")), "left_semi")
    return kept.dropDuplicates(["row_key", "version"]).select("doc.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as a mix of the sources by weight takes them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    return sentence_pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("source mix", mix_by_source),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again before the next."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), "pipeline-" + name.replace(" ", "-"))
    return docs

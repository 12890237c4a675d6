"""Jobs over a folder of tables: each is ``fn(spark, root) -> DataFrame``.

``root`` holds <table>.parquet files or folders.  The folder with tokenizer files
is named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import exact, jaccard, language, lines, mixing, neighbours, sentence_pieces, sharding, token_counts, token_files, urls
from fleetlens.llm.workspace import stored
from fleetlens.session import new_run_dir
from fleetlens.sources.tables import table_path

END_OF_TEXT = 2
MODEL_CONTEXT = 4096
SHARDS = 16
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_sentence_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return sentence_pieces.encode_documents(_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def write_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as one stream of token ids, read it back, and give each document's place and checksum."""
    path = new_run_dir(spark, "token-files")
    token_files.write_tokens(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), path, END_OF_TEXT)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def find_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def group_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters or more of their five-word shingles."""
    return jaccard.similar_documents(_table(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.words_taken(_table(spark, root, "documents"))


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge_urls(_table(spark, root, "pages"), URL_RULES)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document with a model that saw three quarters of them."""
    docs = _table(spark, root, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    predicted = language.identify(
        docs.select("doc_id", "text"), *language.train(docs.filter(fold != 2).select("text", "lang")))
    return predicted.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def deduplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return lines.without_repeated_lines(_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc.doc_id", "n_lines", "n_removed", "doc.text")


def deduplicate_exactly(spark: SparkSession, root: str) -> DataFrame:
    """The document that stays for each group of texts that are equal but for white space."""
    prints = stored(exact.fingerprints(_table(spark, root, "documents")), "fingerprints")
    history = stored(exact.build_history(stored(exact.repeated_groups(prints), "repeated")), "digest-history")
    return exact.deduplicate(prints, history)


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and how much of it fits a model's context."""
    return token_counts.token_counts(_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"), MODEL_CONTEXT)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, and its place there; all shards have near equal bytes."""
    placed = sharding.shard_documents(_table(spark, root, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

"""The stages of the corpus pipeline, each on small documents made up for the test."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double"
WORDS = {"en": "the and of with this that have from were which their would there about other", "de": "der und die mit nicht eine auch werden haben oder zwischen wenn doch jetzt immer"}


def prose(lang, seed, n=60):
    words = WORDS[lang].split()
    return " ".join(words[(seed * 7 + i * i * (seed % 5 + 1)) % len(words)] for i in range(n))


@pytest.fixture
def docs(spark):
    rows = [(i, prose(lang, i), lang, "web", 1, 0.5) for i, lang in enumerate(["en", "de"] * 10)]
    return spark.createDataFrame(rows, SCHEMA)


def ids(df):
    return sorted(r.doc_id for r in df.collect())


def test_language_keeps_known_ones(spark, docs):
    odd = spark.createDataFrame([(90, None, "en", None, None, None), (91, "12 34 !", None, "web", 7, 1.0), (92, prose("de", 3), None, None, 1, None)], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(odd), "")
    assert kept.columns == docs.columns and ids(kept) == [*range(20), 92]
    nothing = spark.createDataFrame([(1, "text without a label", None, None, None, None)], SCHEMA)
    assert ids(corpus_pipeline.keep_known_languages(spark, nothing, "")) == [1]


def test_repeated_lines_go(spark):
    rows = [(1, "a line that several documents have\nfirst", "en", "web", 40, 0.1), (2, "a line that several documents have\nsecond", "en", "web", 41, 0.1),
            (3, "a line that several documents have", "en", "web", 34, 0.1)]
    kept = corpus_pipeline.remove_repeated_lines(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted((r.doc_id, r.text, r.n_chars) for r in kept.collect()) == [(1, rows[0][1], 40), (2, "second", 6)]


def test_one_of_similar_documents_stays(spark):
    text = " ".join(f"word{i}" for i in range(100))
    rows = [(5, text, "en", "web", 1, 0.1), (4, text + " more", "en", "web", 1, 0.1), (4, text + " more", "en", "web", 1, 0.1), (6, None, "en", "web", 1, 0.1),
            (7, "quite another text", "en", None, 1, 0.1)]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert kept.columns == SCHEMA.replace(",", "").split()[::2] and ids(kept) == [4, 6, 7]


def test_mix_and_tokens(spark, docs, tokenizer_dir):
    mixed = corpus_pipeline.mix_by_source(spark, docs, "")
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(range(20))
    assert ids(corpus_pipeline.encode(spark, mixed, "")) == ids(mixed)

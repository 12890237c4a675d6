"""Text jobs against libraries, brute force and hand-made rows. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import exact, jaccard, language, mixing, sentence_pieces, token_counts, token_files, urls
from fleetlens.llm.pieces import PieceModel
from fleetlens.llm.workspace import stored

DOCS = "doc_id long, text string"
TEXTS = [None, "", " ", "\n\n", "The cat, the hat; 123 __x²y². ", "  two  spaces", "naïve 中文 😀 <s> </s> \t tab", "ab" * 3000, "repeat me", "repeat me"]


def test_pieces_equal_the_library(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    model, library = PieceModel(open(path, "rb").read()), sentencepiece.SentencePieceProcessor(model_file=path)
    rnd = random.Random(3)
    parts = [" ", "  ", "a", "the", "ing", "é", "中", "😀", "\n", "1", "__", "()", "...", "²", ".", "▁", "<s>", "\x00", "er", "in"]
    for _ in range(2000):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 12)))
        assert model.encode(text).tolist() == library.encode(text)
        assert model.prefix_counts(text).tolist() == [len(library.encode(text[:i])) for i in range(len(text) + 1)]
        fits = model.longest_prefix(text, 4)
        assert fits == max(i for i in range(len(text) + 1) if len(library.encode(text[:i])) <= 4)


def test_encode_decode_and_counts(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), DOCS).withColumn("ids", F.lit("clash"))
    encoded = sentence_pieces.encode_documents(docs, path)
    assert encoded.filter("not is_exact").count() == 0
    assert {r.doc_id: r.text for r in sentence_pieces.decode_documents(encoded, path).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    counts = {r.doc_id: r for r in token_counts.token_counts(docs, path, 5).collect()}
    assert all(counts[r.doc_id].n_tokens == r.n_tokens == len(r.ids) for r in encoded.collect())
    assert counts[0].n_bytes == 0 and counts[7].over_limit and counts[7].fit_chars < 6000
    assert encoded.limit(0).count() == 0


def test_token_files_round_trip(spark, tokenizer_dir, tmp_path):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    docs = spark.createDataFrame([(i * 7 % 10, t) for i, t in enumerate(TEXTS)], DOCS)
    token_files.write_tokens(docs, path, str(tmp_path / "tokens"), 2, partitions=3)
    rows = token_files.read_tokens(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    library, start = Tokenizer.from_file(path), 0
    for row, (doc_id, text) in zip(rows, sorted((i * 7 % 10, t or "") for i, t in enumerate(TEXTS)), strict=True):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], dtype="<u4").tobytes()
        assert (row.doc_id, row.start, row.n_tokens, zlib.crc32(row.ids)) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_against_all_pairs(spark):
    rnd = random.Random(1)
    docs = []
    for _ in range(12):
        base = [rnd.choice("abcdefghijklmnop") + str(rnd.randint(0, 30)) for _ in range(rnd.choice([1, 4, 6, 9, 25, 60, 300, 900]))]
        for _ in range(7):
            words = [w if rnd.random() > rnd.choice([0, 0.01, 0.03, 0.05]) else "new" + str(rnd.random()) for w in base]
            docs.append((len(docs), " ".join(words)))
    docs += [(100, None), (101, ""), (102, " \n"), (103, docs[0][1])]
    sets, group = [shingles(t) for _, t in docs], list(range(len(docs)))
    for a in range(len(docs)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    expected = {d: (len(s), docs[g][0]) for (d, _), s, g in zip(docs, sets, group)}
    got = jaccard.similar_documents(spark.createDataFrame(docs, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    assert sum(r.is_first for r in got) == len(set(group))


def test_similar_sets_of_any_size_share_a_key():
    rng = np.random.default_rng(4)
    for small in range(1, 60):
        for large in range(small, small * 100 // 75 + 1):
            common = -(-75 * (small + large) // 175)
            hashes = rng.integers(0, 1 << 63, small + large - common).astype(np.uint64)
            one, other = (jaccard.sketch_keys(np.sort(part), 75) for part in (hashes[:small], hashes[small - common:]))
            assert np.intersect1d(one, other).size, (small, large)


def test_similar_short_documents_against_all_pairs(spark):
    rnd = random.Random(6)
    docs = []
    for small in range(19, 25):
        for large in range(25, 33):
            words = [f"w{rnd.random()}" for _ in range(large + 4)]
            docs += [(len(docs), " ".join(words[:small + 4])), (len(docs) + 1, " ".join(words))]
    sets = [shingles(t) for _, t in docs]
    expected = {d: d - d % 2 if 100 * len(sets[d] & sets[d ^ 1]) >= 75 * len(sets[d] | sets[d ^ 1]) else d for d, _ in docs}
    got = jaccard.similar_documents(spark.createDataFrame(docs, DOCS)).collect()
    assert {r.doc_id: r.component_id for r in got} == expected


def test_exact_duplicates(spark):
    rows = [(1, "a b"), (2, "a  b"), (3, "ab\n "), (3, "ab\n "), (4, None), (5, ""), (6, "other"), (None, "ab")]
    prints = stored(exact.fingerprints(spark.createDataFrame(rows, DOCS)), "test-prints")
    history = stored(exact.build_history(exact.repeated_groups(prints)), "test-history")
    got = exact.deduplicate(prints, history).collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size) for r in got) == [(0, 2, 5), (1, 2, 5), (2, 2, 5), (3, 2, 5), (3, 2, 5), (4, 4, 2), (5, 4, 2), (6, 6, 1)]
    assert sorted(r.doc_id for r in got if r.kept) == [2, 4, 6]
    assert {r.text_sha256 for r in got if r.doc_id == 1} == {hashlib.sha256(b"ab").hexdigest()}
    words = np.random.default_rng(0).integers(0, 1 << 63, (5000, 4)).astype(np.uint64)
    assert sorted(exact.find_slots(exact.build_levels(words), words)) == list(range(5000))


def test_exact_duplicates_of_an_earlier_batch(spark):
    first, second = (stored(exact.fingerprints(spark.createDataFrame(rows, DOCS), name), "test-prints") for name, rows in (
        ("first", [(1, "once"), (2, "twice"), (3, "twice")]), ("second", [(4, "on ce"), (5, "twice"), (6, "new"), (7, "new")])))
    history = stored(exact.build_history(exact.distinct_groups(first)), "test-history")
    got = exact.deduplicate(second, history).collect()
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in got) == [(4, 1, False), (5, 2, False), (6, 6, True), (7, 6, False)]


def test_mix_meets_targets(spark):
    rnd = random.Random(2)
    rows = [(i, rnd.choice(["a", "a", "a", "a", "b", None]), "w " * rnd.randint(0, 200)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.words_taken(docs, 50).collect()
    assert len(got) == 300 and sum(r.target for r in got) > 0
    source = {i: s for i, s, _ in rows}
    for name in ("a", "b", None):
        part = [r for r in got if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in part) - part[0].target) <= 1
        assert all(r.taken <= 3 * r.size for r in part) and sum(r.size for r in part) == part[0].source_size
    assert sorted(got) == sorted(mixing.words_taken(docs, 50).collect())
    assert mixing.words_taken(docs.limit(0)).count() == 0


def test_urls(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block")]
    pages = [(1, "HTTP://A.Example.ORG/es/1?x"), (2, "x.org/"), (3, None), (4, "h://x.org/a#b"), (5, "h://notexample.org/es/1"), (6, "h://b.com?q=/de/")]
    pages += [(10 + i, f"h://bad.com/de/{i}") for i in range(60)] + [(100, "h://bad.com/fresh/1")]
    got = {r.page_id: tuple(r)[1:5] for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()}
    assert got[1] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[2] == got[3] == ("", "", None, "allow")
    assert got[4][2:] == got[5][2:] == ("org/", "allow") and got[6] == ("b.com", "", None, "allow")
    assert got[100] == ("bad.com", "/fresh/1", None, "block")


@pytest.mark.parametrize("labelled", [True, False])
def test_language(spark, labelled):
    rnd = random.Random(4)
    words = {"en": ["the", "with", "house", "this"], "de": ["der", "und", "schön", "nicht"]}
    rows = [(i, " ".join(rnd.choices(words[k], k=12)), k) for i in range(60) for k in words]
    docs = spark.createDataFrame(rows + [(99, None, "en"), (98, "12 !", "de")], "doc_id long, text string, lang string")
    names, model = language.train(docs if labelled else docs.limit(0))
    got = language.identify(docs, names, model).collect()
    if labelled:
        assert all(r.lang_pred == r.lang for r in got if r.doc_id < 98)
    assert all(r.lang_pred == "und" and r.score == 0 for r in got if r.doc_id >= 98 or not labelled)


def test_language_learns_from_copies_once(spark):
    rows = [("the house with this", "en"), ("that was then", "en"), ("der und nicht", "de")]
    once, often = (language.train(spark.createDataFrame(r, "text string, lang string")) for r in (rows, rows + rows[:1] * 50))
    assert once[0] == often[0] and np.array_equal(once[1], often[1])

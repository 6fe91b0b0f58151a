"""Learned operators by their accuracy on rows held out, fingerprints by true similarity."""

import hashlib

import numpy as np

from brickwork.llm import language_id, minhash, queries, shingles
from brickwork.llm.common import blocks


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = queries.identify_languages(spark, f"{data_root}/sf0.01").where("held_out").join(docs, "doc_id").collect()
    assert len(rows) > 150 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.98


def test_language_models_keep_rare_ngrams_of_large_languages(spark):
    docs = spark.createDataFrame([("aa", "common words " * 300_000), ("aa", "qxzj"), ("bb", "other")], "lang string, text string")
    models = language_id.fit(docs)
    rare = language_id.ngrams(["qxzj"])[0]
    assert models.languages == ["aa", "bb"] and np.isin(rare, models.grams[-1][0]).all()


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([("aa", "some words"), ("bb", "andere")], "lang string, text string")
    texts = ["½ ²", "12 Ⅳ!", None, "", "words ²"]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify(asked, language_id.fit(docs)).collect()}
    assert [got[i] for i in range(4)] == ["und"] * 4 and got[4] == "aa"


def test_quality_of_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "quality")
    rows = queries.score_quality(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97
    assert np.mean([r.predicted for r in rows if r.quality == 1]) > 0.98


def test_odd_tables_pass_through(spark, data_root):
    for job in (queries.identify_languages, queries.score_quality, queries.fingerprint_documents):
        assert job(spark, f"{data_root}/odd").count() == spark.read.parquet(f"{data_root}/odd/documents.parquet").count()


def test_fingerprints_estimate_similarity(spark):
    texts = ["", None, "one two", " ".join(f"a{i}" for i in range(400)), " ".join(f"a{i}" for i in range(40, 440)), "x"]
    got = minhash.compare_edited(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()

    def sets(t):
        w = (t or "").split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    for i, r in enumerate(got):
        own, following = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        edited = own[: len(own) - len(own) // 2] + following[: len(own) // 2]
        assert r.n_chars == len(own) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for near, other in ((r.near_edited, edited), (r.near_next, following)):
            a, b = sets(own), sets(other)
            assert abs(near - (len(a & b) / len(a | b) if a | b else 1)) < 0.12
    assert got[0].fingerprint == got[1].fingerprint


def test_near_copies_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = [[f"w{x}" for x in rng.integers(0, 3000, 300)] for _ in range(6)]
    # Made-up near copies with words lost at one end, whose similarity is clearly above 0.8 or below.
    texts = [None, "", "a b"] + [" ".join(b[cut:]) for b in base for cut in (0, 0, 12, 24, 130)]
    got = {r.doc_id: r.class_id for r in minhash.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    want = {0: 0, 1: 0, 2: 2} | {3 + 5 * b + k: 3 + 5 * b + (4 if k == 4 else 0) for b in range(6) for k in range(5)}
    assert got == want


def test_long_texts_are_cut_between_words():
    text = " ".join(f"w{i % 977}x{i}" for i in range(5000))
    whole = set(shingles.shingle_hashes([text.encode()], 5)[0].tolist())
    assert whole == set(shingles.shingle_hashes(list(shingles.parts(text.encode(), 5, 1000)), 5)[0].tolist())
    assert "".join(blocks(text, 1000)) == text

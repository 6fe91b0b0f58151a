"""Toxicity by nearest examples: exact neighbours, and accuracy on labels held out."""

import numpy as np

from brickwork.llm import queries, toxicity


def test_neighbours_are_the_nearest_of_all_examples():
    rng = np.random.default_rng(5)
    terms, weights = 40, rng.uniform(1, 4, 40)

    def made():
        own = sorted(rng.choice(terms, rng.integers(0, 6), replace=False).tolist())
        return own, toxicity.vector(own, rng.integers(1, 4, len(own)).tolist(), int(rng.integers(0, 300)), weights)

    examples = [made() for _ in range(700)]
    votes = rng.integers(1, 5, len(examples))
    index = toxicity.ExampleIndex.build(examples, votes, votes // 2, list(range(len(examples))), terms)
    dense = np.zeros((len(examples), terms + 1))
    for place, name in enumerate(index.names):
        dense[place, [*examples[name][0], terms]] = examples[name][1]
    for _ in range(300):
        own, values = made()
        query = np.zeros(terms + 1)
        query[[*own, terms]] = values
        best, cosines = index.nearest(own, values, 9)
        every = dense @ query
        assert np.allclose(cosines, np.sort(every)[::-1][:9]) and np.allclose(every[best], cosines)
        assert len(set(best)) == 9


def test_toxicity_of_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "toxic")
    rows = queries.score_toxicity(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted for r in rows if r.toxic]) > 0.9
    assert np.mean([r.predicted for r in rows if not r.toxic]) < 0.005
    assert abs(np.mean([r.score for r in rows]) - np.mean([r.toxic for r in rows])) < 0.02


def test_odd_documents_get_a_defined_score(spark):
    # Made-up words stand for insults.
    plain, rude = "the cat sat on a mat by the door " * 3, "the grobnik sat on a snurfle by the door "
    texts = [plain] * 60 + [rude] * 20 + [None, "", "Grobnik! Snurfle?", "x" * 2_000_000, rude * 20_000]
    docs = spark.createDataFrame([(i, t, "kept", 3.0) for i, t in enumerate(texts)], "doc_id long, text string, evidence string, score double")
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(80)] + [(None, 1), (3, None), (999, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.judge_documents(docs, labels).collect()}
    assert len(got) == len(texts) and all(got[i] < 0.2 for i in (0, 80, 81, 83)) and all(got[i] > 0.8 for i in (60, 82, 84))
    assert {r.score for r in toxicity.judge_documents(docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity.judge_documents(docs.limit(0), labels).count() == 0

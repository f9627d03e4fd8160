"""Quality and toxicity models on documents held out of training."""

import numpy as np

from wattsweep.llm.boosted_trees import train
from wattsweep.llm.quality_model import fit_quality, quality_scores, score_quality
from wattsweep.llm.toxicity_model import fit_toxicity, score_toxicity, toxicity_scores


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 5))
    y = (x[:, 0] > 0.5) ^ (x[:, 3] > 0.3)
    model = train(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
    assert train(x[:0], y[:0]).score(x[:3]).tolist() == [0.5] * 3


def held_out(spark, folder, query, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    rows = query(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    return np.array([(r.score, r.predicted, r[label]) for r in rows])


def test_quality_of_held_out_documents(spark, data_root):
    got = held_out(spark, f"{data_root}/sf0.1", quality_scores, "quality")
    assert (got[:, 1] == got[:, 2]).mean() > 0.97


def test_toxicity_of_held_out_documents(spark, data_root):
    got = held_out(spark, f"{data_root}/sf0.1", toxicity_scores, "toxic")
    toxic = got[:, 2] == 1
    assert got[toxic, 1].mean() > 0.8 and got[~toxic, 1].mean() < 0.01


def test_offending_sentence_is_found(spark):
    # Texts invented for this test; "zorg" stands for an insult.
    rows = [(k, f"This is text {k % 7}. " + ("You zorg! " if k % 3 == 0 else "Hello you. ") + "Ünd more.", int(k % 3 == 0))
            for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs)
    odd = spark.createDataFrame([(1, "Fine. Ünd.\nYou zorg! Bye.", 1.0), (2, None, 1.0), (3, "", 1.0)],
                                "doc_id long, text string, score double")
    got = {r.doc.doc_id: r for r in score_toxicity(odd, model).collect()}
    assert [s.text for s in got[1].sentences] == ["You zorg!"] and got[1].sentences[0].from_byte == 12
    assert got[2].score == got[3].score == 0 and got[2].sentences == []


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (2, "x" * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()] == [0.5] * 4


def test_nothing_is_toxic_without_examples(spark):
    # Harmless made-up texts, one of them very long.
    docs = spark.createDataFrame([(1, "One. Two. Three."), (2, "Well then. " * 50_000), (3, None)], "doc_id long, text string")
    for labels in ([], [(1, 0)], [(1, None)]):
        model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(r.score < 0.01 and r.sentences == [] for r in score_toxicity(docs, model).collect())

import numpy as np
from pyspark.sql import functions as F

from surgeplane.llm.quality import FEATURES, AttentionModel, encode_passages, fit_quality_model, held_out, keep_good_documents, with_quality

LABELS = "doc_id bigint, quality int, toxic int"


def test_gradients_match_differences():
    draw = np.random.default_rng(1)
    passages, starts, labels = draw.normal(size=(7, FEATURES)), np.array([0, 3, 4]), np.array([1.0, 0.0, 1.0])
    model = AttentionModel.start()

    def loss():
        score = model.forward(passages, starts)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, gradient in model.gradients(passages, starts, labels).items():
        value = model.params[name].reshape(-1)
        value[0] += 1e-5
        above = loss()
        value[0] -= 2e-5
        assert abs((above - loss()) / 2e-5 - gradient.reshape(-1)[0]) < 1e-6, name
        value[0] += 1e-5


def test_junk_inside_a_document_is_found_in_held_out_documents(spark, documents, prose):
    rows = []
    for i in range(600):  # bad documents start like good ones
        text = prose(i, 150)
        rows.append((i, text if i % 4 else text + " " + " ".join(f"{w}$$$ |" for w in prose(-i, 80).split())))
    docs, labels = documents(rows), spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(600)], LABELS)
    scored = with_quality(docs, fit_quality_model(docs, labels)).filter(held_out(F.col("doc_id"))).collect()
    right = [(r.quality_score >= 0.3) == (r.doc_id % 4 > 0) for r in scored]
    assert len(right) > 80 and np.mean(right) > 0.97
    kept = keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and 430 <= kept.count() <= 470


def test_odd_rows_empty_tables_and_missing_labels(spark, documents, odd_rows):
    docs = documents(odd_rows)
    nothing, odd = spark.createDataFrame([], LABELS), [(5, 1, 0), (5, 0, 0), (9, None, 1), (None, 1, 0), (4, 0, 0), (8, 1, 0)]
    assert {r.quality_score for r in with_quality(docs, fit_quality_model(docs, nothing)).collect()} == {0.5}
    scores = with_quality(docs, fit_quality_model(docs, spark.createDataFrame(odd, LABELS)))
    assert scores.filter("quality_score between 0 and 1").count() == len(odd_rows)
    assert keep_good_documents(documents([]), nothing).isEmpty()
    assert encode_passages(None).shape == (1, FEATURES) and len(encode_passages("é" * 1_000)) == 5

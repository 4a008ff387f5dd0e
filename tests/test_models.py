"""Model arithmetic, scoring fallbacks and the ONNX path."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chatpulse.functions.model_math import masked_mean
from chatpulse.operators import evaluation, inference, relabel, training
from chatpulse.operators.evaluation import LABEL_MODELS
from chatpulse.plans import corpus_jobs, model_jobs
from chatpulse.sources.tables import read_table
from tests.conftest import data_dir

LABELS_SCHEMA = "model string, class_index int, label string"
OUTPUTS_SCHEMA = "output_id bigint, model string, true_label string, logits array<double>"


def test_top_label_ties_and_confidence(spark):
    labels = spark.createDataFrame([("m", 0, "a"), ("m", 1, "b"), ("m", 2, "c")], LABELS_SCHEMA)
    outs = spark.createDataFrame(
        [(1, "m", "b", [1.0, 3.0, 3.0]), (2, "m", None, None), (3, "m", "a", [1.0, 2.0])],
        OUTPUTS_SCHEMA)
    rows = {r["output_id"]: r for r in evaluation.top_label(outs, labels).collect()}
    assert rows[1]["class_index"] == 1 and rows[1]["label"] == "b"
    assert rows[1]["confidence"] == pytest.approx(0.4683, abs=1e-4)
    assert rows[2]["label"] is None and rows[3]["class_index"] is None


def test_metrics_worked_example(spark):
    pairs = spark.createDataFrame(
        [("m", "0", "0"), ("m", "0", "0"), ("m", "0", "1"), ("m", "1", "1")],
        "model string, truth string, prediction string")
    m = evaluation.classification_metrics(evaluation.confusion_counts(pairs)).first()
    assert (m["n"], m["accuracy"]) == (4, 0.75)
    assert m["f1_macro"] == pytest.approx(0.7333, abs=1e-4)
    assert m["f1_weighted"] == pytest.approx(0.7667, abs=1e-4)


def test_focal_loss_example(spark):
    labels = spark.createDataFrame([("m", 0, "a"), ("m", 1, "b")], LABELS_SCHEMA)
    outs = spark.createDataFrame([(1, "m", " A ", [0.0, 0.0])], OUTPUTS_SCHEMA)
    row = evaluation.prediction_loss(outs, labels, alpha=0.2, gamma=2.0).first()
    assert row["n"] == 1 and row["loss_mean"] == pytest.approx(0.034657, abs=1e-6)


def test_masked_mean(spark):
    df = spark.createDataFrame(
        [([[1.0, 2.0], [3.0, 4.0], [9.0, 9.0]], [1, 1, 0]), ([[5.0, 5.0]], [0])],
        "v array<array<float>>, m array<bigint>")
    got = [r[0] for r in df.select(masked_mean(F.col("v"), F.col("m"))).collect()]
    assert got == [[2.0, 3.0], [0.0, 0.0]]


class MissingLabels:
    """A scorer that leaves every label empty, as a failing model would."""

    column = "toxicity"

    def score(self, df, text_col):
        return df.withColumn(self.column, F.lit(None).cast("string"))


def test_onnx_scores_with_row_fallback(spark):
    ort = pytest.importorskip("onnxruntime")
    path = os.path.join(os.path.dirname(ort.__file__), "datasets", "logreg_iris.onnx")
    if not os.path.exists(path):
        pytest.skip("onnxruntime test model not installed")
    # The bundled model takes exactly 3 rows of 2 features; a batch of 3
    # succeeds, a trailing single row fails and must score NULL on its own.
    model = inference.OnnxModel(inference.ship_file(spark, path), ("float_input",),
                                output="probabilities", batch_size=3)
    df = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(4)],
                               "i int, x array<float>").coalesce(1)
    scores = [r["s"] for r in df.select("i", model.scores(F.col("x")).alias("s"))
              .orderBy("i").collect()]
    assert all(s is not None and sum(s) == pytest.approx(1.0, abs=1e-5) for s in scores[:3])
    assert scores[3] is None


def test_classifier_is_reproducible(spark):
    corpus = corpus_jobs.cleaned_training_corpus(spark, data_dir("sf0.01"))
    a = training.train_and_predict(corpus).orderBy("row_no").collect()
    b = training.train_and_predict(corpus).orderBy("row_no").collect()
    assert a == b and len(a) > 0
    assert all(r["prediction"] is not None and 0 <= r["probability"] <= 1 for r in a)


def test_classifier_beats_majority_at_larger_scale(spark):
    corpus = corpus_jobs.cleaned_training_corpus(spark, data_dir("sf0.1")).cache()
    train = corpus.where("split = 'train' AND label IS NOT NULL")
    majority = train.groupBy("label").count().orderBy(F.desc("count")).first()["count"]
    share = majority / train.count()
    pred = training.train_and_predict(corpus)
    acc = pred.select(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert acc > share


def test_saved_classifiers_repair_only_failed_rows(spark, monkeypatch):
    base = data_dir("odd")
    folder = model_jobs.saved_label_models(spark, base)
    monkeypatch.setattr(relabel, "fit_classifier", None)  # saved classifiers need no training
    found = model_jobs.run_repair_failed_labels(spark, base, folder)
    history = read_table(spark, base, "chat_history")
    kept = found.where("not rescored").drop("rescored")
    assert kept.exceptAll(history).isEmpty() and found.count() == history.count()
    new = found.where("rescored")
    assert new.count() == history.where(relabel.only_fallbacks() & F.col("message").isNotNull()).count() > 0
    for column, model in LABEL_MODELS.items():
        known = [r["label"] for r in read_table(spark, base, "model_labels").where(F.col("model") == model).collect()]
        assert new.where(~F.coalesce(F.col(column).isin(known), F.lit(False))).isEmpty()
    labels = model_jobs.run_classify_sequences(spark, base, folder)
    assert labels.count() == history.count() and labels.where("interaction_type is null or interaction_type = 'na'").isEmpty()


def test_classifiers_beat_the_constant_label_on_held_out_rows(spark):
    """By the mean share of each label's rows that are found; a constant label finds all rows of one."""
    base = data_dir("sf0.1")
    corpus = model_jobs._labelled_corpus(spark, base)
    held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    for column in LABEL_MODELS:
        rows = relabel.labelled_texts(corpus, read_table(spark, base, "model_labels"), column)
        pooled = inference.hashed_mean_encoder(rows, "text", "embedding").cache()
        train, test = pooled.where(~held_out), pooled.where(held_out)
        head = training.fit_vector_head(train, "embedding", "label", model="logreg", reg_param=0.0005)
        model = training.fit_classifier(train, training.ClassifierSpec(reg_param=0.01))
        for scored in (training.predict(model, test), training.apply_vector_head(head, test, "embedding", "prediction")):
            right = F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("right")
            assert sum(r["right"] for r in scored.groupBy("label").agg(right).collect()) > 1.05, column
        pooled.unpersist()

"""Saved text classifiers, one per label column, and new labels for messages that a model run missed."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.columns import normalize_label
from chatpulse.functions.lexicons import Lexicons
from chatpulse.operators.cleaning import clean_messages
from chatpulse.operators.evaluation import LABEL_MODELS
from chatpulse.operators.training import ClassifierSpec, fit_classifier, predict
from chatpulse.schemas import FALLBACK_LABELS


def labelled_texts(corpus: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """(row_no, text, label) of corpus rows whose label the column's model knows.

    Placeholders and labels of other tasks are not in its vocabulary (`labels`).
    """
    known = labels.where(F.col("model") == LABEL_MODELS[column]).select("label").distinct()
    return corpus.select("row_no", "text", normalize_label(column).alias("label")).join(known, "label")


def save_label_models(corpus: DataFrame, labels: DataFrame, folder: str,
                      spec: ClassifierSpec = ClassifierSpec(reg_param=0.01)) -> None:
    """Fit a classifier of cleaned text for each label column and save it below `folder`."""
    for column in LABEL_MODELS:
        fit_classifier(labelled_texts(corpus, labels, column), spec).save(f"{folder}/{column}")


def load_label_model(folder: str, column: str) -> PipelineModel:
    return PipelineModel.load(f"{folder}/{column}")


def only_fallbacks() -> Column:
    """Whether a row carries exactly the labels that a failed model run leaves."""
    same = [normalize_label(column) == label for column, label in FALLBACK_LABELS.items()]
    return F.coalesce(same[0] & same[1] & same[2], F.lit(False))


def repair_failed_labels(history: DataFrame, folder: str, lexicons: Lexicons) -> DataFrame:
    """`history` with `rescored`: rows with fallback labels only get labels of the saved classifiers.

    Rows without a message can't be scored and stay as they are, like all others.
    """
    marked = history.withColumn("rescored", only_fallbacks() & F.col("message").isNotNull())
    scored = clean_messages(marked.where("rescored").drop(*LABEL_MODELS), lexicons)
    for column in LABEL_MODELS:
        scored = predict(load_label_model(folder, column), scored, column).drop("probability", "logits")
    return marked.where("not rescored").unionByName(scored.select(marked.columns))

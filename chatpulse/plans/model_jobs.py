"""Jobs over stored model outputs and label vocabularies."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions.columns import normalize_label
from chatpulse.functions.model_math import masked_mean
from chatpulse.operators import cleaning, evaluation, inference, relabel, training
from chatpulse.operators.partitioning import spread_rows
from chatpulse.plans.corpus_jobs import (cleaned_training_corpus, distinct_rows, lexicons,
                                         run_clean_messages)
from chatpulse.schemas import LABEL_COLUMNS
from chatpulse.session import run_folder
from chatpulse.sources.tables import read_table


def outputs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_outputs")


def vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_labels")


def run_embed_messages(spark: SparkSession, base: str) -> DataFrame:
    return outputs(spark, base).select(
        "output_id", "model",
        masked_mean(F.col("token_vectors"), F.col("attention_mask")).alias("embedding"))


def run_class_probabilities(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.class_probabilities(outputs(spark, base), vocabulary(spark, base))


def run_top_label(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.top_label(outputs(spark, base), vocabulary(spark, base))


def run_decode_labels(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.decode_labels(outputs(spark, base), vocabulary(spark, base))


def confusion(spark: SparkSession, base: str) -> DataFrame:
    pairs = evaluation.prediction_pairs(outputs(spark, base), vocabulary(spark, base))
    return evaluation.confusion_counts(pairs)


def run_confusion_counts(spark: SparkSession, base: str) -> DataFrame:
    return confusion(spark, base)


def run_classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.classification_metrics(confusion(spark, base))


def run_class_report(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.class_report(confusion(spark, base), vocabulary(spark, base))


def run_prediction_loss(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.prediction_loss(outputs(spark, base), vocabulary(spark, base),
                                      alpha=0.2, gamma=2.0)


def run_label_from_outputs(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.label_from_outputs(outputs(spark, base), vocabulary(spark, base),
                                         read_table(spark, base, "labeled_messages"))


def run_misclassified_messages(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.misclassified_messages(outputs(spark, base), vocabulary(spark, base),
                                             read_table(spark, base, "labeled_messages"))


# --- training and inference jobs -------------------------------------------

def run_train_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Emotion classifier on the cleaned training split; predicts the test split
    and saves the fitted pipeline under the shared work folder."""
    corpus = cleaned_training_corpus(spark, base)
    model_path = f"{run_folder(spark, 'train_classifier')}/model"
    return training.train_and_predict(corpus, training.ClassifierSpec(), model_path)


def run_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Several classifier settings trained and scored on one split, as a report."""
    corpus = cleaned_training_corpus(spark, base)
    specs = [training.ClassifierSpec(),
             training.ClassifierSpec("hashed_naive_bayes_balanced", balance_classes=True),
             training.ClassifierSpec("tfidf_logreg", model="logreg", use_idf=True,
                                     reg_param=0.1)]
    return training.compare_models(corpus, specs, dataset="chat_emotion")


def default_tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_tokenize_corpus(spark: SparkSession, base: str,
                        tokenizer_file: str | None = None) -> DataFrame:
    """Cleaned corpus messages to token ids and attention masks, whole texts."""
    shipped = inference.ship_file(spark, tokenizer_file or default_tokenizer_file())
    cleaned = run_clean_messages(spark, base).select("row_no", "text")
    tokens = inference.tokenize(F.col("text"), shipped)
    return cleaned.select("row_no", "text", tokens.alias("t")).select(
        "row_no", "text", "t.input_ids", "t.attention_mask")


def _labelled_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Corpus rows once per row_no, cleaned, with normalised label columns."""
    rows = distinct_rows(spark, base)
    cleaned = cleaning.clean_messages(rows, lexicons(spark, base))
    return cleaned.withColumns({c: normalize_label(c) for c in LABEL_COLUMNS})


PLACEHOLDERS = ("na", "")


def saved_label_models(spark: SparkSession, base: str) -> str:
    """Folder of classifiers fitted on the labelled corpus and saved."""
    folder = f"{run_folder(spark, 'label_models')}/models"
    relabel.save_label_models(_labelled_corpus(spark, base), vocabulary(spark, base), folder)
    return folder


def run_repair_failed_labels(spark: SparkSession, base: str, models: str | None = None) -> DataFrame:
    """The chat history with new labels where a model run failed, written and read back.

    `models` names a folder of saved classifiers; nothing is trained then.
    """
    out = run_folder(spark, "repair_failed_labels")
    relabel.repair_failed_labels(read_table(spark, base, "chat_history"), models or saved_label_models(spark, base),
                                 lexicons(spark, base)).write.parquet(out)
    return spark.read.parquet(out)


def _cleaned_history(spark: SparkSession, base: str) -> DataFrame:
    history = read_table(spark, base, "chat_history").select("id", "topic", "message")
    return cleaning.clean_messages(spread_rows(history), lexicons(spark, base))


def run_classify_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity and emotion for every history message: a hashed-token encoder
    with mean pooling, and logistic-regression heads fitted on the labelled
    corpus.  The training vectors are cached by the optimiser's first pass."""
    train = inference.hashed_mean_encoder(_labelled_corpus(spark, base), "text", "embedding")
    out = inference.hashed_mean_encoder(_cleaned_history(spark, base), "text", "embedding")
    for column in ("toxicity", "emotion"):
        rows = train.where(~F.col(column).isin(*PLACEHOLDERS, "viewer_request"))
        head = training.fit_vector_head(rows, "embedding", column, model="logreg", reg_param=0.0005)
        out = training.apply_vector_head(head, out, "embedding", column)
    return out.select("id", "topic", "message", "toxicity", "toxicity_probability",
                      "emotion", "emotion_probability")


def run_classify_sequences(spark: SparkSession, base: str, models: str | None = None) -> DataFrame:
    """Interaction type for every history message from token sequences: a saved
    classifier over the token ids gives logits, the argmax gives the label.

    `models` names a folder of saved classifiers; nothing is trained then.
    """
    model = relabel.load_label_model(models or saved_label_models(spark, base), "interaction_type")
    scored = training.predict(model, _cleaned_history(spark, base), "interaction_type")
    return scored.select("id", "topic", "message", "interaction_type", "probability", "logits")

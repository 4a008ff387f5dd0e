"""Corpus and text jobs over the labelled chat corpus and public corpora."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions import text
from chatpulse.functions.lexicons import Lexicons, load_lexicons
from chatpulse.operators import augment, cleaning, corpus
from chatpulse.operators.partitioning import spread_rows
from chatpulse.session import run_folder
from chatpulse.sources.corpus import read_labeled_corpus
from chatpulse.sources.tables import read_table, table_path


def labeled(spark: SparkSession, base: str) -> DataFrame:
    return read_labeled_corpus(spark, table_path(base, "labeled_messages"))


def lexicons(spark: SparkSession, base: str) -> Lexicons:
    return load_lexicons(read_table(spark, base, "lexicon_entries"))


def distinct_rows(spark: SparkSession, base: str) -> DataFrame:
    """Corpus rows once per row_no (stored repeats are identical copies)."""
    return labeled(spark, base).dropDuplicates(["row_no"])


def run_read_labeled_corpus(spark: SparkSession, base: str) -> DataFrame:
    return labeled(spark, base)


def run_dedup_messages(spark: SparkSession, base: str) -> DataFrame:
    return corpus.dedup_messages(labeled(spark, base))


def run_drop_mislabeled(spark: SparkSession, base: str) -> DataFrame:
    return corpus.drop_mislabeled(labeled(spark, base))


def run_take_rows(spark: SparkSession, base: str) -> DataFrame:
    return corpus.take_rows(labeled(spark, base), n=corpus.CORPUS_CAP)


def run_to_text_label(spark: SparkSession, base: str) -> DataFrame:
    return corpus.to_text_label(labeled(spark, base), read_table(spark, base, "sentiment_corpus"),
                                read_table(spark, base, "emotion_corpus"))


def run_dedup_rows(spark: SparkSession, base: str) -> DataFrame:
    return corpus.dedup_rows(read_table(spark, base, "sentiment_corpus"), ["Data", "Class"])


def run_label_distribution(spark: SparkSession, base: str) -> DataFrame:
    return corpus.label_distribution(labeled(spark, base))


def run_split_train_test(spark: SparkSession, base: str) -> DataFrame:
    unique = run_dedup_rows(spark, base)
    return corpus.split_train_test(unique, "row_no", seed=42).select("row_no", "split")


def prepared_corpus(spark: SparkSession, base: str) -> DataFrame:
    return corpus.prepare_training_corpus(labeled(spark, base))


def run_prepare_training_corpus(spark: SparkSession, base: str) -> DataFrame:
    """The training corpus, written as train and test split folders and read back."""
    out = run_folder(spark, "prepare_training_corpus")
    prepared_corpus(spark, base).write.partitionBy("split").parquet(out)
    return spark.read.parquet(out).select("row_no", "text", "label", "split")


def run_encode_labels(spark: SparkSession, base: str) -> DataFrame:
    encoded = corpus.encode_labels(prepared_corpus(spark, base))
    return encoded.select("row_no", "split", "label", "label_id", "vocab_size")


def run_clean_messages(spark: SparkSession, base: str) -> DataFrame:
    rows = distinct_rows(spark, base).select("row_no", "message")
    return cleaning.clean_messages(rows, lexicons(spark, base))


def run_dedup_cleaned_text(spark: SparkSession, base: str) -> DataFrame:
    cleaned = cleaning.clean_messages(spread_rows(labeled(spark, base)), lexicons(spark, base))
    return corpus.dedup_cleaned_text(cleaned.drop("message"))


def _stage_job(stage: Callable[[Column], Column]) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, base: str) -> DataFrame:
        rows = distinct_rows(spark, base)
        return rows.select("row_no", stage(F.col("message")).alias("text"))
    return job


run_fold_case = _stage_job(text.fold_case)
run_strip_urls = _stage_job(text.strip_urls)
run_strip_mentions = _stage_job(text.strip_mentions)
run_tag_emoticons = _stage_job(text.tag_emoticons)
run_collapse_letters = _stage_job(text.collapse_letters)
run_collapse_emoji = _stage_job(text.collapse_emoji)
run_strip_noise = _stage_job(text.strip_noise)
run_squeeze_spaces = _stage_job(text.squeeze_spaces)
run_collapse_words = _stage_job(text.collapse_words)
run_tidy_tags = _stage_job(text.tidy_tags)


def run_map_gamer_terms(spark: SparkSession, base: str) -> DataFrame:
    lex = lexicons(spark, base)
    return _stage_job(lambda c: text.map_gamer_terms(c, lex.gamer))(spark, base)


def run_map_teencode(spark: SparkSession, base: str) -> DataFrame:
    lex = lexicons(spark, base)
    return _stage_job(lambda c: text.map_teencode(c, lex.teencode))(spark, base)


def run_tag_slang(spark: SparkSession, base: str) -> DataFrame:
    lex = lexicons(spark, base)
    return _stage_job(lambda c: text.tag_slang(c, lex.slang))(spark, base)


def _cleaned(spark: SparkSession, base: str) -> DataFrame:
    return run_clean_messages(spark, base).select("row_no", "text")


def run_keyboard_typos(spark: SparkSession, base: str) -> DataFrame:
    return _cleaned(spark, base).select(
        "row_no", augment.keyboard_typos(F.col("text"), F.col("row_no"), seed=42).alias("text"))


def run_delete_words(spark: SparkSession, base: str) -> DataFrame:
    return _cleaned(spark, base).select(
        "row_no", augment.delete_words(F.col("text"), F.col("row_no"), seed=42).alias("text"))


def cleaned_training_corpus(spark: SparkSession, base: str) -> DataFrame:
    """The prepared training corpus with its text cleaned."""
    prepared = prepared_corpus(spark, base)
    return cleaning.clean_messages(prepared, lexicons(spark, base), col="text", out_col="text")


def run_augment_corpus(spark: SparkSession, base: str) -> DataFrame:
    train = cleaned_training_corpus(spark, base).where(F.col("split") == "train")
    return augment.augment_corpus(train, seed=42).select("row_no", "copy", "text", "label")

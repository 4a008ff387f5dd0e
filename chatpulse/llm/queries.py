"""The operators over a folder of tables: `(spark, folder) -> DataFrame`.

Tokenizer files come from the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm import (
    collocations, exact_dedup, filter_audit, line_dedup, mixing, packing, page_text, quality, secret_scan, simhash,
    token_counts, token_files)

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def run_line_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each line of the corpus with the document whose copy of it stays."""
    return line_dedup.line_groups(table(spark, folder, "documents"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def run_rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of each document, and whether it is good enough to train on."""
    return quality.rate_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def run_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal text but for white space, and the one that stays."""
    return exact_dedup.duplicate_groups(table(spark, folder, "documents"))


def run_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1,024."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER), with_ids=False)


def run_mixture_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with target source weights takes."""
    return mixing.mixture_sizes(table(spark, folder, "documents"))


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written to record files and read back."""
    return token_files.written_and_read(table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER))


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and how much of it fits into 2,048."""
    return token_counts.token_counts(table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER))


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where credentials stand in each document."""
    return secret_scan.scan(table(spark, folder, "documents"))


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.mine(table(spark, folder, "documents"))


def run_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page."""
    return page_text.extract(table(spark, folder, "pages"))


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove, alone and after one another, in every order."""
    return filter_audit.audit(table(spark, folder, "documents"), table(spark, folder, "labels"))

"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of the tables) and returns what it
keeps. `run` writes every stage's result as Parquet in the session's shared
folder and starts the next stage from there, so that work done is not repeated
when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.llm import line_dedup, mixing, packing, quality, queries, simhash
from chatpulse.llm.storage import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the model trained on rated ones finds poor or toxic."""
    return quality.select_documents(docs, queries.table(spark, folder, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one of each group of similar lines."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts the documents' tokens into sequences of 1,024; one row per piece with its ids."""
    return packing.pack(docs, queries.tokenizer_file(queries.BYTE_TOKENIZER))


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"pipeline/{name.replace(' ', '-')}")
    return docs

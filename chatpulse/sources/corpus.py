"""Labelled corpora: the chat corpus and two public-style corpora."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.session import run_folder

CHAT_CORPUS_COLUMNS = ("message", "emotion", "toxicity", "interaction_type")


class CorpusError(RuntimeError):
    """The corpus is missing, unreadable or lacks a required column."""


#: What the CSV reader turns into NULL; an empty field without quotes counts as this.
_NO_VALUE = "\ue000\ue001"
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "mode": "FAILFAST", "nullValue": _NO_VALUE,
               "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_labeled_corpus(spark: SparkSession, path: str, fmt: str = "parquet",
                        required: Sequence[str] = CHAT_CORPUS_COLUMNS,
                        order_col: str = "row_no") -> DataFrame:
    """Load a labelled corpus and check its columns; never substitutes rows.

    CSV is read with a header, quoted multi-line fields and no type inference,
    so every text comes back as it went in: a quoted empty field is an empty
    text and an unquoted one is NULL. A CSV corpus without an order column gets
    one, counting its records in file order (see `number_rows`).
    """
    try:
        if fmt == "csv":
            df = spark.read.options(**CSV_OPTIONS).csv(path)
        else:
            df = spark.read.format(fmt).load(path)
        columns = set(df.columns)
    except AnalysisException as exc:
        raise CorpusError(f"cannot read corpus at {path}: {exc}") from exc
    numbered = fmt == "csv" and order_col not in columns
    missing = [c for c in (order_col, *required) if c not in columns and not (numbered and c == order_col)]
    if missing:
        raise CorpusError(f"corpus at {path} lacks columns {missing}")
    if numbered:
        df = number_rows(df.select(*required, "_metadata.file_path"), order_col)
    elif fmt == "csv":  # every CSV column is text; the order must be numeric
        df = df.withColumn(order_col, df[order_col].cast("long"))
    return df.select(order_col, *required)


def number_rows(records: DataFrame, name: str = "row_no") -> DataFrame:
    """Count the records of whole files from 1, in order of file path and place in the file.

    One task reads a file from start to end, so the ids that Spark gives its
    rows are consecutive. Only one row per file is sorted; the records, kept in
    the shared folder so that both passes see the same ids, are not.
    """
    folder = run_folder(records.sparkSession, "numbered-records")
    records.withColumn("_place", F.monotonically_increasing_id()).write.parquet(folder)
    stored = records.sparkSession.read.parquet(folder)
    files = stored.groupBy("file_path").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("file_path")) - F.col("_rows")
    return stored.join(files.withColumn("_before", before), "file_path").withColumn(
        name, F.col("_before") + F.col("_place") - F.col("_first") + 1).drop(
        "file_path", "_place", "_first", "_rows", "_before")

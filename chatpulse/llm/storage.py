"""Intermediate tables in the shared work folder.

Operators that need a result more than once, or must not recompute a step when
an executor is lost, write it as Parquet under the session's shared folder and
go on from the file.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chatpulse.session import run_folder

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, most: str = "8m") -> Iterator[None]:
    """Lets jobs started inside hand rows to Python in batches of about `most` bytes.

    An executor holds a batch several times, in Spark's buffers and in the Python worker.
    """
    before = spark.conf.get(BATCH_LIMIT)
    spark.conf.set(BATCH_LIMIT, most)
    try:
        yield
    finally:
        spark.conf.set(BATCH_LIMIT, before)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write `df` to a fresh shared folder and return it as read from there."""
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

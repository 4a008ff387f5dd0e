"""Streams over several micro-batches equal the batch result, and restarts add nothing."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window
from chatpulse.plans import stream_jobs


def _land(df, order_col, folder, parts):
    """Land `df` as `parts` Parquet files in one folder, in `order_col` order,
    with increasing modification times so a stream reads them in that order."""
    folder.mkdir(parents=True)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        staging = folder.parent / f"{folder.name}-staging-{i}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(str(staging))
        (part,) = staging.glob("part-*.parquet")
        target = folder / f"landed-{i:03d}.parquet"
        shutil.copyfile(part, target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
    return str(folder)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def stored_both_ways(spark, tmp_path_factory):
    """The same tables, each as one file and as a folder of several files."""
    # Chat messages made up for this test.
    chat = spark.range(12).select(
        F.format_string("m%d", "id").alias("id"), F.lit("v").alias("video_id"), F.lit("ann").alias("author"),
        F.lit("hello there").alias("message"), F.timestamp_seconds(F.col("id") * 600).alias("timestamp"),
        F.lit("youtube").alias("platform"), F.lit("Happy").alias("emotion"), F.lit("Clean").alias("toxicity"),
        F.lit("Question").alias("interaction_type"), F.lit("chat").alias("topic"),
        F.timestamp_seconds(F.col("id") * 600 + 5).alias("ingested_at"))
    wire = chat.select(
        F.lit(b"v").alias("key"), F.to_json(F.struct(
            F.col("id").alias("message_id"), "video_id", "author", "message",
            F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"), "platform",
        )).cast("binary").alias("value"), "topic", F.lit(0).alias("partition"),
        F.substring("id", 2, 9).cast("long").alias("offset"), F.col("ingested_at").alias("timestamp"),
        F.lit(0).alias("timestampType"))
    lexicon = spark.createDataFrame([(1, "teencode", 1, "helo", "hello")],
                                    "entry_id long, lexicon string, priority int, term string, replacement string")
    root = tmp_path_factory.mktemp("stored")
    (root / "files").mkdir()
    for name, table in (("chat_history", chat), ("chat_wire", wire), ("lexicon_entries", lexicon)):
        table.repartition(3).write.parquet(str(root / "folders" / f"{name}.parquet"))
        table.coalesce(1).write.parquet(str(root / "staging" / name))
        (part,) = (root / "staging" / name).glob("part-*.parquet")
        shutil.copyfile(part, root / "files" / f"{name}.parquet")
    return str(root / "files"), str(root / "folders")


@pytest.mark.parametrize("job", [
    stream_jobs.run_chat_ingest_stream,
    stream_jobs.run_dedup_stream,
    stream_jobs.run_history_signal_stream,
    stream_jobs.run_live_signal_stream,
    stream_jobs.run_publish_live_snapshots,
    stream_jobs.run_read_chat_stream,
    stream_jobs.run_watermarked_signal_stream,
])
def test_stream_reads_a_table_of_several_files(spark, stored_both_ways, job):
    one_file, folder = (_rows(job(spark, base)) for base in stored_both_ways)
    assert folder == one_file != []

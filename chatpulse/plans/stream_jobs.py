"""Streaming and sink jobs over the stored tables.

Each job streams a stored table (landed broker records or enriched history)
with an available-now trigger into a fresh folder under the shared work
root, waits for it, and returns the resulting table.  The same `start_*`
functions run continuously against Kafka and a live landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.operators import scoring, signals
from chatpulse.operators.partitioning import spread_rows
from chatpulse.plans.corpus_jobs import lexicons
from chatpulse.session import run_folder
from chatpulse.sinks import tables
from chatpulse.sources import pages, wire
from chatpulse.sources.tables import read_table
from chatpulse.streaming import jobs
from chatpulse.streaming.dedup import read_first_copies
from chatpulse.streaming.sources import history_stream, read_chat_stream, stored_table

HISTORY_LAYOUT = ("id", "video_id", "author", "message", "timestamp", "platform", "emotion",
                  "toxicity", "interaction_type", "topic", "ingested_at")


def run_read_chat_stream(spark: SparkSession, base: str,
                         max_per_trigger: int | None = None) -> DataFrame:
    """All broker records, read as a stream of at most `max_per_trigger` records a trigger."""
    out = run_folder(spark, "read_chat_stream")
    records = read_chat_stream(spark, "files", stored_table(base, "chat_wire"))
    if max_per_trigger:
        jobs.run_until_done(jobs.start_record_copy(
            records, f"{out}/landed", f"{out}/checkpoint-landed", max_per_file=max_per_trigger))
        records = read_chat_stream(spark, "files", f"{out}/landed", max_per_trigger=max_per_trigger)
    jobs.run_until_done(jobs.start_record_copy(records, f"{out}/records", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/records").select(
        "key", "value", "topic", "partition", "offset", "timestamp")


def run_chat_ingest_stream(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "chat_ingest_stream")
    records = read_chat_stream(spark, "files", stored_table(base, "chat_wire"))
    jobs.run_until_done(jobs.start_chat_ingest(records, f"{out}/chat", f"{out}/rejects",
                                               f"{out}/checkpoint"))
    return read_first_copies(spark, f"{out}/chat", jobs.POSITION).select(*jobs.CHAT_TABLE_COLUMNS)


def run_history_signal_stream(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "history_signal_stream")
    history = history_stream(spark, stored_table(base, "chat_history"))
    jobs.run_until_done(jobs.start_history_signals(history, f"{out}/signals", f"{out}/latest",
                                                   f"{out}/checkpoint", seconds=60))
    return tables.read_signal_history(spark, f"{out}/signals")


def run_watermarked_signal_stream(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "watermarked_signal_stream")
    history = history_stream(spark, stored_table(base, "chat_history"))
    jobs.run_until_done(jobs.start_watermarked_signals(history, f"{out}/signals",
                                                       f"{out}/checkpoint", seconds=60,
                                                       watermark="10 minutes"))
    return spark.read.parquet(f"{out}/signals")


def run_dedup_stream(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "dedup_stream")
    history = history_stream(spark, stored_table(base, "chat_history"))
    jobs.run_until_done(jobs.start_dedup_stream(history, f"{out}/chat", f"{out}/checkpoint"))
    return read_first_copies(spark, f"{out}/chat", ["ingested_at"]).select(*HISTORY_LAYOUT)


def enrich_chat_rows(spark: SparkSession, base: str):
    """Enrichment applied to accepted chat rows: clean once, three models,
    then the chat-history layout (ingest time is the broker time)."""
    preprocess = scoring.cleaning_preprocess(lexicons(spark, base))
    scorers = scoring.rule_scorers()

    def enrich(chat: DataFrame) -> DataFrame:
        labelled = scoring.enrich_messages(spread_rows(chat), scorers, "message", preprocess)
        return labelled.select(
            "id", "video_id", "author", "message", F.col("event_time").alias("timestamp"),
            "platform", "emotion", "toxicity", "interaction_type", "topic",
            F.col("broker_time").alias("ingested_at"))

    return enrich


def run_live_signal_stream(spark: SparkSession, base: str) -> DataFrame:
    """Broker records to labelled history (first stream), then history to
    per-topic minute signals, latest snapshot and signal history (second
    stream).  Models run once per message, at ingest."""
    out = run_folder(spark, "live_signal_stream")
    records = read_chat_stream(spark, "files", stored_table(base, "chat_wire"))
    ingest = jobs.start_chat_ingest(records, f"{out}/history", f"{out}/rejects",
                                    f"{out}/checkpoint-ingest",
                                    enrich=enrich_chat_rows(spark, base))
    jobs.run_until_done(ingest)
    history = history_stream(spark, f"{out}/history")
    jobs.run_until_done(jobs.start_history_signals(history, f"{out}/signals", f"{out}/latest",
                                                   f"{out}/checkpoint-signals", seconds=60))
    return tables.read_signal_history(spark, f"{out}/signals")


def run_enrich_messages(spark: SparkSession, base: str) -> DataFrame:
    chat = spread_rows(wire.accepted_chat(read_table(spark, base, "chat_wire")))
    labelled = scoring.enrich_messages(chat, scoring.rule_scorers(), "message",
                                       scoring.cleaning_preprocess(lexicons(spark, base)))
    return labelled.select("topic", "partition", "offset", "id", "video_id", "message",
                           "toxicity", "emotion", "interaction_type", "inference_failed")


def run_write_history(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "write_history")
    batch = read_table(spark, base, "chat_history")
    tables.write_history(batch, f"{out}/history", batch_id=0)
    return tables.read_history(spark, f"{out}/history")


def run_write_signal_history(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "write_signal_history")
    computed = signals.windowed_signals(read_table(spark, base, "chat_history"), seconds=60) \
        .drop(*signals.COUNT_COLUMNS)
    tables.write_signal_history(computed, f"{out}/signals", batch_id=0)
    return tables.read_signal_history(spark, f"{out}/signals")


def run_signal_history_compaction(spark: SparkSession, base: str) -> DataFrame:
    """Minute signals written as a batch, then compacted to one
    row per (topic, window) in a day-partitioned table."""
    out = run_folder(spark, "signal_history_compaction")
    computed = signals.windowed_signals(read_table(spark, base, "chat_history"), seconds=60) \
        .drop(*signals.COUNT_COLUMNS)
    tables.write_signal_history(computed, f"{out}/log", batch_id=0)
    return tables.compact_signal_history(spark, f"{out}/log", f"{out}/compact").select(
        "topic", "window_start", "window_end", "total_messages", *signals.SIGNAL_COLUMNS)


def run_write_latest(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "write_latest")
    computed = signals.windowed_signals(read_table(spark, base, "chat_history"), seconds=60)
    tables.write_latest(computed, f"{out}/latest")
    return tables.read_latest(spark, f"{out}/latest")


def run_publish_live_snapshots(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "publish_live_snapshots")
    history = history_stream(spark, stored_table(base, "chat_history"))
    jobs.run_until_done(jobs.start_live_snapshots(history, f"{out}/latest", f"{out}/checkpoint", seconds=60))
    return tables.parse_latest(tables.read_latest(spark, f"{out}/latest"))


def run_signal_history_backfill(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "signal_history_backfill")
    hourly = signals.hourly_signals(read_table(spark, base, "chat_history"))
    tables.write_by_day(hourly, f"{out}/hourly")
    return tables.read_by_day(spark, f"{out}/hourly")


def run_page_ingest_batch(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "page_ingest_batch")
    stored = read_table(spark, base, "chat_pages")
    tables.write_batch(pages.rejected_pages(stored), f"{out}/rejects", batch_id=0)
    tables.write_batch(pages.page_records(stored), f"{out}/records", batch_id=0)
    return tables.read_batches(spark, f"{out}/records").select("message_id", "key", "value")


# --- The same results as DuckDB SQL, for tests ----------------------------

def _stream_sql():
    from chatpulse.operators.signals import (
        HOURLY_SIGNALS_SQL, WINDOWED_SIGNALS_SQL, _DEDUP_HISTORY_SQL)

    deduped_windows = WINDOWED_SIGNALS_SQL.replace(
        "FROM chat_history WHERE", f"FROM ({_DEDUP_HISTORY_SQL}) h WHERE")
    dedup = (f"SELECT id, video_id, author, message, timezone('UTC', \"timestamp\") AS \"timestamp\", "
             f"platform, emotion, toxicity, interaction_type, topic, "
             f"timezone('UTC', ingested_at) AS ingested_at FROM ({_DEDUP_HISTORY_SQL}) h")
    history = ("SELECT id, video_id, author, message, timezone('UTC', \"timestamp\") AS \"timestamp\", "
               "platform, emotion, toxicity, interaction_type FROM chat_history")
    snapshots = (f"SELECT 'live_signals_' || topic, window_start, strftime(window_start, '%H:%M:%S'), total_messages, "
                 f"s1_chat_load, s2_tech_health, s3_demand_pressure, s4_backseat_pressure, s5_toxic_pressure, "
                 f"s6_engagement_heat FROM ({WINDOWED_SIGNALS_SQL}) "
                 f"QUALIFY row_number() OVER (PARTITION BY topic ORDER BY window_start DESC) = 1")
    signal_history = (f"SELECT topic, window_start, window_end, total_messages, s1_chat_load, "
                      f"s2_tech_health, s3_demand_pressure, s4_backseat_pressure, "
                      f"s5_toxic_pressure, s6_engagement_heat FROM ({WINDOWED_SIGNALS_SQL})")
    backfill = (f"SELECT CAST(window_start AS DATE) AS day, * FROM ({HOURLY_SIGNALS_SQL})")
    return deduped_windows, dedup, history, signal_history, backfill, snapshots


(HISTORY_SIGNAL_STREAM_SQL, DEDUP_STREAM_SQL, WRITE_HISTORY_SQL, WRITE_SIGNAL_HISTORY_SQL,
 SIGNAL_HISTORY_BACKFILL_SQL, LIVE_SNAPSHOTS_SQL) = _stream_sql()

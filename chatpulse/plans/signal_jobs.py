"""Signal jobs over the enriched chat history and polled snapshots.

Each job takes a session and the folder holding the tables, reads what it
needs and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators import alerts, audience, dashboard, signals
from chatpulse.operators.lexicon_usage import lexicon_usage
from chatpulse.sources.snapshots import read_snapshots
from chatpulse.sources.tables import read_table


def history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "chat_history")


def run_normalize_labels(spark: SparkSession, base: str) -> DataFrame:
    return signals.normalize_labels(history(spark, base))


def run_signal_flags(spark: SparkSession, base: str) -> DataFrame:
    return signals.signal_flags(history(spark, base))


def run_windowed_signals(spark: SparkSession, base: str) -> DataFrame:
    return signals.windowed_signals(history(spark, base), seconds=60)


def run_hourly_signals(spark: SparkSession, base: str) -> DataFrame:
    return signals.hourly_signals(history(spark, base))


def run_batch_signals(spark: SparkSession, base: str) -> DataFrame:
    return signals.batch_signals(history(spark, base), trigger_seconds=2)


def run_signals_per_second(spark: SparkSession, base: str) -> DataFrame:
    return signals.signals_per_second(history(spark, base))


def run_signal_trends(spark: SparkSession, base: str) -> DataFrame:
    return signals.signal_trends(history(spark, base))


def run_sliding_signals(spark: SparkSession, base: str) -> DataFrame:
    """Signals over 5-minute windows sliding every minute (smoother trends)."""
    return signals.windowed_signals(history(spark, base), seconds=300, slide_seconds=60)


def run_toxic_author_audit(spark: SparkSession, base: str) -> DataFrame:
    return signals.toxic_author_audit(history(spark, base), top=10)


def run_late_message_audit(spark: SparkSession, base: str) -> DataFrame:
    return signals.late_message_audit(history(spark, base), late_seconds=600)


def run_signal_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return signals.signal_quantiles(run_windowed_signals(spark, base))


def run_threshold_alerts(spark: SparkSession, base: str) -> DataFrame:
    return alerts.threshold_alerts(run_windowed_signals(spark, base))


def run_topic_alert_summary(spark: SparkSession, base: str) -> DataFrame:
    return alerts.topic_alert_summary(run_threshold_alerts(spark, base))


def run_per_video_alert_summary(spark: SparkSession, base: str) -> DataFrame:
    """Alert counts per topic, video, UTC day and signal over one-minute windows."""
    keys = ("topic", "video_id")
    per_video = signals.windowed_signals(history(spark, base), seconds=60, keys=keys)
    return alerts.topic_alert_summary(
        alerts.threshold_alerts(per_video, keys=(*keys, "window_start")), keys=keys)


def run_alert_episodes(spark: SparkSession, base: str) -> DataFrame:
    return alerts.alert_episodes(run_windowed_signals(spark, base))


def run_recent_signals(spark: SparkSession, base: str) -> DataFrame:
    return alerts.recent_signals(run_windowed_signals(spark, base), n=60)


def run_read_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return read_snapshots(read_table(spark, base, "signal_snapshots"))


def run_latest_signals(spark: SparkSession, base: str) -> DataFrame:
    return dashboard.latest_signals(run_read_snapshots(spark, base))


def run_dashboard_refresh(spark: SparkSession, base: str) -> DataFrame:
    return dashboard.dashboard_refresh(run_read_snapshots(spark, base), n=60)


def run_threshold_curve(spark: SparkSession, base: str) -> DataFrame:
    return alerts.threshold_curve(run_windowed_signals(spark, base))


def run_audience_retention(spark: SparkSession, base: str) -> DataFrame:
    return audience.audience_retention(history(spark, base))


def run_broadcast_recap(spark: SparkSession, base: str) -> DataFrame:
    return audience.broadcast_recap(history(spark, base))


def run_lexicon_usage(spark: SparkSession, base: str) -> DataFrame:
    return lexicon_usage(history(spark, base), read_table(spark, base, "lexicon_entries"))

"""Dashboard views over polled snapshots: the latest point and the recent trail."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.operators.alerts import DEFAULT_THRESHOLDS, SIGNAL_NAMES, status_of

_SIGNALS = ("s1", "s2", "s3", "s4", "s5", "s6")


def latest_signals(parsed: DataFrame) -> DataFrame:
    """Newest parsed snapshot per topic (latest poll time, then larger poll id).

    A `max_by` aggregate combines partially on the map side, so a topic that
    owns a third of all polls still sends one row per map task.
    """
    newest = F.max_by(F.struct("poll_id", "polled_at", "total_messages", *_SIGNALS),
                      F.struct("polled_at", "poll_id"))
    return parsed.groupBy("topic").agg(newest.alias("p")).select("topic", "p.*")


def dashboard_refresh(parsed: DataFrame, n: int = 60,
                      thresholds: Mapping[str, float] | None = None) -> DataFrame:
    """The last `n` distinct polls per topic, oldest first, with alert flags.

    `dense_rank` gives repeated copies of one poll the same rank, so the rank
    filter (planned as a per-map-task group limit) keeps `n` distinct polls;
    the copies are then dropped inside the same topic partitioning.
    """
    th = {**DEFAULT_THRESHOLDS, **(thresholds or {})}
    newest = Window.partitionBy("topic").orderBy(F.col("polled_at").desc(),
                                                 F.col("poll_id").desc())
    kept = (parsed.withColumn("_rank", F.dense_rank().over(newest))
            .where(F.col("_rank") <= n)
            .dropDuplicates(["topic", "poll_id"]))
    total = F.count(F.lit(1)).over(Window.partitionBy("topic"))
    alerts = {f"a{i}": F.col(f"s{i}") > F.lit(th[s]) for i, s in enumerate(SIGNAL_NAMES, 1)}
    statuses = {f"status{i}": status_of(s, F.col(f"a{i}"))
                for i, s in enumerate(SIGNAL_NAMES, 1) if i > 1}
    return (kept.withColumn("seq", (total - F.col("_rank") + 1).cast("int"))
            .withColumns(alerts).withColumns(statuses)
            .select("topic", "poll_id", "polled_at", "seq", "total_messages", *_SIGNALS,
                    *alerts.keys(), *statuses.keys()))

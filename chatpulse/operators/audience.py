"""Audience reports for streamers: who comes back, and how a broadcast went."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.columns import utc_day
from chatpulse.operators.signals import with_flags


def audience_retention(history: DataFrame) -> DataFrame:
    """Per topic and week of a first message: how many of these chatters wrote in each later week.

    Rows without an author or time are left out, and authors are told apart by
    their exact name. Weeks start on Monday, UTC. One shuffle brings an
    author's weeks together; only counts follow.
    """
    week = F.trunc(utc_day("timestamp"), "week")
    weeks = (history.where("author is not null and timestamp is not null")
             .groupBy("topic", "author").agg(F.collect_set(week).alias("weeks")))
    returns = (weeks.select("topic", F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
               .groupBy("topic", "cohort_week", "week").agg(F.count(F.lit(1)).alias("authors")))
    # All of a cohort wrote in its first week.
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("authors"))).over(
        Window.partitionBy("topic", "cohort_week"))
    return returns.withColumn("cohort_size", size).select(
        "topic", "cohort_week", "week", "cohort_size", "authors", (F.col("authors") / F.col("cohort_size")).alias("retention"))


def _of_messages(flag: str | None = None) -> Column:
    """Messages in rows of one id each: copies count once, rows without an id all count."""
    with_id = F.count_if(F.col("id").isNotNull() & (F.lit(True) if flag is None else F.col(flag) > 0))
    return with_id + F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("rows" if flag is None else flag))), F.lit(0))


def _busiest(count: str) -> Column:
    """Start of the minute with the largest count, and that count; the earliest of equals."""
    best = F.max(F.when(F.col(count) > 0, F.struct(
        F.col(count).alias("messages"), (-F.unix_micros("minute")).alias("earlier"), "minute")))
    return best.alias(f"most_{count}")


def broadcast_recap(history: DataFrame) -> DataFrame:
    """One row per topic and video: audience, messages, toxicity, busiest and most engaged minute.

    A message counts once per video and once per minute, however often it was
    delivered, and has a flag if any copy there has it. Copies meet by video
    and id, so a busy video spreads over all tasks.
    """
    rows = with_flags(history.where("timestamp is not null").select(
        "id", "topic", "video_id", "author", "timestamp", "emotion", "toxicity", "interaction_type"))
    counts = [F.count(F.lit(1)).alias("rows"), F.count_if("is_toxic").alias("toxic"), F.count_if("is_engaged").alias("engaged")]
    per_minute = rows.groupBy("topic", "video_id", "id", F.date_trunc("minute", "timestamp").alias("minute")).agg(
        *counts, F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    per_video = per_minute.groupBy("topic", "video_id", "id").agg(
        *(F.sum(name).alias(name) for name in ("rows", "toxic", "engaged")),
        F.min("first").alias("first"), F.max("last").alias("last"))
    messages = per_video.groupBy("topic", "video_id").agg(
        F.min("first").alias("first_message"), F.max("last").alias("last_message"), _of_messages().alias("messages"),
        _of_messages("toxic").alias("toxic"), _of_messages("engaged").alias("engaged"))
    minutes = (per_minute.groupBy("topic", "video_id", "minute")
               .agg(_of_messages().alias("messages"), _of_messages("engaged").alias("engaged"))
               .groupBy("topic", "video_id").agg(
                   F.count(F.lit(1)).alias("active_minutes"), _busiest("messages"), _busiest("engaged")))
    authors = (rows.where("author is not null").select("topic", "video_id", "author").distinct()
               .groupBy("topic", "video_id").agg(F.count(F.lit(1)).alias("chatters")))
    # Grouping puts the parts side by side, also where the video is unknown.
    parts = messages.unionByName(minutes, True).unionByName(authors, True)
    names = [name for name in parts.columns if name not in ("topic", "video_id")]
    one = parts.groupBy("topic", "video_id").agg(*(F.max(name).alias(name) for name in names))
    return one.select(
        "topic", "video_id", "first_message", "last_message", "active_minutes", "messages",
        F.coalesce("chatters", F.lit(0)).cast("bigint").alias("chatters"), "toxic", "engaged",
        F.col("most_messages.minute").alias("busiest_minute"), F.col("most_messages.messages").alias("busiest_messages"),
        F.col("most_engaged.minute").alias("highlight_minute"),
        F.coalesce("most_engaged.messages", F.lit(0)).cast("bigint").alias("highlight_messages"))


# --- The same results as DuckDB SQL, for tests ----------------------------

AUDIENCE_RETENTION_SQL = """
WITH w AS (
  SELECT DISTINCT topic, author, CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week
  FROM chat_history WHERE author IS NOT NULL AND "timestamp" IS NOT NULL
), c AS (SELECT *, min(week) OVER (PARTITION BY topic, author) AS cohort_week FROM w),
s AS (SELECT topic, cohort_week, count(DISTINCT author) AS cohort_size FROM c GROUP BY ALL)
SELECT topic, cohort_week, week, cohort_size, authors, authors / cohort_size AS retention
FROM (SELECT topic, cohort_week, week, count(*) AS authors FROM c GROUP BY ALL) JOIN s USING (topic, cohort_week)
"""

BROADCAST_RECAP_SQL = """
WITH r AS (
  SELECT topic, video_id, author, timezone('UTC', "timestamp") AS t, date_trunc('minute', timezone('UTC', "timestamp")) AS m,
         coalesce(id, 'row ' || row_number() OVER ()) AS k,
         coalesce(lower(trim(toxicity, E' \\t\\n')) IN ('aggressive_toxic', 'severe_toxic'), false) AS tox,
         coalesce(lower(trim(interaction_type, E' \\t\\n')) = 'reaction', false)
           OR coalesce(lower(trim(emotion, E' \\t\\n')) = 'excitement', false) AS eng
  FROM chat_history WHERE "timestamp" IS NOT NULL
), per_minute AS (
  SELECT topic, video_id, m, count(DISTINCT k) AS n, count(DISTINCT k) FILTER (eng) AS e FROM r GROUP BY ALL
), best AS (
  SELECT topic, video_id, count(*) AS active, arg_max(m, (n, -epoch_us(m))) AS bm, max(n) AS bn,
         arg_max(m, (e, -epoch_us(m))) FILTER (e > 0) AS hm, max(e) AS hn
  FROM per_minute GROUP BY ALL
), video AS (
  SELECT topic, video_id, min(t) AS a, max(t) AS z, count(DISTINCT k) AS n, count(DISTINCT author) AS c,
         count(DISTINCT k) FILTER (tox) AS tox, count(DISTINCT k) FILTER (eng) AS eng
  FROM r GROUP BY ALL
)
SELECT v.topic, v.video_id, a, z, active, n, c, tox, eng, bm, bn, hm, hn
FROM video v JOIN best b ON v.topic = b.topic AND v.video_id IS NOT DISTINCT FROM b.video_id
"""

"""The six chat signals, from labelled chat messages.

Every message carries three model labels.  Five predicates over them (a
technical complaint, a viewer request, performance feedback, a toxic message,
an engaged message) are counted per group, and the counts give six signals:

  S1 chat load          n * 60 / W            messages per minute
  S2 technical health   technical / n         share (higher is worse)
  S3 demand pressure    requests * 60 / W     per minute
  S4 backseat pressure  feedback / n          share
  S5 toxic pressure     toxic * 60 / W        per minute
  S6 engagement heat    engaged * 60 / W      per minute

W is the length of the group in seconds, and each signal is rounded half up to
4 decimals.  All counts come from one hash aggregate (partial on the map side,
final after one shuffle), so a hot topic or video costs one partial row per
map task rather than a skewed reduce.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.columns import half_up, normalize_label, utc_day
from chatpulse.schemas import LABEL_COLUMNS


@dataclass(frozen=True)
class SignalSpec:
    """Label values behind each predicate; labels are compared normalised."""

    technical: tuple[str, ...] = ("technical_issue",)
    request: tuple[str, ...] = ("viewer_request",)
    feedback: tuple[str, ...] = ("performance_feedback",)
    toxic: tuple[str, ...] = ("aggressive_toxic", "severe_toxic")
    engaged_interaction: tuple[str, ...] = ("reaction",)
    engaged_emotion: tuple[str, ...] = ("excitement",)


# The live consumer's definition.
CHAT_SPEC = SignalSpec()
# The alternative per-second definition counts aggressive messages only.
PER_SECOND_SPEC = SignalSpec(toxic=("aggressive_toxic",))

FLAG_COLUMNS = ("is_technical", "is_request", "is_feedback", "is_toxic", "is_engaged")
COUNT_COLUMNS = ("technical", "requests", "feedback", "toxic", "engaged")
SIGNAL_COLUMNS = ("s1_chat_load", "s2_tech_health", "s3_demand_pressure",
                  "s4_backseat_pressure", "s5_toxic_pressure", "s6_engagement_heat")


def normalize_labels(df: DataFrame, cols: Iterable[str] = LABEL_COLUMNS) -> DataFrame:
    """Trim surrounding Unicode white space and lower-case the label columns."""
    return df.withColumns({c: normalize_label(c) for c in cols})


def _matches(c: str, values: Sequence[str]) -> Column:
    expr = F.col(c) == values[0] if len(values) == 1 else F.col(c).isin(*values)
    return F.coalesce(expr, F.lit(False))


def flag_expressions(spec: SignalSpec = CHAT_SPEC) -> dict[str, Column]:
    """The five predicates over normalised labels; a NULL label gives false."""
    return {
        "is_technical": _matches("interaction_type", spec.technical),
        "is_request": _matches("interaction_type", spec.request),
        "is_feedback": _matches("interaction_type", spec.feedback),
        "is_toxic": _matches("toxicity", spec.toxic),
        "is_engaged": _matches("interaction_type", spec.engaged_interaction)
        | _matches("emotion", spec.engaged_emotion),
    }


def with_flags(df: DataFrame, spec: SignalSpec = CHAT_SPEC) -> DataFrame:
    """Normalise the labels and add the five predicate columns."""
    return normalize_labels(df).withColumns(flag_expressions(spec))


def signal_flags(history: DataFrame, spec: SignalSpec = CHAT_SPEC) -> DataFrame:
    """Each message with its five signal predicates (one row per input row)."""
    return with_flags(history, spec).select("id", "topic", "timestamp", *FLAG_COLUMNS)


def count_aggregates() -> list[Column]:
    """Message count and the five predicate counts, as one aggregate."""
    return [F.count(F.lit(1)).alias("total_messages")] + [
        F.count_if(F.col(flag)).alias(name) for flag, name in zip(FLAG_COLUMNS, COUNT_COLUMNS)]


def signal_values(rate_scale: float) -> dict[str, Column]:
    """S1-S6 from the counts; `rate_scale` turns a count into a rate (60 / W)."""
    n = F.col("total_messages")

    def rate(c: Column) -> Column:
        return half_up(c * F.lit(float(rate_scale)))

    return {
        "s1_chat_load": rate(n),
        "s2_tech_health": half_up(F.col("technical") / n),
        "s3_demand_pressure": rate(F.col("requests")),
        "s4_backseat_pressure": half_up(F.col("feedback") / n),
        "s5_toxic_pressure": rate(F.col("toxic")),
        "s6_engagement_heat": rate(F.col("engaged")),
    }


def aggregate_signals(flagged: DataFrame, keys: Sequence[str | Column],
                      rate_scale: float) -> DataFrame:
    """Counts and S1-S6 per group of `keys` over rows that carry the flags."""
    return flagged.groupBy(*keys).agg(*count_aggregates()).withColumns(
        signal_values(rate_scale))


def window_counts(history: DataFrame, seconds: int = 60, keys: Sequence[str] = ("topic",),
                  spec: SignalSpec = CHAT_SPEC, time_col: str = "timestamp",
                  slide_seconds: int | None = None) -> DataFrame:
    """Message and predicate counts per key and epoch-aligned window.

    Windows are tumbling, or sliding every `slide_seconds` (a message then
    counts in every window that covers it).  Counts are additive, so partial
    counts of separate batches sum to the counts of their union.
    """
    flagged = with_flags(history.where(F.col(time_col).isNotNull()), spec)
    slide = f"{slide_seconds} seconds" if slide_seconds else None
    w = F.window(time_col, f"{seconds} seconds", slide).alias("window")
    out = flagged.groupBy(*keys, w).agg(*count_aggregates())
    return out.select(*keys, F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "total_messages",
                      *COUNT_COLUMNS)


def signals_from_counts(counts: DataFrame, seconds: int = 60) -> DataFrame:
    """Add S1-S6 to rows of counts for windows of `seconds`."""
    return counts.withColumns(signal_values(60.0 / seconds))


def windowed_signals(history: DataFrame, seconds: int = 60, keys: Sequence[str] = ("topic",),
                     spec: SignalSpec = CHAT_SPEC, time_col: str = "timestamp",
                     slide_seconds: int | None = None) -> DataFrame:
    """Signals per key and epoch-aligned event-time window (tumbling, or
    sliding every `slide_seconds`).

    Works unchanged on a stream: the window is Spark's `window()`, so a
    watermark on `time_col` lets the state store drop closed windows.
    """
    counts = window_counts(history, seconds, keys, spec, time_col, slide_seconds)
    return signals_from_counts(counts, seconds).select(
        *keys, "window_start", "window_end", "total_messages", *COUNT_COLUMNS, *SIGNAL_COLUMNS)


def merge_counts(counts: DataFrame, keys: Sequence[str] = ("topic", "window_start")) -> DataFrame:
    """Sum partial counts of the same window (e.g. from several batches)."""
    return counts.groupBy(*keys).agg(
        F.max("window_end").alias("window_end"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("total_messages", *COUNT_COLUMNS)])


def first_copy_per_id(df: DataFrame, id_col: str = "id",
                      order_cols: Sequence[str] = ("ingested_at",)) -> DataFrame:
    """Keep one row per non-NULL id (the first by `order_cols`); NULL ids all pass.

    One scan: rows are ranked within (id, row number for NULL ids only), so
    every id-less row is its own group and id-less rows spread across tasks
    instead of piling into one.  The rank filter runs partially before the
    shuffle (a window group limit), so map tasks already drop local copies.
    """
    solo = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    rank = F.row_number().over(Window.partitionBy(id_col, "_solo").orderBy(*order_cols))
    return (df.withColumn("_solo", solo).withColumn("_copy", rank)
            .where(F.col("_copy") == 1).drop("_copy", "_solo"))


def hourly_signals(history: DataFrame, spec: SignalSpec = CHAT_SPEC) -> DataFrame:
    """Signals per topic, video and UTC hour, each redelivered message counted once."""
    # Copies collapse first; a message whose first copy lacks a time is skipped.
    unique = first_copy_per_id(history).where(F.col("timestamp").isNotNull())
    flagged = with_flags(unique, spec)
    w = F.window("timestamp", "3600 seconds").alias("window")
    out = aggregate_signals(flagged, ["topic", "video_id", w], 60.0 / 3600)
    return out.select("topic", "video_id", F.col("window.start").alias("window_start"),
                      "total_messages", *COUNT_COLUMNS, *SIGNAL_COLUMNS)


def batch_signals(history: DataFrame, trigger_seconds: float = 2.0,
                  spec: SignalSpec = CHAT_SPEC) -> DataFrame:
    """The per-micro-batch definition: all messages of a topic ingested in one
    epoch-aligned trigger interval, scaled by the configured trigger length."""
    w_len = max(int(trigger_seconds), 1)
    flagged = with_flags(history, spec)
    w = F.window("ingested_at", f"{w_len} seconds").alias("window")
    out = aggregate_signals(flagged, ["topic", w], 60.0 / w_len)
    return out.select("topic", F.col("window.start").alias("batch_start"), "total_messages",
                      *SIGNAL_COLUMNS)


def signals_per_second(history: DataFrame, seconds: int = 60) -> DataFrame:
    """The alternative definition: rates are counts / 60, S5 counts aggressive only."""
    flagged = with_flags(history.where(F.col("timestamp").isNotNull()), PER_SECOND_SPEC)
    w = F.window("timestamp", f"{seconds} seconds").alias("window")
    out = aggregate_signals(flagged, ["topic", w], 1.0 / 60)
    return out.select("topic", F.col("window.start").alias("window_start"), "total_messages",
                      *SIGNAL_COLUMNS)


def signal_trends(history: DataFrame, spec: SignalSpec = CHAT_SPEC,
                  grain: str = "day") -> DataFrame:
    """Trends per topic and UTC day (or hour, with `grain="hour"`), plus an
    all-topics row (topic NULL) per period.

    Ratios come from summed counts, never from averaged window ratios.  The
    period column is `day` (a date) or `hour` (the hour's start).
    """
    if grain not in ("day", "hour"):
        raise ValueError(f"unknown grain {grain!r}")
    minutes = 1440 if grain == "day" else 60
    period = (utc_day("timestamp") if grain == "day"
              else F.window("timestamp", "3600 seconds").start)
    unique = first_copy_per_id(history).where(F.col("timestamp").isNotNull())
    flagged = with_flags(unique, spec).withColumn(grain, period)
    counts = (flagged.rollup(grain, "topic").agg(*count_aggregates())
              .where(F.col(grain).isNotNull()))
    n = F.col("total_messages")
    return counts.select(
        grain, "topic", "total_messages", *COUNT_COLUMNS,
        half_up(n / minutes).alias("messages_per_minute"),
        half_up(F.col("technical") / n).alias("tech_share"),
        half_up(F.col("feedback") / n).alias("feedback_share"),
        half_up(F.col("toxic") / minutes).alias("toxic_per_minute"),
        half_up(F.col("engaged") / minutes).alias("engaged_per_minute"))


def late_message_audit(history: DataFrame, late_seconds: int = 600) -> DataFrame:
    """Per topic and UTC day: messages, late arrivals past the watermark delay,
    their share and the largest ingest delay in seconds."""
    delay = ((F.unix_micros("ingested_at") - F.unix_micros("timestamp")) / 1e6)
    rows = history.where(F.col("timestamp").isNotNull()).select(
        "topic", utc_day("timestamp").alias("day"), delay.alias("delay"))
    return rows.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("delay") > late_seconds).alias("late"),
        F.max("delay").alias("max_delay_seconds"),
    ).select("topic", "day", "total", "late", (F.col("late") / F.col("total")).alias("late_share"),
             "max_delay_seconds")


def toxic_author_audit(history: DataFrame, top: int = 10,
                       spec: SignalSpec = CHAT_SPEC) -> DataFrame:
    """Per topic and UTC day, the `top` authors by toxic messages (ties share a
    rank, so a group may list more), with their message and toxic counts.

    Redelivered copies count once; messages without an author are skipped.
    The rank filter runs as a window group limit before the shuffle, so a
    busy topic sends at most `top` ranked rows per day from each task.
    """
    unique = first_copy_per_id(history).where(F.col("timestamp").isNotNull()
                                              & F.col("author").isNotNull())
    per_author = with_flags(unique, spec).groupBy(
        "topic", utc_day("timestamp").alias("day"), "author").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("is_toxic").alias("toxic"))
    ranked = per_author.where(F.col("toxic") > 0).withColumn(
        "rank", F.rank().over(Window.partitionBy("topic", "day").orderBy(F.desc("toxic"))))
    return ranked.where(F.col("rank") <= top).select(
        "topic", "day", "author", "messages", "toxic",
        half_up(F.col("toxic") / F.col("messages")).alias("toxic_share"),
        F.col("rank").cast("int").alias("rank"))


def signal_quantiles(signals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic and UTC day: window count, approximate median and p95 of S1.

    `percentile_approx` keeps a bounded sketch per group, so a busy topic costs
    memory by `accuracy`, not by its number of windows.
    """
    return signals.groupBy("topic", utc_day("window_start").alias("day")).agg(
        F.count(F.lit(1)).alias("minutes"),
        F.percentile_approx("s1_chat_load", [0.5, 0.95], accuracy).alias("_q"),
    ).select("topic", "day", "minutes", F.col("_q")[0].alias("p50_load"),
             F.col("_q")[1].alias("p95_load"))


# --- The same results as DuckDB SQL, for tests ----------------------------

# Trimmed, lower-cased label, NULL kept.
_NORM = "lower(regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))"


def _norm_sql(c: str) -> str:
    return _NORM.format(c=c)


def _flags_sql(spec_toxic: str = "('aggressive_toxic', 'severe_toxic')") -> str:
    it, tox, emo = _norm_sql("interaction_type"), _norm_sql("toxicity"), _norm_sql("emotion")
    return (f"coalesce({it} = 'technical_issue', false) AS is_technical, "
            f"coalesce({it} = 'viewer_request', false) AS is_request, "
            f"coalesce({it} = 'performance_feedback', false) AS is_feedback, "
            f"coalesce({tox} IN {spec_toxic}, false) AS is_toxic, "
            f"coalesce({it} = 'reaction', false) OR coalesce({emo} = 'excitement', false) "
            f"AS is_engaged")


def _half_up_sql(num: str, den: str) -> str:
    # Exact rational half-up rounding of num/den to 4 decimals.
    return f"(((20000 * ({num}) + ({den})) // (2 * ({den})))::DOUBLE / 10000)"


def _signals_sql(w: int) -> str:
    # S1, S3, S5, S6 are count * 60 / w, i.e. (count * 60) / w as a rational.
    return ", ".join([
        f"{_half_up_sql('total_messages * 60', str(w))} AS s1_chat_load",
        f"{_half_up_sql('technical', 'total_messages')} AS s2_tech_health",
        f"{_half_up_sql('requests * 60', str(w))} AS s3_demand_pressure",
        f"{_half_up_sql('feedback', 'total_messages')} AS s4_backseat_pressure",
        f"{_half_up_sql('toxic * 60', str(w))} AS s5_toxic_pressure",
        f"{_half_up_sql('engaged * 60', str(w))} AS s6_engagement_heat"])


_COUNTS_SQL = ("count(*) AS total_messages, count(*) FILTER (WHERE is_technical) AS technical, "
               "count(*) FILTER (WHERE is_request) AS requests, "
               "count(*) FILTER (WHERE is_feedback) AS feedback, "
               "count(*) FILTER (WHERE is_toxic) AS toxic, "
               "count(*) FILTER (WHERE is_engaged) AS engaged")


def _bucket_sql(col: str, seconds: int) -> str:
    return f"make_timestamp((epoch_us({col}) // {seconds * 1_000_000}) * {seconds * 1_000_000})"


WINDOWED_SIGNALS_SQL = f"""
WITH f AS (
  SELECT topic, {_bucket_sql('"timestamp"', 60)} AS window_start, {_flags_sql()}
  FROM chat_history WHERE "timestamp" IS NOT NULL
), c AS (SELECT topic, window_start, {_COUNTS_SQL} FROM f GROUP BY topic, window_start)
SELECT topic, window_start, window_start + INTERVAL 60 SECOND AS window_end, total_messages,
       technical, requests, feedback, toxic, engaged, {_signals_sql(60)}
FROM c
"""

_DEDUP_HISTORY_SQL = """
  SELECT * FROM chat_history WHERE id IS NULL
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at) AS rn
    FROM chat_history WHERE id IS NOT NULL) WHERE rn = 1
"""

HOURLY_SIGNALS_SQL = f"""
WITH u AS ({_DEDUP_HISTORY_SQL}), f AS (
  SELECT topic, video_id, {_bucket_sql('"timestamp"', 3600)} AS window_start, {_flags_sql()}
  FROM u WHERE "timestamp" IS NOT NULL
), c AS (SELECT topic, video_id, window_start, {_COUNTS_SQL} FROM f
         GROUP BY topic, video_id, window_start)
SELECT topic, video_id, window_start, total_messages, technical, requests, feedback, toxic,
       engaged, {_signals_sql(3600)}
FROM c
"""

BATCH_SIGNALS_SQL = f"""
WITH f AS (
  SELECT topic, {_bucket_sql('ingested_at', 2)} AS batch_start, {_flags_sql()}
  FROM chat_history
), c AS (SELECT topic, batch_start, {_COUNTS_SQL} FROM f GROUP BY topic, batch_start)
SELECT topic, batch_start, total_messages, {_signals_sql(2)} FROM c
"""

SIGNALS_PER_SECOND_SQL = f"""
WITH f AS (
  SELECT topic, {_bucket_sql('"timestamp"', 60)} AS window_start,
         {_flags_sql("('aggressive_toxic')")}
  FROM chat_history WHERE "timestamp" IS NOT NULL
), c AS (SELECT topic, window_start, {_COUNTS_SQL} FROM f GROUP BY topic, window_start)
SELECT topic, window_start, total_messages, {_signals_sql(3600)} FROM c
"""

SIGNAL_FLAGS_SQL = f"""
SELECT id, topic, timezone('UTC', "timestamp") AS "timestamp", {_flags_sql()} FROM chat_history
"""

SIGNAL_TRENDS_SQL = f"""
WITH u AS ({_DEDUP_HISTORY_SQL}), f AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, topic, {_flags_sql()}
  FROM u WHERE "timestamp" IS NOT NULL
), c AS (
  SELECT day, topic, {_COUNTS_SQL} FROM f GROUP BY day, topic
  UNION ALL
  SELECT day, NULL AS topic, {_COUNTS_SQL} FROM f GROUP BY day
)
SELECT day, topic, total_messages, technical, requests, feedback, toxic, engaged,
       {_half_up_sql('total_messages', '1440')} AS messages_per_minute,
       {_half_up_sql('technical', 'total_messages')} AS tech_share,
       {_half_up_sql('feedback', 'total_messages')} AS feedback_share,
       {_half_up_sql('toxic', '1440')} AS toxic_per_minute,
       {_half_up_sql('engaged', '1440')} AS engaged_per_minute
FROM c
"""

LATE_MESSAGE_AUDIT_SQL = """
WITH d AS (
  SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
         (epoch_us(ingested_at) - epoch_us("timestamp")) / 1e6 AS delay
  FROM chat_history WHERE "timestamp" IS NOT NULL
)
SELECT topic, day, count(*) AS total, count(*) FILTER (WHERE delay > 600) AS late,
       (count(*) FILTER (WHERE delay > 600))::DOUBLE / count(*) AS late_share,
       max(delay) AS max_delay_seconds
FROM d GROUP BY topic, day
"""

TOXIC_AUTHOR_AUDIT_SQL = f"""
WITH u AS ({_DEDUP_HISTORY_SQL}), f AS (
  SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS day, author, {_flags_sql()}
  FROM u WHERE "timestamp" IS NOT NULL AND author IS NOT NULL
), a AS (
  SELECT topic, day, author, count(*) AS messages, count(*) FILTER (WHERE is_toxic) AS toxic
  FROM f GROUP BY ALL
), r AS (
  SELECT *, rank() OVER (PARTITION BY topic, day ORDER BY toxic DESC) AS rank
  FROM a WHERE toxic > 0
)
SELECT topic, day, author, messages, toxic, {_half_up_sql('toxic', 'messages')} AS toxic_share,
       CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 10
"""

SLIDING_SIGNALS_SQL = f"""
WITH f AS (
  SELECT topic, epoch_us("timestamp") AS us, {_flags_sql()}
  FROM chat_history WHERE "timestamp" IS NOT NULL
), w AS (
  SELECT topic, make_timestamp((us // 60000000 - k) * 60000000) AS window_start,
         is_technical, is_request, is_feedback, is_toxic, is_engaged
  FROM f, range(5) t(k)
), c AS (SELECT topic, window_start, {_COUNTS_SQL} FROM w GROUP BY topic, window_start)
SELECT topic, window_start, window_start + INTERVAL 300 SECOND AS window_end, total_messages,
       technical, requests, feedback, toxic, engaged, {_signals_sql(300)}
FROM c
"""

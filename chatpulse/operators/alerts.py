"""Alerts on signals: thresholds, daily alert counts and alert episodes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.columns import utc_day

SIGNAL_NAMES = ("S1", "S2", "S3", "S4", "S5", "S6")

# Dashboard defaults: a signal alerts when strictly above its threshold.
DEFAULT_THRESHOLDS = {"S1": 20.0, "S2": 0.1, "S3": 10.0, "S4": 0.3, "S5": 5.0, "S6": 15.0}

# Status text per signal: (when alerting, otherwise).  S1 has a flag only.
STATUS_TEXT = {
    "S2": ("Critical", "Stable"),
    "S3": ("High Demand", "Normal"),
    "S4": ("Annoying", "Chill"),
    "S5": ("TOXIC ATTACK", "Safe"),
    "S6": ("VIRAL MOMENT", "Normal"),
}

# S6 is the one signal whose alert is good news (a highlight, not a problem).
GOOD_SIGNALS = ("S6",)

_SIGNAL_COLUMN = {
    "S1": "s1_chat_load", "S2": "s2_tech_health", "S3": "s3_demand_pressure",
    "S4": "s4_backseat_pressure", "S5": "s5_toxic_pressure", "S6": "s6_engagement_heat",
}


def status_of(signal: str, alert: Column) -> Column:
    """Status text of one signal given its alert flag; NULL for S1."""
    if signal not in STATUS_TEXT:
        return F.lit(None).cast("string")
    hot, calm = STATUS_TEXT[signal]
    return F.when(alert, F.lit(hot)).otherwise(F.lit(calm))


def threshold_alerts(signals: DataFrame, thresholds: Mapping[str, float] | None = None,
                     keys: tuple[str, ...] = ("topic", "window_start")) -> DataFrame:
    """One row per window and signal: value, threshold, alert flag and status.

    The comparisons run in wide form as plain column expressions, then one
    `inline` turns the six results into rows; no join and no shuffle.
    Thresholds are parameters (a strict `>` comparison).
    """
    th = {**DEFAULT_THRESHOLDS, **(thresholds or {})}
    rows = []
    for s in SIGNAL_NAMES:
        value = F.col(_SIGNAL_COLUMN[s])
        alert = value > F.lit(float(th[s]))
        rows.append(F.struct(
            F.lit(s).alias("signal"), value.alias("value"),
            F.lit(float(th[s])).alias("threshold"), alert.alias("alert"),
            status_of(s, alert).alias("status"),
            (alert & F.lit(s in GOOD_SIGNALS)).alias("good_event")))
    return signals.select(*keys, F.inline(F.array(*rows)))


def topic_threshold_alerts(signals: DataFrame, topic_thresholds: DataFrame,
                           defaults: Mapping[str, float] | None = None,
                           max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Like `threshold_alerts`, with per-topic thresholds from a table
    `(topic, signal, threshold)`; topics or signals missing from it use the
    defaults.

    The threshold table has at most six rows per topic.  It is broadcast
    when its row count is within `max_broadcast_rows`; beyond that the join
    is left to the planner (sort-merge on topic and signal).
    """
    base = threshold_alerts(signals, defaults)
    table = topic_thresholds.select("topic", "signal",
                                    F.col("threshold").cast("double").alias("_th"))
    small = table.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
    joined = base.join(F.broadcast(table) if small else table, ["topic", "signal"], "left")
    threshold = F.coalesce(F.col("_th"), F.col("threshold"))
    alert = F.col("value") > threshold
    status = F.lit(None).cast("string")
    for name in reversed(SIGNAL_NAMES):
        status = F.when(F.col("signal") == name, status_of(name, alert)).otherwise(status)
    return joined.select(
        *[c for c in base.columns if c not in ("threshold", "alert", "status", "good_event")],
        threshold.alias("threshold"), alert.alias("alert"), status.alias("status"),
        (alert & F.col("signal").isin(*GOOD_SIGNALS)).alias("good_event"))


def topic_alert_summary(alerts: DataFrame, keys: tuple[str, ...] = ("topic",)) -> DataFrame:
    """Per key (topic, or topic and video), UTC day and signal: windows,
    alerting windows and the largest value."""
    return alerts.groupBy(*keys, utc_day("window_start").alias("day"), "signal").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if("alert").alias("alerts"),
        F.max("value").alias("max_value"))


#: Largest threshold that a dashboard user can set; the smallest is 0.
THRESHOLD_LIMITS = {"S1": 100, "S2": 1, "S3": 50, "S4": 1, "S5": 50, "S6": 50}


def threshold_curve(signals: DataFrame) -> DataFrame:
    """Alerting windows of each topic at every threshold worth setting.

    Thresholds are the values that a signal takes in the topic's windows,
    within the limits, and its default. Windows are first counted by value;
    running over the values from the top then gives the windows above each, so
    windows never meet thresholds in a join.
    """
    exact = "decimal(18,4)"
    values = F.array(*(F.struct(F.lit(name).alias("signal"), F.col(_SIGNAL_COLUMN[name]).cast(exact).alias("value"))
                       for name in SIGNAL_NAMES))
    counts = signals.select("topic", F.inline(values)).groupBy("topic", "signal", "value").agg(
        F.count(F.lit(1)).alias("windows"))
    defaults = F.array(*(F.struct(F.lit(name).alias("signal"), F.lit(DEFAULT_THRESHOLDS[name]).cast(exact).alias("value"))
                         for name in SIGNAL_NAMES))
    preset = signals.select("topic").distinct().select("topic", F.inline(defaults), F.lit(0).cast("bigint").alias("windows"))
    points = counts.withColumn("is_default", F.lit(False)).union(preset.withColumn("is_default", F.lit(True))).groupBy(
        "topic", "signal", "value").agg(F.sum("windows").alias("here"), F.max("is_default").alias("is_default"))
    curve = Window.partitionBy("topic", "signal").orderBy(F.desc("value"))
    running = points.withColumns({
        "alerts": F.sum("here").over(curve) - F.col("here"),
        "windows": F.sum("here").over(Window.partitionBy("topic", "signal"))})
    limit = F.lit(None)
    for name, most in THRESHOLD_LIMITS.items():
        limit = F.when(F.col("signal") == name, F.lit(most)).otherwise(limit)
    return running.where(F.col("is_default") | F.col("value").between(F.lit(0), limit)).select(
        "topic", "signal", F.col("value").cast("decimal(9,4)").alias("threshold"), "windows", "alerts", "is_default")


EPISODE_KINDS = {"S5": "toxic_wave", "S6": "highlight"}


def alert_episodes(signals: DataFrame, thresholds: Mapping[str, float] | None = None,
                   seconds: int = 60, kinds: Mapping[str, str] = EPISODE_KINDS) -> DataFrame:
    """Merge alerting windows exactly `seconds` apart into episodes.

    Gaps-and-islands: within a topic and signal, alerting windows of one run
    share `start_index - row_number`.  The window sort is per topic and holds
    only alerting windows, which grow with time, not with message volume.
    """
    th = {**DEFAULT_THRESHOLDS, **(thresholds or {})}
    rows = F.inline(F.array(*(
        F.struct(F.lit(s).alias("signal"), F.lit(kind).alias("kind"),
                 F.col(_SIGNAL_COLUMN[s]).cast("double").alias("value"),
                 F.lit(float(th[s])).alias("_limit")) for s, kind in kinds.items())))
    hot = signals.select("topic", "window_start", "window_end", rows).where("value > _limit")
    order = Window.partitionBy("topic", "signal").orderBy("window_start")
    step = F.floor(F.unix_seconds("window_start") / seconds)
    islands = hot.withColumn("_run", step - F.row_number().over(order))
    return islands.groupBy("topic", "signal", "kind", "_run").agg(
        F.min("window_start").alias("start"),
        F.max("window_end").alias("end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("value").alias("peak"),
        F.min_by("window_start", F.struct(-F.col("value"), F.col("window_start")))
        .alias("peak_start"),
    ).drop("_run")


def recent_signals(signals: DataFrame, n: int = 60) -> DataFrame:
    """The last `n` windows per topic, numbered oldest first.

    The rank filter is planned as a window group limit, so each map task sends
    at most `n` rows per topic to the shuffle.
    """
    newest = Window.partitionBy("topic").orderBy(F.col("window_start").desc())
    kept = signals.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= n)
    total = F.count(F.lit(1)).over(Window.partitionBy("topic"))
    return kept.select(
        "topic", "window_start", (total - F.col("_rn") + 1).cast("int").alias("seq"),
        "total_messages", F.col("s1_chat_load").alias("s1"), F.col("s2_tech_health").alias("s2"),
        F.col("s3_demand_pressure").alias("s3"), F.col("s4_backseat_pressure").alias("s4"),
        F.col("s5_toxic_pressure").alias("s5"), F.col("s6_engagement_heat").alias("s6"))


# --- The same results as DuckDB SQL, for tests ----------------------------

def _signal_rows_sql(windowed_sql: str) -> str:
    """Long form of windowed signals: one row per window and signal."""
    parts = []
    for s in SIGNAL_NAMES:
        th = DEFAULT_THRESHOLDS[s]
        hot, calm = STATUS_TEXT.get(s, (None, None))
        status = (f"CASE WHEN {_SIGNAL_COLUMN[s]} > {th} THEN '{hot}' ELSE '{calm}' END"
                  if hot else "NULL::VARCHAR")
        parts.append(
            f"SELECT topic, window_start, '{s}' AS signal, {_SIGNAL_COLUMN[s]} AS value, "
            f"{th}::DOUBLE AS threshold, {_SIGNAL_COLUMN[s]} > {th} AS alert, {status} AS status, "
            f"{'true' if s in GOOD_SIGNALS else 'false'} AND {_SIGNAL_COLUMN[s]} > {th} "
            f"AS good_event FROM w")
    return f"WITH w AS ({windowed_sql}) " + " UNION ALL ".join(parts)


def _sql_defs():
    from chatpulse.operators.signals import WINDOWED_SIGNALS_SQL

    threshold = _signal_rows_sql(WINDOWED_SIGNALS_SQL)
    per_video_windows = WINDOWED_SIGNALS_SQL.replace("SELECT topic, ", "SELECT topic, video_id, ") \
        .replace("GROUP BY topic, window_start", "GROUP BY topic, video_id, window_start")
    video_rows = _signal_rows_sql(per_video_windows).replace(
        "SELECT topic, window_start,", "SELECT topic, video_id, window_start,")
    video_summary = f"""
WITH a AS ({video_rows})
SELECT topic, video_id, CAST(timezone('UTC', window_start) AS DATE) AS day, signal,
       count(*) AS windows, count(*) FILTER (WHERE alert) AS alerts, max(value) AS max_value
FROM a GROUP BY ALL
"""
    summary = f"""
WITH a AS ({threshold})
SELECT topic, CAST(timezone('UTC', window_start) AS DATE) AS day, signal,
       count(*) AS windows, count(*) FILTER (WHERE alert) AS alerts, max(value) AS max_value
FROM a GROUP BY ALL
"""
    recent = f"""
WITH w AS ({WINDOWED_SIGNALS_SQL}), r AS (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY window_start DESC) AS rn,
         count(*) OVER (PARTITION BY topic) AS n FROM w)
SELECT topic, window_start, CAST(least(n, 60) - rn + 1 AS INTEGER) AS seq, total_messages,
       s1_chat_load AS s1, s2_tech_health AS s2, s3_demand_pressure AS s3,
       s4_backseat_pressure AS s4, s5_toxic_pressure AS s5, s6_engagement_heat AS s6
FROM r WHERE rn <= 60
"""
    episodes = f"""
WITH w AS ({WINDOWED_SIGNALS_SQL}), hot AS (
  SELECT topic, 'S5' AS signal, 'toxic_wave' AS kind, window_start, window_end,
         s5_toxic_pressure AS value FROM w WHERE s5_toxic_pressure > 5
  UNION ALL
  SELECT topic, 'S6', 'highlight', window_start, window_end, s6_engagement_heat
  FROM w WHERE s6_engagement_heat > 15
), runs AS (
  SELECT *, epoch(window_start)::BIGINT // 60
            - row_number() OVER (PARTITION BY topic, signal ORDER BY window_start) AS run
  FROM hot)
SELECT topic, signal, kind, min(window_start) AS start, max(window_end) AS "end",
       count(*) AS windows, max(value) AS peak, arg_min(window_start, (-value, window_start))
       AS peak_start
FROM runs GROUP BY topic, signal, kind, run
"""
    return threshold, summary, recent, episodes, video_summary


(THRESHOLD_ALERTS_SQL, TOPIC_ALERT_SUMMARY_SQL, RECENT_SIGNALS_SQL, ALERT_EPISODES_SQL,
 VIDEO_ALERT_SUMMARY_SQL) = _sql_defs()

def _threshold_curve_sql() -> str:
    from chatpulse.operators.signals import WINDOWED_SIGNALS_SQL

    values = " UNION ALL ".join(
        f"SELECT topic, '{name}' AS signal, CAST({column} AS DECIMAL(18,4)) AS v, {THRESHOLD_LIMITS[name]} AS most, "
        f"CAST({DEFAULT_THRESHOLDS[name]} AS DECIMAL(18,4)) AS d FROM w" for name, column in _SIGNAL_COLUMN.items())
    return f"""
WITH w AS ({WINDOWED_SIGNALS_SQL}), s AS ({values}),
t AS (SELECT DISTINCT topic, signal, v AS threshold, d FROM s WHERE v BETWEEN 0 AND most
      UNION SELECT DISTINCT topic, signal, d, d FROM s)
SELECT t.topic, t.signal, CAST(t.threshold AS DECIMAL(9,4)), count(*), count(*) FILTER (s.v > t.threshold), t.threshold = t.d
FROM t JOIN s ON s.topic = t.topic AND s.signal = t.signal GROUP BY t.topic, t.signal, t.threshold, t.d
"""


THRESHOLD_CURVE_SQL = _threshold_curve_sql()

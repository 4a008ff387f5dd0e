"""Jobs specified by laws (bounds, tolerances, orderings) rather than exact rows."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from chatpulse.operators import signals
from chatpulse.plans import model_jobs, signal_jobs
from chatpulse.sources.tables import read_table
from chatpulse.sources.videos import active_chats, resolve_video_ids
from tests.conftest import data_dir


def test_signal_quantiles_rank_tolerance(spark):
    base = data_dir("sf0.01")
    minute = signal_jobs.run_windowed_signals(spark, base).withColumn(
        "day", F.to_date("window_start"))
    loads = {}
    for r in minute.select("topic", "day", "s1_chat_load").collect():
        loads.setdefault((r["topic"], r["day"]), []).append(r["s1_chat_load"])
    for r in signal_jobs.run_signal_quantiles(spark, base).collect():
        values = sorted(loads[(r["topic"], r["day"])])
        assert r["minutes"] == len(values)
        slack = max(1, math.ceil(0.01 * len(values)))
        for q, got in ((0.5, r["p50_load"]), (0.95, r["p95_load"])):
            exact = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - exact) <= slack for k in ranks)


def test_tags_are_single_tokens(spark):
    df = spark.createDataFrame([("vui <LAUGH> <SAD> <INTENSITY> <PROFANITY>",)], "text string")
    from chatpulse.operators import inference

    name = inference.ship_file(spark, model_jobs.default_tokenizer_file())
    row = df.select(inference.tokenize(F.col("text"), name, max_len=32).alias("t")).first()["t"]
    ids = [i for i, m in zip(row["input_ids"], row["attention_mask"]) if m == 1]
    assert len(row["input_ids"]) == 32
    # Each tag is one added token (ids past the base vocabulary), all different;
    # the spaces between them are ordinary tokens.
    tag_ids = [i for i in ids if i >= 50_257]
    assert len(tag_ids) == 4 and len(set(tag_ids)) == 4


def test_windowed_signal_laws(spark):
    out = signals.windowed_signals(read_table(spark, data_dir("odd"), "chat_history"))
    bad = out.where(
        (F.col("s2_tech_health") > 1) | (F.col("s4_backseat_pressure") > 1)
        | (F.greatest(*[F.col(c) for c in signals.COUNT_COLUMNS]) > F.col("total_messages")))
    assert bad.count() == 0


def test_per_topic_thresholds(spark):
    from chatpulse.operators import alerts

    sig = signal_jobs.run_windowed_signals(spark, data_dir("sf0.01"))
    table = spark.createDataFrame([("chat_irl", "S1", 0.5), ("chat_irl", "S5", 100.0)],
                                  "topic string, signal string, threshold double")
    out = alerts.topic_threshold_alerts(sig, table)
    base = alerts.threshold_alerts(sig)
    assert out.count() == base.count()
    irl = out.where("topic = 'chat_irl' AND signal = 'S1'")
    assert irl.where("NOT alert").count() == 0 and irl.where("threshold <> 0.5").count() == 0
    other = out.where("topic <> 'chat_irl'").select(*base.columns)
    assert sorted(other.collect()) == sorted(base.where("topic <> 'chat_irl'").collect())
    s2 = out.where("signal = 'S2' AND alert").select("status").distinct().collect()
    assert [r["status"] for r in s2] == ["Critical"]


def test_signals_ignore_input_partitioning(spark):
    history = read_table(spark, data_dir("odd"), "chat_history")
    for job in (signals.windowed_signals, signals.hourly_signals, signals.signal_trends,
                signals.late_message_audit):
        a = Counter(map(tuple, job(history).collect()))
        b = Counter(map(tuple, job(history.repartition(7, "topic")).collect()))
        assert a == b, job.__name__


def test_trend_totals_are_sums(spark):
    trends = signals.signal_trends(read_table(spark, data_dir("sf0.01"), "chat_history"))
    counts = ["total_messages", *signals.COUNT_COLUMNS]
    per_topic = trends.where("topic IS NOT NULL").groupBy("day").agg(
        *[F.sum(c).alias(c) for c in counts])
    totals = trends.where("topic IS NULL").select("day", *counts)
    assert Counter(map(tuple, per_topic.collect())) == Counter(map(tuple, totals.collect()))


def test_sliding_windows_and_hourly_trends(spark):
    history = read_table(spark, data_dir("sf0.01"), "chat_history")
    tumbling = signals.windowed_signals(history, seconds=300)
    sliding = signals.windowed_signals(history, seconds=300, slide_seconds=60)
    n = history.where("timestamp IS NOT NULL").count()
    assert tumbling.agg(F.sum("total_messages")).first()[0] == n
    assert sliding.agg(F.sum("total_messages")).first()[0] == 5 * n
    hourly = signals.signal_trends(history, grain="hour")
    daily = signals.signal_trends(history)
    total = lambda df: df.where("topic IS NULL").agg(F.sum("total_messages")).first()[0]
    assert total(hourly) == total(daily)
    assert hourly.where("topic IS NULL AND hour IS NULL").count() == 0


def test_results_ignore_session_time_zone(spark):
    history = read_table(spark, data_dir("odd"), "chat_history")

    def snapshot():
        audit = signals.late_message_audit(history).select(
            "topic", F.col("day").cast("string"), "total", "late")
        windows = signals.windowed_signals(history).select(
            "topic", F.unix_micros("window_start"), "total_messages")
        return Counter(map(tuple, audit.collect())), Counter(map(tuple, windows.collect()))

    before = snapshot()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_custom_thresholds_are_strict(spark):
    from chatpulse.operators import alerts

    sig = signal_jobs.run_windowed_signals(spark, data_dir("sf0.01"))
    out = alerts.threshold_alerts(sig, {"S1": 2.0})
    s1 = out.where("signal = 'S1'")
    assert s1.where("alert <> (value > 2.0)").count() == 0
    assert s1.where("value = 2.0 AND alert").count() == 0
    assert s1.where("threshold <> 2.0").count() == 0
    assert out.where("signal = 'S2' AND threshold <> 0.1").count() == 0

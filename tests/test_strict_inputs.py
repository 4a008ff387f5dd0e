"""Inputs that look valid at a glance: JSON values, times, CSV order, missing messages."""

from __future__ import annotations

import pytest

from chatpulse.functions.columns import is_json_object
from chatpulse.operators.alerts import alert_episodes
from chatpulse.operators.corpus import take_rows
from chatpulse.operators.evaluation import prediction_pairs
from chatpulse.sources.corpus import read_labeled_corpus


@pytest.mark.parametrize(("text", "valid"), [
    ('{"a": 1}', True), (' {"a": {"b": [1]}} \n', True), ("{}", True), ('{"a": 1, "a": 2}', True),
    ('{"a": 1}{"b": 2}', False), ('{"a": 1},{"b": 2}', False), ('{"a": 1} x }', False), ("{'a': 1}", False),
    ('{"a": "tab\there"}', False), ('{"a":1}],[{"b":1}', False), ('{"a":1}},{"b":1}', False),
    ("[1]", False), ("1", False), ("null", False), ("", False), (None, False), ('{"a": ', False)])
def test_exactly_one_json_object(spark, text, valid):
    row = spark.createDataFrame([(text,)], "value string").select(is_json_object("value").alias("ok")).first()
    assert row["ok"] is valid


def test_csv_rows_keep_numeric_order(spark, tmp_path):
    lines = ["row_no,message,emotion,toxicity,interaction_type", *(f"{i},m{i},joy,clean,other" for i in range(1, 13))]
    (tmp_path / "corpus.csv").write_text("\n".join(lines))
    corpus = read_labeled_corpus(spark, str(tmp_path / "corpus.csv"), fmt="csv")
    assert sorted(r["row_no"] for r in take_rows(corpus, 4).collect()) == [1, 2, 3, 4]


def scans(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")


def test_outputs_and_history_are_scanned_once(spark, tmp_path):
    spark.createDataFrame([(1, "m", "a", [1.0, 2.0])], "output_id long, model string, true_label string, logits array<double>"
                          ).write.parquet(str(tmp_path / "outputs"))
    labels = spark.createDataFrame([("m", 0, "a"), ("m", 1, "b")], "model string, class_index int, label string")
    assert scans(prediction_pairs(spark.read.parquet(str(tmp_path / "outputs")), labels)) == 1
    spark.sql("select 't' topic, timestamp'2026-03-01' window_start, timestamp'2026-03-01 00:01:00' window_end, "
              "9.0D s5_toxic_pressure, 99.0D s6_engagement_heat").write.parquet(str(tmp_path / "signals"))
    episodes = alert_episodes(spark.read.parquet(str(tmp_path / "signals")))
    assert scans(episodes) == 1 and episodes.count() == 2

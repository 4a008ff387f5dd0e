"""Physical-plan checks: shuffles, pushdown and Python-free hot paths."""

from __future__ import annotations

from chatpulse.operators import corpus
from chatpulse.plans import corpus_jobs, signal_jobs
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_windowed_signals_one_shuffle_and_pruned_scan(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(signal_jobs.run_windowed_signals(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1
    assert "PushedFilters: [IsNotNull(timestamp)]" in plan
    assert "message" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_cleaning_runs_without_python(spark):
    plan = _plan(corpus_jobs.run_clean_messages(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_prepared_corpus_matches_sql_before_split(spark):
    base = data_dir("odd")
    got = corpus_jobs.prepared_corpus(spark, base).drop("split")
    assert_same(got, duck(base), corpus.PREPARED_CORPUS_ROWS_SQL)

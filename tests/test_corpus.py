"""Corpus preparation and augmentation: laws and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chatpulse.functions.text import TAGS
from chatpulse.operators import augment, corpus
from chatpulse.plans import corpus_jobs
from chatpulse.sources.corpus import CorpusError, read_labeled_corpus
from tests.conftest import data_dir


def test_split_is_reproducible_and_near_share(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "row_no")
    a = corpus.split_train_test(ids)
    b = corpus.split_train_test(ids.repartition(7))
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.select(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert abs(share - 0.2) <= 0.01


def test_encode_labels_vocabulary(spark):
    df = spark.createDataFrame(
        [(1, "b", "train"), (2, "A", "test"), (3, "a", "train"), (4, None, "test"),
         (5, "b", "test")], "row_no bigint, label string, split string")
    rows = {r["row_no"]: r for r in corpus.encode_labels(df).collect()}
    assert [rows[i]["label_id"] for i in (2, 3, 1, 5)] == [0, 1, 2, 2]
    assert rows[4]["label_id"] is None
    assert {r["vocab_size"] for r in rows.values()} == {3}


def test_prepare_training_corpus_ignores_partitioning(spark):
    rows = corpus_jobs.labeled(spark, data_dir("odd"))
    a = corpus.prepare_training_corpus(rows)
    b = corpus.prepare_training_corpus(rows.repartition(5))
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == a.select("row_no").distinct().count()


def test_label_distribution_total(spark):
    base = data_dir("odd")
    dist = corpus_jobs.run_label_distribution(spark, base)
    total = corpus_jobs.labeled(spark, base).count()
    assert {r["total_rows"] for r in dist.collect()} == {total}


def test_corpus_reader_fails_loudly(spark, tmp_path):
    with pytest.raises(CorpusError):
        read_labeled_corpus(spark, str(tmp_path / "missing.parquet"))
    bad = tmp_path / "bad.csv"
    bad.write_text("row_no,message,emotion\n1,hi,joy\n", encoding="utf-8")
    with pytest.raises(CorpusError):
        read_labeled_corpus(spark, str(bad), fmt="csv")
    good = tmp_path / "good.csv"
    good.write_text('row_no,message,emotion,toxicity,interaction_type\n'
                    '1,"multi\nline",NA,clean,other\n', encoding="utf-8")
    row = read_labeled_corpus(spark, str(good), fmt="csv").first()
    assert row["message"] == "multi\nline" and row["emotion"] == "NA"


def _tokens(t):
    return t.split(" ") if t else []


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1"])
def test_delete_words_laws(spark, folder):
    cleaned = corpus_jobs.run_clean_messages(spark, data_dir(folder)).select("row_no", "text")
    out = cleaned.select("row_no", "text", augment.delete_words(
        F.col("text"), F.col("row_no")).alias("aug")).collect()
    deleted = eligible = 0
    for r in out:
        src, dst = _tokens(r["text"]), _tokens(r["aug"])
        it = iter(src)
        assert all(tok in it for tok in dst)  # a subsequence
        assert [t for t in src if t in TAGS] == [t for t in dst if t in TAGS]
        eligible += sum(t not in TAGS for t in src)
        deleted += len(src) - len(dst)
        if r["text"] == "":
            assert r["aug"] == ""
    assert abs(deleted / eligible - 0.2) <= 0.01


def test_keyboard_typos_laws(spark):
    cleaned = corpus_jobs.run_clean_messages(spark, data_dir("sf0.1")).select("row_no", "text")
    out = cleaned.select(
        "row_no", "text",
        augment.keyboard_typos(F.col("text"), F.col("row_no")).alias("aug"),
        augment.typo_choices(F.col("text"), F.col("row_no")).alias("chosen")).collect()
    near = augment.qwerty_neighbours()
    changed_tokens = eligible_tokens = changed_chars = replaceable = 0
    for r in out:
        src, dst = _tokens(r["text"]), _tokens(r["aug"])
        assert len(src) == len(dst)
        for a, b, chosen in zip(src, dst, r["chosen"] if src else []):
            assert len(a) == len(b)
            assert all(x == y or (x in near and y in near[x]) for x, y in zip(a, b))
            if a in TAGS:
                assert a == b and not chosen
                continue
            eligible_tokens += 1
            changed_tokens += a != b
            if chosen:
                replaceable += sum(ch in near for ch in a)
                changed_chars += sum(x != y for x, y in zip(a, b))
            else:
                assert a == b
    assert changed_tokens / eligible_tokens <= 0.21
    assert abs(changed_chars / replaceable - 0.1) <= 0.03

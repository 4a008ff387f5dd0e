"""Lexicon usage, link following, CSV corpora, live snapshots and labels from outputs on odd rows.

All messages, links and corpus rows written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException

from chatpulse.functions.lexicons import Lexicons
from chatpulse.operators import evaluation, training
from chatpulse.operators.cleaning import DEFAULT_STAGES, clean_messages
from chatpulse.operators.lexicon_usage import lexicon_usage
from chatpulse.operators.signals import windowed_signals
from chatpulse.sources.corpus import CHAT_CORPUS_COLUMNS, CorpusError, read_labeled_corpus
from chatpulse.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


def replay_lexicons(texts: list[tuple], entries: list) -> dict[int, int]:
    """Messages changed by each entry, replacing word by word and term by term."""
    acting = defaultdict(dict)
    for e in sorted(entries, key=lambda e: (e["priority"], e["term"], e["replacement"])):
        acting[e["lexicon"]][e["term"]] = e
    messages = defaultdict(set)
    for row, (message_id, text) in enumerate(texts):
        used = set()
        for lexicon, key in (("gamer", str.lower), ("teencode", str)):
            words = []
            for word in text.split():
                entry = acting[lexicon].get(key(word))
                used |= {entry["entry_id"]} if entry else set()
                words.append(entry["replacement"] if entry else word)
            text = " ".join(words)
        for term, entry in acting["slang"].items():
            text, hits = re.subn(rf"\b{re.escape(term)}{re.escape(term[-1])}*\b", entry["replacement"], text, flags=re.I)
            used |= {entry["entry_id"]} if hits else set()
        for entry_id in used:
            messages[entry_id].add(message_id or row)
    return {e["entry_id"]: len(messages[e["entry_id"]]) for e in entries}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lexicon_usage_equals_a_replay(spark, folder):
    base = data_dir(folder)
    entries, history = read_table(spark, base, "lexicon_entries"), read_table(spark, base, "chat_history")
    before = DEFAULT_STAGES[:DEFAULT_STAGES.index("map_gamer_terms")]
    texts = clean_messages(history.select("id", "message"), Lexicons(), stages=before).select("id", "text").collect()
    want = replay_lexicons([tuple(r) for r in texts], entries.collect())
    assert {r["entry_id"]: r["messages"] for r in lexicon_usage(history, entries).collect()} == want
    assert 0 in want.values() and max(want.values()) > 0


def test_terms_see_what_earlier_ones_left(spark):
    entries = spark.createDataFrame([
        (1, "slang", 0, "abc", "<INTENSITY>"), (2, "slang", 1, "intensity", "<PROFANITY>"), (3, "teencode", 2, "x", "abc"),
        (4, "gamer", 3, "x", "y"), (5, "teencode", 4, "y", "no"), (6, "teencode", 5, "y", "abcc"), (7, "other", 6, "y", "z")],
        "entry_id long, lexicon string, priority int, term string, replacement string")
    history = spark.createDataFrame([("a", "X"), ("a", "X"), (None, "x"), (None, "x"), ("b", None), ("c", "q")], "id string, message string")
    assert {r["entry_id"]: r["messages"] for r in lexicon_usage(history, entries).collect()} == {
        1: 3, 2: 3, 3: 0, 4: 3, 5: 0, 6: 3, 7: 0}


def test_csv_corpus_keeps_every_value(spark, tmp_path):
    rows = [("a,b", "NA", None, ""), ('say "hi"', "\\n \\", " padded ", "tab\t"), ("two\nlines\r\nthree", None, None, None),
            ("", "", "", ""), (None, None, None, None), ('"', '""', "\\\"", "','"), ("đồ, ăn 😀", "x", "#no comment", "y")]

    def quoted(value):
        return "" if value is None else '"' + value.replace('"', '""') + '"'

    for part, chosen in enumerate((rows[:4], rows[4:])):
        with open(tmp_path / f"part-{part}.csv", "w", newline="") as file:
            file.write("toxicity,extra,message,interaction_type,emotion\n")
            file.writelines(",".join(map(quoted, (r[2], "more", r[0], r[3], r[1]))) + "\n" for r in chosen)
    found = read_labeled_corpus(spark, str(tmp_path), fmt="csv").orderBy("row_no").collect()
    assert [tuple(r) for r in found] == [(n, *row) for n, row in enumerate(rows, 1)]
    (tmp_path / "short.txt").write_text("message,emotion,toxicity\na,b,c\n")
    for path in ("short.txt", "missing.csv"):
        with pytest.raises(CorpusError):
            read_labeled_corpus(spark, str(tmp_path / path), fmt="csv")
    assert found[0].__fields__ == ["row_no", *CHAT_CORPUS_COLUMNS]


def test_labels_from_outputs(spark):
    labels = spark.createDataFrame([(m, i, f" {m[:3]}{i} ".upper()) for m in evaluation.LABEL_MODELS.values() for i in (0, 1)],
                                   "model string, class_index int, label string")
    outputs = spark.createDataFrame([
        (1, "toxicity_v1", 7, [1.0, 2.0]), (2, "toxicity_v1", 7, None), (3, "emotion_v1", 7, [3.0, 2.0]),
        (4, "emotion_v1", 8, [1.0]), (5, "emotion_v1", 8, [1.0, 5.0]), (6, "other", 9, [1.0])],
        "output_id long, model string, row_no long, logits array<double>")
    messages = spark.createDataFrame([(7, " Hi "), (7, " Hi "), (8, None)], "row_no long, message string")
    found = evaluation.label_from_outputs(outputs, labels, messages)
    assert sorted(map(tuple, found.collect())) == [
        (7, " Hi ", "unknown", "emo0", None, True), (8, None, None, "emo1", None, False), (9, None, None, None, None, False)]
    with pytest.raises(PySparkException, match="toxicity_v1 gave no label in output 2"):
        evaluation.label_from_outputs(outputs, labels, messages, on_error="fail").collect()
    evaluation.label_from_outputs(outputs.where("output_id <> 2"), labels, messages, on_error="fail").collect()


def test_reports_keep_repeated_rows(spark):
    one = spark.createDataFrame([("a", 1)], "name string, score int")
    assert training.combine_reports(one, one.select("score", "name"), one).collect() == one.collect() * 3

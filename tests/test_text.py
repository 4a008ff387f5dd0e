"""Cleaning stages: worked examples, and laws checked on generated text."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatpulse.functions import text
from chatpulse.functions.lexicons import Lexicons
from chatpulse.operators.cleaning import apply_rules_guarded, clean_messages

# A small lexicon written for these tests.
LEXICONS = Lexicons(
    gamer={"bug": "lỗi game", "pro": "người chơi giỏi", "good job": "làm tốt",
           "job": "quảng cáo", "smurf": "acc phụ"},
    teencode={"lun": "luôn", "b": "bạn", "game": "trò chơi", "acc": "tài khoản"},
    slang=(("vcl", "<INTENSITY>"), ("pro", "<INTENSITY>"), ("godlike", "<INTENSITY>"),
           ("đồ ngốc", "<PROFANITY>")),
)

CLEAN_CASES = [
    (None, ""),
    ("", ""),
    ("Buồn quá huhuu T_T", "buồn quá <SAD> <SAD>"),
    ("Hayyyyyyy quáaaaaaa", "hayy quáaa"),
    ("alo alo alo", "alo"),
    ("hahaha", "<LAUGH> ha"),
    ("total", "<SAD> al"),
    ("a@b.com", "a.com"),
    ("😠😠😠 #1", "😠😠😠 #1"),
    ("đẹp vcl lun :))) http://x.vn", "đẹp <INTENSITY> luôn <LAUGH>"),
    ("b, b", "b, bạn"),
    ("bug", "lỗi trò chơi"),
    ("pro", "người chơi giỏi"),
    ("pro!", "<INTENSITY>!"),
    ("good job", "good quảng cáo"),
    ("smurf", "tài khoản phụ"),
    ("\tgodlikeeee   GODLIKE!\n", "<INTENSITY> <INTENSITY>!"),
]


def _clean(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, message string")
    return [r["text"] for r in clean_messages(df, LEXICONS).orderBy("i").collect()]


def test_clean_messages_worked_examples(spark):
    got = _clean(spark, [v for v, _ in CLEAN_CASES])
    assert got == [want for _, want in CLEAN_CASES]


def test_clean_messages_laws(spark):
    values = [v for v, _ in CLEAN_CASES] + ["  x  y ", "<  LAUGH >", "kkk kkk"]
    once = _clean(spark, values)
    for t in once:
        assert t is not None and t == t.strip() and "  " not in t
    assert _clean(spark, once) == _clean(spark, _clean(spark, once))


STAGE_CASES = [
    (text.fold_case, "ĐẸP Quá", "đẹp quá"),
    (text.strip_urls, "xhttp://a b www.c.vn HTTP://d http", "x b  HTTP://d http"),
    (text.strip_mentions, "hi @Hà_vn! a@b.com @ x", "hi ! a.com @ x"),
    (text.tag_emoticons, "hahaha", " <LAUGH> ha"),
    (text.tag_emoticons, "total", " <SAD> al"),
    (text.tag_emoticons, "=)) :(( xDD ^_^ :'( hixx", None),
    (text.collapse_letters, "hayyyyyyy quáaaaaaa AAAA 1111 ééé", "hayy quáaa AAAA 1111 éé"),
    (text.collapse_emoji, "😠😠😠 ❤️❤️ 😀😁", "😠 ❤️❤️ 😀😁"),
    (text.strip_noise, "a.b,c!😀#", "a b c!😀 "),
    (text.squeeze_spaces, " a \t\n b  c ", "a b c"),
    (text.collapse_words, "alo alo alo <SAD> <SAD> a  a", "alo <SAD> <SAD> a  a"),
    (text.tidy_tags, "< LAUGH > <a b>", "<LAUGH> <a b>"),
]


@pytest.mark.parametrize("stage, value, want", STAGE_CASES)
def test_stage_examples(spark, stage, value, want):
    df = spark.createDataFrame([(value,), (None,)], "m string")
    got = [r[0] for r in df.select(stage(F.col("m"))).collect()]
    assert got[1] is None or stage is text.fold_case
    if want is not None:
        assert got[0] == want
    else:
        assert "<LAUGH>" in got[0] and "<SAD>" in got[0]


def test_lexicon_stages(spark):
    df = spark.createDataFrame([("Bug PRO  lun b, b",)], "m string")
    row = df.select(text.map_gamer_terms(F.col("m"), LEXICONS.gamer).alias("g"),
                    text.map_teencode(F.col("m"), LEXICONS.teencode).alias("t"),
                    text.tag_slang(F.col("m"), LEXICONS.slang).alias("s")).first()
    assert row["g"] == "lỗi game người chơi giỏi lun b, b"
    assert row["t"] == "Bug PRO luôn b, bạn"
    assert row["s"] == "Bug <INTENSITY>  lun b, b"


# Generated text over the characters the emoticon and slang rules care about.
ALPHABET = list("xdhaiktou_;:=-()[]^<>' ") + ["vcl", "pro", "đồ", "ngốc", "godlike", "ĐỒ"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.sampled_from(ALPHABET), max_size=14).map("".join), min_size=1,
                max_size=25))
def test_merged_passes_equal_rule_by_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, m string")
    emo = apply_rules_guarded(df, "m", text.emoticon_passes())
    emo_ref = df.select("i", text.tag_emoticons(F.col("m")).alias("m"))
    assert sorted(emo.collect()) == sorted(emo_ref.collect())
    sl = apply_rules_guarded(df, "m", text.slang_passes(LEXICONS.slang))
    sl_ref = df.select("i", text.tag_slang(F.col("m"), LEXICONS.slang).alias("m"))
    assert sorted(sl.collect()) == sorted(sl_ref.collect())


def test_column_chain_equals_stage_projections(spark):
    from chatpulse.operators.cleaning import clean_text, with_optional_stages

    values = [v for v, _ in CLEAN_CASES] + ["😀😀😀 a.b, c!! @x"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, message string")
    stages = with_optional_stages(emoji=True, noise=True)
    by_column = df.select("i", clean_text(F.col("message"), LEXICONS, stages).alias("text"))
    by_stage = clean_messages(df, LEXICONS, stages=stages).select("i", "text")
    assert sorted(by_column.collect()) == sorted(by_stage.collect())
    # Mention removed, emoji run collapsed, '.' and ',' blanked, 'b' mapped.
    assert by_stage.orderBy(F.desc("i")).first()["text"] == "😀 a bạn c!!"

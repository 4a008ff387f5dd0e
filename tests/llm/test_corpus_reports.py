"""Phrases, page texts and filter effects against plain versions, on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from chatpulse.llm import collocations, filter_audit, page_text


def phrase_report(rows, least, best):
    """Every phrase counted one by one."""
    uses, totals = Counter(), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                uses.update((lang or "und", *words[i:i + size]) for i in range(len(words) - size + 1))
    found = {}
    for (lang, *words), a in uses.items():
        if len(words) > 1 and a >= least:
            cuts = [(2_000_000 * a // (uses[lang, *words[:k]] + uses[lang, *words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found[lang, *words] = (a, uses[lang, *words[:k]], uses[lang, *words[k:]], totals[lang], score)
    inside = {(key[0], *key[i:j]) for key, row in found.items() for i in range(1, len(key)) for j in range(i + 2, len(key) + 1)
              if j - i < len(key) - 1 and (key[0], *key[i:j]) in found and 100 * row[0] >= 80 * found[(key[0], *key[i:j])][0]}
    out = []
    for lang in totals:
        rows = sorted((-row[4], -row[0], " ".join(key[1:]).encode(), row) for key, row in found.items()
                      if key[0] == lang and key not in inside)
        out += [(lang, rank, phrase.decode(), *row) for rank, (_, _, phrase, row) in enumerate(rows[:best], 1)]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark):
    draw = random.Random(4)
    vocabulary = ["river", "bank", "New", "york", "city", "é", "Éa", "of", "the", "x-1", "日本"]
    rows = [(draw.choice(["en", "fr", None]), "".join(
        word + draw.choice([" ", " ", " ", "\t", ", ", ".\n"]) for word in draw.choices(vocabulary, k=draw.randint(0, 60))))
        for _ in range(150)]
    rows += [("en", "the new york city of light, " * 40), ("en", "spam " * 3000), ("fr", None), (None, " \t ")]
    docs = spark.createDataFrame(rows + rows[:3], "lang string, text string").repartition(4)
    for least, best in ((30, 2000), (5, 40)):
        assert sorted(map(tuple, collocations.mine(docs, best, least).collect())) == phrase_report(rows + rows[:3], least, best)


def test_chunks_own_each_word_once():
    text = " ".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=500))
    chunks = list(collocations.parse(text))
    assert len(chunks) > 3
    assert b" ".join(word for chunk, own in chunks for word in chunk.split()[:own]) == text.encode()
    assert all(len(chunk.split()) == own + 3 for chunk, own in chunks[:-2])


ARTICLE = "<h1>A walk &amp; a talk</h1><p>The first part of the text,\n with a <a href=x>link</a> in it.<p>The sec<b>ond</b> part.<br>More&nbsp;of it."
TEXT = "A walk & a talk The first part of the text, with a link in it. The second part. More of it."


@pytest.mark.parametrize("html, text", [
    (f"<html><head><title>No</title></head><body><nav><a href=y>Menu</a></nav><article>{ARTICLE}</article><footer>Foot</footer>", TEXT),
    (f"<body class='page no-sidebar'><header><h1>Site</h1></header><div id='top-menu'>Menu</div><div>{ARTICLE}</div>"
     "<div class=comments><p>A reader's comment that is much longer than the whole of the text itself, by some way.</div>", TEXT),
    (f"<article><script>if (a < b) '</p>'</script>{ARTICLE}<form>Sign up<input></form><!-- note --><aside>Else</aside></article>", TEXT),
    (f"<main><div class='ad'>Buy</div><section>{ARTICLE}</section></main><div role=alert>Note</div>", TEXT),
    ("Only words &lt;here&gt;", "Only words <here>"), ("<p>one</p>", "one"), ("<nav>menu</nav>", ""), ("", ""), (None, ""),
    ("<div>" * 3000 + "deep", "deep"), ("</div></p><p>a<td>b</td", "a b"),
])
def test_page_text(html, text):
    assert page_text.main_text(html) == text


def test_pages_keep_their_rows(spark):
    rows = [(1, "u", f"<article>{ARTICLE}</article>"), (1, "u", f"<article>{ARTICLE}</article>"), (2, None, None), (3, "v", "x" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert sorted(map(tuple, page_text.extract(pages).collect()), key=str) == sorted(
        [(1, "u", TEXT, len(TEXT))] * 2 + [(2, None, "", 0), (3, "v", "x" * 300_000, 300_000)], key=str)


def filter_report(rows, labels):
    """Every order of the filters applied to every document."""
    fails, seen = {}, {}
    for doc, lang, text in sorted(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[doc] = {name for name, fail in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text), text in seen)) if fail}
        seen[text] = doc
    out = []
    for part in {lang or "" for _, lang, _ in rows}:
        docs = [doc for doc, lang, _ in rows if (lang or "") == part]
        steps, shares = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = set(docs)
            for step, name in enumerate(order, 1):
                gone = {doc for doc in left if name in fails[doc]}
                left -= gone
                shares[name] += len(gone)
                steps.append((part, order, step, len(left), len(gone), sum(name in fails[doc] for doc in docs) - len(gone),
                              sum(fails[doc] == {name} for doc in docs), sum(labels.get(doc, (0, 0))[0] == 1 for doc in gone),
                              sum(labels.get(doc, (0, 0))[1] == 1 for doc in gone)))
        out += [(*row, shares[row[1][row[2] - 1]]) for row in steps]
    return sorted(out)


def test_filter_effects_equal_a_replay(spark):
    draw, rows = random.Random(8), []
    for doc in range(90):
        words = [f"w{draw.randint(0, draw.choice([60, 2000]))}" for _ in range(draw.choice([20, 199, 200, 260]))]
        text = " ".join(words)
        text = text.upper() if draw.random() < 0.2 else text + draw.choice(["", " 5%", "\n|"])
        rows.append((doc * 2, draw.choice(["en", "de", "", None]), text))
    rows += [(1000 + i, draw.choice(["en", "xx"]), rows[i % 7][2]) for i in range(40)] + [(5000, "en", None), (5001, "yy", "")]
    labels = {doc: (draw.choice([0, 1, None]), draw.choice([0, 1, None])) for doc, _, _ in rows[::2]}
    found = filter_audit.audit(
        spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(6),
        spark.createDataFrame([(doc, *marks) for doc, marks in labels.items()], "doc_id long, quality int, toxic int"))
    assert sorted(map(tuple, found.collect())) == filter_report(rows, labels)


def test_reports_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string, mask string, uses int")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert collocations.mine(docs).isEmpty() and filter_audit.audit(docs, labels).isEmpty()
    assert page_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()

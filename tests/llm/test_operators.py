"""Operators against plain versions of the same result, on small tables with odd rows.

All texts, the credentials among them too, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import unicodedata
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from chatpulse.llm import (
    exact_dedup, fingerprints, line_dedup, mixing, packing, quality, secret_scan, simhash, token_counts, token_files)
from chatpulse.llm.linking import connected_components, link_members
from chatpulse.llm.storage import BATCH_LIMIT, small_batches
from chatpulse.llm.token_ids import TextEncoder

BYTE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, source string, component string, n_tokens string"


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(count)]


def rows() -> list[tuple]:
    """Plain texts, copies, near copies, blanks, a null, a very long text and awkward characters."""
    base = words(1, 120)
    near = base.copy()
    near[60] = "changed"
    texts = [" ".join(base), " ".join(near), " ".join(base), "  ".join(base) + "\n", "", None, " \t\n", "Ab aB ab",
             " ".join(words(2, 20_000)), "x" * 5000, "Été<|endoftext|> naïve  space\r\n\ttab", "日本語のテキスト。 한국어"]
    texts += [" ".join(words(seed, 30)) + "\nshared line of words that many documents hold\n" + " ".join(
        words(seed + 100, 5)) for seed in range(3, 20)]
    return [(i * 3, text, ["b", "a", None, "c"][i % 4], "x", None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def texts():
    return {row[0]: row[1] or "" for row in rows()}


def test_components_join_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)}


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, texts):
    prints = {}
    for doc, text in texts.items():
        parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        runs = [" ".join(parts[i:i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        prints[doc] = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))
    group = {doc: doc for doc in texts}
    for _ in texts:
        for a in texts:
            group[a] = min(group[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 3)
    found = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"])
             for r in simhash.near_duplicates(docs).collect()}
    assert found == {doc: (prints[doc], group[doc]) for doc in texts}
    kept = simhash.keep_one_of_each(docs)
    assert {r["doc_id"] for r in kept.collect()} == set(group.values()) and kept.columns == docs.columns


def test_exact_groups(docs, texts):
    groups = defaultdict(list)
    for doc, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), doc))
    want = {doc: (min(members)[1], len(members)) for members in groups.values() for _, doc in members}
    found = exact_dedup.duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in found} == want
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in found)


def test_one_of_each_similar_line_stays(docs, spark):
    out = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert len(out) == len(rows()) and out[15] is None
    holders = [doc for doc, text in out.items() if "shared line" in (text or "")]
    assert holders == [36]
    long = " ".join(words(50, 60))
    pair = spark.createDataFrame([(1, long + " end"), (2, "own words here\n" + long), (3, "\n\n")], "doc_id long, text string")
    reduced = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(pair).collect()}
    assert reduced == {1: long + " end", 2: "own words here", 3: "\n\n"}


def test_lines_link_by_the_shingles_at_every_character(spark):
    codes = [f"please settle the open bill invoice-104{n} before the end of may" for n in (1, 2)]
    long = " ".join(words(60, 26))
    edited = long[:40] + "#" + long[41:]
    lines = [*codes, long, edited, "short", "日本語のテキストを一行に書く" * 3]
    shingles = [{line[i:i + 12] for i in range(max(1, len(line) - 11))} for line in lines]
    want = {i: min(j for j, other in enumerate(shingles) if len(own & other) >= 0.8 * len(own | other))
            for i, own in enumerate(shingles)}
    assert want == {0: 0, 1: 1, 2: 2, 3: 2, 4: 4, 5: 5}
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r["doc_id"]: r["keep_doc"] for r in line_dedup.line_groups(table).collect()} == want


def test_similar_sets_are_found_wherever_they_differ(spark):
    """Sets at and just below the threshold, with the differing members lowest, highest or mixed."""
    pairs, want = [], []
    for size in (1, 4, 5, 10, 35, 200):
        for lacking in (size // 5, size // 5 + 1):
            whole = list(range(-(size // 2), size - size // 2))
            for part in (whole[lacking:], whole[:size - lacking], whole[lacking // 2:size - lacking + lacking // 2]):
                pairs += [(len(pairs), whole, part), (len(pairs) + 1, part, whole)]
                want += [len(part) * 10 >= size * 8] * 2
    table = spark.createDataFrame(pairs, "id int, one array<int>, two array<int>").orderBy("id")
    found = table.select(line_dedup.alike(table["one"], table["two"])).collect()
    assert [row[0] for row in found] == want and {*want} == {True, False}


def test_line_sketches_rule_out_unlike_lines_only(spark):
    """Lines with more and more words replaced: no similar pair is lost, and most others go by their sketches."""
    whole = words(70, 60)
    lines = [" ".join(whole[:60 - n] + words(71, n)) for n in range(0, 60, 2)] + ["short", "shore", "日本語のテキスト" * 9]
    sets = [{line[i:i + 12] for i in range(max(1, len(line) - 11))} for line in lines]
    table = line_dedup._with_sketches(spark.createDataFrame(list(enumerate(lines)), "node long, line string"))
    one = table.selectExpr("node a", "struct(size, bits) one")
    two = table.selectExpr("node b", "struct(size, bits) two")
    pairs = one.crossJoin(two)
    left = pairs.where(line_dedup.may_be_alike(pairs["one"], pairs["two"])).select("a", "b")
    similar = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if len(a & b) >= 0.8 * len(a | b)}
    found = {tuple(row) for row in left.collect()}
    assert similar <= found and len(found) < 2 * len(similar) < len(lines) ** 2
    assert {tuple(row) for row in line_dedup._similar(left, table.select("node", "line")).collect()} == similar


def expected_ids(texts: dict) -> dict:
    library = Tokenizer.from_file(BYTE)
    return {doc: np.array(library.encode(text, add_special_tokens=False).ids + [0], "<u4")
            for doc, text in texts.items()}


def test_packing_is_gapless_and_full(docs, texts):
    ids = expected_ids(texts)
    pieces = sorted(packing.pack(docs, BYTE).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    for piece in pieces:
        part = ids[piece["doc_id"]][piece["start"]:piece["start"] + piece["length"]]
        assert part.tolist() == piece["ids"] and zlib.crc32(part) == piece["ids_crc32"]
    filled = Counter()
    for piece in pieces:
        assert piece["offset"] == filled[piece["sequence_id"]]
        filled[piece["sequence_id"]] += piece["length"]
    assert sum(filled.values()) == sum(map(len, ids.values()))
    assert all(filled[i] == 1024 for i in range(len(filled) - 1))


def test_packing_gets_its_rows_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    before = spark.conf.get(BATCH_LIMIT)
    with small_batches(spark, "1m"):
        rows = spark.range(0, 4000, 1, 1).selectExpr("array_repeat(id, 500) ids").mapInArrow(sizes, "size long").collect()
    assert len(rows) > 10 and max(row["size"] for row in rows) < 2 << 20
    assert spark.conf.get(BATCH_LIMIT) == before


def test_token_files_round_trip(docs, texts):
    ids, start, want = expected_ids(texts), 0, {}
    for doc in sorted(ids):
        want[doc] = (start, len(ids[doc]), zlib.crc32(ids[doc]))
        start += len(ids[doc])
    found = token_files.written_and_read(docs, BYTE).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == want


def test_record_checksums():
    data = np.frombuffer(b"123456789" + bytes(range(256)) * 5 + b"a", np.uint8)
    sums = token_files.crc32c(data, np.array([0, 9, 9, 1289, 1290]))
    assert sums[0] == 0xE3069283 and sums[1] == 0  # the published check value, and no data
    framed = np.frombuffer(token_files.frame(data, np.array([0, 9, 1290])), np.uint8).copy()
    starts, sizes = np.array([0, 25]), np.array([9, 1281])
    assert token_files.unframe(framed, starts, sizes)[0].tobytes() == data.tobytes()
    framed[60] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_files.unframe(framed, starts, sizes)


def test_counts_of_all_prefixes_equal_the_library():
    library = Tokenizer.from_file(WORD)
    samples = ["It's we'll they've YOU'RE 'r x're", "a\tb \x1cq  k", "<|endoftext|> a<|startoftext|>b<|endof",
               "ΣΑΣ 日本語 12345 ½ !!'s ??'re", "", None, " ".join(words(9, 40)),
               unicodedata.normalize("NFD", "é 'ré !!'é l'été Việt Nam người dùng 한국어텍스트 ガギグゲゴパピプ x≠y;≠ İSTANBUL"),
               "e\u0301" * 30, "internationale\u0301\u0302s x\u0302\u0323y abcdefgh\u0302 !!!!!!'\u0301s", "1\u03012\u0338"]
    counts, bounds = token_counts.TextCounter(WORD).prefix_counts(pa.array(samples))
    for i, text in enumerate(samples):
        own = counts[bounds[i]:bounds[i + 1]].tolist()
        assert own == [len(library.encode((text or "")[:n], add_special_tokens=False).ids)
                       for n in range(len(text or "") + 1)]


def test_token_totals(docs, texts):
    library = Tokenizer.from_file(WORD)
    found = token_counts.token_counts(docs, WORD, limit=50, with_prefixes=True).collect()
    for row in found:
        text = texts[row["doc_id"]]
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
        assert row["n_bytes"] == len(text.encode()) and len(row["prefix_tokens"]) == len(text) + 1
        assert row["prefix_tokens"][row["fitting_chars"]] <= 50
    assert len(found) == len(texts)


def test_encoder_equals_the_library(texts):
    library = Tokenizer.from_file(BYTE)
    samples = [*texts.values(), "a \n b", " lead", "trail ", "two  <|endoftext|> x"]
    ids, bounds = TextEncoder(BYTE).encode(pa.array(samples))
    for i, text in enumerate(samples):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids


def test_mixture_comes_near_its_targets(spark):
    rng = random.Random(5)
    table = [(i, " ".join(["w"] * rng.randint(1, 60)), rng.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(3000)]
    docs = spark.createDataFrame(table + [(9000, None, "e")], "doc_id long, text string, source string")
    found = mixing.mixture_sizes(docs)
    source = {i: s for i, _, s in table} | {9000: "e"}
    taken, target, size = Counter(), {}, {}
    for r in found.collect():
        assert r["taken"] <= 2 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]], size[source[r["doc_id"]]] = r["target"], r["source_size"]
    assert all(abs(taken[s] - target[s]) <= 60 and target[s] <= 2 * size[s] for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert sorted(found.collect()) == sorted(mixing.mixture_sizes(docs.repartition(7)).collect())
    assert mixing.mix(docs).count() >= 1


def test_targets_follow_the_weights(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 400), ("b", 600), ("c", 1000), (None, 40)], "source string, size long")
    # 4,560 words by weights 5, 2, 1, 5: a and null stop at twice their size, b and c share the other 2,480 as 2 to 1.
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert found == {"a": 2000, None: 80, "b": pytest.approx(2480 * 2 / 3), "c": pytest.approx(2480 / 3)}


def test_small_sources_with_a_long_document_come_near_their_targets(spark):
    table = [(n, " ".join(["w"] * (2770 if n % 10 == 0 else 100 + 20 * (n % 10))), f"s{n // 10:02}") for n in range(300)]
    docs = spark.createDataFrame(table, "doc_id long, text string, source string")
    taken, target = Counter(), {}
    for r in mixing.mixture_sizes(docs).collect():
        taken[r["doc_id"] // 10] += r["taken"]
        target[r["doc_id"] // 10] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 150 for s in target)


def test_inclusion_grows_with_length(spark):
    sizes = [40, 80, 160, 3000]
    table = [(n, " ".join(["w"] * (sizes[n % 3] if n % 500 else sizes[3])), "abc"[n // 2000]) for n in range(6000)]
    docs = spark.createDataFrame(table, "doc_id long, text string, source string")
    found = [r for r in mixing.mixture_sizes(docs).collect() if r["doc_id"] >= 4000]
    assert 0 < found[0]["target"] < found[0]["source_size"]
    share = {size: np.mean([r["taken"] > 0 for r in found if r["size"] == size]) for size in sizes}
    # In proportion to the length, and certain where that would exceed one.
    assert share[3000] == 1 and share[80] / share[40] == pytest.approx(2, rel=0.35)
    assert share[160] / share[80] == pytest.approx(2, rel=0.35) or share[160] > 0.9


def test_fingerprints_estimate_weighted_jaccard(spark):
    bags = {i: words(7, 300)[:300 - 20 * i] + words(70 + i, 20 * i) for i in range(12)}
    texts = spark.createDataFrame([(i, " ".join(bag)) for i, bag in bags.items()] + [(50, ""), (51, None)], "doc_id long, text string")
    found = dict(map(tuple, fingerprints.fingerprints(texts, ["doc_id"]).collect()))
    errors = []
    for i in bags:
        one, two = Counter(bags[0]), Counter(bags[i])
        same = np.mean(np.array(found[0]) == np.array(found[i]))
        errors.append(same - sum((one & two).values()) / sum((one | two).values()))
    assert set(found) == set(bags) and errors[0] == 0 and abs(np.mean(errors)) < 0.08 and np.abs(errors).max() < 0.3


def test_fingerprints_of_long_texts_with_many_single_words(spark):
    table = []
    for pair in range(8):
        shared = [f"often{pair}x{n}" for n in range(10)] * 1000
        table += [(2 * pair + side, " ".join(shared + [f"once{pair}x{side}x{n}" for n in range(10_000)])) for side in (0, 1)]
    texts = spark.createDataFrame(table, "doc_id long, text string").repartition(8)
    found = dict(map(tuple, fingerprints.fingerprints(texts, ["doc_id"]).collect()))
    same = [np.mean(np.array(found[2 * pair]) == np.array(found[2 * pair + 1])) for pair in range(8)]
    assert abs(np.mean(same) - 1 / 3) < 0.1


def test_versions_of_a_document_have_the_fingerprints_of_their_texts(spark):
    base = words(80, 200) + ["often"] * 9
    texts = {0: (" ".join(base), " ".join(base[:150] + words(81, 50))), 1: ("one word", ""), 2: (" \n", "two two words"), 3: ("", None)}
    table = [(doc, version, text) for doc, both in texts.items() for version, text in enumerate(both)]
    docs = spark.createDataFrame(table, "doc_id long, version int, text string")
    found = {row[0]: row[1:] for row in fingerprints.version_fingerprints(docs, ["doc_id"], 2).collect()}
    alone = {}
    for version in (0, 1):
        rows_of = fingerprints.fingerprints(docs.where(f"version = {version}"), ["doc_id"]).collect()
        alone |= {(row["doc_id"], version): row["samples"] for row in rows_of}
    assert found == {doc: (alone.get((doc, 0)), alone.get((doc, 1))) for doc in (0, 1, 2)}
    assert len(alone) == 4 and found[0][0] != found[0][1]


def test_words_of_the_corpus_are_no_secrets(spark):
    # Made-up sentences and passwords.
    table = [(n, "the mountain view was beautiful but the answer incorrect") for n in range(12)]
    table += [(20, "password is incorrect"), (21, "the mountain pass is beautiful"), (22, "password is vbqhzkwmtr"),
              (23, "vbqhzkwmtr again")]
    found = secret_scan.scan(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["spans"] for r in found if r["spans"]} == {22: "guess:12:22"}


def test_short_passwords_are_judged_by_their_cost(spark):
    # Made-up passwords.
    table = [(1, "password: k#9Tz!4"), (2, "pwd: k#9Tz!"), (3, "pwd: k#9"), (4, "password: monkey")]
    found = secret_scan.scan(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["spans"] for r in found} == {1: "guess:10:17", 2: "guess:5:11", 3: "", 4: "assign:0:16"}


def test_secrets_and_guess_costs(docs, spark):
    table = [(1, 'key: AKIA' + "Q7" * 8), (2, "Password = 'abc12'"), (3, "é api_key=Zk9x0Qw7Lm2p"), (4, "pwd: password2019"), (5, None)]
    found = {r["doc_id"]: r for r in secret_scan.scan(spark.createDataFrame(table, "doc_id long, text string")).collect()}
    assert found[1]["spans"].startswith("access:5:25") and found[2]["n_assign"] == 0
    assert found[3]["spans"] == "assign:2:22,guess:10:22" and found[4]["spans"] == "" == found[5]["spans"]
    cost = {word: 1.0 for word in ("dragon", "monkey")}
    assert secret_scan.guess_cost("dragonmonkey", cost) < secret_scan.guess_cost("dragonmqnkey", cost)
    assert secret_scan.guess_cost("qwertyuiop", cost) < 6 and secret_scan.guess_cost("aaaaaaaaaaaa", cost) < 5


def plain_base_spans(text: str) -> str:
    """The fixed patterns, character by character."""
    spans, value = [], set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_.=-")
    names = ("password", "passwd", "secret", "token", "api_key", "apikey")

    def run(at: int, allowed) -> int:
        while at < len(text) and text[at] in allowed:
            at += 1
        return at

    at = 0
    while at < len(text):
        stop = at + 1
        for name in names:
            if "".join(c.lower() if c.isascii() else c for c in text[at:at + len(name)]) == name:
                mark = at + len(name)
                mark = run(mark + (text[mark:mark + 1] in ("'", '"')), " ")
                if text[mark:mark + 1] in (":", "="):
                    first = run(mark + 1, " ")
                    first += text[first:first + 1] in ("'", '"')
                    last = run(first, value)
                    if last > first:
                        stop = last
                        spans += [(at, 0, last)] if last - first >= 6 else []
        at = stop
    for kind, start, allowed, least in ((1, "AKIA", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 20), (2, "", "0123456789abcdef", 24)):
        at = 0
        while at < len(text):
            last = run(at, allowed) if text.startswith(start, at) else at
            spans += [(at, kind, last)] if last - at >= least else []
            at = max(last, at + 1)
    return ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{stop}" for start, kind, stop in sorted(spans))


def test_base_spans_of_odd_texts(docs, texts, spark):
    # Made-up credentials between words and signs, in random order.
    draw = random.Random(4)
    parts = ["password", "Token", "API_KEY", "apikey", "secret", '"', "'", " ", "  ", ":", "=", "AKIA", "Q7" * 9, "0a1b" * 6,
             "abc12", "Zk9x0Qw7", "é", "\n", "\u017fecret", "x"]
    odd = {1000 + n: "".join(draw.choices(parts, k=draw.randint(1, 25))) for n in range(400)}
    table = docs.select("doc_id", "text").union(spark.createDataFrame(list(odd.items()), "doc_id long, text string"))
    found = secret_scan.scan(table.union(docs.select("doc_id", "text").where("doc_id = 0"))).collect()
    assert len(found) == len(texts) + len(odd) + 1  # a repeated row comes back twice
    for row in found:
        spans = plain_base_spans((texts | odd)[row["doc_id"]])
        assert row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [spans.count(k) for k in ("assign", "access", "hex")]
        assert set(filter(None, spans.split(","))) <= set(row["spans"].split(","))


def test_long_words_and_copied_secrets(spark):
    # Made-up words and passwords.
    long_word, secret = "".join(words(31, 12)), "vbqhzkwmtrxw"
    table = [(n, f"a {long_word} here") for n in range(3)]
    table += [(10, f"password is {long_word}")] + [(20 + n, f"password is {secret}") for n in range(30)]
    found = secret_scan.scan(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert len(long_word) > 40 and {r["doc_id"] for r in found if "guess" in r["spans"]} == set(range(20, 50))


def test_guess_costs_equal_all_segmentations():
    known = {"ab": 0.5, "abab": 0.7, "pam": 1.0}  # no two of these letters are neighbours on a keyboard

    def least(value: str, alphabet: float) -> float:
        """The cheapest way over every first segment."""
        if not value:
            return 0.0
        ways = [alphabet + least(value[1:], alphabet)]
        ways += [math.log10(5) + cost + least(value[len(word):], alphabet) for word, cost in known.items() if value.startswith(word)]
        if again := re.match(r"(.{1,8}?)\1+", value):
            ways.append(math.log10(5) + alphabet * len(again[1]) + math.log10(len(again[0]) // len(again[1])) + least(
                value[again.end():], alphabet))
        return min(ways)

    draw = random.Random(8)
    for _ in range(300):
        value = "".join(draw.choices("abmp", k=draw.randint(1, 11)))
        cost = secret_scan.guess_cost(value, known)
        assert cost == pytest.approx(least(value, math.log10(26)))
        assert (secret_scan.guess_cost(value, known, 4.0) >= 4.0) == (cost >= 4.0)


def test_values_of_a_million_characters_are_judged():
    draw = random.Random(6)
    for value, hard in (("a" * 10**6, False), ("".join(draw.choices("abcdefghijklmnop", k=10**6)), True)):
        assert (secret_scan.guess_cost(value, {"monkey": 1.0}, secret_scan.HARD) >= secret_scan.HARD) == hard


def test_quality_on_held_out_documents(spark):
    rng, table, labels = random.Random(3), [], []
    for i in range(1200):
        kind = rng.choice(["clean", "clean", "toxic", "poor"])
        text = words(i, 40)
        if kind == "toxic":
            text[::9] = rng.choices(["nastyword", "vileword"], k=len(text[::9]))
        if kind == "poor":
            text = [word.upper() + "##" for word in text]
        table.append((i, " ".join(text), kind))
        labels.append((i if i < 800 else None, int(kind != "poor"), int(kind == "toxic")))
    docs = spark.createDataFrame(table, "doc_id long, text string, kind string")
    rated = quality.rate_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    right = [r["selected"] == (table[r["doc_id"]][2] == "clean") for r in rated.collect() if r["doc_id"] >= 800]
    assert np.mean(right) > 0.97


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (simhash.near_duplicates(docs), exact_dedup.duplicate_groups(docs), line_dedup.line_groups(docs),
                   packing.pack(docs, BYTE), token_files.written_and_read(docs, BYTE), mixing.mixture_sizes(docs),
                   mixing.mix(docs), token_counts.token_counts(docs, WORD), secret_scan.scan(docs),
                   quality.rate_documents(docs, labels), fingerprints.fingerprints(docs, ["doc_id"])):
        assert result.isEmpty()


def test_links_of_a_large_group_are_found_from_few_of_its_pairs(spark):
    """600 nodes on a line, each like the next 100 on both sides: the hub at one end is like a sixth of them."""
    values = spark.range(600).selectExpr("id node", "id value")
    seen = []

    def count(pairs):
        seen.append(pairs.distinct().count())
        return pairs

    groups = link_members(values.selectExpr("1L bucket", "node"), values, lambda one, two: (one - two).between(-100, 100), count, 8)
    assert {tuple(row) for row in groups.collect()} == {(node, 0) for node in range(600)}
    assert sum(seen) < 8 * 600


def test_similar_lines_are_found_without_python_workers(spark):
    lines = line_dedup._with_sketches(spark.createDataFrame([(1, "one line"), (2, "two lines")], "node long, line string"))
    found = line_dedup._similar(spark.createDataFrame([(1, 2)], "a long, b long"), lines.select("node", "line"))
    assert not re.search("Arrow|Python|Pandas", found._jdf.queryExecution().executedPlan().toString())

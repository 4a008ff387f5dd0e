"""Secrets in texts: fixed patterns, and values that are too hard to guess to be words.

Keys of known shape are found by pattern. Where a text names a credential, the
value beside it is also judged by how many guesses it would take: a dynamic
programme finds the cheapest way to build it from words, dates, repeats,
keyboard walks and characters tried by brute force. Words cost as much as their
rank among the words of all documents.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from hashlib import sha256
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.llm.storage import materialize
from chatpulse.llm.token_ids import text_slices

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Other ways to introduce a credential; the value runs to the next space or quote.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|(?:access|private|auth)[_-]?(?:key|token)|credentials?)"""
    r"""["']?(?:\x20*[:=]\x20*|\x20is\x20)["']?([^\s"'<>]+)""", re.A | re.I)
CONTEXT_HINT = re.compile(r"pass|pwd|secret|token|key|credential", re.A | re.I)
#: Guesses, as a power of ten, from which a value counts as a secret.
HARD = 10.0
#: Frequent passwords and words in examples, most frequent first.
COMMON_WORDS = (
    "password", "admin", "test", "example", "qwerty", "welcome", "secret", "login", "user", "root", "letmein",
    "changeme", "default", "dragon", "monkey", "master", "hello", "sunshine", "princess", "football", "shadow",
    "access", "token", "value", "string", "your", "here", "none", "null", "true", "false", "guest", "demo",
    "sample", "dummy", "placeholder", "required", "public", "private", "server", "database", "service", "account")
#: Documents that must hold a word, outside of credential values, before it counts as known.
KNOWN_FROM = 2
#: Words are looked up by their first letters, at most this many.
HEAD = 24
#: Places of a value whose words are looked up together.
PLACES = 1 << 12
#: Steps per doubling of a word's number of documents, within which words share a rank.
RANK_STEPS = 8
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
DATE = re.compile(r"(?:19|20)\d\d([-/._]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12]\d|3[01])|(?:19|20)\d\d")
#: Longest unit of a repeat, in characters.
UNIT = 8


def _neighbours() -> set[tuple[str, str]]:
    """Pairs of keys that lie side by side, in a row or on the slant between rows."""
    place = {key: (row, column) for row, keys in enumerate(KEY_ROWS) for column, key in enumerate(keys)}
    steps = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}
    return {(a, b) for a, (r, c) in place.items() for b, (s, d) in place.items() if (s - r, d - c) in steps}


NEIGHBOURS = _neighbours()


def repeats(value: str) -> tuple[array, array]:
    """For each place, the shortest unit that repeats from there on (0: none) and where its repeats end."""
    units, ends = array("b", bytes(len(value))), array("q", bytes(8 * len(value)))
    for unit in range(UNIT, 0, -1):
        same = 0
        for at in range(len(value) - unit - 1, -1, -1):
            same = same + 1 if value[at] == value[at + unit] else 0
            if same >= unit:
                units[at], ends[at] = unit, at + unit + same // unit * unit
    return units, ends


def guess_cost(value: str, words: dict[str, float], limit: float = float("inf")) -> float:
    """Least number of guesses for a value, as a power of ten.

    `words` has the cost of each known word. Each segment costs its own guesses
    and one factor for the kind of segment tried. Costs from `limit` on may come
    back higher than they are, since nothing is built on a start that costs as much.
    """
    # Letters whose small form is longer than one character stay as they are.
    lower, count = "".join(low if len(low := char.lower()) == 1 else char for char in value), len(value)
    lengths = sorted(set(map(len, words)))
    units, ends = repeats(value)
    alphabet = log10(sum(size for kind, size in (
        (r"[a-z]", 26), (r"[A-Z]", 26), (r"\d", 10), (r"[^a-zA-Z\d]", 33)) if re.search(kind, value)) or 1)
    walk_end = list(range(1, count + 1))  # how far keys go on side by side
    for at in range(count - 2, -1, -1):
        if (lower[at], lower[at + 1]) in NEIGHBOURS:
            walk_end[at] = walk_end[at + 1]
    cost = [0.0] + [float("inf")] * count
    for start in range(count):
        if cost[start] >= limit:
            continue
        here = cost[start] + log10(5)
        cost[start + 1] = min(cost[start + 1], cost[start] + alphabet)
        for length in lengths:
            if (stop := start + length) > count:
                break
            known = words.get(lower[start:stop])
            if known is not None:
                capitals = 0.0 if value[start:stop].islower() else log10(4)
                cost[stop] = min(cost[stop], here + known + capitals)
        if walk_end[start] - start >= 4:
            stop = walk_end[start]
            cost[stop] = min(cost[stop], here + log10(47) + log10(3) * (stop - start) / 2)
        if found := DATE.match(lower, start):
            cost[found.end()] = min(cost[found.end()], here + (log10(365 * 120) if len(found[0]) > 4 else log10(120)))
        if unit := units[start]:
            stop = ends[start]
            cost[stop] = min(cost[stop], here + alphabet * unit + log10((stop - start) // unit))
    return cost[count]


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of what the fixed patterns find, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += ((m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20)
    spans += ((m.start(), 2, m.end()) for m in HEX.finditer(text))
    return sorted(spans)


def guess_spans(text: str, words: dict[str, float]) -> list[tuple[int, int, int]]:
    """Values beside the name of a credential that are hard to guess."""
    if not CONTEXT_HINT.search(text):
        return []
    return [(m.start(1), 3, m.end(1)) for m in CONTEXT.finditer(text) if guess_cost(m[1], words, HARD) >= HARD]


def heads_within(value: str) -> Iterator[set[str]]:
    """Every run of 2 to HEAD letters in a value, in lower case, in sets of bounded size."""
    for run in re.finditer(r"[^\W\d_]{2,}", value.lower()):
        letters = run[0]
        for first in range(0, len(letters) - 1, PLACES):
            yield {letters[at:stop] for at in range(first, min(first + PLACES, len(letters) - 1))
                   for stop in range(at + 2, min(len(letters), at + HEAD) + 1)}


def describe(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def word_costs(docs: DataFrame, known_from: int = KNOWN_FROM) -> DataFrame:
    """(word, cost) of the words that at least `known_from` documents hold.

    The cost is the power of ten of the word's rank by number of documents.
    Credential values are left out, so that a secret does not make itself cheap,
    however many copies of it there are.
    """
    # The names are in lower case, as the text is here; looking at their first letters first saves time.
    prose = F.regexp_replace(F.lower("text"), "(?=[pstac])" + CONTEXT.pattern, " ")
    words = F.array_distinct(F.split(prose, r"[^\p{L}]+"))
    counts = (docs.select(F.explode(words).alias("word")).where("length(word) >= 2")
              .groupBy("word").agg(F.count("*").alias("documents")).where(F.col("documents") >= known_from)
              .withColumn("step", F.floor(F.log2("documents") * RANK_STEPS)))
    counts = materialize(counts, "word-counts")
    # A few hundred steps at any size meet in one task.
    ranks = counts.groupBy("step").agg(F.count("*").alias("words")).select(
        "step", F.log10(F.sum("words").over(Window.orderBy(F.desc("step"))) + 1).alias("cost"))
    return counts.join(F.broadcast(ranks), "step").select("word", "cost")


def hard_values(values: DataFrame, costs: DataFrame, common: dict[str, float]) -> DataFrame:
    """The rows of `values` (number, value) that stay hard to guess with the words of `costs`."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "value"):
            for number, value in zip(*(column.to_pylist() for column in batch.columns)):
                for found in heads_within(value):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number] * len(found), pa.int64()), pa.array(list(found), pa.string())],
                        ["number", "head"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "value"):
            hard = [guess_cost(value, dict(zip(words or (), costs or ())) | common, HARD) >= HARD for value, words, costs in zip(
                *(batch.column(name).to_pylist() for name in ("value", "words", "costs")))]
            yield batch.select(["number", "value"]).filter(pa.array(hard, pa.bool_()))

    # A long word comes along wherever its first letters are; the judge sees whether the rest follows.
    known = (values.select("number", "value").mapInArrow(split, "number bigint, head string")
             .join(costs.withColumn("head", F.left("word", F.lit(HEAD))), "head")
             .groupBy("number").agg(F.collect_set(F.struct("word", "cost")).alias("known")))
    return (values.join(known, "number", "left")
            .select("number", "value", F.col("known.word").alias("words"), F.col("known.cost").alias("costs"))
            .mapInArrow(judge, "number bigint, value string"))


def scan(docs: DataFrame, common_words: tuple[str, ...] = COMMON_WORDS, known_from: int = KNOWN_FROM) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) of every whole text.

    Spans are kind:start:end in code points, the end exclusive, in order of
    their start. `common_words`, most frequent first, are cheap to guess, and so
    are words that at least `known_from` documents hold. A null text has no
    spans; repeated rows come back once each.
    """
    common = {word: log10(rank + 1) for rank, word in enumerate(common_words, 1)}
    span = pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64()), ("value", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts, digests, found = ([], [], []), [], []
            for text in batch.column("text").to_pylist():
                base = base_spans(text or "")
                for kind, column in enumerate(counts):
                    column.append(sum(span[1] == kind for span in base))
                digests.append(sha256(describe(base).encode()).hexdigest())
                # More known words only make a value cheaper, so the others need no second look.
                found.append([(*place, None) for place in base] + [
                    (start, kind, end, text[start:end]) for start, kind, end in guess_spans(text or "", common)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()),
                 pa.array([[dict(zip(("start", "kind", "end", "value"), s)) for s in spans] for spans in found],
                          pa.list_(span))], names)

    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "found"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = materialize(docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
             "found array<struct<start: bigint, kind: bigint, end: bigint, value: string>>")
        .withColumn("row", F.monotonically_increasing_id()), "secret-spans")
    guessed = scanned.select("row", F.explode("found").alias("span")).where("span.value is not null")
    values = materialize(guessed.select("span.value").distinct().withColumn(
        "number", F.monotonically_increasing_id()), "secret-values")
    hard = hard_values(values.select("number", "value"), word_costs(docs, known_from), common).select("value")
    kept = (guessed.withColumn("value", F.col("span.value")).join(hard, "value")
            .groupBy("row").agg(F.collect_list("span").alias("hard")))
    spans = F.array_sort(F.concat(F.filter("found", lambda s: s["value"].isNull()), F.coalesce("hard", F.array())))
    text = F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, KINDS)), s["kind"].cast("int")), s["start"], s["end"]))
    return scanned.join(kept, "row", "left").select(*names[:-1], F.array_join(text, ",").alias("spans"))

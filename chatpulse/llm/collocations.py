"""Phrases whose words stand together more often than apart, by prefix-free parsing.

Texts are parsed into chunks that start at trigger words, chosen by their hash,
and run a few words into the next chunk. Equal passages give equal chunks
wherever they stand, so the corpus becomes a dictionary of distinct chunks with
their frequencies, and phrases are counted inside the dictionary, weighted. A
phrase belongs to the chunk that its first word belongs to, so those in an
overlap count once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.llm.storage import materialize
from chatpulse.llm.token_ids import text_slices

LONGEST = 4
LEAST_USES = 30
#: One word in so many starts a chunk.
TRIGGER = 16
PIECE_ENDS = re.compile(rb"[.,;:!?\n-\r]+")
#: Filters that keep rare phrases from being counted have this many bits an entry, and at most 32 MB.
ENTRY_BITS, MOST_BITS = 16, 1 << 28
STEP = np.uint64(0x9E3779B97F4A7C15)
#: Groups in which a language's best phrases are found before they meet in one task.
HEATS = 64


def parse(text: str) -> Iterator[tuple[bytes, int]]:
    """(chunk, words of its own) of a text, ASCII letters in lower case."""
    for piece in PIECE_ENDS.split(text.encode("utf-8", "replace").lower()):
        words = piece.split()
        start = 0
        for at in range(1, len(words)):
            if crc32(words[at]) % TRIGGER == 0:
                yield b" ".join(words[start:at + LONGEST - 1]), at - start
                start = at
        if words:
            yield b" ".join(words[start:]), len(words) - start


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """(lang, chunk, own, uses): distinct chunks of all texts. A null lang becomes `und`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(iter([batch])):
                langs, chunks, owns = [], [], []
                for lang, text in zip(*(column.to_pylist() for column in part.columns)):
                    for chunk, own in parse(text or ""):
                        langs.append(lang)
                        chunks.append(chunk)
                        owns.append(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(langs, pa.string()), pa.array(chunks, pa.binary()).cast(pa.string()),
                     pa.array(owns, pa.int32())], ["lang", "chunk", "own"])

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(run, "lang string, chunk string, own int").groupBy(
        "lang", "chunk", "own").agg(F.count("*").alias("uses"))


def word_counts(chunks: DataFrame) -> DataFrame:
    """(lang, phrase, uses) of single words."""
    return (chunks.select("lang", "uses", F.explode(F.expr("slice(split(chunk, ' '), 1, own)")).alias("phrase"))
            .groupBy("lang", "phrase").agg(F.sum("uses").alias("uses")))


class Words:
    """The words of a batch of chunks side by side, and which runs of them may be frequent."""

    def __init__(self, batch: pa.RecordBatch, filters: list[np.ndarray]):
        parts = pc.split_pattern(batch.column("chunk"), " ")
        bounds = parts.offsets.to_numpy().astype(np.int64)
        sizes, coded = np.diff(bounds), parts.flatten().dictionary_encode()
        self.words = coded.dictionary
        self.codes = coded.indices.to_numpy()
        self.row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(self.row)) - np.repeat(bounds[:-1] - bounds[0], sizes)
        self.own = place < batch.column("own").to_numpy()[self.row]
        self._behind = sizes[self.row] - place
        langs = batch.column("lang").dictionary_encode()
        of_word = _hashes(self.words)[self.codes]
        of_lang = _hashes(langs.dictionary)[langs.indices.to_numpy()][self.row]
        #: By length less one: whether a run of that many words starts here, and its hash.
        self.may = [_passes(filters[0], of_word)]
        self.hashes = [of_word + of_lang * STEP]
        for size in range(2, LONGEST + 1):
            run = self.may[-1] & _next(self.may[-1]) & (self._behind >= size)
            self.hashes.append(self.hashes[-1] * STEP + _next(of_word, size - 1))
            if size <= len(filters):
                run &= _passes(filters[size - 1], self.hashes[-1])
            self.may.append(run)


def _hashes(texts: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(text, 42) for text in texts.to_pylist()), np.uint64, len(texts))


def _next(values: np.ndarray, steps: int = 1) -> np.ndarray:
    """The value so many places on; zero at the end."""
    return np.concatenate([values[steps:], np.zeros(min(steps, len(values)), values.dtype)])


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(8 * len(bits) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def hash_filter(hashes: DataFrame) -> Broadcast:
    """Bits for a table of `hash`, their number a power of two; at most MOST_BITS / 8 bytes reach the driver."""
    stored = materialize(hashes, "phrase-filter")
    size = min(MOST_BITS, max(1 << 15, 1 << (ENTRY_BITS * stored.count()).bit_length()))
    bit = F.pmod("hash", F.lit(size)) + 1  # Spark numbers bits from 1
    rows = stored.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    bits = np.zeros(size // 8, np.uint8)
    for bucket, part in rows:
        bits[(bucket - 1) * len(part):bucket * len(part)] = np.frombuffer(part, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(bits)


def _frequent_runs(chunks: DataFrame, filters: list[Broadcast], least: int) -> DataFrame:
    """(hash) of runs one word longer than the last filter's that have at least `least` uses."""
    size = len(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "chunk"):
            words = Words(batch, [part.value for part in filters])
            at = np.flatnonzero(words.may[size] & words.own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.hashes[size][at].view(np.int64)), batch.column("uses").take(pa.array(words.row[at]))],
                ["hash", "uses"])

    return chunks.mapInArrow(run, "hash long, uses long").groupBy("hash").agg(
        F.sum("uses").alias("uses")).where(F.col("uses") >= least).select("hash")


def frequent_phrases(chunks: DataFrame, words: DataFrame, least: int = LEAST_USES) -> DataFrame:
    """(lang, phrase, uses) of phrases of 2 to LONGEST words with at least `least` uses.

    A phrase is as rare as its rarest part. Words, pairs and triples are
    therefore counted in turn, the latter two by their hashes, and each leaves a
    filter of bounded size for the next. What the filters let through is then
    counted by its words. Equal hashes and full filters can only let more
    through, never lose a phrase.
    """
    filters = [hash_filter(words.where(F.col("uses") >= least).select(F.xxhash64("phrase").alias("hash")))]
    while len(filters) < LONGEST - 1:
        filters.append(hash_filter(_frequent_runs(chunks, filters, least)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "chunk"):
            found = Words(batch, [part.value for part in filters])
            for size in range(2, LONGEST + 1):
                at = np.flatnonzero(found.may[size - 1] & found.own)
                phrase = pc.binary_join_element_wise(
                    *(found.words.take(pa.array(found.codes[at + n])) for n in range(size)), " ")
                row = pa.array(found.row[at])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(row), phrase, batch.column("uses").take(row)], ["lang", "phrase", "uses"])

    return chunks.mapInArrow(run, "lang string, phrase string, uses long").groupBy("lang", "phrase").agg(
        F.sum("uses").alias("uses")).where(F.col("uses") >= least)


def scored(phrases: DataFrame, words: DataFrame, least: int = LEAST_USES) -> DataFrame:
    """(lang, phrase, a, l, r, score): each phrase by its weakest cut.

    A cut after k words compares the uses `a` of the phrase with those of its
    parts, `l` and `r`. The lowest floor(2000000 a / (l + r)) counts, then the
    smallest k. Parts are at least as frequent as the phrase, so all are known.
    """
    size = F.size(F.split("phrase", " "))
    cuts = phrases.select("lang", "phrase", F.col("uses").alias("a"), size.alias("size"),
                          F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    parts = cuts.select("lang", "phrase", "a", "k", F.inline(F.array(
        F.struct(F.lit(True).alias("first"), F.expr("substring_index(phrase, ' ', k)").alias("part")),
        F.struct(F.lit(False).alias("first"), F.expr("substring_index(phrase, ' ', k - size)").alias("part")))))
    known = phrases.union(words.where(F.col("uses") >= least)).toDF("lang", "part", "uses")
    both = parts.join(known, ["lang", "part"]).groupBy("lang", "phrase", "a", "k").agg(
        F.max(F.when(F.col("first"), F.col("uses"))).alias("l"), F.max(F.when(~F.col("first"), F.col("uses"))).alias("r"))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    return both.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def held_by_longer(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, longer): most uses of a longer phrase that contains the phrase's words in a row."""
    inner = ", ".join(f"""if(size(words) > {size}, transform(
        sequence(1, greatest(size(words) - {size - 1}, 1)), at -> array_join(slice(words, at, {size}), ' ')), array())"""
                       for size in range(2, LONGEST))
    found = F.flatten(F.expr(f"array({inner})"))
    return phrases.withColumn("words", F.split("phrase", " ")).select("lang", "uses", F.explode(found).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("uses").alias("longer"))


def mine(docs: DataFrame, best: int = 2000, least: int = LEAST_USES) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the strongest phrases of each language.

    `docs` has (lang, text). Texts are cut at punctuation and line breaks and
    compared in lower case (ASCII letters). A phrase has 2 to 4 words and at
    least `least` uses `a`; `n` counts the language's words. One that lies
    inside a longer phrase with 80% of its uses or more is left out. Ties go to
    more uses, then to the phrase first in byte order. A null text counts as
    empty; repeated rows count each time; an empty table gives an empty result.
    """
    chunks = materialize(chunk_dictionary(docs), "phrase-chunks")
    words = materialize(word_counts(chunks), "phrase-words")
    phrases = materialize(frequent_phrases(chunks, words, least), "phrases")
    alone = scored(phrases, words, least).join(held_by_longer(phrases), ["lang", "phrase"], "left").where(
        "longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * 80")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    heat = F.pmod(F.xxhash64("phrase"), F.lit(HEATS))
    first = alone.withColumn("heat", heat).withColumn(
        "place", F.row_number().over(Window.partitionBy("lang", "heat").orderBy(*order))).where(F.col("place") <= best)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    totals = words.groupBy("lang").agg(F.sum("uses").alias("n"))
    return ranked.where(F.col("rank") <= best).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""Fuzzy deduplication of lines across a corpus.

Lines are sets of character shingles, one from each position. A MinHash
signature of each distinct line is cut into bands, and lines that agree on a
band are candidates. A short sketch of each rules out most unlike pairs. The rest
link when the exact Jaccard similarity of their shingle sets reaches the
threshold, and of each group of linked lines one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.linking import link_members, shared_buckets
from chatpulse.llm.storage import materialize

SHINGLE = 12
SIMILARITY = 0.8
#: Six bands of two: a pair at similarity 0.8 shares one with probability 0.998.
BANDS, ROWS = 6, 2
WORD = (1 << 32) - 1
#: Bits of a line's sketch. Longer sketches tell more lines of thousands of characters apart.
SKETCH_BITS = 1024
#: Shingles hashed in one row, so that the minima are looked up once for all of them.
RUN = 4
#: Lines of its bucket that a line is compared with before all pairs are.
NEIGHBOURS = 8


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line) in lower case, with two independent 64-bit digests."""
    return (docs.where("doc_id is not null")
            .select("doc_id", F.posexplode(F.split(F.lower("text"), "\n")).alias("line_no", "line"))
            .where(F.trim("line") != "")
            .withColumns({"d1": F.xxhash64("line"), "d2": F.xxhash64(F.lit(1), "line")}))


def _multipliers(count: int) -> list[int]:
    """Odd 31-bit factors, each giving another order of the 32-bit hashes."""
    return [(0x9E3779B97F4A7C15 * (i + 1) >> 16) % (1 << 31) | 1 for i in range(count)]


def _hash_at(units: Column, start: Column) -> Column:
    """Hash of the shingle of a line in UTF-32 that starts at a character."""
    return F.hash(F.substring(units, start * 4 + 1, F.lit(4 * SHINGLE)))


def _last_start(units: Column) -> Column:
    """Where the last shingle of a line in UTF-32 starts. A line shorter than a shingle is one shingle."""
    return F.greatest((F.octet_length(units) / 4).cast("int") - SHINGLE, F.lit(0))


def _shingles(lines: DataFrame, *kept: str) -> DataFrame:
    """The columns `kept` with the hashes of RUN successive shingles of each line.

    A shingle starts at every character. Starts after the last one repeat it.
    """
    runs = (lines.select(*kept, F.encode("line", "UTF-32").alias("units"))
            .withColumn("last", _last_start(F.col("units")))
            .select("*", F.explode(F.sequence(F.lit(0), F.col("last"), F.lit(RUN))).alias("start")))
    return runs.select(*kept, *(
        _hash_at(F.col("units"), F.least(F.col("start") + n, F.col("last"))).cast("long").bitwiseAND(F.lit(WORD)).alias(f"hash{n}")
        for n in range(RUN)))


def signatures(docs: DataFrame) -> DataFrame:
    """Each distinct line by its digests, with its first document and band keys.

    Copies of a line are merged before the shuffle.
    """
    hashes = _shingles(_lines(docs), "doc_id", "d1", "d2")
    lowest = [F.min(F.least(*(F.expr(f"(hash{n} * {factor}L) & {WORD}L") for n in range(RUN)))).alias(f"low{i}")
              for i, factor in enumerate(_multipliers(BANDS * ROWS))]
    bands = F.array(*(F.xxhash64(F.lit(band), *(f"low{band * ROWS + row}" for row in range(ROWS)))
                      for band in range(BANDS)))
    return (hashes.groupBy("d1", "d2").agg(F.min("doc_id").alias("first_doc"), *lowest)
            .select("d1", "d2", "first_doc", bands.alias("bands")))


def line_groups(docs: DataFrame) -> DataFrame:
    """Every non-blank line with the line that stays for it.

    Returns (doc_id, line_no, keep_doc, kept): `keep_doc` is the smallest
    document that holds a line of the group; its first such line is the one
    with `kept`. Lines are counted from 0 and compared in lower case. Blank
    lines, null texts and rows with a null doc_id have no entry, so their text
    stays as it is. Repeated rows of a doc_id count as one document.
    """
    found = signatures(docs).withColumn("node", F.monotonically_increasing_id())
    classes = materialize(found, "line-signatures")
    members = materialize(
        shared_buckets(classes.select(F.explode("bands").alias("bucket"), "node")), "line-buckets")
    shared = materialize(_shared_lines(docs, classes, members), "shared-lines")
    lines = materialize(_with_sketches(shared), "line-sketches")
    groups = link_members(members, lines.select("node", F.struct("size", "bits").alias("value")), may_be_alike,
                          lambda pairs: _similar(pairs.distinct(), lines.select("node", "line")), NEIGHBOURS)
    placed = classes.join(groups, "node", "left").select(
        "d1", "d2", "first_doc", F.coalesce("component", "node").alias("component"))
    keepers = placed.groupBy("component").agg(F.min(F.struct("first_doc", "d1", "d2")).alias("keep"))
    decided = placed.join(keepers, "component").select("d1", "d2", "keep")
    rows = (_lines(docs).groupBy("doc_id", "d1", "d2").agg(F.sort_array(F.collect_set("line_no")).alias("at"))
            .join(decided, ["d1", "d2"])
            .select("doc_id", F.posexplode("at").alias("copy", "line_no"), "d1", "d2", "keep"))
    return rows.select(
        "doc_id", "line_no", F.col("keep.first_doc").alias("keep_doc"),
        ((F.col("copy") == 0) & (F.struct("doc_id", "d1", "d2") == F.col("keep"))).alias("kept"))


def alike(one: Column, two: Column) -> Column:
    """Whether the Jaccard similarity of two sets, as arrays, reaches the threshold."""
    may = F.least(F.size(one), F.size(two)) >= SIMILARITY * F.greatest(F.size(one), F.size(two))
    # The margin is for rounding; numbers of shared members are whole.
    least = SIMILARITY / (1 + SIMILARITY) * (F.size(one) + F.size(two)) - 1e-6
    return may & (F.size(F.array_intersect(one, two)) >= least)


def may_be_alike(one: Column, two: Column) -> Column:
    """False only for lines whose similarity is below the threshold, by their sketches.

    A bit that one sketch has and the other lacks stands for a shingle, or
    several, that only one line has. Similar lines have few of these.
    """
    differing = sum(F.bit_count(F.get(one["bits"], F.lit(i)).bitwiseXOR(F.get(two["bits"], F.lit(i))))
                    for i in range(SKETCH_BITS // 64))
    return differing * (1 + SIMILARITY) <= (one["size"] + two["size"]) * (1 - SIMILARITY) + 1e-6


def _with_sketches(lines: DataFrame) -> DataFrame:
    """(node, line, size, bits) from (node, line).

    `size` is the number of shingles. Each shingle sets the one of SKETCH_BITS bits that its hash points to.
    """
    places = _shingles(lines, "node").select("node", *(
        column for n in range(RUN) for column in (
            F.expr(f"hash{n} % {SKETCH_BITS} div 64").alias(f"word{n}"),
            F.expr(f"shiftleft(1L, cast(hash{n} % 64 as int))").alias(f"bit{n}"))))
    words = [F.bit_or(F.expr(" | ".join(f"if(word{n} = {i}, bit{n}, 0L)" for n in range(RUN)))) for i in range(SKETCH_BITS // 64)]
    sketches = places.groupBy("node").agg(F.array(*words).alias("bits"))
    size = F.greatest(F.char_length("line") - SHINGLE, F.lit(0)) + 1
    return lines.select("node", "line", size.alias("size")).join(sketches, "node")


def _shingle_set(line: Column) -> Column:
    """Distinct shingle hashes of a line."""
    # As an element of an array, the encoded line is made once and not for every shingle.
    return F.get(F.transform(F.array(F.encode(line, "UTF-32")), lambda units: F.array_distinct(
        F.transform(F.sequence(F.lit(0), _last_start(units)), lambda start: _hash_at(units, start)))), F.lit(0))


def _similar(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The pairs (a, b) of lines whose shingle sets are alike."""
    texts = pairs.join(lines.toDF("a", "one"), "a").join(lines.toDF("b", "two"), "b")
    sets = F.array(F.struct(_shingle_set(F.col("one")).alias("one"), _shingle_set(F.col("two")).alias("two")))
    return texts.where(F.exists(sets, lambda pair: alike(pair["one"], pair["two"]))).select("a", "b")


def _shared_lines(docs: DataFrame, classes: DataFrame, members: DataFrame) -> DataFrame:
    """(node, line) of the lines that share a band with another.

    A document goes to its wanted lines in one piece, and the lines are looked
    up there.
    """
    wanted = (classes.join(members.select("node").distinct(), "node")
              .groupBy(F.col("first_doc").alias("doc_id"))
              .agg(F.collect_list(F.struct("d1", "d2", "node")).alias("wanted")))
    held = docs.select("doc_id", "text").join(wanted, "doc_id").select("doc_id", "wanted", F.explode(
        F.array_distinct(F.split(F.lower("text"), "\n"))).alias("line"))
    found = held.select("line", F.get(F.filter("wanted", lambda entry: (entry["d1"] == F.xxhash64("line")) & (
        entry["d2"] == F.xxhash64(F.lit(1), "line"))), F.lit(0))["node"].alias("node")).where("node is not null")
    return found.dropDuplicates(["node"])


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` with each text reduced to the lines that stay, all columns kept.

    A document whose lines all stay elsewhere keeps its row with an empty text.
    """
    dropped = (line_groups(docs).where("not kept").groupBy("doc_id")
               .agg(F.collect_set("line_no").alias("__dropped")))
    lines = F.filter(F.split("text", "\n"),
                     lambda line, at: ~F.array_contains("__dropped", at))
    kept = F.when(F.col("__dropped").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    return (docs.join(dropped, "doc_id", "left").withColumn("text", kept)
            .select(docs.columns))

"""What each quality filter removes on its own, and what it removes beside the others.

Every document gets a mask of the filters it fails. Documents are only counted
by mask; a walk through all sets of filters in Gray-code order, which switches
one filter at a time, then gives the survivors of every set. The effect of a
filter at any place in any order is a difference of two of these numbers.
"""

from __future__ import annotations

from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
COPY = 1 << FILTERS.index("E")
COUNTS = ("documents", "good", "toxic")


def failures(text: Column) -> Column:
    """Mask of the filters that a text fails by itself.

    A: under 200 words. B: fewer than half of the words are distinct. C: over
    3% capital ASCII letters. D: holds a symbol of #$%&*|. Bit i stands for
    filter i; E, copies, needs the other documents.
    """
    count = F.regexp_count(text, F.lit(WORD))
    distinct = F.size(F.array_remove(F.array_distinct(F.split(text, SPACE)), ""))
    fails = (count < 200, distinct * 100 < count * 50,
             F.regexp_count(text, F.lit("[A-Z]")).cast("long") * 100 > F.length(text).cast("long") * 3,
             F.regexp_like(text, F.lit("[#$%&*|]")))
    return sum((fail.cast("int") * (1 << bit) for bit, fail in enumerate(fails)), F.lit(0))


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, documents, good, toxic): documents by language and failed filters.

    A text is a copy if a smaller doc_id has the same one. Of each text, the rows
    with its smallest doc_id are counted apart from all others, so no group of
    copies has to meet in one task.
    """
    text = F.coalesce("text", F.lit(""))
    facts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                        F.unhex(F.sha2(text, 256)).alias("digest"), failures(text).alias("mask"))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    cell = ["part", "mask", "good", "toxic"]
    rows = (facts.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
            .groupBy("digest", *cell, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id").alias("doc"))
            .agg(F.count("*").alias("rows")))
    alike = rows.groupBy("digest", *cell).agg(
        F.sum("rows").alias("rows"), F.min(F.struct("doc", "rows")).alias("first"))
    smallest = alike.groupBy("digest").agg(F.min(F.struct("first", *cell)).alias("s"))
    counted = alike.select(*cell[:1], (F.col("mask") + COPY).alias("mask"), *cell[2:], "rows").union(
        smallest.select("s.part", F.inline(F.array(
            F.struct(F.col("s.mask").alias("mask"), "s.good", "s.toxic", F.col("s.first.rows").alias("rows")),
            F.struct((F.col("s.mask") + COPY).alias("mask"), "s.good", "s.toxic", (-F.col("s.first.rows")).alias("rows"))))))
    return counted.groupBy("part", "mask").agg(
        F.sum("rows").alias("documents"), F.sum(F.col("rows") * F.col("good")).alias("good"),
        F.sum(F.col("rows") * F.col("toxic")).alias("toxic"))


def survivors(cells: dict[int, tuple[int, ...]]) -> list[tuple[int, ...]]:
    """What is left of the cells (mask: counts) under each of the 32 sets of filters."""
    active = dict.fromkeys(cells, 0)  # filters now on that the cell fails
    left = [sum(counts) for counts in zip(*cells.values())]
    found, on = [()] * (1 << len(FILTERS)), 0
    found[0] = tuple(left)
    for step in range(1, 1 << len(FILTERS)):
        bit = step & -step
        on ^= bit
        change = 1 if on & bit else -1
        for mask, counts in cells.items():
            if mask & bit:
                before, active[mask] = active[mask], active[mask] + change
                if not before or not active[mask]:
                    left = [total - change * count for total, count in zip(left, counts)]
        found[on] = tuple(left)
    return found


def order_report(cells: dict[int, tuple[int, ...]]) -> list[tuple]:
    """A row for each step of each order of the filters, from a part's cells."""
    left = survivors(cells)
    every = (1 << len(FILTERS)) - 1
    rows, removed_by = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        on = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            removed, good, toxic = (a - b for a, b in zip(left[on], left[on | bit]))
            on |= bit
            removed_by[name] += removed
            failing = left[0][0] - left[bit][0]
            rows.append(("".join(order), step, left[on][0], removed, failing - removed,
                         left[every ^ bit][0] - left[every][0], good, toxic, name))
    return [(*row[:-1], removed_by[row[-1]]) for row in rows]


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of five filters in all 120 orders, for each language of `docs`.

    Returns (part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost, shapley): documents left after a step, removed there,
    failing its filter but removed before, failing only its filter, removed
    with a good or toxic label, and removed by its filter over all orders.
    Null texts count as empty and a null language as an empty name. Rows that
    repeat a doc_id count each time and are no copies of each other; a null
    doc_id is larger than any other. An empty table gives an empty result.
    """
    names = ("filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")

    def report(part: pd.DataFrame) -> pd.DataFrame:  # at most 32 rows
        cells = {int(row.mask): tuple(int(getattr(row, name)) for name in COUNTS) for row in part.itertuples()}
        out = pd.DataFrame(order_report(cells), columns=names)
        out.insert(0, "part", part["part"].iloc[0])
        return out

    return mask_cells(docs, labels).where("documents <> 0").groupBy("part").applyInPandas(
        report, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in names[2:]))

"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. A document first gets the whole
copies that everyone in its source is certain of. What remains of the target is
filled with one further copy of some documents, each with an inclusion
probability in proportion to its length; where that would exceed one, the copy
is certain. Every document draws a random number and is ranked by its odds
divided by the odds of its probability, and the lowest ranks are taken until the
words reach the target. Long documents thus come early and short ones close the
gap, which keeps small sources near their targets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.llm.storage import materialize

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
#: Steps of the rank scale at which words are summed before the exact cut.
STEPS = 1 << 16
#: Length classes per doubling of the length; documents of a class share an inclusion probability.
CLASSES = 8


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   growth: float = 1.5, most: float = 2.0) -> DataFrame:
    """(source, source_size, target) for a table of (source, size).

    Sources in order of their name, null last, take the weights in turn and
    share `growth` times all words. No target exceeds `most` times its source's
    words; what is over goes to the other sources by weight. One row per source
    is all that meets in one task here.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn)).withColumn(
        "limit", F.col("source_size") * F.lit(float(most)))
    # Sources fill up in order of limit / weight; the rest share one level of words per weight.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(growth))
    levels = ranked.withColumn("level", (budget - before) / after)
    level = F.max(F.when(F.expr("level * weight <= limit"), F.col("level"))).over(Window.partitionBy())
    return levels.select("source", "source_size", F.coalesce(
        F.least("limit", level * F.col("weight")), F.col("limit")).alias("target"))


def draws(docs: DataFrame, seed: int = 1) -> DataFrame:
    """`docs` (doc_id, text, source, ...) with `size` in words and a `draw` in (0, 1).

    The draw depends on the seed and the row alone, so reruns agree.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    return docs.withColumns({"size": word_count(F.col("text")),
                             "draw": (bits + F.lit(0.5)) / F.lit(float(1 << 52))})


def length_class(size: Column) -> Column:
    return F.floor(F.log2(F.greatest(size, F.lit(1))) * CLASSES).cast("int")


def inclusion_chances(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, chances): the probability of one more copy by length class.

    Probabilities grow with the length and make the expected words equal `open`,
    the part of the target left to sampling. The longest classes are certain as
    long as their share would exceed one. A source has a few hundred classes at most.
    """
    classes = drawn.groupBy("source", length_class(F.col("size")).alias("class")).agg(
        F.sum("size").alias("words")).withColumn("length", F.pow(F.lit(2.0), (F.col("class") + 1) / CLASSES))
    named = targets.select(F.col("source").alias("of"), "open")
    longest_first = Window.partitionBy("source").orderBy(F.desc("class"))
    certain = F.coalesce(F.sum("words").over(longest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("words") * F.col("length")).over(longest_first.rowsBetween(0, Window.unboundedFollowing))
    per_word = (classes.join(named, F.expr("source <=> of"))
                .withColumn("rate", F.try_divide(F.col("open") - certain, rest)))
    first = F.max(F.when(F.expr("rate * length <= 1"), F.struct("class", "rate")))
    rates = per_word.groupBy("source").agg(first["rate"].alias("rate"), F.max("class").alias("last"))
    chance = F.transform(F.sequence(F.lit(0), F.col("last")), lambda n: F.least(
        F.lit(1.0), F.coalesce("rate", F.lit(1.0)) * F.pow(F.lit(2.0), (n + 1) / CLASSES)))
    return rates.select(F.col("source").alias("of"), chance.alias("chances"))


def sampling_plan(drawn: DataFrame, weights: Sequence[float] = WEIGHTS,
                  growth: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per source: its target, whole copies, and the rank up to which one more is taken.

    `drawn` has (source, size, draw) and is read several times, so pass a
    stored table. Words are first summed over steps of the rank scale; only the
    step that holds the cut is then looked at row by row.
    """
    ratio = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    targets = (source_targets(drawn, weights, growth, most)
               .withColumn("whole", F.floor(ratio + F.lit(1e-12)))
               .withColumn("share", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
               .withColumn("open", F.col("share") * F.col("source_size")))
    targets = materialize(targets, "mix-targets")
    targets = materialize(targets.join(inclusion_chances(drawn, targets), F.expr("source <=> of")).drop("of"), "mix-chances")
    ranked = _with_rank(drawn, targets).where("share > 0")
    upward = Window.partitionBy("source").orderBy("step")
    steps = ranked.groupBy("source", "step", "open").agg(F.sum("size").alias("words")).withColumn(
        "below", F.sum("words").over(upward) - F.col("words"))
    cuts = steps.where("below < open and below + words >= open").select(
        F.col("source").alias("cut_source"), F.col("step").alias("cut_step"), "below")
    inside = ranked.join(cuts, F.expr("source <=> cut_source and step = cut_step"))
    gap = F.abs(F.col("below") + F.sum("size").over(
        Window.partitionBy("source").orderBy("rank")) - F.col("open"))
    nearest = (inside.withColumn("gap", gap).groupBy("cut_source", "cut_step").agg(
        F.min(F.struct("gap", "rank")).alias("best"), F.first(F.expr("open - below")).alias("none"))
        .select("cut_source", "cut_step",
                F.when(F.col("best.gap") <= F.col("none"), F.col("best.rank")).otherwise(-1.0).alias("cut_rank")))
    return materialize(
        targets.join(nearest, F.expr("source <=> cut_source"), "left").drop("cut_source"), "mix-plan")


def _with_rank(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds the source's columns and the Pareto rank, mapped from (0, inf) into (0, 1)."""
    odds = F.col("draw") / (1 - F.col("draw"))
    chance = F.get("chances", length_class(F.col("size")))
    named = targets.withColumnRenamed("source", "target_source")
    return (drawn.join(named, F.expr("source <=> target_source")).drop("target_source")
            .withColumn("rank", odds * (1 - chance) / (odds * (1 - chance) + chance))
            .withColumn("step", F.floor(F.col("rank") * STEPS)))


def with_copies(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """`drawn` with source_size, target and `copies`, the times the mix takes a row."""
    more = F.expr("share > 0 and (step < cut_step or step = cut_step and rank <= cut_rank)")
    return (_with_rank(drawn, plan)
            .withColumn("copies", F.col("whole") + F.coalesce(more, F.lit(False)).cast("long"))
            .drop("whole", "share", "open", "chances", "cut_step", "cut_rank", "rank", "step"))


def mixture_sizes(docs: DataFrame, seed: int = 1) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every row; `taken` counts repeats.

    A null text has no words. Null sources form one source. Rows that are
    equal in all of doc_id and text are taken together. An empty table gives an
    empty result.
    """
    drawn = materialize(draws(docs.select("doc_id", "text", "source"), seed).drop("text"), "mix-draws")
    return with_copies(drawn, sampling_plan(drawn)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mix(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mixture itself: rows of `docs`, each as often as it is taken, all columns kept."""
    names = docs.columns
    narrow = docs.select("doc_id", "text", "source", F.struct(*names).alias("row"))
    drawn = materialize(draws(narrow.drop("row"), seed).drop("text"), "mix-draws")
    taken = with_copies(draws(narrow, seed), sampling_plan(drawn)).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")

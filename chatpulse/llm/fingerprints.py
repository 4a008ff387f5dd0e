"""Document fingerprints by consistent weighted sampling.

A document is a bag of words with their counts as weights. For each sample,
every word draws two gamma variates and an offset that depend on the word alone,
and the word with the smallest resulting value is taken together with the step
its weight reached. Two documents take the same sample with a probability equal
to the generalised Jaccard similarity of their bags: the sum of the smaller
weights over the sum of the larger ones. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 48
#: Samples drawn side by side; few enough for Spark to compile them into one loop.
WIDTH = 3
WORDS = r"[\x20\x09-\x0D]+"
#: Bits of a sample's identity in the fingerprint.
TAG = 16


def _uniform(bits: Column) -> Column:
    """A number in (0, 1) from 32 bits."""
    return (bits + F.lit(0.5)) / F.lit(float(1 << 32))


def _gamma(bits: Column) -> Column:
    """A gamma variate of shape 2 from 64 bits: minus the logarithm of a product of two uniform numbers."""
    return -F.ln(_uniform(bits.bitwiseAND(F.lit((1 << 32) - 1))) * _uniform(F.shiftrightunsigned(bits, 32)))


def _draws(place: int) -> list[Column]:
    """What a word draws for sample `turn * WIDTH + place`: r, the logarithm of c, and b.

    Each comes from a hash of the word of its own.
    """
    for_r, for_c, for_b = (F.xxhash64("term", F.col("turn") * WIDTH + place, F.lit(use)) for use in range(3))
    return [_gamma(for_r).alias(f"r{place}"), F.ln(_gamma(for_c)).alias(f"log_c{place}"),
            _uniform(F.shiftrightunsigned(for_b, 32)).alias(f"b{place}")]


def _sample(place: int, weight: Column) -> Column:
    """A word's value for a sample, with the sample's identity in the low bits; null for weight 0.

    With gamma variates r and c and an offset b in (0, 1), a weight w reaches
    step t = floor(ln w / r + b), and the value is ln c - r (t - b + 1).
    """
    r, log_c, b = (F.col(f"{name}{place}") for name in ("r", "log_c", "b"))
    step = F.when(weight == 1, F.lit(0.0)).otherwise(F.floor(F.ln(weight) / r + b).cast("double"))
    value = F.greatest(log_c - r * (step - b + 1), F.lit(-1000.0))
    # Values lie far above -1000; 2^36 steps a unit keep their order in 47 bits.
    order = F.shiftleft(((value + 1000.0) * float(1 << 36)).cast("long"), TAG)
    return F.when(weight > 0, order.bitwiseOR(
        (F.col("term").bitwiseXOR(step.cast("long"))).bitwiseAND(F.lit((1 << TAG) - 1))))


def version_fingerprints(texts: DataFrame, keys: list[str], versions: int) -> DataFrame:
    """(keys, samples0, samples1, ...: array<int>) for each document that has a word in some version.

    `texts` has the key columns, `version` (counted from 0) and `text`. What a
    word draws depends on the word alone, so it is drawn once for all versions
    of a document that hold it. A version without words has null. Rows with
    equal keys and version are one text. If the input is already partitioned by
    some of the keys, its texts are not moved again.
    """
    words = texts.select(*keys, "version", F.explode(F.split("text", WORDS)).alias("word")).where("word <> ''")
    weights = [f"weight{version}" for version in range(versions)]
    bags = words.groupBy(*keys, F.xxhash64("word").alias("term")).agg(
        *(F.count_if(F.col("version") == version).alias(weight) for version, weight in enumerate(weights)))
    drawn = bags.select("*", F.explode(F.array(*map(F.lit, range(SAMPLES // WIDTH)))).alias("turn")).select(
        *keys, "turn", "term", *weights, *(draw for place in range(WIDTH) for draw in _draws(place)))
    lowest = drawn.groupBy(*keys, "turn").agg(*(
        F.min(_sample(place, F.col(weight))).alias(f"{weight}_{place}") for weight in weights for place in range(WIDTH)))
    mask = F.lit((1 << TAG) - 1)
    tags = [F.when(F.col(f"{weight}_0").isNotNull(), F.array(*(
        F.col(f"{weight}_{place}").bitwiseAND(mask).cast("int") for place in range(WIDTH)))).alias(weight) for weight in weights]
    ordered = F.sort_array(F.collect_list(F.struct("turn", *weights)))
    return lowest.select(*keys, "turn", *tags).groupBy(*keys).agg(ordered.alias("turns")).select(
        *keys, *(F.flatten(F.col(f"turns.{weight}")).alias(f"samples{version}") for version, weight in enumerate(weights)))


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, samples array<int>) for each document that has a word.

    `texts` has the key columns and `text`. Rows with equal keys are one
    document. A document without words has no row.
    """
    return version_fingerprints(texts.withColumn("version", F.lit(0)), keys, 1).withColumnRenamed("samples0", "samples")


def likeness(one: Column, two: Column) -> Column:
    """Share of equal samples, an estimate of the generalised Jaccard similarity.

    Null stands for a document without words: like another one, unlike any other.
    """
    same = F.aggregate(F.zip_with(one, two, lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
    return F.when(one.isNull() & two.isNull(), 1.0).otherwise(F.coalesce(same / SAMPLES, F.lit(0.0)))


def as_text(samples: Column) -> Column:
    """Fixed-width hexadecimal digits of a fingerprint; empty for a document without words."""
    digits = F.transform(samples, lambda tag: F.lower(F.lpad(F.hex(tag), TAG // 4, "0")))
    return F.coalesce(F.array_join(digits, ""), F.lit(""))

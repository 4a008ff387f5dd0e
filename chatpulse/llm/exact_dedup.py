"""Exact deduplication by a tree merge of digest runs.

Documents are dealt over many runs. A run holds one entry per distinct text:
its digest, a second check, its best document and the number of copies. In each
round, groups of runs merge into one and keep the best entry per text, until a
single run is left, spread over the cluster by digest. The result then goes
down the same way: first to the entries of the first runs, then to documents.
A text with very many copies thus never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.storage import materialize

SPACE = " \t\n\x0b\f\r"
#: Runs that documents are dealt over, and how many merge into one each round.
RUNS, FAN_IN = 256, 16


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, n_chars, text_sha256, check, run) of texts without white space; null counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.translate(text, SPACE, "")
    return (docs.select("doc_id", F.length(text).alias("n_chars"), bare.alias("bare"))
            .select("doc_id", "n_chars", F.sha2("bare", 256).alias("text_sha256"),
                    F.xxhash64("bare").alias("check"))
            .withColumn("run", F.pmod(F.xxhash64("doc_id", "n_chars"), F.lit(RUNS))))


def _best(entries: DataFrame) -> DataFrame:
    """One entry per run and text: the longest original, then the smallest doc_id."""
    return entries.groupBy("run", "text_sha256", "check").agg(
        F.min("rank").alias("rank"), F.sum("copies").alias("copies"))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of `docs`.

    Texts are equal when they are identical without ASCII white space. Of equal
    texts the one with the most code points stays, then the smallest doc_id.
    Rows without a doc_id rank last. A doc_id repeated in a group counts each
    time, and all its rows there have the same `kept`.
    """
    rows = materialize(digests(docs), "digests")
    rank = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    first = materialize(_best(rows.withColumns({"rank": rank, "copies": F.lit(1)})), "digest-runs")
    merged, runs = first, RUNS
    while runs > 1:
        merged = _best(merged.withColumn("run", F.floor(F.col("run") / FAN_IN)))
        runs = -(-runs // FAN_IN)
    final = merged.select("text_sha256", "check", F.col("rank.doc_id").alias("keep_id"),
                          F.col("copies").alias("group_size"))
    known = first.select("run", "text_sha256", "check").join(final, ["text_sha256", "check"])
    return rows.join(known, ["run", "text_sha256", "check"]).select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256")

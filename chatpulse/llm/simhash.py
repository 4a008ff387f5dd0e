"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; documents link when at most
`max_distance` bits differ. The fingerprint is cut into so few segments that
one of them must differ by at most one bit. Each segment is indexed once for
each bit left out, so that such documents share an index entry, and an
equality join finds them. Candidates are then checked on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.linking import link_members, shared_buckets
from chatpulse.llm.storage import materialize

BITS = 64
HASH_SEED = 42
#: Shingle hashes whose bits are counted at once, to bound memory on long texts.
BLOCK = 1 << 16


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """XXH64 of each run of `words` words, ASCII letters in lower case."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    if len(parts) < words:
        runs = [b" ".join(parts)]
    else:
        runs = map(b" ".join, zip(*(parts[i:] for i in range(words))))
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(run, HASH_SEED) for run in runs), np.uint64)


def simhash(hashes: np.ndarray) -> int:
    """Signed 64-bit value with each bit that is set in over half the hashes."""
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), BLOCK):
        block = hashes[i:i + BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > len(hashes))
    return int(bits.view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a 64-bit integer) of every whole text.

    Null and blank texts have fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(shingle_hashes(t.as_py(), words)) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def wildcard_keys(fingerprint: Column, max_distance: int) -> Column:
    """Index keys of a fingerprint: each segment once per left-out bit."""
    segments = (max_distance + 2) // 2
    edges = [BITS * i // segments for i in range(segments + 1)]
    keys = []
    for number, (low, high) in enumerate(zip(edges, edges[1:])):
        for bit in range(low, high):
            mask = ((1 << high) - (1 << low)) & ~(1 << bit)
            signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
            keys.append(F.xxhash64(F.lit(number), F.lit(bit), fingerprint.bitwiseAND(F.lit(signed))))
    return F.array(*keys)


def near_duplicates(docs: DataFrame, words: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs`.

    The component is the smallest doc_id reachable over links, its own
    included. Rows with equal fingerprints link, so blank texts form one group
    and repeated rows come back once each. A null doc_id takes part in links
    but never names a component that has other ids. An empty table gives an
    empty result.
    """
    prints = materialize(fingerprints(docs, words), "simhash")
    # Each fingerprint grows to many index entries, so they are spread over all tasks first.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = prints.select("fingerprint").repartition(tasks, "fingerprint").distinct()
    members = distinct.select(
        F.explode(wildcard_keys(F.col("fingerprint"), max_distance)).alias("bucket"),
        F.col("fingerprint").alias("node"))
    groups = link_members(
        materialize(shared_buckets(members), "simhash-index"), distinct.select(F.col("fingerprint").alias("node"), F.col("fingerprint").alias("value")),
        lambda one, two: F.bit_count(one.bitwiseXOR(two)) <= max_distance)
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    placed = classes.join(groups, classes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = 3, max_distance: int = 3) -> DataFrame:
    """`docs` with the smallest doc_id of each near-duplicate group, all columns kept.

    Rows with a null doc_id are kept, since nothing tells them apart from
    other rows; repeated rows of a kept doc_id all stay.
    """
    dropped = (near_duplicates(docs, words, max_distance).where("doc_id <> component_id")
               .select("doc_id").distinct())
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)

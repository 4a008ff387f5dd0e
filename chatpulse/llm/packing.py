"""Packing documents into training sequences: concatenate and cut.

The first pass encodes each document once and stores its ids with their place
among the tokens of its partition. Sums over the partitions' totals turn these
into places in one endless stream, which the second pass cuts at fixed
distances. A document that crosses a cut gives a piece on either side.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.llm.storage import materialize, small_batches
from chatpulse.llm.token_ids import slices, text_encoder, text_slices

SEQUENCE = 1024
END_ID = 0
#: Token ids cut at once; a longer document is cut alone.
SLICE_IDS = 1 << 20


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Puts an end id after each document's ids."""
    return np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False), bounds + np.arange(len(bounds))


def encode_partitions(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, ids, part, part_start): ids with the end id, and their place in the partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = text_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in text_slices(batches):
            ids, bounds = with_end(*encoder.encode(batch.column("text")), end_id)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists, pa.array(np.full(len(lists), part, np.int64)),
                 pa.array(place + bounds[:-1])], ["doc_id", "ids", "part", "part_start"])
            place += int(bounds[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, ids array<int>, part bigint, part_start bigint")


def partition_starts(totals: DataFrame) -> DataFrame:
    """(part, stream_start) from (part, tokens).

    It has one row of two numbers per partition, few enough for one task and to
    be broadcast: a million partitions take 16 MB.
    """
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("tokens").over(ahead), F.lit(0)).alias("stream_start"))


def pack(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE,
         end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """Pieces of documents and where they lie in sequences of `length` tokens.

    Returns (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset)
    and, if asked for, the piece's `ids`. Every sequence but the last is full.
    A null or empty text gives its end id alone; repeated rows are packed
    once each; an empty table gives an empty result.
    """
    with small_batches(docs.sparkSession):
        encoded = materialize(encode_partitions(docs, tokenizer_file, end_id), "packing")
    totals = encoded.groupBy("part").agg(F.max(F.col("part_start") + F.size("ids")).alias("tokens"))
    placed = encoded.join(F.broadcast(partition_starts(totals)), "part").select(
        "doc_id", "ids", (F.col("stream_start") + F.col("part_start")).alias("place"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, np.diff(batch.column("ids").offsets.to_numpy()), SLICE_IDS):
                yield _cut(part, length, with_ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, "
              "doc_tokens bigint, sequence_id bigint, offset bigint")
    with small_batches(docs.sparkSession):
        return materialize(placed.mapInArrow(run, schema + (", ids array<int>" if with_ids else "")), "pieces")


def _cut(batch: pa.RecordBatch, length: int, with_ids: bool) -> pa.RecordBatch:
    """Cuts each document of a batch at the multiples of `length` in the stream."""
    lists = batch.column("ids")
    bounds = lists.offsets.to_numpy().astype(np.int64)
    bounds -= bounds[0]
    ids = lists.flatten()
    sizes, place = np.diff(bounds), batch.column("place").to_numpy()
    first = place // length
    pieces = (place + sizes - 1) // length - first + 1
    row = np.repeat(np.arange(len(sizes)), pieces)
    sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = np.maximum(sequence * length, place[row])
    stop = np.minimum((sequence + 1) * length, (place + sizes)[row])
    low = bounds[row] + begin - place[row]
    high = low + stop - begin
    view = memoryview(ids.to_numpy()).cast("B")
    sums = [zlib.crc32(view[4 * a:4 * b]) for a, b in zip(low.tolist(), high.tolist())]
    columns = [batch.column("doc_id").take(pa.array(row)), begin - place[row], stop - begin,
               np.array(sums, np.int64), sizes[row], sequence, begin - sequence * length]
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    if with_ids:  # pieces follow each other without a gap
        columns.append(pa.ListArray.from_arrays(
            pa.array(np.append(low, bounds[-1]), pa.int32()), ids))
        names.append("ids")
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids) from packed pieces; one group holds one sequence's tokens."""
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))), lambda piece: piece["ids"])).alias("ids"))

"""Token ids in length-delimited binary record files with an offset index.

A record is framed as in TFRecord files: its length as 64 bits, a masked CRC-32C
of the length, the data, and a masked CRC-32C of the data. The data are a
document's ids as little-endian unsigned integers of 16 or 32 bits. Readers of
that format can stream the files; the index, a Parquet table, tells where each
record lies, for reads in any order.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.packing import END_ID, partition_starts, with_end
from chatpulse.llm.storage import materialize
from chatpulse.llm.token_ids import text_encoder, text_slices
from chatpulse.session import run_folder

CASTAGNOLI = 0x82F63B78  # reversed polynomial of CRC-32C
MASK_DELTA = 0xA282EAD8
#: Bytes of a frame before and after the data.
HEADER, FOOTER = 12, 4
#: Bytes over which checksums of many records advance together.
BLOCK = 256
#: Records read from a file at once.
READ_ROWS = 1000


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What the low bits of a checksum state become over one byte, and over two."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, one >> 1 ^ np.uint32(CASTAGNOLI), one >> 1).astype(np.uint32)
    first = one[np.arange(1 << 16) & 0xFF] ^ np.arange(1 << 16, dtype=np.uint32) >> 8
    return one, one[first & 0xFF] ^ first >> 8


TABLE, PAIRS = _tables()


def _shift_tables(count: int) -> np.ndarray:
    """For each byte of a checksum state, what it becomes after `count` zero bytes."""
    state = (np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], np.uint32))
    for _ in range(count):
        state = TABLE[state & 0xFF] ^ state >> 8
    return state


OVER_BLOCK = _shift_tables(BLOCK)


def crc32c(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """CRC-32C of each run data[bounds[i]:bounds[i + 1]] of bytes.

    Runs are filled up with leading zeros to whole blocks, which leave a state
    of zero as it is. All blocks then advance together, two bytes a step, and
    the blocks of each run are joined. The first state of all ones is the same
    as a zero state with the first four bytes inverted.
    """
    sizes = np.diff(bounds)
    blocks = -(-sizes // BLOCK)
    first = np.cumsum(blocks) - blocks
    padded = np.zeros(int(blocks.sum()) * BLOCK, np.uint8)
    starts = (first + blocks) * BLOCK - sizes
    for at, low, high in zip(starts.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
        padded[at:at + high - low] = data[low:high]
        padded[at:at + min(high - low, 4)] ^= 0xFF
    partial = np.zeros(len(padded) // BLOCK, np.uint32)
    for pair in np.ascontiguousarray(padded.view("<u2").reshape(-1, BLOCK // 2).T):
        partial = PAIRS[(partial & 0xFFFF) ^ pair] ^ partial >> 16
    states = np.zeros(len(sizes), np.uint32)
    for i in range(int(blocks.max(initial=0))):
        on = np.flatnonzero(blocks > i)
        old = states[on]
        moved = OVER_BLOCK[0][old & 0xFF]
        for byte in (1, 2, 3):
            moved = moved ^ OVER_BLOCK[byte][old >> 8 * byte & 0xFF]
        states[on] = moved ^ partial[first[on] + i]
    unused = np.uint32(0xFFFFFFFF) >> (8 * np.minimum(sizes, 3)).astype(np.uint32)  # of runs shorter than a state
    return states ^ np.where(sizes < 4, unused, np.uint32(0)) ^ np.uint32(0xFFFFFFFF)


def masked(checksums: np.ndarray) -> np.ndarray:
    """Rotated and shifted checksums, so that checksums of checksums stay useful."""
    return (checksums >> 15 | checksums << 17) + np.uint32(MASK_DELTA)


def frame(data: np.ndarray, bounds: np.ndarray) -> bytes:
    """Record frames around each run of bytes."""
    lengths = np.diff(bounds).astype("<u8")
    of_length = masked(crc32c(lengths.view(np.uint8), np.arange(len(lengths) + 1) * 8)).astype("<u4")
    of_data = masked(crc32c(data, bounds)).astype("<u4")
    out, view = [], memoryview(data)
    for i, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        out += lengths[i].tobytes(), of_length[i].tobytes(), view[low:high], of_data[i].tobytes()
    return b"".join(out)


def unframe(buffer: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(data, bounds) of the records that start at `starts`; fails on a wrong length or checksum."""
    def number(at: np.ndarray, kind: str) -> np.ndarray:
        return buffer[at[:, None] + np.arange(np.dtype(kind).itemsize)].view(kind).ravel()

    bounds = np.concatenate([[0], np.cumsum(sizes)])
    data = np.concatenate([buffer[a + HEADER:a + HEADER + n] for a, n in zip(starts, sizes)] or [buffer[:0]])
    lengths = number(starts, "<u8")
    wrong = (lengths != sizes) | (number(starts + 8, "<u4") != masked(
        crc32c(lengths.view(np.uint8), np.arange(len(lengths) + 1) * 8)))
    wrong |= number(starts + HEADER + sizes, "<u4") != masked(crc32c(data, bounds))
    if wrong.any():
        raise ValueError(f"{wrong.sum()} damaged records")
    return data, bounds


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Writes the ids of all documents in ascending doc_id order and returns the index.

    The index has (doc_id, file, position, n_bytes, width, part, part_start):
    where each record lies, the bytes of its data and of one id, and its place
    among the tokens of its file. Each attempt of a task writes a file of its
    own; only files of attempts that Spark committed are in the index, so a
    lost executor leaves no half-written record behind it. `folder` must be
    reachable from every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer_file), TaskContext.get().partitionId()
        width = 2 if encoder.vocabulary <= 1 << 16 else 4
        store, path = fs.FileSystem.from_uri(folder)
        name, stream, position, place = f"{part:06d}-{uuid.uuid4().hex}.tfrecord", None, 0, 0
        for batch in text_slices(batches):
            if stream is None:
                store.create_dir(path)
                stream = store.open_output_stream(f"{path}/{name}")
            ids, bounds = with_end(*encoder.encode(batch.column("text")), end_id)
            sizes = np.diff(bounds) * width
            stream.write(frame(ids.astype(f"<u{width}").view(np.uint8), bounds * width))
            framed = sizes + HEADER + FOOTER
            full = [pa.array(np.full(len(sizes), value)) for value in (width, part)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([name] * len(sizes), pa.string()),
                 pa.array(position + np.cumsum(framed) - framed), pa.array(sizes), *full,
                 pa.array(place + bounds[:-1])],
                ["doc_id", "file", "position", "n_bytes", "width", "part", "part_start"])
            position, place = position + int(framed.sum()), place + int(bounds[-1])
        if stream is not None:
            stream.close()

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return materialize(ordered.mapInArrow(
        run, f"doc_id {kind}, file string, position bigint, n_bytes bigint, width bigint, "
             "part bigint, part_start bigint"), "token-index")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) read from the record files, in any order of the index.

    `start` counts the ids of all documents before it. Every checksum is
    verified.
    """
    totals = index.groupBy("part").agg(F.max(F.expr("part_start + n_bytes div width")).alias("tokens"))
    placed = index.join(F.broadcast(partition_starts(totals)), "part").withColumn("start", F.expr("stream_start + part_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            table = pa.Table.from_batches([batch]).sort_by([("file", "ascending"), ("position", "ascending")])
            for name in table["file"].unique().to_pylist():
                rows = table.filter(pa.compute.equal(table["file"], name))
                with store.open_input_file(f"{path}/{name}") as source:
                    for low in range(0, len(rows), READ_ROWS):
                        yield _read(source, rows.slice(low, READ_ROWS).combine_chunks())

    kind = index.schema["doc_id"].dataType.simpleString()
    return placed.select("doc_id", "file", "position", "n_bytes", "width", "start").mapInArrow(
        run, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")


def _read(source: pa.NativeFile, rows: pa.Table) -> pa.RecordBatch:
    """Reads neighbouring records together and sums up each."""
    position, sizes = rows["position"].to_numpy(), rows["n_bytes"].to_numpy()
    width = int(rows["width"][0].as_py())
    ends = position + sizes + HEADER + FOOTER
    runs = np.flatnonzero(np.append(True, position[1:] != ends[:-1]))
    buffers = [source.read_at(int(ends[last - 1] - position[first]), int(position[first]))
               for first, last in zip(runs, np.append(runs[1:], len(rows)))]
    framed = ends - position
    data, bounds = unframe(np.frombuffer(b"".join(buffers), np.uint8), np.cumsum(framed) - framed, sizes)
    ids = data.view(f"<u{width}").astype("<u4")
    bounds = bounds // width
    sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.RecordBatch.from_arrays(
        [rows["doc_id"].combine_chunks(), rows["start"].combine_chunks(), pa.array(np.diff(bounds)),
         pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def written_and_read(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Writes all documents to a fresh shared folder and returns what the files hold.

    A null text has its end id alone. Rows with a null doc_id come first.
    Repeated rows are written once each. An empty table gives an empty result.
    """
    folder = run_folder(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, tokenizer_file, folder), folder)

"""Token ids of whole texts with a tokenizer file, encoding each word once.

A byte-level BPE tokenizer never joins a token across a space that a visible
character follows. Texts are therefore cut there, each distinct piece goes
through the `tokenizers` library once per worker, and a text's ids are the
joined ids of its pieces.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 4 << 20
#: Bytes of pieces and their values that a worker keeps.
KEPT_BYTES = 32 << 20
#: How byte-level vocabularies write a space.
SPACE_LETTER = "\u0120"
#: A space before more white space, where cutting at the space could change a token.
RUN_OF_SPACE = r" [\s\p{Z}\x0b\x1c-\x1f\x{85}]"


def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer that leaves parallelism to Spark's tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


def slices(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Cuts a record batch so that the `sizes` of each part's rows add up to at most `most`, or it has one row."""
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that each holds at most SLICE_BYTES of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        yield from slices(batch, sizes, SLICE_BYTES)


class PieceStore:
    """Values of distinct pieces of text, each a run of numbers, computed once.

    The store starts anew when it outgrows KEPT_BYTES.
    """

    def __init__(self, compute: Callable[[list[str]], Iterator[bytes]], dtype: str):
        self._compute, self._dtype = compute, np.dtype(dtype)
        self._clear()

    def _clear(self) -> None:
        self._pieces = pa.array([], pa.string())
        self._pool = np.empty(0, self._dtype)
        self._sizes = np.empty(0, np.int64)

    def find(self, pieces: pa.Array) -> np.ndarray:
        """Where the value of each piece lies; valid until the next call."""
        if self._pool.nbytes + self._pieces.nbytes > KEPT_BYTES:
            self._clear()
        at = pc.index_in(pieces, value_set=self._pieces)
        new = pieces.filter(pc.is_null(at)).unique()
        if len(new):
            values = list(self._compute(new.to_pylist()))
            at = pc.coalesce(at, pc.add(pc.index_in(pieces, value_set=new), len(self._pieces)))
            self._pieces = pa.concat_arrays([self._pieces, new])
            self._pool = np.concatenate([self._pool, np.frombuffer(b"".join(values), self._dtype)])
            sizes = np.fromiter(map(len, values), np.int64, len(values)) // self._dtype.itemsize
            self._sizes = np.concatenate([self._sizes, sizes])
        return at.to_numpy(zero_copy_only=False).astype(np.int64)

    def join(self, at: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values at all places in turn, and `bounds` (of places) as bounds of these values."""
        sizes = self._sizes[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        starts = (np.cumsum(self._sizes) - self._sizes)[at]
        where = np.repeat(starts - ends[:-1], sizes)
        where += np.arange(ends[-1])
        return self._pool[where], ends[bounds]


class TextEncoder:
    """Encodes columns of text to token ids."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = load_tokenizer(tokenizer_file)
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._store = PieceStore(self._encode, "<u4")
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._opens = np.zeros(self.vocabulary, bool)
        self._opens[[number for token, number in self._tokenizer.get_vocab().items() if token[0] == SPACE_LETTER]] = True

    def _encode(self, pieces: list[str]) -> Iterator[bytes]:
        for start in range(0, len(pieces), 10_000):
            part = pieces[start:start + 10_000]
            spaced = [len(piece) > 1 and piece[0] == " " for piece in part]
            # Pieces that start with a space go through the library as one text; a space opens each one's first token.
            ids = self._ids(["".join(compress(part, spaced))])[0]
            edges = [*np.flatnonzero(self._opens[ids]).tolist(), len(ids)]
            if len(edges) != sum(spaced) + 1:
                raise ValueError("the tokenizer joins tokens across spaces")
            found = memoryview(ids).cast("B")
            joined = (found[4 * low:4 * high] for low, high in pairwise(edges))
            alone = iter(self._ids([piece for piece, is_spaced in zip(part, spaced) if not is_spaced]))
            for is_spaced in spaced:
                yield next(joined) if is_spaced else next(alone).tobytes()

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, "<u4") for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, bounds): text i has ids[bounds[i]:bounds[i + 1]]; null counts as empty."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, RUN_OF_SPACE)
        for token in self._added:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        bounds = parts.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        flat = parts.flatten().dictionary_encode()
        codes = flat.indices.to_numpy()
        # A text's first piece has no space before it; a text that can't be cut is its own first piece.
        heads = pc.if_else(whole, texts, flat.dictionary.take(pa.array(codes[bounds[:-1]])))
        spaced = pc.binary_join_element_wise(" ", flat.dictionary, "")
        found = self._store.find(pa.concat_arrays([spaced, heads]))
        at = found[codes]
        at[bounds[:-1]] = found[len(spaced):]
        return self._store.join(at, bounds)


@lru_cache(maxsize=4)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The worker's encoder for a file, kept between tasks."""
    return TextEncoder(tokenizer_file)

"""Exact token counts at every prefix of a text.

A dynamic programme over a word finds the last token of each of its prefixes:
of the tokens that end there, only one can follow the last token before it
without byte-pair merging changing the two. The counts of all prefixes come out
in one pass, so truncation and budget questions need no further encoding.
Written for tokenizers that drop white space and mark the ends of words.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from chatpulse.llm.token_ids import PieceStore, text_slices

#: White space as Unicode defines it, which the tokenizer's patterns mean by \\s.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
NEVER = 1 << 60


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


class PrefixCounter:
    """Counts the tokens of all prefixes of white-space-free pieces of text."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self._end = model["end_of_word_suffix"]
        self._known = set(model["vocab"])
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self._rank = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._parts = {"".join(pair): pair for pair in self._rank}
        self._edges = {token: (self._edge(token, 0), self._edge(token, 1)) for token in self._known}
        self.longest = max(len(token.removesuffix(self._end)) for token in self._known)
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.word = regex.compile(pattern.replace(r"[^\s", f"[^{SPACE}"))
        self._special = [token["content"] for token in spec["added_tokens"]]
        self._letters = byte_letters()
        self._agree = lru_cache(maxsize=1 << 18)(self._follows)

    def deltas(self, piece: str) -> array:
        """By how much each code point changes the count of the prefix that ends with it, and a final 0."""
        counts = self._counts(piece)
        return array("h", [*map(int.__sub__, counts, [0, *counts]), 0])

    def _counts(self, piece: str) -> list[int]:
        counts: list[int] = []
        while found := [(piece.index(token), token) for token in self._special if token in piece]:
            at, token = min(found)
            text, base = piece[:at], counts[-1] if counts else 0
            before = self._plain_counts(text + token[:-1])
            counts += [base + n for n in before]
            counts.append(base + (before[at - 1] if at else 0) + 1)
            piece = piece[at + len(token):]
        base = counts[-1] if counts else 0
        return counts + [base + n for n in self._plain_counts(piece)]

    def _plain_counts(self, piece: str) -> list[int]:
        lowered = "".join(map(str.lower, piece))
        if len(lowered) == len(piece) and unicodedata.is_normalized("NFC", piece):
            return self.normal_counts(lowered)
        # Characters that compose are one; a cut inside leaves another character at the end.
        groups = regex.findall(r"\X", piece)
        normal = [self._normal(group) for group in groups]
        whole = "".join(normal)
        of_normal = [0, *self.normal_counts(whole)]
        cuts = CutCounts(self, whole, of_normal)
        counts, at = [], 0
        for group, text in zip(groups, normal):
            counts += (cuts.ending(at, self._normal(group[:n])) for n in range(1, len(group)))
            at += len(text)
            counts.append(of_normal[at])
        return counts

    @staticmethod
    def _normal(text: str) -> str:
        return "".join(map(str.lower, unicodedata.normalize("NFC", text)))

    def normal_counts(self, text: str) -> list[int]:
        counts = [0] * len(text)
        total = done = 0
        for match in self.word.finditer(text):
            start, stop = match.span()
            counts[done:start] = [total] * (start - done)
            counts[start:stop] = [total + n for n in self._word_counts(match[0])]
            total, done = counts[stop - 1], stop
        counts[done:] = [total] * (len(text) - done)
        return counts

    def _word_counts(self, word: str) -> list[int]:
        """Counts of the prefixes of one word, each with its own end mark."""
        if len(word) > 2 and word[0] == "'" and word[1].isalpha():  # 're, 've, 'll: cut short, these are two words
            return [1, 2, self.prefix_programme(word)[0][-1]]
        return self.prefix_programme(word)[0]

    def prefix_programme(self, word: str, before: str = "", last: list[str] | None = None,
                         count: list[int] | None = None) -> tuple[list[int], str, list[str], list[int]]:
        """Counts of the prefixes of a word, with the state after each byte: letters, last token and count.

        A word can go on from the state after `before`, of which the last
        `longest` letters are enough.
        """
        units = [self._letters[byte] for byte in word.encode()]
        text, known, agree = before + "".join(units), self._known, self._agree
        last, count, ended = last or [""], count or [0], []
        wanted = accumulate((len(char.encode()) for char in word), initial=len(before))
        next(wanted)
        next_end = next(wanted)
        for stop in range(len(before) + 1, len(text) + 1):
            for start in range(stop - 1, max(-1, stop - self.longest - 1), -1):
                token = text[start:stop]
                if token in known and agree(last[start], token):
                    last.append(token)
                    count.append(count[start] + 1)
                    break
            if stop == next_end:
                for start in range(stop - 1, max(-1, stop - self.longest - 1), -1):
                    token = text[start:stop] + self._end
                    if token in known and agree(last[start], token):
                        ended.append(count[start] + 1)
                        break
                next_end = next(wanted, 0)
        return ended, text, last, count

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The parts that stood at one end of a token while it was merged, and the merge that took each."""
        found, taken = [(token, NEVER)], NEVER
        while pair := self._parts.get(token):
            token, taken = pair[side], self._rank[pair]
            found.append((token, taken))
        return found

    def _follows(self, before: str, token: str) -> bool:
        """Whether no merge joins a part of `before` to one of `token` while both stand there.

        Merges go by rank, and from left to right where the same pair repeats.
        """
        if before:
            rank = self._rank.get
            for right, right_taken in self._edges[before][1]:
                for left, left_taken in self._edges[token][0]:
                    merge = rank((right, left), NEVER)
                    if merge < right_taken and merge <= left_taken and merge < NEVER:
                        return False
        return True


class CutCounts:
    """Counts of a normalised text that is cut short and ends with other characters.

    Positions are asked for in ascending order. Each word is worked out once,
    and a cut goes on from its state there.
    """

    def __init__(self, counter: PrefixCounter, text: str, counts: list[int]):
        self._counter, self._text, self._counts = counter, text, counts
        self._words = counter.word.finditer(text)
        self._start = self._stop = 0
        self._state = None

    def ending(self, at: int, tail: str) -> int:
        """Tokens of the first `at` characters followed by `tail`."""
        while self._stop < at and (found := next(self._words, None)):
            # An apostrophe may form one word with what follows it.
            joined = found.start() == self._stop and self._text[self._start:self._stop] == "'"
            self._start, self._stop = found.start() - joined, found.end()
            self._state = None
        start = min(self._start, at)
        if at - start <= 4:
            return self._counts[start] + (self._counter.normal_counts(self._text[start:at] + tail) or [0])[-1]
        # Past the short forms, a word goes on while its characters are of one kind.
        before = self._text[at - 1].replace("'", "!")
        more = self._counter.word.match(before + tail).end() - 1
        total = self._counts[at]
        if more:
            if self._state is None:
                self._state = self._counter.prefix_programme(self._text[start:self._stop])[1:]
                self._bytes = [0, *accumulate(len(char.encode()) for char in self._text[start:self._stop])]
            letters, last, count = self._state
            stop = self._bytes[at - start]
            first = max(0, stop - self._counter.longest)
            total = self._counts[start] + self._counter.prefix_programme(
                tail[:more], letters[first:stop], last[first:stop + 1], count[first:stop + 1])[0][-1]
        return total + (self._counter.normal_counts(tail[more:]) or [0])[-1]


class TextCounter:
    """Prefix counts of columns of text; each distinct word is worked out once."""

    def __init__(self, tokenizer_file: str):
        counter = PrefixCounter(tokenizer_file)
        self._store = PieceStore(
            lambda pieces: (counter.deltas(piece).tobytes() for piece in pieces), "<i2")

    def prefix_counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(counts, bounds): counts[bounds[i] + n] has the tokens of text i's first n code points."""
        parts = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        bounds = parts.offsets.to_numpy().astype(np.int64)
        flat = parts.flatten().dictionary_encode()
        at = self._store.find(flat.dictionary)[flat.indices.to_numpy()]
        deltas, bounds = self._store.join(at, bounds - bounds[0])
        # Each piece brings a place for the space after it; a text starts with the empty prefix instead.
        counts = np.cumsum(deltas, dtype=np.int64)
        counts = np.concatenate([[0], counts[:-1]])
        return counts - np.repeat(counts[bounds[:-1]], np.diff(bounds)), bounds


@lru_cache(maxsize=2)
def text_counter(tokenizer_file: str) -> TextCounter:
    """The worker's counter for a file, kept between tasks."""
    return TextCounter(tokenizer_file)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048, with_prefixes: bool = False) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit, fitting_chars) of every whole text.

    `fitting_chars` is the longest prefix, in code points, of at most `limit`
    tokens. With `with_prefixes`, `prefix_tokens` holds the count of every
    prefix, from the empty one on. A null text counts as empty; repeated rows
    come back once each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = text_counter(tokenizer_file)
        for batch in text_slices(batches):
            counts, bounds = counter.prefix_counts(batch.column("text"))
            totals = counts[bounds[1:] - 1]
            within = np.flatnonzero(counts <= limit)
            fitting = within[np.searchsorted(within, bounds[1:]) - 1] - bounds[:-1]
            columns = [batch.column("doc_id"),
                       pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64()),
                       pa.array(totals), pa.array(totals > limit), pa.array(fitting)]
            if with_prefixes:
                columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(counts, pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names[:len(columns)])

    names = ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars", "prefix_tokens"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean, fitting_chars bigint"
    return docs.select("doc_id", "text").mapInArrow(run, schema + (", prefix_tokens array<int>" if with_prefixes else ""))

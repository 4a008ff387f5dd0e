"""Noisy copies of training text: keyboard typos and word deletion.

Every random choice is a deterministic function of a seed, the row id and
the token (and character) position, so reruns and repartitioning agree.  The
draw for position `i` is `frac(offset + i * phi)`, with `phi` the golden
ratio and `offset` a seeded hash of the row (and token).  Over any run of
positions these draws are spread evenly, so each message gets close to the
target share of changes and the whole-table share is tight even for small
corpora.  The four tags are never touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.text import TAGS

PHI = 0.6180339887498949
# The same for the starts of rows: 1 / 1.3247..., the root of x^3 = x + 1.
ROW_STEP = 0.7548776662466927

# QWERTY rows (digits, then the three letter rows).  A key's neighbours are
# the keys beside it and the touching keys in the rows above and below.
QWERTY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")


def qwerty_neighbours() -> dict[str, str]:
    """Neighbouring keys of every key, upper-case letters included."""
    out: dict[str, str] = {}
    for r, row in enumerate(QWERTY_ROWS):
        for i, key in enumerate(row):
            near = []
            for rr, offsets in ((r, (-1, 1)), (r - 1, (0, 1)), (r + 1, (-1, 0))):
                if 0 <= rr < len(QWERTY_ROWS):
                    for d in offsets:
                        j = i + d
                        if 0 <= j < len(QWERTY_ROWS[rr]):
                            near.append(QWERTY_ROWS[rr][j])
            out[key] = "".join(near)
            if key.isalpha():
                out[key.upper()] = "".join(ch.upper() for ch in near)
    return out


def _unit(*cols: Column) -> Column:
    """A uniform draw in [0, 1) from a hash of the columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 30)) / F.lit(float(1 << 30))


def _draw(offset: Column, pos: Column) -> Column:
    return F.pmod(offset + pos.cast("double") * F.lit(PHI), F.lit(1.0))


def _tokens(text: Column) -> Column:
    # Cleaned text: single spaces.  '' splits into one empty token, which is
    # never changed by a typo and only ever deleted, so '' stays ''.
    return F.split(text, " ")


def _is_tag(w: Column) -> Column:
    return w.isin(*TAGS)


def delete_words(text: Column, row_id: Column, seed: int = 42, p: float = 0.2) -> Column:
    """Delete each non-tag token with probability `p`; keep order and tags.

    Systematic sampling: a row deletes every (1 / p)-th word from a start of its
    own, and the starts of neighbouring row numbers are evenly spread. The share
    of deleted words is thus close to `p` in tables of short messages too.
    """
    offset = _unit(F.lit(seed), F.lit("delete")) + F.coalesce(row_id, F.lit(0)).cast("double") * F.lit(ROW_STEP)
    kept = F.filter(_tokens(text), lambda w, i: _is_tag(w) | (
        F.pmod(offset + i * F.lit(p), F.lit(1.0)) >= F.lit(p)))
    return F.array_join(kept, " ")


def _chosen(w: Column, i: Column, row_id: Column, seed: int, word_p: float) -> Column:
    word_offset = _unit(F.lit(seed), F.lit("typo-word"), row_id)
    return ~_is_tag(w) & (_draw(word_offset, i) < F.lit(word_p))


def typo_choices(text: Column, row_id: Column, seed: int = 42, word_p: float = 0.2) -> Column:
    """Per token, whether `keyboard_typos` picks it for character swaps."""
    return F.transform(_tokens(text), lambda w, i: _chosen(w, i, row_id, seed, word_p))


def keyboard_typos(text: Column, row_id: Column, seed: int = 42, word_p: float = 0.2,
                   char_p: float = 0.1) -> Column:
    """In a share `word_p` of non-tag tokens, swap a share `char_p` of the
    characters that have a keyboard neighbour for one of those neighbours."""
    near = F.create_map(*[F.lit(x) for kv in qwerty_neighbours().items() for x in kv])

    def swap_chars(w: Column, i: Column) -> Column:
        char_offset = _unit(F.lit(seed), F.lit("typo-char"), row_id, i)
        chars = F.split(w, "")

        def one(ch: Column, j: Column) -> Column:
            options = F.try_element_at(near, ch)
            pick = F.pmod(F.xxhash64(F.lit(seed), row_id, i, j), F.length(options)) + 1
            hit = options.isNotNull() & (_draw(char_offset, j) < F.lit(char_p))
            return F.when(hit, F.substring(options, pick, 1)).otherwise(ch)

        return F.array_join(F.transform(chars, one), "")

    def token(w: Column, i: Column) -> Column:
        return F.when(_chosen(w, i, row_id, seed, word_p), swap_chars(w, i)).otherwise(w)

    return F.array_join(F.transform(_tokens(text), token), " ")


def augment_corpus(train: DataFrame, text_col: str = "text", id_col: str = "row_no",
                   seed: int = 42) -> DataFrame:
    """Three rows per training row: the text, its typo copy, its deletion copy.

    One projection and an `inline`; no shuffle.
    """
    t, rid = F.col(text_col), F.col(id_col)
    copies = F.array(
        F.struct(F.lit(0).alias("copy"), t.alias("text")),
        F.struct(F.lit(1).alias("copy"), keyboard_typos(t, rid, seed).alias("text")),
        F.struct(F.lit(2).alias("copy"), delete_words(t, rid, seed).alias("text")))
    return train.select(id_col, F.inline(copies), "label")

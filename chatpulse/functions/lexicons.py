"""Text-normalisation lexicons, read from a table of entries.

A lexicon is a small, fixed lookup table (`lexicon, priority, term,
replacement`).  It is collected once on the driver and inlined into the
cleaning expressions as a literal, which is how a broadcast of a tiny
dimension looks inside a projection.  The size is checked before collecting:
a lexicon above `MAX_TERMS` is refused rather than silently inlined.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAMER = "gamer"
TEENCODE = "teencode"
SLANG = "slang"

# Upper bound on the entries of one lexicon that may be inlined.
MAX_TERMS = 20_000


@dataclass(frozen=True)
class Lexicons:
    """The three lexicons in the form the cleaning stages use."""

    gamer: dict[str, str] = field(default_factory=dict)
    teencode: dict[str, str] = field(default_factory=dict)
    # Ordered (term, tag) pairs: a term keeps the place of its first entry and
    # the replacement of its last one.
    slang: tuple[tuple[str, str], ...] = ()


def _collect_entries(entries: DataFrame, *more: str) -> dict[str, list[tuple]]:
    """All usable entries by lexicon, in priority order; one bounded collect.

    An entry is (priority, term, replacement) and the columns `more`.
    """
    rows = entries.where(F.col("lexicon").isin(GAMER, TEENCODE, SLANG)
                         & F.col("term").isNotNull() & F.col("replacement").isNotNull()) \
        .select("lexicon", "priority", "term", "replacement", *more)
    # Fetch one row more than allowed: proof of the bound without a second job.
    fetched = rows.limit(3 * MAX_TERMS + 1).collect()
    by_name: dict[str, list[tuple]] = {GAMER: [], TEENCODE: [], SLANG: []}
    for r in fetched:
        by_name[r["lexicon"]].append(tuple(r)[1:])
    for name, items in by_name.items():
        if len(items) > MAX_TERMS or len(fetched) > 3 * MAX_TERMS:
            raise ValueError(f"lexicon {name!r} exceeds {MAX_TERMS} entries; too large to inline")
        items.sort()
    return by_name


def ordered_mapping(entries: list[tuple[int, str, str]]) -> dict[str, str]:
    """Terms in order of first entry, each with the replacement of its last entry."""
    out: dict[str, str] = {}
    for _, term, replacement in entries:
        out[term] = replacement
    return out


def load_lexicons(entries: DataFrame) -> Lexicons:
    """Read the gamer, teencode and slang lexicons from an entries table."""
    by_name = _collect_entries(entries)
    return Lexicons(
        gamer=ordered_mapping(by_name[GAMER]),
        teencode=ordered_mapping(by_name[TEENCODE]),
        slang=tuple(ordered_mapping(by_name[SLANG]).items()),
    )


def acting_entries(entries: DataFrame) -> dict[str, list[tuple[int, str, str]]]:
    """By lexicon, (entry_id, term, replacement) of the entry that acts for each term.

    Of several entries for a term the last one acts, in the place of the first.
    """
    out = {}
    for name, items in _collect_entries(entries, "entry_id").items():
        acting = {term: (entry_id, term, replacement) for _, term, replacement, entry_id in items}
        out[name] = list(acting.values())
    return out

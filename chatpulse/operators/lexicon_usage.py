"""Which lexicon entries really change messages.

A message runs through the cleaning stages while each lexicon stage notes the
entries that replaced something. An entry sees the text as the stages and terms
before it left it, so one that is shadowed by another, or whose term is always
rewritten first, counts nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.functions import text
from chatpulse.functions.lexicons import GAMER, SLANG, TEENCODE, Lexicons, acting_entries
from chatpulse.operators.cleaning import DEFAULT_STAGES, clean_messages

LEXICON_STAGES = ("map_gamer_terms", "map_teencode", "tag_slang")


def _found_terms(words: Column, terms: dict[str, int], lower_lookup: bool) -> Column:
    """Entries that the tokens of a text look up."""
    return F.array_compact(F.transform(words, lambda w: text.look_up(F.lower(w) if lower_lookup else w, terms)))


def _found_slang(source: Column, entries: list[tuple[int, str, str]]) -> Column:
    """Entries of slang terms that match, each in the text that the terms before it left."""
    terms = [(entry, text.slang_pattern(term), text.java_replacement(tag)) for entry, term, tag in entries if term]
    nothing = F.array().cast("array<bigint>")
    if not terms:
        return nothing
    rules = F.array(*(F.struct(F.lit(entry).cast("bigint").alias("entry"), F.lit(pattern).alias("pattern"),
                               F.lit(tag).alias("tag")) for entry, pattern, tag in terms))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.regexp_like(state["text"], rule["pattern"])
        return F.when(hit, F.struct(F.regexp_replace(state["text"], rule["pattern"], rule["tag"]).alias("text"),
                                    F.array_append(state["used"], rule["entry"]).alias("used"))).otherwise(state)

    found = F.aggregate(rules, F.struct(source.alias("text"), nothing.alias("used")), apply, lambda state: state["used"])
    # A term can only match after another one did, so most texts need a single search.
    return F.when(F.regexp_like(source, F.lit(text.any_of([pattern for _, pattern, _ in terms]))), found).otherwise(nothing)


def entries_used(messages: DataFrame, entries: DataFrame, col: str = "message") -> DataFrame:
    """`messages` with `used`, the entry_id of each lexicon entry that changed the message."""
    acting = acting_entries(entries)
    gamer = {term: entry for entry, term, _ in acting[GAMER]}
    teencode = {term: entry for entry, term, _ in acting[TEENCODE]}
    before = DEFAULT_STAGES[:DEFAULT_STAGES.index(LEXICON_STAGES[0])]
    lexicon = {name: {term: replacement for _, term, replacement in acting[name]} for name in (GAMER, TEENCODE)}
    return (clean_messages(messages, Lexicons(), col, "_text", before)
            .withColumn("_gamer", _found_terms(text.tokens(F.col("_text")), gamer, lower_lookup=True))
            .withColumn("_text", text.map_gamer_terms(F.col("_text"), lexicon[GAMER]))
            .withColumn("_teencode", _found_terms(text.tokens(F.col("_text")), teencode, lower_lookup=False))
            .withColumn("_text", text.map_teencode(F.col("_text"), lexicon[TEENCODE]))
            .withColumn("used", F.array_distinct(F.concat(
                "_gamer", "_teencode", _found_slang(F.col("_text"), acting[SLANG]))))
            .drop("_text", "_gamer", "_teencode"))


def lexicon_usage(history: DataFrame, entries: DataFrame) -> DataFrame:
    """(entry_id, lexicon, term, messages) of every entry, with the messages it changes.

    Copies of a message count once, and every row without an id counts.
    """
    uses = entries_used(history.select("id", "message"), entries).select("id", F.explode("used").alias("entry_id"))
    counts = uses.groupBy("entry_id").agg(
        (F.count_distinct("id") + F.count_if(F.col("id").isNull())).alias("messages"))
    return entries.join(counts, "entry_id", "left").select(
        "entry_id", "lexicon", "term", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"))

"""The chat-text cleaning job: every stage in order, as one projection."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.functions import text
from chatpulse.functions.lexicons import Lexicons

# Stage names in their fixed order.  `collapse_emoji` and `strip_noise` are
# optional and off by default.
DEFAULT_STAGES = (
    "fold_case", "strip_urls", "strip_mentions", "tag_emoticons", "collapse_letters",
    "squeeze_spaces", "map_gamer_terms", "map_teencode", "tag_slang", "collapse_words",
    "tidy_tags", "squeeze_spaces",
)
ALL_STAGES = (
    "fold_case", "strip_urls", "strip_mentions", "tag_emoticons", "collapse_letters",
    "collapse_emoji", "strip_noise", "squeeze_spaces", "map_gamer_terms", "map_teencode",
    "tag_slang", "collapse_words", "tidy_tags", "squeeze_spaces",
)


def stage_function(name: str, lexicons: Lexicons | None = None) -> Callable[[Column], Column]:
    """The column function of one stage; lexicon stages need `lexicons`."""
    lex = lexicons or Lexicons()
    plain: dict[str, Callable[[Column], Column]] = {
        "fold_case": text.fold_case,
        "strip_urls": text.strip_urls,
        "strip_mentions": text.strip_mentions,
        "tag_emoticons": text.tag_emoticons,
        "collapse_letters": text.collapse_letters,
        "collapse_emoji": text.collapse_emoji,
        "strip_noise": text.strip_noise,
        "squeeze_spaces": text.squeeze_spaces,
        "collapse_words": text.collapse_words,
        "tidy_tags": text.tidy_tags,
    }
    if name in plain:
        return plain[name]
    if name == "map_gamer_terms":
        return lambda c: text.map_gamer_terms(c, lex.gamer)
    if name == "map_teencode":
        return lambda c: text.map_teencode(c, lex.teencode)
    if name == "tag_slang":
        return lambda c: text.tag_slang(c, lex.slang)
    raise ValueError(f"unknown cleaning stage {name!r}")


def clean_text(c: Column, lexicons: Lexicons, stages: Sequence[str] = DEFAULT_STAGES) -> Column:
    """Apply the stages in the order given.  The default chain starts with
    `fold_case`, so NULL or empty text gives '' and the result is never NULL."""
    out = c
    for name in stages:
        out = stage_function(name, lexicons)(out)
    return out


def with_optional_stages(emoji: bool = False, noise: bool = False) -> tuple[str, ...]:
    """The default chain with the optional emoji and noise stages switched on."""
    chosen = [s for s in ALL_STAGES
              if not ((s == "collapse_emoji" and not emoji) or (s == "strip_noise" and not noise))]
    return tuple(chosen)


GUARD = "_rules_apply"


def apply_rules_guarded(df: DataFrame, col: str, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Apply ordered regex replacements, skipping rows where none can match.

    One combined pattern finds out whether any rule matches the input; if
    none does, no replacement happens and so no later rule can match either,
    which makes skipping exact.  Rows with a match get every rule in order.
    """
    if not rules:
        return df
    out = df.withColumn(GUARD, F.coalesce(
        F.regexp_like(F.col(col), F.lit(text.any_of([p for p, _ in rules]))), F.lit(False)))
    for pattern, replacement in rules:
        out = out.withColumn(col, F.when(F.col(GUARD), F.regexp_replace(
            F.col(col), pattern, replacement)).otherwise(F.col(col)))
    return out.drop(GUARD)


def clean_messages(df: DataFrame, lexicons: Lexicons, col: str = "message",
                   out_col: str = "text", stages: Sequence[str] = DEFAULT_STAGES) -> DataFrame:
    """Add the cleaned text beside the original column.

    One projection per stage, all built-in expressions: they fuse into one
    whole-stage-codegen pipeline with no shuffle and no Python worker.  The
    multi-rule stages (emoticons, slang) skip rows where no rule matches.
    """
    out = df.withColumn(out_col, F.col(col))
    for name in stages:
        if name == "tag_emoticons":
            out = apply_rules_guarded(out, out_col, text.emoticon_passes())
        elif name == "tag_slang":
            out = apply_rules_guarded(out, out_col, text.slang_passes(lexicons.slang))
        else:
            out = out.withColumn(out_col, stage_function(name, lexicons)(F.col(out_col)))
    return out

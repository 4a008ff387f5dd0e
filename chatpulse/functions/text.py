"""Chat-text cleaning stages as native column expressions.

Each stage maps a string Column to a string Column, so a whole cleaning chain
is one projection: no shuffle, no Python worker, inside whole-stage codegen.

Regex notes.  Java regex differs from Unicode-aware regex engines in three
ways that matter for Vietnamese chat: `\\w` and `\\s` are ASCII unless `(?U)`
is set, `\\b` has its own idea of a word character, and `(?i)` folds ASCII
only unless `(?u)` is set.  The stages therefore spell word characters out as
`[\\p{L}\\p{N}_]` (letters, digits, underscore; combining marks are not word
characters) and build word boundaries from lookarounds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}_]"
NOT_WORD_BEFORE = rf"(?<!{WORD})"
NOT_WORD_AFTER = rf"(?!{WORD})"
# White space: Unicode White_Space plus the four ASCII separators (0x1C-0x1F)
# that string splitting also treats as white space.
SPACE = r"[\s\x{1C}-\x{1F}]"

LAUGH = " <LAUGH> "
SAD = " <SAD> "

# Emoticon rules, applied in this order, case-insensitively, with no word
# boundaries; later rules see earlier output.
EMOTICON_RULES: tuple[tuple[str, str], ...] = (
    (r"[:=\-]-?\)+", LAUGH),          # :)  =)) -)
    (r"[:=\-]-?\]+", LAUGH),          # :]  =]]
    (r"xd+", LAUGH),                  # xD  xDDD
    (r"\^\^|\^_\^", LAUGH),           # ^^  ^_^
    (r":>+", LAUGH),                  # :>  :>>
    (r"haha+", LAUGH),                # haha, hahaaa
    (r"hihi+", LAUGH),                # hihi, hihiii
    (r"kk+", LAUGH),                  # kk, kkkk
    (r"(?:[:=]-?\(+)+", SAD),         # :(  =((  :-(:(
    (r":<+", SAD),                    # :<  :<<
    (r"t_t|tt_tt|;_;|tot", SAD),      # T_T  TT_TT  ;_;  ToT
    (r":'\(", SAD),                   # :'(
    (r"huhu+", SAD),                  # huhu, huhuuu
    (r"hix+", SAD),                   # hix, hixxx
)

# Letters whose runs are cut to two: a-z plus the Vietnamese lower-case
# letters đ ă â ê ô ơ ư and every precomposed lower-case vowel with a tone mark.
REPEATABLE_LETTERS = (
    "abcdefghijklmnopqrstuvwxyz"
    "đăâêôơư"
    "áàảãạắằẳẵặấầẩẫậéèẻẽẹếềểễệíìỉĩịóòỏõọốồổỗộớờởỡợúùủũụứừửữựýỳỷỹỵ"
)

TAGS = ("<INTENSITY>", "<PROFANITY>", "<LAUGH>", "<SAD>")


def fold_case(c: Column) -> Column:
    """NULL or empty gives ''; otherwise Unicode lower case."""
    return F.lower(F.coalesce(c, F.lit("")))


def strip_urls(c: Column) -> Column:
    """Delete 'http' or 'www' and the non-space run after it, even mid-word."""
    return F.regexp_replace(c, r"(?U)(?:http|www)[^\s\x{1C}-\x{1F}]+", "")


def strip_mentions(c: Column) -> Column:
    """Delete '@' with the word after it (also inside e-mail addresses)."""
    return F.regexp_replace(c, rf"@{WORD}+", "")


def emoticon_rule_patterns() -> list[tuple[str, str]]:
    """(Java pattern, tag) per emoticon rule, in order."""
    return [(f"(?iu){pattern}", tag) for pattern, tag in EMOTICON_RULES]


# Emoticon rules that can run as one alternation pass each, in order.  Within
# a block no rule's match can contain the first character of an earlier
# rule's match, so a leftmost-first single pass picks the same matches as one
# pass per rule.  Rule 14 ('hix+') can contain the 'x' that starts rule 3
# ('xd+'), so it keeps a pass of its own.
EMOTICON_BLOCKS = ((0, 1, 2, 3, 4, 5, 6, 7), (8, 9, 10, 11, 12), (13,))


def emoticon_passes() -> list[tuple[str, str]]:
    """(Java pattern, tag) per pass: equal to applying the rules one by one."""
    return [("(?iu)" + any_of([EMOTICON_RULES[i][0] for i in block]),
             EMOTICON_RULES[block[0]][1])
            for block in EMOTICON_BLOCKS]


def any_of(patterns: Sequence[str]) -> str:
    """One pattern that finds a match wherever any of `patterns` would."""
    return "|".join(f"(?:{p})" for p in patterns)


def tag_emoticons(c: Column) -> Column:
    """Replace laughing and sad emoticons by space-padded tags, rule by rule."""
    out = c
    for pattern, tag in emoticon_rule_patterns():
        out = F.regexp_replace(out, pattern, tag)
    return out


def collapse_letters(c: Column) -> Column:
    """Cut a run of one repeated lower-case letter to two copies.

    The lookahead (a lower-case letter followed by itself) rejects almost
    every position with one property test before the long letter class is
    tried; every repeatable letter is lower case, so the result is the same.
    """
    return F.regexp_replace(c, f"(?=(\\p{{Ll}})\\1)([{REPEATABLE_LETTERS}])\\2+", "$2$2")


def collapse_emoji(c: Column) -> Column:
    """Cut a run of one repeated code point at or above U+10000 to one copy."""
    return F.regexp_replace(c, r"([\x{10000}-\x{10FFFF}])\1+", "$1")


def strip_noise(c: Column) -> Column:
    """Blank every character that is not a word character, white space, one of
    < > ! ? - + ( ) [ ], or a code point at or above U+10000."""
    return F.regexp_replace(c, r"(?U)[^\p{L}\p{N}_\s\x{1C}-\x{1F}<>!?\-+()\[\]\x{10000}-\x{10FFFF}]",
                            " ")


def squeeze_spaces(c: Column) -> Column:
    """Every white-space run becomes one space; both ends are trimmed."""
    return F.regexp_replace(F.regexp_replace(c, f"(?U){SPACE}+", " "), r"^ | $", "")


def tokens(c: Column) -> Column:
    """White-space separated tokens; empty text gives no tokens, NULL gives NULL.

    Every stage refers to its input exactly once, so chaining stages keeps
    the expression tree linear in the number of stages.
    """
    return F.filter(F.split(squeeze_spaces(c), " "), lambda w: w != "")


def look_up(word: Column, mapping: Mapping[str, object]) -> Column:
    """The value of a word in a literal mapping, or NULL.

    Spark searches a map key by key, so the words are grouped by their first
    character and only those of one group are compared.
    """
    groups: dict[str, list[Column]] = {}
    for key, value in mapping.items():
        groups.setdefault(key[:1], []).extend((F.lit(key), F.lit(value)))
    if not groups:
        return F.lit(None)
    nested = F.create_map(*[x for first, pairs in groups.items() for x in (F.lit(first), F.create_map(*pairs))])
    return F.try_element_at(F.try_element_at(nested, F.left(word, F.lit(1))), word)


def map_tokens(c: Column, mapping: Mapping[str, str], lower_lookup: bool) -> Column:
    """Replace whole tokens found in `mapping` (looked up lower-cased when
    `lower_lookup`), keep the rest, and join with single spaces."""
    def one(w: Column) -> Column:
        return F.coalesce(look_up(F.lower(w) if lower_lookup else w, mapping), w)

    return F.array_join(F.transform(tokens(c), one), " ")


def map_gamer_terms(c: Column, gamer: Mapping[str, str]) -> Column:
    """Gaming terms, matched on the lower-cased token, to their meaning."""
    return map_tokens(c, gamer, lower_lookup=True)


def map_teencode(c: Column, teencode: Mapping[str, str]) -> Column:
    """Chat abbreviations, matched exactly, to standard words."""
    return map_tokens(c, teencode, lower_lookup=False)


def _is_word_char(ch: str) -> bool:
    return ch == "_" or ch.isalnum()


def slang_pattern(term: str) -> str:
    """Java pattern for one slang term: word boundary, the term, repeats of its
    last character, word boundary; case-insensitive (Unicode)."""
    first, last = term[0], term[-1]
    start = NOT_WORD_BEFORE if _is_word_char(first) else f"(?<={WORD})"
    end = NOT_WORD_AFTER if _is_word_char(last) else f"(?={WORD})"
    literal = "".join(_quote_char(ch) for ch in term)
    return f"(?iu){start}{literal}{_quote_char(last)}*{end}"


def _quote_char(ch: str) -> str:
    if ch.isalnum() or ch == "_":
        return ch
    if ch == " ":
        return " "
    return "\\x{%X}" % ord(ch)


def java_replacement(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


def slang_rule_patterns(slang: Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    """(Java pattern, replacement) per slang term, in lexicon order."""
    return [(slang_pattern(term), java_replacement(tag)) for term, tag in slang if term]


def _norm_word(word: str) -> str:
    # Lower case with a trailing run of the last letter cut to one letter, so
    # words that a repeated-last-letter match could equate compare equal.
    w = word.lower()
    return w.rstrip(w[-1]) + w[-1] if w else w


def _whole_word_term(term: str, tags: Sequence[str]) -> bool:
    tag_words = {t.strip("<>").lower() for t in tags}
    words = term.split(" ")
    return (_is_word_char(term[0]) and _is_word_char(term[-1]) and "" not in words
            and not any(w.lower() in tag_words for w in words))


def _can_join(block: list[tuple[str, str]], term: str, tag: str,
              tags: Sequence[str]) -> bool:
    """True when `term` can share one alternation pass with the earlier terms
    of `block`: same replacement, whole words at both ends, and no inner word
    of `term` that could line up with the first word of an earlier term (the
    only way a later match could start first and overlap an earlier one)."""
    if block[0][1] != tag or not _whole_word_term(term, tags):
        return False
    inner = {_norm_word(w) for w in term.split(" ")[1:]}
    return all(_whole_word_term(t, tags) and _norm_word(t.split(" ")[0]) not in inner
               for t, _ in block)


def slang_passes(slang: Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    """(Java pattern, replacement) per pass, equal to one pass per term.

    Consecutive terms are merged into one alternation while `_can_join`
    holds; any other term gets a pass of its own.
    """
    tags = sorted({tag for _, tag in slang})
    blocks: list[list[tuple[str, str]]] = []
    for term, tag in slang:
        if not term:
            continue
        if blocks and _can_join(blocks[-1], term, tag, tags):
            blocks[-1].append((term, tag))
        else:
            blocks.append([(term, tag)])
    return [("(?iu)" + any_of([slang_pattern(t).removeprefix("(?iu)") for t, _ in block]),
             java_replacement(block[0][1])) for block in blocks]


def tag_slang(c: Column, slang: Sequence[tuple[str, str]]) -> Column:
    """Replace slang terms, in lexicon order, by their tag; later terms see
    earlier output.  One regex per term keeps the sequential meaning exact."""
    out = c
    for pattern, tag in slang_rule_patterns(slang):
        out = F.regexp_replace(out, pattern, tag)
    return out


def collapse_words(c: Column) -> Column:
    """A word followed by single-space copies of itself becomes one word."""
    return F.regexp_replace(c, f"{NOT_WORD_BEFORE}({WORD}+)(?: \\1{NOT_WORD_AFTER})+", "$1")


def tidy_tags(c: Column) -> Column:
    """'< word >' becomes '<word>' for one word between angle brackets."""
    return F.regexp_replace(c, f"(?U)<{SPACE}*({WORD}+){SPACE}*>", "<$1>")


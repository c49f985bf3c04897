"""Column expressions for the text forms of titles, link lines and rankings.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that a Java String.trim() removes: everything up to U+0020.
JAVA_TRIM_CLASS = r"[\x00-\x20]"
# Separators of target tokens: the characters of the regular expression \s
# (space, tab, LF, VT, FF, CR). A no-break space is not one of them.
TOKEN_SEPARATOR = r"[ \t\n\x0B\f\r]+"
# An id as decimal text: optional sign, ASCII digits. Unlike $, \z does not match before a final line break.
DECIMAL_ID = r"^[+-]?[0-9]+\z"
# Any number of ids that surely fit 64 bits. The possessive *+ keeps Java from recursing once per id.
SHORT_IDS = rf"^[+-]?[0-9]{{1,18}}(?:{TOKEN_SEPARATOR}[+-]?[0-9]{{1,18}})*+\z"

# Reasons for rejecting a link line, in the order they are tested.
NO_COLON = "no_colon"
BAD_SOURCE = "bad_source"
NO_TARGETS = "no_targets"
BAD_TARGET = "bad_target"


def java_trim(col: Column) -> Column:
    """Strip characters up to U+0020 at both ends, as Java's String.trim() does."""
    return F.btrim(col, F.lit("".join(map(chr, range(0x21)))))


def parse_id(text: Column) -> Column:
    """A signed 64-bit id from decimal text, or null when the text is not exactly one."""
    return F.when(text.rlike(DECIMAL_ID), text.try_cast("bigint"))


def link_line_parts(value: Column) -> dict[str, Column]:
    """Split a raw link line ``src: dst dst ...`` into its parsed parts.

    Returns columns ``has_colon``, ``src`` (null if the source is not an id),
    ``target_field`` (the trimmed text between the first and the next colon),
    ``targets`` (parsed tokens; an element is null where a token is not an id)
    and ``reason`` (null for a valid line).
    """
    has_colon = F.instr(value, ":") > 0
    src = parse_id(F.substring_index(value, ":", 1))
    target_field = java_trim(F.split_part(value, F.lit(":"), F.lit(2)))
    tokens = F.split(target_field, TOKEN_SEPARATOR)
    # Nearly all lines pass one test as a whole, which is much faster than one per token.
    plain = target_field.rlike(SHORT_IDS)
    targets = F.when(plain, tokens.cast("array<bigint>")).otherwise(F.transform(tokens, parse_id))
    targets_ok = plain | F.forall(targets, lambda t: t.isNotNull())
    reason = (
        F.when(~has_colon, F.lit(NO_COLON))
        .when(src.isNull(), F.lit(BAD_SOURCE))
        .when(target_field == "", F.lit(NO_TARGETS))
        .when(~targets_ok, F.lit(BAD_TARGET))
    )
    return {
        "has_colon": has_colon,
        "src": src,
        "target_field": target_field,
        "targets": targets,
        "reason": reason,
    }


def rank_sort_key(rank: Column) -> Column:
    """The rank rounded to 12 significant digits, used to order rankings.

    Ranks within rounding of each other compare equal, so their order falls to
    the page id and does not depend on the last bits of a floating-point sum.
    """
    return F.format_string("%.11e", rank).cast("double")


def java_double_text(rank: Column) -> Column:
    """A double as Java prints it: shortest round-trip digits, ``1.0E-4`` below 10^-3."""
    return rank.cast("string")


def ranking_line(title: Column, rank: Column) -> Column:
    """One ranking line: ``(title,rank)``, the title unescaped."""
    return F.concat(F.lit("("), title, F.lit(","), java_double_text(rank), F.lit(")"))

"""Address standardization applied before geocoding camera addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered literal replacements applied to the upper-cased address, as the
# camera programme's geocoding step applies them.  They are kept as written:
# " HW" also matches inside " HWY" (giving "HWYY"), "JONES FALLS" fires before
# its two longer forms, and the travel directions are removed anywhere, even
# inside a word.
DEFAULT_ADDRESS_RULES: tuple[tuple[str, str], ...] = (
    (" BLK ", " "),
    (" BLOCK ", " "),
    ("JONES FALLS", "I-83"),
    ("JONES FALLS EXPWY", "I-83"),
    ("JONES FALLS EXPRESSWAY", "I-83"),
    ("BLKLOCH", "LOCH"),
    (" HW", " HWY"),
    (" SB", ""),
    (" NB", ""),
    (" WB", ""),
    (" EB", ""),
)

# A street number followed by a one-letter direction ("100 N " or "100 N. ")
# spells the direction out, tried in this order.
DEFAULT_DIRECTION_WORDS: tuple[tuple[str, str], ...] = (
    ("N", "NORTH"),
    ("S", "SOUTH"),
    ("E", "EAST"),
    ("W", "WEST"),
)


def standardize_address(
    c: str | Column,
    rules: tuple[tuple[str, str], ...] = DEFAULT_ADDRESS_RULES,
    directions: tuple[tuple[str, str], ...] = DEFAULT_DIRECTION_WORDS,
) -> Column:
    """Upper-case, apply ``rules`` in order, then expand a leading direction."""
    out = F.upper(F.col(c) if isinstance(c, str) else c)
    for search, replacement in rules:
        out = F.replace(out, F.lit(search), F.lit(replacement))
    for letter, word in directions:
        out = F.regexp_replace(out, rf"^([0-9]*) {letter}\.? ", rf"$1 {word} ")
    return out

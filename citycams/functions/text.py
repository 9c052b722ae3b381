"""Text cleaning and number parsing, all as built-in Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from values: tab, line breaks, vertical tab, form feed,
# the information separators U+001C-U+001F, space, U+0085, no-break space,
# U+1680, U+2000-U+200A, line and paragraph separators, U+202F, U+205F, U+3000.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Strip white space (spaces, tabs, Unicode spaces) from both ends.

    ``F.trim`` only removes the space character, so tabs would survive it;
    ``btrim`` over the full white-space set needs no regular expression.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c: str | Column) -> Column:
    """Empty text becomes null; everything else is kept as it is."""
    c = _col(c)
    return F.when(c != "", c)


def collapse_spaces(c: str | Column) -> Column:
    """Runs of spaces become one space and the ends are trimmed."""
    return trim_ws(F.regexp_replace(_col(c), r" {2,}", " "))


def accounting_amount(c: str | Column, null_as_zero: bool = True) -> Column:
    """Accounting notation to ``decimal(12,2)``.

    ``$`` , ``,`` and ``)`` are deleted and ``(`` becomes a minus sign, so
    ``($1,234.50)`` is -1234.50.  A null amount is 0.00; text that still is no
    number gives null.
    """
    c = _col(c)
    cleaned = trim_ws(F.translate(c, "($,)", "-"))
    parsed = cleaned.try_cast("decimal(12,2)")
    if null_as_zero:
        return F.when(c.isNull(), F.lit(0).cast("decimal(12,2)")).otherwise(parsed)
    return parsed


def grouped_integer(c: str | Column, to: str = "bigint") -> Column:
    """A count written with thousands separators (``1,234``) as an integer."""
    return trim_ws(F.translate(_col(c), ",", "")).try_cast(to)


def whole_number(c: str | Column, to: str = "int") -> Column:
    """A numeric cell (``1234``, ``1234.0``) truncated to an integer type.

    Workbook exports write integers as floats; casting through a decimal keeps
    ``1234.0`` while an integer cast alone would reject it.
    """
    return trim_ws(_col(c)).try_cast("decimal(38,10)").try_cast(to)


def integer_text(c: str | Column) -> Column:
    """The integer value of a code as decimal text: ``0123.0`` is ``123``."""
    return whole_number(c, "bigint").cast("string")


def leading_location_id(c: str | Column) -> Column:
    """Leading digits of a ``'<code> - <address>'`` label as a bigint.

    ``All Locations`` is 0; a label without leading digits gives null.
    """
    c = _col(c)
    digits = F.regexp_extract(c, r"^([0-9]+)", 1)
    return (
        F.when(c == "All Locations", F.lit(0).cast("bigint"))
        .when(digits != "", digits.try_cast("decimal(38,0)").try_cast("bigint"))
    )


def split_location_label(c: str | Column) -> tuple[Column, Column]:
    """Split ``'<code> - <description>'`` once, at the first ``' - '``.

    Returns (code, rest); rest keeps any further ``' - '`` and is null when the
    separator is missing.
    """
    parts = F.split(_col(c), " - ", 2)
    return F.get(parts, 0), F.get(parts, 1)

"""Text column expressions: whitespace stripping, value replacement, status labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, en quad through hair space (U+2000 to U+200A), line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")

# The four misspelt cities of the sales export and their correct spellings.
CITY_CORRECTIONS = {
    "Glen Waverly": "Glen Waverley",
    "Gensve": "Geneva",
    "Aaarhus": "Aarhus",
    "Tsawassen": "Tsawwassen",
}

# Order statuses that count as a closed deal (compared lower-cased).
CLOSED_STATUSES = ("shipped", "resolved")

# Three-class status label: lower-cased status with '-' read as a space.
STATUS_CLASSES = {
    "shipped": 2, "resolved": 2,          # won
    "on hold": 1, "in progress": 1,       # pending
    "cancelled": 0, "disputed": 0,        # lost
}


def strip_white_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.trim(_col(col), F.lit(WHITE_SPACE))


def replace_values(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Whole-value, case-sensitive replacement; other values pass through."""
    c = _col(col)
    expr = None
    for old, new in mapping.items():
        expr = (F.when(c == old, F.lit(new)) if expr is None
                else expr.when(c == old, F.lit(new)))
    return c if expr is None else expr.otherwise(c)


def is_closed(status: Column | str) -> Column:
    """1 when the lower-cased status is shipped or resolved, else 0 (null too)."""
    return F.when(F.lower(_col(status)).isin(*CLOSED_STATUSES), 1).otherwise(0)


def status_class(status: Column | str) -> Column:
    """0 lost, 1 pending, 2 won; null for unknown or missing statuses."""
    key = F.translate(F.lower(_col(status)), "-", " ")
    expr = None
    for name, cls in STATUS_CLASSES.items():
        expr = F.when(key == name, F.lit(cls)) if expr is None else expr.when(key == name, F.lit(cls))
    return expr.otherwise(F.lit(None).cast("int"))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col

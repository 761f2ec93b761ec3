"""Column expressions that clean and check municipality codes.

A selection file is read as text. Its cells are trimmed of Unicode white
space at both ends and a code is valid when it is exactly seven Unicode
decimal digits (no check digit is tested). Codes are never converted to
numbers, so leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recorte.functions.literals import array_literal

# Cell texts that a CSV reader treats as missing values (the pandas
# defaults). They are compared with the raw cell, before any trimming.
CSV_NULL_MARKS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Characters for which Python's str.isspace() is true, as a Java regex
# class: ASCII controls 9-13 and 28-31, space, NEL, no-break space, Ogham
# space, the general-punctuation spaces, line and paragraph separators,
# narrow no-break, medium mathematical and ideographic space.
WHITESPACE_CLASS = (
    r"[\t\n\u000B\f\r\u001C-\u001F \u0085\u00A0\u1680\u2000-\u200A"
    r"\u2028\u2029\u202F\u205F\u3000]"
)

_EDGE_WHITESPACE = rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"
_SEVEN_DECIMAL_DIGITS = r"\A\p{Nd}{7}\z"


def strip_unicode_space(col: Column | str) -> Column:
    """Remove Unicode white space at both ends; inner space is kept."""
    return F.regexp_replace(_col(col), _EDGE_WHITESPACE, "")


def is_null_mark(col: Column | str) -> Column:
    """True for a null cell or one whose raw text is a CSV null mark."""
    c = _col(col)
    return c.isNull() | F.array_contains(array_literal(CSV_NULL_MARKS), c)


def is_municipality_code(col: Column | str) -> Column:
    """Exactly seven Unicode decimal digits."""
    return _col(col).rlike(_SEVEN_DECIMAL_DIGITS)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col

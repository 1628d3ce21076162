"""Parse missing-value markers, numbers, keys and labels from the feed's string columns."""

from __future__ import annotations

import math
import string
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in a CSV field (the pandas convention).
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

SECTOR_LENGTH = 3

_NUMBER = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_CODE_PREFIX_PATTERN = r" \[[^\]\n]*+(?=\])"
# The lookbehind anchors matches to the start of a whitespace run, which keeps matching time linear.
_BRACKETED = r"(?U)(?<!\s)\s* \[[^\n]*\]"


@cache
def _missing_marker_literals() -> list[Column]:
    return [F.lit(marker) for marker in MISSING_MARKERS]


def is_missing(text: Column) -> Column:
    """Return true for nulls, empty strings and missing-value markers. Whitespace-only strings are not missing."""
    return text.isNull() | text.isin(_missing_marker_literals())


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~text.isin(_missing_marker_literals()), text)


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinities (Spark orders NaN above infinity), and null for null input."""
    return F.abs(number) < math.inf


def amount(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation, returning null for anything else.

    A plain cast would also accept ``12d``, ``0x1p3`` and ``Infinity``. Adding zero normalizes ``-0``
    to ``0``, so that equal amounts have the same hash.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & is_finite(number), number + 0.0)


def province_key(dguid: Column) -> Column:
    """Parse the last two characters of a geographic id as an integer, returning null unless they are digits."""
    suffix = F.substring(dguid, -2, 2)
    return F.when(suffix.rlike(r"\A[0-9]+\z"), suffix.try_cast("bigint"))


def industry_code(industry: Column) -> Column:
    """Extract the first bracketed code preceded by a space: an empty string for ``[]``, null if there is none."""
    return F.substr(F.regexp_substr(industry, F.lit(_CODE_PREFIX_PATTERN)), F.lit(3))


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes spaces only."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def industry_label(industry: Column) -> Column:
    """Extract the industry label by removing everything from the first bracket to the last and stripping whitespace."""
    return strip(F.regexp_replace(industry, _BRACKETED, ""))


def industry_sector(code: Column) -> Column:
    """Return the sector prefix of an industry code."""
    return F.substring(code, 1, SECTOR_LENGTH)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Unlike ``lower``, this is locale-independent and preserves the length."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

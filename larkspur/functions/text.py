"""Text helpers: trimming, field splitting, tokenising and byte decoding.

All helpers are built from Spark's own string functions so that they run inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as a regular expression that Java and RE2 read the same way: ASCII whitespace,
# every Unicode separator and NEL.
WHITESPACE_CHAR = r"[\s\p{Z}\x{85}]"
WHITESPACE_RUN = WHITESPACE_CHAR + "+"
# The same characters listed out: ASCII whitespace (tab, line feed, vertical tab, form feed,
# carriage return, space), next line, no-break space, and the Unicode space, line and
# paragraph separators.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
                    + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, other Unicode whitespace).

    Spark's one-argument ``trim`` removes only spaces; here every whitespace character is
    listed, which is much cheaper on long lines than a regular expression.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def has_text(c) -> Column:
    """True when the value holds at least one non-whitespace character (null stays null)."""
    return _col(c).rlike(rf"[^\s\p{{Z}}\x{{85}}]")


def java_split(c, sep: str) -> Column:
    """Split on a literal separator and drop trailing empty fields.

    This is the splitting rule of line-oriented log formats: inner empty fields are kept
    (two separators in a row give an empty field), trailing ones are not, and an empty
    string gives one empty field.
    """
    quoted = re.escape(sep)
    c = _col(c)
    if len(sep) == 1:
        trimmed = F.rtrim(c, F.lit(sep))
    else:
        trimmed = F.regexp_replace(c, f"(?:{quoted})+$", "")
    return F.when(c == "", F.array(F.lit(""))).otherwise(F.split(trimmed, quoted))


def split_fields(c, sep: str) -> Column:
    """Split on a literal separator, keeping every field (trailing empty ones included)."""
    return F.split(_col(c), re.escape(sep))


def field(arr: Column, i: int) -> Column:
    """Field ``i`` (0-based) of an array, or null when the array is shorter."""
    return F.get(arr, i)


def tokens(c, pattern: str = WHITESPACE_RUN) -> Column:
    """Array of the non-empty tokens of a line, split on runs of whitespace.

    Leading, trailing and empty tokens are dropped, so a blank line gives an empty array.
    Case and accents are kept.
    """
    return F.filter(F.split(_col(c), pattern), lambda t: t != "")


def decode_text(c) -> Column:
    """Bytes to UTF-8 text; invalid byte sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(c).cast("string"))

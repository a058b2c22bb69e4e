"""Generic text helpers: character-set splitting and decimal formatting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def char_class(chars: str, negate: bool = False) -> str:
    """A regex character class matching any one of ``chars`` literally."""
    body = "".join(re.escape(c) if c not in "\t\r\n" else
                   {"\t": "\\t", "\r": "\\r", "\n": "\\n"}[c] for c in chars)
    return f"[{'^' if negate else ''}{body}]"


def split_on_chars(col: Column, chars: str) -> Column:
    """Split on any character of ``chars`` and drop empty tokens.

    A separator here is a *set* of characters, not a pattern, and empty tokens
    vanish, so ``split_on_chars(c, ":\\\\")`` splits on colon or backslash.
    Built on ``regexp_extract_all`` of the negated class (plain ``split`` would
    keep empty tokens).  A null input gives null.
    """
    pattern = char_class(chars, negate=True) + "+"
    return F.regexp_extract_all(col, F.lit(pattern), 0)


def decimal_text(col: Column) -> Column:
    """Plain decimal text of a scale-2 decimal: ``-10.50``, ``0.00``.

    Casting a decimal to string never uses an exponent in Spark and keeps the
    scale, so this is a plain cast; kept as a named helper because writers and
    tests rely on the format.
    """
    return col.cast("string")


def strip_leading_zeros(col: Column) -> Column:
    """Remove leading ``0`` characters; an all-zero text becomes ``0``."""
    stripped = F.ltrim(col, F.lit("0"))
    return F.when((stripped == "") & (F.length(col) > 0), F.lit("0")).otherwise(stripped)

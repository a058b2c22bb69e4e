"""Parsing of order lines ``order_id TAB order_amt TAB create_date TAB province_id``.

Rules: every CR and LF anywhere in the line is deleted (a line break inside a
field joins back up), the line is split on TAB with empty tokens dropped, the
first four tokens are the fields and later ones are ignored.  The id, date and
province are kept verbatim; the amount loses surrounding spaces and must be an
ASCII number.  Everything is a built-in expression, so parsing stays inside
whole-stage codegen for batch and streaming alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.schemas import AMOUNT

# ASCII decimal number: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent.  Non-ASCII digits, commas, NaN, Infinity
# and letter suffixes fail this pattern.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Binary floating-point literal as a JVM reads it: the decimal form plus an
# optional type suffix d/D/f/F, or NaN / Infinity with an optional sign.
DOUBLE_PATTERN = (r"^[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)"
                  r"([eE][+-]?[0-9]+)?[dDfF]?)$")

NULL_VALUE = "null_value"
TOO_FEW_FIELDS = "too_few_fields"
BAD_AMOUNT = "bad_amount"


def line_tokens(value: Column) -> Column:
    """Non-empty TAB-separated tokens of a line after deleting CR and LF.

    ``translate`` deletes characters without a regex, but only few lines need it; a
    one-character ``split`` takes the JVM's non-regex fast path; empty tokens are removed.
    """
    broken = value.contains("\r") | value.contains("\n")
    cleaned = F.when(broken, F.translate(value, "\r\n", "")).otherwise(value)
    return F.array_remove(F.split(cleaned, "\t"), "")


def amount_token(tokens: Column) -> Column:
    """The amount token (second field) without surrounding spaces."""
    return F.trim(F.get(tokens, 1))


def decimal_amount(token: Column) -> Column:
    """Amount as DECIMAL(18,2), rounded half up; null when not acceptable.

    ``try_cast`` rounds half up to the target scale and yields null on
    overflow, which rejects magnitudes of 10^16 and more.  An exponent further
    below zero than the token is long leaves nothing before the third decimal;
    such a token is 0.00 without writing out all its digits.  Few tokens have an
    exponent below zero, so only these are searched for it.
    """
    below = F.regexp_extract(token, r"[eE]-0*([0-9]+)$", 1)
    tiny = (F.length(below) > 9) | (below.try_cast("int") > F.length(token) + 2)
    return F.when(token.rlike(DECIMAL_PATTERN),
                  F.when(token.rlike("[eE]-") & tiny, F.lit(0).cast(AMOUNT)).otherwise(token.try_cast(AMOUNT)))


def double_amount(token: Column) -> Column:
    """Amount as DOUBLE with JVM literal rules; null when not acceptable.

    NaN and Infinity (signed) are accepted, a trailing type letter is ignored
    and values beyond the double range become infinite.
    """
    body = F.regexp_replace(token, r"[dDfF]$", "")
    unsigned = F.regexp_replace(body, r"^[+-]", "")
    negative = body.startswith("-")
    special = (F.when(unsigned == "NaN", F.lit(float("nan")))
               .when(unsigned == "Infinity",
                     F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf")))))
    return F.when(token.rlike(DOUBLE_PATTERN),
                  F.coalesce(special, body.try_cast("double")))


def order_amount(tokens: Column, amount: str = "decimal") -> Column:
    """The amount of a tokenized line, null when not acceptable."""
    token = amount_token(tokens)
    return decimal_amount(token) if amount == "decimal" else double_amount(token)


def parse_fields(value: Column, amount: str = "decimal", tokens: Column | None = None,
                 amt: Column | None = None) -> dict[str, Column]:
    """Expressions for the parsed order fields and the reject reason.

    ``amount`` is ``"decimal"`` (exact money, the default) or ``"double"``.
    ``reason`` is null for an accepted line.  ``tokens`` may name a column
    that already holds ``line_tokens(value)``, and ``amt`` one with its
    ``order_amount``, so that both are worked out once per row.
    """
    tokens = line_tokens(value) if tokens is None else tokens
    amt = order_amount(tokens, amount) if amt is None else amt
    reason = (F.when(value.isNull(), F.lit(NULL_VALUE))
              .when(F.size(tokens) < 4, F.lit(TOO_FEW_FIELDS))
              .when(amt.isNull(), F.lit(BAD_AMOUNT)))
    return {
        "order_id": F.get(tokens, 0),
        "order_amt": amt,
        "create_date": F.get(tokens, 2),
        "province_id": F.get(tokens, 3),
        "reason": reason,
    }


def mended_amount(token: Column) -> Column:
    """An amount token that failed, with the usual slips of its writers undone.

    Full-width digits become ASCII digits, one type letter at the end goes, and a comma
    before one or two last digits is a decimal point.
    """
    digits = F.translate(F.trim(token), "０１２３４５６７８９", "0123456789")
    number = F.regexp_replace(digits, "[dDfF]$", "")
    return F.trim(F.when(number.rlike(r"^[+-]?[0-9]+,[0-9]{1,2}$"), F.translate(number, ",", "."))
                  .otherwise(number))

"""Request argument parsing: ``day:tag_province`` keys separated by spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.functions.text import split_on_chars

# Separators as character sets: tokens split on space only; a key splits on
# colon or backslash.
TOKEN_SEPARATORS = " "
KEY_SEPARATORS = ":\\"

# Metric tags of the stored columns: amounts and order counts.
AMOUNT_TAG = "amt"
COUNT_TAG = "num"


def arg_tokens(args: Column) -> Column:
    return split_on_chars(args, TOKEN_SEPARATORS)


def key_parts(token: Column) -> Column:
    return split_on_chars(token, KEY_SEPARATORS)


def tagged_province(qualifier: Column, tag: str) -> Column:
    """Province of a qualifier ``{tag}_P``; null for any other qualifier."""
    prefix = f"{tag}_"
    return F.when(qualifier.startswith(prefix),
                  F.substring(qualifier, len(prefix) + 1, 1 << 30))


def tag_province(province: Column, tag: str) -> Column:
    return F.concat(F.lit(f"{tag}_"), province)

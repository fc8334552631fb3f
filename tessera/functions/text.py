"""Tokenising and word normalisation as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only the space, carriage return and line feed characters separate tokens.
TOKEN_SEPARATOR = "[ \\r\\n]"
# After lower-casing, every character outside a-z is deleted from a token.
NON_WORD = "[^a-z]"


def raw_tokens(line: Column) -> Column:
    """Array of the non-empty pieces of ``line`` cut at space, CR and LF."""
    return F.filter(F.split(line, TOKEN_SEPARATOR), lambda t: t != "")


def normalize_word(token: Column) -> Column:
    """Lower-case, then delete everything but ASCII letters a-z."""
    return F.regexp_replace(F.lower(token), NON_WORD, "")


def normalized_words(line: Column) -> Column:
    """Array of the normalised, non-empty words of ``line`` in order."""
    return F.filter(F.transform(raw_tokens(line), normalize_word), lambda w: w != "")

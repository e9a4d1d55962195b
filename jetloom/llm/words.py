"""Regex patterns and helpers that the operators use to tokenize text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_char_class(characters: str) -> str:
    """Escape each character individually: the JVM uses a lookup table, 4x faster than ranges."""
    return "".join(f"\\x{ord(character):02x}" for character in characters)


_ASCII_NON_ALNUM = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

# Matches runs of any characters except ASCII whitespace.
WORD = f"[^{_to_char_class(string.whitespace)}]+"
# Matches runs of alphanumeric and non-ASCII characters.
BARE_WORD = f"[^{_to_char_class(_ASCII_NON_ALNUM)}]+"
PUNCTUATION = f"[{_to_char_class(string.punctuation)}]+"


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def find_all(text: Column, pattern: str = WORD) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)

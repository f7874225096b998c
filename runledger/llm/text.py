"""Column expressions for text processing."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_count, translate

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def utf8(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, keeping its name. Nulls become empty bytes."""
    return (
        coalesce(col(text_col).cast("string"), lit("")).cast("binary").alias(text_col)
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text_col: str = "text") -> Column:
    """Return the number of words, or 0 for null."""
    return regexp_count(coalesce(text_col, lit("")), lit(WORD_PATTERN)).cast("long")

"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, octet_length, replace, substring, url_decode


def strip_bytes(text: Column, leading: Column | int, trailing: Column | int) -> Column:
    """Strip ASCII characters from both ends by byte offset, avoiding the character scan of a string ``substring``."""
    remaining_length = octet_length(text) - leading - trailing
    return substring(text.cast("binary"), lit(leading) + 1, remaining_length).cast(
        "string"
    )


def decode_path(uri: Column) -> Column:
    """Decode a percent-encoded path from Spark's file metadata."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))

"""Column expressions that parse CSV query files into records and fields.

Spark's CSV reader uses one escape character for all files, pads short records and rewrites line breaks inside
quotes. Query files use different escape characters, are validated by field count and are hashed byte for byte,
so they are parsed with these expressions instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from runledger.functions.text import strip_bytes

BACKSLASH = "\\"
DOUBLE_QUOTE = '"'

# Patterns matching the contents of a quoted field, one per escape character.
_BACKSLASH_ESCAPED_PATTERN = r'(?:[^"\\]+|\\["\\]?+)*+'
_QUOTE_ESCAPED_PATTERN = r'(?:[^"]+|"")*+'


def _dispatch_on_escape(escape: Column, build_expr: Callable[[str], Column]) -> Column:
    return when(escape == BACKSLASH, build_expr(_BACKSLASH_ESCAPED_PATTERN)).otherwise(
        build_expr(_QUOTE_ESCAPED_PATTERN)
    )


def records(content: Column, escape: Column) -> Column:
    """Split file content into non-empty records, in order. An unclosed quote consumes the rest of the file."""

    def split(quoted_pattern: str) -> Column:
        return regexp_extract_all(
            content, lit(rf'(?:"{quoted_pattern}"?+|[^"\r\n]+|\r(?!\n))++'), 0
        )

    return _dispatch_on_escape(escape, split)


def split_raw_fields(record: Column, escape: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if a quote is misplaced or unclosed."""
    prefixed_record = concat(lit(","), record)

    def split(quoted_pattern: str) -> Column:
        field_pattern = f',("{quoted_pattern}"|[^",]*+)'
        return when(
            prefixed_record.rlike(rf"\A(?:{field_pattern})++\z"),
            regexp_extract_all(prefixed_record, lit(field_pattern), 1),
        )

    return _dispatch_on_escape(escape, split)


def unquote(field: Column, escape: Column) -> Column:
    """Unquote and unescape a raw field. Return null if it is empty."""
    unquoted = strip_bytes(field, 1, 1)
    return (
        when(field.isin("", '""'), lit(None))
        .when(~field.startswith(DOUBLE_QUOTE), field)
        .when(escape == BACKSLASH, regexp_replace(unquoted, r'\\(["\\])', "$1"))
        .otherwise(replace(unquoted, lit('""'), lit(DOUBLE_QUOTE)))
    )

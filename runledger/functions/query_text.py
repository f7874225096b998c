"""Pattern-based analysis of query text, without a parser."""

from __future__ import annotations

import operator
import string
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)

from runledger.schemas import XMLA

# Prefixes of the server's internal housekeeping statements.
HOUSEKEEPING_PREFIXES = (
    "/* Virtual query to get the members of a level */",
    "-- statement does not return rows",
)
# Name prefix of the server's pre-aggregated tables, and the LIKE pattern that detects their use.
AGGREGATE_PREFIX = "as_agg_"
AGGREGATE_PATTERN = "%as_agg_%"


def is_housekeeping(text: Column) -> Column:
    return reduce(
        operator.or_, (text.startswith(prefix) for prefix in HOUSEKEEPING_PREFIXES)
    )


def uses_aggregate(text: Column, pattern: str = AGGREGATE_PATTERN) -> Column:
    """Check whether a warehouse statement matches a LIKE pattern (``_`` is a wildcard). Returns false for null."""
    return coalesce(text.like(pattern), lit(False))


def extract_aggregate_names(text: Column) -> Column:
    """Extract the distinct pre-aggregated table names from a warehouse statement."""
    word_char = "[A-Za-z0-9_]"
    return array_distinct(
        regexp_extract_all(
            text, lit(f"(?<!{word_char}){AGGREGATE_PREFIX}{word_char}*+"), 0
        )
    )


def extract_warehouse_tables(text: Column) -> Column:
    """Extract the distinct names that follow FROM or JOIN in a warehouse statement."""
    return array_distinct(
        regexp_extract_all(text, lit(r"(?i)\b(?:FROM|JOIN)\s++([^\s(),;]++)"), 1)
    )


def template(text: Column, language: Column) -> Column:
    """Normalize a query: replace each literal or literal list with ``?``, collapse whitespace and lowercase it."""
    without_strings = when(
        language == XMLA, regexp_replace(text, r'&\[[^\]]*+\]|"[^"]*+"', "?")
    ).otherwise(regexp_replace(text, "'[^']*+'", "?"))
    without_numbers = regexp_replace(without_strings, "(?<![A-Za-z0-9_])[0-9]++", "?")
    single_line = trim(regexp_replace(without_numbers, r"[ \t\r\n]{2,}|[\t\r\n]", " "))
    without_lists = regexp_replace(single_line, r"\?(?:[,. ]*+\?)++", "?")
    return translate(without_lists, string.ascii_uppercase, string.ascii_lowercase)

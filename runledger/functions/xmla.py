"""Extract parts of an XMLA response. Uses regexes because logged responses may not be valid XML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, regexp_extract_all, when

from runledger.functions.digests import digest
from runledger.schemas import REDACTED

_BODY_NAME_PATTERN = r"(?:[^\s<>/:!?]++:)?Body"
_BODY_OPEN_TAG_PATTERN = rf"<{_BODY_NAME_PATTERN}(?:\s[^>]*+)?(?<!/)>"
# The atomic group commits to the first opening tag, so a response without a closing tag is scanned only once.
_BODY_PATTERN = rf"(?s)\A(?>.*?(?={_BODY_OPEN_TAG_PATTERN}))({_BODY_OPEN_TAG_PATTERN}.*</{_BODY_NAME_PATTERN}\s*+>)"

_CELL_PATTERN = r'<Cell CellOrdinal="([0-9]{1,9})"><Value>([^<]*+)</Value>'


def body_hash(response: Column) -> Column:
    """Hash the Body element, excluding the envelope headers that change with every call."""
    body = nullif(regexp_extract(response, _BODY_PATTERN, 1), lit(""))
    return when(response == REDACTED, REDACTED).otherwise(digest(body))


def extract_cells(response: Column) -> Column:
    """Extract the response's cells in document order, as strings for ``cell_ordinal`` and ``cell_value``."""
    return regexp_extract_all(response, lit(_CELL_PATTERN), 0)


def cell_ordinal(cell: Column) -> Column:
    return regexp_extract(cell, _CELL_PATTERN, 1).cast("long")


def cell_value(cell: Column) -> Column:
    return regexp_extract(cell, _CELL_PATTERN, 2)

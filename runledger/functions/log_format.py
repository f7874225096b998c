r"""Parse and format run log lines.

A well-formed line has a prefix (timestamp, level, logger and source line) and a message. The message of a *record*
is a list of ``key=value`` fields, each value either unquoted or single-quoted with backslash escapes::

    2024-04-01 02:00:07 INFO  SqlLogger:104 - run_key='r 1:21' run_id='r 1' rownumber=1 row_text='O\'Hara|3'

Every repeated group in the patterns is possessive, so long payloads cannot cause a stack overflow.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from runledger.functions.text import strip_bytes
from runledger.functions.times import format_utc
from runledger.schemas import LONG, RUN_TABLES, SQL, XMLA

# Log file layout: the logger for each protocol, the timestamp format and the marker for truncated messages.
LOGGERS = {SQL: "SqlLogger", XMLA: "XmlaLogger"}
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TRUNCATION_MARKER = "[...PAYLOAD TRUNCATED...]"

# Every archive column is logged under its own name, except the line's timestamp and the derived body hash.
RECORD_FIELDS = {
    field.name: field.dataType
    for schema in RUN_TABLES.values()
    for field in schema
    if field.name not in ("ts", "body_hash")
}

_IDENTIFIERS = ("run_id", "run_key")

_PREFIX_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d ([A-Z]+) +([A-Za-z0-9]+):(\d{1,9}) - "
)
_KEY_PATTERN = r" \w+="
_VALUE_PATTERN = r"(?:'(?:[^'\\]+|\\.)*+'|[^ ']+)"
_NUMBER_PATTERN = r"-?\d{1,18}"


def extract_log_prefix(line: Column) -> Column:
    """Extract the prefix before the message, or an empty string if the line doesn't match the log layout."""
    return regexp_extract(line, _PREFIX_PATTERN, 0)


def parse_prefix_timestamp(prefix: Column) -> Column:
    """Parse the UTC timestamp in a log prefix. Returns null if the prefix is empty or the date is invalid."""
    utc_text = concat(substring(prefix, 1, len(TIME_FORMAT)), lit("Z"))
    return when(prefix != "", utc_text.try_cast("timestamp"))


def parse_line_parts(line: Column, prefix: Column) -> dict[str, Column]:
    """Parse the level, logger, source line and message, dropping the trailing space added by the log layout."""
    return {
        "level": regexp_extract(prefix, _PREFIX_PATTERN, 1),
        "logger": regexp_extract(prefix, _PREFIX_PATTERN, 2),
        "source_line": regexp_extract(prefix, _PREFIX_PATTERN, 3).try_cast("int"),
        "message": strip_bytes(
            line, octet_length(prefix), line.endswith(" ").cast("int")
        ),
    }


def logger_protocol(logger: Column) -> Column:
    return when(logger == LOGGERS[SQL], SQL).when(logger == LOGGERS[XMLA], XMLA)


def parse_record_values(
    message: Column, key_overrides: Mapping[str, str] | None = None
) -> Column:
    """Parse a message's ``RECORD_FIELDS`` into a string array, with null for each missing field.

    The array itself is null unless the message contains only fields, has both identifiers and has valid numbers.
    ``key_overrides`` maps a column name to its log key, where the two differ.
    """
    padded_message = concat(lit(" "), message)
    keys = resolve_log_keys(key_overrides)
    return coalesce(
        _parse_simple_record(padded_message, keys),
        _parse_general_record(padded_message, keys),
    )


def resolve_log_keys(key_overrides: Mapping[str, str] | None = None) -> dict[str, str]:
    """Map each of the ``RECORD_FIELDS`` to its log key, applying and validating any overrides."""
    keys = {name: name for name in RECORD_FIELDS} | dict(key_overrides or {})
    for name, key in keys.items():
        if name not in RECORD_FIELDS or not re.fullmatch(r"\w+", key, re.ASCII):
            raise ValueError(
                f"A record has no column {name!r} that could be logged as {key!r}."
            )
    return keys


def parse_message_fields(message: Column) -> Column:
    """Return each distinct ``key`` in a message, known or not, with its first ``value`` and a ``repeated`` flag.

    Returns null unless the message consists entirely of ``key=value`` fields.
    """

    def build_fields(tokens: Column) -> Column:
        def build_field(key: Column) -> Column:
            return struct(
                strip_bytes(key, 1, 1).alias("key"),
                _unquote(get(tokens, array_position(tokens, key).cast("int"))).alias(
                    "value"
                ),
                (size(tokens) - size(array_remove(tokens, key)) > 1).alias("repeated"),
            )

        return transform(
            array_distinct(F.filter(tokens, lambda token: token.startswith(" "))),
            build_field,
        )

    return _with_tokens(concat(lit(" "), message), build_fields)


def extract_field_value(message: Column, key: str) -> Column:
    """Extract the first value for ``key``, or null if it is missing. Later fields are not parsed."""
    pattern = rf"(?s)\A(?:(?!{key}=)\w+={_VALUE_PATTERN} )*+{key}=({_VALUE_PATTERN})"
    return _evaluate_once(
        regexp_extract(message, pattern, 1),
        lambda value: when(value != "", _unquote(value)),
    )


def is_number(value: Column) -> Column:
    return value.rlike(rf"\A{_NUMBER_PATTERN}\z")


def _parse_simple_record(padded_message: Column, keys: Mapping[str, str]) -> Column:
    """Parse the common case in one regex match: known keys only, in column order, no empty or escaped values."""
    pattern = ""
    for name, data_type in RECORD_FIELDS.items():
        value_pattern = f"({_NUMBER_PATTERN})" if data_type == LONG else r"'([^'\\]+)'"
        pattern += (
            f" {keys[name]}={value_pattern}"
            if name in _IDENTIFIERS
            else f"(?: {keys[name]}={value_pattern})?+"
        )
    # These values never contain a quote, so it is a safe delimiter. An unmatched message keeps its leading space.
    replacement = "".join(f"'${group}" for group in range(1, len(keys) + 1))

    def extract_values(parts: Column) -> Column:
        return when(
            parts[0] == "",
            transform(
                F.slice(parts, 2, len(keys)), lambda part: when(part != "", part)
            ),
        )

    return _evaluate_once(
        split(regexp_replace(padded_message, rf"\A{pattern}\z", replacement), "'"),
        extract_values,
    )


def _parse_general_record(padded_message: Column, keys: Mapping[str, str]) -> Column:
    """Parse any record, using the first value for each key."""

    def extract_first_values(tokens: Column) -> Column:
        key_tokens = lit([f" {key}=" for key in keys.values()])
        positions = transform(
            key_tokens, lambda key: array_position(tokens, key).cast("int")
        )
        return transform(
            positions,
            lambda position: when(position > 0, _unquote(get(tokens, position))),
        )

    def null_if_invalid(values: Column) -> Column:
        fields = [
            (name, data_type, values[index])
            for index, (name, data_type) in enumerate(RECORD_FIELDS.items())
        ]
        id_checks = [value != "" for name, _, value in fields if name in _IDENTIFIERS]
        numeric_checks = [
            value.isNull() | is_number(value)
            for _, data_type, value in fields
            if data_type == LONG
        ]
        return when(reduce(operator.and_, id_checks + numeric_checks), values)

    return _with_tokens(
        padded_message,
        lambda tokens: _evaluate_once(extract_first_values(tokens), null_if_invalid),
    )


def _with_tokens(padded_message: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to a message's alternating key and value tokens, or return null if it has non-field text.

    Key tokens keep their leading space. No value token starts with one, so a payload is never mistaken for a key.
    """
    tokens = regexp_extract_all(
        padded_message, lit(f"(?s){_KEY_PATTERN}|{_VALUE_PATTERN}"), 0
    )
    return when(
        padded_message.rlike(rf"(?s)\A(?:{_KEY_PATTERN}{_VALUE_PATTERN})++\z"),
        _evaluate_once(tokens, func),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating the expensive ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _unquote(value: Column) -> Column:
    inner = strip_bytes(value, 1, 1)
    escape_prefix = r"(?<!\\)((?:\\\\)*+)\\"
    with_newlines = regexp_replace(
        regexp_replace(inner, escape_prefix + "n", "$1\n"), escape_prefix + "r", "$1\r"
    )
    return (
        when(~value.startswith("'"), value)
        .when(value.contains("\\"), regexp_replace(with_newlines, r"(?s)\\(.)", "$1"))
        .otherwise(inner)
    )


def quote(text: Column) -> Column:
    """Escape and quote a string as a single-line log value."""
    for character, escaped in (
        ("\\", r"\\"),
        ("'", r"\'"),
        ("\n", r"\n"),
        ("\r", r"\r"),
    ):
        text = replace(text, lit(character), lit(escaped))
    return concat(lit("'"), text, lit("'"))


def format_log_line(protocol: str, source_line: int, columns: Sequence[str]) -> Column:
    """Format a row as a log line with timestamp ``ts`` and the non-null ``columns`` that are record fields."""
    fields = [
        concat(
            lit(f"{name}="),
            col(name).cast("string") if data_type == LONG else quote(col(name)),
        )
        for name in columns
        if (data_type := RECORD_FIELDS.get(name))
    ]
    logger_prefix = lit(f" INFO  {LOGGERS[protocol]}:{source_line} - ")
    return concat(
        format_utc("ts", TIME_FORMAT), logger_prefix, concat_ws(" ", *fields), lit(" ")
    )

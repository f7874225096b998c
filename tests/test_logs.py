"""Tests for log parsing and inspection. All lines are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import gzip
import random
import re

import pytest
from pyspark.sql.functions import col

from runledger.functions.xmla import body_hash
from runledger.operators import log_inspection
from runledger.operators.log_records import parse_lines
from tests.support import create_log_lines_df, log_line, sha256, create_table_df, values

LOG_ID_FIELDS = "run_id='r' run_key='k'"


def collect_in_line_order(df, *columns):
    return [row[1:] for row in values(df, "line_no", *columns)]


def test_classifies_lines_by_kind(spark):
    expected_kinds = {
        log_line(LOG_ID_FIELDS): "record",
        log_line(LOG_ID_FIELDS).rstrip(): "record",
        log_line(
            "run_id=r run_key=k session_id='-12' session_id=oops other='x'"
        ): "record",
        log_line(LOG_ID_FIELDS) + " ": "malformed",
        log_line(f"{LOG_ID_FIELDS}  status=x"): "malformed",
        log_line(f"{LOG_ID_FIELDS} status="): "malformed",
        log_line(f"{LOG_ID_FIELDS} status=a'b'"): "malformed",
        log_line(f"{LOG_ID_FIELDS} error='cut off\\'"): "malformed",
        log_line(f"{LOG_ID_FIELDS} rownumber=+1", logger="XmlaLogger"): "malformed",
        log_line(f"{LOG_ID_FIELDS} rownumber='1\\n'"): "malformed",
        log_line(f"{LOG_ID_FIELDS} end_ms={'1' * 19}"): "malformed",
        log_line("run_id='' run_id='r' run_key='k'"): "malformed",
        log_line(LOG_ID_FIELDS, logger="Launcher"): "other",
        log_line(LOG_ID_FIELDS).replace("03-01", "02-30"): "unframed",
        log_line(LOG_ID_FIELDS).replace("00:00:00", "00:00:60"): "unframed",
        " " + log_line(LOG_ID_FIELDS): "unframed",
        "": "unframed",
    }
    assert (
        dict(
            values(
                parse_lines(create_log_lines_df(spark, a=expected_kinds)),
                "line",
                "kind",
            )
        )
        == expected_kinds
    )


def test_values_are_unescaped_and_payloads_are_not_parsed_as_fields(spark):
    cases = {
        r"'it\'s status=\'FAILED\''": "it's status='FAILED'",
        r"'D:\\new\\\n\r\q'": "D:\\new\\\n\rq",
        r"bare\n=1": "bare\\n=1",
        "' status=FAILED '": " status=FAILED ",
        "''": "",
        "'" + r"x\'\\" * 200_000 + "'": "x'\\" * 200_000,
    }
    parsed_df = parse_lines(
        create_log_lines_df(
            spark, a=[log_line(f"error={value} {LOG_ID_FIELDS}") for value in cases]
        )
    )
    assert collect_in_line_order(parsed_df, "error", "status") == [
        (text, None) for text in cases.values()
    ]


def scan_fields(message: str) -> dict[str, str] | None:
    """Reference parser: return the first value for each key, or None if the message is malformed."""
    fields, remaining = {}, " " + message
    while remaining:
        field_match = re.match(
            r" ([A-Za-z0-9_]+)=(?:'((?:[^'\\]|\\.)*)'|([^ ']+))", remaining, re.DOTALL
        )
        if not field_match:
            return None
        key, quoted, unquoted = field_match.groups()
        escapes = {"n": "\n", "r": "\r"}
        fields.setdefault(
            key,
            unquoted
            or re.sub(
                r"(?s)\\(.)", lambda match: escapes.get(match[1], match[1]), quoted
            ),
        )
        remaining = remaining[field_match.end() :]
    return fields


def test_parser_matches_reference_on_random_messages(spark):
    rng = random.Random(6)
    tokens = [
        " error=",
        " error='",
        " rownumber=",
        " x=",
        *"''''\\\\ =nr1-",
        "\u2028",
        "\x00",
        "$1",
        "\U0001f600",
    ]
    messages = [
        "run_key='k' run_id='r'"
        + "".join(rng.choices(tokens[:4]) + rng.choices(tokens, k=n % 7))
        for n in range(20_000)
    ]
    expected = []
    for fields in map(scan_fields, messages):
        row_number = fields and fields.get("rownumber")
        is_valid = fields and (
            row_number is None or re.fullmatch("-?[0-9]+", row_number)
        )
        expected.append(
            ("record", fields.get("error"), row_number and int(row_number))
            if is_valid
            else ("malformed", None, None)
        )
    parsed_df = parse_lines(create_log_lines_df(spark, a=map(log_line, messages)))
    assert collect_in_line_order(parsed_df, "kind", "error", "rownumber") == expected
    assert 2_000 < expected.count(("malformed", None, None)) < 18_000


def test_custom_key_mapping(spark):
    lines_df = create_log_lines_df(
        spark, a=[log_line("testRun='0042' run_key=k run_id=ignored")]
    )
    assert values(parse_lines(lines_df, {"run_id": "testRun"}), "run_id") == ["0042"]
    assert values(log_inspection.list_run_ids(lines_df, "testRun"), "run_id") == [
        "0042"
    ]
    with pytest.raises(ValueError, match="runid"):
        parse_lines(lines_df, {"runid": "testRun"})


def test_body_hash_covers_only_outermost_body(spark):
    bodies = {
        '<e><h>1</h><s:Body a="/">\nx</s:Body></e>': '<s:Body a="/">\nx</s:Body>',
        "<BodyPart/><Body>a</Body><Body>b</Body >c": "<Body>a</Body><Body>b</Body >",
        "<body></body><NoBody></NoBody>": None,
        "</Body>" + "<Body>" * 50_000: None,
    }
    lines_df = create_log_lines_df(spark, a=[*bodies, "REDACTED"]).withColumn(
        "hash", body_hash(col("line"))
    )
    assert collect_in_line_order(lines_df, "hash") == [
        *((body and sha256(body),) for body in bodies.values()),
        ("REDACTED",),
    ]


def test_truncation_counts_code_points_and_threshold_is_inclusive(spark):
    emoji = "\U0001f600"
    marker = "[...PAYLOAD TRUNCATED...]"
    truncated_df = log_inspection.truncate_payloads(
        create_log_lines_df(
            spark, a=[log_line(emoji * n) for n in (1_999, 2_000, 2_001)]
        )
    )
    assert collect_in_line_order(truncated_df, "file_message", "console_message") == [
        (emoji * 1_999, emoji * 1_999),
        *[(f"{emoji * 2_000} {marker}", marker)] * 2,
    ]


def test_traces_and_lag_span_blocks_but_not_files(spark):
    lines_df = create_table_df(
        spark,
        "run_log_lines",
        [
            (
                "a",
                65_535,
                log_line(f"{LOG_ID_FIELDS} error='e'", second=500, level="ERROR"),
            ),
            ("a", 65_536, " first"),
            ("a", 200_000, ""),
            ("a", 300_000, "second "),
            ("a", 400_000, log_line(LOG_ID_FIELDS, second=379)),
            ("a", 400_001, "after an INFO line"),
            ("a", 500_000, log_line(LOG_ID_FIELDS, second=380, level="ERROR")),
            ("b", 1, "in another file"),
        ],
    )
    traces_df = log_inspection.error_traces(lines_df)
    assert collect_in_line_order(traces_df, "trace_lines", "trace") == [
        (2, " first\nsecond "),
        (0, None),
    ]
    assert values(
        log_inspection.file_health(lines_df), "log_file", "late", "max_lag_s"
    ) == [("a", 1, 121), ("b", 0, None)]

"""Tests for WARC archiving. All pages and records are synthetic, and some are intentionally corrupt."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit
from pyspark.sql.types import BinaryType

from runledger.llm import warc_archive
from runledger.llm.queries import archived_pages
from runledger.llm.warc_archive import (
    read_archive,
    read_warc_files,
    write_archive,
    write_warc_files,
)
from runledger.llm.warc_records import parse_page_records, build_page_records
from runledger.schemas import LONG, TEXT, build_schema
from runledger.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_input_rows,
    with_conflicting_columns,
)
from tests.support import values

METADATA_COLUMNS = ("payload_bytes", "payload_digest", "record_type", "refers_to")
PAGE_SCHEMA = build_schema(page_id=LONG, url=TEXT, html=TEXT)


def expected_record_metadata(pages: dict, min_revisit_bytes: int = 0) -> dict:
    payloads = {page_id: (html or "").encode() for page_id, html in pages.items()}
    latest_ids = {
        payload: page_id
        for page_id, payload in sorted(payloads.items())
        if len(payload) >= min_revisit_bytes
    }
    return {
        page_id: (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *(
                ("response", None)
                if latest_ids.get(payload, page_id) == page_id
                else ("revisit", latest_ids[payload])
            ),
        )
        for page_id, payload in payloads.items()
    }


def record(block: bytes, fields: bytes = b"content-type:  Application/HTTP") -> bytes:
    return b"WARC/1.0\r\n%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


def create_records_df(spark, records):
    return with_conflicting_columns(
        create_local_df(
            spark,
            [(raw_record,) for raw_record in records],
            build_schema(record=BinaryType()),
        )
    )


def test_record_metadata_matches_reference_on_sample_pages(spark, folders):
    pages = {
        row["page_id"]: row["html"]
        for row in read_input_rows(folders["sf0.01"], "pages")
    }
    assert collect_by_id(
        archived_pages(spark, folders["sf0.01"]), *METADATA_COLUMNS, key="page_id"
    ) == expected_record_metadata(pages)


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_edge_case_pages_yield_valid_records_and_revisits_refer_to_latest(
    spark, tmp_path, min_revisit_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n",
        "é" * 2_000_000,
    ] * 3
    urls = [
        None,
        "",
        "http://example.org/é x\r\n\r\nWARC-Refers-To: <urn:page:1>",
        "http://example.org/",
        "a b",
    ]
    rows = [
        (page_id, urls[page_id % len(urls)], html)
        for page_id, html in enumerate(texts, start=-3)
    ]
    pages_df = with_conflicting_columns(
        create_local_df(spark, [*rows, rows[5], (None, None, "x")], PAGE_SCHEMA)
    )
    write_archive(
        build_page_records(pages_df, min_revisit_bytes=min_revisit_bytes), str(tmp_path)
    )
    records_df = read_archive(spark, str(tmp_path))
    expected = expected_record_metadata(
        {page_id: html for page_id, _, html in rows}, min_revisit_bytes
    )
    assert (
        collect_by_id(parse_page_records(records_df), *METADATA_COLUMNS, key="page_id")
        == expected
    )
    for raw_record in values(records_df, "record"):
        header, block = raw_record.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        page_id = int(re.sub(r"[^-\d]", "", fields["WARC-Record-ID"]))
        assert fields["WARC-Payload-Digest"] == f"sha1:{expected[page_id][1]}"


def test_external_records_round_trip_exactly_through_archive_and_warc_files(
    spark, tmp_path
):
    image = bytes(range(256))
    records = [
        record(b"HTTP/1.1 200 \xe9\xff\r\nDate: %d\r\n\r\n%s" % (day, image))
        for day in (1, 1, 2)
    ]
    records += [record(image, b"WARC-Type: resource"), record(b"a\r\n\r\nb", b"X: y")]
    records += [record(b""), record(b"HTTP/1.1 cut\r\n")]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    write_archive(
        read_warc_files(spark, str(tmp_path / "crawl.warc.gz")),
        str(tmp_path / "archive"),
    )
    assert sorted(
        pq.read_table(tmp_path / "archive/payloads")["payload"].to_pylist()
    ) == [b"", image, b"a\r\n\r\nb"]
    for compression in ("gzip", "none"):
        write_warc_files(
            read_archive(spark, str(tmp_path / "archive")),
            str(tmp_path / compression),
            compression,
        )
        assert values(
            read_warc_files(spark, str(tmp_path / compression)), "record"
        ) == sorted(records)


def test_malformed_records_are_stored_unchanged(spark, tmp_path):
    fragments = [
        b"",
        b"\r\n",
        b"\r\n\r\n",
        b"WARC/1.1\r\n\r\nno tail",
        b"\xff no header",
    ]
    write_archive(create_records_df(spark, [None, *fragments]), str(tmp_path))
    assert values(read_archive(spark, str(tmp_path)), "record") == sorted(fragments)


def test_hash_collisions_and_corrupt_data_fail_the_job(spark, tmp_path, monkeypatch):
    records_df = create_records_df(
        spark, [record(b"one", b"X: y"), record(b"two", b"X: y")]
    )
    write_archive(records_df, str(tmp_path / "good"))
    payloads = pq.read_table(tmp_path / "good/payloads")
    (tmp_path / "bad/payloads").mkdir(parents=True)
    (tmp_path / "bad/headers").symlink_to(tmp_path / "good/headers")
    pq.write_table(
        payloads.set_column(1, "payload", pa.array([b"one", b"one"])),
        tmp_path / "bad/payloads/0.parquet",
    )
    with pytest.raises(PySparkException, match="damaged payload"):
        read_archive(spark, str(tmp_path / "bad")).collect()
    (tmp_path / "cut.warc").write_bytes(record(b"payload")[:-6])
    with pytest.raises(PySparkException, match="Damaged WARC record"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()
    monkeypatch.setattr(warc_archive, "strong_digest", lambda payload: lit(b"weak"))
    with pytest.raises(ValueError, match="same SHA-256"):
        write_archive(records_df, str(tmp_path / "colliding"))


def test_empty_table(spark, tmp_path):
    write_archive(
        build_page_records(create_local_df(spark, [], PAGE_SCHEMA)), str(tmp_path)
    )
    assert parse_page_records(read_archive(spark, str(tmp_path))).count() == 0

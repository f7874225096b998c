"""Serialize pages to WARC 1.1 records (ISO 28500) in a binary ``record`` column, and parse them back."""

from __future__ import annotations

from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    decode,
    least,
    left,
    lit,
    lpad,
    make_valid_utf8,
    nullif,
    octet_length,
    position,
    regexp_extract,
    replace,
    sha2,
    substring,
    translate,
    unhex,
    when,
)

from runledger.llm.steps import lookup, deduplicate_by_id, store
from runledger.llm.text import utf8

BLANK_LINE = "\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URI = "\x00\t\n\r "


def build_page_records(
    pages: DataFrame, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0
) -> DataFrame:
    """Build one WARC ``record`` per page (``page_id``, ``url``, ``html``), with ``date`` as the capture time.

    The payload is the UTF-8 encoded HTML, or empty if ``html`` is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the highest page ID gets the response record and the others get revisit
    records that refer to it. Whitespace in URLs is percent-encoded, and a null or empty URL falls back to the page's URN.
    """
    pages = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select("page_id", "url", utf8("html"))
    payload_size = octet_length("html")
    large_pages = pages.where(payload_size >= min_revisit_bytes)
    digests = store(
        large_pages.select("page_id", strong_digest(col("html")).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), count("*").alias("pages")
    )
    duplicates = lookup(digests, store(originals.where(col("pages") > 1)), "digest")
    revisits = duplicates.where(col("page_id") != col("original"))
    pages = lookup(
        pages, store(revisits.select("page_id", "original")), "page_id", "left"
    )

    is_revisit = col("original").isNotNull()
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": payload_size,
        },
    )
    payload = when(is_revisit, lit(b"")).otherwise(col("html"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": coalesce(
            _escape_uri(nullif("url", lit(""))), _urn("page_id")
        ),
        "WARC-Payload-Digest": concat(lit("sha1:"), _base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("original"),
        "Content-Type": lit("application/http;msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(payload),
    }
    record = concat(
        _build_header("WARC/1.1", warc_fields),
        http_header,
        payload,
        lit(BLANK_LINE.encode()),
    )
    return pages.withColumn("sha1", F.sha1("html")).select(record.alias("record"))


def split_records(records: DataFrame) -> DataFrame:
    """Split each record losslessly into ``head`` (the WARC header and any HTTP header), ``payload`` and ``tail``.

    Null records are dropped. A record with no header terminator is returned entirely in ``head``.
    """
    record = col("record")
    text = col("text")
    separator_len = len(BLANK_LINE)
    # Latin-1 has one character per byte, so character offsets in the text equal byte offsets in the record.
    df = records.where(record.isNotNull()).select(
        "record", decode(record, "ISO-8859-1").alias("text")
    )
    has_tail = substring(record, -separator_len, separator_len) == lit(
        BLANK_LINE.encode()
    )
    df = df.withColumn(
        "end", octet_length(record) - when(has_tail, separator_len).otherwise(0)
    )

    def find_header_end(offset: Column) -> Column:
        separator_pos = position(lit(BLANK_LINE), text, offset + 1)
        return least(nullif(separator_pos, lit(0)) + separator_len - 1, col("end"))

    header_end = col("cut")
    is_http = left(text, header_end).rlike(
        r"(?i)\r\nContent-Type:[ \t]*application/http"
    )
    df = df.withColumn("cut", find_header_end(lit(0)))
    df = df.withColumn(
        "cut", when(is_http, find_header_end(header_end)).otherwise(header_end)
    )
    return df.select(
        substring(record, lit(1), header_end).alias("head"),
        substring(record, header_end + 1, col("end") - header_end).alias("payload"),
        substring(record, col("end") + 1, lit(separator_len)).alias("tail"),
    )


def parse_page_records(records: DataFrame) -> DataFrame:
    """Parse records produced by ``build_page_records``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page), ``payload_bytes`` and
    ``payload_digest`` (Base32 SHA-1). The last two are computed from the response record's payload and are null if
    that record is missing.
    """
    header_text = make_valid_utf8(col("head").cast("string"))

    def extract_field(name: str) -> Column:
        return nullif(regexp_extract(header_text, rf"\r\n{name}: ([^\r]*)", 1), lit(""))

    def extract_page_id(name: str) -> Column:
        return regexp_extract(extract_field(name), r"^<urn:page:(.+)>$", 1).try_cast(
            "long"
        )

    parsed = split_records(records).select(
        extract_page_id("WARC-Record-ID").alias("page_id"),
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("WARC-Type").alias("record_type"),
        extract_page_id("WARC-Refers-To").alias("refers_to"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    parsed = store(parsed)
    is_revisit = col("refers_to").isNotNull()
    responses = parsed.where(~is_revisit)
    payload_metadata = responses.select(
        col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    revisits = (
        parsed.where(is_revisit)
        .drop("payload_bytes", "payload_digest")
        .join(payload_metadata, "refers_to", "left")
    )
    return responses.unionByName(revisits).withColumn(
        "payload_digest", _base32(col("payload_digest"))
    )


def strong_digest(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header to bytes, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(BLANK_LINE)).cast(
        "binary"
    )


def _urn(id_column: str) -> Column:
    return concat(lit("urn:page:"), col(id_column).cast("string"))


def _record_id(id_column: str) -> Column:
    return concat(lit("<"), _urn(id_column), lit(">"))


def _escape_uri(url: Column) -> Column:
    for character in _UNSAFE_IN_URI:
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return url


def _base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 Base32, in 40-bit chunks."""
    chunks = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(
        concat(*chunks), (digits + ascii_uppercase)[:32], ascii_uppercase + "234567"
    )

"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import re

from pyspark.sql.functions import col

from runledger.llm.bloom_cascade import build_cascade
from runledger.llm.queries import URL_RULES, url_verdicts
from runledger.llm.url_filter import drop_blocked, classify_urls, create_rule_table
from runledger.schemas import LONG, TEXT, build_schema
from runledger.sources.tables import create_local_df
from tests.llm.support import (
    ascii_lower,
    collect_by_id,
    read_input_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, values

VERDICT_COLUMNS = ("host", "path", "rule", "verdict")


def expected_verdict(url: str | None, rules, default: str = "allow") -> tuple:
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, default))


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, build_schema(page_id=LONG, url=TEXT))
    )


def test_classifies_sample_pages_without_joins_or_python_udfs(spark, folders):
    result_df = url_verdicts(spark, folders["sf0.1"])
    expected = {
        row["page_id"]: expected_verdict(row["url"], URL_RULES)
        for row in read_input_rows(folders["sf0.1"], "pages")
    }
    assert collect_by_id(result_df, *VERDICT_COLUMNS, key="page_id") == expected
    assert not re.search("Join|Exchange|Python|Arrow", physical_plan(result_df))


def test_handles_edge_case_urls_and_conflicting_rules(spark):
    rules = [*URL_RULES, ("allow", "a.org", ""), ("allow", "org", "/f")]
    rules += [("allow", "b.org", "/x"), ("block", "b.org", "/x")]
    hosts = [
        "net",
        "a.NET",
        "planet",
        "x.Example.net",
        "anexample.net",
        "a.net:80",
        "a.net.",
        "",
    ]
    hosts += ["É.org", "a.org", "b.org"]
    paths = [
        "",
        "/",
        "/en",
        "/en/1?x",
        "/EN/",
        "?/en/",
        "#/",
        "/fr/\n",
        "/fx",
        "/xy",
        "/?u=http://a.net/",
    ]
    urls = [
        None,
        "",
        "a.net/",
        "://.net/",
        "http://" + "a." * 50_000 + "net/" + "x/" * 50_000,
    ]
    urls += [f"https://{host}{path}" for host in hosts for path in paths]
    result_df = classify_urls(
        create_pages_df(spark, enumerate(urls)),
        create_rule_table(spark, rules),
        default="block",
    )
    assert collect_by_id(result_df, *VERDICT_COLUMNS, key="page_id") == {
        page_id: expected_verdict(url, rules, "block")
        for page_id, url in enumerate(urls)
    }


def test_handles_invalid_rules_duplicate_rows_and_empty_tables(spark):
    pages_df = create_pages_df(
        spark, [(None, "http://a.net/x"), (1, "http://a.net/y"), (1, "http://a.net/y")]
    )
    rules_df = create_rule_table(
        spark,
        [
            ("block", None, "/"),
            ("block", "", ""),
            (None, "net", "/"),
            ("block", "A.net", "x"),
        ],
    )
    assert values(classify_urls(pages_df, rules_df), "page_id", "rule") == [
        (None, "a.net/x"),
        (1, None),
        (1, None),
    ]
    assert (
        values(classify_urls(pages_df, create_rule_table(spark, [])), "verdict")
        == ["allow"] * 3
    )
    assert classify_urls(create_pages_df(spark, []), rules_df).count() == 0


def test_drop_blocked_preserves_input_columns_without_a_join(spark):
    allowed = [
        (None, "http://a.com/"),
        (1, None),
        (2, "http://example.net/en/"),
        (2, "http://example.net/en/"),
    ]
    pages_df = create_pages_df(
        spark,
        [*allowed, (2, "http://example.net/fr/"), (3, "http://a.example.com/de/x")],
    )
    filtered_df = drop_blocked(pages_df, create_rule_table(spark, URL_RULES))
    assert_same_rows(filtered_df, create_pages_df(spark, allowed))
    assert not re.search("Join|Exchange|Python", physical_plan(filtered_df))
    assert values(
        drop_blocked(pages_df, create_rule_table(spark, URL_RULES), default="block"),
        "page_id",
    ) == [2, 2]


def test_multilevel_bloom_cascade_is_exact_on_its_universe(spark):
    universe_df = spark.range(100_000).withColumn("key", col("id").cast("string"))
    is_member = col("id") % 20 == 0
    cascade = build_cascade(universe_df.where(is_member), universe_df, error_rate=0.05)
    assert (
        len(cascade.levels) >= 4
        and 64 * sum(len(level.words) for level in cascade.levels) < 16 * 5_000
    )
    assert universe_df.where(cascade.contains(col("key")) != is_member).count() == 0

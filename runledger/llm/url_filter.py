"""Filter URLs by host and path allow/block rules using Bloom filter cascades. Uses DataFrame functions only.

Each rule is keyed by ``host + path``. A URL's candidate keys combine a suffix of its host with a prefix of its path.
The cascades are built over all candidate keys in the corpus, so membership tests are exact. Pages are classified
map-side, with no join or shuffle, regardless of host skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from runledger.llm.bloom_cascade import build_cascade
from runledger.llm.text import ascii_lower

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of ``(verdict, host, path)`` rules."""
    rule_array = array(
        *(struct(*(lit(value).cast("string") for value in rule)) for rule in rules)
    )
    typed_rules = rule_array.cast(
        "array<struct<verdict string, host string, path string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and the ``verdict`` for each row of ``pages``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches its host and all subdomains when its path
    is a prefix of the URL's; an empty or null path matches any path. The longest rule takes precedence, then the
    longest host. A rule listed with both verdicts blocks. Rules with no host or an unknown verdict are ignored.

    The host spans from the first ``://`` to the next ``/``, ``?`` or ``#``, includes the port, and is ASCII-lowercased.
    A null URL or one without ``://`` has an empty host and path. If no rule matches, the verdict is ``default``. Rows
    are classified independently, including duplicates and null ids. ``pages`` must not change until the result is read.
    """
    return _apply_rules(pages, col("page_id"), rules, default)


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the pages that ``classify_urls`` allows, preserving all columns. Requires a ``url`` column but no id."""
    classified_df = _apply_rules(pages, struct("*").alias("page"), rules, default)
    return classified_df.where(col("verdict") == ALLOW).select("page.*")


def _apply_rules(
    pages: DataFrame, passthrough_col: Column, rules: DataFrame, default: str
) -> DataFrame:
    """Return ``passthrough_col``, ``host``, ``path``, ``rule`` and ``verdict`` for each page."""
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default must be {ALLOW} or {BLOCK}.")
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    urls = pages.select(
        passthrough_col, ascii_lower(host).alias("host"), path.alias("path")
    )
    keyed_rules = _with_rule_keys(rules)
    candidate_keys = _candidate_join_keys(keyed_rules)
    rule_cascade = build_cascade(
        keyed_rules, urls.select(explode(candidate_keys).alias("key"))
    )
    block_cascade = build_cascade(
        keyed_rules.where(col("verdict") == BLOCK), keyed_rules
    )

    def precedence(key: Column) -> Column:
        return struct(
            length(key), length(substring_index(key, "/", 1)), key.alias("key")
        )

    rule = col("rule")
    best_match = array_max(
        transform(F.filter(candidate_keys, rule_cascade.contains), precedence)
    )["key"]
    verdict = (
        when(rule.isNull(), default)
        .when(block_cascade.contains(rule), BLOCK)
        .otherwise(ALLOW)
    )
    return urls.withColumn("rule", best_match).withColumn("verdict", verdict)


def _with_rule_keys(rules: DataFrame) -> DataFrame:
    """Return each valid rule's ``verdict``, ``key`` and shape: host label count (``labels``) and path ``length``."""
    host = ascii_lower(col("host"))
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    return rules.where(
        col("verdict").isin(ALLOW, BLOCK) & (host != "") & ~host.contains("/")
    ).select(
        "verdict",
        concat(host, path).alias("key"),
        size(split(host, r"\.")).alias("labels"),
        length(path).alias("length"),
    )


def _candidate_join_keys(rules: DataFrame) -> Column:
    """Build a URL's candidate key for each rule shape. The shape count is bounded by rule length, not rule count."""
    shapes = sorted(rules.select("labels", "length").distinct().collect())
    label_counts, path_lengths = (
        array(*(lit(shape[i]) for shape in shapes)).cast("array<int>") for i in (0, 1)
    )

    def build_key(n_labels: Column, path_length: Column) -> Column:
        return concat(
            call_function("substring_index", col("host"), lit("."), -n_labels),
            left("path", path_length),
        )

    return array_distinct(zip_with(label_counts, path_lengths, build_key))

"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from runledger.llm.steps import BROADCAST_SETTING
from runledger.schemas import LONG, TEXT, build_schema
from runledger.sources.tables import create_local_df

DOCUMENT_SCHEMA = build_schema(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00",
    "É é É",
    "a\u00a0b\u2003c",
    "😀 " * 30,
    "ß" * 700,
    "a\n\n\nb\r\n",
]
NO_BROADCAST_CONF = {
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Column names that the operators use internally or that need quoting.
CONFLICTING_COLUMNS = [
    "position",
    "size",
    "kept",
    "key",
    "score",
    "document",
    "chosen",
    "rule",
    "host",
    "number",
    "digest",
    "a.b",
]


def generate_text(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "tur", "en", "sha", "ré", "po"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame from null-padded (id, text, lang, source) rows, plus conflicting columns."""
    padded_rows = [(*row, None, None)[: len(DOCUMENT_SCHEMA)] for row in rows]
    return with_conflicting_columns(
        create_local_df(spark, padded_rows, DOCUMENT_SCHEMA).repartition(3)
    )


def create_dirty_corpus(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a corpus keyed by list index, plus a duplicate row, a duplicate id with null text and a null-id row."""
    last_id = len(texts) - 1
    return corpus(
        spark,
        [
            *enumerate(texts),
            (last_id, texts[last_id]),
            (last_id, None),
            (None, texts[last_id]),
        ],
    )


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Map each id to its column value (a tuple for multiple columns), asserting that ids are unique."""
    rows = [
        tuple(row.values()) for row in df.select(key, *columns).toArrow().to_pylist()
    ]
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def read_input_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()

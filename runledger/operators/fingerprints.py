"""Row fingerprints for comparing query results without their raw values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from runledger.functions.digests import digest, encode_row
from runledger.operators.ordered import Order, sort_globally, number_rows


def fingerprint_rows(df: DataFrame) -> DataFrame:
    """Pack each row into a ``row`` struct and add its ``row_text`` and ``row_hash``. Accepts any schema."""
    return _with_fingerprint(_pack_into_struct(df))


def hash_result_rows(df: DataFrame, order_by: Order = ()) -> DataFrame:
    """Return the ``fingerprint_rows`` columns plus a one-based ``rownumber``.

    Rows are numbered by ``order_by`` if given, otherwise in input order.
    """
    ordered = sort_globally(df, order_by) if order_by else df
    return _with_fingerprint(number_rows(_pack_into_struct(ordered), "rownumber"))


def _pack_into_struct(df: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct, suffixing duplicate column names with their position."""
    lowercase_names = [name.lower() for name in df.columns]
    unique_names = [
        name if lowercase_names.count(name.lower()) == 1 else f"{name}#{position}"
        for position, name in enumerate(df.columns, start=1)
    ]
    return df.toDF(*unique_names).select(struct("*").alias("row"))


def _with_fingerprint(packed: DataFrame) -> DataFrame:
    fields = (
        (col("row")[field.name], field.dataType)
        for field in packed.schema["row"].dataType
    )
    return packed.withColumn("row_text", encode_row(fields)).withColumn(
        "row_hash", digest("row_text")
    )

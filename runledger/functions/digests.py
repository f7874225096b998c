"""Column expressions for hashing query text and result rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    map_entries,
    md5,
    octet_length,
    sha2,
    sort_array,
    substr,
    substring,
    to_json,
    transform,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    CharType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    TimestampType,
    VarcharType,
    VariantType,
)

_MD5_LENGTH = 32
_NULL_MARKER = "N"
_AS_BYTES, _AS_TEXT = b"b", b"t"


def digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of the UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


def legacy_digest(text: Column | str) -> Column:
    """Return the MD5 digest that legacy runs use to identify queries and rows."""
    return md5(text)


def is_legacy_digest(value: Column | str) -> Column:
    """Check whether a stored digest is MD5, based on its length. Return false for null."""
    return length(value).eqNullSafe(_MD5_LENGTH)


def pack_digest(value: Column) -> Column:
    """Pack a hex digest into tagged binary to halve its shuffle size. Other strings are tagged and stored verbatim."""
    is_hex = value.rlike(r"\A[0-9a-f]++\z") & (octet_length(value) % 2 == 0)
    return when(is_hex, concat(lit(_AS_BYTES), unhex(value))).otherwise(
        concat(lit(_AS_TEXT), value.cast("binary"))
    )


def unpack_digest(packed: Column) -> Column:
    """Restore the original string from the output of ``pack_digest``."""
    format_tag = substring(packed, 1, 1)
    payload = substr(packed, lit(2))
    return when(format_tag == lit(_AS_BYTES), lower(F.hex(payload))).otherwise(
        payload.cast("string")
    )


def encode_row(fields: Iterable[tuple[Column, DataType]]) -> Column:
    """Serialize a row to a canonical string.

    Two rows with the same schema have the same encoding if and only if all their fields are equal. Strings are
    length-prefixed, so no value can be mistaken for a delimiter or the null marker. The encoding is independent of
    column names, map entry order, the sign of zero and the session time zone.
    """
    return concat_ws("|", *(_encode(value, data_type) for value, data_type in fields))


def _encode(value: Column, data_type: DataType) -> Column:
    return when(value.isNull(), _NULL_MARKER).otherwise(
        _encode_non_null(value, data_type)
    )


def _encode_non_null(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType() | CharType() | VarcharType():
            return _prefix_with_length(value.cast("string"))
        case VariantType():
            return _prefix_with_length(to_json(value, {"timeZone": "UTC"}))
        case FloatType() | DoubleType():
            return when(value == 0, "0.0").otherwise(value.cast("string"))
        case TimestampType():
            return unix_micros(value).cast("string")
        case BinaryType():
            return concat(lit("0x"), F.hex(value))
        case StructType():
            fields = ((value[field.name], field.dataType) for field in data_type)
            return concat(lit("("), encode_row(fields), lit(")"))
        case ArrayType():
            return _join_in_brackets(
                transform(value, lambda item: _encode(item, data_type.elementType))
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            encoded_entries = transform(
                map_entries(value), lambda entry: _encode(entry, entry_type)
            )
            return _join_in_brackets(sort_array(encoded_entries))
        case _:
            return value.cast("string")


def _prefix_with_length(text: Column) -> Column:
    return concat(length(text).cast("string"), lit(":"), text)


def _join_in_brackets(items: Column) -> Column:
    return concat(lit("["), array_join(items, "|"), lit("]"))

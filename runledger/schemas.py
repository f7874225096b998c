"""Schema definitions for every table that the library reads or stores."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build an all-nullable schema from the fields of ``bases`` followed by ``columns``, deduplicated by name."""
    inherited = {field.name: field.dataType for base in bases for field in base}
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in (inherited | columns).items()
        ]
    )


# Well-known column values.
SQL, XMLA = PROTOCOLS = ("sql", "xmla")
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
REDACTED = "REDACTED"
USER_SERVICE = "user-query"

HISTORY_TABLES = {
    "queries": build_schema(
        query_id=TEXT, service=TEXT, query_language=TEXT, query_text=TEXT
    ),
    "query_results": build_schema(
        query_id=TEXT, succeeded=BOOLEAN, finished=TIMESTAMP, result_size=LONG
    ),
    "queries_planned": build_schema(
        query_id=TEXT, cube_name=TEXT, project_id=TEXT, planning_started=TIMESTAMP
    ),
    "subqueries": build_schema(query_id=TEXT, subquery_text=TEXT),
}

_EXECUTION_SCHEMA = build_schema(
    run_key=TEXT,
    run_id=TEXT,
    model=TEXT,
    query_name=TEXT,
    source_query_id=TEXT,
    query_hash=TEXT,
    status=TEXT,
    session_id=LONG,
)
_HEADER_SCHEMA = build_schema(
    _EXECUTION_SCHEMA,
    ts=TIMESTAMP,
    duration_ms=LONG,
    start_ms=LONG,
    end_ms=LONG,
    error=TEXT,
)
RESULT_ROW_SCHEMA = build_schema(rownumber=LONG, row_hash=TEXT, row_text=TEXT)

RUN_TABLES = {
    "sql_headers": build_schema(
        _HEADER_SCHEMA, test_name=TEXT, concurrent_users=LONG, rows_returned=LONG
    ),
    "sql_details": build_schema(_EXECUTION_SCHEMA, RESULT_ROW_SCHEMA),
    "xmla_headers": _HEADER_SCHEMA,
    "xmla_responses": build_schema(
        _EXECUTION_SCHEMA, response_hash=TEXT, body_hash=TEXT, response=TEXT
    ),
}

LINE_LOCATION_SCHEMA = build_schema(log_file=TEXT, line_no=LONG)
# Provenance columns linking an archived row to its log line. Null for rows that didn't come from a log.
LINE_PROVENANCE_SCHEMA = build_schema(LINE_LOCATION_SCHEMA, ts=TIMESTAMP)
ARCHIVE_TABLES = {
    **{
        name: build_schema(schema, LINE_PROVENANCE_SCHEMA)
        for name, schema in RUN_TABLES.items()
    },
    "sql_logs": build_schema(
        RUN_TABLES["sql_headers"], RESULT_ROW_SCHEMA, LINE_PROVENANCE_SCHEMA, kind=TEXT
    ),
}

QUERY_FILE_SETTINGS_SCHEMA = build_schema(
    file_name=TEXT, model=TEXT, protocol=TEXT, has_header=BOOLEAN, escape_char=TEXT
)

FILE_TABLES = {
    "run_log_lines": build_schema(LINE_LOCATION_SCHEMA, line=TEXT),
    "query_files": build_schema(QUERY_FILE_SETTINGS_SCHEMA, content=TEXT),
}

SETTINGS_TABLES = {
    "model_settings": build_schema(model=TEXT, redact=BOOLEAN),
    "run_pairs": build_schema(pair_id=LONG, protocol=TEXT, run_a=TEXT, run_b=TEXT),
}

# The sales star schema, limited to the columns that the cube uses.
STAR_TABLES = {
    "lineitem": build_schema(
        l_orderkey=LONG,
        l_partkey=LONG,
        l_quantity=DOUBLE,
        l_extendedprice=DOUBLE,
        l_discount=DOUBLE,
        l_tax=DOUBLE,
        l_shipdate=TIMESTAMP_NTZ,
    ),
    "orders": build_schema(
        o_orderkey=LONG, o_custkey=LONG, o_totalprice=DOUBLE, o_orderpriority=TEXT
    ),
    "customer": build_schema(c_custkey=LONG, c_nationkey=INT, c_mktsegment=TEXT),
    "part": build_schema(p_partkey=LONG, p_name=TEXT, p_retailprice=DOUBLE),
    "nation": build_schema(n_nationkey=INT, n_name=TEXT, n_regionkey=INT),
    "region": build_schema(r_regionkey=INT, r_name=TEXT),
}

TABLES = {
    **HISTORY_TABLES,
    **RUN_TABLES,
    **FILE_TABLES,
    **SETTINGS_TABLES,
    **STAR_TABLES,
}

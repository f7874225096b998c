"""Small, seeded edge-case tables with nulls, duplicates, ties, boundary values and orphaned foreign keys.

All data is synthetic, and some log lines and query files are intentionally malformed.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from runledger.functions.query_text import HOUSEKEEPING_PREFIXES
from runledger.plans.periods import AS_OF
from runledger.schemas import INT, TIMESTAMP_NTZ, RUN_TABLES, TABLES, TEXT, build_schema
from tests.support import append_rows, md5, sha256

SCHEMAS = {
    **TABLES,
    "lineitem": build_schema(TABLES["lineitem"], l_linenumber=INT, l_returnflag=TEXT),
    "orders": build_schema(
        TABLES["orders"], o_orderstatus=TEXT, o_orderdate=TIMESTAMP_NTZ
    ),
    "customer": build_schema(TABLES["customer"], c_name=TEXT),
}
MODELS = [
    "retail_orders",
    "retail_orders",
    "retail_orders",
    "Retail_Orders",
    "Énergie/2 %41+",
    "",
    "007",
]
RUN_IDS = ["007", "7", "rc 2/hotfix", "Prüf 'lauf'", "x" * 300]
TEXTS = [
    "SELECT 1",
    "select  1 ",
    "SELECT t1.a, 2.5 FROM t1 WHERE b IN ('x', 'O''Hara', 12) AND c = 'open",
    'SELECT {[A].&[1], [A].&["]} ON 0 FROM "É" WHERE &[open',
    'SELECT "a\\b",\r\n\t\\"c"" \rFROM t\n',
    " \U0001f600 leading and trailing\u00a0 ",
    "\uffff\u2028after the last plane's start",
    "\U0001f600",
    "xy",
    "",
    "w" * 100,
    "\U0001f600" * 101,
    *(f"{prefix} SELECT 2" for prefix in HOUSEKEEPING_PREFIXES),
    f" {HOUSEKEEPING_PREFIXES[1]}",
]
SUBQUERIES = [
    "FROM fact",
    "FROM AS_AGG_1",
    "from canvas.agg\n",
    "as_agg",
    "x.as_agg_",
    "FROM has_agg_1 JOIN éas_agg_0",
]
DURATIONS = [
    -5,
    0,
    1,
    30,
    100,
    100,
    160,
    169,
    170,
    183,
    999,
    1000,
    5999,
    6000,
    20000,
    33999,
    6001,
    120000,
]
RESPONSES = [
    '<s:Envelope><s:Header>1</s:Header><s:Body a="b">\n<Cell CellOrdinal="0"><Value>1</Value></s:Body ></s:Envelope>',
    '<s:Envelope><s:Header>2</s:Header><s:Body a="b">\n<Cell CellOrdinal="0"><Value>1</Value></s:Body ></s:Envelope>',
    '<Body><Cell CellOrdinal="00"><Value></Value><Cell CellOrdinal="0"><Value>1</Value></Body></Body>',
    '<Body><Cell CellOrdinal="1"><Value>a\nb</Value><Cell CellOrdinal="1234567890"><Value>9</Value></Body>',
    "<BodyPart></BodyPart><body></body>",
    "</Body><Body>",
    "REDACTED",
]
LINE_CORRUPTIONS = [
    lambda line: line[: len(line) // 2],
    lambda line: line[:-1],
    lambda line: line + " ",
    lambda line: line + "session_id=oops ",
    lambda line: line + "note=a=b\\n previous_run_id='other' ",
    lambda line: line.replace(" - ", " - rownumber='-3' ", 1),
    lambda line: line.replace(" - ", " - duration_ms=1234567890123456789 ", 1),
    lambda line: line.replace(" - ", " - run_id='' ", 1),
    lambda line: line.replace("Logger:", "logger:", 1),
    lambda line: "2024-02-30" + line[10:],
    lambda line: line[:11] + "24:00:00" + line[19:],
    lambda line: line[: line.index(" - ") + 3],
    lambda line: "\tat made.up.Step.call(Step.java:1) ",
    lambda line: "",
]


class _RandomDataGenerator(random.Random):
    def maybe(self, options):
        """Return a random option, or occasionally None."""
        return None if self.random() < 0.07 else self.choice(options)

    def copies(self, row: dict) -> list[dict]:
        """Return zero to three copies of the row (usually one) to simulate missing and duplicate records."""
        return [row] * self.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 2, 3])


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = _RandomDataGenerator(seed)
    tables = {
        **_build_settings_tables(),
        **_generate_history_tables(rng),
        **_generate_run_tables(rng, [*RUN_IDS[:4], ""]),
        **_generate_star_schema_tables(rng),
    }
    tables["run_log_lines"] = _generate_log_lines(
        rng, _generate_run_tables(rng, RUN_IDS[2:])
    )
    tables["query_files"] = _generate_query_files(rng)
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(2):
            append_rows(
                data_dir,
                name,
                pa.Table.from_pylist(rows[part::2], to_arrow_schema(SCHEMAS[name])),
            )
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    """Write every table with no rows, except for the settings tables and the region and nation dimensions."""
    static_tables = {**_build_settings_tables(), **_places()}
    for name, schema in SCHEMAS.items():
        append_rows(
            data_dir,
            name,
            pa.Table.from_pylist(static_tables.get(name, []), to_arrow_schema(schema)),
        )
    return str(data_dir)


def _build_settings_tables() -> dict[str, list[dict]]:
    redact_by_model = {
        "retail_orders": False,
        "Énergie/2 %41+": True,
        "": None,
        "007": False,
        "idle": False,
    }
    run_id_pairs = [
        *zip(RUN_IDS, RUN_IDS[1:]),
        ("7", "007"),
        ("7", "7"),
        ("", "7"),
        ("never", "7"),
        ("never", "ever"),
    ]
    pairs = [
        (protocol, a, b) for protocol in ("sql", "xmla", "dax") for a, b in run_id_pairs
    ]
    return {
        "model_settings": [
            {"model": model, "redact": redact}
            for model, redact in redact_by_model.items()
        ],
        "run_pairs": [
            dict(pair_id=n, protocol=protocol, run_a=a, run_b=b)
            for n, (protocol, a, b) in enumerate(pairs)
        ],
    }


def _generate_history_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    tables = {
        "queries": [],
        "queries_planned": [],
        "query_results": [],
        "subqueries": [],
    }
    for i in range(900):
        key = {"query_id": str(i)}
        started = AS_OF - timedelta(days=rng.choice([0, 1, 8, 20, 30, 59, 60, 80]))
        started += timedelta(
            microseconds=rng.choice([0, 0, 1, -1, 10**6, 3_599_500_000, 20_000 * 10**6])
        )
        elapsed = timedelta(
            microseconds=rng.choice(
                [-1, 0, 1, 10**6, 120 * 10**6, 120 * 10**6 + 1, 10**11]
            )
        )
        has_unique_text = i % 8 == 0
        query = {
            "service": rng.maybe(["user-query"] * 8 + ["User-Query", "system-query"]),
            "query_language": rng.maybe(["sql", "sql", "xmla", "installer_sql", "dax"]),
            "query_text": f"SELECT c{i}" if has_unique_text else rng.maybe(TEXTS),
        }
        plan = {
            "cube_name": rng.maybe(MODELS),
            "project_id": rng.maybe(["p", "p", ""]),
            "planning_started": rng.maybe([started]),
        }
        result = {
            "succeeded": rng.maybe([True] * 6 + [False]),
            "finished": rng.maybe([started + elapsed]),
            "result_size": rng.maybe([-1, 0, 7, 2**62]),
        }
        tables["queries"] += rng.copies(key | query)[:1]
        tables["queries_planned"] += rng.copies(key | plan)
        tables["query_results"] += rng.copies(key | result)
        for _ in range(rng.choice([0, 1, 1, 1, 2, 4])):
            chained_subquery = (
                f"FROM as_agg_{i * 7 % 900} JOIN as_agg_{(i + 8) * 7 % 900}"
            )
            text = chained_subquery if has_unique_text else rng.maybe(SUBQUERIES)
            tables["subqueries"] += rng.copies(key | {"subquery_text": text})
    return tables


def _generate_run_tables(
    rng: _RandomDataGenerator, run_ids: list[str]
) -> dict[str, list[dict]]:
    tables = {name: [] for name in RUN_TABLES}
    # These runs span the start of daylight saving time in the test session's time zone.
    base_time = AS_OF + timedelta(hours=5, minutes=29)
    for i in range(700):
        run_id = rng.choice(run_ids)
        hash_fn = md5 if rng.random() < 0.1 else sha256
        start_ms = int(base_time.timestamp()) * 1000 + rng.choice(
            [0, 100, 170, 1000, 6000, 999_999, 1_000_000]
        )
        duration = rng.choice(DURATIONS)
        common_fields = {
            "run_key": f"k{i // 2}",
            "run_id": run_id,
            "model": "retail_orders" if run_id in RUN_IDS[:2] else rng.maybe(MODELS),
            "query_name": rng.maybe(["Q1", "Q2", "", "it's status='FAILED'"]),
            "source_query_id": rng.maybe([str(rng.randrange(30)), "mine"]),
            "query_hash": rng.maybe(
                [
                    hash_fn(text)
                    for text in (TEXTS[0], TEXTS[0], TEXTS[1], f"own {i % 90}")
                ]
            ),
            "status": rng.maybe(["SUCCEEDED"] * 8 + ["FAILED", "FAILED", "failed"]),
            "session_id": rng.maybe([1, 1, 2, i % 40]),
        }
        header = common_fields | {
            "ts": base_time
            + timedelta(seconds=rng.choice([0, 4, 5, 35, 66, 96, 187, 308])),
            "duration_ms": rng.maybe([duration]),
            "start_ms": rng.maybe([start_ms]),
            "end_ms": rng.maybe([start_ms + duration]),
            "error": rng.choice(
                [None] * 12
                + ["", "Line 12\r\nmore 3", "Line 7", "D:\\new\\\\r 'x' \u0663"]
            ),
        }
        if i % 2:
            response = rng.choice(RESPONSES)
            hashes = {
                "response_hash": rng.choice(
                    [sha256(response), sha256(response + run_id), None]
                ),
                "body_hash": rng.maybe(
                    ["REDACTED"] if run_id == "7" else ["REDACTED", f"b{i % 50}"]
                ),
            }
            tables["xmla_headers"] += rng.copies(header)
            tables["xmla_responses"] += rng.copies(
                common_fields | hashes | {"response": rng.maybe([response])}
            )
            continue
        row_count = rng.choice([0, 1, 2, 2, 3])
        load_test_fields = {
            "test_name": rng.maybe(["t", "t", "u"]),
            "concurrent_users": rng.maybe([1, 1, 50]),
        }
        tables["sql_headers"] += rng.copies(
            header | load_test_fields | {"rows_returned": rng.maybe([row_count])}
        )
        for rownumber in range(rng.choice([1, 1, 1, 0]), row_count + 1):
            text = rng.choice(["a", "a", "b\\", "b\\", f"only {i % 70}"])
            row = {
                "row_hash": rng.maybe([hash_fn(text)]),
                "row_text": rng.maybe([text, text, "REDACTED"]),
            }
            tables["sql_details"] += rng.copies(
                common_fields | {"rownumber": rownumber} | row
            )
    return tables


def _generate_log_lines(
    rng: _RandomDataGenerator, run_tables: dict[str, list[dict]]
) -> list[dict]:
    def format_log_value(value: str | int) -> str:
        escapes = str.maketrans(
            {"\\": "\\\\", "'": "\\'", "\n": "\\n", "\r": "\\r", "Q": "\\Q"}
        )
        return str(value) if isinstance(value, int) else f"'{value.translate(escapes)}'"

    lines = []
    for name, rows in run_tables.items():
        for row in rows:
            fields = " ".join(
                f"{key}={format_log_value(value)}"
                for key, value in row.items()
                if key != "ts" and value is not None
            )
            log_prefix = f"{rng.choice(['INFO ', 'ERROR'])} {name.split('_')[0].title()}Logger:{rng.randrange(999)}"
            line = f"{row.get('ts', AS_OF):%Y-%m-%d %H:%M:%S} {log_prefix} - {fields} "
            lines += (
                [line, rng.choice(LINE_CORRUPTIONS)(line)]
                if rng.random() < 0.4
                else [line]
            )
    rng.shuffle(lines)
    return [
        {
            "log_file": rng.choice(["a.log", "B.log", "é.log"]),
            "line_no": n * 500 + 1,
            "line": line,
        }
        for n, line in enumerate(lines)
    ]


def _generate_query_files(rng: _RandomDataGenerator) -> list[dict]:
    files = []
    for i in range(40):
        escape = rng.choice(["\\", '"', "|"])

        def format_csv_field(text: str, escape: str = escape) -> str:
            if not set(text) & set('",\r\n') and rng.random() < 0.5:
                return text
            escaped = (
                text.replace("\\", "\\\\").replace('"', '\\"')
                if escape == "\\"
                else text.replace('"', '""')
            )
            return f'"{escaped}"'

        records = [
            ",".join(
                format_csv_field(rng.choice([*TEXTS, "007", "a\n\nb", "end\\"]))
                for _ in range(rng.choice([0, 1, 2, 2, 3, 3, 4]))
            )
            for _ in range(rng.randrange(8))
        ]
        settings = {
            "model": rng.choice(MODELS),
            "protocol": rng.choice(["sql", "xmla"]),
            "escape_char": escape,
        }
        content = rng.choice(["\n", "\r\n"]).join(records) + rng.choice(["", "\n"])
        files.append(
            {
                "file_name": f"{i}.csv",
                "has_header": rng.random() < 0.5,
                "content": content,
            }
            | settings
        )
    return files


def _places() -> dict[str, list[dict]]:
    return {
        "region": [
            {"r_regionkey": key, "r_name": name}
            for key, name in enumerate(["EAST", "WEST [old]", "VOID"])
        ],
        "nation": [
            {"n_nationkey": key, "n_name": f"NATION_{key}", "n_regionkey": key % 2}
            for key in range(6)
        ],
    }


def _generate_star_schema_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    special_floats = [math.nan, math.inf, -math.inf, 0.0, -0.0]
    prices = [
        -0.01,
        24_999.995,
        25_000.0,
        49_999.994,
        50_000.0,
        60_000.125,
        75_000.0,
        99_000.5,
        100_000.0,
        1e13,
        *special_floats,
    ]
    dates = [
        datetime(1998, 3, 31, 23, 59, 59),
        datetime(1999, 1, 1),
        *[datetime(2001, 12, 31, 23, 30)] * 4,
    ]
    line_items = [
        {
            "l_orderkey": rng.randrange(42),
            "l_partkey": rng.maybe(range(10)),
            "l_linenumber": rng.maybe([1, 2]),
            "l_quantity": rng.maybe([1.0, 2.675, 3.0, -1.0] * 4 + special_floats),
            "l_extendedprice": rng.maybe(prices),
            "l_discount": rng.maybe([0.0, 0.0, 0.055, 0.1, math.nan]),
            "l_tax": rng.maybe([0.08, math.inf]),
            "l_returnflag": rng.maybe(["N", "", "null", "1:|"]),
            "l_shipdate": rng.maybe(dates),
        }
        for _ in range(1_500)
    ]
    orders = [
        {
            "o_orderkey": key,
            "o_custkey": rng.maybe(range(14)),
            "o_totalprice": rng.maybe(prices),
            "o_orderpriority": rng.maybe(["1-URGENT", "1-URGENT", "3-MEDIUM", "5-LOW"]),
            "o_orderstatus": rng.maybe(["P", "F"]),
            "o_orderdate": rng.maybe(dates),
        }
        for key in range(40)
    ]
    segments = ["BUILDING", "MACHINERY", "HOUSEHOLD"]
    part_names = ["bolt", "Bolt", "", "\U0001f600", "\uffff", None]
    return _places() | {
        "lineitem": [
            copy for line_item in line_items for copy in rng.copies(line_item)
        ],
        "orders": orders,
        "customer": [
            {
                "c_custkey": key,
                "c_nationkey": rng.maybe([1, 2, 3, 99]),
                "c_mktsegment": rng.maybe(segments),
            }
            for key in range(1, 16)
        ],
        "part": [
            {
                "p_partkey": key,
                "p_name": rng.choice(part_names) if key < 11 else "unsold",
                "p_retailprice": rng.maybe([0.0, 900.005]),
            }
            for key in range(1, 12)
        ],
    }

"""Generate small back-office tables in which nearly every row is an edge case.

All names, contact details and malformed records are synthetic test data.
"""

from __future__ import annotations

import shutil
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE = "\N{IDEOGRAPHIC SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"
LONG_TEXT = "\N{GRINNING FACE}" + "long text " * 4000

NAMES = [
    None,
    "",
    " ",
    NO_BREAK,
    "Ada",
    " Ada ",
    f"{WIDE}ADA",
    "Ada\n",
    "\tAda",
    "A da",
    "Ad",
]
NAMES += ["ΟΔΟΣ", "οδοσ", "οδος", "İl", "il", "Maß", "MASS", "é", f"e{ACUTE}"]
CODES = [None, "", "A", "A ", f"{NO_BREAK}A", "a", "B", "B\t"]
DAYS = [None, date(1, 1, 1), date(1969, 12, 31), date(2024, 2, 29), date(9999, 12, 31)]
TIMES = [
    None,
    datetime(1969, 12, 31),
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    # 02:30 on this date falls in the Central European DST gap.
    *(datetime(2025, 3, 30, hour, 30, 0, 250) for hour in (1, 2, 3)),
    datetime(2025, 3, 30, 2, 30),
    *(datetime(2025, 3, day) for day in (23, 24, 30)),
]
FLOATS = [None, nan, inf, -inf, 0.0, -0.0, 0.0001, 0.00011, 1.0, 101.0]
INTEGERS = [None, 0, -1, 1, 2**63 - 1, 2**63 - 2, -(2**63)]


def _decimals(*values: str) -> list[Decimal | None]:
    return [None, *map(Decimal, values)]


BALANCES = _decimals(
    "0", "0.0001", "0.000101", "-999999999999.999999", "999999999999.999899"
)
BALANCES.append(Decimal("999999999999.999999"))

CUSTOMER_VALUES = {
    "full_name": NAMES,
    "email": [
        None,
        "",
        *["dummy@example.test"] * 40,
        *(f"{n}@example.test" for n in range(150)),
    ],
    "phone": [None, " ", "1@example.test", *(f"+0 {n}" for n in range(400))],
    "country": CODES,
    "account_status": CODES,
    "parent_id": [*[None] * 30, *[0] * 60, *range(-5, 130)],
    "credit_limit": _decimals("0", "0.01", "1.5", "-999999999999.99"),
    "balance": BALANCES,
    "risk_score": FLOATS,
    "opened_on": DAYS,
    "marketing_ok": [None, True, False],
    "notes": [
        *[None] * 9,
        "",
        LONG_TEXT,
        LONG_TEXT + "!",
        LONG_TEXT[:-3] + "?",
        LONG_TEXT.upper(),
    ],
    "last_updated_at": TIMES,
    "legacy_code": CODES,
    "load_batch": [None, 1],
}
ORDER_LINE_VALUES = {
    "customer_id": [None, *[0] * 60, *range(-5, 140)],
    "sku": NAMES,
    "quantity": [None, 0, 1, 2**31 - 1, -(2**31)],
    "amount": _decimals(
        "0", "-0.5", "0.0001", "12.5", "1250", "999999999999.9999", "-987654321098.7"
    ),
    "currency": CODES,
    "channel": CODES,
    "line_status": CODES,
    "ordered_at": TIMES,
}
POSTING_VALUES = {
    "version_no": [None, 1, 1, 2],
    "account_code": CODES,
    "amount": _decimals(
        "0", "0.01", "0.02", "9999999999999999.99", "-9999999999999999.99"
    ),
    "fx_rate": FLOATS,
    "control_no": INTEGERS,
    "value_date": DAYS,
    "posted_at": TIMES,
    "receipt": [None, b"", b"\0", b"\0\0"],
    "tag_list": [None, [], [None], ["a", None], [None, "a"], ["a "], ["a"]],
    "origin": [None, {}, {"app": "a"}, {"app": "a "}, {"terminal": 0}],
    "memo": NAMES,
}
DATE_STRINGS = [
    None,
    "",
    " ",
    "2024-02-29",
    "29.02.2024",
    "20240229",
    "2023-02-29",
    "2024-2-29",
]
DATE_STRINGS += [
    "2024-02-29\n",
    " 2024-02-29",
    "0000-01-01",
    "00010101",
    "31.12.9999",
    "２０２４0229",
]
VALID_CREDIT_LIMITS = ["", "0", "-0.00", "1.5", "1.50", "-999999999999.99"]
RECORD_FIELDS = [
    [*map(str, range(110)), "", "007", "-1", "+1", "1" * 18, "1" * 19, "5\n", "٣"],
    [name or "" for name in NAMES],
    [code or "" for code in CODES],
    [*VALID_CREDIT_LIMITS * 6, "1.", ".5", "1.505", "1e2", "1" * 13],
    [*["", "0001-01-01", "1969-12-31", "2024-02-29"] * 9, *filter(None, DATE_STRINGS)],
]
CONFS = ['{"comparison_name": "crm_nightly"}'] * 12
CONFS += [' {"a": [1], "comparison_name": "draft_01"}\n']
CONFS += [
    None,
    "",
    "null",
    "[]",
    '[{"comparison_name": "crm_nightly"}]',
    '"crm_nightly"',
    "{",
]
CONFS += [
    f'{{"comparison_name": {value}}}'
    for value in ("7", '"7"', "null", '""', '"a\\n"', "[]")
]
CONFS += [
    "{'comparison_name': 'crm_nightly'}",
    '{"a": {"comparison_name": "crm_nightly"}}',
]
CONFS += [
    f'{{"comparison_name": "crm_nightly"}}{suffix}' for suffix in (" x", "]", ",{}")
]


def rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table by sampling the edge-case values above."""
    rng = Random(seed)
    tables = make_empty_tables()
    customers = [{"customer_id": n} for n in range(-5, 125)]
    order_ids = [0, -1, -16, -17, -65537, 15, 16, 2**62, *range(4090, 4130)]
    lines = [
        {"order_id": o, "line_number": n}
        for o in order_ids
        for n in range(5 if o else 110)
    ]
    books = [None, "", "MAIN", "MAIN ", "main"]
    postings = [
        {"book": book, "doc_no": n} for book in books for n in [None, *range(35)]
    ]
    postings += [{"book": None, "doc_no": 0}] * 70 + rng.choices(postings, k=40)
    for name, keys, column_values in (
        ("crm", customers, CUSTOMER_VALUES),
        ("lines", lines, ORDER_LINE_VALUES),
        ("ledger", postings, POSTING_VALUES),
    ):
        tables[f"{name}_left"], tables[f"{name}_right"] = _generate_table_pair(
            rng, keys, column_values
        )
    for row in rng.sample(tables["crm_right"], 25):
        row["customer_id"] += 1000
    for row in tables["ledger_right"]:
        row["value_date"] = rng.choice(DATE_STRINGS)
    for name in ("ledger_left", "ledger_right"):
        tables[name] = _simulate_redelivery(rng, tables[name])
    tables["crm_feed"] = _simulate_redelivery(rng, _generate_change_feed(rng))
    tables["crm_extract"] = _simulate_redelivery(rng, _generate_extract(rng))
    tables["run_requests"] = _simulate_redelivery(rng, _generate_requests(rng))
    _add_constraints(rng, tables["dict_constraints"], tables["dict_cons_columns"])
    return tables


def make_empty_tables() -> dict[str, list[dict]]:
    """Return tables that are empty except for customer and order line primary key constraints."""
    names = [
        f"{name}_{side}"
        for name in ("crm", "lines", "ledger")
        for side in ("left", "right")
    ]
    names += [
        "crm_feed",
        "crm_extract",
        "run_requests",
        "dict_constraints",
        "dict_cons_columns",
    ]
    tables = {name: [] for name in names}
    for connection in ("erp_left", "erp_right"):
        for table, primary_key in (
            ("CRM", ["CUSTOMER_ID"]),
            ("LINES", ["ORDER_ID", "LINE_NUMBER"]),
        ):
            constraint = _make_constraint(
                connection, "BACKOFFICE", f"{table}_PK", table, "P"
            )
            tables["dict_constraints"].append(constraint)
            for position, name in enumerate(primary_key, 1):
                column = {"column_name": name, "column_position": position}
                tables["dict_cons_columns"].append(constraint | column)
    return tables


def write(output_dir: Path, reference_dir: str, tables: dict[str, list[dict]]) -> Path:
    """Write the tables as Parquet using the schemas in ``reference_dir``, and copy its registry."""
    registry = "comparison_registry.parquet"
    shutil.copyfile(f"{reference_dir}/{registry}", output_dir / registry)
    for name, records in tables.items():
        schema = pq.read_schema(f"{reference_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return output_dir


def _random_row(rng: Random, column_values: dict[str, list]) -> dict:
    return {name: rng.choice(choices) for name, choices in column_values.items()}


def _generate_table_pair(
    rng: Random, keys: list[dict], column_values: dict[str, list]
) -> tuple[list, list]:
    left, right, scenario = [], [], "copied"
    for key in keys:
        row = key | _random_row(rng, column_values)
        scenario = rng.choice(
            [scenario, scenario, "lost", "extra", "copied", "altered", "altered"]
        )
        updates = {
            k: v
            for k, v in _random_row(rng, column_values).items()
            if rng.random() < 0.3
        }
        left += [] if scenario == "extra" else [row]
        right += (
            []
            if scenario == "lost"
            else [row | (updates if scenario == "altered" else {})]
        )
    return left, right


def _simulate_redelivery(rng: Random, records: list[dict]) -> list[dict]:
    records = records + rng.choices(records, k=len(records) // 5)
    return rng.sample(records, len(records))


def _generate_change_feed(rng: Random) -> list[dict]:
    starts = [
        datetime(1969, 12, 31, 23, 45),
        datetime(2025, 3, 30, 1, 45),
        datetime(2025, 3, 31),
    ]
    offsets = [
        timedelta(seconds=s, microseconds=us)
        for s in (0, 899, 900, 1800)
        for us in (0, 1)
    ]
    column_values = {
        "side": [*["left", "right"] * 5, "archive"],
        "customer_id": [*[0] * 30, *range(25), *range(120, 135)],
        "op": ["U", "U", "U", "I", "D", "d"],
        "changed_at": [start + offset for start in starts for offset in offsets],
        "captured_at": [datetime(2025, 4, day) for day in range(1, 9)],
        "full_name": [None, "Ada", " Ada ", "Ada", "Ada\n"],
        "account_status": ["A", "A ", "A", None],
        "balance": BALANCES[:2],
    }
    feed = [{"change_id": n, **_random_row(rng, column_values)} for n in range(350)]
    stale_change = {
        "change_id": -1,
        "side": "archive",
        "changed_at": datetime(2000, 1, 1),
    }
    return [*feed, feed[0] | stale_change]


def _generate_extract(rng: Random) -> list[dict]:
    record_keys = [
        (chunk, n) for chunk in range(5) for n in range(-1, 32) if rng.random() < 0.9
    ]
    extract = []
    for chunk, n in [*record_keys, (7, 0), (8, -3)]:
        text = "|".join(map(rng.choice, RECORD_FIELDS))
        malformed = [None, "", text + "|", text + "||", text.rpartition("|")[0]]
        record = {"chunk_id": chunk, "record_no": n, "spooled_at": TIMES[1]}
        extract.append(record | {"record_text": rng.choice([*[text] * 30, *malformed])})
    return extract


def _generate_requests(rng: Random) -> list[dict]:
    run_ids = [
        None,
        "",
        ".",
        "..",
        "...",
        "a b",
        "a/ b",
        "a_b",
        "a\N{GRINNING FACE}b",
        "../x\n",
    ]
    column_values = {"run_id": run_ids, "conf": CONFS, "requested_at": TIMES[1:]}
    return [{"request_id": n, **_random_row(rng, column_values)} for n in range(200)]


def _make_constraint(
    connection: str, owner: str, name: str, table: str, constraint_type: str
) -> dict:
    return {
        "connection_id": connection,
        "owner_name": owner,
        "constraint_name": name,
        "table_name": table,
        "constraint_type": constraint_type,
        "constraint_status": "ENABLED",
    }


def _add_constraints(rng: Random, constraints: list[dict], columns: list[dict]) -> None:
    constraint_values = {
        "constraint_status": ["ENABLED", "ENABLED", "DISABLED"],
        "r_owner_name": [None, *["APP", "app"] * 4],
        "r_constraint_name": [f"C{n}" for n in range(32)],
    }
    for connection in ("erp_left", "erp_right", "other"):
        for owner in ("APP", "app"):
            for n in range(30):
                table = f"T{rng.randrange(14)}"
                constraint_type = rng.choice("PPPpUCRRRRRR")
                constraint = _make_constraint(
                    connection, owner, f"C{n}", table, constraint_type
                )
                constraints.append(constraint | _random_row(rng, constraint_values))
                for name in ["ID", "id", "É"][: rng.choice([0, 1, 1, 1, 2, 3])]:
                    column = {
                        "column_name": name,
                        "column_position": rng.choice([None, 1, 2]),
                    }
                    columns.append(constraint | column | {"table_name": "ELSEWHERE"})

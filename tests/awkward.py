"""Generators for small synthetic extracts with a high rate of edge cases.

Values are drawn from small pools, so ties and boundary dates are frequent. A third of all foreign
keys reference a single hot key with a long change history, and some rows are duplicated.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, timedelta
from decimal import Decimal

from tidewharf.model.histories import HISTORIES
from tidewharf.sources.schemas import ENTITY_COLUMNS

# (distinct ID count, row count) for each entity.
SIZES = {
    "users": (12, 12),
    "ports": (9, 160),
    "vessels": (8, 160),
    "accounts": (40, 260),
    "contacts": (60, 60),
    "contracts": (25, 25),
    "bookings": (400, 700),
    "cargo_events": (700, 1200),
    "cases": (150, 280),
}
ID_POOLS = {
    "user_id": "users",
    "port_id": "ports",
    "vessel_id": "vessels",
    "account_id": "accounts",
    "contact_id": "contacts",
    "contract_id": "contracts",
    "booking_id": "bookings",
    "event_id": "cargo_events",
    "case_id": "cases",
}

EDGE_CASE_STRINGS = [
    "",
    "  ",
    "x\t",
    "a/b=c%20+d",
    'say "hi", \\ ok',
    "Ünï cödé",
    "007",
]
EDGE_CASE_STRINGS += [
    "_other",
    "n" * 300,
    "__HIVE_DEFAULT_PARTITION__",
    "two\nlines",
    "NULL",
    "#",
    "a,\0",
]
MALFORMED_DATES = [
    "2023-02-30",
    "2024-1-5",
    " 2024-01-02",
    "0000-00-00",
    "n/a",
    "",
    "2024-01-02\n",
]
BOUNDARY_DATES = [
    "1970-01-01",
    "2019-12-31",
    "2020-01-01",
    "2023-10-01",
    "2030-12-31",
    "2031-01-01",
]
BOUNDARY_DATES += [
    "2021-12-31",
    "2022-01-01",
    "2024-09-29",
    "2024-09-30",
    "2024-12-31",
    "2025-01-01",
]
TIME_SUFFIXES = ["T00:00:00Z", "T05:59:59Z", "T06:00:00Z", "T23:59:59Z"] * 6
TIME_SUFFIXES += ["T24:00:00Z", "T10:00:60Z", " 10:00:00", "T10:00:00+02:00", ""]
INT_LIMITS = [-(2**31), 2**31 - 1]

COLUMN_VALUES = {
    "is_active": ["True", "TRUE", "true", "False", " true", "1", "yes"],
    "region": ["North", " North ", "north", "South"],
    "department": ["Sales", "Sales ", "Claims"],
    "account_tier": ["Gold", "GOLD ", "silver", "Bronze"],
    "operator": ["Blue Line", "blue line", " Red Line"],
    "rate_tier": ["standard", "Preferred", "PREMIUM", " key account", "Trial"],
    "status": ["Active", "ACTIVE ", "Lapsed", "Solved"],
    "booking_status": [
        "Completed",
        "completed ",
        "Under Way",
        "Accepted",
        " CANCELLED",
    ],
    "cargo_type": ["dry goods", "Out-of-GAUGE", "Dry Goods", " unknown"],
    "priority": ["Critical", "high ", "MEDIUM", "Low", "P2"],
    "event_type": "Gate In,on board,SAILED,Berthed ,Unloaded,Inspection Hold,Gate Out".split(
        ","
    ),
    "email": [f"{pad}Desk{n}@Example.test" for n in range(20) for pad in ("", " ")],
    "annual_capacity_teu": [
        -1,
        0,
        999_999,
        1_000_000,
        5_000_000,
        20_000_000,
        2**63 - 1,
    ],
    "capacity_teu": [-5, 0, 1999, 2000, 5000, 10_000, 18_000],
    "year_built": [1949, 1950, 2004, 2005, 2014, 2015, 2019, 2020, 2025, 2026],
    "annual_revenue_usd": [-1, 0, 999_999, 1_000_000, 10_000_000, 100_000_000],
    "employee_count": [-1, 0, 7],
    "volume_commitment_teu": [-1, 0, 2, 5, 40, *INT_LIMITS],
    "rate_per_teu_usd": [0, 900],
    "contract_value_usd": [-3, 10**12],
    "teu_count": [*[1, 2, 3, -2] * 12, 0, *INT_LIMITS],
    "freight_rate_usd": [0, -5, *range(800, 2000, 100), *INT_LIMITS],
    "total_revenue_usd": [
        Decimal(x) for x in ("0", "-7.5", "10.01", "99.99", "9999999999.99")
    ],
    "location_lat": [Decimal(x) for x in ("-90", "90", "90.000001", "12.5")],
    "location_lon": [Decimal(x) for x in ("-180.000001", "180", "0")],
    "delay_hours": [*[-4, 0, 0, 1, 12] * 4, *INT_LIMITS],
    "resolution_days": [-1, 0, 1, 2, 3, 4, 7, 8, 14, 15, *INT_LIMITS],
    "customer_rating": [0, 1, 3, 5, 6],
}
TIMESTAMP_COLUMNS = ("booking_date", "event_timestamp")
DATE_COLUMNS = (
    "etd",
    "eta",
    "actual_departure",
    "actual_arrival",
    "last_updated",
    "_date",
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all eleven extracts, keyed by table name."""
    rng = random.Random(seed)
    tables = {entity: _generate_entity_rows(rng, entity) for entity in SIZES}
    return {
        **tables,
        "booking_csv_lines": _generate_csv_lines(rng),
        "quality_log": _generate_quality_log(rng),
    }


def _generate_entity_rows(rng: random.Random, entity: str) -> list[dict]:
    key_column, *value_columns = ENTITY_COLUMNS[entity]
    n_ids, n_rows = SIZES[entity]
    versions = {}
    for index in range(n_rows):
        record = {column: _value(rng, column) for column in value_columns}
        record[key_column] = _id(
            entity, index if index < n_ids else _pick_skewed_index(rng, n_ids)
        )
        record["_extracted_at"] = (
            f"2024-{rng.choice(['11-29', '11-30', '12-01'])}T0{rng.randrange(10)}:"
            f"0{rng.randrange(4)}:00Z"
        )
        if entity in HISTORIES:
            record["source_file"] = f"{entity}_{rng.choice(['full', 'changes'])}.csv"
        versions[record[key_column], record["_extracted_at"]] = record
    records = list(versions.values())
    if n_rows > n_ids:
        records += rng.choices(records, k=n_rows // 10) + [records[-1]] * 20
    rng.shuffle(records)
    return records


def _id(entity: str, index: int) -> str:
    return f"{entity[:5].upper()}{index:04d}"


def _pick_skewed_index(rng: random.Random, n_ids: int) -> int:
    return 0 if rng.random() < 1 / 3 else rng.randrange(n_ids)


def _value(rng: random.Random, column: str) -> object:
    if rng.random() < 0.06:
        return None
    for suffix, entity in ID_POOLS.items():
        if column.endswith(suffix):
            valid_id = _id(entity, _pick_skewed_index(rng, SIZES[entity][0]))
            return rng.choice([valid_id] * 40 + ["", f"{valid_id} ", valid_id.lower()])
    if column in TIMESTAMP_COLUMNS:
        return _day(rng) + rng.choice(TIME_SUFFIXES)
    if column.endswith(DATE_COLUMNS):
        return _day(rng)
    value_pool = COLUMN_VALUES.get(column, ["alpha beta", "ALPHA BETA ", "gamma"])
    return rng.choice(
        EDGE_CASE_STRINGS
        if isinstance(value_pool[0], str) and rng.random() < 0.1
        else value_pool
    )


def _day(rng: random.Random) -> str:
    if rng.random() < 0.12:
        return rng.choice(MALFORMED_DATES + BOUNDARY_DATES)
    return str(date(2023, 11, 20) + timedelta(days=rng.randrange(80)))


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    columns = ENTITY_COLUMNS["bookings"]
    header = ",".join(columns)
    malformed_lines = [_generate_malformed_line(rng, columns) for _ in range(150)]
    files = {
        "good.csv": [header, *malformed_lines, "", "   ", "\t"],
        "renamed.csv": [
            header.replace("teu_count", "TEU"),
            _generate_malformed_line(rng, columns),
            header,
        ],
        "bare.csv": [header],
    }
    lines = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]


def _generate_malformed_line(rng: random.Random, columns: list[str]) -> str:
    record = {column: _value(rng, column) for column in columns}
    if rng.random() < 0.3:
        numeric_column = rng.choice(
            ["teu_count", "freight_rate_usd", "total_revenue_usd"]
        )
        record[numeric_column] = rng.choice(
            ["two", "2.5", "$880.00", "99999999999", "NaN", "-", "+3"]
        )
    fields = [*record.values(), "extra"][: rng.choice([23] * 8 + [2, 22, 24])]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        field.replace("\n", " ") if isinstance(field, str) else field
        for field in fields
    )
    return buffer.getvalue()


def _generate_quality_log(rng: random.Random) -> list[dict]:
    results = [
        {
            "run_id": f"202401{day:02d}_{hour:02d}0000",
            "run_timestamp": f"2024-01-{day:02d}T{hour:02d}:00:00Z",
            "layer": layer,
            "table_name": "bookings",
            "check_name": f"fails_{failure_weight}_in_4",
            "description": rng.choice([None, "text"]),
            "severity": rng.choice(["FATAL", "WARNING"]),
            "status": (
                rng.choice(["FATAL", "WARNING", "pass"])
                if rng.randrange(4) < failure_weight
                else "PASS"
            ),
            "actual_value": rng.choice([None, "", "3"]),
            "expected_value": "0",
            "unit": rng.choice([None, "", "rows"]),
        }
        for day in range(1, 8)
        for hour in (1, 9, 17)
        for layer in ("silver", "gold")
        for failure_weight in range(5)
        if rng.random() < 0.9
    ]
    return results + rng.choices(results, k=30)

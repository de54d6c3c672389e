"""Generate a small synthetic dataset with dense edge case coverage.

A few accounts, hours and amounts are reused heavily to produce frequent ties, boundary values, nulls, duplicate rows,
parallel transfers and cycles. The malformed CSV lines are intentional.
"""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paystrata import schemas
from paystrata.schemas import LONG, TEXT, TIMESTAMP, make_schema
from tests.builders import Record, bronze_row, csv_line, day, load_time, silver_row

RESENT_COLUMNS = [
    field for field in schemas.BRONZE if field.name != "processing_timestamp"
]
RESENDS_SCHEMA = StructType(
    [*RESENT_COLUMNS, *make_schema(channel=TEXT, review_note=TEXT)]
)
SCHEMAS = {
    "bronze_payments": schemas.BRONZE,
    "bronze_resends": RESENDS_SCHEMA,
    "silver_payments": schemas.ACCEPTED,
    "landing_files": make_schema(
        file_path=TEXT, file_name=TEXT, mod_time=LONG, header_line=TEXT
    ),
    "landing_lines": make_schema(line_id=LONG, file_path=TEXT, line=TEXT),
    "file_tracker": schemas.FILE_TRACKER,
    "layer_watermarks": make_schema(layer=TEXT, last_processed_timestamp=TIMESTAMP),
    "validation_metrics": schemas.VALIDATION_METRICS,
    "run_audit": schemas.RUN_AUDIT,
}

ACCOUNTS = ["C1"] * 5 + [
    "C2",
    "C3",
    "C4",
    "C5",
    "c1",
    "C1 ",
    "Ｃ1",
    "😀",
    "",
    "M1",
    "m1",
]
TYPES = (
    ["TRANSFER"] * 5 + ["CASH_OUT"] * 3 + ["PAYMENT"] * 3 + ["DEBIT", "CASH_IN", None]
)
BAD_TYPES = ["payment", " cash-out ", "DÉBIT", "TRANSFER\xa0", "", "caſh_in"]
AMOUNTS = [
    0.004,
    0.01,
    1.005,
    90.0,
    89.99,
    100.0,
    100.0,
    100.0,
    100.01,
    111.11,
    111.12,
    179999.99,
    180000.0,
]
AMOUNTS += [190000.0, 190000.0, 200000.0, 200000.01, 220000.0, 12500000.0, None]
BALANCES = [0.0, 0.0, 100.0, 200.0, 200.005, 190000.0, None]
STEPS = [
    -30,
    -1,
    0,
    1,
    2,
    3,
    4,
    23,
    24,
    25,
    26,
    27,
    48,
    49,
    50,
    72,
    73,
    74,
    75,
    96,
    145,
    900,
]
LOADS = [-30, -27, 0, 1, 2, 3, 4, 9, 32]
HEADER = ",".join(schemas.PAYMENT.names)
FILES = {
    "wallet_transactions_20240301.csv": HEADER,
    "wallet_transactions_20240302.csv": HEADER.upper().replace(",", " , "),
    "wallet_transactions_20240303.csv": None,
    "wallet_transactions_20240303.csv.csv": HEADER + ",channel",
    "wallet_transactions_20240230.csv": ",".join(reversed(schemas.PAYMENT.names)),
    "wallet_transactions_2024031.csv": HEADER,
    "wallet 100% [copy]+{1}.csv": HEADER + ",",
    "old/wallet_transactions_20240304.csv": "",
    "wallet_transactions_20240305.CSV": HEADER,
    "20240306.csv": "step,type",
}
EMPTY_FILES = {
    "wallet_transactions_20240307.csv": HEADER,
    "wallet_transactions_20240308.csv": None,
    "wallet.csv": None,
}
EDGE_CASE_LINES = [
    "",
    "   ",
    HEADER,
    ",,,,,,,,,,",
    "7",
    "1;PAYMENT;5",
    '"007","TRANSFER","1.25e7","C1,till 4","","+.5","C2","5.","1E-4","+1","-0"',
    '7.0,DEBIT,"1,200.00", C1 ,NULL,5d,Ｍ1,0x1p3,n/a,false,2147483648',
    "3,CASH_IN,0.0001,C1,1,2,C2,3,4,0,0,extra,fields",
]


def write_empty_folder(data_dir: Path) -> str:
    return _write_tables(data_dir, dict.fromkeys(SCHEMAS, []))


def write_edge_case_folder(data_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    silver_rows = [_random_silver_row(rng, i) for i in range(494)]
    silver_rows += [
        silver_row(f"charge{i}", step=step) for i, step in enumerate([1, 1, 2, 4, 4, 7])
    ]
    notes = [None, "", 'said "no",\nthen hung up ☎']
    return _write_tables(
        data_dir,
        {
            "silver_payments": silver_rows,
            "bronze_payments": _random_bronze_rows(rng, 500),
            "bronze_resends": [
                {
                    **row,
                    "channel": rng.choice(["app", " Web"]),
                    "review_note": rng.choice(notes),
                }
                for row in _random_bronze_rows(rng, 150)
            ],
            "layer_watermarks": [
                {"layer": "silver", "last_processed_timestamp": load_time(1)},
                {
                    "layer": "gold",
                    "last_processed_timestamp": load_time(2) + timedelta(hours=1),
                },
            ],
            **_random_landing_tables(rng),
            **_random_log_tables(rng),
        },
    )


def _write_tables(data_dir: Path, tables: dict[str, list[Record]]) -> str:
    for name, records in tables.items():
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _fields(rng: Random) -> Record:
    is_sparse = rng.random() < 0.3
    sender, receiver = (
        f"C{rng.randrange(100, 190)}" if is_sparse else rng.choice(ACCOUNTS)
        for _ in range(2)
    )
    return {
        "step": rng.choice(STEPS),
        "type": rng.choice(TYPES),
        "amount": rng.choice(AMOUNTS),
        "nameorig": sender,
        "namedest": receiver,
        **{name: rng.choice(BALANCES) for name in schemas.CORRECTABLE_FIELDS[:4]},
        "isfraud": rng.choice([0] * 12 + [1, 1, 2, None]),
        "isflaggedfraud": rng.choice([0] * 6 + [1, None]),
        "ingestion_date": day(rng.choice(LOADS)),
    }


def _random_silver_row(rng: Random, index: int) -> Record:
    fields = {
        schemas.SILVER_NAMES.get(name, name): value
        for name, value in _fields(rng).items()
    }
    return silver_row(f"id{index}", rng.choice(LOADS), **fields)


def _random_bronze_rows(rng: Random, count: int) -> list[Record]:
    invalid_fields = [
        ("amount", 0.0),
        ("amount", -5.0),
        ("step", None),
        ("nameorig", None),
        ("newbalancedest", -0.01),
    ]
    invalid_fields += [("type", bad_type) for bad_type in BAD_TYPES]
    rows = [
        bronze_row(f"id{rng.randrange(380, 620)}", rng.choice(LOADS), **_fields(rng))
        for _ in range(count)
    ]
    for row, invalid_field in zip(rows, invalid_fields * 2):
        row.update([invalid_field, *rng.sample(invalid_fields, rng.choice([0, 0, 1]))])
    return rows + rows[:5] + rng.choices(rows, k=count // 10)


def _random_landing_tables(rng: Random) -> dict[str, list[Record]]:
    lines = [("wallet_transactions_20240307.csv", " ")]
    for name in FILES:
        valid_lines = [
            csv_line(rng.randrange(150), isfraud=rng.randrange(2)) for _ in range(150)
        ]
        lines += [(name, line) for line in EDGE_CASE_LINES + valid_lines]
    status_by_load = {
        1: "SUCCESS",
        2: "STARTED",
        3: "success",
        4: "SUCCESS",
        7: "FAILED",
        20: "SUCCESS",
    }
    return {
        "landing_files": [
            {
                "file_path": f"/landing/{name}",
                "file_name": Path(name).name,
                "mod_time": mod_time,
                "header_line": header,
            }
            for mod_time, (name, header) in enumerate(
                (FILES | EMPTY_FILES).items(), start=1_709_251_200_001
            )
        ],
        "landing_lines": [
            {"line_id": 3 * i, "file_path": f"/landing/{name}", "line": line}
            for i, (name, line) in enumerate(
                [*lines, ("wallet_transactions_20240309.csv", csv_line())]
            )
        ],
        "file_tracker": [
            {
                "file_path": bronze_row("", load)["source_file"],
                "run_id": "earlier",
                "file_name": "as recorded",
                "modification_time": 1,
                "row_count": 7,
                "status": status,
                "ingestion_timestamp": load_time(load),
            }
            for load, status in status_by_load.items()
        ],
    }


def _random_log_tables(rng: Random) -> dict[str, list[Record]]:
    return {
        "validation_metrics": [
            {
                "run_id": rng.choice("ab"),
                "total_records": 100,
                "invalid_records": rng.choice([5, None]),
                "failure_rate": rng.choice([0.05, 0.051, None]),
                "metric_type": rng.choice(["silver", "silver", "Silver", "gold"]),
                "created_timestamp": load_time(rng.randrange(3)),
            }
            for _ in range(30)
        ],
        "run_audit": [
            {
                "run_id": rng.choice("abc"),
                "job_name": rng.choice(["daily"] * 9 + ["Daily"]),
                "layer": rng.choice(["bronze", "silver", "gold"]),
                "status": rng.choice(["SUCCESS", "FAILED", "FAILED", "success"]),
                "records_processed": rng.randrange(2),
                "audit_timestamp": load_time(rng.choice(LOADS)),
            }
            for _ in range(120)
        ],
    }

"""A copy of the sample tables with the edge cases that their data contracts allow.

All anomalies are synthetic: a hot key with a third of the rows in every table, many missing values,
unusual IDs and levels, tied and fractional days, negative row IDs and malformed CSV lines.
"""

import math
import random
from pathlib import Path

from riskloom.schema import AGREEMENT_DAY, DAYS, LOAN_COLUMNS, LOAN_TYPE, NUMBER_COLUMNS
from tests.support import load, copy_with_replaced_tables

HOT_BORROWER = 'firm, "the" largest '
EDGE_CASE_STRINGS = [
    "",
    " ",
    "nan",
    "a|b",
    "A.b`c",
    "a.B`c",
    "back\\slash",
    "é",
    "é",
    "～",
    "😀",
]


def write_edge_case_tables(source_dir: str, data_dir: Path) -> str:
    """Write a deterministic edge-case copy of the tables and return its directory."""
    rng = random.Random(7)

    def load_rows(name: str) -> list[dict]:
        return load(source_dir, name).to_pylist()

    updates = {
        row["update_id"]: _corrupt_record(row, rng) for row in load_rows("loan_updates")
    }
    updates = list(updates.values())
    for update in updates[::3]:
        update["row_id"] = updates[0]["row_id"]
        update["updated_at"] = update["updated_at"].replace(
            day=1, hour=0, minute=0, second=0
        )
    scores = [
        row | {"row_id": row["row_id"] - 100} for row in load_rows("record_scores")
    ]
    for score in scores[::3]:
        score |= {
            "borrower_id": HOT_BORROWER,
            "pred": rng.choice([0.5, 0.5, 0.0, 1e-9, None]),
        }
    predictions = load_rows("prediction_files")
    predictions += [predictions[0]] * 150
    predictions += [
        {"file_name": "flat", "borrower_id": text, "pred": 0.25}
        for text in EDGE_CASE_STRINGS
    ]
    predictions += [{"file_name": "blank", "borrower_id": None, "pred": None}]
    extra_borrowers = [
        {"borrower_id": text} for text in [*EDGE_CASE_STRINGS[:6], *["firm-0002"] * 60]
    ]
    return copy_with_replaced_tables(
        source_dir,
        data_dir,
        loan_records=[_corrupt_record(row, rng) for row in load_rows("loan_records")],
        loan_updates=updates + rng.sample(updates, 20),
        loan_file_lines=_add_malformed_files(load_rows("loan_file_lines")),
        scoring_template=[
            row for row in load_rows("scoring_template") if row["borrower_id"]
        ]
        + extra_borrowers,
        record_scores=scores,
        prediction_files=predictions,
    )


def _corrupt_record(record: dict, rng: random.Random) -> dict:
    record = record | {"row_id": record["row_id"] - 100}
    for day_column in DAYS:
        if record[day_column] is not None and rng.random() < 0.3:
            record[day_column] += rng.choice([rng.random(), rng.random() - 100_000])
    hot_keys = {
        "borrower_id": HOT_BORROWER,
        "contract_id": "syndicated",
        AGREEMENT_DAY: 2457388.5,
    }
    for column, value in hot_keys.items():
        if rng.random() < 1 / 3:
            record[column] = value
    for column in ("borrower_id", LOAN_TYPE, "contract_bank_id", "target_event"):
        if rng.random() < 0.05:
            record[column] = rng.choice(EDGE_CASE_STRINGS)
    for column in LOAN_COLUMNS:
        if rng.random() < 0.06:
            record[column] = (
                rng.choice([None, math.nan]) if column in NUMBER_COLUMNS else None
            )
    return record | {
        "contract_lgd": 0.1,
        "contract_mortgage_type": rng.choice([None, math.nan]),
    }


def _add_malformed_files(lines: list[dict]) -> list[dict]:
    header = ",".join(LOAN_COLUMNS)
    empty_fields = "," * (len(LOAN_COLUMNS) - 3)
    numeric_fields = [
        " 1.5 ",
        "+.5e1",
        "3.",
        '"NA"',
        " NA",
        "1e999",
        "Infinity",
        "0x1p3",
        "1d",
        "١",
        " ",
    ]
    quoted_fields = [
        '"a ""b"", c"',
        'a"b',
        '"a"b',
        '"open',
        ' "a"',
        '""',
        '"' + '""' * 3000 + '"',
    ]
    files = {
        "numbers.csv": [
            header,
            *(f"c,b,{field}{empty_fields}" for field in numeric_fields),
            header,
            "",
            None,
        ],
        "quotes.csv": [
            header.title(),
            *(f"c,{field},1{empty_fields}" for field in quoted_fields),
            "," * 5000,
        ],
        "header_only.csv": [",".join(f'"{name}"' for name in reversed(LOAN_COLUMNS))],
        "repeated_column.csv": [
            header.replace("contract_lgd", "contract_id"),
            f"c,b,1{empty_fields}",
            "",
        ],
        "extra_column.csv": [header + ",", f"c,b,1{empty_fields}"],
        "null_header.csv": [None, f"c,b,1{empty_fields}"],
    }
    extra_lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return [
        *lines,
        *extra_lines,
        {"file_name": "no_header.csv", "line_no": 5, "line_text": header},
    ]

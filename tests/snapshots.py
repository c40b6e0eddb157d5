"""Builders for small test snapshots. All rows and data quality issues are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

from lotledger.schemas import (
    CORRECTED_DATE_IDS,
    CORRECTED_LINES,
    DELETIONS,
    DELIVERED_SALES,
    DIMENSIONS,
    FACT,
    LINES,
    WATERMARK,
    SALES,
    Dimension,
)
from tests.support import HEADER, make_sale, write_table

_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "ﬁ",
    "\U0001f697",
    "a,b",
    'say "hi"',
    "back\\slash",
    "end\\",
    "#1",
]
_NAMES = [
    "Ash Motors",
    "ash motors",
    "AshMotor",
    "Ash Motorz",
    "Oak Yard",
    " Oak Yard ",
    "Élan",
]
_BAD_DATE_IDS = [
    None,
    "",
    "DT1341",
    "dt00300",
    "DT00300 ",
    "DT000300",
    "DT0030٣",
    "DT00300\n",
]
_TYPICAL_VALUES = {
    "branch_id": [f"B{number}" for number in range(14)],
    "dealer_id": [f"D{number}" for number in range(12)] + ["D0"] * 5,
    "model_id": [
        "Aro-M1",
        "Aro-M2",
        "Aro-M3-X",
        "Bel-M1",
        "Bel-M2",
        "Cor",
        "-M9",
        "Aro–M1",
    ],
    "revenue": [900, 1000, 1000, 1100, 2500, 3000],
    "units_sold": [1, 1, 1, 2, 3],
    "date_id": [
        f"DT{day:05d}"
        for day in (0, 1, 2, 5, 6, 20, 35, 36, 66, 97, 300, 301, 315, 400)
    ],
    "sale_day": [1, 2, 15, 28, 29, 31],
    "sale_month": [1, 2, 4, 5, 6, 10, 11, 12],
    "sale_year": [2021, 2023, 2024, 2024],
    "branchname": _NAMES,
    "dealername": _NAMES,
    "load_no": [-1, 3, 4, 10],
}
_EDGE_CASE_VALUES = {
    "branch_id": [*_EDGE_CASE_STRINGS, "b1", "B1 "],
    "dealer_id": [*_EDGE_CASE_STRINGS, "d1", " D1"],
    "model_id": [*_EDGE_CASE_STRINGS, "aro-m1", "-"],
    "revenue": [None, 0, -1000, 10, 100_000, 2**40],
    "units_sold": [None, 0, -1, 400],
    "date_id": _BAD_DATE_IDS,
    "sale_day": [None, 0, 30, 32, -1],
    "sale_month": [None, 0, 13],
    "sale_year": [None, 23, 1900, 2000, 2099, -5],
    "branchname": [*_EDGE_CASE_STRINGS, "n" * 1950],
    "dealername": [*_EDGE_CASE_STRINGS, "n" * 300, "n" * 299 + "m"],
    "load_no": [4],
}
_VALID_LINE = "B1,D1,Aro-M1,1000,1,DT00001,1,1,2021,North,Ash"
_EDGE_CASE_LINES = [
    "",
    "\r",
    " ",
    HEADER,
    ",,,,,,,,,,",
    '"","","","","","","","","","",""',
    _VALID_LINE + ",wide",
    _VALID_LINE[:20],
    _VALID_LINE.replace("North", '"open'),
    _VALID_LINE.replace("North", '"closed"early'),
    _VALID_LINE.replace("North", 'mid"quote'),
    _VALID_LINE.replace("North", "carriage\rreturn"),
    _VALID_LINE.replace("North", "\U0001f697" * 2000),
    _VALID_LINE.replace("North", "n" * 2001),
    _VALID_LINE.replace("B1", "b" * 201),
    *(
        _VALID_LINE.replace("1000", n)
        for n in ("+7", "-007", "1.5", "ten", " 7", "9" * 19, "٣")
    ),
    _VALID_LINE.replace("2021", "2147483648"),
]


def write_edge_case_snapshot(folder: Path, seed: int = 0, hot_copies: int = 0) -> str:
    """Write a snapshot with frequent key collisions and an edge-case value in most rows.

    ``hot_copies`` simulates skew by adding that many copies of two rows in each of the source,
    bronze and fact tables.
    """
    rng = random.Random(seed)
    source = [_generate_sale(rng) for _ in range(500)]
    source += rng.sample(source, 60)
    source += [row | {"revenue": 7, "load_no": 10} for row in rng.sample(source, 60)]
    bronze = (
        rng.sample(source, 400)
        + rng.sample(source, 40)
        + [_generate_sale(rng) for _ in range(20)]
    )
    bronze += [row | {"revenue": 8} for row in rng.sample(source, 40)]
    dimensions = {
        dimension: _generate_dimension_rows(rng, dimension) for dimension in DIMENSIONS
    }
    facts = [
        _generate_fact_row(rng, row, dimensions) for row in rng.sample(bronze, 200)
    ]
    lines = _files(rng)
    _write_amendments(
        folder, random.Random(seed + 100), source, bronze + bronze[:1] * hot_copies
    )
    return _write(
        folder,
        source=source + source[:2] * hot_copies,
        bronze=bronze + bronze[:2] * hot_copies,
        marks=[("DT00020",), (None,), ("DT00097",)],
        lines=lines,
        dimensions=dimensions,
        facts=facts + rng.sample(facts, 30) + facts[:2] * hot_copies,
    )


def write_empty_snapshot(folder: Path) -> str:
    """Write a snapshot in which every table is empty."""
    write_table(folder, "corrected_lines", [], CORRECTED_LINES)
    write_table(folder, "corrected_date_ids", [], CORRECTED_DATE_IDS)
    write_table(folder, "source_deletions", [], DELETIONS)
    return _write(folder, [], [], [], [], dict.fromkeys(DIMENSIONS, []), [])


def _generate_sale(rng: random.Random) -> dict:
    return {
        column: rng.choice(
            (_EDGE_CASE_VALUES if rng.random() < 0.12 else _TYPICAL_VALUES)[column]
        )
        for column in _TYPICAL_VALUES
    }


def _generate_dimension_rows(rng: random.Random, dimension: Dimension) -> list[tuple]:
    ids = list(
        dict.fromkeys(_TYPICAL_VALUES[dimension.id] + _EDGE_CASE_VALUES[dimension.id])
    )
    natural_keys = (
        rng.sample(ids, len(ids) - 5) + rng.sample(ids, 4) + [None, None, "gone"]
    )
    surrogate_keys = rng.sample(
        [*range(1, 60), *range(2**33, 2**33 + 20)], len(natural_keys)
    )
    attributes = rng.choices(["Aro", "Oak Yard", None], k=len(natural_keys))
    return [
        row[: len(dimension.schema)]
        for row in zip(surrogate_keys, natural_keys, attributes)
    ]


def _generate_fact_row(
    rng: random.Random, sale: dict, dimensions: dict[Dimension, list[tuple]]
) -> tuple:
    def choose_foreign_key(dimension: Dimension) -> int | None:
        members = dimensions[dimension]
        matching_keys = [
            member[0] for member in members if member[1] == sale[dimension.id]
        ]
        orphan_key = max(member[0] for member in members) + 1
        return rng.choice(matching_keys or [None, orphan_key])

    return (
        rng.choice([sale["revenue"], 5, None]),
        "1",
        5.0,
        *map(choose_foreign_key, DIMENSIONS),
    )


def _files(rng: random.Random) -> list[tuple]:
    def generate_line(columns: list[str], quote_all: bool = False) -> str:
        row = _generate_sale(rng) | {"product": "Roadster"}
        fields = [
            "" if row[column] is None else str(row[column]).strip("\n")
            for column in columns
        ]
        return ",".join(
            _quote_csv_field(field) if quote_all or set(field) & set(',"') else field
            for field in fields
        )

    reversed_header = ",".join(map(_quote_csv_field, reversed(HEADER.split(","))))
    typical_lines = [f"{HEADER},Product_Name\r"]
    typical_lines += [
        generate_line([*SALES.names, "product"]) + "\r" for _ in range(90)
    ]
    files = {
        "usual.csv": typical_lines,
        "usual (again) 100%+[1].csv": typical_lines,
        "backwards=é.csv": [reversed_header]
        + [generate_line(SALES.names[::-1], True) for _ in range(60)],
        "_faults.csv": [HEADER, _VALID_LINE, *_EDGE_CASE_LINES, _VALID_LINE],
        "sub/misnamed.csv": [
            HEADER.replace("Revenue", "revenue"),
            _VALID_LINE,
            "",
            '"open',
        ],
        "late header.csv": ["", HEADER, _VALID_LINE],
        "header only.csv": [HEADER],
        "marked.csv": ["\ufeff" + HEADER, _VALID_LINE, _VALID_LINE.replace("B1", "B2")],
    }
    return [
        (file_name, _line_no(index), text)
        for file_name, lines in files.items()
        for index, text in enumerate(lines)
    ]


def _line_no(index: int) -> int:
    return 10 + 3 * index


def _write_amendments(
    folder: Path, rng: random.Random, source: list, bronze: list
) -> None:
    bad_date_line = _VALID_LINE.replace("DT00001", "DT1")
    replacements = [
        _VALID_LINE,
        _VALID_LINE.replace("DT00001", "DT00999") + "\r",
        bad_date_line,
        "",
        '"open',
    ]
    lines = [
        ("_faults.csv", rng.randrange(27), rng.choice(replacements)) for _ in range(45)
    ]
    lines += [
        ("sub/misnamed.csv", 0, "still wrong"),
        ("sub/misnamed.csv", 0, HEADER),
        ("late header.csv", 0, HEADER.lower()),
        ("marked.csv", 1, _VALID_LINE.replace("B1", "B2")),
        ("marked.csv", 2, _VALID_LINE),
        ("header only.csv", 0, HEADER),
        ("unheard of.csv", 0, HEADER),
        ("unheard of.csv", 5, _VALID_LINE),
    ]
    entries = [
        (file_name, _line_no(index), text, 2**33 + n)
        for n, (file_name, index, text) in enumerate(lines)
    ]
    write_table(folder, "corrected_lines", entries, CORRECTED_LINES)

    bad_date_rows = [row for row in source if row["date_id"] in _BAD_DATE_IDS]
    rows_to_correct = [*rng.choices(bad_date_rows, k=80), *source[:20]]
    new_date_ids = [
        rng.choice([None, "DT7", "DT00002", "DT00500"]) for _ in rows_to_correct
    ] + ["DT00001"]
    rows_to_correct.append(
        make_sale(date_id="DT1", branchname="North", dealername="Ash")
    )
    entries = [
        row | {"correction_id": 2**33 + n, "new_date_id": new_date_ids[n]}
        for n, row in enumerate(rows_to_correct)
    ]
    write_table(folder, "corrected_date_ids", entries, CORRECTED_DATE_IDS)

    deleted_rows = rng.choices(bronze, k=len(bronze) // 3) + source[:30]
    entries = [row | {"deletion_id": 2**33 + n} for n, row in enumerate(deleted_rows)]
    write_table(folder, "source_deletions", entries + entries[:20], DELETIONS)


def _quote_csv_field(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


def _write(
    folder: Path,
    source: list,
    bronze: list,
    marks: list,
    lines: list,
    dimensions: dict[Dimension, list],
    facts: list,
) -> str:
    write_table(folder, "source_car_data", source, DELIVERED_SALES)
    write_table(folder, "bronze_rawdata", bronze, SALES)
    write_table(folder, "water_table", marks, WATERMARK)
    write_table(folder, "csv_lines", lines[::-1], LINES)
    write_table(folder, "stored_factsales", facts, FACT)
    for dimension, rows in dimensions.items():
        write_table(folder, f"stored_{dimension.table}", rows, dimension.schema)
    return str(folder)

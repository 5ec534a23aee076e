"""Synthetic test rows covering edge cases that real tables may contain."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelflow.schema import STAGING_TABLES, TABLES

TABLE_NAMES = (
    "stat_files",
    "stat_lines",
    *(t.name for t in (*TABLES, *STAGING_TABLES.values())),
)

LARGE_ID = 2**40
NOON = datetime(2026, 2, 1, 12)
NEXT_NOON = datetime(2026, 2, 2, 12)
BARELY_LATE_TIMESTAMP = datetime(2026, 2, 2, 12, 0, 0, 1)
# ASTRAL sorts after HIGH by code point, but before it by UTF-16 code unit.
HIGH, ASTRAL = "\uff21", "\U00010400"

_FILES = {
    -1: ("demo_gind", "geo\t2008\t2009\t2010\t2012"),
    LARGE_ID: (
        "demo_gind",
        "\u00a0indic_de ,geo \\TIME\\PERIOD\t\u30002010\t02009\t2008 \t2011.0",
    ),
    LARGE_ID + 1: ("", "a\\b,a1,a,é\\t"),
    LARGE_ID
    + 2: ("migr_imm1ctz", "geo,citizen,extra\\t\t2024\t2023\t2022\t2021\t2020"),
    LARGE_ID + 3: ("migr_emi1ctz", "citizen,geo\\t\t2020\t2021\t2022\t2023\t2024"),
    LARGE_ID + 4: ("it's/a=b", "a1,a\\t\t2008\t2009"),
}
_LINES = {
    -1: [
        "xa\t2.5\t\t3.5 p\t: c",
        f"{HIGH}\t5.125\t5.175 :\t1e16\t-0",
        f"{ASTRAL}\t.5\t5.\t+7e0\u00a0b e\t 12 \u2003x",
        "O'x\t9999999999999998",
        "geo\t2008\t2009\t2010\t2012",
        "\t1\t2",
        " \t\u00a0\t",
        "xa\t1\t2\t3\t4\t",
        "xa,xb\t1",
        None,
    ],
    LARGE_ID: [
        "AVG,xa\t:\t1\t7 b",
        "AVG,xa\t:\t1\t7 a",
        f"AVG,{HIGH}\t12d\t0x1\tnan\t1",
        f"AVG,{ASTRAL}\t1 {'é' * 20}\t1\t2 {ASTRAL * 21}\t1",
        f"AVG,O'x\t{'9' * 400}\t1\t1\t1",
        'AVG ,xa\t"1\t2"\t\\N\t:c',
        "AVG,\t\u0661\t1\t1\t1",
        "XAVG,xa\t1e-999\t1.e2\t-.1E+1\t::",
    ],
    LARGE_ID + 1: ["1,2,3,4", ",,,", "1,2,3,4\t5"],
    LARGE_ID
    + 2: [
        "xa,TOTAL,p\t5\t4\t:\t3\t2",
        "xa,TOTAL,q\t:\t9\t:\t3\t-2.5",
        "xa,xa,p\t1\t:\t3",
        f"xa,{HIGH},p\t1\t:\t3",
        f"xa,{ASTRAL},p\t1\t:\t3",
        "xa,TOTALS,p\t70\t70\t70\t70\t70",
    ],
    LARGE_ID + 3: ["TOTAL,xa\t:\t:\t:\t:\t:", "xa,O'x\t1\t2\t:\t4\t5"],
    LARGE_ID + 4: ["x=y,z\t1e999\t1"],
    LARGE_ID + 9: ["A,AVG,xa\t1", None],
}

# Facts for one country from up to three sources: (time, flow type or indicator, source, value).
_MIGRATION_COUNTS = [
    (time_id, flow, source, count)
    for time_id, flows in {
        15: ([9, None, 4], [1, 2]),
        16: ([None], [3, 5]),
        17: ([6], [7]),
    }.items()
    for flow, counts in enumerate(flows, 1)
    for source, count in enumerate(counts, 1)
]
_INDICATOR_VALUES = [
    (time_id, indicator, source, Decimal(value))
    for time_id, populations in {15: [0, 700, 900], 16: [0, 800], 17: [0]}.items()
    for indicator, values in enumerate((populations, [100, 300], [5, 6, 8]), 1)
    for source, value in enumerate(values, 1)
]


def _make_staged_row(
    row_id, key, value, flag=None, batch=LARGE_ID, revised=NOON, received=NOON
):
    return (row_id, *key, value, False, flag, batch, revised, received)


ROWS = {
    "stat_files": [
        (i, f"{i}.gz", *metadata, NOON, NOON) for i, metadata in _FILES.items()
    ],
    "stat_lines": [
        (file_id, LARGE_ID * number, line)
        for file_id, lines in _LINES.items()
        for number, line in enumerate(lines)
        for _ in range(1 + number % 3)
    ],
    "dim_country": [
        (LARGE_ID, "lower case", "xa", "unknown", None),
        (LARGE_ID + 1, ASTRAL * 100, ASTRAL, None, date(1958, 1, 1)),
        (LARGE_ID + 2, "", HIGH, "", None),
        (-5, "quoted", "O'x", " padded ", None),
        (LARGE_ID + 3, "same code again", "XA", "Elsewhere", None),
    ],
    "dim_time": [(LARGE_ID, 2024, 1, 2), (21, 1999, None, None)],
    "dim_flow_type": [
        (LARGE_ID, "immigration", None),
        (LARGE_ID + 1, "Emigration", None),
    ],
    "fact_migration": [
        (LARGE_ID, 1, LARGE_ID, LARGE_ID, 1, 7, False, None),
        (LARGE_ID + 1, LARGE_ID + 3, 17, 2, 2, None, True, ""),
        (LARGE_ID + 2, LARGE_ID, 1, 1, 1, None, False, None),
        (LARGE_ID + 3, LARGE_ID, 2, LARGE_ID + 1, 1, 4, False, None),
        (LARGE_ID + 4, 999_999, 1, 1, 1, -3, False, None),
        (LARGE_ID + 5, 1, 999, 999, 999, 5, False, None),
        *(
            (2 * LARGE_ID + i, LARGE_ID + 2, *fact, False, None)
            for i, fact in enumerate(_MIGRATION_COUNTS)
        ),
    ],
    "fact_indicator": [
        (LARGE_ID, 1, LARGE_ID, 1, 3, Decimal("0.00"), False, None),
        (LARGE_ID + 1, 999_999, 1, 1, 3, Decimal("9999999999999999.99"), False, None),
        (LARGE_ID + 2, -5, 1, 2, 4, Decimal("-0.01"), True, ASTRAL * 20),
        *(
            (2 * LARGE_ID + i, LARGE_ID + 2, *fact, False, None)
            for i, fact in enumerate(_INDICATOR_VALUES)
        ),
    ],
    "fact_forecast": [
        (LARGE_ID, 1, 17, 1, Decimal("0.00"), "random_forest", NOON),
        (
            LARGE_ID + 1,
            1,
            17,
            1,
            Decimal("1.25"),
            "Random_Forest",
            BARELY_LATE_TIMESTAMP,
        ),
        (LARGE_ID + 2, 999_999, 999, 2, Decimal("3.00"), "holt", NOON),
        (-1, LARGE_ID + 3, LARGE_ID, 1, Decimal("4.00"), ASTRAL, NOON),
    ],
    "staged_migration": [
        *[_make_staged_row(LARGE_ID + 10, (LARGE_ID, 5, 1, 8), None, ASTRAL * 20)] * 3,
        _make_staged_row(
            LARGE_ID + 11, (LARGE_ID, 6, 1, 8), 1, " " * 21, batch=LARGE_ID + 1
        ),
        _make_staged_row(
            LARGE_ID + 12,
            (1, 1, 1, 1),
            None,
            batch=LARGE_ID + 2,
            revised=datetime(2030, 1, 1),
        ),
        _make_staged_row(None, (None, None, None, None), None, batch=LARGE_ID + 3),
    ],
    "staged_indicator": [
        *[
            _make_staged_row(LARGE_ID + 10, (LARGE_ID, 5, 1, 8), value)
            for value in (0.0, -0.0, 0.0, -0.0)
        ],
        *[
            _make_staged_row(
                LARGE_ID + 11, (LARGE_ID, 6, 1, 8), float("nan"), batch=LARGE_ID + 1
            )
        ]
        * 4,
        _make_staged_row(
            LARGE_ID + 12,
            (LARGE_ID, 7, 1, 8),
            2.675,
            batch=LARGE_ID + 2,
            received=NEXT_NOON,
        ),
        _make_staged_row(
            LARGE_ID + 13,
            (LARGE_ID, 8, 1, 8),
            -5.125,
            batch=LARGE_ID + 2,
            received=BARELY_LATE_TIMESTAMP,
        ),
        _make_staged_row(LARGE_ID + 14, (LARGE_ID, 9, 1, 8), -1e16, batch=LARGE_ID + 3),
        _make_staged_row(
            None, (999_999, 9, 1, 8), float("inf"), "x" * 21, batch=LARGE_ID + 4
        ),
    ],
}


def write_tables(source: str, target: Path, transform) -> str:
    """Copy the tables, applying ``transform(name, table)`` to each."""
    for name in TABLE_NAMES:
        table = pq.read_table(f"{source}/{name}.parquet")
        pq.write_table(transform(name, table), target / f"{name}.parquet")
    return str(target)


def add_awkward_rows(name: str, table: pa.Table) -> pa.Table:
    rows = [
        dict(zip(table.column_names, row, strict=True)) for row in ROWS.get(name, [])
    ]
    return pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])

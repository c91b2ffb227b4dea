"""Synthetic input tables for the tests. All banks, IDs and balances are fictional."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerpanel.schemas import (
    AMENDMENT_SCHEMA,
    CODE_COLUMNS,
    CORE_PANEL_SCHEMA,
    DOUBLE,
    RAW_FILING_SCHEMA,
    SERIES_SCHEMA,
    STRING,
    build_schema,
)

MAR = date(2019, 3, 31)
JUN = date(2019, 6, 30)
SEP = date(2019, 9, 30)
DEC = date(2019, 12, 31)

# Columns: rssdid, bhcid, date, assets, equity, cash.
EDGE_PANEL = [
    ("1", "100", MAR, 50, 5, 5),
    ("1", "100", JUN, 60, 5, 12),
    ("1", "100", SEP, 600, 10, 60),  # assets grow, but the cohort is unchanged
    ("1", "100", None, 10, 1, 1),  # a row with a null date is not the first observation
    ("10", "100", MAR, 100, 20, 25),  # ties in size with bank 2
    (
        "10",
        "100",
        JUN,
        120,
        -2,
        30,
    ),  # negative equity is included in the parent's sum; constant liquidity
    (
        "2",
        "0",
        MAR,
        100,
        10,
        0,
    ),  # zero cash is valid; cumulative asset share is exactly 0.25
    ("2", "0", JUN, 200, 10, 20),
    ("3", None, MAR, 900, 0, 90),  # invalid first row
    ("3", None, JUN, 200, 25, -1),  # negative cash leaves a single-row series
    ("4", "200", MAR, 250, 25, None),  # the parent's cash sums to zero
    ("4", "200", JUN, 400, 25, 100),
    (
        "5",
        "300",
        MAR,
        300,
        15,
        0,
    ),  # constant leverage is kept, constant liquidity is dropped
    ("5", "300", JUN, 320, 16, 0),
    ("5", "200", SEP, 400, 20, 0),  # changes parent
    ("6", "400", MAR, 0, 5, 1),
    ("6", "400", JUN, None, 5, 1),
    ("7", "200", JUN, 100, nan, 50),  # NaN must not propagate to the parent's sum
    ("8", "500", MAR, 80, 1e-10, 8),  # the lower bound is exclusive
    (None, "100", MAR, 50, 25, 10),  # counts only toward the parent
    (
        "9",
        "600",
        MAR,
        inf,
        10,
        5,
    ),  # infinite leverage is dropped, zero liquidity is kept
]

_EDGE_CASE_IDS = ["", " 7", "7", "07", "10", "2", "a", "A", "é", "￮", "\U0001f3e6"]
_EDGE_CASE_DATES = [
    date(1500, 3, 31),
    date(1969, 12, 31),
    date(2009, 2, 28),
    date(2300, 6, 30),
]
_EDGE_CASE_MEASURES = [None, nan, inf, -inf, 0.0, -0.0, -40.0]
_EDGE_CASE_CODES = [
    None,
    nan,
    inf,
    -inf,
    99999.0,
    99999.5,
    199999.0,
    -0.4,
    -12.9,
    12.9,
    1e30,
    2.0**63,
    -(2.0**63),
    0.0,
]
_EDGE_CASE_RAW_DATES = [
    19990231.0,
    1999331.0,
    199903310.0,
    -1990331.0,
    19991301.0,
    19000229.0,
    20000229.5,
    15821010.0,
]


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a local DataFrame through Arrow, which needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def quarter_end(offset: int, start_year: int = 2007) -> date:
    year, quarter = divmod(start_year * 4 + offset + 1, 4)
    return date(year, quarter * 3 + 1, 1) - timedelta(days=1)


def make_amendment(
    amendment_id: int,
    received_day: int,
    filing: tuple,
    withdrawn: bool = False,
    remark: str | None = None,
) -> tuple:
    """Build an amendment that restates a panel row and is received on the given day of January 2020."""
    return (*filing, amendment_id, datetime(2020, 1, received_day), withdrawn, remark)


def generate_edge_case_tables(seed: int = 7) -> dict[str, pa.Table]:
    """Generate small tables with many nulls, NaNs, infinities, ties, duplicates, hot keys, unusual IDs and extreme dates."""
    rng = random.Random(seed)
    panel = _generate_panel(rng)
    funding_rng = random.Random(seed + 1)
    wide_rows = [
        (
            *row,
            *[
                _maybe_edge_case(
                    funding_rng, funding_rng.randint(0, 90), _EDGE_CASE_MEASURES
                )
                for _ in range(2)
            ],
        )
        for row in panel
    ]
    return {
        "bank_panel": make_arrow_table(
            wide_rows,
            build_schema(
                *CORE_PANEL_SCHEMA, chartertype=STRING, deposits=DOUBLE, loans=DOUBLE
            ),
        ),
        "raw_filings": make_arrow_table(_generate_raw_filings(rng), RAW_FILING_SCHEMA),
        "filing_amendments": make_arrow_table(
            _generate_amendments(rng, panel), AMENDMENT_SCHEMA
        ),
        "measure_series": make_arrow_table(
            _generate_series(rng), build_schema(*SERIES_SCHEMA, dataset=STRING)
        ),
    }


def write_tables(tables: Mapping[str, pa.Table], output_dir: Path) -> str:
    """Write each table as two Parquet files so that groups span input partitions."""
    for name, table in tables.items():
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(table.slice(0, len(table) // 2), table_dir / "first.parquet")
        pq.write_table(table.slice(len(table) // 2), table_dir / "second.parquet")
    return str(output_dir)


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.06
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_measures(rng: random.Random, fixed_cash_share: bool = False) -> list:
    assets = 80.0 * rng.choice([1, 1, 1, 2, 5, rng.randint(3, 900)])
    cash = (
        assets / 8
        if fixed_cash_share
        else _maybe_edge_case(rng, rng.randint(0, 60), _EDGE_CASE_MEASURES)
    )
    return [
        _maybe_edge_case(rng, assets, _EDGE_CASE_MEASURES),
        _maybe_edge_case(rng, rng.randint(1, 30), _EDGE_CASE_MEASURES),
        cash,
    ]


def _generate_panel(rng: random.Random) -> list[tuple]:
    parent_ids = ["0", None, "", "7", *map(str, range(900, 925))]
    rows = []
    for index, bank_id in enumerate([*_EDGE_CASE_IDS, *map(str, range(100, 135))]):
        parent_id = "900" if index % 3 == 0 else rng.choice(parent_ids)
        start_quarter = rng.randint(0, 14)
        for quarter in range(start_quarter, start_quarter + rng.choice([1, 2, 6, 12])):
            parent_id = _maybe_edge_case(rng, parent_id, parent_ids, 0.12)
            report_date = _maybe_edge_case(
                rng, quarter_end(quarter), [None, None, *_EDGE_CASE_DATES]
            )
            charter_type = rng.choice(["200", "300", "", None])
            filer_id = _maybe_edge_case(rng, bank_id, [None], 0.03)
            rows.append(
                (
                    filer_id,
                    parent_id,
                    report_date,
                    *_generate_measures(rng, fixed_cash_share=index % 7 == 0),
                    charter_type,
                )
            )
    rows += rng.sample(rows, 15)
    for bank_id, _, report_date, *_ in rng.sample(rows, 15):
        rows.append(
            (
                bank_id,
                rng.choice(parent_ids),
                report_date,
                *_generate_measures(rng),
                "200",
            )
        )
    rows.append(("undated", "930", None, 30.0, 3.0, 1.0, "200"))
    rows.append(("residue", "931", quarter_end(3), 1e-10, 1e-10, 0.0, "200"))
    rows += [("hot", "900", quarter_end(9), 160.0, 8.0, 4.0, "200")] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_raw_filings(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(300):
        report_date = quarter_end(rng.randint(0, 8))
        default_codes = dict.fromkeys(CODE_COLUMNS, 3.0) | {
            "rssdid": rng.randint(1, 25),
            "bhcid": rng.randint(0, 6),
        }
        default_codes["date"] = _maybe_edge_case(
            rng, float(report_date.strftime("%Y%m%d")), _EDGE_CASE_RAW_DATES, 0.15
        )
        codes = [
            _maybe_edge_case(rng, default_codes[name], _EDGE_CASE_CODES, 0.08)
            for name in CODE_COLUMNS
        ]
        measures = [*_generate_measures(rng), nan, rng.choice([1.0, inf, None])]
        rows.append((*codes, *measures, rng.choice(["", " Crédit ", None])))
    return rows + rows[:20]


def _generate_amendments(rng: random.Random, panel: list[tuple]) -> list[tuple]:
    target_filings = [*rng.sample(panel, 60), ("new", "950", quarter_end(-2))]
    rows = []
    for amendment_id in rng.sample(range(-50, 500), 140):
        bank_id, parent_id, report_date = rng.choice(target_filings)[:3]
        delay = timedelta(
            days=rng.choice([-3, 30, 90, 91, 180, 365, 366]), hours=rng.choice([0, 23])
        )
        received_at = datetime.combine(report_date or MAR, datetime.min.time()) + delay
        parent_id = _maybe_edge_case(rng, parent_id, ["0", "901", "999", None], 0.3)
        rows.append(
            (
                bank_id,
                parent_id,
                report_date,
                *_generate_measures(rng),
                amendment_id,
                received_at,
                rng.random() < 0.2,
                None,
            )
        )
    return rows + rng.sample(rows, 30)


def _generate_series(rng: random.Random) -> list[tuple]:
    rows = [(None, None, nan, "all unusable")]
    edge_case_values = [900.0, -900.0, *_EDGE_CASE_MEASURES]
    for dataset in ("loans", "Loans", "", "007", "a/b=é"):
        for index, series_id in enumerate(_EDGE_CASE_IDS[:6]):
            for quarter in range(rng.choice([1, 2, 9, 20])):
                y = (
                    0.1
                    if index == 3
                    else _maybe_edge_case(
                        rng, rng.randint(-8, 40) / 4, edge_case_values, 0.12
                    )
                )
                ds = _maybe_edge_case(
                    rng, quarter_end(quarter), [None, *_EDGE_CASE_DATES[1:3]], 0.04
                )
                rows.append(
                    (_maybe_edge_case(rng, series_id, [None], 0.02), ds, y, dataset)
                )
    rows += rng.sample(rows, 20)
    for _ in range(120):
        rows.append(
            (
                "hot",
                quarter_end(rng.randint(0, 11)),
                rng.choice([1.0, 2.0, 2.0, 3.0, 50.0]),
                "loans",
            )
        )
    rng.shuffle(rows)
    return rows

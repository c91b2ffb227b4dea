"""Shared table schemas and schema validation helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

# Identifier and calendar columns, which are numeric in the raw filings.
CODE_COLUMNS = (
    "rssdid",
    "chartertype",
    "cert",
    "bhcid",
    "date",
    "year",
    "month",
    "quarter",
    "day",
)
# Balance-sheet items used to compute the ratios.
MEASURE_COLUMNS = ("assets", "equity", "cash")
# Key columns that identify a filing, and a series across datasets.
FILING_KEY = ("rssdid", "date")
SERIES_KEY = ("dataset", "unique_id")


def build_schema(*base_fields: StructField, **fields: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by a nullable column for each keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


# Filing schemas: raw decoded columns, then with the extra Stata variables, then with codes normalised.
RAW_FILING_SCHEMA = build_schema(
    **dict.fromkeys((*CODE_COLUMNS, *MEASURE_COLUMNS, "deposits", "loans"), DOUBLE),
    name=STRING,
)
STATA_FILING_SCHEMA = build_schema(*RAW_FILING_SCHEMA, form=STRING, filed=DATE)
PANEL_FILING_SCHEMA = build_schema(
    **{field.name: field.dataType for field in STATA_FILING_SCHEMA}
    | dict.fromkeys(CODE_COLUMNS, STRING)
    | {"date": DATE}
)

CORE_PANEL_SCHEMA = build_schema(
    rssdid=STRING, bhcid=STRING, date=DATE, assets=DOUBLE, equity=DOUBLE, cash=DOUBLE
)
SERIES_SCHEMA = build_schema(unique_id=STRING, ds=DATE, y=DOUBLE)
AMENDMENT_SCHEMA = build_schema(
    *CORE_PANEL_SCHEMA,
    amendment_id=LONG,
    received_at=TIMESTAMP,
    withdrawn=BOOLEAN,
    remark=STRING,
)
DOWNLOAD_SCHEMA = build_schema(
    archive_id=LONG, file_name=STRING, landed_at=TIMESTAMP, content=BINARY
)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def require_columns(df: DataFrame, names: Iterable[str], source: str) -> DataFrame:
    """Return ``df``, or raise :class:`SchemaError` listing every required column missing from ``source``."""
    missing_columns = [name for name in names if name not in df.columns]
    if missing_columns:
        raise SchemaError(
            f"{source} lacks required columns: {', '.join(missing_columns)}"
        )
    return df


def require_schema(df: DataFrame, expected: StructType, source: str) -> DataFrame:
    """Like :func:`require_columns`, but also validate data types. Extra columns are allowed."""
    actual = require_columns(df, expected.names, source).schema
    type_mismatches = [
        f"{field.name} is {actual[field.name].dataType.simpleString()}, not {field.dataType.simpleString()}"
        for field in expected
        if actual[field.name].dataType != field.dataType
    ]
    if type_mismatches:
        raise SchemaError(
            f"{source} has columns of the wrong type: {'; '.join(type_mismatches)}"
        )
    return df

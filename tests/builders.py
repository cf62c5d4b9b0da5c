"""Builders for small test datasets. All markets, retailers and products are fictional."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tests.compare import collect_rows
from tillwatch import tuning
from tillwatch.runtime import create_local_dataframe
from tillwatch.sources import schemas

TODAY = date(2025, 1, 15)

# Disable broadcasting and caching, and lower the skew threshold so a few rows make a hot key.
LARGE_DATA_CONF = {
    tuning.MAX_BROADCAST_BYTES.setting: "-1",
    tuning.MAX_CACHED_BYTES.setting: "-1",
    tuning.HOT_GROUP_ROWS.setting: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_COLUMN_ALIASES = {
    "id": "transaction_key",
    "day": "sales_date",
    "amount": "pos_sales_amt",
    "units": "pos_unit_sales_qty",
    "product": "prod_key",
    "store": "store_key",
    "loaded": "bq_insert_timestamp",
    "updated": "bq_update_timestamp",
}

_VALID_SALE = {
    "transaction_key": 1,
    "market": "XA",
    "country_code": "XA",
    "retailer_id": 10,
    "retailer_name": "Corner Shop",
    "prod_key": "P1",
    "store_key": "S1",
    "retailer_prod_id": "77",
    "retailer_store_id": "05",
    "mfgr_name": "Maker",
    "sales_store_key_reference": "XA_10_05",
    "sales_prod_key_reference": "XA_10_Maker_77",
    "sales_date": "2024-03-04",
    "data_grain": "DAY",
    "pos_unit_sales_qty": 2,
    "pos_sales_amt": 10,
    "pos_volume_sales_qty": 0.5,
    "discount": 0.0,
    "shelf_price_amt": "5.00",
    "price_start_date": "2024-01-01",
    "bq_insert_timestamp": "2024-03-05 08:00:00",
    "bq_update_timestamp": "2024-03-05 08:00:00",
}


def day(text: str) -> date:
    return date.fromisoformat(text)


def parse_utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_sale(**overrides: object) -> dict[str, object]:
    """Apply column overrides to a row that passes every check. Dates and times may be strings."""
    column_overrides = {
        _COLUMN_ALIASES.get(name, name): value for name, value in overrides.items()
    }
    assert column_overrides.keys() <= set(schemas.FEED_SCHEMA.names)
    return {**_VALID_SALE, **column_overrides}


def sales(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(_table(rows, schemas.FEED_SCHEMA), schemas.FEED_SCHEMA)


def frame(spark: SparkSession, layout: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(layout)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(_table(records, schema), schema)


def evaluate_column_function(
    spark: SparkSession,
    kind: str,
    values: Sequence,
    column_fn: Callable[[StructField], Column],
) -> list:
    """Apply a column function to the values and return the results in input order."""
    df = frame(spark, f"cell {kind}", [(value,) for value in values])
    return [row[0] for row in collect_rows(df.select(column_fn(df.schema["cell"])))]


def retailers(spark: SparkSession, *entries: Sequence) -> DataFrame:
    return create_local_dataframe(
        spark, entries or [(10, "XA", "Corner Shop", None)], schemas.RETAILERS_SCHEMA
    )


def make_rule_sheet(
    market: str, switches: Iterable[str] = (), **columns: Sequence
) -> list[dict]:
    """Build a rule sheet: a first row enabling ``switches``, then one row per check and column."""
    rows = [{"table_id": "pos_daily", **dict.fromkeys(switches, "yes")}]
    for check, names in columns.items():
        rows += [{"column_name": name, check: "yes"} for name in names]
    return [
        {"market": market, "sheet_row": n, **row} for n, row in enumerate(rows, start=1)
    ]


def write_table(
    path: Path, rows: Iterable[Mapping], schema: StructType = schemas.FEED_SCHEMA
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_table(rows, schema), path)


def deliver(root: Path | str, rows: Iterable[Mapping], feed: str = "pos_daily") -> Path:
    """Write the rows to a new Parquet file in the feed's directory."""
    feed_dir = Path(root) / f"{feed}.parquet"
    path = feed_dir / f"delivery-{len(list(feed_dir.glob('*'))):03d}.parquet"
    write_table(path, rows)
    return path


def write_warehouse(
    root: Path,
    daily: Iterable[Mapping] = (),
    monthly: Iterable[Mapping] = (),
    **tables: Iterable[Mapping],
) -> str:
    """Write the input tables under ``root``. Defaults to one market, XA, with no rules enabled."""
    deliver(root, daily)
    deliver(root, monthly, "pos_monthly")
    profile = {"market": "XA", "country": "Aland", "expected_columns": []}
    retailer = {"market": "XA", "retailer_id": 10, "retailer_name": "Corner Shop"}
    default_tables = {
        "market_profiles": (schemas.PROFILES_SCHEMA, [profile]),
        "run_checkpoints": (
            schemas.CHECKPOINTS_SCHEMA,
            [{"market": "XA", "latest_date": "2024-01-01"}],
        ),
        "retailer_lookup": (schemas.RETAILERS_SCHEMA, [retailer]),
        "rule_matrix": (schemas.RULE_MATRIX_SCHEMA, []),
        "retailer_gap_history": (schemas.gap_history("retailer_name"), []),
        "product_gap_history": (schemas.gap_history("product_name"), []),
    }
    assert tables.keys() <= default_tables.keys()
    for name, (schema, rows) in default_tables.items():
        write_table(root / f"{name}.parquet", tables.get(name, rows), schema)
    return str(root)


def _table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    typed_rows = [
        {f.name: _coerce_value(row.get(f.name), f.dataType) for f in schema}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def _coerce_value(value: object, data_type: DataType) -> object:
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and isinstance(data_type, DateType):
        return day(value)
    if isinstance(value, str) and isinstance(data_type, TimestampType):
        return parse_utc_datetime(value)
    return value

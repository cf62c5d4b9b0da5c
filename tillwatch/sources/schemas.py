"""The declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
AMOUNT = DecimalType(38, 9)
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


FEED_SCHEMA = build_schema(
    transaction_key=BIGINT,
    market=TEXT,
    retailer_id=BIGINT,
    retailer_name=TEXT,
    prod_key=TEXT,
    store_key=TEXT,
    prod_hist_key=TEXT,
    store_hist_key=TEXT,
    country_code=TEXT,
    material_id=TEXT,
    material_name=TEXT,
    internal_item_id=TEXT,
    internal_item_name=TEXT,
    ean_code=TEXT,
    ean_name=TEXT,
    retailer_prod_id=TEXT,
    retailer_store_id=TEXT,
    retailer_store_name=TEXT,
    store_id=TEXT,
    sales_rep_id=TEXT,
    sales_date=DATE,
    data_grain=TEXT,
    file_type=TEXT,
    segment_id=TEXT,
    segment_name=TEXT,
    is_innovation=BOOLEAN,
    is_promo=BOOLEAN,
    promo_year=BIGINT,
    promo_week=BIGINT,
    promo_description=TEXT,
    discount=DOUBLE,
    promo_definition=TEXT,
    pos_unit_sales_qty=AMOUNT,
    pos_sales_amt=AMOUNT,
    pos_sales_online_amt=AMOUNT,
    pos_volume_sales_qty=DOUBLE,
    shelf_price_amt=TEXT,
    price_start_date=TEXT,
    price_end_date=DATE,
    delta_flag=TEXT,
    mfgr_name=TEXT,
    channel_name=TEXT,
    sales_store_key_reference=TEXT,
    sales_prod_key_reference=TEXT,
    source_system=TEXT,
    bq_insert_timestamp=TIMESTAMP,
    bq_update_timestamp=TIMESTAMP,
    bq_job_name=TEXT,
    bq_updated_by=TEXT,
    bq_inserted_by=TEXT,
)

# The market column identifies which market supplied a row. All other columns are source data.
SOURCE_COLUMNS = tuple(name for name in FEED_SCHEMA.names if name != "market")

# Groups of feed columns that are correlated because they describe the same entity.
COLUMN_FAMILIES = {
    "load": """
        retailer_id retailer_name country_code data_grain file_type source_system delta_flag
        bq_job_name bq_updated_by bq_inserted_by""".split(),
    "product": """
        prod_key prod_hist_key material_id material_name internal_item_id internal_item_name
        ean_code ean_name segment_id segment_name mfgr_name is_innovation retailer_prod_id
        sales_prod_key_reference""".split(),
    "store": """
        store_key store_hist_key retailer_store_id retailer_store_name store_id sales_rep_id
        channel_name sales_store_key_reference""".split(),
    "promotion": """
        is_promo promo_year promo_week promo_description promo_definition discount""".split(),
    "period": "sales_date price_start_date price_end_date".split(),
}

PROFILES_SCHEMA = build_schema(market=TEXT, country=TEXT, expected_columns=TEXT_ARRAY)

RETAILERS_SCHEMA = build_schema(
    retailer_id=BIGINT, market=TEXT, retailer_name=TEXT, key_suffixes=TEXT_ARRAY
)

CHECKPOINTS_SCHEMA = build_schema(market=TEXT, latest_date=DATE)

# Rule sheet headers for column-level checks: "yes" applies the check to that row's column.
COLUMN_CHECKS = (
    "null_check",
    "nan_check",
    "duplicate_check",
    "bad_character_check",
    "check_negatives",
    "sales_mismatch",
    "check_odd_data_types",
    "country_code_check",
    "invalid_date_check",
    "numeric_check",
)

# Rule sheet headers that enable an entire check. Only the sheet's first row is used.
CHECK_FLAGS = (
    "check_all_columns_exist",
    "get_empty_rows",
    "get_total_rows",
    "get_total_columns",
    "get_total_sales",
    "get_total_quantity",
    "check_last_refresh",
    "check_product_key",
    "check_store_key",
    "check_retailer_key",
    "check_missing_retailer",
    "check_missing_product",
    "check_month_on_month_growth",
    "check_dormant_store",
    "check_dormant_product",
)

RULE_MATRIX_SCHEMA = build_schema(
    market=TEXT,
    sheet_row=INT,
    column_name=TEXT,
    project_id=TEXT,
    dataset_id=TEXT,
    table_id=TEXT,
    **dict.fromkeys(COLUMN_CHECKS + CHECK_FLAGS, TEXT),
)


def gap_history(entity_column: str, columns: str = "error_columns") -> StructType:
    """Build the gap history schema from the names of its entity column and last label column."""
    return build_schema(
        country=TEXT,
        **{entity_column: TEXT},
        missing_period=TEXT,
        period_start_date=DATE,
        period_end_date=DATE,
        days_missing=BIGINT,
        error_type=TEXT,
        **{columns: TEXT},
    )


MONTHLY_TOTALS_SCHEMA = build_schema(
    market=TEXT, month=DATE, row_count=BIGINT, total_sales=AMOUNT, total_quantity=AMOUNT
)

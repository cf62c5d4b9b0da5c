"""Default parameter values for jobs."""

from __future__ import annotations

from datetime import date

from tillwatch.functions.dates import midnight
from tillwatch.operators import row_checks
from tillwatch.operators.findings import Check
from tillwatch.sources.schemas import FEED_SCHEMA

# Jobs never read the system clock, so runs are reproducible. A scheduler passes its own date.
TODAY = date(2025, 1, 15)

# Default columns for each check when it runs standalone rather than from a rule sheet.
REQUIRED_COLUMNS = (
    "retailer_id",
    "prod_key",
    "store_key",
    "sales_date",
    "discount",
    "pos_sales_amt",
    "mfgr_name",
)
NON_NAN_COLUMNS = ("discount", "pos_sales_amt", "pos_volume_sales_qty")
DISPLAY_TEXT_COLUMNS = (
    "retailer_name",
    "material_name",
    "retailer_store_name",
    "promo_description",
    "mfgr_name",
)
NON_NEGATIVE_COLUMNS = (
    "discount",
    "pos_unit_sales_qty",
    "pos_sales_amt",
    "shelf_price_amt",
)
ZERO_MISMATCH_COLUMNS = ("pos_unit_sales_qty", "pos_sales_amt")
TYPE_CHECK_COLUMNS = ("ean_code", "shelf_price_amt")
COUNTRY_CODE_COLUMN = "country_code"
FUTURE_DATE_CHECK_COLUMN = "price_start_date"
CHECKED_COLUMNS = (
    *REQUIRED_COLUMNS,
    *NON_NAN_COLUMNS,
    *DISPLAY_TEXT_COLUMNS,
    *NON_NEGATIVE_COLUMNS,
    *ZERO_MISMATCH_COLUMNS,
    *TYPE_CHECK_COLUMNS,
    COUNTRY_CODE_COLUMN,
    FUTURE_DATE_CHECK_COLUMN,
)

MEASURE_COLUMNS = (
    "pos_sales_amt",
    "pos_unit_sales_qty",
    "pos_volume_sales_qty",
    "discount",
    "shelf_price_amt",
)

# A row that is missing all of these values contains no sales data.
CONTENT_COLUMNS = (
    "retailer_id",
    "retailer_name",
    "prod_key",
    "store_key",
    "mfgr_name",
    "discount",
    "pos_unit_sales_qty",
    "pos_sales_amt",
)


def build_single_row_checks(today: date | None) -> list[Check]:
    """Build the checks that evaluate each row independently, using their default columns.

    For a long-running stream, pass ``None`` so that each micro-batch uses its own current date.
    """
    return [
        *row_checks.nulls(FEED_SCHEMA, REQUIRED_COLUMNS),
        *row_checks.nans(FEED_SCHEMA, NON_NAN_COLUMNS),
        *row_checks.control_characters(FEED_SCHEMA, DISPLAY_TEXT_COLUMNS),
        *row_checks.negatives(FEED_SCHEMA, NON_NEGATIVE_COLUMNS),
        *row_checks.zero_mismatch(FEED_SCHEMA, ZERO_MISMATCH_COLUMNS),
        *row_checks.wrong_country(FEED_SCHEMA, [COUNTRY_CODE_COLUMN]),
        *row_checks.future_dates(
            FEED_SCHEMA, [FUTURE_DATE_CHECK_COLUMN], today and midnight(today)
        ),
    ]

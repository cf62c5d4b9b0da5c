"""Validate retailer names against the lookup table, and composite store and product keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    concat_ws,
    equal_null,
    length,
    lit,
    startswith,
    substr,
)

from tillwatch.functions.logic import all_not_null, is_true
from tillwatch.operators.findings import Check

# Error types reported by the key checks.
RETAILER_ERROR = "Retailer Name Mismatch error"
STORE_KEY_ERROR = "Sales Store Key error"
PRODUCT_KEY_ERROR = "Sales Product Key error"

# Composite keys and their component columns.
KEY_SEPARATOR = "_"
STORE_KEY = "sales_store_key_reference"
STORE_KEY_PARTS = ("country_code", "retailer_id", "retailer_store_id")
PRODUCT_KEY = "sales_prod_key_reference"
PRODUCT_KEY_PARTS = ("country_code", "retailer_id", "mfgr_name", "retailer_prod_id")
KEY_COLUMNS = (STORE_KEY, *STORE_KEY_PARTS, PRODUCT_KEY, *PRODUCT_KEY_PARTS)


def with_listed_retailer(df: DataFrame, retailers: DataFrame) -> DataFrame:
    """Add ``listed_name`` and ``key_suffixes`` from the lookup; both are null for unmatched IDs."""
    lookup_df = retailers.withColumnRenamed("retailer_name", "listed_name")
    return df.join(lookup_df, ["market", "retailer_id"], "left")


def retailer_name() -> Check:
    """Flag retailer names that differ from the lookup. Requires ``with_listed_retailer``."""
    is_mismatch = ~equal_null("retailer_name", "listed_name")
    return Check.on(RETAILER_ERROR, is_mismatch, ["retailer_id", "retailer_name"])


def store_key(allow_suffixes: bool = False) -> Check:
    """Check the store key against its components. Suffixes require ``with_listed_retailer``."""
    suffixes = col("key_suffixes") if allow_suffixes else None
    return composite_key_check(STORE_KEY_ERROR, STORE_KEY, STORE_KEY_PARTS, suffixes)


def product_key() -> Check:
    """Check the product key against its components."""
    return composite_key_check(PRODUCT_KEY_ERROR, PRODUCT_KEY, PRODUCT_KEY_PARTS)


def composite_key_check(
    error_type: str, key_col: str, parts: Sequence[str], suffixes: Column | None = None
) -> Check:
    """Check that a key equals its concatenated components, plus an optional allowed suffix.

    A null key or component always fails.
    """
    expected = concat_ws(KEY_SEPARATOR, *[col(part).cast("string") for part in parts])
    is_valid = col(key_col) == expected
    if suffixes is not None:
        prefix = concat(expected, lit(KEY_SEPARATOR))
        suffix = substr(key_col, length(prefix) + 1)
        is_valid = is_valid | (
            startswith(key_col, prefix) & array_contains(suffixes, suffix)
        )
    return Check.on(error_type, ~is_true(all_not_null(*parts) & is_valid), parts)

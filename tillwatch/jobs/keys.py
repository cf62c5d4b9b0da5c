"""Jobs that validate retailer names, composite keys and product identity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.defaults import TODAY
from tillwatch.operators import key_checks, master_data
from tillwatch.operators.findings import Check, check_rows
from tillwatch.sources.markets import load_countries
from tillwatch.sources.warehouse import Warehouse


def retailer_lookup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows whose retailer name does not match the lookup for their market and retailer ID.

    Matching is case- and whitespace-sensitive. An ID missing from the lookup passes only if the
    name is null.
    """
    return _run_check(spark, data_dir, key_checks.retailer_name(), with_lookup=True)


def store_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows whose composite store key does not match their country, retailer and store ID.

    The expected key concatenates those columns with underscores. A null component or key fails.
    """
    return _run_check(spark, data_dir, key_checks.store_key())


def store_key_suffix_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid composite store keys, allowing each retailer's agreed channel suffixes.

    A suffix is appended with an underscore and must be in the retailer's ``key_suffixes``.
    """
    return _run_check(
        spark, data_dir, key_checks.store_key(allow_suffixes=True), with_lookup=True
    )


def product_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with an invalid composite product key.

    The expected key concatenates the row's country, retailer, manufacturer and item ID with
    underscores. A null component or key fails.
    """
    return _run_check(spark, data_dir, key_checks.product_key())


def retailer_name_repair(
    spark: SparkSession, data_dir: str, *, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest lookup match for misspelled retailer names, which cause false gaps.

    Returns one row per market and unmatched name. Suggestions are limited to an edit distance of
    ``max_edits``.
    """
    warehouse = Warehouse(spark, data_dir)
    sales_df = warehouse.sales()
    retailers_df = warehouse.retailer_lookup()
    return master_data.suggest_retailer_names(sales_df, retailers_df, max_edits)


def product_mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List retailer items that map to multiple product keys.

    Returns one row per item and key, with the row count and date range for that key.
    """
    return master_data.find_items_with_multiple_keys(Warehouse(spark, data_dir).sales())


def product_identity_groups(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Group the keys of each re-keyed product so a key change is not mistaken for dormancy.

    Groups are connected components within a market, linked by shared 13-digit barcodes or retailer
    item IDs. Returns every key with its group's minimum key, size and latest sale date up to
    ``today``.
    """
    return master_data.group_rekeyed_products(Warehouse(spark, data_dir).sales(), today)


def _run_check(
    spark: SparkSession, data_dir: str, check: Check, with_lookup: bool = False
) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    sales_df = warehouse.sales()
    if with_lookup:
        sales_df = key_checks.with_listed_retailer(
            sales_df, warehouse.retailer_lookup()
        )
    return check_rows(sales_df, [check], load_countries(warehouse.profiles()))

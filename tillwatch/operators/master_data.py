"""Detect master data issues: misspelled retailer names and re-keyed products."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    levenshtein,
    lit,
    lower,
    sequence,
    struct,
    when,
)

from tillwatch.functions.logic import all_not_null
from tillwatch.functions.values import is_full_match
from tillwatch.operators.components import find_connected_components
from tillwatch.operators.joins import lookup_join
from tillwatch.runtime import checkpoint

ITEM_KEYS = ["market", "retailer_id", "retailer_prod_id"]
BARCODE_PATTERN = "[0-9]{13}"


def suggest_retailer_names(
    df: DataFrame, retailers: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each unmatched retailer name with its row count and closest match in its market.

    Matching uses case-insensitive Levenshtein distance up to ``max_edits``, with ties broken by
    lowest ID. Only distinct names are compared, and only against lookup names of similar length.
    """
    name_keys = ["market", "retailer_name"]
    unmatched_df = (
        df.filter(all_not_null("retailer_name"))
        .join(retailers, name_keys, "left_anti")
        .groupBy(*name_keys)
        .agg(count("*").alias("row_count"))
        .withColumn("_length", F.length(lower("retailer_name")))
    )
    length = F.length(lower("retailer_name"))
    lookup_df = retailers.select(
        "market",
        explode(sequence(length - max_edits, length + max_edits)).alias("_length"),
        col("retailer_id").alias("suggested_id"),
        col("retailer_name").alias("suggested_name"),
    )
    candidate = struct("distance", "suggested_id", "suggested_name")
    return (
        unmatched_df.join(lookup_df, ["market", "_length"], "left")
        .withColumn(
            "distance", levenshtein(lower("retailer_name"), lower("suggested_name"))
        )
        .groupBy(*name_keys, "row_count")
        .agg(F.min(when(col("distance") <= max_edits, candidate)).alias("_best"))
        .select(
            *name_keys,
            "row_count",
            "_best.suggested_id",
            "_best.suggested_name",
            "_best.distance",
        )
    )


def find_items_with_multiple_keys(df: DataFrame) -> DataFrame:
    """Return one row per product key for each retailer item that maps to multiple keys.

    A placeholder item number can map to any number of products, so keys are counted with an
    aggregation to avoid a skewed window partition.
    """
    key_stats = checkpoint(
        df.filter(all_not_null(*ITEM_KEYS, "prod_key"))
        .groupBy(*ITEM_KEYS, "prod_key")
        .agg(
            count("*").alias("row_count"),
            F.min("sales_date").alias("first_date"),
            F.max("sales_date").alias("last_date"),
        )
    )
    product_counts = key_stats.groupBy(*ITEM_KEYS).agg(
        count("*").alias("product_count")
    )
    conflicts = product_counts.filter(col("product_count") > 1)
    return lookup_join(key_stats, conflicts, ITEM_KEYS, size="product_count").select(
        *ITEM_KEYS, "prod_key", "product_count", "row_count", "first_date", "last_date"
    )


def group_rekeyed_products(df: DataFrame, today: date) -> DataFrame:
    """Group each market's product keys into connected components by shared barcode or item number.

    Keys that share an identifier each get one edge to the minimum key. This yields the same
    components as an edge between every pair.
    """
    product_keys = ["market", "prod_key"]
    product_mappings = checkpoint(
        df.filter(all_not_null("prod_key"))
        .groupBy(*product_keys, "ean_code", "retailer_id", "retailer_prod_id")
        .agg(
            F.max(when(col("sales_date") <= today, col("sales_date"))).alias(
                "last_date"
            )
        )
    )

    barcode = when(is_full_match(col("ean_code"), BARCODE_PATTERN), col("ean_code"))
    item_id = concat(col("retailer_id").cast("string"), lit("/"), "retailer_prod_id")
    identifier_keys = ["market", "identifier"]
    identifiers = product_mappings.select(
        *product_keys, explode(array(barcode, item_id)).alias("identifier")
    )
    identifiers = identifiers.filter(all_not_null("identifier"))
    shared_identifiers = (
        identifiers.groupBy(*identifier_keys)
        .agg(F.min("prod_key").alias("other"), count("*").alias("carriers"))
        .filter(col("carriers") > 1)
    )
    edges = lookup_join(
        identifiers, shared_identifiers, identifier_keys, size="carriers"
    ).select("market", col("prod_key").alias("node"), "other")

    components = find_connected_components(edges, within=["market"]).toDF(
        *product_keys, "_least"
    )
    members = (
        product_mappings.groupBy(*product_keys)
        .agg(F.max("last_date").alias("last_date"))
        .join(components, product_keys, "left")
        .select(
            *product_keys,
            coalesce("_least", "prod_key").alias("group_key"),
            "last_date",
        )
    )
    group_cols = ["market", "group_key"]
    group_stats = members.groupBy(*group_cols).agg(
        count("*").alias("group_size"), F.max("last_date").alias("group_last_date")
    )
    joined_df = lookup_join(
        members.drop("last_date"), group_stats, group_cols, size="group_size"
    )
    return joined_df.select(*product_keys, "group_key", "group_size", "group_last_date")

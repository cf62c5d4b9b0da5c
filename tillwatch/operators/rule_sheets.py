"""Parse and validate the manually maintained rule sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_keys,
    row_number,
    when,
)

from tillwatch.functions.logic import any_of, is_true, get_matching_names
from tillwatch.functions.values import is_full_match
from tillwatch.runtime import union_all
from tillwatch.sources.schemas import COLUMN_CHECKS, CHECK_FLAGS


def is_yes(cell: Column) -> Column:
    """Return true where a cell equals "yes", ignoring case. Whitespace is not trimmed."""
    return is_full_match(cell, "(?i:yes)")


def enabled_headers() -> Column:
    """Return the check headers set to "yes" in a sheet row."""
    map_args = ", ".join(
        f"'{header}', {header}" for header in COLUMN_CHECKS + CHECK_FLAGS
    )
    return map_keys(map_filter(expr(f"map({map_args})"), lambda _, cell: is_yes(cell)))


def get_enabled_columns(rule_matrix: DataFrame, check_name: str) -> DataFrame:
    """Return the distinct ``market`` and ``column_name`` pairs with the column check enabled."""
    return (
        rule_matrix.filter(is_yes(col(check_name)))
        .select("market", "column_name")
        .distinct()
    )


def list_enabled_rules(rule_matrix: DataFrame) -> DataFrame:
    """Return one row per sheet cell that enables a rule.

    Column checks include the column name and its ``ordinal`` within the market and check.
    Check flags have neither, and only apply when set in the first row of the sheet.
    """
    market_window = Window.partitionBy("market")
    ordinal = row_number().over(
        Window.partitionBy("market", "check_name").orderBy("sheet_row")
    )
    is_column_check = col("check_name").isin(*COLUMN_CHECKS)
    return (
        rule_matrix.withColumn("_first_row", F.min("sheet_row").over(market_window))
        .withColumn("check_name", explode(enabled_headers()))
        .filter(is_column_check | (col("sheet_row") == col("_first_row")))
        .select(
            "market",
            "check_name",
            "sheet_row",
            when(is_column_check, col("column_name")).alias("column_name"),
            when(is_column_check, ordinal).alias("ordinal"),
        )
    )


def resolve_refresh_tables(
    rule_matrix: DataFrame, table_metadata: DataFrame
) -> DataFrame:
    """Resolve the table referenced by each sheet that enables the last-refresh check.

    ``table_metadata`` provides ``modified_at`` for every existing ``table_id``.
    """
    parts = [col(name) for name in ("project_id", "dataset_id", "table_id")]
    has_table_ref = ~any_of(
        part.isNull() | is_full_match(part, "(?i:no)") for part in parts
    )
    status = when(~has_table_ref, "not named").when(isnull("modified_at"), "not found")
    return (
        rule_matrix.withColumn(
            "_first", F.min("sheet_row").over(Window.partitionBy("market"))
        )
        .filter((col("sheet_row") == col("_first")) & is_yes(col("check_last_refresh")))
        .join(table_metadata, "table_id", "left")
        .select(
            "market",
            when(has_table_ref, concat_ws(".", *parts)).alias("table_ref"),
            status.otherwise("found").alias("status"),
            when(has_table_ref, col("modified_at")).alias("modified_at"),
        )
    )


def find_ineffective_rules(rule_matrix: DataFrame, feed_columns: Column) -> DataFrame:
    """Find enabled rules that reference an unknown column or lack a required second column."""
    column_rules = list_enabled_rules(rule_matrix).filter(isnotnull("ordinal"))
    column_count = count("*").over(Window.partitionBy("market", "check_name"))
    problems = {
        "unknown column": ~is_true(array_contains(feed_columns, col("column_name"))),
        "needs two columns": (col("check_name") == "sales_mismatch")
        & (col("_chosen") == 1),
    }
    return column_rules.withColumn("_chosen", column_count).select(
        "market",
        explode(get_matching_names(problems)).alias("problem"),
        "check_name",
        "sheet_row",
        "column_name",
    )


def find_misconfigured_markets(
    sales: DataFrame,
    profiles: DataFrame,
    checkpoints: DataFrame,
    rule_matrix: DataFrame,
) -> DataFrame:
    """Find markets a run would skip or not check due to a missing profile, checkpoint or rules."""
    sources = {
        "sales": sales,
        "profile": profiles,
        "entry": checkpoints,
        "checkpoint": checkpoints.filter(isnotnull("latest_date")),
        "rules": rule_matrix,
    }
    tagged_dfs = [
        df.select("market", lit(name).alias("has")) for name, df in sources.items()
    ]
    markets_df = (
        union_all(tagged_dfs)
        .distinct()
        .groupBy("market")
        .agg(collect_list("has").alias("has"))
    )
    in_source = {name: array_contains("has", name) for name in sources}
    problems = {
        "no profile": ~in_source["profile"],
        "no checkpoint": in_source["profile"] & ~in_source["checkpoint"],
        "no rules": in_source["profile"] & ~in_source["rules"],
    }
    return markets_df.select(
        "market", explode(get_matching_names(problems)).alias("problem")
    )

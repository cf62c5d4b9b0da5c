"""Table profiling: empty rows, column statistics, rule suggestions and sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    transform,
    when,
    xxhash64,
)

from tillwatch.functions import values
from tillwatch.functions.amounts import sum_or_zero
from tillwatch.functions.dates import truncate_to_month, year_month
from tillwatch.functions.logic import all_not_null, any_of, get_matching_names
from tillwatch.operators.joins import join_null_safe
from tillwatch.runtime import create_local_dataframe, union_all
from tillwatch.sources.schemas import CHECKPOINTS_SCHEMA

# 2**14 registers give a standard error of 0.8%, and near-exact counts at low cardinality.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000

# Decimals with up to this many digits round-trip through a double without loss.
_DOUBLE_DIGITS = 15


def count_empty_rows(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Count total rows and rows where all of ``columns`` are missing, per group."""
    has_value = any_of(~values.is_missing(df.schema[name]) for name in columns)
    return df.groupBy(*group_cols).agg(
        count("*").alias("row_count"), count_if(~has_value).alias("empty_rows")
    )


def find_unpopulated_columns(
    df: DataFrame, profiles: DataFrame, feed_columns: Column
) -> DataFrame:
    """Return each market's expected columns that have no data, labeled with a ``problem``.

    A column is "absent" from ``feed_columns``, present only in the "wrong case", or "empty" in all
    rows of the reported retailer. ``row_count`` is that retailer's row count.
    """
    column_name = col("column_name")
    lower = values.lower_ascii
    expected_df = profiles.select(
        "market", explode(array_distinct("expected_columns")).alias("column_name")
    )
    matches_ignoring_case = array_contains(
        transform(feed_columns, lower), lower(column_name)
    )
    missing_df = expected_df.filter(
        ~array_contains(feed_columns, column_name)
    ).withColumn(
        "problem", when(matches_ignoring_case, "wrong case").otherwise("absent")
    )

    empty_cols = get_matching_names(
        {f.name: count(values.nan_to_null(f)) == 0 for f in df.schema}
    )
    present_df = expected_df.filter(array_contains(feed_columns, column_name))
    empty_cols_df = (
        df.filter(all_not_null("retailer_id"))
        .groupBy("market", "retailer_id")
        .agg(count("*").alias("row_count"), empty_cols.alias("column_name"))
        .withColumns({"column_name": explode(column_name), "problem": lit("empty")})
        .join(present_df, ["market", "column_name"], "left_semi")
    )
    return union_all([empty_cols_df, missing_df]).select(
        "market", "retailer_id", "column_name", "problem", "row_count"
    )


def profile_columns(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    correlated_col_sets: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Compute row, missing and exact distinct counts and string lengths per group and column.

    Pre-aggregating by value collapses frequent values before the shuffle and distributes a column's
    distinct values across tasks. Each column is scanned once. ``correlated_col_sets`` lists columns
    that vary together, such as product master data: counting their combinations first costs one
    lookup per row instead of one per cell. It only affects performance.
    """
    col_sets = [
        [name for name in col_set if name in columns] for col_set in correlated_col_sets
    ]
    correlated_counts = [
        _count_values(df, col_set, group_cols) for col_set in col_sets if col_set
    ]
    value_counts = [
        _count_values(df, [name], group_cols)
        for name in columns
        if not any(name in col_set for col_set in col_sets)
    ]
    if correlated_counts:
        grouped_counts = union_all(correlated_counts).groupBy(
            *group_cols, "column_name", "value"
        )
        value_counts.append(grouped_counts.agg(F.sum("count").alias("count")))

    string_cols = [name for name in columns if values.is_text(df.schema[name])]
    length = when(col("column_name").isin(string_cols), F.length("value"))
    return (
        union_all(value_counts)
        .groupBy(*group_cols, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(if(value IS NULL, count, 0)) AS missing_count"),
            count("value").alias("distinct_count"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
        )
    )


def _count_values(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Count value combinations, then unpivot them as strings. Grouping merges -0.0 and 0.0."""
    string_exprs = [
        (
            f"string(nanvl(`{name}`, NULL)) AS `{name}`"
            if values.is_floating(df.schema[name])
            else f"string(`{name}`) AS `{name}`"
        )
        for name in columns
    ]
    combinations = (
        df.groupBy(*group_cols, *columns)
        .count()
        .selectExpr(*group_cols, "count", *string_exprs)
    )
    return combinations.unpivot([*group_cols, "count"], None, "column_name", "value")


def suggest_rules(
    df: DataFrame,
    columns: Sequence[str],
    checkpoints: Mapping[str, date],
    max_failure_percent: int = 1,
) -> DataFrame:
    """Suggest null and negative checks that nearly all of a market's pre-checkpoint rows pass.

    ``slice_failures`` counts the rows each rule would flag on or after the checkpoint. All
    candidate rules are evaluated in a single pass.
    """
    fields = [df.schema[name] for name in columns]
    candidates = [
        ("null_check", field.name, count("*") - count(values.nan_to_null(field)))
        for field in fields
    ] + [
        ("check_negatives", field.name, count_if(values.is_negative(field)))
        for field in fields
        if values.is_numeric(field)
    ]
    check_names, column_names, failure_counts = map(list, zip(*candidates, strict=True))
    checkpoints_df = create_local_dataframe(
        df.sparkSession, checkpoints.items(), CHECKPOINTS_SCHEMA
    )
    is_history = col("_is_history")
    rule_index = col("_rule")
    return (
        df.filter(all_not_null("sales_date"))
        .join(broadcast(checkpoints_df), "market")
        .groupBy(
            "market", (col("sales_date") < col("latest_date")).alias("_is_history")
        )
        .agg(count("*").alias("_rows"), array(*failure_counts).alias("_per_rule"))
        .select("*", posexplode("_per_rule").alias("_rule", "_failures"))
        .withColumns(
            {
                "check_name": lit(check_names)[rule_index],
                "column_name": lit(column_names)[rule_index],
            }
        )
        .groupBy("market", "check_name", "column_name")
        .agg(
            F.sum(when(is_history, col("_rows"))).alias("history_rows"),
            F.sum(when(is_history, col("_failures"))).alias("history_failures"),
            sum_or_zero(when(~is_history, col("_failures"))).alias("slice_failures"),
        )
        .filter(
            col("history_failures") * 100 <= col("history_rows") * max_failure_percent
        )
    )


def estimate_distinct(
    df: DataFrame, columns_by_alias: Mapping[str, str], group_cols: Sequence[str]
) -> DataFrame:
    """Estimate distinct counts per group, by month and overall (``period`` "all").

    ``columns_by_alias`` maps each output name to the column to count. The overall estimate unions
    the monthly HyperLogLog sketches, so the input is scanned once and only sketches are shuffled.
    """

    def build_sketch(column: str) -> Column:
        # Hash the values first because sketches ignore empty strings.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS)

    return (
        df.filter(all_not_null("sales_date"))
        .groupBy(*group_cols, truncate_to_month().alias("_month"))
        .agg(
            count("*").alias("row_count"),
            *[
                build_sketch(column).alias(name)
                for name, column in columns_by_alias.items()
            ],
        )
        .withColumn("period", explode(array(year_month("_month"), lit("all"))))
        .groupBy(*group_cols, "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in columns_by_alias
            ],
        )
    )


def estimate_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, float],
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute the non-null count and the named approximate quantiles per group.

    Spark's quantile summary uses doubles, which can lose precision on wide decimals. The few values
    that do not round-trip are looked up in the input, so each estimate occurs in its group.
    """
    value = col(column)
    source_type = df.schema[column].dataType
    as_double = value.cast("double")
    non_null_df = df.filter(all_not_null(column))
    estimates = percentile_approx(
        as_double, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    estimates_df = (
        non_null_df.groupBy(*group_cols)
        .agg(count("*").alias("row_count"), estimates.alias("_estimates"))
        .select(
            *group_cols,
            "row_count",
            posexplode("_estimates").alias("_place", "_double"),
        )
    )
    # Smaller magnitudes always round-trip, so a range filter lets the second scan skip most data.
    lossless_limit = 10 ** (_DOUBLE_DIGITS - getattr(source_type, "scale", 0))
    may_lose_precision = (value >= lossless_limit) | (value <= -lossless_limit)
    exact_values_df = (
        non_null_df.filter(
            may_lose_precision & ~equal_null(as_double.try_cast(source_type), value)
        )
        .groupBy(*group_cols, as_double.alias("_double"))
        .agg(F.min(value).alias("_exact"))
    )
    estimate = coalesce("_exact", col("_double").try_cast(source_type))
    return (
        join_null_safe(estimates_df, exact_values_df, [*group_cols, "_double"], "left")
        .groupBy(*group_cols, "row_count")
        .agg(
            *[
                F.max(when(col("_place") == index, estimate)).alias(name)
                for index, name in enumerate(quantiles)
            ]
        )
    )

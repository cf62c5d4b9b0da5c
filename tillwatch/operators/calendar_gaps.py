"""Retailer and product gaps in a common schema, bounded by the dates of the missing periods."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    lit,
    sequence,
    when,
)

from tillwatch.functions.amounts import sum_or_zero
from tillwatch.functions.dates import month_number
from tillwatch.functions.grains import (
    HALF_WEEK,
    bin_number,
    bin_start,
    get_grain_by_name,
)
from tillwatch.functions.logic import all_not_null, lookup_literal_map
from tillwatch.functions.markets import in_markets
from tillwatch.operators.gap_history import END_COLUMN, START_COLUMN
from tillwatch.operators.gaps import GAP_ENTITIES, GapEntity, count_days_inclusive
from tillwatch.runtime import union_all
from tillwatch.sources.schemas import BIGINT, DATE, TEXT, build_schema

ENTITY_KEYS = ["entity_kind", "country", "entity"]
SERIES_KEYS = [*ENTITY_KEYS, "missing_period"]

SCHEMA = build_schema(
    **dict.fromkeys(SERIES_KEYS, TEXT),
    **{START_COLUMN: DATE, END_COLUMN: DATE},
    days_missing=BIGINT,
)


def normalize_gap_log(gap_log_df: DataFrame, entity: GapEntity) -> DataFrame:
    """Convert a retailer or product gap log to the common schema, leaving its dates unchanged."""
    entity_cols = {"entity_kind": lit(entity.kind), "entity": col(entity.label)}
    return gap_log_df.withColumns(entity_cols).select(*SCHEMA.names)


def to_calendar_bounds(gaps_df: DataFrame) -> DataFrame:
    """Convert ``Bounds.LABEL`` to ``Bounds.CALENDAR``, dropping gaps that become empty."""
    grain = col("_grain")
    start, end_exclusive = (
        bin_start(grain, bin_number(grain, col(name)))
        for name in (START_COLUMN, END_COLUMN)
    )
    end = when(grain["name"] == HALF_WEEK.name, date_sub(END_COLUMN, HALF_WEEK.width))
    return (
        _with_grain(gaps_df)
        .withColumns(
            {START_COLUMN: start, END_COLUMN: end.otherwise(date_sub(end_exclusive, 1))}
        )
        .filter(col(END_COLUMN) >= col(START_COLUMN))
        .withColumn("days_missing", count_days_inclusive(START_COLUMN, END_COLUMN))
        .drop("_grain")
    )


def recheck_gaps(
    gaps_df: DataFrame, sales_df: DataFrame, countries: Mapping[str, str]
) -> DataFrame:
    """Return the number of backfilled periods and their sales totals for each distinct gap.

    Sales are pre-aggregated per entity and day, then joined to gaps on entity and month. Each gap
    is therefore compared only with days in the months it spans, regardless of sales volume.
    """
    sales_df = sales_df.filter(in_markets(countries))
    daily_sales_df = union_all(
        sales_df.filter(all_not_null(entity.column, "sales_date"))
        .groupBy("market", col(entity.column).alias("entity"), "sales_date")
        .agg(count("*").alias("rows"), F.sum("pos_sales_amt").alias("amount"))
        .withColumn("entity_kind", lit(entity.kind))
        for entity in GAP_ENTITIES
    ).withColumns(
        {
            "country": lookup_literal_map("market", countries),
            "month": month_number("sales_date"),
        }
    )

    grain = col("_grain")
    sales_date = col("sales_date")
    gap_keys = [*SERIES_KEYS, START_COLUMN, END_COLUMN]
    periods = (
        bin_number(grain, col(END_COLUMN)) - bin_number(grain, col(START_COLUMN)) + 1
    )
    in_gap = sales_date.between(col(START_COLUMN), col(END_COLUMN))
    filled_periods = col("filled_periods")
    status = when(filled_periods == 0, "open").when(
        filled_periods == col("periods"), "filled"
    )
    return (
        _with_grain(gaps_df.select(*gap_keys).distinct())
        .withColumn(
            "month",
            explode(sequence(month_number(START_COLUMN), month_number(END_COLUMN))),
        )
        .join(daily_sales_df, [*ENTITY_KEYS, "month"], "left")
        .groupBy(*gap_keys, periods.cast("long").alias("periods"))
        .agg(
            count_distinct(when(in_gap, bin_number(grain, sales_date))).alias(
                "filled_periods"
            ),
            sum_or_zero(when(in_gap, col("rows"))).alias("row_count"),
            sum_or_zero(when(in_gap, col("amount"))).alias("total_sales"),
        )
        .withColumn("status", status.otherwise("partly filled"))
        .select(
            *gap_keys, "periods", "filled_periods", "status", "row_count", "total_sales"
        )
    )


def _with_grain(gaps_df: DataFrame) -> DataFrame:
    """Add ``_grain`` via a generator so that it is evaluated once rather than per reference."""
    grain = get_grain_by_name(col("missing_period"), col(START_COLUMN))
    return gaps_df.withColumn("_grain", explode(array(grain)))

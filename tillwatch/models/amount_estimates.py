"""Impute missing sales amounts from unit quantities.

A row with a parseable shelf price is valued at that price, adjusted by its retailer's typical ratio
of sales amount to list value. Other rows use the product's typical unit price, falling back to the
market's. All fitted parameters are medians, so they are robust to mistyped amounts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, log

from tillwatch.functions.amounts import or_zero, safe_divide
from tillwatch.functions.values import finite_or_null
from tillwatch.models.prices import with_list_value
from tillwatch.models.quantiles import compute_binned_quantiles
from tillwatch.operators.joins import lookup_join
from tillwatch.runtime import checkpoint

RETAILER_KEYS = ["market", "retailer_id"]
PRODUCT_KEYS = ["market", "prod_key"]

# The only columns that an estimate may depend on.
PREDICTORS = (
    *RETAILER_KEYS,
    "prod_key",
    "pos_unit_sales_qty",
    "shelf_price_amt",
    "discount",
)


@dataclass(frozen=True)
class AmountModel:
    """Median log amount-to-list-value ratio per retailer and median log unit price per product."""

    takings: DataFrame
    prices: DataFrame

    @classmethod
    def fit(cls, df: DataFrame) -> AmountModel:
        """Fit the model on rows with a positive amount and quantity."""
        valid_df = with_list_value(
            df.filter("pos_sales_amt > 0 AND pos_unit_sales_qty > 0")
        )

        def log_amount_per(divisor: str) -> Column:
            return log(safe_divide(col("pos_sales_amt"), col(divisor)))

        ratios_df = _binned_median(
            valid_df, RETAILER_KEYS, log_amount_per("list_value"), "takings"
        )
        prices_df = _binned_median(
            valid_df, PRODUCT_KEYS, log_amount_per("paid_units"), "product_price"
        )
        return cls(ratios_df, checkpoint(prices_df))

    def estimate(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return each row's ``keep_cols`` and ``estimated_amount`` (zero if there is no estimate)."""
        market_prices_df = _binned_median(
            self.prices, ["market"], col("product_price"), "market_price"
        )
        enriched_df = with_list_value(
            df.select(*dict.fromkeys([*keep_cols, *PREDICTORS]))
        )
        lookups = [
            (self.takings, RETAILER_KEYS),
            (self.prices, PRODUCT_KEYS),
            (market_prices_df, ["market"]),
        ]
        for lookup_df, join_keys in lookups:
            # Drop the training row counts: they say nothing about key skew in this input.
            enriched_df = lookup_join(
                enriched_df, lookup_df.drop("row_count"), join_keys, "left"
            )
        shelf_estimate = col("list_value") * exp(or_zero("takings"))
        historical_estimate = col("paid_units") * exp(
            coalesce("product_price", "market_price")
        )
        estimate = or_zero(
            coalesce(finite_or_null(shelf_estimate), historical_estimate)
        )
        return enriched_df.select(*keep_cols, estimate.alias("estimated_amount"))


def _binned_median(
    df: DataFrame, group_keys: Sequence[str], log_value: Column, output_col: str
) -> DataFrame:
    return compute_binned_quantiles(
        df, group_keys, log_value, {output_col: 0.5}, step=0.002
    )

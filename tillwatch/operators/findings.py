"""Declarative row-level checks and the violation records used to log their findings."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, count, lit, posexplode
from pyspark.sql.types import ArrayType, StructField, StructType

from tillwatch.functions.amounts import sum_or_zero
from tillwatch.functions.logic import (
    NAME_SEPARATOR,
    any_of,
    concat_matching_names,
    lookup_literal_map,
)
from tillwatch.functions.markets import in_markets
from tillwatch.sources.schemas import FEED_SCHEMA, TEXT, TEXT_ARRAY

# Maps each violation record field to its source column, in output order.
RECORD_FIELDS = {
    "record_id": "transaction_key",
    "country": "country",
    "sales_date": "sales_date",
    "error_type": "error_type",
    "columns": "columns",
    "sales_amount": "pos_sales_amt",
    "sales_quantity": "pos_unit_sales_qty",
    "store_key": "store_key",
    "manufacturer_name": "mfgr_name",
    "product_key": "prod_key",
    "retailer_name": "retailer_name",
    "retailer_id": "retailer_id",
    "sales_store_key": "sales_store_key_reference",
    "country_code": "country_code",
    "retailer_store_id": "retailer_store_id",
}

# Feed columns required to build a violation record.
RECORD_SOURCES = (
    "market",
    *(name for name in RECORD_FIELDS.values() if name in FEED_SCHEMA.names),
)

RECORD_SCHEMA = StructType(
    [
        StructField(
            name, FEED_SCHEMA[source].dataType if source in FEED_SCHEMA.names else TEXT
        )
        for name, source in RECORD_FIELDS.items()
    ]
)


@dataclass(frozen=True, eq=False)
class Check:
    """A row-level validation rule that produces at most one finding per row.

    ``failures`` maps each column name that a finding can report to its failure condition. A check
    applies to all rows unless it is restricted to specific ``markets``.
    """

    error_type: str
    failures: Mapping[str, Column]
    markets: frozenset[str] | None = None

    @classmethod
    def on(
        cls, error_type: str, failure_condition: Column, columns: Iterable[str]
    ) -> Check:
        """Create a check with a single failure condition that reports all ``columns`` together."""
        return cls(error_type, {NAME_SEPARATOR.join(columns): failure_condition})

    def only_in(self, markets: Iterable[str]) -> Check:
        """Return a copy restricted to the intersection of this check's markets and ``markets``."""
        allowed = frozenset(markets)
        return replace(
            self, markets=allowed if self.markets is None else allowed & self.markets
        )


def fails_any(checks: Iterable[Check]) -> Column:
    """Return a predicate that is true for rows that fail any of the checks.

    The predicate is evaluated on every row, so conditions shared across markets are deduplicated.
    Column objects cannot be compared, so conditions are keyed by error type, reported name and
    expression string.
    """
    conditions, market_scopes = {}, defaultdict(list)
    for check in checks:
        for name, condition in check.failures.items():
            condition_key = check.error_type, name, str(condition)
            conditions[condition_key] = condition
            market_scopes[condition_key].append(check.markets)
    conditions_by_markets = defaultdict(list)
    for condition_key, scopes in market_scopes.items():
        conditions_by_markets[
            None if None in scopes else frozenset().union(*scopes)
        ].append(conditions[condition_key])
    return any_of(
        (
            any_of(scoped_conditions)
            if markets is None
            else in_markets(markets) & any_of(scoped_conditions)
        )
        for markets, scoped_conditions in conditions_by_markets.items()
    )


def apply_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per input row and failed check, with ``error_type`` and ``columns`` added.

    Runs all checks in a single pass without a shuffle, and supports streaming. Valid rows are
    filtered out before any findings are built.
    """
    failed_columns = array(
        *[concat_matching_names(check.failures) for check in checks]
    ).cast(TEXT_ARRAY)
    error_types = lit([check.error_type for check in checks]).cast(TEXT_ARRAY)
    market_scopes = [
        None if check.markets is None else sorted(check.markets) for check in checks
    ]
    markets = lit(market_scopes).cast(ArrayType(TEXT_ARRAY))[col("_check")]
    return (
        df.filter(fails_any(checks))
        .select("*", posexplode(failed_columns).alias("_check", "columns"))
        .filter("columns <> ''")
        .filter(markets.isNull() | array_contains(markets, col("market")))
        .withColumn("error_type", error_types[col("_check")])
        .drop("_check")
    )


def to_violation_records(
    findings: DataFrame, countries: Mapping[str, str]
) -> DataFrame:
    """Convert ``apply_checks`` output to violation records, mapping each market to its country."""
    with_country = findings.withColumn(
        "country", lookup_literal_map("market", countries)
    )
    return with_country.select(*RECORD_FIELDS.values()).toDF(*RECORD_FIELDS)


def check_rows(
    df: DataFrame, checks: Sequence[Check], countries: Mapping[str, str]
) -> DataFrame:
    """Run the checks on rows in the given markets and return the violation records."""
    market_rows = df.filter(in_markets(countries))
    return to_violation_records(apply_checks(market_rows, checks), countries)


def digest(violations: DataFrame) -> DataFrame:
    """Summarize violation records by country, retailer, error type and failed columns."""
    return violations.groupBy("country", "retailer_id", "error_type", "columns").agg(
        count("*").alias("findings"),
        sum_or_zero(F.abs("sales_amount")).alias("amount_affected"),
        F.min("sales_date").alias("first_date"),
        F.max("sales_date").alias("last_date"),
    )

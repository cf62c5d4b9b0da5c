"""The check suite: applies each market's configured rules and builds one DataFrame per result."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    count,
    lit,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tillwatch.functions.amounts import or_zero
from tillwatch.functions.dates import midnight, year_month
from tillwatch.functions.grains import ALL_GRAINS, Grain
from tillwatch.functions.logic import NAME_SEPARATOR, any_of, lookup_literal_map
from tillwatch.functions.markets import in_markets, on_or_after_market_start
from tillwatch.operators import key_checks, row_checks
from tillwatch.operators.coverage import is_outside_lookback
from tillwatch.operators.dormancy import DROP_PERCENT, dormant_series
from tillwatch.operators.findings import (
    RECORD_SOURCES,
    Check,
    apply_checks,
    check_rows,
    to_violation_records,
)
from tillwatch.operators.gaps import Bounds, GapEntity, build_gap_records
from tillwatch.operators.trends import TREND_START, compute_monthly_totals
from tillwatch.runtime import run_concurrently, create_local_dataframe, union_all
from tillwatch.sources import schemas
from tillwatch.sources.markets import Market, load_checkpoints
from tillwatch.sources.schemas import INT, TEXT, TEXT_ARRAY, build_schema
from tillwatch.sources.warehouse import Warehouse

# Maps each summary metric to the flag that enables it.
SUMMARY_CHECK_FLAGS = {
    "missing_columns": "check_all_columns_exist",
    "number_of_rows": "get_total_rows",
    "number_of_columns": "get_total_columns",
    "total_sales_amount": "get_total_sales",
    "total_unit_sales_quantity": "get_total_quantity",
    "check_last_refresh": "check_last_refresh",
}


@dataclass(frozen=True)
class RunOptions:
    """Options that apply to all markets in a run.

    ``lookback_days`` starts each slice that many days before its checkpoint, to catch late rows and
    give the dormancy checks three months of history. ``loaded_before`` excludes rows loaded on or
    after a UTC date, to replay a past run. Use only one ``gap_bounds`` value per output location.
    ``log_missing_columns`` logs a violation for each expected column missing from a market's feeds.
    """

    lookback_days: int = 0
    loaded_before: date | None = None
    allow_store_suffixes: bool = False
    log_missing_columns: bool = False
    gap_grains: Sequence[Grain] = ALL_GRAINS
    gap_bounds: Bounds = Bounds.LABEL
    drop_percent: float = DROP_PERCENT
    trend_start: date = TREND_START


class CheckSuite:
    """Checks the given markets' sales since their checkpoints, without storing the results.

    All markets are checked together: each result is a single query plan, with market-specific rules
    expressed as predicates on the ``market`` column.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        markets: Sequence[Market],
        today: date,
        options: RunOptions = RunOptions(),
    ):
        self.warehouse = warehouse
        self.markets = list(markets)
        self.today = today
        self.options = options

        self._schemas = {
            market.code: warehouse.delivered_schema(market.code) for market in markets
        }
        # Rule columns outside the declared schema use internal aliases until they are reported.
        # This makes any column name safe and avoids conflicts when its type differs across markets.
        extra_fields = dict.fromkeys(
            field
            for market in markets
            for field in self._schemas[market.code]
            if field.name not in schemas.FEED_SCHEMA.names
            and any(field.name in names for names in market.rules.columns.values())
        )
        self._aliases = {
            field: f"_extra_{index}" for index, field in enumerate(extra_fields)
        }
        self.sales = self.read_sales()

        if options.lookback_days < 0:
            raise ValueError("a negative lookback would leave rows unchecked")
        lookback = timedelta(days=options.lookback_days)
        self.starts = {market.code: market.checkpoint - lookback for market in markets}
        rule_columns = {
            name
            for m in markets
            for names in m.rules.columns.values()
            for name in names
        }
        required_columns = {*RECORD_SOURCES, *key_checks.KEY_COLUMNS, *rule_columns}
        self.slice = self.sales.filter(on_or_after_market_start(self.starts)).select(
            *[name for name in schemas.FEED_SCHEMA.names if name in required_columns],
            *self._aliases.values(),
        )

    def read_sales(self, with_files: bool = False) -> DataFrame:
        """Read all sales visible to the run, including undeclared columns referenced by a rule."""
        extra_fields = {alias: field for field, alias in self._aliases.items()}
        sales_df = self.warehouse.sales(extras=extra_fields, with_files=with_files)
        cutoff = self.options.loaded_before
        return (
            sales_df.filter(col("bq_insert_timestamp") < midnight(cutoff))
            if cutoff
            else sales_df
        )

    def countries(self, flag: str | None = None) -> dict[str, str]:
        """Map market codes to country names, optionally only for markets with ``flag`` enabled."""
        return {
            market.code: market.country
            for market in self.markets
            if flag is None or flag in market.rules.switches
        }

    def summary(self) -> DataFrame:
        """Summarize each market's slice in one row. Disabled metrics are null."""
        totals_df = self.slice.groupBy("market").agg(
            count("*").alias("number_of_rows"),
            F.sum("pos_sales_amt").alias("total_sales_amount"),
            F.sum("pos_unit_sales_qty").alias("total_unit_sales_quantity"),
        )
        is_refresh_feed = any_of(
            (col("market") == market.code)
            & (col("feed") == lit(market.rules.refresh_feed))
            for market in self.markets
            if "check_last_refresh" in market.rules.switches
        )
        last_refresh_df = (
            self.sales.filter(is_refresh_feed)
            .groupBy("market")
            .agg(F.max("bq_update_timestamp").alias("check_last_refresh"))
        )
        metrics_df = (
            self._schema_facts()
            .join(totals_df, "market", "left")
            .join(last_refresh_df, "market", "left")
            .withColumns(
                {name: or_zero(name) for name in totals_df.drop("market").columns}
            )
        )
        metric_columns = [
            when(array_contains("switches", flag), col(name)).alias(name)
            for name, flag in SUMMARY_CHECK_FLAGS.items()
        ]
        return metrics_df.select("country", *metric_columns)

    def row_findings(self) -> DataFrame:
        """Return violations of the ten row checks, run on each market's configured columns."""
        keys_by_market = self._columns_for("duplicate_check")
        duplicate_input_df = self.slice.select(
            *dict.fromkeys(
                [*RECORD_SOURCES, *row_checks.markets_by_column(keys_by_market)]
            )
        )
        duplicates_df, type_checks, single_row_checks = run_concurrently(
            self.warehouse.spark,
            [
                partial(
                    row_checks.duplicate_findings, duplicate_input_df, keys_by_market
                ),
                self._odd_type_checks,
                self._single_row_checks,
            ],
        )
        violations_df = union_all(
            [apply_checks(self.slice, single_row_checks + type_checks), duplicates_df]
        )
        records_df = self._with_real_names(
            to_violation_records(violations_df, self.countries())
        )
        return union_all([records_df, self._column_findings()])

    def key_findings(self) -> DataFrame:
        """Return violations of the retailer, store key and product key checks."""
        enriched_df = key_checks.with_listed_retailer(
            self.slice, self.warehouse.retailer_lookup()
        )
        return check_rows(enriched_df, self._key_checks(), self.countries())

    def findings_out_of_reach(self, sales_df: DataFrame) -> DataFrame:
        """Return single-row and key check violations for sales matching ``is_outside_lookback``."""
        initial_checkpoints = load_checkpoints(self.warehouse.checkpoints())
        late_df = sales_df.filter(is_outside_lookback(self.starts, initial_checkpoints))
        enriched_df = key_checks.with_listed_retailer(
            late_df, self.warehouse.retailer_lookup()
        )
        checks = self._single_row_checks() + self._key_checks()
        return self._with_real_names(check_rows(enriched_df, checks, self.countries()))

    def gaps(self, entity: GapEntity, bounds: Bounds) -> DataFrame:
        """Return the periods within the slice in which a retailer or product has no rows."""
        countries = self.countries(entity.switch)
        return build_gap_records(
            self.slice, entity, countries, self.options.gap_grains, bounds
        )

    def monthly_totals(self) -> DataFrame:
        """Return amount and quantity per month up to today, regardless of the checkpoint."""
        countries = self.countries("check_month_on_month_growth")
        sales_df = self.sales.filter(in_markets(countries))
        totals_df = compute_monthly_totals(
            sales_df, ["market"], self.today, self.options.trend_start
        )
        country = lookup_literal_map("market", countries).alias("country")
        return totals_df.select("month", "total_sales", "total_quantity", country)

    def dormant_stores(self) -> DataFrame:
        """Return each store's first drop whose product later had a zero sale anywhere in the market."""
        return self._dormant("check_dormant_store", "retailer_store_id")

    def dormant_products(self) -> DataFrame:
        """Return each product's first sales drop that was followed by a zero sale."""
        dormant_df = self._dormant("check_dormant_product", "prod_key")
        return dormant_df.withColumnRenamed("prod_key", "product_key")

    def _dormant(self, flag: str, entity_column: str) -> DataFrame:
        countries = self.countries(flag)
        sales_df = self.slice.filter(in_markets(countries))
        dormant_df = dormant_series(
            sales_df,
            ["market", entity_column],
            ["market", "prod_key"],
            self.options.drop_percent,
        )
        return dormant_df.select(
            lookup_literal_map("market", countries).alias("country"),
            entity_column,
            "sales_date",
            year_month("sales_date").alias("year_month"),
            "sales_amount",
            "previous_average_sale",
            "drop_percentage",
        )

    def _single_row_checks(self) -> list[Check]:
        """Build the configured single-row checks, shared across markets with the same columns."""
        builders = {
            "null_check": row_checks.nulls,
            "nan_check": row_checks.nans,
            "bad_character_check": row_checks.control_characters,
            "check_negatives": row_checks.negatives,
            "sales_mismatch": row_checks.zero_mismatch,
            "country_code_check": row_checks.wrong_country,
            "invalid_date_check": partial(
                row_checks.future_dates, now=midnight(self.today)
            ),
        }
        markets_by_check = defaultdict(list)
        for check_name in builders:
            for code, columns in self._columns_for(check_name).items():
                # The negative value check treats columns independently, so share it per column.
                for column_group in (
                    zip(columns) if check_name == "check_negatives" else [columns]
                ):
                    markets_by_check[check_name, column_group].append(code)
        return [
            check.only_in(codes) if len(codes) < len(self.markets) else check
            for (check_name, columns), codes in markets_by_check.items()
            if columns
            for check in builders[check_name](self.sales.schema, columns)
        ]

    def _odd_type_checks(self) -> list[Check]:
        markets_by_column = row_checks.markets_by_column(
            self._columns_for("check_odd_data_types")
        )
        checks = row_checks.type_mismatch_checks(self.slice, list(markets_by_column))
        return [
            check.only_in(markets_by_column[name])
            for check in checks
            for name in check.failures
        ]

    def _key_checks(self) -> list[Check]:
        """Build the three key checks, each limited to the markets that enable it."""
        checks_by_flag = {
            "check_retailer_key": key_checks.retailer_name(),
            "check_store_key": key_checks.store_key(self.options.allow_store_suffixes),
            "check_product_key": key_checks.product_key(),
        }
        return [
            check.only_in(self.countries(flag))
            for flag, check in checks_by_flag.items()
        ]

    def _columns_for(self, check_name: str) -> dict[str, tuple[str, ...]]:
        """Return each market's columns for a check, using internal aliases where they apply."""

        def resolve_columns(
            market: Market, market_schema: StructType
        ) -> tuple[str, ...]:
            names = market.rules.columns_for(check_name, market_schema.names)
            return tuple(self._aliases.get(market_schema[name], name) for name in names)

        return {
            market.code: resolve_columns(market, self._schemas[market.code])
            for market in self.markets
        }

    def _with_real_names(self, records_df: DataFrame) -> DataFrame:
        if not self._aliases:
            return records_df
        names_by_alias = {alias: field.name for field, alias in self._aliases.items()}
        failed_columns = split("columns", NAME_SEPARATOR)
        names = transform(
            failed_columns,
            lambda name: coalesce(lookup_literal_map(name, names_by_alias), name),
        )
        return records_df.withColumn("columns", array_join(names, NAME_SEPARATOR))

    def _delivered(self, market: Market) -> set[str]:
        return set(self._schemas[market.code].names)

    def _column_findings(self) -> DataFrame:
        """Return schema-level violations, which require no data scan."""
        violations = []
        for market in self.markets:
            market_schema = self._schemas[market.code]
            non_numeric_columns = market.rules.columns_for(
                "numeric_check", row_checks.non_numeric(market_schema)
            )
            missing_columns = (
                market.missing_columns(market_schema.names)
                if self.options.log_missing_columns
                else []
            )
            violations += [
                (market.country, row_checks.NOT_NUMERIC_ERROR, name)
                for name in non_numeric_columns
            ]
            violations += [
                (market.country, row_checks.MISSING_COLUMN_ERROR, name)
                for name in missing_columns
            ]
        schema = build_schema(country=TEXT, error_type=TEXT, columns=TEXT)
        return create_local_dataframe(self.warehouse.spark, violations, schema)

    def _schema_facts(self) -> DataFrame:
        """Return each market's enabled flags and the two metrics derived from its schema alone."""
        rows = [
            (
                market.code,
                market.country,
                sorted(market.rules.switches),
                ", ".join(market.missing_columns(self._delivered(market))),
                len(self._delivered(market) - {"market"}),
            )
            for market in self.markets
        ]
        schema = build_schema(
            market=TEXT,
            country=TEXT,
            switches=TEXT_ARRAY,
            missing_columns=TEXT,
            number_of_columns=INT,
        )
        return create_local_dataframe(self.warehouse.spark, rows, schema)

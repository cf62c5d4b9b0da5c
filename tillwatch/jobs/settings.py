"""Jobs that list enabled rules, validate the configuration and suggest new rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import profiling, rule_sheets
from tillwatch.runtime import union_all
from tillwatch.sources.markets import load_checkpoints
from tillwatch.sources.schemas import SOURCE_COLUMNS
from tillwatch.sources.warehouse import Warehouse


def enabled_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the checks and columns enabled by each market's rule sheet.

    Column names are returned verbatim, including typos, and numbered in the order they apply.
    """
    return rule_sheets.list_enabled_rules(Warehouse(spark, data_dir).rule_matrix())


def configuration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List issues in profiles, checkpoints and rule sheets that would leave data unchecked.

    Use this before a quality run, which silently ignores these issues. A valid configuration
    returns no rows.
    """
    warehouse = Warehouse(spark, data_dir)
    rule_matrix = warehouse.rule_matrix()
    market_issues = rule_sheets.find_misconfigured_markets(
        warehouse.sales(), warehouse.profiles(), warehouse.checkpoints(), rule_matrix
    )
    rule_issues = rule_sheets.find_ineffective_rules(
        rule_matrix, warehouse.delivered_names()
    )
    return union_all([market_issues, rule_issues])


def suggested_rules(
    spark: SparkSession, data_dir: str, *, max_failing_percent: int = 1
) -> DataFrame:
    """Suggest null and negative-value rules from historical sales and evaluate them on new sales.

    Returns one row per market and rule with separate failure counts for sales before the
    checkpoint and sales on or after it.
    """
    warehouse = Warehouse(spark, data_dir)
    checkpoints = load_checkpoints(warehouse.checkpoints())
    return profiling.suggest_rules(
        warehouse.sales(), SOURCE_COLUMNS, checkpoints, max_failing_percent
    )

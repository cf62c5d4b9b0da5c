"""Market filter predicates, built from literals so they can be pushed down to file scans."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

from tillwatch.functions.dates import date_literal
from tillwatch.functions.logic import any_of


def in_markets(market_codes: Iterable[str]) -> Column:
    return col("market").isin(sorted(market_codes))


def on_or_after_market_start(start_dates: Mapping[str, date]) -> Column:
    """Match rows dated on or after their market's start date. Unlisted markets never match."""
    return any_of(
        (col("market") == market_code) & (col("sales_date") >= date_literal(start_date))
        for market_code, start_date in start_dates.items()
    )

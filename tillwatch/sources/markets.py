"""Each market's settings as plain values, from which the plan of a run is put together.

Settings become literals in the plan rather than join partners. That lets market and date
conditions reach the file scan, and leaves checks that are switched off out of the plan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row

from tillwatch.operators.rule_sheets import enabled_headers
from tillwatch.runtime import collect_small, run_concurrently
from tillwatch.sources.schemas import COLUMN_CHECKS, CHECK_FLAGS


@dataclass(frozen=True)
class RuleSheet:
    """What one market wants checked."""

    switches: frozenset[str] = frozenset()
    columns: Mapping[str, Sequence[str | None]] = field(default_factory=dict)
    refresh_feed: str | None = None

    def columns_for(self, check: str, known: Collection[str]) -> tuple[str, ...]:
        """A check's distinct columns in sheet order, without names that are not exactly known."""
        return tuple(
            dict.fromkeys(name for name in self.columns.get(check, ()) if name in known)
        )


@dataclass(frozen=True)
class Market:
    """A market that is ready to be checked: it has a profile and a checkpoint."""

    code: str
    country: str
    checkpoint: date
    expected_columns: Sequence[str | None] = ()
    rules: RuleSheet = field(default_factory=RuleSheet)

    def missing_columns(self, delivered: Iterable[str]) -> list[str]:
        """The distinct expected names that are absent, compared exactly, in code point order."""
        return sorted(set(self.expected_columns) - set(delivered) - {None})


def load_countries(profiles: DataFrame) -> dict[str, str]:
    """The name of each profiled market, by market code."""
    return dict(collect_small(profiles.select("market", "country"), "market profiles"))


def load_checkpoints(checkpoints: DataFrame) -> dict[str, date]:
    """The date at which each market's next run starts, by market code."""
    rows = collect_small(checkpoints, "checkpoints")
    return {row.market: row.latest_date for row in rows if row.latest_date is not None}


def load_rule_sheets(rule_matrix: DataFrame) -> dict[str, RuleSheet]:
    """Each market's rule sheet, by market code."""
    lines = rule_matrix.select(
        "market", "sheet_row", "column_name", "table_id", enabled_headers().alias("on")
    )
    sheets = defaultdict(list)
    for line in sorted(
        collect_small(lines, "rule sheet rows"), key=lambda line: line.sheet_row
    ):
        sheets[line.market].append(line)
    return {market: _parse_rule_sheet(sheet) for market, sheet in sheets.items()}


def _parse_rule_sheet(lines: Sequence[Row]) -> RuleSheet:
    columns = {
        check: [line.column_name for line in lines if check in line.on]
        for check in COLUMN_CHECKS
    }
    return RuleSheet(
        frozenset(lines[0].on).intersection(CHECK_FLAGS), columns, lines[0].table_id
    )


def load_markets(
    profiles: DataFrame,
    checkpoints: DataFrame,
    rule_matrix: DataFrame,
    only: Collection[str] | None = None,
) -> list[Market]:
    """The markets with a profile and a checkpoint, in code order; all of them, or only some."""
    profile_rows, starts, sheets = run_concurrently(
        profiles.sparkSession,
        [
            partial(collect_small, profiles, "market profiles"),
            partial(load_checkpoints, checkpoints),
            partial(load_rule_sheets, rule_matrix),
        ],
    )
    return [
        Market(
            code=row.market,
            country=row.country,
            checkpoint=starts[row.market],
            expected_columns=row.expected_columns,
            rules=sheets.get(row.market, RuleSheet()),
        )
        for row in sorted(profile_rows, key=lambda row: row.market)
        if row.market in starts and (only is None or row.market in only)
    ]

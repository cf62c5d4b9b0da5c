"""Log violations in rows that arrived too late for any run or have no sales date."""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwatch.functions.dates import date_literal
from tillwatch.plans import results
from tillwatch.plans.checkpoints import CheckpointStore
from tillwatch.plans.intake import IncrementalFeedReader
from tillwatch.plans.suite import CheckSuite
from tillwatch.runtime import checkpoint_with_metrics
from tillwatch.sources.markets import load_markets
from tillwatch.sources.warehouse import Warehouse
from tillwatch.storage.updates import append_new_rows


def log_late_violations(warehouse: Warehouse, output: str, today: date) -> DataFrame:
    """Check the files that arrived since the last call and return the full late violation log.

    Violations are deduplicated against the logs of regular runs, so execution order does not
    matter: each violation is recorded either in the row or key log, or in the late log.
    """
    spark = warehouse.spark
    checkpoints_df = CheckpointStore(warehouse, output).read()
    markets = load_markets(
        warehouse.profiles(), checkpoints_df, warehouse.rule_matrix()
    )
    rules = [
        (market.code, sorted(market.rules.switches), market.rules.columns)
        for market in markets
    ]
    rules_hash = hashlib.sha256(repr(rules).encode()).hexdigest()
    reader = IncrementalFeedReader(
        warehouse, f"{output}/{results.LATE_LOG}_files", rules_hash
    )

    suite = CheckSuite(warehouse, markets, today)
    sales_date = col("sales_date")
    violations_df, date_range = checkpoint_with_metrics(
        suite.findings_out_of_reach(reader.new(suite.read_sales(with_files=True))),
        first=F.min(sales_date),
        last=F.max(sales_date),
    )
    dedup_filter = sales_date.isNull()
    if date_range["first"]:
        dedup_filter |= sales_date.between(
            date_literal(date_range["first"]), date_literal(date_range["last"])
        )
    run_logs = [log.table(spark, output) for log in (results.ROW_LOG, results.KEY_LOG)]
    late_log = run_logs[0].sibling(results.LATE_LOG)
    append_new_rows(late_log, violations_df, dedup_filter, elsewhere=run_logs)
    reader.done()
    return late_log.read()

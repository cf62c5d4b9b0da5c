"""Import manually maintained CSV and JSON configuration files as warehouse tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, monotonically_increasing_id

from tillwatch.sources.schemas import CHECKPOINTS_SCHEMA, RULE_MATRIX_SCHEMA

# The rule sheet header for feed column names, and the state file key for checkpoint dates.
NAME_HEADER = "Index"
DATES_KEY = "Latest Date"


def read_rule_sheet(spark: SparkSession, path: str, market: str) -> DataFrame:
    """Read a market's rule sheet, exported as a single CSV file, into rule matrix rows.

    Headers are normalized to snake_case, so "Null Check" becomes ``null_check`` and "Table ID *"
    becomes ``table_id``. A check whose header is missing is disabled.
    """
    # A multiLine file is not splittable, which preserves row order.
    df = spark.read.csv(path, header=True, multiLine=True, escape='"')
    if len(df.inputFiles()) != 1:
        raise ValueError(
            f"{path} must be a single file, because the order of its rows matters"
        )
    df = df.withColumnRenamed(NAME_HEADER, "column_name")
    df = df.toDF(
        *["_".join(re.findall("[a-z0-9]+", name.lower())) for name in df.columns]
    )
    row_number = (monotonically_increasing_id() + 1).cast("int")
    return df.withColumns({"market": lit(market), "sheet_row": row_number}).to(
        RULE_MATRIX_SCHEMA
    )


def read_checkpoint_file(spark: SparkSession, path: str) -> DataFrame:
    """Read checkpoints from a JSON file of the form ``{"Latest Date": {"AA": "2024-03-01"}}``."""
    schema = f"`{DATES_KEY}` map<string, date>"
    state_df = spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")
    return state_df.select(explode(DATES_KEY).alias(*CHECKPOINTS_SCHEMA.names))

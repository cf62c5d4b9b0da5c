"""Access to the input tables: sales feeds, market settings, retailer lookup and gap history."""

from __future__ import annotations

import json
import threading
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, from_json, lit, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    NumericType,
    StructField,
    StructType,
)

from tillwatch.runtime import run_concurrently, create_local_dataframe
from tillwatch.sources import schemas
from tillwatch.sources.feeds import (
    TEXT_FORMATS,
    ExtraFields,
    Feed,
    read_feeds,
    stream_feeds,
)
from tillwatch.storage.location import Location
from tillwatch.tuning import MAX_BROADCAST_BYTES

DAILY = "pos_daily"
MONTHLY = "pos_monthly"
FEED_CONFIG_FILE = "feeds.json"

# Assumed upper bound on the ratio of in-memory size to Parquet file size.
_SIZE_EXPANSION_FACTOR = 16

# A backlog is processed in micro-batches of this size, each committed separately.
BYTES_PER_STREAM_BATCH = 256 * 1024**3


class Warehouse:
    """Input tables under one root, each a Parquet file or directory named ``<table>.parquet``.

    If ``feeds`` is omitted, feeds are loaded from ``feeds.json``, whose entries hold ``Feed``
    fields. Without that file, the daily and monthly tables are used. Checkpoint and gap history
    tables are optional, because a new installation has no state yet.
    """

    def __init__(
        self, spark: SparkSession, root: str, feeds: Sequence[Feed] | None = None
    ):
        self.spark = spark
        self.root = str(root)
        self.feeds = self._listed_feeds() if feeds is None else list(feeds)
        self._delivered: dict[str, StructType] = {}
        self._asking = threading.Lock()

    def sales(
        self, *names: str, extras: ExtraFields | None = None, with_files: bool = False
    ) -> DataFrame:
        """Read the named feeds (all by default) with ``Feed.read`` and union the results."""
        feeds = self._feeds(names)
        self._ask([feed for feed in feeds if feed.format not in TEXT_FORMATS])
        source_schemas = [self._delivered.get(feed.source) for feed in feeds]
        return read_feeds(self.spark, feeds, source_schemas, extras, with_files)

    def arriving_sales(self, *names: str) -> DataFrame:
        """Read the named feeds (all by default) as a streaming DataFrame."""
        options = {"maxBytesPerTrigger": str(BYTES_PER_STREAM_BATCH)}
        return stream_feeds(self.spark, self._feeds(names), options)

    def delivered_schema(self, market: str | None, in_all: bool = False) -> StructType:
        """Return the union of a market's source schemas, or their intersection if ``in_all``.

        Pass ``None`` for markets without dedicated feeds. Conflicting column types resolve to
        double if all are numeric or boolean, and to string otherwise.
        """
        source_schemas = self._ask(
            [feed for feed in self.feeds if feed.market in (None, market)]
        )
        types_by_column = defaultdict(list)
        for column in chain.from_iterable(source_schemas):
            types_by_column[column.name].append(column.dataType)
        return StructType(
            [
                StructField(name, _resolve_common_type(dtypes))
                for name, dtypes in types_by_column.items()
                if len(dtypes) == len(source_schemas) or not in_all
            ]
        )

    def delivered_names(
        self,
        select_names: Callable[[StructType], list[str]] = StructType.fieldNames,
        in_all: bool = False,
    ) -> Column:
        """Return an array of names selected from the ``delivered_schema`` of each row's market."""

        def build_array(market: str | None) -> Column:
            column_names = select_names(self.delivered_schema(market, in_all))
            return from_json(lit(json.dumps(column_names)), schemas.TEXT_ARRAY)

        markets = sorted({feed.market for feed in self.feeds} - {None})
        return coalesce(
            *[when(col("market") == m, build_array(m)) for m in markets],
            build_array(None),
        )

    def profiles(self) -> DataFrame:
        return self._read("market_profiles", schemas.PROFILES_SCHEMA)

    def rule_matrix(self) -> DataFrame:
        return self._read("rule_matrix", schemas.RULE_MATRIX_SCHEMA)

    def checkpoints(self) -> DataFrame:
        return self._read_if_present("run_checkpoints", schemas.CHECKPOINTS_SCHEMA)

    def retailers(self) -> DataFrame:
        return self._read("retailer_lookup", schemas.RETAILERS_SCHEMA)

    def retailer_lookup(self) -> DataFrame:
        """Return the retailer lookup table, with a broadcast hint if its files are small enough."""
        retailers = self.retailers()
        size = (
            Location(self.spark, self._path("retailer_lookup")).size()
            * _SIZE_EXPANSION_FACTOR
        )
        return (
            broadcast(retailers)
            if size <= MAX_BROADCAST_BYTES.of(retailers)
            else retailers
        )

    def gap_history(self, kind: str) -> DataFrame:
        """Read the ``retailer`` or ``product`` gaps from previous runs, including duplicates."""
        history = self._read_if_present(
            f"{kind}_gap_history", schemas.gap_history(f"{kind}_name")
        )
        return history.withColumnRenamed("error_columns", "columns")

    def _ask(self, feeds: Sequence[Feed]) -> list[StructType]:
        """Return the feeds' source schemas, inferring each once and caching the result."""
        with self._asking:
            uncached = [feed for feed in feeds if feed.source not in self._delivered]
            actions = [partial(feed.delivered_schema, self.spark) for feed in uncached]
            inferred = run_concurrently(self.spark, actions)
            self._delivered.update(
                zip([feed.source for feed in uncached], inferred, strict=True)
            )
        return [self._delivered[feed.source] for feed in feeds]

    def _listed_feeds(self) -> list[Feed]:
        config_file = Location(self.spark, f"{self.root}/{FEED_CONFIG_FILE}")
        if config_file.exists():
            return [Feed(**entry) for entry in json.loads(config_file.read_text())]
        return [Feed(name, self._path(name)) for name in (DAILY, MONTHLY)]

    def _feeds(self, names: Sequence[str]) -> list[Feed]:
        return [feed for feed in self.feeds if feed.name in names or not names]

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))

    def _read_if_present(self, table: str, schema: StructType) -> DataFrame:
        if Location(self.spark, self._path(table)).exists():
            return self._read(table, schema)
        return create_local_dataframe(self.spark, [], schema)


def _resolve_common_type(dtypes: Sequence[DataType]) -> DataType:
    if len(set(dtypes)) == 1:
        return dtypes[0]
    all_numeric = all(isinstance(dtype, (NumericType, BooleanType)) for dtype in dtypes)
    return schemas.DOUBLE if all_numeric else schemas.TEXT

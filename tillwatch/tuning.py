"""Performance tuning limits and Spark settings. None of them affects results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ConfigurableLimit:
    """A numeric limit that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit configured in the DataFrame's session, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# A join side is broadcast only if its measured size does not exceed this limit.
MAX_BROADCAST_BYTES = ConfigurableLimit(
    "spark.tillwatch.maxBroadcastBytes", 64 * 1024**2
)

# Skewed groups with more rows than this are split into chunks of about this size.
HOT_GROUP_ROWS = ConfigurableLimit("spark.tillwatch.hotGroupRows", 50_000)

# Maximum number of keys in a Bloom filter. The broadcast filter takes about four bytes per key.
MAX_FILTER_KEYS = ConfigurableLimit("spark.tillwatch.maxFilterKeys", 16_000_000)

# A run caches its input slice up to this measured size. Larger slices are re-read by each check.
MAX_CACHED_BYTES = ConfigurableLimit("spark.tillwatch.maxCachedBytes", 512 * 1024**3)

# For writing many rows to a few partitions: keep a writer open per partition to avoid a sort.
FEW_PARTITIONS_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# For writing few rows to many partitions. Each has a fixed cost to open regardless of row count, so
# small partitions must not all be coalesced into one task.
MANY_SMALL_PARTITIONS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB"
}

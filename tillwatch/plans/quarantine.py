"""Split sales into valid rows for reporting and invalid rows for quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, when
from pyspark.sql.types import StructType

from tillwatch.operators.faults import list_faults
from tillwatch.runtime import create_local_dataframe, session_settings
from tillwatch.sources.schemas import FEED_SCHEMA, TEXT_ARRAY
from tillwatch.storage.publication import PublicationStore
from tillwatch.tuning import FEW_PARTITIONS_SETTINGS

CLEAN = "clean"
QUARANTINE = "quarantine"

_VALIDATED_SCHEMA = StructType(list(FEED_SCHEMA)).add("faults", TEXT_ARRAY)


class ValidatedSales:
    """The plain Parquet directories ``clean`` and ``quarantine``, both with every feed column.

    One Spark job writes both, so the feeds are validated once and neither table changes unless both
    were written. As a result, the clean files also have a ``faults`` column, which is always empty.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.tables = PublicationStore(spark, path)

    def rebuild(self, sales_df: DataFrame, retailers_df: DataFrame) -> None:
        destination = when(size("faults") == 0, CLEAN).otherwise(QUARANTINE)
        validated_df = list_faults(
            sales_df, retailers_df, FEED_SCHEMA.names
        ).withColumn("destination", destination)
        version_dir = self.tables.new_edition()
        with session_settings(self._spark, FEW_PARTITIONS_SETTINGS):
            validated_df.write.partitionBy("destination").parquet(version_dir.uri)
        partition_dirs = {
            name: version_dir / f"destination={name}" for name in (CLEAN, QUARANTINE)
        }
        for partition_dir in partition_dirs.values():
            if not partition_dir.exists():
                create_local_dataframe(
                    self._spark, [], _VALIDATED_SCHEMA
                ).write.parquet(partition_dir.uri)
        for name, partition_dir in partition_dirs.items():
            self.tables.put_in_place(name, partition_dir)

    def clean(self) -> DataFrame:
        return self._spark.read.schema(FEED_SCHEMA).parquet(self.tables.path(CLEAN))

    def quarantine(self) -> DataFrame:
        """Return the rejected rows, with the names of their failed checks in ``faults``."""
        return self._spark.read.schema(_VALIDATED_SCHEMA).parquet(
            self.tables.path(QUARANTINE)
        )

"""Track the feed files a job has processed so that its next run reads only new ones.

Progress is tracked by file because load timestamps are unreliable: a row can arrive with a stale
or null timestamp. Feeds that are not file-based are read in full every time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, timestamp_micros, unix_micros

from tillwatch.operators.joins import join_null_safe, broadcast_if_small
from tillwatch.runtime import checkpoint, union_all
from tillwatch.sources.feeds import FILE_VERSION_SCHEMA
from tillwatch.sources.warehouse import Warehouse
from tillwatch.storage.table import Table


class IncrementalFeedReader:
    """Detects new files in a snapshot of the feed listing. Changing ``purpose`` makes all files new.

    Downstream processing must be idempotent, since a job can fail before calling ``done``.
    """

    def __init__(self, warehouse: Warehouse, path: str, purpose: str = ""):
        spark = warehouse.spark
        files_df = union_all(feed.files(spark) for feed in warehouse.feeds)
        self._present = checkpoint(files_df.withColumn("purpose", lit(purpose)))
        self._table = Table(spark, path, self._present.schema)
        self._read_before = self._table.read() if self._table.exists() else None

    def new(self, df: DataFrame) -> DataFrame:
        """Return the unprocessed rows. ``df`` must include the ``FILE_VERSION_SCHEMA`` columns."""
        if self._read_before is None:
            return df
        new_files_df, _ = broadcast_if_small(
            self._present.subtract(self._read_before).drop("purpose")
        )
        min_written_at = new_files_df.select(unix_micros(F.min("written_at"))).first()[
            0
        ]
        # This lower bound lets Spark prune older files without opening them.
        recent_df = df.filter(
            col("written_at") >= timestamp_micros(lit(min_written_at).cast("long"))
        )
        unprocessed_df = join_null_safe(
            recent_df, new_files_df, FILE_VERSION_SCHEMA.names, "left_semi"
        )
        return unprocessed_df.unionByName(df.filter(isnull("file")))

    def unchanged(self, df: DataFrame) -> DataFrame:
        """Return the rows whose source file was already processed and still exists unchanged."""
        if self._read_before is None:
            return df.limit(0)
        unchanged_files_df, _ = broadcast_if_small(
            self._present.intersect(self._read_before).drop("purpose")
        )
        return join_null_safe(
            df, unchanged_files_df, FILE_VERSION_SCHEMA.names, "left_semi"
        )

    def done(self) -> None:
        self._table.replace(self._present)

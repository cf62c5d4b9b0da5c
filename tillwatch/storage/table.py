"""A Parquet table with atomic appends and overwrites."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from urllib.parse import unquote, unquote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, url_encode
from pyspark.sql.types import StructType

from tillwatch.runtime import create_local_dataframe
from tillwatch.storage.commits import Commit, CommitLog
from tillwatch.storage.location import Location

# A partition filter that maps partition columns to the values to include.
PartitionScope = Mapping[str, Collection[object]]

# Partition by URL-encoded copies of the partition columns, because a JVM without a UTF-8 locale
# cannot create non-ASCII directory names. The original columns stay in the data files.
_PARTITION_COLUMN_PREFIX = "by_"

# Spark's directory name for a null or empty-string partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class Table:
    """An optionally partitioned table with a fixed schema, stored under one path.

    A failed write leaves the table unchanged. ``read`` returns a snapshot, which can be used as
    input when overwriting the same table. Each partition supports one writer at a time. Partition
    columns must be dates, integers or strings.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sole_writer: bool = False,
    ):
        self.spark = spark
        self.schema = schema.toNullable()
        self.partition_by = list(partition_by)
        self._root = Location(spark, path)
        self._log = CommitLog(self._root, sole_writer)

    def sibling(self, name: str) -> Table:
        """Return the named table with the same parent directory, schema and partitioning."""
        return Table(
            self.spark, (self._root.parent / name).uri, self.schema, self.partition_by
        )

    def exists(self) -> bool:
        return self._log.newest() is not None

    def labels(self) -> set[str]:
        """Return the labels of all committed writes."""
        return {label for commit in self._log.newest_first() for label in commit.labels}

    def read(self, scope: PartitionScope | None = None) -> DataFrame:
        """Read the current snapshot, or an empty DataFrame if the table does not exist.

        Corrupt or missing files raise an error.
        """
        paths = self.folders(scope)
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        strict_options = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}
        return (
            self.spark.read.schema(self.schema)
            .options(**strict_options)
            .parquet(*paths)
        )

    def append(self, rows: DataFrame, labels: Iterable[str] = ()) -> None:
        """Append rows, creating the table if it does not exist."""
        self._write(rows, None, list(labels))

    def replace(
        self,
        rows: DataFrame,
        scope: PartitionScope | None = None,
        labels: Iterable[str] = (),
    ) -> None:
        """Overwrite the partitions in ``scope``, or the whole table if no scope is given.

        A partition in scope that gets no new rows ends up empty.
        """
        self._write(rows, self._as_folder_values(scope), list(labels))

    def folders(self, scope: PartitionScope | None = None) -> list[str]:
        """Return the data directories of the current snapshot."""
        requested_scope = self._as_folder_values(scope)
        active_paths, replaced_scopes = [], []
        for commit in self._log.newest_first():
            active_paths += [
                f"{self._root.uri}/{commit.folder}/{partition}"
                for partition in commit.parts
                if _is_partition_in_scope(partition, requested_scope)
                and not any(
                    _is_partition_in_scope(partition, replaced_scope)
                    for replaced_scope in replaced_scopes
                )
            ]
            if commit.replaces == {}:
                break
            if commit.replaces is not None:
                replaced_scopes.append(commit.replaces)
        return active_paths

    def stale_folders(self) -> list[str]:
        """Return write directories with no current rows, safe to delete while no job is running."""
        active_dirs = {
            path.removeprefix(self._root.uri).split("/")[1] for path in self.folders()
        }
        return [
            f"{self._root.uri}/{name}"
            for name in self._log.folders()
            if name not in active_dirs
        ]

    def retire(self) -> None:
        """Delete the ``stale_folders`` that this process wrote. They must no longer be in use."""
        for path in self.stale_folders():
            Location(self.spark, path).discard_if_own()

    def _write(
        self,
        rows: DataFrame,
        overwrite_scope: dict[str, list[str]] | None,
        labels: list[str],
    ) -> None:
        input_types = dict(rows.dtypes)
        mismatched_fields = [
            field.simpleString()
            for field in self.schema
            if input_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatched_fields:
            raise TypeError(
                f"the rows for {self._root.uri} lack the columns {mismatched_fields}"
            )
        output_dir = self._log.new_folder()
        partition_columns = {
            _PARTITION_COLUMN_PREFIX + column: url_encode(col(column).cast("string"))
            for column in self.partition_by
        }
        output_df = rows.selectExpr(
            *[f"`{name}`" for name in self.schema.names]
        ).withColumns(partition_columns)
        output_df.write.partitionBy(*partition_columns).parquet(output_dir.uri)

        partitions = [""]
        for _ in self.partition_by:
            partitions = [
                f"{partition}{name}/"
                for partition in partitions
                for name in (output_dir / partition).names()
            ]
        out_of_scope = [
            partition
            for partition in partitions
            if not _is_partition_in_scope(partition, overwrite_scope or {})
        ]
        if out_of_scope:
            raise ValueError(
                f"rows lie outside the partitions being replaced: {out_of_scope}"
            )
        if partitions or labels or overwrite_scope is not None:
            self._log.add(Commit(output_dir.name, partitions, overwrite_scope, labels))

    def _as_folder_values(self, scope: PartitionScope | None) -> dict[str, list[str]]:
        unknown_columns = set(scope or {}) - set(self.partition_by)
        if unknown_columns:
            raise ValueError(
                f"{self._root.uri} is not partitioned by {sorted(unknown_columns)}"
            )
        return {
            column: sorted(
                {
                    _NULL_PARTITION_VALUE if value in (None, "") else str(value)
                    for value in values
                }
            )
            for column, values in (scope or {}).items()
        }


def _is_partition_in_scope(
    partition: str, scope: Mapping[str, Collection[str]]
) -> bool:
    """Return whether a path such as ``by_market=AA/by_month=2024-01-01/`` matches the scope."""
    segments = (segment.split("=", 1) for segment in partition.split("/") if segment)
    values = {
        key.removeprefix(_PARTITION_COLUMN_PREFIX): unquote_plus(unquote(encoded))
        for key, encoded in segments
    }
    return all(values[column] in allowed for column, allowed in scope.items())

"""A JSON Lines report with one directory per result, into which later runs are merged."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillwatch.operators.merging import merge_keep_existing
from tillwatch.runtime import run_concurrently, create_local_dataframe, union_all
from tillwatch.sources.schemas import BIGINT, TEXT, build_schema
from tillwatch.storage.commits import Commit, CommitLog
from tillwatch.storage.location import Location

# Spark's default format would truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"


class Report:
    """A versioned report whose sections are stored as JSON Lines.

    The format preserves line breaks and control characters, and distinguishes null from ''.

    Each export writes a full new version (an edition). It is committed only after every section is
    written, so a failed export leaves the previous version current.
    """

    def __init__(
        self, spark: SparkSession, path: str, schemas: Mapping[str, StructType]
    ):
        self.spark = spark
        self.schemas = dict(schemas)
        self._root = Location(spark, path)
        self._log = CommitLog(self._root)

    def current_edition(self) -> str | None:
        """Return the URI of the latest committed version, or ``None`` before the first export."""
        commit = self._log.newest()
        return f"{self._root.uri}/{commit.folder}" if commit else None

    def read(self, section: str) -> DataFrame:
        """Read a section with its declared schema, failing on malformed records."""
        commit = self._log.newest()
        if commit is None or section not in commit.parts:
            return create_local_dataframe(self.spark, [], self.schemas[section])
        return self.spark.read.json(
            f"{self._root.uri}/{commit.folder}/{section}",
            schema=self.schemas[section],
            mode="FAILFAST",
            timestampFormat=_TIMESTAMP_FORMAT,
        )

    def row_counts(self) -> DataFrame:
        """Return the ``row_count`` per ``section`` of the current version, including empty ones."""
        commit = self._log.newest()
        sections = commit.parts if commit else []
        zero_counts = [(section, 0) for section in sections]
        count_dfs = [
            create_local_dataframe(
                self.spark, zero_counts, build_schema(section=TEXT, rows=BIGINT)
            )
        ] + [
            self.read(section).select(
                lit(section).alias("section"), lit(1).alias("rows")
            )
            for section in sections
        ]
        return (
            union_all(count_dfs)
            .groupBy("section")
            .agg(F.sum("rows").alias("row_count"))
        )

    def export(self, sections: Mapping[str, DataFrame]) -> None:
        """Write the first export as is; merge later ones with the current rows and deduplicate."""
        if sections.keys() != self.schemas.keys():
            raise ValueError(
                f"a report needs exactly these sections: {list(self.schemas)}"
            )
        should_merge = self.current_edition() is not None
        version_dir = self._log.new_folder()

        def write_section(section: str) -> None:
            section_df = sections[section].select(*self.schemas[section].names)
            if should_merge:
                section_df = merge_keep_existing(self.read(section), section_df)
            section_df.write.json(
                f"{version_dir.uri}/{section}",
                ignoreNullFields=False,
                timestampFormat=_TIMESTAMP_FORMAT,
            )

        run_concurrently(
            self.spark, [partial(write_section, section) for section in sections]
        )
        self._log.add(Commit(version_dir.name, list(sections), replaces={}))

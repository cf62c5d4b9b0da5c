"""Publish plain Parquet datasets at stable paths for consumers that do not use this library."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.runtime import run_concurrently, session_settings
from tillwatch.storage.location import Location
from tillwatch.storage.table import Table

# Parquet readers ignore names that start with an underscore.
_EDITIONS, _NOTE = "_editions", "_edition.json"

# Other tools would read Spark's default timestamp encoding as timezone-naive.
_PORTABLE_PARQUET_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


class PublicationStore:
    """A directory with one subdirectory per published dataset. Supports one publisher at a time.

    Each version is staged and renamed into place once complete, so a failed write leaves the
    previous version readable. The superseded version is archived in ``_editions``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Location(spark, path)

    def path(self, name: str) -> str:
        return (self._root / name).uri

    def read(self, name: str) -> DataFrame:
        """Read a published dataset as plain Parquet, as an external consumer would."""
        return self.spark.read.parquet(self.path(name))

    def publish(self, tables: Mapping[str, Table]) -> None:
        """Publish a snapshot of each table, skipping those whose published copy is up to date."""

        def publish_table(name: str, table: Table) -> None:
            sources = table.folders()
            if self._note(name).get("sources") != sources:
                staging_dir = self.new_edition()
                table.read().write.parquet(staging_dir.uri)
                self.put_in_place(name, staging_dir, sources)

        with session_settings(self.spark, _PORTABLE_PARQUET_SETTINGS):
            run_concurrently(
                self.spark, [partial(publish_table, *item) for item in tables.items()]
            )

    def new_edition(self) -> Location:
        return (self._root / _EDITIONS).new_folder("edition-")

    def put_in_place(
        self, name: str, staging_dir: Location, sources: list[str] | None = None
    ) -> None:
        """Publish a fully staged version, or one of its subdirectories, by renaming it."""
        target = self._root / name
        relative_path = staging_dir.uri.removeprefix(f"{self._root.uri}/")
        (staging_dir / _NOTE).publish_text(
            json.dumps({"home": relative_path, "sources": sources})
        )
        if not target.exists():
            staging_dir.move_to(target)
            return
        if not self._note(name):
            raise FileExistsError(f"{target.uri} was not published from here")
        archive_dir = self._root / self._note(name)["home"]
        target.move_to(archive_dir)
        try:
            staging_dir.move_to(target)
        except Exception:
            archive_dir.move_to(target)
            raise

    def retire(self) -> None:
        """Delete the superseded versions written by this process."""
        for version in (self._root / _EDITIONS).names():
            (self._root / _EDITIONS / version).discard_if_own()

    def _note(self, name: str) -> dict:
        metadata_file = self._root / name / _NOTE
        return json.loads(metadata_file.read_text()) if metadata_file.exists() else {}

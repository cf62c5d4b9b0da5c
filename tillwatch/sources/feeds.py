"""Batch and streaming readers that union sales feeds into a single DataFrame."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, zip_longest
from pathlib import PurePosixPath
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import IntegralType, StructField, StructType
from pyspark.sql.streaming import DataStreamReader

from tillwatch.functions.values import content_hash
from tillwatch.runtime import create_local_dataframe, union_all
from tillwatch.sources import schemas
from tillwatch.storage.location import Location

CATALOG_TABLE = "table"
TEXT_FORMATS = ("json", "csv")
FILE_FORMATS = ("parquet", "orc", *TEXT_FORMATS)

# A version of a feed file is identified by its path and modification time.
FILE_VERSION_SCHEMA = schemas.build_schema(
    file=schemas.TEXT, written_at=schemas.TIMESTAMP
)
_FILE_METADATA_COLUMNS = ("_metadata.file_path", "_metadata.file_modification_time")
_SCAN_FILTER_COLUMNS = ("market", "sales_date", *FILE_VERSION_SCHEMA.names)

# Source columns outside the declared schema, keyed by output column name.
ExtraFields = Mapping[str, StructField]


@dataclass(frozen=True)
class Feed:
    """A source of sales records.

    ``source`` is a path for ``FILE_FORMATS``, a table or view name for the ``table`` format, and
    connector-specific for any other format. If ``market`` is set, the source needs no market
    column. If the source has no transaction keys or ``derive_ids`` is set, a content hash is used
    as the key, so identical rows share the same key.
    """

    name: str
    source: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    market: str | None = None
    derive_ids: bool = False

    @classmethod
    def at(cls, source: str) -> Feed:
        """Create a feed from a Parquet path or table name (no slash), named by its last segment."""
        if "/" in source:
            return cls(PurePosixPath(source).name.removesuffix(".parquet"), source)
        return cls(source.rpartition(".")[2], source, CATALOG_TABLE)

    def read(
        self,
        spark: SparkSession,
        source_schema: StructType | None = None,
        extras: ExtraFields | None = None,
        with_files: bool = False,
    ) -> DataFrame:
        """Read the feed and conform it to the declared schema.

        Missing columns are null. Mismatched types are cast, yielding null where the cast fails.
        ``with_files`` adds the ``FILE_VERSION_SCHEMA`` columns, null for non-file sources.
        """
        extras, missing_fields, reader = (
            extras or {},
            {},
            spark.read.options(**self.options),
        )
        if self.format in TEXT_FORMATS:
            extra_fields = {
                f.name: StructField(f.name, schemas.TEXT) for f in extras.values()
            }
            reader = reader.schema(
                StructType([*schemas.FEED_SCHEMA, *extra_fields.values()])
            )
        elif self.format in FILE_FORMATS:
            source_schema = source_schema or self.delivered_schema(spark)
            source_names = {name.lower() for name in source_schema.names}
            missing_fields = {
                f.name: f for f in schemas.FEED_SCHEMA if f.name not in source_names
            }
            reader = reader.schema(
                StructType([*source_schema, *missing_fields.values()])
            )
        df = self._load(reader)
        source_types = {name.lower(): dtype for name, dtype in df.dtypes}
        target_fields = {f.name: f for f in schemas.FEED_SCHEMA} | dict(extras)
        exprs = {
            name: _build_cast_expr(f, source_types) for name, f in target_fields.items()
        }
        for f, expr in (
            zip(FILE_VERSION_SCHEMA, _FILE_METADATA_COLUMNS) if with_files else ()
        ):
            exprs[f.name] = (
                expr if self.format in FILE_FORMATS else _build_cast_expr(f, {})
            )
        has_ids = "transaction_key" in source_types.keys() - missing_fields.keys()
        return self._completed(_select_with_minimal_aliases(df, exprs), has_ids)

    def delivered_schema(self, spark: SparkSession) -> StructType:
        """Return the source schema, or the declared schema if the source has no files yet.

        Parquet and ORC schemas are merged across files; columns missing from a file read as null.
        """
        try:
            if self.format in FILE_FORMATS and self.format not in TEXT_FORMATS:
                return self._merged_schema(spark, [self.source])
            return self._load(spark.read.options(**self.options)).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return schemas.FEED_SCHEMA

    def stream(self, spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
        reader = spark.readStream.options(**{**options, **self.options})
        if self.format not in FILE_FORMATS:
            return self._completed(self._load(reader).to(schemas.FEED_SCHEMA))
        path = Location(spark, self.source)
        # File streams require a directory or glob, so express a single file as a glob.
        is_file = path.exists() and not path.is_folder()
        stream_path = f"{path.parent.uri}/{{{path.name}}}" if is_file else path.uri
        return self._completed(
            reader.load(stream_path, self.format, schemas.FEED_SCHEMA)
        )

    def files(self, spark: SparkSession) -> DataFrame:
        """List files as ``FILE_VERSION_SCHEMA`` without opening any. Empty for non-file sources."""
        return _list_files(spark, [self.source] if self.format in FILE_FORMATS else [])

    def last_written(self, spark: SparkSession) -> DataFrame:
        """Return one row with ``written_at``, the source's latest modification time in storage."""
        paths = (
            [self.source] if self.format in FILE_FORMATS else self._storage_paths(spark)
        )
        # Fall back to the directory's modification time if it contains no files.
        location = Location(spark, paths[0]) if paths else None
        fallback_time = lit(
            location.modified_at() if location and location.exists() else None
        )
        last_modified = coalesce(F.max("written_at"), fallback_time)
        return _list_files(spark, paths).select(last_modified.alias("written_at"))

    def file_times(self, spark: SparkSession) -> DataFrame:
        """Return this feed's row count, file count and latest modification time per market."""
        by_file = self.read(spark, with_files=True).groupBy(
            "market", *FILE_VERSION_SCHEMA.names
        )
        return (
            by_file.count()
            .groupBy("market", lit(self.name).alias("feed"))
            .agg(
                F.sum("count").alias("row_count"),
                F.count("*").alias("file_count"),
                F.max("written_at").alias("last_modified"),
            )
        )

    def _merged_schema(self, spark: SparkSession, paths: list[str]) -> StructType:
        """Merge the schemas of all files, using the first file's type when types conflict."""
        reader = spark.read.option("mergeSchema", True).options(**self.options)
        try:
            return reader.load(paths, self.format).schema
        except (Py4JJavaError, PySparkException) as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
        # Spark cannot merge differing types, but can read narrower ones and prunes unused columns.
        unmerged_df = reader.option("mergeSchema", False).load(paths, self.format)
        files = sorted(map(unquote, unmerged_df.inputFiles()))
        halves = files[: len(files) // 2], files[len(files) // 2 :]
        merged_fields = {}
        for f in chain(
            unmerged_df.schema, *[self._merged_schema(spark, half) for half in halves]
        ):
            merged_fields.setdefault(f.name.lower(), f)
        return StructType(list(merged_fields.values()))

    def _storage_paths(self, spark: SparkSession) -> list[str]:
        """Return a catalog table's location, or the input files of a view or connector."""
        if self.format == CATALOG_TABLE:
            info_df = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [self.source])
            if location := info_df.filter(
                "col_name = 'Location' AND data_type LIKE '%/%'"
            ).first():
                return [location.data_type]
        return [
            unquote(uri)
            for uri in self._load(spark.read.options(**self.options)).inputFiles()
        ]

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        is_table = self.format == CATALOG_TABLE
        return (
            reader.table(self.source)
            if is_table
            else reader.load(self.source, self.format)
        )

    def _completed(self, df: DataFrame, has_ids: bool = True) -> DataFrame:
        """Add the ``feed`` name column, and set ``market`` and ``transaction_key`` if needed."""
        derived_columns = {"feed": lit(self.name)}
        if self.market is not None:
            derived_columns["market"] = lit(self.market)
        if self.derive_ids or not has_ids:
            derived_columns["transaction_key"] = content_hash(schemas.SOURCE_COLUMNS)
        return df.withColumns(derived_columns)


def read_feeds(
    spark: SparkSession,
    feeds: Sequence[Feed],
    source_schemas: Sequence[StructType | None] = (),
    extras: ExtraFields | None = None,
    with_files: bool = False,
) -> DataFrame:
    """Union all feeds without deduplicating, with each feed's name in the ``feed`` column.

    Pass ``source_schemas`` to reuse schemas that have already been inferred.
    """
    _reject_duplicate_sources(spark, feeds)
    feed_schemas = zip_longest(feeds, source_schemas)
    return union_all(
        feed.read(spark, schema, extras, with_files) for feed, schema in feed_schemas
    )


def stream_feeds(
    spark: SparkSession, feeds: Sequence[Feed], options: Mapping[str, str] | None = None
) -> DataFrame:
    """Union all feeds like ``read_feeds``, as a stream of existing and newly arriving files."""
    _reject_duplicate_sources(spark, feeds)
    return union_all(feed.stream(spark, options or {}) for feed in feeds)


def _build_cast_expr(target: StructField, source_types: Mapping[str, str]) -> str:
    """Build SQL casting a column to its target type, given source types by lowercase name."""
    source_type = source_types.get(target.name.lower())
    target_type = target.dataType.simpleString()
    col_ref = "`{}`".format(target.name.replace("`", "``"))
    if source_type is None:
        return f"CAST(NULL AS {target_type})"
    if source_type == target_type:
        return col_ref
    if (source_type, target_type) == ("timestamp_ntz", "timestamp"):
        return f"timestamp(concat(string({col_ref}), ' UTC'))"
    # Any type can be cast via string, but "3.0" does not parse as an integer.
    string_expr = f"string({col_ref})"
    if isinstance(target.dataType, IntegralType):
        string_expr = f"regexp_replace({string_expr}, '[.]0*$', '')"
    return f"try_cast({col_ref if source_type in ('float', 'double') and target_type != 'date' else string_expr} AS {target_type})"


def _select_with_minimal_aliases(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Select named SQL expressions using as few aliases as possible.

    Spark's planning time doubles with each aliased column a filter references, and the row checks
    reference dozens. Transformed columns therefore come from a generator, unless they are used in
    scan filters.
    """
    projected, generated = [], []
    for name, expr in exprs.items():
        if expr == f"`{name}`":
            projected.append(expr)
        else:
            (projected if name in _SCAN_FILTER_COLUMNS else generated).append(
                f"{expr} AS {name}"
            )
    if projected == [f"`{name}`" for name in df.columns] and not generated:
        return df
    if not generated:
        return df.selectExpr(*projected)
    return df.selectExpr(
        *projected, f"inline(array(struct({', '.join(generated)})))"
    ).select(*exprs)


def _list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    if not paths:
        return create_local_dataframe(spark, [], FILE_VERSION_SCHEMA)
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files_df.select(*_FILE_METADATA_COLUMNS).toDF(*FILE_VERSION_SCHEMA.names)


def _reject_duplicate_sources(spark: SparkSession, feeds: Sequence[Feed]) -> None:
    """Raise if the feed list is empty or lists a source more than once.

    Reading a source twice would double every total and duplicate every row.
    """
    if not feeds:
        raise ValueError("at least one feed is needed")
    source_counts = Counter(
        (
            Location(spark, feed.source).uri
            if feed.format in FILE_FORMATS
            else feed.source.lower()
        )
        for feed in feeds
    )
    [(source, count)] = source_counts.most_common(1)
    if count > 1:
        raise ValueError(f"the feed list names {source} more than once")

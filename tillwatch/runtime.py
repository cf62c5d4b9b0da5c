"""SparkSession utilities: configuration, checkpointing, caching, and small metadata DataFrames."""

from __future__ import annotations

import logging
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.storage.location import Location
from tillwatch.tuning import MAX_CACHED_BYTES

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Settings that must be applied before the session starts.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # The JVM does not JIT-compile larger methods, which Spark can generate for a long rule sheet.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Rule sheets, checkpoints and partition names are collected to the driver; sales rows never are.
MAX_COLLECTED_ROWS = 200_000

Outcome = TypeVar("Outcome")

_shared_dir_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on them."""
    builder = SparkSession.builder.appName("tillwatch")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _shared_dir_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if not (
                current_dir and Location(spark, configured_dir).contains(current_dir)
            ):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not re.fullmatch(r"local(\[.*])?", sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
        return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/tillwatch-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given; otherwise log and return a new scratch path."""
    if output_dir:
        return str(output_dir)
    scratch_dir = create_scratch_dir(spark)
    logger.info(
        "no output was named; to carry on from this call, name %s next time",
        scratch_dir,
    )
    return scratch_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and return it with aggregate metrics observed in the same job."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return checkpoint(rows.observe(observation, *metric_exprs)), observation.get


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Cache DataFrames within the context. Partitions lost with an executor are recomputed."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in reversed(frames):
            df.unpersist()


@contextmanager
def cached_if_small(rows: DataFrame, size_in_bytes: int) -> Iterator[None]:
    """Cache a repeatedly scanned DataFrame within the context, unless it exceeds the size limit.

    The cache is materialized up front so that concurrent jobs do not each populate it.
    """
    if size_in_bytes > MAX_CACHED_BYTES.of(rows):
        yield
        return
    with cached(rows):
        rows.count()
        yield


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the context keep their own copy."""
    current = {name: spark.conf.get(name, None) for name in settings}
    to_restore = {
        name: value for name, value in current.items() if value != settings[name]
    }
    for name in to_restore:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name, value in to_restore.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Outcome]]
) -> list[Outcome]:
    """Run independent Spark actions concurrently to improve cluster utilization.

    Waits for all actions to finish before returning or raising the first failure.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def collect_small(
    rows: DataFrame, what: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect configuration or metadata to the driver, raising if it exceeds ``limit`` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {what}")
    return collected


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )

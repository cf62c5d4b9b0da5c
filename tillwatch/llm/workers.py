"""Distribute this library to Python workers on clusters where it is not installed."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillwatch.runtime import get_shared_dir
from tillwatch.storage.location import Location

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the library source and ship it to current and future executors, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = (
        Location(spark, get_shared_dir(spark))
        / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    target.publish(buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri)
    _shipped_contexts.add(spark.sparkContext)

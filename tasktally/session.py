"""Helpers for session setup, shared cluster storage and concurrent Spark jobs."""

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tasktally.sources.paths import write_small_file

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_DEFAULTS = {
    "spark.app.name": "tasktally",
    "spark.ui.enabled": "false",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing Python call sites costs several JVM round trips per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single run or micro-batch exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds its own classes, so compilation can skip remote class lookups.
    "spark.sql.artifact.isolation.enabled": "false",
}

_shipped_to = weakref.WeakSet()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Resource sizing is left to ``spark-submit`` or ``settings``."""
    return SparkSession.builder.config(
        map={**_DEFAULTS, **(settings or {})}
    ).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that all executors can access and that survives executor loss.

    ``SHARED_DIR_SETTING`` is optional only in local mode, which falls back to a temp directory.
    """
    context = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or context.getCheckpointDir()
    if not shared_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tasktally-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path under the shared directory."""
    if output_dir is not None:
        return str(output_dir).rstrip("/")
    return f"{get_shared_dir(spark)}/tasktally-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so Python workers can import it without having it installed."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    # A package running from an archive was passed to spark-submit, which distributes it.
    if context in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    archive_path = f"{resolve_output_root(spark, None)}.zip"
    write_small_file(spark, archive_path, buffer.getvalue())
    context.addPyFile(archive_path)
    _shipped_to.add(context)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, preserving order and truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, which loses row order but gives accurate size statistics.

    Use this in loops: a checkpoint inherits its plan's size estimate, which each join multiplies.
    """
    path = resolve_output_root(rows.sparkSession, None)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

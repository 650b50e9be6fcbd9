"""Session settings, shared scratch space and concurrent execution of Spark jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tidewharf.sources.files import OwnedFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 9

# Number of active ``default_settings`` contexts using each (session ID, setting) pair.
_setting_ref_counts: Counter[tuple[int, str]] = Counter()
_settings_lock = threading.Lock()


def build_session(app_name: str = "tidewharf") -> SparkSession:
    """Return the active session or create one. Master and resources come from spark-submit."""
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for any settings that the caller has not configured.

    Contexts may overlap across threads; the last one to exit restores the original configuration.
    """
    with _settings_lock:
        managed_keys = [
            (id(spark), name)
            for name in defaults
            if _setting_ref_counts[id(spark), name]
            or spark.conf.get(name, None) is None
        ]
        _setting_ref_counts.update(managed_keys)
        for _, name in managed_keys:
            spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        with _settings_lock:
            _setting_ref_counts.subtract(managed_keys)
            for session_id, name in managed_keys:
                if not _setting_ref_counts[session_id, name]:
                    del _setting_ref_counts[session_id, name]
                    spark.conf.unset(name)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder; a cluster must name one.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.gettempdir()
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder under the shared folder. It is removed when the application exits."""
    folder = _create_owned_folder(spark, prefix)
    folder.remove_at_exit()
    return folder.path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Truncate lineage by materializing ``df`` to shared storage, where it survives executor loss.

    Parquet is used rather than ``checkpoint()`` so that Spark plans with the actual data size.
    A checkpoint inherits the upstream plan's size estimate, whose error compounds in a loop.
    """
    return _materialize_to_parquet(
        df, create_scratch_folder(df.sparkSession, "interim")
    )


@contextmanager
def interim(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`cut_lineage`, but clean up on context exit so streaming jobs don't leak files."""
    folder = _create_owned_folder(df.sparkSession, "interim")
    try:
        yield _materialize_to_parquet(df, folder.path)
    finally:
        folder.remove()


def _create_owned_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    return OwnedFolder(spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}")


def _materialize_to_parquet(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item concurrently, so small jobs leave no cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]

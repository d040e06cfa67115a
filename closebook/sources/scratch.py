"""Materialize intermediate results in shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from closebook.sources.files import FileSystem

_local_folders: list[tempfile.TemporaryDirectory] = []
_local_folders_lock = Lock()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path that every executor can access."""
    return f"{_get_shared_folder(spark)}/closebook-{uuid.uuid4().hex}"


def _get_shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return (checkpoint_dir or _get_local_folder()).rstrip("/")


def _get_local_folder() -> str:
    """Return a local temporary directory that lasts for the lifetime of the process."""
    with _local_folders_lock:
        if not _local_folders:
            _local_folders.append(tempfile.TemporaryDirectory(prefix="closebook-"))
    return Path(_local_folders[0].name).as_uri()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and reload them, for results that are reused or outlive the caller."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the ``with`` block and delete the files on exit."""
    scratch_root = _get_shared_folder(rows.sparkSession)
    with FileSystem(rows.sparkSession, scratch_root).temporary_folder(
        scratch_root
    ) as folder:
        yield _write_and_reload(rows, f"{folder}/rows")


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

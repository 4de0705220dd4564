"""Python worker setup: ship this library so executors need not install it, and reduce per-task overhead."""

from __future__ import annotations

import gc
import io
import threading
import uuid
import zipfile
from collections.abc import Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import SparkSession

from demandcast.scale.scratch import create_scratch_folder
from demandcast.sources.filesystem import FileSystem

_PACKAGE = __name__.partition(".")[0]
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's source files to the executors via the shared folder, once per session."""
    with _ship_lock:
        _ship_once(spark)


@cache
def settle_worker() -> None:
    """Exclude already loaded objects from garbage collection. Runs on the worker, once per process.

    Workers run garbage collection after every task, and traversing all imported modules takes longer than a short task.
    """
    gc.freeze()


def release_memory() -> None:
    """Release unused memory to the OS so an idle worker does not stay at its peak usage. Runs on the worker."""
    pa.default_memory_pool().release_unused()
    # NumPy also uses the system allocator.
    pa.system_memory_pool().release_unused()


@cache
def _ship_once(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    path = f"{create_scratch_folder(spark, 'code')}/{_PACKAGE}-{uuid.uuid4().hex}.zip"
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()

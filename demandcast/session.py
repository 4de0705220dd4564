"""SparkSession setup for the CLI, and temporary config overrides for any session."""

from __future__ import annotations

import os
import tempfile
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Folds reuse the same plans, but a single feature table generates more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Unix socket paths are limited to 103 bytes, and Spark's socket file name uses 43 of them.
_MAX_SOCKET_FOLDER_BYTES = 60

_lock = threading.Lock()
# Stack of values per (session, config key): the original value followed by the active overrides.
_active_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    conf = {**SETTINGS, **worker_socket_settings(master), **(settings or {})}
    builder = SparkSession.builder.appName("demandcast").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()


def worker_socket_settings(master: str | None) -> dict[str, str]:
    """Return settings that use Unix domain sockets for Python workers in local mode, avoiding per-task TCP latency."""
    socket_dir = tempfile.gettempdir()
    is_local = (master or "").partition("[")[0] == "local"
    if (
        not is_local
        or os.name != "posix"
        or len(os.fsencode(socket_dir)) > _MAX_SOCKET_FOLDER_BYTES
    ):
        return {}
    return {
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.python.unix.domain.socket.dir": socket_dir,
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Override settings within a block. Blocks may overlap across threads; the last to exit restores the originals."""
    with _lock:
        for name, value in values.items():
            _active_overrides.setdefault(
                (spark, name), [spark.conf.get(name, None)]
            ).append(value)
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _lock:
            for name in values:
                stack = _active_overrides[spark, name]
                stack.pop()
                if stack[-1] is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, stack[-1])
                if len(stack) == 1:
                    del _active_overrides[spark, name]

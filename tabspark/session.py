"""SparkSession configuration, and helpers for shipping code to executors and running jobs concurrently."""

from __future__ import annotations

import gc
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import SparkFiles, TaskContext, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this size, which codegen would otherwise produce for wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Training reuses a few query plans whose generated classes together exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of each Column costs more than building the Column itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Training runs many short Python tasks, and TCP sockets add about 40 ms of latency to each. Unix domain sockets are
# opt-in on a cluster, where an executor's directory may exceed the path length limit for a socket file.
SINGLE_MACHINE_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()

if TaskContext.get() is not None:
    # Python workers run garbage collection after every task. Excluding imported modules saves about 60 ms per task.
    gc.freeze()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with ``SETTINGS``, which affect speed and memory use but not results."""
    defaults = SETTINGS | (
        SINGLE_MACHINE_SETTINGS if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("tabspark").config(
        map=defaults | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so Python tasks can import it even if it is not installed there."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        if package_dir.is_dir():
            archive_path = Path(
                SparkFiles.getRootDirectory(), "tabspark-source", "tabspark-modules.zip"
            )
            archive_path.parent.mkdir(exist_ok=True)
            with zipfile.ZipFile(
                archive_path, "w", strict_timestamps=False
            ) as zip_file:
                for module_path in sorted(package_dir.rglob("*.py")):
                    zip_file.write(
                        module_path, module_path.relative_to(package_dir.parent)
                    )
            sc.addPyFile(str(archive_path))
        _shipped_app_ids.add(sc.applicationId)


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 10,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that the resulting Spark jobs run concurrently."""
    items = list(items)
    return list(
        map(func, items)
        if len(items) == 1
        else imap_concurrently(spark, func, items, max_workers)
    )


def imap_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int,
) -> Iterator[Result]:
    """Like ``map_concurrently``, but yield results in input order as they become available."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            yield from (future.result() for future in futures)
        finally:
            pool.shutdown(cancel_futures=True)

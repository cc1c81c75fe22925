"""Checkpointing to the cluster's shared directory, and small-file I/O on any Hadoop file system."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SPARK_FILE_PATTERN = re.compile(
    r"part-\d+-.+|_SUCCESS|_temporary|\..+\.crc|\.spark-staging-.+"
)

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder that lasts as long as the process.
    On a cluster such a folder would be lost with its machine, so there the setting is required.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                configured_dir or _create_local_checkpoint_dir(sc.master)
            )
        return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _create_local_checkpoint_dir(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tabspark-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so its rows and partitions survive executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add a column of arbitrary unique IDs and checkpoint. The IDs are only stable once checkpointed."""
    return checkpoint(df.withColumn(id_column, monotonically_increasing_id()))


def pin_columnar(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` as Parquet, so readers of wide tables benefit from column pruning."""
    path = new_checkpoint_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Rebalance and checkpoint ``df``, unless it already has enough files or partitions to use all cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= n_cores or df.rdd.getNumPartitions() > n_cores:
        return df
    return checkpoint(df.hint("rebalance"))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block, unless it is already cached. Lineage is preserved."""
    if df.storageLevel.useMemory or df.storageLevel.useDisk:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def safe_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if ``folder`` contains anything other than Spark output files."""
    non_spark_files = [
        name
        for name in list_names(df.sparkSession, folder)
        if not _SPARK_FILE_PATTERN.fullmatch(name)
    ]
    if non_spark_files:
        raise FileExistsError(
            f"not replacing {folder}: {non_spark_files[0]} is no part of a table written by Spark"
        )
    return df.write.mode("overwrite")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the next version path under ``folder``, and mark it complete if the block exits without error."""
    path = f"{folder}/v{max(_list_versions(spark, folder), default=0) + 1:04d}"
    yield path
    write_bytes(spark, f"{path}/_SUCCESS", b"")


def get_latest_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version under ``folder``, or ``None`` if there is none."""
    paths = (
        f"{folder}/v{version:04d}"
        for version in sorted(_list_versions(spark, folder), reverse=True)
    )
    return next((path for path in paths if is_complete(spark, path)), None)


def _list_versions(spark: SparkSession, folder: str) -> list[int]:
    return [
        int(name[1:])
        for name in list_names(spark, folder)
        if re.fullmatch(r"v\d+", name)
    ]


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()

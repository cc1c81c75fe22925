"""Run resumable streaming queries over all available input."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabspark import storage
from tabspark.sources import csv_lines
from tabspark.sources.outputs import JobOutput
from tabspark.sources.tables import LINES_SCHEMA, Dataset, read_table, table_path
from tabspark.streaming.stored_table import MergeFunction, VersionedTable

# A backlog is split into at least MIN_BATCHES batches, given enough files, of at most FILES_PER_BATCH files each.
MIN_BATCHES = 3
FILES_PER_BATCH = 2_000

# Deduplication keeps state for every line, which outgrows the default on-heap state store.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, int], None]


class StreamRun:
    """A single run of a streaming job, which processes all available files and then stops.

    Progress is checkpointed in the output directory. A later run with the same directory resumes where this one
    stopped, whether it reached the end of the input or failed.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_name: str,
        data_dir: str,
        output_dir: str | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.output = JobOutput(spark, job_name, output_dir)

    def stored_table(
        self, name: str, key: Sequence[str] = (), merge: MergeFunction | None = None
    ) -> VersionedTable:
        """Return a versioned table in this job's output directory."""
        return VersionedTable(self.spark, self.output.path(name), key, merge)

    def arrivals(self, table: str, schema: StructType) -> DataFrame:
        """Read a table as a stream. A directory is watched for new files; a single file is split and replayed."""
        df = read_table(self.spark, self.data_dir, table, schema)
        source_path = table_path(self.data_dir, table)
        n_files = len(df.inputFiles())
        if not storage.is_directory(self.spark, source_path):
            source_path = self.output.path("replay")
            n_files = max(MIN_BATCHES, df.rdd.getNumPartitions())
            if not storage.is_complete(self.spark, source_path):
                storage.safe_overwrite_writer(
                    df.repartition(n_files), source_path
                ).parquet(source_path)
        max_files = min(max(1, math.floor(n_files / MIN_BATCHES)), FILES_PER_BATCH)
        return (
            self.spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files)
            .parquet(source_path)
        )

    def for_each_batch(self, stream_df: DataFrame, handler: BatchHandler) -> None:
        """Process all available input. After a failure, ``handler`` may receive the same batch again.

        ``STATE_STORE_SETTINGS`` apply to this query only, and do not override values set on the session.
        """
        writer = stream_df.writeStream.foreachBatch(handler).option(
            "checkpointLocation", self.output.path("progress")
        )
        missing_settings = [
            name
            for name in STATE_STORE_SETTINGS
            if self.spark.conf.get(name, None) is None
        ]
        try:
            for name in missing_settings:
                self.spark.conf.set(name, STATE_STORE_SETTINGS[name])
            query = writer.trigger(availableNow=True).start()
        finally:
            for name in missing_settings:
                self.spark.conf.unset(name)
        query.awaitTermination()

    def for_each_batch_of_records(
        self, dataset: Dataset, handler: BatchHandler, each_line_once: bool
    ) -> None:
        """Stream a dataset's CSV lines, sending parsed records to ``handler`` and malformed lines to ``quarantine``.

        With ``each_line_once``, lines are deduplicated using Spark's state store. Duplicates can arrive arbitrarily
        late, so there is no watermark and the state holds two numbers per line. Handlers that tolerate duplicates
        do not need this.
        """
        lines_df = self.arrivals(dataset.lines_table, LINES_SCHEMA)
        quarantine_table = self.stored_table(
            "quarantine", csv_lines.LINE_KEY, csv_lines.distinct_lines
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with storage.cached(csv_lines.parse_lines(batch_df, dataset)) as parsed_df:
                quarantine_table.add(csv_lines.get_malformed_lines(parsed_df), batch_id)
                handler(csv_lines.records(parsed_df), batch_id)
                if each_line_once:
                    # A retried batch may skip its committed writes, but its state is only saved if it is evaluated.
                    parsed_df.count()

        self.for_each_batch(
            csv_lines.distinct_lines(lines_df) if each_line_once else lines_df,
            process_batch,
        )

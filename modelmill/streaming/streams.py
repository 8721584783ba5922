"""Helpers for reading a table as a stream, deduplicating it, and running the streaming query."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from modelmill.sources.tables import read_table

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming file source. Set a trigger interval `every`, e.g. '5 minutes', to keep running."""

    spark: SparkSession
    data_dir: str
    files_per_batch: int = 10_000
    every: str | None = None

    def read(self, table_name: str) -> DataFrame:
        """Stream a table's existing and new files, regardless of their age on arrival."""
        return (
            self.spark.readStream.schema(
                read_table(self.spark, self.data_dir, table_name).schema
            ).options(maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d")
            # A plain path must be a directory. The braces make it a glob, which can match one file.
            .parquet(f"{self.data_dir}/{table_name}.{{parquet}}")
        )

    def run(self, writer: DataStreamWriter, job_dir: str) -> None:
        """Run the streaming query, resuming from the checkpoint under `job_dir` if there is one.

        Unless the session configures a state store provider, use RocksDB to keep state on disk
        rather than on the heap.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{job_dir}/progress"
        )
        configured_provider = self.spark.conf.get(STATE_STORE_SETTING, None)
        self.spark.conf.set(
            STATE_STORE_SETTING, configured_provider or ROCKSDB_STATE_STORE_PROVIDER
        )
        try:
            query = writer.start()
        finally:
            if configured_provider is None:
                self.spark.conf.unset(STATE_STORE_SETTING)
        query.awaitTermination()


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by `key` across all micro-batches.

    Streaming `dropDuplicates` does no partial aggregation before its shuffle and would send all
    duplicates of a row to one task, so rows are first deduplicated within each Arrow batch.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            indexed_keys = (
                pa.table(batch)
                .select(key)
                .append_column("row", [np.arange(batch.num_rows)])
            )
            first_rows = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(key)

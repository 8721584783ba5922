"""Upserting micro-batches into plain Parquet."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import LongType, StructField, StructType

from modelmill.sources.files import Folder

BATCH_COLUMN = "_batch"
LIVE_BATCHES = "_live_batches"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table holding the latest row per `key`, ordered by `latest`, then batch ID.

    Each micro-batch writes only its changes to a new directory suffixed with its batch ID, then
    commits that directory to the table's manifest; replaying a batch after a restart is idempotent.
    Readers merge the directories in the manifest, which are compacted every `max_parts` batches.
    Superseded directories are retained until the next compaction for in-flight readers. They are
    then deleted if this instance wrote them; the table's owner must clean up those of earlier runs.
    """

    path: str
    schema: StructType
    key: Sequence[str]
    latest: Sequence[str] = ()
    max_parts: int = 32
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Intended as a `foreachBatch` callback."""
        spark = batch_df.sparkSession
        live_parts = self._live_parts(spark)
        if live_parts and int(live_parts[-1].rpartition("_")[2]) >= batch_id:
            # The batch is already committed, but must be evaluated to restore the streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        df = batch_df.withColumn(BATCH_COLUMN, lit(batch_id).cast("long"))
        if len(live_parts) >= self.max_parts:
            self._remove_own(spark, self._written.difference(live_parts))
            df = df.unionByName(self._parts(spark, live_parts))
            live_parts = []
        new_part = f"batch_{uuid.uuid4().hex[:8]}_{batch_id:08d}"
        self._merged(df).write.parquet(f"{self.path}/{new_part}")
        self._written.add(new_part)
        Folder.at(spark, self.path).write(
            LIVE_BATCHES, " ".join([*live_parts, new_part]).encode()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._merged(self._parts(spark, self._live_parts(spark))).drop(
            BATCH_COLUMN
        )

    def _live_parts(self, spark: SparkSession) -> list[str]:
        return (Folder.at(spark, self.path).read(LIVE_BATCHES) or b"").decode().split()

    def _remove_own(self, spark: SparkSession, parts: set[str]) -> None:
        for name in parts:
            part_dir = Folder.at(spark, f"{self.path}/{name}")
            part_dir.filesystem.delete_dir(part_dir.path)
            self._written.remove(name)

    def _parts(self, spark: SparkSession, parts: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField(BATCH_COLUMN, LongType())])
        return spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in parts)
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.key).orderBy(
            *map(desc, [*self.latest, BATCH_COLUMN])
        )
        ranked = df.withColumn("_age", row_number().over(window))
        return ranked.filter("_age = 1").drop("_age")

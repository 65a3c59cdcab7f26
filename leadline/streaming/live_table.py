"""Base class for streaming jobs: file ingestion, exactly-once micro-batch writes and checkpoint recovery."""

from __future__ import annotations

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadline.sources.deliveries import split_into_deliveries
from leadline.sources.keyed_table import KeyedTable
from leadline.sources.schemas import SCHEMAS, to_ddl
from leadline.sources.scratch import create_scratch_folder

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = threading.Lock()


class LiveTable(ABC):
    """A keyed table under ``folder`` that is updated incrementally from one source table.

    The checkpoint is stored next to the table, and each micro-batch is upserted under its batch ID.
    After a restart Spark replays the last micro-batch, which the table skips if it was already applied.
    """

    source: ClassVar[str]
    # The source columns that the job reads; the first one defines the load order.
    reads: ClassVar[tuple[str, ...]]
    keys: ClassVar[tuple[str, ...]]
    schema: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.table = KeyedTable(spark, f"{folder}/table", self.keys, self.schema)

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming query. It runs in update mode, emitting the rows changed by each micro-batch."""

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        """Upsert one micro-batch into ``table``, then update any derived tables. Must be idempotent."""
        self.table.upsert(batch_df, batch_name)

    def result(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.table.read()

    def start(
        self,
        input_path: str,
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start streaming the Parquet files under ``input_path``.

        Runs at ``trigger_interval`` (e.g. "5 minutes") if given; otherwise processes all available files and stops.
        """
        reader = self.spark.readStream.schema(
            to_ddl({name: SCHEMAS[self.source][name] for name in self.reads})
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = self.changes(
            reader.parquet(input_path, recursiveFileLookup=True)
        ).writeStream.outputMode("update")
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        with _use_rocksdb_state_store(self.spark):
            return writer.foreachBatch(self._store_once).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def catch_up(
        self, input_path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process all files that have arrived since the last run, and return the result."""
        self.start(input_path, files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def replay(self, history_df: DataFrame, num_batches: int = 3) -> DataFrame:
        """Backfill the table by streaming historical data in several batches, and return the result."""
        input_path = f"{create_scratch_folder(self.spark, 'replay')}/inbox"
        source_df = history_df.select(*self.reads)
        split_into_deliveries(source_df, self.reads[0], num_batches, input_path)
        file_count = len(
            self.spark.read.schema(source_df.schema).parquet(input_path).inputFiles()
        )
        return self.catch_up(input_path, math.ceil(file_count / num_batches))

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = str(batch_id)
        if batch_name in self.table.applied():
            # Spark commits a batch's state only when all its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        self.store(batch_df, batch_name)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any RocksDB state store settings that the session has not already set.

    A stream keeps the settings that it starts with.
    """
    with _STREAM_START_LOCK:
        unset_keys = [
            key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)

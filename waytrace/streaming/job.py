"""Base class for exactly-once streaming jobs from a landing directory to a table store."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from waytrace.schema import Table
from waytrace.sources import files
from waytrace.sources.store import TableStore
from waytrace.streaming.tables import BatchChanges


class StreamJob(ABC):
    """Incrementally update the store at ``target`` from files arriving in a landing directory.

    Spark's checkpoint, stored next to the tables, records which files belong to each micro-batch.
    The store commits the batch ID atomically with the batch's rows, so a batch replayed after a
    failure is applied only once. Late data is never dropped.
    """

    reads: Table
    output_mode = "append"
    # Whether reprocessing rows that were already applied is a no-op.
    is_idempotent = False

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.store = TableStore(spark, target)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream. Override for stateful aggregations managed by Spark."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, changes: BatchChanges) -> None:
        """Process a micro-batch and record its writes in ``changes``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed batch."""

    def start(
        self, landing_dir: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint.

        ``every`` is the trigger interval, such as ``"1 minute"``. If set, the query runs until
        stopped; otherwise it processes the available data and terminates. ``max_files`` limits
        the number of files per batch; older files are processed first.
        """
        # By default, Spark ignores files more than a week older than the newest file.
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(
                self.open(reader, files.qualify_path(self.spark, landing_dir))
            )
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.root}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._commit)
            .start()
        )

    def run(
        self, landing_dir: str, every: str | None = None, max_files: int | None = None
    ) -> DataFrame:
        """Start the stream, wait for it to terminate, and return the result."""
        self.start(landing_dir, every, max_files).awaitTermination()
        return self.result()

    def open(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        """Open the input stream: by default, Parquet files with the schema of ``reads``."""
        return reader.schema(self.reads.schema).parquet(landing_dir)

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        last_batch_id = self.store.last_batch
        if last_batch_id is None or batch_id > last_batch_id or self.is_idempotent:
            changes = BatchChanges(self.store, batch_id)
            self.apply(batch, changes)
            changes.commit()
        elif batch_id == last_batch_id:
            # Already committed, but Spark's state store only advances if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the checkpoint in {self.store.root} is older than its tables"
            )

"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from larder.sources.retention import STREAM_CHECKPOINT
from larder.sources.scratch import scratch_scope


class StreamJob(ABC):
    """Incrementally update tables under ``folder`` from a stream.

    Spark's checkpoint in the same folder tracks processed input. On restart, Spark replays the
    last micro-batch with the same batch id. Writes are idempotent because the tables overwrite a
    replayed batch, which gives exactly-once semantics.
    """

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``store``.

        Spark cannot prune columns across ``foreachBatch``, so unused ones must be dropped here.
        """
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._store_and_tidy)
            .option("checkpointLocation", f"{self.folder}/{STREAM_CHECKPOINT}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all pending input and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def _store_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            self.store(batch, batch_id)

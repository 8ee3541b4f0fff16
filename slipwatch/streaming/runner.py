"""Base class for streaming jobs: starts the query and processes all available input."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming job that writes micro-batches to tables under ``output_dir``.

    Spark replays the last batch on restart, so ``write_batch`` must be idempotent, regardless of
    where an earlier attempt was interrupted.
    """

    output_mode = "append"

    def __init__(self, output_dir: str):
        self.output_dir = output_dir

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's output tables."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process the available input and stop, or poll at ``interval`` (e.g. ``"5 minutes"``)."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir}/progress")
            .foreachBatch(self.write_batch)
        )
        triggered_writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return triggered_writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, then return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

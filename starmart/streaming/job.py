"""Base class for streaming jobs, with checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.relational import union_all
from starmart.sources.scratch import scratch_scope


class StreamJob(ABC):
    """Incrementally maintains a table under ``folder`` from a stream.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Every job commits
    its results under that ID and skips what is already committed, so no row is lost or duplicated.
    Watermarks are not used, because a correction may apply to a record of any age.

    The result of :meth:`table` stays readable for ``retained_batches`` more batches. After that,
    the job deletes the superseded records and totals it wrote; None retains them indefinitely.
    """

    output_mode = "append"
    retained_batches: int | None = 24

    def __init__(self, folder: str):
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the stream that feeds :meth:`absorb`; by default, the union of the raw inputs."""
        return union_all(streams)

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored table."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the stored table as of the last committed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval ``every``, such as ``"5 minutes"``.

        Without an interval, process all available input and stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(scratch_scope()(self.absorb))
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the table."""
        self.start(*streams).awaitTermination()
        return self.table()


def drain(batch_df: DataFrame) -> None:
    """Write a stateful query's replayed batch to the noop sink so Spark updates its state store."""
    batch_df.write.format("noop").mode("overwrite").save()

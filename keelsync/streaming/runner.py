"""Start, drain and restart streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keelsync.defaults import POLL_INTERVAL
from keelsync.sources.folders import Folder


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler.

    Spark commits a micro-batch to `checkpoint` only after `apply` returns, and on restart replays
    an uncommitted batch with the same ID. `apply` must therefore be idempotent, and can raise to
    stop the query without committing the batch.
    """

    stream: DataFrame
    apply: Callable[[DataFrame, str], None]
    checkpoint: Folder
    output_mode: str = "append"

    def poll(self, interval: timedelta = POLL_INTERVAL) -> StreamingQuery:
        """Start a query that processes new data every `interval` until it is stopped."""
        milliseconds = interval // timedelta(milliseconds=1)
        return self._start(processingTime=f"{milliseconds} milliseconds")

    def drain(self) -> None:
        """Resume from the checkpoint, process all available data, then stop."""
        self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A query keeps its ID across restarts, but gets a new one with a new checkpoint.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.apply(batch_df, f"{query_id}/{batch_id}")

        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        return (
            writer.option("checkpointLocation", self.checkpoint.path)
            .trigger(**trigger)
            .start()
        )

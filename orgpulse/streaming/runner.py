"""Shared helpers for streaming a source table and updating output tables."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgpulse.functions.events import EXTRACTED_AT
from orgpulse.models.staging import EVENT_VERSION_COLUMNS
from orgpulse.sinks.files import Folder
from orgpulse.sinks.scratch import scratch_scope
from orgpulse.sinks.table import Dates, Table
from orgpulse.workspace import Workspace

# The streams do not need an event's team ID or its large JSON properties column.
_DELIVERY_COLUMNS = (*EVENT_VERSION_COLUMNS, EXTRACTED_AT, "_airbyte_meta")


class CheckpointMismatchError(RuntimeError):
    """A table of running totals was fed from another checkpoint, whose batches were different."""


@dataclass(frozen=True)
class BatchId:
    """A micro-batch identifier. Batch numbers are only unique within a stream's checkpoint."""

    stream_id: str
    number: int

    def notes(self) -> dict:
        return {"stream_id": self.stream_id, "batch_id": self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch was already committed to the table before a restart."""
        notes = table.notes()
        if notes.get("stream_id", self.stream_id) != self.stream_id:
            raise CheckpointMismatchError(
                f"{table.path} was counted under another checkpoint: "
                "restore that checkpoint, or count into a new target"
            )
        return notes.get("batch_id", -1) >= self.number


BatchHandler = Callable[[DataFrame, BatchId], object]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a stream.

    Without ``interval``, the stream processes the available files and stops. With one, such as
    ``"5 minutes"``, it keeps running. Either way, a batch reads at most ``files_per_batch`` files.
    """

    files_per_batch: int = 10_000
    interval: str | None = None

    def trigger(self) -> dict:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


def run_stream(
    workspace: Workspace,
    name: str,
    batch_handler: BatchHandler,
    trigger_config: TriggerConfig,
    source: str = "product_events",
    columns: Sequence[str] = _DELIVERY_COLUMNS,
) -> None:
    """Call ``batch_handler`` on each new micro-batch of ``source``, resuming from the checkpoint.

    Scratch tables are removed after each batch.
    """
    checkpoint = Folder(workspace.spark, workspace.tables.stream_checkpoint(name))

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        if source == "product_events":
            batch_df = workspace.without_erased_events(batch_df)
        with scratch_scope():
            batch_handler(
                batch_df,
                BatchId(
                    json.loads(checkpoint.read_text("metadata"))["id"], batch_number
                ),
            )

    query = (
        workspace.sources.stream(
            source, maxFilesPerTrigger=trigger_config.files_per_batch
        )
        .select(*columns)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger_config.trigger())
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def add_counts(
    table: Table, counts: DataFrame, notes: dict, dates: Dates | None = None
) -> None:
    """Add ``counts``, which must fall within ``dates``, to the table's running totals by key."""
    if table.exists():
        sums = [
            F.sum(name).alias(name) for name in counts.columns if name not in table.key
        ]
        counts = table.read(dates).unionByName(counts).groupBy(*table.key).agg(*sums)
    table.replace(counts, dates, notes)

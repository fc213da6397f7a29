"""Exactly-once writes from a stream to stored tables."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from caremart.sources.scratch import materialize, scratch_scope
from caremart.sources.table import CommitMetadata, Table


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes.

    After a failure Spark retries the last batch. Each table commits the batch ID together with its
    rows, so a retry skips the tables that already committed the batch and writes to the rest.
    """

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def marks(self) -> CommitMetadata:
        """Commit metadata recording that this batch has been written to a table."""
        return {self.stream_id: self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return True if the table has not committed this batch yet."""
        return table.mark(self.stream_id, -1) < self.number

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the stored rows, or return ``df`` as is if the batch is already committed."""
        return table.append(df, self.marks) if self.is_new_to(table) else df

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        key_columns: Sequence[str],
        partitions: Iterable | None = None,
    ) -> None:
        """Upsert ``df`` on ``key_columns`` unless the batch is already committed. Unaffected files are kept."""
        if self.is_new_to(table):
            df = materialize(df)
            table.swap(df.select(*key_columns), df, partitions, self.marks)


def for_each_batch(
    stream: DataFrame, checkpoint: str, batch_handler: Callable[[MicroBatch], object]
) -> DataStreamWriter:
    """Return a writer that passes each batch to ``batch_handler``. The caller sets a trigger and starts it."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint's batch 0 is not mistaken for an old one.
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            batch_handler(MicroBatch(batch_df, f"stream {stream_id}", batch_id))

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        write_batch
    )

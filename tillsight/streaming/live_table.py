"""A stored table that is incrementally updated from a stream.

Each micro-batch is reduced to one row per key and upserted with its batch ID. The stored table is the only state, so
late data is never dropped, memory doesn't grow with the number of keys, and replayed batches are detected and skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillsight.sources.files import join_path
from tillsight.sources.keyed_table import KeyedTable
from tillsight.sources.schemas import get_table_schema
from tillsight.sources.workspace import scratch_scope


def read_table_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``landing_dir`` as a stream, using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(get_table_schema(table_name))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


@dataclass(frozen=True)
class LiveTable:
    """A target ``table`` maintained by streaming upserts from the input table ``source``.

    ``reduce_batch`` turns a micro-batch into the rows to upsert; ``finish`` optionally transforms stored rows on read.
    """

    source: str
    table: KeyedTable
    reduce_batch: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] | None = None

    def follow(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query, triggering every ``interval`` (e.g. "1 minute").

        If ``interval`` is None, process all available data and stop. The checkpoint is stored inside the table's
        folder because neither is valid without the other.
        """
        writer = stream_df.writeStream.foreachBatch(self.apply_batch)
        writer = (
            writer.trigger(availableNow=True)
            if interval is None
            else writer.trigger(processingTime=interval)
        )
        return writer.option(
            "checkpointLocation", join_path(self.table.path, "checkpoint")
        ).start()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, skipping it if it has already been committed."""
        with scratch_scope():
            self.table.upsert(self.reduce_batch(batch_df), batch_id)

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        df = self.table.read()
        return df if self.finish is None else self.finish(df)

"""Base class and helpers for streaming jobs: feed ingestion, exactly-once processing and checkpoint recovery."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from accessgov.session import configured
from accessgov.sources.schemas import TABLE_SCHEMAS
from accessgov.sources.workspace import scratch_scope
from accessgov.stores.tables import DailyTable

# RocksDB keeps state on disk and each batch checkpoints only its changelog, so growing state does not slow batches.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, schema: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark skips files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def get_distinct_dates(df: DataFrame, time_col: Column | str) -> list[date]:
    """Return the distinct dates in ``time_col``."""
    return [day for (day,) in df.select(to_date(time_col)).distinct().collect()]


def get_min_date(df: DataFrame, time_col: Column) -> date:
    """Return the earliest date in ``time_col``, or ``date.max`` if there are no rows."""
    return df.agg(F.min(to_date(time_col))).first()[0] or date.max


def append_new_rows(
    table: DailyTable, batch_id: int, df: DataFrame, id_column: str
) -> DataFrame:
    """Deduplicate the rows, append those whose id is not yet in the table, and return the appended rows.

    A redelivered row is an exact duplicate with the same date, so only the batch's date partitions are scanned.
    """
    days = get_distinct_dates(df, table.day_column)
    table.append(
        batch_id, df.distinct().join(table.read(batch_id, days), id_column, "left_anti")
    )
    return table.added_in(batch_id, days)


class FeedJob(ABC):
    """A streaming job that stores its checkpoint and tables in one directory and can be safely stopped at any point."""

    feeds: tuple[str, ...] = ("connection_updates",)

    def __init__(self, spark: SparkSession, job_dir: str):
        self._spark = spark
        self._progress = f"{job_dir}/progress"

    def events(self, *streams: DataFrame) -> DataFrame:
        """Combine the input streams, one per entry in ``feeds``, into the single stream that the job processes."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. Batch ids start at 1; the last batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def pass_time(self) -> None:
        """Run time-based work that is due even when no rows arrive. No-op by default."""

    def catch_up(self, feeds_dir: str, files_per_batch: int | None = None) -> None:
        """Process all files added to ``<feeds_dir>/<feed>`` since the last run, then stop."""
        self._start(feeds_dir, files_per_batch, availableNow=True).awaitTermination()
        with scratch_scope():
            self.pass_time()

    def follow(
        self, feeds_dir: str, interval_seconds: int, files_per_batch: int | None = None
    ) -> None:
        """Process new files at the given trigger interval until the query is stopped."""
        query = self._start(
            feeds_dir, files_per_batch, processingTime=f"{interval_seconds} seconds"
        )
        try:
            while not query.awaitTermination(interval_seconds):
                with scratch_scope():
                    self.pass_time()
        finally:
            query.stop()

    def _take_batch(self, batch_df: DataFrame, epoch_id: int) -> None:
        with scratch_scope():
            self.process(batch_df, epoch_id + 1)

    def _start(
        self, feeds_dir: str, files_per_batch: int | None, **trigger_options
    ) -> StreamingQuery:
        streams = (
            read_file_stream(
                self._spark, TABLE_SCHEMAS[feed], f"{feeds_dir}/{feed}", files_per_batch
            )
            for feed in self.feeds
        )
        writer = (
            self.events(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._take_batch)
        )
        with configured(self._spark, _STATE_STORE_CONF):
            return (
                writer.option("checkpointLocation", self._progress)
                .trigger(**trigger_options)
                .start()
            )

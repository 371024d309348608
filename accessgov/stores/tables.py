"""Parquet tables updated in batches, which are numbered consecutively from 0 or 1.

Each batch is written to its own folders and becomes visible only once its commit marker exists. A job that fails
midway therefore leaves the table unchanged, and a replayed batch is skipped. A job that derives batch ``n`` from a
read with ``before=n`` gets the same input on every retry.

Reads never list the full batch history, and date-filtered reads open only the matching partitions. Each table supports
a single writer at a time. Folders superseded by a later snapshot are left to the storage system's retention policy.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_date
from pyspark.sql.types import StructType

from accessgov.scale.key_sets import KeySet, match
from accessgov.sources.filesystem import Location
from accessgov.sources.workspace import materialize, get_overwrite_writer

_COMPLETE = "_COMPLETE"

# Compact a keyed table into a new snapshot once every read would have to merge this many change batches.
CHANGES_PER_SNAPSHOT = 50


def _find_next_batch_number(is_committed: Callable[[int], bool]) -> int:
    """Return the batch number after the last committed one, using exponential search."""
    if not is_committed(1):
        return int(is_committed(0))
    lower_bound = 1
    while is_committed(2 * lower_bound):
        lower_bound *= 2
    return bisect_left(
        range(2 * lower_bound),
        True,
        lower_bound + 1,
        key=lambda batch: not is_committed(batch),
    )


def _list_partition_dates(folder: Location, partition_column: str) -> list[date]:
    partition_specs = (name.partition("=") for name in folder.names())
    return sorted(
        date.fromisoformat(day)
        for name, _, day in partition_specs
        if name == partition_column
    )


def _read_batches(
    spark: SparkSession, path: str, schema: str, folders: Sequence[str]
) -> DataFrame:
    """Read the given folders of a table, including the ``batch`` partition column."""
    reader = spark.read.schema(f"{schema}, batch bigint")
    df = (
        reader.option("basePath", path).parquet(*folders)
        if folders
        else reader.parquet().limit(0)
    )
    return df.select(*StructType.fromDDL(schema).names, "batch")


class BatchFolders:
    """Reads and writes the ``batch=n`` partitions under a base path."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def has(self, batch: int) -> bool:
        """Return whether the batch is committed."""
        return self._marker(batch).exists()

    def numbers(self) -> list[int]:
        """List all committed batch numbers in ascending order. Intended for tables with few batches."""
        markers = Location(self._spark, self._path).glob(f"batch=*/{_COMPLETE}")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def write(self, batch: int, rows: DataFrame, day: Column | None = None) -> None:
        """Write a batch, partitioned by ``day`` if given. Does nothing if the batch is already committed."""
        if not self.has(batch):
            rows = rows.select(*StructType.fromDDL(self._schema).names)
            folder = self._folder(batch)
            if day is None:
                get_overwrite_writer(rows, folder).parquet(folder)
            else:
                rebalanced_df = rows.withColumn("day", day).hint("rebalance", "day")
                get_overwrite_writer(rebalanced_df, folder).partitionBy("day").parquet(
                    folder
                )
            self._marker(batch).write_text("")

    def read(self, batches: Iterable[int], since: date | None = None) -> DataFrame:
        """Read batches with their ``batch`` column. For batches partitioned by day, ``since`` prunes earlier days."""
        folders = list(map(self._folder, batches))
        if since is not None:
            days = {
                folder: _list_partition_dates(Location(self._spark, folder), "day")
                for folder in folders
            }
            folders = [
                f"{folder}/day={day}"
                for folder in folders
                for day in days[folder]
                if day >= since
            ]
        return _read_batches(self._spark, self._path, self._schema, folders)

    def _folder(self, batch: int) -> str:
        return f"{self._path}/batch={batch}"

    def _marker(self, batch: int) -> Location:
        return Location(self._spark, f"{self._folder(batch)}/{_COMPLETE}")


class DailyTable:
    """An append-only table partitioned by the date in ``day_column`` and then by batch."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day_column: str = "day"
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self.day_column = day_column

    def days(self) -> list[date]:
        """List the partition dates in ascending order."""
        return _list_partition_dates(Location(self._spark, self._path), self.day_column)

    def append(self, batch: int, rows: DataFrame) -> None:
        """Append rows. Does nothing if the batch is already committed."""
        if not self._marker(batch).exists():
            batch_df = rows.select(
                *StructType.fromDDL(self._schema).names, lit(batch).alias("batch")
            )
            writer = batch_df.hint("rebalance", self.day_column).write.partitionBy(
                self.day_column, "batch"
            )
            # Dynamic partition overwrite replaces only the output of a failed attempt at the same batch.
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self._path)
            self._marker(batch).write_text("")

    def read(
        self, before: int | None = None, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to batches earlier than ``before`` and to the given ``days``."""
        before = (
            _find_next_batch_number(lambda batch: self._marker(batch).exists())
            if before is None
            else before
        )
        selected_days = (
            self.days() if days is None else sorted(set(days).intersection(self.days()))
        )
        df = _read_batches(
            self._spark,
            self._path,
            self._schema,
            list(map(self._folder, selected_days)),
        )
        return df.filter(col("batch") < before).drop("batch")

    def added_in(self, batch: int, days: Iterable[date]) -> DataFrame:
        """Return the rows that a committed batch appended to the given date partitions."""
        folders = (f"{self._folder(day)}/batch={batch}" for day in days)
        existing_folders = [
            folder for folder in folders if Location(self._spark, folder).exists()
        ]
        return _read_batches(
            self._spark, self._path, self._schema, existing_folders
        ).drop("batch")

    def _folder(self, day: date) -> str:
        return f"{self._path}/{self.day_column}={day}"

    def _marker(self, batch: int) -> Location:
        return Location(self._spark, f"{self._path}/{_COMPLETE}/batch={batch}")


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent change batches.

    Write cost depends only on the batch size. Key comparison is null-safe. Tables that hold history should pass
    ``day``, the last date on which each row is relevant; snapshots are then partitioned by it so that reads can prune
    older partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        day: Column | None = None,
    ):
        self._snapshots = BatchFolders(spark, f"{path}/snapshots", schema)
        self._changes = BatchFolders(
            spark, f"{path}/changes", f"{schema}, removed boolean"
        )
        self._key = list(key)
        self._day = (
            None
            if day is None
            else coalesce(to_date(day), lit(date.max.isoformat()).cast("date"))
        )

    def next_batch(self) -> int:
        """Return the batch number after the last committed one, or 0 if the table has never been written."""
        return _find_next_batch_number(
            lambda batch: self._changes.has(batch) or self._snapshots.has(batch)
        )

    def replace(self, batch: int, rows: DataFrame) -> None:
        """Replace the table contents with a snapshot of ``rows``, unless this batch already has a snapshot."""
        self._snapshots.write(batch, rows, self._day)

    def align(self, rows: DataFrame) -> None:
        """Sync the table to ``rows`` by writing only the differences, if any, as the next batch."""
        if (batch := self.next_batch()) == 0:
            self.replace(batch, rows)
            return
        stored_df = self.read()
        union_df = rows.select(*stored_df.columns, lit(1).alias("sign")).union(
            stored_df.withColumn("sign", lit(-1))
        )
        diff_df = materialize(
            union_df.groupBy(*stored_df.columns)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0")
        )
        if not diff_df.isEmpty():
            self.upsert(
                batch, diff_df.filter("sign > 0"), withdrawn=diff_df.filter("sign < 0")
            )

    def upsert(
        self, batch: int, rows: DataFrame, withdrawn: DataFrame | None = None
    ) -> None:
        """Insert or update rows, unless the batch is already committed.

        Keys in ``withdrawn`` are deleted unless they also appear in ``rows``.
        """
        changes_df = rows.withColumn("removed", lit(False))
        if withdrawn is not None:
            deletes_df = match(
                withdrawn.select(*self._key), rows.select(*self._key), "left_anti"
            )
            changes_df = changes_df.unionByName(
                deletes_df.withColumn("removed", lit(True)), allowMissingColumns=True
            )
        self._changes.write(batch, changes_df)
        snapshot, change_batches = self._layers(batch + 1)
        # The first batch is often a backfill, so compact it into date partitions immediately.
        if len(change_batches) >= CHANGES_PER_SNAPSHOT or (
            self._day is not None and not snapshot
        ):
            self.replace(batch, self.read(before=batch + 1))

    def read(
        self,
        before: int | None = None,
        among: DataFrame | None = None,
        since: date | None = None,
    ) -> DataFrame:
        """Read the current state of the table, or its state prior to batch ``before``.

        ``among`` holds some or all of the key columns and restricts the result to matching rows. The filter is applied
        at the scans, so a lookup of a few keys shuffles no other rows. ``since`` excludes rows from earlier days.
        The snapshot shuffle is mostly limited to rows that have changed since the snapshot was written.
        """
        key_filter = None if among is None else KeySet(among)

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return rows if key_filter is None else key_filter.kept_in(rows)

        snapshot, change_batches = self._layers(
            self.next_batch() if before is None else before
        )
        base_df = filter_by_keys(self._snapshots.read(snapshot, since)).drop("batch")
        if not change_batches:
            return base_df
        changes_df = filter_by_keys(self._changes.read(change_batches))
        upserts_df = (
            self._latest(changes_df, change_batches)
            .filter(~col("removed"))
            .select(*base_df.columns)
        )
        if since is not None:
            upserts_df = upserts_df.filter(self._day >= since.isoformat())
        changed_keys = changes_df.select(*self._key)
        unchanged_df = (
            KeySet(changed_keys).dropped_from(base_df)
            if among is None
            else match(base_df, changed_keys, "left_anti")
        )
        return unchanged_df.unionByName(upserts_df)

    def changes(self, batches: range) -> DataFrame:
        """Return the latest row and ``removed`` flag for each key in the given committed change batches."""
        return self._latest(self._changes.read(batches), batches).drop("batch")

    def _latest(self, changes_df: DataFrame, batches: Sequence[int]) -> DataFrame:
        if len(batches) <= 1:
            return changes_df
        values = struct(*(name for name in changes_df.columns if name not in self._key))
        return (
            changes_df.groupBy(*self._key)
            .agg(max_by(values, "batch").alias("row"))
            .select(*self._key, "row.*")
        )

    def _layers(self, before: int) -> tuple[list[int], list[int]]:
        """Return the batch numbers of the latest snapshot, if any, and of the change batches after it."""
        change_batches = []
        for batch in reversed(range(before)):
            if self._snapshots.has(batch):
                return [batch], change_batches
            if self._changes.has(batch):
                change_batches.append(batch)
        return [], change_batches

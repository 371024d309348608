"""Write outputs and checkpoint intermediate results so that they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from accessgov.errors import GovernanceError, OutputError
from accessgov.scale.concurrency import parallel_map
from accessgov.session import configured
from accessgov.sources.filesystem import Location, TemporaryFolder

# Name prefixes of the entries a Spark write creates: data files, partition directories and committer files.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-|\w+=|_SUCCESS|_temporary|_started_|_committed_|__magic|spark-staging-)"
)

# Parquet codec for large, text-heavy scratch tables, which it compresses much better than Spark's default.
HIGH_COMPRESSION_CODEC = "zstd"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a session on one machine may do without the setting. It uses that machine's temporary folder, in which
    nothing stays behind, and the session's own settings are left as they are.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise GovernanceError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in the checkpoint directory, deleted when its :func:`scratch_scope` or the app ends."""
    return str(_create_scoped_temp_folder(spark))


def _create_scoped_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    if (scope := _scope.get()) is not None:
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit. Results must be written elsewhere."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def get_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that fully overwrites ``path``. Raises ``OutputError`` if it holds anything but Spark output."""
    for name in Location(rows.sparkSession, path).names():
        if not _SPARK_OUTPUT_PATTERN.match(name):
            raise OutputError(
                f"{path} cannot be replaced, because {name} is no part of an earlier output"
            )
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def save(rows: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    get_overwrite_writer(rows, path).parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_all(
    spark: SparkSession, dfs_by_path: Mapping[str, DataFrame], codec: str | None = None
) -> list[DataFrame]:
    """Run :func:`save` concurrently for several independent DataFrames."""
    return parallel_map(
        spark, lambda path: save(dfs_by_path[path], path, codec), dfs_by_path
    )


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write a DataFrame to the checkpoint directory to truncate its lineage and give the planner its actual size."""
    return save(rows, f"{create_scratch_folder(rows.sparkSession)}/rows", codec)


def materialize_all(*dfs: DataFrame, codec: str | None = None) -> list[DataFrame]:
    """Like :func:`materialize`, but for several independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    return save_all(
        spark, {f"{create_scratch_folder(spark)}/rows": df for df in dfs}, codec
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes each write's shuffle files as soon as the write completes."""
    return configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


class RollingCheckpoint:
    """Checkpoints successive steps, keeping only the latest result so that disk usage stays bounded."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: TemporaryFolder | None = None

    def advance(self, step: Callable[[], DataFrame]) -> DataFrame:
        """Checkpoint the result of ``step`` and delete its scratch tables, shuffle files and the prior checkpoint."""
        folder = _create_scoped_temp_folder(self._spark)
        with scratch_scope(), eager_shuffle_cleanup(self._spark):
            checkpointed_df = save(step(), f"{folder}/rows")
        if self._latest is not None:
            self._latest.remove()
        self._latest = folder
        return checkpointed_df


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and delete its intermediate data."""
    return RollingCheckpoint(spark).advance(compute)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame while several outputs are written from it. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

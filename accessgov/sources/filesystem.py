"""File utilities for any file system Spark can read: local, HDFS or an object store."""

import uuid

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A path or URI, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self._text}/{name}")

    def uri_path(self) -> str:
        """Return the absolute, URI-encoded path."""
        return self._system.makeQualified(self._path).toUri().getRawPath()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """List a directory's entry names, or a file's own name. The list is empty if the path does not exist."""
        return (
            [entry.getPath().getName() for entry in self._system.listStatus(self._path)]
            if self.exists()
            else []
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a glob pattern."""
        matches = self._system.globStatus((self / pattern)._path) or []
        return [match.getPath().toString() for match in matches]

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class TemporaryFolder(Location):
    """A uniquely named directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/accessgov-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def first_file_has_columns(df: DataFrame) -> bool:
    """Return whether the footer of the first Parquet input file lists all columns of ``df``, without running a job.

    Returns False if there are no input files.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return False
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(files[0])
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    file_schema = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), path)
        .getFileMetaData()
        .getSchema()
    )
    return all(map(file_schema.containsField, df.columns))

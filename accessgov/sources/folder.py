"""A directory of sources, each either a Parquet table or a manually maintained file."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from accessgov.errors import SourceError
from accessgov.policy import FieldRules, RemediationRules
from accessgov.sources import rules
from accessgov.sources.csv_files import read_source_csv
from accessgov.sources.filesystem import Location
from accessgov.sources.registry import read_registry
from accessgov.sources.schemas import APP_COLUMNS, CONNECTION_COLUMNS
from accessgov.sources.tables import read_table_strict, table_path


@dataclass(frozen=True)
class FileNames:
    """Names of the manually maintained source files. Either CSV source may also be a directory of files."""

    inventory: str = "app_inventory.csv"
    log: str = "connection_log.csv"
    registry: str = "iam_products.json"
    policy: str = "policy.yaml"


class SourceFolder:
    """Reads ``<table>.parquet`` if it exists, falling back to the CSV, JSON or YAML file."""

    def __init__(self, spark: SparkSession, path: str, names: FileNames = FileNames()):
        self._spark = spark
        self._path = path
        self._names = names

    def table(self, name: str) -> DataFrame:
        """Read a raw source with its declared schema, failing if a declared column is missing."""
        if self._has_table(name):
            return read_table_strict(self._spark, self._path, name)
        match name:
            case "app_inventory":
                return read_source_csv(
                    self._spark, self._file(self._names.inventory), APP_COLUMNS
                )
            case "connection_log":
                return read_source_csv(
                    self._spark, self._file(self._names.log), CONNECTION_COLUMNS
                )
            case "iam_products":
                return read_registry(self._spark, self._file(self._names.registry))
        raise SourceError(f"there is no table {table_path(self._path, name)}")

    def remediation_rules(self) -> RemediationRules:
        """Load the remediation deadline policy."""
        if self._has_table("remediation_rules"):
            return rules.remediation_rules_from_table(self.table("remediation_rules"))
        return rules.remediation_rules_from_policy(
            rules.read_policy(self._spark, self._file(self._names.policy))
        )

    def field_rules(self) -> FieldRules:
        """Load the field ownership rules."""
        if self._has_table("field_rules"):
            return rules.field_rules_from_table(self.table("field_rules"))
        return rules.field_rules_from_policy(
            rules.read_policy(self._spark, self._file(self._names.policy))
        )

    def version(self) -> str:
        """Return a fingerprint of the path, size and modification time of all inventory, log, registry and policy files."""
        files = {
            "app_inventory": self._names.inventory,
            "connection_log": self._names.log,
            "iam_products": self._names.registry,
            "remediation_rules": self._names.policy,
        }
        paths = [
            (
                table_path(self._path, name)
                if self._has_table(name)
                else self._file(files[name])
            )
            for name in files
        ]
        files_df = self._spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return str(
            files_df.agg(
                bit_xor(xxhash64("path", "length", "modificationTime"))
            ).first()[0]
        )

    def _has_table(self, name: str) -> bool:
        return Location(self._spark, table_path(self._path, name)).exists()

    def _file(self, name: str) -> str:
        path = f"{self._path}/{name}"
        if not Location(self._spark, path).exists():
            raise SourceError(f"there is no file {path}")
        return path

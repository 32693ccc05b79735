"""A directory-based warehouse and the interface shared by all table stores."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from latemile.schema import DECLARED_TABLES
from latemile.session import run_concurrently
from latemile.sources.commits import CommitLog
from latemile.sources.files import Location
from latemile.sources.scratch import scratch_folder
from latemile.sources.stored_tables import StoredTable


class TableStore(Protocol):
    """The interface that a job's source and target must implement."""

    spark: SparkSession

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    def read(self, name: str) -> DataFrame:
        """Read the full table."""

    def replace(self, name: str, df: DataFrame) -> int:
        """Overwrite the table with `df` and return the number of rows written."""


class Warehouse:
    """A directory of Parquet tables.

    Tables written by jobs are stored in `<name>/`; all others are read from `<name>.parquet`. The
    output directory of a validated load resolves to its latest published set of tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        latest_commit = CommitLog(spark, str(folder)).latest()
        self.spark = spark
        self.folder = latest_commit.path if latest_commit else str(folder)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse that is deleted when the application exits."""
        return cls(spark, scratch_folder(spark).path)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, indexed: bool = False) -> StoredTable:
        return StoredTable(self.spark, self.path(name), indexed)

    def exists(self, name: str) -> bool:
        return (
            self.table(name).exists()
            or Location(self.spark, self.path(f"{name}.parquet")).exists()
        )

    def read(self, name: str) -> DataFrame:
        table_spec = DECLARED_TABLES.get(name)
        if self.table(name).exists():
            df = self.table(name).read()
            return df.select(table_spec.columns) if table_spec else df
        reader = (
            self.spark.read.schema(table_spec.schema) if table_spec else self.spark.read
        )
        return reader.parquet(self.path(f"{name}.parquet"))

    def replace(self, name: str, df: DataFrame) -> int:
        return self.table(name).replace(df)


def replace_all(target: TableStore, tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Overwrite several tables concurrently and return the number of rows written to each."""
    row_counts = run_concurrently(
        target.spark, lambda name: target.replace(name, tables[name]), tables
    )
    return dict(zip(tables, row_counts))

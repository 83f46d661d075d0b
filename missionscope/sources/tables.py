"""The raw extracts, read from a folder of Parquet tables.

Each table sits in ``<folder>/<name>.parquet`` (a file or a folder of part
files). Only the declared columns are read, so Parquet column pruning and
predicate pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from missionscope import schemas


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    Declaring the schema skips footer-based schema inference and reads
    exactly the declared columns; any other columns of the files are ignored.
    """
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(folder, name))


@dataclass
class RawTables:
    """Lazily read raw extracts of one folder."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.RAW_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def replacing(self, **tables: DataFrame) -> "RawTables":
        """The same extracts with some tables given, e.g. read from another format or date."""
        return RawTables(self.spark, self.folder, {**self._cache, **tables})

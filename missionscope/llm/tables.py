"""Reading the text tables: only the columns an operator needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from missionscope.sources.tables import table_path


def read_columns(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one Parquet table; any others are not read."""
    return spark.read.parquet(table_path(folder, table)).select(*columns)


def fold(key: str, folds: int) -> Column:
    """A stable fold number from the CRC-32 of the key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds

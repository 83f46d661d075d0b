"""Versioned output sets: publish several tables together, or not at all.

A job writes every output of one run into a fresh version folder
``<root>/v=<version>/<name>`` and, once all of them are complete, appends a
commit record under ``<root>/_commits``. Readers resolve an output through
the newest commit, so

* each output is replaced wholesale by the next committed run;
* a run stopped at any point leaves no visible partial output: its folder is
  never committed and the previous run stays current;
* restarting simply runs again into a new version.

Nothing is ever deleted: the files of older versions stay where they are
until an operator removes them. The commit record is written by a Spark job,
whose own output commit makes the record appear whole or not at all.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from missionscope.session import configured_dir, shared_dir

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType(), False),
        T.StructField("output", T.StringType(), False),
        T.StructField("n_rows", T.LongType(), False),
        T.StructField("format", T.StringType(), False),
        T.StructField("committed_ns", T.LongType(), True),
    ]
)


def new_version() -> str:
    """Sortable by time of creation, unique across concurrent runs."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def default_root(spark: SparkSession, job: str) -> str:
    """Where a job writes when no output folder is given.

    The place depends only on the configured folder, so a job started in a new
    session replaces what it published before.
    """
    return f"{(configured_dir(spark) or shared_dir(spark)).rstrip('/')}/missionscope/{job}"


class OutputSet:
    """The outputs of one run of a job, published together by :meth:`commit`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = new_version()
        self.written: dict[str, tuple[int, str]] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/v={self.version}/{name}"

    def write(self, name: str, df: DataFrame, fmt: str = "parquet", **options) -> int:
        """Write one output of this run and return its row count."""
        path = self.path(name)
        # The row count is collected while the rows are written (an observed
        # metric merged from successful tasks only), so no second job reads
        # the output back just to count it.
        observed = Observation(f"rows_{name}")
        counted = df.observe(observed, F.count(F.lit(1)).alias("n_rows"))
        counted.write.mode("errorifexists").format(fmt).options(**options).save(path)
        n_rows = int(observed.get["n_rows"])
        self.written[name] = (n_rows, fmt)
        return n_rows

    def commit(self) -> None:
        now = time.time_ns()  # the run that commits last is the current one
        rows = [(self.version, name, n, fmt, now) for name, (n, fmt) in self.written.items()]
        record = self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
        record.write.mode("errorifexists").json(f"{self.root}/_commits/{self.version}")

    def counts(self, order: list[str] | None = None) -> DataFrame:
        names = order or list(self.written)
        rows = [(name, self.written[name][0]) for name in names]
        return self.spark.createDataFrame(rows, "output string, n_rows bigint")


def commits(spark: SparkSession, root: str) -> DataFrame | None:
    """All commit records under ``root``, or None when no run has committed."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(f"{root.rstrip('/')}/_commits/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version under ``root``, or None."""
    log = commits(spark, root)
    if log is None:
        return None
    row = log.agg(F.max(F.struct("committed_ns", "version")).getField("version")).first()
    return row[0] if row else None


def read_latest(spark: SparkSession, root: str, name: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    """Read one output of the newest committed run under ``root``."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed run under {root}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{root.rstrip('/')}/v={version}/{name}")

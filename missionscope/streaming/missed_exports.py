"""Alarms for offices that miss several exports in a row, kept right while exports arrive in any order.

Whether an office missed an export depends on the dates of all exports, and a late
row can end, split or withdraw an alarm. So the stream keeps what never has to be
taken back: which office was in which export. Each batch adds its own pairs to that
register and derives the alarms from the whole of it. A register row is an id
and a date, once per batch that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from missionscope import schemas
from missionscope.plans.exports import numbered_dates
from missionscope.sources.outputs import OutputSet, commits, latest_version, read_latest
from missionscope.sources.tables import table_path
from missionscope.streaming.incremental import parquet_stream, stream_folders

DEFAULT_MIN_MISSED = 2

SEEN = T.StructType([T.StructField("office_id", T.StringType()), T.StructField("extract_date", T.DateType())])
ALARMS = T.StructType(
    [
        T.StructField("office_id", T.StringType()),
        T.StructField("last_seen", T.DateType()),
        T.StructField("n_missed", T.LongType()),
        T.StructField("back_on", T.DateType()),
    ]
)


def missed_exports(seen: DataFrame, min_missed: int = DEFAULT_MIN_MISSED) -> DataFrame:
    """Each run of at least ``min_missed`` exports that an office misses after one that had it.

    ``seen(office_id, extract_date)`` may repeat rows; its dates are the exports.
    """
    dates = numbered_dates(seen)
    placed = seen.distinct().join(dates, "extract_date")
    by_date = Window.partitionBy("office_id").orderBy("place")
    n_dates = dates.agg(F.count("*")).scalar()
    missed = F.coalesce(F.lead("place").over(by_date), n_dates) - F.col("place") - 1
    runs = placed.select(
        "office_id", F.col("extract_date").alias("last_seen"), missed.cast("long").alias("n_missed"), F.lead("extract_date").over(by_date).alias("back_on")
    )
    return runs.where(F.col("n_missed") >= min_missed)


def register(spark: SparkSession, root: str) -> DataFrame | None:
    """Which office was in which export, over all committed batches under ``root``."""
    log = commits(spark, root)
    if log is None:
        return None
    versions = [r["version"] for r in log.where("output = 'seen'").select("version").distinct().collect()]
    return spark.read.schema(SEEN).parquet(*[f"{root.rstrip('/')}/v={v}/seen" for v in versions])


def alarm_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Alarms raised (``raised`` true) and withdrawn (false) from ``before`` to ``after``; a changed alarm is both."""
    signed = after.withColumn("n", F.lit(1)).unionByName(before.withColumn("n", F.lit(-1)))
    return signed.groupBy(*ALARMS.names).agg(F.sum("n").alias("n")).where("n <> 0").select(*ALARMS.names, (F.col("n") > 0).alias("raised"))


def stream_missed_exports_from(
    spark: SparkSession,
    source_path: str,
    register_dir: str,
    checkpoint_dir: str,
    min_missed: int = DEFAULT_MIN_MISSED,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the alarms up to date with every export file not yet seen; returns them.

    Each batch commits three outputs together: ``seen``, the pairs it brought,
    ``alarms``, all that hold now, and ``changes``, those raised or withdrawn by
    the batch. A batch that runs again after a stop adds the same pairs and
    changes no alarm.
    """

    def follow(batch: DataFrame, _: int) -> None:
        session = batch.sparkSession
        known = register(session, register_dir)
        outputs = OutputSet(session, register_dir)
        outputs.write("seen", batch.select(F.col("sede_id").alias("office_id"), "extract_date").distinct())
        seen = session.read.schema(SEEN).parquet(outputs.path("seen"))
        before = session.createDataFrame([], ALARMS)
        if known is not None:
            seen, before = known.unionByName(seen), read_latest(session, register_dir, "alarms", schema=ALARMS)
        outputs.write("alarms", missed_exports(seen, min_missed))
        outputs.write("changes", alarm_changes(before, session.read.schema(ALARMS).parquet(outputs.path("alarms"))))
        outputs.commit()

    rows = parquet_stream(spark, source_path, schemas.OFFICE_SNAPSHOTS, max_files_per_trigger)
    writer = rows.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    writer.start().awaitTermination()
    if latest_version(spark, register_dir) is None:
        return spark.createDataFrame([], ALARMS)
    return read_latest(spark, register_dir, "alarms", schema=ALARMS)


def stream_missed_exports(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    min_missed: int = DEFAULT_MIN_MISSED,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Follow the dated exports in ``source_dir`` and return the offices that miss several in a row."""
    source = table_path(source_dir, "office_snapshots")
    out, progress = stream_folders(spark, "missed_exports", source, output_dir, checkpoint_dir)
    return stream_missed_exports_from(spark, source, out, progress, min_missed, max_files_per_trigger)

"""Clean-model steps on Structured Streaming, for extracts that arrive in parts.

The link and section jobs reuse the batch transformations unchanged (``social_links``
and ``sections`` are plain DataFrame functions, valid on streaming frames), read
the extract folder as a file stream and append to a Parquet sink. The sink's
own commit log and the query checkpoint make each run exactly-once: a stop
and restart from the same checkpoint neither loses nor repeats rows.

Deduplicating sections across batches keeps every distinct pair seen so far
in the state store. For large extracts configure the RocksDB state store
provider (``spark.sql.streaming.stateStore.providerClass``) before the
query's first run; the provider of an existing checkpoint cannot change.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from missionscope import schemas
from missionscope.plans.history import latest_states, office_states
from missionscope.plans.model import sections, social_links
from missionscope.sources.outputs import OutputSet, default_root, latest_version, new_version, read_latest
from missionscope.sources.tables import table_path


def parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    """A file stream over ``path``: a folder that receives part files, or a single file.

    A plain path is given as a one-name glob (its last character in
    brackets): the file source then lists whatever the name matches, a
    folder's files or the single file itself, instead of requiring a folder.
    Paths that already hold a glob pattern are used as they are.
    """
    trimmed = path.rstrip("/")
    is_glob = any(ch in trimmed for ch in "*?[{")
    pattern = trimmed if is_glob else f"{trimmed[:-1]}[{trimmed[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(pattern)


def _start(frame: DataFrame, output_dir: str, checkpoint_dir: str, name: str, processing_time: str | None) -> StreamingQuery:
    writer = (
        frame.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"{name}_{new_version()[-12:]}")
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def _run(frame: DataFrame, output_dir: str, checkpoint_dir: str, name: str) -> None:
    """Process everything available now, then stop: an incremental batch run."""
    query = _start(frame, output_dir, checkpoint_dir, name, None)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {name} failed: {error}")


def stream_folders(
    spark: SparkSession, job: str, source_path: str, output_dir: str | None, checkpoint_dir: str | None
) -> tuple[str, str]:
    """Where a stream keeps its output and progress: by default one place per job and source, so a restart goes on."""
    if output_dir and checkpoint_dir:
        return output_dir, checkpoint_dir
    base = f"{default_root(spark, job)}/{hashlib.sha256(source_path.encode()).hexdigest()[:16]}"
    return output_dir or f"{base}/output", checkpoint_dir or f"{base}/checkpoint"


def stream_social_links_from(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every office-extract file not yet seen under ``source_path``; return the sink."""
    rows = parquet_stream(spark, source_path, schemas.OFFICE_EXTRACT, max_files_per_trigger)
    _run(social_links(rows), output_dir, checkpoint_dir, "social_links")
    return spark.read.parquet(output_dir)


def stream_clean_sections_from(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append section pairs never seen before, across batches and restarts; return the sink."""
    rows = parquet_stream(spark, source_path, schemas.SECTION_EXTRACT, max_files_per_trigger)
    _run(sections(rows), output_dir, checkpoint_dir, "clean_sections")
    return spark.read.parquet(output_dir)


def stream_current_offices_from(
    spark: SparkSession,
    source_path: str,
    register_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the register of current offices up to date with every export file not yet seen; return it.

    Each batch is merged with the newest register and committed as a new version.
    Merging keeps the distinct states on an office's latest date, so late exports
    change nothing that is newer, and a batch that runs again after a stop leaves
    the register as it was.
    """

    def merge(batch: DataFrame, _: int) -> None:
        session = batch.sparkSession
        states = office_states(batch).withColumnRenamed("extract_date", "last_seen")
        if latest_version(session, register_dir) is not None:
            states = states.unionByName(read_latest(session, register_dir, "offices", schema=schemas.CURRENT_OFFICES))
        outputs = OutputSet(session, register_dir)
        outputs.write("offices", latest_states(states))
        outputs.commit()

    rows = parquet_stream(spark, source_path, schemas.OFFICE_SNAPSHOTS, max_files_per_trigger)
    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    writer.start().awaitTermination()
    if latest_version(spark, register_dir) is None:
        return spark.createDataFrame([], schemas.CURRENT_OFFICES)
    return read_latest(spark, register_dir, "offices", schema=schemas.CURRENT_OFFICES)


def stream_social_links(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Extract links from the office extract in ``source_dir`` as a stream; return the sink."""
    source = table_path(source_dir, "office_extract")
    out, cp = stream_folders(spark, "stream_social_links", source, output_dir, checkpoint_dir)
    return stream_social_links_from(spark, source, out, cp, max_files_per_trigger)


def stream_clean_sections(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Deduplicate the section extract in ``source_dir`` as a stream; return the sink."""
    source = table_path(source_dir, "section_extract")
    out, cp = stream_folders(spark, "stream_clean_sections", source, output_dir, checkpoint_dir)
    return stream_clean_sections_from(spark, source, out, cp, max_files_per_trigger)


def stream_current_offices(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep every office's latest known state from the dated exports in ``source_dir``."""
    source = table_path(source_dir, "office_snapshots")
    out, cp = stream_folders(spark, "stream_current_offices", source, output_dir, checkpoint_dir)
    return stream_current_offices_from(spark, source, out, cp, max_files_per_trigger)


def start_social_links_stream(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    checkpoint_dir: str,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the link table current: a query that picks up new extract files every trigger."""
    rows = parquet_stream(spark, source_path, schemas.OFFICE_EXTRACT, max_files_per_trigger)
    return _start(social_links(rows), output_dir, checkpoint_dir, "social_links", processing_time)


def start_clean_sections_stream(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    checkpoint_dir: str,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the section table current, appending only pairs never seen before."""
    rows = parquet_stream(spark, source_path, schemas.SECTION_EXTRACT, max_files_per_trigger)
    return _start(sections(rows), output_dir, checkpoint_dir, "clean_sections", processing_time)

"""Batch jobs that write: the clean model, the reports, the charts, CSV exports.

Every job writes through an :class:`~missionscope.sources.outputs.OutputSet`:
all outputs of a run land in a fresh version folder and become current
together when the run commits, so a stopped run never leaves a partial or
mixed set behind and a rerun replaces the outputs wholesale.

The full refresh writes the clean tables first and computes the reports from
the written copies: that cuts the lineage back to the raw extracts (a lost
executor recomputes from the clean tables, not from the raw scan) and reuses
the clean model across the seven reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from missionscope import schemas
from missionscope.operators.dimensions import require_unique
from missionscope.operators.verify import blank_as_null, multiset_difference, order_violations
from missionscope.plans import reports
from missionscope.plans.model import CLEAN_TABLE_NAMES, DEFAULT_YEAR, CleanModel, sections
from missionscope.session import shared_dir
from missionscope.sources import csv as C
from missionscope.sources.outputs import OutputSet, default_root, new_version, read_latest
from missionscope.sources.tables import RawTables, table_path

CLEAN_TABLES = CLEAN_TABLE_NAMES
CLEAN_SCHEMAS = {
    "regions": schemas.REGIONS,
    "countries": schemas.COUNTRIES,
    "offices": schemas.OFFICES,
    "sections": schemas.SECTIONS,
    "social_links": schemas.SOCIAL_LINKS,
}
REPORT_TABLES = ("country_summary", "region_summary", "platform_variety", "social_directory")
CHART_TABLES = ("offices_by_region", "gdp_box_stats", "gdp_vs_offices")


def _country_detail(model: CleanModel) -> DataFrame:
    """The per-country detail behind three outputs, computed once.

    It is the only step that aggregates sections, and it has one row per
    country, so it is checkpointed to the shared folder and the country
    summary, region summary and offices-by-region chart read that copy.
    """
    shared_dir(model.raw.spark)
    return reports.country_detail(model).checkpoint(eager=True)


def _report_frames(model: CleanModel, detail: DataFrame | None = None) -> dict[str, DataFrame]:
    office_extract = model.raw.office_extract
    detail = _country_detail(model) if detail is None else detail
    return {
        "country_summary": reports.country_summary(model, detail),
        "region_summary": reports.region_summary(model, detail),
        "platform_variety": reports.platform_variety(model, office_extract),
        "social_directory": reports.social_directory(model, office_extract),
    }


def _chart_frames(model: CleanModel, detail: DataFrame | None = None) -> dict[str, DataFrame]:
    detail = _country_detail(model) if detail is None else detail
    return {
        "offices_by_region": reports.offices_by_region(model, detail),
        "gdp_box_stats": reports.gdp_box_stats(model),
        "gdp_vs_offices": reports.gdp_vs_offices(model),
    }


def _checked_raw(spark: SparkSession, source_dir: str) -> RawTables:
    """The raw extracts, after the indicator's keys were checked: fail before writing."""
    raw = RawTables(spark, source_dir)
    require_unique(raw.gdp_indicator, "country_code", "indicator")
    return raw


def _written_model(
    spark: SparkSession, outputs: OutputSet, raw: RawTables, year: int, names: Sequence[str] = CLEAN_TABLES
) -> CleanModel:
    """A clean model whose tables are read back from this run's written copies."""
    tables = {name: spark.read.schema(CLEAN_SCHEMAS[name]).parquet(outputs.path(name)) for name in names}
    return CleanModel.from_tables(raw, tables, year)


def _write_all(outputs: OutputSet, frames: dict[str, DataFrame], fmt: str = "parquet", **options) -> None:
    """Write independent outputs as concurrent Spark jobs.

    Small outputs would otherwise queue behind each other, each leaving most
    of the cluster idle while its few tasks and its commit run.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
        futures = [pool.submit(outputs.write, name, df, fmt, **options) for name, df in frames.items()]
        for future in futures:
            future.result()


def build_clean_model(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Write the five clean tables; return (output, n_rows) per table."""
    raw = _checked_raw(spark, source_dir)
    outputs = OutputSet(spark, output_dir or default_root(spark, "clean_model"))
    _write_all(outputs, CleanModel(raw, year).tables())
    outputs.commit()
    return outputs.counts(list(CLEAN_TABLES))


def build_report_tables(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Write the four reports, each sorted in its stated order."""
    raw = _checked_raw(spark, source_dir)
    outputs = OutputSet(spark, output_dir or default_root(spark, "reports"))
    _write_all(outputs, _report_frames(CleanModel(raw, year)))
    outputs.commit()
    return outputs.counts(list(REPORT_TABLES))


def build_chart_tables(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Write the three chart-data tables; no picture is drawn."""
    raw = _checked_raw(spark, source_dir)
    outputs = OutputSet(spark, output_dir or default_root(spark, "charts"))
    model = CleanModel(raw, year)
    # Left lazy: no chart uses the detail's section means, so sections are never read.
    _write_all(outputs, _chart_frames(model, reports.country_detail(model)))
    outputs.commit()
    return outputs.counts(list(CHART_TABLES))


def run_full_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Raw extracts to twelve committed outputs: clean tables, reports and charts."""
    raw = _checked_raw(spark, source_dir)
    outputs = OutputSet(spark, output_dir or default_root(spark, "full_refresh"))
    _write_all(outputs, CleanModel(raw, year).tables())
    model = _written_model(spark, outputs, raw, year)
    detail = _country_detail(model)
    _write_all(outputs, {**_report_frames(model, detail), **_chart_frames(model, detail)})
    outputs.commit()
    return outputs.counts([*CLEAN_TABLES, *REPORT_TABLES, *CHART_TABLES])


SNAPSHOT_TABLES = ("regions", "countries", "offices", "social_links")
SNAPSHOT_OUTPUTS = (*SNAPSHOT_TABLES, "region_summary", "platform_variety", "social_directory", *CHART_TABLES)
DATES_AT_ONCE = 4


def backfill_snapshot_reports(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    year: int = DEFAULT_YEAR,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Rebuild every output that needs no sections for each dated export of the offices.

    Each date is an output set of its own, ``<output_dir>/<date>``, that becomes
    current when all its outputs are written. So a rerun, of all or of some
    ``dates``, replaces those dates and leaves the others, and a stopped run is
    simply started again. Returns one row per date and output.
    """
    raw = _checked_raw(spark, source_dir)
    root = (output_dir or default_root(spark, "snapshot_reports")).rstrip("/")
    # One copy split by date: every date then reads its own files only.
    staged = f"{shared_dir(spark)}/snapshots-{new_version()}"
    found = sorted(r[0] for r in raw.office_snapshots.select("extract_date").distinct().collect())
    chosen = found if dates is None else sorted(set(dates))
    unknown = [str(d) for d in chosen if d not in found]
    if unknown:
        raise ValueError(f"no export of {', '.join(unknown)}")
    rows = raw.office_snapshots.where(F.col("extract_date").isin(*chosen)) if dates is not None else raw.office_snapshots
    rows.write.partitionBy("extract_date").parquet(staged)
    snapshots = spark.read.schema(schemas.OFFICE_SNAPSHOTS).parquet(staged)
    no_sections = spark.createDataFrame([], schemas.SECTIONS)

    def rebuild(day: date) -> list[tuple[date, str, int]]:
        exported = raw.replacing(office_extract=snapshots.where(F.col("extract_date") == F.lit(day)))
        outputs = OutputSet(spark, f"{root}/{day}")
        clean = CleanModel(exported, year).tables()
        _write_all(outputs, {name: clean[name] for name in SNAPSHOT_TABLES})
        model = _written_model(spark, outputs, exported, year, SNAPSHOT_TABLES)
        model.sections = no_sections
        frames = {**_report_frames(model, reports.country_detail(model)), **_chart_frames(model, reports.country_detail(model))}
        _write_all(outputs, {name: df for name, df in frames.items() if name in SNAPSHOT_OUTPUTS})
        outputs.commit()
        return [(day, name, outputs.written[name][0]) for name in SNAPSHOT_OUTPUTS]

    with ThreadPoolExecutor(max_workers=DATES_AT_ONCE) as pool:
        counts = [row for rows in pool.map(rebuild, chosen) for row in rows]
    return spark.createDataFrame(counts, "extract_date date, output string, n_rows bigint")


# CSV round trips.


def load_indicator_csv(
    spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR, work_dir: str | None = None
) -> DataFrame:
    """Write the indicator in its download format, read it back, return one year."""
    raw = RawTables(spark, source_dir)
    outputs = OutputSet(spark, work_dir or default_root(spark, "indicator_download"))
    C.write_indicator_download(spark, raw.gdp_indicator, outputs.path("indicator"))
    return C.read_indicator_download(spark, outputs.path("indicator")).select(
        "country_code", F.col(f"y{int(year)}").alias("gdp")
    )


def _csv_round_trip(spark: SparkSession, df: DataFrame, root: str, name: str, schema: T.StructType) -> DataFrame:
    outputs = OutputSet(spark, root)
    outputs.write(name, df, fmt="csv", **C.CSV_OPTIONS)
    outputs.commit()
    return C.read_csv(spark, outputs.path(name), schema)


def load_office_extract_csv(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """The office extract through its CSV export and back, every value kept."""
    raw = RawTables(spark, source_dir)
    root = work_dir or default_root(spark, "office_extract_csv")
    return _csv_round_trip(spark, raw.office_extract, root, "office_extract", schemas.OFFICE_EXTRACT)


def load_section_extract_csv(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """The section extract through its CSV export and back, every value kept."""
    raw = RawTables(spark, source_dir)
    root = work_dir or default_root(spark, "section_extract_csv")
    return _csv_round_trip(spark, raw.section_extract, root, "section_extract", schemas.SECTION_EXTRACT)


def export_sections_csv(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the clean sections as CSV and return the rows read back from it."""
    clean = sections(RawTables(spark, source_dir).section_extract)
    root = output_dir or default_root(spark, "sections_csv")
    return _csv_round_trip(spark, clean, root, "sections", schemas.SECTIONS)


def refresh_from_csv(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    year: int = DEFAULT_YEAR,
    null_tokens: Sequence[str] = C.NULL_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """A folder of original CSV exports to clean tables and reports as CSV; returns the country summary.

    ``csv_dir`` holds ``office_extract.csv`` and ``section_extract.csv`` in the
    exporter's dialect and ``gdp_indicator.csv`` in its download format. A field
    that equals one of ``null_tokens`` is null. Without line breaks inside
    fields, pass ``multi_line=False`` so that large files are read in parallel.
    """
    outputs = OutputSet(spark, output_dir or default_root(spark, "csv_refresh"))
    folder = csv_dir.rstrip("/")
    typed = {"gdp_indicator": C.read_indicator_download_with_tokens(spark, f"{folder}/gdp_indicator.csv", null_tokens)}
    for name in ("office_extract", "section_extract"):
        read = C.read_csv(spark, f"{folder}/{name}.csv", schemas.RAW_TABLES[name], multi_line)
        typed[name] = C.without_null_tokens(read, null_tokens)
    # The exports are parsed once; all nine outputs read the Parquet copies.
    staged = f"{shared_dir(spark)}/exports-{new_version()}"
    for name, df in typed.items():
        df.write.parquet(table_path(staged, name))
    raw = _checked_raw(spark, staged)
    model = CleanModel(raw, year)
    detail = _country_detail(model)
    _write_all(outputs, {**model.tables(), **_report_frames(model, detail)}, "csv", **C.CSV_OPTIONS)
    outputs.commit()
    return reports.country_summary(model, detail)


# Sort keys of each report as (column, descending); text keys that the report
# never leaves null are listed so that an empty string read back as null
# still sorts where the empty string did.
REPORT_ORDER = {
    "country_summary": ([("n_offices", True), ("country_name", False), ("country_code", False)], ()),
    "region_summary": ([("avg_gdp", True), ("region_name", False)], ()),
    "platform_variety": ([("country_name", False)], ()),
    "social_directory": (
        [("country_name", False), ("office_id", False), ("platform", False), ("url", False)],
        ("platform",),
    ),
}


def export_reports_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Write the four reports as CSV in report order and verify the files read back unchanged.

    ``identical`` holds when the rows read back equal the report's rows as a
    multiset and, in file order, follow the report's sort order (rows with
    equal sort keys may take either order).
    """
    raw = _checked_raw(spark, source_dir)
    outputs = OutputSet(spark, output_dir or default_root(spark, "reports_csv"))
    shared_dir(spark)

    def export(name: str, report: DataFrame) -> tuple[str, int, bool]:
        # The report is materialised once in the shared checkpoint folder: the
        # CSV is written from that copy and compared with it, without
        # recomputing the report from the raw extracts for every check.
        copy = report.checkpoint(eager=True)
        outputs.write(name, copy, "csv", **C.CSV_OPTIONS)
        back = C.read_csv(spark, outputs.path(name), copy.schema).select(
            "*",
            F.col("_metadata.file_name").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_id"),
        )
        n_back, n_differing = multiset_difference(back.drop("_file", "_start", "_id"), blank_as_null(copy))
        keys, never_null = REPORT_ORDER[name]
        ordered = order_violations(back, keys, never_null) == 0
        return name, n_back, n_differing == 0 and ordered

    frames = _report_frames(CleanModel(raw, year))
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        results = [f.result() for f in [pool.submit(export, name, df) for name, df in frames.items()]]
    outputs.commit()
    return spark.createDataFrame(results, "report string, n_rows bigint, identical boolean")


def read_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """One output of the newest committed run of a job."""
    return read_latest(spark, output_dir, name)

"""CSV in the exporter's dialect, and the indicator's download format.

The dialect: UTF-8, a header line, a comma separator, fields quoted only when
needed with quotes doubled inside them, null as an empty unquoted field, and
no trimming of leading or trailing spaces (Spark trims on write by default,
so both trimming options are switched off).

The indicator download is a CSV that starts with a byte-order mark and a few
preamble lines before its header, and ends every line with a comma. Spark's
CSV reader cannot skip leading lines, so :func:`read_csv_skipping_lines`
reads text lines, numbers them within each file, drops the first ones and
parses the rest with ``from_csv``. Fields holding line breaks cannot be read
this way; the indicator has none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from missionscope import schemas

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

# Fields that stand for a missing value in exports made by hand or by data tools.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

BOM = "\ufeff"

# The download's preamble: a title line, a blank line, a last-updated line
# and a blank line, each ending with a comma like every other line.
INDICATOR_PREAMBLE = (
    '"Data Source","World Development Indicators",',
    "",
    '"Last Updated Date","2024-06-28",',
    "",
)
INDICATOR_PREAMBLE_LINES = len(INDICATOR_PREAMBLE)

# Header names of the download, in column order, before the year columns.
INDICATOR_HEADER = ("Country Name", "Country Code", "Indicator Name", "Indicator Code")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", **options) -> None:
    """Write ``df`` as CSV in the exporter's dialect (options may override it)."""
    df.write.mode(mode).options(**{**CSV_OPTIONS, **options}).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True, **options) -> DataFrame:
    """Read CSV with a declared schema (no inference).

    ``multi_line`` lets quoted fields hold line breaks; each file is then read
    by one task, so write many part files for parallel reads.
    """
    opts = {**CSV_OPTIONS, "multiLine": str(bool(multi_line)).lower(), "mode": "FAILFAST", **options}
    return spark.read.schema(schema).options(**opts).csv(path)


def without_null_tokens(df: DataFrame, tokens: Sequence[str]) -> DataFrame:
    """Text read from CSV with null exactly where a field, quoted or not, equals a token."""
    fields = []
    for f in df.schema.fields:
        value = F.coalesce(F.col(f.name), F.lit(""))  # an empty field was read as null
        is_text = isinstance(f.dataType, T.StringType)
        fields.append(F.when(~value.isin(*tokens), value).alias(f.name) if is_text else F.col(f.name))
    return df.select(*fields)


def _quoted(value: Column) -> Column:
    return F.when(value.isNull(), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.regexp_replace(value, '"', '""'), F.lit('"'))
    )


def _number(value: Column) -> Column:
    """A double as text that parses back to the same double; null as empty."""
    return F.coalesce(value.cast("string"), F.lit(""))


def indicator_lines(indicator: DataFrame) -> DataFrame:
    """The indicator as data lines of the download format (without preamble or header)."""
    fields = [_quoted(F.col(c)) for c in ("country_name", "country_code", "indicator_name", "indicator_code")]
    fields += [_number(F.col(f"y{y}")) for y in schemas.YEARS]
    return indicator.select(F.concat(F.concat_ws(",", *fields), F.lit(",")).alias("value"))


def write_indicator_download(spark: SparkSession, indicator: DataFrame, path: str) -> None:
    """Write the indicator as one file in its download format.

    The indicator has one row per country or aggregate, so a single output
    task is bounded; the preamble and header sort before the data lines.
    """
    header = ",".join(f'"{h}"' for h in INDICATOR_HEADER + tuple(str(y) for y in schemas.YEARS)) + ","
    head_lines = [BOM + INDICATOR_PREAMBLE[0], *INDICATOR_PREAMBLE[1:], header]
    head = spark.createDataFrame([(i, line) for i, line in enumerate(head_lines)], "k int, value string")
    body = indicator_lines(indicator).select(F.lit(len(head_lines)).alias("k"), "value")
    lines = head.unionByName(body).repartition(1).sortWithinPartitions("k").select("value")
    lines.write.mode("errorifexists").text(path)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with their zero-based line number, for lines in each file's first split.

    Lines of the first split of a file come out of one task in file order, so
    their position is the distance from the smallest generated id of that file
    in that split. Later splits get a null line number.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
    )
    firsts = lines.where(F.col("_start") == 0).groupBy("_file").agg(F.min("_id").alias("_first"))
    numbered = lines.join(firsts, on="_file", how="left")
    line_no = F.when(F.col("_start") == 0, F.col("_id") - F.col("_first"))
    return numbered.select("value", "_file", line_no.alias("line_no"))


def read_csv_skipping_lines(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    skip_lines: int,
    header: bool = True,
    options: dict | None = None,
) -> DataFrame:
    """Read CSV files that begin with ``skip_lines`` lines before an optional header.

    A damaged value or a truncated line is an error, never a null.
    """
    drop = skip_lines + (1 if header else 0)
    lines = numbered_lines(spark, path)
    data = lines.where(F.col("line_no").isNull() | (F.col("line_no") >= drop)).where(F.col("value") != "")
    value = F.regexp_replace(F.col("value"), "^" + BOM, "")
    opts = {"sep": ",", "quote": '"', "escape": '"', "nullValue": "", "mode": "FAILFAST", **(options or {})}
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = data.select(F.from_csv(value, ddl, opts).alias("r"))
    return parsed.select("r.*")


def indicator_download_schema(extra_columns: Sequence[str] = ("trailing",)) -> T.StructType:
    """The indicator's columns plus the unnamed empty column after the trailing comma."""
    fields = list(schemas.GDP_INDICATOR.fields)
    fields += [T.StructField(name, T.StringType(), True) for name in extra_columns]
    return T.StructType(fields)


def read_indicator_download(spark: SparkSession, path: str, skip_lines: int = INDICATOR_PREAMBLE_LINES) -> DataFrame:
    """The indicator from its download format, with the trailing empty column dropped."""
    schema = indicator_download_schema()
    return read_csv_skipping_lines(spark, path, schema, skip_lines).drop("trailing")


def read_indicator_download_with_tokens(
    spark: SparkSession, path: str, tokens: Sequence[str], skip_lines: int = INDICATOR_PREAMBLE_LINES
) -> DataFrame:
    """The indicator from its download format, where ``tokens`` stand for missing values.

    A year's field that is neither a token nor a number is an error.
    """
    text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in indicator_download_schema().fields])
    fields = without_null_tokens(read_csv_skipping_lines(spark, path, text, skip_lines).drop("trailing"), tokens)

    def number(name: str) -> Column:
        value = F.col(name)
        damaged = F.raise_error(F.concat(F.lit(f"malformed number in {name}: "), value))
        is_number = value.rlike(r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z")
        return F.when(value.isNull() | is_number, value.try_cast("double")).otherwise(damaged)

    return fields.select(
        *[number(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType) else f.name for f in schemas.GDP_INDICATOR.fields]
    )

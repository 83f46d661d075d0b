"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and works on all rows its predecessor
kept. ``run`` writes every stage's rows as Parquet under the shared checkpoint
folder and reads them again for the next, so a lost executor never sends the
work back to the start.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionscope.llm.byte_pair import BytePairTokenizer, default_tokenizer, encode_texts
from missionscope.llm.decontamination import passages_of_texts, text_key
from missionscope.llm.language import UNDETERMINED, fit_languages, identify_languages
from missionscope.llm.simhash import near_duplicates
from missionscope.llm.surrogates import replace_personal_data, secret_of
from missionscope.llm.tables import read_columns
from missionscope.session import shared_dir
from missionscope.sources.tables import table_path


def numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with numbers for column names, which clash with no operator's own, and the new name of each column."""
    names = {c: f"_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language found and drop texts that have none.

    The languages are learned from the rows that name one; where none does, all
    rows stay as they are.
    """
    model = fit_languages(docs, "doc_id")
    if not model.languages:
        return docs
    given, names = numbered(docs)
    found = identify_languages(given, model, names["text"]).where(F.col("lang_pred") != UNDETERMINED)
    return found.select(*[F.col("lang_pred" if c == "lang" else name).alias(c) for c, name in names.items()])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id, ids before none.

    Rows are told apart by id and text, so different texts under one id both
    count, as do texts without an id; of rows alike in both, one stays.
    """
    given, names = numbered(docs)
    row_id, text = F.col(names["doc_id"]), F.coalesce(names["text"], F.lit(""))
    given = given.withColumn("text_number", F.xxhash64(text))
    groups = near_duplicates(given.select("text_number", names["text"]), "text_number", names["text"])
    groups = groups.select("text_number", "component_id").distinct()
    rows = given.select(row_id.alias("row_id"), "text_number").groupBy("row_id", "text_number").count().checkpoint()
    place = F.struct(F.col("row_id").isNull().alias("unnamed"), "row_id", "text_number", "count")
    first = rows.join(groups, "text_number").groupBy("component_id").agg(F.min(place).alias("first")).select("first.*").checkpoint()
    same = (given["text_number"] == first["text_number"]) & row_id.eqNullSafe(first["row_id"])
    kept = given.join(first, same, "left_semi")
    if not first.where("count > 1").isEmpty():
        kept = kept.dropDuplicates([names["doc_id"], "text_number"])
    return kept.select(*[F.col(name).alias(c) for c, name in names.items()])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, whatever their ids."""
    items = read_columns(spark, sf_dir, "benchmark", "item_id", "text")
    found = passages_of_texts(docs, items, "item_id").where("n_hit > 0")
    return docs.join(found, text_key(docs["text"]) == found["text_key"], "left_anti")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates and bring ``n_chars`` up to date."""
    given, names = numbered(docs)
    hidden = replace_personal_data(given, names["doc_id"], secret_of(spark), names["text"])
    hidden = hidden.select(*[F.col(name).alias(c) for c, name in names.items()])
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the text they decode to."""
    return encode_texts(docs, BytePairTokenizer.from_file(default_tokenizer()))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("language_identification", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

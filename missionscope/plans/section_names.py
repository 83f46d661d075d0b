"""Sections that an office lists under two similar names: a set-similarity join on words.

Names are compared as sets of words, so the names of an office that differ in
accents, case, spacing or word order alone form one set. Sets are paired through
their rarest words only: two sets that share three quarters of their words must
share one of the few rarest words of each. Words with digits have to agree, so
they are part of the join key; an office with thousands of numbered desks is
thereby split by desk.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from missionscope.plans.model import sections
from missionscope.session import shared_dir
from missionscope.sources.tables import RawTables

# Shared words as a part of all distinct words of both names: at least 3 of 4.
SHARED, OF_ALL = 3, 4


@F.pandas_udf(T.StringType())
def without_accents(text: pd.Series) -> pd.Series:
    """Canonical base characters: the decomposed text without its nonspacing marks."""
    return text.map(lambda t: "".join(c for c in unicodedata.normalize("NFD", t) if unicodedata.category(c) != "Mn"))


def name_words(name: Column) -> Column:
    """The distinct runs of letters and digits of a name, without accents and in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(without_accents(name)), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))


def with_rare_words_first(word_sets: DataFrame) -> DataFrame:
    """``(office_id, digits, words)`` with each set's words in one order per office: rarest first, digits last.

    A word's rarity is the number of the office's sets that hold it beside the same digits.
    """
    key = ["office_id", "digits"]
    placed = word_sets.select(*key, "words", F.explode("words").alias("word"))
    held = placed.groupBy(*key, "word").agg(F.count("*").alias("n"))
    rank = F.struct(F.col("word").rlike(r"\p{Nd}"), "n", "word")
    ordered = placed.join(held, [*key, "word"]).groupBy(*key, "words").agg(F.sort_array(F.collect_list(rank)).alias("ranked"))
    return ordered.select(*key, F.col("ranked.word").alias("words"))


def similar_word_sets(ordered: DataFrame) -> DataFrame:
    """``(office_id, left, right, similarity)`` for every two different sets that are similar.

    A set of n words shares at least ``ceil(3n/4)`` of them with any similar set,
    so one of its ``n - ceil(3n/4) + 1`` first words is among the first words of the
    other. The pair is made at the first word they share there, hence only once.
    """
    n = F.size("words")
    first_words = F.slice("words", 1, (n - F.ceil(n * SHARED / OF_ALL) + 1).cast("int"))
    posted = ordered.withColumn("first", first_words).withColumn("word", F.explode("first"))
    left, right = posted.alias("l"), posted.alias("r")
    shared = F.size(F.array_intersect("l.words", "r.words"))
    either = F.size("l.words") + F.size("r.words") - shared
    similar = (
        (F.size("l.words") * SHARED <= F.size("r.words") * OF_ALL)
        & (F.size("r.words") * SHARED <= F.size("l.words") * OF_ALL)
        & (F.col("l.word") == F.get(F.array_intersect("l.first", "r.first"), F.lit(0)))
        & (shared * OF_ALL >= either * SHARED)
    )
    same = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in ("office_id", "digits", "word")]
    pairs = left.join(right, [*same, F.col("l.words") < F.col("r.words"), similar])
    return pairs.select("l.office_id", F.col("l.words").alias("left"), F.col("r.words").alias("right"), (shared / either).alias("similarity"))


def similar_section_names(section_extract: DataFrame) -> DataFrame:
    """Every two names of an office that share at least three quarters of their words and all words with digits."""
    shared_dir(section_extract.sparkSession)
    clean = sections(section_extract).where("office_id IS NOT NULL AND section_name IS NOT NULL")
    named = clean.withColumn("found", F.sort_array(name_words(F.col("section_name")))).where(F.size("found") > 0)
    # The office's names by word set, kept: the word sets are paired, then replaced by their names.
    digits = F.filter("found", lambda word: word.rlike(r"\p{Nd}"))
    named = named.select("office_id", digits.alias("digits"), F.col("found").alias("words"), "section_name").checkpoint()
    ordered = with_rare_words_first(named.select("office_id", "digits", "words").distinct())
    pairs = similar_word_sets(ordered).withColumns({side: F.sort_array(side) for side in ("left", "right")})

    def names(side: str, name: str) -> DataFrame:
        return named.select("office_id", F.col("words").alias(side), F.col("section_name").alias(name))

    across = pairs.join(names("left", "one"), ["office_id", "left"]).join(names("right", "other"), ["office_id", "right"])
    within = names("words", "one").join(names("words", "other"), ["office_id", "words"]).where("one < other")
    found = across.select("office_id", "one", "other", "similarity").unionByName(
        within.select("office_id", "one", "other", F.lit(1.0).alias("similarity"))
    )
    return found.select(
        "office_id", F.least("one", "other").alias("name_a"), F.greatest("one", "other").alias("name_b"), "similarity"
    )


def similar_section_names_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Similar names within each office of the section extract in ``source_dir``."""
    return similar_section_names(RawTables(spark, source_dir).section_extract)

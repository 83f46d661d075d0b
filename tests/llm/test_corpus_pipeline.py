"""The corpus pipeline on small tables made up for these tests, odd rows included."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from missionscope.llm.byte_pair import default_tokenizer

ENGLISH = "the house and the garden were with them when we came in from the old town by the river on morning"
GERMAN = "der Garten und das Haus sind nicht für mich und die Stadt am Fluss ist so alt wie der Wald am Morgen"
PASSAGE = "seven grey boats carried eleven quiet painters across a frozen lake before noon"
# Columns that the operators use as names of their own.
CLASHING = ["_key", "_text", "_entities", "_names", "_thread", "key", "kind", "value", "e", "t", "score", "component_id", "n_hit", "fp", "n_replaced", "lang_pred"]
SCHEMA = ", ".join(["doc_id long, text string, lang string, source string, n_chars long", *[f"`{c}` string" for c in CLASHING]])


def table(spark, rows):
    """Documents from (doc_id, text, lang); the other columns hold a mark of their row."""
    return spark.createDataFrame(
        [(i, text, lang, "s", len(text or ""), *[f"{c}-{i}" for c in CLASHING]) for i, text, lang in rows], SCHEMA
    )


def story(opening: str, number: int) -> str:
    """A text of its own: no two numbers share many word triples."""
    return " ".join(f"{word} {number * 7 + place}" for place, word in enumerate(opening.split()))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    made = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, story(ENGLISH if i % 2 else GERMAN, i), "en" if i % 2 else "de") for i in range(1, 41)]
    rows += [
        (50, rows[0][1], None),  # a copy of document 1
        (51, f"{ENGLISH} {PASSAGE} {ENGLISH}", "en"),
        (52, f"{ENGLISH} and write to ana.ruiz@site.example", None),  # an invented address
        (53, None, "en"),
        (54, "", None),
        (55, "12 34 !!", "de"),
        (56, "the long story of the house and the garden " * 4000, "en"),
        (2, rows[1][1], "de"),  # a repeated row
        (3, story(GERMAN, 80), "de"),  # another text under a used id
        (None, f"{ENGLISH} 1 {PASSAGE} 2 {GERMAN}", "en"),  # a passage in a text without an id
        (None, story(ENGLISH, 90), None),
        (None, story(ENGLISH, 90), None),
        (None, f"{story(GERMAN, 91)} +1 (222) 555-0101", None),  # an invented number
    ]
    table(spark, rows).write.parquet(f"{made}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None), (None, "the")], "item_id long, text string").write.parquet(f"{made}/benchmark.parquet")
    return made


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_and_accept_any_table(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for given in (docs, docs.limit(0), docs.where("text IS NULL")):
        kept = stage(spark, given, folder)
        assert kept.schema.simpleString() == docs.schema.simpleString()
        for row in kept.collect():
            assert all(row[c] == f"{c}-{row.doc_id}" for c in CLASHING)


def test_decisions_take_effect(spark, folder):
    if not os.path.exists(default_tokenizer()):
        pytest.skip("no tokenizer file")
    found = corpus_pipeline.run(spark, folder).collect()
    ids = [r.doc_id for r in found]
    assert sorted(i for i in ids if i is not None) == sorted([*range(1, 41), 3, 52, 56])
    assert ids.count(None) == 2
    decoded = " ".join(r.decoded for r in found)
    assert "ana.ruiz" not in decoded and "555-0101" not in decoded.replace(" ", "")
    assert all(len(r.token_ids) > 0 for r in found)
    assert {r.lang for r in found if r.doc_id in (1, 52, 56)} == {"en"}

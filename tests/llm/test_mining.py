"""Collocations, token counts and hard negatives against plain Python. All texts and vectors are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from comparison import assert_same_rows, data_dir

from missionscope.llm import hard_negatives, token_counts
from missionscope.llm.tables import read_columns

# Collocations.


def plain_collocations(rows, min_count=30, first=2000):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for length in range(1, 5):
                counts.update((lang, *words[i : i + length]) for i in range(len(words) - length + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    longer = Counter()
    for (lang, *words), a in candidates.items():
        for length in range(2, len(words)):
            for i in range(len(words) - length + 1):
                part = (lang, *words[i : i + length])
                longer[part] = max(longer[part], a)
    found = defaultdict(list)
    for (lang, *words), a in candidates.items():
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((2_000_000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        if 100 * longer[(lang, *words)] < 80 * a:
            found[lang].append((-score, -a, " ".join(words).encode(), left, right))
    rows = []
    for lang, own in found.items():
        for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:first], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return rows


def texts(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


# Token counts.


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.mark.parametrize("path", files())
def test_token_counts_equal_the_library(spark, monkeypatch, path):
    monkeypatch.setattr(token_counts, "PIECE_CHARS", 50)
    odd = [None, "", " ", "x" * 5000, "don't  <|endoftext|> stop <|endoftext|>", "á e ́b " * 90, "一二三 四五 " * 70, "Σας ΣΑΣ 12 34 " * 50, "tab\tand\r\nline  end " * 40]
    rows = [(i, t, 7) for i, t in enumerate(odd)] + [(1, "", 7)]
    rows += [(r[0], r[1], 7) for r in read_columns(spark, data_dir("odd"), "documents", "doc_id", "text").collect()]
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = lambda text: len(model.encode(text))
    else:
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path)
        model.no_truncation()
        model.no_padding()
        count = lambda text: len(model.encode(text, add_special_tokens=False))
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_Tokens int")
    own = token_counts.counter(open(path, "rb").read(), os.path.splitext(path)[1])
    for _, text, _ in rows:
        parts = list(token_counts.pieces(text or "", path.endswith(".json"), 50))
        assert sum(own(parts)) == count(text or ""), text
    got = token_counts.count_tokens(docs, path, limit=300)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    expected = [(i, len((t or "").encode()), count(t or ""), count(t or "") > 300) for i, t, _ in rows]
    assert_same_rows(got.collect(), expected)
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


# Hard negatives.


def plain_negatives(rows, is_anchor):
    found = []
    for anchor, label, vector in {i: (i, label, v) for i, label, v in sorted(rows, reverse=True)}.values():
        if not is_anchor(anchor):
            continue
        scored = [(-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor and len(v) == len(vector)]
        scored.sort()
        for positive, i, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and -50 * positive <= -100 * s[0] <= -95 * positive]
            found += [(anchor, i, rank, s[1], -positive, -s[0]) for rank, s in enumerate(fits[:3], 1)]
    return found


@pytest.mark.parametrize("low", [-3, -300])
def test_hard_negatives_equal_all_scores(spark, monkeypatch, low):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    monkeypatch.setattr(hard_negatives, "CHUNK_ROWS", 60)
    draw = random.Random(5)
    rows = [(i, draw.choice([1, 1, 1, 2, 3]), [draw.randint(low, 2 - low) for _ in range(draw.choice([9, 9, 9, 3]))]) for i in range(400)]
    rows += [(1000, 9, [1, 2, 3]), (1010, 8, [5] * 16), (1011, 8, [0] * 16)]
    expected = plain_negatives(rows, lambda i: i % 10 == 0)
    assert len(expected) > 100
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, "id long, label long, v array<long>"), "id % 10 = 0")
    assert_same_rows(got.collect(), expected)


def test_vectors_with_gaps_take_no_part(spark):
    rows = [(1, 1, [0.5, -0.001]), (2, None, [1.0]), (3, 1, None), (4, 1, [None]), (5, 1, [float("nan")]), (6, 1, [float("-inf")]), (7, 1, []), (None, 1, [1.0])]
    table = spark.createDataFrame(rows, "k long, l int, e array<float>")
    got = hard_negatives.whole_vectors(table, "k", "l", "e")
    assert [tuple(r) for r in got.collect()] == [(1, 1, [128, -1])]
    assert hard_negatives.hard_negatives(got.limit(0), "id % 50 = 0").count() == 0
    assert hard_negatives.hard_negatives(got, "true").count() == 0


def test_hard_negatives_of_the_embeddings(spark):
    table = read_columns(spark, data_dir("sf0.01"), "embeddings", "vec_id", "label", "embedding").collect()
    rows = [(i, (label + 1) % 10 if i % 7 == 0 else label, np.floor(np.array(v, dtype=float) * 256).astype(int).tolist()) for i, label, v in table]
    got = hard_negatives.embedding_hard_negatives(spark, data_dir("sf0.01"))
    assert_same_rows(got.collect(), plain_negatives(rows, lambda i: i % 50 == 0))

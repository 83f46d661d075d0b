"""Text quality by compression.

Two zstandard dictionaries are trained, one on texts labelled bad and one on
texts labelled good. A text that resembles the good ones compresses better with
their dictionary. The difference between its two compressed sizes, divided by
its length, is turned into a probability by a logistic curve fitted to labelled
texts that trained neither dictionary.

Fitting uses a bounded sample: about ``per_label`` texts of each label, chosen by
a hash of their key. Scoring compresses every text whole, in blocks so short that
the dictionary and not the text before decides how well a block compresses.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionscope.llm.tables import fold, read_columns

PER_LABEL = 2000
BLOCK_BYTES = 2048
DICTIONARY_BYTES = 112 * 1024
LEVEL = 3


@dataclass
class QualityModel:
    """Dictionaries of bad and good text (empty: none) and the logistic curve's slope and shift."""

    dictionaries: tuple[bytes, bytes]
    slope: float = 0.0
    shift: float = 0.0

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for data in self.dictionaries:
            options = {}
            if data:
                options["dict_data"] = zstandard.ZstdCompressionDict(data)
                options["dict_data"].precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, **options))
        return made

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    def difference(self, text: bytes) -> float:
        """How many bytes per byte of text the good dictionary saves over the bad one; 0 for an empty text."""
        bad, good = self._compressors
        saved = 0
        for first in range(0, len(text), BLOCK_BYTES):
            block = text[first : first + BLOCK_BYTES]
            saved += len(bad.compress(block)) - len(good.compress(block))
        return saved / max(len(text), 1)

    def score(self, differences: np.ndarray) -> np.ndarray:
        """The probability that a text with this difference is labelled good."""
        return 1 / (1 + np.exp(-np.clip(self.slope * differences + self.shift, -30, 30)))


def logistic_fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of a lightly regularised logistic curve, by Newton's method."""
    scale = float(np.sqrt(np.average(x**2, weights=weight))) or 1.0
    inputs = np.stack([x / scale, np.ones_like(x)], axis=1)
    found = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (weight * (y - p)) - 1e-3 * found
        curve = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        move = np.linalg.solve(curve, slope)
        found += np.clip(move, -5, 5)
        if np.abs(move).max() < 1e-9:
            break
    return float(found[0] / scale), float(found[1])


def _dictionary(texts: list[bytes]) -> bytes:
    blocks = [text[i : i + BLOCK_BYTES] for text in texts for i in range(0, len(text), BLOCK_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: use it as it is
        return b"".join(blocks)[:DICTIONARY_BYTES]


def fit_quality(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_label: int = PER_LABEL) -> QualityModel:
    """Learn from ``docs`` whose ``key`` has a 0 or 1 in ``labels``; rows with nulls are ignored.

    Without texts of both labels the model gives every text the share of good ones, or 0.5.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).alias("_label"))
    sizes = {row[0]: row[1] for row in known.groupBy("_label").count().collect()}
    part = [min(1.0, per_label / sizes.get(value, 1)) for value in (0, 1)]
    drawn = F.pmod(F.xxhash64(key), F.lit(1_000_000)) < F.when(F.col("_label") == 1, part[1]).otherwise(part[0]) * 1_000_000
    # At most about 2 x per_label keys, so their broadcast is bounded.
    sample = docs.where(F.col(text).isNotNull()).join(F.broadcast(known.where(drawn)), key)
    table = sample.select(F.col(text).cast("binary").alias("t"), "_label", F.pmod(F.xxhash64(key, F.lit(1)), F.lit(2)).alias("half"))
    rows = [(t, y, half) for t, y, half in zip(*table.toArrow().to_pydict().values(), strict=True) if t]
    groups = [[t for t, y, half in rows if y == value and half == 0] for value in (0, 1)]
    if not all(groups):
        good = (sizes.get(1, 0) + 1) / (sum(sizes.values()) + 2)
        return QualityModel((b"", b""), 0.0, float(np.log(good / (1 - good))))
    model = QualityModel((_dictionary(groups[0]), _dictionary(groups[1])))
    checked = [(model.difference(t), y) for t, y, half in rows if half == 1] or [(0.0, 1), (0.0, 0)]
    x, y = map(np.array, zip(*checked, strict=True))
    model.slope, model.shift = logistic_fit(x, y, np.where(y == 1, 1 / part[1], 1 / part[0]))
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` without its text and with ``score``: the probability of good quality, 0 to 1.

    Null counts as empty; empty texts get the curve's value at no difference. A
    column named ``score`` is replaced.
    """
    kept = [c for c in docs.columns if c != text and c.lower() != "score"]
    source = docs.select(F.col(f"`{text}`").cast("binary").alias(text), *[F.col(f"`{c}`") for c in kept])
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[1:]]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            made = np.array([own.difference(t.as_buffer() if t.is_valid else b"") for t in batch.column(0)], dtype=float)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(own.score(made))], names=[*kept, "score"])

    return source.mapInArrow(run, ", ".join([*fields, "score double"]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; one fold in three is held out of the fitting."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    labels = read_columns(spark, folder, "labels", "doc_id", "quality").where(fold("doc_id", 3) != 1)
    model = fit_quality(docs, labels, "doc_id", "text", "quality")
    scored = score_quality(docs.withColumn("held_out", fold("doc_id", 3) == 1), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

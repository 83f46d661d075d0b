"""Language identification with error-correcting output codes.

Each language has a binary codeword. One classifier per code bit tells, from
byte n-grams, whether a text belongs to the languages with a 1 or to those with
a 0 at that place. The votes of all classifiers are compared with every
codeword; a vote counts as much as its classifier proved reliable for that
language on the training texts, and the codeword with the smallest loss wins.
A few wrong votes thus leave the decision right, and a runner-up that is nearly
as close marks the text as ambiguous.

Fitting reads a bounded sample of the labelled texts: about ``per_language``
documents of each language, chosen by a hash of their key. Spark counts their
n-grams; the driver only sees one bounded table of sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionscope.llm.packed import Slice, slices
from missionscope.llm.tables import fold, read_columns

UNDETERMINED = "und"
BUCKETS = 1 << 14
PER_LANGUAGE = 2000
# A runner-up whose share of the belief exceeds this part of the winner's makes a text ambiguous.
AMBIGUOUS = 0.5

# Letters keep their (lower-cased) byte; everything below 128 that is no letter
# becomes a space. The two-byte capitals U+00C0-U+00DE and the capitals of Greek
# and Cyrillic stay as they are: they are rare and are learned like others.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
FOLDED[:65] = FOLDED[91:97] = FOLDED[123:128] = 32


def codewords(languages: int, most_bits: int = 31) -> np.ndarray:
    """One row of -1 and 1 per language.

    For few languages the code holds every way to split them into two groups;
    for many, the best of a fixed series of random codes by its least distance.
    """
    if languages < 2:
        return np.ones((languages, 1), dtype=np.int8)
    if 2 ** (languages - 1) - 1 <= most_bits:
        splits = [s for n in range(1, languages) for s in combinations(range(1, languages), n)]
        code = np.ones((languages, len(splits)), dtype=np.int8)
        for bit, group in enumerate(splits):
            code[list(group), bit] = -1
        return code
    bits = max(most_bits, 10 * int(np.ceil(np.log2(languages))))
    random = np.random.default_rng(11)
    best, most = None, -1
    for _ in range(200):
        code = random.choice(np.array([-1, 1], dtype=np.int8), (languages, bits))
        least = ((bits - code.astype(int) @ code.T) // 2 + bits * np.eye(languages, dtype=int)).min()
        if least > most and (abs(code.sum(axis=0)) < languages).all():
            best, most = code, least
    return best


def gram_buckets(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter trigrams of a slice and the document of each; runs of non-letters count once."""
    data = FOLDED[part.data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[part.offsets] = True
    space = data == 32
    kept = np.ones(len(data), dtype=bool)
    kept[1:] = ~(space[1:] & space[:-1]) | edge[1:-1]
    places = np.flatnonzero(kept)
    doc = np.repeat(np.arange(len(part), dtype=np.int32), np.diff(np.searchsorted(places, part.offsets)))
    data = data[places].astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32)
    grams = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    inside = doc[:-2] == doc[2:]
    grams = (grams[inside] * np.uint32(2654435761)) >> np.uint32(18)
    return grams.astype(np.int64), doc[:-2][inside]


def has_letter(part: Slice) -> np.ndarray:
    """Whether each document of a slice has a letter: an ASCII letter or, beyond ASCII, ``str.isalpha``."""
    letter = FOLDED[part.data] != 32
    ascii_letter = letter & (part.data < 128)
    found = np.diff(np.concatenate([[0], np.cumsum(ascii_letter)])[part.offsets]) > 0
    for i in np.flatnonzero(~found):
        text = part.data[part.offsets[i] : part.offsets[i + 1]].tobytes().decode("utf-8", "replace")
        found[i] = any(c.isalpha() for c in text)
    return found


@dataclass
class LanguageModel:
    """Languages, their codewords, the classifiers' n-gram weights and reliabilities."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray  # n-gram bucket x code bit
    reliability: np.ndarray  # language x code bit

    def votes(self, part: Slice) -> np.ndarray:
        """Mean evidence of each bit's classifier for every document of a slice."""
        grams, doc = gram_buckets(part)
        count = np.maximum(np.bincount(doc, minlength=len(part)), 1)
        votes = [np.bincount(doc, weights=column[grams], minlength=len(part)) for column in self.weights.T]
        return np.stack(votes, axis=1) / np.sqrt(count)[:, None]

    def decode(self, votes: np.ndarray) -> np.ndarray:
        """Belief in each language: the softmax of its negative weighted loss."""
        loss = np.zeros((len(votes), len(self.languages)))
        for i, word in enumerate(self.code):
            loss[:, i] = np.logaddexp(0, -votes * word) @ self.reliability[i]
        belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return belief / belief.sum(axis=1, keepdims=True)


def _counted(sample: DataFrame, languages: list[str]) -> np.ndarray:
    """N-gram counts by language over the sample, summed by Spark."""
    number = {language: i for i, language in enumerate(languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(number), BUCKETS), dtype=np.int64)
        for batch in batches:
            own = np.array([number[x] for x in batch.column(1).to_pylist()], dtype=np.int64)
            for part in slices(batch.column(0)):
                grams, doc = gram_buckets(part)
                place = own[part.first + doc] * BUCKETS + grams
                counts += np.bincount(place, minlength=counts.size).reshape(counts.shape)
        place = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(counts.ravel()[place])], names=["place", "n"])

    sums = sample.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(languages) * BUCKETS)
    counts[sums["place"].to_numpy()] = sums["n"].to_numpy()
    return counts.reshape(len(languages), BUCKETS)


def _reliability(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """How often each classifier votes right on the sample texts of each language."""
    number = {language: i for i, language in enumerate(model.languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right = np.zeros_like(model.weights, shape=model.code.shape)
        texts = np.zeros(len(number))
        for batch in batches:
            own = np.array([number[x] for x in batch.column(1).to_pylist()], dtype=np.int64)
            for part in slices(batch.column(0)):
                language = own[part.first : part.first + len(part)]
                np.add.at(right, language, model.votes(part) * model.code[language] > 0)
                np.add.at(texts, language, 1)
        rows = [(i, texts[i], right[i].tolist()) for i in range(len(texts)) if texts[i]]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["i", "n", "right"])

    flat = sample.mapInArrow(run, "i long, n double, right array<double>").select("i", "n", F.posexplode("right"))
    shares = flat.groupBy("i", "pos").agg((F.sum("col") / F.sum("n")).alias("share")).collect()
    reliability = np.full(model.code.shape, 0.5)
    for row in shares:
        reliability[row["i"], row["pos"]] = row["share"]
    reliability = np.maximum(2 * reliability - 1, 0.01)  # a guessing classifier hardly counts
    return reliability / reliability.sum(axis=1, keepdims=True)


def fit_languages(
    labelled: DataFrame, key: str, text: str = "text", language: str = "lang", per_language: int = PER_LANGUAGE
) -> LanguageModel:
    """Learn the languages that ``labelled`` names; rows without text or language are ignored."""
    known = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    sizes = {row[0]: row[1] for row in known.groupBy(language).count().collect()}
    languages = sorted(sizes)
    code = codewords(len(languages))
    if not languages:
        return LanguageModel([], code, np.zeros((BUCKETS, 1)), np.ones((0, 1)))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k]))])
    chosen = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < share[F.col(language)] * 1_000_000
    sample = known.where(chosen).select(F.col(text).alias("text"), F.col(language).alias("lang"))
    counts = _counted(sample, languages) + 0.5
    share_of_gram = counts / counts.sum(axis=1, keepdims=True)
    weights = np.zeros((BUCKETS, code.shape[1]))
    for bit, side in enumerate(code.T):
        if (side == 1).any() and (side == -1).any():
            weights[:, bit] = np.log(share_of_gram[side == 1].mean(axis=0) / share_of_gram[side == -1].mean(axis=0))
    model = LanguageModel(languages, code, weights, np.full(code.shape, 1 / code.shape[1]))
    model.reliability = _reliability(sample, model)
    return model


PREDICTED = {"lang_pred": "string", "score": "double", "ambiguous": "boolean"}


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (belief in it, 0 to 1) and ``ambiguous`` to every row.

    A text that is null or has no letter gets ``und`` with score 0. Columns of
    ``docs`` named like an added one are replaced. A model without languages
    predicts ``und`` for every text.
    """
    kept = [c for c in docs.columns if c.lower() not in PREDICTED]
    source = docs.select(*[F.col(f"`{c}`") for c in kept])
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema]
    place = kept.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            best = np.full(batch.num_rows, len(names) - 1)
            score, unsure = np.zeros(batch.num_rows), np.ones(batch.num_rows, dtype=bool)
            for part in slices(batch.column(place)) if own.languages else ():
                rows = slice(part.first, part.first + len(part))
                belief = own.decode(own.votes(part))
                order = np.sort(belief, axis=1)
                letters = has_letter(part)
                best[rows] = np.where(letters, belief.argmax(axis=1), len(names) - 1)
                score[rows] = np.where(letters, order[:, -1], 0.0)
                second = order[:, -2] if order.shape[1] > 1 else 0.0
                unsure[rows] = ~letters | (second > AMBIGUOUS * order[:, -1])
            added = [pa.array(names[best], pa.string()), pa.array(score), pa.array(unsure)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*kept, *PREDICTED])

    return source.mapInArrow(run, ", ".join(fields + [f"{name} {kind}" for name, kind in PREDICTED.items()]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; one fold in three is held out of the fitting."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text", "lang")
    held_out = fold("doc_id", 3) == 1
    model = fit_languages(docs.where(~held_out), "doc_id")
    keyed = docs.select("doc_id", "text", held_out.alias("held_out"))
    return identify_languages(keyed, model).drop("text")

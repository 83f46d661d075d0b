"""An interpolated modified Kneser-Ney bigram model of a whole corpus.

Spark tasks count word pairs with numpy and send each shard's pairs as packed
arrays. The tasks that own a shard merge them and write sorted hash arrays into
a folder that all workers mount; scoring tasks map these files into memory and
touch only the pages they look up, so no worker holds the model.

Words are known by 48 bits of a hash. Words that precede very many others are
split over several shards. The folder lies under ``spark.checkpoint.dir`` unless
another is given, and stays there for later use.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionscope.llm.packed import LOWER, NOT_SPACE, Slice, joined, slices, sum_by_document, word_hashes, words_of
from missionscope.llm.tables import fold, read_columns
from missionscope.session import shared_dir

END, START = np.uint64(1), np.uint64(2)
ID_BITS = 48
SHARD_BYTES = 16_000_000
FLUSH_TOKENS = 3_000_000
SAMPLE = 64  # one document in so many is read to size the shards and to find frequent words
FREQUENT = 1000  # a word is frequent above this part of the sample's words, so there are fewer than this many
SPREAD = 16
_APART = np.uint64(0x5851F42D4C95)
_MASK = np.uint64((1 << ID_BITS) - 1)


def mounted_path(folder: str) -> str:
    """The path at which workers see a shared folder; it must be mounted to be mapped into memory."""
    scheme, colon, path = folder.partition(":")
    if not colon:
        return folder
    if scheme != "file":
        raise ValueError(f"the model needs a folder that all workers mount, not {folder}")
    return "/" + path.lstrip("/")


def tokens(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of a slice, each document's closed by ``END``, the token before each, and where documents begin."""
    data = LOWER[part.data]
    words = words_of(data, part.offsets, NOT_SPACE)
    first = words.first + np.arange(len(words.first))
    ids = np.full(len(words) + len(part), END)
    ids[np.arange(len(words)) + words.doc] = np.maximum(word_hashes(data, words) >> np.uint64(64 - ID_BITS), np.uint64(3))
    before = np.empty_like(ids)
    before[1:] = ids[:-1]
    before[first[:-1]] = START
    return ids, before, first


def _pack(ids: np.ndarray) -> bytes:
    return np.ascontiguousarray(ids).view(np.uint8).reshape(-1, 8)[:, : ID_BITS // 8].tobytes()


def _unpack(blobs: list[bytes]) -> np.ndarray:
    packed = np.frombuffer(b"".join(blobs), dtype=np.uint8).reshape(-1, ID_BITS // 8)
    wide = np.zeros((len(packed), 8), dtype=np.uint8)
    wide[:, : ID_BITS // 8] = packed
    return wide.view(np.uint64).ravel()


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each run of them begins."""
    order = np.argsort(keys)
    ranked = keys[order]
    return order, np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(keys) else np.zeros(0, np.int64)


def _share(ids: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each id: equal ranges of ids, so files in shard order are sorted as a whole."""
    return ((ids >> np.uint64(16)) * np.uint64(shards) >> np.uint64(ID_BITS - 16)).astype(np.int64)


def _placed(before: np.ndarray, ids: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The id that decides a pair's shard: the first word's, moved by the second if the first is frequent."""
    if not len(frequent):
        return before
    place = np.minimum(np.searchsorted(frequent, before), len(frequent) - 1)
    moved = (before + (ids % np.uint64(SPREAD)) * _APART) & _MASK
    return np.where(frequent[place] == before, moved, before)


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What modified Kneser-Ney takes from counts 0, 1, 2 and 3 or more; half a count where a corpus is too small to tell."""
    made = [0.0]
    for count, (low, high) in enumerate(((n1, n2), (n2, n3), (n3, n4)), 1):
        value = count - (count + 1) * n1 / (n1 + 2 * n2) * high / low if n1 and low else 0.5
        made.append(min(max(value, 0.05), count) if value > 0 else 0.5)
    return np.array(made)


@dataclass
class KneserNeyModel:
    """Where the model's files lie, and the corpus totals."""

    folder: str
    shards: int
    frequent: np.ndarray
    n_tokens: int
    n_types: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    n_pairs: int  # distinct pairs
    rest: float  # the share that discounting words leaves for unknown ones

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    @cached_property
    def _files(self) -> dict:
        return {}

    def _open(self, name: str) -> np.ndarray:
        if name not in self._files:
            self._files[name] = np.load(os.path.join(self.folder, name + ".npy"), mmap_mode="r")
        return self._files[name]

    def _search(self, kind: str, shard: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each shard asked: its number, which keys it holds, and their places in its files."""
        by_shard = np.argsort(shard, kind="stable")
        ends = np.searchsorted(shard[by_shard], np.arange(self.shards + 1))
        for number in np.flatnonzero(np.diff(ends)):
            own = by_shard[ends[number] : ends[number + 1]]
            own = own[np.argsort(keys[own])]
            stored = self._open(f"{kind}-{number}-keys")
            if len(stored):
                place = np.minimum(np.searchsorted(stored, keys[own]), len(stored) - 1)
                known = stored[place] == keys[own]
                yield int(number), own[known], place[known]

    def word_statistics(self, ids: np.ndarray) -> np.ndarray:
        """Per id: its count, how many words follow it once, twice and more often, and how many precede it."""
        found = np.zeros((len(ids), 5))
        for number, own, place in self._search("words", _share(ids, self.shards), ids):
            found[own] = self._open(f"words-{number}-values")[place]
        return found

    def pair_counts(self, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """How often the corpus has each pair."""
        found = np.zeros(len(ids))
        for number, own, place in self._search("pairs", _share(_placed(before, ids, self.frequent), self.shards), joined(before, ids)):
            counts = self._open(f"pairs-{number}-values")[place].astype(np.float64)
            large = np.flatnonzero(counts == 255)
            if len(large):
                more = self._open(f"pairs-{number}-large")
                counts[large] = more[1][np.searchsorted(more[0], place[large])]
            found[own] = counts
        return found

    def score(self, part: Slice) -> tuple[np.ndarray, ...]:
        """Tokens, known tokens, add-one unigram score and model score of each document of a slice."""
        ids, before, first = tokens(part)
        distinct, back = np.unique(np.concatenate([ids, [START]]), return_inverse=True)
        word = self.word_statistics(distinct)
        count = word[:, 0].copy()
        start = np.searchsorted(distinct, START)
        count[distinct == END] = count[start]  # as many documents end as begin
        preceding = word[:, 4]
        single = np.maximum(preceding - self.word_discounts[np.minimum(preceding, 3).astype(int)], 0) / max(self.n_pairs, 1)
        single += self.rest / (self.n_types + 1)
        followed = word[:, 0]
        left = (word[:, 1:4] @ self.pair_discounts[1:]) / np.maximum(followed, 1)
        now = back[:-1]
        previous = np.r_[start, now[:-1]]
        previous[first[:-1]] = start
        pairs = self.pair_counts(before, ids)
        taken = np.maximum(pairs - self.pair_discounts[np.minimum(pairs, 3).astype(int)], 0)
        seen = followed[previous] > 0
        chance = np.where(seen, taken / np.maximum(followed[previous], 1) + left[previous] * single[now], single[now])
        base = np.log10((count[now] + 1) / (self.n_tokens + self.n_types + 1))
        columns = np.stack([np.ones(len(ids)), count[now] > 0, base, np.log10(chance)], axis=1)
        return tuple(sum_by_document(columns, first).T)


def _count_pairs(shards: int, frequent: np.ndarray):
    """Counts the pairs of a task's texts; a row for each shard and some million tokens."""

    def flush(held: list) -> Iterator[pa.RecordBatch]:
        before, ids = (np.concatenate(column) for column in zip(*held, strict=True))
        order, first = _grouped(joined(before, ids))
        count = np.diff(np.r_[first, len(order)]).astype(np.uint32)
        before, ids = before[order[first]], ids[order[first]]
        place = _placed(before, ids, frequent)
        order = np.argsort(place)
        place, before, ids, count = place[order], before[order], ids[order], count[order]
        ends = np.searchsorted(_share(place, shards), np.arange(shards + 1))
        for shard in np.flatnonzero(np.diff(ends)):
            own = slice(ends[shard], ends[shard + 1])
            first = np.flatnonzero(np.r_[True, (before[own][1:] != before[own][:-1])])
            runs = np.diff(np.r_[first, own.stop - own.start]).astype(np.uint32)
            row = [shard, _pack(before[own][first]), runs.tobytes(), _pack(ids[own]), count[own].tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=["shard", "before", "runs", "ids", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch.column(0)):
                ids, before, _ = tokens(part)
                held.append((before, ids))
                size += len(ids)
                if size >= FLUSH_TOKENS:
                    yield from flush(held)
                    held, size = [], 0
        if held:
            yield from flush(held)

    return run


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[list]]]:
    """Rows sorted by shard, one shard at a time."""
    shard, rows = None, []
    for batch in batches:
        for row in zip(*batch.to_pydict().values(), strict=True):
            if row[0] != shard and rows:
                yield shard, [list(c) for c in zip(*rows, strict=True)][1:]
                rows = []
            shard = row[0]
            rows.append(row)
    if rows:
        yield shard, [list(c) for c in zip(*rows, strict=True)][1:]


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write one array; a repeated task replaces the file as a whole."""
    os.makedirs(folder, exist_ok=True)
    own = os.path.join(folder, f".{name}-{uuid.uuid4().hex}.npy")
    np.save(own, values)
    os.replace(own, os.path.join(folder, name + ".npy"))


def _merge_pairs(folder: str, shards: int):
    """Writes each shard's pairs; returns what they say of single words, by the words' shard."""

    def statistics(ids: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        order, first = _grouped(ids)
        ids, values = ids[order[first]], np.add.reduceat(values[order], first, axis=0)
        ends = np.searchsorted(_share(ids, shards), np.arange(shards + 1))
        for shard in np.flatnonzero(np.diff(ends)):
            own = slice(ends[shard], ends[shard + 1])
            row = [shard, _pack(ids[own]), np.ascontiguousarray(values[own].T).tobytes(), values.shape[1]]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=["shard", "ids", "stats", "width"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, (before, runs, ids, counts) in _by_shard(batches):
            before = np.repeat(_unpack(before), np.frombuffer(b"".join(runs), dtype=np.uint32))
            ids, counts = _unpack(ids), np.frombuffer(b"".join(counts), dtype=np.uint32)
            keys = joined(before, ids)
            order, first = _grouped(keys)
            count = np.add.reduceat(counts[order].astype(np.int64), first)
            before, ids, keys = before[order[first]], ids[order[first]], keys[order[first]]
            large = np.flatnonzero(count >= 255)
            _save(folder, f"pairs-{shard}-keys", keys)
            _save(folder, f"pairs-{shard}-values", np.minimum(count, 255).astype(np.uint8))
            _save(folder, f"pairs-{shard}-large", np.stack([large, count[large]]))
            yield from statistics(before, np.stack([count, count == 1, count == 2, count > 2, count == 3, count == 4], axis=1).astype(np.int64))
            yield from statistics(ids, np.ones((len(ids), 1), dtype=np.int64))

    return run


TOTALS = ["tokens", "types", "p1", "p2", "p3", "p4", "w1", "w2", "w3", "w4", "w3_up", "pairs"]


def _merge_words(folder: str):
    """Writes each shard's words; returns its part of the corpus totals."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, (ids, stats, width) in _by_shard(batches):
            parts = []
            for packed, values, columns in zip(ids, stats, width, strict=True):
                values = np.frombuffer(values, dtype=np.int64).reshape(columns, -1).T
                parts.append(np.zeros((len(values), 7), dtype=np.int64))
                parts[-1][:, slice(0, 6) if columns == 6 else slice(6, 7)] = values
            ids, values = _unpack(ids), np.concatenate(parts)
            order, first = _grouped(ids)
            ids, values = ids[order[first]], np.add.reduceat(values[order], first, axis=0)
            _save(folder, f"words-{shard}-keys", ids)
            kept = values[:, [0, 1, 2, 3, 6]]
            _save(folder, f"words-{shard}-values", kept.astype(np.uint32 if kept.max() < 2**32 else np.uint64))
            preceding = values[:, 6]
            row = [values[:, 0].sum(), (preceding > 0).sum(), *values[:, [1, 2, 4, 5]].sum(axis=0)]
            row += [*((preceding == n).sum() for n in range(1, 5)), (preceding > 2).sum(), preceding.sum()]
            yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in row], names=TOTALS)

    return run


def _frequent_words(docs: DataFrame, key: str, text: str) -> tuple[np.ndarray, int]:
    """Words that a sample shows to precede many others, and the corpus size it suggests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                ids, count = np.unique(tokens(part)[0], return_counts=True)
                ids, count = np.r_[ids.astype(np.int64), -1], np.r_[count, len(part.data)]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(count)], names=["id", "n"])

    sample = docs.where(F.pmod(F.xxhash64(key), F.lit(SAMPLE)) == 0).select(text)
    counts = sample.mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).checkpoint()
    words, size = counts.agg(F.sum(F.when(F.col("id") >= 0, F.col("n"))), F.sum(F.when(F.col("id") < 0, F.col("n")))).first()
    often = counts.where((F.col("id") > 2) & (F.col("n") > max(100, (words or 0) / FREQUENT))).select("id").collect()
    return np.sort(np.array([r["id"] for r in often], dtype=np.uint64)), (size or 0) * SAMPLE


def fit_language_model(docs: DataFrame, key: str, text: str = "text", folder: str | None = None) -> KneserNeyModel:
    """Count all of ``docs`` and write the model; null texts count as empty."""
    folder = mounted_path(folder or f"{shared_dir(docs.sparkSession)}/words-{uuid.uuid4().hex}")
    frequent, size = _frequent_words(docs, key, text)
    shards = max(1, -(-size // SHARD_BYTES))
    counted = docs.select(text).mapInArrow(
        _count_pairs(shards, frequent), "shard long, before binary, runs binary, ids binary, counts binary"
    )
    # One shard to a task: hashing the numbers would give some tasks many shards and others none.
    own = F.col("shard").cast("int")
    merged = counted.repartitionById(shards, own).sortWithinPartitions("shard")
    stats = merged.mapInArrow(_merge_pairs(folder, shards), "shard long, ids binary, stats binary, width long")
    words = stats.repartitionById(shards, own).sortWithinPartitions("shard")
    totals = words.mapInArrow(_merge_words(folder), ", ".join(f"{name} long" for name in TOTALS))
    found = totals.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in TOTALS]).first()
    pair = discounts(found["p1"], found["p2"], found["p3"], found["p4"])
    word = discounts(found["w1"], found["w2"], found["w3"], found["w4"])
    rest = (word[1] * found["w1"] + word[2] * found["w2"] + word[3] * found["w3_up"]) / found["pairs"] if found["pairs"] else 1.0
    filled = shards if found["pairs"] else 0
    if filled:
        _fill_gaps(folder, shards)
    return KneserNeyModel(folder, filled, frequent, found["tokens"], found["types"], pair, word, found["pairs"], rest)


def _fill_gaps(folder: str, shards: int) -> None:
    """Shards that got no pair or word have no file yet; give them empty ones."""
    there = set(os.listdir(folder))
    for shard in range(shards):
        for kind in ("pairs", "words"):
            if f"{kind}-{shard}-keys.npy" not in there:
                _save(folder, f"{kind}-{shard}-keys", np.zeros(0, dtype=np.uint64))


SCORES = ["n_tokens", "n_known", "base_score", "score"]


def score_texts(docs: DataFrame, model: KneserNeyModel, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``n_tokens, n_known, base_score, score, perplexity``.

    Scores are log10 probabilities of the whole text and its end; null counts as
    empty, which is the end alone. Columns named like an added one are replaced.
    """
    kept = [c for c in docs.columns if c != text and c.lower() not in [*SCORES, "perplexity"]]
    source = docs.select(F.col(f"`{text}`"), *[F.col(f"`{c}`") for c in kept])
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[1:]]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), 4 << 20):
                n_tokens, n_known, base, score = shared.value.score(part)
                own = batch.slice(part.first, len(part)).columns[1:]
                made = [pa.array(n_tokens.astype(np.int64)), pa.array(n_known.astype(np.int64)), pa.array(base), pa.array(score)]
                yield pa.RecordBatch.from_arrays([*own, *made], names=[*kept, *SCORES])

    schema = ", ".join([*fields, "n_tokens long", "n_known long", "base_score double", "score double"])
    return source.mapInArrow(run, schema).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score by a model of the corpus; one fold in seven is held out of the counting."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    model = fit_language_model(docs.where(~held_out), "doc_id")
    scored = score_texts(docs.withColumn("held_out", held_out), model)
    return scored.withColumn("train_tokens", F.lit(model.n_tokens).cast("long"))

"""Near-duplicate documents by SimHash and a byte-position inverted index.

A document's 64-bit fingerprint has a bit set where more than half of its word
shingles' hashes have it. Two fingerprints that differ in at most ``d`` bits
share at least ``8 - d`` of their eight bytes at the same positions. The index
therefore files each distinct fingerprint under every choice of ``7 - d`` of its
first seven positional bytes: any pair that shares enough bytes meets in at least
one posting list. Inside a list the shared positional bytes of each pair are
tallied, pairs below the guaranteed minimum are dropped, and the rest are
verified bit by bit.

Exact copies have one fingerprint and enter the index once. A list returns only
links that join its members into groups, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from missionscope.llm.components import connected_components, local_components
from missionscope.llm.tables import read_columns
from missionscope.session import shared_dir

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
# Posting lists above this length are first linked by single-bit neighbours.
LONG_LIST = 512
_LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray) -> int:
    """The bits set in more than half of the 64-bit hashes."""
    totals = np.zeros((8, 8), dtype=np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first : first + (1 << 16)]
        # Bit k of every byte in its own byte lane; 255 hashes fit before a lane overflows.
        lanes = (part[:, None] >> np.arange(8, dtype=np.uint64)) & _LANES
        sums = np.add.reduceat(lanes, np.arange(0, len(part), 255), axis=0)
        totals += sums.view(np.uint8).reshape(-1, 8, 8).sum(axis=0, dtype=np.int64)
    bits = 2 * totals > len(hashes)  # bit of the byte x byte, lowest first
    return sum(1 << (8 * int(byte) + int(bit)) for bit, byte in np.argwhere(bits))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text: A-Z lower-cased, words between ASCII white space, repeats counted."""
    words = text.lower().split()
    if not words:
        return 0
    flat = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(flat, SEED)
    spans = zip([0, *ends], ends[shingle_words - 1 :], strict=False)
    hashes = [digest(flat[start : end - 1], SEED) for start, end in spans]
    return majority_bits(np.array(hashes, dtype=np.uint64))


def fingerprints(docs: DataFrame, key: str, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(key, fp)`` of every row; ``fp`` holds the fingerprint's bits as a signed long."""
    kind = docs.select(key).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.zeros(batch.num_rows, dtype=np.uint64)
            for i, value in enumerate(batch.column(1)):
                made[i] = fingerprint(value.as_buffer().to_pybytes() if value.is_valid else b"", shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made.view(np.int64))], names=["key", "fp"])

    source = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return source.mapInArrow(run, f"key {kind}, fp long")


def posting_keys(fp: Column, max_bits: int) -> Column:
    """One key for each choice of ``7 - max_bits`` positional bytes among the first seven."""
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must lie between 0 and 6")
    keys = []
    for number, places in enumerate(combinations(range(7), 7 - max_bits)):
        mask = sum(0xFF << (8 * place) for place in places)
        keys.append(F.xxhash64(F.lit(number), fp.bitwiseAND(F.lit(mask))))
    return F.array(*keys)


def near(left: np.ndarray, right: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs share enough positional bytes and differ in few enough bits."""
    differing = left ^ right
    tally = np.zeros(differing.shape, dtype=np.uint8)
    for place in range(8):
        tally += (differing >> np.uint64(8 * place)) & np.uint64(0xFF) == 0
    close = tally >= 8 - max_bits
    close[close] = np.bitwise_count(differing[close]) <= max_bits
    return close


def link_long_list(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all members of one long posting list that belong together.

    In a dense group nearly every fingerprint has neighbours one bit away. These
    are found by looking up each flipped fingerprint; then only members outside
    the largest group so far are compared with the whole list.
    """
    order = np.argsort(fps)
    ranked = fps[order]
    left, right = [], []
    for bit in range(64 if max_bits else 0):
        place = np.minimum(np.searchsorted(ranked, ranked ^ np.uint64(1 << bit)), len(ranked) - 1)
        found = np.flatnonzero(ranked[place] == ranked ^ np.uint64(1 << bit))
        left.append(order[found])
        right.append(order[place[found]])
    left = np.concatenate(left) if left else np.zeros(0, dtype=np.int64)
    right = np.concatenate(right) if right else np.zeros(0, dtype=np.int64)
    label = local_components(len(fps), left, right)
    rest = np.flatnonzero(label != np.bincount(label).argmax())
    more_left, more_right = [left], [right]
    for first in range(0, len(rest), 64):
        own = rest[first : first + 64]
        i, j = np.nonzero(near(fps[own][:, None], fps[None, :], max_bits))
        apart = label[own[i]] != label[j]
        i, j = own[i[apart]], j[apart]
        more_left.append(i)
        more_right.append(j)
    return np.concatenate(more_left), np.concatenate(more_right)


def links_of_lists(keys: np.ndarray, fps: np.ndarray, nodes: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links between members of complete posting lists, one per member and group at most."""
    start = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    size = np.diff(np.r_[start, len(keys)])
    left, right = [], []
    for first, length in zip(start[size > LONG_LIST], size[size > LONG_LIST], strict=True):
        a, b = link_long_list(fps[first : first + length], max_bits)
        left.append(a + first)
        right.append(b + first)
    short = np.flatnonzero(np.repeat((size > 1) & (size <= LONG_LIST), size))
    lists, own = keys[short], fps[short]
    for step in range(1, LONG_LIST):
        together = np.flatnonzero(lists[step:] == lists[:-step])
        if not len(together):
            break
        together = together[near(own[together], own[together + step], max_bits)]
        left.append(short[together])
        right.append(short[together + step])
    if left:
        label = local_components(len(keys), np.concatenate(left), np.concatenate(right))
        moved = np.flatnonzero(label != np.arange(len(keys)))
    else:
        label = moved = np.zeros(0, dtype=np.int64)
    return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[label[moved]])], names=["a", "b"])


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that join the nodes of ``distinct(fp, node)`` whose fingerprints are near."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, dtype=np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns, strict=True)]
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if whole:
                yield links_of_lists(held[0][:whole], held[1][:whole].view(np.uint64), held[2][:whole], max_bits)
                held = [h[whole:] for h in held]
        if len(held[0]):
            yield links_of_lists(held[0], held[1].view(np.uint64), held[2], max_bits)

    postings = distinct.select(F.explode(posting_keys(F.col("fp"), max_bits)).alias("list"), "fp", "node")
    return postings.repartition("list").sortWithinPartitions("list").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, key: str, text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(key, fingerprint, component_id)`` of every row.

    ``key`` is an integer column; the component is the smallest key reachable
    over links of at most ``max_bits`` differing bits, a row's own included.
    Texts without words, null ones too, have fingerprint zero and are linked
    like any other. Repeated rows stay repeated.
    """
    shared_dir(docs.sparkSession)
    own = fingerprints(docs, key, text, shingle_words).checkpoint()
    distinct = own.groupBy("fp").agg(F.min("key").cast("long").alias("node"))
    moved = connected_components(near_links(distinct, max_bits))
    component = F.coalesce("component", "node").alias("component_id")
    labelled = distinct.join(moved, "node", "left").select("fp", component)
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return own.join(labelled, "fp").select(F.col("key").alias(key), digits, "component_id")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_columns(spark, folder, "documents", "doc_id", "text"), "doc_id")

"""Test passages inside training text, found with a positional inverted index.

Test items are cut into windows of consecutive words. The corpus frequency of
every test word is counted first; each window is then looked up by its rarest
words only. Their postings (document, position) are stored in the checkpoint
folder, shifted by the word's offset inside the window and intersected: where
the shifted lists agree, the window may start. Candidates are checked word by
word against the text, which leaves exact phrase matches, and close to a
candidate start also proximity matches: most of a window's words within a
slightly wider span.

Workers know the test vocabulary in blocks of bounded size, so a test set of any
size is handled exactly: more words only mean more passes over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from missionscope.llm.packed import ALPHANUMERIC, LOWER, slices, word_hashes, words_of
from missionscope.llm.tables import read_columns
from missionscope.session import shared_dir

# Runs of digits, letters and anything beyond ASCII, once A-Z are lower-cased.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

WINDOW_WORDS = 10
SLACK = 3
NEAR_SHARE = 0.8
TERMS_PER_BLOCK = 500_000
IDS_TO_BROADCAST = 500_000


def words(text: Column) -> Column:
    """The words of a text column; null has none."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, SMALL), F.lit(WORD), F.lit(0)), F.array())


def windows(items: DataFrame, key: str, text: str, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(phrase, terms, items)``: each distinct window with the ids of its items.

    An item with fewer words than a window is one window; one without words has none.
    """
    cut = items.select(F.col(key).cast("string").alias("item"), words(F.col(text)).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window_words + 1, F.lit(1)))
    terms = cut.select("item", "w", F.explode(starts).alias("i")).select("item", F.slice("w", F.col("i"), window_words).alias("terms"))
    phrase = F.concat_ws(" ", "terms").alias("phrase")
    return terms.groupBy(phrase).agg(F.first("terms").alias("terms"), F.collect_set("item").alias("items"))


def _term_blocks(terms: DataFrame, per_block: int) -> Iterator[pa.Table]:
    """The distinct ``term`` values with their ids, in blocks of about ``per_block``."""
    blocks = -(-terms.count() // per_block)
    for block in range(blocks):
        own = terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == block)
        yield own.select("term", F.xxhash64("term").alias("id")).toArrow()


class TermBlock:
    """Hashes of some test words, sorted, and their ids."""

    def __init__(self, table: pa.Table):
        texts = table["term"].combine_chunks()
        ids = table["id"].to_numpy()
        hashes = np.zeros(len(ids), dtype=np.uint64)
        for part in slices(texts):
            found = words_of(part.data, part.offsets, ALPHANUMERIC)
            hashes[part.first + found.doc] = word_hashes(part.data, found)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], ids[order]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the hashes that belong to the block, and where in the block."""
        # A table over the low 16 bits spares most words the search.
        if not hasattr(self, "_low"):
            self._low = np.zeros(1 << 16, dtype=bool)
            self._low[self.hashes & np.uint64(0xFFFF)] = True
        maybe = np.flatnonzero(self._low[hashes & np.uint64(0xFFFF)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        right = self.hashes[place] == hashes[maybe]
        return maybe[right], place[right]


def count_terms(docs: DataFrame, terms: DataFrame, text: str, per_block: int = TERMS_PER_BLOCK) -> DataFrame:
    """``(id, n)``: how often each of ``terms`` occurs in the corpus; absent ones are left out."""
    counts = docs.sparkSession.createDataFrame([], "id long, n long")
    for table in _term_blocks(terms, per_block):
        shared = docs.sparkSession.sparkContext.broadcast(TermBlock(table))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block = shared.value
            total = np.zeros(len(block.ids), dtype=np.int64)
            for batch in batches:
                for part in slices(batch.column(0)):
                    data = LOWER[part.data]
                    _, place = block.find(word_hashes(data, words_of(data, part.offsets, ALPHANUMERIC)))
                    total += np.bincount(place, minlength=len(total))
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(block.ids[some]), pa.array(total[some])], names=["id", "n"])

        counts = counts.union(docs.select(text).mapInArrow(run, "id long, n long"))
    return counts.groupBy("id").agg(F.sum("n").alias("n"))


def positional_index(docs: DataFrame, key: str, text: str, terms: DataFrame, per_block: int = TERMS_PER_BLOCK) -> DataFrame:
    """``(key, n_words, postings)``: positions of the given terms in every document, written to the checkpoint folder.

    With several blocks of terms a document has one row per block.
    """
    shared_dir(docs.sparkSession)
    kind = docs.select(key).schema[0].dataType.simpleString()
    schema = f"key {kind}, n_words long, postings array<struct<id: bigint, at: int>>"
    blocks = list(_term_blocks(terms, per_block)) or [pa.table({"term": pa.array([], pa.string()), "id": pa.array([], pa.int64())})]
    index = None
    for table in blocks:
        shared = docs.sparkSession.sparkContext.broadcast(TermBlock(table))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block = shared.value
            for batch in batches:
                for part in slices(batch.column(1)):
                    data = LOWER[part.data]
                    found = words_of(data, part.offsets, ALPHANUMERIC)
                    if len(block.ids):
                        word, place = block.find(word_hashes(data, found))
                    else:
                        word = place = np.zeros(0, dtype=np.int64)
                    at = (word - found.first[found.doc[word]]).astype(np.int32)
                    postings = pa.StructArray.from_arrays([pa.array(block.ids[place]), pa.array(at)], names=["id", "at"])
                    ends = np.searchsorted(found.doc[word], np.arange(len(part) + 1)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).slice(part.first, len(part)),
                            pa.array(np.diff(found.first).astype(np.int64)),
                            pa.ListArray.from_arrays(pa.array(ends), postings),
                        ],
                        names=["key", "n_words", "postings"],
                    )

        own = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema)
        index = own if index is None else index.union(own)
    return index.checkpoint()


def rarest_terms(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``(phrase_id, id, offset, needed)``: the two rarest words of each window that can occur at all, or its only one."""
    each = phrases.select(F.xxhash64("phrase").alias("phrase_id"), F.size("terms").alias("size"), F.posexplode("terms"))
    each = each.select("phrase_id", "size", F.col("pos").alias("offset"), F.xxhash64("col").alias("id"))
    known = each.join(counts, "id").groupBy("phrase_id", "size").agg(F.sort_array(F.collect_list(F.struct("n", "offset", "id"))).alias("t"))
    known = known.where(F.size("t") == F.col("size"))  # a word that the corpus lacks rules the window out
    chosen = known.select("phrase_id", F.explode(F.slice("t", 1, 2)).alias("t"), F.least(F.lit(2), "size").alias("needed"))
    return chosen.select("phrase_id", "t.id", "t.offset", "needed")


def _starts(postings: pa.ListArray, sought: tuple[np.ndarray, ...], slack: int) -> tuple[np.ndarray, ...]:
    """Row, phrase and start wherever the shifted postings of a phrase's rarest words agree within ``slack``."""
    ids, phrases, offsets, needed = sought
    flat = postings.flatten()
    row = np.repeat(np.arange(len(postings)), np.diff(postings.offsets.to_numpy()))
    own = flat.field("id").to_numpy()
    low, high = np.searchsorted(ids, own), np.searchsorted(ids, own, side="right")
    count = high - low
    use = np.arange(int(count.sum())) + np.repeat(low - (np.cumsum(count) - count), count)
    start = np.repeat(flat.field("at").to_numpy(), count) - offsets[use]
    row, phrase, offset = np.repeat(row, count), phrases[use], offsets[use]
    order = np.lexsort((start, phrase, row))
    row, phrase, offset, start = row[order], phrase[order], offset[order], start[order]
    met = needed[use][order] == 1
    # Among sorted starts, two words that agree within the slack have neighbours that do.
    beside = (row[1:] == row[:-1]) & (phrase[1:] == phrase[:-1]) & (offset[1:] != offset[:-1])
    beside &= start[1:] - start[:-1] <= slack
    met[1:] |= beside
    met[:-1] |= beside
    return row[met], phrase[met], start[met]


def intersect_postings(index: DataFrame, chosen: DataFrame, slack: int, per_block: int = TERMS_PER_BLOCK) -> DataFrame:
    """``(key, phrase_id, start)`` where a window may start, from the postings of its rarest words.

    All postings of a document lie together, so the lists are intersected where
    they are stored; the windows are sent to them in blocks of bounded size.
    """
    blocks = max(1, -(-chosen.count() // per_block))
    schema = f"key {index.schema['key'].dataType.simpleString()}, phrase_id long, start int"
    found = None
    for block in range(blocks):
        table = chosen.where(F.pmod("phrase_id", F.lit(blocks)) == block).orderBy("id").toArrow()
        columns = tuple(table[name].to_numpy() for name in ("id", "phrase_id", "offset", "needed"))
        shared = index.sparkSession.sparkContext.broadcast(columns)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, batch.num_rows, 1000):
                    part = batch.slice(first, 1000)
                    row, phrase, start = _starts(part.column(1), shared.value, slack)
                    columns = [part.column(0).take(pa.array(row)), pa.array(phrase), pa.array(start.astype(np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, names=["key", "phrase_id", "start"])

        own = index.select("key", "postings").mapInArrow(run, schema)
        found = own if found is None else found.union(own)
    return found.distinct()


def _covered(matches: Column) -> Column:
    """The number of distinct word positions inside the matches."""
    places = F.transform(matches, lambda m: F.sequence(m["start"], m["start"] + F.size(m["terms"]) - 1))
    return F.size(F.array_distinct(F.flatten(places))).cast("long")


def text_key(text: Column) -> Column:
    """A 128-bit digest that stands for a whole text; null and empty texts share one."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    key: str,
    item_key: str,
    text: str = "text",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    slack: int = SLACK,
) -> DataFrame:
    """One row per row of ``docs``: ``key, n_words, n_hit, items, near_items``, as :func:`passages_of_texts` finds them.

    Keys may be null or repeat, also with different texts: rows go by their texts.
    """
    rows = docs.select(F.col(f"`{key}`").alias("_row_key"), text_key(F.col(f"`{text}`")).alias("text_key"))
    found = passages_of_texts(docs, items, item_key, text, item_text, window_words, slack)
    joined = rows.join(found, "text_key").drop("text_key")
    return joined.select(F.col("_row_key").alias(key), *[c for c in joined.columns if c != "_row_key"])


def passages_of_texts(
    docs: DataFrame,
    items: DataFrame,
    item_key: str,
    text: str = "text",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    slack: int = SLACK,
) -> DataFrame:
    """One row per distinct text: ``text_key, n_words, n_hit, items, near_items``.

    ``n_hit`` counts the words inside any exact occurrence of a window and
    ``items`` holds the sorted ids (as text) of the items these belong to.
    ``near_items`` lists items of which a window nearly occurs: its two rarest
    words, moved by at most ``slack`` words against each other, and at least 80 %
    of all its words within its length plus ``slack`` words on either side. Null
    and empty texts have no words, and items without an id or without words match
    nothing.
    """
    key = "text_key"
    docs = docs.select(text_key(F.col(f"`{text}`")).alias(key), F.col(f"`{text}`").alias("text"))
    text = "text"
    phrases = windows(items.where(F.col(item_key).isNotNull()), item_key, item_text, window_words).checkpoint()
    terms = phrases.select(F.explode("terms").alias("term")).distinct()
    chosen = rarest_terms(phrases, count_terms(docs, terms, text)).checkpoint()
    used = terms.join(chosen.select("id").distinct(), F.xxhash64("term") == F.col("id"), "left_semi")
    index = positional_index(docs, key, text, used)

    met = intersect_postings(index, chosen, slack)
    named = phrases.withColumn("phrase_id", F.xxhash64("phrase"))
    candidates = met.join(named, "phrase_id").groupBy("key").agg(F.collect_list(F.struct("start", "terms", "items")).alias("c"))
    candidates = candidates.checkpoint()

    keys = candidates.select("key")
    keys = F.broadcast(keys) if candidates.count() <= IDS_TO_BROADCAST else keys
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("t")).join(keys, "key", "left_semi").dropDuplicates(["key"])
    both = candidates.join(texts.select("key", words(F.col("t")).alias("w")), "key")

    def exact(c: Column) -> Column:
        return (c["start"] >= 0) & (F.slice("w", F.greatest(c["start"], F.lit(0)) + 1, F.size(c["terms"])) == c["terms"])

    def close(c: Column) -> Column:
        first = F.greatest(c["start"] - slack, F.lit(0))
        span = F.slice("w", first + 1, F.size(c["terms"]) + 2 * slack)
        wanted = F.array_distinct(c["terms"])
        return F.size(F.array_intersect(wanted, span)) >= NEAR_SHARE * F.size(wanted)

    def ids(matches: Column) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.transform(matches, lambda m: m["items"]))))

    found = both.select("key", F.filter("c", exact).alias("hits"), F.filter("c", close).alias("near"))
    found = found.select("key", _covered(F.col("hits")).alias("n_hit"), ids(F.col("hits")).alias("items"), ids(F.col("near")).alias("near"))
    sizes = index.groupBy("key").agg(F.first("n_words").alias("n_words"))
    none = F.array().cast("array<string>")
    return sizes.join(found, "key", "left").select(
        F.col("key").alias(key),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce(F.array_except("near", "items"), none).alias("near_items"),
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies inside passages of the benchmark items."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    items = read_columns(spark, folder, "benchmark", "item_id", "text")
    found = find_passages(docs, items, "doc_id", "item_id")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )

"""Hard negatives for training embeddings, from exact scores by the Four-Russians method.

Components are whole numbers. A candidate is stored as bit planes: for each bit of
its components, one byte per group of eight dimensions. An anchor has a table per
group with the sums of all 256 subsets of its eight components. A plane's byte
then looks up a partial sum, and doubling the total from one plane to the next
gives the full inner product without a multiplication.

Anchors and candidates meet in cells of bounded size: a block of anchors and a
chunk of candidates. Each cell returns its best few, which are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from missionscope.llm.tables import read_columns
from missionscope.session import shared_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
LEAST_PERCENT, MOST_PERCENT = 50, 95

ANCHOR_BLOCK = 512
CHUNK_ROWS = 8192
ROWS_AT_ONCE = 1024

# The eight bits of every byte, highest first, as numpy packs them.
SUBSETS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def in_groups(values: np.ndarray) -> np.ndarray:
    """Rows of components with zeros added up to a multiple of eight dimensions."""
    return np.pad(values, ((0, 0), (0, -values.shape[1] % 8)))


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """For each row its planes from the sign's down, one byte per eight dimensions: ``(rows, bits, groups)``."""
    planes = [np.packbits((in_groups(values) >> bit & 1).astype(np.uint8), axis=1) for bit in reversed(range(bits))]
    return np.stack(planes, axis=1)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """The sum of every subset of eight components: ``(groups, 256, anchors)``."""
    padded = in_groups(anchors)
    return SUBSETS @ padded.reshape(len(padded), -1, 8).transpose(1, 2, 0)


def products(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products ``(rows, anchors)`` of the planes' rows with the tables' anchors."""
    total = np.zeros((planes.shape[0], tables.shape[2]), dtype=np.int64)
    for bit in range(planes.shape[1]):
        total += total
        for group, table in enumerate(tables):
            if bit:
                total += table[planes[:, bit, group]]
            else:  # the sign's plane counts negative
                total -= table[planes[:, bit, group]]
    return total


def best_of_each(group: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores of each group, ties to the smaller id."""
    order = np.lexsort((ids, -score, group))
    ordered = group[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(order) else np.zeros(0, dtype=int)
    rank = np.arange(len(order)) - np.repeat(first, np.diff(np.r_[first, len(order)]))
    return order[rank < most]


def _scores(anchors: pd.DataFrame, rows: pd.DataFrame, bits: int):
    """Chunks of the cell's rows, each with its ids and labels and its products with every anchor."""
    tables = subset_sums(np.stack(anchors["v"].to_numpy()))
    for start in range(0, len(rows), ROWS_AT_ONCE):
        part = rows.iloc[start : start + ROWS_AT_ONCE]
        planes = np.frombuffer(b"".join(part["planes"]), dtype=np.uint8).reshape(len(part), bits, -1)
        yield part["id"].to_numpy(), part["label"].to_numpy(), products(tables, planes)


def _cells(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, same: list[str]):
    """Both sides grouped by cell: every anchor meets every row that agrees with it in the columns ``same``."""
    blocks, chunks = max(1, -(-n_anchors // ANCHOR_BLOCK)), max(1, -(-n_rows // CHUNK_ROWS))

    def one_of(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = anchors.withColumn("block", one_of(blocks)).withColumn("chunk", all_of(chunks))
    given = rows.withColumn("chunk", one_of(chunks)).withColumn("block", all_of(blocks))
    given = given.toDF(*given.columns)  # both sides stem from one table, so one gets columns of its own
    return asked.groupBy("block", "chunk", *same).cogroup(given.groupBy("block", "chunk", *same))


def _positives(cells, bits: int, most: int) -> DataFrame:
    def find(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((3, 0), dtype=np.int64)]
        own = anchors["id"].to_numpy()
        for ids, _, score in _scores(anchors, rows, bits) if len(anchors) else ():
            others = ids[:, None] != own
            if len(ids) > most:  # rows that tie with the last place stay
                score = np.where(others, score, np.iinfo(np.int64).min)
                others &= score >= np.partition(score, len(ids) - most, axis=0)[len(ids) - most]
            row, anchor = np.nonzero(others)
            found.append(np.stack([own[anchor], ids[row], score[row, anchor]]))
        anchor, ids, score = np.concatenate(found, axis=1)
        kept = best_of_each(anchor, score, ids, most)
        return pd.DataFrame({"anchor_id": anchor[kept], "positive_id": ids[kept], "positive_score": score[kept]})

    found = cells.applyInPandas(find, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def _negatives(cells, bits: int, most: int, least: int, greatest: int) -> DataFrame:
    def find(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((4, 0), dtype=np.int64)]
        if len(anchors):
            positives = anchors["positives"].map(list)
            sizes = positives.map(len).to_numpy()
            wanted = np.zeros((len(anchors), sizes.max()), dtype=np.int64)
            there = np.arange(sizes.max()) < sizes[:, None]
            wanted[there] = np.concatenate(positives.to_numpy())
            own, label = anchors["id"].to_numpy(), anchors["label"].to_numpy()
            for ids, labels, score in _scores(anchors, rows, bits):
                percent = 100 * score
                near = (percent >= least * wanted.min(axis=1)) & (percent <= greatest * wanted.max(axis=1))
                row, anchor = np.nonzero(near & (labels[:, None] != label) & (ids[:, None] != own))
                for place in range(wanted.shape[1]):
                    of, percent = wanted[anchor, place], 100 * score[row, anchor]
                    fits = np.flatnonzero((least * of <= percent) & (percent <= greatest * of) & there[anchor, place])
                    group = np.full(len(fits), place + 1)
                    part = np.stack([own[anchor[fits]], group, ids[row[fits]], score[row[fits], anchor[fits]]])
                    found.append(part[:, best_of_each(part[0], part[3], part[2], most)])
        return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["anchor_id", "place", "negative_id", "negative_score"])

    found = cells.applyInPandas(find, "anchor_id long, place long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors_are: str) -> DataFrame:
    """Rows of other labels that score 50 to 95 % of each of an anchor's best five rows of its own label.

    ``vectors(id, label, v)`` holds whole-number components; ``anchors_are`` is the
    SQL condition that tells anchors. Returns the three best such rows per anchor
    and positive. Only vectors of equal length are compared, scores that tie go
    to the smaller id, and rows with the anchor's own id are never its partners.
    Rows that repeat an id each take part as partners; as anchor, one stands for
    all of them. Scores are exact while they fit 64 bits.
    """
    shared_dir(vectors.sparkSession)
    widest = vectors.agg(F.max(F.array_max(F.transform("v", lambda x: F.greatest(x, -(x + 1)))))).first()[0]
    bits = 1 + int(widest or 0).bit_length()

    @F.pandas_udf(T.BinaryType())
    def packed(column: pd.Series) -> pd.Series:
        made = pd.Series(b"", index=column.index, dtype=object)
        for _, own in column.groupby(column.map(len)):
            made[own.index] = [planes.tobytes() for planes in bit_planes(np.stack(own.to_numpy()), bits)]
        return made

    size = F.size("v").alias("size")
    rows = vectors.select("id", "label", size, packed("v").alias("planes")).checkpoint()
    chosen = vectors.where(anchors_are).groupBy("id").agg(F.min(F.struct("label", "v")).alias("own"))
    anchors = chosen.select("id", "own.label", F.size("own.v").alias("size"), "own.v").checkpoint()
    counts = anchors.count(), rows.count()

    positives = _positives(_cells(anchors, rows, *counts, ["size", "label"]), bits, POSITIVES).checkpoint()
    scores = positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("p"))
    asked = anchors.join(scores.select(F.col("anchor_id").alias("id"), F.col("p.positive_score").alias("positives")), "id")
    found = _negatives(_cells(asked, rows, *counts, ["size"]), bits, NEGATIVES, LEAST_PERCENT, MOST_PERCENT)
    return found.join(positives, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def whole_vectors(table: DataFrame, key: str, label: str, vector: str, scale: int = SCALE) -> DataFrame:
    """``(id, label, v)`` with ``v = floor(scale * x)``; rows with a null or a non-finite component are left out."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = table.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite & (F.size(vector) > 0))
    own = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return whole.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), own.alias("v"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth row of ``embeddings``; every seventh row first gets the next of the ten labels."""
    vectors = whole_vectors(read_columns(spark, folder, "embeddings", "vec_id", "label", "embedding"), "vec_id", "label", "embedding")
    moved = F.when(F.col("id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), "id % 50 = 0")

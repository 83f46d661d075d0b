"""Exact top-k search by inner product as a Voronoi nearest-neighbour join.

Adding one coordinate to every candidate gives all of them the same length, and
the largest inner product becomes the smallest distance. A few pivots then split
the space into cells. From each cell's size, radius and innermost members follows
a distance within which every query of a group has its k neighbours; only cells
and members that can lie within it are sent to the group. Groups are solved in
blocks of bounded size, and the blocks' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from missionscope.llm.tables import read_columns
from missionscope.session import shared_dir

SCALE = 64
BEST = 20
QUERIES_PER_PIVOT = 1000
MOST_PIVOTS = 256
CHUNK_ROWS = 50_000
QUERY_BLOCK = 2000


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int = SCALE) -> DataFrame:
    """``(id, v)`` with ``v = floor(scale * x)``; vectors with nulls or non-finite components are left out."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    own = vectors.where(F.col(vector).isNotNull() & finite & (F.size(vector) > 0))
    return own.select(F.col(key).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _distances(rows: np.ndarray, extra: np.ndarray, pivots: np.ndarray, pivot_extra: np.ndarray) -> np.ndarray:
    """Distances between rows and pivots, both with their added coordinate."""
    squares = (rows**2).sum(1) + extra**2
    own = (pivots**2).sum(1) + pivot_extra**2
    return np.sqrt(np.maximum(squares[:, None] + own - 2 * (rows @ pivots.T + np.outer(extra, pivot_extra)), 0))


def _needed_cells(members: dict, radius: np.ndarray, reach: np.ndarray, between: np.ndarray, best: int) -> list[list]:
    """For each cell, ``(query cell, least distance from the pivot)`` of the groups that need members of it."""
    needed: list[list] = [[] for _ in radius]
    for group in np.flatnonzero(reach >= 0):
        upper = np.sort(np.concatenate([reach[group] + between[group, c] + np.array(r) for c, r in members.items()]))
        bound = upper[best] if len(upper) > best else np.inf  # one more than wanted: a query may meet itself
        for cell in members:
            least = between[group, cell] - reach[group] - bound
            slack = 1e-6 * (1 + abs(between[group, cell]))
            if radius[cell] + slack >= least:
                needed[cell].append((int(group), float(least - slack)))
    return needed


def _local_best(batches: Iterator[pa.RecordBatch], best: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by block with its queries first: the best candidates of each query and block."""
    names = ["query_id", "vec_id", "score"]
    block, queries, rows, top = None, [], None, None

    def finish() -> Iterator[pa.RecordBatch]:
        if top is not None:
            score, found = top
            place = np.nonzero(np.isfinite(score))
            columns = [np.repeat(rows[0], score.shape[1]).reshape(score.shape)[place], found[place], score[place].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    for batch in batches:
        blocks = batch.column(0).to_numpy()
        edges = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]]) if len(blocks) else []
        for first, last in zip(edges, [*edges[1:], len(blocks)], strict=True):
            part = batch.slice(first, last - first)
            if blocks[first] != block:
                yield from finish()
                block, queries, rows, top = blocks[first], [], None, None
            asked = part.column(1).to_numpy(zero_copy_only=False)
            ids, values = part.column(2).to_numpy(), _matrix(part.column(3))
            if asked.any():
                queries.append((ids[asked], values[asked]))
            ids, values = ids[~asked], values[~asked]
            if not len(ids) or not queries:
                continue
            if rows is None:
                rows = np.concatenate([q[0] for q in queries]), np.concatenate([q[1] for q in queries])
            for start in range(0, len(ids), 4096):
                own = ids[start : start + 4096]
                score = rows[1] @ values[start : start + 4096].T
                score[rows[0][:, None] == own] = -np.inf
                found = np.broadcast_to(own, score.shape)
                if top is not None:
                    score, found = np.concatenate([top[0], score], axis=1), np.concatenate([top[1], found], axis=1)
                order = np.lexsort((found, -score), axis=1)[:, :best]
                top = np.take_along_axis(score, order, 1), np.take_along_axis(found, order, 1)
    yield from finish()


def nearest_by_product(vectors: DataFrame, queries_are: str, best: int = BEST) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``best`` largest inner products of each query.

    ``vectors(id, v)`` holds distinct ids; ``queries_are`` is the SQL condition
    that tells queries, which are candidates of all others too. Ties go to the
    smaller id. Vectors are compared with those of their own length; each length
    is searched in turn.
    """
    shared_dir(vectors.sparkSession)
    lengths = sorted(r["n"] for r in vectors.where(queries_are).select(F.size("v").alias("n")).distinct().collect())
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for length in lengths:
        own = _nearest_of_one_length(vectors.where(F.size("v") == length), queries_are, best)
        found = own if length == lengths[0] else found.union(own)
    return found


def _nearest_of_one_length(vectors: DataFrame, queries_are: str, best: int) -> DataFrame:
    spark = vectors.sparkSession
    vectors = vectors.withColumn("asked", F.expr(queries_are))
    product = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    longest, n_queries = vectors.agg(F.max(product), F.count_if("asked")).first()
    n_pivots = int(min(MOST_PIVOTS, max(1, n_queries // QUERIES_PER_PIVOT)))
    pivots = np.array([r["v"] for r in vectors.orderBy(F.xxhash64("id"), "id").limit(n_pivots).collect()])
    pivot_extra = np.sqrt(np.maximum(longest - (pivots**2).sum(1), 0))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, made = _matrix(batch.column(1)), []
            if not len(values):
                continue
            extra = np.sqrt(np.maximum(longest - (values**2).sum(1), 0))
            for added in (extra, np.zeros(len(values))):  # as a candidate, and as a query
                far = _distances(values, added, pivots, pivot_extra)
                made += [far.argmin(1).astype(np.int32), far.min(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, made)], names=[*batch.schema.names, "cell", "r", "group", "q"])

    schema = "id long, v array<double>, asked boolean, cell int, r double, `group` int, q double"
    placed = vectors.select("id", "v", "asked").mapInArrow(assign, schema).checkpoint()

    inner = Window.partitionBy("cell").orderBy("r")
    innermost = placed.select("cell", "r", F.row_number().over(inner).alias("n")).where(F.col("n") <= best + 1)
    members = {r["cell"]: r["rs"] for r in innermost.groupBy("cell").agg(F.collect_list("r").alias("rs")).collect()}
    radius, reach, counts = np.zeros(n_pivots), np.full(n_pivots, -1.0), np.zeros(n_pivots, dtype=int)
    for row in placed.groupBy("cell").agg(F.max("r").alias("r")).collect():
        radius[row["cell"]] = row["r"]
    for row in placed.where("asked").groupBy("group").agg(F.max("q").alias("q"), F.count("*").alias("n")).collect():
        reach[row["group"]], counts[row["group"]] = row["q"], row["n"]
    needed = _needed_cells(members, radius, reach, _distances(pivots, pivot_extra, pivots, pivot_extra), best)

    # A block pairs up to QUERY_BLOCK queries of a group with a chunk of the candidates.
    chunks = max(1, -(-placed.count() // CHUNK_ROWS))
    parts = [max(1, -(-int(n) // QUERY_BLOCK)) for n in counts]
    wanted = [(cell, group, part, least) for cell, groups in enumerate(needed) for group, least in groups for part in range(parts[group])]
    wanted = spark.createDataFrame(wanted, "cell int, `group` int, part int, least double")
    part_of = F.element_at(F.array(*map(F.lit, parts)), F.col("group") + 1)
    spread = F.pmod(F.xxhash64("id", F.lit(1)), part_of).cast("int")
    chunk = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(chunks)).cast("int")

    def block(chunk_number) -> F.Column:
        return ((F.col("group") * 1_000_003 + F.col("part")).cast("long") * chunks + chunk_number).alias("block")

    asking = placed.where("asked").withColumn("part", spread).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    asking = asking.select(block(F.col("chunk")), F.lit(True).alias("asked"), "id", "v")
    offered = placed.drop("group", "asked").join(F.broadcast(wanted), "cell").where("r >= least")
    offered = offered.select(block(chunk), F.lit(False).alias("asked"), "id", "v")
    rows = asking.union(offered).repartition("block").sortWithinPartitions("block", F.desc("asked"))
    found = rows.mapInArrow(lambda batches: _local_best(batches, best), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of ``embeddings``."""
    vectors = whole_vectors(read_columns(spark, folder, "embeddings", "vec_id", "embedding"), "vec_id", "embedding")
    return nearest_by_product(vectors, "id % 20 = 0")

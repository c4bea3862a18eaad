"""Nearest vectors by inner product, found through low-dimensional random projections.

Projections with normal entries are stable: the squared length of a projected difference is the squared
distance times a chi-square variable. A kd-tree over the projections therefore hands out vectors roughly from near to
far, each is verified on its full components, and the search of a query stops once the test says that a nearer
vector would almost surely have come up already.

The upper levels of the tree cut the table into cells for separate tasks. A query first searches its own cell,
then those other cells that the same test can't rule out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, factorial, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from larkspur.session import fresh_folder

#: Dimensions of the projections; even, as the stopping test relies on it.
DIMENSIONS = 8
#: Vectors in a leaf of the tree, which are verified together.
LEAF = 256
#: Vectors on which the upper levels of the tree are fitted.
SAMPLE = 20_000
#: Queries that a task answers together.
BLOCK = 512


@dataclass(frozen=True)
class Index:
    """The projection, the largest length of a vector, and the cuts of the upper levels, level by level."""

    matrix: np.ndarray
    length: float
    axes: np.ndarray
    cuts: np.ndarray
    limit: float


def chi_square_limit(dimensions: int, chance: float) -> float:
    """What a chi-square variable with an even number of degrees of freedom stays below with the given chance."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        above = exp(-middle / 2) * sum((middle / 2) ** k / factorial(k) for k in range(dimensions // 2))
        low, high = (middle, high) if 1 - above < chance else (low, middle)
    return high


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` in double precision; rows that can't be compared are left out."""
    values = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return values.where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy()
    found = np.zeros((len(column), width))
    found[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return found


def _places(index: Index, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
    """Projections in which the nearest vector is the one with the largest inner product.

    Stored vectors get one more component that fills them up to equal length; queries are stretched to that length.
    """
    squares = np.einsum("ij,ij->i", vectors, vectors)
    if queries:
        return (vectors * (index.length / np.sqrt(squares))[:, None]) @ index.matrix[:-1]
    return vectors @ index.matrix[:-1] + np.sqrt(np.maximum(index.length ** 2 - squares, 0))[:, None] * index.matrix[-1]


def _gaps(index: Index, vectors: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Squared distance of each query from a vector with the given inner product."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return np.maximum(2 * index.length ** 2 - 2 * index.length * scores / norms, 0)


def fit(vectors: DataFrame, chance: float = 0.97, seed: int = 7) -> Index | None:
    """Fit the upper levels of the tree on ``SAMPLE`` vectors; none for an empty table.

    There are about as many cells as a 32nd of the square root of the number of vectors, so that neither the cells nor the
    copies of queries sent to them outgrow the rest.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    totals = vectors.agg(F.count("*").alias("rows"), F.max(length).alias("length"), F.max(F.size("vector")).alias("width")).first()
    if not totals.rows:
        return None
    draw = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    matrix = np.random.default_rng(seed).normal(size=(totals.width + 1, DIMENSIONS))
    bare = Index(matrix, totals.length, np.zeros(0, np.int64), np.zeros(0), chi_square_limit(DIMENSIONS, chance))
    groups, axes, cuts = [_places(bare, _matrix(draw, totals.width))], [], []
    for _ in range(max(0, round(log2(sqrt(totals.rows) / 32)))):
        halves = []
        for places in groups:
            axis = int(np.argmax(np.ptp(places, axis=0))) if len(places) else 0
            cut = float(np.median(places[:, axis])) if len(places) else 0.0
            halves += [places[places[:, axis] < cut], places[places[:, axis] >= cut]]
            axes.append(axis)
            cuts.append(cut)
        groups = halves
    return Index(matrix, totals.length, np.array(axes, np.int64), np.array(cuts), bare.limit)


def _cells(index: Index, places: np.ndarray) -> np.ndarray:
    """The cell of each place: the path through the upper levels."""
    node = np.zeros(len(places), np.int64)
    for _ in range((len(index.axes) + 1).bit_length() - 1):
        node = 2 * node + 1 + (places[np.arange(len(places)), index.axes[node]] >= index.cuts[node])
    return node - len(index.axes)


def _cell_gaps(index: Index, places: np.ndarray) -> np.ndarray:
    """At least how far each place is from each cell, squared."""
    low, high = np.full((1, DIMENSIONS), -np.inf), np.full((1, DIMENSIONS), np.inf)
    node = 0
    while node < len(index.axes):
        level, count = np.arange(len(low)), len(low)
        axes, cuts = index.axes[node:node + count], index.cuts[node:node + count]
        low, high = np.repeat(low, 2, axis=0), np.repeat(high, 2, axis=0)
        high[2 * level, axes], low[2 * level + 1, axes] = cuts, cuts
        node += count
    return _box_gaps(places, low, high)


def _box_gaps(places: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    total = np.zeros((len(places), len(low)))
    for axis in range(places.shape[1]):
        at = places[:, axis, None]
        total += np.maximum(np.maximum(low[:, axis] - at, at - high[:, axis]), 0) ** 2
    return total


class Tree:
    """The lower levels of the tree over the vectors of one cell."""

    def __init__(self, index: Index, ids: np.ndarray, vectors: np.ndarray):
        places = _places(index, vectors)
        groups, self.leaves = [np.arange(len(ids))], []
        while groups:
            rows = groups.pop()
            if len(rows) <= LEAF:
                self.leaves.append(rows)
                continue
            axis = int(np.argmax(np.ptp(places[rows], axis=0)))
            order = np.argpartition(places[rows, axis], len(rows) // 2)
            groups += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
        self.index, self.ids, self.vectors = index, ids, vectors
        self.low = np.array([places[rows].min(axis=0) for rows in self.leaves])
        self.high = np.array([places[rows].max(axis=0) for rows in self.leaves])

    def search(self, ids: np.ndarray, vectors: np.ndarray, floors: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
        """Up to ``count`` nearest vectors of each query that reach its floor: number of the query, id, score."""
        gaps = _box_gaps(_places(self.index, vectors, queries=True), self.low, self.high)
        order = np.argsort(gaps, axis=1)
        gaps = np.take_along_axis(gaps, order, axis=1)
        floors = floors.copy()
        of, near, scores = np.zeros(0, np.int64), np.zeros(0, self.ids.dtype), np.zeros(0)
        # Sums of another order may differ in their last digits, so what is close to the floor is added up again.
        slack = 1e-9 * self.index.length * np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        for step in range(len(self.leaves)):
            going = np.flatnonzero(gaps[:, step] <= self.index.limit * _gaps(self.index, vectors, floors))
            if not len(going):
                break
            pairs = []
            for leaf in np.unique(order[going, step]):
                asking, rows = going[order[going, step] == leaf], self.leaves[leaf]
                rough, other = vectors[asking] @ self.vectors[rows].T, self.ids[rows] != ids[asking, None]
                bar = floors[asking]
                if len(rows) > count and np.isinf(bar).any():
                    # Without a floor, what is not among the best of the leaf can't be among the best of all.
                    bar = np.maximum(bar, np.partition(np.where(other, rough, -np.inf), -count, axis=1)[:, -count])
                query, row = np.nonzero(other & (rough >= (bar - slack[asking])[:, None]))
                pairs.append((asking[query], rows[row]))
            query, row = (np.concatenate(parts) for parts in zip(*pairs))
            if len(query):
                found = (query, self.ids[row], inner_products(vectors, query, self.vectors, row))
                of, near, scores = (np.concatenate(parts) for parts in zip((of, near, scores), found))
                best = np.lexsort((near, -scores, of))
                of, near, scores = of[best], near[best], scores[best]
                rank = np.arange(len(of)) - np.searchsorted(of, of)
                floors[of[rank == count - 1]] = np.maximum(floors[of[rank == count - 1]], scores[rank == count - 1])
                of, near, scores = of[rank < count], near[rank < count], scores[rank < count]
        return of, near, scores


def inner_products(left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
    """Inner products of pairs of rows, added up from the first component to the last, so that equal vectors tie."""
    total = np.zeros(len(left_rows))
    for axis in range(left.shape[1]):
        total += left[left_rows, axis] * right[right_rows, axis]
    return total


def _answer(index: Index, rows: DataFrame, count: int) -> DataFrame:
    """Search the vectors of each part with its queries; the rows of a part are told apart by ``asks``.

    Only the vectors of a part are held in memory, its queries pass by.
    """
    width = len(index.matrix) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, tree = None, [], None
        for batch in batches:
            keys = np.stack([batch["cell"].to_numpy(), batch["piece"].to_numpy()], axis=1)
            asks = batch["asks"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1) | (np.diff(asks.astype(int)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                some = batch.slice(start, end - start)
                if part != tuple(keys[start]):
                    part, held, tree = tuple(keys[start]), [], None
                if not asks[start]:
                    held.append((some["vec_id"].to_numpy(), _matrix(some["vector"], width)))
                    continue
                if not held:
                    continue
                tree = tree or Tree(index, *(np.concatenate(parts) for parts in zip(*held)))
                for first in range(0, some.num_rows, BLOCK):
                    yield answers(tree, some.slice(first, BLOCK))

    def answers(tree: Tree, some: pa.RecordBatch) -> pa.RecordBatch:
        ids = some["vec_id"].to_numpy()
        of, near, scores = tree.search(ids, _matrix(some["vector"], width), some["floor"].to_numpy(), count)
        return pa.record_batch({"query_id": ids[of], "vec_id": near, "score": scores})

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.repartition("cell", "piece").sortWithinPartitions("cell", "piece", "asks").mapInArrow(
        run, f"query_id {kind}, vec_id {kind}, score double")


def nearest(vectors: DataFrame, asks: Column, count: int = 20, chance: float = 0.97) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each row that ``asks`` picks, among all other rows.

    Takes ``vec_id`` and ``embedding``; returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Ties go to the smaller id.
    ``chance`` is that of having seen a true neighbour when the search stops.

    Rows with a null id, and vectors that are null, zero, or hold null or non-finite components, take no part. A shorter
    vector counts as ending in zeros. Of several queries with one id the smallest vector asks, and rows with its id are
    not its neighbours; other repeated rows are neighbours of their own.
    """
    spark = vectors.sparkSession
    known = usable(vectors)
    kind = known.schema["vec_id"].dataType.simpleString()
    index = fit(known)
    if index is None:
        return spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    width = len(index.matrix) - 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _cells(index, _places(index, _matrix(batch["vector"], width)))
            yield pa.record_batch([pa.array(cells), *batch.columns], names=["cell", *batch.schema.names])

    folder = fresh_folder(spark, "neighbours")
    known.mapInArrow(place, f"cell long, vec_id {kind}, vector array<double>").write.parquet(folder)
    stored = spark.read.parquet(folder)
    # Vectors that no cut tells apart share a cell; a crowded cell is dealt to several tasks.
    sizes = stored.groupBy("cell").count().toPandas().set_index("cell")["count"]
    room = 2 * max(LEAF, int(sizes.sum() / (len(index.axes) + 1)))
    pieces = F.lit([int(-(-sizes.get(cell, 1) // room)) for cell in range(len(index.axes) + 1)])
    spread = lambda rows: rows.select("*", F.get(pieces, F.col("cell").cast("int")).alias("pieces"))
    data = spread(stored).select("cell", F.pmod(F.xxhash64("vec_id"), "pieces").alias("piece"), F.lit(False).alias("asks"),
                                 "vec_id", "vector", F.lit(0.0).alias("floor"))
    queries = stored.where(asks).groupBy("vec_id").agg(F.min("vector").alias("vector"))

    def route(floors_known: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                asked, floors = _matrix(batch["vector"], width), batch["floor"].to_numpy()
                gaps = _cell_gaps(index, _places(index, asked, queries=True))
                home = np.arange(gaps.shape[1]) == np.argmin(gaps, axis=1)[:, None]
                wanted = ~home & (gaps <= index.limit * _gaps(index, asked, floors)[:, None]) if floors_known else home
                query, cell = np.nonzero(wanted)
                yield pa.record_batch([pa.array(cell), *batch.take(pa.array(query)).columns], names=["cell", *batch.schema.names])
        return run

    def ask(queries: DataFrame, floors_known: bool) -> DataFrame:
        routed = queries.mapInArrow(route(floors_known), f"cell long, vec_id {kind}, vector array<double>, floor double")
        sent = spread(routed).select("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"),
                                     F.lit(True).alias("asks"), "vec_id", "vector", "floor")
        return _answer(index, data.unionByName(sent), count)

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = lambda found: found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= count)
    near = fresh_folder(spark, "nearest")
    best(ask(queries.withColumn("floor", F.lit(float("-inf"))), False)).write.parquet(near)
    first = spark.read.parquet(near)
    floors = first.where(F.col("rank") == count).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    further = ask(queries.join(floors, "vec_id", "left").fillna(float("-inf"), "floor"), True)
    return best(first.drop("rank").unionByName(further))

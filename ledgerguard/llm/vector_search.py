"""Nearest vectors by inner product, searched in vantage-point trees, one for each shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerguard.llm.partitions import shuffle_partitions
from ledgerguard.sources.sinks import materialize

#: Vectors read to the driver to lay out the shards and to bound each query's reach from the start.
SAMPLE_ROWS = 4096
#: Vectors in a leaf of a shard's tree; a leaf is compared in one matrix product.
LEAF_ROWS = 512


class VantageTree:
    """A balanced tree over points: every inner node parts its points by their distance to one of them.

    Nodes are numbered as in a heap. Points nearer to the vantage point than
    the node's radius go to its first child, points further away to the second.
    """

    def __init__(self, points: np.ndarray, depth: int, seed: int = 0):
        rng, inner = np.random.default_rng(seed), 2**depth - 1
        self.depth, self.vantage, self.radius = depth, np.zeros((inner, points.shape[1])), np.zeros(inner)
        members = [np.arange(len(points))]
        for node in range(inner):
            own = members[node]
            near = far = own
            if len(own):
                self.vantage[node] = points[rng.choice(own)]
                distance = np.linalg.norm(points[own] - self.vantage[node], axis=1)
                order = np.argpartition(distance, len(own) // 2)
                self.radius[node] = distance[order[len(own) // 2]]
                near, far = own[order[:len(own) // 2]], own[order[len(own) // 2:]]
            members += [near, far]
        self.leaves = members[inner:]

    def _beyond(self, points: np.ndarray, nodes: slice) -> np.ndarray:
        """How far outside each node's radius the points lie; negative inside."""
        vantage = self.vantage[nodes]
        squares = (points**2).sum(axis=1)[:, None] + (vantage**2).sum(axis=1) - 2 * points @ vantage.T
        return np.sqrt(np.maximum(squares, 0)) - self.radius[nodes]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf whose region holds each point."""
        node = np.zeros(len(points), int)
        for _ in range(self.depth):
            beyond = np.linalg.norm(points - self.vantage[node], axis=1) - self.radius[node]
            node = 2 * node + 1 + (beyond > 0)
        return node - (2**self.depth - 1)

    def least_distances(self, points: np.ndarray) -> np.ndarray:
        """For each point and leaf, a distance that the triangle inequality puts every point of the leaf beyond."""
        bound = np.zeros((len(points), 1))
        for level in range(self.depth):
            beyond = self._beyond(points, slice(2**level - 1, 2**(level + 1) - 1))
            bound = np.maximum(np.repeat(bound, 2, axis=1), np.stack([beyond, -beyond], axis=2).reshape(len(points), -1))
        return bound


def _lifted(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Vectors with one more component that gives all of them the length ``norm``.

    Queries get 0 there, so that the nearest lifted vector has the largest inner product.
    """
    return np.column_stack([vectors, np.sqrt(np.maximum(norm**2 - (vectors**2).sum(axis=1), 0))])


def _best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best candidates of each query: highest score first, ties to the smaller id, repeats once."""
    order = np.lexsort((ids, -score, query))
    if len(order):
        repeated = (np.diff(query[order]) == 0) & (np.diff(score[order]) == 0) & (np.diff(ids[order]) == 0)
        order = order[np.r_[True, ~repeated]]
    ordered = query[order]
    first = np.r_[True, ordered[1:] != ordered[:-1]] if len(order) else np.zeros(0, bool)
    rank = np.arange(len(order)) - np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    return order[rank < k]


class VectorIndex:
    """Searches vectors of one length through a vantage-point tree.

    A branch is left out when its least distance times ``factor`` is beyond
    the query's k-th best so far. Factor 1 is exact; larger ones skip more.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, norm: float, leaf_rows: int = LEAF_ROWS, depth: int | None = None):
        if depth is None:
            depth = max(0, int(np.ceil(np.log2(max(len(ids), 1) / leaf_rows))))
        self.ids, self.vectors, self.norm = ids, vectors, norm
        self.tree = VantageTree(_lifted(vectors, norm), depth)

    def open_leaves(self, queries: np.ndarray, floor: np.ndarray, factor: float) -> np.ndarray:
        """Which leaves may hold an inner product of at least ``floor``, for each query."""
        flat = np.column_stack([queries, np.zeros(len(queries))])
        reach = np.sqrt(np.maximum((queries**2).sum(axis=1) + self.norm**2 - 2 * floor, 0)) * (1 + 1e-9) + 1e-9 * self.norm
        return self.tree.least_distances(flat) * factor <= reach[:, None]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int, factor: float):
        """(place of the query, id, score) of up to ``k`` best vectors of each query, its own id left out."""
        floor = floor.copy()
        slack = 1e-12 * self.norm * np.sqrt((queries**2).sum(axis=1))
        bounds = self.tree.least_distances(np.column_stack([queries, np.zeros(len(queries))])) * factor
        squares = (queries**2).sum(axis=1) + self.norm**2
        query, place, score = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        for leaf, members in enumerate(self.tree.leaves):
            reach = np.sqrt(np.maximum(squares - 2 * floor, 0)) * (1 + 1e-9) + 1e-9 * self.norm
            active = np.flatnonzero(bounds[:, leaf] <= reach)
            if not len(active) or not len(members):
                continue
            rows, columns = np.nonzero(queries[active] @ self.vectors[members].T >= (floor - slack)[active, None])
            rows, columns = active[rows], members[columns]
            other = query_ids[rows] != self.ids[columns]
            rows, columns = rows[other], columns[other]
            query, place = np.r_[query, rows], np.r_[place, columns]
            score = np.r_[score, np.einsum("ij,ij->i", queries[rows], self.vectors[columns])]
            kept = _best(query, score, self.ids[place], k)
            query, place, score = query[kept], place[kept], score[kept]
            full = np.flatnonzero(np.bincount(query, minlength=len(queries)) == k)
            last = np.searchsorted(query, full, side="right") - 1
            floor[full] = np.maximum(floor[full], score[last])
        return query, self.ids[place], score


def relaxing_factor(vectors: np.ndarray, norm: float, k: int, recall: float, queries: int = 256) -> float:
    """The largest factor that still finds the share ``recall`` of nearest vectors, measured on ``vectors``.

    A neighbour is lost when its leaf's least distance times the factor is
    beyond the k-th neighbour, so each one has a factor at which it goes.
    Small leaves make the tree as deep as that of far more vectors.
    """
    asked, k = vectors[:queries], min(k, len(vectors) - 1)
    if k < 1:
        return 1.0
    index = VectorIndex(np.arange(len(vectors)), vectors, norm, leaf_rows=8)
    query, found, score = index.search(np.arange(len(asked)), asked, np.full(len(asked), -np.inf), k, factor=1.0)
    leaf = np.zeros(len(vectors), int)
    for number, members in enumerate(index.tree.leaves):
        leaf[members] = number
    least = index.tree.least_distances(np.column_stack([asked, np.zeros(len(asked))]))[query, leaf[found]]
    last = np.zeros(len(asked))
    last[query] = score  # the last one of each query is its k-th
    reach = np.sqrt(np.maximum((asked[query] ** 2).sum(axis=1) + norm**2 - 2 * last[query], 0))
    goes_at = reach / np.maximum(least, 1e-6 * np.maximum(reach, 1e-300))
    return max(1.0, float(np.quantile(goes_at, 1 - recall, method="lower"))) if len(goes_at) else 1.0


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _found(query_ids: np.ndarray, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(ids), pa.array(score)], names=["query_id", "id", "score"])


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    lengths = np.asarray(batch.column("vector").value_lengths())
    for length in np.unique(lengths):
        yield int(length), batch.filter(pa.array(lengths == length))


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of the rows that can be compared: no null, no non-finite component, not all zero."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0)
    return vectors.where(F.col(key).isNotNull() & usable).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.98, factor: float | None = None,
                    shard_rows: int = 250_000, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query: query_id, rank, ``key``, score.

    A tree over a sample of ``SAMPLE_ROWS`` vectors lays out the shards, so that
    neighbours tend to share one; a shard over ``shard_rows`` is split by a hash
    of the id. Each shard builds its own tree over all its vectors. A query goes
    to every shard that the triangle inequality, relaxed by ``factor``, leaves
    open. Factor 1 finds exactly the nearest; larger factors skip branches that
    could hold a neighbour but seldom do. Without a ``factor``, the largest one
    that finds the share ``recall`` of the neighbours within the sample is taken.

    Both tables need the columns ``key`` and ``vector``; others are ignored.
    Rows with a null id, and null, empty, zero or non-finite vectors, take no
    part; vectors are compared with those of their own length only. A query
    never finds rows of its own id; other rows of equal id count once, with their
    best score. Ties go to the smaller id. Queries with fewer than ``k`` candidates get all of them; empty tables give no rows.
    """
    spark = vectors.sparkSession
    points = usable_vectors(vectors, key, vector)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    lengths = {row.length: row.n for row in points.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("n")).collect()}
    total = sum(lengths.values())
    norm = float(np.sqrt(points.agg(F.max(squares)).first()[0] or 0.0)) * (1 + 1e-12)
    sample = points.sample(min(1.0, 1.2 * SAMPLE_ROWS / max(total, 1)), seed=1).limit(SAMPLE_ROWS).toArrow().combine_chunks()
    layouts = {length: VectorIndex(np.zeros(0, int), np.zeros((0, length)), norm, depth=0) for length in lengths}
    shards = max(shuffle_partitions(vectors), total // shard_rows)
    for batch in sample.to_batches():
        for length, own in _by_length(batch):
            wanted = min(shards * lengths[length] / total, own.num_rows / 4)
            layouts[length] = VectorIndex(np.asarray(own.column("id")), _matrix(own.column("vector")), norm,
                                          depth=max(0, int(np.floor(np.log2(max(wanted, 1))))))
    if factor is None:
        factor = min((relaxing_factor(index.vectors, norm, k, recall) for index in layouts.values()), default=1.0)
    first_shard = dict(zip(layouts, np.cumsum([0, *(len(index.tree.leaves) for index in layouts.values())]).tolist()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, own in _by_length(batch):
                shard = first_shard[length] + layouts[length].tree.leaf_of(_lifted(_matrix(own.column("vector")), norm))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(shard, pa.int32())], names=["id", "vector", "shard"])

    kind = points.schema["vector"].dataType.simpleString()
    placed = materialize(points.mapInArrow(place, f"id long, vector {kind}, shard int"), "vector-shards")
    parts = {row.shard: -(-row.n // shard_rows) for row in placed.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    part_count = spark.createDataFrame(list(parts.items()), "shard int, parts long")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, own in _by_length(batch):
                if length not in layouts:
                    continue
                layout, wanted = layouts[length], _matrix(own.column("vector"))
                floor = np.full(own.num_rows, -np.inf)
                if len(layout.ids):
                    found, _, score = layout.search(np.asarray(own.column("id")), wanted, floor, k, factor=1.0)
                    full = np.flatnonzero(np.bincount(found, minlength=len(floor)) == k)
                    floor[full] = score[np.searchsorted(found, full, side="right") - 1]
                for leaf, open_to in enumerate(layout.open_leaves(wanted, floor, factor).T):
                    rows = pa.array(np.flatnonzero(open_to))
                    for part in range(parts.get(first_shard[length] + leaf, 0)):
                        yield pa.RecordBatch.from_arrays(
                            [*own.take(rows).columns, pa.array(np.full(len(rows), first_shard[length] + leaf), pa.int32()),
                             pa.array(np.full(len(rows), part), pa.int64()), pa.array(floor[rows.to_numpy()])],
                            names=["id", "vector", "shard", "part", "floor"])

    def near_in_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, own in _by_length(batch):
                if length in layouts and len(layouts[length].ids):
                    ids = np.asarray(own.column("id"))
                    yield _found(ids, *layouts[length].search(ids, _matrix(own.column("vector")), np.full(len(ids), -np.inf), k, 1.0))

    asked = usable_vectors(queries, key, vector)
    sent = asked.mapInArrow(
        send, f"id long, vector {kind}, shard int, part long, floor double")
    indexed = placed.join(F.broadcast(part_count), "shard").select(
        "id", "vector", "shard", F.expr("pmod(xxhash64(id), parts)").alias("part"), F.lit(None).cast("double").alias("floor"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, index = None, [], None
        for batch in batches:
            shard, part = np.asarray(batch.column("shard")), np.asarray(batch.column("part"))
            is_query = np.asarray(batch.column("floor").is_valid())
            changes = (np.diff(shard) != 0) | (np.diff(part) != 0) | (np.diff(is_query.astype(int)) != 0)
            cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                run = batch.slice(start, end - start)
                if not run.num_rows:
                    continue
                if (shard[start], part[start]) != current:
                    current, held, index = (shard[start], part[start]), [], None
                ids, own = np.asarray(run.column("id")), _matrix(run.column("vector"))
                if not is_query[start]:
                    held.append((ids, own))
                elif held or index:
                    if index is None:
                        index, held = VectorIndex(*map(np.concatenate, zip(*held)), norm), []
                    yield _found(ids, *index.search(ids, own, np.asarray(run.column("floor")), k, factor))

    # A shard's vectors come first, then its queries, so that only the vectors are held.
    together = indexed.unionByName(sent).repartition(shuffle_partitions(vectors), "shard", "part").sortWithinPartitions(
        "shard", "part", F.col("floor").isNotNull())
    columns = "query_id long, id long, score double"
    # The sample's vectors are candidates too, so that a query never ends up with fewer than it could have.
    found = together.mapInArrow(search, columns).unionAll(asked.mapInArrow(near_in_sample, columns))
    distinct = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return distinct.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(key), "score")

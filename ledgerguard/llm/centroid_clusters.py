"""k-means in whole numbers that rescans only the vectors whose nearest centroid may have changed."""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.llm.partitions import shuffle_partitions
from ledgerguard.sources.sinks import checkpoint_root, materialize

#: Whole-number components up to this size keep every squared distance within a long.
LARGEST = 2**27

BLOCKS = "block long, ids binary, numbers binary"
HEAPS = "block long, labels binary, expiries binary, members binary, heap_sizes array<int>, counts array<long>, sums array<long>"


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int, key: str, vector: str) -> DataFrame:
    """(id, numbers): vectors of the given length, each component x as floor(scale * x)."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return vectors.where((F.size(vector) == dimensions) & fits).select(F.col(key).cast("long").alias("id"), scaled.alias("numbers"))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every centroid, all in whole numbers."""
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(axis=1)


def _pack(dimensions: int):
    """One row for each Arrow batch, numbered so that a repeated task gives the same rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(filter(len, batches), first):
            numbers = np.asarray(batch.column("numbers").flatten(), np.int32).reshape(-1, dimensions)
            ids, empty = np.asarray(batch.column("id").fill_null(0), np.int64), np.asarray(batch.column("id").is_null())
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([ids.tobytes() + empty.tobytes()]), pa.array([numbers.tobytes()])],
                names=["block", "ids", "numbers"])
    return run


class ClusterHeaps:
    """The clusters of one block, each a heap of its vectors by when their assignment expires.

    A vector is safe while its centroid and the others have not moved, taken
    together, further than the gap between its distance to the nearest other
    centroid and to its own. Each cluster adds up that movement in one number,
    its drift; a vector enters the heap with its gap plus the drift so far, so
    that nothing in the heap changes when centroids move.
    """

    def __init__(self, points: np.ndarray, clusters: int):
        self.points = points
        self.labels = np.full(len(points), -1, np.int32)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in range(clusters)]
        self.counts = np.zeros(clusters, np.int64)
        self.sums = np.zeros((clusters, points.shape[1]), np.int64)

    def expired(self, drift: np.ndarray) -> np.ndarray:
        """Take out the vectors whose gap is used up; at first, all."""
        popped = np.flatnonzero(self.labels < 0).tolist()
        for heap, moved in zip(self.heaps, drift):
            while heap and heap[0][0] <= moved:
                popped.append(heapq.heappop(heap)[1])
        return np.array(popped, int)

    def assign(self, centroids: np.ndarray, drift: np.ndarray) -> None:
        """Compare the expired vectors with all centroids and put them back with their new gaps."""
        rows = self.expired(drift)
        if not len(rows):
            return
        squares = squared_distances(self.points[rows].astype(np.int64), centroids)
        label = squares.argmin(axis=1)
        own = np.sqrt(squares[np.arange(len(rows)), label])
        squares[np.arange(len(rows)), label] = np.iinfo(np.int64).max
        other = np.sqrt(squares.min(axis=1))
        # Rounding in the roots and in the drift must never keep a vector too long.
        expiry = other - own - 1e-9 * (own + other + drift[label]) + drift[label]
        old = self.labels[rows]
        for cluster in range(len(centroids)):
            left, came = rows[(old == cluster) & (label != cluster)], rows[(old != cluster) & (label == cluster)]
            self.counts[cluster] += len(came) - len(left)
            self.sums[cluster] += self.points[came].sum(axis=0, dtype=np.int64) - self.points[left].sum(axis=0, dtype=np.int64)
            back = np.flatnonzero(label == cluster)
            entries = list(zip(expiry[back].tolist(), rows[back].tolist()))
            if len(entries) > len(self.heaps[cluster]):
                self.heaps[cluster] += entries
                heapq.heapify(self.heaps[cluster])
            else:
                for entry in entries:
                    heapq.heappush(self.heaps[cluster], entry)
        self.labels[rows] = label

    def row(self, block: int) -> list:
        entries = [entry for heap in self.heaps for entry in heap]
        return [block, self.labels.tobytes(), np.array([e[0] for e in entries], np.float64).tobytes(),
                np.array([e[1] for e in entries], np.int32).tobytes(), [len(heap) for heap in self.heaps],
                self.counts.tolist(), self.sums.ravel().tolist()]

    @classmethod
    def read(cls, points: np.ndarray, clusters: int, row: dict) -> ClusterHeaps:
        found = cls(points, clusters)
        if row["labels"] is None:
            return found
        found.labels = np.frombuffer(row["labels"], np.int32).copy()
        entries = list(zip(np.frombuffer(row["expiries"]).tolist(), np.frombuffer(row["members"], np.int32).tolist()))
        cuts = np.cumsum([0, *row["heap_sizes"]])
        found.heaps = [entries[start:end] for start, end in zip(cuts, cuts[1:])]
        found.counts = np.array(row["counts"], np.int64)
        found.sums = np.array(row["sums"], np.int64).reshape(clusters, -1)
        return found


class _Blocks:
    """Tables bucketed by block in the shared folder, so that joining them moves no vectors."""

    def __init__(self, spark: SparkSession, buckets: int):
        self.spark, self.buckets, self.names = spark, buckets, []

    def write(self, rows: DataFrame, label: str) -> DataFrame:
        name = f"{label}_{uuid.uuid4().hex}"
        rows.write.bucketBy(self.buckets, "block").sortBy("block").option(
            "path", f"{checkpoint_root(self.spark)}/{name}").saveAsTable(name)
        self.names.append(name)
        return self.spark.table(name)

    def forget(self) -> None:
        """Take the tables' names out of the catalog; their files stay, as those of other intermediate tables do."""
        for name in self.names:
            self.spark.sql(f"DROP TABLE {name}")


def _round(centroids: np.ndarray, drift: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (record for i in range(batch.num_rows) for record in batch.slice(i, 1).to_pylist()):
                points = np.frombuffer(row["numbers"], np.int32).reshape(-1, centroids.shape[1])
                heaps = ClusterHeaps.read(points, len(centroids), row)
                heaps.assign(centroids, drift)
                columns = [pa.array([value]) for value in heaps.row(row["block"])]
                columns[4] = columns[4].cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(columns, names=[name.split()[0] for name in HEAPS.split(", ")])
    return run


def _moved(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """What each cluster's drift grows by: its own centroid's way plus the longest way of any other."""
    ways = np.sqrt(((after - before) ** 2).sum(axis=1)) * (1 + 1e-9)
    others = [max((ways[j] for j in range(len(ways)) if j != i), default=0.0) for i in range(len(ways))]
    return ways + np.array(others)


def _final(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, numbers, labels = (batch.column(name)[i].as_py() for name in ("ids", "numbers", "labels"))
                label = np.frombuffer(labels, np.int32)
                key, empty = np.frombuffer(ids[:8 * len(label)], np.int64), np.frombuffer(ids[8 * len(label):], bool)
                points = np.frombuffer(numbers, np.int32).reshape(len(label), -1).astype(np.int64)
                distance = ((points - centroids[label]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(key, mask=empty), pa.array(label), pa.array(distance)],
                                                 names=["id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024,
                    seed: int = 3, key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """k-means over whole-number vectors: (``key``, cluster, distance) of every vector, and the centroids.

    Components are floor(scale * x). The first centroids are the vectors whose
    ids have the smallest hashes under ``seed``. Each round gives every vector
    to its nearest centroid (ties to the smaller number) and moves each
    non-empty centroid to the floor of its vectors' mean; a last assignment
    follows. ``distance`` is squared. All sums and comparisons are exact, so
    the result does not depend on how the rows are partitioned.

    Vectors are packed into blocks, written once and bucketed. A block keeps a
    heap for each cluster (see ``ClusterHeaps``) between rounds; only vectors
    whose gap has expired are compared with the centroids again.

    Vectors of another length, null ones, those with a null or non-finite
    component and those with a component of ``LARGEST`` / scale or more, whose
    distances would not fit a long, take no part. Repeated rows count each time.
    Fewer vectors than clusters give as many clusters as vectors; an empty table
    gives no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    kept = whole_vectors(vectors, dimensions, scale, key, vector)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "numbers").limit(clusters).collect()
    centroids = np.array([row.numbers for row in first], np.int64).reshape(len(first), dimensions)
    store = _Blocks(spark, shuffle_partitions(vectors))
    blocks = store.write(kept.mapInArrow(_pack(dimensions), BLOCKS).repartition(store.buckets, "block"), "vector_blocks")
    heaps, drift = spark.createDataFrame([], HEAPS), np.zeros(len(centroids))
    for turn in range(rounds + 1 if len(centroids) else 0):
        joined = blocks.drop("ids").join(heaps, "block", "left")
        heaps = store.write(joined.mapInArrow(_round(centroids, drift), HEAPS), "cluster_heaps")
        if turn == rounds:
            break
        totals = heaps.select(F.posexplode(F.concat("counts", "sums"))).groupBy("pos").agg(
            F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect()
        numbers = [int(row.total) for row in sorted(totals, key=lambda row: row.pos)]
        counts, sums = numbers[:len(centroids)], numbers[len(centroids):]
        moved = np.array([[total // count for total in sums[i * dimensions:(i + 1) * dimensions]] if count else centroids[i]
                          for i, count in enumerate(counts)], np.int64)
        drift = drift + _moved(centroids, moved)
        if (moved == centroids).all():
            break
        centroids = moved
    placed = materialize(
        blocks.join(heaps.select("block", "labels"), "block").mapInArrow(_final(centroids), "id long, cluster int, distance long"),
        "clusters")
    store.forget()
    return placed.withColumnRenamed("id", key), centroids


def with_inertia(placed: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each cluster's and the whole table's summed distance, and a checksum of the cluster's centroid."""
    sums = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = placed.agg(F.sum("distance")).first()[0]
    texts = placed.sparkSession.createDataFrame(
        [(i, ",".join(map(str, centroid.tolist()))) for i, centroid in enumerate(centroids)], "cluster int, numbers string")
    # One row for each cluster.
    about = sums.join(texts, "cluster").select(
        "cluster", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), F.sha2("numbers", 256).alias("centroid_sha256"))
    return placed.join(F.broadcast(about), "cluster").select(
        *[column for column in placed.columns], "cluster_inertia", "inertia", "centroid_sha256")

"""Vector search, clustering and manifests on small made-up tables, against direct computations."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerguard.llm import centroid_clusters, merkle_manifest, vector_search

VECTORS = "vec_id long, embedding array<double>, id string, shard int, part string, vector int, block int, cluster string"


def vector_table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1, "y", 2, 3, "z") for i, v in rows], VECTORS)


@pytest.fixture(scope="module")
def points():
    """Clustered vectors of uneven length, with copies, and rows that can't be compared."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + 0.3 * rng.normal(size=16)).tolist()) for i in range(3000)]
    rows += [(i, rows[7][1]) for i in range(3000, 3060)]
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [math.nan] * 16, [math.inf] + [1.0] * 15, [1.0, 2.0, 3.0], [3.0, 0.0, 1.0]]
    return rows, rows + list(enumerate(odd, 4000)) + [(None, rows[0][1])]


def nearest_by_hand(rows, k):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    found = {}
    for i, vector in rows:
        if i % 20 == 0:
            scores = (vectors * np.array(vector)).sum(axis=1)
            order = [j for j in np.lexsort((ids, -scores.round(9))) if ids[j] != i][:k]
            found[i] = [(int(ids[j]), round(float(scores[j]), 9)) for j in order]
    return found


def searched(frame):
    found = {}
    for row in frame.orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, round(row.score, 9)))
        assert row["rank"] == len(found[row.query_id])
    return found


def test_factor_one_finds_exactly_the_nearest(spark, points):
    clean, rows = points
    table = vector_table(spark, rows)
    found = searched(vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=10, factor=1.0, shard_rows=400))
    expected = nearest_by_hand(clean, 10)
    short = {i: found.pop(i) for i in list(found) if i >= 4000}
    assert found == expected
    assert short == {}  # 4000 itself is null; the vectors of three components are no queries


def test_relaxed_search_keeps_nine_in_ten(spark, points):
    clean, rows = points
    table = vector_table(spark, rows)
    found = searched(vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=10))
    expected = nearest_by_hand(clean, 10)
    hits = sum(len(set(found[i]) & set(expected[i])) for i in expected)
    assert hits >= 0.9 * sum(map(len, expected.values()))


def test_recall_on_given_embeddings(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    clean = [(r.vec_id, r.embedding) for r in table.where("embedding is not null").collect()]
    found = searched(vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=20))
    expected = nearest_by_hand(clean, 20)
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.9 * sum(map(len, expected.values()))


def test_few_candidates_and_repeated_rows(spark):
    table = vector_table(spark, [(20, [1.0, 0.0]), (20, [1.0, 0.0]), (3, [2.0, 1.0]), (3, [2.0, 1.0]), (1, [2.0, 5.0]), (9, [1.0, 0.0, 0.0])])
    asked = table.where("vec_id = 20")
    assert searched(vector_search.nearest_vectors(table, asked)) == {20: [(1, 2.0), (3, 2.0)]}
    assert vector_search.nearest_vectors(table.limit(0), asked.limit(0)).count() == 0


def cluster_by_hand(rows, clusters, rounds):
    numbers = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    first = sorted(numbers, key=lambda i: (i is None, hashlib.sha256(f"3:{i}".encode()).hexdigest()))[:clusters]
    centroids = [numbers[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))[::-1]

    for _ in range(rounds):
        placed = {i: nearest(v)[0] for i, v in numbers.items()}
        for j in range(len(centroids)):
            own = [numbers[i] for i in placed if placed[i] == j]
            if own:
                centroids[j] = [sum(column) // len(own) for column in zip(*own)]
    return {i: nearest(v) for i, v in numbers.items()}, centroids


def test_clusters_match_plain_rounds(spark, points):
    clean, rows = points
    clean = clean + [(4002, [0.0] * 16), (None, clean[0][1])]  # a zero vector and one without id count as well
    for rounds in (0, 1, 7):
        placed, centroids = centroid_clusters.cluster_vectors(vector_table(spark, rows), clusters=5, rounds=rounds, dimensions=16)
        expected, last = cluster_by_hand(clean, 5, rounds)
        got = {r.vec_id: (r.cluster, r.distance) for r in placed.collect()}
        assert got == expected and centroids.tolist() == last
    summed = centroid_clusters.with_inertia(placed, centroids).where("vec_id = 7").first()
    assert summed.centroid_sha256 == hashlib.sha256(",".join(map(str, last[summed.cluster])).encode()).hexdigest()
    assert summed.inertia == placed.agg(F.sum("distance")).first()[0]


def test_few_vectors_to_cluster(spark):
    rows = [(1, [0.5, -0.001]), (2, [0.5, -0.001]), (3, None), (4, [1e300, 0.0])]
    placed, _ = centroid_clusters.cluster_vectors(vector_table(spark, rows), dimensions=2)
    assert {(r.vec_id, r.cluster, r.distance) for r in placed.collect()} == {(1, 0, 0), (2, 0, 0)}
    placed, centroids = centroid_clusters.cluster_vectors(vector_table(spark, rows).limit(0), dimensions=2)
    assert centroid_clusters.with_inertia(placed, centroids).count() == 0


def test_only_expired_vectors_are_compared_again():
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(500, 4)) * 50 + np.repeat([[0], [5000]], 250, axis=0)).astype(np.int32)
    heaps = centroid_clusters.ClusterHeaps(points, 2)
    heaps.assign(np.array([[0] * 4, [5000] * 4]), np.zeros(2))
    assert len(heaps.expired(np.array([10.0, 10.0]))) == 0
    assert len(heaps.expired(np.array([1e5, 0.0]))) == 250


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def runs_to_root(hashes):
    """Root, and for each leaf the (before, after) hashes of every level."""
    paths, groups = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        for start in range(0, len(hashes), 16):
            run = hashes[start:start + 16]
            for j in range(len(run)):
                for leaf in groups[start + j]:
                    paths[leaf].append(("".join(run[:j]), "".join(run[j + 1:])))
        groups = [sum(groups[s:s + 16], []) for s in range(0, len(hashes), 16)]
        hashes = [sha(*hashes[s:s + 16]) for s in range(0, len(hashes), 16)]
    return hashes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17}, {None: 3, "b": 1, "é": 16, "z": 300, "": 33}, {f"s{i:02}": i % 3 + 1 for i in range(40)}])
def test_manifest_matches_a_plain_tree(spark, sizes):
    rows = [(1000 * n + i, source, f"Text {i}" if i % 7 else None, "x") for n, (source, size) in enumerate(sizes.items()) for i in range(size)]
    table = spark.createDataFrame(rows[::-1], "doc_id long, source string, text string, place string")
    leaves = table.withColumn("leaf", merkle_manifest.row_hash(F.col("doc_id"), F.col("source"), F.col("text")))
    got = {r.doc_id: r for r in merkle_manifest.build_manifest(leaves, "doc_id", "source").withColumns({
        "proof": merkle_manifest.proof_hash(F.col("path")), "folded": merkle_manifest.folded_root(F.col("leaf"), F.col("path")),
        "forged": merkle_manifest.folded_root(F.sha2("leaf", 256), F.col("path"))}).collect()}

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    hashes, subroots = {}, []
    order = sorted(sizes, key=lambda source: (source is not None, (source or "").encode()))
    for source in order:
        own = sorted(row for row in rows if row[1] == source)
        root, paths = runs_to_root([sha(*map(field, row[:3])) for row in own])
        subroots.append(root)
        hashes |= {row[0]: (sha(*map(field, row[:3])), source, path) for row, path in zip(own, paths)}
    root, tops = runs_to_root(subroots)
    assert len(got) == len(rows)
    for key, (leaf, source, path) in hashes.items():
        row, path = got[key], path + tops[order.index(source)]
        assert (row.leaf, row.subroot, row.root) == (leaf, subroots[order.index(source)], root)
        assert row.proof == sha(*(part for step in path for part in step))
        assert row.folded == root != row.forged and row.place == "x"


def test_empty_manifest(spark):
    table = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert merkle_manifest.build_manifest(table, "doc_id", "source").count() == 0

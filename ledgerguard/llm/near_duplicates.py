"""Near-duplicate documents by SimHash, found without loss by covering bit masks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerguard.functions.graph import connected_components
from ledgerguard.functions.joins import broadcast_if_small
from ledgerguard.sources.sinks import materialize

BITS = 64
HASH_SEED = 42
#: Buckets up to this size are compared in one call; larger ones are split first.
BUCKET_LIMIT = 256


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """64-bit fingerprint of a UTF-8 text: a bit is set if most of its word shingles' hashes have it.

    Letters A to Z are lowered. A text of fewer words than ``shingle`` is one
    shingle; null and blank texts get 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs), np.uint64)
    set_bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and fingerprint (a signed long) of every whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(body.as_py(), shingle) for body in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=[key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("binary")).mapInArrow(run, f"`{key}` {kind}, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one leaves out any ``radius`` given bits.

    Each bit has a nonzero vector of radius + 1 binary digits, and each nonzero
    vector v gives a mask of the bits whose vectors have an odd product with v.
    Any ``radius`` vectors leave some v with even products, so two fingerprints
    that differ in those bits only agree on all of v's mask.
    """
    vectors = (1 << (radius + 1)) - 1
    return [_signed(sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2))
            for v in range(1, vectors + 1)]


def _forest(bucket: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within the radius that connect all fingerprints of the bucket that such links connect."""
    prints = np.asarray(bucket, np.int64)
    near = np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= radius
    left, links = np.ones(len(prints), bool), []
    for root in range(len(prints)):
        reached = [root] if left[root] else []
        left[root] = False
        while reached:
            i = reached.pop()
            new = np.flatnonzero(near[i] & left)
            left[new] = False
            links += [(int(prints[i]), int(prints[j])) for j in new]
            reached += new.tolist()
    return links


def fingerprint_links(prints: DataFrame, radius: int = 3, limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    Fingerprints that agree on a mask share a bucket, and every pair within
    the radius shares one for some mask. Buckets over ``limit`` are split: the
    bits are dealt into radius + 1 classes, and a pair that differs in at most
    ``radius`` bits agrees on one class in full. Splitting repeats until no
    bucket is over the limit, so no pair is lost and no bucket grows with the data.
    """
    @F.pandas_udf("array<struct<a:long,b:long>>")
    def forest(buckets: pd.Series) -> pd.Series:
        return buckets.map(lambda bucket: _forest(bucket, radius))

    rows = prints.select("fingerprint", F.explode(F.array(*map(F.lit, covering_masks(radius)))).alias("mask"))
    deal = np.random.default_rng(HASH_SEED)
    links = None
    while True:
        rows = rows.withColumn("part", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = materialize(rows.groupBy("mask", "part").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
        # Grouped by a hash of the bucket, not by the join's keys, so that the join can split crowded keys.
        found = (
            rows.join(sizes.where(F.col("n") <= limit), ["mask", "part"])
            .groupBy(F.xxhash64("mask", "part").alias("bucket")).agg(F.collect_list("fingerprint").alias("prints"))
            .select(F.explode(forest("prints")).alias("link")).select("link.a", "link.b")
        )
        links = found if links is None else links.unionAll(found)
        crowded = sizes.where(F.col("n") > limit)
        if crowded.isEmpty():
            return links
        classes = deal.permutation(BITS) % (radius + 1)
        finer = [F.col("mask").bitwiseOR(F.lit(_signed(sum(1 << int(i) for i in np.flatnonzero(classes == c)))))
                 for c in range(radius + 1)]
        rows = materialize(rows.join(crowded, ["mask", "part"]).select(
            "fingerprint", F.explode(F.array(*finer)).alias("mask")).distinct(), "bucket-split")


def _grouped(docs: DataFrame, shingle: int, radius: int, key: str, text: str) -> DataFrame:
    """``key``, fingerprint, component (a number of the group's own) and component_id of every row."""
    printed = materialize(fingerprints(docs, shingle, key, text), "fingerprints")
    distinct = materialize(printed.groupBy("fingerprint").agg(F.min(key).alias("least")), "distinct-fingerprints")
    parts = connected_components(fingerprint_links(distinct, radius))
    placed = distinct.join(parts, distinct["fingerprint"] == parts["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    names = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = placed.join(names, "component").select("fingerprint", "component", "component_id")
    return printed.join(named, "fingerprint").select(key, "fingerprint", "component", "component_id")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``key``, fingerprint and component_id: the least key reachable over links of at most ``radius`` bits.

    Null and blank texts share fingerprint 0 and are linked like any other.
    Rows of equal key are one document; null keys never name a component
    unless it holds nothing else. An empty table gives an empty result; other
    columns are ignored.
    """
    return _grouped(docs, shingle, radius, key, text).select(key, "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: the one with the least ``key`` that no other row has.

    Groups whose rows all have a null or repeated key can't be thinned out by
    key; their rows are fingerprinted again and the first text of each group
    stays.
    """
    groups = materialize(_grouped(docs, shingle, radius, key, text), "near-duplicate-groups")
    shared = materialize(groups.groupBy(F.col(key).alias("shared_key")).agg(F.count("*").alias("rows")).where(
        "rows > 1 OR shared_key IS NULL").select("shared_key"), "shared-keys")
    if shared.isEmpty():
        copies = groups.where(F.col(key) != F.col("component_id")).select(key)
        return docs.join(copies, key, "left_anti").select(*docs.columns)
    own = groups.join(broadcast_if_small(shared), F.col(key).eqNullSafe(F.col("shared_key")), "left_anti")
    kept = own.groupBy("component").agg(F.min(key).alias(key))
    unnamed = groups.select("fingerprint", "component").distinct().join(kept, "component", "left_anti").select(
        F.col("fingerprint").alias("print"), F.col("component").alias("print_group"))

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(None if body is None else bytes(body), shingle) for body in texts], dtype="int64")

    first = F.row_number().over(Window.partitionBy("print_group").orderBy(text))
    others = docs.join(broadcast_if_small(shared), F.col(key).eqNullSafe(F.col("shared_key")), "left_semi").withColumn(
        "print", fingerprint(F.col(text).cast("binary"))).join(unnamed, "print").withColumn("print_rank", first).where("print_rank = 1")
    return docs.join(kept.select(key), key, "left_semi").select(*docs.columns).unionByName(others.select(*docs.columns))

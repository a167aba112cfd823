"""Mixes of text sources at target weights, in shards of whole blocks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerguard.llm.partitions import shuffle_partitions
from ledgerguard.llm.words import WHITE_SPACE, word_count
from ledgerguard.sources.sinks import materialize

#: A mix is planned on the driver from one row for each source.
MAX_SOURCES = 1_000_000


@dataclass(frozen=True)
class MixPlan:
    """How much each source gives to a mix; ``cuts`` has its blocks before each shard, and in all."""

    sources: list[str | None]
    sizes: np.ndarray
    targets: np.ndarray
    cuts: np.ndarray


def mix_targets(sizes: np.ndarray, weights: np.ndarray, max_repeats: int) -> np.ndarray:
    """Shares of all words by weight; what a source can't give within ``max_repeats`` goes to the others by weight."""
    limits = max_repeats * sizes.astype(float)
    targets, free, left = np.zeros(len(sizes)), np.ones(len(sizes), bool), float(sizes.sum())
    while free.any():
        share = left * weights / weights[free].sum()
        over = free & (share > limits)
        if not over.any():
            targets[free] = share[free]
            break
        targets[over] = limits[over]
        left -= limits[over].sum()
        free &= ~over
    return targets


def apportion(targets: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Laguë: ``seats`` go one by one to the highest target / (2 * seats held + 1), ties to the first source.

    All quotients above a common bar are awarded at once, and the few seats
    left one at a time. More seats never cost a source any, so the allocations
    for growing totals nest.
    """
    if not targets.sum() or not seats:
        return np.zeros(len(targets), np.int64)

    def above(bar: float) -> np.ndarray:
        return np.ceil(np.maximum((targets / bar - 1) / 2, 0)).astype(np.int64)

    low, high = targets.sum() / (4.0 * (seats + len(targets))), 2 * targets.max()
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if above(middle).sum() > seats else (low, middle)
    held = above(high)
    while held.sum() < seats:
        held[np.argmax(targets / (2 * held + 1))] += 1
    return held


def plan_mix(totals: list[tuple[str | None, int]], weights: tuple[float, ...], max_repeats: int, block_words: int,
             shards: int) -> MixPlan:
    """Targets and blocks per shard of every source; sources take ``weights`` in code-point order, null last."""
    totals = sorted(totals, key=lambda row: (row[0] is None, row[0] or ""))
    sizes = np.array([size for _, size in totals], np.int64)
    targets = mix_targets(sizes, np.resize(np.array(weights, float), len(sizes)), max_repeats)
    blocks = int(sizes.sum()) // block_words
    cuts = np.array([apportion(targets, blocks * k // shards) for k in range(shards + 1)]).reshape(shards + 1, -1)
    return MixPlan([name for name, _ in totals], sizes, targets,
                   np.minimum(cuts, max_repeats * sizes // block_words).T)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3, block_words: int = 32,
                shards: int = 16, seed: int = 7, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """What a mix of all sources takes from each document.

    A source's documents are shuffled by ``seed`` and laid end to end, and
    their words are dealt out in blocks, from the start again when they run
    out. Sainte-Laguë apportionment says how many blocks each shard takes from
    each source. So documents stay whole but where a shard's share ends.

    Returns ``key``, size (words), source_size, target (both of its source),
    taken (words taken, repeats counted) and pieces: the taken runs as (shard,
    first word, words), in order. Null and blank texts have size 0 and give
    nothing; null is a source of its own; repeated rows count each; an empty
    table gives an empty result; other columns are ignored.
    """
    sized = docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
                        word_count(F.col(text)).alias("size")).withColumn("turn", F.xxhash64(F.lit(seed), "key"))
    order = ["turn", "key", "size"]
    placed = materialize(sized.repartitionByRange(shuffle_partitions(docs), "source", *order)
                         .withColumn("part", F.spark_partition_id()), "mix-sizes")
    by_part = placed.groupBy("source", "part").agg(F.sum("size").alias("words"))
    totals = by_part.groupBy("source").agg(F.sum("words").alias("words")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources")
    plan = plan_mix([tuple(row) for row in totals], weights, max_repeats, block_words, shards)
    planned = docs.sparkSession.createDataFrame(
        [(name, int(size), float(target), [int(c) * block_words for c in cuts])
         for name, size, target, cuts in zip(plan.sources, plan.sizes, plan.targets, plan.cuts, strict=True)],
        "named string, source_size long, target double, cuts array<long>")

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_part.select(F.col("source").alias("from_source"), F.col("part").alias("from_part"),
                             F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("part", "source").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # Both small tables have a row for each source, and for each partition that holds it.
    lined = (
        placed.withColumn("end", F.sum("size").over(within))
        .join(F.broadcast(offsets), F.col("source").eqNullSafe(F.col("from_source")) & (F.col("part") == F.col("from_part")))
        .withColumn("first", F.col("offset") + F.col("end") - F.col("size"))
        .join(F.broadcast(planned), F.col("source").eqNullSafe(F.col("named")))
    )

    def piece(n: Column) -> Column:
        """Overlap of the document's n-th turn with a shard; n counts shards within turns."""
        shard, turn = n % shards, F.floor(n / shards)
        begin = F.col("first") + turn * F.col("source_size")
        start = F.greatest(begin, F.get("cuts", shard))
        end = F.least(begin + F.col("size"), F.get("cuts", shard + 1))
        return F.struct(shard.alias("shard"), (start - begin).alias("first_word"), (end - start).alias("words"))

    turns = F.sequence(F.lit(0), F.lit(max_repeats * shards - 1))
    pieces = F.filter(F.transform(turns, piece), lambda p: p["words"] > 0)
    total = F.element_at("cuts", -1)
    rest = F.greatest(F.least(total % F.col("source_size") - F.col("first"), F.col("size")), F.lit(0))
    taken = F.when(F.col("size") == 0, F.lit(0)).otherwise(F.floor(total / F.col("source_size")) * F.col("size") + rest)
    return lined.select(F.col("key").alias(key), "size", "source_size", "target", taken.cast("long").alias("taken"),
                        pieces.alias("pieces"))


def first_words(text: Column, words: Column) -> Column:
    """``text`` up to its ``words``-th word, with its white space but for any before the first word."""
    space = f"[ {WHITE_SPACE}]"
    pieces = F.split(F.regexp_replace(text, f"^{space}+", ""), f"(?<={space})(?!{space})")
    return F.array_join(F.slice(pieces, 1, words.cast("int")), "")


def mixed_documents(docs: DataFrame, mix: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them, the last time only as far as it does.

    Rows of equal key are all taken as often as the one taken most.
    """
    drawn = mix.where("taken > 0").groupBy(F.col(key).alias("mix_key")).agg(
        F.max(F.struct("taken", "size")).alias("mix_draw"))
    copies = docs.join(drawn, docs[key].eqNullSafe(F.col("mix_key"))).withColumn(
        "mix_copy", F.explode(F.sequence(F.lit(0), F.ceil(F.col("mix_draw.taken") / F.col("mix_draw.size")).cast("int") - 1)))
    left = F.col("mix_draw.taken") - F.col("mix_copy") * F.col("mix_draw.size")
    body = F.when(left >= F.col("mix_draw.size"), F.col(text)).otherwise(first_words(F.col(text), left))
    return copies.withColumn(text, body).select(*docs.columns)

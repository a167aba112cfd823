"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerguard.llm.partitions import shuffle_partitions
from ledgerguard.sources.sinks import materialize


def assign_shards(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut the documents, in ``key`` order, into ``shards`` runs of nearly equal bytes.

    The rows are range-partitioned by key, each partition's bytes and rows are
    totalled, and the running sums of those totals place every document on one
    global byte line. The line is cut at equal targets; a document belongs to
    the shard that holds its middle byte, so a shard misses its target by less
    than one document at either end.

    Returns ``key``, size (UTF-8 bytes plus 1), text_crc32, shard and slot
    (position within the shard, from 0). Null text has size 1 and the checksum
    of no bytes; null keys come first; equal keys are ordered by checksum and
    size, so repeated rows take neighbouring slots; an empty table gives an
    empty result. Documents larger than a target can leave shards empty.
    Other columns are ignored.
    """
    sized = docs.select(
        F.col(key).alias("key"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    order = ["key", "text_crc32", "size"]
    # Written once: the partition numbers must be the same for totals and rows.
    placed = materialize(
        sized.repartitionByRange(shuffle_partitions(docs), *order).withColumn("part", F.spark_partition_id()),
        "shard-sizes",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    totals = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # One row for each shuffle partition: small enough to broadcast at any input size.
    line = (
        placed.withColumns({"end": F.sum("size").over(within), "nth": F.count("*").over(within)})
        .join(F.broadcast(totals), "part")
        .withColumn("middle_twice", 2 * (F.col("bytes_before") + F.col("end")) - F.col("size"))
        .select(
            "key", "size", "text_crc32",
            F.floor(F.col("middle_twice") / (2 * F.col("all_bytes")) * shards).cast("int").alias("shard"),
            (F.col("rows_before") + F.col("nth") - 1).alias("position"),
        )
    )
    starts = line.groupBy("shard").agg(F.min("position").alias("first"))
    return line.join(F.broadcast(starts), "shard").select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot"))

"""Shards of equal size and similar content, by a k-d tree over the documents' metadata.

Every node of the tree is cut at the weighted median of its widest dimension, so that both
halves hold the same bytes. All nodes of a level are cut together: one range-partitioned sort
puts a node's documents in order, the sizes of its partitions show which one holds the median,
and a running sum over that partition alone finds it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitemod.session import checkpoint_root

#: What orders documents with the same place in a dimension. Cuts fall between these keys, so that
#: equal texts stay together; ids only make the order within them certain.
TEXT = ["text_crc32", "text_hash"]

#: Tables with a row for each node are joined, not broadcast, from so many nodes on.
BROADCAST_NODES = 1 << 17


def _place(value: Column) -> Column:
    """A fixed place between 0 and 1 for each value of a column without an order of its own."""
    return F.shiftrightunsigned(F.xxhash64(value), 11) / F.lit(float(1 << 53))


def _before(sizes: DataFrame, by: str, order: str, value: str) -> Column:
    return F.coalesce(F.sum(value).over(Window.partitionBy(by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _in_order(points: DataFrame, *order: str) -> DataFrame:
    """Sorted over all partitions, with the number of the partition and the place in it."""
    ranged = points.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    part = F.spark_partition_id()
    return ranged.withColumns({"part": part, "place": F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)})


def _split(points: DataFrame, axes: list[str], n_nodes: int) -> DataFrame:
    """Put the documents of each of the ``n_nodes`` nodes into its two halves."""

    def small(nodes: DataFrame) -> DataFrame:
        return F.broadcast(nodes) if n_nodes <= BROADCAST_NODES else nodes

    widths = F.array(*[F.max(axis) - F.min(axis) for axis in axes])
    nodes = points.groupBy("node").agg(F.sum("size").alias("total"), widths.alias("widths"))
    nodes = nodes.select("node", "total", F.array_position("widths", F.array_max("widths")).cast("int").alias("axis")).checkpoint()
    placed = points.join(small(nodes.select("node", "axis")), "node").withColumn("at", F.element_at(F.array(*axes), F.col("axis"))).drop("axis")
    ordered = _in_order(placed, "node", "at", *TEXT, "id")

    parts = ordered.groupBy("node", "part").agg(F.sum("size").alias("bytes"))
    parts = parts.withColumn("before", _before(parts, "node", "part", "bytes")).join(small(nodes), "node")
    middle = parts.where("2 * before < total and 2 * (before + bytes) >= total").select("node", "part", "before", "total")
    running = F.sum("size").over(Window.partitionBy("node").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    key = F.struct("at", *TEXT)
    medians = (
        ordered.join(small(middle), ["node", "part"])
        .withColumn("filled", F.col("before") + running)
        .where("2 * filled >= total")
        .groupBy("node")
        .agg(F.min(key).alias("median"), F.min("total").alias("total"))
        .checkpoint()
    )
    placed = ordered.drop("part", "place").join(small(medians), "node")
    # The text at the median goes, with all its copies, to the half that comes nearer to the middle that way.
    sides = placed.groupBy("node").agg(
        F.coalesce(F.sum(F.when(key < F.col("median"), F.col("size"))), F.lit(0)).alias("below"),
        F.sum(F.when(key == F.col("median"), F.col("size"))).alias("same"),
        F.min("total").alias("all"),
    )
    sides = sides.select("node", (F.col("below") * 2 + F.col("same") > F.col("all")).alias("up")).checkpoint()
    after = (key > F.col("median")) | ((key == F.col("median")) & F.col("up"))
    halves = placed.join(small(sides), "node").withColumn("node", 2 * F.col("node") + after.cast("int"))
    return halves.drop("median", "total", "up", "at")


def assign_shards(
    docs: DataFrame, metadata: list[str], target_bytes: int | None = None, shards: int = 8, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Shard and slot of every document, without its text.

    The tree is cut until leaves reach ``target_bytes``, or else until there are ``shards``,
    which is rounded up to a power of two. Gives id, ``size`` (bytes of the text and one more),
    ``text_crc32``, ``text_hash``, ``metadata_hash``, ``shard`` and ``slot``, which counts from 0 in every shard.

    Dimensions are the size, the bytes to a character, which tells scripts apart, and the
    ``metadata`` columns. Equal texts with equal metadata always share a shard, so shards are as
    equal as the largest such group allows. Null and empty texts have size 1; null metadata is a
    value like others; documents without an id and repeated rows get slots of their own. An
    empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    body = F.coalesce(text, F.lit(""))
    axes = {"axis_size": F.log2(F.octet_length(body) + 1) / 32, "axis_script": F.coalesce(F.try_divide(F.octet_length(body), F.length(body)), F.lit(1.0)) / 4}
    axes |= {f"axis_{i}": _place(F.col(name)) for i, name in enumerate(metadata)}
    points = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.xxhash64(body).alias("text_hash"),
        F.xxhash64(*metadata).alias("metadata_hash"),
        F.lit(0).cast("long").alias("node"),
        *[axis.alias(name) for name, axis in axes.items()],
    ).checkpoint()
    total = points.agg(F.sum("size")).first()[0] or 0
    for level in range(math.ceil(math.log2(max(1.0, total / target_bytes if target_bytes else shards)))):
        points = _split(points, list(axes), 1 << level)

    ordered = _in_order(points.select("id", "size", *TEXT, "metadata_hash", F.col("node").cast("int").alias("shard")), "shard", *TEXT, "id")
    sizes = ordered.groupBy("shard", "part").agg(F.count("*").alias("n"), F.min("place").alias("begin"))
    # One row for each partition and shard that meet: few more than there are of both.
    sizes = sizes.select("shard", "part", (_before(sizes, "shard", "part", "n") - F.col("begin")).alias("offset"))
    return ordered.join(F.broadcast(sizes), ["shard", "part"]).select(
        F.col("id").alias(id_column), "size", *TEXT, "metadata_hash", "shard", (F.col("place") + F.col("offset")).alias("slot")
    )


def add_shards(docs: DataFrame, metadata: list[str], target_bytes: int | None = None, shards: int = 8, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with their ``shard``; a column of that name that they have already gives way."""
    docs = docs.drop("shard")
    placed = assign_shards(docs, metadata, target_bytes, shards, id_column, text)
    # Documents with equal text and metadata share a shard; the id keeps many copies of one text apart.
    placed = placed.select(F.col(id_column).alias("__id"), F.col("text_hash").alias("__text"), F.col("metadata_hash").alias("__metadata"), "shard").distinct()
    same = F.col(id_column).eqNullSafe(F.col("__id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("__text"))
    return docs.join(placed, same & (F.xxhash64(*metadata) == F.col("__metadata"))).drop("__id", "__text", "__metadata")

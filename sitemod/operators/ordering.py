"""Places of rows in a total order, without sorting them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitemod.session import checkpoint_root


def number_rows(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add each row's place in ``order``, counted from 1, as bigint column ``name``.

    The sort is range-partitioned, then checkpointed so its partitions are
    fixed.  A row's place is its place inside its partition plus the sizes of
    all earlier partitions; the size table has one row per partition, so no
    task ever holds more than one range of rows.
    """
    checkpoint_root(rows.sparkSession)
    part = F.spark_partition_id()
    local = rows.orderBy(*order).checkpoint().withColumn("_part", part).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    place = (F.col("_offset") + F.col("_local") + 1).cast("bigint")
    return local.join(F.broadcast(offsets), "_part").select(*rows.columns, place.alias(name))
